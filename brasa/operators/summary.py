"""Grouped summaries, optional filters and top-k.

Every aggregate here is a hash aggregate with a map-side partial step, so a hot key (one
state holding 40% of rows) is reduced inside each input task before the one shuffle.
Top-k uses Spark's `TakeOrderedAndProject`: each task keeps its own k best rows and only
those reach the final merge; the input is never fully sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_summary(
    df: DataFrame,
    keys: Sequence[str],
    lat: str = "latitude",
    lon: str = "longitude",
    count_name: str = "total_focos",
    lat_name: str = "lat_media",
    lon_name: str = "lon_media",
) -> DataFrame:
    """Per key combination: row count (NULL positions included) and mean position.

    NULL keys form groups of their own; the means skip NULL coordinates and are NULL when
    the group has none.
    """
    return df.groupBy(*keys).agg(
        F.count("*").alias(count_name),
        F.avg(lat).alias(lat_name),
        F.avg(lon).alias(lon_name),
    )


def filter_optional(df: DataFrame, equals: Mapping[str, object]) -> DataFrame:
    """AND of equality filters; a filter whose value is None is skipped.

    Values become literals, so Catalyst pushes them into the Parquet scan.
    """
    for column, value in equals.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def ordering(measure: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Measure descending, then tie-breakers ascending with NULLs first."""
    return [F.col(measure).desc()] + [F.col(c).asc_nulls_first() for c in tie_breakers]


def top_k(
    df: DataFrame,
    measure: str,
    tie_breakers: Sequence[str],
    k: int,
    pos_name: str | None = "pos",
) -> DataFrame:
    """The k rows with the largest `measure`, ties broken by `tie_breakers`, numbered 1..k.

    The limit bounds the numbered result to k rows, so the final window is tiny.
    """
    order = ordering(measure, tie_breakers)
    best = df.orderBy(*order).limit(k)
    if pos_name is None:
        return best
    return best.withColumn(pos_name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first k rows of each group in `order`, numbered 1..k within the group.

    Meant for pre-aggregated input (one row per group and item), where groups are small.
    """
    w = Window.partitionBy(*group_keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    values: Sequence[object],
    names: Sequence[str],
    total_name: str = "total",
) -> DataFrame:
    """Counts per key with one column per listed pivot value (0 when none), plus the total.

    Written as conditional counts, so it is a single hash aggregate with no distinct pass
    to discover the pivot values.
    """
    aggs = [F.count_if(F.col(pivot_column) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    aggs.append(F.count("*").alias(total_name))
    return df.groupBy(*keys).agg(*aggs)


def preview(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """Any n rows, or the first n in `order` (a top-k, not a full sort), for a quick look."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


def sort_desc(df: DataFrame, measure: str, tie_breakers: Sequence[str]) -> DataFrame:
    """Full sort by `measure` descending, ties by `tie_breakers` ascending with NULLs first."""
    return df.orderBy(*ordering(measure, tie_breakers))


def filter_code_upper(df: DataFrame, column: str, code: str | None) -> DataFrame:
    """Rows whose stored code equals `code` upper-cased; the stored column is not folded.

    None or an empty code means no filter.
    """
    if not code:
        return df
    return df.where(F.col(column) == F.lit(code.upper()))
