"""Row keys: a cheap unique key and a consecutive, order-defined key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.session import materialize

# monotonically_increasing_id puts the partition index in the upper 31 bits and the row's
# position within its partition in the lower 33 bits.
_POSITION_BITS = 33

_PART, _POS, _OFFSET = "__brasa_part", "__brasa_pos", "__brasa_offset"


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def surrogate_key(df: DataFrame, name: str = "id") -> DataFrame:
    """Append a unique, non-NULL 64-bit key. Values depend on partitioning and need not be
    consecutive; no shuffle and no extra pass."""
    return df.withColumn(name, F.monotonically_increasing_id())


def _sort_orders(order_by: Sequence[str | Column]) -> list[Column]:
    """Names sort ascending with NULLs first; Columns keep their own sort order."""
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def _stored_positions(df: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """The rows with their partition and position in it, and each partition's offset.

    Both come from one stored copy: Spark would otherwise plan the counts as a second shuffle
    with its own sampled bounds, and the offsets would not fit the rows. The offset table has
    one row per partition, whatever the number of rows.
    """
    local = df.withColumn(_POS, F.monotonically_increasing_id())
    local = local.withColumn(_PART, F.shiftright(F.col(_POS), _POSITION_BITS)).withColumn(
        _POS, F.col(_POS).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    stored = materialize(local, job)
    counts = stored.groupBy(_PART).agg(F.count("*").alias("__brasa_n"))
    return stored, _offsets(counts, "__brasa_n")


def _offsets(totals: DataFrame, value: str) -> DataFrame:
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(_PART, F.coalesce(F.sum(value).over(before), F.lit(0)).alias(_OFFSET))


def ordered_key(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Append a consecutive key 1..N in `order_by` order (names: ascending, NULLs first).

    A global window with no partition would move every row into one task. Instead the rows
    are range-partitioned on the sort key (Spark samples the key to balance partitions; a
    per-row tie-breaker taken from the input position keeps even a single hot key value
    splittable), sorted within partitions, numbered by position and stored once; each
    partition's offset is then added. The numbering depends only on the sort key, never on
    the input partitioning.
    """
    tie = "__brasa_tie"
    keyed = df.withColumn(tie, F.monotonically_increasing_id())
    range_cols = _sort_orders(list(order_by) + [tie])
    ranged = keyed.repartitionByRange(num_partitions or _shuffle_partitions(df), *range_cols)
    rows, offsets = _stored_positions(ranged.sortWithinPartitions(*range_cols).drop(tie), "ordered_key")
    numbered = rows.join(F.broadcast(offsets), _PART)
    return numbered.select(*df.columns, (F.col(_OFFSET) + F.col(_POS) + 1).cast("bigint").alias(name))


def consecutive_key(df: DataFrame, name: str = "id") -> DataFrame:
    """Append a key 0..N-1 with no gaps, in no particular order, without sorting."""
    rows, offsets = _stored_positions(df, "consecutive_key")
    numbered = rows.join(F.broadcast(offsets), _PART)
    return numbered.select(*df.columns, (F.col(_OFFSET) + F.col(_POS)).cast("bigint").alias(name))


def running_total(df: DataFrame, order_by: Sequence[str | Column], value: str, name: str = "running",
                  num_partitions: int | None = None) -> DataFrame:
    """Append the inclusive running sum of the non-negative integer `value` in a global order."""
    return running_totals(df, order_by, {value: name}, num_partitions)


def running_totals(df: DataFrame, order_by: Sequence[str | Column], names: dict[str, str],
                   num_partitions: int | None = None) -> DataFrame:
    """Append inclusive running sums of non-negative integers in a global order: {value: name of its sum}.

    A two-level scan: rows are range-partitioned and sorted on the order (plus an input
    position tie-breaker); each partition's own running sums are taken over its Arrow batches
    in order and stored, and the sums of all earlier partitions (a table of one row per
    partition) are added. No task ever holds more than its range partition.
    """
    tie = "__brasa_tie"
    local = {value: f"__brasa_local_{i}" for i, value in enumerate(names)}
    keyed = df.withColumn(tie, F.monotonically_increasing_id())
    cols = _sort_orders(list(order_by) + [tie])
    ranged = keyed.repartitionByRange(num_partitions or _shuffle_partitions(df), *cols).sortWithinPartitions(*cols)
    tagged = ranged.drop(tie).withColumn(_PART, F.spark_partition_id())
    schema = T.StructType(tagged.schema.fields + [T.StructField(c, T.LongType(), False) for c in local.values()])

    def scan(batches):
        carry = dict.fromkeys(local, 0)
        for batch in batches:
            sums = {value: batch[value].astype("int64").cumsum() + carry[value] for value in local}
            if len(batch):
                carry = {value: int(found.iloc[-1]) for value, found in sums.items()}
            yield batch.assign(**{local[value]: found for value, found in sums.items()})

    stored = materialize(tagged.mapInPandas(scan, schema), "running_total")
    totals = stored.groupBy(_PART).agg(*[F.max(c).alias(c) for c in local.values()])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_offset") for c in local.values()])
    joined = stored.join(F.broadcast(offsets), _PART)
    return joined.select(*df.columns, *[(F.col(f"{local[value]}_offset") + F.col(local[value])).cast("bigint").alias(name)
                                        for value, name in names.items()])
