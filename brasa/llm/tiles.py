"""Comparing the rows of large buckets with one another, tile by tile.

A bucket of any size is dealt into tiles of bounded size, and each pair of its tiles becomes a
unit of work of its own. A hot bucket so spreads over the cluster, no task holds more than two
tiles, and pairs of rows never become rows of a table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_COLUMNS = ["tile_a", "tile_b"]


def tile_pairs(rows: DataFrame, bucket: Sequence[str], item: str, tile_rows: int) -> DataFrame:
    """Each row once per pair of tiles it belongs to, sorted so that pairs lie together.

    Added columns: `tile`, the row's own tile, and `tile_a` <= `tile_b`, the pair. Rows alone
    in their bucket have nobody to be compared with and are left out.
    """
    sizes = rows.groupBy(*bucket).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"),
                                      F.count("*").alias("rows_in_bucket"))
    placed = rows.join(sizes.where("rows_in_bucket > 1"), list(bucket))
    placed = placed.withColumn("tile", F.pmod(F.xxhash64(item), "tiles").cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = dealt.select(*rows.columns, "tile", F.least("tile", "other").alias("tile_a"),
                         F.greatest("tile", "other").alias("tile_b"))
    keys = [*bucket, *TILE_COLUMNS]
    return pairs.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that never end inside a group of equal keys, with the row each group starts at.

    The batches must be sorted by `keys`, which hold integers. Memory is bounded by a batch
    and the largest group.
    """
    rest: list[pa.Table] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, dtype=bool)
        new[:1] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest and any(rest[-1].column(k)[-1] != table.column(k)[0] for k in keys):
            done = pa.concat_tables(rest)
            yield done, starts(done)
            rest = []
        last = int(starts(table)[-1])
        if last:
            done = pa.concat_tables([*rest, table.slice(0, last)])
            yield done, starts(done)
            rest = []
        rest.append(table.slice(last))
    if rest:
        done = pa.concat_tables(rest)
        yield done, starts(done)


def lowest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `size` items, the lowest item it is joined to by the links (a[i], b[i])."""
    low = np.arange(size)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new
