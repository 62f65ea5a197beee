"""Near-duplicate embeddings: every pair of a label whose cosine reaches a threshold.

Vectors are scaled to length 1 and rounded to 8-bit integers, and tiles of them are multiplied
as integers. The rounding errors' lengths are known for every vector, so each product comes
with a bound on how far it can be from the true cosine; only pairs that may reach the threshold
are computed again in double precision. No link is missed and none is too many.

Equal vectors count once and stand for all their copies. The work within a label grows with the
square of its distinct vectors, divided among pairs of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.tiles import TILE_COLUMNS, lowest_reachable, tile_pairs, whole_groups
from brasa.operators.graph import connected_components
from brasa.session import materialize, read_table

MIN_COSINE = 0.93
TILE_ROWS = 1024


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of length 1 as 8-bit integers, the step each row is rounded to, and each error's length."""
    step = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / step[:, None]).astype(np.int8)
    return whole, step, np.linalg.norm(unit - whole * step[:, None], axis=1)


def close_pairs(a: np.ndarray, b: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs of rows a[i], b[j] with a cosine of at least `min_cosine`."""
    sizes_a, sizes_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    whole_a, step_a, error_a = quantised(a / sizes_a[:, None])
    whole_b, step_b, error_b = quantised(b / sizes_b[:, None])
    # Products of 8-bit integers add up without rounding in float32 below 2 ** 24.
    exact = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    rough = (whole_a.astype(exact) @ whole_b.astype(exact).T) * (step_a[:, None] * step_b[None, :])
    # |xy - x'y'| <= |x||y - y'| + |x - x'||y'|, with |x| = 1 and |y'| <= 1 + |y - y'|.
    bound = error_b[None, :] + error_a[:, None] * (1 + error_b[None, :]) + 1e-9
    i, j = np.nonzero(rough + bound >= min_cosine)
    cosine = np.einsum("ij,ij->i", a[i], b[j]) / (sizes_a[i] * sizes_b[j])
    near = cosine >= min_cosine
    return i[near], j[near]


def _comparable(vector: str, label: str):
    """Only vectors with a label, a length and finite components can be compared."""
    values = F.col(vector)
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(values, lambda v: v != 0), F.lit(False))


def embedding_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Each vector's `key`, `n_links` (others linked with it) and `component_id` (smallest key of its group).

    Vectors that are null, zero, without label or hold null or non-finite components link with
    nothing; neither do vectors of different lengths.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"),
                          _comparable(vector, label).alias("comparable"))
    usable = rows.where("comparable")
    merged = usable.groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("key").alias("first"))
    distinct = materialize(merged.withColumn("node", F.monotonically_increasing_id()), "embedding_groups")
    bucket = ["bucket", "dims"]
    dealt = tile_pairs(distinct.select("node", "copies", "vector", F.xxhash64("label").alias("bucket"),
                                       F.size("vector").alias("dims")), bucket, "node", tile_rows)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, [*bucket, *TILE_COLUMNS]):
            for start, end in zip(starts, np.append(starts[1:], table.num_rows)):
                part = table.slice(start, end - start).combine_chunks()
                node, copies = part.column("node").to_numpy(), part.column("copies").to_numpy()
                data = pa.concat_arrays(part.column("vector").chunks).flatten().to_numpy(zero_copy_only=False)
                data = data.astype(np.float64).reshape(len(node), -1)
                tile, first, second = (part.column(c).to_numpy() for c in ("tile", *TILE_COLUMNS))
                a = np.flatnonzero(tile == first[0])
                b = np.flatnonzero(tile == second[0])
                if not len(a) or not len(b):
                    continue
                i, j = close_pairs(data[a], data[b], min_cosine)
                i, j = a[i], b[j]
                i, j = i[i != j], j[i != j]
                linked = np.bincount(i, copies[j], len(node))
                if first[0] != second[0]:
                    linked += np.bincount(j, copies[i], len(node))
                root = lowest_reachable(len(node), i, j)
                has = np.flatnonzero(linked)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[has]), pa.array(node[root[has]]), pa.array(linked[has].astype(np.int64))],
                    ["src", "dst", "linked"])

    found = materialize(dealt.mapInArrow(links, "src bigint, dst bigint, linked bigint"), "embedding_groups")
    linked = found.groupBy(F.col("src").alias("node")).agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.select("src", "dst"))
    nodes = distinct.join(linked, "node", "left").join(groups, "node", "left").select(
        "label", "vector", "first", F.coalesce("component", "node").alias("component"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    firsts = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = nodes.join(firsts, "component").select("label", "vector", "n_links", "component_id")
    alone = rows.where("NOT comparable").select("key", F.lit(0).cast("bigint").alias("n_links"),
                                                F.col("key").alias("component_id"))
    joined = usable.join(named, ["label", "vector"]).select("key", "n_links", "component_id")
    return joined.unionByName(alone).withColumnRenamed("key", key)


def embedding_near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of links and its group; the smallest vec_id of a group is kept."""
    groups = embedding_groups(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
