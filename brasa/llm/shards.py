"""Sharding by weighted rendezvous hashing.

A record's key and each shard's number give a score; the shard with the best one takes the
record. Shards of twice the weight get twice the records. When a shard is added, only records
that score best with it move, and they all move into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.keys import ordered_key
from brasa.session import read_table

SHARDS = 40
SEED = 3


def _scores(key: Column, weights: Sequence[float], first: int, seed: int) -> Column:
    """The best (lowest) score and its shard, among the shards numbered from `first`."""
    shards = F.array(*[F.struct(F.lit(first + i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def score(shard: Column) -> Column:
        # 53 bits of the hash as a number between 0 and 1; its logarithm waits like a Poisson process.
        chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, shard["shard"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(chance) / shard["weight"]).alias("score"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, score))


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = SEED) -> Column:
    """The shard (0 to len(weights) - 1) that takes a record; null keys share one."""
    return _scores(key, weights, 0, seed)["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float], added_weight: float = 1.0,
                  seed: int = SEED) -> DataFrame:
    """`rows` with `shard`, `slot` and `grown_shard`.

    `slot` counts a shard's rows from 0 in the order of `key`; `grown_shard` is where the row
    goes once a shard of `added_weight` joins. Rows with equal keys share a shard. The rows are
    stored once on the way, so leave out wide columns.
    """
    scored = rows.withColumn("best", _scores(F.col(key), weights, 0, seed)).withColumn(
        "newcomer", _scores(F.col(key), [added_weight], len(weights), seed))
    placed = scored.select(*rows.columns, F.col("best.shard").alias("shard"),
                           F.least("best", "newcomer")["shard"].alias("grown_shard"))
    numbered = ordered_key(placed, ["shard", key], "place")
    # One row per shard, whatever the number of rows.
    starts = numbered.groupBy("shard").agg(F.min("place").alias("start"))
    return numbered.join(F.broadcast(starts), "shard").select(
        *rows.columns, "shard", (F.col("place") - F.col("start")).alias("slot"), "grown_shard")


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40 equal ones, with its stored size and the checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
