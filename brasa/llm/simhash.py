"""Near-duplicate documents by SimHash.

A fingerprint has a bit for each bit of the shingles' hashes, set where more than half of the
hashes set it, so texts with mostly the same shingles differ in few bits. Fingerprints that
differ in at most `max_bits` are linked, and documents joined by links form a group.

Close pairs are found by the pigeonhole principle: with 64 bits cut into `max_bits` + 2 blocks,
two fingerprints that differ in `max_bits` bits agree on at least two whole blocks, so they meet
in the bucket of those two. Documents with equal fingerprints count once from there on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.rows import addressed, signed
from brasa.llm.tiles import TILE_COLUMNS, tile_pairs, whole_groups
from brasa.operators.graph import connected_components
from brasa.session import materialize, read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
TILE_ROWS = 1024
SMALL_BUCKET = 16


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text as an unsigned number; 0 without words.

    Words are separated by ASCII white space and A-Z count as a-z. A text of fewer words than a
    shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(begins[: len(words) - span].tolist(), ends[span:].tolist())),
        dtype=np.uint64, count=len(words) - span)
    # Eight counters share a number, a byte each, so a sum takes at most 255 hashes.
    cuts = np.arange(0, len(hashes), 255)
    votes = np.zeros(64, dtype=np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        votes[bit::8] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * votes > len(hashes)))


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a string column as a bigint with the same 64 bits; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = (simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                  for t in texts.cast(pa.large_binary()))
        return pa.array(np.fromiter(values, dtype=np.uint64, count=len(texts)).view(np.int64))

    return fingerprint(text)


def _blocks(count: int) -> list[int]:
    """The 64 bits cut into `count` blocks of nearly equal width, as masks."""
    cuts = [round(i * 64 / count) for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _near(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of links that join the same fingerprints as all links within the groups do."""
    sizes = np.diff(np.append(starts, len(prints)))
    group = np.repeat(np.arange(len(starts)), sizes)
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    left, right = [], []
    for step in range(1, SMALL_BUCKET):
        at = np.flatnonzero((group[:-step] == group[step:]) & small[step:])
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        left.append(at)
        right.append(at + step)
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        # Breadth first, so that a dense group gives one link a member, not one a pair.
        waiting = np.arange(starts[k], starts[k] + sizes[k])
        while len(waiting):
            root, front, waiting = waiting[0], waiting[:1], waiting[1:]
            while len(front) and len(waiting):
                hit = (np.bitwise_count(prints[front][:, None] ^ prints[waiting][None, :]) <= max_bits).any(axis=0)
                front, waiting = waiting[hit], waiting[~hit]
                left.append(front)
                right.append(np.full(len(front), root))
    empty = np.empty(0, dtype=np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Groups of the distinct bigint fingerprints in column `fingerprint`: (fingerprint, component).

    Fingerprints that are close to none are left out. Needs a stored table: it is read twice.
    """
    masks = [signed(a | b) for a, b in combinations(_blocks(max_bits + 2), 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)])
    keyed = prints.select("fingerprint", F.inline(keys))
    bucket = ["mask", "bits"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, [*bucket, *TILE_COLUMNS]):
            values = table.column("fingerprint").to_numpy()
            a, b = _near(values.view(np.uint64), starts, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["src", "dst"])

    near = tile_pairs(keyed, bucket, "fingerprint", tile_rows).mapInArrow(links, "src bigint, dst bigint")
    return connected_components(near).select(F.col("node").alias("fingerprint"), "component")


def simhash_groups(docs: DataFrame, keys: list[str], text: str = "text", order: str | None = None,
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's `keys`, bigint `fingerprint`, and `first`: the smallest `order` in its group.

    `order` (the first key unless given) names a column or struct of the keys. Null and empty
    texts have the fingerprint 0 and group like any other; repeated rows stay repeated.
    """
    rank = F.col(order) if order else F.col(keys[0])
    found = materialize(docs.select(*keys, simhash_column(F.col(text), shingle_words).alias("fingerprint")), "simhash")
    distinct = materialize(found.groupBy("fingerprint").agg(F.min(rank).alias("first")), "simhash")
    groups = materialize(fingerprint_groups(distinct.select("fingerprint"), max_bits), "simhash")
    joined = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = joined.groupBy("component").agg(F.min("first").alias("group_first"))
    named = joined.join(firsts, "component").select("fingerprint", F.col("group_first").alias("first"))
    return found.join(named, "fingerprint").select(*keys, "fingerprint", "first")


def keep_one_of_each_group(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                           max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` without the near-duplicates: the first row of each group stays, as it was."""
    rows, (file, row) = addressed(docs, "simhash")
    keyed = rows.select(F.struct(file, row).alias("row_key"), F.col(text).alias("text"))
    groups = simhash_groups(keyed, ["row_key"], "text", None, shingle_words, max_bits)
    kept = groups.where(F.col("row_key") == F.col("first")).select(
        F.col(f"row_key.{file}").alias(file), F.col(f"row_key.{row}").alias(row))
    return rows.join(kept, [file, row], "left_semi").select(*[rows[c] for c in docs.columns])


def simhash_near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group's smallest doc_id."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash_groups(docs, ["doc_id"])
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("first").alias("component_id"))
