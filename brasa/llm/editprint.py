"""Order MinHash: fingerprints whose likeness follows edit distance, not just shared words.

A text's k-mers are its runs of `KMER_CHARS` characters, numbered by occurrence where they repeat.
The last ones are shorter.
Each of the fingerprint's parts picks the k-mers that come first in an order of its own, puts
them back in text order and hashes the tuple. Two texts agree in a part if they share the same
k-mers in the same order, so moving a passage shows as well as changing one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.keys import ordered_key
from brasa.session import materialize, read_table

KMER_CHARS = 5
PARTS = 32
#: K-mers share a number with their place in the text, which takes the lower bits.
_PLACE = np.uint64((1 << 26) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: So many numbers are ordered at a time.
_BLOCK = 1 << 16


def _mixed(values: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits scattered over their range, each to one of its own."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_ORDERS = _mixed(np.arange(1, 2 * PARTS + 1, dtype=np.uint64) * _STEP).reshape(2, PARTS, 1)


def fingerprint(text: str) -> np.ndarray:
    """The fingerprint of a text: `PARTS` numbers of 32 bits."""
    codes = np.frombuffer((text or "\0").encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    size = len(codes)
    padded = np.concatenate([codes, np.zeros(KMER_CHARS - 1, dtype=np.uint64)])
    kmers = padded[:size]
    for i in range(1, KMER_CHARS):
        kmers = kmers * _STEP + padded[i:size + i]
    # Sorted with their places, equal k-mers stand together in text order.
    ranked = np.sort((_mixed(kmers) & ~_PLACE) | (np.arange(size, dtype=np.uint64) & _PLACE))
    kmers, places = ranked & ~_PLACE, ranked & _PLACE
    at = np.arange(size)
    begins = np.maximum.accumulate(np.where(np.concatenate([[True], kmers[1:] != kmers[:-1]]), at, 0))
    kmers = _mixed(kmers + (at - begins).astype(np.uint64))
    parts = []
    step = max(1, _BLOCK // size)
    for k in range(0, PARTS, step):
        order = (kmers ^ _ORDERS[0, k:k + step]) * (_ORDERS[1, k:k + step] | np.uint64(1))
        first = order.argmin(axis=1)
        order[np.arange(len(order)), first] = np.iinfo(np.uint64).max
        second = order.argmin(axis=1)
        swap = places[first] > places[second]
        a, b = np.where(swap, second, first), np.where(swap, first, second)
        parts.append(_mixed(kmers[a] * _STEP + kmers[b]) & np.uint64(0xFFFFFFFF))
    return np.concatenate(parts)


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """`rows` with a fingerprint for each text column: {text column: name of the new column}.

    A fingerprint is an array of numbers of 32 bits. Null and empty texts have the same one.
    """
    @F.arrow_udf("array<bigint>")
    def fingerprints(texts: pa.Array) -> pa.Array:
        flat = [fingerprint(text.as_py() or "") for text in texts]
        values = np.concatenate(flat).astype(np.int64) if flat else np.empty(0, dtype=np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * PARTS), pa.array(values))

    return rows.withColumns({new: fingerprints(F.col(text)) for text, new in columns.items()})


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts of two fingerprints, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / float(PARTS)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal, eight digits a part."""
    return F.array_join(F.transform(fingerprint, lambda part: F.lpad(F.lower(F.hex(part)), 8, "0")), "")


def successors(docs: DataFrame, key: str, length: Column) -> DataFrame:
    """Each distinct key's next one in ascending order, the last one's being the first.

    Columns: `before` and `after`, both structs of the key so that null joins null (it comes
    first), and `most`, the greatest `length` among the rows of `before`.
    """
    ids = docs.groupBy(key).agg(F.max(length).alias("most"))
    ranked = materialize(ordered_key(ids, [key], "place").select(F.struct(key).alias("id"), "most", "place"), "successors")
    total = F.lit(ranked.count())
    earlier = ranked.select(F.col("id").alias("before"), "most", (F.col("place") % total + 1).alias("place"))
    return materialize(earlier.join(ranked.select(F.col("id").alias("after"), "place"), "place").drop("place"), "successors")


def with_borrowed_ends(docs: DataFrame, links: DataFrame, key: str, text: str) -> DataFrame:
    """(id, text, edited): the last quarter of each text replaced by the beginning of the next one's.

    Where several rows share the next key, the smallest text lends its beginning. Texts move
    over the network once; only the borrowed beginnings move again.
    """
    texts = docs.select(F.struct(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    lent = texts.join(links.withColumnRenamed("after", "id"), "id").select(
        F.col("before").alias("id"), F.left("text", F.floor(F.col("most") / 4).cast("int")).alias("lent"))
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    return texts.join(lent.groupBy("id").agg(F.min("lent").alias("lent")), "id").select(
        "id", "text", F.concat(F.left("text", size - quarter), F.left("lent", quarter)).alias("edited"))


def edit_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited text and of the next document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    links = successors(docs, "doc_id", F.length(F.coalesce("text", F.lit(""))))
    texts = with_borrowed_ends(docs, links, "doc_id", "text")
    prints = add_fingerprints(texts, {"text": "fingerprint", "edited": "edited_fingerprint"}).select(
        "id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint")
    stored = materialize(prints, "edit_fingerprints")
    following = stored.select(F.col("id").alias("after"), "fingerprint").groupBy("after").agg(F.min("fingerprint").alias("next"))
    nexts = links.join(following, "after").select(F.col("before").alias("id"), "next")
    return stored.join(nexts, "id").select(
        "id.doc_id", "n_chars", "edited_sha256", as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))
