"""Token sequences of power-of-two lengths, each from a single document.

A document's tokens are cut into whole sequences of `max_tokens` and then into one piece for
each binary digit of the rest, longest first. Every piece is a sequence of its own: nothing is
padded, no sequence crosses documents, and sequences of equal length form the buckets that
training batches are drawn from.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.session import read_table

MAX_TOKENS = 2048
END_ID = 1
VOCABULARY = "byte_bpe_50k.json"

#: How byte-level BPE splits a text before merging bytes: contractions, words, numbers, signs, white space.
_SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+"""
#: The same where white space comes in runs: the last space of a run belongs to the next word.
_SPLIT_RUNS = _SPLIT.removesuffix(r"\s+") + r"\s+(?!\S)|\s+"
_RUN = re.compile(r"[\t-\r \x85\xa0  -     　]{2}")


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones stand for
    themselves, the others for the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _encoders(vocabulary: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, dict[str, int]]:
    """Encoders for texts without and with runs of white space, and the special tokens, from a vocabulary file's content."""
    spec = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return *(tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
             for name, split in (("words", _SPLIT), ("runs", _SPLIT_RUNS))), special


def token_ids(text: str, vocabulary: str) -> list[int]:
    """The ids of a text; a special token's name in it stands for that token."""
    plain, runs, special = _encoders(vocabulary)
    named = [name for name in special if name in text]
    if named:
        parts = re.split(f"({'|'.join(map(re.escape, sorted(named, key=len, reverse=True)))})", text)
        return [i for part in parts for i in ([special[part]] if part in special else token_ids(part, vocabulary))]
    return (runs if _RUN.search(text) else plain).encode_ordinary(text)


def piece_lengths(tokens: int, max_tokens: int) -> list[int]:
    """Lengths of the pieces of a document: whole sequences, then falling powers of two."""
    whole, rest = divmod(tokens, max_tokens)
    return [max_tokens] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _pieces(text: Column, vocabulary: str, max_tokens: int, end_id: int) -> Column:
    """A text's pieces: start, length, ids as little-endian 32-bit numbers, and the text's tokens in all."""

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids: binary, doc_tokens: bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        first, lengths, totals, ids = [0], [], [], []
        for text in texts:
            found = token_ids(text.as_py() or "", vocabulary)
            ids.append(np.array([*found, end_id], dtype="<u4").tobytes())
            cut = piece_lengths(len(found) + 1, max_tokens)
            lengths += cut
            totals.append(len(found) + 1)
            first.append(len(lengths))
        # Pieces follow one another without gaps, so all ids are one buffer that is never cut up.
        sizes, pieces = np.array(lengths, dtype=np.int64), np.diff(first)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        starts = ends[:-1] - np.repeat(ends[first[:-1]], pieces)
        data = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(4 * ends), pa.py_buffer(b"".join(ids))])
        parts = pa.StructArray.from_arrays(
            [pa.array(starts), pa.array(sizes), data.cast(pa.binary()), pa.array(np.repeat(np.array(totals, dtype=np.int64), pieces))],
            ["start", "length", "ids", "doc_tokens"])
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), parts)

    return cut(text)


def pack(docs: DataFrame, keys: list[str], vocabulary_file: str, text: str = "text",
         max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: the document's `keys`, start, length, ids, doc_tokens, sequence_id.

    `ids` holds the tokens as little-endian unsigned 32-bit numbers. Every document ends with
    `end_id`; null and empty texts have that token alone. `max_tokens` is a power of two.
    `sequence_id` is unique and does not follow any order.
    """
    if max_tokens & (max_tokens - 1) or max_tokens < 1:
        raise ValueError(f"max_tokens must be a power of two, not {max_tokens}")
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    sequences = docs.select(*keys, F.inline(_pieces(F.col(text), vocabulary, max_tokens, end_id)))
    return sequences.select(*keys, "start", "length", "ids", "doc_tokens",
                            F.monotonically_increasing_id().alias("sequence_id"))


def save_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences into one folder per length, ready for batches of equal lengths."""
    sequences.write.mode("errorifexists").partitionBy("length").parquet(path)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with the checksum of their ids; a piece is a sequence, so it starts at 0."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = pack(read_table(spark, data_dir, "documents"), ["doc_id"], vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("bigint").alias("offset"))
