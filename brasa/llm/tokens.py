"""Byte-level BPE: encoding, decoding, and encoding again only near an edit.

For every prefix of a byte string there is exactly one token that its encoding can end with: the
one that fits the last token of what stands before it, meaning that merging the two together gives
these two again. An encoder that keeps that token for each prefix gives the tokens of any prefix at
once, and bytes added later only add entries.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.session import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How a text is split before bytes are merged, as the vocabulary prescribes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a word ends before a space every text is split, whatever surrounds the place.
_SURE_SPLIT = regex.compile(r"(?<=\p{L}) ")
_WORDS_KEPT = 150_000
_PAIRS_KEPT = 100_000


class Vocabulary:
    """Tokens by rank, with the encodings of recent words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        # The search tree takes strings, so each byte stands as the letter of the same number.
        self.ending = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
            self.ending.add_word(token.decode("latin-1"), rank)
        self.ending.make_automaton()
        self.sizes = list(map(len, self.bytes_of))
        self.halves: dict[int, tuple[int, ...]] = {}
        self.fits = lru_cache(maxsize=_PAIRS_KEPT)(self._fits)
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)

    def _halves_of(self, token: int) -> tuple[int, ...]:
        """The two tokens that a token is merged from in the end; none if merging never leads to it."""
        found = self.halves.get(token)
        if found is None:
            data, ranks = self.bytes_of[token], self.ranks
            splits = ((ranks.get(data[:i]), ranks.get(data[i:])) for i in range(1, len(data)))
            found = self.halves[token] = next(
                ((a, b) for a, b in splits if a is not None and b is not None and self._stay_apart(a, b, token)), ())
        return found

    def _stay_apart(self, left: int, right: int, limit: int) -> bool:
        """Whether merges below rank `limit` give these two tokens and never one across their border.

        Looks back in time: of the two parts at the border the one merged last is taken apart, and
        a merge across the border must not have come before the merges that used the parts up.
        """
        left_until, right_until = limit, limit - 1
        bytes_of, ranks = self.bytes_of, self.ranks
        while True:
            a, b = bytes_of[left], bytes_of[right]
            across = ranks.get(a + b)
            if across is not None and across < left_until and across <= right_until:
                return False
            left_merged, right_merged = left if len(a) > 1 else -1, right if len(b) > 1 else -1
            if left_merged == right_merged == -1:
                return True
            halves = self._halves_of(max(left_merged, right_merged))
            if not halves or max(left_merged, right_merged) >= limit:
                return False
            if left_merged > right_merged:
                left_until, left = left, halves[1]
            else:
                right_until, right = right, halves[0]

    def _fits(self, left: int | None, right: int) -> bool:
        """Whether an encoding can hold these two tokens side by side, or begin with `right`."""
        if left is None:
            return len(self.bytes_of[right]) == 1 or bool(self._halves_of(right))
        return self._stay_apart(left, right, len(self.bytes_of))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        words = self.words
        found = []
        for word in self.split.findall(text):
            ids = words.get(word)
            if ids is None:
                if len(words) >= _WORDS_KEPT:
                    words.clear()
                ids = words[word] = np.array(self._encode_word(word.encode()), dtype=np.int32).tobytes()
            found.append(ids)
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def _encode_word(self, word: bytes) -> list[int]:
        whole = self.ranks.get(word)
        return PrefixTokens(self).append(word).tokens() if whole is None else [whole]


class PrefixTokens:
    """The last token of every prefix of a byte string that can grow or be cut back."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []

    def append(self, more: bytes) -> PrefixTokens:
        """Add bytes at the end; entries of earlier prefixes stay as they are."""
        known, last, fits = self.vocabulary, self.last, self.vocabulary.fits
        done = len(last)
        self.data += more
        last.extend([-1] * len(more))
        sizes = known.sizes
        # All tokens that end at a byte, for one byte after the other.
        for at, token in known.ending.iter(self.data.decode("latin-1"), max(0, done - known.longest)):
            if at >= done and last[at] < 0:
                before = at - sizes[token]
                if fits(last[before] if before >= 0 else None, token):
                    last[at] = token
        return self

    def cut(self, length: int) -> PrefixTokens:
        """Keep the first `length` bytes only."""
        self.data = self.data[:length]
        del self.last[length:]
        return self

    def tokens(self, length: int | None = None) -> list[int]:
        """The encoding of the first `length` bytes (all unless given)."""
        at, found = len(self.data) if length is None else length, []
        while at:
            found.append(self.last[at - 1])
            at -= self.vocabulary.sizes[found[-1]]
        return found[::-1]


@lru_cache(maxsize=1)
def load_vocabulary(content: str) -> Vocabulary:
    """A vocabulary from a rank file's content: a token in base64 and its rank on each line."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})


def reencoded(vocabulary: Vocabulary, text: str, ids: np.ndarray, start: int, length: int, new: str) -> np.ndarray:
    """The ids of `text` with `length` characters from `start` on replaced by `new`.

    Only what stands between the nearest sure splits around the edit is encoded again.
    """
    end = start + length
    before = max((m.start() for m in _SURE_SPLIT.finditer(text, max(0, start - 256), start)), default=0)
    match = _SURE_SPLIT.search(text, end + 1)
    after = match.start() if match else len(text)
    sizes = np.cumsum([0, *(vocabulary.sizes[i] for i in ids)])
    head = np.searchsorted(sizes, len(text[:before].encode()))
    tail = np.searchsorted(sizes, len(text[:after].encode()))
    return np.concatenate([ids[:head], vocabulary.encode(text[before:start] + new + text[end:after]), ids[tail:]])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))


def token_ids(text: Column, vocabulary: str) -> Column:
    """The ids of a string column as array<int>; a null text counts as empty.

    `vocabulary` is a rank file's content. Names of special tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        known = load_vocabulary(vocabulary)
        return _lists([known.encode(t.as_py() or "") for t in texts])

    # Not to be repeated for every use of the ids.
    return encode.asNondeterministic()(text)


def edited_token_ids(text: Column, ids: Column, start: Column, length: Column, new: Column, vocabulary: str) -> Column:
    """The ids of a text after an edit, made from those before it: from character `start` (0 is the
    first) on, `length` characters give way to `new`. With the text's length as `start` that is an
    append. Nulls count as empty or 0; places beyond the end mean the end."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, ids: pa.Array, starts: pa.Array, lengths: pa.Array, news: pa.Array) -> pa.Array:
        known = load_vocabulary(vocabulary)
        found = []
        for row in zip(texts, ids, starts, lengths, news):
            text, old, start, length, new = (value.as_py() for value in row)
            text = text or ""
            start = min(max(start or 0, 0), len(text))
            length = min(max(length or 0, 0), len(text) - start)
            found.append(reencoded(known, text, np.array(old or [], dtype=np.int32), start, length, new or ""))
        return _lists(found)

    return encode(text, ids, start, length, new)


def token_bytes(ids: Column, vocabulary: str) -> Column:
    """The bytes that an array<int> of ids stands for. Null arrays, nulls and ids that are not in
    the vocabulary stand for nothing."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        vocab = load_vocabulary(vocabulary)
        known = vocab.bytes_of
        table = pa.array([*known, b""], pa.large_binary())
        flat = ids.flatten().fill_null(len(known)).to_numpy()
        flat = np.where((flat >= 0) & (flat < len(known)), flat, len(known))
        sizes = np.array([*vocab.sizes, 0])[flat]
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        rows = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.concatenate([[0], np.cumsum(sizes)])[rows]
        data = table.take(pa.array(flat)).buffers()[2]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), data or pa.py_buffer(b"")]
                                     ).cast(pa.binary())

    return decode(ids)


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and the checksums of its ids and of the bytes they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="ascii") as file:
        vocabulary = file.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", token_ids(F.col("text"), vocabulary).alias("ids"))
    decoded = docs.withColumn("decoded", token_bytes(F.col("ids"), vocabulary))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
