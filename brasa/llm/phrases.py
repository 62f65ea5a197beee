"""Phrases whose words go together more often than apart.

Rabin-Karp fingerprints: prefix sums of a polynomial over a text's bytes give every word's
fingerprint at once, and a polynomial over those the fingerprint of every phrase. Tasks count
fingerprints in pieces of text; the shuffle adds the counts up and keeps a document in which each can
be found. Only frequent phrases are then read from their documents and become text. A second
fingerprint shows where different phrases were counted as one; those few are counted again as text.

Longer phrases are only counted where the two phrases that make them up, less a word at either end,
are frequent. A table of bits of fixed size says so; what it lets through in error is merely counted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.rows import addressed
from brasa.session import materialize, read_table

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
#: Fingerprint bits that address the table of frequent phrases: 2**27 bits are 16 MB.
FILTER_BITS = 27
#: Text is worked on in windows of about this many bytes.
WINDOW_BYTES = 1 << 20

#: Signs and line breaks end a phrase; spaces and tabs part its words.
_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_OTHER, _SPACE, _END = 0, 1, 2
_KINDS = np.array([_END if _BREAK.match(bytes([b])) else _SPACE if b in b" \t" else _OTHER for b in range(256)], dtype=np.uint8)
_COUNTS = "fp bigint, n bigint, checks bigint, place bigint"
_CHECK_BITS = 31
#: Fingerprints shared by different phrases are rare; so many are counted again in one pass.
_MIXED_AT_ONCE = 1000


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z and all other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class _Polynomial:
    """Fingerprints of byte strings as values of a polynomial at an odd point, modulo 2**64."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self.letters = random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.base, self.step, *self.lengths = (int(v) | 5 for v in random.integers(1 << 60, 1 << 63, 2 + MAX_WORDS * 4))
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            def powers(base: int) -> np.ndarray:
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                return np.cumprod(factors)
            self.powers, self.inverses = powers(self.base), powers(pow(self.base, -1, 1 << 64))

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The fingerprints of data[start:end], from sums over all prefixes."""
        self._grow(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.letters[data] * self.powers[:len(data)])])
        return _mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def _mixed(values: np.ndarray) -> np.ndarray:
    """The same number of different values, with every bit depending on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _polynomials(seed: int) -> tuple[_Polynomial, _Polynomial]:
    return _Polynomial(seed), _Polynomial(seed + 1_000_003)


class _Phrases:
    """All phrases of some texts, by length: fingerprints, checks and where they stand.

    `groups` are numbers that tell the texts' groups apart; equal phrases of two groups differ.
    """

    def __init__(self, texts: list[bytes], groups: np.ndarray, seed: int, bits: int):
        joined = b"\n".join(texts)
        self.data = np.frombuffer(joined, dtype=np.uint8)
        kinds = _KINDS[self.data]
        inside = np.concatenate([[False], kinds == _OTHER, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.concatenate([[0], np.cumsum(kinds == _END)])[self.starts]
        firsts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        self.row = np.searchsorted(firsts, self.starts, side="right") - 1
        self.keep = np.uint64(64 - bits)
        self.polynomials = _polynomials(seed)
        self.found = [p.words(self.data, self.starts, self.ends) for p in self.polynomials]
        self.groups = groups.view(np.uint64)[self.row]

    def of_length(self, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, fingerprint, check) of the phrases of so many words; 0 words stand at each word."""
        count = max(len(self.starts) - max(words - 1, 0), 0)
        prints = []
        for polynomial, values in zip(self.polynomials, self.found):
            value = self.groups[:count] + np.uint64(polynomial.lengths[words])
            for i in range(words):
                value = value * np.uint64(polynomial.step) + values[i:i + count]
            prints.append(_mixed(value))
        whole = np.flatnonzero(self.piece[:count] == self.piece[max(words - 1, 0):][:count])
        # Tests narrow the fingerprints to see different phrases meet.
        return whole, (prints[0] >> self.keep << self.keep)[whole], (prints[1] >> np.uint64(64 - _CHECK_BITS))[whole]

    def text(self, first: int, words: int) -> bytes:
        return b" ".join(self.data[self.starts[i]:self.ends[i]].tobytes() for i in range(first, first + words))


def _windows(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[bytes]]]:
    """The batch's rows and texts, a few at a time; long texts in several parts, cut where phrases end."""
    rows, texts, size = [], [], 0
    for row, text in enumerate(batch.column("text")):
        text = text.as_buffer().to_pybytes() if text.is_valid else b""
        while text:
            cut = _BREAK.search(text, WINDOW_BYTES) if len(text) > WINDOW_BYTES else None
            part, text = (text[:cut.start()], text[cut.end():]) if cut else (text, b"")
            rows.append(row)
            texts.append(part)
            size += len(part)
            if size >= WINDOW_BYTES:
                yield rows, texts
                rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def _has(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether the table of bits knows each fingerprint."""
    at = prints >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bits_of(prints: DataFrame) -> np.ndarray:
    """A table of bits with one set for each fingerprint; at most 16 MB, whatever their number."""
    at = F.shiftrightunsigned("fp", 64 - FILTER_BITS)
    words = prints.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fp, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table.view(np.uint64)


def _counter(lengths: list[int], known, seed: int, bits: int) -> Callable:
    """Counts of the phrases of these lengths, where both shorter phrases in them are `known`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, places = batch.column("grp_hash").to_numpy(), batch.column("place").to_numpy()
            for rows, texts in _windows(batch):
                phrases = _Phrases(texts, groups[rows], seed, bits)
                where = places[rows][phrases.row]
                for length in lengths:
                    first, prints, checks = phrases.of_length(length)
                    if known is not None:
                        shorter = np.zeros(len(phrases.starts) + 1, dtype=bool)
                        at, found, _ = phrases.of_length(length - 1)
                        shorter[at] = _has(known.value, found)
                        kept = shorter[first] & shorter[first + 1]
                        first, prints, checks = first[kept], prints[kept], checks[kept]
                    if not len(prints):
                        continue
                    order = np.argsort(prints, kind="stable")
                    ordered = prints[order]
                    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ordered[starts].view(np.int64)), pa.array(np.diff(np.append(starts, len(ordered)))),
                        pa.array(np.add.reduceat(checks[order].astype(np.int64), starts)), pa.array(where[first[order[starts]]])],
                        ["fp", "n", "checks", "place"])

    return count


def _reader(max_words: int, seed: int, bits: int, counted: bool) -> Callable:
    """Phrases as text: (fp, check, words, phrase, grp, n).

    Of each document those whose fingerprints are in its `wanted`, once each unless `counted`.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, groups = batch.column("grp_hash").to_numpy(), batch.column("grp")
            for row in range(batch.num_rows):
                wanted = np.sort(batch.column("wanted")[row].values.to_numpy(zero_copy_only=False).view(np.uint64))
                found: dict[tuple, int] = {}
                for _, texts in _windows(batch.slice(row, 1)):
                    phrases = _Phrases(texts, np.full(len(texts), hashes[row]), seed, bits)
                    for length in range(max_words + 1):
                        first, prints, checks = phrases.of_length(length)
                        hits = np.flatnonzero(np.isin(prints, wanted))
                        if not counted:
                            hits = hits[np.unique(prints[hits], return_index=True)[1]]
                        for i in hits:
                            key = (int(prints[i].view(np.int64)), int(checks[i]), length, phrases.text(first[i], length).decode())
                            found[key] = found.get(key, 0) + 1
                if found:
                    prints, checks, lengths, texts = zip(*found)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(prints, pa.int64()), pa.array(checks, pa.int64()), pa.array(lengths, pa.int32()),
                        pa.array(texts, pa.string()), pa.array([groups[row].as_py()] * len(found), pa.string()),
                        pa.array(found.values(), pa.int64())], ["fp", "check", "words", "phrase", "grp", "n"])

    return read


def frequent_phrases(docs: DataFrame, group: str, text: str = "text", max_words: int = MAX_WORDS,
                     min_count: int = MIN_COUNT, seed: int = 1, fingerprint_bits: int = 64) -> DataFrame:
    """Phrases of up to `max_words` words with at least `min_count` occurrences in their group.

    Returns (grp, phrase, words, n), with single spaces in `phrase`. The empty phrase, of 0 words,
    counts the group's words. Letters are taken as they are. Null texts hold no phrases; a null
    group is a group of its own. Occurrences may overlap; phrases don't reach over signs and lines.
    """
    rows, (file, row) = addressed(docs, "phrases")
    corpus = rows.select(F.col(text).alias("text"), F.col(group).cast("string").alias("grp"),
                         F.xxhash64(F.col(group).cast("string"), F.col(group).isNull()).alias("grp_hash"),
                         F.xxhash64(file, row).alias("place"))
    context, known, levels = docs.sparkSession.sparkContext, None, []
    for lengths in [[0, 1], *([n] for n in range(2, max_words + 1))]:
        counted = corpus.select("text", "grp_hash", "place").mapInArrow(_counter(lengths, known, seed, fingerprint_bits), _COUNTS)
        level = materialize(counted.groupBy("fp").agg(
            F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.min("place").alias("place")).where(F.col("n") >= min_count), "phrases")
        levels.append(level)
        if level.isEmpty():
            break
        known = context.broadcast(_bits_of(level))
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.unionByName(level)
    wanted = frequent.groupBy("place").agg(F.collect_list("fp").alias("wanted"))
    schema = "fp bigint, check bigint, words int, phrase string, grp string, n bigint"
    read = corpus.join(wanted, "place").select("text", "grp", "grp_hash", "wanted").mapInArrow(
        _reader(max_words, seed, fingerprint_bits, False), schema).drop("n")
    found = materialize(frequent.join(read, "fp"), "phrases")
    mixed = found.where(F.col("check") * F.col("n") != F.col("checks")).select("fp").distinct()
    result = found.select("fp", "grp", "phrase", "words", "n")
    prints = [r.fp for r in mixed.take(_MIXED_AT_ONCE)]
    while prints:
        # Different phrases shared these fingerprints: count them by their text.
        again = corpus.withColumn("wanted", F.lit(prints).cast("array<bigint>")).select("text", "grp", "grp_hash", "wanted").mapInArrow(
            _reader(max_words, seed, fingerprint_bits, True), schema)
        exact = again.groupBy("fp", "grp", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        done = F.lit(prints).cast("array<bigint>")
        result = materialize(result.where(~F.array_contains(done, F.col("fp"))).unionByName(exact), "phrases")
        mixed = mixed.where(~F.array_contains(done, F.col("fp")))
        prints = [r.fp for r in mixed.take(_MIXED_AT_ONCE)]
    return result.select("grp", "phrase", "words", "n").distinct()


def collocations(phrases: DataFrame, top: int = TOP, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The phrases of each group whose words go together most: (grp, rank, phrase, a, l, r, n, score).

    `phrases` comes from `frequent_phrases`. A phrase of `a` occurrences is cut in two where the
    parts, of `l` and `r` occurrences, go together least; its score is 2,000,000 a / (l + r), rounded
    down. Phrases that mostly stand in one longer phrase are left out.
    """
    split = phrases.withColumn("parts", F.split("phrase", " "))
    longer = split.where("words > 1")
    total = phrases.where("words = 0").select(F.col("grp").alias("of"), F.col("n").alias("total"))

    def part(begin: Column, length: Column) -> Column:
        return F.array_join(F.slice("parts", begin, length), " ")

    counts = phrases.where("words > 0").select(F.col("grp").alias("of"), F.col("phrase").alias("part"), F.col("n").alias("times"))

    def with_count(rows: DataFrame, name: str, times: str) -> DataFrame:
        known = counts.select("of", F.col("part").alias(name), F.col("times").alias(times))
        return rows.join(known, F.col("grp").eqNullSafe(F.col("of")) & (rows[name] == known[name])).drop("of", name)

    cuts = longer.select("grp", "phrase", "parts", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("grp", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"),
                       part(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    cuts = with_count(with_count(cuts, "head", "l"), "tail", "r")
    score = F.expr("cast(a as decimal(25, 0)) * 2000000 div (cast(l as decimal(25, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("grp", "phrase", "a").agg(lowest.alias("cut")).select("grp", "phrase", "a", "cut.l", "cut.r", "cut.score")
    inner = longer.where("words > 2").select(
        "grp", "parts", "words", "n", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
    inner = inner.select("grp", "parts", "n", "length", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("begin"))
    around = inner.groupBy(F.col("grp").alias("of"), part(F.col("begin"), F.col("length")).alias("inner")).agg(F.max("n").alias("around"))
    kept = scored.join(around, F.col("grp").eqNullSafe(F.col("of")) & (F.col("phrase") == F.col("inner")), "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(25, 0)") * 100 < F.col("a").cast("decimal(25, 0)") * covered_percent))
    # Ranked within parts of a group first, so that no task sorts a whole group.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = kept.withColumn("part", F.pmod(F.hash("phrase"), F.lit(64))).withColumn(
        "place", F.row_number().over(Window.partitionBy("grp", "part").orderBy(*order))).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.drop("of").join(total, F.col("grp").eqNullSafe(F.col("of"))).select(
        "grp", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def mine_collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language in the stored documents; documents without one count as `und`."""
    docs = read_table(spark, data_dir, "documents").select(
        lower_ascii(F.col("text")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    found = materialize(frequent_phrases(docs, "lang"), "phrases")
    return collocations(found).withColumnRenamed("grp", "lang")
