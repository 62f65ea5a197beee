"""Phrase mining against a plain count of all phrases. All texts here are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from brasa.llm import phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_counts(docs, max_words=4):
    counts = Counter()
    for text, lang in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            counts[lang, ()] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(docs, min_count=30, top=2000):
    counts = plain_counts([(t, lang or "und") for t, lang in docs])
    frequent = {k: a for k, a in counts.items() if a >= min_count and len(k[1]) > 1}
    covered = set()
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                if 100 * a >= 80 * counts[lang, words[i:i + n]]:
                    covered.add((lang, words[i:i + n]))
    rows = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [(lang, rank, phrase.decode(), -a, left, right, counts[lang, ()], -score)
            for lang, found in rows.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]


def corpus(seed, size=900):
    rng = random.Random(seed)
    common = ["New York", "New York City", "in the end", "São Paulo é", "a a a a", "x"]
    rare = [f"w{i}" for i in range(60)]
    docs = [(None, "en"), ("", None), (" .,;\n\t ", "en"), ("the end " * 3000, "pt"), ("solo", "fr"), ("no break " * 20_000, "en")]
    for _ in range(size):
        parts = [rng.choice(common) if rng.random() < 0.4 else rng.choice(rare) for _ in range(rng.randint(0, 25))]
        docs.append(("".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\v"]) for p in parts), rng.choice(["en", "pt", None])))
    return docs


def test_collocations_equal_a_plain_count(spark, tmp_path):
    docs = corpus(1)
    spark.createDataFrame([(t, lang, "x") for t, lang in docs], "text string, lang string, place string").repartition(6).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = phrases.mine_collocations_job(spark, str(tmp_path))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(docs))


@pytest.mark.parametrize("bits", [9, 64])
def test_phrases_that_share_a_fingerprint_are_told_apart(spark, bits):
    docs = corpus(2, 200)
    rows = spark.createDataFrame(docs, "text string, lang string")
    got = phrases.frequent_phrases(rows, "lang", min_count=12, fingerprint_bits=bits)
    expected = {}
    for (lang, words), n in Counter(plain_cased(docs)).items():
        if n >= 12:
            expected[lang, " ".join(words), len(words)] = n
    assert {(r.grp, r.phrase, r.words): r.n for r in got.collect()} == expected
    assert got.count() == len(expected)


def plain_cased(docs):
    for text, lang in docs:
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = re.findall("[^ \t]+", piece)
            yield from ((lang, ()) for _ in words)
            yield from ((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))


def test_long_texts_are_read_in_windows(spark, monkeypatch):
    text = "one two three, four five. " * 200
    monkeypatch.setattr(phrases, "WINDOW_BYTES", 64)
    batch = spark.createDataFrame([(text,)], "text string").toArrow().to_batches()[0]
    parts = [t for _, texts in phrases._windows(batch) for t in texts]
    assert len(parts) > 50 and plain_counts([(p.decode(), "en") for p in parts]) == plain_counts([(text, "en")])


def test_nothing_comes_of_nothing(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(phrases.frequent_phrases(empty, "lang")).count() == 0
    assert phrases.frequent_phrases(spark.createDataFrame([("a b", None)], empty.schema), "lang").count() == 0
