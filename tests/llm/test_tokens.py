"""Encoding and decoding against the tiktoken library. All texts here are made up for the tests."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from brasa.llm import tokens


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY), encoding="ascii") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(content):
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, content.splitlines())}
    return tiktoken.Encoding("own", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts(count, seed):
    rng = random.Random(seed)
    signs = ["a", "e", "t", "th", "ing", " ", "  ", "\n", "\t", "'", "'s", "1", "23", ".", "...", "é", "ß", "日本", "한", "🙂", "́",
             " ", "　", "\r\n", "<|endoftext|>", "Ж", "ع", "क्", "\x00", "\x1c", "A", "_", "İ", "​"]
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(count)]


def test_encoding_equals_the_library_s(content, library):
    vocabulary = tokens.load_vocabulary(content)
    letters = random.Random(1)
    unbroken = ["".join(letters.choice("aeiourstlnmé日") for _ in range(n)) for n in (50, 400, 3000)] + ["x" * 2000, " " * 700]
    for text in [*odd_texts(4000, 2), *unbroken]:
        assert vocabulary.encode(text).tolist() == library.encode_ordinary(text), text


def test_every_prefix_is_encoded_exactly(content, library):
    vocabulary = tokens.load_vocabulary(content)
    word = "Überraschungsmomentaufnahmegerätschaftenverwalter日本語の文章".encode()
    prefixes = tokens.PrefixTokens(vocabulary)
    for byte in range(len(word)):
        prefixes.append(word[byte:byte + 1])
    for length in range(len(word) + 1):
        assert prefixes.tokens(length) == library._core_bpe.encode_single_piece(word[:length]) if length else True
    prefixes.cut(12).append(b"gen")
    assert prefixes.tokens() == library._core_bpe.encode_single_piece(word[:12] + b"gen")


def test_edits_and_appends_equal_a_fresh_encoding(content, library):
    vocabulary = tokens.load_vocabulary(content)
    rng = random.Random(3)
    for text, new in zip(odd_texts(3000, 4), odd_texts(3000, 5)):
        text, new = text + " plain words follow it, all the way", new[:8]
        start = rng.choice([0, len(text), rng.randint(0, len(text))])
        length = rng.randint(0, min(6, len(text) - start))
        ids = np.array(library.encode_ordinary(text), dtype=np.int32)
        edited = text[:start] + new + text[start + length:]
        assert tokens.reencoded(vocabulary, text, ids, start, length, new).tolist() == library.encode_ordinary(edited), (text, edited)


def test_documents_come_back_as_they_were(spark, tmp_path, library):
    texts = [None, "", *odd_texts(200, 6), "long text, repeated. " * 20_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, ids string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in tokens.encode_documents_job(spark, str(tmp_path)).collect()}
    for doc_id, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        assert (got[doc_id].n_tokens, got[doc_id].ids_sha256, got[doc_id].decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_columns_take_nulls_and_unknown_ids(spark, content, library):
    rows = spark.createDataFrame([([1, None, -4, 70_000, 2],), (None,), ([],)], "ids array<int>")
    decoded = [bytes(r[0]) for r in rows.select(tokens.token_bytes(F.col("ids"), content)).collect()]
    assert decoded == [library.decode_bytes([1, 2]), b"", b""]
    edits = spark.createDataFrame([("one two", library.encode_ordinary("one two"), 99, None, " three"), (None, None, None, 3, "x"),
                                   ("one two", library.encode_ordinary("one two"), 3, 99, None)],
                                  "text string, ids array<int>, start int, length int, new string")
    found = edits.select(tokens.edited_token_ids(*[F.col(c) for c in edits.columns], content)).collect()
    assert [r[0] for r in found] == [library.encode_ordinary(t) for t in ("one two three", "x", "one")]
    assert rows.limit(0).select(tokens.token_bytes(F.col("ids"), content)).count() == 0
