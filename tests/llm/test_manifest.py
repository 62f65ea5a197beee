"""The dataset manifest against a plain Python tree. All rows here are made up for the tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from brasa.llm import manifest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    values = [doc_id, source, lang, n_chars, text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def reduce_level(nodes, run):
    """One level up: nodes are (digest, members below), members are (row, siblings so far)."""
    out = []
    for i in range(0, len(nodes), run):
        part = nodes[i:i + run]
        members = [(row, [*found, ([d for d, _ in part[:k]], [d for d, _ in part[k + 1:]])])
                   for k, (_, below) in enumerate(part) for row, found in below]
        out.append((sha("".join(d for d, _ in part)), members))
    return out


def plain_tree(rows, run=16):
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append(row)
    tops, subroots = [], {}
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        nodes = [(leaf_of(*r), [(r, [])]) for r in sorted(groups[source], key=lambda r: r[0])]
        while len(nodes) > 1:
            nodes = reduce_level(nodes, run)
        subroots[source] = nodes[0][0]
        tops.append(nodes[0])
    while len(tops) > 1:
        tops = reduce_level(tops, run)
    return subroots, tops[0][0], {row[0]: steps for row, steps in tops[0][1]}


@pytest.mark.parametrize("sizes", [
    {"one": 1}, {"one": 7}, {None: 1, "": 1, "b": 17, "hot": 300, "é": 16, "Z": 33}, {f"s{i:03}": 1 + i % 3 for i in range(40)}])
def test_documents_are_proven_as_by_a_plain_tree(spark, tmp_path, sizes):
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for i in range(size):
            doc_id += 7
            text = None if i % 11 == 5 else "" if i % 11 == 6 else f"Text Ünder {i % 4} " * (3000 if i == 3 else 1)
            rows.append(((doc_id * 37) % 100_003, text, None if i % 5 == 0 else "pt", source, None if i % 3 == 0 else i))
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in manifest.verify_documents_job(spark, str(tmp_path)).collect()}
    subroots, root, steps = plain_tree(rows)
    assert len(got) == len(rows)
    for row in rows:
        found = got[row[0]]
        assert (found.leaf, found.subroot, found.root) == (leaf_of(*row), subroots[row[3]], root)
        assert found.proof_sha256 == sha("".join("".join(before + after) for before, after in steps[row[0]]))
        changed = zlib.crc32(str(row[0]).encode()) % 5 == 0
        text = row[1].translate({c: c + 32 for c in range(65, 91)}) if changed and row[1] else row[1]
        digest = leaf_of(row[0], text, *row[2:])
        for before, after in steps[row[0]]:
            digest = sha("".join([*before, digest, *after]))
        assert (found.folded_root, found.verified) == (digest, text == row[1])


def test_repeated_rows_null_keys_and_clashing_names(spark):
    rows = spark.createDataFrame([(None, "a", "x", 1), (None, "a", "x", 1), (3, "a", "y", 2), (3, None, None, None)],
                                 "key bigint, grp string, root string, tree bigint")
    rows = rows.withColumn("digest", manifest.record_digest(F.col("key"), F.col("grp"), F.col("tree")))
    got = manifest.dataset_manifest(rows, "grp", ["key"], "digest")
    assert got.columns == ["key", "grp", "tree", "digest", "subroot", "root", "proof"]
    checked = got.withColumn("found", manifest.folded_root(F.col("digest"), F.col("proof"))).collect()
    assert len(checked) == 4 and {r.found for r in checked} == {r.root for r in checked} and len({r.root for r in checked}) == 1
    assert manifest.dataset_manifest(rows.limit(0), "grp", ["key"], "digest").count() == 0


def test_values_cannot_move_between_columns(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("abc", None), ("abc", "-"), (None, "abc")], "a string, b string")
    assert rows.select(manifest.record_digest(F.col("a"), F.col("b")).alias("d")).distinct().count() == 5
