"""The text operators against plain Python models. All texts and pages here are made up for the tests."""

import base64
import gzip
import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from brasa.llm import editprint, extraction, packing, shards, simhash, sources, toxicity, vectors, warc

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, copies string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


def odd_documents(spark, path):
    """Nulls, empty and repeated texts, a long one, repeated keys, and columns named like results."""
    rng = random.Random(4)
    base = words(rng, 80)
    texts = [None, "", "one", base, base, base + " more", words(rng, 5000), "\n\n", "a b c d\na b c d", "  tab\tand  space "]
    rows = [(i if i != 4 else 3, t, "en", None if i % 4 == 0 else f"s{i % 4}", None, "x", "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def components(nodes, links):
    low = {n: n for n in nodes}
    def find(n):
        while low[n] != n:
            n = low[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        low[b] = a
    return {n: find(n) for n in nodes}


def plain_simhash(text, size=4):
    found = (text or "").lower().split()
    grams = [" ".join(found[i:i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = {i: words(rng, rng.choice([0, 3, 60, 300])) for i in range(60)}
    for i in range(60, 140):
        found = texts[i % 60].split()
        if found and i % 3:
            found[rng.randrange(len(found))] = "changed"
        texts[i] = " ".join(found)
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_near_duplicates_job(spark, str(tmp_path)).collect()}
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = components(prints, links)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}


def test_large_buckets_are_joined_tile_by_tile(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    near = {centre ^ sum(1 << b for b in rng.sample(range(60), rng.randint(0, 3))) for _ in range(200)}
    values = sorted(near | {rng.getrandbits(63) for _ in range(50)})
    table = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    got = {r.fingerprint: r.component for r in simhash.fingerprint_groups(table, 4, tile_rows=16).collect()}
    links = [(a, b) for a, b in itertools.combinations(values, 2) if (a ^ b).bit_count() <= 4]
    assert {v: got.get(v, v) for v in values} == components(values, links)


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    data = [(i, (centres[i % 6] + rng.normal(scale=0.18, size=16)).tolist(), i % 2) for i in range(150)]
    data += [(150 + i, data[i][1], data[i][2]) for i in range(20)]
    data += [(170, None, 1), (171, [0.0] * 16, 1), (172, [float("nan")] * 16, 0), (173, data[0][1], None), (174, [1.0, None], 0)]
    table = spark.createDataFrame(data, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.embedding_groups(table, tile_rows=20).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in data[:170]}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if data[a][2] == data[b][2] and unit[a] @ unit[b] >= 0.93]
    groups = components(range(175), links)
    assert got == {i: (sum(i in link for link in links), groups[i]) for i in range(175)}
    assert len(links) > 100


def test_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 200)) for i in range(3000)] + [(3000, "tiny", 7)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    first, again = (
        {r.doc_id: r for r in sources.mix_sources(t, ["doc_id"], ["doc_id", "size"], leaf_rows=50).collect()}
        for t in (table, table.repartition(7)))
    assert {k: r.copies for k, r in first.items()} == {k: r.copies for k, r in again.items()}
    assert set(first) == {r[0] for r in rows} and max(r.copies for r in first.values()) <= 3
    by_source = {s: [first[i] for i, source, _ in rows if source == s] for s in ("a", "b", "c", None)}
    for found in by_source.values():
        assert abs(sum(r.copies * r.size for r in found) - found[0].target) <= 200
    assert first[3000].target == 21
    weights = [by_source[s][0].target for s in ("a", "b", "c")]
    assert weights[0] == pytest.approx(2.5 * weights[1]) == pytest.approx(5 * weights[2])


def test_shards_move_only_into_the_new_one(spark):
    table = spark.range(4000).select(F.col("id").alias("doc_id"))
    got = shards.assign_shards(table, "doc_id", [1.0, 2.0, 1.0]).collect()
    counts = [sum(r.shard == s for r in got) for s in range(3)]
    assert counts[1] == pytest.approx(2000, rel=0.1) and sum(counts) == 4000
    for s in range(3):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(counts[s]))
    grown = {r.doc_id: r.shard for r in shards.assign_shards(table, "doc_id", [1.0, 2.0, 1.0, 1.0]).collect()}
    assert all(r.grown_shard in (r.shard, 3) and r.grown_shard == grown[r.doc_id] for r in got)
    assert 600 < sum(r.grown_shard == 3 for r in got) < 1000


def test_order_minhash_notices_order_and_edits(spark):
    rng = random.Random(6)
    text = words(rng, 400).split()
    rows = [(0, " ".join(text), " ".join(text)), (1, " ".join(text), " ".join(text[:390])), (2, " ".join(text), words(rng, 400)),
            (3, " ".join(text), " ".join(text[200:] + text[:200])), (4, None, ""), (5, "x " * 500, "x " * 499)]
    table = spark.createDataFrame(rows, "id int, a string, b string")
    prints = editprint.add_fingerprints(table, {"a": "fa", "b": "fb"})
    near = {r.id: r.near for r in prints.select("id", editprint.likeness(F.col("fa"), F.col("fb")).alias("near")).collect()}
    assert near[0] == near[4] == 1 and near[2] == 0 and near[1] > 0.75 and near[5] > 0.75
    assert near[3] < near[1]


def test_likeness_of_short_and_unspaced_texts(spark):
    rng = random.Random(11)
    short = [words(rng, n) for n in (4, 6, 8, 10) for _ in range(10)]
    unspaced = ["".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(80)) for _ in range(10)]
    pairs = [(t, t[:len(t) - len(t) // 4] + "z" * (len(t) // 4)) for t in short + unspaced]
    prints = editprint.add_fingerprints(spark.createDataFrame(pairs, "a string, b string"), {"a": "fa", "b": "fb"})
    near = [r[0] for r in prints.select(editprint.likeness(F.col("fa"), F.col("fb"))).collect()]
    kept = [(len(t) - len(t) // 4 - 4, len(t)) for t, _ in pairs]
    assert min(near) > 0 and abs(np.mean(near) - np.mean([(k / (2 * n - k)) ** 2 for k, n in kept])) < 0.05


def test_texts_borrow_their_end_from_the_next_document(spark, tmp_path):
    docs = odd_documents(spark, str(tmp_path / "documents.parquet"))
    got = editprint.edit_fingerprints_job(spark, str(tmp_path)).collect()
    assert len(got) == docs.count()
    row = next(r for r in got if r.doc_id == 2)
    following = min(r.text for r in docs.where("doc_id = 3").collect())
    assert row.edited_sha256 == hashlib.sha256(("one"[:3 - 0] + following[:0]).encode()).hexdigest()
    text, after = (docs.where(F.col("doc_id") == i).first().text for i in (5, 6))
    borrowed = len(text) // 4
    row = next(r for r in got if r.doc_id == 5)
    assert borrowed > 10 and row.edited_sha256 == hashlib.sha256((text[:len(text) - borrowed] + after[:borrowed]).encode()).hexdigest()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def test_packed_ids_are_the_tokenizer_s(spark, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    texts = ["", None, "Hello  world\n\n it's 42!  ", " \t x  y", "<|endoftext|> été", "word " * 3000, "'s 'S 're\r\n\r\nok   "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = packing.pack(table, ["doc_id"], vocabulary).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        mine = [r for r in rows if r.doc_id == i]
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in mine]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 and r.doc_tokens == len(ids) for r in mine)
        assert [r.start for r in mine] == [0, *itertools.accumulate(r.length for r in mine)][:-1]
    assert len({r.sequence_id for r in rows}) == len(rows)


def warc_record(name, payload):
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_salvage_recovers_records_around_damage(pack):
    members = [pack(warc_record(f"r{i}", os.urandom(300) + b"WARC/1.1\r\n")) for i in range(5)]
    broken = bytearray(members[2])
    broken[len(broken) // 2] ^= 0xFF  # deliberate damage
    data = b"".join(members[:2]) + bytes(broken) + b"junk" + b"".join(members[3:])
    found = list(warc.salvage(data))
    names = [item.headers["warc-record-id"] for _, _, item in found if isinstance(item, warc.Record)]
    assert names == ["<urn:r0>", "<urn:r1>", "<urn:r3>", "<urn:r4>"]
    gaps = [(a, b) for a, b, item in found if isinstance(item, warc.Gap)]
    start = len(members[0]) + len(members[1])
    assert gaps == [(start, start + len(broken) + 4)]
    assert list(warc.salvage(b"")) == []


def test_warc_round_trip_keeps_each_payload_once(spark, tmp_path):
    pages = [(5, "http://a/ b\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (9, "u", "WARC/1.1\r\n\r\n")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.warc_round_trip_job(spark, str(tmp_path)).collect()}
    assert got == {2: (9, "response", None), 5: (9, "revisit", 2), 3: (0, "response", None), 4: (0, "revisit", 3), 9: (12, "response", None)}


def test_main_text_leaves_boilerplate_out():
    page = ("<html><head><title>t</title></head><body><header>top</header><nav><a>menu</a></nav><div class='cookie-notice'>ok?</div>"
            "<article><h1>Title &amp; more</h1><p>Some <b>bo</b>ld text<script>var t='</p>'</script> here.<div class=\"ad\">buy</div>"
            "<p>Last&nbsp;words</article><section id=comments>first!</section><footer>&copy;</footer></body></html>")
    weights = {"word": 0.8, "other": -0.001, "article": -8.0, "/article": -8.0}
    assert extraction.main_text(page, weights) == "Title & more Some bold text here. Last words"
    assert extraction.main_text("", weights) == extraction.main_text("<p", weights) == ""


@pytest.mark.parametrize("page, text", [
    ("<body><div class='has-sidebar'><div class=sidebar>links</div><article>All of it</article></div>", "All of it"),
    ("<body><form id=all><input><main><p>All <button>go</button>of it</main></form>", "All of it"),
    ("<article><p class=notice>note<p>All<p>of it</article>", "All of it"),
    ("<article><p>All</p><div class=ad>buy<p>of it</p></article>", "All of it"),
    ("<article>All of it</article><div id=comments><article class=comment>first!</article></div>", "All of it"),
])
def test_marked_elements_leave_the_article_whole(page, text):
    shown = " ".join(p.text if p.text else " " for p in extraction.pieces(page))
    assert " ".join(shown.split()) == text


def test_toxicity_holds_out(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, words(rng, 50) + (f" you {rng.choice(['idiot', 'm0ron', 'zzgrub' + rng.choice('abc')])} " * 2 if i % 5 == 0 else ""), int(i % 5 == 0))
            for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    table.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    table.select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    got = [r for r in toxicity.toxicity_scores_job(spark, str(tmp_path)).collect() if r.held_out]
    assert sum(r.predicted == int(r.doc_id % 5 == 0) for r in got) >= 0.97 * len(got) > 200


def test_letters_that_change_length_in_lower_case_shift_nothing():
    page = "<article><p>" + "İ" * 40 + " stands <SCRIPT>hidden</SCRIPT> before the rest of it</p></article>"
    texts = [p.text for p in extraction.pieces(page) if p.text]
    assert texts == ["İ" * 40 + " stands ", " before the rest of it"]


def test_near_duplicates_stage_takes_a_column_named_row_key(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "x"), (2, "a b c d e", "y"), (3, "other words are here", "z")], "row_key int, text string, file string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == 2


def test_record_dates_are_in_utc(spark, tmp_path):
    import datetime

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        warc.write_warc(spark.createDataFrame([(1, "u", "x")], "id int, url string, html string"), str(tmp_path / "w"), "id", "url", "html")
        date = warc.read_warc(spark, str(tmp_path / "w")).select(F.element_at("headers", "warc-date")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    age = datetime.datetime.now(datetime.timezone.utc) - datetime.datetime.fromisoformat(date)
    assert abs(age.total_seconds()) < 600


def test_records_before_the_damage_in_a_gzip_member_are_kept():
    # Deliberately corrupted for the test: many records in one member, bytes overwritten in its middle.
    rng = random.Random(12)
    record = lambda i, body: (f"WARC/1.1\r\nWARC-Record-ID: {i}\r\nWARC-Type: resource\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n").encode()
    whole = b"".join(record(i, words(rng, 400)) for i in range(200))
    packed = bytearray(gzip.compress(whole))
    middle = len(packed) // 2
    packed[middle:middle + 40] = bytes(40)
    found = list(warc.salvage(bytes(packed) + gzip.compress(record("last", "x"))))
    kept = [item.headers["warc-record-id"] for _, _, item in found if isinstance(item, warc.Record)]
    assert kept[:90] == [str(i) for i in range(90)] and kept[-1] == "last"
    assert any(isinstance(item, warc.Gap) for _, _, item in found)
