"""File readers, small operators, keys, sampling and approximate reports."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

import fixture_rows
from brasa.operators import keys, summary
from brasa.plans import medallion, reports, serving
from brasa.sources import files
from helpers import data_dir


def test_csv_readers_round_trip_the_extract(spark, tmp_path):
    rows = fixture_rows.detections(spark)
    out = str(tmp_path / "extract")
    medallion.source_extract_csv(rows, out, n=10)
    raw = files.csv_scan_raw(spark, out)
    assert raw.count() == 8 and len(raw.columns) == 14
    typed = files.csv_scan_typed(spark, out)
    assert typed.drop("_c0").exceptAll(rows.where("precipitacao IS NOT NULL")).count() == 0
    inferred = files.csv_scan_inferred(spark, out)
    assert dict(inferred.dtypes)["ano"] == "int" and dict(inferred.dtypes)["satelite"] == "string"


def test_small_operators(spark):
    rows = fixture_rows.detections(spark)
    assert summary.preview(rows, 3).count() == 3
    firsts = summary.preview(rows, 2, [F.col("data_hora").desc(), F.col("latitude").asc_nulls_first()]).collect()
    assert firsts[0].data_hora >= firsts[1].data_hora
    assert summary.filter_code_upper(rows, "sigla_uf", "pa").count() == 4
    assert summary.filter_code_upper(rows, "sigla_uf", "").count() == 8
    ordered = summary.sort_desc(rows.groupBy("sigla_uf").count(), "count", ["sigla_uf"]).collect()
    assert [r["count"] for r in ordered] == sorted([r["count"] for r in ordered], reverse=True)


def test_ordered_key_equals_global_row_number_under_any_partitioning(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/fire_spots.parquet")
    order = ["data_hora", "latitude", "longitude"]
    expected = df.withColumn("rn", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])))
    for parts in (1, 7):
        got = keys.ordered_key(df.repartition(parts), order)
        ids = got.select("id").orderBy("id")
        assert [r.id for r in ids.collect()] == list(range(1, df.count() + 1))
        mine = got.select(*order, "id").groupBy(*order).agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
        ref = expected.groupBy(*order).agg(F.min("rn").alias("lo"), F.max("rn").alias("hi"))
        assert mine.exceptAll(ref).count() == 0


def test_consecutive_key_has_no_gaps(spark):
    df = spark.range(0, 1000, numPartitions=7)
    got = sorted(r.k for r in keys.consecutive_key(df, "k").collect())
    assert got == list(range(1000))


def test_stratified_sample_bounds_and_repeatability(spark):
    df = spark.read.parquet(f"{data_dir('sf0.1')}/fire_spots.parquet")
    a = reports.stratified_sample(df, 0.01, seed=11)
    b = reports.stratified_sample(df, 0.01, seed=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(df).count() == 0
    sizes = {r.sigla_uf: r.n for r in df.groupBy("sigla_uf").agg(F.count("*").alias("n")).collect()}
    kept = {r.sigla_uf: r.n for r in a.groupBy("sigla_uf").agg(F.count("*").alias("n")).collect()}
    for state, n in sizes.items():
        k = kept.get(state, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 2, (state, n, k)


def test_approx_quantiles_within_rank_error(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/fire_spots.parquet")
    got = {r.bioma: r for r in reports.approx_frp_quantiles(df).collect()}
    values = {}
    for r in df.where("potencia_radiativa_fogo IS NOT NULL").select("bioma", "potencia_radiativa_fogo").collect():
        values.setdefault(r.bioma, []).append(r.potencia_radiativa_fogo)
    for bioma, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[bioma]
        assert row["values"] == n and row.p50 <= row.p90 <= row.p99
        for p, q in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_error(spark):
    df = spark.read.parquet(f"{data_dir('sf0.1')}/fire_spots.parquet")
    got = {(r.sigla_uf, r.ano): r.municipalities for r in reports.approx_distinct_municipalities(df).collect()}
    exact = {(r.sigla_uf, r.ano): r.m for r in df.groupBy("sigla_uf", "ano").agg(
        F.count_distinct("id_municipio").alias("m")).collect()}
    within5 = 0
    for key, m in exact.items():
        est = got[key]
        if m == 0:
            assert est == 0
            within5 += 1
            continue
        assert abs(est - m) <= 0.15 * m
        within5 += abs(est - m) <= 0.05 * m
    assert within5 >= 0.95 * len(exact)


def test_approx_top_cells_are_the_busiest(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/fire_spots.parquet")
    got = reports.approx_top_cells(df).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    counts = df.where("latitude IS NOT NULL AND longitude IS NOT NULL").groupBy(
        (F.floor(F.col("latitude") * 10) / 10).alias("a"), (F.floor(F.col("longitude") * 10) / 10).alias("b")).count()
    twentieth = sorted([r["count"] for r in counts.collect()], reverse=True)[19]
    exact = {(r.a, r.b): r["count"] for r in counts.collect()}
    for r in got:
        assert exact[(r.cell_lat, r.cell_lon)] == r.detections >= 0.9 * twentieth


def test_cache_prefix_answers_valid_requests(spark):
    gold = reports.gold_summary(spark.read.parquet(f"{data_dir('sf0.01')}/fire_spots.parquet"))
    cache = serving.precompute_top_cache(gold)
    cached = [tuple(r)[3:] for r in cache.where("uf_filter = 'PA' AND year_filter = 2020").orderBy("pos").limit(7).collect()]
    direct = [tuple(r)[1:] for r in serving.top_hotspots(gold, "pa", 2020, 7).orderBy("pos").collect()]
    assert cached == direct


def test_running_total_equals_a_plain_cumulative_sum(spark):
    # Made-up counts with repeated keys and NULL groups.
    rows = [(None if i % 17 == 0 else f"g{i % 3}", (i * 7) % 11, (i * 5) % 4) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, n long").repartition(5)
    got = keys.running_total(df, [F.col("g").asc_nulls_first(), F.col("v").asc()], "n", "upto", num_partitions=6)
    out = sorted(((r.g is not None, r.g or "", r.v, r.upto) for r in got.collect()))
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    # Rows tied on (g, v) may take their running sums in any order; compare per tie group.
    expected, total = {}, 0
    for g, v, n in ordered:
        total += n
        expected.setdefault((g is not None, g or "", v), []).append(total)
    groups = {}
    for key0, key1, v, upto in out:
        groups.setdefault((key0, key1, v), []).append(upto)
    assert {k: max(x) for k, x in groups.items()} == {k: max(x) for k, x in expected.items()}
    assert {k: len(x) for k, x in groups.items()} == {k: len(x) for k, x in expected.items()}
