"""Files withdrawn, quarantined records repaired, and the star schema's keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import fixture_rows
from brasa.plans import corrections, medallion, warehouse
from brasa.plans.reports import detections
from brasa.schema import GOLD_KEYS
from helpers import assert_same_rows, data_dir, spark_frame


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def stored_lines(spark, scale="sf0.001"):
    return spark.read.parquet(data_dir(scale) + "/landing_lines.parquet")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_withdrawn_file_leaves_no_trace(spark, scale):
    lines = stored_lines(spark, scale)
    last = max((r.landed_at, r.file_name) for r in lines.select("landed_at", "file_name").distinct().collect())[1]
    rest = medallion.Medallion.fresh(spark, "withdraw-test")
    expected = medallion.medallion_refresh(rest, lines.where(F.col("file_name") != last))
    assert_same_rows(spark_frame(corrections.withdraw_landed_file_job(spark, data_dir(scale))), spark_frame(expected))


def test_withdrawal_can_be_repeated_after_a_failure(spark, monkeypatch):
    lines = stored_lines(spark)
    pipeline = medallion.Medallion.fresh(spark, "withdraw-test")
    medallion.medallion_refresh(pipeline, lines)
    tables = {name: spark.table(name) for name in (pipeline.bronze, pipeline.quarantine, pipeline.silver)}
    name = spark.table(pipeline.quarantine).select("file_name").first().file_name
    kept = {table: {tuple(r) for r in df.where(F.col("file_name") != name).collect()} for table, df in tables.items()}
    with pytest.raises(LookupError):
        corrections.withdraw_landed_file(pipeline, lines, "never landed")
    monkeypatch.setattr(corrections, "gold_load", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        corrections.withdraw_landed_file(pipeline, lines, name)
    monkeypatch.undo()
    gold = corrections.withdraw_landed_file(pipeline, lines, name)
    # Silver's ids are among the compared columns.
    assert {table: {tuple(r) for r in spark.table(table).collect()} for table in kept} == kept
    assert gold.agg(F.sum("total_focos")).first()[0] == spark.table(pipeline.bronze).count()


def test_quarantined_records_are_repaired(spark):
    header, row = fixture_rows.CSV_LINES[0], "2023,8,2023-08-01 17:00:00,B,PA,15,-4.0,-52.0,S"
    # Made up for the test: records broken in ways that can and cannot be mended.
    lines = [header, f'0,{row},"1,5",0.0,1.0,10.5', f"1,{row},1.0,2.", f"2,{row}", f"3,{row},1.0,0.0,1.0,10.5,9", "4,2023,8",
             f"x5,{row},1.0,word,\"1,2,3\",10.5", f"6,{row},1.0,0.0,1.0,10.5", f'7,{row.replace("-4.0", "north")},1.0,0.0,1.0,10.5',
             f'8,{row.replace("-4.0", chr(34) + "-4,25" + chr(34))},-999.0,0.0,1.0,10.5']
    landed = fixture_rows.landing_lines(spark, lines)
    pipeline = medallion.Medallion.fresh(spark, "repair-test")
    medallion.bronze_ingest(pipeline, landed)
    got = {r.line_no - 2: r for r in corrections.quarantine_repair(pipeline, landed).collect()}
    assert {i: r.status for i, r in got.items()} == {
        0: "loaded", 1: "loaded", 2: "rejected", 3: "rejected", 4: "rejected", 5: "loaded", 7: "rejected", 8: "loaded"}
    assert (got[0].dias_sem_chuva, got[1].dias_sem_chuva, got[1].precipitacao, got[1].satelite) == (1.5, 1.0, None, "S")
    assert (got[5]._c0, got[5].precipitacao, got[5].risco_fogo, got[5].potencia_radiativa_fogo) == (None, None, None, 10.5)
    assert (got[8].latitude, got[8].dias_sem_chuva) == (-4.25, -999.0) and got[3].ano is None and got[7].satelite is None
    bronze = {r.line_no - 2: r for r in spark.table(pipeline.bronze).collect()}
    assert sorted(bronze) == [0, 1, 5, 6, 7, 8] and spark.table(pipeline.bronze).count() == 6
    assert bronze[0].dias_sem_chuva == 1.5 and bronze[7].latitude is None and bronze[7].satelite == "S"
    assert {r.line_no - 2 for r in spark.table(pipeline.quarantine).collect()} == {2, 3, 4, 7}
    corrections.quarantine_repair(pipeline, landed)
    assert {r.line_no - 2: r for r in spark.table(pipeline.bronze).collect()} == bronze


def test_repair_covers_every_quarantined_record(spark):
    lines = stored_lines(spark)
    pipeline = medallion.Medallion.fresh(spark, "repair-test")
    medallion.bronze_ingest(pipeline, lines)
    records = spark.table(pipeline.quarantine).select("file_name", "line_no").distinct()
    repaired = corrections.quarantine_repair_job(spark, data_dir("sf0.001"))
    assert same(repaired.select("file_name", "line_no"), records) and repaired.where("status = 'loaded'").count() > 0


def test_members_keep_their_keys_when_more_rows_come(spark):
    star = warehouse.StarSchema(medallion.Medallion.fresh(spark, "star-test").lake)
    rows = fixture_rows.detections(spark)
    keys = [f"{name}_key" for name in warehouse.DIMENSIONS]
    star.load(rows.where("sigla_uf = 'PA'"))
    first = {tuple(r) for r in star.detections().collect()}
    star.load(rows)
    second = Counter(tuple(r) for r in star.detections().collect())
    assert first <= second.keys() and second.total() == rows.count()
    star.load(rows)
    assert Counter(tuple(r) for r in star.detections().collect()) == second and star.detections().select(*keys).distinct().count() == 7
