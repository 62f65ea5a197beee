"""Table replace, overwrite, promotion, snapshots and pipeline failure scenarios."""

import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

import fixture_rows
from brasa.plans import incremental, medallion, reports
from brasa.schema import GOLD_COLUMNS
from brasa.session import run_folder
from brasa.sources import tables
from brasa.sources.snapshots import SnapshotTable, UnknownVersionError


@pytest.fixture
def lake(spark):
    return tables.Lakehouse(spark, run_folder(spark, "table-tests"), f"t{uuid.uuid4().hex[:6]}_")


@pytest.fixture(scope="module")
def rows(spark):
    return fixture_rows.detections(spark).cache()


def failing(df):
    """Rows whose evaluation raises, as a write that fails half-way would."""
    return df.withColumn("ano", F.when(F.lit(True), F.raise_error(F.lit("boom"))).cast("int"))


def test_overwrite_replaces_rows(spark, lake, rows):
    target = lake.table("bronze", "t")
    tables.create_or_replace_table(rows, target)
    assert tables.create_or_replace_table(rows.where("ano = 2023"), target).count() == 5


def test_failed_overwrite_keeps_old_rows_and_retry_works(spark, lake, rows):
    target = lake.table("silver", "t")
    tables.overwrite_table(rows, target)
    with pytest.raises(Exception):
        tables.overwrite_table(failing(rows), target)
    assert spark.table(target).count() == 8
    assert tables.overwrite_table(rows.where("ano = 2024"), target).count() == 3


def test_schema_change_rejected_by_overwrite_accepted_by_schema_overwrite(spark, lake, rows):
    target = lake.table("gold", "t")
    tables.overwrite_table(rows, target)
    wider = rows.withColumn("extra", F.lit(1))
    with pytest.raises(tables.SchemaMismatchError):
        tables.overwrite_table(wider, target)
    assert spark.table(target).columns == rows.columns
    assert tables.overwrite_table_schema(wider, target).columns == rows.columns + ["extra"]


def test_schema_overwrite_in_json_keeps_nulls(spark, lake, rows):
    target = lake.table("gold", "g")
    tables.overwrite_table_schema(reports.gold_summary(rows).select(*GOLD_COLUMNS), target, "json")
    back = tables.read_back(spark, target, medallion.GOLD_SCHEMA)
    assert back.count() == 5
    assert back.where(F.col("sigla_uf").isNull() & F.col("bioma").isNull()).count() == 1
    assert back.where(F.col("lat_media").isNull()).count() == 1
    assert tables.table_detail(spark, target).first().format == "json"


def test_promotion_moves_rows_and_refuses_existing_target(spark, lake, rows):
    source = lake.table("bronze", "p")
    target = lake.table("silver", "p2")
    tables.create_or_replace_table(rows, source)
    moved = tables.promote_table(spark, source, target)
    assert moved.count() == 8 and not tables.table_exists(spark, source)
    other = lake.table("bronze", "p3")
    tables.create_or_replace_table(rows, other)
    with pytest.raises(ValueError):
        tables.promote_table(spark, other, target)
    assert spark.table(other).count() == 8 and spark.table(target).count() == 8


def test_table_detail_counts_files_and_bytes(spark, lake, rows):
    target = lake.table("gold", "d")
    tables.create_or_replace_table(rows.repartition(3), target)
    detail = tables.table_detail(spark, target).first()
    files = [p for p in glob.glob(os.path.join(detail.location.replace("file:", ""), "*.parquet"))]
    assert detail.format == "parquet" and detail.num_files == len(files)
    assert detail.size_in_bytes == sum(os.path.getsize(p) for p in files)


def test_snapshots_keep_each_version_with_its_schema(spark, rows):
    snaps = SnapshotTable(spark, os.path.join(run_folder(spark, "snap-test"), "gold"))
    gold = reports.gold_summary(rows).select(*GOLD_COLUMNS)
    assert snaps.load(gold.where("ano = 2023").drop("lat_media", "lon_media")) == 0
    assert snaps.load(gold) == 1
    v0, v1 = snaps.as_of(0), snaps.as_of(1)
    assert (v0.count(), len(v0.columns)) == (2, 5)
    assert (v1.count(), len(v1.columns)) == (5, 7)
    with pytest.raises(UnknownVersionError):
        snaps.as_of(2)
    with pytest.raises(Exception):
        snaps.load(failing(gold))
    assert [r.version for r in snaps.history().collect()] == [1, 0]
    assert snaps.as_of().count() == 5


def test_failed_silver_write_stops_refresh_and_keeps_gold(spark, rows, monkeypatch):
    pipeline = medallion.Medallion.fresh(spark, "refresh-fail-test")
    lines = fixture_rows.landing_lines(spark)
    before = medallion.medallion_refresh(pipeline, lines).collect()
    original = medallion.silver_clean

    def broken(p, bronze, column="dias_sem_chuva"):
        return original(p, failing(bronze), column)

    monkeypatch.setattr(medallion, "silver_clean", broken)
    with pytest.raises(Exception):
        medallion.medallion_refresh(pipeline, lines)
    assert sorted(map(tuple, spark.table(pipeline.gold).collect()), key=str) == sorted(map(tuple, before), key=str)


def test_gold_table_and_history_change_together(spark, rows, monkeypatch):
    pipeline = medallion.Medallion.fresh(spark, "gold-publish-test")
    medallion.gold_load(pipeline, rows)
    first = sorted(map(tuple, spark.table(pipeline.gold).collect()), key=str)

    def fail(*_):
        raise OSError("catalog unreachable")

    with monkeypatch.context() as patch:
        patch.setattr("brasa.sources.snapshots.point_table_at", fail)
        with pytest.raises(OSError):
            medallion.gold_load(pipeline, rows.where("ano = 2024"))
    assert pipeline.gold_snapshots().latest_version() == 0
    assert sorted(map(tuple, spark.table(pipeline.gold).collect()), key=str) == first
    assert medallion.gold_load(pipeline, rows.where("ano = 1999")).isEmpty()
    assert sorted(map(tuple, medallion.gold_rollback(pipeline, 0).collect()), key=str) == first
    assert [r.operation for r in pipeline.gold_snapshots().history().collect()] == ["rollback", "overwrite", "overwrite"]


def test_refresh_twice_gives_the_same_gold_and_reports_counts(spark):
    pipeline = medallion.Medallion.fresh(spark, "refresh-twice-test")
    lines = fixture_rows.landing_lines(spark)
    first = sorted(map(tuple, medallion.medallion_refresh(pipeline, lines).collect()), key=str)
    assert pipeline.metrics == {"sentinel_before": 4, "null_after": 5}
    second = sorted(map(tuple, medallion.medallion_refresh(pipeline, lines).collect()), key=str)
    assert first == second
    assert pipeline.gold_snapshots().latest_version() == 1


def test_header_only_input_gives_empty_tables(spark):
    pipeline = medallion.Medallion.fresh(spark, "empty-test")
    lines = fixture_rows.landing_lines(spark, fixture_rows.CSV_LINES[:1])
    gold = medallion.medallion_refresh(pipeline, lines)
    assert gold.count() == 0 and gold.columns == GOLD_COLUMNS
    assert spark.table(pipeline.bronze).count() == 0
    assert spark.table(pipeline.silver).columns[-1] == "id"


def test_silver_clean_laws(spark, rows):
    pipeline = medallion.Medallion.fresh(spark, "silver-law-test")
    silver = medallion.silver_clean(pipeline, rows)
    assert silver.count() == 8
    assert silver.select("id").distinct().count() == 8 and silver.where("id IS NULL").count() == 0
    again = medallion.silver_clean(medallion.Medallion.fresh(spark, "silver-law-test"), silver.drop("id"))
    assert again.drop("id").exceptAll(silver.drop("id")).count() == 0


def test_gold_json_keeps_nulls(spark, rows, tmp_path):
    out = str(tmp_path / "gold_json")
    medallion.gold_json_export(reports.gold_summary(rows), out)
    records = [json.loads(line) for f in glob.glob(out + "/part-*") for line in open(f, encoding="utf-8")]
    assert len(records) == 5
    assert all(list(r) == GOLD_COLUMNS for r in records)
    assert any(r["sigla_uf"] is None and r["bioma"] is None for r in records)


def test_extract_csv_round_trip(spark, rows, tmp_path):
    out = str(tmp_path / "extract")
    medallion.source_extract_csv(rows, out, n=5)
    files = glob.glob(out + "/part-*.csv")
    assert len(files) == 1
    header = open(files[0], encoding="utf-8").readline().rstrip("\n")
    assert header.startswith(",ano,mes,")
    back = medallion.read_extract_csv(spark, out)
    assert sorted(r._c0 for r in back.collect()) == [0, 1, 2, 3, 4]
    assert back.where("precipitacao IS NULL").count() == 0
    assert back.drop("_c0").exceptAll(rows).count() == 0


def test_incremental_append_loads_each_file_once(spark):
    root = run_folder(spark, "incremental-test")
    bronze = incremental.IncrementalBronze(spark, root)
    one = fixture_rows.landing_lines(spark)
    other = fixture_rows.landing_lines(spark, file_name="landing/b.csv",
                                       landed_at=fixture_rows.LANDED_AT.replace(day=2), first_id=100)
    again = fixture_rows.landing_lines(spark, landed_at=fixture_rows.LANDED_AT.replace(day=3), first_id=200)
    lines = one.unionByName(other).unionByName(again)
    with pytest.raises(RuntimeError):
        bronze.run(lines, fixture_rows.LANDED_AT, fail_before_commit=True)
    assert bronze.table().count() == 0
    bronze.run(lines, fixture_rows.LANDED_AT)
    bronze.run(lines)
    assert bronze.run(lines) == {"files": 0, "run_id": None}
    assert bronze.table().count() == 16
    assert bronze.table().select("file_name", "line_no").distinct().count() == 16


def test_upsert_updates_instead_of_adding(spark):
    silver = incremental.SilverUpsert(spark, run_folder(spark, "upsert-test"))
    lines = fixture_rows.landing_lines(spark)
    from brasa.sources import landing

    rows = landing.typed_with(landing.records(lines, landing.copy_headers(lines)), ["landed_at"])
    first = silver.merge(rows)
    assert first["inserted"] == 7
    changed = rows.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY")).withColumn(
        "potencia_radiativa_fogo", F.lit(99.0))
    second = silver.merge(changed)
    assert second == {"inserted": 0, "updated": 7}
    files = set(silver.table().inputFiles())
    assert silver.merge(changed) == {"inserted": 0, "updated": 0}
    assert set(silver.table().inputFiles()) == files
    # A changed row of one date leaves the files of all others alone.
    one = changed.where("data_hora = '2023-08-03 04:30:00'").withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY"))
    assert silver.merge(one) == {"inserted": 0, "updated": 1}
    left = files - set(spark.read.parquet(silver.path).inputFiles())
    assert left and all("day=2023-08-03" in f for f in left)
    table = silver.table()
    assert table.count() == 7 and table.where("potencia_radiativa_fogo = 99.0").count() == 7


def test_month_reload_leaves_other_months(spark, rows, tmp_path):
    path = str(tmp_path / "silver")
    incremental.build_partitioned_silver(rows, path)
    before = spark.read.parquet(path).where("NOT (ano = 2023 AND mes = 8)").collect()
    reloaded = incremental.reload_month(rows.where("satelite = 'SAT-A'"), path, 2023, 8)
    assert reloaded.count() == 3
    after = spark.read.parquet(path).where("NOT (ano = 2023 AND mes = 8)").collect()
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)
    ids = [r.id for r in spark.read.parquet(path).collect()]
    assert len(ids) == len(set(ids))


def test_arrival_ordered_runs_give_the_same_bronze(spark):
    from helpers import data_dir
    from brasa.plans import landing_reports

    lines = spark.read.parquet(f"{data_dir('sf0.01')}/landing_lines.parquet")
    bronze = incremental.IncrementalBronze(spark, run_folder(spark, "incremental-ordered-test"))
    for cut in incremental.arrival_cutoffs(lines, 3):
        bronze.run(lines, cut, arrival_ordered=True)
    bronze.run(lines, arrival_ordered=True)
    got = bronze.table()
    ref = landing_reports.bronze_rows_job(spark, data_dir("sf0.01"))
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_replaced_and_promoted_tables_keep_their_data_under_a_retired_name(spark, lake, rows):
    target = lake.table("bronze", "keep")
    tables.create_or_replace_table(rows, target)
    tables.create_or_replace_table(rows.where("ano = 2023"), target)
    db = target.split(".")[0].strip("`")
    retired = [t.name for t in spark.catalog.listTables(db) if t.name.startswith("_retired_keep_")]
    assert len(retired) == 1 and spark.table(f"`{db}`.`{retired[0]}`").count() == 8


def test_exports_refuse_to_overwrite_unless_asked(spark, rows, tmp_path):
    out = str(tmp_path / "gold_json")
    gold = reports.gold_summary(rows)
    medallion.gold_json_export(gold, out)
    with pytest.raises(Exception):
        medallion.gold_json_export(gold, out)
    medallion.gold_json_export(gold.where("ano = 2023"), out, replace=True)
    assert spark.read.text(out).count() == 2
