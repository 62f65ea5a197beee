"""CSV files into bronze, gold versions, serving responses, and stream copies that arrive in parts."""

import csv
import datetime
import json
import random

import pytest
from pyspark.sql import functions as F

from brasa.functions.parsing import csv_fields
from brasa.plans import incremental, medallion, serving
from brasa.schema import DETECTION_COLUMNS
from brasa.sources import files
from helpers import data_dir


def test_csv_files_load_and_malformed_records_are_set_aside(spark, tmp_path):
    # Made up for the test: a quoted line break, a word in a number, and two wrong field counts.
    good = '0,2020,x,2020-01-02 03:04:05,B,PA,1,1.5,2.5,"s ""q"", \n z",1.0,,-999.0,3.5'
    (tmp_path / "a.csv").write_text("\n".join(["," + ",".join(DETECTION_COLUMNS), good, "1,2020,1", good.replace("\n", "") + ",9"]) + "\n")
    pipeline = medallion.Medallion.fresh(spark, "csv_files_test")
    (row,) = medallion.csv_to_bronze(pipeline, str(tmp_path)).collect()
    assert (row._c0, row.ano, row.mes, row.satelite, row.precipitacao, row.risco_fogo) == (0, 2020, None, 's "q", \n z', None, -999.0)
    assert {r.line[:8] for r in spark.table(pipeline.quarantine).collect()} == {"1,2020,1", "0,2020,x"}


def test_csv_columns_follow_each_file_s_header(spark, tmp_path):
    # Made up for the test: headers with columns swapped, without the index, incomplete, and with a byte order mark.
    swapped = ["mes", "ano", *DETECTION_COLUMNS[2:]]
    row = "2020-01-02T03:04:05,B,PA,7,1.5,2.5,S,,,,"
    (tmp_path / "plain.csv").write_text(f"{','.join(DETECTION_COLUMNS)}\n2020,1,{row}\n")
    (tmp_path / "swapped.csv").write_text(f"\ufeff,{','.join(swapped)}\r\n5,2,2021,{row}\r\n\r\n")
    (tmp_path / "few.csv").write_text("satelite,ano\nX,2022\nY\n")
    (tmp_path / "empty.csv").write_text("")
    pipeline = medallion.Medallion.fresh(spark, "csv_headers_test")
    got = medallion.csv_to_bronze(pipeline, str(tmp_path))
    assert {(r._c0, r.ano, r.mes, r.id_municipio, r.satelite) for r in got.collect()} == {
        (None, 2020, 1, 7, "S"), (5, 2021, 2, 7, "S"), (None, 2022, None, None, "X")}
    assert [r.line for r in spark.table(pipeline.quarantine).collect()] == ["Y"]
    headers = {r.file_name.rsplit("/", 1)[-1]: (r.missing, r.unknown) for r in spark.table(pipeline.headers).collect()}
    few = [c for c in DETECTION_COLUMNS if c not in ("satelite", "ano")]
    assert headers == {"plain.csv": ([], []), "swapped.csv": ([], []), "few.csv": (few, [])}


@pytest.mark.parametrize("stray", [False, True])
def test_one_large_csv_file_is_read_by_many_tasks(spark, tmp_path, stray):
    # Made up for the test: fields with quotes, commas and many line breaks, longer than a task's part of the file.
    rng = random.Random(8)
    rows = [["id", "text"]] + [[str(i), "".join(rng.choice(['a', '"', ",", "\n", " é", "\n\n"]) for _ in range(rng.choice([0, 3, 40, 900])))]
                               for i in range(300)]
    for name in ("one", "two"):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\n").writerows(rows)
            file.write('300,"never closed\n301,x\n' if stray else "")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "3000")
        records = files.csv_records(spark, str(tmp_path))
        got = records.select("file_name", "line_no", csv_fields(F.col("line")).alias("fields"), "line").collect()
        parts = spark.read.text(str(tmp_path)).rdd.getNumPartitions()
    finally:
        spark.conf.set(setting, before)
    assert parts > 10
    want = rows + ([["300", "never closed"], ["301", "x"]] if stray else [])
    for name in ("one", "two"):
        assert [r.fields for r in sorted(got, key=lambda r: r.line_no) if f"{name}.csv" in r.file_name] == want


def test_gold_changes_add_up_and_rollback_restores(spark):
    folder, keys = data_dir("sf0.001"), ["sigla_uf", "bioma", "mes", "ano"]
    counts = lambda df: {tuple(r) for r in df.groupBy(*keys).count().collect()}
    current = {}
    for r in sorted(incremental.gold_snapshot_diff_job(spark, folder).collect(), key=lambda r: r.version):
        key = tuple(r[k] for k in keys)
        assert (key in current) == (r.change != "added") and current.get(key) == r.old_total
        current[key] = r.new_total
        if r.change == "removed":
            del current[key]
    assert {(*k, n) for k, n in current.items()} == counts(incremental.snapshot_as_of_job(spark, folder))
    # Any two versions can be compared, also backwards; a version against itself has no changes.
    forth = {(*[r[k] for k in keys], r.old_total, r.new_total) for r in incremental.gold_snapshot_diff_job(spark, folder, 0, 1).collect()}
    back = {(*[r[k] for k in keys], r.new_total, r.old_total) for r in incremental.gold_snapshot_diff_job(spark, folder, 1, 0).collect()}
    assert forth and forth == back and incremental.gold_snapshot_diff_job(spark, folder, 1, 1).isEmpty()
    restored = incremental.gold_rollback_job(spark, folder, 0).select(*keys, "total_focos")
    assert {tuple(r) for r in restored.collect()} == counts(incremental.snapshot_as_of_job(spark, folder, 0))


def test_responses_hold_the_served_rows(spark):
    folder, served = data_dir("sf0.001"), {}
    for r in serving.serve_request_log_job(spark, folder).collect():
        served.setdefault(r.request_id, (r.status, {}))[1][r.pos] = [r.sigla_uf, r.bioma, r.mes, r.ano, r.total_focos]
    responses = serving.serving_json_responses_job(spark, folder).collect()
    assert len(responses) == len(served)
    for r in responses:
        status, rows = served[r.request_id]
        if status == "invalid":
            assert (r.status_code, r.records, r.body) == (422, 0, None)
        else:
            want = [rows[pos] for pos in sorted(rows)] if status == "ok" else []
            assert (r.status_code, r.records, [list(x.values()) for x in json.loads(r.body)]) == (200, len(want), want)


def test_lines_of_csv_files_are_not_shuffled(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n3,4\n")
    plan = files.csv_records(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # Records that hold line breaks are found once, not by another search of all lines whenever records are read.
    assert sum("FileScan" in line and "start_even" in line for line in plan.splitlines()) == 1


def test_odd_csv_files_load_whole(spark, tmp_path):
    # Made up for the test: a line break within a header, records that come twice or are blank, a header alone, and nothing at all.
    row = '2020,"S\nT",'
    (tmp_path / "broken.csv").write_text(f'ano,satelite,"seen\nby"\n{row}\n\n{row}\n,,\n2021\n')
    (tmp_path / "header.csv").write_text("ano,mes\n")
    (tmp_path / "empty.csv").write_text("")
    pipeline = medallion.Medallion.fresh(spark, "odd_csv_test")
    got = medallion.csv_to_bronze(pipeline, str(tmp_path))
    assert sorted(((r.ano, r.satelite) for r in got.collect()), key=str) == [(2020, "S\nT"), (2020, "S\nT"), (None, None)]
    assert [(r.line_no, r.line) for r in spark.table(pipeline.quarantine).collect()] == [(9, "2021")]
    assert {(r.file_name.rsplit("/", 1)[-1], *r.unknown) for r in spark.table(pipeline.headers).collect()} == {
        ("broken.csv", "seen\nby"), ("header.csv",)}
