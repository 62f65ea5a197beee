"""Landed-line parsing equals a plain-Python model built on the csv module."""

import pandas as pd
import pytest

import landing_model
from brasa.plans import landing_reports
from helpers import assert_same_rows, data_dir, spark_frame

SCALES = ["sf0.001", "odd"]


def _lines(scale):
    return pd.read_parquet(f"{data_dir(scale)}/landing_lines.parquet")


@pytest.mark.parametrize("scale", SCALES)
def test_bronze_rows_match_model(spark, scale):
    got = spark_frame(landing_reports.bronze_rows_job(spark, data_dir(scale)))
    cols = list(got.columns)
    expected = pd.DataFrame(landing_model.bronze(_lines(scale)), columns=cols, dtype=object)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_matches_model(spark, scale):
    got = spark_frame(landing_reports.landing_quarantine_job(spark, data_dir(scale)))
    expected = pd.DataFrame(landing_model.quarantine(_lines(scale)), columns=list(got.columns), dtype=object)
    assert_same_rows(got, expected)


def test_csv_split_matches_python_csv(spark):
    # Made-up lines exercising quoting corner cases.
    samples = ['a,"b,c', ',a,', '"abc"def,x', 'ab"c,d', '"a""b",c', '"abc""', '', '""', '"a"b"c"',
               'x,,', '"",""', 'plain', '"unclosed, with comma', 'ü,"Mata Atlântica",3']
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    from brasa.functions.parsing import csv_fields
    from pyspark.sql import functions as F
    got = [r.f for r in df.select(csv_fields(F.col("line")).alias("f")).collect()]
    assert got == [landing_model.split(s) for s in samples]


def test_raw_preview_has_header_rows(spark):
    got = landing_reports.raw_csv_preview_job(spark, data_dir("sf0.001"))
    lines = _lines("sf0.001")
    latest = landing_model.latest_copies(lines)
    non_empty = sum(1 for x in latest["line"] if landing_model.clean(x) != "")
    assert got.count() == non_empty
    assert len(got.columns) == 16
    headers = got.where("line_no = 1").collect()
    assert all(r["_c1"] == "ano" or r["_c0"] == "ano" for r in headers)


def test_infer_schema_marks_dirty_columns_as_string(spark):
    got = {r.column_name: r.data_type for r in landing_reports.infer_landing_schema_job(spark, data_dir("sf0.01")).collect()}
    assert got["ano"] == "int" and got["data_hora"] == "timestamp" and got["bioma"] == "string"
    # A word such as 'n/d' in a numeric field turns its whole column to text.
    assert got["dias_sem_chuva"] == "string"


def test_file_audit_records_add_up(spark):
    audit = landing_reports.landing_file_audit_job(spark, data_dir("odd")).collect()
    assert audit
    for r in audit:
        assert r.records == r.loaded + r.quarantined
        assert r.copies >= 1
        assert r.first_landed <= r.last_landed


def test_quarantine_summary_adds_up(spark):
    lines = _lines("odd")
    got = landing_reports.quarantine_summary_job(spark, data_dir("odd")).collect()
    expected = {}
    for file_name, _line_no, column, reason, _text in landing_model.quarantine(lines):
        key = (file_name, reason, column)
        expected[key] = expected.get(key, 0) + 1
    assert {(r.file_name, r.reason, r.column_name): r.records for r in got} == expected


def test_late_arrivals_match_model(spark):
    lines = _lines("sf0.01")
    latest = landing_model.latest_copies(lines)
    landed = latest.groupby("file_name")["landed_at"].max()
    per_file = {}
    for row in landing_model.bronze(lines):
        file_name, t = row[0], row[5]
        if t is None:
            continue
        per_file.setdefault(file_name, []).append(t)
    got = {r.file_name: r for r in landing_reports.late_arrival_report_job(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(landed.index)
    for file_name, arrived in landed.items():
        times = per_file.get(file_name, [])
        r = got[file_name]
        assert r.rows == len(times)
        if times:
            arrived = arrived.to_pydatetime()
            assert r.min_time == min(times) and r.max_time == max(times)
            assert r.max_lag_seconds == int((arrived - min(times)).total_seconds() // 1)
            assert r.late_rows == sum(1 for t in times if (arrived - t).total_seconds() > 5 * 86400)


def test_file_audit_matches_model(spark):
    lines = _lines("odd")
    got = {r.file_name: r for r in landing_reports.landing_file_audit_job(spark, data_dir("odd")).collect()}
    recs = {}
    for file_name, _n, _t, header, fields in landing_model.records(lines):
        ok = len(fields) == len(header)
        c = recs.setdefault(file_name, [0, 0])
        c[0 if ok else 1] += 1
    for file_name, group in lines.groupby("file_name"):
        r = got[file_name]
        copies = group.groupby("landed_at")
        assert r.copies == copies.ngroups
        pairs = {ts: set(zip(g.line_no, g.line)) for ts, g in copies}
        assert r.identical == (len({frozenset(p) for p in pairs.values()}) == 1)
        newest = group[group.landed_at == group.landed_at.max()]
        header = newest[newest.line_no == 1].line.iloc[0]
        assert r.has_bom == header.startswith("\ufeff")
        assert r.has_index == (landing_model.split(landing_model.clean(header))[0] == "")
        assert r.crlf == any(x.endswith("\r") for x in newest.line)
        loaded, rejected = recs.get(file_name, [0, 0])
        assert (r.loaded, r.quarantined, r.records) == (loaded, rejected, loaded + rejected)


def test_normalized_gold_ignores_case_space_and_composition(spark):
    import unicodedata

    from brasa.plans import medallion

    got = {(r.sigla_uf, r.bioma, r.mes, r.ano): r.total_focos
           for r in medallion.gold_summary_normalized_job(spark, data_dir("sf0.01")).collect()}
    expected = {}
    for row in landing_model.bronze(_lines("sf0.01")):
        uf = row[7].strip().upper() if row[7] is not None else None
        bioma = unicodedata.normalize("NFC", row[6].strip()) if row[6] is not None else None
        key = (uf or None, bioma or None, row[4], row[3])
        expected[key] = expected.get(key, 0) + 1
    assert got == expected
