"""Snapshots, upserts, inference and preview of landed files against the plain-Python model."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import landing_model
from brasa.plans import incremental, landing_reports
from brasa.schema import BRONZE_COLUMNS, DETECTION_FIELDS
from brasa.session import run_folder
from helpers import assert_same_rows, data_dir, spark_frame


def _lines(scale):
    return pd.read_parquet(f"{data_dir(scale)}/landing_lines.parquet")


def _copies(lines):
    return lines[["file_name", "landed_at"]].drop_duplicates().sort_values(["landed_at", "file_name"]).itertuples(index=False)


def test_each_snapshot_version_is_its_copy_alone(spark):
    lines = _lines("sf0.01")
    snaps = incremental.bronze_snapshots(spark, run_folder(spark, "snapshot-model-test"))
    audit = {r.version: r for r in incremental.snapshot_load(snaps, spark.read.parquet(
        f"{data_dir('sf0.01')}/landing_lines.parquet")).collect()}
    for version, copy in enumerate(_copies(lines)):
        one = lines[(lines.file_name == copy.file_name) & (lines.landed_at == copy.landed_at)]
        expected = landing_model.bronze(one)
        got = spark_frame(snaps.as_of(version).select(*BRONZE_COLUMNS))
        assert_same_rows(got, pd.DataFrame(expected, columns=list(got.columns), dtype=object))
        assert audit[version].num_rows == len(expected) and audit[version].file_name == copy.file_name
    with pytest.raises(LookupError):
        snaps.as_of(len(audit))


def test_upsert_keeps_the_last_row_of_each_detection(spark):
    lines = _lines("sf0.01")
    last = {}
    order = []
    for copy in _copies(lines):
        one = lines[(lines.file_name == copy.file_name) & (lines.landed_at == copy.landed_at)]
        for row in landing_model.bronze(one):
            order.append(((copy.landed_at, copy.file_name, row[1]), row))
    for _, row in sorted(order, key=lambda x: x[0]):
        identity = (row[11], row[5], row[9], row[10])
        last[identity] = row
    expected = []
    for (sat, t, lat, lon), row in last.items():
        dias = None if row[12] == -999 else row[12]
        expected.append((sat, t, lat, lon, row[3], row[4], row[6], row[7], row[8], dias, row[13], row[14], row[15],
                         row[0], row[1]))
    got = spark_frame(incremental.silver_upsert_job(spark, data_dir("sf0.01")))
    assert_same_rows(got, pd.DataFrame(expected, columns=list(got.columns), dtype=object))


def test_rows_that_are_merged_twice_are_parsed_once(spark, monkeypatch):
    read, merge = [], incremental.SilverUpsert.merge
    monkeypatch.setattr(incremental.SilverUpsert, "merge", lambda self, rows: read.append(rows.inputFiles()) or merge(self, rows))
    incremental.silver_upsert_job(spark, data_dir("sf0.001"))
    assert [any("landing_lines" in file for file in files) for files in read] == [True, False, False]


def test_first_merge_of_odd_rows(spark):
    """Made-up rows: detections without a time, place or satellite, and some that come twice."""
    rows = spark.sql("""
        SELECT satelite, CAST(data_hora AS timestamp_ntz) AS data_hora, latitude, 1D AS longitude, dias_sem_chuva, 'f' AS file_name, line_no,
               TIMESTAMP_NTZ '2024-01-09 00:00:00' AS landed_at
        FROM VALUES ('A', '2024-01-01 10:00:00', 1D, -999D, 2), ('A', '2024-01-01 10:00:00', 1D, 5D, 3), ('A', NULL, 1D, 1D, 4),
                    (NULL, NULL, NULL, 2D, 5), (NULL, NULL, NULL, -999D, 6), (NULL, NULL, NULL, -999D, 6)
                    AS t(satelite, data_hora, latitude, dias_sem_chuva, line_no)""")
    rows = rows.withColumns({c: F.lit(None).cast(t) for c, t in DETECTION_FIELDS if c not in rows.columns})
    silver = incremental.SilverUpsert(spark, run_folder(spark, "odd-upsert-test"))
    assert silver.merge(rows.limit(0)) == {"inserted": 0, "updated": 0}
    assert silver.merge(rows) == {"inserted": 3, "updated": 0}
    found = silver.table().select("satelite", "latitude", "dias_sem_chuva", "line_no").collect()
    assert {tuple(r) for r in found} == {("A", 1.0, 5.0, 3), ("A", 1.0, 1.0, 4), (None, None, None, 6)} and len(found) == 3
    assert silver.merge(rows) == {"inserted": 0, "updated": 0}


def test_inferred_types_match_model(spark):
    lines = _lines("odd")
    values = {}
    for _f, _n, _t, header, fields in landing_model.records(lines):
        if len(fields) != len(header):
            continue
        for name, value in zip(header, fields):
            if value != "":
                values.setdefault(name, []).append(value)
    expected = {}
    for name in landing_model.COLUMNS:
        vs = values.get(name, [])
        chosen = "string"
        if vs:
            for t in ("int", "bigint", "double", "timestamp"):
                if all(landing_model.parse(v, t) is not None for v in vs):
                    chosen = t
                    break
        expected[name] = chosen
    got = {r.column_name: r.data_type for r in landing_reports.infer_landing_schema_job(spark, data_dir("odd")).collect()}
    assert got == expected


def test_raw_preview_matches_model(spark):
    lines = _lines("odd")
    kept = landing_model.latest_copies(lines)
    rows = []
    for r in kept.itertuples(index=False):
        text = landing_model.clean(r.line)
        if text == "":
            continue
        fields = (landing_model.split(text) + [None] * 14)[:14]
        rows.append((r.file_name, r.line_no, *[f if f != "" else None for f in fields]))
    got = spark_frame(landing_reports.raw_csv_preview_job(spark, data_dir("odd")))
    assert_same_rows(got, pd.DataFrame(rows, columns=list(got.columns), dtype=object))
