"""Wall-clock (TIMESTAMP_NTZ) arithmetic gives the same answers in any session time zone."""

import datetime

import pytest
from pyspark.sql import functions as F

from brasa.functions.timecols import epoch_micros, hour_start, ntz_literal, seconds_between
from brasa.plans import landing_reports, reports, serving
from helpers import assert_same_rows, data_dir, spark_frame

ZONES = ["America/Sao_Paulo", "Asia/Kolkata"]


@pytest.fixture
def zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def _utc(spark, fn):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        return spark_frame(fn())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ZONES, indirect=True)
def test_epoch_and_differences_ignore_the_zone(spark, zone):
    # 2018-11-04 00:30 does not exist in Sao Paulo's clock (a daylight-saving gap).
    t = datetime.datetime(2018, 11, 4, 0, 30, 15)
    row = spark.range(1).select(
        epoch_micros(ntz_literal(t)).alias("e"),
        seconds_between(ntz_literal(datetime.datetime(2018, 11, 3, 23, 0)), ntz_literal(t)).alias("d"),
        ntz_literal(t).alias("lit"),
        hour_start(ntz_literal(t)).alias("h"),
    ).first()
    assert row.e == int((t - datetime.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    assert row.d == 5415
    assert row.lit == t
    assert row.h == datetime.datetime(2018, 11, 4, 0, 0)


@pytest.mark.parametrize("zone", ZONES, indirect=True)
def test_time_reports_match_utc(spark, zone):
    folder = data_dir("sf0.01")
    for job in (reports.satellite_gaps_job, reports.daily_state_counts_job, landing_reports.late_arrival_report_job,
                serving.requests_per_hour_job):
        assert_same_rows(spark_frame(job(spark, folder)), _utc(spark, lambda: job(spark, folder)))
