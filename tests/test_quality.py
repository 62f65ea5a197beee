"""Sensor drift against reference SQL and the definition of its statistic."""

import numpy as np
import pytest

from brasa.plans import quality
from brasa.schema import MEASURE_COLUMNS
from helpers import assert_same_rows, data_dir, duckdb_frame, spark_frame


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_sensor_drift_matches_sql(spark, scale):
    got = spark_frame(quality.sensor_drift_job(spark, data_dir(scale)))
    assert_same_rows(got, duckdb_frame(quality.SENSOR_DRIFT_SQL, data_dir(scale)))


def test_drift_is_the_greatest_difference_of_shares(spark):
    rng = np.random.default_rng(2)
    readings = {("A", 2020): rng.integers(0, 9, 70), ("A", 2021): rng.integers(2, 12, 40), ("A", 2023): rng.integers(0, 9, 5),
                ("B", 2021): np.array([1, 1, 2]), ("B", 2022): np.array([1, 1, 2]), (None, 2020): np.array([0]), (None, 2021): np.array([5])}
    rows = [(s, y, float(v), -999.0, None, None) for (s, y), values in readings.items() for v in values]
    df = spark.createDataFrame(rows, "satelite string, ano int, " + ", ".join(f"{c} double" for c in MEASURE_COLUMNS))
    got = {(r.satelite, r.column_name, r.ano): (r["values"], r.prev_values, r.drift) for r in quality.sensor_drift(df).collect()}
    want = {}
    for s, y in [("A", 2021), ("B", 2022), (None, 2021)]:
        now, before = readings[s, y], readings[s, y - 1]
        gaps = [abs((now <= x).mean() - (before <= x).mean()) for x in range(-1, 13)]
        want[s, MEASURE_COLUMNS[0], y] = (len(now), len(before), pytest.approx(max(gaps), abs=1e-12))
    assert got == want
