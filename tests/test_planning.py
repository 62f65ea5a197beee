"""Planning reports against reference SQL and plain models."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brasa.operators.nearest import nearest_label
from brasa.plans import planning
from helpers import assert_same_rows, data_dir, duckdb_frame, spark_frame

SPOTS = "latitude double, longitude double, id_municipio int"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_nearest_municipality_matches_sql(spark, scale):
    got = spark_frame(planning.nearest_municipality_job(spark, data_dir(scale)))
    assert_same_rows(got, duckdb_frame(planning.NEAREST_MUNICIPALITY_SQL, data_dir(scale)))


def test_nearest_municipality_far_off_tied_and_missing(spark):
    rng = random.Random(6)
    known = [(round(rng.uniform(-30, 5), 2), round(rng.uniform(-70, -35), 2), rng.randint(1, 50)) for _ in range(400)]
    known += [(10.0, 10.0, 9), (10.0, 12.0, 8), (12.0, 10.0, 7), (-80.0, 170.0, 3)]
    lost = [(11.0, 11.0, None), (11.0, 11.0, None), (85.0, -179.0, None), (-90.0, 179.5, None), (0.0, 0.0, None), (10.0, 10.0, None)]
    lost += [(rng.uniform(-60, 60), rng.uniform(-170, 170), None) for _ in range(200)]
    got = {(r.latitude, r.longitude): r for r in planning.nearest_municipality(spark.createDataFrame(known + lost, SPOTS)).collect()}
    points = np.array(known)
    assert len(got) == len(lost) - 1 and sum(r.detections for r in got.values()) == len(lost)
    for lat, lon, _ in lost:
        distance = np.sqrt((points[:, 0] - lat) ** 2 + (points[:, 1] - lon) ** 2)
        row = got[lat, lon]
        assert abs(row.distance - distance.min()) < 1e-12 and row.id_municipio == points[distance <= distance.min() + 1e-9, 2].min()
    alone = planning.nearest_municipality(spark.createDataFrame(lost, SPOTS)).collect()
    assert len(alone) == len(got) and all(r.distance is None and r.id_municipio is None for r in alone)


def test_nearest_label_of_crowded_places_matches_brute_force(spark):
    """Places that share cells with one another and with points, on both sides of the origin, with repeats and ties."""
    rng = np.random.default_rng(8)
    places = np.round(np.concatenate([rng.normal(0, spread, (700, 2)) for spread in (0.001, 0.01, 1)]), 4)
    points = np.round(np.concatenate([rng.normal(0, spread, (300, 2)) for spread in (0.002, 0.02, 3)]), 4)
    labels = rng.integers(1, 9, len(points))
    rows = spark.createDataFrame(pd.DataFrame(places, columns=["x", "y"]))
    found = nearest_label(rows.unionByName(rows), spark.createDataFrame(pd.DataFrame(points, columns=["x", "y"]).assign(label=labels))).collect()
    assert len(found) == len(np.unique(places, axis=0))
    for row in found:
        distance = np.hypot(*(points - (row.x, row.y)).T)
        assert abs(row.distance - distance.min()) < 1e-12 and row.label == labels[distance <= distance.min() + 1e-9].min()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_significant_cells_match_sql(spark, scale):
    got = spark_frame(planning.significant_fire_cells_job(spark, data_dir(scale)))
    assert_same_rows(got, duckdb_frame(planning.SIGNIFICANT_FIRE_CELLS_SQL, data_dir(scale)))


def test_scores_without_spread_or_outside_are_null(spark):
    rows = [(2020, 0.1, 0.1)] * 3 + [(2021, 0.1, 0.1), (2021, 5.1, 5.1)] + [(2022, 0.1, 0.1), (2022, 0.3, 0.3), (2022, 0.3, 0.3)]
    rows += [(2023, 0.1, 0.1), (2023, 9.1, 9.1), (2023, 9.1, 9.1), (2023, None, 1.0)]
    got = planning.significant_fire_cells(spark.createDataFrame(rows, "ano int, latitude double, longitude double")).collect()
    scores = {(r.ano, r.cell_lat): r.z for r in got}
    assert {k: v for k, v in scores.items() if v is not None} == pytest.approx({(2023, 0.0): -1.0, (2023, 9.0): 1.0})
    assert len(got) == 7


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_last_year(spark, scale):
    spots = pd.read_parquet(f"{data_dir(scale)}/fire_spots.parquet", columns=["sigla_uf", "ano", "mes"])
    month = spots.ano * 12 + spots.mes - 1
    last = month.max()
    rows = spark.read.parquet(f"{data_dir(scale)}/fire_spots.parquet")
    forecast = planning.monthly_state_forecast(rows.where(F.col("ano") * 12 + F.col("mes") - 1 <= int(last) - 12)).toPandas()
    counts = spots.assign(month=month, sigla_uf=spots.sigla_uf.fillna("-")).groupby(["sigla_uf", "month"]).size()
    ours = repeated = 0.0
    for row in forecast.itertuples():
        at = (row.sigla_uf if isinstance(row.sigla_uf, str) else "-", row.ano * 12 + row.mes - 1)
        assert last - 12 < at[1] <= last and row.forecast >= 0
        ours += abs(counts.get(at, 0) - row.forecast)
        repeated += abs(counts.get(at, 0) - counts.get((at[0], at[1] - 12), 0))
    assert len(forecast) == 12 * spots[month <= last - 12].sigla_uf.fillna("-").nunique()
    assert ours <= repeated


def test_forecast_of_short_and_growing_records(spark):
    schema = "sigla_uf string, ano int, mes int"
    short = planning.monthly_state_forecast(spark.createDataFrame([("PA", 2020, 3)] * 4 + [(None, 2020, 4)], schema)).collect()
    expected = {("PA", 2021, 3): 4.0, (None, 2021, 3): 0.0, ("PA", 2021, 4): 0.0, (None, 2021, 4): 1.0}
    got = {(r.sigla_uf, r.ano, r.mes): r.forecast for r in short}
    assert len(got) == 24 and {k: got[k] for k in expected} == expected and got["PA", 2020, 5] == 2.0
    growing = [("PA", 2015 + y, 1) for y in range(5) for _ in range(2 ** y)] + [("PA", 2019, 12)]
    got = {(r.ano, r.mes): r.forecast for r in planning.monthly_state_forecast(spark.createDataFrame(growing, schema)).collect()}
    assert got[2020, 1] == 16.0 and got[2020, 12] == 1.0 and got[2020, 6] == 0.0
    assert planning.monthly_state_forecast(spark.createDataFrame([], schema)).count() == 0
