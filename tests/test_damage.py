"""Burned areas and fire perimeters against reference SQL and brute force."""

import json
import random

import pytest
from pyspark.sql import functions as F

from brasa.operators.hull import convex_hulls, corners
from brasa.plans import damage
from helpers import assert_same_rows, data_dir, duckdb_frame, spark_frame
from test_fire_pixels import located


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_burned_area_matches_sql(spark, scale):
    got = spark_frame(damage.burned_area_by_municipality_job(spark, data_dir(scale)))
    assert_same_rows(got, duckdb_frame(damage.BURNED_AREA_BY_MUNICIPALITY_SQL, data_dir(scale)))


def test_burned_area_without_any_municipality(spark):
    pixels = spark.sql("SELECT -10.0005D AS latitude, -50.0005D AS longitude, TIMESTAMP_NTZ'2024-08-31 23:59:59' AS data_hora FROM range(3)")
    spots = spark.createDataFrame([(None, 1.0, 1.0), (5, None, 1.0)], "id_municipio int, latitude double, longitude double")
    (row,) = damage.burned_area_by_municipality(pixels, spots).collect()
    assert (row.id_municipio, str(row.month_start), row.pixels, row.cells) == (None, "2024-08-01", 3, 1)


def wrapped(points):
    """Corners by gift wrapping: from each one to the point that has all others on its left, the farthest of several."""
    points = set(points)
    start = at = min(points)
    found = [start]
    while len(points) > 1:
        best = None
        for p in points - {at}:
            if best is not None:
                turn = (best[0] - at[0]) * (p[1] - at[1]) - (best[1] - at[1]) * (p[0] - at[0])
                farther = abs(p[0] - at[0]) + abs(p[1] - at[1]) > abs(best[0] - at[0]) + abs(best[1] - at[1])
                if turn > 0 or (turn == 0 and not farther):
                    continue
            best = p
        if best == start:
            break
        found.append(best)
        at = best
    return found


def test_corners_match_gift_wrapping():
    rng = random.Random(4)
    for size in (1, 2, 3, 5, 30):
        for _ in range(60):
            points = [(rng.randint(-3, 3), rng.randint(-3, 3)) for _ in range(size)]
            assert corners(points) == wrapped(points)
    assert corners([(0, 0), (2, 2), (1, 1), (2, 2)]) == [(0, 0), (2, 2)]


def test_hulls_of_groups_that_span_many_slabs(spark):
    rng = random.Random(9)
    points = [(g, rng.randint(-20_000, 20_000), rng.randint(-300, 300)) for g in range(3) for _ in range(2_000)] + [(7, 5, 5)] * 4
    found = convex_hulls(spark.createDataFrame(points, "g int, x bigint, y bigint"), "g").collect()
    assert {r.g: [tuple(p) for p in r.corners] for r in found} == {
        g: wrapped([(x, y) for k, x, y in points if k == g]) for g in (0, 1, 2, 7)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_perimeters_match_brute_force(spark, scale):
    places = {}
    for p in located(scale).itertuples():
        places.setdefault(p.event_id, []).append((round(p.longitude * 1e5), round(p.latitude * 1e5)))
    got = {r.event_id: r for r in damage.fire_event_perimeters_job(spark, data_dir(scale)).collect()}
    assert got.keys() == places.keys()
    for event, points in places.items():
        ring = [[x / 1e5, y / 1e5] for x, y in wrapped(points)]
        shape = {1: ("Point", ring[0]), 2: ("LineString", ring)}.get(len(ring), ("Polygon", [[*ring, ring[0]]]))
        assert json.loads(got[event].perimeter) == {"type": shape[0], "coordinates": shape[1]} and got[event].corners == len(ring)


def test_perimeter_of_a_crowd_around_a_corner_of_cells(spark):
    """More pixels than a task holds at once, all in one fire."""
    spot = [((F.col("id") * step) % 801 - 400).cast("double") / 100_000 for step in (1, 7)]
    crowd = spark.range(0, 250_000, 1, 1).select(
        F.col("id").alias("pixel_id"), spot[0].alias("latitude"), spot[1].alias("longitude"), F.expr("TIMESTAMP_NTZ '2024-08-01 10:00:00'").alias("data_hora"))
    row, = damage.fire_event_perimeters(crowd).collect()
    ring = json.loads(row.perimeter)["coordinates"][0]
    assert row.event_id == 0 and ring[0] == ring[-1] and row.corners == len(ring) - 1
    assert {min(p[i] for p in ring) for i in (0, 1)} == {-0.004} and {max(p[i] for p in ring) for i in (0, 1)} == {0.004}
