"""Events of dense fire pixels against brute force over all pairs."""

import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brasa.operators import proximity
from brasa.operators.proximity import _front, linked_groups, neighbouring_cells
from brasa.plans import spatial
from helpers import assert_same_rows, data_dir, spark_frame


def event_of(pixels: pd.DataFrame) -> np.ndarray:
    """The smallest pixel_id reachable from each pixel, looking at every pair."""
    lat, lon = pixels.latitude.to_numpy(), pixels.longitude.to_numpy()
    t = pixels.data_hora.astype("datetime64[us]").astype("int64").to_numpy()
    ids = pixels.pixel_id.to_numpy()
    event = np.full(len(ids), -1, dtype=np.int64)
    for start in np.argsort(ids):
        front = [start] if event[start] < 0 else []
        while front:
            i = front.pop()
            if event[i] < 0:
                event[i] = ids[start]
                near = (np.abs(lat - lat[i]) <= 0.01) & (np.abs(lon - lon[i]) <= 0.01) & (np.abs(t - t[i]) <= 43_200_000_000)
                front.extend(np.flatnonzero(near & (event < 0)))
    return event


def located(scale):
    pixels = pd.read_parquet(f"{data_dir(scale)}/fire_pixels.parquet").dropna(subset=["latitude", "longitude"]).reset_index(drop=True)
    return pixels.assign(event_id=event_of(pixels))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dense_events_and_their_growth_match_brute_force(spark, scale):
    pixels = located(scale)
    expected = pixels.groupby("event_id").agg(
        event_start=("data_hora", "min"), event_end=("data_hora", "max"), pixels=("pixel_id", "size"),
        satellites=("satelite", "nunique"), max_frp=("potencia_radiativa_fogo", "max")).reset_index()
    assert_same_rows(spark_frame(spatial.fire_event_clusters_dense_job(spark, data_dir(scale))), expected)

    rows = []
    pixels["hour"] = pixels.data_hora.dt.floor("h")
    pixels["cell"] = list(zip(np.floor(pixels.latitude * 1000), np.floor(pixels.longitude * 1000)))
    for event, found in pixels.groupby("event_id"):
        seen = set()
        for hour, part in found.groupby("hour"):
            new = set(part.cell) - seen
            seen |= new
            rows.append((event, hour, len(part), len(new), len(seen)))
    growth = pd.DataFrame(rows, columns=["event_id", "hour_start", "pixels", "new_cells", "total_cells"])
    assert_same_rows(spark_frame(spatial.fire_growth_by_hour_job(spark, data_dir(scale))), growth)


def test_random_points_in_few_cells_match_brute_force(spark):
    rng = np.random.default_rng(5)
    start = datetime.datetime(2024, 8, 1)
    for count, spread in ((300, 0.06), (500, 0.04), (60, 0.03)):
        pixels = pd.DataFrame({
            "pixel_id": rng.permutation(count), "latitude": np.round(-0.02 + rng.random(count) * spread, 3),
            "longitude": np.round(-50 + rng.random(count) * spread, 3),
            "data_hora": [start + datetime.timedelta(minutes=10 * int(m)) for m in rng.integers(0, 600, count)]})
        rows = spark.createDataFrame(pixels).withColumn("data_hora", F.col("data_hora").cast("timestamp_ntz"))
        got = {r.pixel_id: r.event_id for r in spatial.pixel_events(rows).collect()}
        assert got == dict(zip(pixels.pixel_id, event_of(pixels)))


def test_two_crowded_neighbouring_cells(spark):
    """100,000 pixels on either side of a corner, which touch in one pair or in none."""
    def side(first, sign, nearest):
        offset = F.rand(first) * 0.004
        return spark.range(first, first + 100_000).select(
            "id", *[F.when(F.col("id") == first, F.lit(sign * nearest)).otherwise(F.lit(sign) * (0.0055 + offset)).alias(c) for c in ("x", "y")],
            F.lit(0.0).alias("t"))

    for nearest, groups in ((0.005, {0}), (0.0051, {0, 100_000})):
        crowd = side(0, -1, nearest).unionByName(side(100_000, 1, nearest))
        found = linked_groups(crowd, "id", [F.col("x"), F.col("y"), F.col("t")], [0.01, 0.01, 1.0])
        assert {r.component for r in found.select("component").distinct().collect()} == groups


def test_fronts_keep_what_nothing_beats():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 12, (400, 3)).astype(float)
    best = {tuple(p) for p in points if not ((points >= p).all(axis=1) & (points > p).any(axis=1)).any()}
    found = _front(points)
    assert {tuple(p) for p in found} == best and len(found) == len(best)


def test_fronts_over_more_rows_than_are_held_at_once(monkeypatch):
    """Batches declare `upper` as never null, which the fronts held from earlier ones do not."""
    monkeypatch.setattr(proximity, "_ROWS_AT_ONCE", 100)
    rng = np.random.default_rng(2)
    points = rng.integers(0, 12, (600, 3)).astype(float)
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), pa.field("upper", pa.int64(), nullable=False)] + [(f"v_{i}", pa.float64()) for i in range(3)])
    batches = [pa.record_batch([pa.array([7] * 60), pa.array([8] * 60), pa.array([1] * 60), *map(pa.array, part.T)], schema=schema)
               for part in np.split(points, 10)]
    found = pa.Table.from_batches(proximity._reduce(iter(batches))).to_pandas()
    assert set(map(tuple, found[["v_0", "v_1", "v_2"]].to_numpy())) == set(map(tuple, _front(points)))


def test_growth_of_a_crowd_around_a_corner_of_cells(spark):
    """More pixels than a task holds at once, in two hours of one fire."""
    spot = [((F.col("id") * step) % 801 - 400).cast("double") / 100_000 for step in (1, 7)]
    hour = F.when(F.col("id") < 200_000, F.lit("2024-08-01 10:00:00")).otherwise(F.lit("2024-08-01 11:30:00")).cast("timestamp_ntz")
    crowd = spark.range(0, 250_000, 1, 1).select(
        F.col("id").alias("pixel_id"), spot[0].alias("latitude"), spot[1].alias("longitude"), hour.alias("data_hora"))
    first, second = sorted(spatial.fire_growth_by_hour(crowd).collect(), key=lambda r: r.hour_start)
    assert (first.event_id, first.pixels, second.event_id, second.pixels) == (0, 200_000, 0, 50_000)
    assert first.total_cells == first.new_cells > 0 == second.new_cells and second.total_cells == first.total_cells


def test_neighbouring_cells_meet_once(spark):
    """Cells on both sides of zero and of several block borders, against all pairs."""
    rng = np.random.default_rng(3)
    cells = sorted({tuple(map(int, c)) for c in rng.integers(-10, 10, (700, 3))})
    pairs = neighbouring_cells(spark.createDataFrame(cells, "i long, j long, k long"), ["i", "j", "k"])
    found = [(tuple(r[:3]), tuple(r[3:6]), tuple(r[6:])) for r in pairs.select("a.i", "a.j", "a.k", "b.i", "b.j", "b.k", "step_0", "step_1", "step_2").collect()]
    want = {(a, b, tuple(y - x for x, y in zip(a, b))) for a in cells for b in cells if a < b and max(abs(x - y) for x, y in zip(a, b)) <= 1}
    assert len(found) == len(want) and set(found) == want
