"""Spatial-temporal jobs against reference SQL and a brute-force union-find."""

import numpy as np
import pandas as pd
import pytest

from brasa.operators.graph import connected_components
from brasa.plans import spatial
from helpers import assert_same_rows, data_dir, duckdb_frame, spark_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cross_confirmation_matches_sql(spark, scale):
    got = spark_frame(spatial.satellite_cross_confirmation_job(spark, data_dir(scale)))
    expected = duckdb_frame(spatial.SATELLITE_CROSS_CONFIRMATION_SQL, data_dir(scale))
    assert_same_rows(got, expected)


def brute_force_events(df: pd.DataFrame) -> pd.DataFrame:
    """Union-find over every pair of distinct detections (small inputs only)."""
    df = df.dropna(subset=["latitude", "longitude"])
    det = df.groupby(["satelite", "data_hora", "latitude", "longitude"], dropna=False).agg(
        frp=("potencia_radiativa_fogo", "max"), uf=("sigla_uf", lambda s: min([x for x in s if isinstance(x, str)], default=None))
    ).reset_index()
    n = len(det)
    lat = det.latitude.to_numpy()
    lon = det.longitude.to_numpy()
    t = det.data_hora.astype("datetime64[us]").astype("int64").to_numpy()
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(n):
        close = (np.abs(lat[i] - lat) <= 0.01) & (np.abs(lon[i] - lon) <= 0.01) & (np.abs(t[i] - t) <= 12 * 3600 * 10**6)
        for j in np.nonzero(close)[0]:
            a, b = find(i), find(int(j))
            if a != b:
                parent[a] = b
    det["c"] = [find(i) for i in range(n)]
    rows = []
    for _, g in det.groupby("c"):
        first = g.sort_values(["data_hora", "latitude", "longitude"]).iloc[0]
        ufs = [x for x in g.uf if isinstance(x, str)]
        rows.append((first.data_hora, first.latitude, first.longitude, g.data_hora.max(), len(g),
                     g.satelite.nunique(), g.frp.max() if g.frp.notna().any() else None, min(ufs) if ufs else None))
    cols = ["event_start", "first_latitude", "first_longitude", "event_end", "detections", "satellites", "max_frp", "sigla_uf"]
    return pd.DataFrame(rows, columns=cols, dtype=object)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_fire_events_match_brute_force(spark, scale):
    got = spark_frame(spatial.fire_event_clusters_job(spark, data_dir(scale)))
    raw = pd.read_parquet(f"{data_dir(scale)}/fire_spots.parquet")
    expected = brute_force_events(raw)
    assert_same_rows(got, expected)
    assert got["detections"].sum() == len(raw.dropna(subset=["latitude", "longitude"]).drop_duplicates(
        ["satelite", "data_hora", "latitude", "longitude"]))


def test_connected_components_on_a_chain_and_a_star(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(200, 201)],
                                  "src long, dst long")
    comps = {r.node: r.component for r in connected_components(edges).collect()}
    assert {comps[i] for i in range(1, 41)} == {1}
    assert {comps[k] for k in range(100, 120)} == {100}
    assert comps[200] == comps[201] == 200
