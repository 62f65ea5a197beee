"""Expected results on the eight hand-checked rows."""

import pytest

import fixture_rows
from brasa.operators import keys
from brasa.plans import reports, serving
from brasa.sources import landing


@pytest.fixture(scope="module")
def rows(spark):
    return fixture_rows.detections(spark).cache()


def test_bronze_reads_all_rows_with_quoted_satellite(rows):
    got = rows.orderBy("data_hora", "latitude").collect()
    assert len(got) == 8
    assert {r.satelite for r in got} >= {'SAT "C", night'}


def test_raw_preview_has_header_row_and_strings(spark):
    preview = landing.raw_preview(fixture_rows.landing_lines(spark))
    assert preview.count() == 9
    assert all(t.simpleString() == "string" for _, t in [(f.name, f.dataType) for f in preview.schema.fields][2:])


def test_sentinel_reports(rows):
    by_state = [(r.sigla_uf, r["count"]) for r in reports.sentinel_by_state(rows).orderBy("pos").collect()]
    assert by_state == [("PA", 2), (None, 1), ("MT", 1)]
    by_location = {(r.latitude, r.longitude, r.sigla_uf): r["count"] for r in reports.sentinel_by_location(rows).collect()}
    assert len(by_location) == 3 and by_location[(-4.0, -52.0, "PA")] == 2


def test_ordered_key_puts_null_latitude_first(rows):
    got = keys.ordered_key(rows.repartition(3), ["data_hora", "latitude", "longitude"]).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(1, 9))
    first = [r for r in got if r.id == 1][0]
    assert first.latitude is None and first.longitude == -55.0


GOLD = {
    ("PA", "Amazônia", 8, 2023): (3, -4.0, -53.0),
    ("MT", "Cerrado", 8, 2023): (2, -12.5, -56.5),
    (None, None, 1, 2024): (1, -9.0, -40.0),
    ("PA", "Amazônia", 1, 2024): (1, None, -50.0),
    ("mt", "Cerrado", 2, 2024): (1, -14.0, -54.0),
}


def test_gold_summary(rows):
    got = {(r.sigla_uf, r.bioma, r.mes, r.ano): (r.total_focos, r.lat_media, r.lon_media)
           for r in reports.gold_summary(rows).collect()}
    assert got == GOLD


def _served(rows, **kw):
    return [(r.sigla_uf, r.bioma, r.mes, r.ano) for r in serving.top_hotspots(reports.gold_summary(rows), **kw).orderBy("pos").collect()]


def test_top_hotspots_filters(rows):
    order = [("PA", "Amazônia", 8, 2023), ("MT", "Cerrado", 8, 2023), (None, None, 1, 2024),
             ("PA", "Amazônia", 1, 2024), ("mt", "Cerrado", 2, 2024)]
    assert _served(rows) == order
    assert _served(rows, uf="", year=0) == order
    assert _served(rows, uf="pa") == [order[0], order[3]]
    assert _served(rows, uf="mt") == [order[1]]
    assert _served(rows, year=2024, limit=2) == [order[2], order[3]]
    assert _served(rows, uf="PA", year=2023) == [order[0]]
    # A made-up injection attempt only fails to match.
    assert _served(rows, uf="x' OR '1'='1") == []
    for bad in (0, 10001):
        with pytest.raises(ValueError):
            serving.top_hotspots(reports.gold_summary(rows), limit=bad)


def test_top_k_is_prefix_of_top_k_plus_one(rows):
    gold = reports.gold_summary(rows)
    for k in range(1, 5):
        a = [tuple(r) for r in serving.top_hotspots(gold, limit=k).orderBy("pos").collect()]
        b = [tuple(r) for r in serving.top_hotspots(gold, limit=k + 1).orderBy("pos").collect()]
        assert b[:k] == a
