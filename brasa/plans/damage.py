"""What large fires did: burned ground per municipality, and the perimeter of every fire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.hull import convex_hulls
from brasa.operators.nearest import nearest_label
from brasa.plans.reports import detections
from brasa.plans.spatial import pixel_events
from brasa.session import read_table

#: Length in kilometres of a thousandth of a degree along a meridian.
CELL_KM = 0.111195
#: Positions are compared with so many decimals.
DECIMALS = 5


def burned_area_by_municipality(pixels: DataFrame, spots: DataFrame) -> DataFrame:
    """Per municipality and month: pixels, distinct cells of a thousandth degree on fire, and their area.

    A pixel belongs to the municipality of the closest known fire in `spots`; without any, to none.
    Pixels are first counted per cell, so that one large fire is no large group.
    """
    located = pixels.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "latitude", "longitude", F.trunc(F.to_date("data_hora"), "month").alias("month_start"))
    known = spots.where("id_municipio IS NOT NULL").select(
        F.col("latitude").alias("x"), F.col("longitude").alias("y"), F.col("id_municipio").alias("label"))
    owners = nearest_label(located.select(F.col("latitude").alias("x"), F.col("longitude").alias("y")), known)
    # Counted before the join, repeated positions travel once.
    counted = located.groupBy("latitude", "longitude", "month_start").agg(F.count("*").alias("n"))
    owned = counted.join(owners, (F.col("latitude") == F.col("x")) & (F.col("longitude") == F.col("y")), "left")
    cells = owned.groupBy(F.col("label").alias("id_municipio"), "month_start", F.floor(F.col("latitude") * 1000).alias("ci"),
                          F.floor(F.col("longitude") * 1000).alias("cj")).agg(F.sum("n").alias("n"))
    area = F.lit(CELL_KM * CELL_KM) * F.cos(F.radians(F.col("ci") / 1000))
    return cells.groupBy("id_municipio", "month_start").agg(
        F.sum("n").alias("pixels"), F.count("*").alias("cells"), F.sum(area).alias("area_km2"))


def burned_area_by_municipality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return burned_area_by_municipality(read_table(spark, data_dir, "fire_pixels"), detections(spark, data_dir))


BURNED_AREA_BY_MUNICIPALITY_SQL = """
WITH place AS (SELECT DISTINCT latitude, longitude FROM fire_pixels WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
known AS (SELECT DISTINCT latitude AS y, longitude AS x, id_municipio FROM fire_spots
          WHERE id_municipio IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT latitude, longitude, id_municipio, sqrt((latitude - y) * (latitude - y) + (longitude - x) * (longitude - x)) AS distance
      FROM place, known),
least AS (SELECT latitude, longitude, min(distance) AS least FROM d GROUP BY ALL),
owner AS (SELECT latitude, longitude, min(id_municipio) AS id_municipio FROM d JOIN least USING (latitude, longitude)
          WHERE distance <= least + 1e-9 GROUP BY ALL),
cell AS (SELECT id_municipio, date_trunc('month', data_hora)::DATE AS month_start, floor(latitude * 1000) AS ci,
                floor(longitude * 1000) AS cj, count(*) AS n
         FROM fire_pixels LEFT JOIN owner USING (latitude, longitude)
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT id_municipio, month_start, sum(n)::BIGINT AS pixels, count(*) AS cells,
       sum(0.111195 * 0.111195 * cos(radians(ci / 1000))) AS area_km2
FROM cell GROUP BY ALL
"""


def _geometry(kind: str, coordinates: Column) -> Column:
    return F.to_json(F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates")))


def fire_event_perimeters(pixels: DataFrame) -> DataFrame:
    """Per fire event the convex hull of its positions as GeoJSON, and how many corners it has.

    Corners are found in whole numbers, so points on a side never count. A fire along one line is a
    LineString, one in a single place a Point.
    """
    scale = 10 ** DECIMALS
    x, y = [F.round(F.round(c, DECIMALS) * scale).cast("bigint").alias(name) for c, name in (("longitude", "x"), ("latitude", "y"))]
    hulls = convex_hulls(pixel_events(pixels).select("event_id", x, y), "event_id")
    ring = F.transform("corners", lambda p: F.array(p["x"] / scale, p["y"] / scale))
    found = hulls.select("event_id", F.size("corners").cast("bigint").alias("corners"), ring.alias("ring"))
    closed = F.array(F.concat("ring", F.slice("ring", 1, 1)))
    return found.select("event_id", "corners", F.when(F.col("corners") == 1, _geometry("Point", F.get("ring", F.lit(0)))).when(
        F.col("corners") == 2, _geometry("LineString", F.col("ring"))).otherwise(_geometry("Polygon", closed)).alias("perimeter"))


def fire_event_perimeters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fire_event_perimeters(read_table(spark, data_dir, "fire_pixels"))
