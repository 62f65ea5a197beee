"""Detections close in space and time: cross-satellite confirmation and fire events.

Both jobs put every distinct detection in a grid cell whose sides equal the link distances
(0.01 degree in latitude and longitude, and the time window). Two detections in the same
cell are always within reach of each other, so a cell holding two satellites confirms all of
its detections. Only pairs in *different* neighbouring cells need an exact check. Cells are paired
first, so that only detections with another satellite next door are compared, by their exact
double-precision differences.

Fire events are groups of detections or pixels linked by closeness
(`brasa.operators.proximity`), which takes any number of them in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.functions.timecols import epoch_micros, hour_start
from brasa.operators.proximity import linked_groups, neighbouring_cells
from brasa.plans.reports import detections
from brasa.session import materialize, read_table

LINK_DEGREES = 0.01
EVENT_SECONDS = 12 * 3600
CELL = ["ci", "cj", "ck"]


def with_cells(df: DataFrame, window_seconds: int) -> DataFrame:
    """Add the detection time in epoch microseconds (t) and the integer cell key (ci, cj, ck)."""
    return (
        df.withColumn("t", epoch_micros(F.col("data_hora")))
        .withColumn("ci", F.floor(F.col("latitude") / F.lit(LINK_DEGREES)))
        .withColumn("cj", F.floor(F.col("longitude") / F.lit(LINK_DEGREES)))
        .withColumn("ck", F.floor(F.col("t") / F.lit(window_seconds * 1_000_000)))
    )


def linked(a: str, b: str, window_seconds: int) -> Column:
    """The exact link test between aliased detections a and b."""
    return (
        (F.abs(F.col(f"{a}.latitude") - F.col(f"{b}.latitude")) <= LINK_DEGREES)
        & (F.abs(F.col(f"{a}.longitude") - F.col(f"{b}.longitude")) <= LINK_DEGREES)
        & (F.abs(F.col(f"{a}.t") - F.col(f"{b}.t")) <= F.lit(window_seconds * 1_000_000))
    )


# ---------------------------------------------------------------------------------------
# Cross-satellite confirmation

def satellite_cross_confirmation(df: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Per state and stamped year: detections, and those confirmed by another satellite
    within 0.01 degree and `window_seconds`, in any state or year."""
    located = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    distinct = located.select("satelite", "data_hora", "latitude", "longitude").distinct()
    points = with_cells(materialize(distinct, "cross_confirmation"), window_seconds)
    cells = materialize(points.groupBy(*CELL).agg(F.min("satelite").alias("lo"), F.max("satelite").alias("hi")), "cross_confirmation")
    shared = cells.where("lo <> hi")
    confirmed_here = points.join(shared, CELL, "left_semi")

    # Detections of a cell with one satellite need another one in a neighbouring cell.
    pairs = neighbouring_cells(cells, CELL).where((F.least("a.lo", "b.lo") != F.greatest("a.hi", "b.hi")))
    sides = [F.struct((F.col(f"{own}.lo") == F.col(f"{own}.hi")).alias("alone"), *[F.col(f"{own}.{c}").alias(c) for c in CELL],
                      *[F.col(f"{other}.{c}").alias(f"n{c}") for c in CELL]) for own, other in ("ab", "ba")]
    near = pairs.select(F.explode(F.array(*sides)).alias("side")).select("side.*").where("alone").drop("alone")
    q, r = points.join(near, CELL).alias("q"), points.alias("r")
    confirmed_near = q.join(r, [*[F.col(f"q.n{c}") == F.col(f"r.{c}") for c in CELL], F.col("q.satelite") != F.col("r.satelite"),
                                linked("q", "r", window_seconds)], "left_semi")
    detection = ["satelite", "data_hora", "latitude", "longitude"]
    confirmed = confirmed_here.select(*detection).unionByName(confirmed_near.select(*detection).distinct()).withColumn("confirmed", F.lit(True))
    keyed = located.select("satelite", "data_hora", "latitude", "longitude", "sigla_uf", "ano").distinct()
    flagged = keyed.join(confirmed, ["satelite", "data_hora", "latitude", "longitude"], "left")
    return flagged.groupBy("sigla_uf", "ano").agg(
        F.count("*").alias("detections"),
        F.count_if(F.coalesce(F.col("confirmed"), F.lit(False))).alias("confirmed"),
    )


def satellite_cross_confirmation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_cross_confirmation(detections(spark, data_dir))


SATELLITE_CROSS_CONFIRMATION_SQL = """
WITH k AS (SELECT DISTINCT satelite, data_hora, latitude, longitude, sigla_uf, ano FROM fire_spots
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT DISTINCT satelite, data_hora, latitude, longitude FROM k),
c AS (SELECT DISTINCT a.satelite, a.data_hora, a.latitude, a.longitude FROM p a JOIN p b
      ON a.satelite <> b.satelite AND abs(a.latitude - b.latitude) <= 0.01
     AND abs(a.longitude - b.longitude) <= 0.01
     AND abs(epoch_us(a.data_hora) - epoch_us(b.data_hora)) <= 3600000000)
SELECT k.sigla_uf, k.ano, count(*) AS detections, count(c.satelite) AS confirmed
FROM k LEFT JOIN c USING (satelite, data_hora, latitude, longitude)
GROUP BY k.sigla_uf, k.ano
"""


# ---------------------------------------------------------------------------------------
# Fire events

def _events(points: DataFrame, node: str, window_seconds: int) -> DataFrame:
    """Stored points with `component`, the smallest `node` of their fire event."""
    place = [F.col("latitude"), F.col("longitude"), epoch_micros(F.col("data_hora"))]
    return linked_groups(points, node, place, [LINK_DEGREES, LINK_DEGREES, window_seconds * 1_000_000])


def fire_event_clusters(df: DataFrame, window_seconds: int = EVENT_SECONDS) -> DataFrame:
    """Detections linked in space (0.01 degree) and time (12 hours), transitively, as events."""
    located = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = located.groupBy("satelite", "data_hora", "latitude", "longitude").agg(
        F.max("potencia_radiativa_fogo").alias("frp"), F.min("sigla_uf").alias("uf")
    )
    # Ids must not change between uses, so the numbered detections are written once.
    numbered = materialize(points.withColumn("node", F.monotonically_increasing_id()), "fire_events")
    first = F.min(F.struct("data_hora", "latitude", "longitude"))
    events = _events(numbered, "node", window_seconds).groupBy("component").agg(
        F.min("data_hora").alias("event_start"),
        first.alias("first"),
        F.max("data_hora").alias("event_end"),
        F.count("*").alias("detections"),
        F.count_distinct("satelite").alias("satellites"),
        F.max("frp").alias("max_frp"),
        F.min("uf").alias("sigla_uf"),
    )
    return events.select(
        "event_start", F.col("first.latitude").alias("first_latitude"), F.col("first.longitude").alias("first_longitude"),
        "event_end", "detections", "satellites", "max_frp", "sigla_uf",
    )


def fire_event_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fire_event_clusters(detections(spark, data_dir))


def pixel_events(pixels: DataFrame, window_seconds: int = EVENT_SECONDS) -> DataFrame:
    """Each located pixel with `event_id`, the smallest pixel_id of its fire event."""
    located = pixels.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return _events(located, "pixel_id", window_seconds).withColumnRenamed("component", "event_id")


def fire_event_clusters_dense(pixels: DataFrame) -> DataFrame:
    """One row per fire event of a high-resolution sensor, whose pixels may crowd into one place."""
    return pixel_events(pixels).groupBy("event_id").agg(
        F.min("data_hora").alias("event_start"),
        F.max("data_hora").alias("event_end"),
        F.count("*").alias("pixels"),
        F.count_distinct("satelite").alias("satellites"),
        F.max("potencia_radiativa_fogo").alias("max_frp"),
    )


def fire_event_clusters_dense_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fire_event_clusters_dense(read_table(spark, data_dir, "fire_pixels"))


def fire_growth_by_hour(pixels: DataFrame) -> DataFrame:
    """Per fire event and hour: pixels, ground newly on fire, and ground reached so far.

    Ground is counted in cells of a thousandth degree. A cell is new in the first hour in which the
    event has a pixel there, so a running count needs one row per hour and never a list of cells.
    """
    cell = [F.floor(F.col(c) * 1000).alias(name) for c, name in (("latitude", "ci"), ("longitude", "cj"))]
    hourly = pixel_events(pixels).groupBy("event_id", *cell, hour_start(F.col("data_hora")).alias("hour_start")).agg(
        F.count("*").alias("pixels"))
    hourly = materialize(hourly, "fire_growth")
    new = hourly.groupBy("event_id", "ci", "cj").agg(F.min("hour_start").alias("hour_start")).groupBy(
        "event_id", "hour_start").agg(F.count("*").alias("new_cells"))
    growth = hourly.groupBy("event_id", "hour_start").agg(F.sum("pixels").alias("pixels")).join(
        new, ["event_id", "hour_start"], "left").withColumn("new_cells", F.coalesce("new_cells", F.lit(0).cast("bigint")))
    so_far = Window.partitionBy("event_id").orderBy("hour_start")
    return growth.select("event_id", "hour_start", "pixels", "new_cells", F.sum("new_cells").over(so_far).alias("total_cells"))


def fire_growth_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fire_growth_by_hour(read_table(spark, data_dir, "fire_pixels"))
