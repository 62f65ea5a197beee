"""Reports to plan with: whom to warn, where fires cluster beyond chance, and what next year may bring."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.nearest import nearest_label
from brasa.plans.reports import detections, grid_cells

# ---------------------------------------------------------------------------------------
# Offshore and cross-border detections

def nearest_municipality(df: DataFrame) -> DataFrame:
    """Positions of detections without a municipality, with the municipality of the closest known fire."""
    position = [F.col("latitude").alias("x"), F.col("longitude").alias("y")]
    lost = df.where("id_municipio IS NULL").groupBy("latitude", "longitude").agg(F.count("*").alias("detections"))
    known = df.where("id_municipio IS NOT NULL").select(*position, F.col("id_municipio").alias("label"))
    found = nearest_label(lost.select(*position), known)
    same = F.col("latitude").eqNullSafe(F.col("x")) & F.col("longitude").eqNullSafe(F.col("y"))
    return lost.join(found, same, "left").select(
        "latitude", "longitude", "detections", F.col("label").alias("id_municipio"), "distance")


def nearest_municipality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_municipality(detections(spark, data_dir))


NEAREST_MUNICIPALITY_SQL = """
WITH lost AS (SELECT latitude, longitude, count(*) AS detections FROM fire_spots WHERE id_municipio IS NULL GROUP BY ALL),
known AS (SELECT DISTINCT latitude AS y, longitude AS x, id_municipio FROM fire_spots WHERE id_municipio IS NOT NULL),
d AS (SELECT lost.*, id_municipio, sqrt((latitude - y) * (latitude - y) + (longitude - x) * (longitude - x)) AS distance
      FROM lost LEFT JOIN known ON true),
m AS (SELECT *, min(distance) OVER (PARTITION BY latitude, longitude) AS least FROM d)
SELECT latitude, longitude, detections, min(id_municipio) AS id_municipio, min(distance) AS distance
FROM m WHERE distance <= least + 1e-9 OR distance IS NULL GROUP BY ALL
"""


# ---------------------------------------------------------------------------------------
# Clusters beyond chance

def significant_fire_cells(df: DataFrame) -> DataFrame:
    """Per year and quarter-degree cell with fires: detections, neighbouring cells, and the Getis-Ord Gi* score.

    Each cell sends its count to the cells around it, so a cell's neighbourhood is one sum. Scores
    above about 2 mark areas with more fires than chance explains.
    """
    cells = grid_cells(df, 4).groupBy("ano", "cell_lat", "cell_lon").agg(F.count("*").alias("x"))
    year = cells.groupBy("ano").agg(F.count("*").cast("double").alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation"),
                                    (F.min("x") == F.max("x")).alias("all_equal")).withColumnRenamed("ano", "year")
    around = F.array(*[F.struct(F.lit(a * 0.25).alias("up"), F.lit(b * 0.25).alias("right"))
                       for a, b in itertools.product((-1, 0, 1), repeat=2)])
    own = F.when((F.col("up") == 0) & (F.col("right") == 0), F.col("x"))
    sums = cells.select("*", F.inline(around)).groupBy(
        "ano", (F.col("cell_lat") + F.col("up")).alias("cell_lat"), (F.col("cell_lon") + F.col("right")).alias("cell_lon")).agg(
        F.max(own).alias("detections"), F.count("*").cast("int").alias("neighbours"), F.sum("x").alias("total"))
    k, n = F.col("neighbours"), F.col("n")
    z = (F.col("total") - k * F.col("mean")) / (F.col("deviation") * F.sqrt((n * k - k * k) / (n - 1)))
    scored = sums.where("detections IS NOT NULL").join(year, F.col("ano").eqNullSafe(F.col("year")))
    return scored.select("ano", "cell_lat", "cell_lon", "detections", "neighbours",
                         F.when((k < n) & ~F.col("all_equal"), z).alias("z"))


def significant_fire_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return significant_fire_cells(detections(spark, data_dir))


SIGNIFICANT_FIRE_CELLS_SQL = """
WITH c AS (SELECT ano, floor(latitude * 4) / 4 AS cell_lat, floor(longitude * 4) / 4 AS cell_lon, count(*) AS x
           FROM fire_spots WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
y AS (SELECT ano, count(*) AS n, avg(x) AS m, stddev_pop(x) AS s, min(x) = max(x) AS flat FROM c GROUP BY ano),
t AS (SELECT a.ano, a.cell_lat, a.cell_lon, a.x, count(*) AS k, sum(b.x) AS total FROM c a JOIN c b
      ON a.ano = b.ano AND abs(a.cell_lat - b.cell_lat) <= 0.25 AND abs(a.cell_lon - b.cell_lon) <= 0.25 GROUP BY ALL)
SELECT ano, cell_lat, cell_lon, x AS detections, k::INT AS neighbours,
       CASE WHEN k < n AND NOT flat THEN (total - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z
FROM t JOIN y USING (ano)
"""


# ---------------------------------------------------------------------------------------
# Next year's months

#: How much a year counts compared with the one after it: from the last year alone to all years alike.
YEAR_WEIGHTS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _weighted(months: DataFrame, last: int) -> DataFrame:
    """(sigla_uf, month, n, sums): counts, and sums over the same month of earlier years for each weight."""
    ahead = F.explode(F.sequence(F.lit(0), F.floor((last - F.col("month")) / 12).cast("int"))).alias("years")
    spread = months.select("sigla_uf", "month", "n", ahead).withColumn("month", F.col("month") + 12 * F.col("years"))
    earlier = F.col("years") > 0
    sums = [F.sum(F.when(earlier, F.col("n") * F.pow(F.lit(w), F.col("years") - 1)).otherwise(0.0)) for w in YEAR_WEIGHTS]
    return spread.groupBy("sigla_uf", "month").agg(F.sum(F.when(~earlier, F.col("n")).otherwise(0)).alias("n"), F.array(*sums).alias("sums"))


def _years_weight(first: int, weight: float) -> Column:
    """The sum of the weights of all earlier years on record; null in the record's first year."""
    years = F.floor((F.col("month") - first) / 12).cast("int")
    total = years.cast("double") if weight == 1 else (1 - F.pow(F.lit(weight), years)) / (1 - weight)
    return F.when(years > 0, total)


def monthly_state_forecast(df: DataFrame) -> DataFrame:
    """Expected detections of each state in the twelve months after the latest one.

    A month is the weighted mean of the same month in earlier years, which weigh less the longer ago
    they are. How much less is learned: every month on record is forecast from the years before it,
    and the weight with the smallest absolute errors is used. In a record of less than a year, a
    month without a predecessor takes the state's mean month.
    """
    months = df.groupBy("sigla_uf", (F.col("ano") * 12 + F.col("mes") - 1).alias("month")).agg(F.count("*").alias("n"))
    first, last = months.agg(F.min("month"), F.max("month")).first()
    if last is None:
        return df.select("sigla_uf", "ano", "mes", F.lit(0.0).alias("forecast")).limit(0)
    past = _weighted(months, last)
    errors = past.agg(*[F.sum(F.abs(F.col("n") - F.col("sums")[i] / _years_weight(first, w))) for i, w in enumerate(YEAR_WEIGHTS)]).first()
    best = min(range(len(YEAR_WEIGHTS)), key=lambda i: errors[i] or 0.0)
    mean = months.groupBy("sigla_uf").agg((F.sum("n") / (last - first + 1)).alias("mean"))
    coming = mean.select(F.col("sigla_uf").alias("state"), "mean", F.explode(F.sequence(F.lit(last + 1), F.lit(last + 12))).alias("month"))
    ahead = _weighted(months, last + 12).where(F.col("month") > last).select(
        "sigla_uf", F.col("month").alias("at"), F.col("sums")[best].alias("sum"))
    joined = coming.join(ahead, F.col("state").eqNullSafe(F.col("sigla_uf")) & (F.col("month") == F.col("at")), "left")
    forecast = F.coalesce(F.coalesce("sum", F.lit(0.0)) / _years_weight(first, YEAR_WEIGHTS[best]), "mean")
    return joined.select(F.col("state").alias("sigla_uf"), F.floor(F.col("month") / 12).cast("int").alias("ano"),
                         (F.col("month") % 12 + 1).cast("int").alias("mes"), forecast.alias("forecast"))


def monthly_state_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_state_forecast(detections(spark, data_dir))
