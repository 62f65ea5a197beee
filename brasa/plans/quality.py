"""Checks on the instruments behind the detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.keys import running_totals
from brasa.plans.reports import detections
from brasa.schema import MEASURE_COLUMNS, SENTINEL


def sensor_drift(df: DataFrame) -> DataFrame:
    """How far each satellite's readings moved from one year to the next, per measure.

    Drift is the two-sample Kolmogorov-Smirnov statistic: the greatest difference between the shares
    of both years' values at or below a number. Equal values are counted first; running counts over
    their order then give every share, and no task holds the values of a whole satellite.
    """
    measures = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in MEASURE_COLUMNS])
    read = df.select("satelite", "ano", F.inline(measures)).where(F.col("value") != SENTINEL)
    counts = read.groupBy("satelite", "column_name", "ano", "value").agg(F.count("*").alias("n"))
    # Each value counts in its own year, and as one of the year before in the next.
    none = F.lit(0).cast("bigint")
    both = F.array(F.struct(F.col("ano").alias("year"), F.col("n").alias("now"), none.alias("before")),
                   F.struct((F.col("ano") + 1).alias("year"), none.alias("now"), F.col("n").alias("before")))
    key = ["satelite", "column_name", "year"]
    paired = counts.select("satelite", "column_name", "value", F.inline(both)).groupBy(*key, "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"))
    ranked = running_totals(paired, [*key, "value"], {"now": "now_upto", "before": "before_upto"})
    years = ranked.groupBy(*key).agg(
        F.sum("now").alias("values"), F.sum("before").alias("prev_values"),
        F.min(F.col("now_upto") - F.col("now")).alias("now_start"), F.min(F.col("before_upto") - F.col("before")).alias("before_start"))
    years = years.where("values > 0 AND prev_values > 0").select(*[F.col(c).alias(f"of_{c}") for c in key], "values", "prev_values", "now_start", "before_start")
    shares = ranked.join(years, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in key])
    gap = F.abs((F.col("now_upto") - F.col("now_start")) / F.col("values") - (F.col("before_upto") - F.col("before_start")) / F.col("prev_values"))
    return shares.groupBy("satelite", "column_name", F.col("year").alias("ano")).agg(
        F.first("values").alias("values"), F.first("prev_values").alias("prev_values"), F.max(gap).alias("drift"))


def sensor_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_drift(detections(spark, data_dir))


SENSOR_DRIFT_SQL = """
WITH v AS (SELECT satelite, column_name, ano, value, count(*) AS n
           FROM (UNPIVOT (SELECT satelite, ano, dias_sem_chuva, precipitacao, risco_fogo, potencia_radiativa_fogo FROM fire_spots)
                 ON dias_sem_chuva, precipitacao, risco_fogo, potencia_radiativa_fogo INTO NAME column_name VALUE value)
           WHERE value <> -999 GROUP BY ALL),
p AS (SELECT satelite, column_name, ano, value, sum(now) AS now, sum(before) AS before
      FROM (SELECT satelite, column_name, ano, value, n AS now, 0 AS before FROM v
            UNION ALL SELECT satelite, column_name, ano + 1, value, 0, n FROM v) GROUP BY ALL),
r AS (SELECT *, sum(now) OVER upto AS u, sum(before) OVER upto AS d, sum(now) OVER whole AS n, sum(before) OVER whole AS m
      FROM p WINDOW whole AS (PARTITION BY satelite, column_name, ano), upto AS (PARTITION BY satelite, column_name, ano ORDER BY value))
SELECT satelite, column_name, ano::INT AS ano, max(n)::BIGINT AS "values", max(m)::BIGINT AS prev_values, max(abs(u / n - d / m)) AS drift
FROM r WHERE n > 0 AND m > 0 GROUP BY satelite, column_name, ano
"""
