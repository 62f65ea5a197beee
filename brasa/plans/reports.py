"""Reports over the detection table (`fire_spots`, the bronze shape without the index).

Each report is a function from the detections DataFrame to a result DataFrame, plus a
`*_job(spark, data_dir)` entry point that reads the table. Group keys are used exactly as
stored (no trimming, case folding or Unicode normalisation) and NULL keys form their own
groups, so the reports describe the data as delivered.

Each `*_SQL` constant states the same result in plain SQL over a view named `fire_spots`;
the tests run it in DuckDB and compare.

Scale notes: every report is one or two hash aggregations with map-side partial
aggregation, so hot keys (one municipality with a tenth of all rows, two states with 40%)
are reduced inside each scan task before any shuffle. Windows only ever run over
pre-aggregated rows whose group sizes are bounded by the calendar (days, months, years)
or the grid, never over raw detections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.functions.codes import grid_floor, is_clean_state_code, normalize_state_code
from brasa.functions.timecols import seconds_between
from brasa.operators import cleaning
from brasa.operators.keys import ordered_key, running_total
from brasa.operators.summary import group_summary, pivot_counts, top_k_per_group
from brasa.schema import DETECTION_COLUMNS, GOLD_KEYS, MEASURE_COLUMNS, NUMERIC_COLUMNS
from brasa.session import read_table


def detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_spots")


def _day(col: str = "data_hora") -> Column:
    return F.to_date(F.col(col))


# ---------------------------------------------------------------------------------------
# Gold summary

def gold_summary(df: DataFrame) -> DataFrame:
    """Detections and mean position per state, biome, month and year (the gold table)."""
    return group_summary(df, GOLD_KEYS)


GOLD_SUMMARY_SQL = """
SELECT sigla_uf, bioma, mes, ano, count(*) AS total_focos,
       avg(latitude) AS lat_media, avg(longitude) AS lon_media
FROM fire_spots GROUP BY sigla_uf, bioma, mes, ano
"""


# ---------------------------------------------------------------------------------------
# Missing-value profiling

def sentinel_by_state(df: DataFrame) -> DataFrame:
    """Rows with coded-missing days without rain per state, largest count first, numbered."""
    counts = cleaning.count_by(df, ["sigla_uf"], cleaning.is_sentinel("dias_sem_chuva"))
    ranked = ordered_key(counts, [F.col("count").desc(), F.col("sigla_uf").asc_nulls_first()], name="pos")
    return ranked.select(F.col("pos").cast("int").alias("pos"), "sigla_uf", "count")


SENTINEL_BY_STATE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, sigla_uf ASC NULLS FIRST) AS INTEGER) AS pos,
       sigla_uf, count(*) AS count
FROM fire_spots WHERE dias_sem_chuva = -999 GROUP BY sigla_uf
"""


def sentinel_by_location(df: DataFrame) -> DataFrame:
    """Coded-missing days without rain per exact position and state."""
    return cleaning.count_by(df, ["latitude", "longitude", "sigla_uf"], cleaning.is_sentinel("dias_sem_chuva"))


SENTINEL_BY_LOCATION_SQL = """
SELECT latitude, longitude, sigla_uf, count(*) AS count
FROM fire_spots WHERE dias_sem_chuva = -999 GROUP BY latitude, longitude, sigla_uf
"""


def missing_value_counts(df: DataFrame) -> DataFrame:
    """-999 codes, NULLs and NULLs after cleaning for each measure column."""
    return cleaning.missing_value_counts(df, MEASURE_COLUMNS)


MISSING_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS total_rows,
       CAST(count(*) FILTER (WHERE {c} = -999) AS BIGINT) AS sentinel_rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE {c} = -999 OR {c} IS NULL) AS BIGINT) AS null_after_clean
FROM fire_spots"""
    for c in MEASURE_COLUMNS
)


def column_profile(df: DataFrame) -> DataFrame:
    """Present values, codes, distinct values, range and mean of real values per column."""
    return cleaning.column_profile(df, NUMERIC_COLUMNS)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS non_null,
       CAST(count(*) FILTER (WHERE {c} = -999) AS BIGINT) AS sentinel,
       count(DISTINCT {c}) AS distinct_values,
       CAST(min({c}) FILTER (WHERE {c} <> -999) AS DOUBLE) AS min_value,
       CAST(max({c}) FILTER (WHERE {c} <> -999) AS DOUBLE) AS max_value,
       avg(CAST({c} AS DOUBLE)) FILTER (WHERE {c} <> -999) AS mean_value
FROM fire_spots"""
    for c in NUMERIC_COLUMNS
)


# ---------------------------------------------------------------------------------------
# Duplicates and data-quality checks

def dedup_detections(df: DataFrame) -> DataFrame:
    """One row per distinct detection row with how many copies the source held."""
    return df.groupBy(*DETECTION_COLUMNS).agg(F.count("*").alias("copies"))


DEDUP_DETECTIONS_SQL = f"""
SELECT {", ".join(DETECTION_COLUMNS)}, count(*) AS copies
FROM fire_spots GROUP BY ALL
"""


def detection_conflicts(df: DataFrame) -> DataFrame:
    """Detections (satellite, time, position) reported in two or more differing rows."""
    identity = ["satelite", "data_hora", "latitude", "longitude"]
    distinct_rows = df.groupBy(*DETECTION_COLUMNS).agg(F.count("*").alias("n"))
    per_identity = distinct_rows.groupBy(*identity).agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("variants"),
        F.min("potencia_radiativa_fogo").alias("frp_min"),
        F.max("potencia_radiativa_fogo").alias("frp_max"),
    )
    return per_identity.where(F.col("variants") >= 2).select(
        *identity, F.col("rows").cast("bigint").alias("rows"), "variants", "frp_min", "frp_max"
    )


DETECTION_CONFLICTS_SQL = f"""
WITH d AS (SELECT {", ".join(DETECTION_COLUMNS)}, count(*) AS n FROM fire_spots GROUP BY ALL)
SELECT satelite, data_hora, latitude, longitude, CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS variants, min(potencia_radiativa_fogo) AS frp_min,
       max(potencia_radiativa_fogo) AS frp_max
FROM d GROUP BY satelite, data_hora, latitude, longitude HAVING count(*) >= 2
"""


def month_stamp_mismatch(df: DataFrame) -> DataFrame:
    """Detections whose stamped year and month differ from those of their detection time."""
    ty = F.year("data_hora")
    tm = F.month("data_hora")
    mismatched = df.where(~((F.col("ano") == ty) & (F.col("mes") == tm)))
    return mismatched.groupBy("ano", "mes", ty.alias("time_year"), tm.alias("time_month")).agg(
        F.count("*").alias("rows")
    )


MONTH_STAMP_MISMATCH_SQL = """
SELECT ano, mes, CAST(year(data_hora) AS INTEGER) AS time_year,
       CAST(month(data_hora) AS INTEGER) AS time_month, count(*) AS rows
FROM fire_spots WHERE NOT (ano = year(data_hora) AND mes = month(data_hora))
GROUP BY ALL
"""


def state_code_variants(df: DataFrame) -> DataFrame:
    """Stored state codes that are not two capital letters, with their normalised form."""
    counts = df.where(F.col("sigla_uf").isNotNull()).groupBy(F.col("sigla_uf").alias("raw")).agg(
        F.count("*").alias("rows")
    )
    dirty = counts.where(~is_clean_state_code(F.col("raw")))
    return dirty.select("raw", normalize_state_code(F.col("raw")).alias("normalized"), "rows")


STATE_CODE_VARIANTS_SQL = """
SELECT sigla_uf AS raw,
       CASE WHEN regexp_full_match(upper(trim(sigla_uf)), '[A-Z]{2}') THEN upper(trim(sigla_uf)) END AS normalized,
       count(*) AS rows
FROM fire_spots
WHERE sigla_uf IS NOT NULL AND NOT regexp_full_match(sigla_uf, '[A-Z]{2}')
GROUP BY sigla_uf
"""


# ---------------------------------------------------------------------------------------
# Calendar reports

MONTH_NAMES = [f"m{m:02d}" for m in range(1, 13)]


def state_month_pivot(df: DataFrame) -> DataFrame:
    """Detections per state and year with one column per stamped month."""
    return pivot_counts(df, ["sigla_uf", "ano"], "mes", list(range(1, 13)), MONTH_NAMES)


STATE_MONTH_PIVOT_SQL = (
    "SELECT sigla_uf, ano, "
    + ", ".join(f"count(*) FILTER (WHERE mes = {m}) AS m{m:02d}" for m in range(1, 13))
    + ", count(*) AS total FROM fire_spots GROUP BY sigla_uf, ano"
)


def dryness_rain_profile(df: DataFrame) -> DataFrame:
    """Mean days without rain (codes excluded) and mean rainfall per state and month."""
    dry = cleaning.known_value("dias_sem_chuva")
    return df.groupBy("sigla_uf", "mes").agg(
        F.count("*").alias("detections"),
        F.avg(dry).alias("dry_days_mean"),
        F.count(dry).alias("dry_days_known"),
        F.avg("precipitacao").alias("rain_mean"),
    )


DRYNESS_RAIN_PROFILE_SQL = """
SELECT sigla_uf, mes, count(*) AS detections,
       avg(dias_sem_chuva) FILTER (WHERE dias_sem_chuva <> -999) AS dry_days_mean,
       count(dias_sem_chuva) FILTER (WHERE dias_sem_chuva <> -999) AS dry_days_known,
       avg(precipitacao) AS rain_mean
FROM fire_spots GROUP BY sigla_uf, mes
"""


def daily_state_counts(df: DataFrame) -> DataFrame:
    """Detections per calendar day and state, with mean and peak radiative power."""
    return df.groupBy(_day().alias("day"), "sigla_uf").agg(
        F.count("*").alias("detections"),
        F.avg("potencia_radiativa_fogo").alias("frp_mean"),
        F.max("potencia_radiativa_fogo").alias("frp_max"),
    )


DAILY_STATE_COUNTS_SQL = """
SELECT CAST(data_hora AS DATE) AS day, sigla_uf, count(*) AS detections,
       avg(potencia_radiativa_fogo) AS frp_mean, max(potencia_radiativa_fogo) AS frp_max
FROM fire_spots GROUP BY ALL
"""


def rolling_7day_state(df: DataFrame) -> DataFrame:
    """Per state and day: detections that day and over the trailing seven calendar days.

    The range window runs over daily counts (at most one row per state and day), ordered
    by the day number, so calendar gaps count as zero.
    """
    daily = df.groupBy("sigla_uf", _day().alias("day")).agg(F.count("*").alias("detections"))
    day_number = F.unix_date("day")
    w = Window.partitionBy("sigla_uf").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select("sigla_uf", "day", "detections", F.sum("detections").over(w).alias("detections_7d"))


ROLLING_7DAY_STATE_SQL = """
WITH d AS (SELECT sigla_uf, CAST(data_hora AS DATE) AS day, count(*) AS detections
           FROM fire_spots GROUP BY ALL)
SELECT a.sigla_uf, a.day, a.detections, CAST(sum(b.detections) AS BIGINT) AS detections_7d
FROM d a JOIN d b ON a.sigla_uf IS NOT DISTINCT FROM b.sigla_uf
 AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.sigla_uf, a.day, a.detections
"""


def monthly_yoy(df: DataFrame) -> DataFrame:
    """Per state and stamped month: detections against the same month a year earlier."""
    monthly = df.groupBy("sigla_uf", "ano", "mes").agg(F.count("*").alias("detections"))
    w = Window.partitionBy("sigla_uf", "mes").orderBy("ano").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("detections").over(w), F.lit(0)).cast("bigint")
    out = monthly.select("sigla_uf", "ano", "mes", "detections", prev.alias("prev_year"))
    return out.withColumn("change", F.col("detections") - F.col("prev_year"))


MONTHLY_YOY_SQL = """
WITH m AS (SELECT sigla_uf, ano, mes, count(*) AS detections FROM fire_spots GROUP BY ALL)
SELECT a.sigla_uf, a.ano, a.mes, a.detections, coalesce(b.detections, 0) AS prev_year,
       a.detections - coalesce(b.detections, 0) AS change
FROM m a LEFT JOIN m b ON a.sigla_uf IS NOT DISTINCT FROM b.sigla_uf
 AND a.mes = b.mes AND b.ano = a.ano - 1
"""


def cumulative_year_counts(df: DataFrame) -> DataFrame:
    """Per state: detections per stamped month and the running total within the year."""
    monthly = df.groupBy("sigla_uf", "ano", "mes").agg(F.count("*").alias("detections"))
    w = Window.partitionBy("sigla_uf", "ano").orderBy("mes").rangeBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("year_to_date", F.sum("detections").over(w).cast("bigint"))


CUMULATIVE_YEAR_COUNTS_SQL = """
WITH m AS (SELECT sigla_uf, ano, mes, count(*) AS detections FROM fire_spots GROUP BY ALL)
SELECT sigla_uf, ano, mes, detections,
       CAST(sum(detections) OVER (PARTITION BY sigla_uf, ano ORDER BY mes) AS BIGINT) AS year_to_date
FROM m
"""


def biome_share_by_year(df: DataFrame) -> DataFrame:
    """Share of each year's detections that fell in each biome."""
    counts = df.groupBy("ano", "bioma").agg(F.count("*").alias("detections"))
    year_total = F.sum("detections").over(Window.partitionBy("ano"))
    return counts.withColumn("share", F.col("detections") / year_total)


BIOME_SHARE_BY_YEAR_SQL = """
WITH c AS (SELECT ano, bioma, count(*) AS detections FROM fire_spots GROUP BY ALL)
SELECT ano, bioma, detections, detections / sum(detections) OVER (PARTITION BY ano) AS share FROM c
"""


def satellite_summary(df: DataFrame) -> DataFrame:
    """Per satellite and stamped year: detections, first and last time, mean power."""
    return df.groupBy("satelite", "ano").agg(
        F.count("*").alias("detections"),
        F.min("data_hora").alias("first_seen"),
        F.max("data_hora").alias("last_seen"),
        F.avg("potencia_radiativa_fogo").alias("frp_mean"),
    )


SATELLITE_SUMMARY_SQL = """
SELECT satelite, ano, count(*) AS detections, min(data_hora) AS first_seen,
       max(data_hora) AS last_seen, avg(potencia_radiativa_fogo) AS frp_mean
FROM fire_spots GROUP BY ALL
"""


def first_detection_per_municipality(df: DataFrame) -> DataFrame:
    """The first detection of each stamped year in each municipality and its satellite.

    The least (data_hora, satelite) pair gives both the time and, among ties, the least
    satellite name in binary order, in one partial-aggregating min.
    """
    first = F.min(F.struct("data_hora", "satelite"))
    agg = df.where(F.col("id_municipio").isNotNull()).groupBy("id_municipio", "ano").agg(
        first.alias("first"), F.count("*").alias("detections")
    )
    return agg.select(
        "id_municipio", "ano", F.col("first.data_hora").alias("first_seen"),
        F.col("first.satelite").alias("first_satelite"), "detections",
    )


FIRST_DETECTION_PER_MUNICIPALITY_SQL = """
SELECT id_municipio, ano, min(data_hora) AS first_seen,
       min(satelite) FILTER (WHERE data_hora = first_t) AS first_satelite, count(*) AS detections
FROM (SELECT *, min(data_hora) OVER (PARTITION BY id_municipio, ano) AS first_t
      FROM fire_spots WHERE id_municipio IS NOT NULL)
GROUP BY id_municipio, ano
"""


def longest_fire_streak(df: DataFrame) -> DataFrame:
    """Longest run of consecutive calendar days with fire per municipality and year.

    Gaps and islands over distinct fire days: consecutive days share day - row_number.
    The window sees at most one row per day (366 per group).
    """
    days = df.where(F.col("id_municipio").isNotNull()).select(
        "id_municipio", _day().alias("day")
    ).withColumn("year", F.year("day")).distinct()
    w = Window.partitionBy("id_municipio", "year").orderBy("day")
    islands = days.withColumn("island", F.date_sub(F.col("day"), F.row_number().over(w)))
    runs = islands.groupBy("id_municipio", "year", "island").agg(
        F.count("*").alias("length"), F.min("day").alias("start")
    )
    best = runs.groupBy("id_municipio", "year").agg(
        F.sum("length").alias("fire_days"),
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("start"))).alias("best"),
    )
    return best.select(
        "id_municipio", "year", F.col("fire_days").cast("bigint").alias("fire_days"),
        (-F.col("best.neg")).cast("int").alias("streak_days"), F.col("best.start").alias("streak_start"),
    )


LONGEST_FIRE_STREAK_SQL = """
WITH d AS (SELECT DISTINCT id_municipio, CAST(data_hora AS DATE) AS day,
                  CAST(year(CAST(data_hora AS DATE)) AS INTEGER) AS year
           FROM fire_spots WHERE id_municipio IS NOT NULL),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY id_municipio, year ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT id_municipio, year, island, count(*) AS length, min(day) AS start FROM i GROUP BY ALL)
SELECT id_municipio, year, CAST(sum(length) AS BIGINT) AS fire_days,
       CAST(max(length) AS INTEGER) AS streak_days,
       min(start) FILTER (WHERE length = mx) AS streak_start
FROM (SELECT *, max(length) OVER (PARTITION BY id_municipio, year) AS mx FROM r)
GROUP BY id_municipio, year
"""


def satellite_gaps(df: DataFrame) -> DataFrame:
    """Longest silence between consecutive detections of each satellite per calendar month.

    Gaps are taken between distinct times, so the window sees at most one row per second of
    the month for each satellite.
    """
    month_start = F.trunc(_day(), "month")
    counts = df.groupBy("satelite", month_start.alias("month_start")).agg(F.count("*").alias("detections"))
    times = df.select("satelite", month_start.alias("month_start"), "data_hora").distinct()
    w = Window.partitionBy("satelite", "month_start").orderBy("data_hora")
    gaps = times.withColumn(
        "gap", seconds_between(F.lag("data_hora").over(w), F.col("data_hora"))
    ).groupBy("satelite", "month_start").agg(F.max("gap").cast("bigint").alias("max_gap_seconds"))
    return counts.join(gaps, ["satelite", "month_start"], "inner").select(
        "satelite", "month_start", "detections", "max_gap_seconds"
    )


SATELLITE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT satelite, CAST(date_trunc('month', data_hora) AS DATE) AS month_start, data_hora FROM fire_spots),
gg AS (SELECT satelite, month_start,
              CAST(max(date_diff('second', prev, data_hora)) AS BIGINT) AS max_gap_seconds
       FROM (SELECT *, lag(data_hora) OVER (PARTITION BY satelite, month_start ORDER BY data_hora) AS prev FROM t)
       GROUP BY ALL)
SELECT c.satelite, c.month_start, c.detections, gg.max_gap_seconds
FROM (SELECT satelite, CAST(date_trunc('month', data_hora) AS DATE) AS month_start, count(*) AS detections
      FROM fire_spots GROUP BY ALL) c
JOIN gg ON c.satelite = gg.satelite AND c.month_start = gg.month_start
"""


# ---------------------------------------------------------------------------------------
# Municipality statistics

FIRST_YEAR, LAST_YEAR = 2019, 2024
N_MONTHS = (LAST_YEAR - FIRST_YEAR + 1) * 12


def municipality_anomaly_months(df: DataFrame) -> DataFrame:
    """Months in which a municipality had more than mean + 3 standard deviations detections.

    Mean and population deviation run over all 72 months of 2019-2024, months without
    detections counting as 0. They come from the sums s1 = sum(c) and s2 = sum(c^2) over
    the months with detections, and the test c > mean + 3*std is made exactly in integers:
    72c - s1 > 3*sqrt(72*s2 - s1^2).
    """
    n = N_MONTHS
    monthly = df.where(
        F.col("id_municipio").isNotNull() & F.col("ano").between(FIRST_YEAR, LAST_YEAR) & F.col("mes").between(1, 12)
    ).groupBy("id_municipio", "ano", "mes").agg(F.count("*").alias("detections"))
    w = Window.partitionBy("id_municipio")
    # Squares of counts outgrow 64 bits; 38 decimal digits hold those of any count.
    count = F.col("detections").cast("decimal(20, 0)")
    s1 = F.sum("detections").over(w)
    s2 = F.sum((count * count).cast("decimal(38, 0)")).over(w).cast("decimal(38, 0)")
    stats = monthly.withColumn("s1", s1).withColumn("s2", s2)
    total = F.col("s1").cast("decimal(20, 0)")
    spread = (F.col("s2") * n).cast("decimal(38, 0)") - (total * total).cast("decimal(38, 0)")
    excess = (count * n - total).cast("decimal(20, 0)")
    flagged = stats.where((spread > 0) & (excess > 0) & (excess * excess > spread * 9))
    return flagged.select(
        "id_municipio", "ano", "mes", "detections",
        (F.col("s1") / n).alias("mean_month"),
        (F.sqrt(spread.cast("double")) / n).alias("std_month"),
    )


MUNICIPALITY_ANOMALY_MONTHS_SQL = """
WITH c AS (SELECT id_municipio, ano, mes, count(*) AS detections FROM fire_spots
           WHERE id_municipio IS NOT NULL AND ano BETWEEN 2019 AND 2024 AND mes BETWEEN 1 AND 12 GROUP BY ALL),
s AS (SELECT id_municipio, sum(detections) AS s1, sum(detections * detections) AS s2 FROM c GROUP BY id_municipio)
SELECT c.id_municipio, c.ano, c.mes, c.detections, s1 / 72.0 AS mean_month,
       sqrt(CAST(72 * s2 - s1 * s1 AS DOUBLE)) / 72.0 AS std_month
FROM c JOIN s USING (id_municipio)
WHERE 72 * s2 - s1 * s1 > 0 AND 72 * detections - s1 > 0
  AND (72 * detections - s1) * (72 * detections - s1) > 9 * (72 * s2 - s1 * s1)
"""


def municipality_trend(df: DataFrame) -> DataFrame:
    """Least-squares slope of yearly detections per municipality over 2019-2024.

    With years t = 2019..2024 (zeros included), the slope is sum((t - 2021.5) * y(t)) / 17.5,
    which is a plain sum over the rows: one aggregation, no per-year table.
    """
    years = list(range(FIRST_YEAR, LAST_YEAR + 1))
    centre = sum(years) / len(years)
    sxx = sum((t - centre) ** 2 for t in years)
    rows = df.where(F.col("id_municipio").isNotNull() & F.col("ano").between(FIRST_YEAR, LAST_YEAR))
    return rows.groupBy("id_municipio").agg(
        F.count("*").alias("total"),
        (F.sum(F.col("ano") - F.lit(centre)) / F.lit(sxx)).alias("slope"),
    )


MUNICIPALITY_TREND_SQL = """
WITH y AS (SELECT id_municipio, ano, count(*) AS n FROM fire_spots
           WHERE id_municipio IS NOT NULL AND ano BETWEEN 2019 AND 2024 GROUP BY ALL)
SELECT id_municipio, CAST(sum(n) AS BIGINT) AS total, sum((ano - 2021.5) * n) / 17.5 AS slope
FROM y GROUP BY id_municipio
"""


# ---------------------------------------------------------------------------------------
# Distributions and statistics

def frp_histogram(df: DataFrame) -> DataFrame:
    """Radiative power per biome in power-of-two bins: [0, 1), [1, 2), [2, 4), ..."""
    v = F.col("potencia_radiativa_fogo")
    guess = F.floor(F.log2(v))
    # log2 may land a hair off at exact powers of two; step the exponent to the exact one.
    k = (
        F.when(F.pow(F.lit(2.0), guess + 1) <= v, guess + 1)
        .when(F.pow(F.lit(2.0), guess) > v, guess - 1)
        .otherwise(guess)
    )
    low = F.when(v < 1, F.lit(0.0)).otherwise(F.pow(F.lit(2.0), k))
    high = F.when(v < 1, F.lit(1.0)).otherwise(F.pow(F.lit(2.0), k + 1))
    binned = df.where(v.isNotNull()).select("bioma", low.alias("bin_low"), high.alias("bin_high"))
    return binned.groupBy("bioma", "bin_low", "bin_high").agg(F.count("*").alias("values"))


FRP_HISTOGRAM_SQL = """
WITH b AS (SELECT bioma, potencia_radiativa_fogo AS v,
                  CASE WHEN potencia_radiativa_fogo < 1 THEN -1
                       ELSE floor(log2(potencia_radiativa_fogo)) END AS g FROM fire_spots
           WHERE potencia_radiativa_fogo IS NOT NULL),
k AS (SELECT bioma, v, CASE WHEN g < 0 THEN NULL
                            WHEN pow(2.0, g + 1) <= v THEN g + 1
                            WHEN pow(2.0, g) > v THEN g - 1 ELSE g END AS k FROM b)
SELECT bioma, CASE WHEN k IS NULL THEN 0.0 ELSE pow(2.0, k) END AS bin_low,
       CASE WHEN k IS NULL THEN 1.0 ELSE pow(2.0, k + 1) END AS bin_high, count(*) AS values
FROM k GROUP BY ALL
"""


def drought_frp_correlation(df: DataFrame) -> DataFrame:
    """Per biome: Pearson correlation of days without rain with radiative power."""
    pairs = df.where(cleaning.is_known("dias_sem_chuva") & F.col("potencia_radiativa_fogo").isNotNull())
    x, y = F.col("dias_sem_chuva"), F.col("potencia_radiativa_fogo")
    stats = pairs.groupBy("bioma").agg(
        F.count("*").alias("pairs"),
        F.corr(x, y).alias("r"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
    )
    valid = (F.col("pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select("bioma", "pairs", F.when(valid, F.col("r")).alias("correlation"))


DROUGHT_FRP_CORRELATION_SQL = """
SELECT bioma, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(dias_sem_chuva) > 0 AND var_pop(potencia_radiativa_fogo) > 0
            THEN corr(dias_sem_chuva, potencia_radiativa_fogo) END AS correlation
FROM fire_spots
WHERE dias_sem_chuva IS NOT NULL AND dias_sem_chuva <> -999 AND potencia_radiativa_fogo IS NOT NULL
GROUP BY bioma
"""


def exact_frp_quantiles(df: DataFrame, probabilities=(0.5, 0.9), names=("median", "p90")) -> DataFrame:
    """Exact order statistics of radiative power per biome: the ceil(p*n)-th smallest value.

    Values are first counted per (biome, value), which partial aggregation shrinks to the
    distinct values. A distributed running count over (biome, value) order then places
    every distinct value's rank range; subtracting the counts of earlier biomes (one row per
    biome) makes the ranks per biome, and each wanted rank is found by a filter. No task
    holds a whole biome.
    """
    v = "potencia_radiativa_fogo"
    per_value = df.where(F.col(v).isNotNull()).groupBy("bioma", v).agg(F.count("*").alias("n"))
    ranked = running_total(per_value, [F.col("bioma").asc_nulls_first(), F.col(v).asc()], "n", "upto")
    totals = per_value.groupBy(F.col("bioma").alias("b")).agg(F.sum("n").alias("total"))
    earlier = Window.orderBy(F.col("b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    joined = ranked.join(offsets, ranked["bioma"].eqNullSafe(offsets["b"])).drop("b")
    local = joined.withColumn("upto", F.col("upto") - F.col("before"))
    aggs = [F.first("total").alias("values")]
    for p, name in zip(probabilities, names):
        target = F.ceil(F.col("total") * F.lit(p))
        hit = (F.col("upto") >= target) & (F.col("upto") - F.col("n") < target)
        aggs.append(F.max(F.when(hit, F.col(v))).alias(name))
    return local.groupBy("bioma").agg(*aggs).select(
        "bioma", F.col("values").cast("bigint").alias("values"), *names
    )


def exact_frp_median(df: DataFrame) -> DataFrame:
    """Exact lower median and 90th percentile of radiative power per biome."""
    return exact_frp_quantiles(df, (0.5, 0.9), ("median", "p90"))


EXACT_FRP_MEDIAN_SQL = """
WITH r AS (SELECT bioma, potencia_radiativa_fogo AS v,
                  row_number() OVER (PARTITION BY bioma ORDER BY potencia_radiativa_fogo) AS rn,
                  count(*) OVER (PARTITION BY bioma) AS n
           FROM fire_spots WHERE potencia_radiativa_fogo IS NOT NULL)
SELECT bioma, max(n) AS values,
       max(v) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median,
       max(v) FILTER (WHERE rn = CAST(ceil(n * 0.9) AS BIGINT)) AS p90
FROM r GROUP BY bioma
"""


def approx_frp_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of radiative power per biome.

    Spark's percentile_approx keeps a mergeable quantile summary per group (partial
    aggregation, bounded memory) with rank error at most n / accuracy, well inside 1% of n.
    The three quantiles come from the same summary, so they are ordered.
    """
    v = F.col("potencia_radiativa_fogo")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    agg = df.where(v.isNotNull()).groupBy("bioma").agg(F.count("*").alias("values"), q.alias("q"))
    return agg.select("bioma", "values", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_distinct_municipalities(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Detections and an estimate of distinct municipalities per state and stamped year.

    HyperLogLog++ with 1% relative standard deviation; its sketches merge map-side, so no
    municipality list is ever shuffled. A group with no municipality gets exactly 0.
    """
    return df.groupBy("sigla_uf", "ano").agg(
        F.count("*").alias("detections"),
        F.approx_count_distinct("id_municipio", rsd).cast("bigint").alias("municipalities"),
    )


APPROX_DISTINCT_MUNICIPALITIES_SQL = """
SELECT sigla_uf, ano, count(*) AS detections, count(DISTINCT id_municipio) AS municipalities
FROM fire_spots GROUP BY ALL
"""


# ---------------------------------------------------------------------------------------
# Grid reports

def grid_cells(df: DataFrame, cells_per_degree: int) -> DataFrame:
    located = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.withColumn("cell_lat", grid_floor(F.col("latitude"), cells_per_degree)).withColumn(
        "cell_lon", grid_floor(F.col("longitude"), cells_per_degree)
    )


def grid_density(df: DataFrame) -> DataFrame:
    """Monthly detections and peak radiative power on a quarter-degree grid."""
    return grid_cells(df, 4).groupBy("ano", "mes", "cell_lat", "cell_lon").agg(
        F.count("*").alias("detections"), F.max("potencia_radiativa_fogo").alias("frp_max")
    )


GRID_DENSITY_SQL = """
SELECT ano, mes, floor(latitude * 4) / 4 AS cell_lat, floor(longitude * 4) / 4 AS cell_lon,
       count(*) AS detections, max(potencia_radiativa_fogo) AS frp_max
FROM fire_spots WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
"""


def top_grid_cells(df: DataFrame, k: int = 10) -> DataFrame:
    """The k quarter-degree cells with most detections per state and stamped year."""
    counts = grid_cells(df, 4).groupBy("sigla_uf", "ano", "cell_lat", "cell_lon").agg(F.count("*").alias("detections"))
    order = [F.col("detections").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    ranked = top_k_per_group(counts, ["sigla_uf", "ano"], order, k)
    return ranked.select("sigla_uf", "ano", F.col("rank").cast("int"), "cell_lat", "cell_lon", "detections")


TOP_GRID_CELLS_SQL = """
WITH c AS (SELECT sigla_uf, ano, floor(latitude * 4) / 4 AS cell_lat, floor(longitude * 4) / 4 AS cell_lon,
                  count(*) AS detections
           FROM fire_spots WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sigla_uf, ano ORDER BY detections DESC, cell_lat, cell_lon) AS INTEGER) AS rank FROM c)
SELECT sigla_uf, ano, rank, cell_lat, cell_lon, detections FROM r WHERE rank <= 10
"""


def approx_top_cells(df: DataFrame, k: int = 20) -> DataFrame:
    """The k tenth-degree cells with most detections over the whole record, ranked 1..k.

    The cell key space is bounded by the map (3600 x 1800 tenth-degree cells at most), so an
    exact partial-aggregating count costs no more than a sketch and its error is zero, well
    within any stated bound. Top-k then keeps k rows per task before the final merge.
    """
    counts = grid_cells(df, 10).groupBy("cell_lat", "cell_lon").agg(F.count("*").alias("detections"))
    order = [F.col("detections").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "cell_lat", "cell_lon", "detections"
    )


def top_municipalities(df: DataFrame, k: int = 5) -> DataFrame:
    """The k municipalities with most detections per state and stamped year, with share."""
    located = df.where(F.col("id_municipio").isNotNull())
    counts = located.groupBy("sigla_uf", "ano", "id_municipio").agg(F.count("*").alias("detections"))
    total = F.sum("detections").over(Window.partitionBy("sigla_uf", "ano"))
    with_share = counts.withColumn("share", F.col("detections") / total)
    ranked = top_k_per_group(with_share, ["sigla_uf", "ano"], [F.col("detections").desc(), F.col("id_municipio").asc()], k)
    return ranked.select("sigla_uf", "ano", F.col("rank").cast("int"), "id_municipio", "detections", "share")


TOP_MUNICIPALITIES_SQL = """
WITH c AS (SELECT sigla_uf, ano, id_municipio, count(*) AS detections
           FROM fire_spots WHERE id_municipio IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sigla_uf, ano ORDER BY detections DESC, id_municipio) AS INTEGER) AS rank,
             detections / sum(detections) OVER (PARTITION BY sigla_uf, ano) AS share FROM c)
SELECT sigla_uf, ano, rank, id_municipio, detections, share FROM r WHERE rank <= 5
"""


def state_biome_rollup(df: DataFrame) -> DataFrame:
    """Detections per state and biome, per-state subtotals and the grand total."""
    rolled = df.rollup("sigla_uf", "bioma").agg(F.count("*").alias("detections"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "sigla_uf", "bioma", "detections")


STATE_BIOME_ROLLUP_SQL = """
SELECT 'detail' AS level, sigla_uf, bioma, count(*) AS detections FROM fire_spots GROUP BY sigla_uf, bioma
UNION ALL SELECT 'state', sigla_uf, NULL, count(*) FROM fire_spots GROUP BY sigla_uf
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM fire_spots
"""


# ---------------------------------------------------------------------------------------
# Sampling and keys

def stratified_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42, fractions: dict | None = None,
                      strata: str = "sigla_uf") -> DataFrame:
    """Keep each row independently with its stratum's probability (default `fraction`).

    Chance comes from a hash of the seed, the row's values and its number among equal rows, so
    the same rows and seed give the same sample however the input is split.
    """
    prob = F.lit(float(fraction))
    if fractions:
        mapping = F.create_map(*[x for k, p in fractions.items() for x in (F.lit(k), F.lit(float(p)))])
        prob = F.coalesce(mapping[F.col(strata)], prob)
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_copy", *df.columns), 11) / float(1 << 53)
    return numbered.where(chance < prob).select(*df.columns)


def ordered_detections(df: DataFrame) -> DataFrame:
    """Every row with a consecutive id 1..N by detection time, then position (NULLs first)."""
    return ordered_key(df.select(*DETECTION_COLUMNS), ["data_hora", "latitude", "longitude"], name="id")


# ---------------------------------------------------------------------------------------
# Entry points: each reads the detection table from `data_dir`.

def gold_summary_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_summary(detections(spark, data_dir))


def sentinel_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinel_by_state(detections(spark, data_dir))


def sentinel_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinel_by_location(detections(spark, data_dir))


def missing_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_value_counts(detections(spark, data_dir))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(detections(spark, data_dir))


def dedup_detections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_detections(detections(spark, data_dir))


def detection_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection_conflicts(detections(spark, data_dir))


def month_stamp_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_stamp_mismatch(detections(spark, data_dir))


def state_code_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_code_variants(detections(spark, data_dir))


def state_month_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_month_pivot(detections(spark, data_dir))


def dryness_rain_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dryness_rain_profile(detections(spark, data_dir))


def daily_state_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_state_counts(detections(spark, data_dir))


def rolling_7day_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_state(detections(spark, data_dir))


def monthly_yoy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_yoy(detections(spark, data_dir))


def cumulative_year_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_year_counts(detections(spark, data_dir))


def biome_share_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return biome_share_by_year(detections(spark, data_dir))


def satellite_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_summary(detections(spark, data_dir))


def first_detection_per_municipality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_detection_per_municipality(detections(spark, data_dir))


def longest_fire_streak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_fire_streak(detections(spark, data_dir))


def satellite_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return satellite_gaps(detections(spark, data_dir))


def municipality_anomaly_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return municipality_anomaly_months(detections(spark, data_dir))


def municipality_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return municipality_trend(detections(spark, data_dir))


def frp_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frp_histogram(detections(spark, data_dir))


def drought_frp_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drought_frp_correlation(detections(spark, data_dir))


def exact_frp_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_frp_median(detections(spark, data_dir))


def approx_frp_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_frp_quantiles(detections(spark, data_dir))


def approx_distinct_municipalities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_municipalities(detections(spark, data_dir))


def grid_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_density(detections(spark, data_dir))


def top_grid_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_grid_cells(detections(spark, data_dir))


def approx_top_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_cells(detections(spark, data_dir))


def top_municipalities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_municipalities(detections(spark, data_dir))


def state_biome_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_biome_rollup(detections(spark, data_dir))


def stratified_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_sample(detections(spark, data_dir))


def ordered_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered_detections(detections(spark, data_dir))
