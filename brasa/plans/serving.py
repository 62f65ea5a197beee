"""The top-hotspots serving query, its request log and the caches that serve it.

`top_hotspots` answers one request: the busiest gold rows, optionally for one state code
typed in any case and one year. The request-log jobs answer or profile many logged
requests at once, as Spark joins rather than one query per request.

Arguments follow the serving endpoint: an empty state or year 0 means "no filter"; the
state argument is upper-cased but the stored column is not, so a stored 'mt' never matches;
the limit defaults to 100 and must lie in 1..10000; a year or limit that is not an integer
written as an optional '-' and digits refuses the request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.functions.codes import is_clean_state_code
from brasa.functions.parsing import parse_signed_int
from brasa.functions.timecols import hour_start
from brasa.operators.summary import filter_code_upper, top_k
from brasa.plans.reports import detections, gold_summary
from brasa.schema import DEFAULT_LIMIT, GOLD_KEYS, MAX_LIMIT, SERVING_COLUMNS
from brasa.session import read_table


def serving_order() -> list[Column]:
    """Most detections first, then the gold keys ascending with NULLs first."""
    return [F.col("total_focos").desc()] + [F.col(k).asc_nulls_first() for k in GOLD_KEYS]

# Rows of one filter combination are ranked in this many hash buckets first, so the
# unfiltered combination (every gold row) never has to be sorted by a single task.
_RANK_BUCKETS = 64


def check_limit(limit: int) -> int:
    if not isinstance(limit, int) or isinstance(limit, bool):
        raise ValueError(f"limit must be an integer, got {limit!r}")
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must lie in 1..{MAX_LIMIT}, got {limit}")
    return limit


def top_hotspots(gold: DataFrame, uf: str | None = None, year: int | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The `limit` gold rows with most detections, numbered `pos` from 1.

    `uf` is upper-cased and compared exactly with the stored code; empty or None means no
    state filter, and year None or 0 means no year filter. Both filters become literals that
    Catalyst pushes to the scan; the sort and limit become a top-k.
    """
    check_limit(limit)
    gold = filter_code_upper(gold, "sigla_uf", uf)
    if year:
        gold = gold.where(F.col("ano") == F.lit(int(year)))
    best = top_k(gold.select(*SERVING_COLUMNS), "total_focos", GOLD_KEYS, limit)
    return best.select(F.col("pos").cast("int").alias("pos"), *SERVING_COLUMNS)


def top_hotspots_job(spark: SparkSession, data_dir: str, uf: str | None = None, year: int | None = None,
                     limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Default run: no state, no year, limit 100, over the gold summary of the detections."""
    return top_hotspots(gold_summary(detections(spark, data_dir)), uf, year, limit)


TOP_HOTSPOTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_focos DESC, sigla_uf NULLS FIRST, bioma NULLS FIRST,
                                        mes NULLS FIRST, ano NULLS FIRST) AS INTEGER) AS pos,
       sigla_uf, bioma, mes, ano, total_focos
FROM (SELECT sigla_uf, bioma, mes, ano, count(*) AS total_focos FROM fire_spots GROUP BY ALL)
ORDER BY pos LIMIT 100
"""


# ---------------------------------------------------------------------------------------
# Request log

def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with its parsed arguments, validity and refusal reason.

    Columns: request_id, requested_at, client_id, uf_value, year_value, limit_value, valid,
    reason. Logged copies share a request_id and are dropped first.
    """
    unique = requests.dropDuplicates(["request_id"])
    uf = F.col("uf_arg")
    year = parse_signed_int(F.col("year_arg"))
    limit = F.when(F.col("limit_arg").isNull(), F.lit(DEFAULT_LIMIT)).otherwise(parse_signed_int(F.col("limit_arg")))
    bad_year = F.col("year_arg").isNotNull() & year.isNull()
    bad_limit = limit.isNull() | ~limit.between(1, MAX_LIMIT)
    reason = F.when(bad_year, F.lit("bad_year")).when(bad_limit, F.lit("bad_limit"))
    return unique.select(
        "request_id",
        "requested_at",
        "client_id",
        F.when(uf.isNull() | (uf == ""), F.lit(None)).otherwise(F.upper(uf)).alias("uf_value"),
        year.alias("year_value"),
        limit.cast("int").alias("limit_value"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def request_validation(requests: DataFrame) -> DataFrame:
    """Per logged request: the parsed filter values and, when refused, why."""
    return parse_requests(requests).select("request_id", "uf_value", "year_value", "limit_value", "valid", "reason")


def _year_key(year: Column) -> Column:
    """Year 0 means no filter, like a missing year."""
    return F.when(year != 0, year)


def request_popularity(requests: DataFrame) -> DataFrame:
    """Per requested (state, year) filter: requests, distinct callers, first and last time."""
    valid = parse_requests(requests).where("valid")
    return valid.groupBy("uf_value", _year_key(F.col("year_value")).alias("year_key")).agg(
        F.count("*").alias("requests"),
        F.count_distinct("client_id").alias("clients"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def requests_per_hour(requests: DataFrame) -> DataFrame:
    """Per hour: requests, refused requests and distinct callers."""
    parsed = parse_requests(requests)
    hour = hour_start(F.col("requested_at"))
    return parsed.groupBy(hour.alias("hour_start")).agg(
        F.count("*").alias("requests"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_distinct("client_id").alias("clients"),
    )


def _combinations(gold: DataFrame, uf_values: Column | None = None) -> DataFrame:
    """Each gold row once per filter combination it answers: (uf_filter, year_filter).

    A NULL filter means "no filter". A stored NULL code or year never equals a filter value,
    so such rows only join the unfiltered combinations.
    """
    uf_options = [F.lit(None).cast("string")]
    uf_options.append(uf_values if uf_values is not None else F.col("sigla_uf"))
    year_options = [F.lit(None).cast("int"), F.col("ano")]
    combos = F.array(*[
        F.struct(u.alias("uf_filter"), y.alias("year_filter")) for u in uf_options for y in year_options
    ])
    exploded = gold.select(*SERVING_COLUMNS, F.explode(F.array_distinct(combos)).alias("c"))
    out = exploded.select("c.uf_filter", "c.year_filter", *SERVING_COLUMNS)
    return out.where(
        (F.col("uf_filter").isNull() | F.col("sigla_uf").isNotNull())
        & (F.col("year_filter").isNull() | F.col("ano").isNotNull())
    )


def _rank_within(combos: DataFrame, keys: list[str], depth: Column | int) -> DataFrame:
    """Number the rows of each combination in serving order and keep the first `depth`.

    Two steps: rows are ranked inside hash buckets of their combination and only each
    bucket's first `depth` survive, then the survivors are ranked per combination. No task
    ever sorts more than buckets x depth rows of one combination.
    """
    depth_col = depth if isinstance(depth, Column) else F.lit(depth)
    bucket = F.abs(F.xxhash64(*GOLD_KEYS)) % _RANK_BUCKETS
    staged = combos.withColumn("_bucket", bucket)
    first = Window.partitionBy(*keys, "_bucket").orderBy(*serving_order())
    kept = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= depth_col)
    final = Window.partitionBy(*keys).orderBy(*serving_order())
    ranked = kept.withColumn("pos", F.row_number().over(final)).where(F.col("pos") <= depth_col)
    return ranked.drop("_bucket", "_r")


def precompute_top_cache(gold: DataFrame, depth: int = DEFAULT_LIMIT) -> DataFrame:
    """The first `depth` serving rows for every useful (state, year) filter combination.

    State filters are NULL or each stored clean two-letter code, year filters NULL or each
    stored year. A valid request with limit <= depth is answered by its cached prefix.
    """
    clean_uf = F.when(is_clean_state_code(F.col("sigla_uf")), F.col("sigla_uf"))
    combos = _combinations(gold, clean_uf)
    ranked = _rank_within(combos, ["uf_filter", "year_filter"], depth)
    return ranked.select("uf_filter", "year_filter", F.col("pos").cast("int"), *SERVING_COLUMNS)


def serve_request_log(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Answer every logged request in one batch.

    Invalid requests give one row with status 'invalid'; a valid request gives its
    top_hotspots rows with status 'ok', or one row with status 'empty' when nothing matches.
    Gold rows are ranked once per requested filter combination, to the largest limit asked
    for it, and joined to the requests on the combination with pos <= limit. A hot
    combination is split across tasks on the request side by adaptive skew handling.
    """
    parsed = parse_requests(requests)
    valid = parsed.where("valid").select(
        "request_id",
        F.col("uf_value").alias("uf_filter"),
        _year_key(F.col("year_value")).alias("year_filter"),
        F.col("limit_value"),
    )
    wanted = valid.groupBy(
        F.col("uf_filter").alias("w_uf"), F.col("year_filter").alias("w_year")
    ).agg(F.max("limit_value").alias("depth"))
    combos = _combinations(gold).join(
        wanted, F.col("uf_filter").eqNullSafe(F.col("w_uf")) & F.col("year_filter").eqNullSafe(F.col("w_year"))
    ).drop("w_uf", "w_year")
    ranked = _rank_within(combos, ["uf_filter", "year_filter"], F.col("depth"))
    r = ranked.alias("r")
    v = valid.alias("v")
    answered = v.join(
        r,
        F.col("v.uf_filter").eqNullSafe(F.col("r.uf_filter"))
        & F.col("v.year_filter").eqNullSafe(F.col("r.year_filter"))
        & (F.col("r.pos") <= F.col("v.limit_value")),
        "left",
    )
    status = F.when(F.col("r.pos").isNull(), F.lit("empty")).otherwise(F.lit("ok"))
    ok = answered.select(
        F.col("v.request_id").alias("request_id"), status.alias("status"), F.col("r.pos").cast("int").alias("pos"),
        *[F.col(f"r.{c}").alias(c) for c in SERVING_COLUMNS],
    )
    invalid = parsed.where(~F.col("valid")).select(
        "request_id", F.lit("invalid").alias("status"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("sigla_uf"), F.lit(None).cast("string").alias("bioma"),
        F.lit(None).cast("int").alias("mes"), F.lit(None).cast("int").alias("ano"),
        F.lit(None).cast("bigint").alias("total_focos"),
    )
    return ok.unionByName(invalid)


def json_record(columns: list[str]) -> Column:
    """A JSON object of the columns, in their order, with NULLs kept as null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def serving_json_responses(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """The response owed to each request: status_code, records and body, a JSON array of its rows.

    Requests typed alike are answered once. An answer has at most MAX_LIMIT rows, so it fits a task.
    """
    arguments = ["uf_arg", "year_arg", "limit_arg"]
    # As one JSON text, arguments that are NULL can be compared like others.
    keyed = requests.dropDuplicates(["request_id"]).withColumn("asked", json_record(arguments))
    once = keyed.groupBy("asked", *arguments).agg(F.min("request_id").alias("request_id"), F.min("requested_at").alias("requested_at"),
                                                  F.min("client_id").alias("client_id"))
    rows = serve_request_log(once, gold).select(
        F.col("request_id").alias("answer"), "status", F.when(F.col("status") == "ok", F.struct("pos", json_record(SERVING_COLUMNS).alias("record"))).alias("row"))
    answers = rows.groupBy("answer", "status").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    valid = F.col("status") != "invalid"
    bodies = answers.select(
        "answer", F.when(valid, 200).otherwise(422).alias("status_code"), F.size("rows").cast("bigint").alias("records"),
        F.when(valid, F.concat(F.lit("["), F.array_join("rows.record", ","), F.lit("]"))).alias("body"))
    asked = keyed.select("request_id", "asked").join(once.select("asked", F.col("request_id").alias("answer")), "asked")
    return asked.join(bodies, "answer").select("request_id", "status_code", "records", "body")


def serving_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_requests")


def request_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_validation(serving_requests(spark, data_dir))


def request_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_popularity(serving_requests(spark, data_dir))


def requests_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_per_hour(serving_requests(spark, data_dir))


def precompute_top_cache_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return precompute_top_cache(gold_summary(detections(spark, data_dir)))


def serving_json_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_json_responses(read_table(spark, data_dir, "serving_requests"), gold_summary(detections(spark, data_dir)))


def serve_request_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve_request_log(serving_requests(spark, data_dir), gold_summary(detections(spark, data_dir)))


# Reference SQL for the request jobs. DuckDB's upper() follows Unicode like Spark's.
_PARSED_REQUESTS_SQL = """
WITH u AS (SELECT DISTINCT ON (request_id) * FROM serving_requests ORDER BY request_id),
p AS (SELECT request_id, requested_at, client_id,
             CASE WHEN uf_arg IS NULL OR uf_arg = '' THEN NULL ELSE upper(uf_arg) END AS uf_value,
             CASE WHEN regexp_full_match(year_arg, '-?[0-9]+') THEN TRY_CAST(year_arg AS INTEGER) END AS year_value,
             CASE WHEN limit_arg IS NULL THEN 100
                  WHEN regexp_full_match(limit_arg, '-?[0-9]+') THEN TRY_CAST(limit_arg AS INTEGER) END AS limit_value,
             year_arg FROM u),
v AS (SELECT *, CASE WHEN year_arg IS NOT NULL AND year_value IS NULL THEN 'bad_year'
                     WHEN limit_value IS NULL OR limit_value NOT BETWEEN 1 AND 10000 THEN 'bad_limit' END AS reason
      FROM p)
"""

REQUEST_VALIDATION_SQL = _PARSED_REQUESTS_SQL + """
SELECT request_id, uf_value, year_value, limit_value, reason IS NULL AS valid, reason FROM v
"""

REQUEST_POPULARITY_SQL = _PARSED_REQUESTS_SQL + """
SELECT uf_value, CASE WHEN year_value <> 0 THEN year_value END AS year_key, count(*) AS requests,
       count(DISTINCT client_id) AS clients, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM v WHERE reason IS NULL GROUP BY ALL
"""

REQUESTS_PER_HOUR_SQL = _PARSED_REQUESTS_SQL + """
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid, count(DISTINCT client_id) AS clients
FROM v GROUP BY ALL
"""

_GOLD_SQL = "SELECT sigla_uf, bioma, mes, ano, count(*) AS total_focos FROM fire_spots GROUP BY ALL"

PRECOMPUTE_TOP_CACHE_SQL = f"""
WITH g AS ({_GOLD_SQL}),
uf AS (SELECT DISTINCT sigla_uf AS uf_filter FROM g WHERE regexp_full_match(sigla_uf, '[A-Z]{{2}}')
       UNION ALL SELECT NULL),
yr AS (SELECT DISTINCT ano AS year_filter FROM g UNION ALL SELECT NULL),
r AS (SELECT uf.uf_filter, yr.year_filter, g.*,
             row_number() OVER (PARTITION BY uf.uf_filter, yr.year_filter
                                ORDER BY total_focos DESC, sigla_uf NULLS FIRST, bioma NULLS FIRST,
                                         mes NULLS FIRST, ano NULLS FIRST) AS pos
      FROM uf CROSS JOIN yr JOIN g ON (uf.uf_filter IS NULL OR g.sigla_uf = uf.uf_filter)
                               AND (yr.year_filter IS NULL OR g.ano = yr.year_filter))
SELECT uf_filter, year_filter, CAST(pos AS INTEGER) AS pos, sigla_uf, bioma, mes, ano, total_focos
FROM r WHERE pos <= 100
"""

SERVE_REQUEST_LOG_SQL = _PARSED_REQUESTS_SQL + f""",
g AS ({_GOLD_SQL}),
ok AS (SELECT v.request_id, g.*,
              row_number() OVER (PARTITION BY v.request_id
                                 ORDER BY total_focos DESC, sigla_uf NULLS FIRST, bioma NULLS FIRST,
                                          mes NULLS FIRST, ano NULLS FIRST) AS pos, v.limit_value
       FROM v JOIN g ON (v.uf_value IS NULL OR g.sigla_uf = v.uf_value)
                    AND (v.year_value IS NULL OR v.year_value = 0 OR g.ano = v.year_value)
       WHERE v.reason IS NULL)
SELECT request_id, 'ok' AS status, CAST(pos AS INTEGER) AS pos, sigla_uf, bioma, mes, ano, total_focos
FROM ok WHERE pos <= limit_value
UNION ALL
SELECT request_id, 'empty', NULL, NULL, NULL, NULL, NULL, NULL FROM v
WHERE reason IS NULL AND request_id NOT IN (SELECT request_id FROM ok)
UNION ALL
SELECT request_id, 'invalid', NULL, NULL, NULL, NULL, NULL, NULL FROM v WHERE reason IS NOT NULL
"""
