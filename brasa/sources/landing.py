"""Landed CSV extract files, stored one row per physical line, turned into typed records.

Input: a DataFrame of lines with columns (file_name, line_no, landed_at, line[, line_id]).
A *copy* is the set of lines sharing one (file_name, landed_at); a file delivered again
arrives as a new copy. Unless stated otherwise only each file's latest copy counts.

Parsing rules (shared by every reader here):
  * a leading byte-order mark and a trailing carriage return are ignored on every line;
  * line 1 is the header, with or without a blank first cell for the row index (`_c0`);
  * every later non-empty line is a record, split by `brasa.functions.parsing.csv_fields`;
  * a record whose field count differs from its header's is quarantined;
  * fields map to columns by header name; an empty field is NULL and a field that does not
    parse as its column's type is NULL (and reported by `quarantine`).

Plan shape: the per-copy header table is one row per copy, built from line 1 only, and is
joined to the lines on (file_name, landed_at). Adaptive execution broadcasts it when its
measured size is small and otherwise runs a sort-merge join whose skewed partitions (one
huge file) are split, so no file is ever handled by a single task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.functions.parsing import (
    BOM,
    clean_line,
    csv_fields,
    empty_to_null,
    parse_as,
    parse_double,
    parse_int,
    parse_long,
    parse_timestamp,
)
from brasa.schema import BRONZE_FIELDS, DETECTION_COLUMNS, DETECTION_IDENTITY, INDEX_COLUMN
from brasa.functions.timecols import seconds_between

# Columns of a bronze record with their type names, in output order.
_TYPED_COLUMNS = [(name, dtype.simpleString()) for name, dtype in BRONZE_FIELDS[2:]]

# The canonical header: the blank index cell then the 13 detection columns.
CANONICAL_HEADER = [INDEX_COLUMN] + DETECTION_COLUMNS

COPY_KEYS = ["file_name", "landed_at"]

# What every detection has.
REQUIRED_COLUMNS = ["ano", "mes", *DETECTION_IDENTITY]


def header_columns() -> list[Column]:
    """What `copy_headers` reads from a header line: has_bom, header_line and header_names."""
    cleaned = clean_line(F.col("line"))
    names = F.transform(csv_fields(cleaned), lambda h: F.when(F.trim(h) == "", F.lit(INDEX_COLUMN)).otherwise(h))
    return [F.col("line").startswith(BOM).alias("has_bom"), cleaned.alias("header_line"), names.alias("header_names")]


def copy_headers(lines: DataFrame, columns: list[Column] | None = None) -> DataFrame:
    """One row per landed copy: (file_name, landed_at, has_bom, header_line, header_names).

    header_names are the header's fields with the blank index cell named `_c0`. Who parses many
    small batches may pass the `header_columns()` to use.
    """
    base = lines.where("line_no = 1").select(*COPY_KEYS, *(columns or header_columns()))
    # Where each known column sits in this header (0 when absent), resolved once per copy
    # rather than once per line.
    positions = [f"CAST(array_position(header_names, '{c}') AS int) AS {_pos(c)}" for c in CANONICAL_HEADER]
    return base.selectExpr("*", "size(header_names) AS header_width", *positions)


def _pos(column_name: str) -> str:
    return f"pos__{column_name}"


POSITION_COLUMNS = [_pos(c) for c in CANONICAL_HEADER]


def latest_copies(lines: DataFrame) -> DataFrame:
    """The header row of each file_name's latest copy (greatest landed_at)."""
    headers = copy_headers(lines)
    newest = Window.partitionBy("file_name").orderBy(F.col("landed_at").desc())
    return headers.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def record_columns() -> list[Column]:
    """The cleaned text of a line, and the fields of such a text."""
    return [clean_line(F.col("line")).alias("text"), csv_fields(F.col("text")).alias("fields")]


def records(lines: DataFrame, copies: DataFrame | None = None, carry=(), columns: list[Column] | None = None) -> DataFrame:
    """Data records of the given copies (default: each file's latest copy), split into fields.

    Columns: file_name, line_no, landed_at, text (the cleaned line), fields (array<string>),
    header_names, field_count_ok, plus the `carry` columns of `copies`. Who parses many small
    batches may pass the `record_columns()` to use.
    """
    if copies is None:
        copies = latest_copies(lines)
    text, fields = columns or record_columns()
    split = lines.where("line_no > 1").select("file_name", "landed_at", "line_no", text).where("text != ''").select("*", fields)
    joined = split.join(
        copies.select(*COPY_KEYS, "header_names", "header_width", *POSITION_COLUMNS, *carry), COPY_KEYS, "inner"
    )
    return joined.selectExpr("*", "size(fields) = header_width AS field_count_ok")


def _field(column_name: str) -> Column:
    """The raw text of `column_name` in a record, by header name; NULL when absent or empty."""
    return F.nullif(F.get(F.col("fields"), F.col(_pos(column_name)) - 1), F.lit(""))


def typed(records_df: DataFrame) -> DataFrame:
    """Bronze rows: well-formed records with every column parsed to its declared type."""
    return typed_with(records_df, [])


def typed_columns() -> tuple[list[Column], list[Column]]:
    """The raw text of every column in a record, and the columns parsed from it."""
    raw = [_field(name).alias(f"raw__{name}") for name, _ in _TYPED_COLUMNS]
    return raw, [parse_as(F.col(f"raw__{name}"), type_name).alias(name) for name, type_name in _TYPED_COLUMNS]


def typed_with(records_df: DataFrame, keep, columns: tuple[list[Column], list[Column]] | None = None) -> DataFrame:
    """Bronze rows plus the record columns named in `keep` (e.g. landed_at).

    The raw text of every column is projected first, so each field is located once. Who parses many
    small batches may pass the `typed_columns()` to use, as building them takes longer than a small batch.
    """
    raw, parsed = columns or typed_columns()
    texts = records_df.where("field_count_ok").select("file_name", "line_no", *keep, *raw)
    return texts.select("file_name", "line_no", *parsed, *keep)


def field_count_rejects(records_df: DataFrame) -> DataFrame:
    """Records whose field count differs from their header's: (file_name, line_no, line)."""
    return records_df.where(~F.col("field_count_ok")).select(
        "file_name", "line_no", F.col("text").alias("line")
    )


def checked(records_df: DataFrame) -> DataFrame:
    """Every record with its typed columns and what is wrong with it, from one pass.

    Added columns: field_count_ok; bad_columns, the names of non-empty fields that do not parse as
    their type (none in records of a wrong field count); text, the record's text if anything is wrong.
    """
    raw = records_df.select("file_name", "line_no", "field_count_ok", "text",
                            *[_field(name).alias(f"raw__{name}") for name, _ in _TYPED_COLUMNS])
    parsed = raw.select("*", *[parse_as(F.col(f"raw__{name}"), type_name).alias(name) for name, type_name in _TYPED_COLUMNS])
    unread = [F.when(F.col(f"raw__{name}").isNotNull() & F.col(name).isNull(), F.lit(name))
              for name, type_name in _TYPED_COLUMNS if type_name != "string"]
    bad = F.when(F.col("field_count_ok"), F.array_compact(F.array(*unread))).otherwise(F.array().cast("array<string>"))
    found = parsed.withColumn("bad_columns", bad)
    return found.select("file_name", "line_no", *[name for name, _ in _TYPED_COLUMNS], "field_count_ok", "bad_columns",
                        F.when(~F.col("field_count_ok") | (F.size("bad_columns") > 0), F.col("text")).alias("text"))


def problems(checked_df: DataFrame) -> DataFrame:
    """One row per problem of the checked records, as in `quarantine`."""
    wrong = checked_df.where("text IS NOT NULL")
    columns = F.when(F.col("field_count_ok"), F.col("bad_columns")).otherwise(F.array(F.lit(None).cast("string")))
    reason = F.when(F.col("field_count_ok"), F.lit("bad_value")).otherwise(F.lit("field_count"))
    return wrong.select("file_name", "line_no", F.explode(columns).alias("column_name"), reason.alias("reason"), F.col("text").alias("line"))


def repaired(records_df: DataFrame) -> DataFrame:
    """Bronze rows of records that could not be loaded as written, with `status` after their place.

    A comma may stand for the decimal point. A record with too few fields may have broken off within
    its last one, which is NULL then, as are those that are missing. 'loaded' are records without
    too many fields that have all columns every detection has; the others are 'rejected' and hold
    nothing but NULLs.
    """
    size = F.size("fields")
    whole = records_df.withColumns({
        "too_long": size > F.col("header_width"),
        "fields": F.when(size < F.col("header_width"), F.slice("fields", F.lit(1), size - 1)).otherwise(F.col("fields"))})
    raw = whole.select("file_name", "line_no", "too_long", *[_field(name).alias(f"raw__{name}") for name, _ in _TYPED_COLUMNS])

    def parsed(name: str, type_name: str) -> Column:
        text = F.col(f"raw__{name}")
        # Two commas would become two points, which no number has.
        return parse_double(F.translate(text, ",", ".")) if type_name == "double" else parse_as(text, type_name)

    rows = raw.select("file_name", "line_no", "too_long", *[parsed(*column).alias(column[0]) for column in _TYPED_COLUMNS])
    loaded = ~F.col("too_long") & ~F.greatest(*[F.col(c).isNull() for c in REQUIRED_COLUMNS])
    marked = rows.withColumn("status", F.when(loaded, F.lit("loaded")).otherwise(F.lit("rejected")))
    return marked.select("file_name", "line_no", "status", *[
        F.when(F.col("status") == "loaded", F.col(name)).alias(name) for name, _ in _TYPED_COLUMNS])


def header_differences(copies: DataFrame) -> DataFrame:
    """Per copy, as `latest_copies` gives them, the columns its header lacks and those that bronze doesn't know."""
    known, wanted = [F.array(*map(F.lit, names)) for names in (CANONICAL_HEADER, DETECTION_COLUMNS)]
    return copies.select("file_name", F.array_except(wanted, "header_names").alias("missing"),
                         F.array_except("header_names", known).alias("unknown"))


def quarantine(records_df: DataFrame) -> DataFrame:
    """Every record bronze cannot load as written, with the reason.

    Columns: file_name, line_no, column_name, reason ('field_count' or 'bad_value'), line.
    """
    return problems(checked(records_df))


def bronze_rows(lines: DataFrame) -> DataFrame:
    """Typed bronze rows of each file's latest copy (the bronze table's content)."""
    return typed(records(lines))


def raw_preview(lines: DataFrame, width: int = 14) -> DataFrame:
    """Every non-empty line of each latest copy, header included, as untyped fields.

    Fields are named _c0.._c{width-1}; missing fields are NULL, extra fields dropped, and an
    empty field is NULL. This is what a CSV read with no options shows.
    """
    copies = latest_copies(lines).select(*COPY_KEYS)
    kept = lines.join(copies, COPY_KEYS, "left_semi")
    text = clean_line(F.col("line"))
    split = kept.select("file_name", "line_no", text.alias("text")).where(F.col("text") != "")
    fields = csv_fields(F.col("text"))
    split = split.select("file_name", "line_no", fields.alias("fields"))
    cols = [empty_to_null(F.get(F.col("fields"), i)).alias(f"_c{i}") for i in range(width)]
    return split.select("file_name", "line_no", *cols)


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer each canonical column's type from all of its values, as an inferring reader would.

    One row per column of the 14-column header: (column_name, position, data_type), where
    data_type is the first of int, bigint, double, timestamp that every non-empty field of
    the column parses as, else string. One aggregation pass computes every check.
    """
    ok = records(lines).where("field_count_ok")
    checks = {"int": parse_int, "bigint": parse_long, "double": parse_double, "timestamp": parse_timestamp}
    aggs = []
    for name in CANONICAL_HEADER:
        raw = _field(name)
        aggs.append(F.count(raw).alias(f"{name}__present"))
        for type_name, parse in checks.items():
            aggs.append(F.count_if(raw.isNotNull() & parse(raw).isNull()).alias(f"{name}__{type_name}"))
    stats = ok.agg(*aggs)
    rows = []
    for position, name in enumerate(CANONICAL_HEADER):
        chosen = F.when(F.col(f"{name}__present") == 0, F.lit("string"))
        for type_name in checks:
            chosen = chosen.when(F.col(f"{name}__{type_name}") == 0, F.lit(type_name))
        rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(position).alias("position"),
                             chosen.otherwise(F.lit("string")).alias("data_type")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def copy_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per copy: line count, an order-free 128-bit fingerprint of its (line_no, line)
    pairs (XOR of two independent 64-bit hashes; line numbers are unique within a copy) and
    whether some line ends with a carriage return. Partial aggregation keeps a hot file's
    lines in their scan tasks."""
    return lines.groupBy(*COPY_KEYS).agg(
        F.count("*").alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("fp1"),
        F.bit_xor(F.xxhash64("line", "line_no", F.lit("second"))).alias("fp2"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
    )


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: deliveries, header form, line endings and record outcomes."""
    prints = copy_fingerprints(lines)
    per_file = prints.groupBy("file_name").agg(
        F.count("*").alias("copies"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        (F.count_distinct("n_lines", "fp1", "fp2") == 1).alias("identical"),
    )
    latest = latest_copies(lines)
    latest_info = latest.join(prints, COPY_KEYS, "inner").select(
        "file_name",
        "has_bom",
        (F.get(csv_fields(F.col("header_line")), 0) == "").alias("has_index"),
        F.coalesce(F.col("crlf"), F.lit(False)).alias("crlf"),
    )
    outcome = records(lines, latest).groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count_if("field_count_ok").alias("loaded"),
        F.count_if(~F.col("field_count_ok")).alias("quarantined"),
    )
    out = per_file.join(latest_info, "file_name", "left").join(outcome, "file_name", "left")
    return out.select(
        "file_name", "copies", "first_landed", "last_landed", "identical", "has_bom", "has_index", "crlf",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("loaded", F.lit(0)).alias("loaded"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
    )


def late_arrivals(lines: DataFrame, lag_days: int = 5) -> DataFrame:
    """Per file (latest copy): how far its detections lag behind its arrival."""
    latest = latest_copies(lines)
    recs = records(lines, latest).where("field_count_ok")
    rows = recs.select(
        "file_name", "landed_at", parse_timestamp(_field("data_hora")).alias("data_hora")
    ).where(F.col("data_hora").isNotNull())
    limit = F.col("landed_at") - F.expr(f"INTERVAL {int(lag_days)} DAYS")
    stats = rows.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.min("data_hora").alias("min_time"),
        F.max("data_hora").alias("max_time"),
        F.count_if(F.col("data_hora") < limit).alias("late_rows"),
    )
    out = latest.select(*COPY_KEYS).join(stats, "file_name", "left")
    return out.select(
        "file_name", "landed_at",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "min_time", "max_time",
        seconds_between(F.col("min_time"), F.col("landed_at")).alias("max_lag_seconds"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    )
