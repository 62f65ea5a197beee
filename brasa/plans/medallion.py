"""The layered pipeline: landed CSV lines -> bronze -> silver -> gold, and its table jobs.

bronze  typed rows of each landed file's latest copy, declared schema, no inference;
        malformed records go to a quarantine table beside it.
silver  bronze with the -999 code in dias_sem_chuva turned into NULL and a unique id;
        the missing-value counts before and after are observed during the write itself.
gold    detections and mean position per state, biome, month and year; each load is kept
        as a readable snapshot version.

Every write is a staged replace (see `brasa.sources.tables`), so a failure in any layer
raises, stops the later layers and leaves every table as it was. Jobs return the table read
back, which is what a downstream consumer sees.

The `*_job(spark, data_dir)` entry points build a fresh set of layer databases under a new
run folder in the shared checkpoint storage, so each run is isolated and repeatable.
"""

from __future__ import annotations

import logging
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brasa.functions.codes import normalize_name, trim_upper_or_null
from brasa.operators import cleaning
from brasa.operators.keys import surrogate_key
from brasa.plans.reports import detections, gold_summary
from brasa.schema import (
    BRONZE_COLUMNS,
    DETECTION_COLUMNS,
    EXTRACT_SCHEMA,
    GOLD_COLUMNS,
    GOLD_KEYS,
    GOLD_SCHEMA,
    INDEX_COLUMN,
)
from brasa.session import materialize, read_table, run_folder
from brasa.sources import files, landing, tables
from brasa.sources.snapshots import PublishedSnapshots

log = logging.getLogger(__name__)


@dataclass
class Medallion:
    """Where one deployment of the pipeline keeps its tables."""

    lake: tables.Lakehouse
    bronze_name: str = "queimadas"
    silver_name: str = "queimadas"
    gold_name: str = "queimadas_uf"
    metrics: dict = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Medallion":
        """A new pipeline in its own run folder with uniquely named layer databases."""
        root = run_folder(spark, job)
        prefix = f"brasa_{uuid.uuid4().hex[:8]}_"
        return cls(tables.Lakehouse(spark, root, prefix))

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    @property
    def bronze(self) -> str:
        return self.lake.table("bronze", self.bronze_name)

    @property
    def quarantine(self) -> str:
        return self.lake.table("bronze", f"{self.bronze_name}_quarantine")

    @property
    def headers(self) -> str:
        return self.lake.table("bronze", f"{self.bronze_name}_headers")

    @property
    def silver(self) -> str:
        return self.lake.table("silver", self.silver_name)

    @property
    def gold(self) -> str:
        return self.lake.table("gold", self.gold_name)

    def gold_snapshots(self) -> PublishedSnapshots:
        return PublishedSnapshots(self.spark, self.lake.path("snapshots", "gold"), self.gold)


# ---------------------------------------------------------------------------------------
# Layer jobs

def bronze_ingest(pipeline: Medallion, lines: DataFrame) -> DataFrame:
    """Load the latest copy of every landed file into the bronze table, typed by the
    declared schema, and write the field-count rejects to the quarantine table.

    Returns the bronze table read back.
    """
    # Stored once with every problem found, so that lines are split and parsed once for both tables.
    rows = materialize(landing.checked(landing.records(lines)), "bronze_ingest")
    bronze = tables.create_or_replace_table(rows.where("field_count_ok").select(*BRONZE_COLUMNS), pipeline.bronze)
    tables.create_or_replace_table(landing.problems(rows), pipeline.quarantine)
    return bronze


def csv_to_bronze(pipeline: Medallion, path: str) -> DataFrame:
    """Load the CSV extract files at `path` into the bronze table, replacing what it held.

    Columns follow each file's header, in any order and with or without the row index. Records with
    another number of fields than their header go to the quarantine table, with their file and text.
    The headers table names the columns that each file lacks, which are NULL in its rows, and those
    that are not known, which are not loaded.
    """
    lines = files.csv_records(pipeline.spark, path)
    # One row per file, stored so that headers are looked for once and the lines need no shuffle to find theirs.
    copies = materialize(landing.latest_copies(lines), "csv_headers")
    tables.create_or_replace_table(landing.header_differences(copies), pipeline.headers)
    records = landing.records(lines, copies)
    bronze = tables.create_or_replace_table(landing.typed(records).select(INDEX_COLUMN, *DETECTION_COLUMNS), pipeline.bronze)
    tables.create_or_replace_table(landing.field_count_rejects(records), pipeline.quarantine)
    return bronze


def silver_clean(pipeline: Medallion, bronze: DataFrame, column: str = "dias_sem_chuva") -> DataFrame:
    """Null the -999 code in `column`, add a unique id and save the silver table.

    The coded count before cleaning and the NULL count after it are observed during the
    silver write (no extra pass over bronze) and kept in `pipeline.metrics`. The write keeps
    the stored schema: a schema change raises and leaves the old silver readable.
    """
    before = Observation("silver_before")
    after = Observation("silver_after")
    observed = bronze.observe(before, F.count_if(cleaning.is_sentinel(column)).alias("sentinel_before"))
    cleaned = cleaning.replace_sentinel(observed, [column])
    cleaned = cleaned.observe(after, F.count_if(F.col(column).isNull()).alias("null_after"))
    keyed = surrogate_key(cleaned, "id")
    silver = tables.overwrite_table(keyed, pipeline.silver)
    pipeline.metrics["sentinel_before"] = before.get["sentinel_before"]
    pipeline.metrics["null_after"] = after.get["null_after"]
    log.info("silver %s: %s", pipeline.silver, pipeline.metrics)
    return silver


def gold_load(pipeline: Medallion, silver: DataFrame) -> DataFrame:
    """Aggregate silver into a new gold version, which becomes the gold table, rows and schema.

    Table and history change together, or not at all when a step fails.
    """
    pipeline.gold_snapshots().load(gold_summary(silver).select(*GOLD_COLUMNS))
    return pipeline.spark.table(pipeline.gold)


def gold_rollback(pipeline: Medallion, version: int) -> DataFrame:
    """Make an earlier gold version the current gold table again, as a new version."""
    pipeline.gold_snapshots().rollback(version)
    return pipeline.spark.table(pipeline.gold)


def medallion_refresh(pipeline: Medallion, lines: DataFrame) -> DataFrame:
    """Rebuild bronze, silver and gold in that order; any failure stops the later layers.

    Silver keeps the file and line of every row, so that a file can be taken out again.
    """
    bronze = bronze_ingest(pipeline, lines)
    silver = silver_clean(pipeline, bronze.drop("_c0"))
    return gold_load(pipeline, silver.drop("id"))


def normalize_keys(df: DataFrame) -> DataFrame:
    """State codes trimmed and upper-cased, biome names trimmed and put in NFC; empty -> NULL."""
    return df.withColumn("sigla_uf", trim_upper_or_null(F.col("sigla_uf"))).withColumn(
        "bioma", normalize_name(F.col("bioma"))
    )


# The detection table as stored: what a replaced or promoted copy must read back as.
DETECTIONS_SQL = "SELECT * FROM fire_spots"


# ---------------------------------------------------------------------------------------
# Entry points

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_ingest(Medallion.fresh(spark, "bronze_ingest"), _lines(spark, data_dir))


def silver_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the detection table as the bronze input and save silver."""
    pipeline = Medallion.fresh(spark, "silver_clean")
    return silver_clean(pipeline, detections(spark, data_dir).select(*DETECTION_COLUMNS))


def gold_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the detections (silver cleaning does not touch the gold columns)."""
    pipeline = Medallion.fresh(spark, "gold_summary")
    return gold_load(pipeline, detections(spark, data_dir))


def medallion_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return medallion_refresh(Medallion.fresh(spark, "medallion_refresh"), _lines(spark, data_dir))


def gold_summary_normalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold over the landed files after normalising state codes and biome names."""
    pipeline = Medallion.fresh(spark, "gold_summary_normalized")
    bronze = bronze_ingest(pipeline, _lines(spark, data_dir))
    normalized = normalize_keys(bronze.drop("file_name", "line_no", "_c0"))
    silver = tables.create_or_replace_table(normalized, pipeline.lake.table("silver", "queimadas_normalized"))
    return tables.overwrite_table_schema(gold_summary(silver).select(*GOLD_COLUMNS), pipeline.gold)


def create_or_replace_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the detections as a named bronze table, replacing any table of that name."""
    pipeline = Medallion.fresh(spark, "create_or_replace_table")
    earlier = detections(spark, data_dir).groupBy("satelite").count()
    tables.create_or_replace_table(earlier, pipeline.bronze)  # another schema, to be replaced
    return tables.create_or_replace_table(detections(spark, data_dir), pipeline.bronze)


def table_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the silver table's rows with the cleaned detections, keeping its schema."""
    pipeline = Medallion.fresh(spark, "table_overwrite")
    raw = surrogate_key(detections(spark, data_dir), "id")
    tables.create_or_replace_table(raw, pipeline.silver)  # the rows before cleaning, to be replaced
    cleaned = surrogate_key(cleaning.replace_sentinel(detections(spark, data_dir), ["dias_sem_chuva"]), "id")
    return tables.overwrite_table(cleaned, pipeline.silver)


def table_overwrite_schema_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Replace the gold table's rows and schema, stored as Parquet or JSON."""
    pipeline = Medallion.fresh(spark, "table_overwrite_schema")
    earlier = detections(spark, data_dir).groupBy("bioma").count()
    tables.create_or_replace_table(earlier, pipeline.gold)  # another schema, to be replaced
    tables.overwrite_table_schema(gold_summary(detections(spark, data_dir)).select(*GOLD_COLUMNS), pipeline.gold, fmt)
    return tables.read_back(spark, pipeline.gold, GOLD_SCHEMA)


def promote_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the detections in bronze, then move the table to silver under a new name."""
    pipeline = Medallion.fresh(spark, "promote_table")
    tables.create_or_replace_table(detections(spark, data_dir), pipeline.bronze)
    return tables.promote_table(spark, pipeline.bronze, pipeline.lake.table("silver", "queimadas_promoted"))


def table_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the gold table built from the detections."""
    pipeline = Medallion.fresh(spark, "table_detail")
    tables.overwrite_table_schema(gold_summary(detections(spark, data_dir)).select(*GOLD_COLUMNS), pipeline.gold)
    return tables.table_detail(spark, pipeline.gold)


# ---------------------------------------------------------------------------------------
# File exports

def gold_json_records(gold: DataFrame) -> DataFrame:
    """Each gold row as a JSON object keyed by column name, NULLs kept as null."""
    record = F.to_json(F.struct(*GOLD_COLUMNS), {"ignoreNullFields": "false"})
    return gold.select(*GOLD_KEYS, record.alias("record"))


def gold_json_export(gold: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write the gold records as JSON lines at `path`.

    Earlier output at `path` is replaced only when the caller asks with `replace=True`;
    otherwise an existing path is an error, so nothing is overwritten by accident.
    """
    records = gold_json_records(gold)
    records.select("record").write.mode("overwrite" if replace else "errorifexists").text(path)
    return records


def gold_json_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "gold_json_export")
    gold = gold_summary(detections(spark, data_dir))
    gold_json_export(gold.where("ano = 2019"), os.path.join(out, "gold_json"))  # an earlier export, to be replaced
    gold_json_export(gold, os.path.join(out, "gold_json"), replace=True)
    lines = spark.read.text(os.path.join(out, "gold_json"))
    parsed = lines.select(F.from_json("value", GOLD_SCHEMA).alias("g"), F.col("value").alias("record"))
    return parsed.select(*[F.col(f"g.{k}").alias(k) for k in GOLD_KEYS], "record")


CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}


def source_extract(df: DataFrame, n: int = 10_000) -> DataFrame:
    """A bounded extract: at most `n` rows with rainfall present, with a 0-based index _c0.

    The limit is the feature (a bounded sample for hand work, not a random sample). The
    index is numbered over the at most n kept rows.
    """
    kept = df.where(F.col("precipitacao").isNotNull()).select(*DETECTION_COLUMNS).limit(n)
    # At most n rows in one partition: monotonically_increasing_id numbers them 0..k-1.
    return kept.coalesce(1).select(F.monotonically_increasing_id().alias("_c0"), *DETECTION_COLUMNS)


def source_extract_csv(df: DataFrame, path: str, n: int = 10_000, replace: bool = False) -> DataFrame:
    """Write the bounded extract as one CSV file with a blank first header cell.

    Earlier output at `path` is replaced only with `replace=True`.
    """
    extract = source_extract(df, n)
    out = extract.withColumnRenamed("_c0", "")
    out.coalesce(1).write.mode("overwrite" if replace else "errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return extract


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract file back with the declared schema (no inference)."""
    return (spark.read.schema(EXTRACT_SCHEMA).option("header", "true").option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("enforceSchema", "true").csv(path))


def source_extract_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(run_folder(spark, "source_extract_csv"), "extract")
    source_extract_csv(detections(spark, data_dir), out, n=1)  # an earlier extract, to be replaced
    source_extract_csv(detections(spark, data_dir), out, replace=True)
    return read_extract_csv(spark, out)
