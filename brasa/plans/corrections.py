"""Corrections to what was loaded: take a bad file out again, and repair records that were set aside."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.plans.medallion import Medallion, bronze_ingest, gold_load, medallion_refresh
from brasa.schema import BRONZE_COLUMNS
from brasa.session import materialize, read_table
from brasa.sources import landing, tables

log = logging.getLogger(__name__)

_RECORD = ["file_name", "line_no"]


def withdraw_landed_file(pipeline: Medallion, lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """Take everything that came from a file out of silver, gold, the quarantine and bronze; returns gold.

    Without a name it is the file that landed last. Rows of other files stay as they are, ids included.
    A name that is not among the landed `lines` raises and changes nothing. Every step can be
    repeated, so after a failure the same call finishes the work.
    """
    if file_name is None:
        newest = lines.agg(F.max(F.struct("landed_at", "file_name")).alias("copy")).first().copy
        file_name = newest and newest.file_name
    if file_name is None or lines.where(F.col("file_name") == file_name).isEmpty():
        raise LookupError(f"no landed file is named {file_name!r}")

    def withdraw(table: str) -> DataFrame:
        stored = pipeline.spark.table(table)
        if stored.where(F.col("file_name") == file_name).isEmpty():
            return stored
        return tables.overwrite_table(stored.where(F.col("file_name") != file_name), table)

    gold = gold_load(pipeline, withdraw(pipeline.silver))
    withdraw(pipeline.quarantine)
    withdraw(pipeline.bronze)
    return gold


def withdraw_landed_file_job(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Build all layers from the landed files, then withdraw one of them."""
    pipeline = Medallion.fresh(spark, "withdraw_landed_file")
    lines = read_table(spark, data_dir, "landing_lines")
    medallion_refresh(pipeline, lines)
    return withdraw_landed_file(pipeline, lines, file_name)


def quarantine_repair(pipeline: Medallion, lines: DataFrame) -> DataFrame:
    """Repair the quarantined records and merge those that can be loaded into bronze.

    Returns one row per quarantined record with its `status`: loaded ones replace their row in bronze
    or are added, and leave the quarantine; rejected ones change nothing. Only quarantined lines are
    parsed again.
    """
    spark = pipeline.spark
    waiting = spark.table(pipeline.quarantine).select(*_RECORD).distinct()
    records = landing.records(lines.join(waiting, _RECORD, "left_semi"), landing.latest_copies(lines))
    repaired = materialize(landing.repaired(records), "quarantine_repair")
    loaded = repaired.where("status = 'loaded'").select(*BRONZE_COLUMNS)
    # Bronze first: if the second step fails, a rerun merges the same rows again.
    kept = spark.table(pipeline.bronze).join(loaded.select(*_RECORD), _RECORD, "left_anti").select(*BRONZE_COLUMNS)
    tables.overwrite_table(kept.unionByName(loaded), pipeline.bronze)
    rest = spark.table(pipeline.quarantine)
    tables.overwrite_table(rest.join(loaded.select(*_RECORD), _RECORD, "left_anti").select(*rest.columns), pipeline.quarantine)
    log.info("quarantine %s: %s", pipeline.quarantine, {r.status: r["count"] for r in repaired.groupBy("status").count().collect()})
    return repaired


def quarantine_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into bronze, then repair what was set aside."""
    pipeline = Medallion.fresh(spark, "quarantine_repair")
    lines = read_table(spark, data_dir, "landing_lines")
    bronze_ingest(pipeline, lines)
    return quarantine_repair(pipeline, lines)
