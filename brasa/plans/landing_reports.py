"""Reports over the landed CSV lines (`landing_lines`): what arrived and how well it parses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.plans.medallion import Medallion
from brasa.session import read_table
from brasa.sources import landing
from brasa.sources.tables import create_or_replace_table


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def raw_csv_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty line of each file's latest copy as untyped fields _c0.._c13."""
    return landing.raw_preview(landing_lines(spark, data_dir))


def infer_landing_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type an inferring CSV reader would give each column, from all of its values."""
    return landing.infer_schema(landing_lines(spark, data_dir))


def landing_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the latest copies that cannot be loaded as written, with the reason, as a table."""
    found = landing.quarantine(landing.records(landing_lines(spark, data_dir)))
    pipeline = Medallion.fresh(spark, "landing_quarantine")
    return create_or_replace_table(found, pipeline.quarantine)


def landing_file_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: deliveries, header form, line endings, records loaded and quarantined."""
    return landing.file_audit(landing_lines(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str, lag_days: int = 5) -> DataFrame:
    """Per file: detection time range against arrival, and rows later than `lag_days`."""
    return landing.late_arrivals(landing_lines(spark, data_dir), lag_days)


def bronze_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bronze rows of each file's latest copy, without writing anything."""
    return landing.bronze_rows(landing_lines(spark, data_dir))


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Rejected records per file, reason and column (NULL for field-count rejects), with the
    first and last line number, to track the quality of each feed over time."""
    rejects = landing.quarantine(landing.records(lines))
    return rejects.groupBy("file_name", "reason", "column_name").agg(
        F.count("*").alias("records"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def quarantine_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_summary(landing_lines(spark, data_dir))
