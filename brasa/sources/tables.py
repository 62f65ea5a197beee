"""Named tables in layer databases (bronze, silver, gold), replaced safely.

Stock Spark without a transactional table format loses a table when an in-place overwrite
fails half-way, and refuses to overwrite a table it is reading from. Every replace here is
a *staged replace*: the new rows are saved as a uniquely named table in the same database,
and only after that write succeeded is the old table renamed aside (to `_retired_<name>_<id>`)
and the staged one renamed to the target name. A failed write therefore leaves the old table
readable, a retry works, and no stored data is ever deleted: retired tables stay readable
until their owner drops them.

Each layer is a database created with an explicit LOCATION under a root folder, so managed
tables live in shared storage and stay readable by path after the session ends.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")


class SchemaMismatchError(ValueError):
    """The new rows' schema differs from the stored table's."""


def _schema_signature(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@dataclass
class Lakehouse:
    """Layer databases under one root folder.

    `prefix` makes the database names unique (e.g. per run or per environment).
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    def database(self, layer: str) -> str:
        name = f"{self.prefix}{layer}"
        location = os.path.join(self.root, f"{layer}.db")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
        return name

    def table(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)


def table_exists(spark: SparkSession, qualified: str) -> bool:
    db, name = [p.strip("`") for p in qualified.split(".", 1)]
    return spark.catalog.tableExists(f"`{db}`.`{name}`")


def _staged_write(df: DataFrame, target: str, fmt: str, partition_by=None) -> None:
    """Write `df` to a staging table next to `target`, then swap it in."""
    spark = df.sparkSession
    db, name = [p.strip("`") for p in target.split(".", 1)]
    stage = f"`{db}`.`_stage_{name}_{uuid.uuid4().hex[:10]}`"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(stage)
    except Exception:
        # The staging table was created by this call; remove its catalog entry.
        spark.sql(f"DROP TABLE IF EXISTS {stage}")
        raise
    _take_name(spark, stage, db, name)


def _take_name(spark: SparkSession, stage: str, db: str, name: str) -> None:
    """Rename a staged table to its target name; a table that has it is retired first."""
    retired = retire(spark, f"`{db}`.`{name}`")
    try:
        spark.sql(f"ALTER TABLE {stage} RENAME TO `{db}`.`{name}`")
    except Exception:
        if retired:
            spark.sql(f"ALTER TABLE {retired} RENAME TO `{db}`.`{name}`")
        raise


def retire(spark: SparkSession, qualified: str) -> str | None:
    """Rename an existing table aside so its name is free; its data is kept.

    Returns the retired name, or None when there was no such table.
    """
    if not table_exists(spark, qualified):
        return None
    db, name = [p.strip("`") for p in qualified.split(".", 1)]
    retired = f"`{db}`.`_retired_{name}_{uuid.uuid4().hex[:10]}`"
    spark.sql(f"ALTER TABLE {qualified} RENAME TO {retired}")
    return retired


def create_or_replace_table(df: DataFrame, target: str, fmt: str = "parquet", partition_by=None) -> DataFrame:
    """Store `df` as `target`, replacing any table of that name, its rows and schema.

    Returns the table read back.
    """
    _staged_write(df, target, fmt, partition_by)
    return df.sparkSession.table(target)


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Replace the rows of `target`, keeping its schema; create it when it does not exist.

    Raises SchemaMismatchError, leaving the table untouched, when the column names, order
    or types differ from the stored table's.
    """
    spark = df.sparkSession
    if table_exists(spark, target):
        stored = _schema_signature(spark.table(target).schema)
        new = _schema_signature(df.schema)
        if stored != new:
            raise SchemaMismatchError(f"schema of {target} is {stored}, new rows have {new}")
    _staged_write(df, target, fmt)
    return spark.table(target)


def overwrite_table_schema(df: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Replace the rows and schema of `target`, stored in `fmt` ('parquet' or 'json')."""
    if fmt not in ("parquet", "json"):
        raise ValueError(f"format must be 'parquet' or 'json', got {fmt!r}")
    _staged_write(df, target, fmt)
    return df.sparkSession.table(target)


def table_location(spark: SparkSession, table: str) -> str | None:
    """The folder a table reads from; None when there is no such table."""
    return _describe(spark, table).get("Location") if table_exists(spark, table) else None


def point_table_at(spark: SparkSession, target: str, location: str, schema: T.StructType) -> None:
    """Make `target` read the Parquet files at `location` from now on.

    One catalog change if the table has that schema already; otherwise a new table takes its name
    and the old one is retired. The files themselves are never moved or removed.
    """
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    if table_exists(spark, target) and _provider(spark, target) == "parquet" and (
            _schema_signature(spark.table(target).schema) == _schema_signature(schema)):
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(target)
        return
    db, name = [p.strip("`") for p in target.split(".", 1)]
    stage = f"`{db}`.`_stage_{name}_{uuid.uuid4().hex[:10]}`"
    spark.catalog.createTable(stage, path=location, source="parquet", schema=schema)
    _take_name(spark, stage, db, name)


def read_back(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read a table and cast its columns to `schema` (JSON stores longs and strings only)."""
    stored = spark.table(target)
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def promote_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Move a table to another database under a new name; the old name disappears.

    Within one database this is a catalog rename. Across databases the rows are copied (a
    staged write), the target's row count is checked against the source's, and only then is
    the source name freed (the source table is retired, its data kept). An existing target
    raises and leaves both tables as they were.
    """
    if table_exists(spark, target):
        raise ValueError(f"target table {target} already exists")
    if not table_exists(spark, source):
        raise ValueError(f"source table {source} does not exist")
    src_db = source.split(".", 1)[0].strip("`")
    dst_db = target.split(".", 1)[0].strip("`")
    if src_db == dst_db:
        spark.sql(f"ALTER TABLE {source} RENAME TO {target}")
        return spark.table(target)
    src = spark.table(source)
    fmt = _provider(spark, source)
    _staged_write(src, target, fmt)
    expected = spark.table(source).count()
    copied = spark.table(target).count()
    if expected != copied:
        retire(spark, target)
        raise RuntimeError(f"copy of {source} has {copied} rows, expected {expected}; source kept")
    retire(spark, source)
    return spark.table(target)


def _describe(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {r.col_name: r.data_type for r in rows if r.col_name}


def _provider(spark: SparkSession, table: str) -> str:
    return _describe(spark, table).get("Provider", "parquet")


def table_detail(spark: SparkSession, table: str) -> DataFrame:
    """One-row profile of a stored table: format, location, files, bytes and last change.

    File statistics come from a distributed listing of the table's folder (the binaryFile
    source reads only path, length and modification time, never the file contents).
    """
    info = _describe(spark, table)
    location = info.get("Location")
    fmt = info.get("Provider", "unknown")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
        .select("path", "length", "modificationTime")
        .where(~F.regexp_extract(F.col("path"), r"([^/]*)$", 1).rlike(r"^[._]"))
    )
    stats = files.agg(
        F.count("*").alias("num_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("size_in_bytes"),
        F.max("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )
    return stats.select(
        F.lit(table.replace("`", "")).alias("name"),
        F.lit(fmt).alias("format"),
        F.lit(location).alias("location"),
        "num_files",
        "size_in_bytes",
        "last_modified",
    )
