"""Versioned snapshots of a table: every load stays readable, with an audit of loads.

Layout under the snapshot root:
    versions/<attempt>/     the rows of one load attempt, in Parquet, with its own schema
    audit/                  one row per committed load: version, operation, num_rows,
                            loaded_at, schema, the folder holding its rows, plus optional
                            descriptive columns

A load writes a new, uniquely named folder first and appends its audit row only after the
write succeeded, so a failed load never becomes visible: reads go through the audit and
reject versions it does not list. A retry after a failed load writes another new folder,
so nothing is ever overwritten. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime
import json
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.functions.timecols import ntz_literal
from brasa.sources.tables import point_table_at, table_location

AUDIT_FIELDS = [
    T.StructField("version", T.LongType(), False),
    T.StructField("operation", T.StringType(), True),
    T.StructField("num_rows", T.LongType(), True),
    T.StructField("loaded_at", T.TimestampNTZType(), True),
    T.StructField("schema_json", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
]


class UnknownVersionError(LookupError):
    """The requested version was never committed."""


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, extra_fields: list[T.StructField] | None = None):
        self.spark = spark
        self.root = root
        self.extra_fields = extra_fields or []

    @property
    def audit_path(self) -> str:
        return os.path.join(self.root, "audit")

    def _new_folder(self, label: str) -> str:
        return os.path.join(self.root, "versions", f"{label}-{uuid.uuid4().hex[:12]}")

    def _audit_schema(self) -> T.StructType:
        return T.StructType(AUDIT_FIELDS + self.extra_fields)

    def audit(self) -> DataFrame:
        """Every committed load (unordered)."""
        schema = self._audit_schema()
        # "ignore" writes the empty audit only when the folder does not exist yet.
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.audit_path)
        return self.spark.read.schema(schema).parquet(self.audit_path)

    def history(self) -> DataFrame:
        """Committed loads, newest first."""
        return self.audit().orderBy(F.col("version").desc())

    def latest_version(self) -> int | None:
        row = self.audit().agg(F.max("version").alias("v")).collect()[0]
        return None if row.v is None else int(row.v)

    def _append_audit(self, rows: DataFrame) -> None:
        schema = self._audit_schema()
        rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode(
            "append"
        ).parquet(self.audit_path)

    def load(self, df: DataFrame, operation: str = "overwrite", **extra) -> int:
        """Write `df` as the next version and audit it; returns the version number.

        The row count is observed during the write itself, so the data is computed once.
        """
        previous = self.latest_version()
        version = 0 if previous is None else previous + 1
        observation = Observation(f"snapshot_{version}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("num_rows"))
        location = self._new_folder(f"version{version}")
        observed.write.mode("errorifexists").parquet(location)
        num_rows = observation.get["num_rows"]
        loaded_at = datetime.datetime.now()
        values = {"version": version, "operation": operation, "num_rows": num_rows, "loaded_at": loaded_at,
                  "schema_json": df.schema.json(), "location": location}
        values.update(extra)
        row = self.spark.createDataFrame([tuple(values.get(f.name) for f in self._audit_schema().fields)],
                                         self._audit_schema())
        self._append_audit(row)
        return version

    def load_many(self, df: DataFrame, version_col: str, describe: DataFrame | None = None,
                  operation: str = "overwrite") -> DataFrame:
        """Write many versions in one job, each row going to the version in `version_col`.

        `describe` optionally gives one row per version with the extra audit columns. The
        versions must all be new and consecutive after the latest committed one. Audit rows
        are appended after the write, with row counts taken from the written folders. Returns
        the written rows of all versions, told apart by `version`. Rows are dealt by version first,
        a large version to several tasks, so that files grow with the data and not with the tasks.
        """
        previous = self.latest_version()
        start = 0 if previous is None else previous + 1
        base = self._new_folder("batch")
        row_schema = df.drop(version_col).schema.json()
        (df.withColumn("version", F.col(version_col) + F.lit(start)).drop(version_col).hint("rebalance", "version")
         .write.mode("errorifexists").partitionBy("version").parquet(base))
        written = self.spark.read.parquet(base)
        counts = written.groupBy("version").agg(F.count("*").alias("num_rows"))
        if describe is not None:
            info = describe.withColumn("version", F.col(version_col) + F.lit(start)).drop(version_col)
            counts = info.join(counts, "version", "left").withColumn(
                "num_rows", F.coalesce(F.col("num_rows"), F.lit(0))
            )
        loaded_at = datetime.datetime.now()
        rows = counts.withColumn("operation", F.lit(operation)).withColumn(
            "loaded_at", ntz_literal(loaded_at)
        ).withColumn("schema_json", F.lit(row_schema)).withColumn(
            "location", F.concat(F.lit(base + "/version="), F.col("version").cast("string")))
        self._append_audit(rows)
        return written

    def as_of(self, version: int | None = None) -> DataFrame:
        """The rows of a committed version (default: the latest), with its own schema."""
        if version is None:
            version = self.latest_version()
            if version is None:
                raise UnknownVersionError("no version has been committed")
        found = self.audit().where(F.col("version") == int(version)).select(
            "num_rows", "schema_json", "location").collect()
        if not found:
            raise UnknownVersionError(f"version {version} is not in the audit")
        schema = T.StructType.fromJson(json.loads(found[0].schema_json))
        if not found[0].num_rows:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(found[0].location)

    def rollback(self, version: int) -> int:
        """Load the rows of an earlier version again, as a new one; returns the new version's number.

        No version is lost. An unknown version raises and changes nothing.
        """
        return self.load(self.as_of(version), operation="rollback")


class PublishedSnapshots(SnapshotTable):
    """Snapshots whose latest version is a catalog table.

    The table reads the version's own folder, and the history up to a version lies beside it. The
    table's location is thus the only record of what is current: one catalog change publishes rows
    and history together, and a load that fails before it changes neither.
    """

    def __init__(self, spark: SparkSession, root: str, table: str):
        super().__init__(spark, root)
        self.table = table

    def _history_path(self, location: str) -> str:
        return os.path.join(self.root, "histories", location.rsplit("/versions/", 1)[-1])

    def audit(self) -> DataFrame:
        location = table_location(self.spark, self.table)
        if location is None or "/versions/" not in location:
            return self.spark.createDataFrame([], self._audit_schema())
        return self.spark.read.schema(self._audit_schema()).parquet(self._history_path(location))

    def _append_audit(self, rows: DataFrame) -> None:
        new = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self._audit_schema().fields])
        newest = new.agg(F.max_by(F.struct("num_rows", "schema_json", "location"), "version").alias("v")).first().v
        schema, location = T.StructType.fromJson(json.loads(newest.schema_json)), newest.location
        if not newest.num_rows:
            location = self._new_folder("empty")
            self.spark.createDataFrame([], schema).write.parquet(location)
        self.audit().unionByName(new).write.mode("errorifexists").parquet(self._history_path(location))
        point_table_at(self.spark, self.table, location, schema)
