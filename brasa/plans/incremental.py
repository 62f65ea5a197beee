"""Incremental and versioned loading of landed files, and keyed updates of silver.

snapshot loads   every landed copy, in arrival order, becomes one full-refresh version
                 of bronze; all versions are written by one partitioned job.
incremental      each run appends the bronze rows of newly landed files only, and
append           commits them by appending to a manifest of loaded files.
silver upsert    landed rows are merged into silver by detection identity; only the
                 dates on which something changes are rewritten.
month reload     one stamped month of a silver table partitioned by (ano, mes) is
                 replaced, every other partition left untouched.
"""

from __future__ import annotations

import datetime
import logging
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from brasa.functions.timecols import ntz_literal
from brasa.operators import cleaning
from brasa.operators.summary import group_summary
from brasa.plans.medallion import Medallion, gold_rollback
from brasa.plans.reports import detections
from brasa.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, DETECTION_COLUMNS, DETECTION_IDENTITY, GOLD_KEYS
from brasa.session import materialize, read_table, run_folder
from brasa.sources import landing
from brasa.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

# ---------------------------------------------------------------------------------------
# Snapshot loads


def copy_versions(lines: DataFrame) -> DataFrame:
    """Every landed copy with its load number: (file_name, landed_at, header_names, load).

    Copies load in order of landed_at, then file_name; the table has one row per copy and
    is numbered with the range-partitioned ordered key, so no single task sees every copy.
    """
    from brasa.operators.keys import ordered_key

    copies = landing.copy_headers(lines)
    numbered = ordered_key(copies, ["landed_at", "file_name"], name="load")
    return numbered.withColumn("load", F.col("load") - 1)


def snapshot_load(snapshots: SnapshotTable, lines: DataFrame) -> DataFrame:
    """Load each landed copy as a full refresh of bronze, all in one partitioned write.

    Version k holds exactly the bronze rows of the k-th copy, parsed on its own. The audit
    gets one row per version, appended after the write: version, file_name, landed_at,
    operation and num_rows (copies without loadable rows get 0).
    """
    versions = copy_versions(lines)
    rows = landing.typed_with(landing.records(lines, versions, carry=["load"]), ["load"])
    describe = versions.select("load", "file_name", "landed_at")
    snapshots.load_many(rows.select(*BRONZE_COLUMNS, "load"), "load", describe=describe)
    return snapshots.audit().select("version", "file_name", "landed_at", "operation", "num_rows")


def bronze_snapshots(spark: SparkSession, root: str) -> SnapshotTable:
    from pyspark.sql import types as T

    extra = [T.StructField("file_name", T.StringType(), True), T.StructField("landed_at", T.TimestampNTZType(), True)]
    return SnapshotTable(spark, os.path.join(root, "snapshots", "bronze"), extra)


def snapshot_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed copy in arrival order as a bronze version; returns the audit."""
    snapshots = bronze_snapshots(spark, run_folder(spark, "snapshot_load"))
    return snapshot_load(snapshots, read_table(spark, data_dir, "landing_lines"))


def snapshot_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze loads, newest first: version, operation, rows written and load time."""
    snapshots = bronze_snapshots(spark, run_folder(spark, "snapshot_history"))
    snapshot_load(snapshots, read_table(spark, data_dir, "landing_lines"))
    return snapshots.history().select("version", "operation", "num_rows", "loaded_at")


def snapshot_as_of_job(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Bronze as it was at `version` (default: the latest), with that version's schema."""
    snapshots = bronze_snapshots(spark, run_folder(spark, "snapshot_as_of"))
    snapshot_load(snapshots, read_table(spark, data_dir, "landing_lines"))
    return snapshots.as_of(version).select(*BRONZE_COLUMNS)


# ---------------------------------------------------------------------------------------
# Gold versions

def gold_versions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """The gold summary of every landed copy on its own, told apart by `load`."""
    rows = landing.typed_with(landing.records(lines, versions, carry=["load"]), ["load"])
    return group_summary(rows, ["load", *GOLD_KEYS])


def gold_changes(older: DataFrame, newer: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Gold rows added, removed and changed from `older` to `newer`, matched by the gold keys and `by`.

    NULL keys match. Means count as changed when they differ by more than 1e-9 or in being NULL.
    """
    values = {"total_focos": "total", "lat_media": "lat", "lon_media": "lon"}
    keys = [*by, *GOLD_KEYS]

    def side(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(*keys, *[F.col(c).alias(f"{prefix}_{short}") for c, short in values.items()])

    both = side(older, "old").unionByName(side(newer, "new"), allowMissingColumns=True)
    merged = both.groupBy(*keys).agg(*[F.max(f"{p}_{v}").alias(f"{p}_{v}") for v in values.values() for p in ("old", "new")])

    def moved(value: str):
        old, new = F.col(f"old_{value}"), F.col(f"new_{value}")
        return F.coalesce(F.abs(old - new) > 1e-9, old.isNull() != new.isNull())

    change = F.when(F.col("old_total").isNull(), "added").when(F.col("new_total").isNull(), "removed").when(
        (F.col("old_total") != F.col("new_total")) | moved("lat") | moved("lon"), "changed")
    return merged.select(*keys, change.alias("change"), *merged.columns[len(keys):]).where("change IS NOT NULL")


def gold_rollback_job(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Load every landed copy as a gold version, then make `version` the current gold again."""
    pipeline = Medallion.fresh(spark, "gold_rollback")
    lines = read_table(spark, data_dir, "landing_lines")
    versions = copy_versions(lines)
    pipeline.gold_snapshots().load_many(gold_versions(lines, versions), "load", describe=versions.select("load"))
    return gold_rollback(pipeline, version)


def gold_snapshot_diff_job(spark: SparkSession, data_dir: str, older: int | None = None, newer: int | None = None) -> DataFrame:
    """What each landed copy's gold changed against the version before it, or `newer` against `older`.

    Every copy is kept as a readable gold version.
    """
    pipeline = Medallion.fresh(spark, "gold_snapshot_diff")
    lines = read_table(spark, data_dir, "landing_lines")
    versions = copy_versions(lines)
    snapshots = pipeline.gold_snapshots()
    gold = snapshots.load_many(gold_versions(lines, versions), "load", describe=versions.select("load"))
    if older is not None or newer is not None:
        latest = snapshots.latest_version() if newer is None else newer
        against = latest - 1 if older is None else older
        changes = gold_changes(snapshots.as_of(against), snapshots.as_of(latest))
        return changes.select(F.lit(latest).cast("bigint").alias("version"), *changes.columns)
    gold = gold.withColumn("version", F.col("version").cast("bigint"))
    following = gold.withColumn("version", F.col("version") + 1).join(
        versions.select(F.col("load").alias("version")), "version", "left_semi")
    return gold_changes(following, gold, ("version",))


# ---------------------------------------------------------------------------------------
# Incremental append


class IncrementalBronze:
    """Bronze grown run by run from newly landed files, with exactly-once file loading.

    Layout under `root`:
        rows/run_id=<id>/        bronze rows appended by one run
        quarantine/run_id=<id>/  field-count rejects of that run
        manifest/                one row per loaded file: file_name, landed_at, run_id,
                                 committed_at; appended last, it is the commit record

    A run writes its rows into its own folder and only then appends its files to the
    manifest. Readers see only runs named in the manifest, so a run that stopped midway is
    invisible and its files are picked up again by the next run: nothing is lost and
    nothing is loaded twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.manifest_path = os.path.join(root, "manifest")
        self.rows_path = os.path.join(root, "rows")
        self.quarantine_path = os.path.join(root, "quarantine")

    def manifest(self) -> DataFrame:
        schema = "file_name string, landed_at timestamp_ntz, run_id string, committed_at timestamp_ntz"
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.manifest_path)
        return self.spark.read.schema(schema).parquet(self.manifest_path)

    def run(self, lines: DataFrame, landed_until=None, fail_before_commit: bool = False,
            arrival_ordered: bool = False) -> dict:
        """Load every copy landed by `landed_until` (default: all) whose file is new.

        With `arrival_ordered` the lines table is taken to be an arrival log (copies appear
        in it in landed_at order), so only copies landed no earlier than the newest committed one
        are read (the manifest tells those of the same instant apart); the filter reaches the Parquet scan and prunes old row groups. Returns counts
        for the run. With nothing new the run writes nothing.
        """
        if arrival_ordered:
            newest = self.manifest().agg(F.max("landed_at").alias("m")).first().m
            if newest is not None:
                lines = lines.where(F.col("landed_at") >= ntz_literal(newest))
        copies = landing.copy_headers(lines)
        if landed_until is not None:
            copies = copies.where(F.col("landed_at") <= ntz_literal(landed_until))
        fresh = copies.join(self.manifest().select("file_name"), "file_name", "left_anti")
        first = Window.partitionBy("file_name").orderBy("landed_at")
        fresh = fresh.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
        run_id = datetime.datetime.now().strftime("%Y%m%d%H%M%S") + "-" + uuid.uuid4().hex[:8]
        # The run's file list is written once and read back, so every later step sees the
        # same files and the copy headers are not recomputed.
        pending_path = os.path.join(self.root, "pending", f"run_id={run_id}")
        fresh.write.mode("errorifexists").parquet(pending_path)
        pending = self.spark.read.parquet(pending_path)
        if pending.isEmpty():
            return {"files": 0, "run_id": None}
        records = landing.records(lines, pending)
        rows = landing.typed(records).select(*BRONZE_COLUMNS)
        loaded = Observation(f"incremental_{run_id}")
        rows = rows.observe(loaded, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("errorifexists").parquet(os.path.join(self.rows_path, f"run_id={run_id}"))
        landing.field_count_rejects(records).write.mode("errorifexists").parquet(
            os.path.join(self.quarantine_path, f"run_id={run_id}")
        )
        if fail_before_commit:
            raise RuntimeError("run stopped before its commit")
        committed = pending.select(
            "file_name", "landed_at", F.lit(run_id).alias("run_id"),
            ntz_literal(datetime.datetime.now()).alias("committed_at"),
        )
        committed.write.mode("append").parquet(self.manifest_path)
        return {"rows": loaded.get["rows"], "run_id": run_id}

    def table(self) -> DataFrame:
        """Bronze rows of committed runs only."""
        runs = self.manifest().select("run_id").distinct()
        try:
            rows = self.spark.read.parquet(self.rows_path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], BRONZE_SCHEMA)
            raise
        return rows.join(runs, "run_id", "left_semi").select(*BRONZE_COLUMNS)


def arrival_cutoffs(lines: DataFrame, parts: int = 3) -> list:
    """Landing times that split the copies into `parts` runs of similar size."""
    copies = landing.copy_headers(lines).select("landed_at")
    probs = [i / parts for i in range(1, parts)]
    row = copies.select(F.percentile_approx("landed_at", probs, 1000).alias("cuts")).first()
    return sorted(set(row.cuts or []))


def incremental_bronze_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly landed files to bronze run by run, each file exactly once.

    The runs are split by arrival time; the first is stopped before its commit and redone,
    and two final runs find nothing new. Returns the committed bronze rows.
    """
    lines = read_table(spark, data_dir, "landing_lines")
    bronze = IncrementalBronze(spark, run_folder(spark, "incremental_bronze_append"))
    cutoffs = arrival_cutoffs(lines)
    for i, cut in enumerate(cutoffs):
        if i == 0:
            try:
                bronze.run(lines, cut, fail_before_commit=True, arrival_ordered=True)
            except RuntimeError:
                pass
        bronze.run(lines, cut, arrival_ordered=True)
    bronze.run(lines, arrival_ordered=True)
    bronze.run(lines, arrival_ordered=True)
    return bronze.table()


# ---------------------------------------------------------------------------------------
# Silver upsert

ORDER_FIELDS = ["landed_at", "file_name", "line_no"]
UPSERT_COLUMNS = DETECTION_IDENTITY + [c for c in DETECTION_COLUMNS if c not in DETECTION_IDENTITY] + [
    "file_name", "line_no"
]


def latest_per_identity(rows: DataFrame) -> DataFrame:
    """The last row of each detection identity in (landed_at, file_name, line_no) order.

    max_by over a struct aggregates partially on the map side, so a detection reported many
    times never gathers its rows in one place.
    """
    payload = F.struct(*[F.col(c) for c in UPSERT_COLUMNS if c not in DETECTION_IDENTITY])
    order = F.struct(*ORDER_FIELDS)
    best = rows.groupBy(*DETECTION_IDENTITY).agg(F.max_by(payload, order).alias("p"), F.max(order).alias("o"))
    return best.select(*DETECTION_IDENTITY, "p.*", F.col("o.landed_at").alias("landed_at"))


class SilverUpsert:
    """Silver keyed by detection identity, stored in one folder per detection date.

    The date is part of the identity, so a merge reads the dates its new rows fall on and no others,
    and writes back those on which a row was added or replaced. New files hold recent dates and a few
    late ones; all other folders stay as they are, and merging the same rows again writes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "silver_upsert")

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def merge(self, rows: DataFrame) -> dict:
        """Merge bronze rows (with landed_at) into silver; logs and returns how many were inserted and updated.

        The merged dates are written to a folder of their own first, so the job never overwrites
        what it reads.
        """
        day = F.to_date("data_hora").alias("day")
        incoming = materialize(latest_per_identity(cleaning.replace_sentinel(rows, ["dias_sem_chuva"])).select("*", day), "silver_upsert")
        stored = self._stored()
        if stored is None:
            # There is nothing to compare with, and each detection has one row already.
            merged = incoming.withColumns({"inserted": F.lit(True), "updated": F.lit(False)})
        else:
            # One value per date of the calendar, so that only their folders are read.
            days = [r.day for r in incoming.select("day").distinct().collect()]
            touched = F.col("day").isin([d for d in days if d is not None])
            if None in days:
                touched = touched | F.col("day").isNull()
            both = incoming.withColumn("_new", F.lit(1)).unionByName(stored.where(touched).withColumn("_new", F.lit(0)))
            payload = F.struct(*[F.col(c) for c in UPSERT_COLUMNS if c not in DETECTION_IDENTITY] + [F.col("landed_at")])
            order = F.struct(*ORDER_FIELDS)
            merged = both.groupBy("day", *DETECTION_IDENTITY).agg(
                F.max_by(payload, F.struct(order, F.col("_new"))).alias("p"),
                F.max(F.when(F.col("_new") == 0, order)).alias("old"), F.max(F.when(F.col("_new") == 1, order)).alias("new"))
            merged = materialize(merged.select(
                "day", *DETECTION_IDENTITY, "p.*", F.col("old").isNull().alias("inserted"),
                F.coalesce(F.col("new") > F.col("old"), F.lit(False)).alias("updated")), "silver_upsert")
        changes = merged.groupBy("day").agg(F.count_if("inserted").alias("inserted"), F.count_if("updated").alias("updated")).where(
            "inserted + updated > 0").collect()
        counts = {kind: sum(r[kind] for r in changes) for kind in ("inserted", "updated")}
        if changes:
            changed = F.col("day").isin([r.day for r in changes if r.day is not None])
            if any(r.day is None for r in changes):
                changed = changed | F.col("day").isNull()
            (merged.where(changed).drop("inserted", "updated").hint("rebalance", "day").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path))
        log.info("silver %s: %d rows inserted, %d updated on %d dates", self.path, *counts.values(), len(changes))
        return counts

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(*UPSERT_COLUMNS)


def silver_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed copy's bronze rows into silver in two arrival-ordered batches,
    then merge the second batch again (a rerun changes nothing)."""
    lines = read_table(spark, data_dir, "landing_lines")
    copies = landing.copy_headers(lines)
    # One row per copy, stored so that headers are looked for once and the lines need no shuffle to find theirs.
    copies = materialize(copies, "copy_headers")
    rows = landing.typed_with(landing.records(lines, copies), ["landed_at"])
    silver = SilverUpsert(spark, run_folder(spark, "silver_upsert"))
    cut = arrival_cutoffs(lines, 2)
    if cut:
        silver.merge(rows.where(F.col("landed_at") <= ntz_literal(cut[0])))
        later = rows.where(F.col("landed_at") > ntz_literal(cut[0]))
    else:
        later = rows
    # Merged twice, so stored to be parsed once.
    later = materialize(later, "later_rows")
    silver.merge(later)
    silver.merge(later)
    return silver.table()


# ---------------------------------------------------------------------------------------
# Month reload

def month_id_base(ano: F.Column, mes: F.Column) -> F.Column:
    """Upper id bits that make ids of different months distinct: months since year 0."""
    return (ano.cast("bigint") * 12 + mes.cast("bigint") - 1) * F.lit(1 << 40)


def reload_month(df: DataFrame, path: str, ano: int, mes: int) -> DataFrame:
    """Replace the (ano, mes) partition of the silver table at `path` with the cleaned rows
    of that month; every other partition is left as it was.

    Ids are unique across months: the month in the upper bits, the row's consecutive number
    within the month's load in the lower 40 bits.
    """
    from brasa.operators.keys import consecutive_key

    month = df.where((F.col("ano") == ano) & (F.col("mes") == mes)).select(*DETECTION_COLUMNS)
    cleaned = cleaning.replace_sentinel(month, ["dias_sem_chuva"])
    keyed = consecutive_key(cleaned, "_n").withColumn(
        "id", month_id_base(F.col("ano"), F.col("mes")) + F.col("_n")
    ).drop("_n")
    if keyed.isEmpty():
        # A dynamic overwrite replaces only partitions it has rows for.
        keyed.drop("ano", "mes").write.mode("overwrite").parquet(os.path.join(path, f"ano={ano}", f"mes={mes}"))
    else:
        (keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ano", "mes").parquet(path))
    stored = df.sparkSession.read.parquet(path)
    return stored.where((F.col("ano") == ano) & (F.col("mes") == mes))


def build_partitioned_silver(df: DataFrame, path: str) -> None:
    """Create the silver table partitioned by (ano, mes) from cleaned rows."""
    from brasa.operators.keys import consecutive_key

    cleaned = cleaning.replace_sentinel(df.select(*DETECTION_COLUMNS), ["dias_sem_chuva"])
    keyed = consecutive_key(cleaned, "_n").withColumn(
        "id", month_id_base(F.col("ano"), F.col("mes")) + F.col("_n")
    ).drop("_n")
    keyed.write.mode("errorifexists").partitionBy("ano", "mes").parquet(path)


def busiest_month(df: DataFrame) -> tuple[int, int]:
    """The stamped month with most detections (the natural month to reload in a demo run)."""
    row = df.groupBy("ano", "mes").count().orderBy(F.col("count").desc(), "ano", "mes").first()
    return int(row.ano), int(row.mes)


def silver_month_reload_job(spark: SparkSession, data_dir: str, ano: int | None = None, mes: int | None = None) -> DataFrame:
    """Rebuild one stamped month (default: the busiest) of a silver table partitioned by
    (ano, mes), leaving every other month untouched; returns the reloaded month."""
    df = detections(spark, data_dir)
    path = os.path.join(run_folder(spark, "silver_month_reload"), "silver_by_month")
    build_partitioned_silver(df, path)
    if ano is None or mes is None:
        ano, mes = busiest_month(df)
    reloaded = reload_month(df, path, ano, mes)
    return reloaded.select(*DETECTION_COLUMNS)
