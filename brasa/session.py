"""Session helpers: reading the input tables and finding shared storage for job outputs.

Jobs that write tables put them under the shared folder the cluster names in
`spark.checkpoint.dir`; every run takes its own uniquely named subfolder, so concurrent runs
never collide and nothing is ever deleted by path.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, named by `spark.checkpoint.dir`.

    A session that names none gets a fresh local folder when everything runs in this one
    process (`local[...]`, as in tests). On a cluster that would scatter the files over the
    executors' own disks, so there it is an error.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="brasa-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, uniquely named folder for one run of `job` under the shared root."""
    return os.path.join(shared_root(spark), "brasa", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet to a new folder under the shared root and read it back.

    This cuts the lineage (a lost executor recomputes from the written files, not from the
    start of an iterative plan) and, unlike an RDD checkpoint, keeps columnar storage with
    pushdown and pruning for later reads.
    """
    path = run_folder(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
