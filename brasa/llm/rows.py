"""Telling rows apart and naming columns, whatever the input table looks like."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.session import materialize


def free_name(df: DataFrame, base: str) -> str:
    """`base`, or `base` with underscores added until `df` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def signed(bits: int) -> int:
    """The bigint with the same 64 bits as an unsigned number."""
    return bits - (1 << 64) if bits >> 63 else bits


def addressed(df: DataFrame, job: str) -> tuple[DataFrame, list[str]]:
    """`df` with two added columns that tell every row from every other, and their names.

    Rows of stored files are known by their file and position in it, so they can be read again
    and joined with what was found out about them, even where ids are null or repeated. Any
    other DataFrame is written once to the shared folder first.
    """
    file, row = free_name(df, "row_file"), free_name(df, "row_index")

    def located(table: DataFrame) -> DataFrame:
        meta = table.metadataColumn("_metadata")
        return table.select("*", F.xxhash64(meta["file_path"]).alias(file), meta["row_index"].alias(row))

    try:
        return located(df), [file, row]
    except AnalysisException:
        return located(materialize(df, job)), [file, row]
