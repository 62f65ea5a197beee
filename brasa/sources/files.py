"""CSV extract files on disk: read as raw strings, with a declared schema, or inferred.

The extract format is UTF-8, comma-separated, with a header whose first cell is blank (a
0-based row index), empty fields for NULL and doubled quotes inside quoted fields.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.schema import EXTRACT_SCHEMA
from brasa.session import materialize

# Reader options matching the extract dialect: doubled quotes, no trimming, zone-less times.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}


def csv_scan_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with no options: string columns _c0.._cN, header lines included as data."""
    return spark.read.csv(path)


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType = EXTRACT_SCHEMA,
                   mode: str = "PERMISSIVE") -> DataFrame:
    """Read CSV with a header and a declared schema (no inference pass over the data).

    `mode` is Spark's malformed-record policy: PERMISSIVE (NULLs), DROPMALFORMED or FAILFAST.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("mode", mode).option(
        "enforceSchema", "false").csv(path)


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and types inferred from the data (one extra pass).

    Times are read without a zone, and the blank index header becomes `_c0`.
    """
    return (spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true")
            .option("preferDate", "false").option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their place in their block of a file, and where a record starts that holds them.

    Whether a line starts a record depends on the quotes before it, of which a task sees only those of
    its own blocks. So there are two answers: `start_even` if their number before the block is even,
    `start_odd` otherwise; -1 stands for a start in an earlier block.
    """
    last, lines, quotes, starts = None, 0, 0, [-1, -1]
    for batch in batches:
        blocks = list(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()))
        counts = pc.count_substring(batch.column("value"), '"').to_numpy()
        cuts = [i for i, block in enumerate(blocks) if block != (blocks[i - 1] if i else last)]
        out = np.empty((4, len(blocks)), dtype=np.int64)
        for begin, end in zip([0, *cuts], [*cuts, len(blocks)]):
            if begin in cuts:
                lines, quotes, starts = 0, 0, [-1, -1]
            if begin == end:
                continue
            at = np.arange(lines, lines + end - begin)
            before = quotes + np.concatenate([[0], np.cumsum(counts[begin:end])])
            out[0, begin:end] = at
            for parity in (0, 1):
                found = np.maximum.accumulate(np.where(before[:-1] % 2 == parity, at, -1))
                out[1 + parity, begin:end] = np.maximum(found, starts[parity])
                starts[parity] = int(out[1 + parity, end - 1])
            lines, quotes = lines + end - begin, int(before[-1] % 2)
        out[3] = counts % 2
        last = blocks[-1] if blocks else last
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, out)],
                                         [*batch.schema.names, "at", "start_even", "start_odd", "quotes"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files at `path` as text: (file_name, landed_at, line_no, line).

    `line_no` is the line a record starts at, 1 for the header; `landed_at` is the file's change time.
    Quoted fields may hold line breaks, and still a large file is read by many tasks: each counts the
    quotes in its part, and sums over the parts then tell which lines start a record. A quote that is
    never closed counts for its own line only.
    """
    meta = "_metadata"
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col(f"{meta}.file_path").alias("file"), F.col(f"{meta}.file_block_start").alias("block"),
        F.col(f"{meta}.file_modification_time").cast("timestamp_ntz").alias("landed_at"))
    schema = T.StructType([*lines.schema.fields, *(T.StructField(n, T.LongType()) for n in ("at", "start_even", "start_odd", "quotes"))])
    stored = materialize(lines.mapInArrow(_numbered, schema), "csv_lines")

    file = Window.partitionBy("file")
    earlier = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored.groupBy("file", "block").agg(
        F.count("*").alias("lines"), F.sum("quotes").alias("quotes"),
        F.max("start_even").alias("last_even"), F.max("start_odd").alias("last_odd"))
    blocks = blocks.select("*", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
                           (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("open"),
                           (F.sum("quotes").over(file) % 2).alias("never_closed"))

    def line_no(even: str, odd: str) -> Column:
        """The number of the line that a block's lines name as a start; null in an earlier block."""
        start = F.when(F.col("open") == 0, F.col(even)).otherwise(F.col(odd))
        return F.when(start >= 0, F.col("lines_before") + start + 1)

    blocks = blocks.withColumn("last_start", line_no("last_even", "last_odd"))
    blocks = blocks.select(F.col("file").alias("of_file"), F.col("block").alias("of_block"), "lines_before", "open", "never_closed",
                           F.max("last_start").over(earlier).alias("start_before"), F.max("last_start").over(file).alias("final_start"),
                           # Only in such a block can a line be part of a longer record.
                           ((F.col("open") == 1) | (F.col("quotes") > 0)).alias("breaks"))
    # A few rows per file: stored, they are known to be small and are sent to the lines, not the lines to them.
    blocks = materialize(blocks, "csv_blocks")
    placed = stored.join(blocks, (F.col("file") == F.col("of_file")) & (F.col("block") == F.col("of_block"))).select(
        F.col("file").alias("file_name"), "landed_at", (F.col("lines_before") + F.col("at") + 1).alias("line_no"), "value", "quotes",
        F.coalesce(line_no("start_even", "start_odd"), "start_before").alias("record"), "never_closed", "final_start", "breaks")
    whole = ((F.col("line_no") == F.col("record")) & (F.col("quotes") == 0)) | (
        (F.col("never_closed") == 1) & (F.col("record") == F.col("final_start")))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "value")))
    # Stored, so that who reads the records several times doesn't search all lines for these again.
    broken = materialize(placed.where(F.col("breaks") & ~whole).groupBy("file_name", "landed_at", F.col("record").alias("line_no")).agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("line")), "csv_broken")
    return placed.where(whole).select("file_name", "landed_at", "line_no", F.col("value").alias("line")).unionByName(broken)
