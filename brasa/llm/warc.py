"""WARC archives: writing them with Spark, and reading them even where they are damaged.

The writer stores each payload once: later pages with an equal payload become `revisit` records.
The reader checks every record. Where one fails, it searches on for the next gzip member or
version line that starts a valid record, and reports the bytes in between as a gap.

Archives are read one file at a time and whole, so files should stay well below an executor's
memory; the writer makes one file per partition of its input.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.session import materialize, read_table, run_folder

_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_GZIP = b"\x1f\x8b\x08"
_CHUNK = 1 << 16


# ---------------------------------------------------------------------------------------
# Writing

def base32_sha1(hexadecimal: Column) -> Column:
    """A hexadecimal SHA-1 in the upper-case base32 that WARC digests use."""

    @F.arrow_udf("string")
    def encode(digests: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(bytes.fromhex(d)).decode() for d in digests.to_pylist()], pa.string())

    return encode(hexadecimal)


def _lines(*fields: tuple[str, Column]) -> Column:
    return F.concat(*[part for name, value in fields for part in (F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))])


def write_warc(pages: DataFrame, path: str, key: str, url: str, page: str, revisit_from_bytes: int = 0) -> None:
    """Write a record per row of `pages` to new WARC files in the folder `path`.

    `key` becomes the record's id, `urn:record:<key>`. Of rows with equal payloads of at least
    `revisit_from_bytes` bytes, the one with the smallest key holds the payload and the others
    refer to it. Null pages are empty, null addresses are `about:blank`.
    """
    payload = F.coalesce(F.col(page), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), payload.alias("payload"), F.octet_length(payload).alias("bytes"),
                        F.sha1(F.encode(payload, "utf-8")).alias("sha1"),
                        F.regexp_replace(F.coalesce(url, F.lit("about:blank")), r"\s", "%20").alias("url"))
    # Stored first: Spark then knows how large it is, and moves the payloads only if it is too large to broadcast.
    shared = materialize(rows.where(F.col("bytes") >= revisit_from_bytes).groupBy("sha1").agg(
        F.min("key").alias("original"), F.count("*").alias("uses")).where("uses > 1").drop("uses"), "warc_shared")
    known = rows.join(shared, "sha1", "left").withColumn(
        "again", F.coalesce((F.col("bytes") >= revisit_from_bytes) & (F.col("key") != F.col("original")), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _lines(("Content-Length", F.col("bytes"))), F.lit("\r\n"))
    block = F.concat("http", F.when(F.col("again"), "").otherwise(F.col("payload")))
    refers = F.when(F.col("again"), _lines(
        ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.format_string("<urn:record:%s>", F.col("original").cast("string"))))).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _lines(("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
               ("WARC-Record-ID", F.format_string("<urn:record:%s>", F.col("key").cast("string"))),
               ("WARC-Date", F.date_format(F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
               ("WARC-Target-URI", F.col("url")),
               ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("sha1"))))),
        refers,
        _lines(("Content-Type", F.lit("application/http;msgtype=response")), ("Content-Length", F.octet_length("block"))),
        F.lit("\r\n"), "block")
    blocks = known.withColumn("http", http).withColumn("block", block)
    # A record ends in two line ends, which is what the text writer puts after each row.
    blocks.select(record).write.mode("errorifexists").option("lineSep", _END.decode()).text(path)


# ---------------------------------------------------------------------------------------
# Reading

class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes | None


class Gap(NamedTuple):
    reason: str


def parse_record(data: bytes, at: int) -> tuple[Record | Gap, int]:
    """The record that starts at `at` and where it ends, or what is wrong with it."""
    version = _VERSION.match(data, at)
    head_end = data.find(_END, at)
    if not version or head_end < 0:
        return Gap("no version line" if not version else "headers do not end"), at
    headers = {}
    for line in data[version.end():head_end].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            return Gap("malformed header"), at
        headers[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length):
        return Gap("no length"), at
    start = head_end + 4
    end = start + int(length)
    if data[end:end + 4] != _END:
        return Gap("wrong length"), at
    block = data[start:end]
    payload = block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END)
        for line in http.split(b"\r\n")[1:]:
            name, _, value = line.partition(b":")
            headers.setdefault("http-" + name.decode("utf-8", "replace").strip().lower(), value.decode("utf-8", "replace").strip())
    if headers.get("warc-type") == "revisit":
        return Record(headers, None), end + 4
    for name, content in (("warc-payload-digest", payload), ("warc-block-digest", block)):
        digest = headers.get(name, "")
        if digest.startswith("sha1:") and digest[5:] != base64.b32encode(hashlib.sha1(content).digest()).decode():
            return Gap("wrong digest"), at
    return Record(headers, payload), end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """A gzip member's content, where the member ends, and whether it is intact; if not, what stood before the damage."""
    inflate = zlib.decompressobj(31)
    content, pos, step = [], at, _CHUNK
    while not inflate.eof and pos < len(data):
        before, chunk = inflate.copy(), data[pos:pos + step]
        try:
            content.append(inflate.decompress(chunk))
            pos += len(chunk)
        except zlib.error:
            if step == 1:
                break
            # Again in smaller steps, up to the damage.
            inflate, step = before, max(1, step // 16)
    return b"".join(content), pos - len(inflate.unused_data), inflate.eof


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | Gap]]:
    """Everything in an archive, in order: valid records, and gaps with the bytes they span.

    Positions are those in the file. Records in a gzip member share the member's span; those before
    the damage in a damaged one come before its gap.
    """
    at, bad_from, reason = 0, -1, ""
    while at < len(data):
        if data.startswith(_GZIP, at):
            content, end, intact = _member(data, at)
            found = [item for _, _, item in salvage(content) if intact or isinstance(item, Record)]
            problem = "" if intact else "damaged gzip member"
        else:
            item, end = parse_record(data, at)
            found, problem = ([], item.reason) if isinstance(item, Gap) else ([item], "")
        if problem:
            if bad_from < 0:
                bad_from, reason = at, problem
            after = _START.search(data, at + 1)
            end = after.start() if after else len(data)
            for item in found:
                yield at, end, item
            at = end
            continue
        if bad_from >= 0:
            yield bad_from, at, Gap(reason)
            bad_from = -1
        for item in found:
            yield at, end, item
        at = end
    if bad_from >= 0:
        yield bad_from, len(data), Gap(reason)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records and gaps of the archives in `path`, plain or gzip.

    Columns: file, start, end (bytes), headers (names in lower case; those of the HTTP message
    with "http-" before them), payload (binary, null for revisits and where `payloads` is
    false), payload_bytes, and problem, which is null for records and says why for gaps.
    """
    schema = "file string, start bigint, end bigint, headers map<string, string>, payload binary, payload_bytes bigint, problem string"
    arrow = pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())),
                       ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("problem", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for start, end, item in salvage(content.as_py()):
                    row = {"file": name.as_py(), "start": start, "end": end}
                    if isinstance(item, Gap):
                        row["problem"] = item.reason
                    else:
                        row |= {"headers": list(item.headers.items()), "payload": item.payload if payloads else None,
                                "payload_bytes": None if item.payload is None else len(item.payload)}
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, schema)


def warc_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read those back, and list what each page's record holds."""
    path = run_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), path, "page_id", "url", "html")
    header = lambda name: F.element_at("headers", name)
    page_of = lambda name: F.regexp_extract(header(name), "<urn:record:(.+)>", 1).cast("bigint")
    return read_warc(spark, path, payloads=False).where("problem IS NULL").select(
        page_of("warc-record-id").alias("page_id"),
        F.coalesce("payload_bytes", header("http-content-length").cast("bigint")).alias("payload_bytes"),
        F.regexp_replace(header("warc-payload-digest"), "^sha1:", "").alias("payload_digest"),
        header("warc-type").alias("record_type"), page_of("warc-refers-to").alias("refers_to"))
