"""Pages kept in WARC files: one gzip member per record and an index of where each begins."""

from __future__ import annotations

import gzip
import io
import os
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_metrics.llm.storage import stored

# Equal payloads of at least so many bytes are stored once; the other records refer to it.
LEAST_SHARED = 1000
RECORDS_PER_FILE = 5000
# A payload that more than one row in so many has is looked up by broadcast; there are no more such payloads than that.
COMMON = 1000
RECORD_URI = "urn:page:"
_UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"
_OUT = 1 << 22  # bytes handed on together
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


# --------------------------------------------------------------------------
# Records
# --------------------------------------------------------------------------

def with_first_copy(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """``pages`` with ``_size`` and ``_digest`` of the payload and ``_holder``: the key of the row that stores it.

    The holder is the largest key among equal payloads; null for payloads that are
    small or have no copy. No row is shuffled with all others of a common payload.
    """
    value = F.coalesce(F.col(payload), F.lit(""))
    marked = pages.withColumn("_size", F.octet_length(value)).withColumn("_digest", F.sha1(value.cast("binary")))
    copies = stored(marked.where(F.col("_size") >= LEAST_SHARED).groupBy(F.col("_digest").alias("_of"))
                    .agg(F.max(key).alias("_held_by"), F.count("*").alias("n")).where("n > 1"), "copies")
    common = F.col("n") > pages.count() // COMMON
    frequent = copies.where(common).select("_of", F.col("_held_by").alias("_frequent"))
    rare = copies.where(~common).select("_of", "_held_by")
    found = marked.join(F.broadcast(frequent), F.col("_digest") == F.col("_of"), "left").drop("_of")
    # Rows that need no second look get a value of their own, which spreads them evenly.
    settled = F.col("_frequent").isNotNull() | (F.col("_size") < LEAST_SHARED)
    found = found.withColumn("_asked", F.when(settled, F.monotonically_increasing_id().cast("string")).otherwise(F.col("_digest")))
    return (found.join(rare, F.col("_asked") == F.col("_of"), "left")
            .withColumn("_holder", F.coalesce("_frequent", "_held_by")).drop("_of", "_asked", "_frequent", "_held_by"))


def _record(key: Column, url: Column, payload: Column, revisit: Column, date: str) -> Column:
    """One WARC record without its last line end."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=UTF-8{_END}Content-Length: "),
                    F.col("_size").cast("string"), F.lit(_END * 2))

    def uri(of: Column) -> Column:
        return F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(of.cast("string"), F.lit("")), F.lit(">"))

    one_line = F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20")
    fields = F.concat_ws(
        _END, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), uri(key)), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), one_line), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("_digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_UNCHANGED}{_END}WARC-Refers-To: "), uri(F.col("_holder")))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("_size"))).cast("string")))
    return F.concat(fields, F.lit(_END * 2), http, F.when(revisit, "").otherwise(payload), F.lit(_END))


def write_streams(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Every page as a WARC record; each file is one gzip stream, as many tools leave them."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    found = with_first_copy(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(payload).alias("payload")), "key", "payload")
    revisit = F.coalesce(F.col("_holder") != F.col("key"), F.col("_holder").isNotNull())
    (found.select(_record(F.col("key"), F.col("url"), F.coalesce("payload", F.lit("")), revisit, date))
     .write.option("compression", "gzip").option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


class Record(NamedTuple):
    """One record: its header fields with lower-case names, its bytes, and where its block begins in them."""

    fields: dict[str, str]
    data: bytes
    block: int

    def page(self, field: str = "warc-record-id") -> str | None:
        """The page's key that a field names."""
        return self.fields.get(field, "").strip("<>").removeprefix(RECORD_URI) or None


def records(file: io.BufferedIOBase) -> Iterator[Record]:
    """The records of an inflated WARC file, read one after another."""
    while line := file.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := file.readline()).strip():
            head.append(line)
        fields = {name.strip().lower(): value.strip() for name, _, value in (h.decode("utf-8", "replace").partition(":") for h in head[1:])}
        begin = sum(map(len, head)) + len(line)
        length = int(fields["content-length"])
        block = file.read(length)
        if not line or len(block) < length:
            raise ValueError("the archive ends within a record")
        yield Record(fields, b"".join([*head, line, block, b"\r\n\r\n"]), begin)


def inflated(data: bytes) -> io.BufferedReader:
    """A gzip file of one or many members, inflated as it is read."""
    return io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)), 1 << 20)


# --------------------------------------------------------------------------
# From one stream per file to one member per record
# --------------------------------------------------------------------------

def member(data: bytes, level: int = 6) -> bytes:
    """``data`` as a gzip member whose last byte is zero.

    A member ends with its length, little-endian, so the last byte is zero below 16 MB. A
    longer one is followed by an empty member.
    """
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    packed = packer.compress(data) + packer.flush()
    return packed if packed[-1] == 0 else packed + _EMPTY_MEMBER


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["archive", "offset", "length", "page", "record_type", "data"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            archive, offset, rows, size = os.path.basename(path.as_py()).split(".")[0], 0, [], 0
            for record in records(inflated(content.as_py())):
                data = member(record.data)
                rows.append((archive, offset, len(data), record.page(), record.fields.get("warc-type"), data))
                offset, size = offset + len(data), size + len(data)
                if size > _OUT:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)


def normalized(spark: SparkSession, streams: str, path: str) -> None:
    """Rewrite WARC files that are one gzip stream each, with every record as a gzip member of its own.

    ``path/archives`` gets one folder per file (``archive=<name>``) with the new file in it,
    ``path/index`` a table (archive, offset, length, page, record_type) by which a record
    can be read alone. Each file is inflated once. Spark's own writers store all files,
    so a task that is lost or runs twice leaves no trace, and any storage will do. They
    end a row with a separator; here it is the zero byte that ends every member.
    """
    files = spark.read.format("binaryFile").load(streams).select("path", "content")
    found = stored(files.mapInArrow(_members, "archive string, offset long, length long, page string, record_type string, data binary"),
                   "members")
    found.drop("data").write.parquet(f"{path}/index")
    (found.sortWithinPartitions("archive", "offset")
     .select("archive", F.expr("cast(substring(data, 1, length(data) - 1) as string)").alias("value"))
     .write.option("lineSep", "\0").partitionBy("archive").text(f"{path}/archives"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page", "record_type", "refers_to", "url", "payload_digest", "payload_bytes", "payload"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (*[pa.string()] * 5, pa.int64(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        rows, size = [], 0
        for content in batch.column(0):
            for record in records(inflated(content.as_py())):
                http = io.BytesIO(record.data[record.block:-4])
                length = None
                while (line := http.readline()).strip():
                    name, _, value = line.partition(b":")
                    length = int(value) if name.lower() == b"content-length" else length
                kind = record.fields.get("warc-type")
                payload = None if kind == "revisit" else http.read()
                rows.append((record.page(), kind, record.page("warc-refers-to"), record.fields.get("warc-target-uri"),
                             record.fields.get("warc-payload-digest", "").rpartition(":")[2] or None, length, payload))
                size += len(payload or b"")
                if size > _OUT:
                    yield batch_of(rows)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``: page, record_type, refers_to, url, digest, size and payload.

    ``payload`` is null for a revisit, whose payload stands in the record of the page
    ``refers_to``; size and digest are those of the full payload in both cases.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
            .mapInArrow(_read, "page string, record_type string, refers_to string, url string, payload_digest string, "
                               "payload_bytes long, payload binary"))


def archive_pages(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Store ``pages`` as WARC files under ``path``: ``archives`` with a gzip member per record, and their ``index``.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, the row with the largest key
    holds it and the others are revisits of that page; smaller ones are all stored. A
    null payload counts as empty, a null URL is left out, and control characters and
    blanks in a URL become ``%20``. Rows that share the largest key all hold the payload;
    a null key is smaller than all others. Other columns are not stored. An empty table
    gives archives without records.
    """
    write_streams(pages, f"{path}/streams", key, url, payload)
    normalized(pages.sparkSession, f"{path}/streams", path)
