"""WARC archives as tables of bounded record segments.

A payload larger than one segment leaves as several rows, named by record and
segment number, and is written as a WARC record followed by its continuation
records. No step but the input row itself ever holds a whole payload: the reader
follows the archive as a stream and carries each payload's digest from one
segment to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 64 * 1024
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _clean(value: Column) -> Column:
    """Header values end at a line break, so breaks and control characters become %20."""
    return F.regexp_replace(value, r"[\x00-\x20\x7F]", "%20")


def record_segments(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                    segment_bytes: int = SEGMENT_BYTES, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """The segments of one WARC record per page: record, segment number, segment count and bytes.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id holds the payload, and the others are revisits that refer to
    it. Rows that share that largest id all hold it. A null payload is empty; a
    null id is smaller than any other.

    Returns page_id, url, payload_bytes, payload_digest, refers_to, segment,
    segments, body.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit("").cast("binary"))
    rows = (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         payload.alias("payload"))
            .withColumn("payload_bytes", F.length("payload").cast("long"))
            .withColumn("payload_digest", F.sha1("payload"))
            .withColumn("content", F.when(F.col("payload_bytes") >= min_revisit_bytes, F.sha2("payload", 256))
                        .otherwise(F.concat(F.lit("small:"), F.xxhash64("page_id", "url")))))
    holders = (rows.where(F.col("payload_bytes") >= min_revisit_bytes)
               .groupBy("content").agg(F.count("*").alias("n"), F.max("page_id").alias("holder"))
               .where("n > 1").drop("n"))
    rows = rows.join(holders, "content", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")))
    stored_bytes = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    return (rows.withColumn("segments", F.greatest(F.ceil(stored_bytes / F.lit(segment_bytes)), F.lit(1)).cast("int"))
            .withColumn("segment", F.explode(F.sequence(F.lit(1), F.col("segments"))))
            .withColumn("body", F.when(F.col("refers_to").isNull(),
                                       F.substring("payload", (F.col("segment") - 1) * segment_bytes + 1,
                                                   F.lit(segment_bytes)))
                        .otherwise(F.lit("").cast("binary")))
            .select("page_id", "url", "payload_bytes", "payload_digest", "refers_to", "segment", "segments", "body"))


def write_archives(segments: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> str:
    """Write segments as gzip-compressed WARC 1.1 files in a new folder ``path``.

    Spark's text writer puts out the files, so any file system that Spark reaches will do.
    The first block of a page's record is an HTTP header, as WARC has it for fetched pages.
    """
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    when = lambda cond, text: F.when(cond, text).otherwise(F.lit(""))
    uri = lambda page, segment: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")),
                                         F.when(segment > 1, F.concat(F.lit(":"), segment.cast("string")))
                                         .otherwise(F.lit("")), F.lit(">"))
    c, first, one = F.col, F.col("segment") == 1, F.lit(1)
    revisit = c("refers_to").isNotNull()
    http = when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                                line("Content-Length", c("payload_bytes").cast("string")), F.lit("\r\n")))
    kind = F.when(revisit, "revisit").when(first, "response").otherwise("continuation")
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", uri(c("page_id"), c("segment"))),
        line("WARC-Date", F.lit(date)),
        when(c("url").isNotNull(), line("WARC-Target-URI", _clean(c("url")))),
        when(first, line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), c("payload_digest")))),
        when(revisit, F.concat(line("WARC-Refers-To", uri(c("refers_to"), one)),
                               line("WARC-Profile", F.lit(REVISIT_PROFILE)))),
        when(c("segments") > 1, line("WARC-Segment-Number", c("segment").cast("string"))),
        when(~first, line("WARC-Segment-Origin-ID", uri(c("page_id"), one))),
        when((c("segments") > 1) & (c("segment") == c("segments")),
             line("WARC-Segment-Total-Length", c("payload_bytes").cast("string"))),
        when(first, line("Content-Type", F.lit("application/http; msgtype=response"))),
        line("Content-Length", (F.length(http) + F.length("body")).cast("string")), F.lit("\r\n"), http)
    record = F.concat(head.cast("binary"), c("body"), F.lit("\r\n\r").cast("binary")).cast("string")
    segments.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(path)
    return path


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:]) if v}


class _ArchiveReader:
    """Follows one archive line by line; yields a row for each complete page record."""

    def __init__(self) -> None:
        self.head, self.record, self.left, self.open = b"", None, 0, None

    def feed(self, line: bytes) -> Iterator[tuple]:
        if self.record is None:  # between records or inside a header
            if self.head or line.startswith(b"WARC/"):
                self.head += line
                if line == b"\r\n":
                    self.record = _headers(self.head)
                    self.head, self.left = b"", int(self.record["content-length"])
                    self._begin()
                    if not self.left:
                        yield from self._end()
            return
        part, self.left = line[: self.left], max(0, self.left - len(line))
        if self.http is not None:
            self.http += part
            if part == b"\r\n":
                self.open["length"] = int(_headers(self.http)["content-length"])
                self.http = None
        else:
            self.open["bytes"] += len(part)
            self.open["sha1"].update(part)
        if not self.left:
            yield from self._end()

    def _begin(self) -> None:
        self.http = None
        if self.record["warc-type"] != "continuation":
            self.open = {"head": self.record, "bytes": 0, "sha1": hashlib.sha1(), "length": 0}
            self.http = b""

    def _end(self) -> Iterator[tuple]:
        last, self.record = self.record, None
        if "warc-segment-number" in last and "warc-segment-total-length" not in last:
            return
        head, found = self.open["head"], self.open["sha1"].hexdigest()
        stated = head["warc-payload-digest"].removeprefix("sha1:")
        page = lambda uri: None if uri == "<urn:page:none>" else int(uri.removeprefix("<urn:page:").removesuffix(">"))
        if head["warc-type"] == "revisit":
            yield page(head["warc-record-id"]), self.open["length"], stated, "revisit", page(head["warc-refers-to"])
            return
        if found != stated or self.open["bytes"] != self.open["length"]:
            raise ValueError(f"record {head['warc-record-id']} is damaged: its payload is not the one it was written with")
        yield page(head["warc-record-id"]), self.open["bytes"], found, "response", None


_RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = _ArchiveReader()
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [field.split()[0] for field in _RECORD_SCHEMA.split(", ")]
    for batch in batches:
        rows = [row for line in batch.column(0) for row in reader.feed(line.as_py() + b"\n")]
        columns = zip(*rows) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page record in the archives: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Digest and length of a response are computed from its payload, over all its
    segments, and must agree with its header; those of a revisit are the header's.
    A gzip file is never split between tasks, so each archive is read as one stream.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(_read_records, _RECORD_SCHEMA)
