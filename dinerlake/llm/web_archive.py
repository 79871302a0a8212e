"""WARC archives: writing captures, reading records back and joining them again.

Every page becomes a request, a response and a metadata record that name each
other by WARC-Concurrent-To. A page whose payload another response already holds
becomes a revisit record without payload that refers to it. Spark's text writer
stores the records, so lost tasks are repeated and committed like any other
output: a record's closing blank lines are the line separator.

Archives are read one record at a time, with the lengths their headers state; any WARC
file will do, gzipped per record or whole. Files that workers can open by path are read
as streams; from other storage Spark fetches each file whole, so it must fit a task. ``assemble`` joins the
records of a transaction through their concurrent-to identifiers, whichever side
states them, and emits one nested row per capture.

Defined results: null pages have an empty payload; rows equal in every column are
captures of their own; records that name no capture are left out of assembled rows.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.sources.tables import materialize

REVISIT_BYTES = 1000
_END = "\r\n\r\n"
_BATCH_BYTES = 8 << 20
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = (
    "record_id string, type string, target_uri string, concurrent_to array<string>, refers_to string, "
    "payload_digest string, payload_bytes long, fields map<string,string>"
)


def _record_id(kind: str) -> Column:
    """A fixed identifier of a page's record of one kind."""
    name = F.md5(F.to_json(F.struct("page_id", "url", "digest", "row", F.lit(kind).alias("kind"))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """The text of one record without its closing blank lines."""
    lines = [F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, workdir: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Store ``pages`` (page_id, url, html) as WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes the one with
    the greatest page_id holds the payload.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    # Stored, so that equal rows keep the numbers that tell them apart.
    pages = materialize(pages.withColumn("row", F.monotonically_increasing_id()), f"{workdir}/numbered-pages")
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    first = F.max(F.struct("page_id", _record_id("response").alias("holder")))
    groups = pages.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(first.alias("first"), F.count("*").alias("n"))
    held = materialize(groups.where("n > 1").select("digest", "first.holder"), f"{workdir}/repeated-payloads")
    own = _record_id("response")
    pages = pages.join(held, "digest", "left").withColumn("revisit", F.coalesce(F.col("holder") != own, F.lit(False)))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    target, stamp = ("WARC-Target-URI", uri), ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    to = ("WARC-Concurrent-To", own)
    response = _record(
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        own,
        [
            target,
            stamp,
            ("Content-Type", F.lit("application/http; msgtype=response")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("X-Payload-Length", F.col("size").cast("string")),
            ("WARC-Refers-To", F.when(F.col("revisit"), F.col("holder"))),
            ("WARC-Profile", F.when(F.col("revisit"), _PROFILE)),
        ],
        F.concat(F.lit(_HTTP), F.when(F.col("revisit"), "").otherwise(F.col("html"))),
    )
    request = _record(
        F.lit("request"),
        _record_id("request"),
        [target, stamp, ("Content-Type", F.lit("application/http; msgtype=request")), to],
        F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1" + _END)),
    )
    metadata = _record(
        F.lit("metadata"),
        _record_id("metadata"),
        [target, stamp, ("Content-Type", F.lit("application/warc-fields")), to],
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
    )
    records = pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", _END).option("compression", "gzip").text(path)


def _open(path: str, content: bytes | None) -> io.BufferedIOBase:
    """A stream of the file, from its ``content`` if given, unpacked if it is gzipped."""
    if content is None:
        stream = open("/" + path.removeprefix("file:").lstrip("/"), "rb", 1 << 20)
    else:
        stream = io.BufferedReader(io.BytesIO(content))
    return gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream


def _headers(stream: io.BufferedIOBase) -> list[tuple[str, str]]:
    """Header lines up to the blank one."""
    out = []
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out.append((name.strip().lower(), value.strip()))
    return out


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """(headers, block) of each record of an unpacked archive."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            headers = _headers(stream)
            yield headers, stream.read(int(dict(headers).get("content-length", 0)))


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives in ``path``; payloads as ``payload`` if wanted.

    ``fields`` holds the entries of warc-fields blocks. A digest is the bare
    lower-case SHA-1 of the payload, for revisits as their header states it.
    """
    files = spark.read.format("binaryFile").load(path)
    first = files.select("path").first()
    by_path = first is None or first["path"].startswith("file:")
    files = files.select("path", F.lit(None).cast("binary").alias("content") if by_path else F.col("content"))
    schema = _RECORD + ", payload binary" * with_payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for name, content in zip(*batch.columns):
                with _open(name.as_py(), content.as_py()) as stream:
                    for headers, block in records_of(stream):
                        rows.append(_row(headers, block, with_payload))
                        size += len(block) * with_payload + 1000
                        if size > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)

    text = pa.string()
    kinds = pa.schema(
        [("record_id", text), ("type", text), ("target_uri", text), ("concurrent_to", pa.list_(text)), ("refers_to", text)]
        + [("payload_digest", text), ("payload_bytes", pa.int64()), ("fields", pa.map_(text, text))]
        + [("payload", pa.binary())] * with_payload
    )
    return files.mapInArrow(run, schema)


def _row(headers: list[tuple[str, str]], block: bytes, with_payload: bool) -> dict:
    named = dict(headers)
    kind, content = named.get("warc-type", ""), named.get("content-type", "")
    payload = block.partition(b"\r\n\r\n")[2] if content.startswith("application/http") else block
    row = {
        "record_id": named.get("warc-record-id"),
        "type": kind,
        "target_uri": named.get("warc-target-uri"),
        "concurrent_to": [v for k, v in headers if k == "warc-concurrent-to"],
        "refers_to": named.get("warc-refers-to"),
        "fields": _headers(io.BytesIO(block)) if content == "application/warc-fields" else None,
    }
    if kind == "revisit":
        size = named.get("x-payload-length")
        row["payload_digest"] = named.get("warc-payload-digest", "").removeprefix("sha1:").lower()
        row["payload_bytes"] = int(size) if size else None
    else:
        row["payload_digest"], row["payload_bytes"] = sha1(payload).hexdigest(), len(payload)
    if with_payload:
        row["payload"] = payload
    return row


def assemble(records: DataFrame) -> DataFrame:
    """(capture_id, response, request, metadata): one nested row per response or revisit."""
    is_response = F.col("type").isin("response", "revisit")
    responses = records.where(is_response)
    named = responses.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("named_by"))
    others = records.where(~is_response).join(named, "record_id", "left")
    others = others.withColumn("capture_id", F.coalesce("named_by", F.get("concurrent_to", F.lit(0)))).drop("named_by")
    both = responses.withColumn("capture_id", F.col("record_id")).unionByName(others)
    row = F.struct(*[c for c in records.columns if c != "concurrent_to"])

    def one(*kinds: str) -> Column:
        return F.first(F.when(F.col("type").isin(*kinds), row), ignorenulls=True)

    found = both.groupBy("capture_id").agg(
        one("response", "revisit").alias("response"), one("request").alias("request"), one("metadata").alias("metadata")
    )
    return found.where("response IS NOT NULL")
