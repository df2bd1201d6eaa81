"""Write page captures to WARC archives and read them back, one nested row per capture.

A capture is a transaction of three records: the response (or a revisit, where another page has the
same payload), the request, and metadata.  Request and metadata name the main record in
``WARC-Concurrent-To``; reading joins the records of a capture through it.  Archives are written and
read by Spark's text source, so they can lie in any store that Spark reaches.  Records are parsed by
their length as the lines stream by: a task holds one record, not a file.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.sizes import broadcast_if_small

VERSION = "WARC/1.1"

RECORD = ("record_id string, capture_id string, kind string, refers_to string, uri string, date string, "
          "digest string, length long, page_id string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of the bytes in upper-case base32, as WARC digests are written."""

    def of_batch(hexes: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(bytes.fromhex(h.as_py())).decode() for h in hexes], pa.string())

    of_batch.__annotations__ = {"hexes": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "string").asNondeterministic()(F.sha1(payload))


def _uuid(*parts: Column) -> Column:
    """A record id that the same parts always give."""
    digest = F.md5(F.concat_ws("|", *(F.coalesce(p.cast("string"), F.lit("-")) for p in parts)).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(fields: dict[str, Column], block: Column) -> Column:
    """A record as text without its last line feed; fields whose value is NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    head = F.concat_ws("\r\n", F.lit(VERSION), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(head, F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write gzip archives with a request, a response or revisit, and a metadata record per page.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the smallest id is the
    response and the others revisit it.  A NULL payload is empty; a NULL id comes after all others; a
    NULL url leaves the target out.  Rows with the same id and payload are one capture.  ``date`` is
    the time of capture.
    """
    page = pages.select(pages[id_col].alias("id"), F.regexp_replace(pages[url_col], r"[\r\n]+", " ").alias("url"),
                        F.coalesce(pages[payload_col], F.lit("")).alias("payload"))
    page = page.withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    size = F.octet_length("payload")
    known = (page.where(size >= min_revisit_bytes).groupBy(F.col("digest").alias("_digest"))
             .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    page = page.join(broadcast_if_small(known, 64), (page["digest"] == F.col("_digest")) & (size >= min_revisit_bytes), "left")
    revisit = F.col("_digest").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    main = _uuid(F.lit("page"), F.col("id"), F.col("digest"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit("\r\n\r\n"))
    address, when = F.concat(F.lit(""), F.col("url")), F.lit(date)
    response = _record({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": main, "WARC-Date": when,
        "WARC-Target-URI": address, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(revisit, _uuid(F.lit("page"), F.col("first_id"), F.col("digest"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }, F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))))
    beside = lambda kind, content: {
        "WARC-Type": F.lit(kind), "WARC-Record-ID": _uuid(F.lit(kind), F.col("id"), F.col("digest")), "WARC-Date": when,
        "WARC-Target-URI": address, "WARC-Concurrent-To": main, "Content-Type": F.lit(content)}
    request = _record(beside("request", "application/http; msgtype=request"),
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record(beside("metadata", "application/warc-fields"),
                       F.concat(F.lit("page-id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\r\n")))
    (page.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.mode("overwrite").option("lineSep", "\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path))


def _blocks(lines: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a stream of lines without their line feeds."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        for line in lines:
            if line in (b"\r", b""):
                break
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        left, parts = int(fields.get("content-length", 0)), []
        while left > 0:  # a line's own line feed counts; the last line may hold the record's end
            line = next(lines, b"")
            parts.append(line[:left])
            left -= len(line) + 1
            parts.append(b"\n" if left >= 0 else b"")
        yield fields, b"".join(parts)


def _parsed(fields: dict[str, str], block: bytes, with_payload: bool) -> dict:
    kind, own = fields.get("warc-type"), fields.get("warc-record-id")
    row = {"record_id": own, "capture_id": fields.get("warc-concurrent-to", own), "kind": kind, "refers_to": fields.get("warc-refers-to"),
           "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date")}
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        if kind == "response":
            row |= {"digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(), "length": len(payload)}
        else:
            size = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            row |= {"digest": fields.get("warc-payload-digest", "").rpartition(":")[2], "length": int(size[0]) if size else None}
        if with_payload and kind == "response":
            row["payload"] = payload
    elif kind == "metadata":
        values = dict(x.partition(b": ")[::2] for x in block.split(b"\r\n"))
        row["page_id"] = values.get(b"page-id", b"").decode() or None
    elif with_payload:
        row["payload"] = block
    return row


def read_captures(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``main``, ``request`` and ``metadata``.

    ``main`` is the response or revisit: its length and digest are those of the full payload, counted
    anew for responses and as recorded for revisits.  A missing companion is NULL; a record that is
    there twice counts once.  Payloads are left out unless ``with_payload``.
    """
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.binary() if kind == "binary" else pa.string())
                        for name, kind in (x.split() for x in RECORD.split(", "))])

    def parse(batches):
        rows, held = [], 0
        for fields, block in _blocks(line.as_py() or b"" for batch in batches for line in batch[0]):
            rows.append(_parsed(fields, block, with_payload))
            held += len(block)
            if held > 8_000_000 or len(rows) >= 5000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    records = lines.mapInArrow(parse, RECORD)
    part = lambda test, *fields: F.max(F.when(test, F.struct(*fields)))
    return records.groupBy("capture_id").agg(
        part(F.col("kind").isin("response", "revisit"), "kind", "refers_to", "uri", "date", "digest", "length", "payload").alias("main"),
        part(F.col("kind") == "request", "record_id", "payload").alias("request"),
        part(F.col("kind") == "metadata", "record_id", "page_id").alias("metadata"))


def with_referred_page(captures: DataFrame) -> DataFrame:
    """Add ``refers_to_page``: the page id of the response that a revisit refers to, else NULL."""
    pages = captures.where("main.kind = 'response'").select(F.col("capture_id").alias("_capture"), F.col("metadata.page_id").alias("_page"))
    revisit = F.col("main.kind") == "revisit"
    # a capture that refers to none looks itself up, so these rows do not meet in one task
    sought = F.when(revisit, F.col("main.refers_to")).otherwise(F.col("capture_id"))
    return captures.join(pages, sought == pages["_capture"], "left").withColumn(
        "refers_to_page", F.when(revisit, F.col("_page"))).drop("_capture", "_page")
