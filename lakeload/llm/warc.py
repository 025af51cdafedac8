"""Web archives: writing page captures as WARC files and assembling them again.

A capture is a transaction of three records: the request, the response (or a revisit that refers
to an earlier response with the same payload) and metadata. Request and metadata name the
response in ``WARC-Concurrent-To``; reading joins the records along that header.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: Payloads below this many bytes are always stored in full.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 1000
RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string,"
    " payload_digest string, payload_bytes long, payload binary"
)


def record_id(page_id: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(f":{kind}>"))


def page_of(record: Column) -> Column:
    """The page number inside a record id written by ``write_archives``."""
    return F.regexp_extract(record, r"^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def record(kind: Column | str, own_id: Column, headers: dict[str, Column], content_type: str, body: Column) -> Column:
    """One record as text. Headers that are NULL are left out."""
    lines = [F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in {"WARC-Record-ID": own_id, **headers}.items()]
    lines += [F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))]
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines), F.lit(END + END), body)


def find_originals(pages: DataFrame, key: str) -> DataFrame:
    """Add ``refers_to``: the largest key with the same payload, NULL on that page itself.

    Only keys and digests are aggregated. Small payloads, which may be shared by very many pages,
    get join keys of their own, so they spread evenly and match nothing.
    """
    large = pages.where(F.octet_length("payload") >= REVISIT_BYTES)
    owners = (
        large.groupBy("digest").agg(F.max(key).alias("owner"), F.count("*").alias("copies")).where("copies > 1")
        .select(F.col("digest").alias("same_as"), "owner")
    )
    own = F.when(F.octet_length("payload") >= REVISIT_BYTES, F.col("digest")).otherwise(F.col(key).cast("string"))
    joined = pages.withColumn("same_as", own).join(owners, "same_as", "left")
    return joined.withColumn("refers_to", F.when(F.col("owner") != F.col(key), F.col("owner"))).drop("same_as", "owner")


def write_archives(pages: DataFrame, path: str, *, key: str = "page_id", date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a transaction for every row of ``pages`` (``key``, ``url``, ``html``) below ``path``.

    Files are gzip text of at most 1000 transactions each, written by Spark's own committer, so a
    lost task leaves no partial file. NULL html is an empty payload, a NULL url leaves its header
    out and line breaks in a url are dropped. Other columns are ignored; an empty table writes
    no records.
    """
    body = F.coalesce("html", F.lit(""))
    staged = pages.select(key, F.regexp_replace("url", r"[\r\n]", "").alias("url"), body.alias("payload"))
    staged = find_originals(staged.withColumn("digest", F.sha1(F.col("payload").cast("binary"))), key)
    revisits = F.col("refers_to").isNotNull()
    response = record_id(F.col(key), "response")
    about = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.lit(date)}
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(END + END),
    )
    request = record(
        "request", record_id(F.col(key), "request"), {**about, "WARC-Concurrent-To": response},
        "application/http; msgtype=request", F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END}{END}")),
    )
    answer = record(
        F.when(revisits, "revisit").otherwise("response"), response,
        {**about, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
         "WARC-Refers-To": F.when(revisits, record_id(F.col("refers_to"), "response"))},
        "application/http; msgtype=response", F.concat(head, F.when(revisits, "").otherwise(F.col("payload"))),
    )
    metadata = record(
        "metadata", record_id(F.col(key), "metadata"), {**about, "WARC-Concurrent-To": response},
        "application/warc-fields", F.concat(F.lit("payloadLength: "), F.octet_length("payload").cast("string"), F.lit(END)),
    )
    lines = staged.select(F.concat_ws(END + END, request, answer, metadata).alias("value"))
    lines.write.option("compression", "gzip").option("lineSep", END + END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, in order. Lengths in the headers alone say where a record ends."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.strip().lower(), value.strip())
        body = archive.read(int(fields["content-length"]))
        kind, digest, size = fields.get("warc-type"), fields.get("warc-payload-digest"), len(body)
        if fields.get("content-type", "").startswith("application/http"):
            head, _, body = body.partition(b"\r\n\r\n")
            size = len(body)
            if kind == "revisit":
                lengths = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                size = int(lengths[0]) if lengths else None
        if kind == "response":
            digest = "sha1:" + hashlib.sha1(body).hexdigest()
        yield {
            "record_id": fields.get("warc-record-id"), "type": kind, "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
            "payload_digest": digest and digest.removeprefix("sha1:"), "payload_bytes": size, "payload": body,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ``.gz`` archives below ``path``; each file is read by one task."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            *((n, pa.string()) for n in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "payload_digest")),
            ("payload_bytes", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                with gzip.open(io.BytesIO(content.as_buffer())) as archive:
                    for row in parse(archive):
                        rows.append(row)
                        size += len(row["payload"])
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parsed, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested ``request``, ``response``, ``metadata``.

    Responses and revisits stand for themselves, other records belong to the record named by
    their concurrent-to identifier, or to themselves without one. A missing part is NULL; of
    repeated records one is kept whole, chosen by its digest and headers. Parts that a query does not
    use are dropped before the shuffle.
    """
    answers = F.col("type").isin("response", "revisit")
    capture = F.when(answers, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id"))
    parts = {"request": F.col("type") == "request", "response": answers, "metadata": F.col("type") == "metadata"}
    columns = [c for c in records.columns if c != "concurrent_to"]
    # One order for all columns, so that they come from the same record.
    order = F.struct("payload_digest", "record_id", "target_uri", "type", "refers_to", "payload_bytes")
    found = records.groupBy(capture.alias("capture_id")).agg(*[
        F.max_by(F.col(c), F.when(part, order)).alias(f"{name}_{c}") for name, part in parts.items() for c in columns
    ])
    nested = [
        F.when(F.col(f"{name}_type").isNotNull(), F.struct(*[F.col(f"{name}_{c}").alias(c) for c in columns])).alias(name)
        for name in parts
    ]
    return found.select("capture_id", *nested)
