"""WARC archives of web pages, written and read as streams of payload chunks.

Writing: pages are cut into rows of (record, chunk number, bytes) by Spark, and
each task streams its rows into gzip-compressed archives in a shared folder. Of
pages with equal payloads of at least ``revisit_bytes`` bytes, that with the
largest id is stored as a response and the others as revisits of it. Each task
names its files anew and reports them, and only reported files are read, so a
task that ran twice or died halfway adds nothing.

Reading: each chunk becomes a row with its record's fields, its number, and the
SHA-1 of the payload up to and with it. The last chunk's digest is that of the
whole payload. No record is ever held whole by the reader.

Odd rows: a null html is an empty payload, with one empty chunk. A null address
is stored as an empty one. Rows with a null id are not written, since nothing
could refer to them. Of rows with one id each is a record of its own. An empty
table gives no archives and no rows. Other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE, REVISIT = "response", "revisit"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20

CHUNKS = pa.schema(
    [
        ("record_id", pa.int64()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("chunk", pa.int64()),
        ("last", pa.bool_()),
        ("digest_so_far", pa.string()),
        ("data", pa.binary()),
    ]
)
_CHUNK_COLUMNS = (
    "record_id long, record_type string, target_uri string, refers_to long, payload_bytes long, "
    "payload_digest string, chunk long, last boolean, digest_so_far string, data binary"
)


@dataclass(frozen=True)
class WarcParams:
    """``date`` is the capture date that all records carry."""

    revisit_bytes: int = 1000
    chunk_bytes: int = 64 << 10
    file_bytes: int = 256 << 20
    date: str = "2024-01-01T00:00:00Z"


def _with_payload(pages: DataFrame) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("record_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.octet_length(payload).cast("long").alias("bytes"),
    )


def write_archives(pages: DataFrame, folder: str, params: WarcParams = WarcParams()) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; one row per archive: path, records.

    The payloads that occur more than once are stored first, as a table of
    digests. The join with it is then a plain one, which Spark can split where
    one payload has many copies.
    """
    spark = pages.sparkSession
    records = _with_payload(pages)
    repeated = (
        records.where(F.col("bytes") >= params.revisit_bytes)
        .groupBy("digest")
        .agg(F.max("record_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    repeated.select("digest", "original").write.parquet(f"{folder}/repeated")
    joined = records.join(spark.read.schema("digest string, original long").parquet(f"{folder}/repeated"), "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    chunks = F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("bytes") / params.chunk_bytes)))
    rows = (
        joined.select("*", F.when(revisit, F.col("original")).alias("refers_to"))
        .select("*", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"))
        .select(
            "record_id", "url", "digest", "bytes", "refers_to", "chunk",
            F.when(F.col("refers_to").isNotNull(), F.lit(b""))
            .otherwise(F.substring("payload", F.col("chunk") * params.chunk_bytes + 1, F.lit(params.chunk_bytes)))
            .alias("data"),
        )
    )
    written = rows.mapInArrow(lambda batches: _write(batches, f"{folder}/warc", params), "path string, records long")
    written.write.parquet(f"{folder}/manifest")
    return spark.read.schema("path string, records long").parquet(f"{folder}/manifest")


def _record_head(row: dict, params: WarcParams) -> bytes:
    """Headers of the record and of its stored HTTP response, up to the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {REVISIT if revisit else RESPONSE}",
        f"WARC-Record-ID: <urn:page:{row['record_id']}>",
        f"WARC-Date: {params.date}",
        f"WARC-Target-URI: {quote(row['url'], safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {_PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['bytes'])}",
    ]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _write(batches: Iterator[pa.RecordBatch], folder: str, params: WarcParams) -> Iterator[pa.RecordBatch]:
    """Stream chunk rows, which come in order, into archives with one gzip member per record."""
    store, place = fs.FileSystem.from_uri(folder)
    out, path, packer, records = None, "", None, 0

    def done() -> pa.RecordBatch:
        out.write(packer.flush(zlib.Z_FINISH))
        out.close()
        return pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})

    for batch in batches:
        for row in batch.to_pylist():
            if row["chunk"] == 0:
                if out is not None and out.tell() >= params.file_bytes:
                    yield done()
                    out = None
                if out is None:
                    store.create_dir(place, recursive=True)
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, path, records = store.open_output_stream(f"{place}/{name}", compression=None), f"{folder}/{name}", 0
                else:
                    out.write(packer.flush(zlib.Z_FINISH))
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                out.write(packer.compress(_record_head(row, params)))
                records, left = records + 1, 0 if row["refers_to"] is not None else row["bytes"]
            out.write(packer.compress(row["data"]))
            left -= len(row["data"])
            if not left:
                out.write(packer.compress(b"\r\n\r\n"))
    if out is not None:
        yield done()


def read_archives(archives: DataFrame, chunk_bytes: int = WarcParams.chunk_bytes) -> DataFrame:
    """One row per payload chunk of every record of the archives named by ``archives.path``."""
    files = max(1, archives.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    yield from _in_batches(_read(io.BufferedReader(stream, 1 << 20), chunk_bytes))

    return archives.select("path").repartition(files, "path").mapInArrow(read, _CHUNK_COLUMNS)


def _in_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["data"]) + 200
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, CHUNKS)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, CHUNKS)


def _headers(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Fields up to the next empty line, by lower-case name, and the bytes they took."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _page(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


def _read(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    """The chunks of all records, in order, each with the digest of its payload so far."""
    while head := stream.readline():
        if not head.startswith(b"WARC/"):
            continue  # the two empty lines after a record
        fields, _ = _headers(stream)
        http, size = _headers(stream)
        left, digest = int(fields["content-length"]) - size, hashlib.sha1()
        record = {
            "record_id": _page(fields["warc-record-id"]),
            "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri", ""),
            "refers_to": _page(fields.get("warc-refers-to")),
            "payload_bytes": int(http["content-length"]),
            "payload_digest": base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex(),
        }
        chunk = 0
        while chunk == 0 or left:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record {record['record_id']} ends early")
            digest.update(data)
            left -= len(data)
            yield record | {"chunk": chunk, "last": not left, "digest_so_far": digest.hexdigest(), "data": data}
            chunk += 1


def record_summaries(chunks: DataFrame) -> DataFrame:
    """One row per record, from its last chunk. A response whose bytes do not match its digest stops the job."""
    intact = (F.col("record_type") == REVISIT) | (F.col("digest_so_far") == F.col("payload_digest"))
    return chunks.where("last").select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        F.when(intact, F.col("payload_digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload of record "), F.col("record_id"))))
        .alias("payload_digest"),
        "record_type",
        "refers_to",
    )
