"""Deterministic sharded WARC archives, and reading them back.

Pages are cut into shards at exact ranks of their ids and sorted, so the same pages always give
the same files, byte for byte. A shard's records go to its own files, one gzip member each,
with a new file at a set compressed size. A file gets its final name when it's complete. The
manifest, a Parquet table written last, lists the files that belong to the archive; what a
lost task leaves behind isn't on it, and a repeated one finds or makes the same files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.ordering import number_rows

ROLL_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
#: Captures carry no time of their own; a fixed date keeps archives reproducible.
CAPTURE_DATE = "1970-01-01T00:00:00Z"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def warc_record(page: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record. A revisit keeps the HTTP headers, with the payload's length, and drops the payload."""
    digest = base32_sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page),
        "WARC-Date": CAPTURE_DATE,
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Page-ID": page,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to), "WARC-Refers-To-Page-ID": refers_to}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


class RollingWriter:
    """Writes a shard's gzip members to files of about ``roll_bytes`` each."""

    def __init__(self, folder: str, shard: int, roll_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.roll_bytes, self.done, self.file = shard, roll_bytes, [], None

    def add(self, record: bytes) -> None:
        if self.file is None:
            self.name = f"{self.shard:06d}-{len(self.done):05d}.warc.gz"
            # Another attempt at the same task may be writing the same file.
            self.open_name = f"{self.folder}/{self.name}.{TaskContext.get().taskAttemptId()}.open"
            self.file, self.size, self.records = self.store.open_output_stream(self.open_name, compression=None), 0, 0
        member = gzip.compress(record, 6, mtime=0)
        self.file.write(member)
        self.size += len(member)
        self.records += 1
        if self.size >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            if self.store.get_file_info(f"{self.folder}/{self.name}").type == fs.FileType.NotFound:
                self.store.move(self.open_name, f"{self.folder}/{self.name}")
            else:
                self.store.delete_file(self.open_name)
            self.done.append((self.name, self.records, self.size))
            self.file = None


def shard_starts(pages: DataFrame, shards: int) -> list[int]:
    """The first page of each shard but the first, all of about as many pages."""
    numbered = number_rows(pages.select("page"), [F.col("page").asc()])
    total = numbered.count()
    starts = numbered.groupBy(F.expr(f"(seq - 1) * {shards} div {max(total, 1)}").alias("shard")).agg(F.min("page").alias("page"))
    return sorted({row["page"] for row in starts.collect()})[1:]


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                  min_revisit_bytes: int = 0, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write one record per page below ``folder``, a new folder that all executors reach.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest id is a response and the others revisit it. A null payload is empty, a null
    URL too. Ids must be whole numbers; rows without one are left out, since nothing could
    refer to them. Rows that repeat an id become a record each, but only the first in
    payload order can be a response to others. Returns the manifest as it was written:
    file, records and bytes.
    """
    spark = pages.sparkSession
    rows = pages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("page"), F.coalesce(F.col(url_column), F.lit("")).alias("url"), F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload")
    )
    keyed = rows.select("page", F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
    latest = keyed.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page").alias("refers_to"))
    revisits = keyed.where(F.col("size") >= min_revisit_bytes).join(latest, "digest").where("page <> refers_to").select("page", "digest", "refers_to").distinct()
    # A page's decision is sorted in just ahead of its payload, so payloads are shuffled once.
    both = revisits.select("page", "digest", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload")).unionByName(
        rows.select("page", F.sha1("payload").alias("digest"), F.lit(None).cast("long").alias("refers_to"), "url", "payload")
    )
    starts = shard_starts(rows, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shard = F.size(F.filter(F.lit(starts).cast("array<bigint>"), lambda start: start <= F.col("page")))
    ordered = both.withColumn("shard", shard).repartition(len(starts) + 1, "shard").sortWithinPartitions("shard", "page", "digest", F.col("payload").isNotNull(), "url")

    def write(batches):
        writer, decision, done = None, (None, None, None), []
        for batch in batches:
            for page, digest, refers_to, url, payload, shard in zip(*(column.to_pylist() for column in batch.columns)):
                if writer is None or writer.shard != shard:
                    if writer is not None:
                        writer.close()
                    writer = RollingWriter(f"{folder}/data", shard, roll_bytes)
                    done.append(writer.done)
                if payload is None:
                    decision = page, digest, refers_to
                else:
                    writer.add(warc_record(page, url, payload, decision[2] if decision[:2] == (page, digest) else None))
        if writer is not None:
            writer.close()
        files = [file for some in done for file in some]
        names, records, sizes = zip(*files) if files else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(records, pa.int64()), pa.array(sizes, pa.int64())], names=["file", "records", "bytes"])

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/data", recursive=True)
    ordered.mapInArrow(write, "file STRING, records BIGINT, bytes BIGINT").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def gzip_members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a stream, one at a time."""
    rest = stream.read(READ_BYTES)
    while rest:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not rest:
                raise EOFError("the archive ends within a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data if member.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        rest = rest or stream.read(READ_BYTES)


def parse_record(record: bytes) -> tuple[int, int, str, str, int | None]:
    """Page, payload bytes, payload digest, type and the page referred to, checked against the digests."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if f"sha1:{base32_sha1(block)}" != headers["WARC-Block-Digest"] or kind == "response" and base32_sha1(payload) != digest:
        raise ValueError(f"digest mismatch in record {headers['WARC-Record-ID']}")
    size = len(payload) if kind == "response" else int(http.rpartition(b"Content-Length: ")[2])
    refers_to = headers.get("WARC-Refers-To-Page-ID")
    return int(headers["WARC-Page-ID"]), size, digest, kind, refers_to and int(refers_to)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files on the manifest: page_id, payload_bytes,
    payload_digest, record_type and refers_to. An empty archive gives no rows."""
    files = spark.read.parquet(f"{folder}/manifest").select("file")

    def read(batches):
        store, path = fs.FileSystem.from_uri(f"{folder}/data")
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for member in gzip_members(stream):
                        rows.append(parse_record(member))
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=schema)
                            rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    # A number of its own, since adaptive execution would merge the few small names into one task.
    readers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(readers).mapInArrow(read, "page_id BIGINT, payload_bytes BIGINT, payload_digest STRING, record_type STRING, refers_to BIGINT")
