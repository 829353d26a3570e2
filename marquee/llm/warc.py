"""Writes pages as WARC archives and reads them back.

Pages are dealt into shards by ranges of their ids, so the same pages always
land in the same files in the same order.  A task streams its shard into gzip
members, one per record, and starts a new file when the current one has
reached its compressed size.  A file is written under a temporary name and
moved into place when it is complete.  The manifest, written last, lists the
files that count; whatever a lost executor left behind isn't in it.

A page whose payload equals that of a page with a smaller id is stored as a
revisit record, which refers to that page and holds no payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small
from marquee.session import checkpoint_dir

# Payloads of fewer bytes aren't worth a revisit record.
MIN_REVISIT_BYTES = 100
# Payload bytes of a shard, which one task writes; and compressed bytes at which a file ends.
SHARD_BYTES = 16 << 20
FILE_BYTES = 8 << 20
# Id ranges whose sizes are counted to cut the shards.
RANGES = 4096

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder on local disk, HDFS or an object store."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record with fresh headers and digests; a revisit keeps the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Refers-To": refers_to is not None and f"<urn:page:{refers_to}>",
        "WARC-Profile": refers_to is not None and PROFILE,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class _File:
    """An archive under a temporary name until it is closed."""

    def __init__(self, folder: str, name: str) -> None:
        self.files, path = filesystem(folder)
        self.name, self.path, self.temporary = name, f"{path}/{name}", f"{path}/.{name}.{uuid.uuid4().hex}"
        self.files.create_dir(path, recursive=True)
        self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.hash, self.bytes, self.records = hashlib.sha256(), 0, 0

    def add(self, data: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.hash.update(member)
        self.bytes += len(member)
        self.records += 1

    def close(self) -> tuple[str, int, int, str]:
        self.out.close()
        self.files.move(self.temporary, self.path)
        return self.name, self.records, self.bytes, self.hash.hexdigest()


def shard_of_ids(pages: DataFrame, shard_bytes: int) -> tuple[Column, int]:
    """The shard of ``id`` and the number of shards, cut from the sizes of at most ``RANGES`` equal ranges of ids."""
    low, high = pages.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return F.lit(0), 1
    place = F.expr(f"int((id - {low}) div {(high - low) // RANGES + 1})")
    sizes = pages.where("id is not null").groupBy(place.alias("range")).agg(F.sum("size").alias("size"))
    size_of = {r["range"]: r["size"] for r in sizes.collect()}
    shards, shard, filled = [], 0, 0
    for part in range(max(size_of) + 1):
        size = size_of.get(part, 0)
        if filled and filled + size > shard_bytes:
            shard, filled = shard + 1, 0
        filled += size
        shards.append(str(shard))
    return F.coalesce(F.get(F.split(F.lit(",".join(shards)), ","), place).cast("int"), F.lit(0)), shard + 1


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page to archives in ``folder`` and return the manifest: ``file, records, bytes, sha256``.

    The folder must be one that all executors share.  A null payload is an
    empty one.  Pages that repeat the smallest id of their payload are all
    responses.  Pages without an id come first and never are revisits.
    """
    pages = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].alias("url"),
                         F.coalesce(pages[payload_col].cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("size", F.length("payload")).withColumn("digest", F.sha2("payload", 256))
    shard, shards = shard_of_ids(pages, shard_bytes)
    copied = pages.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first").checkpoint()
    is_copy = F.col("id") > F.col("first")
    dealt = pages.join(broadcast_if_small(copied), "digest", "left").select(
        "id", "url", F.when(~F.coalesce(is_copy, F.lit(False)), F.col("payload")).alias("payload"), "size", "digest",
        F.when(is_copy, F.col("first")).alias("refers_to"),
        shard.alias("shard"))
    dealt = dealt.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "id", "url", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, file, at, number = [], None, None, 0
        for batch in batches:
            for r in zip(*(batch.column(c) for c in ("shard", "id", "url", "payload", "digest", "size", "refers_to"))):
                shard, page_id, url, payload, digest, size, refers_to = (v.as_py() for v in r)
                if file and (shard != at or file.bytes >= file_bytes):
                    done.append(file.close())
                    file = None
                if not file:
                    number = number + 1 if shard == at else 0
                    at, file = shard, _File(folder, f"pages-{shard:06d}-{number:04d}.warc.gz")
                file.add(record(page_id, url, payload or b"", digest, size, refers_to, date))
        if file:
            done.append(file.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["file", "records", "bytes", "sha256"])

    schema = "file string, records long, bytes long, sha256 string"
    dealt.mapInArrow(run, schema).write.json(f"{folder}/manifest")
    return pages.sparkSession.read.schema(schema).json(f"{folder}/manifest")


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an unpacked archive."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"No WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("A WARC record is cut short")


def _page(header: str | None) -> int | None:
    digits = (header or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def _row(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = headers["WARC-Type"]
    if f"sha256:{hashlib.sha256(block).hexdigest()}" != headers["WARC-Block-Digest"] or kind == "response" and (
            len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"Record {headers['WARC-Record-ID']} doesn't match its digests")
    return (_page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest, kind,
            _page(headers.get("WARC-Refers-To")), payload if kind == "response" else None)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that the manifest's files hold, with all digests checked.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload``; a revisit has a null payload.  Files are streamed, a
    file to a task.
    """
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = filesystem(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            with files.open_input_stream(f"{path}/{name}", compression=None) as raw:
                rows, held = [], 0
                for headers, block in read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16)):
                    rows.append(_row(headers, block))
                    held += len(block)
                    if held > 4 << 20:
                        yield pack(rows)
                        rows, held = [], 0
                if rows:
                    yield pack(rows)

    manifest = spark.read.schema("file string").json(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
             "payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a new folder beside the session's checkpoints, and return what the archives hold."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_archives(spark, folder).drop("payload")
