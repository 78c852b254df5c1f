"""Write web pages as WARC archives, in files that any run names and fills
alike, and read archives back.

Pages are sorted by id into shards; a shard's task writes its records in
order and starts the next file once the compressed size reaches the limit.
A file is written under a temporary name and then moved to its own, which
depends on nothing but the pages, so a task that runs again replaces its
files with equal ones.  Last comes the manifest of all files.  Readers go by
the manifest: without it there is no archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import RunTables
from farelake.sources.tables import read_table
from farelake.storage import file_system

SHARD_BYTES = 32 << 20
FILE_BYTES = 64 << 20
#: Ids from which shard limits are taken; chosen by a hash, so always the same.
LIMIT_SAMPLE = 20_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST_SCHEMA = "file string, records long, bytes long, sha1 string"
_RECORD_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _base32(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    text = record_id.rpartition(":")[2].rstrip(">")
    return int(text) if text else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, sha1_hex: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with the record of a page: its payload, or if
    ``refers_to`` names an earlier page, a reference to that page's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{_base32(sha1_hex)}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _RollingFiles:
    """The files of one shard."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.folder = file_system(folder)
        self.shard, self.file_bytes = shard, file_bytes
        self.done: list[tuple[str, int, int, str]] = []
        self.stream = None

    def write(self, record: bytes) -> None:
        if self.stream is None:
            self.name = f"{self.folder}/shard-{self.shard:07d}-{len(self.done):05d}.warc.gz"
            self.temporary = f"{self.name}.{uuid.uuid4().hex}.tmp"
            self.stream = self.store.open_output_stream(self.temporary, compression=None)
            self.records, self.size, self.sha1 = 0, 0, hashlib.sha1()
        self.stream.write(record)
        self.records += 1
        self.size += len(record)
        self.sha1.update(record)
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.store.move(self.temporary, self.name)
            self.done.append((self.name.rpartition("/")[2], self.records, self.size, self.sha1.hexdigest()))
            self.stream = None


def _written(folder: str, file_bytes: int, date: str):
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: _RollingFiles | None = None
        done: list[tuple[str, int, int, str]] = []
        first_pages: dict[tuple[int | None, str], int] = {}
        for batch in batches:
            columns = [batch.column(c) for c in ("shard", "page_id", "sha1", "refers_to", "url", "html")]
            for shard, page_id, sha1, refers_to, url, html in zip(*columns):
                shard, page_id, sha1, refers_to = (x.as_py() for x in (shard, page_id, sha1, refers_to))
                if refers_to is not None:
                    # Stands before its page's own row.
                    first_pages = {(page_id, sha1): refers_to} | {k: v for k, v in first_pages.items() if k[0] == page_id}
                    continue
                if files is None or files.shard != shard:
                    if files is not None:
                        files.close()
                        done += files.done
                    files = _RollingFiles(folder, shard, file_bytes)
                payload = (html.as_py() or "").encode()
                files.write(warc_record(page_id, url.as_py(), payload, sha1, first_pages.get((page_id, sha1)), date))
        if files is not None:
            files.close()
            done += files.done
        columns = list(zip(*done)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
            names=["file", "records", "bytes", "sha1"])

    return written


def _shard_of(page_id: Column, limits: list[int]) -> Column:
    """How many of the sorted limits are at most ``page_id``, by bisection."""
    if not limits:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(limits).bit_length()))]
    array = F.array(*map(F.lit, limits))
    return F.coalesce(F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when((at + step <= len(limits)) & (F.get(array, at + step - 1) <= page_id), at + step).otherwise(at)), F.lit(0))


def write_warc(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
               revisit_from: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) as WARC files in
    ``folder``, a new folder that all executors reach; returns the manifest,
    also kept there as a table: ``file, records, bytes, sha1``.

    The payload is the page's html as UTF-8, empty if NULL.  Of pages with
    equal payloads of ``revisit_from`` bytes or more, that with the smallest
    id is a response and the others revisit it.  Other columns are not read.
    A NULL id is archived as a response without a page number; rows that
    repeat an id are archived each.  An empty table gives an empty manifest."""
    spark = pages.sparkSession
    tables = RunTables(spark, "warc")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1("html"))
    digests = tables.save(pages.select("page_id", "sha1", F.octet_length("html").alias("size")))

    first = (
        digests.where((F.col("size") >= revisit_from) & F.col("page_id").isNotNull()).groupBy("sha1")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").select("sha1", "refers_to")
    )
    revisits = digests.select("page_id", "sha1").join(first, "sha1").where("page_id > refers_to").distinct()

    n, size = digests.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(1, min(n, -(-size // shard_bytes)))
    chosen = F.pmod(F.xxhash64("page_id"), F.lit(max(1, n // LIMIT_SAMPLE))) == 0
    weights = sorted((r[0], r[1] + 1) for r in digests.where(chosen & F.col("page_id").isNotNull()).select("page_id", "size").collect())
    limits, passed, total = [], 0, sum(w for _, w in weights)
    for page_id, weight in weights:
        if passed >= total * (len(limits) + 1) / shards and (not limits or page_id > limits[-1]):
            limits.append(page_id)
        passed += weight

    rows = (
        pages.select("page_id", "sha1", F.lit(None).cast("long").alias("refers_to"), "url", "html")
        .unionByName(revisits.select("page_id", "sha1", "refers_to"), allowMissingColumns=True)
        .withColumn("shard", _shard_of(F.col("page_id"), limits))
        .repartitionById(len(limits) + 1, F.col("shard"))
        .sortWithinPartitions("shard", "page_id", F.col("refers_to").isNull(), "sha1", "url")
    )
    store, path = file_system(folder)
    store.create_dir(path)
    manifest = rows.mapInArrow(_written(folder, file_bytes, date), _MANIFEST_SCHEMA)
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))
        stream.read(4)


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, block in _records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        size = int(http.lower().rpartition(b"content-length:")[2])
                        whole = fields["warc-type"] == "response"
                        if whole and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                            raise ValueError(f"{name}: the payload of {fields['warc-record-id']} does not match its digest")
                        rows.append({
                            "page_id": _page_id(fields["warc-record-id"]), "url": fields["warc-target-uri"], "payload": payload if whole else None,
                            "payload_bytes": size, "payload_digest": digest, "record_type": fields["warc-type"],
                            "refers_to": None if whole else _page_id(fields["warc-refers-to"])})
                        held += len(payload)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive written by ``write_warc``, a task per few
    files.  Payload sizes and digests of responses are computed anew and must
    match; a revisit has the size and digest that its record states."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = max(1, manifest.count())
    return manifest.select("file").repartition(files, "file").mapInArrow(_read(folder), _RECORD_SCHEMA)


def warc_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: a row per page."""
    folder = f"{RunTables(spark, 'warc-archive').folder}/files"
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
