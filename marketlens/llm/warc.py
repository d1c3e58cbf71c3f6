"""Web archives (WARC 1.1): a writer that gives the same files every time, and a reader.

Pages are sorted by ``page_id`` and dealt to shards whose bounds depend on the ids alone. A
shard is written as gzip members, one record each, into files that end once they reach a
compressed size. Headers and digests are made anew from the content, and record ids from the
page ids, so the same pages give the same bytes however often, and by whatever executors, they
are written.

A page whose payload equals that of a page with a greater id is stored as a ``revisit``: its
headers only, with a reference to the page that holds the payload. Payloads below ``least``
bytes are always stored.

Tasks write under temporary names that no other attempt uses, and return one manifest row for
each file. Only the rows of tasks that succeeded are stored; their files are then moved to
their final names, which a repeated task finds done. The stored manifest, written last, makes
the archive complete. Readers take files from it alone, never from a listing.
What failed attempts wrote stays under ``writing`` and can be deleted once the archive is complete.

Defined results: a NULL html counts as empty. Pages with a NULL id come first, always as
responses. Rows that repeat the id holding a payload are responses as well. A NULL url leaves
out the target's header. Payloads may be of any length that fits in a row. Other columns are
ignored. An empty table gives an empty manifest.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages of one shard, about. Beyond so many shards, they get larger instead.
SHARD_PAGES = 1 << 12
MOST_SHARDS = 10_000
#: Ids drawn for each shard to find its bounds, about.
DRAWN = 100
LEVEL = 6
#: Compressed bytes read at a time.
READ = 1 << 20

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = pa.schema(
    [
        ("shard", pa.int32()),
        ("number", pa.int32()),
        ("written", pa.string()),
        ("name", pa.string()),
        ("records", pa.int64()),
        ("bytes", pa.int64()),
        ("sha256", pa.string()),
    ]
)
MANIFEST_DDL = "shard int, number int, written string, name string, records long, bytes long, sha256 string"
RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
    ]
)
RECORDS_DDL = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def record_id(page_id: int | None, payload: bytes) -> str:
    """A record's id: from the page id, or from the content if there is none."""
    name = str(page_id) if page_id is not None else "sha256:" + hashlib.sha256(payload).hexdigest()
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, name)}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _address(url: str) -> str:
    """A url that fits in a header line."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]~")


def make_record(page_id: int | None, url: str | None, payload: bytes, original: tuple | None, date: str) -> bytes:
    """One record; ``original`` is the id and url of the page that holds an equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original else http + payload
    head = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page_id, payload),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _address(url),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "X-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        head["WARC-Profile"] = SAME_PAYLOAD
        head["WARC-Refers-To"] = record_id(original[0], payload)
        head["WARC-Refers-To-Target-URI"] = None if original[1] is None else _address(original[1])
        head["X-Refers-To-Page-ID"] = original[0]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    """A gzip member without a time, so that equal data give equal bytes."""
    pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


class _RollingFile:
    """Files of one shard: a new one starts when the last has reached its size."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.folder, self.shard, self.file_bytes = folder, shard, file_bytes
        self.store, self.path = pafs.FileSystem.from_uri(folder)
        self.store.create_dir(self.path, recursive=True)
        self.out, self.done = None, []

    def write(self, member: bytes) -> None:
        if self.out is None:
            self.name = uuid.uuid4().hex
            self.out = self.store.open_output_stream(f"{self.path}/{self.name}", compression=None)
            self.records = self.size = 0
            self.hash = hashlib.sha256()
        self.out.write(member)
        self.hash.update(member)
        self.records, self.size = self.records + 1, self.size + len(member)
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is None:
            return
        self.out.close()
        number = len(self.done)
        name = f"pages-{self.shard:06d}-{number:04d}.warc.gz"
        self.done.append((self.shard, number, f"{self.folder}/{self.name}", name, self.records, self.size, self.hash.hexdigest()))
        self.out = None


def _write_shard(batches: Iterable[pa.RecordBatch], folder: str, file_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    """Write one partition's pages in order; notes on revisits stand before the page they are for."""
    files, current, originals = None, None, {}
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("shard", "page_id", "sha256", "original", "url", "html")), strict=True):
            shard, page_id, sha256, original, url, html = (x.as_py() for x in row)
            if files is None:
                files = _RollingFile(folder, shard, file_bytes)
            if page_id != current:
                current, originals = page_id, {}
            if original is not None:
                originals[sha256] = (original, url)
                continue
            payload = html or b""
            same = originals.get(hashlib.sha256(payload).hexdigest()) if originals else None
            files.write(_gzip(make_record(page_id, url, payload, same, date)))
    if files:
        files.close()
        yield _batch(files.done, MANIFEST)


def shard_bounds(pages: DataFrame, shard_pages: int = SHARD_PAGES) -> list[int]:
    """Ids that part the pages into shards of about equal size.

    They are quantiles of ids drawn by their hash, so equal tables have equal bounds. About
    ``MOST_SHARDS * DRAWN`` ids of 8 bytes come to the driver at most.
    """
    ids = pages.select("page_id").filter("page_id IS NOT NULL")
    n = ids.count()
    shards = min(MOST_SHARDS, -(-n // shard_pages))
    if shards < 2:
        return []
    one_in = max(1, n // (shards * DRAWN))
    drawn = ids.filter(F.pmod(F.xxhash64("page_id"), F.lit(one_in)) == 0).distinct()
    found = np.sort(drawn.toPandas()["page_id"].to_numpy())
    return np.unique(found[np.arange(1, shards) * len(found) // shards]).tolist() if len(found) else []


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """Pages whose payload a page with a greater id holds: ``page_id``, ``sha256``, ``original``, ``url`` of that page."""
    size, hashed = F.octet_length("html"), F.sha2("html", 256).alias("sha256")
    payloads = pages.filter((size >= least) & F.col("page_id").isNotNull()).select("page_id", "url", hashed)
    last = payloads.groupBy("sha256").agg(
        F.max(F.struct("page_id", "url")).alias("last"), F.min("page_id").alias("_first")
    ).filter(F.col("_first") < F.col("last.page_id"))
    return (
        payloads.select("page_id", "sha256")
        .join(last, "sha256")
        .filter(F.col("page_id") < F.col("last.page_id"))
        .select("page_id", "sha256", F.col("last.page_id").alias("original"), "last.url")
        .distinct()
    )


def _move(batches: Iterable[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    """Give files their final names; one that an earlier attempt has moved is left as it is."""
    store, path = pafs.FileSystem.from_uri(folder)
    for rows in batches:
        for row in rows.itertuples():
            written, final = pafs.FileSystem.from_uri(row.written)[1], f"{path}/{row.name}"
            if store.get_file_info(written).type == pafs.FileType.File:
                store.move(written, final)
            elif store.get_file_info(final).size != row.bytes:
                raise FileNotFoundError(f"{row.written} is gone, and {row.name} is not complete")
        yield rows


def write_archive(
    pages: DataFrame,
    folder: str,
    least: int = 1000,
    file_bytes: int = 1 << 30,
    shard_pages: int = SHARD_PAGES,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of all pages to a new ``folder``; returns the manifest.

    ``folder`` must be shared by all executors. ``date`` is the capture time given in every
    record. Files get their final names in ``folder`` and are listed in ``folder/manifest``.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").cast("binary").alias("html"))
    bounds = np.array(shard_bounds(pages, shard_pages), np.int64)

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        known = page_id.notna().to_numpy()
        found = np.searchsorted(bounds, page_id.fillna(0).to_numpy().astype(np.int64), side="right")
        return pd.Series(np.where(known, found, 0).astype(np.int32))

    notes = revisits(pages, least).withColumn("html", F.lit(None).cast("binary"))
    rows = pages.unionByName(notes, allowMissingColumns=True)
    if len(bounds):
        rows = rows.withColumn("shard", shard_of("page_id"))
    else:
        rows = rows.withColumn("shard", F.lit(0))
    # A page's notes come before it; url and html settle the order of repeated ids.
    ordered = rows.repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions(
        "page_id", F.col("original").isNull(), "url", "html"
    )
    write = functools.partial(_write_shard, folder=f"{folder}/writing", file_bytes=file_bytes, date=date)
    ordered.mapInArrow(write, MANIFEST_DDL).write.parquet(f"{folder}/written")
    written = spark.read.schema(MANIFEST_DDL).parquet(f"{folder}/written")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    moved = written.repartition(tasks, "name").mapInPandas(functools.partial(_move, folder=folder), MANIFEST_DDL)
    moved.drop("written").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of an archive, each with its ``path``, number of records, size and digest."""
    return spark.read.parquet(f"{folder}/manifest").withColumn("path", F.concat(F.lit(folder + "/"), "name"))


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a file, with one record in memory at a time."""
    store, name = pafs.FileSystem.from_uri(path)
    with store.open_input_stream(name, compression=None) as file:
        rest, unpack, parts = b"", zlib.decompressobj(31), []
        while rest or (rest := file.read(READ)):
            parts.append(unpack.decompress(rest))
            rest = unpack.unused_data
            if unpack.eof:
                head, _, block = b"".join(parts).partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield headers, block[: int(headers["Content-Length"])]
                unpack, parts = zlib.decompressobj(31), []
        if parts:
            raise ValueError(f"{path} ends within a record")




def _read(batches: Iterable[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    found, size = [], 0
    for batch in batches:
        for path in batch.column("path").to_pylist():
            for head, block in read_records(path):
                http, _, payload = block.partition(b"\r\n\r\n")
                whole = head["WARC-Type"] == "response"
                sha1 = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                if whole and hashlib.sha1(payload).hexdigest() != sha1:
                    raise ValueError(f"{path}: the payload of {head['WARC-Record-ID']} is damaged")
                n_bytes = len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", http)[1])
                page_id, refers_to = (int(head[k]) if k in head else None for k in ("X-Page-ID", "X-Refers-To-Page-ID"))
                kept = payload if whole and with_payload else None
                found.append((page_id, n_bytes, sha1, head["WARC-Type"], refers_to, head.get("WARC-Target-URI"), kept))
                size += 200 + len(kept or b"")
                if size > 1 << 24:
                    yield _batch(found, RECORDS)
                    found, size = [], 0
    if found:
        yield _batch(found, RECORDS)


def read_archive(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of an archive's files. Revisits have no payload, but its size and digest."""
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = manifest.select("path").repartition(tasks, "path")
    return files.mapInArrow(functools.partial(_read, with_payload=with_payload), RECORDS_DDL)
