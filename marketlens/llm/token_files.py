"""Token-id files: ids packed into the fewest bits the vocabulary needs.

One file holds a run of documents in ascending ``doc_id`` order. All ids take the same
number of bits, so any id range can be located by arithmetic and unpacked with a few
vectorised shifts. Layout, all integers little-endian:

    packed ids        blocks of BLOCK ids; 64 ids fill exactly ``bits`` 64-bit words
    block offsets     one uint64 per block, from the start of the file
    document ids      one int64 per document
    document lengths  one uint32 per document, in ids, end id included
    footer            ids, documents, blocks, bits (uint64 each) and MAGIC

Each task writes its own uniquely named file, and a stored index lists the files of
tasks that succeeded. A task repeated after a lost executor writes another file, and the
one that is not in the index is never read. Files go to any store that pyarrow's file
systems reach (local or shared disks, HDFS, S3, GCS).

Defined results: a NULL text counts as empty and holds the end id only. Documents with a
NULL id come first and read back with id NULL. Repeated ids are kept, each with its text.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tokens import WordEncoder

MAGIC = b"PACKEDID"
FOOTER = np.dtype("<u8")
GROUP = 64
BLOCK = 64 * GROUP
NO_ID = np.iinfo(np.int64).min

INDEX_SCHEMA = "part int, path string, n_docs long, n_ids long"


def bits_for(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack ids into 64-bit words, 64 ids to ``bits`` words; the last group is padded with 0."""
    padded = np.zeros(-(-len(ids) // GROUP) * GROUP, np.uint64)
    padded[: len(ids)] = ids
    groups = padded.reshape(-1, GROUP)
    words = np.zeros((len(groups), bits), "<u8")
    for j in range(GROUP):
        word, shift = divmod(j * bits, 64)
        words[:, word] |= groups[:, j] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, j] >> np.uint64(64 - shift)
    return words.reshape(-1)


def unpack(words: np.ndarray, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed words."""
    rows = words.reshape(-1, bits)
    groups = np.empty((len(rows), GROUP), np.uint64)
    for j in range(GROUP):
        word, shift = divmod(j * bits, 64)
        groups[:, j] = rows[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            groups[:, j] |= rows[:, word + 1] << np.uint64(64 - shift)
    return (groups & np.uint64((1 << bits) - 1)).reshape(-1)[:n].astype(np.uint32)


class TokenFile:
    """Random access to one file of packed ids."""

    def __init__(self, path: str):
        store, name = pafs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        tail = self.file.read_at(4 * 8 + len(MAGIC), size - 4 * 8 - len(MAGIC))
        if tail[-len(MAGIC) :] != MAGIC:
            raise ValueError(f"{path} is not a file of packed ids")
        self.n_ids, n_docs, n_blocks, self.bits = (int(x) for x in np.frombuffer(tail[: 4 * 8], FOOTER))
        start = size - len(tail) - 8 * n_blocks - 12 * n_docs
        tables = self.file.read_at(8 * n_blocks + 12 * n_docs, start)
        self.blocks = np.append(np.frombuffer(tables, "<u8", n_blocks), start).astype(np.int64)
        self.doc_ids = np.frombuffer(tables, "<i8", n_docs, 8 * n_blocks)
        self.lengths = np.frombuffer(tables, "<u4", n_docs, 8 * (n_blocks + n_docs))
        self.starts = np.append(0, np.cumsum(self.lengths, dtype=np.int64))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive) of the file; only their blocks are read."""
        if start >= end:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        begin = int(self.blocks[first])
        words = np.frombuffer(self.file.read_at(int(self.blocks[last + 1]) - begin, begin), "<u8")
        return unpack(words, self.bits, end - first * BLOCK)[start - first * BLOCK :]

    def documents(self, at_once: int = 1 << 22) -> Iterator[tuple[int, np.ndarray]]:
        """Positions of consecutive documents with their ids, about ``at_once`` ids to a read."""
        i = 0
        while i < len(self.lengths):
            j = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + at_once, "right")) - 1)
            ids = self.ids(int(self.starts[i]), int(self.starts[j]))
            for k in range(i, j):
                yield k, ids[self.starts[k] - self.starts[i] : self.starts[k + 1] - self.starts[i]]
            i = j


def _write_part(batches: Iterable[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write the documents of one task to a file of their own and return its index row."""
    encoder = WordEncoder.of(tokenizer)
    bits = bits_for(encoder.vocabulary)
    path = f"{folder}/{uuid.uuid4().hex}.ids"
    store, name = pafs.FileSystem.from_uri(path)
    out, rest, n_ids, written, part = None, np.empty(0, np.uint32), 0, 0, 0
    offsets, doc_ids, lengths = [], [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        if out is None:
            store.create_dir(os.path.dirname(name), recursive=True)
            out = store.open_output_stream(name)
            part = batch.column("part")[0].as_py()
        ids, counts = encoder.encode(batch.column("text"), end_id)
        doc_ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
        lengths.append(counts)
        n_ids += len(ids)
        rest = np.concatenate([rest, ids])
        whole = len(rest) // BLOCK * BLOCK
        words = pack(rest[:whole], bits)
        offsets.append(written + np.arange(whole // BLOCK, dtype="<u8") * (BLOCK // 8 * bits))
        out.write(words.tobytes())
        written, rest = written + words.nbytes, rest[whole:]
    if out is None:
        return
    if len(rest):
        offsets.append(np.array([written], "<u8"))
        out.write(pack(rest, bits).tobytes())
    tables = [np.concatenate(x).astype(t) for x, t in ((offsets, "<u8"), (doc_ids, "<i8"), (lengths, "<u4"))]
    for table in tables:
        out.write(table.tobytes())
    out.write(np.array([n_ids, len(tables[1]), len(tables[0]), bits], FOOTER).tobytes() + MAGIC)
    out.close()
    yield pa.RecordBatch.from_pydict(
        {"part": pa.array([part], pa.int32()), "path": [path], "n_docs": [len(tables[1])], "n_ids": [n_ids]}
    )


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every text, write the ids in ``doc_id`` order under ``folder``, return the index.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. The index
    has one row per file: ``part`` (their order), ``path``, ``n_docs`` and ``n_ids``.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    write = functools.partial(_write_part, folder=folder, tokenizer=tokenizer, end_id=end_id)
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the files under ``folder``, with the ids before each file as ``start``."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # One row per file, so the window over all of them stays small.
    return index.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


DIGEST_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _digest(files: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in files:
        for row in rows.itertuples():
            file = TokenFile(row.path)
            sums = np.fromiter((zlib.crc32(ids.astype("<u4")) for _, ids in file.documents()), np.int64, len(file.doc_ids))
            yield pd.DataFrame(
                {
                    "doc_id": pd.array(file.doc_ids, "Int64").copy(),
                    "start": file.starts[:-1] + row.start,
                    "n_tokens": file.lengths.astype(np.int64),
                    "ids_crc32": sums,
                }
            ).assign(doc_id=lambda d: d.doc_id.mask(d.doc_id == NO_ID))


def read_digests(index: DataFrame) -> DataFrame:
    """Read all files back: per document its first position, number of ids and their crc32."""
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(tasks, "path").mapInPandas(_digest, DIGEST_SCHEMA)
