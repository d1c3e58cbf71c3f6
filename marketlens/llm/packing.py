"""Best-fit packing of documents into training sequences of one length.

Every document goes into the fullest sequence that still has room for it and holds
neither a document of the same source nor one of the same duplicate cluster. So little
room is wasted, and no sequence repeats a text or a source. Documents longer than a
sequence are cut: their full-length pieces fill sequences of their own, and the rest is
packed like a document. Nothing is dropped.

Documents are dealt at random to groups of about ``GROUP_ROWS``, and each group is packed
by itself, so the work is spread evenly however common one source or cluster is. Only
ids, lengths and keys move between tasks, never texts. With thousands of sequences in a
group, splitting costs less than a thousandth of the room.

Defined results: NULL and empty texts have length 0 and take a sequence without using
room. A NULL source or cluster conflicts with nothing. Repeated rows are packed each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import jaccard_join

CAPACITY = 8192
GROUP_ROWS = 20_000

PACKED_SCHEMA = "doc_id long, piece int, start long, length long, sequence string, position int"


class OpenSequences:
    """Sequences with room left, found by how much room they have and whom they hold.

    ``by_room[r]`` maps a conflict bitmap to the sequences with ``r`` left and that bitmap;
    ``rooms`` has bit ``r`` set if there is any. So the search goes from one amount of room
    that occurs to the next and passes over all sequences with the same holders at once.
    """

    def __init__(self, capacity: int):
        self.by_room: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]
        self.rooms = 0

    def add(self, sequence: int, room: int, holders: int) -> None:
        """Offer a sequence with ``room`` left."""
        self.by_room[room].setdefault(holders, []).append(sequence)
        self.rooms |= 1 << room

    def take(self, length: int, keys: int) -> tuple[int, int, int] | None:
        """Remove and return the fullest compatible sequence: its number, room and holders."""
        later = self.rooms >> length
        room = length
        while later:
            step = (later & -later).bit_length() - 1
            room += step
            groups = self.by_room[room]
            for holders in groups:
                if not holders & keys:
                    sequence = groups[holders].pop()
                    if not groups[holders]:
                        del groups[holders]
                    if not groups:
                        self.rooms &= ~(1 << room)
                    return sequence, room, holders
            later >>= step + 1
            room += 1
        return None


def pack(lengths: np.ndarray, keys: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and position in it for every piece, longest pieces first.

    ``keys`` has one or two set bits per piece (its source and cluster); pieces that share
    a bit never share a sequence.
    """
    sequences, positions = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_ones, held = OpenSequences(capacity), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, key = int(lengths[i]), keys[i]
        found = open_ones.take(length, key)
        if found is None:
            found = len(held), capacity, 0
            held.append(0)
        sequence, room, holders = found
        sequences[i], positions[i] = sequence, held[sequence]
        held[sequence] += 1
        open_ones.add(sequence, room - length, holders | key)
    return sequences, positions


def _bits(values: pd.Series, first: int) -> tuple[list[int], int]:
    """A bit from ``first`` on for each value that occurs twice or more, else 0; the next free bit."""
    codes, distinct = pd.factorize(values.where(values.duplicated(keep=False)))
    return [0 if c < 0 else 1 << (first + c) for c in codes.tolist()], first + len(distinct)


def _pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "length", "source", "cluster"], ignore_index=True)
    full = (rows.length // capacity).to_numpy()
    rest = (rows.length % capacity).to_numpy()
    sources, used = _bits(rows.source, 0)
    clusters, _ = _bits(rows.cluster, used)
    keys = np.array([*(a | b for a, b in zip(sources, clusters, strict=True)), 1 << 99], object)[:-1]
    packed = np.flatnonzero((rest > 0) | (full == 0))
    sequences, positions = pack(rest[packed], keys[packed], capacity)
    whole = np.repeat(np.arange(len(rows)), full)
    piece = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
    index = np.concatenate([packed, whole])
    pieces = np.concatenate([full[packed], piece])
    first_free = int(sequences.max(initial=-1)) + 1
    numbers = np.concatenate([sequences, first_free + np.arange(len(whole))])
    group = str(rows.group.iat[0])
    return pd.DataFrame(
        {
            "doc_id": rows.doc_id.to_numpy()[index],
            "piece": pieces,
            "start": pieces * capacity,
            "length": np.concatenate([rest[packed], np.full(len(whole), capacity)]),
            "sequence": [f"{group}-{n}" for n in numbers],
            "position": np.concatenate([positions, np.zeros(len(whole), np.int64)]),
        }
    )


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document goes: one row per piece.

    ``docs`` has ``doc_id``, ``length``, ``source`` and ``cluster``. The result has the
    piece's number, ``start`` and ``length`` within its document, its ``sequence`` and its
    ``position`` there.
    """
    groups = -(-docs.count() // GROUP_ROWS) or 1
    narrow = docs.select(
        F.col("doc_id").cast("long"),
        F.col("length").cast("long"),
        *(F.when(F.col(c).isNotNull(), F.xxhash64(c).cast("string")).alias(c) for c in ("source", "cluster")),
        F.pmod(F.xxhash64("doc_id", "length"), F.lit(groups)).cast("int").alias("group"),
    )
    return narrow.groupBy("group").applyInPandas(lambda rows: _pack_group(rows, capacity), PACKED_SCHEMA)


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """Documents with what packing needs: ``length`` in UTF-8 bytes, and equal texts as clusters.

    Columns named in ``keep`` stay too.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        F.octet_length(text).alias("length"),
        "source",
        F.when(text != "", F.xxhash64(text)).alias("cluster"),
        *keep,
    )


def measured_with_near_copies(docs: DataFrame) -> DataFrame:
    """Like ``measured``, with groups of near copies as clusters; texts without words count if equal."""
    rows = jaccard_join.numbered(docs.select("doc_id", "source", "text"))
    joined = measured(rows, "_row").join(jaccard_join.row_groups(rows), "_row")
    cluster = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("cluster"))
    return joined.select("doc_id", "length", "source", cluster.alias("cluster"))
