"""Hard negatives for contrastive training: near misses just below each positive pair.

Vectors are scaled and rounded down to whole numbers, so that scores (inner products) are
exact and alike on every machine. For each anchor, the ``positives`` best-scoring rows of its
label are its positives. Each positive opens a window of scores, from its own down to
``least`` hundredths of it; the first ``negatives`` rows of other labels in the window are its
hard negatives.

Anchors are scored against all rows in cells: a block of anchors meets a part of the rows,
which stream past in order of their ids. A cell keeps only what can still be in the result: of
each anchor its best positives, then the best negatives of each window. Everything kept becomes
a key of anchor, falling score and id. One shuffle by anchor sorts the keys within partitions
(``repartitionAndSortWithinPartitions`` in DataFrame form); a single pass over them opens a
window at each positive and gives each negative to the windows open, so no anchor's partners
are ever held together.

Defined results: equal scores are ordered by id, the smallest first. Rows take no part if the
id, the label, the vector or any component is NULL, or a component is not finite. Rows that
share an id count as one, the one with the greatest label and then vector. Shorter vectors
count as filled up with 0. An anchor without positives, or with empty windows, has no rows in
the result, and an empty table has an empty one. Other columns are ignored. Components so large
that scores could be inexact (beyond about 10,000 for 64 of them) raise an error.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_root

#: Anchors of one cell at most, about; and rows that stream past them.
ANCHORS = 1 << 16
ROWS = 1 << 20
#: Scores computed at a time.
AT_ONCE = 1 << 21

NONE = -(1 << 62)
#: A score and a place within a batch share one 64-bit number.
PLACE_BITS = 14
PLACES = 1 << PLACE_BITS

PARTNERS = pa.schema([("anchor_id", pa.int64()), ("partner_id", pa.int64()), ("score", pa.int64())])
PARTNERS_DDL = "anchor_id long, partner_id long, score long"


def whole_vectors(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with 0."""
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    values = np.floor(scale * np.asarray(vectors.flatten(), np.float64))
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def whole_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of both."""
    width = min(a.shape[1], b.shape[1])
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width >= 1 << (62 - PLACE_BITS):
        raise ValueError("vector components are too large for exact scores")
    return (a[:, :width] @ b[:, :width].T).astype(np.int64)


class Best:
    """The ``k`` best partners of each of ``n`` anchors among all rows seen, offered in order of their ids."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores, self.ids = np.full((n, k), NONE), np.zeros((n, k), np.int64)

    def offer(self, part: slice, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of some anchors with a batch of rows, where they fit."""
        places = PLACES - 1 - np.arange(len(ids))
        keys = np.where(fits, scores * PLACES + places, NONE)
        if len(ids) > self.k:
            keys = np.partition(keys, len(ids) - self.k, axis=1)[:, len(ids) - self.k :]
        keys = -np.sort(-keys, axis=1)
        found = np.where(keys == NONE, NONE, keys >> PLACE_BITS)
        both = np.concatenate([self.scores[part], found], axis=1)
        both_ids = np.concatenate([self.ids[part], ids[(PLACES - 1 - (keys & (PLACES - 1))) % max(1, len(ids))]], axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, : self.k]
        self.scores[part], self.ids[part] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)


def _cell(batches: Iterable[pa.RecordBatch], scale: int, k: int, least: int | None) -> Iterator[pa.RecordBatch]:
    """Partners of a cell's anchors: their best positives, or given positives' best negatives."""
    anchors: list[pa.RecordBatch] = []
    best: list[Best] = []
    for batch in batches:
        is_row = np.asarray(batch.column("is_row").cast(pa.int8()), bool)
        n_anchors = len(is_row) - int(is_row.sum())  # anchors come first
        if n_anchors:
            anchors.append(batch.slice(0, n_anchors))
        if n_anchors == len(is_row) or not anchors:
            continue
        if not best:
            block = pa.Table.from_batches(anchors).combine_chunks()
            ids, labels = (np.asarray(block.column(c)) for c in ("vec_id", "label"))
            vectors = whole_vectors(block.column("embedding").combine_chunks(), scale)
            if least is None:
                best = [Best(len(ids), k)]
            else:
                given = block.column("positives").combine_chunks()
                lengths = np.asarray(given.value_lengths(), np.int64)
                tops = np.full((len(ids), int(lengths.max())), NONE)
                tops[np.arange(tops.shape[1]) < lengths[:, None]] = np.asarray(given.flatten())
                best = [Best(len(ids), k) for _ in range(tops.shape[1])]
        for start in range(n_anchors, len(is_row), PLACES):
            rows = batch.slice(start, PLACES)
            row_ids, row_labels = np.asarray(rows.column("vec_id")), np.asarray(rows.column("label"))
            row_vectors = whole_vectors(rows.column("embedding"), scale)
            step = max(1, AT_ONCE // len(row_ids))
            for i in range(0, len(ids), step):
                part = slice(i, i + step)
                scores = whole_scores(vectors[part], row_vectors)
                same = labels[part, None] == row_labels
                if least is None:
                    best[0].offer(part, scores, same & (ids[part, None] != row_ids), row_ids)
                    continue
                for j, window in enumerate(best):
                    top = tops[part, j, None]
                    fits = ~same & (scores <= top) & (100 * scores >= least * top)
                    if fits.any():
                        window.offer(part, scores, fits, row_ids)
    if best:
        scores, partners = (np.concatenate([getattr(b, c) for b in best], axis=1) for c in ("scores", "ids"))
        found = np.stack([np.broadcast_to(ids[:, None], scores.shape), partners, scores])[:, scores != NONE]
        # Windows overlap, but a negative is needed once.
        yield pa.RecordBatch.from_arrays(list(np.unique(found, axis=1)), schema=PARTNERS)


def _partners(anchors: DataFrame, rows: DataFrame, n: tuple[int, int], **how) -> DataFrame:
    """Score ``n[0]`` anchors against ``n[1]`` rows, cell by cell."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-n[0] // ANCHORS)
    parts = max(-(-tasks // blocks), -(-n[1] // ROWS))

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    a = anchors.withColumn("is_row", F.lit(False)).withColumn("_block", own(blocks)).withColumn("_part", all_of(parts))
    b = rows.withColumn("is_row", F.lit(True)).withColumn("_block", all_of(blocks)).withColumn("_part", own(parts))
    cells = a.unionByName(b, allowMissingColumns=True).repartitionById(blocks * parts, F.col("_block") * parts + F.col("_part"))
    return cells.sortWithinPartitions("is_row", "vec_id").drop("_block", "_part").mapInArrow(
        functools.partial(_cell, **how), PARTNERS_DDL
    )


TRIPLES = pa.schema(
    [
        ("anchor_id", pa.int64()),
        ("positive_id", pa.int64()),
        ("rank", pa.int32()),
        ("negative_id", pa.int64()),
        ("positive_score", pa.int64()),
        ("negative_score", pa.int64()),
    ]
)
TRIPLES_DDL = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _open_windows(batches: Iterable[pa.RecordBatch], k: int, least: int) -> Iterator[pa.RecordBatch]:
    """Walk through sorted keys: a positive opens a window, a negative goes to all open ones."""
    current, windows = None, []
    for batch in batches:
        found = []
        for anchor, below, is_negative, partner in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if anchor != current:
                current, windows = anchor, []
            if not is_negative:
                windows.append([partner, -below, 0])
                continue
            # As scores fall, a window that is full or too high stays closed.
            windows = [w for w in windows if w[2] < k and -100 * below >= least * w[1]]
            for window in windows:
                window[2] += 1
                found.append((anchor, window[0], window[2], partner, window[1], -below))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found, strict=True), TRIPLES.types, strict=True)], schema=TRIPLES
            )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256
) -> DataFrame:
    """Per anchor and positive, the hard negatives by ``rank``, with both scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    ``vec_id``. Cleaned rows and the positives are stored in the session's
    checkpoint folder, as later steps read them again.
    """
    shared_root(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.struct(F.col("label").cast("string").alias("label"), "embedding")).alias("_row")
    )
    # Labels are compared, never read, so a number stands for each.
    rows = one.select("vec_id", F.xxhash64("_row.label").alias("label"), "_row.embedding").checkpoint()
    anchors = rows.filter(is_anchor)
    n = (anchors.count(), rows.count())
    if not n[0]:
        return vectors.sparkSession.createDataFrame([], TRIPLES_DDL)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "partner_id")
    best = _partners(anchors, rows, n, scale=scale, k=positives, least=None)
    best = best.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") <= positives).drop("_rank").checkpoint()
    tops = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    below = _partners(anchors.join(tops, "vec_id"), rows, n, scale=scale, k=negatives, least=least)

    def keys(partners: DataFrame, is_negative: bool) -> DataFrame:
        return partners.select("anchor_id", (-F.col("score")).alias("below"), F.lit(is_negative).alias("is_negative"), "partner_id")

    ordered = keys(best, False).unionByName(keys(below, True)).repartition("anchor_id")
    ordered = ordered.sortWithinPartitions("anchor_id", "below", "is_negative", "partner_id")
    return ordered.mapInArrow(functools.partial(_open_windows, k=negatives, least=least), TRIPLES_DDL)
