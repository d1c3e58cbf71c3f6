"""Groups of documents whose word-shingle sets are alike by Jaccard similarity.

Two documents are linked if the similarity of their sets of five-word shingles is at
least 0.8; groups are what links connect. The join works in the metric space of the
Jaccard distance (one minus similarity):

1. Documents with equal sets count as one point.
2. Almost all pairs of documents are at distance 1, where no pivot can tell them apart.
   So points are first dealt to families: each point has ``BANDS`` keys, each made of the
   least hashes of its set under ``ROWS`` orders, and a family is what shared keys connect.
   Linked points share no key with a chance below 2e-13, at the very threshold.
3. A family too large for one task is split around a pivot, its least document: points
   fall into rings by their exact distance to the pivot, each as wide as the threshold. By
   the triangle inequality, a linked pair lies in one ring or in two neighbouring ones, so
   a ring's points are copied to its neighbours and nowhere else. A ring that is still too
   large is dealt to several regions, which meet in pairs.
4. Every region is joined exactly, in memory of a fixed size, and returns for each point the
   least point that links lead to, never the pairs. These connect to the final groups.

Defined results: documents without words have an empty set and are linked with nothing.
Repeated rows are linked. Rows that share a ``doc_id`` but not the text count as one
document that is linked through either text. A NULL ``doc_id`` gets a NULL group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shingles import mix, shingle_sets
from marketlens.operators.components import min_label_components
from marketlens.session import run_folder

MIN_PERCENT = 80
ROWS = 4
BANDS = 56
#: Most shingles that one region brings to a task; a point counts as ``POINT`` more, so that
#: a region has at most a few thousand points.
REGION = 1_000_000
POINT = 500
#: Bits of the filter that keeps most other texts out of a shuffle: 8 MB, however many points there are.
FILTER_BITS = 1 << 26
#: Shingles of more points than this are counted by matrix products, others pair by pair.
COMMON = 32

#: Shingles whose least hashes are found at a time, few enough for a core's cache.
AT_ONCE = 1 << 14

_ORDERS = np.random.default_rng(5).integers(1, 1 << 32, (2, ROWS * BANDS), dtype=np.uint32) | np.uint32(1)
_SECOND_ID = np.uint64(0x5851F42D4C957F2D)

POINTS_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
SETS_SCHEMA = "doc long, family long, large boolean, n_shingles long, shingles array<long>"


def region_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The keys of each set's regions; sets of similarity s share one with chance s ** ROWS.

    The sets, none of them empty, stand in a row and begin at ``starts``. Orders are made of
    half of each hash: shingles that agree in it count as one here, which only adds shared keys.
    """
    half = shingles.astype(np.uint32)
    order, least = np.empty_like(half), np.empty((ROWS * BANDS, len(starts)), np.uint32)
    for mask, factor, row in zip(*_ORDERS, least, strict=True):
        np.bitwise_xor(half, mask, out=order)
        np.multiply(order, factor, out=order)
        np.minimum.reduceat(order, starts, out=row)
    bands = mix(least.T.astype(np.uint64)).reshape(len(starts), BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(31) + bands[:, :, i])
    return keys.view(np.int64)


def _in_groups(sets: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The sets in order, in groups of about ``AT_ONCE`` shingles."""
    group, size = [], 0
    for shingles in sets:
        if group and size + len(shingles) > AT_ONCE:
            yield group
            group, size = [], 0
        group.append(shingles)
        size += len(shingles)
    if group:
        yield group


def _points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, keys = [np.empty(0, np.int64)], [np.empty((2, 0), np.uint64)], [np.empty(0, np.int64)]
        for group in _in_groups(shingle_sets(batch.column("text"))):
            size = np.array([len(s) for s in group])
            found = np.zeros((2, len(group)), np.uint64)
            if size.any():
                shingles, starts = np.concatenate(group), (np.cumsum(size) - size)[size > 0]
                found[0, size > 0] = np.add.reduceat(mix(shingles), starts)
                found[1, size > 0] = np.add.reduceat(mix(shingles ^ _SECOND_ID), starts)
                keys.append(region_keys(shingles, starts).ravel())
            sizes.append(size)
            ids.append(found)
        n_shingles, (a, b) = np.concatenate(sizes), np.concatenate(ids, axis=1).view(np.int64)
        offsets = np.append(0, np.cumsum(np.where(n_shingles > 0, BANDS, 0))).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate(keys))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_shingles), pa.array(a), pa.array(b), lists],
            ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
        )


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        offsets = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate([*sets, np.empty(0, np.int64)]))
        known = [batch.column(c) for c in ("doc_id", "family", "large", "n_shingles")]
        yield pa.RecordBatch.from_arrays([*known, lists], ["doc", "family", "large", "n_shingles", "shingles"])


class _Store:
    """Tables of one run in the shared folder, which survive the loss of an executor."""

    def __init__(self, docs: DataFrame):
        self.spark, self.folder, self.tables = docs.sparkSession, run_folder(docs.sparkSession, "jaccard_join"), 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def common_counts(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, as a square matrix."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    size = np.diff(first, append=len(values))
    counts = np.zeros(n * n, np.float32)
    wide = np.repeat(size > COMMON, size)
    few, element = owner[~wide], np.repeat(np.arange(len(size)), size)[~wide]
    for step in range(1, COMMON):
        same = np.flatnonzero(element[step:] == element[:-step])
        if not len(same):
            break
        pairs, times = np.unique(few[same] * n + few[same + step], return_counts=True)
        counts[pairs] += times
    counts = counts.reshape(n, n)
    counts += counts.T
    begins, sizes = first[size > COMMON], size[size > COMMON]
    for i in range(0, len(begins), 1024):
        block = np.zeros((n, len(begins[i : i + 1024])), np.float32)
        for column, (b, k) in enumerate(zip(begins[i : i + 1024].tolist(), sizes[i : i + 1024].tolist(), strict=True)):
            block[owner[b : b + k], column] = 1
        counts += block @ block.T
    return counts


def _join_region(rows: pa.Table) -> pa.Table:
    """For each point of a region, the least point that links within the region lead to."""
    docs, lists = rows.column("doc").to_numpy(), rows.column("shingles").combine_chunks()
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    sets = [values[offsets[i] : offsets[i + 1]] for i in order.tolist()]
    sizes, common = np.array([len(s) for s in sets]), common_counts(sets)
    linked = np.eye(len(docs), dtype=bool)
    for i, row in enumerate(common):  # row by row, so that no second matrix of numbers is made
        linked[i] |= 100 * row >= MIN_PERCENT * (sizes[i] + sizes - row)
    least = np.arange(len(docs))
    while True:
        # The least label among the neighbours, then among those of that neighbour.
        new = np.array([least[row].min() for row in linked])
        new = new[new]
        if (new == least).all():
            return pa.table({"doc": docs, "root": docs[least]})
        least = new


def _weight() -> Column:
    return F.sum(F.col("n_shingles") + POINT)


def _rings(sets: DataFrame) -> DataFrame:
    """``family``, ``doc``, ``n_shingles`` and the ``ring`` of each point around the pivot of its family."""
    pivots = sets.filter("doc = family").select("family", F.col("shingles").alias("of_pivot"))
    common = F.size(F.array_intersect("shingles", "of_pivot"))
    # Whole numbers keep the borders exact: ring k holds distances from k to k + 1 fifths.
    union = F.size("shingles") + F.size("of_pivot") - common
    ring = F.floor(100 * (union - common) / ((100 - MIN_PERCENT) * union)).cast("int")
    return sets.join(pivots, "family").select("family", "doc", "n_shingles", ring.alias("ring"))


def _regions(ringed: DataFrame) -> DataFrame:
    """The regions (``family``, ``a``, ``b``) that each point is joined in.

    The points of a ring are dealt to parts of bounded size, and a region is a pair of parts
    from the same or neighbouring rings.
    """
    parts = F.ceil(_weight() / REGION).cast("int")
    rings = ringed.groupBy("family", "ring").agg(parts.alias("parts"))
    all_rings = rings.groupBy("family").agg(F.collect_list(F.struct("ring", "parts")).alias("rings"))  # six at most
    placed = ringed.join(rings, ["family", "ring"]).join(all_rings, "family")
    own = F.struct("ring", F.pmod(F.xxhash64("doc"), "parts").cast("int").alias("part"))

    def in_ring(r: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), r["parts"] - 1), lambda p: F.struct(r["ring"].alias("ring"), p.alias("part")))

    near = F.flatten(F.transform(F.filter("rings", lambda r: F.abs(r["ring"] - F.col("ring")) <= 1), in_ring))
    placed = placed.select("family", "doc", own.alias("own"), near.alias("near"))
    others = F.filter("near", lambda x: x != F.col("own"))
    met = F.explode(F.when(F.size(others) > 0, others).otherwise(F.array("own")))
    return placed.select("family", "doc", "own", met.alias("other")).select(
        "family", "doc", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")
    )


def _likely_in(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` is in ``wanted``, and a few others.

    Each wanted id sets one bit of a bitmap of fixed size, which every task gets. The fuller
    it is, the more other texts pass; none that is wanted is lost.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bucket, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bitmap = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return texts.join(F.broadcast(bitmap), (bucket == F.col("_bucket")) & is_set).select(texts.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Store the documents with a unique number for every row, ``_row``, and read them back.

    Ids may be missing or repeat; the stored numbers never do, and stay when a task runs again.
    """
    return _Store(docs).keep(docs.withColumn("_row", F.monotonically_increasing_id()))


def row_groups(rows: DataFrame) -> DataFrame:
    """The group of near copies of every row of ``numbered``: ``_row``, ``n_shingles`` and ``group``."""
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    return groups.select(F.col("doc_id").alias("_row"), "n_shingles", F.col("component_id").alias("group"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, its group's least id."""
    store = _Store(docs)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    points = store.keep(texts.mapInArrow(_points, POINTS_SCHEMA))
    same_set = ["set_a", "set_b", "n_shingles"]
    distinct = points.filter("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
    distinct = store.keep(distinct.agg(F.min("doc_id").alias("doc"), F.any_value("keys").alias("keys")))
    dealt = distinct.select("doc", F.explode("keys").alias("key"))
    shared = dealt.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    # At most BANDS per point. Points that share a key share its first point; of a point's
    # first ones, all are tied to the least, which takes far fewer edges than tying them to the point.
    firsts = store.keep(dealt.join(shared, "key").groupBy("doc").agg(F.collect_set("first").alias("firsts")))
    least = F.array_min("firsts").alias("least")
    ties = firsts.select("doc", least).union(firsts.select(F.explode("firsts"), least).distinct())
    families = min_label_components(ties, "doc", "least").withColumnRenamed("label", "family")
    families = store.keep(families.join(distinct.select("doc", "n_shingles"), "doc"))
    large = families.groupBy("family").agg((_weight() > REGION).alias("large")).filter("large")
    families = families.join(store.keep(large), "family", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    families = store.keep(families.withColumnRenamed("doc", "doc_id"))

    # Sets know their family, so that those of a small one move once, to where it is joined.
    members = _likely_in(texts, families.select("doc_id")).join(families, "doc_id")
    sets = store.keep(members.select("doc_id", "text", "family", "large", "n_shingles").mapInArrow(_sets, SETS_SCHEMA))
    dealt_out = sets.filter("large").select("doc", "shingles")
    regions = _regions(store.keep(_rings(sets.filter("large")))).join(dealt_out, "doc")
    whole = F.lit(None).cast(regions.schema["a"].dataType)
    regions = regions.select("family", "a", "b", "doc", "shingles").unionByName(
        sets.filter("not large").select("family", whole.alias("a"), whole.alias("b"), "doc", "shingles")
    )
    roots = store.keep(regions.groupBy("family", "a", "b").applyInArrow(_join_region, "doc long, root long"))
    groups = min_label_components(roots, "doc", "root")
    grouped = distinct.join(groups, "doc", "left").select(*same_set, F.coalesce("label", "doc").alias("_group"))
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("_group", "doc_id"))
    return points.join(grouped, same_set, "left").select("doc_id", "n_shingles", group.alias("component_id"))
