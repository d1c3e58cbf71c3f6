"""How far the sources of a corpus differ in their words, in exact whole numbers.

Terms are runs of ASCII letters and of characters beyond ASCII, with A-Z lower-cased. A
language keeps the terms that occur in at least ``min_docs`` of its documents. A source gives
term ``t`` the share ``p = 1 + floor(10^9 * (n + 2) / (N + 2 * V))``: ``n`` counts the term in
the source's documents of that language, ``N`` all kept terms there, ``V`` is the number of
kept terms. Two shares differ by ``floor((p - q)^2 / (p + q))``, a triangular discrimination.

Two reports come of this: the distance of every two sources of a language, summed over all
kept terms, and the terms that a source overuses most against its whole language.

Pairs of sources are compared block by block of terms. In a block, every source has a segment
tree over the terms, with counts as leaves. Trees are hash-consed: equal subtrees, of one
source or of many, are one node. Two trees are walked down together, level by level; equal
pairs of nodes are merged and carried as one with their number, so each is priced once. A
block's size is bounded, whatever the number of terms, and its sums are added up afterwards.

Defined results: NULL text, language and source count as ''. A source without terms still
takes part. An empty table gives an empty report. Repeated documents count each time. Other
columns are ignored. Long texts are counted whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tokens import utf8

#: Bytes of text split into terms at a time; a longer text is split by itself.
AT_ONCE = 1 << 23
#: Rows of counts that a task gathers before it adds up those of one term and source.
GATHERED = 1 << 20
#: Counts that one block of terms holds on average.
BLOCK = 1 << 17

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

COUNTS = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())]
)
COUNTS_DDL = "lang string, source string, term string, n long, docs long"


def split_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of some texts, given as UTF-8 bytes, and the text that each belongs to."""
    inside = _LETTER[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[starts] = inside[starts]  # a term never reaches into the next text
    # Without what stands between them, terms lie side by side, as Arrow stores strings.
    cuts = np.append(np.cumsum(inside, dtype=np.int32)[first] - 1, np.count_nonzero(inside)).astype(np.int32)
    letters = _LOWER[data[inside]]
    terms = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(letters)).dictionary_encode()
    before = np.append(0, np.cumsum(first))[offsets]
    return terms, np.repeat(np.arange(len(offsets) - 1), np.diff(before))


def _text_counts(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Per group and term of some texts: the group, the term, its occurrences and its texts."""
    offsets, data = utf8(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + AT_ONCE, "right")) - 1)
        terms, owner = split_terms(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        if size := len(terms.dictionary):
            pairs, n = np.unique(owner * size + terms.indices.to_numpy(), return_counts=True)
            key = groups[i:j][pairs // size] * size + pairs % size
            order = np.argsort(key, kind="stable")
            key, begins = np.unique(key[order], return_index=True)
            docs = np.diff(begins, append=len(order))
            yield key // size, terms.dictionary.take(pa.array(key % size)), np.add.reduceat(n[order], begins), docs
        i = j


def _added_up(tables: list[pa.Table]) -> pa.Table:
    whole = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return whole.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(COUNTS.names)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gathered, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()

        def named(group: np.ndarray, terms: pa.Array, n: np.ndarray, docs: np.ndarray) -> pa.Table:
            lang, source = np.divmod(group, len(sources.dictionary))
            columns = [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), terms, n, docs]
            return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=COUNTS)

        # A row without a term says that the group occurs.
        present = np.unique(groups)
        none = np.zeros(len(present), np.int64)
        new = [named(present, pa.nulls(len(present), pa.string()), none, none)]
        new += [named(*counts) for counts in _text_counts(batch.column("text"), groups)]
        gathered += new
        rows += sum(t.num_rows for t in new)
        if rows > GATHERED:
            gathered = [_added_up(gathered)]
            rows = gathered[0].num_rows
            if rows > GATHERED // 2:
                yield from gathered[0].to_batches()
                gathered, rows = [], 0
    if gathered:
        yield from _added_up(gathered).to_batches()


def kept_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Per language, source and kept term its count ``n``, with the term's ``total`` and ``term_id``.

    ``is_first`` marks one row of each term. Every source of a language also has a row
    without a term. One shuffle, by language and term, serves all steps.
    """
    text = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_term = Window.partitionBy("lang", "term")
    return (
        text.mapInArrow(_count, COUNTS_DDL)
        .repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("_row", F.monotonically_increasing_id())
        .select(
            "lang",
            "source",
            "term",
            "n",
            F.sum("docs").over(by_term).alias("_docs"),
            F.sum("n").over(by_term).alias("total"),
            F.min("_row").over(by_term).alias("term_id"),
            "_row",
        )
        .filter(F.col("term").isNull() | (F.col("_docs") >= min_docs))
        .select("lang", "source", "term", "n", "total", "term_id", (F.col("_row") == F.col("term_id")).alias("is_first"))
    )


def group_sizes(counts: DataFrame) -> DataFrame:
    """Per language and source: ``size`` (N), ``lang_size`` (N of the language) and ``terms`` (V)."""
    first = F.col("is_first") & F.col("term").isNotNull()
    langs = counts.groupBy(F.col("lang").alias("_lang")).agg(
        F.sum("n").alias("lang_size"), F.count_if(first).alias("terms")
    )
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    return groups.join(langs, F.col("lang") == F.col("_lang")).drop("_lang")


def shares(counts: np.ndarray, size: int, terms: int) -> np.ndarray:
    """The share of a term by its count, in billionths; exact for counts of any size."""
    return (1 + 10**9 * (counts.astype(object) + 2) // max(1, size + 2 * terms)).astype(np.int64)


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares lie apart."""
    return (p - q) ** 2 // (p + q)


class Forest:
    """Hash-consed segment trees over positions 0 to ``width`` - 1, one for each group.

    Node 0 of every level is the subtree without counts, which is never stored for a group.
    """

    def __init__(self, group: np.ndarray, position: np.ndarray, count: np.ndarray, groups: int, width: int):
        self.counts, node = np.unique(np.append(0, count), return_inverse=True)
        node = node[1:]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.width = 1
        while self.width < width:
            parent, begins = np.unique(group * width + position // 2, return_inverse=True)
            sides = np.zeros((2, len(parent)), np.int64)
            sides[position % 2, begins] = node
            high = int(node.max(initial=0)) + 1
            distinct, node = np.unique(np.append(0, sides[0] * high + sides[1]), return_inverse=True)
            node = node[1:]
            self.levels.append((distinct // high, distinct % high))
            group, position = parent // width, parent % width
            self.width *= 2
        self.roots = np.zeros(groups, np.int64)
        self.roots[group] = node

    def leaf_pairs(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of leaves at one position of the trees of two groups, and how often each occurs."""
        left, right, times = self.roots[[a]], self.roots[[b]], np.ones(1, np.int64)
        for lower, upper in reversed(self.levels):
            high = int(max(lower.max(), upper.max())) + 1
            pairs = np.concatenate([side[left] * high + side[right] for side in (lower, upper)])
            pairs, number = np.unique(pairs, return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, number, np.tile(times, 2))
            left, right, times = pairs // high, pairs % high, total
        return left, right, times


PAIRS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
PAIRS_DDL = "lang string, source string, item string, value long"


def _compare_block(block: pa.Table) -> pa.Table:
    """Sum the differences of every two sources over the terms of one block."""
    is_group = np.asarray(block.column("term_id").is_null())
    sources = block.filter(pa.array(is_group))
    names = sources.column("source").combine_chunks()
    counts = block.filter(pa.array(~is_group))
    group = np.asarray(pc.index_in(counts.column("source"), names)).astype(np.int64)
    terms, position = np.unique(np.asarray(counts.column("term_id")), return_inverse=True)
    forest = Forest(group, position, np.asarray(counts.column("n")), len(names), len(terms))
    empty = forest.width - len(terms)  # positions that stand for no term
    price = [
        shares(forest.counts, size, v)
        for size, v in zip(sources.column("n").to_pylist(), sources.column("terms").to_pylist(), strict=True)
    ]
    found = []
    for a in range(len(names)):
        for b in range(a + 1, len(names)):
            left, right, times = forest.leaf_pairs(a, b)
            times = times - empty * ((left == 0) & (right == 0))
            found.append((a, b, int((difference(price[a][left], price[b][right]) * times).sum())))
    a, b, value = np.array(found, np.int64).reshape(-1, 3).T
    lang = pa.repeat(block.column("lang")[0], len(a))
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value)], schema=PAIRS)


def source_distances(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """The summed difference ``value`` of every source to every other ``item`` of its language."""
    blocks = max(1, -(-counts.count() // BLOCK))
    none = F.lit(None).cast("long")
    terms = counts.filter("term IS NOT NULL").select(
        "lang", F.pmod(F.xxhash64("term_id"), F.lit(blocks)).alias("block"), "source", "term_id", "n", none.alias("terms")
    )
    # Each block needs every source, as one without its terms differs from the others too.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    groups = sizes.select("lang", every, "source", none.alias("term_id"), F.col("size").alias("n"), "terms")
    found = terms.unionByName(groups).groupBy("lang", "block").applyInArrow(_compare_block, PAIRS_DDL)
    sums = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return sums.select("lang", F.explode(both).alias("_b"), "value").select("lang", "_b.source", "_b.item", "value")


def overused_terms(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Terms with a greater share in a source than in its language, and the difference ``value``."""

    def share(count: str, size: str) -> str:
        return f"1 + (CAST(1000000000 AS DECIMAL(18, 0)) * ({count} + 2)) DIV ({size} + 2 * terms)"

    rows = counts.filter("n > 0").join(sizes, ["lang", "source"])
    both = rows.select("lang", "source", "term", F.expr(share("n", "size")).alias("p"), F.expr(share("total", "lang_size")).alias("q"))
    return both.filter("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV (p + q)").alias("value")
    )


def audit(counts: DataFrame, top: int = 10) -> DataFrame:
    """Both reports in one table: ``part`` is pair or term, ``rank`` counts from 1 by falling ``value``.

    ``counts`` come from ``kept_counts``, stored, as they are read several times. Of the terms,
    each source has its first ``top``; of the pairs, all.
    """
    sizes = group_sizes(counts)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    pairs = source_distances(counts, sizes).select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
    terms = overused_terms(counts, sizes).select("lang", "source", F.lit("term").alias("part"), "item", "value", rank)
    return pairs.unionByName(terms.filter(F.col("rank") <= top))
