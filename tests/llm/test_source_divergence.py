"""The audit of sources against a plain recount. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import source_divergence as audit_of
from marketlens.llm.queries import source_audit
from tests.llm.conftest import DOCUMENTS

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, min_docs=10, top=10):
    """The same reports, counted pair by pair and term by term."""
    n, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = Counter(t.translate(UPPER) for t in TERM.findall(text or ""))
        n[lang, source].update(found)
        docs[lang].update(found.keys())
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, d in docs[lang].items() if d >= min_docs]
        v = len(kept)

        def share(counts, kept=kept, v=v):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (size + 2 * v) for t in kept}

        p = {s: share(n[lang, s]) for s in sources}
        q = share(sum((n[lang, s] for s in sources), Counter()))

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(apart(p[s][t], q[t]), t) for t in kept if n[lang, s][t] and p[s][t] > q[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:last]
                out |= {(lang, s, part, item, value, k) for k, (value, item) in enumerate(order, 1)}
    return out


@pytest.fixture()
def table(spark, scratch):
    def build(rows):
        data = [(i, t, lang, s, None) for i, (t, lang, s) in enumerate(rows)]
        spark.createDataFrame(data, DOCUMENTS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
        return scratch

    return build


@pytest.mark.parametrize("block", [1 << 17, 40])
def test_audit_equals_plain_recount(spark, table, monkeypatch, block):
    draw = random.Random(3)
    words = ["Apfel", "apfel", "naïve", "日本語", "x", "it's", "a1b", "Zug", *(f"w{'abcdefghij'[i % 10]}{'klm' [i % 3]}" for i in range(30))]
    rows = [
        (" ".join(draw.choices(words, k=draw.randrange(40))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "ß", None, "d"]))
        for _ in range(300)
    ]
    rows += [(None, "en", "silent"), ("", "fr", "one"), ("only here", "fr", "two"), *[("same text", "en", "hot")] * 40]
    monkeypatch.setattr(audit_of, "BLOCK", block)
    got = [tuple(r) for r in source_audit(spark, table(rows)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_audit(rows)


def test_empty_table(spark, table):
    assert source_audit(spark, table([])).collect() == []


def test_equal_subtrees_are_one_node():
    same = np.tile([3, 0, 3, 0, 3, 0, 3, 1], 2)
    group, position = np.repeat([0, 1], 8), np.tile(np.arange(8), 2)
    there = same > 0
    forest = audit_of.Forest(group[there], position[there], same[there], 2, 8)
    assert forest.roots[0] == forest.roots[1]
    assert [len(lower) for lower, _ in forest.levels] == [3, 3, 2]  # node 0 of each is the empty subtree
    left, right, times = forest.leaf_pairs(0, 1)
    assert dict(zip(forest.counts[left].tolist(), times.tolist(), strict=True)) == {0: 3, 1: 1, 3: 4}
    assert (left == right).all()


def test_shares_are_exact_for_huge_counts():
    counts = np.array([0, 10**13])
    assert audit_of.shares(counts, 3 * 10**13, 7).tolist() == [1 + 2 * 10**9 // (3 * 10**13 + 14), 1 + 10**9 * (10**13 + 2) // (3 * 10**13 + 14)]
