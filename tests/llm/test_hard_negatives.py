"""Mined negatives against a plain search. All vectors are made up."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives
from marketlens.llm.hard_negatives import mine_hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, score double, is_row string"


def plain_search(rows, is_anchor, positives=5, negatives=5, least=80):
    """The same rows, found by scoring every row for every anchor."""
    whole = {}
    for i, vector, label, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = max(whole.get(i, (-1, [])), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in whole.items()}
    out = set()
    for a, (label, vector) in whole.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i) for i, (_, v) in whole.items() if i != a)
        same = [(-s, i) for s, i in scores if whole[i][0] == label][:positives]
        for top, p in same:
            near = [(-s, i) for s, i in scores if whole[i][0] != label and Fraction(least, 100) * top <= -s <= top]
            out |= {(a, p, k, i, top, s) for k, (s, i) in enumerate(near[:negatives], 1)}
    return out


def made_up(n, seed=5):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = draw.randrange(4)
        # Coarse values give many equal scores.
        rows.append((i * 3, [round(x + draw.gauss(0, 0.7), 1) for x in centres[label if draw.random() < 0.7 else 0]], label, 0.5, "x"))
    return rows


@pytest.mark.parametrize("anchors,rows", [(1 << 16, 1 << 20), (9, 40)])
def test_equals_plain_search(spark, monkeypatch, anchors, rows):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    monkeypatch.setattr(hard_negatives, "AT_ONCE", 100)
    table = made_up(300)
    table += table[:20] + [(0, [9.0] * 6, 3, None, None), (2, [1.0], 1, None, None), (4, [], 1, None, None), (5, [0.0] * 6, 2, None, None)]
    table += [(None, [1.0] * 6, 1, None, None), (7, None, 1, None, None), (8, [1.0] * 6, None, None, None)]
    table += [(10, [1.0, None, 1.0], 1, None, None), (11, [math.nan] * 6, 1, None, None), (13, [math.inf] * 6, 1, None, None)]
    found = mine_hard_negatives(spark.createDataFrame(table, VECTORS).repartition(4), F.col("vec_id") % 5 == 0).collect()
    want = plain_search(table, lambda i: i % 5 == 0)
    assert len(found) == len(want) > 300
    assert {tuple(r) for r in found} == want


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame(made_up(30), VECTORS)
    assert mine_hard_negatives(table, F.lit(False)).collect() == []
    assert mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []
    lonely = spark.createDataFrame([(1, [1.0], 1, None, None), (2, [1.0], 2, None, None)], VECTORS)
    assert mine_hard_negatives(lonely, F.lit(True)).collect() == []


def test_components_too_large_for_exact_scores(spark):
    table = spark.createDataFrame([(i, [1e9, 1.0], 1, None, None) for i in range(3)], VECTORS)
    with pytest.raises(Exception, match="too large"):
        mine_hard_negatives(table, F.lit(True)).collect()
