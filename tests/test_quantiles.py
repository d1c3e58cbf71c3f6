"""Rank-based exact quantiles against numpy's linear interpolation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlens.operators.quantiles import grouped_quantiles, value_bucket

QS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def test_buckets_preserve_order(spark):
    values = sorted([-1e9, -5.5, -1.0, -1e-310, 0.0, 1e-310, 0.001, 1.0, 1.01, 2.0, 3.5, 1e9])
    df = spark.createDataFrame([(v,) for v in values], "v double")
    buckets = [r[0] for r in df.select(value_bucket(df["v"])).collect()]
    assert buckets == sorted(buckets)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_numpy(spark, seed):
    rng = random.Random(seed)
    rows = []
    for g in ["a", "b", None, "big"]:
        n = 2000 if g == "big" else rng.randint(1, 40)
        for _ in range(n):
            # Prices with many ties, a few negatives and zeros, one NULL now and then.
            v = rng.choice([round(rng.uniform(-5, 500), 2), 0.0, 19.99, None])
            rows.append((g, v, rng.randint(1, 3)))
    df = spark.createDataFrame(rows, "g string, v double, w int")
    names = [f"q{i}" for i in range(len(QS))]
    got = {r["g"]: [r[n] for n in names] for r in grouped_quantiles(df, ["g"], "v", QS, names).collect()}
    weighted = {r["g"]: [r[n] for n in names] for r in grouped_quantiles(df, ["g"], "v", QS, names, weight="w").collect()}
    for g in {r[0] for r in rows}:
        xs = [v for gg, v, _ in rows if gg == g and v is not None]
        ws = [v for gg, v, w in rows if gg == g and v is not None for _ in range(w)]
        if not xs:
            assert g not in got
            continue
        assert got[g] == pytest.approx(list(np.quantile(xs, QS, method="linear")), rel=1e-12, abs=1e-9)
        assert weighted[g] == pytest.approx(list(np.quantile(ws, QS, method="linear")), rel=1e-12, abs=1e-9)


def test_hot_group_is_ranked_in_small_buckets(spark):
    rng = random.Random(3)
    # One category with 60k made-up prices in cents, and a few small ones.
    rows = [("hot", round(rng.lognormvariate(4, 1), 2)) for _ in range(60_000)]
    rows += [(f"c{i}", round(rng.uniform(1, 100), 2)) for i in range(50) for _ in range(5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["p25"], r["p50"], r["p75"]) for r in grouped_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).collect()}
    hot = [v for g, v in rows if g == "hot"]
    assert got["hot"] == pytest.approx(tuple(np.quantile(hot, [0.25, 0.5, 0.75], method="linear")), rel=1e-12)
    widest = (
        df.filter("g = 'hot'")
        .select("v", value_bucket(df["v"]).alias("b"))
        .distinct()
        .groupBy("b")
        .count()
        .agg({"count": "max"})
        .first()[0]
    )
    distinct = df.filter("g = 'hot'").select("v").distinct().count()
    # No bucket holds more than a small fraction of the hot group's distinct values.
    assert widest < distinct / 20
