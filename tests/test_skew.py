"""Ordered lookups with one seller holding a third of all rows (made-up sellers)."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from marketlens.operators import components
from marketlens.operators.topk import top_k_per_group
from tests.test_reports import union_find_groups

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def observations(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    # One hot seller spread over ~200 hours, plus many small sellers.
    for i in range(6000):
        rows.append(("hot", BASE + dt.timedelta(seconds=i * 120 + rng.randint(0, 59)), rng.randint(0, 1000)))
    for s in range(400):
        for j in range(rng.randint(1, 30)):
            rows.append((f"s{s}", BASE + dt.timedelta(seconds=rng.randint(0, 720_000)), rng.randint(0, 1000)))
    df = spark.createDataFrame(rows, "seller string, ts timestamp, score int").dropDuplicates(["seller", "ts"])
    return df


def test_salted_top_k_on_a_hot_category(spark):
    rng = random.Random(11)
    # One category with 5,000 made-up sellers and many tied counts, plus small ones.
    rows = [("hot", f"seller{i:05d}", rng.randint(1, 40)) for i in range(5000)]
    rows += [(f"c{j}", f"seller{i:05d}", rng.randint(1, 40)) for j in range(20) for i in range(8)]
    df = spark.createDataFrame(rows, "category string, seller string, listings long")
    got = top_k_per_group(
        df, ["category"], [F.col("listings").desc(), F.col("seller").asc()], 5, rank_col="r", salt_col="seller"
    )
    have = sorted((r["category"], r["r"], r["seller"]) for r in got.collect())
    pdf = pd.DataFrame(rows, columns=["category", "seller", "listings"]).sort_values(
        ["category", "listings", "seller"], ascending=[True, False, True]
    )
    pdf["r"] = pdf.groupby("category").cumcount() + 1
    want = sorted((r.category, r.r, r.seller) for r in pdf[pdf.r <= 5].itertuples())
    assert have == want


def test_components_with_a_stock_photo_on_thousands_of_listings(spark):
    # Made-up edges: one stock photo on 3,000 listings, chains linking some of them
    # to others, and separate pairs.
    edges = [(f"i{n:05d}", "stock") for n in range(3000)]
    edges += [(f"j{n:05d}", f"u{n}") for n in range(500)] + [(f"j{n + 1:05d}", f"u{n}") for n in range(499)]
    edges += [("j00000", "link"), ("i02999", "link")]
    edges += [(f"p{n}a", f"pair{n}") for n in range(100)] + [(f"p{n}b", f"pair{n}") for n in range(100)]
    df = spark.createDataFrame(edges, "item string, url string")
    got = {r["item"]: r["label"] for r in components.min_label_components(df, "item", "url").collect()}
    expected = {item: gid for item, (gid, _) in union_find_groups(edges).items()}
    assert got == expected
    assert len({got[f"i{n:05d}"] for n in range(3000)} | {got[f"j{n:05d}"] for n in range(500)}) == 1


def test_components_are_found_without_sending_the_graph_through_the_driver(spark):
    # A chain of 2,000 made-up listings in mixed order: any broadcast of ids or URLs would fail here.
    items = [f"i{n * 7919 % 2000:04d}" for n in range(2000)]
    edges = [(item, f"u{n + k}") for n, item in enumerate(items) for k in (0, 1)]
    df = spark.createDataFrame(edges, "item string, url string")
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1k")
    try:
        got = {r["item"]: r["label"] for r in components.min_label_components(df, "item", "url").collect()}
    finally:
        spark.conf.unset(limit)
    assert got == {item: "i0000" for item in items}
