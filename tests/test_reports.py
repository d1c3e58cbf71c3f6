"""Queries without an exact SQL statement: checked by brute force, bounds and held-out error."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import components, listings, sketches
from marketlens.operators.staging import stage_listings
from marketlens.plans import models, queries
from marketlens.sources.tables import Tables


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _stg(spark, root):
    return stage_listings(Tables(spark, root).listing_raw())


def union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_url = defaultdict(list)
    for item, url in edges:
        find(item)
        by_url[url].append(item)
    for items in by_url.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            gid = min(m.encode() for m in members).decode()
            for m in members:
                out[m] = (gid, len(members))
    return out


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_image_groups_match_union_find(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    stg = _stg(spark, root)
    edges = []
    for r in stg.select("item_id", "thumbnail_images", "additional_images").collect():
        for arr in (r["thumbnail_images"] or [], r["additional_images"] or []):
            for img in arr:
                if img is not None and img["imageUrl"] is not None:
                    edges.append((r["item_id"], img["imageUrl"]))
    expected = union_find_groups(edges)
    got = {r["item_id"]: (r["group_id"], r["group_size"]) for r in components.shared_image_listing_groups(stg).collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    # A chain a-b-c-d-e through shared URLs, plus a separate pair and a singleton.
    edges = [("e", "u4"), ("d", "u4"), ("d", "u3"), ("c", "u3"), ("c", "u2"), ("b", "u2"), ("b", "u1"),
             ("a", "u1"), ("x", "v"), ("y", "v"), ("z", "w")]
    df = spark.createDataFrame(edges, "item string, url string")
    got = {r["item"]: r["label"] for r in components.min_label_components(df, "item", "url").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "z": "z"}


def test_sketches_within_bounds(spark, small):
    stg = _stg(spark, small)
    rows = stg.select("category_id", "seller_username", "price_currency", "price_value", "load_timestamp").collect()

    exact = defaultdict(set)
    for r in rows:
        if r["seller_username"] is not None:
            exact[(r["category_id"], r["load_timestamp"].strftime("%Y-%m"))].add(r["seller_username"])
    for r in sketches.approx_distinct_sellers(stg).collect():
        e = len(exact[(r["category_id"], r["month"].strftime("%Y-%m"))])
        assert abs(r["sellers_estimate"] - e) <= 0.1 * e + 1

    prices = defaultdict(list)
    for r in rows:
        if r["price_value"] is not None:
            prices[r["price_currency"]].append(r["price_value"])
    for r in sketches.approx_price_quantiles(stg).collect():
        xs = sorted(prices[r["price_currency"]])
        n = len(xs)
        assert r["n"] == n
        assert list(r["deciles"]) == sorted(r["deciles"])
        for i, v in enumerate(r["deciles"]):
            q = (i + 1) / 10
            ranks = [k + 1 for k, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.005 * n + 1

    named = [r["seller_username"] for r in rows if r["seller_username"] is not None]
    counts = Counter(named)
    n = len(named)
    got = {r["seller_username"]: r["estimated_rows"] for r in sketches.approx_top_sellers(stg).collect()}
    for s, c in counts.items():
        if c >= 0.011 * n:
            assert s in got
        if c < 0.009 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * n


def test_approx_bands_within_rank_bound(spark, small):
    fact = queries.fact_item_listing(spark, small)
    prices = defaultdict(list)
    for r in fact.select("category_sk", "price_value").collect():
        if r["price_value"] is not None:
            prices[r["category_sk"]].append(r["price_value"])
    for r in queries.mart_category_price_bands(spark, small).collect():
        xs = sorted(prices[r["category_sk"]])
        if not xs:
            assert r["price_median"] is None
            continue
        n = len(xs)
        assert r["price_p25"] <= r["price_median"] <= r["price_p75"]
        for q, v in ((0.25, r["price_p25"]), (0.5, r["price_median"]), (0.75, r["price_p75"])):
            ranks = [k + 1 for k, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_state_upsert_in_two_steps_equals_one(spark, small, scratch):
    raw = Tables(spark, small).listing_raw()
    one = os.path.join(scratch, "one")
    two = os.path.join(scratch, "two")
    queries.upsert_listing_state(spark, raw, one)
    queries.upsert_listing_state(spark, raw.filter(F.col("batch_id") < "2024-09-01"), two)
    before = {r["item_id"]: tuple(r) for r in spark.read.parquet(two).select(*listings.STATE_COLUMNS).collect()}
    later = raw.filter(F.col("batch_id") >= "2024-09-01")
    queries.upsert_listing_state(spark, later, two)
    a = sorted(tuple(r) for r in spark.read.parquet(one).select(*listings.STATE_COLUMNS).collect())
    b_rows = spark.read.parquet(two).select(*listings.STATE_COLUMNS).collect()
    assert a == sorted(tuple(r) for r in b_rows)
    touched = {r["item_id"] for r in later.select("item_id").collect()}
    for r in b_rows:
        if r["item_id"] not in touched:
            assert tuple(r) == before[r["item_id"]]


def test_price_model_beats_group_median_baseline(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = models.listing_price_model(spark, root)
    rows = scored.collect()
    assert rows and all(r["predicted_price"] > 0 for r in rows)
    model_err = sorted(abs(math.log(r["predicted_price"] / r["price_value"])) for r in rows)

    stg = stage_listings(Tables(spark, root).listing_raw(), keep_batch_id=True).filter("price_value > 0")
    train = stg.filter(F.col("batch_id") < models.TRAIN_BEFORE)
    test = stg.filter(F.col("batch_id") >= models.TRAIN_BEFORE)
    keys = ["category_id", "condition_id", "price_currency"]
    g = {tuple(r[k] for k in keys): r["m"] for r in train.groupBy(*keys).agg(F.median("price_value").alias("m")).collect()}
    c = {r["price_currency"]: r["m"] for r in train.groupBy("price_currency").agg(F.median("price_value").alias("m")).collect()}
    overall = train.agg(F.median("price_value")).first()[0]
    base = []
    for r in test.select(*keys, "price_value").collect():
        k = tuple(r[x] for x in keys)
        m = g.get(k) or c.get(r["price_currency"]) or overall
        base.append(abs(math.log(m / r["price_value"])))
    base.sort()
    assert len(base) == len(model_err)
    def med(xs):
        return (xs[(len(xs) - 1) // 2] + xs[len(xs) // 2]) / 2

    assert med(model_err) <= 0.9 * med(base)


def test_raw_schema_round_trip(spark, scratch, small):
    raw = Tables(spark, small).listing_raw()
    path = os.path.join(scratch, "raw")
    raw.write.partitionBy("batch_id").parquet(path)
    back = spark.read.schema(schemas.RAW).parquet(path).select(*schemas.RAW_COLUMNS)
    assert back.schema == raw.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.collect()))


def test_listing_lifetime_spans_all_loads(spark):
    """Days run from the first to the last load of either table; the greatest category counts."""
    from marketlens.operators.listings import listing_lifetime

    def times(rows, columns):
        return spark.createDataFrame(rows, columns).selectExpr("*", "cast(at as timestamp) as load_timestamp").drop("at")

    raw = times(
        [("a", '["1"]', "2025-01-01 23:00:00"), ("a", '["2"]', "2025-01-03 01:00:00"), ("b", '["2"]', "2025-01-05 00:00:00")],
        "item_id string, leaf_category_ids string, at string",
    )
    seen = times([("a", "2025-01-11 05:00:00"), ("c", "2025-01-01 00:00:00")], "item_id string, at string")
    got = {r[0]: tuple(r)[1:] for r in listing_lifetime(raw, seen).collect()}
    assert got == {"2": (2, 1, 5.0, 5.0, 10), None: (1, 1, 0.0, 0.0, 0)}
