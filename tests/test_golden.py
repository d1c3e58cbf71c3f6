"""End-to-end results on two small landed batches whose answers are known."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.keys import surrogate_keys
from marketlens.operators import history, marts, quality
from marketlens.operators.staging import stage_listings
from marketlens.plans import star_jobs
from marketlens.plans.ingest_jobs import ingest_pages
from marketlens.sources.sinks import append_raw
from marketlens.sources.tables import read_landed_json, scan_raw
from marketlens.streaming.landing import run_landing_ingest
from marketlens.streaming.refresh import daily_refresh
from marketlens.streaming.state import CategoryCounts
from tests.golden import BATCH_1, BATCH_2, LOAD_1, LOAD_2, land


def _ingest(spark, root, name, items, landed, base=None):
    landing = os.path.join(root, "landing_" + name)
    land(landing, name + ".json", items, landed)
    pages = read_landed_json(spark, landing)
    empty = spark.createDataFrame([], schemas.RAW)
    target = os.path.join(root, "raw")
    ingest_pages(spark, pages, base if base is not None else empty, target)
    return scan_raw(spark, target)


@pytest.fixture()
def batch1(spark, scratch):
    raw = _ingest(spark, scratch, "b1", BATCH_1, LOAD_1)
    stg = stage_listings(raw)
    tables = star_jobs.star_frames(stg)
    tables.update(star_jobs.mart_frames(tables, exact_bands=True))
    return raw, stg, tables


def test_batch1_row_counts(batch1):
    raw, stg, t = batch1
    assert raw.count() == 5  # X has no creation date
    counts = {name: df.count() for name, df in t.items()}
    assert counts["fact_item_listing"] == 5
    assert counts["dim_category"] == 2
    assert counts["dim_condition"] == 4
    assert counts["dim_date"] == 8
    assert counts["dim_buying_option"] == 3
    assert counts["bridge_item_buying_option"] == 5
    assert counts["dim_shipping_option"] == 5
    assert counts["bridge_item_shipping_option"] == 5
    assert counts["dim_image"] == 6
    assert counts["bridge_item_image"] == 7
    assert counts["dim_seller"] == 3
    assert t["dim_category"].filter(F.col("category_id").isNull()).count() == 1
    assert t["dim_date"].filter(F.col("date").isNull()).count() == 1


def test_item_performance(batch1):
    _, _, t = batch1
    fact = t["fact_item_listing"].select("item_listing_sk", "item_id")
    got = {
        r["item_id"]: (r["shipping_cost"], r["image_count"], r["listing_quality_score"])
        for r in t["mart_item_performance"].join(fact, "item_listing_sk").collect()
    }
    assert got == {
        "A": (5.0, 3, 6),
        "B": (5.01, 2, 0),
        "C": (None, 0, 1),
        "D": (0.0, 1, 3),
        "E": (None, 0, 1),
    }


def test_price_bands_and_condition_index(batch1):
    _, stg, t = batch1
    bands = {r["category_sk"]: r for r in t["mart_category_price_bands"].collect()}
    cat = stg.select("category_id").distinct()
    assert cat.count() == 2
    b177 = [r for r in bands.values() if r["price_p25"] == 175.0][0]
    assert (b177["price_median"], b177["price_p75"], b177["avg_price"]) == (250.0, 325.0, 250.0)
    assert b177["price_stddev"] == pytest.approx(129.099445)
    bnull = [r for r in bands.values() if r["price_p25"] == 500.0][0]
    assert bnull["price_stddev"] is None

    approx = marts.mart_category_price_bands(t["fact_item_listing"]).collect()
    a177 = [r for r in approx if r["avg_price"] == 250.0][0]
    assert (a177["price_p25"], a177["price_median"], a177["price_p75"]) == (100.0, 200.0, 300.0)

    dims = t["dim_condition"].select("condition_sk", "condition_id")
    idx = {r["condition_id"]: r for r in t["mart_condition_price_index"].join(dims, "condition_sk").collect()}
    assert idx["1000"]["item_count"] == 2
    assert idx["1000"]["stddev_price"] == pytest.approx(212.132034)
    assert idx["1000"]["normalized_price_score"] == pytest.approx(-0.316228, abs=1e-6)
    assert idx["1500"]["normalized_price_score"] == pytest.approx(0.0, abs=1e-12)
    assert idx["3000"]["normalized_price_score"] == pytest.approx(-0.632456, abs=1e-6)
    assert idx[None]["normalized_price_score"] == pytest.approx(1.264911, abs=1e-6)


def test_quality_report_flags_two_checks(batch1):
    raw, stg, t = batch1
    tables = dict(t)
    tables.update(
        {"listing_raw": raw, "staging": stg, "snap_seller": history.seller_history(stg)}
    )
    report = quality.quality_report(tables).collect()
    assert len(report) == 54
    failing = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in report if r["failures"]}
    assert failing == {
        ("fact_item_listing", "price_currency", "valid_price_currency"): 1,
        ("dim_shipping_option", "shipping_currency", "not_null"): 1,
    }


def test_second_batch_mark_and_seller_history(spark, scratch):
    _ingest(spark, scratch, "b1", BATCH_1, LOAD_1)
    raw = _ingest(spark, scratch, "b2", BATCH_2, LOAD_2)
    second = raw.filter(F.col("batch_id") == "2025-07-16").select("item_id").collect()
    assert sorted(r["item_id"] for r in second) == ["G", "H"]  # A is older, F equals the mark

    hist = history.seller_history(stage_listings(raw))
    got = sorted(
        (r["seller_username_cleaned"], r["seller_feedback_score"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
        for r in hist.collect()
    )
    assert got == [("s1", 11, 15, 16), ("s1", 12, 16, None), ("s2", 5, 15, 16), ("s2", 5, 16, None), ("s3", 1, 15, None)]


def test_planted_bad_shipping_json(spark, scratch):
    raw = _ingest(spark, scratch, "b1", BATCH_1, LOAD_1)
    broken = raw.withColumn(
        "shipping_options", F.when(F.col("item_id") == "A", F.lit("[oops")).otherwise(F.col("shipping_options"))
    )
    stg = stage_listings(broken)
    assert stg.filter("item_id = 'A'").first()["shipping_options"] is None
    t = star_jobs.star_frames(stg)
    perf = star_jobs.mart_frames(t)["mart_item_performance"]
    a_key = t["fact_item_listing"].filter("item_id = 'A'").first()["item_listing_sk"]
    assert perf.filter(F.col("item_listing_sk") == a_key).first()["listing_quality_score"] == 5


def test_planted_negative_price_and_equal_prices(spark, scratch):
    raw = _ingest(spark, scratch, "b1", BATCH_1, LOAD_1)
    neg = raw.withColumn("price_value", F.when(F.col("item_id") == "B", F.lit(-1.0)).otherwise(F.col("price_value")))
    t = star_jobs.star_frames(stage_listings(neg))
    perf = star_jobs.mart_frames(t)["mart_item_performance"]
    assert [r["price_value"] for r in quality.check_non_negative(perf, "price_value").collect()] == [-1.0]

    flat = raw.withColumn("price_value", F.lit(10.0))
    idx = marts.mart_condition_price_index(star_jobs.star_frames(stage_listings(flat))["fact_item_listing"])
    assert all(r["normalized_price_score"] is None for r in idx.collect())


def test_empty_page_gives_no_rows(spark, scratch):
    raw = _ingest(spark, scratch, "empty", None, LOAD_1)
    assert raw.count() == 0


def test_json_landing_stream_and_daily_refresh(spark, scratch):
    landing = os.path.join(scratch, "landing")
    empty_raw = spark.createDataFrame([], schemas.RAW)
    empty_snapshot = spark.createDataFrame([], schemas.SELLER_HISTORY)
    work = os.path.join(scratch, "work")
    os.makedirs(landing)  # before any page has landed
    assert daily_refresh(spark, landing, empty_raw, empty_snapshot, work, fmt="json").count() == 0
    land(landing, "day1.json", BATCH_1, LOAD_1)
    first = daily_refresh(spark, landing, empty_raw, empty_snapshot, work, max_files_per_trigger=1, fmt="json")
    assert first.count() == 5
    land(landing, "day2.json", BATCH_2, LOAD_2)
    grown = daily_refresh(spark, landing, empty_raw, empty_snapshot, work, max_files_per_trigger=1, fmt="json")
    by_batch = sorted((r["batch_id"], r["item_id"]) for r in grown.select("batch_id", "item_id").collect())
    assert [i for b, i in by_batch if b == "2025-07-16"] == ["G", "H"]
    assert len(by_batch) == 7
    sellers = spark.read.parquet(os.path.join(work, "star", "dim_seller"))
    assert sorted((r["seller_username"], r["seller_feedback_score"]) for r in sellers.collect()) == [
        ("s1", 12), ("s2", 5), ("s3", 1)
    ]
    perf = spark.read.parquet(os.path.join(work, "marts", "mart_item_performance"))
    assert perf.count() == 7


def test_append_raw_is_idempotent_per_batch(spark, scratch):
    raw = _ingest(spark, scratch, "b1", BATCH_1, LOAD_1)
    table = os.path.join(scratch, "copy")
    append_raw(raw, table)
    append_raw(raw, table)
    assert scan_raw(spark, table).count() == raw.count()
    keyed = surrogate_keys(raw, {"item_listing_sk": ["item_id"], "pair_sk": ["item_id", "batch_id"]})
    assert keyed.select("item_listing_sk").distinct().count() == raw.select("item_id").distinct().count()
    assert keyed.filter(F.col("pair_sk").isNull()).count() == 0


def test_a_day_split_across_stream_runs_is_ingested_as_one_run(spark, scratch):
    landing = os.path.join(scratch, "landing")
    target = os.path.join(scratch, "raw")
    ckpt = os.path.join(scratch, "ckpt")
    state_root = os.path.join(scratch, "state")
    empty_raw = spark.createDataFrame([], schemas.RAW)
    counts = CategoryCounts()
    # The first day's pages land in two parts, read by two separate runs.
    land(landing, "day1a.json", BATCH_1[:3], LOAD_1)
    run_landing_ingest(spark, landing, empty_raw, target, ckpt, state_root, [counts], fmt="json")
    land(landing, "day1b.json", BATCH_1[3:], LOAD_1)
    run_landing_ingest(spark, landing, empty_raw, target, ckpt, state_root, [counts], fmt="json")
    land(landing, "day2.json", BATCH_2, LOAD_2)
    run_landing_ingest(spark, landing, empty_raw, target, ckpt, state_root, [counts], fmt="json")
    got = sorted((r["batch_id"], r["item_id"]) for r in scan_raw(spark, target).collect())
    assert got == [("2025-07-15", i) for i in "ABCDE"] + [("2025-07-16", "G"), ("2025-07-16", "H")]
    totals = {r["category_id"]: (r["listings"], r["distinct_items"]) for r in counts.result(spark, state_root).collect()}
    assert totals == {"177": (4, 4), None: (3, 3)}
