"""Seller history: one-pass history, snapshot steps, folding and as-of lookups."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import history
from marketlens.operators.staging import stage_listings
from marketlens.sources.tables import Tables

UTC = dt.timezone.utc


def ts(day, hour=6, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second, tzinfo=UTC)


def raw_rows(spark, rows):
    """Raw rows from (item, seller, score, pct, created, loaded, batch) tuples (made up)."""
    full = []
    for item, seller, score, pct, created, loaded, batch in rows:
        r = {c: None for c in schemas.RAW_COLUMNS}
        for c in ("leaf_category_ids", "categories", "thumbnail_images", "shipping_options", "buying_options", "additional_images"):
            r[c] = "[]"
        r.update(
            item_id=item, seller_username=seller, seller_feedback_score=score, seller_feedback_percentage=pct,
            item_creation_date=created, load_timestamp=loaded, batch_id=batch,
        )
        full.append(r)
    return spark.createDataFrame(full, schemas.RAW)


# Repeats at one load time (tie broken by creation then item id), a seller in one
# load only, an anonymous row, and a backfilled batch holding an older load time.
ROWS = [
    ("a", "s1", 10, 99.0, ts(1, 1), ts(2), "2024-01-02"),
    ("c", "s1", 11, 98.0, ts(1, 3), ts(2), "2024-01-02"),
    ("b", "s1", 12, 97.0, ts(1, 3), ts(2), "2024-01-02"),
    ("d", "s1", 13, 97.5, ts(3, 1), ts(4), "2024-01-04"),
    ("e", "s2", 5, 90.0, ts(3, 1), ts(4, 6, 0, 1), "2024-01-04"),
    ("f", None, None, None, ts(3, 2), ts(4), "2024-01-04"),
    ("g", "s1", 9, 96.0, ts(2, 1), ts(3), "2024-01-05"),
    ("h", "s2", 6, 91.0, ts(5, 1), ts(6), "2024-01-06"),
    ("i", "s1", 14, 95.0, ts(5, 2), ts(6, 6, 0, 2), "2024-01-06"),
]


def as_set(df):
    return sorted(tuple(r) for r in df.select(*schemas.HISTORY_COLUMNS).collect())


def test_history_laws(spark):
    stg = stage_listings(raw_rows(spark, ROWS))
    hist = history.seller_history(stg).collect()
    s1 = sorted((r for r in hist if r["seller_username_cleaned"] == "s1"), key=lambda r: r["valid_from"])
    # c wins the tie at the first load: greatest (creation, item id) is (ts(1,3), 'c').
    assert [r["seller_feedback_score"] for r in s1] == [11, 9, 13, 14]
    for prev, nxt in zip(s1, s1[1:]):
        assert prev["valid_to"] == nxt["valid_from"]
    opened = {}
    for r in hist:
        opened[r["seller_username_cleaned"]] = opened.get(r["seller_username_cleaned"], 0) + (r["valid_to"] is None)
    assert opened == {"s1": 1, "s2": 1}


def test_folding_equals_literal_fold(spark):
    stg = stage_listings(raw_rows(spark, ROWS), keep_batch_id=True)
    folded = spark.createDataFrame([], schemas.SELLER_HISTORY)
    for b in sorted(r["batch_id"] for r in stg.select("batch_id").distinct().collect()):
        obs = history.seller_observations(stg.filter(F.col("batch_id") == b))
        folded = spark.createDataFrame(history.scd2_apply(folded, obs).collect(), schemas.SELLER_HISTORY)
    assert as_set(history.seller_history_by_folding(stg)) == as_set(folded)
    # The backfilled batch's older observation is ignored by folding only.
    assert len(as_set(history.seller_history(stg))) == len(as_set(folded)) + 1


def test_scd2_step_is_idempotent_and_keeps_unobserved(spark):
    stg = stage_listings(raw_rows(spark, ROWS))
    snap = spark.createDataFrame(
        [("s1", 1, 90.0, ts(1), ts(1), None), ("s1", 1, 90.0, ts(1), ts(1), None), ("s9", 3, 80.0, ts(1), ts(1), None)],
        schemas.SELLER_HISTORY,
    )
    once = spark.createDataFrame(history.snapshot_sellers(snap, stg).collect(), schemas.SELLER_HISTORY)
    twice = history.snapshot_sellers(once, stg)
    assert as_set(once) == as_set(twice)
    rows = once.collect()
    assert sum(1 for r in rows if r["seller_username_cleaned"] == "s9") == 1
    s1_old = [r for r in rows if r["seller_username_cleaned"] == "s1" and r["valid_from"].day == 1]
    assert len(s1_old) == 2 and all(r["valid_to"].day == 2 for r in s1_old)


def test_open_version_check_on_snapshot(spark, data_dir):
    snap = Tables(spark, os.path.join(data_dir, "sf0.001")).seller_snapshot()
    bad = history.check_seller_open_versions(snap).collect()
    for r in bad:
        assert r["open_versions"] > 1
