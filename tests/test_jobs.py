"""Rebuild jobs write exactly the lazy tables, and a rerun leaves the same rows."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from marketlens.functions.keys import surrogate_key
from marketlens.operators import quality, star
from marketlens.operators.staging import stage_listings
from marketlens.plans import star_jobs
from marketlens.sources.sinks import publish_table
from marketlens.sources.tables import Tables


def test_published_layers_are_read_by_name(spark, data_dir, scratch):
    raw = Tables(spark, os.path.join(data_dir, "odd")).listing_raw()
    first = rows(star_jobs.publish_layers(spark, raw, f"{scratch}/first").withColumn("column_names", F.concat_ws(",", "column_names")))
    found = {(r[0], r[1]): r for r in first}
    assert len(found) == 16 and [k for k, r in found.items() if r[2] == "VIEW"] == [("staging", "stg_listings")]
    frames = star_jobs.star_frames(stage_listings(raw))
    for name in star_jobs.STAR_TABLES:
        table = spark.sql(f"SELECT * FROM core.{name}")
        assert table.columns == frames[name].columns and table.count() == found["core", name][4] > 0
    assert rows(spark.table("core.fact_item_listing")) == rows(frames["fact_item_listing"])
    assert spark.table("staging.stg_listings").count() == raw.count()

    # A later run gives the names to its own tables.
    again = star_jobs.publish_layers(spark, raw.limit(0), f"{scratch}/second").collect()
    assert len(again) == 16 and all(r["row_count"] == 0 for r in again)
    assert spark.read.parquet(f"{scratch}/first/fact_item_listing").count() == raw.count()


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_rebuilds_match_lazy_frames_and_are_idempotent(spark, data_dir, scratch):
    raw = Tables(spark, os.path.join(data_dir, "sf0.001")).listing_raw()
    star_root = os.path.join(scratch, "star")
    star_jobs.rebuild_star_schema(spark, raw, star_root)
    assert spark.catalog.tableExists(star_jobs.STAGING_VIEW)
    lazy = star_jobs.star_frames(stage_listings(raw))
    written = star_jobs.read_tables(spark, star_root, star_jobs.STAR_TABLES)
    first = {name: rows(df) for name, df in written.items()}
    for name in star_jobs.STAR_TABLES:
        assert first[name] == rows(lazy[name].select(*written[name].columns)), name

    star_jobs.rebuild_star_schema(spark, raw, star_root)
    again = star_jobs.read_tables(spark, star_root, star_jobs.STAR_TABLES)
    assert {name: rows(df) for name, df in again.items()} == first

    mart_root = os.path.join(scratch, "marts")
    perf = star_jobs.rebuild_marts(spark, star_root, mart_root)
    lazy_marts = star_jobs.mart_frames(lazy)
    assert rows(perf) == rows(lazy_marts["mart_item_performance"])
    index = star_jobs.read_tables(spark, mart_root, ["mart_condition_price_index"])["mart_condition_price_index"]
    assert index.count() == lazy_marts["mart_condition_price_index"].count()


def test_tables_are_rebuilt_from_sound_unique_listings(spark, data_dir, scratch):
    raw = Tables(spark, os.path.join(data_dir, "odd")).listing_raw()
    tables = star_jobs.rebuild_sound(spark, raw, scratch)
    stored = star_jobs.read_tables(spark, scratch, [star_jobs.SOUND, star_jobs.QUARANTINE])
    kept, refused = stored[star_jobs.SOUND], stored[star_jobs.QUARANTINE]
    narrow = ["item_id", "load_timestamp", "price_value"]
    assert kept.columns == raw.columns and not refused.isEmpty()
    assert rows(kept.select(narrow).union(refused.select(narrow))) == rows(raw.select(narrow))
    assert kept.filter("price_value is null or price_value < 0 or price_currency not in ('USD', 'EUR', 'GBP', 'JPY')").isEmpty()
    for name in ("fact_item_listing", "mart_item_performance"):
        assert 0 < tables[name].count() == tables[name].select("item_listing_sk").distinct().count() == kept.count()
    assert star_jobs.rebuild_sound(spark, raw.limit(0), f"{scratch}/none")["fact_item_listing"].isEmpty()


def test_stored_keys_take_little_more_room_than_their_bits(spark, scratch):
    publish_table(spark.range(40000).repartition(1).select(surrogate_key("id").alias("sk")), f"{scratch}/keys")
    stored = sum(os.path.getsize(f"{scratch}/keys/{f}") for f in os.listdir(f"{scratch}/keys") if f.endswith(".parquet"))
    assert 16 * 40000 < stored < 20 * 40000


def test_images_of_a_listing_are_stored_side_by_side(spark):
    images = "array(named_struct('imageUrl', concat('u', id)), named_struct('imageUrl', concat('w', id)), null)"
    stg = spark.range(3000).selectExpr("cast(id % 1000 as string) item_id", f"{images} thumbnail_images", f"{images} additional_images")
    keys = [r[0] for r in star.bridge_item_image(stg).collect()]
    changes = sum(a != b for a, b in zip(keys, keys[1:]))
    assert len(keys) == 1000 * (3 * 2 * 2 + 2) and changes == 999


def test_checks_of_one_column_shuffle_its_keys_once(spark, scratch):
    spark.range(5000).selectExpr("if(id = 0, null, id % 5) k").write.parquet(f"{scratch}/child")
    spark.range(4).selectExpr("nullif(id, 3) k").write.parquet(f"{scratch}/parent")
    tables = star_jobs.read_tables(spark, scratch, ["child", "parent"])
    orphans = quality.Check("child", ("k",), "relationships", ("parent", "k"))
    report = quality.quality_report(tables, [orphans, quality.Check("child", ("k",), "unique"), quality.Check("parent", ("k",), "unique")])
    assert [r["failures"] for r in report.collect()] == [2000, 5, 0]
    assert report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("ReusedExchange") == 2
