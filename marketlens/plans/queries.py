"""Named queries: each reads the tables of one folder and returns a DataFrame.

Every function takes ``(spark, root)`` where ``root`` holds ``listing_raw.parquet``,
``search_pages.parquet`` and ``seller_snapshot.parquet``. Pure queries are lazy; jobs
that must write (rebuilds, ingest, snapshots, reports) write under a fresh folder of
the session's shared working folder and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import analytics, components, history, listings, marts, offers, outcomes, price_history, quality, sketches, star
from marketlens.operators.staging import stage_listings
from marketlens.plans import star_jobs
from marketlens.session import ensure_utc, run_folder, shared_root
from marketlens.sources.sinks import publish_table, read_back, write_partitions
from marketlens.sources.tables import Tables, read_if_present


def _tables(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def _stg(spark: SparkSession, root: str, keep_batch_id: bool = False) -> DataFrame:
    return stage_listings(_tables(spark, root).listing_raw(), keep_batch_id=keep_batch_id)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_item_listing(_stg(spark, root))


# Staging, star schema -------------------------------------------------------------


def stage_listings_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw listings with JSON arrays parsed back and anonymous sellers labelled."""
    return _stg(spark, root)


def fact_item_listing(spark: SparkSession, root: str) -> DataFrame:
    """Listing fact: one row per staged row with its own and six dimension keys."""
    return _fact(spark, root)


def dim_condition(spark: SparkSession, root: str) -> DataFrame:
    """Condition dimension keyed on the condition id."""
    return star.dim_condition(_stg(spark, root))


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """Category dimension keyed on the first leaf category id."""
    return star.dim_category(_stg(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of every observed origin, creation and load date."""
    return star.dim_date(_stg(spark, root))


def dim_buying_option(spark: SparkSession, root: str) -> DataFrame:
    """Buying-option dimension."""
    return star.dim_buying_option(_stg(spark, root))


def dim_shipping_option(spark: SparkSession, root: str) -> DataFrame:
    """Shipping-option dimension keyed on all four attributes."""
    return star.dim_shipping_option(_stg(spark, root))


def dim_image(spark: SparkSession, root: str) -> DataFrame:
    """Image dimension of thumbnail and additional-image URLs by role."""
    return star.dim_image(_stg(spark, root))


def bridge_item_buying_option(spark: SparkSession, root: str) -> DataFrame:
    """Listing to buying-option bridge."""
    return star.bridge_item_buying_option(_stg(spark, root))


def bridge_item_shipping_option(spark: SparkSession, root: str) -> DataFrame:
    """Listing to shipping-option bridge."""
    return star.bridge_item_shipping_option(_stg(spark, root))


def bridge_item_image(spark: SparkSession, root: str) -> DataFrame:
    """Listing to image bridge, both roles."""
    return star.bridge_item_image(_stg(spark, root))


# Seller history -------------------------------------------------------------------


def seller_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 seller feedback history built in one pass over every raw load."""
    return history.seller_history(_stg(spark, root))


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension: the open version of each named seller."""
    return history.dim_seller(history.seller_history(_stg(spark, root)))


def scd2_apply(spark: SparkSession, root: str, batch_id: str = "2024-06-03") -> DataFrame:
    """One snapshot step: merge one raw load batch's sellers into the stored history."""
    t = _tables(spark, root)
    batch = stage_listings(t.listing_raw().filter(F.col("batch_id") == F.lit(batch_id)))
    return history.scd2_apply(t.seller_snapshot(), history.seller_observations(batch))


def seller_history_by_folding(spark: SparkSession, root: str) -> DataFrame:
    """Seller history as batch-by-batch snapshot steps from empty would leave it."""
    return history.seller_history_by_folding(_stg(spark, root, keep_batch_id=True))


def snapshot_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Merge every raw load's sellers into the stored history and write the result
    as the new snapshot; returns the written snapshot."""
    t = _tables(spark, root)
    merged = history.snapshot_sellers(t.seller_snapshot(), stage_listings(t.listing_raw()))
    out = os.path.join(run_folder(spark, "snapshot_sellers"), "seller_snapshot")
    publish_table(merged, out)
    return read_back(spark, out)


def check_seller_open_versions(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with more than one open version in the stored snapshot."""
    return history.check_seller_open_versions(_tables(spark, root).seller_snapshot())


def seller_feedback_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: how feedback moved across all versions."""
    return history.seller_feedback_trend(history.seller_history(_stg(spark, root)))


def seller_feedback_at_creation(spark: SparkSession, root: str) -> DataFrame:
    """Each named-seller listing with the seller version in force at its creation."""
    stg = _stg(spark, root)
    return history.seller_feedback_at_creation(stg, history.seller_history(stg))


# Marts ----------------------------------------------------------------------------


def mart_category_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per category: approximate price quartiles, mean and deviation."""
    return marts.mart_category_price_bands(_fact(spark, root))


def mart_category_price_bands_exact(spark: SparkSession, root: str) -> DataFrame:
    """Per category: exact interpolated price quartiles, mean and deviation."""
    return marts.mart_category_price_bands(_fact(spark, root), exact=True)


def mart_condition_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Per condition: count, price range, mean, deviation and z-score of the mean."""
    return marts.mart_condition_price_index(_fact(spark, root))


def mart_item_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: cheapest shipping, image count, condition code and quality score."""
    return marts.mart_item_performance(_stg(spark, root))


def condition_price_index_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Condition price index with each condition's id and label: are new items
    priced higher than used ones?"""
    stg = _stg(spark, root)
    index = marts.mart_condition_price_index(star.fact_item_listing(stg))
    return index.join(star.dim_condition(stg), "condition_sk", "left").select(
        "condition_sk",
        "condition_id",
        "condition",
        "item_count",
        "min_price",
        "max_price",
        "avg_price",
        "stddev_price",
        "normalized_price_score",
    )


# Checks ---------------------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Shipping-option dimension rows with no currency."""
    return quality.check_not_null(star.dim_shipping_option(_stg(spark, root)), "shipping_currency")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Staged listing ids occurring more than once, with their count."""
    return quality.check_unique(_stg(spark, root).select("item_id"), "item_id")


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose seller key has no row in the seller dimension."""
    stg = _stg(spark, root)
    fact = star.fact_item_listing(stg).select("item_id", "seller_sk")
    dim = history.dim_seller(history.seller_history(stg))
    return quality.check_relationship(fact, "seller_sk", dim, "seller_sk")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows priced in a currency outside the accepted four."""
    fact = _fact(spark, root).select("item_id", "price_currency")
    return quality.check_accepted_values(fact, ["price_currency"], quality.ACCEPTED_CURRENCIES)


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Item-performance rows priced below zero."""
    return quality.check_non_negative(mart_item_performance(spark, root), "price_value")


def conflicting_dimension_labels(spark: SparkSession, root: str) -> DataFrame:
    """Condition and category ids that carry more than one label."""
    stg = _stg(spark, root)
    return analytics.conflicting_dimension_labels(star.dim_condition(stg), star.dim_category(stg))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate all 54 checks over every layer built from the raw table.

    Every layer is written once, from staged rows that are parsed once, and the checks
    read them back. The report is written and returned read back.
    """
    raw = _tables(spark, root).listing_raw()
    out = run_folder(spark, "quality_report")
    tables = star_jobs.rebuild_all(spark, raw, out)
    tables["listing_raw"] = raw
    tables["staging"] = tables[star_jobs.STAGED]
    report = quality.quality_report(tables)
    publish_table(report.coalesce(1), os.path.join(out, "quality_report"))
    return read_back(spark, os.path.join(out, "quality_report"))


# Rebuild jobs -----------------------------------------------------------------------


def rebuild_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild staging view, fact, dimensions and bridges; returns the written fact."""
    raw = _tables(spark, root).listing_raw()
    return star_jobs.rebuild_star_schema(spark, raw, run_folder(spark, "star"))


def rebuild_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the star schema, then the three marts; returns item performance."""
    raw = _tables(spark, root).listing_raw()
    out = run_folder(spark, "marts")
    star_jobs.rebuild_star_schema(spark, raw, out)
    return star_jobs.rebuild_marts(spark, out, out)


def publish_layers(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every layer and publish its relations by name; returns what can be read."""
    return star_jobs.publish_layers(spark, _tables(spark, root).listing_raw(), run_folder(spark, "layers"))


# Reports over staged listings -------------------------------------------------------


def new_vs_used_price_premium(spark: SparkSession, root: str) -> DataFrame:
    """Per category: median price of new against used listings."""
    return analytics.new_vs_used_price_premium(_stg(spark, root))


def condition_price_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Price level of each condition within each category."""
    return analytics.condition_price_by_category(_stg(spark, root))


def category_price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked by coefficient of variation of price."""
    return analytics.category_price_volatility(_stg(spark, root))


def country_category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per location country and category: volume, quality, price, top-rated share."""
    return analytics.country_category_performance(_stg(spark, root))


def marketplace_listing_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per marketplace: listing quality score summary."""
    return analytics.marketplace_listing_quality(_stg(spark, root))


def quality_price_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Per category: correlation of quality score and price."""
    return analytics.quality_price_relationship(_stg(spark, root))


def coupon_price_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per category: mean price with and without coupons."""
    return analytics.coupon_price_effect(_stg(spark, root))


def underpriced_listings(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows priced below their category's lower quartile."""
    return analytics.underpriced_listings(_fact(spark, root))


def category_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rows priced more than three deviations from their category mean."""
    return analytics.category_price_outliers(_stg(spark, root))


def top_sellers_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Top five named sellers per category by distinct listings."""
    return analytics.top_sellers_per_category(_stg(spark, root))


def free_shipping_share(spark: SparkSession, root: str) -> DataFrame:
    """Per category: share of listings offering free fixed-cost shipping."""
    return analytics.free_shipping_share(_stg(spark, root))


def buying_option_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per category and buying option: distinct listings and share."""
    return analytics.buying_option_mix(_stg(spark, root))


def image_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Listings and mean quality score by number of distinct images."""
    return analytics.image_count_distribution(mart_item_performance(spark, root))


def daily_new_listings(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch and category: rows, distinct listings and sellers, mean price."""
    return analytics.daily_new_listings(_stg(spark, root, keep_batch_id=True))


def rolling_category_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Per category and load day: median price over the last seven load days."""
    return analytics.rolling_category_median_price(_stg(spark, root))


def monthly_category_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per category and creation month: exact price quartiles."""
    return analytics.monthly_category_price_bands(_stg(spark, root))


def seller_price_positioning(spark: SparkSession, root: str) -> DataFrame:
    """Per seller, category and currency: median price against the market median."""
    return analytics.seller_price_positioning(_stg(spark, root))


def seller_listing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: volume, category spread, price, quality and latest feedback."""
    return analytics.seller_listing_summary(_stg(spark, root))


# Listing-level reports ------------------------------------------------------------


def duplicate_listings_report(spark: SparkSession, root: str) -> DataFrame:
    """Item ids stored more than once, exact copies told from differing repeats."""
    return listings.duplicate_listings_report(_tables(spark, root).listing_raw())


def batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw load batch: size, repeats, copies, sellers and time spans."""
    return listings.batch_audit(_tables(spark, root).listing_raw())


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Landed listings whose price changed between observations."""
    return listings.listing_price_changes(_tables(spark, root).search_pages())


# Sketches -------------------------------------------------------------------------


def approx_distinct_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct named sellers per category and load month."""
    return sketches.approx_distinct_sellers(_stg(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price deciles per currency."""
    return sketches.approx_price_quantiles(_stg(spark, root))


def approx_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers holding at least one percent of all named-seller rows."""
    return sketches.approx_top_sellers(_stg(spark, root))


# Current state and image groups -----------------------------------------------------


def upsert_listing_state(spark: SparkSession, new_raw: DataFrame, state_path: str) -> None:
    """Merge raw rows into the current-state table at ``state_path`` (keyed by item id).

    The table is partitioned by a hash bucket of the item id; only the buckets the
    new rows touch are read, merged and replaced. The merged buckets are
    checkpointed before the write, so the write never reads the partitions it
    replaces.
    """
    shared_root(spark)
    new_raw = new_raw.select(*schemas.RAW_COLUMNS)
    merged = listings.latest_listing_state(new_raw)
    old = read_if_present(spark, state_path, merged.withColumn(listings.BUCKET_COL, listings.key_bucket()).schema)
    if old is not None:
        touched = new_raw.select(listings.key_bucket().alias(listings.BUCKET_COL)).distinct()
        old_touched = old.join(F.broadcast(touched), listings.BUCKET_COL, "left_semi")
        merged = listings.merge_state(old_touched.drop(listings.BUCKET_COL), new_raw)
    staged = merged.withColumn(listings.BUCKET_COL, listings.key_bucket()).checkpoint()
    write_partitions(staged, state_path, listings.BUCKET_COL)


def latest_listing_state(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every raw row into a fresh current-state table; returns the table."""
    raw = _tables(spark, root).listing_raw()
    path = os.path.join(run_folder(spark, "listing_state"), "listing_state")
    upsert_listing_state(spark, raw, path)
    return read_back(spark, path).select(*listings.STATE_COLUMNS)


def shared_image_listing_groups(spark: SparkSession, root: str) -> DataFrame:
    """Listings connected through shared image URLs, with group id and size."""
    shared_root(spark)
    return components.shared_image_listing_groups(_stg(spark, root))


def same_product_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offers of the same product by different sellers, each priced against the others'."""
    return offers.same_product_offers(_stg(spark, root))


def listing_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Per category: how many days listings stay visible, as a proxy for turnover."""
    t = _tables(spark, root)
    return listings.listing_lifetime(t.listing_raw(), t.listing_sightings())


# How listings ended -----------------------------------------------------------------


def fact_listing_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Outcome fact: per listing, whether, when and how many units sold; open ones included."""
    return outcomes.fact_listing_outcome(_stg(spark, root), _tables(spark, root).listing_outcomes())


def time_to_sale_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per category: the share of listings still unsold after each day on offer."""
    return outcomes.time_to_sale_curve(fact_listing_outcome(spark, root), _tables(spark, root).listing_outcomes())


def quality_conversion_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per creation month and quality score: share of listings sold and days to a sale."""
    return outcomes.quality_conversion_trend(fact_listing_outcome(spark, root))


def feature_conversion_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per category and feature: share of listings sold with it against without it."""
    features = outcomes.outcome_features(_stg(spark, root), _tables(spark, root).listing_outcomes())
    return outcomes.feature_conversion_effect(features, underpriced_listings(spark, root))


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per category and month: stock at start and end, listings that came, sold and ended unsold."""
    return outcomes.inventory_turnover(fact_listing_outcome(spark, root))


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price a listing had: from when, until when, and how it changed."""
    t = _tables(spark, root)
    return price_history.listing_price_history(t.listing_raw(), t.listing_sightings())


def sales_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per month, category and currency: revenue at the price of each sale, against the first price."""
    raw = _tables(spark, root).listing_raw()
    return price_history.sales_revenue(fact_listing_outcome(spark, root), listing_price_history(spark, root), raw)


def quarantine_failing_listings(spark: SparkSession, root: str) -> DataFrame:
    """Set unsound and repeated raw rows aside, rebuild star schema and marts from the rest; returns the refused rows."""
    out = run_folder(spark, "sound_listings")
    star_jobs.rebuild_sound(spark, _tables(spark, root).listing_raw(), out)
    return read_back(spark, os.path.join(out, star_jobs.QUARANTINE))
