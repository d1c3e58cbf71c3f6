"""Learning jobs over the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import pricing, sale_model
from marketlens.operators.staging import stage_listings
from marketlens.session import ensure_utc, shared_root
from marketlens.sources.tables import Tables

# Loads before this batch train the model; later loads are scored.
TRAIN_BEFORE = "2025-01-01"
# Days after its end by which a listing is usually reported.
REPORT_DAYS = 2


def listing_price_model(spark: SparkSession, root: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Suggest a price for each later-loaded listing from a model of earlier loads.

    Trained on staged rows with a positive price loaded before ``train_before``;
    every later row with a positive price is scored (repeats kept).
    """
    ensure_utc(spark)
    shared_root(spark)
    stg = stage_listings(Tables(spark, root).listing_raw(), keep_batch_id=True)
    rows = pricing.model_frame(stg, ["item_id", "load_timestamp", "price_value", "batch_id"])
    # The fit scans its training rows once per round; a checkpoint of the narrow
    # training frame (factor levels and log price) spares re-reading the raw table.
    train = (
        rows.filter(F.col("batch_id") < F.lit(train_before))
        .select(*pricing.FACTORS, "_y")
        .checkpoint()
    )
    scored = rows.filter(F.col("batch_id") >= F.lit(train_before))
    effects = pricing.fit_price_model(train)
    return pricing.predict_price(effects, scored).select(
        "item_id", "load_timestamp", "price_value", "predicted_price"
    )


def sale_success_prediction(
    spark: SparkSession, root: str, split: str = TRAIN_BEFORE, days: int = 30
) -> DataFrame:
    """The chance that each listing created from ``split`` on sells within ``days``.

    The model knows only what was reported before ``split``. Listings whose time is not yet
    over are left out, so ``sold_in_time`` tells what came true. ``category_share`` is the
    plain guess: how often the category's earlier listings sold in time.
    """
    ensure_utc(spark)
    shared_root(spark)
    tables = Tables(spark, root)
    reports = tables.listing_outcomes()
    listings = sale_model.sale_features(stage_listings(tables.listing_raw())).checkpoint()
    start = F.lit(split).cast("timestamp")
    over = F.col("created_at") + F.make_dt_interval(days=F.lit(days + REPORT_DAYS))
    known = sale_model.sold_in_time(listings.filter(over < start), reports.filter(F.col("reported_at") < start), days)
    model = sale_model.SaleModel(known.checkpoint())
    later = listings.filter((F.col("created_at") >= start) & (over <= reports.agg(F.max("reported_at")).scalar()))
    return model.predict(sale_model.sold_in_time(later, reports, days)).select(
        "item_id", "created_at", "category_id", "quality_score", "sold_in_time", "predicted_share", "category_share"
    )
