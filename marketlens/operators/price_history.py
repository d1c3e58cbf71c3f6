"""What listings cost over time, and what their sales brought in.

A listing's price is known from its first load and from every later load that found it still
on offer. One price a day counts, so a listing has at most one row per calendar day here,
however often it was loaded, and the windows below stay that small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_prices(raw: DataFrame, sightings: DataFrame) -> DataFrame:
    """The last known price of each listing on each day it was loaded: ``item_id``, ``day``, ``price_value``.

    Loads without a price or a time say nothing. Of several prices at one instant the greatest counts.
    """
    columns = ["item_id", "load_timestamp", "price_value"]
    loads = raw.select(*columns).unionByName(sightings.select(*columns))
    last = F.max(F.struct("load_timestamp", "price_value"))["price_value"]
    return (
        loads.filter(F.col("price_value").isNotNull() & F.col("load_timestamp").isNotNull())
        .groupBy("item_id", F.to_date("load_timestamp").alias("day"))
        .agg(last.alias("price_value"))
    )


def listing_price_history(raw: DataFrame, sightings: DataFrame) -> DataFrame:
    """Type-2 price history: one row for as long as a listing's price stood.

    ``valid_to`` is the day the next price came, NULL for the current one; ``price_change`` is
    the relative change from the price before, NULL where there was none above 0.
    """
    listing = Window.partitionBy("item_id")
    by_day = listing.orderBy("day")
    before = F.col("_before")
    days = daily_prices(raw, sightings).select(
        "*",
        F.lag("price_value").over(by_day).alias("_before"),
        F.lag("day").over(by_day).alias("_day_before"),
        F.row_number().over(by_day).alias("_seen"),
        F.count(F.lit(1)).over(listing).alias("_days"),
        F.max("day").over(listing).alias("_latest"),
    )
    starts = days.filter(before.isNull() | (F.col("price_value") != before))
    return starts.select(
        "item_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_day).alias("valid_to"),
        "price_value",
        (F.coalesce(F.lead("_seen").over(by_day), F.col("_days") + 1) - F.col("_seen")).cast("long").alias("days_seen"),
        F.coalesce(F.lead("_day_before").over(by_day), "_latest").alias("last_seen"),
        F.when(before > 0, F.col("price_value") / before - 1).alias("price_change"),
    )


def sales_revenue(outcomes: DataFrame, history: DataFrame, raw: DataFrame) -> DataFrame:
    """Per month, category and currency: units sold, and revenue at the sale's price and at the first price.

    The price of a sale is the one in force on its day. Sales without such a price above 0 are
    counted in ``unpriced_listings`` and left out of both revenues. Currencies are never converted.
    """
    sold = outcomes.filter("sold").select("item_id", "category_id", "ended_at", "units_sold")
    currencies = raw.groupBy("item_id").agg(F.max("price_currency").alias("price_currency"))
    version = F.struct("valid_from", "price_value")
    in_force = F.col("valid_from") <= F.to_date("ended_at")
    priced = (
        sold.join(history.select("item_id", "valid_from", "price_value"), "item_id", "left")
        .groupBy("item_id", "category_id", "ended_at", "units_sold")
        .agg(
            F.max(F.when(in_force, version))["price_value"].alias("_price"),
            F.min(F.when(F.col("valid_from").isNotNull(), version))["price_value"].alias("_first"),
        )
        .join(currencies, "item_id", "left")
    )
    has_price = F.coalesce(F.col("_price") > 0, F.lit(False))
    return priced.groupBy(F.trunc("ended_at", "month").alias("month"), "category_id", "price_currency").agg(
        F.count(F.lit(1)).alias("sold_listings"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.count_if(~has_price).alias("unpriced_listings"),
        F.sum(F.when(has_price, F.col("units_sold") * F.col("_price"))).alias("revenue"),
        F.sum(F.when(has_price, F.col("units_sold") * F.col("_first"))).alias("first_price_revenue"),
    )
