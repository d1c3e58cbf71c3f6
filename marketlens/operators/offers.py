"""Offers of the same product by different sellers, and how their prices compare.

Listings carry no product number, so the product is read from the title: sellers start it with
brand, kind and model number and add selling words after that. ``Lumio Routers P-379 XL 4K`` and
``lumio  routers P379 sealed`` both offer ``lumio routers p379``.

Prices are in several currencies, never converted, and items in several conditions. A price is
therefore first taken as a multiple of the median price in its category and currency, and that
multiple relative to the median one of its condition. Offers are compared by these levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import null_safe_join
from marketlens.operators.quantiles import grouped_quantiles

# Up to five words, then a model number: letters followed by a digit, as in "p379" or "wh-1000xm5".
MODEL_TITLE = r"^((?:[^ ]+ ){0,5}?[a-z]+-?[0-9][a-z0-9-]*)(?: |$)"
# An offer is underpriced if it costs less than this share of what other sellers ask.
UNDERPRICED_BELOW = 0.75


def product_name(title: Column) -> Column:
    """Brand, kind and model number at the start of a title; NULL if it has no model number."""
    words = F.trim(F.regexp_replace(F.lower(title), r"[ \t\r\n]+", " "))
    found = F.regexp_replace(F.regexp_extract(words, MODEL_TITLE, 1), "-", "")
    return F.when(found != "", found)


def current_offers(stg: DataFrame) -> DataFrame:
    """Each listing as last loaded, if it names a product and a seller and has a price above zero.

    Of rows loaded at the same instant, the one with the greatest price counts, then title.
    """
    kept = ["price_value", "title", "price_currency", "condition_id", "category_id", "seller_username"]
    latest = stg.groupBy("item_id").agg(F.max(F.struct("load_timestamp", *kept)).alias("_last"))
    return (
        latest.select("item_id", *[F.col("_last")[c].alias(c) for c in kept])
        .withColumn("price_currency", F.upper(F.trim("price_currency")))
        .withColumn("product", product_name(F.col("title")))
        .filter("price_value > 0 AND seller_username IS NOT NULL AND product IS NOT NULL AND price_currency IS NOT NULL")
        .drop("title")
    )


def price_levels(offers: DataFrame) -> DataFrame:
    """Offers with ``price_level``: 1 is the usual price for the category, currency and condition."""
    markets = ["category_id", "price_currency"]
    usual = grouped_quantiles(offers, markets, "price_value", [0.5], ["_usual"])
    levels = null_safe_join(offers, usual, markets).withColumn("_level", F.col("price_value") / F.col("_usual"))
    by_condition = grouped_quantiles(levels, ["condition_id"], "_level", [0.5], ["_condition_level"])
    return (
        null_safe_join(levels, by_condition, ["condition_id"])
        .withColumn("price_level", F.col("_level") / F.col("_condition_level"))
        .drop("_usual", "_level", "_condition_level")
    )


def same_product_offers(stg: DataFrame) -> DataFrame:
    """Offers of products that two or more sellers offer, each against the other sellers' prices.

    ``price_ratio`` is the offer's price level over the geometric mean of the levels of all
    offers by other sellers, so a seller's own further listings don't count. Sums per product and
    seller give that mean; offers are never paired with each other.
    """
    offers = price_levels(current_offers(stg))
    log_sum, count = F.sum(F.log("price_level")), F.count(F.lit(1))
    own = offers.groupBy("product", "seller_username").agg(log_sum.alias("_own_sum"), count.alias("_own"))
    products = (
        own.groupBy("product")
        .agg(F.sum("_own_sum").alias("_sum"), F.sum("_own").alias("offers"), F.count(F.lit(1)).alias("sellers"))
        .filter("sellers > 1")
    )
    others = own.join(products, "product").select(
        "product",
        "seller_username",
        "offers",
        "sellers",
        F.exp((F.col("_sum") - F.col("_own_sum")) / (F.col("offers") - F.col("_own"))).alias("_others"),
    )
    ratio = F.col("price_level") / F.col("_others")
    return offers.join(others, ["product", "seller_username"]).select(
        "product",
        "item_id",
        "seller_username",
        "condition_id",
        "price_value",
        "price_currency",
        "offers",
        "sellers",
        "price_level",
        ratio.alias("price_ratio"),
        (ratio < UNDERPRICED_BELOW).alias("underpriced"),
    )
