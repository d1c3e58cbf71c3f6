"""Pricing and quality marts over the listing fact and staged listings.

Prices are pooled across currencies (they are not converted), and the shipping
threshold of the quality score ignores currency; both are properties of the source
data that the marts report as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.keys import surrogate_key
from marketlens.functions.scores import image_urls, least_shipping_cost, listing_quality_score
from marketlens.functions.stats import QUARTILES, price_band_aggs, safe_ratio, unpack_quartiles
from marketlens.operators.quantiles import grouped_quantiles


def mart_category_price_bands(fact: DataFrame, exact: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per category key: p25, median and p75 of price, mean and sample deviation.

    Every fact row counts (repeats included); NULL prices are ignored. By default
    the quartiles come from one approximate sketch per group (rank error about
    n / accuracy); ``exact=True`` interpolates at position q * (n - 1), computed by
    rank so a large category is not ranked by one task (``operators.quantiles``).
    """
    price = F.col("price_value")
    if exact:
        moments = fact.groupBy("category_sk").agg(
            F.avg(price).alias("avg_price"), F.stddev_samp(price).alias("price_stddev")
        )
        bands = grouped_quantiles(
            fact, ["category_sk"], "price_value", QUARTILES, ["price_p25", "price_median", "price_p75"]
        )
        return moments.join(bands, "category_sk", "left").select(
            "category_sk", "price_p25", "price_median", "price_p75", "avg_price", "price_stddev"
        )
    return (
        fact.groupBy("category_sk")
        .agg(*price_band_aggs(price, accuracy=accuracy))
        .select(
            "category_sk",
            *unpack_quartiles(),
            "avg_price",
            "price_stddev",
        )
    )


def mart_condition_price_index(fact: DataFrame) -> DataFrame:
    """Per condition key: count, price range, mean, deviation and a z-score.

    ``normalized_price_score`` is (group mean - overall mean) / overall sample
    deviation, the overall figures taken over listings (not over group means); NULL
    when the overall deviation is 0 or NULL. The overall figures are one scalar
    subquery (a global aggregate evaluated once), not a join.
    """
    price = F.col("price_value")
    overall = fact.agg(F.struct(F.avg(price).alias("a"), F.stddev_samp(price).alias("s"))).scalar()
    groups = fact.groupBy("condition_sk").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(price).alias("avg_price"),
        F.stddev_samp(price).alias("stddev_price"),
    )
    return groups.select(
        "condition_sk",
        "item_count",
        "min_price",
        "max_price",
        "avg_price",
        "stddev_price",
        safe_ratio(F.col("avg_price") - overall["a"], overall["s"]).alias("normalized_price_score"),
    )


#: What tells the versions of a listing apart that was loaded more than once.
VERSION_COLUMNS = [
    "title",
    "condition_id",
    "price_value",
    "priority_listing",
    "top_rated_buying_experience",
    "available_coupons",
]


def listing_features(stg: DataFrame, **more: Column) -> DataFrame:
    """One row per listing: its distinct versions, least shipping cost and number of images.

    Costs and image URLs come from each staged row's own arrays, so listings never meet the
    options and images they share with others, and one shuffle by ``item_id`` is enough.
    ``more`` adds aggregates over a listing's rows. A set holds the different versions of one
    listing; repeated loads add nothing to it.
    """
    cost = least_shipping_cost(F.col("shipping_options"))
    urls = F.array_sort(image_urls(F.col("thumbnail_images"), F.col("additional_images")))
    return stg.groupBy("item_id").agg(
        F.collect_set(F.struct(*VERSION_COLUMNS)).alias("versions"),
        F.min(cost).alias("shipping_cost"),
        F.size(F.array_distinct(F.flatten(F.collect_set(urls)))).cast("long").alias("image_count"),
        *[c.alias(name) for name, c in more.items()],
    )


def version_score(version: Column, shipping_cost: Column, image_count: Column) -> Column:
    """Quality score of one version of a listing."""
    return listing_quality_score(
        version["top_rated_buying_experience"],
        version["available_coupons"],
        version["priority_listing"],
        shipping_cost,
        version["condition_id"],
        image_count,
    )


def mart_item_performance(stg: DataFrame) -> DataFrame:
    """Per listing: cheapest shipping, distinct images, condition code and score.

    One row per distinct title, condition, price and flags that a listing was loaded with.
    """
    rows = listing_features(stg).withColumn("v", F.explode("versions"))
    return rows.select(
        surrogate_key("item_id").alias("item_listing_sk"),
        "v.title",
        surrogate_key(F.col("v.condition_id")).alias("condition_sk"),
        "v.price_value",
        "v.priority_listing",
        "v.top_rated_buying_experience",
        "v.available_coupons",
        "shipping_cost",
        "image_count",
        "v.condition_id",
        version_score(F.col("v"), F.col("shipping_cost"), F.col("image_count")).alias("listing_quality_score"),
    )
