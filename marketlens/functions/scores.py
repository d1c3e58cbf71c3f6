"""The 0-6 listing quality score and the per-row features it needs.

One point each for: a top-rated buying experience; available coupons; a priority
listing; a known shipping cost of at most 5; condition 1000 (new) or 1500 (like new,
open box); at least 3 distinct images. A NULL input earns no point, so the score is
never NULL. The shipping threshold ignores currency, as prices are not converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Condition codes that earn the condition point: new and like-new.
TOP_CONDITION_CODES = (1000.0, 1500.0)
# Largest shipping cost that still earns the shipping point.
CHEAP_SHIPPING_MAX = 5.0
# Fewest distinct images that earn the image point.
MIN_IMAGES = 3


def _point(predicate: Column) -> Column:
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def condition_is_top(condition_id: Column) -> Column:
    """True when the condition code is numerically 1000 or 1500; NULL text never is."""
    return F.coalesce(condition_id.try_cast("double").isin(*TOP_CONDITION_CODES), F.lit(False))


def listing_quality_score(
    top_rated: Column,
    coupons: Column,
    priority: Column,
    shipping_cost: Column,
    condition_id: Column,
    image_count: Column,
) -> Column:
    """Integer score 0-6 of a listing from its six features."""
    return (
        _point(top_rated)
        + _point(coupons)
        + _point(priority)
        + _point(shipping_cost.isNotNull() & (shipping_cost <= F.lit(CHEAP_SHIPPING_MAX)))
        + _point(condition_is_top(condition_id))
        + _point(image_count >= F.lit(MIN_IMAGES))
    ).cast("int")


def least_shipping_cost(shipping_options: Column) -> Column:
    """Least numeric cost among a staged row's shipping options, NULL if none."""
    return F.array_min(
        F.transform(shipping_options, lambda o: o["shippingCost"]["value"].try_cast("double"))
    )


def image_urls(thumbnail_images: Column, additional_images: Column) -> Column:
    """The distinct non-NULL URLs of a staged row's thumbnail and additional images."""
    urls = F.concat(
        F.coalesce(F.transform(thumbnail_images, lambda i: i["imageUrl"]), F.array().cast("array<string>")),
        F.coalesce(F.transform(additional_images, lambda i: i["imageUrl"]), F.array().cast("array<string>")),
    )
    return F.array_distinct(F.filter(urls, lambda u: u.isNotNull()))


def row_quality_score() -> Column:
    """Quality score of one staged row, computed from its own arrays (no join).

    Uses the row's least numeric shipping cost and its distinct image URLs across
    both roles.
    """
    return listing_quality_score(
        F.col("top_rated_buying_experience"),
        F.col("available_coupons"),
        F.col("priority_listing"),
        least_shipping_cost(F.col("shipping_options")),
        F.col("condition_id"),
        F.size(image_urls(F.col("thumbnail_images"), F.col("additional_images"))),
    )
