"""Staging: raw rows with their JSON arrays parsed back (a lazy view, never stored).

Every raw row is kept, repeats included. Bad JSON and the text ``null`` give NULL
arrays. The first leaf category id and the first category name are taken from two
different arrays, so they may not belong together; that is how the listing source
reports them. Anonymous listings get the seller name ``ANONYMOUS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.parsing import parse_json_array

STAGED_COLUMNS = [
    "item_id",
    "title",
    "category_id",
    "category_name",
    "item_href",
    "condition",
    "condition_id",
    "thumbnail_images",
    "shipping_options",
    "item_web_url",
    "additional_images",
    "adult_only",
    "legacy_item_id",
    "available_coupons",
    "item_origin_date",
    "item_creation_date",
    "top_rated_buying_experience",
    "priority_listing",
    "listing_marketplace_id",
    "image_url",
    "price_value",
    "price_currency",
    "seller_username",
    "seller_username_cleaned",
    "seller_feedback_percentage",
    "seller_feedback_score",
    "item_location_country",
    "buying_options",
    "load_timestamp",
]


def first_category_id(leaf_category_ids: str = "leaf_category_ids"):
    """First element of the JSON id array; NULL when empty, ``null`` or invalid."""
    return F.get(parse_json_array(F.col(leaf_category_ids), schemas.LEAF_CATEGORY_IDS), 0)


def stage_listings(raw: DataFrame, keep_batch_id: bool = False) -> DataFrame:
    """Parse the raw table's JSON arrays and label anonymous sellers.

    Output columns follow ``STAGED_COLUMNS``; ``batch_id`` is kept only on request
    (reports that group by load batch need it). No shuffle: this is one projection.
    """
    cols = {
        "category_id": first_category_id(),
        "category_name": F.get(
            parse_json_array(F.col("categories"), schemas.CATEGORIES), 0
        )["categoryName"],
        "thumbnail_images": parse_json_array(F.col("thumbnail_images"), schemas.IMAGES),
        "shipping_options": parse_json_array(F.col("shipping_options"), schemas.SHIPPING_OPTIONS),
        "additional_images": parse_json_array(F.col("additional_images"), schemas.IMAGES),
        "buying_options": parse_json_array(F.col("buying_options"), schemas.BUYING_OPTIONS),
        "seller_username_cleaned": F.coalesce(F.col("seller_username"), F.lit(schemas.ANONYMOUS)),
    }
    out = [cols[c].alias(c) if c in cols else F.col(c) for c in STAGED_COLUMNS]
    if keep_batch_id:
        out.append(F.col("batch_id"))
    return raw.select(*out)
