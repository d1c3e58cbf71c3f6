"""Star schema over staged listings: one fact, seven dimensions, three bridges.

Keys are hashes of natural values (``functions.keys``), so the fact, each dimension
and each bridge compute matching keys independently: no lookup join and no shared
sequence. A dimension and its bridge explode the same arrays with the same key
expression, so their keys cannot drift apart.

Dimensions are ``distinct`` over a few narrow columns; Spark aggregates partially on
each partition before the shuffle, so a frequent value costs one row per partition.
Keys are hashed after ``distinct``, once per dimension row.

The seller dimension lives in ``operators.history``; it is built from the type-2
seller history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.keys import amount_text, surrogate_key

FACT_COLUMNS = [
    "item_listing_sk",
    "item_id",
    "title",
    "condition_sk",
    "category_sk",
    "seller_sk",
    "origin_date_sk",
    "creation_date_sk",
    "load_date_sk",
    "marketplace_id",
    "item_location_country",
    "price_value",
    "price_currency",
    "adult_only",
    "available_coupons",
    "top_rated_buying_experience",
    "priority_listing",
]

THUMBNAIL = "THUMBNAIL"
ADDITIONAL = "ADDITIONAL"


def fact_item_listing(stg: DataFrame) -> DataFrame:
    """One fact row per staged row: own key, six dimension keys, ten attributes.

    No join and no dedup: a listing loaded twice gives two rows with one key. The
    seller key hashes the name as given, so anonymous listings carry the key of NULL,
    which the seller dimension does not hold. One projection, no shuffle.
    """
    return stg.select(
        surrogate_key("item_id").alias("item_listing_sk"),
        "item_id",
        "title",
        surrogate_key("condition_id").alias("condition_sk"),
        surrogate_key("category_id").alias("category_sk"),
        surrogate_key("seller_username").alias("seller_sk"),
        surrogate_key(F.to_date("item_origin_date")).alias("origin_date_sk"),
        surrogate_key(F.to_date("item_creation_date")).alias("creation_date_sk"),
        surrogate_key(F.to_date("load_timestamp")).alias("load_date_sk"),
        F.col("listing_marketplace_id").alias("marketplace_id"),
        "item_location_country",
        "price_value",
        "price_currency",
        "adult_only",
        "available_coupons",
        "top_rated_buying_experience",
        "priority_listing",
    )


def dim_condition(stg: DataFrame) -> DataFrame:
    """Distinct (condition id, label), keyed on the id alone; NULL is a member.

    One id with two labels gives two rows sharing a key (the uniqueness check
    reports it).
    """
    return (
        stg.select("condition_id", "condition")
        .distinct()
        .select(surrogate_key("condition_id").alias("condition_sk"), "condition_id", "condition")
    )


def dim_category(stg: DataFrame) -> DataFrame:
    """Distinct staged (category id, name), keyed on the id alone; NULL is a member."""
    return (
        stg.select("category_id", "category_name")
        .distinct()
        .select(surrogate_key("category_id").alias("category_sk"), "category_id", "category_name")
    )


def dim_date(stg: DataFrame) -> DataFrame:
    """Every observed origin, creation and load date with calendar parts.

    One scan: the three dates of a row are exploded together. Only observed dates
    appear (no gap filling); a NULL date gives one NULL member.
    """
    dates = stg.select(
        F.explode(
            F.array(
                F.to_date("item_origin_date"),
                F.to_date("item_creation_date"),
                F.to_date("load_timestamp"),
            )
        ).alias("date")
    ).distinct()
    return dates.select(
        surrogate_key("date").alias("date_sk"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.quarter("date").alias("quarter"),
        F.date_format("date", "EEEE").alias("day_of_week"),
    )


def _buying_option_rows(stg: DataFrame) -> DataFrame:
    return stg.select("item_id", F.explode("buying_options").alias("buying_option"))


def dim_buying_option(stg: DataFrame) -> DataFrame:
    """Distinct buying options named in any listing; case kept."""
    return (
        stg.select(F.explode("buying_options").alias("buying_option"))
        .distinct()
        .select(surrogate_key("buying_option").alias("buying_option_sk"), "buying_option")
    )


def bridge_item_buying_option(stg: DataFrame) -> DataFrame:
    """Distinct (listing key, buying-option key) pairs; repeated rows merge."""
    return (
        _buying_option_rows(stg)
        .distinct()
        .select(
            surrogate_key("item_id").alias("item_listing_sk"),
            surrogate_key("buying_option").alias("buying_option_sk"),
        )
    )


def shipping_option_rows(stg: DataFrame, with_item: bool = False) -> DataFrame:
    """One row per shipping-option element: its four attributes (and the item id).

    The cost is the element's text read as a number; the key uses that number as a
    four-place decimal, never a double's text.
    """
    cols = [F.explode("shipping_options").alias("o")]
    if with_item:
        cols.insert(0, "item_id")
    exploded = stg.select(*cols)
    out = [
        F.col("o.shippingCostType").alias("shipping_cost_type"),
        F.col("o.shippingCost.value").try_cast("double").alias("shipping_cost"),
        F.col("o.shippingCost.currency").alias("shipping_currency"),
        F.col("o.shipToLocations").alias("ship_to_locations"),
    ]
    if with_item:
        out.insert(0, "item_id")
    return exploded.select(*out)


def shipping_option_key():
    """Key of a shipping option: type, cost as decimal text, currency, ship-to."""
    return surrogate_key(
        "shipping_cost_type",
        amount_text(F.col("shipping_cost")),
        "shipping_currency",
        "ship_to_locations",
    )


def dim_shipping_option(stg: DataFrame) -> DataFrame:
    """Distinct (cost type, cost, currency, ship-to) over all offered options."""
    return (
        shipping_option_rows(stg)
        .distinct()
        .select(
            shipping_option_key().alias("shipping_option_sk"),
            "shipping_cost_type",
            "shipping_cost",
            "shipping_currency",
            "ship_to_locations",
        )
    )


def bridge_item_shipping_option(stg: DataFrame) -> DataFrame:
    """Distinct (listing key, shipping-option key) pairs, keys as in the dimension."""
    rows = shipping_option_rows(stg, with_item=True).select(
        "item_id", shipping_option_key().alias("shipping_option_sk")
    )
    return rows.distinct().select(
        surrogate_key("item_id").alias("item_listing_sk"), "shipping_option_sk"
    )


def tagged_images() -> Column:
    """The thumbnail and additional images of a staged row as one array of URL and role."""

    def role(col: str, tag: str) -> Column:
        tagged = F.transform(col, lambda i: F.struct(i["imageUrl"].alias("image_url"), F.lit(tag).alias("image_type")))
        return F.coalesce(tagged, F.array())

    return F.concat(role("thumbnail_images", THUMBNAIL), role("additional_images", ADDITIONAL))


def image_rows(stg: DataFrame, with_item: bool = False) -> DataFrame:
    """One row per thumbnail and additional-image element, tagged by role, in one scan.

    The main image never contributes.
    """
    lead = ["item_id"] if with_item else []
    return stg.select(*lead, F.explode(tagged_images()).alias("i")).select(*lead, "i.image_url", "i.image_type")


def dim_image(stg: DataFrame) -> DataFrame:
    """Distinct (URL, role); a URL in both roles gives two rows; NULL is a value."""
    return (
        image_rows(stg)
        .distinct()
        .select(
            surrogate_key("image_url", "image_type").alias("image_sk"), "image_url", "image_type"
        )
    )


def bridge_item_image(stg: DataFrame) -> DataFrame:
    """Distinct (listing key, image key) pairs for both roles.

    Images move together with their listing, so its id moves and is hashed once, and the pairs
    of a listing are stored side by side, where its repeated key takes no room.
    """
    images = F.array_distinct(F.flatten(F.collect_set(F.array_distinct(tagged_images()))))
    listings = stg.groupBy("item_id").agg(images.alias("images"))
    return listings.select(surrogate_key("item_id").alias("item_listing_sk"), F.explode("images").alias("i")).select(
        "item_listing_sk", surrogate_key("i.image_url", "i.image_type").alias("image_sk")
    )
