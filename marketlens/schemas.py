"""Declared schemas for search pages, the raw listing table and staged arrays.

Reading with a declared schema (never inference) keeps types stable across loads and
lets the Parquet and JSON readers prune nested fields the code never touches.
Amounts and percentages inside pages are text: a quoted number read into a numeric
JSON field would silently become NULL, so they are cast explicitly later.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

IMAGE = T.StructType([T.StructField("imageUrl", S)])

SHIPPING_COST = T.StructType([T.StructField("value", S), T.StructField("currency", S)])

# One shipping option. shipToLocations has no fixed shape; a string field keeps a JSON
# object as its compact text.
SHIPPING_OPTION = T.StructType(
    [
        T.StructField("shippingCostType", S),
        T.StructField("shippingCost", SHIPPING_COST),
        T.StructField("shipToLocations", S),
    ]
)

CATEGORY = T.StructType([T.StructField("categoryName", S)])

# One element of a search response's itemSummaries array, as the code reads it.
PAGE_ELEMENT = T.StructType(
    [
        T.StructField("itemId", S),
        T.StructField("legacyItemId", S),
        T.StructField("title", S),
        T.StructField("itemHref", S),
        T.StructField("itemWebUrl", S),
        T.StructField("condition", S),
        T.StructField("conditionId", S),
        T.StructField("listingMarketplaceId", S),
        T.StructField("itemOriginDate", S),
        T.StructField("itemCreationDate", S),
        T.StructField("adultOnly", T.BooleanType()),
        T.StructField("availableCoupons", T.BooleanType()),
        T.StructField("topRatedBuyingExperience", T.BooleanType()),
        T.StructField("priorityListing", T.BooleanType()),
        T.StructField("image", IMAGE),
        T.StructField("price", T.StructType([T.StructField("value", S), T.StructField("currency", S)])),
        T.StructField(
            "seller",
            T.StructType(
                [
                    T.StructField("username", S),
                    T.StructField("feedbackPercentage", S),
                    T.StructField("feedbackScore", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("itemLocation", T.StructType([T.StructField("country", S)])),
        T.StructField("leafCategoryIds", T.ArrayType(S)),
        T.StructField("categories", T.ArrayType(CATEGORY)),
        T.StructField("buyingOptions", T.ArrayType(S)),
        T.StructField("thumbnailImages", T.ArrayType(IMAGE)),
        T.StructField("additionalImages", T.ArrayType(IMAGE)),
        T.StructField("shippingOptions", T.ArrayType(SHIPPING_OPTION)),
    ]
)

# A search response as landed JSON: only the listing array is read.
PAGE = T.StructType([T.StructField("itemSummaries", T.ArrayType(PAGE_ELEMENT))])

# A landed page stored as a table row: file path, landing time and the response.
PAGE_TABLE = T.StructType(
    [
        T.StructField("page_path", S),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("href", S),
        T.StructField("total", T.LongType()),
        T.StructField("itemSummaries", T.ArrayType(PAGE_ELEMENT)),
    ]
)

# The raw listing table: 28 columns in ingest order plus the batch partition column.
RAW = T.StructType(
    [
        T.StructField("item_id", S),
        T.StructField("title", S),
        T.StructField("leaf_category_ids", S),
        T.StructField("categories", S),
        T.StructField("item_href", S),
        T.StructField("condition", S),
        T.StructField("condition_id", S),
        T.StructField("thumbnail_images", S),
        T.StructField("shipping_options", S),
        T.StructField("buying_options", S),
        T.StructField("item_web_url", S),
        T.StructField("additional_images", S),
        T.StructField("adult_only", T.BooleanType()),
        T.StructField("legacy_item_id", S),
        T.StructField("available_coupons", T.BooleanType()),
        T.StructField("item_origin_date", T.TimestampType()),
        T.StructField("item_creation_date", T.TimestampType()),
        T.StructField("top_rated_buying_experience", T.BooleanType()),
        T.StructField("priority_listing", T.BooleanType()),
        T.StructField("listing_marketplace_id", S),
        T.StructField("image_url", S),
        T.StructField("price_value", T.DoubleType()),
        T.StructField("price_currency", S),
        T.StructField("seller_username", S),
        T.StructField("seller_feedback_percentage", T.DoubleType()),
        T.StructField("seller_feedback_score", T.IntegerType()),
        T.StructField("item_location_country", S),
        T.StructField("load_timestamp", T.TimestampType()),
        T.StructField("batch_id", S),
    ]
)

RAW_COLUMNS = [f.name for f in RAW.fields]

# Type-2 seller history, as stored by snapshot runs.
SELLER_HISTORY = T.StructType(
    [
        T.StructField("seller_username_cleaned", S),
        T.StructField("seller_feedback_score", T.IntegerType()),
        T.StructField("seller_feedback_percentage", T.DoubleType()),
        T.StructField("load_timestamp", T.TimestampType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)

HISTORY_COLUMNS = [f.name for f in SELLER_HISTORY.fields]

# Element types of the staged (parsed) arrays.
LEAF_CATEGORY_IDS = T.ArrayType(S)
CATEGORIES = T.ArrayType(CATEGORY)
IMAGES = T.ArrayType(IMAGE)
SHIPPING_OPTIONS = T.ArrayType(SHIPPING_OPTION)
BUYING_OPTIONS = T.ArrayType(S)

# Anonymous listings have no seller; staging labels them with this name.
ANONYMOUS = "ANONYMOUS"

# Reports of how listings ended.
OUTCOMES = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("units_sold", T.IntegerType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

# Later loads of listings that the raw table holds.
SIGHTINGS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("load_timestamp", T.TimestampType()),
        T.StructField("price_value", T.DoubleType()),
    ]
)
