"""Ingest of landed search pages: read, flatten, drop undated, keep only newer.

The daily ingest keeps a landed listing only when it was created strictly after the
high-water mark: the greatest creation time in the raw table, read once per run, so
rows of one run never filter each other. Runs are per landed date, in date order,
and each run's mark includes the rows appended by earlier runs.

That recursion has a closed form, which lets every landed date be ingested in one
declarative pass. Let ``M(d)`` be the mark of run ``d`` and ``x(d)`` the greatest
dated creation time landed on ``d``. Run ``d`` appends its rows above ``M(d)``; if
``x(d) <= M(d)`` it appends nothing, and then ``x(d)`` cannot raise any later mark.
Hence ``M(d) = max(raw rows of earlier batches, x(d') for every d' < d)``: a running
maximum over one row per date, joined back to the listings. Taking the raw part
from *earlier* batches only makes a replay of date ``d`` ignore its own first
attempt, so replays and restarted streams leave the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.parsing import parse_instant, to_number

UNDATED = "undated"
NOT_NEWER = "not_newer"


def page_elements(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of every page's ``itemSummaries``, repeats kept.

    A page whose array is NULL or empty gives no row. Only declared element fields
    are returned; ``keep`` names page columns to carry along.
    """
    keep = keep or []
    fields = [f.name for f in schemas.PAGE_ELEMENT.fields]
    return pages.select(*keep, F.explode("itemSummaries").alias("_e")).select(
        *keep, *[F.col("_e")[f].alias(f) for f in fields]
    )


def _array_json(col: Column, element_type) -> Column:
    """Array as JSON text; NULL or absent arrays become ``[]``."""
    return F.to_json(F.coalesce(col, F.array().cast(schemas.T.ArrayType(element_type))))


def _shipping_json(col: Column) -> Column:
    """Shipping options as JSON text, ``shipToLocations`` embedded as JSON in its source order.

    Text that is not valid JSON is left out.
    """

    def option(o: Column) -> Column:
        rest = F.to_json(F.struct(o["shippingCostType"].alias("shippingCostType"), o["shippingCost"].alias("shippingCost")))
        text = F.trim(o["shipToLocations"])
        compact = F.get_json_object(text, "$")
        places = F.when(compact.isNotNull() & text.startswith('"'), text).otherwise(compact)
        comma = F.when(rest == "{}", F.lit("")).otherwise(F.lit(","))
        open_end = F.substr(rest, F.lit(1), F.char_length(rest) - 1)
        joined = F.concat(open_end, comma, F.lit('"shipToLocations":'), places, F.lit("}"))
        return F.when(o.isNull(), F.lit("null")).otherwise(F.coalesce(joined, rest))

    return F.concat(F.lit("["), F.coalesce(F.array_join(F.transform(col, option), ","), F.lit("")), F.lit("]"))


def flatten_elements(elements: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Page elements (with ``landed_at``) as rows of the raw table's shape.

    Scalars are renamed; image, price, seller and location fields are lifted out of
    their sub-objects (NULL when the sub-object is NULL); amounts and percentages are
    read as numbers (NULL when not numeric); dates are parsed as ISO-8601 instants
    (NULL when absent, empty or invalid); the six arrays become JSON text, a NULL
    array ``[]``. The load time is the page's landing time and the batch its UTC date.
    """
    keep = keep or []
    e = F.col
    out = {
        "item_id": e("itemId"),
        "title": e("title"),
        "leaf_category_ids": _array_json(e("leafCategoryIds"), schemas.S),
        "categories": _array_json(e("categories"), schemas.CATEGORY),
        "item_href": e("itemHref"),
        "condition": e("condition"),
        "condition_id": e("conditionId"),
        "thumbnail_images": _array_json(e("thumbnailImages"), schemas.IMAGE),
        "shipping_options": _shipping_json(e("shippingOptions")),
        "buying_options": _array_json(e("buyingOptions"), schemas.S),
        "item_web_url": e("itemWebUrl"),
        "additional_images": _array_json(e("additionalImages"), schemas.IMAGE),
        "adult_only": e("adultOnly"),
        "legacy_item_id": e("legacyItemId"),
        "available_coupons": e("availableCoupons"),
        "item_origin_date": parse_instant(e("itemOriginDate")),
        "item_creation_date": parse_instant(e("itemCreationDate")),
        "top_rated_buying_experience": e("topRatedBuyingExperience"),
        "priority_listing": e("priorityListing"),
        "listing_marketplace_id": e("listingMarketplaceId"),
        "image_url": e("image.imageUrl"),
        "price_value": to_number(e("price.value")),
        "price_currency": e("price.currency"),
        "seller_username": e("seller.username"),
        "seller_feedback_percentage": to_number(e("seller.feedbackPercentage")),
        "seller_feedback_score": e("seller.feedbackScore"),
        "item_location_country": e("itemLocation.country"),
        "load_timestamp": e("landed_at"),
        "batch_id": F.date_format(e("landed_at"), "yyyy-MM-dd"),
    }
    return elements.select(*keep, *[out[c].alias(c) for c in schemas.RAW_COLUMNS])


def read_search_pages(pages: DataFrame) -> DataFrame:
    """Listing elements of landed pages, declared fields only, values unchanged."""
    return page_elements(pages)


def flatten_listings(pages: DataFrame) -> DataFrame:
    """Every listing element of the pages as a raw-table row; nothing filtered."""
    return flatten_elements(page_elements(pages, keep=["landed_at"]))


def drop_undated(flat: DataFrame) -> DataFrame:
    """Rows whose creation date parsed to an instant; the rest are dropped."""
    return flat.filter(F.col("item_creation_date").isNotNull())


def high_water_mark_filter(batch: DataFrame, existing: DataFrame, col: str = "item_creation_date") -> DataFrame:
    """Rows of ``batch`` with ``col`` strictly after the greatest ``col`` of ``existing``.

    The mark is a scalar subquery, evaluated once before the filter; an empty
    ``existing`` keeps every row. Rows of the batch never filter each other.
    """
    mark = existing.agg(F.max(col)).scalar()
    return batch.filter(mark.isNull() | (F.col(col) > mark))


def run_marks(raw: DataFrame, appended: DataFrame | None, dated: DataFrame) -> DataFrame:
    """The high-water mark of each landed date (``batch_id``) in ``dated``, as ``_mark``.

    ``_newest`` is the greatest creation time that the run appends, NULL if it appends nothing.
    The mark of a date is the greatest creation time among all rows of ``raw``, the table
    before any landed date was ingested, and among rows of earlier dates, whether
    ``appended`` before or in ``dated`` now. The window runs over one row per date, so its
    size is the number of days, not of rows.
    """
    day = F.datediff(F.to_date("batch_id"), F.lit("1970-01-01").cast("date"))
    newest = F.max("item_creation_date").alias("_max")
    runs = dated.groupBy("batch_id").agg(newest).withColumn("_run", F.lit(True))
    if appended is not None:
        runs = runs.unionByName(appended.groupBy("batch_id").agg(newest).withColumn("_run", F.lit(False)))
    earlier = Window.orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    return (
        runs.withColumn("_day", day)
        .withColumn("_mark", F.greatest(F.max("_max").over(earlier), raw.agg(newest).scalar()))
        .filter("_run")
        .select("batch_id", "_mark", F.when(F.col("_mark").isNull() | (F.col("_max") > F.col("_mark")), F.col("_max")).alias("_newest"))
    )


def outdated_runs(recorded: DataFrame, base: DataFrame) -> DataFrame:
    """Landed dates (``batch_id``) whose recorded mark is no longer the one a run would take now.

    That happens when pages of an earlier date land late and raise the mark. ``recorded`` has
    one row per date as ``run_marks`` gave it; ``base`` holds the creation times before them.
    """
    now = run_marks(base, None, recorded.withColumn("item_creation_date", F.col("_newest"))).withColumnRenamed("_mark", "_now")
    return recorded.join(now.select("batch_id", "_now"), "batch_id").filter(~F.col("_mark").eqNullSafe(F.col("_now"))).select("batch_id")


def classify_landed(flat: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``_refused``: NULL for rows to append, else ``undated`` or ``not_newer``.

    ``marks`` has one row per landed date; it is broadcast, its size being the
    number of landed dates in the run.
    """
    created = F.col("item_creation_date")
    return flat.join(F.broadcast(marks), "batch_id", "left").withColumn(
        "_refused",
        F.when(created.isNull(), F.lit(UNDATED))
        .when(F.col("_mark").isNotNull() & (created <= F.col("_mark")), F.lit(NOT_NEWER)),
    ).drop("_mark", "_newest")


def landed_rows(pages: DataFrame) -> DataFrame:
    """Flattened elements with their page path and creation text kept for reporting."""
    elements = page_elements(pages, keep=["page_path", "landed_at"])
    return flatten_elements(
        elements.withColumn("_creation_text", F.col("itemCreationDate")),
        keep=["page_path", "_creation_text"],
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Rows to append, in the raw table's columns."""
    return classified.filter(F.col("_refused").isNull()).select(*schemas.RAW_COLUMNS)


def late_rows(classified: DataFrame) -> DataFrame:
    """Rows refused for their age alone and naming a listing, in the raw table's columns."""
    return classified.filter((F.col("_refused") == NOT_NEWER) & F.col("item_id").isNotNull()).select(*schemas.RAW_COLUMNS)


def refused_rows(classified: DataFrame) -> DataFrame:
    """Quarantine rows: page, landed date, item, creation text and the reason."""
    return classified.filter(F.col("_refused").isNotNull()).select(
        "page_path",
        F.to_date("batch_id").alias("landed_date"),
        "item_id",
        F.col("_creation_text").alias("creation_text"),
        F.col("_refused").alias("reason"),
    )
