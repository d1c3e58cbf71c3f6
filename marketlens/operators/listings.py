"""Listing-level reports over the raw table and landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.keys import row_digest
from marketlens.operators.ingest import page_elements
from marketlens.operators.staging import first_category_id

STATE_COLUMNS = [
    "item_id",
    "title",
    "price_value",
    "price_currency",
    "seller_username",
    "category_id",
    "load_timestamp",
    "batch_id",
    "loads",
    "first_load",
]

# Number of hash buckets of the current-state table; an upsert rewrites only the
# buckets its rows touch.
STATE_BUCKETS = 64
BUCKET_COL = "key_bucket"

# Rows created more than this long before their load are late.
LATE_AFTER = "INTERVAL 24 HOURS"


def _state_rows(rows: DataFrame) -> DataFrame:
    """Partial state of raw rows: per item the chosen row, load count, first load.

    The chosen row has the greatest load time, then price, then title (NULLs least);
    ``max`` over a struct in that field order picks it with partial aggregation.
    """
    chosen = F.struct(
        "load_timestamp",
        "price_value",
        "title",
        "price_currency",
        "seller_username",
        "category_id",
        "batch_id",
    )
    return rows.groupBy("item_id").agg(
        F.max(chosen).alias("_c"),
        F.count(F.lit(1)).alias("loads"),
        F.min("load_timestamp").alias("first_load"),
    )


def _finish(agg: DataFrame) -> DataFrame:
    return agg.select(
        "item_id",
        *[F.col("_c")[c].alias(c) for c in STATE_COLUMNS[1:8]],
        "loads",
        "first_load",
    )


def latest_listing_state(raw: DataFrame) -> DataFrame:
    """Current state of every listing: its latest loaded version, load count, first load."""
    staged = raw.withColumn("category_id", first_category_id())
    return _finish(_state_rows(staged)).select(*STATE_COLUMNS)


def key_bucket(col: str = "item_id") -> F.Column:
    """Hash bucket of a key, the partition column of the current-state table."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(STATE_BUCKETS)).cast("int")


def merge_state(state: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Merge new raw rows into a current-state table (both without bucket column).

    Items the new rows do not touch keep their row. For touched items, load counts
    add up, first loads take the least, and the chosen version is re-decided over
    the old state row and the new rows together.
    """
    new_state = latest_listing_state(new_raw)
    both = state.select(*STATE_COLUMNS).unionByName(new_state.select(*STATE_COLUMNS))
    chosen = F.struct(
        "load_timestamp",
        "price_value",
        "title",
        "price_currency",
        "seller_username",
        "category_id",
        "batch_id",
    )
    return _finish(
        both.groupBy("item_id").agg(
            F.max(chosen).alias("_c"),
            F.sum("loads").alias("loads"),
            F.min("first_load").alias("first_load"),
        )
    ).select(*STATE_COLUMNS)


def _distinct_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (NULLs equal): its item, load, price and batch,
    and how many copies it has. Rows are told apart by a digest, so the shuffle
    carries narrow rows."""
    digest = row_digest(raw.schema, schemas.RAW_COLUMNS)
    return raw.groupBy("item_id", digest.alias("_row")).agg(
        F.count(F.lit(1)).alias("_c"),
        F.first("load_timestamp").alias("load_timestamp"),
        F.first("price_value").alias("price_value"),
        F.first("batch_id").alias("batch_id"),
    )


def duplicate_listings_report(raw: DataFrame) -> DataFrame:
    """Item ids stored more than once, with exact copies told from differing repeats.

    Exact copies are found by grouping on a digest of all columns (NULLs equal)
    first; the per-item counts then run over distinct rows.
    """
    return (
        _distinct_rows(raw)
        .groupBy("item_id")
        .agg(
            F.sum("_c").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("load_timestamp").alias("distinct_loads"),
            F.count_distinct("price_value").alias("distinct_prices"),
            F.count_distinct("batch_id").alias("batches"),
        )
        .filter(F.col("rows") > 1)
    )


def batch_audit(raw: DataFrame) -> DataFrame:
    """Per load batch: size, distinct and repeated listings, exact copies, sellers,
    creation and load spans, and rows created more than a day before their load.

    Three small per-batch aggregates joined on the batch id (one row per batch).
    """
    created, loaded = F.col("item_creation_date"), F.col("load_timestamp")
    base = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seller_username").alias("named_sellers"),
        F.min(created).alias("min_created"),
        F.max(created).alias("max_created"),
        F.min(loaded).alias("min_load"),
        F.max(loaded).alias("max_load"),
        F.count_if(created < loaded - F.expr(LATE_AFTER)).alias("late_rows"),
    )
    items = (
        raw.groupBy("batch_id", "item_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_items"),
            F.count_if(F.col("_n") > 1).alias("repeated_items"),
        )
    )
    copies = _distinct_rows(raw).groupBy("batch_id").agg(F.count(F.lit(1)).alias("_distinct_rows"))
    return (
        base.join(items, "batch_id")
        .join(copies, "batch_id")
        .select(
            "batch_id",
            "rows",
            "distinct_items",
            "repeated_items",
            (F.col("rows") - F.col("_distinct_rows")).alias("exact_copies"),
            "named_sellers",
            "min_created",
            "max_created",
            "min_load",
            "max_load",
            "late_rows",
        )
    )


def listing_price_changes(pages: DataFrame) -> DataFrame:
    """Landed listings seen with at least two distinct numeric prices.

    First and last prices are those at the earliest and latest landing, the least
    and the greatest respectively when several observations share the instant.
    """
    obs = (
        page_elements(pages, keep=["landed_at"])
        .select("itemId", "landed_at", F.col("price.value").try_cast("double").alias("_p"))
        .filter(F.col("itemId").isNotNull() & F.col("_p").isNotNull())
    )
    return (
        obs.groupBy("itemId")
        .agg(
            F.count(F.lit(1)).alias("n_observations"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.min(F.struct("landed_at", "_p")).alias("_first"),
            F.max(F.struct("landed_at", "_p")).alias("_last"),
            F.count_distinct("_p").alias("distinct_prices"),
        )
        .filter(F.col("distinct_prices") >= 2)
        .select(
            F.col("itemId").alias("item_id"),
            "n_observations",
            "first_landed",
            "last_landed",
            F.col("_first._p").alias("first_price"),
            F.col("_last._p").alias("last_price"),
            "distinct_prices",
        )
    )


def listing_lifetime(raw: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per category: calendar days between the first and the last load that saw a listing.

    A proxy for turnover. All loads of ``raw`` and ``sightings`` count; a listing takes the
    greatest category of its raw rows. Listings still on offer count with their days so far.
    """
    first_loads = raw.select("item_id", "load_timestamp", first_category_id().alias("category_id"))
    loads = first_loads.unionByName(sightings.select("item_id", "load_timestamp"), allowMissingColumns=True)
    day = F.to_date("load_timestamp")
    listings = loads.groupBy("item_id").agg(
        F.max("category_id").alias("category_id"), F.datediff(F.max(day), F.min(day)).alias("days")
    )
    return listings.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("days") == 0).alias("one_day_listings"),
        F.avg("days").alias("avg_days"),
        F.median("days").alias("median_days"),
        F.max("days").alias("max_days"),
    )
