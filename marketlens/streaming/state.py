"""Running aggregates over streamed listings, kept by landed date.

Each aggregate stores a small partial result for every landed date (partition ``batch_id``).
A micro-batch replaces the partials of the dates it touches and reads no others, so its cost
follows its own size. Replacing also makes a replayed micro-batch, or a date ingested again
because of late pages, count once. Reading a result combines the partials of all dates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.staging import first_category_id
from marketlens.sources.sinks import replace_partitions
from marketlens.sources.tables import read_if_present


class RunningAggregate:
    """Base class: ``partial`` sums up accepted rows by landed date, ``combine`` joins the dates."""

    name: str
    #: Columns of the partials.
    state: str

    def partial(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def combine(self, parts: DataFrame) -> DataFrame:
        raise NotImplementedError

    def replace(self, rows: DataFrame, dates: list[str], root: str) -> None:
        """Put the partials of ``rows``, all accepted rows of ``dates``, in place of those dates' old ones."""
        replace_partitions(self.partial(rows), os.path.join(root, self.name), "batch_id", dates)

    def result(self, spark: SparkSession, root: str) -> DataFrame:
        schema = f"{self.state}, batch_id string"
        parts = read_if_present(spark, os.path.join(root, self.name), schema)
        return self.combine(spark.createDataFrame([], schema) if parts is None else parts)


class CategoryCounts(RunningAggregate):
    """Per first leaf category: accepted rows and distinct item ids."""

    name = "category_counts"
    state = "category_id string, item_id string, listings long"

    def partial(self, rows):
        keyed = rows.select("batch_id", first_category_id().alias("category_id"), "item_id")
        return keyed.groupBy("batch_id", "category_id", "item_id").agg(F.count(F.lit(1)).alias("listings"))

    def combine(self, parts):
        items = parts.groupBy("category_id", "item_id").agg(F.sum("listings").alias("listings"))
        return items.groupBy("category_id").agg(
            F.sum("listings").alias("listings"), F.count(F.lit(1)).alias("distinct_items")
        )


class DailyWindows(RunningAggregate):
    """Per UTC creation day and marketplace: accepted rows and mean price.

    No watermark: a row created long ago still lands in its own day's window.
    """

    name = "daily_windows"
    state = (
        "window_start timestamp, window_end timestamp, listing_marketplace_id string, "
        "listings long, price_sum double, priced long"
    )

    def partial(self, rows):
        window = F.window("item_creation_date", "1 day")
        sums = rows.groupBy("batch_id", window.alias("w"), "listing_marketplace_id").agg(
            F.count(F.lit(1)).alias("listings"),
            F.sum("price_value").alias("price_sum"),
            F.count("price_value").alias("priced"),
        )
        return sums.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "listing_marketplace_id",
            "listings",
            "price_sum",
            "priced",
            "batch_id",
        )

    def combine(self, parts):
        mean = F.try_divide(F.sum("price_sum"), F.sum("priced"))
        return parts.groupBy("window_start", "window_end", "listing_marketplace_id").agg(
            F.sum("listings").alias("listings"), mean.alias("avg_price")
        )


class LatestSellerFeedback(RunningAggregate):
    """Per seller name: feedback of its latest accepted row, and its row count.

    Latest is the greatest load time, ties broken by (creation time, item id).
    """

    name = "latest_seller_feedback"
    state = (
        "seller_username string, latest struct<load_timestamp:timestamp,item_creation_date:timestamp,item_id:string,"
        "seller_feedback_score:int,seller_feedback_percentage:double>, listings long"
    )

    def partial(self, rows):
        latest = F.struct(
            "load_timestamp", "item_creation_date", "item_id", "seller_feedback_score", "seller_feedback_percentage"
        )
        return (
            rows.filter(F.col("seller_username").isNotNull())
            .groupBy("batch_id", "seller_username")
            .agg(F.max(latest).alias("latest"), F.count(F.lit(1)).alias("listings"))
        )

    def combine(self, parts):
        sellers = parts.groupBy("seller_username").agg(F.max("latest").alias("latest"), F.sum("listings").alias("listings"))
        return sellers.select(
            "seller_username",
            F.col("latest.seller_feedback_score").alias("seller_feedback_score"),
            F.col("latest.seller_feedback_percentage").alias("seller_feedback_percentage"),
            F.col("latest.load_timestamp").alias("last_seen"),
            "listings",
        )
