"""How listings ended: the outcome fact, and what it says about turnover.

Reports of ended listings may be corrected or sent twice. The last report that gives a number
of units overrules all others; a listing without one is still open. Answers about sales count
open listings fairly: shares of sold listings leave them out, and the time to a sale treats
them as watched until the latest report of any listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.keys import surrogate_key
from marketlens.functions.scores import CHEAP_SHIPPING_MAX, MIN_IMAGES, condition_is_top
from marketlens.functions.stats import safe_ratio
from marketlens.operators.marts import listing_features, version_score

DAY_MICROS = 86_400_000_000
#: What moves listings into and out of stock.
COUNTS = ["listed", "sold_listings", "unsold_listings"]


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, 0 if ``end`` comes first, NULL without an end."""
    days = F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(DAY_MICROS))
    return F.when(days < 0, F.lit(0)).otherwise(days).cast("int")


def final_reports(reports: DataFrame) -> DataFrame:
    """The report that decides each listing: the last one with a number of units.

    Ties go to the greater number of units, then the later end, so neither the order of the
    reports nor copies of them change anything.
    """
    last = F.max(F.struct("reported_at", "units_sold", "ended_at")).alias("_last")
    return (
        reports.filter(F.col("units_sold").isNotNull())
        .groupBy("item_id")
        .agg(last)
        .select("item_id", "_last.ended_at", "_last.units_sold")
    )


def fact_listing_outcome(stg: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per listing: when it was created and ended, units sold and days on offer.

    An open listing has no end, units, ``sold`` or ``days_listed``. Of a listing loaded more
    than once, the greatest category id and quality score and the first creation time count.
    """
    listings = outcome_features(stg, reports)
    return listings.select(
        surrogate_key("item_id").alias("item_listing_sk"),
        "item_id",
        "category_id",
        "quality_score",
        "created_at",
        "ended_at",
        "units_sold",
        "sold",
        "days_listed",
    )


def outcome_features(stg: DataFrame, reports: DataFrame) -> DataFrame:
    """The outcome of every listing with the features it was offered with.

    Listings and reports are each brought together by ``item_id``, and joined where they lie.
    """
    listings = listing_features(stg, category_id=F.max("category_id"), created_at=F.min("item_creation_date"))
    return listings.join(final_reports(reports), "item_id", "left").select(
        "*",
        F.array_max(F.transform("versions", lambda v: version_score(v, F.col("shipping_cost"), F.col("image_count")))).alias(
            "quality_score"
        ),
        (F.col("units_sold") > 0).alias("sold"),
        whole_days(F.col("created_at"), F.col("ended_at")).alias("days_listed"),
    )


def time_to_sale_curve(outcomes: DataFrame, reports: DataFrame) -> DataFrame:
    """Per category and day: the share of listings still unsold (the Kaplan-Meier estimate).

    A listing that is open or ended unsold counts as long as it was on offer, and then leaves
    without a sale. Windows run over one row per category and day.
    """
    last_seen = reports.agg(F.max("reported_at")).scalar()
    watched = F.coalesce("days_listed", whole_days(F.col("created_at"), last_seen))
    days = outcomes.groupBy("category_id", watched.alias("day")).agg(
        F.count(F.lit(1)).alias("_left"), F.count_if("sold").alias("sold_listings")
    )
    by_category = Window.partitionBy("category_id")
    later = by_category.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_category.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = 1 - F.col("sold_listings") / F.col("at_risk")
    return (
        days.withColumn("at_risk", F.sum("_left").over(later))
        .filter(F.col("sold_listings") > 0)
        .select("category_id", "day", "at_risk", "sold_listings", F.product(kept).over(earlier).alias("unsold_share"))
    )


def quality_conversion_trend(outcomes: DataFrame) -> DataFrame:
    """Per creation month and quality score: share of listings sold, and median days to a sale."""
    month = F.trunc("created_at", "month").alias("month")
    return (
        outcomes.groupBy(month, "quality_score")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count("sold").alias("closed_listings"),
            F.count_if("sold").alias("sold_listings"),
            F.median(F.when(F.col("sold"), F.col("days_listed"))).alias("median_days_to_sale"),
        )
        .select(
            "month",
            "quality_score",
            "listings",
            "closed_listings",
            "sold_listings",
            safe_ratio(F.col("sold_listings"), F.col("closed_listings")).alias("sold_share"),
            "median_days_to_sale",
        )
    )


def feature_conversion_effect(features: DataFrame, underpriced: DataFrame) -> DataFrame:
    """Per category and feature: share of closed listings sold with it against without it.

    ``features`` come from ``outcome_features``; ``underpriced`` names listings priced below
    their category's lower quartile. A listing has a feature if any of its loads has it.
    """

    def any_version(test) -> Column:
        return F.exists("versions", lambda v: F.coalesce(test(v), F.lit(False)))

    has = {
        "top_rated": any_version(lambda v: v["top_rated_buying_experience"]),
        "coupons": any_version(lambda v: v["available_coupons"]),
        "priority": any_version(lambda v: v["priority_listing"]),
        "low_shipping": F.coalesce(F.col("shipping_cost") <= CHEAP_SHIPPING_MAX, F.lit(False)),
        "new_condition": any_version(lambda v: condition_is_top(v["condition_id"])),
        "three_images": F.col("image_count") >= MIN_IMAGES,
        "underpriced": F.col("_cheap").isNotNull(),
    }
    cheap = underpriced.select("item_id").distinct().withColumn("_cheap", F.lit(True))
    closed = features.filter(F.col("sold").isNotNull()).join(cheap, "item_id", "left")
    counts = [F.count(F.lit(1)).alias("_all"), F.count_if("sold").alias("_all_sold")]
    for name, test in has.items():
        counts += [F.count_if(test).alias(name), F.count_if(test & F.col("sold")).alias(f"{name}_sold")]
    each = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("n"), F.col(f"{n}_sold").alias("sold")) for n in has])
    rows = closed.groupBy("category_id").agg(*counts).select("category_id", "_all", "_all_sold", F.explode(each).alias("f"))
    shares = rows.select(
        "category_id",
        "f.feature",
        F.col("f.n").alias("with_listings"),
        (F.col("_all") - F.col("f.n")).alias("without_listings"),
        safe_ratio(F.col("f.sold"), F.col("f.n")).alias("with_sold_share"),
        safe_ratio(F.col("_all_sold") - F.col("f.sold"), F.col("_all") - F.col("f.n")).alias("without_sold_share"),
    )
    return shares.withColumn("effect", F.col("with_sold_share") - F.col("without_sold_share"))


def inventory_turnover(outcomes: DataFrame) -> DataFrame:
    """Per category and month: stock, what entered and left it, and sales per mean stock.

    A listing enters in the month it was created and leaves in the month it ended, or its
    first month if the end is reported as earlier. Months without events are filled, so a
    closing stock is always the next month's opening stock.
    """

    def event(when: Column, **one: Column) -> Column:
        counts = [F.coalesce(one.get(c, F.lit(0)).cast("long"), F.lit(0).cast("long")).alias(c) for c in COUNTS]
        return F.struct(F.trunc(when, "month").alias("month"), *counts)

    left = F.when(F.col("sold").isNotNull(), F.greatest("created_at", "ended_at"))
    span = outcomes.agg(
        F.struct(F.trunc(F.min("created_at"), "month").alias("a"), F.trunc(F.max(F.greatest("created_at", "ended_at")), "month").alias("b"))
    ).scalar()
    events = outcomes.select(
        "category_id",
        F.explode(
            F.array(event(F.col("created_at"), listed=F.lit(1)), event(left, sold_listings=F.col("sold"), unsold_listings=~F.col("sold")))
        ).alias("e"),
    ).select("category_id", "e.*")
    months = F.explode(F.sequence(span["a"], span["b"], F.expr("INTERVAL 1 MONTH"))).alias("month")
    grid = outcomes.select("category_id").distinct().select("category_id", months, *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    sums = (
        events.filter(F.col("month").isNotNull())
        .unionByName(grid)
        .groupBy("category_id", "month")
        .agg(*[F.sum(c).alias(c) for c in COUNTS])
    )
    so_far = Window.partitionBy("category_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("listed") - F.col("sold_listings") - F.col("unsold_listings")
    stock = sums.withColumn("closing_stock", F.sum(change).over(so_far)).withColumn("opening_stock", F.col("closing_stock") - change)
    mean = (F.col("opening_stock") + F.col("closing_stock")) / 2
    return stock.select(
        "category_id", "month", "opening_stock", *COUNTS, "closing_stock", safe_ratio(F.col("sold_listings"), mean).alias("turnover")
    )
