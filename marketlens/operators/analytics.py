"""Category, country, marketplace and seller reports over staged listings.

Unless said otherwise a report counts every staged row (a listing loaded twice
counts twice), pools currencies, and treats a NULL category, country or marketplace
as a group of its own. Group-bys run with partial aggregation before the shuffle, so
a hot category or seller costs one partial row per partition. Per-row features
(quality score, cheapest shipping, image count) are computed from the row's own
arrays with higher-order functions inside whole-stage code generation: no Python
and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.scores import row_quality_score
from marketlens.functions.stats import QUARTILES, safe_ratio
from marketlens.operators.joins import null_safe_join
from marketlens.operators.quantiles import grouped_quantiles
from marketlens.operators.topk import top_k_per_group
from marketlens.schemas import ANONYMOUS

# Condition codes compared by the new-versus-used report.
NEW_CONDITION_ID = "1000"
USED_CONDITION_ID = "3000"
# Score from which a listing counts as high quality.
HIGH_QUALITY_SCORE = 4
# Deviations from the category mean beyond which a price is an outlier.
OUTLIER_DEVIATIONS = 3.0


def _priced(stg: DataFrame) -> DataFrame:
    return stg.filter(F.col("price_value").isNotNull())


def new_vs_used_price_premium(stg: DataFrame) -> DataFrame:
    """Per category: median price of new against used listings (exact medians)."""
    kind = (
        F.when(F.col("condition_id") == F.lit(NEW_CONDITION_ID), F.lit("new"))
        .when(F.col("condition_id") == F.lit(USED_CONDITION_ID), F.lit("used"))
    )
    rows = (
        _priced(stg)
        .filter(F.col("condition_id").isin(NEW_CONDITION_ID, USED_CONDITION_ID))
        .select("category_id", kind.alias("_kind"), "price_value")
    )
    counts = rows.groupBy("category_id").agg(
        F.count_if(F.col("_kind") == "new").alias("new_count"),
        F.count_if(F.col("_kind") == "used").alias("used_count"),
    )
    medians = grouped_quantiles(rows, ["category_id", "_kind"], "price_value", [0.5], ["_median"])
    pivoted = medians.groupBy("category_id").agg(
        F.max(F.when(F.col("_kind") == "new", F.col("_median"))).alias("new_median"),
        F.max(F.when(F.col("_kind") == "used", F.col("_median"))).alias("used_median"),
    )
    return (
        _join_on_category(counts.filter((F.col("new_count") > 0) & (F.col("used_count") > 0)), pivoted)
        .withColumn("premium", safe_ratio(F.col("new_median"), F.col("used_median")))
        .select("category_id", "new_count", "used_count", "new_median", "used_median", "premium")
    )


def condition_price_by_category(stg: DataFrame) -> DataFrame:
    """Per (category, condition): rows, priced rows and price level."""
    price = F.col("price_value")
    return stg.groupBy("category_id", "condition_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(price).alias("priced"),
        F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def category_price_volatility(stg: DataFrame) -> DataFrame:
    """Categories ranked by coefficient of variation of price (ties share a rank).

    The ranking window runs over the per-category aggregate, one row per category,
    not over listings.
    """
    price = F.col("price_value")
    per_category = (
        _priced(stg)
        .groupBy("category_id")
        .agg(
            F.count(price).alias("n"),
            F.avg(price).alias("mean_price"),
            F.stddev_samp(price).alias("stddev_price"),
        )
        .filter((F.col("n") >= 2) & (F.col("mean_price") > 0))
        .withColumn("cv", F.col("stddev_price") / F.col("mean_price"))
    )
    return per_category.withColumn(
        "volatility_rank", F.rank().over(Window.orderBy(F.col("cv").desc())).cast("int")
    )


def _scored(stg: DataFrame) -> DataFrame:
    return stg.withColumn("_score", row_quality_score())


def country_category_performance(stg: DataFrame) -> DataFrame:
    """Per (location country, category): volume, mean score, mean price, top-rated share."""
    return (
        _scored(stg)
        .groupBy("item_location_country", "category_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("_score").alias("avg_score"),
            F.avg("price_value").alias("avg_price"),
            F.count_if(F.col("top_rated_buying_experience")).alias("_top"),
        )
        .select(
            "item_location_country",
            "category_id",
            "listings",
            "avg_score",
            "avg_price",
            (F.col("_top") / F.col("listings")).alias("top_rated_share"),
        )
    )


def marketplace_listing_quality(stg: DataFrame) -> DataFrame:
    """Per marketplace: volume, mean and best score, share of high-quality listings."""
    return (
        _scored(stg)
        .groupBy("listing_marketplace_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("_score").alias("avg_score"),
            F.count_if(F.col("_score") >= HIGH_QUALITY_SCORE).alias("_high"),
            F.max("_score").cast("int").alias("max_score"),
        )
        .select(
            "listing_marketplace_id",
            "listings",
            "avg_score",
            (F.col("_high") / F.col("listings")).alias("high_quality_share"),
            "max_score",
        )
    )


def quality_price_relationship(stg: DataFrame) -> DataFrame:
    """Per category: Pearson correlation of quality score and price.

    NULL with fewer than two rows or when either variable is constant.
    """
    score = F.col("_score").cast("double")
    price = F.col("price_value")
    return (
        _scored(_priced(stg))
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_pop(score, price).alias("_cov"),
            F.var_pop(score).alias("_vs"),
            F.var_pop(price).alias("_vp"),
        )
        .select(
            "category_id",
            "n",
            F.when(
                (F.col("n") >= 2) & (F.col("_vs") > 0) & (F.col("_vp") > 0),
                F.col("_cov") / F.sqrt(F.col("_vs") * F.col("_vp")),
            ).alias("correlation"),
        )
    )


def coupon_price_effect(stg: DataFrame) -> DataFrame:
    """Per category: mean price with and without coupons, and the difference."""
    coupons = F.col("available_coupons")
    price = F.col("price_value")
    return (
        _priced(stg)
        .filter(coupons.isNotNull())
        .groupBy("category_id")
        .agg(
            F.count_if(coupons).alias("with_count"),
            F.count_if(~coupons).alias("without_count"),
            F.avg(F.when(coupons, price)).alias("with_avg"),
            F.avg(F.when(~coupons, price)).alias("without_avg"),
        )
        .withColumn("difference", F.col("with_avg") - F.col("without_avg"))
    )


def underpriced_listings(fact: DataFrame) -> DataFrame:
    """Fact rows priced below their category's exact lower quartile.

    The quartile table has one row per category key; the planner broadcasts it
    when its measured size is small and shuffles otherwise.
    """
    p25 = grouped_quantiles(fact, ["category_sk"], "price_value", [0.25], ["price_p25"])
    return (
        fact.filter(F.col("price_value").isNotNull())
        .select("item_id", "category_sk", "price_value")
        .join(p25, "category_sk")
        .filter(F.col("price_value") < F.col("price_p25"))
        .select(
            "item_id",
            "category_sk",
            "price_value",
            "price_p25",
            F.when(F.col("price_p25") > 0, F.col("price_value") / F.col("price_p25")).alias("price_ratio"),
        )
    )


def _join_on_category(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Join per-category statistics back to rows; a NULL category matches itself."""
    return null_safe_join(rows, stats, ["category_id"])


def category_price_outliers(stg: DataFrame) -> DataFrame:
    """Rows more than three sample deviations from their category's mean price."""
    price = F.col("price_value")
    stats = stg.groupBy("category_id").agg(
        F.avg(price).alias("category_mean"), F.stddev_samp(price).alias("category_stddev")
    )
    rows = _priced(stg).select("item_id", "category_id", "price_value")
    return (
        _join_on_category(rows, stats)
        .filter(
            (F.col("category_stddev") > 0)
            & (F.abs(price - F.col("category_mean")) > F.lit(OUTLIER_DEVIATIONS) * F.col("category_stddev"))
        )
        .select(
            "item_id",
            "category_id",
            "price_value",
            "category_mean",
            "category_stddev",
            ((price - F.col("category_mean")) / F.col("category_stddev")).alias("z"),
        )
    )


def top_sellers_per_category(stg: DataFrame, k: int = 5) -> DataFrame:
    """The five named sellers with most distinct listings in each category."""
    counts = (
        stg.filter(F.col("seller_username").isNotNull())
        .groupBy("category_id", "seller_username")
        .agg(F.count_distinct("item_id").alias("listings"))
    )
    ranked = top_k_per_group(
        counts,
        ["category_id"],
        [F.col("listings").desc(), F.col("seller_username").asc()],
        k,
        rank_col="seller_rank",
        salt_col="seller_username",
    )
    return ranked.select(
        "category_id", F.col("seller_rank").cast("int").alias("seller_rank"), "seller_username", "listings"
    )


def offers_free_shipping():
    """True when a staged row offers a FIXED shipping option costing exactly 0."""
    return F.coalesce(
        F.exists(
            "shipping_options",
            lambda o: (o["shippingCostType"] == F.lit("FIXED"))
            & (o["shippingCost"]["value"].try_cast("double") == F.lit(0.0)),
        ),
        F.lit(False),
    )


def free_shipping_share(stg: DataFrame) -> DataFrame:
    """Per category: share of rows offering at least one free fixed-cost option."""
    return (
        stg.groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_if(offers_free_shipping()).alias("free_shipping"),
        )
        .withColumn("share", F.col("free_shipping") / F.col("listings"))
    )


def buying_option_mix(stg: DataFrame) -> DataFrame:
    """Per (category, buying option): distinct listings offering it and their share."""
    offered = (
        stg.select("category_id", "item_id", F.explode("buying_options").alias("buying_option"))
        .groupBy("category_id", "buying_option")
        .agg(F.count_distinct("item_id").alias("listings"))
    )
    totals = stg.groupBy("category_id").agg(F.count_distinct("item_id").alias("_items"))
    return _join_on_category(offered, totals).select(
        "category_id",
        "buying_option",
        "listings",
        (F.col("listings") / F.col("_items")).alias("share"),
    )


def image_count_distribution(performance: DataFrame) -> DataFrame:
    """Per image count of the item-performance mart: listings and mean score."""
    return performance.groupBy("image_count").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("listing_quality_score").alias("avg_score")
    )


def daily_new_listings(stg_with_batch: DataFrame) -> DataFrame:
    """Per (load batch, category): rows, distinct listings and sellers, mean price."""
    return stg_with_batch.groupBy("batch_id", "category_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.count_distinct("seller_username").alias("distinct_sellers"),
        F.avg("price_value").alias("avg_price"),
    )


def rolling_category_median_price(stg: DataFrame, days: int = 7) -> DataFrame:
    """Per category and load day: median price over the ``days`` days ending that day.

    Each (category, day, price) is counted once, then copied forward to the days
    whose window contains it, and an exact weighted median is taken per (category,
    day) by rank (``operators.quantiles``). Work is ``days`` times the number of
    distinct prices per day; no task sorts a category's whole history.
    """
    priced = _priced(stg).select("category_id", F.to_date("load_timestamp").alias("day"), "price_value")
    counted = priced.groupBy("category_id", "day", "price_value").agg(F.count(F.lit(1)).alias("_n"))
    present = priced.select("category_id", F.col("day").alias("_target")).distinct()
    spread = counted.select(
        "category_id",
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("_target"),
        "price_value",
        "_n",
    )
    p = present.withColumnRenamed("category_id", "_pc")
    in_window = spread.join(
        p,
        spread["category_id"].eqNullSafe(p["_pc"]) & (spread["_target"] == p["_target"]),
        "left_semi",
    )
    sizes = in_window.groupBy("category_id", "_target").agg(F.sum("_n").alias("window_rows"))
    medians = grouped_quantiles(in_window, ["category_id", "_target"], "price_value", [0.5], ["median_price"], weight="_n")
    return null_safe_join(sizes, medians, ["category_id", "_target"]).select(
        "category_id", F.col("_target").alias("day"), "window_rows", "median_price"
    )


def monthly_category_price_bands(stg: DataFrame) -> DataFrame:
    """Per category and creation month: exact interpolated price quartiles."""
    rows = _priced(stg).select(
        "category_id", F.trunc(F.to_date("item_creation_date"), "month").alias("month"), "price_value"
    )
    sizes = rows.groupBy("category_id", "month").agg(F.count(F.lit(1)).alias("n"))
    bands = grouped_quantiles(
        rows, ["category_id", "month"], "price_value", QUARTILES, ["price_p25", "price_median", "price_p75"]
    )
    return null_safe_join(sizes, bands, ["category_id", "month"]).select(
        "category_id", "month", "n", "price_p25", "price_median", "price_p75"
    )


def seller_listing_summary(stg: DataFrame) -> DataFrame:
    """Per seller (anonymous listings together): volume, spread, price, score, feedback."""
    seller = F.col("seller_username_cleaned")
    return (
        _scored(stg)
        .groupBy("seller_username_cleaned")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("item_id").alias("distinct_items"),
            F.count_distinct("category_id").alias("categories"),
            F.avg("price_value").alias("avg_price"),
            F.avg("_score").alias("avg_score"),
            F.max(F.struct("load_timestamp", "seller_feedback_score")).alias("_latest"),
        )
        .select(
            "seller_username_cleaned",
            "listings",
            "distinct_items",
            "categories",
            "avg_price",
            "avg_score",
            F.when(seller != F.lit(ANONYMOUS), F.col("_latest.seller_feedback_score"))
            .cast("int")
            .alias("latest_feedback_score"),
        )
    )


def conflicting_dimension_labels(dim_condition: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Condition and category ids carrying more than one label (NULL counts as one)."""

    def conflicts(dim: DataFrame, name: str, id_col: str, label_col: str) -> DataFrame:
        label = F.col(label_col)
        return (
            dim.groupBy(id_col)
            .agg(
                F.array_sort(F.collect_set(label)).alias("labels"),
                (F.count_distinct(label) + F.max(label.isNull().cast("int"))).alias("n_labels"),
            )
            .filter(F.col("n_labels") > 1)
            .select(
                F.lit(name).alias("dimension"),
                F.col(id_col).alias("id"),
                "labels",
                F.col("n_labels").cast("long").alias("n_labels"),
            )
        )

    return conflicts(dim_condition, "condition", "condition_id", "condition").unionByName(
        conflicts(dim_category, "category", "category_id", "category_name")
    )


def seller_price_positioning(stg: DataFrame) -> DataFrame:
    """Per named seller, category and currency: the seller's median price against the
    median of all listings in that category and currency.

    Prices are compared within one currency text, as they are not converted.
    ``price_index`` is the seller's median over the market's, NULL when the market
    median is 0.
    """
    priced = _priced(stg).select("seller_username", "category_id", "price_currency", "price_value")
    named = priced.filter(F.col("seller_username").isNotNull())
    market_keys = ["category_id", "price_currency"]
    seller_keys = ["seller_username"] + market_keys
    sizes = named.groupBy(*seller_keys).agg(F.count(F.lit(1)).alias("listings"))
    seller = grouped_quantiles(named, seller_keys, "price_value", [0.5], ["seller_median"])
    market = grouped_quantiles(priced, market_keys, "price_value", [0.5], ["market_median"])
    return (
        null_safe_join(null_safe_join(sizes, seller, seller_keys), market, market_keys)
        .withColumn("price_index", safe_ratio(F.col("seller_median"), F.col("market_median")))
        .select(*seller_keys, "listings", "seller_median", "market_median", "price_index")
    )
