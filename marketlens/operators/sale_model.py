"""Will a listing sell within a month? A logistic model of its quality and features.

The model learns from listings whose first ``days`` were over, and reported, before a date,
and is applied to listings created later, so it never sees the future of what it predicts.
What it uses: the quality score's parts, the number of images, the price against the median
of its category and currency, and how often the category's listings sell in time. Medians and
category shares come from the training listings too.

The fit is distributed (one pass over the training rows for each step); tables of one row per
category are joined as the planner sees fit.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scores import CHEAP_SHIPPING_MAX, condition_is_top
from marketlens.operators.joins import null_safe_join
from marketlens.operators.marts import listing_features, version_score
from marketlens.operators.outcomes import final_reports

#: Listings that a category's share of sales starts from, sold as often as all are.
PRIOR_LISTINGS = 20.0
#: Prices further from the median than this factor's logarithm count as this far.
FARTHEST_PRICE = 3.0
FEATURES = [
    "log_price",
    "has_price",
    "top_rated",
    "coupons",
    "priority",
    "low_shipping",
    "new_condition",
    "few_images",
    "category_odds",
]


def sale_features(stg: DataFrame) -> DataFrame:
    """One row per listing with what is known when it is offered."""

    def any_version(test) -> Column:
        return F.exists("versions", lambda v: F.coalesce(test(v), F.lit(False))).cast("double")

    listings = listing_features(
        stg,
        category_id=F.max("category_id"),
        created_at=F.min("item_creation_date"),
        price_currency=F.max("price_currency"),
        price=F.min("price_value"),
    )
    score = F.transform("versions", lambda v: version_score(v, F.col("shipping_cost"), F.col("image_count")))
    return listings.select(
        "item_id",
        "category_id",
        "created_at",
        F.array_max(score).alias("quality_score"),
        F.upper("price_currency").alias("price_currency"),
        F.when(F.col("price") > 0, F.col("price")).alias("price"),
        any_version(lambda v: v["top_rated_buying_experience"]).alias("top_rated"),
        any_version(lambda v: v["available_coupons"]).alias("coupons"),
        any_version(lambda v: v["priority_listing"]).alias("priority"),
        F.coalesce((F.col("shipping_cost") <= CHEAP_SHIPPING_MAX).cast("double"), F.lit(0.0)).alias("low_shipping"),
        any_version(lambda v: condition_is_top(v["condition_id"])).alias("new_condition"),
        (F.col("image_count") < 3).cast("double").alias("few_images"),
    )


def sold_in_time(listings: DataFrame, reports: DataFrame, days: int) -> DataFrame:
    """Add ``sold_in_time``: whether the reports tell of a sale within ``days`` of creation."""
    end = F.col("created_at") + F.make_dt_interval(days=F.lit(days))
    sold = (F.col("units_sold") > 0) & (F.col("ended_at") <= end)
    return listings.join(final_reports(reports), "item_id", "left").select(
        *listings.columns, F.coalesce(sold, F.lit(False)).alias("sold_in_time")
    )


class SaleModel:
    """A fitted model with the medians and shares that its features need."""

    def __init__(self, train: DataFrame):
        """Fit on ``sale_features`` with ``sold_in_time``; give them stored, as they are read repeatedly."""
        self.medians = train.groupBy("category_id", "price_currency").agg(
            F.percentile_approx("price", 0.5).alias("_median")
        )
        total = train.agg(F.avg(F.col("sold_in_time").cast("double"))).scalar()
        sold = F.count_if("sold_in_time") + PRIOR_LISTINGS * total
        self.shares = train.groupBy("category_id").agg((sold / (F.count(F.lit(1)) + PRIOR_LISTINGS)).alias("category_share"))
        self.overall = train.agg(F.avg(F.col("sold_in_time").cast("double"))).first()[0]
        rows = self._with_vectors(train).select("features", F.col("sold_in_time").cast("double").alias("label"))
        self.model: LogisticRegressionModel = LogisticRegression(maxIter=30, regParam=1e-4).fit(rows)

    def _with_vectors(self, listings: DataFrame) -> DataFrame:
        known = null_safe_join(listings, self.medians, ["category_id", "price_currency"], "left")
        known = null_safe_join(known, self.shares, ["category_id"], "left")
        share = F.coalesce("category_share", F.lit(self.overall))
        share = F.least(F.greatest(share, F.lit(0.001)), F.lit(0.999))
        gap = F.log(F.col("price") / F.col("_median"))
        gap = F.greatest(F.least(gap, F.lit(FARTHEST_PRICE)), F.lit(-FARTHEST_PRICE))
        ready = (
            known.withColumn("category_share", share)
            .withColumn("category_odds", F.log(share / (1 - share)))
            .withColumn("log_price", F.when(F.col("price").isNotNull() & F.col("_median").isNotNull(), gap).otherwise(0.0))
            .withColumn("has_price", F.col("price").isNotNull().cast("double"))
        )
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(ready)

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_share``, the chance of a sale in time, and the ``category_share`` it should beat."""
        scored = self.model.transform(self._with_vectors(listings))
        return scored.select(
            *listings.columns, "category_share", F.get(vector_to_array("probability"), F.lit(1)).alias("predicted_share")
        )
