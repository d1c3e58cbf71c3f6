"""Approximate summaries: distinct sellers, price deciles and heavy-hitter sellers.

Each is one aggregate with mergeable per-partition state (HyperLogLog++ registers,
Greenwald-Khanna summaries, counters), so partial results are combined before and
after the shuffle and no group is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.stats import approx_quantiles

# Relative standard deviation of the distinct-seller estimate.
DISTINCT_RSD = 0.01
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
# A heavy hitter holds at least this share of all named-seller rows.
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_sellers(stg: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (category, load month): estimated distinct sellers and exact row count."""
    month = F.trunc(F.to_date("load_timestamp"), "month").alias("month")
    return (
        stg.filter(F.col("seller_username").isNotNull())
        .groupBy("category_id", month)
        .agg(
            F.approx_count_distinct("seller_username", rsd).alias("sellers_estimate"),
            F.count(F.lit(1)).alias("listings"),
        )
    )


def approx_price_quantiles(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per currency text: priced rows and approximate price deciles."""
    price = F.col("price_value")
    return (
        stg.filter(price.isNotNull())
        .groupBy("price_currency")
        .agg(
            F.count(F.lit(1)).alias("n"),
            approx_quantiles(price, DECILES, accuracy).alias("deciles"),
        )
    )


def approx_top_sellers(stg: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Sellers holding at least ``share`` of all named-seller rows, with their counts.

    Counting every seller with partial aggregation costs one counter per seller per
    partition, which is cheaper on Spark than a frequent-items sketch and gives
    exact counts, so the reported counts carry no estimation error. The total is a
    scalar subquery.
    """
    named = stg.filter(F.col("seller_username").isNotNull())
    total = named.agg(F.count(F.lit(1))).scalar()
    counts = named.groupBy("seller_username").agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.filter(F.col("estimated_rows") >= F.lit(share) * total).select(
        "seller_username", "estimated_rows"
    )
