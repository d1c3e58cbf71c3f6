"""Aggregate expressions shared by the pricing marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def approx_quantiles(value: Column, qs: list[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles (Greenwald-Khanna sketch); rank error about n / accuracy."""
    return F.percentile_approx(value, qs, accuracy)


def price_band_aggs(price: Column, accuracy: int = 10000) -> list[Column]:
    """Approximate p25, median and p75, mean and sample deviation of a price column.

    All three quantiles come from one sketch per group. Exact quantiles are computed
    by rank in ``operators.quantiles``.
    """
    qs = approx_quantiles(price, QUARTILES, accuracy)
    return [
        qs.alias("_quartiles"),
        F.avg(price).alias("avg_price"),
        F.stddev_samp(price).alias("price_stddev"),
    ]


def unpack_quartiles(col: str = "_quartiles") -> list[Column]:
    """Split a quartile array into price_p25, price_median and price_p75."""
    q = F.col(col)
    return [
        F.get(q, 0).cast("double").alias("price_p25"),
        F.get(q, 1).cast("double").alias("price_median"),
        F.get(q, 2).cast("double").alias("price_p75"),
    ]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, F.when(den != 0, den))
