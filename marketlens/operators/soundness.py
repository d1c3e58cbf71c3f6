"""Which raw listings are sound enough to build tables from, and why the others are not.

A listing needs a price of 0 or more in a known currency, and counts once: of its sound rows the
latest one stays. Choosing it aggregates narrow values per listing, so a listing that was
loaded very often is combined where its rows lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENCIES = ["USD", "EUR", "GBP", "JPY"]
REFUSED_COLUMNS = ["item_id", "load_timestamp", "price_value", "reason"]
ROW = "_row"


def row_fault() -> Column:
    """What is wrong with a raw row by itself, NULL if nothing is."""
    price = F.col("price_value")
    return (
        F.when(price.isNull(), "missing_price")
        .when(price < 0, "negative_price")
        .when(~F.col("price_currency").isin(CURRENCIES), "foreign_currency")
    )


def refused_rows(rows: DataFrame) -> DataFrame:
    """The rows to refuse, with their number and the reason; all others are to be kept.

    ``rows`` are raw rows with a stored number of their own in ``_row``. The kept row of a listing
    has the greatest load time, then price, then title.
    """
    judged = rows.withColumn("reason", row_fault())
    latest = F.max(F.struct("load_timestamp", "price_value", "title", ROW))[ROW].alias(ROW)
    chosen = judged.filter("reason is null").groupBy("item_id").agg(latest).select(ROW)
    refused = judged.select(ROW, *REFUSED_COLUMNS).join(chosen, ROW, "left_anti")
    return refused.withColumn("reason", F.coalesce("reason", F.lit("repeated")))
