"""Suggested listing prices from an additive model of log price.

``log(price) = currency effect + category effect + condition effect``, each effect a
robust location fitted by median polish (Tukey): every round sets one factor's
effects to the median of what the other factors leave unexplained. Medians keep
price typos (a price a hundred times too high) from pulling the fit, and pooling
over additive factors keeps sparse (category, condition, currency) cells from being
estimated from a handful of rows.

Each effect update is one group-by with an approximate median (a mergeable sketch,
so the largest currency is never gathered into one task) over the training rows
joined to the other factors' effect tables. Effect tables have one row per factor
level (currencies, categories, conditions), and are checkpointed every round to
keep the plan short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Factors of the model, each a staged column; currency text is normalised first.
# NULL is a level of its own.
MISSING = "~"
FACTORS = ["f_currency", "f_category", "f_condition"]


def _factor_columns() -> dict[str, Column]:
    return {
        "f_currency": F.upper(F.trim(F.col("price_currency"))),
        "f_category": F.col("category_id"),
        "f_condition": F.col("condition_id"),
    }


ROUNDS = 4
MEDIAN_ACCURACY = 10000


def model_frame(stg: DataFrame, keep: list[str]) -> DataFrame:
    """Staged rows with positive prices: kept columns, factor levels and log price."""
    levels = [F.coalesce(expr, F.lit(MISSING)).alias(name) for name, expr in _factor_columns().items()]
    return stg.filter(F.col("price_value") > 0).select(*keep, *levels, F.log("price_value").alias("_y"))


def _explained(effects: dict[str, DataFrame], rows: DataFrame, skip: str | None = None) -> DataFrame:
    """Rows with ``_fit``: the sum of the effects of every factor except ``skip``."""
    out = rows
    parts: list[Column] = []
    for name, table in effects.items():
        if name == skip:
            continue
        out = out.join(table.withColumnRenamed("effect", f"_e_{name}"), name, "left")
        parts.append(F.coalesce(F.col(f"_e_{name}"), F.lit(0.0)))
    fit = reduce(lambda a, b: a + b, parts) if parts else F.lit(0.0)
    return out.withColumn("_fit", fit).drop(*[f"_e_{n}" for n in effects if n != skip])


def fit_price_model(train: DataFrame, rounds: int = ROUNDS) -> dict[str, DataFrame]:
    """Fit effect tables (level, effect) for every factor by median polish."""
    effects = {
        name: train.select(name).distinct().withColumn("effect", F.lit(0.0)) for name in FACTORS
    }
    for _ in range(rounds):
        for name in FACTORS:
            resid = _explained(effects, train, skip=name)
            effects[name] = (
                resid.groupBy(name)
                .agg(
                    F.percentile_approx(F.col("_y") - F.col("_fit"), 0.5, MEDIAN_ACCURACY).alias("effect")
                )
                .checkpoint()
            )
    return effects


def predict_price(effects: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_price`` = exp(sum of effects); unseen levels add 0."""
    return _explained(effects, rows).withColumn("predicted_price", F.exp("_fit")).drop("_fit")
