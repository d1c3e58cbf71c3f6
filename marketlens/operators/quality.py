"""Data-quality checks. A check returns its violating rows; an empty result passes.

``quality_report`` evaluates every declared check of the pipeline into one table of
failure counts. Not-null checks of one table share a single aggregate pass. Unique and
relationship checks share the counted keys of each column; relationship checks join those of
child and parent, with a strategy that adaptive execution picks from measured sizes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Currencies the listing source is expected to use.
ACCEPTED_CURRENCIES = ["USD", "EUR", "GBP", "JPY"]
BOOLEAN_VALUES = [True, False]


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (an empty string is not NULL)."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.field`` (repeats kept)."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.filter(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def outside(cols: list[str], values: list) -> Column:
    """True when any of ``cols`` is non-NULL and outside ``values`` (NULL passes)."""
    parts = [F.coalesce(~F.col(c).isin(*values), F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, parts)


def check_accepted_values(df: DataFrame, cols: list[str], values: list) -> DataFrame:
    """Rows where any listed column holds a value outside the set; NULL passes."""
    return df.filter(outside(cols, values))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows with ``col`` below zero; zero and NULL pass."""
    return df.filter(F.col(col) < 0)


@dataclass(frozen=True)
class Check:
    """One declared check: where it applies, what kind it is, and its arguments."""

    table: str
    columns: tuple[str, ...]
    kind: str
    parent: tuple[str, str] | None = None
    values: tuple = ()


def _not_null(table: str, *cols: str) -> list[Check]:
    return [Check(table, (c,), "not_null") for c in cols]


def declared_checks() -> list[Check]:
    """The 54 checks of the pipeline: 50 declared on columns and 4 hand-written."""
    nn = _not_null
    checks: list[Check] = []
    checks += nn("listing_raw", "item_id")
    checks += nn("snap_seller", "seller_username_cleaned")
    checks += nn("staging", "item_id") + [Check("staging", ("item_id",), "unique")]
    checks += nn("fact_item_listing", "item_listing_sk", "item_id")
    checks += [Check("fact_item_listing", ("item_listing_sk",), "unique")]
    checks += [
        Check("fact_item_listing", ("condition_sk",), "relationships", ("dim_condition", "condition_sk")),
        Check("fact_item_listing", ("category_sk",), "relationships", ("dim_category", "category_sk")),
    ]
    checks += [
        Check("fact_item_listing", (c,), "relationships", ("dim_date", "date_sk"))
        for c in ("origin_date_sk", "creation_date_sk", "load_date_sk")
    ]
    for table, key in [
        ("dim_condition", "condition_sk"),
        ("dim_category", "category_sk"),
        ("dim_seller", "seller_sk"),
        ("dim_date", "date_sk"),
    ]:
        checks += nn(table, key) + [Check(table, (key,), "unique")]
    checks += nn("dim_image", "image_sk") + [Check("dim_image", ("image_sk",), "unique")]
    checks += nn("dim_image", "image_url")
    checks += nn("dim_shipping_option", "shipping_option_sk")
    checks += [Check("dim_shipping_option", ("shipping_option_sk",), "unique")]
    checks += nn("dim_shipping_option", "shipping_cost_type", "shipping_currency")
    checks += nn("dim_buying_option", "buying_option_sk")
    checks += [Check("dim_buying_option", ("buying_option_sk",), "unique")]
    checks += nn("dim_buying_option", "buying_option")
    for bridge, key, dim in [
        ("bridge_item_image", "image_sk", "dim_image"),
        ("bridge_item_shipping_option", "shipping_option_sk", "dim_shipping_option"),
        ("bridge_item_buying_option", "buying_option_sk", "dim_buying_option"),
    ]:
        checks += nn(bridge, "item_listing_sk")
        checks += [
            Check(bridge, ("item_listing_sk",), "relationships", ("fact_item_listing", "item_listing_sk"))
        ]
        checks += nn(bridge, key) + [Check(bridge, (key,), "relationships", (dim, key))]
    checks += nn("mart_category_price_bands", "category_sk")
    checks += nn("mart_item_performance", "item_listing_sk", "price_value")
    checks += [Check("mart_item_performance", ("item_listing_sk",), "unique")]
    checks += [
        Check("mart_item_performance", (c,), "accepted_values", values=tuple(BOOLEAN_VALUES))
        for c in ("priority_listing", "top_rated_buying_experience", "available_coupons")
    ]
    checks += nn("mart_condition_price_index", "condition_sk")
    # Hand-written checks.
    checks += [
        Check(
            "fact_item_listing",
            ("priority_listing", "available_coupons", "top_rated_buying_experience"),
            "invalid_booleans_in_facts",
            values=tuple(BOOLEAN_VALUES),
        ),
        Check(
            "fact_item_listing", ("category_sk",), "missing_category_in_fact", ("dim_category", "category_sk")
        ),
        Check("fact_item_listing", ("price_currency",), "valid_price_currency", values=tuple(ACCEPTED_CURRENCIES)),
        Check("mart_item_performance", ("price_value",), "mart_item_performance_price_consistency"),
    ]
    return checks


def _row(check: Check, failures: Column) -> list[Column]:
    return [
        F.lit(check.table).alias("table_name"),
        F.lit(",".join(check.columns)).alias("column_name"),
        F.lit(check.kind).alias("check_name"),
        failures.cast("long").alias("failures"),
    ]


def _key_counts(df: DataFrame, col: str) -> DataFrame:
    """How many rows have each non-NULL value of ``col``.

    Checks of one report that need the keys of the same column all ask for them in this form, so
    Spark shuffles them once.
    """
    return df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))


def quality_report(tables: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """Evaluate checks over named tables into (table, column, check, failures).

    Row-level checks of one table (not-null, accepted values, currency, negative
    price) are counted together in one aggregate over that table.
    """
    checks = checks if checks is not None else declared_checks()
    parts: list[DataFrame] = []
    row_level: dict[str, list[tuple[Check, Column]]] = {}
    for ch in checks:
        df = tables[ch.table]
        if ch.kind == "not_null":
            row_level.setdefault(ch.table, []).append((ch, F.count_if(F.col(ch.columns[0]).isNull())))
        elif ch.kind in ("accepted_values", "invalid_booleans_in_facts", "valid_price_currency"):
            row_level.setdefault(ch.table, []).append((ch, F.count_if(outside(list(ch.columns), list(ch.values)))))
        elif ch.kind == "mart_item_performance_price_consistency":
            row_level.setdefault(ch.table, []).append((ch, F.count_if(F.col(ch.columns[0]) < 0)))
        elif ch.kind == "unique":
            repeated = _key_counts(df, ch.columns[0]).filter("_rows > 1")
            parts.append(repeated.agg(F.count(F.lit(1)).alias("_n")).select(*_row(ch, F.col("_n"))))
        elif ch.kind in ("relationships", "missing_category_in_fact"):
            parent_table, field = ch.parent
            parents = _key_counts(tables[parent_table], field).withColumnRenamed("_rows", "_parents")
            orphans = _key_counts(df, ch.columns[0]).join(parents, "_key", "left").filter("_parents is null")
            parts.append(orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_n")).select(*_row(ch, F.col("_n"))))
        else:
            raise ValueError(f"unknown check kind {ch.kind}")
    for table, items in row_level.items():
        counted = tables[table].agg(*[expr.alias(f"_c{i}") for i, (_, expr) in enumerate(items)])
        rows = F.explode(
            F.array(*[F.struct(*_row(ch, F.col(f"_c{i}"))) for i, (ch, _) in enumerate(items)])
        )
        parts.append(counted.select(rows.alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)
