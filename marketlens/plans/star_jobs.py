"""Jobs that rebuild the star schema, the seller history and the marts.

Each job takes its inputs as DataFrames and an output folder, replaces every table
it owns in full, and returns its main table read back from storage. Rerunning a job
on the same input leaves the same rows (approximate quartiles aside, which stay
within their error bound).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import history, marts, soundness, star
from marketlens.operators.staging import stage_listings
from marketlens.sources.sinks import name_table, name_view, publish_table, publish_view, read_back

STAGING_VIEW = "stg_listings"
#: Parsed rows that a rebuild stores once, for all its tables to read.
STAGED = "staged"
#: The seller history that a rebuild stores when none is given.
SELLER_HISTORY = "snap_seller"
#: Raw rows that a rebuild from sound listings refused, and those it kept.
QUARANTINE = "refused_listings"
SOUND = "sound_listings"

STAR_TABLES = [
    "fact_item_listing",
    "dim_condition",
    "dim_category",
    "dim_date",
    "dim_buying_option",
    "dim_shipping_option",
    "dim_image",
    "dim_seller",
    "bridge_item_buying_option",
    "bridge_item_shipping_option",
    "bridge_item_image",
]

MART_TABLES = ["mart_item_performance", "mart_condition_price_index", "mart_category_price_bands"]

#: The layer that each relation is published in.
LAYERS = {"staging": [STAGING_VIEW], "snapshots": [SELLER_HISTORY], "core": STAR_TABLES, "marts": MART_TABLES}


def star_frames(stg: DataFrame, seller_history: DataFrame | None = None) -> dict[str, DataFrame]:
    """Lazy frames of the fact, seven dimensions and three bridges over ``stg``, and ``stg`` itself.

    The seller dimension comes from ``seller_history`` when given, else from the
    history of ``stg`` itself.
    """
    hist = seller_history if seller_history is not None else history.seller_history(stg)
    return {
        STAGED: stg,
        "fact_item_listing": star.fact_item_listing(stg),
        "dim_condition": star.dim_condition(stg),
        "dim_category": star.dim_category(stg),
        "dim_date": star.dim_date(stg),
        "dim_buying_option": star.dim_buying_option(stg),
        "dim_shipping_option": star.dim_shipping_option(stg),
        "dim_image": star.dim_image(stg),
        "dim_seller": history.dim_seller(hist),
        "bridge_item_buying_option": star.bridge_item_buying_option(stg),
        "bridge_item_shipping_option": star.bridge_item_shipping_option(stg),
        "bridge_item_image": star.bridge_item_image(stg),
    }


def mart_frames(tables: dict[str, DataFrame], exact_bands: bool = False) -> dict[str, DataFrame]:
    """Lazy frames of the three marts over the fact and the staged rows it was built from."""
    fact = tables["fact_item_listing"]
    return {
        "mart_item_performance": marts.mart_item_performance(tables[STAGED]),
        "mart_condition_price_index": marts.mart_condition_price_index(fact),
        "mart_category_price_bands": marts.mart_category_price_bands(fact, exact=exact_bands),
    }


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Tables written by these jobs, read back from ``root/<name>``."""
    return {name: read_back(spark, os.path.join(root, name)) for name in names}


def rebuild_star_schema(
    spark: SparkSession, raw: DataFrame, out_root: str, seller_history: DataFrame | None = None
) -> DataFrame:
    """Rebuild the staging view, fact, dimensions and bridges from the raw table.

    Staging is exposed as the view ``stg_listings``. Its rows are also stored once, so that
    JSON is parsed once however many tables are built from it. Every star table is fully
    replaced under ``out_root``. Returns the written fact.
    """
    stored = os.path.join(out_root, STAGED)
    publish_table(publish_view(stage_listings(raw), STAGING_VIEW), stored)
    stg = read_back(spark, stored)
    if seller_history is None:
        publish_table(history.seller_history(stg), os.path.join(out_root, SELLER_HISTORY))
        seller_history = read_back(spark, os.path.join(out_root, SELLER_HISTORY))
    frames = star_frames(stg, seller_history)
    for name in STAR_TABLES:
        publish_table(frames[name], os.path.join(out_root, name))
    return read_back(spark, os.path.join(out_root, "fact_item_listing"))


def rebuild_marts(spark: SparkSession, star_root: str, out_root: str) -> DataFrame:
    """Rebuild the three marts from written star tables; returns item performance."""
    tables = read_tables(spark, star_root, [STAGED, "fact_item_listing"])
    for name, df in mart_frames(tables).items():
        publish_table(df, os.path.join(out_root, name))
    return read_back(spark, os.path.join(out_root, "mart_item_performance"))


def rebuild_all(spark: SparkSession, raw: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Rebuild staged rows, seller history, star schema and marts; returns all of them, read back."""
    rebuild_star_schema(spark, raw, out_root)
    rebuild_marts(spark, out_root, out_root)
    return read_tables(spark, out_root, [STAGED, SELLER_HISTORY, *STAR_TABLES, *MART_TABLES])


def rebuild_sound(spark: SparkSession, raw: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Rebuild everything from sound, unique listings; refused rows go to a quarantine table.

    The raw rows are stored with a number each, which tells exact copies apart and stays the
    same when a task runs again. The raw table itself is only read. Whole rows are matched with
    the refused numbers, not with those kept: these are fewer, so rows seldom have to move.
    """
    numbered = os.path.join(out_root, "numbered")
    publish_table(raw.withColumn(soundness.ROW, F.monotonically_increasing_id()), numbered)
    rows = read_back(spark, numbered)
    judged = os.path.join(out_root, "judged")
    publish_table(soundness.refused_rows(rows), judged)
    refused = read_back(spark, judged)
    publish_table(refused.select(*soundness.REFUSED_COLUMNS), os.path.join(out_root, QUARANTINE))
    kept = rows.join(refused.select(soundness.ROW), soundness.ROW, "left_anti").drop(soundness.ROW)
    publish_table(kept, os.path.join(out_root, SOUND))
    return rebuild_all(spark, read_back(spark, os.path.join(out_root, SOUND)), out_root)


def publish_layers(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Rebuild every layer in a new folder and give each relation its name, ``layer.table``.

    Names change over only when all tables are written, so SQL users never meet a half-built
    layer. Names last as long as the session's catalog; with a metastore, every session sees
    them. Returns the relations as read back by name, with columns and row counts.
    """
    rebuild_all(spark, raw, out_root)
    for layer, names in LAYERS.items():
        for name in names:
            if name == STAGING_VIEW:
                name_view(spark, os.path.join(out_root, STAGED), name, layer)
            else:
                name_table(spark, os.path.join(out_root, name), name, layer)
    return reduce(DataFrame.unionByName, [_described(spark, layer, n) for layer, names in LAYERS.items() for n in names])


def _described(spark: SparkSession, layer: str, name: str) -> DataFrame:
    relation = spark.table(f"{layer}.{name}")
    kind = "VIEW" if spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW" else "TABLE"
    return relation.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("table_name"),
        F.lit(kind).alias("kind"),
        F.array(*[F.lit(c) for c in relation.columns]).alias("column_names"),
        "row_count",
    )
