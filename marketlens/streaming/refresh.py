"""The daily refresh: stream newly landed pages in, then rebuild everything after.

Order matters and is fixed: ingest, then seller history, then the star schema
(whose seller dimension reads the new history), then the marts. Every table after
ingest is rebuilt in full from the grown raw table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas
from marketlens.operators import history
from marketlens.operators.staging import stage_listings
from marketlens.plans import star_jobs
from marketlens.plans.ingest_jobs import appended_so_far, current_raw
from marketlens.sources.sinks import publish_table, read_back
from marketlens.streaming.landing import run_landing_ingest


def daily_refresh(
    spark: SparkSession,
    landing: str,
    raw_base: DataFrame,
    seller_snapshot: DataFrame,
    work: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Run one incremental daily refresh under ``work``; returns the streamed rows.

    ``work`` holds the stream checkpoint, the appended raw partitions
    (``listing_raw``), the new seller snapshot, the star tables and the marts. Rerun
    with the same ``work`` to pick up pages landed since: processed pages are not
    read again, and a run with no new pages appends nothing.
    """
    target = os.path.join(work, "listing_raw")
    run_landing_ingest(
        spark,
        landing,
        raw_base,
        target,
        os.path.join(work, "checkpoint"),
        fmt=fmt,
        max_files_per_trigger=max_files_per_trigger,
    )
    grown = current_raw(spark, raw_base, target)
    # The merge reads the observations several times; stored, they are taken from the raw table once.
    seen_path = os.path.join(work, "seller_observations")
    publish_table(history.seller_observations(stage_listings(grown)), seen_path)
    snapshot_path = os.path.join(work, "seller_snapshot")
    publish_table(history.scd2_apply(seller_snapshot, read_back(spark, seen_path)), snapshot_path)
    snapshot = read_back(spark, snapshot_path, schemas.SELLER_HISTORY)
    star_root = os.path.join(work, "star")
    star_jobs.rebuild_star_schema(spark, grown, star_root, seller_history=snapshot)
    star_jobs.rebuild_marts(spark, star_root, os.path.join(work, "marts"))
    return appended_so_far(spark, target)
