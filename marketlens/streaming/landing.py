"""Restartable ingest of landed search pages with Structured Streaming.

Landed page files are read as a file stream (Parquet page tables, or one JSON
response per file). Each micro-batch runs the daily ingest rules
(``plans.ingest_jobs.ingest_pages``) on whole landed dates: marks per landed date
from earlier batches, accepted rows written by replacing their date partitions.
The stream's checkpoint records which files were processed, so a restart never
rereads a processed file and never skips one; a micro-batch replayed after a crash
rewrites the same partitions, page-log part and state versions, so its rows are
not doubled.

``trigger(availableNow=True)`` processes everything landed so far and stops, which
is how a daily scheduler runs it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.plans.ingest_jobs import appended_so_far, ingest_pages, outdated_dates
from marketlens.session import ensure_utc, shared_root
from marketlens.streaming.state import RunningAggregate

# Partition columns of the page log: landed date and micro-batch id.
LANDED = "landed_date"
EPOCH = "epoch"
PAGE_COLUMNS = [f.name for f in schemas.PAGE_TABLE.fields]


def landed_page_stream(
    spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming DataFrame of landed pages in the page-table shape."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(schemas.PAGE_TABLE).parquet(landing)
    if fmt == "json":
        return (
            reader.schema(schemas.PAGE)
            .option("multiLine", True)
            .json(landing)
            .select(
                F.col("_metadata.file_path").alias("page_path"),
                F.col("_metadata.file_modification_time").alias("landed_at"),
                F.lit(None).cast("string").alias("href"),
                F.lit(None).cast("bigint").alias("total"),
                "itemSummaries",
            )
        )
    raise ValueError("fmt is 'parquet' or 'json'")


def run_landing_ingest(
    spark: SparkSession,
    landing: str,
    raw_base: DataFrame,
    target: str,
    checkpoint: str,
    state_root: str | None = None,
    aggregates: Iterable[RunningAggregate] = (),
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    page_log: str | None = None,
) -> None:
    """Ingest every page landed since the last run into the raw table at ``target``.

    ``raw_base`` is the raw table as it stood before any streamed batch. Each running
    aggregate keeps its state by landed date; the dates a micro-batch touches are replaced.

    A landed date may arrive over several micro-batches (pages landing through the
    day, or ``max_files_per_trigger``). Each micro-batch therefore records its pages
    in ``page_log`` (partitioned by landed date and micro-batch id, so a replayed
    micro-batch rewrites its own part) and re-ingests every date it touches from all
    of that date's logged pages: a date is always ingested as one run with one mark,
    and its raw partition is replaced whole. Pages of a date may also land after those of
    later dates. Where that raises a later date's mark, that date is ingested again, so the
    raw table and the aggregates always equal one run over all pages in order. ``page_log``
    defaults to a folder next to ``checkpoint``.
    """
    ensure_utc(spark)
    shared_root(spark)
    aggregates = list(aggregates)
    if aggregates and state_root is None:
        raise ValueError("running aggregates need a state_root")
    log = page_log or checkpoint.rstrip("/") + "_pages"
    log_schema = T.StructType(
        schemas.PAGE_TABLE.fields
        + [T.StructField(LANDED, T.StringType()), T.StructField(EPOCH, T.LongType())]
    )

    def process(pages: DataFrame, epoch: int) -> None:
        landed = F.date_format("landed_at", "yyyy-MM-dd").alias(LANDED)
        (
            pages.select(*PAGE_COLUMNS, landed, F.lit(epoch).cast("long").alias(EPOCH))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LANDED, EPOCH)
            .parquet(log)
        )
        log_pages = spark.read.schema(log_schema).parquet(log)
        dates = sorted(r[0] for r in log_pages.filter(F.col(EPOCH) == epoch).select(LANDED).distinct().collect())
        while dates:
            whole_days = log_pages.filter(F.col(LANDED).isin(*dates))
            ingest_pages(spark, whole_days.select(*PAGE_COLUMNS), raw_base, target, dates=dates)
            accepted = appended_so_far(spark, target).filter(F.col("batch_id").isin(*dates))
            for agg in aggregates:
                agg.replace(accepted, dates, state_root)
            dates = outdated_dates(spark, raw_base, target)

    query = (
        landed_page_stream(spark, landing, fmt, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
