"""Ingest jobs over landed pages, and their named queries.

``ingest_pages`` is the daily ingest: it flattens every landed listing, refuses
undated and not-newer ones (per landed date, see ``operators.ingest``), appends the
rest to the raw table partitioned by ``batch_id`` and, optionally, writes the
refused ones to a quarantine table. Partitions are replaced, never appended to, so
rerunning a date (a replay after a failure, or a restarted stream) leaves the raw
table as one clean run would.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import ingest
from marketlens.operators.erasure import ERASED_SCHEMA, erase_from_rows, erased_path
from marketlens.session import ensure_utc, run_folder, shared_root
from marketlens.sources.sinks import append_raw, publish_table, read_back, replace_partitions, write_partitions
from marketlens.sources.tables import Tables, read_if_present

DEFAULT_REPLAY_DATE = "2025-05-15"
#: The batch of listings that were refused for their age alone and taken in afterwards.
RECOVERED = "recovered"
#: Declared, so that a run that refuses nothing reads back as an empty table.
QUARANTINE_SCHEMA = "page_path string, item_id string, creation_text string, reason string, landed_date date"


#: What is known of each run, stored beside the raw table: its mark, and the newest row it appended.
RUNS_SCHEMA = "_mark timestamp, _newest timestamp, batch_id string"
#: The entry for all rows that were there before any landed date.
BEFORE = "before"


def current_raw(spark: SparkSession, base: DataFrame, target: str) -> DataFrame:
    """The raw table as ingest sees it: the existing rows plus appended partitions."""
    appended = read_if_present(spark, target, schemas.RAW)
    return base if appended is None else base.unionByName(appended.select(*schemas.RAW_COLUMNS))


def _runs_path(target: str) -> str:
    return target.rstrip("/") + "_runs"


def _known_runs(spark: SparkSession, raw: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """The newest creation time before any landed date, and the runs recorded since.

    The raw table is read for it once; later runs find it recorded.
    """
    path = _runs_path(target)
    known = read_if_present(spark, path, RUNS_SCHEMA)
    if known is None:
        first = raw.agg(F.max("item_creation_date").alias("_newest"))
        write_partitions(first.select(F.lit(None).cast("timestamp").alias("_mark"), "_newest", F.lit(BEFORE).alias("batch_id")), path)
        known = spark.read.schema(RUNS_SCHEMA).parquet(path)
    before = F.col("batch_id") == BEFORE
    return known.filter(before).select(F.col("_newest").alias("item_creation_date")), known.filter(~before)


def outdated_dates(spark: SparkSession, raw: DataFrame, target: str) -> list[str]:
    """Landed dates that must be ingested again, as pages of an earlier date came later."""
    base, runs = _known_runs(spark, raw, target)
    return sorted(r[0] for r in ingest.outdated_runs(runs, base).collect())


def ingest_pages(
    spark: SparkSession,
    pages: DataFrame,
    raw: DataFrame,
    target: str,
    quarantine: str | None = None,
    dates: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append the accepted listings of ``pages`` to the raw table at ``target``.

    ``raw`` is the raw table before any landed page was ingested. Returns the marks of the run
    (``batch_id``, ``_mark``, ``_newest``: one row per landed date, stored) and the accepted
    rows (lazy; deterministic given the pages, as the marks are stored). Every landed date
    must be wholly inside ``pages``: its partition is replaced, and emptied if nothing is
    accepted any more. ``dates`` names dates to replace even if no page of theirs is left.

    Marks come from a table of one row per date, kept beside ``target``, so a run reads neither
    the raw table nor what was appended before. Names of erased sellers (``operators.erasure``)
    are read from there too, and never stored again.
    """
    shared_root(spark)
    base, runs = _known_runs(spark, raw, target)
    erased = read_if_present(spark, erased_path(target), ERASED_SCHEMA)
    flat = ingest.landed_rows(pages)
    if erased is not None:
        flat = erase_from_rows(flat, erased)
    landed = pages.select(F.date_format("landed_at", "yyyy-MM-dd").alias("batch_id"))
    if dates:
        landed = landed.unionByName(spark.createDataFrame([(d,) for d in dates], "batch_id string"))
    # Dates without any listing take part too.
    dated = flat.select("batch_id", "item_creation_date").unionByName(
        landed.distinct().withColumn("item_creation_date", F.lit(None).cast("timestamp"))
    )
    earlier = runs.select("batch_id", F.col("_newest").alias("item_creation_date"))
    marks = ingest.run_marks(base, earlier, dated).checkpoint()
    named = sorted(r[0] for r in marks.select("batch_id").collect())
    classified = ingest.classify_landed(flat, marks)
    accepted = ingest.accepted_rows(classified)
    append_raw(accepted, target, named)
    if quarantine is not None:
        refused = ingest.refused_rows(classified).withColumn(
            "landed", F.date_format("landed_date", "yyyy-MM-dd")
        )
        replace_partitions(refused, quarantine, "landed", named)
    write_partitions(marks.select("_mark", "_newest", "batch_id"), _runs_path(target))
    return marks, accepted


def appended_so_far(spark: SparkSession, target: str) -> DataFrame:
    """All rows appended at ``target``; none if nothing was ever accepted."""
    found = read_if_present(spark, target, schemas.RAW)
    return spark.createDataFrame([], schemas.RAW) if found is None else found.select(*schemas.RAW_COLUMNS)


def appended_rows(spark: SparkSession, target: str, batches: DataFrame) -> DataFrame:
    """Rows of ``target`` in the given batches, in the raw table's columns."""
    return appended_so_far(spark, target).join(F.broadcast(batches), "batch_id", "left_semi").select(
        *schemas.RAW_COLUMNS
    )


def recover_late(spark: SparkSession, pages: DataFrame, raw: DataFrame, target: str) -> None:
    """Append the listings of ``pages`` that were lost only because newer ones had landed before.

    These are the listings refused as not newer whose item id is neither in ``raw``, the table
    before any landed page, nor among the rows appended at ``target``. A listing without an item
    id can't be told from one already held, so it stays refused; repeats are kept. Only landed
    dates that were ingested count.

    The rows form the batch ``recovered``, which each run replaces: nothing doubles, and a
    listing that an ingest has accepted since then leaves it. They are no newer than what is
    held already and no run is recorded for them, so later ingests decide as before. ``pages``
    must hold all pages to recover from.
    """
    work = run_folder(spark, "recover")
    runs = read_if_present(spark, _runs_path(target), RUNS_SCHEMA)
    if runs is None:
        return
    flat = ingest.landed_rows(pages)
    erased = read_if_present(spark, erased_path(target), ERASED_SCHEMA)
    if erased is not None:
        flat = erase_from_rows(flat, erased)
    # Stored, so that its size is known when the raw table is searched for it: a small one is
    # broadcast, and then the raw table isn't shuffled.
    late_path = os.path.join(work, "late")
    publish_table(ingest.late_rows(ingest.classify_landed(flat, runs)), late_path)
    late = read_back(spark, late_path, schemas.RAW)
    regular = appended_so_far(spark, target).filter(F.col("batch_id") != RECOVERED)
    ids = raw.select("item_id").unionByName(regular.select("item_id"))
    held = ids.join(late.select("item_id").distinct(), "item_id", "left_semi").distinct().checkpoint()
    lost = late.join(held, "item_id", "left_anti").withColumn("batch_id", F.lit(RECOVERED))
    append_raw(lost.select(*schemas.RAW_COLUMNS), target, [RECOVERED])


# Named queries --------------------------------------------------------------------


def _tables(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def read_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed listing element, declared fields only."""
    return ingest.read_search_pages(_tables(spark, root).search_pages())


def flatten_listings(spark: SparkSession, root: str) -> DataFrame:
    """Landed listing elements as raw-table rows, nothing filtered."""
    return ingest.flatten_listings(_tables(spark, root).search_pages())


def drop_undated(spark: SparkSession, root: str) -> DataFrame:
    """Flattened landed listings with a parseable creation date."""
    return ingest.drop_undated(ingest.flatten_listings(_tables(spark, root).search_pages()))


def high_water_mark_filter(spark: SparkSession, root: str) -> DataFrame:
    """Dated landed listings created after the raw table's latest creation time."""
    t = _tables(spark, root)
    dated = ingest.drop_undated(ingest.flatten_listings(t.search_pages()))
    return ingest.high_water_mark_filter(dated, t.listing_raw())


def ingest_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily ingest over every landed date; returns the appended rows."""
    t = _tables(spark, root)
    target = os.path.join(run_folder(spark, "ingest"), "listing_raw")
    marks, _ = ingest_pages(spark, t.search_pages(), t.listing_raw(), target)
    return appended_rows(spark, target, marks.select("batch_id"))


def listing_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed listings the daily ingest refused, with the reason; written to a
    quarantine table and returned read back."""
    t = _tables(spark, root)
    run = run_folder(spark, "ingest")
    quarantine = os.path.join(run, "listing_quarantine")
    ingest_pages(spark, t.search_pages(), t.listing_raw(), os.path.join(run, "listing_raw"), quarantine)
    return read_back(spark, quarantine, QUARANTINE_SCHEMA).select("page_path", "landed_date", "item_id", "creation_text", "reason")


def replay_batch(spark: SparkSession, root: str, date: str = DEFAULT_REPLAY_DATE) -> DataFrame:
    """Ingest everything, then replay one landed date twice; returns that date's rows.

    A replay takes its mark from earlier batches only and replaces only its own
    partition, so the rows equal those of the first run.
    """
    t = _tables(spark, root)
    target = os.path.join(run_folder(spark, "ingest"), "listing_raw")
    pages = t.search_pages()
    ingest_pages(spark, pages, t.listing_raw(), target)
    day_pages = pages.filter(F.date_format("landed_at", "yyyy-MM-dd") == F.lit(date))
    for _ in range(2):
        ingest_pages(spark, day_pages, t.listing_raw(), target, dates=[date])
    return appended_so_far(spark, target).filter(F.col("batch_id") == F.lit(date))


def recover_late_listings(spark: SparkSession, root: str) -> DataFrame:
    """Ingest everything, then take in the listings lost only for landing late; returns those."""
    t = _tables(spark, root)
    target = os.path.join(run_folder(spark, "ingest"), "listing_raw")
    ingest_pages(spark, t.search_pages(), t.listing_raw(), target)
    recover_late(spark, t.search_pages(), t.listing_raw(), target)
    return appended_so_far(spark, target).filter(F.col("batch_id") == RECOVERED)
