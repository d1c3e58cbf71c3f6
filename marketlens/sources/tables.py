"""Readers for the stored tables and for landed search pages.

Every reader applies a declared schema and selects columns by name, so Catalyst
prunes unread columns (nested fields included) at the Parquet or JSON scan and
pushes filters down to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.session import table_path


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw listing table (28 columns plus ``batch_id``) at ``path``."""
    return _read(spark, path, schemas.RAW)


def scan_seller_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A stored type-2 seller history at ``path``."""
    return _read(spark, path, schemas.SELLER_HISTORY)


def scan_page_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages stored as a table: one row per response, nested listings kept.

    Undeclared nested fields are not read.
    """
    return _read(spark, path, schemas.PAGE_TABLE)


def read_landed_json(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Landed JSON responses, one per file, as page-table rows.

    ``page_path`` is the file, ``landed_at`` its modification time. Pretty-printed
    files need ``multiline=True``; JSON Lines files (one response per line) do not.
    """
    df = (
        spark.read.schema(schemas.PAGE)
        .option("multiLine", multiline)
        .json(path)
        .select(
            F.col("_metadata.file_path").alias("page_path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.lit(None).cast("string").alias("href"),
            F.lit(None).cast("bigint").alias("total"),
            "itemSummaries",
        )
    )
    return df


class Tables:
    """The tables of one folder, each stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def listing_raw(self) -> DataFrame:
        return scan_raw(self.spark, self.path("listing_raw"))

    def search_pages(self) -> DataFrame:
        return scan_page_table(self.spark, self.path("search_pages"))

    def seller_snapshot(self) -> DataFrame:
        return scan_seller_snapshot(self.spark, self.path("seller_snapshot"))

    def listing_sightings(self) -> DataFrame:
        """Later loads that found a listing of the raw table still on offer."""
        return _read(self.spark, self.path("listing_sightings"), schemas.SIGHTINGS)

    def listing_outcomes(self) -> DataFrame:
        """Reports of how listings ended, corrections and copies included."""
        return _read(self.spark, self.path("listing_outcomes"), schemas.OUTCOMES)
