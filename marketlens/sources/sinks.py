"""Writers: full table replacement, idempotent batch partitions, named views.

Parquet has no in-place merge, so every writer either replaces a whole table or
replaces whole partitions. Both make a rerun of the same step leave the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_if_present

PARTITION_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
#: Most stored text is hex keys and URLs. This codec halves hex digits, which Spark's default leaves as they are.
COMPRESSION = "zstd"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` by name to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


def _qualified(spark: SparkSession, name: str, layer: str | None) -> str:
    """``layer.name``, with the layer made if it is new; the default namespace without one."""
    if layer is None:
        return f"`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    return f"`{layer}`.`{name}`"


def name_table(spark: SparkSession, path: str, name: str, layer: str | None = None) -> None:
    """Let SQL users read the table at ``path`` as ``layer.name``.

    The name may have stood for an older version elsewhere; those files are left alone, so
    queries that are still reading them end well.
    """
    table = _qualified(spark, name, layer)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def name_view(spark: SparkSession, path: str, name: str, layer: str | None = None) -> None:
    """Let SQL users read the rows at ``path`` through the view ``layer.name``."""
    spark.sql(f"CREATE OR REPLACE VIEW {_qualified(spark, name, layer)} AS SELECT * FROM parquet.`{path}`")


def write_partitions(df: DataFrame, path: str, partition_col: str = "batch_id") -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Dynamic partition overwrite makes a replayed batch replace its own partition
    instead of doubling it, and leaves every other partition untouched. The data is
    not repartitioned by the partition column: a large day would then be written by
    a single task. Spark's writer sorts each task's rows by partition instead.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_partitions(rows: DataFrame, path: str, column: str, names: list[str]) -> None:
    """Replace the partitions ``names`` of the table at ``path``, those without new rows too.

    Dynamic partition overwrite leaves a partition alone that ``rows`` has nothing for. Where
    such a partition holds rows of an earlier run, an empty one takes its place. ``rows`` must
    not read from ``path``.
    """
    spark = rows.sparkSession
    stored = read_if_present(spark, path, rows.schema)

    def held(df: DataFrame) -> set[str]:
        return {r[0] for r in df.select(F.col(column).cast("string")).distinct().collect()}

    old = held(stored.filter(F.col(column).isin(*names))) if stored is not None and names else set()
    write_partitions(rows, path, column)
    if old:
        empty = rows.drop(column).limit(0)
        for name in sorted(old - held(rows)):
            empty.write.mode("overwrite").parquet(f"{path}/{column}={name}")


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a written Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_raw(rows: DataFrame, table: str, batches: list[str] | None = None) -> None:
    """Append a load's rows to the raw table at ``table``, partitioned by ``batch_id``.

    Rows are never updated or deleted; a replayed batch replaces its own partition, so
    appending the same batch twice leaves it once. ``batches`` names the batches that this
    load stands for, so that one which now has no rows is emptied.
    """
    if batches is None:
        write_partitions(rows, table, "batch_id")
    else:
        replace_partitions(rows, table, "batch_id", batches)
