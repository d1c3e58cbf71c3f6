"""Top-k rows per group without ranking a whole hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Two stages keep a huge group from being sorted by one task: rows are first
    ranked within (group, salt) where the salt is a hash of ``salt_col`` (by default
    of the whole row), and only each salt bucket's own top ``k`` go on to the final
    per-group ranking, which then sorts at most ``k * salt_buckets`` rows per group.
    The result is exact: the top ``k`` of a group are among the top ``k`` of the
    bucket they fall in. ``order`` must be a total order for a deterministic result.
    """
    salt_src = F.col(salt_col) if salt_col else F.struct(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
