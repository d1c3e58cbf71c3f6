"""Equi-joins whose keys may be NULL (a NULL category is a group of its own)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    extra: Column | None = None,
) -> DataFrame:
    """Join on NULL-safe equality of ``keys``, keeping the left side's key columns.

    The right side's keys are renamed before the join, so frames derived from the
    same source never resolve to the same attribute. ``extra`` adds a condition over
    the joined columns. Spark plans NULL-safe equality as an ordinary equi-join.
    """
    renamed = right.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("_r_" + k)) for k in keys])
    if extra is not None:
        cond = cond & extra
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*["_r_" + k for k in keys])
