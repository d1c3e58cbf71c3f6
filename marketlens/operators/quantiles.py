"""Exact interpolated quantiles per group that never gather a group in one task.

For a group's values sorted as x0..x(n-1), the q-quantile is linear interpolation at
position h = q * (n - 1): ``x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)])``
(the definition of Spark's ``percentile`` and DuckDB's ``quantile_cont``).

``percentile`` keeps one counter per distinct value of a group in a single reducer,
so a category holding a third of all listings would be ranked by one task. Here
the work is split by rank instead:

1. count each (group, value) - a shuffle keyed by the value too, so a hot group
   spreads over many tasks;
2. place values in order-preserving value-range buckets (1/16 of a doubling wide,
   independent of the data) and count each (group, bucket): a few hundred rows
   per group, whose running sums give each bucket's first rank;
3. find the bucket holding each target rank (two per quantile);
4. rank values only inside those buckets and read off the target values.

Every window runs over one group's buckets or one bucket's distinct values, never
over a group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import null_safe_join

# Buckets per doubling of |value|: a bucket spans about 4.4 % of its values.
BUCKETS_PER_DOUBLING = 16
_POS_OFFSET = 200_000
_TINY = 1e-300


def value_bucket(v: Column) -> Column:
    """Order-preserving integer bucket of a double (negative, zero and NaN included)."""
    a = F.abs(v)
    mag = F.when(a < F.lit(_TINY), F.lit(-100_000)).otherwise(
        F.floor(F.log2(a) * F.lit(BUCKETS_PER_DOUBLING))
    )
    return (
        F.when(F.isnan(v), F.lit(10**9))
        .when(v > 0, mag + F.lit(_POS_OFFSET))
        .when(v < 0, -(mag + F.lit(_POS_OFFSET)))
        .otherwise(F.lit(0))
        .cast("long")
    )


def grouped_quantiles(
    df: DataFrame,
    groups: list[str],
    value: str,
    qs: list[float],
    names: list[str],
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles ``qs`` of ``value`` per group, one column per name in ``names``.

    NULL values are ignored; ``weight`` (a positive count per row) repeats a value.
    Groups without values are absent from the result. Group keys may be NULL.
    """
    v = F.col(value)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    counts = (
        df.filter(v.isNotNull())
        .groupBy(*groups, value)
        .agg(F.sum(w).alias("_c"))
        .withColumn("_b", value_bucket(F.col(value)))
    )
    per_bucket = counts.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bc"))
    ordered = Window.partitionBy(*groups).orderBy("_b")
    whole = Window.partitionBy(*groups)
    per_bucket = per_bucket.select(
        *groups,
        "_b",
        "_bc",
        F.coalesce(F.sum("_bc").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_bc").over(whole).alias("_n"),
    )

    # Target ranks: for each quantile, floor and ceiling of q * (n - 1).
    totals = per_bucket.select(*groups, "_n").distinct()
    specs = F.array(
        *[
            F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q"))
            for i, q in enumerate(qs)
        ]
    )
    pos = F.col("_t.q") * (F.col("_n") - 1)
    targets = totals.select(*groups, "_n", F.explode(specs).alias("_t")).select(
        *groups,
        F.col("_t.qi").alias("_qi"),
        (pos - F.floor(pos)).alias("_frac"),
        F.explode(F.array(F.floor(pos).cast("long"), F.ceil(pos).cast("long"))).alias("_rank"),
    ).distinct()

    # The bucket of each target rank.
    located = null_safe_join(
        targets,
        per_bucket.select(*groups, "_b", "_bc", "_start"),
        groups,
        extra=(F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_bc")),
    ).select(*groups, "_qi", "_frac", "_rank", "_b", "_start")

    # Rank distinct values inside the selected buckets only.
    wanted = located.select(*groups, "_b").distinct()
    inside = null_safe_join(counts, wanted, groups + ["_b"], how="left_semi")
    in_bucket = Window.partitionBy(*groups, "_b").orderBy(value)
    ranked = inside.select(
        *groups,
        "_b",
        value,
        "_c",
        F.coalesce(F.sum("_c").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    found = null_safe_join(
        located,
        ranked,
        groups + ["_b"],
        extra=(F.col("_rank") - F.col("_start") >= F.col("_before"))
        & (F.col("_rank") - F.col("_start") < F.col("_before") + F.col("_c")),
    )

    # Interpolate between the floor and ceiling values of each quantile.
    per_q = found.groupBy(*groups, "_qi", "_frac").agg(
        F.min(F.struct("_rank", value)).alias("_lo"), F.max(F.struct("_rank", value)).alias("_hi")
    )
    lo, hi = F.col("_lo")[value], F.col("_hi")[value]
    interpolated = per_q.select(
        *groups, "_qi", F.when(F.col("_frac") == 0, lo).otherwise(lo + F.col("_frac") * (hi - lo)).alias("_qv")
    )
    return interpolated.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_qv"))).alias(name) for i, name in enumerate(names)]
    )
