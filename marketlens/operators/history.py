"""Type-2 history of seller feedback, and what is derived from it.

An *observation* is one (seller, load time) pair of named-seller staged rows. When
several rows share it, the row with the greatest (creation time, item id) wins,
NULLs least. Each observation opens a version ``[valid_from, valid_to)`` with
``valid_from`` its load time; the next observation of that seller closes it. A newer
observation opens a version even when score and percentage are unchanged: versions
follow load time, not changes.

Every step that orders a seller's rows uses ``operators.sequence``, which splits a
seller's rows by time bucket, so one seller holding a large share of all listings
does not serialise the job on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.keys import surrogate_key
from marketlens.operators.sequence import asof_latest, with_neighbor
from marketlens.schemas import ANONYMOUS, HISTORY_COLUMNS

SELLER = "seller_username_cleaned"


def seller_observations(stg: DataFrame, per_batch: bool = False) -> DataFrame:
    """One observation per (seller, load time) of named-seller staged rows.

    With ``per_batch`` the batch id is part of the grouping and kept, for folding
    batch by batch. The winner is chosen with ``max`` over a struct, which Spark
    combines partially on every partition before the shuffle.
    """
    group = [SELLER, "load_timestamp"] + (["batch_id"] if per_batch else [])
    return (
        stg.filter(F.col(SELLER) != F.lit(ANONYMOUS))
        .groupBy(*group)
        .agg(
            F.max(
                F.struct(
                    "item_creation_date",
                    "item_id",
                    "seller_feedback_score",
                    "seller_feedback_percentage",
                )
            ).alias("_w")
        )
        .select(
            *group,
            F.col("_w.seller_feedback_score").alias("seller_feedback_score"),
            F.col("_w.seller_feedback_percentage").alias("seller_feedback_percentage"),
        )
    )


def _versions(obs: DataFrame) -> DataFrame:
    """Observations (unique per seller and load time) as versions closed by the next."""
    chained = with_neighbor(obs, [SELLER], "load_timestamp", [], direction="next", prefix="next_")
    return chained.select(
        SELLER,
        "seller_feedback_score",
        "seller_feedback_percentage",
        "load_timestamp",
        F.col("load_timestamp").alias("valid_from"),
        F.col("next_load_timestamp").alias("valid_to"),
    )


def seller_history(stg: DataFrame) -> DataFrame:
    """Full type-2 seller history from every load, in one pass.

    Intervals of one seller do not overlap, leave no gaps, and exactly one per
    seller is open (``valid_to`` NULL).
    """
    return _versions(seller_observations(stg))


def scd2_apply(history: DataFrame, observations: DataFrame) -> DataFrame:
    """One snapshot step: merge observations into an existing type-2 history.

    For each observed seller, observations later than the seller's greatest
    ``valid_from`` become new versions, chained by load time; every open version of
    that seller is closed at the first new ``valid_from``. Older observations are
    ignored; sellers not observed keep their rows unchanged, repeats included.
    Returns the whole resulting history. Rerunning with the same observations on
    the result adds nothing.
    """
    latest = history.groupBy(SELLER).agg(F.max("valid_from").alias("_latest"))
    obs = observations.select(
        SELLER, "load_timestamp", "seller_feedback_score", "seller_feedback_percentage"
    )
    fresh = (
        obs.join(latest, SELLER, "left")
        .filter(F.col("_latest").isNull() | (F.col("load_timestamp") > F.col("_latest")))
        .drop("_latest")
    )
    new_versions = _versions(fresh)
    first_new = new_versions.groupBy(SELLER).agg(F.min("valid_from").alias("_close_at"))
    kept = (
        history.select(*HISTORY_COLUMNS)
        .join(first_new, SELLER, "left")
        .withColumn(
            "valid_to",
            F.when(F.col("valid_to").isNull(), F.col("_close_at")).otherwise(F.col("valid_to")),
        )
        .select(*HISTORY_COLUMNS)
    )
    return kept.unionByName(new_versions.select(*HISTORY_COLUMNS))


def snapshot_sellers(snapshot: DataFrame, stg: DataFrame) -> DataFrame:
    """Merge the observations of every staged load into an earlier seller history."""
    return scd2_apply(snapshot, seller_observations(stg))


def seller_history_by_folding(stg: DataFrame) -> DataFrame:
    """The history that applying ``scd2_apply`` batch by batch, in batch order and
    starting empty, would leave, computed in one pass.

    Folding accepts an observation of batch b exactly when its load time is later
    than every observation of the same seller in batches before b: an observation
    that was ignored earlier never exceeds the history's latest ``valid_from``, so
    the running maximum over all earlier observations equals that of the accepted
    ones. The running maximum is a window over one row per (seller, batch); accepted
    observations are then chained by load time. Needs ``batch_id`` on ``stg``.
    """
    obs = seller_observations(stg, per_batch=True)
    per_batch = obs.groupBy(SELLER, "batch_id").agg(F.max("load_timestamp").alias("_bmax"))
    earlier = Window.partitionBy(SELLER).orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    marks = per_batch.select(SELLER, "batch_id", F.max("_bmax").over(earlier).alias("_mark"))
    accepted = (
        obs.join(marks, [SELLER, "batch_id"], "inner")
        .filter(F.col("_mark").isNull() | (F.col("load_timestamp") > F.col("_mark")))
        .drop("_mark", "batch_id")
    )
    return _versions(accepted)


def dim_seller(history: DataFrame) -> DataFrame:
    """Seller dimension: the open version of each named seller, keyed on the name."""
    return (
        history.withColumn("is_current", F.col("valid_to").isNull())
        .filter("is_current")
        .select(
            surrogate_key(SELLER).alias("seller_sk"),
            F.col(SELLER).alias("seller_username"),
            "seller_feedback_score",
            "seller_feedback_percentage",
            "valid_from",
            "valid_to",
            "is_current",
        )
    )


def check_seller_open_versions(history: DataFrame) -> DataFrame:
    """Sellers with more than one open version (exact repeats counted)."""
    return (
        history.filter(F.col("valid_to").isNull())
        .groupBy(SELLER)
        .agg(F.count(F.lit(1)).alias("open_versions"), F.max("valid_from").alias("latest_valid_from"))
        .filter(F.col("open_versions") > 1)
    )


def seller_feedback_trend(history: DataFrame) -> DataFrame:
    """Per seller: version count, first and last score, percentage range and drops.

    A drop is a consecutive pair of versions, in ``valid_from`` order, whose
    percentage decreases; pairs with a NULL do not count.
    """
    chained = with_neighbor(
        history.select(SELLER, "valid_from", "seller_feedback_score", "seller_feedback_percentage"),
        [SELLER],
        "valid_from",
        ["seller_feedback_percentage"],
        direction="previous",
        prefix="prev_",
    )
    drop = F.coalesce(
        F.col("seller_feedback_percentage") < F.col("prev_seller_feedback_percentage"), F.lit(False)
    )
    return (
        chained.groupBy(SELLER)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("valid_from").alias("first_seen"),
            F.max("valid_from").alias("last_seen"),
            F.min(F.struct("valid_from", "seller_feedback_score")).alias("_first"),
            F.max(F.struct("valid_from", "seller_feedback_score")).alias("_last"),
            F.min("seller_feedback_percentage").alias("min_percentage"),
            F.max("seller_feedback_percentage").alias("max_percentage"),
            F.sum(drop.cast("long")).alias("percentage_drops"),
        )
        .select(
            SELLER,
            "versions",
            "first_seen",
            "last_seen",
            F.col("_first.seller_feedback_score").alias("first_score"),
            F.col("_last.seller_feedback_score").alias("last_score"),
            (F.col("_last.seller_feedback_score") - F.col("_first.seller_feedback_score"))
            .cast("int")
            .alias("score_gain"),
            "min_percentage",
            "max_percentage",
            "percentage_drops",
        )
    )


def seller_feedback_at_creation(stg: DataFrame, history: DataFrame) -> DataFrame:
    """Each named-seller listing row with the seller version in force at its creation.

    The version in force at t is the one with ``valid_from <= t < valid_to``; as
    versions of one seller leave no gaps, that is the latest version starting at or
    before t (an as-of join). Listings older than the seller's first version get
    NULLs.
    """
    left = stg.filter(F.col("seller_username").isNotNull()).select(
        "item_id", "seller_username", "item_creation_date", "load_timestamp"
    )
    right = history.select(
        SELLER,
        F.col("valid_from").alias("version_valid_from"),
        F.col("seller_feedback_score").alias("feedback_score_at_creation"),
        F.col("seller_feedback_percentage").alias("feedback_percentage_at_creation"),
    )
    return asof_latest(
        left,
        right,
        ["seller_username"],
        [SELLER],
        "item_creation_date",
        "version_valid_from",
        ["feedback_score_at_creation", "feedback_percentage_at_creation"],
    )
