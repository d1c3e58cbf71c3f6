"""Predicted sales against what came true for later listings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens.plans.models import sale_success_prediction


def test_beats_the_category_share_on_later_months(spark, data_dir):
    rows = sale_success_prediction(spark, os.path.join(data_dir, "sf0.01")).withColumn("month", F.trunc("created_at", "month"))

    def log_loss(share):
        return F.avg(-F.log(F.when(F.col("sold_in_time"), F.col(share)).otherwise(1 - F.col(share))))

    months = (
        rows.groupBy("month")
        .agg(F.count(F.lit(1)).alias("n"), log_loss("predicted_share").alias("model"), log_loss("category_share").alias("plain"))
        .collect()
    )
    assert len(months) >= 3 and sum(r["n"] for r in months) > 1000
    assert all(r["model"] < 0.97 * r["plain"] for r in months), months
    ids = rows.agg(F.count("item_id"), F.count_distinct("item_id"), F.min("created_at")).first()
    assert ids[0] == ids[1] and str(ids[2]) >= "2025-01-01"
