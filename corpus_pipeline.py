"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_folder)`` and works on what the stage before it
kept. Its result is written as Parquet and read again, so a lost executor never makes an
earlier stage run again. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import host_quality, jaccard_join, packing, personal_data, toxicity
from marketlens.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the model, trained on the labels, takes for toxic."""
    model = toxicity.train_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_documents(docs, model).filter("score < 0.5").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does."""
    return host_quality.judge(host_quality.measure(docs)).filter("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near copies: the one with the least id, without an id only if none has one."""
    rows = jaccard_join.numbered(docs)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    groups = jaccard_join.row_groups(rows).join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("group").agg(F.min_by("_row", order).alias("_row")).select("_row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and bring the text lengths up to date."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packing.pack_documents(packing.measured(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns where each remaining text is packed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
