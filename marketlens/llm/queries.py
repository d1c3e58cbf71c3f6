"""Jobs over the tables of a folder, one per operator.

Each function takes ``(spark, tables_folder)``, applies its operator to the whole table,
and returns a table of results small enough to compare and to store.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    chat_repair,
    host_quality,
    jaccard_join,
    packing,
    personal_data,
    pieces,
    source_divergence,
    token_files,
    toxicity,
    url_reputation,
    warc,
)
from marketlens.llm.url_reputation import Rule
from marketlens.session import run_folder

URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into SentencePiece ids, decode them, and tell whether the text came back."""
    model = _tokenizer("piece_bpe_32k.model")
    documents = _table(spark, folder, "documents").withColumn("text", F.coalesce("text", F.lit("")))
    decoded = pieces.decode_documents(pieces.encode_documents(documents, model), model)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        F.xxhash64("piece_ids").alias("ids_hash"),
        (F.col("decoded") == F.col("text")).alias("restored"),
    )


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as packed files, and check them off from the files."""
    documents = _table(spark, folder, "documents")
    files = run_folder(spark, "token_files")
    return token_files.read_digests(token_files.write_token_files(documents, files, _tokenizer("byte_bpe_50k.json")))


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation turn with its repaired role and its part of the training text."""
    return chat_repair.render(chat_repair.repair_roles(_table(spark, folder, "conversations"))).drop("text")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules and by the reputation of its host.

    A page has a known outcome if the document that its URL numbers is labelled: bad if that
    document is toxic or of low quality.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    _, path = url_reputation.host_and_path(F.col("url"))
    number = F.regexp_extract(path, r"/([0-9]{1,18})(?:[/.]|$)", 1)
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("bad")
    labels = _table(spark, folder, "labels").select(F.col("doc_id").cast("string").alias("_id"), bad)
    outcomes = pages.join(labels, number == F.col("_id")).select("url", "bad")
    judged = url_reputation.judge_urls(pages, outcomes, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_rate")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one labelled document in five is held out from training."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_on(documents, labels.filter(~held_out))
    scored = toxicity.score_documents(documents.select("doc_id", "text"), model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the personal data of every document.

    Counts and ``base_sha256`` cover what the fixed patterns find, ``spans`` also what the
    random field adds.
    """

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    fixed = found.select("doc_id", spans, F.filter(spans, lambda s: s["fixed"]).alias("base"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.KINDS)
    return fixed.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(spans).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.near_duplicate_groups(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, and whether the document stays."""
    measured = host_quality.measure(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    path = run_folder(spark, "host_quality")
    # The counts are read twice, for the hosts and for the documents, but made once.
    measured.drop("text").write.parquet(path)
    judged = host_quality.judge(spark.read.parquet(path))
    return judged.select("doc_id", *host_quality.MEASURES, "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of equal length, near copies apart."""
    return packing.pack_documents(packing.measured_with_near_copies(_table(spark, folder, "documents")))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the terms each overuses."""
    path = run_folder(spark, "source_audit")
    source_divergence.kept_counts(_table(spark, folder, "documents")).write.parquet(path)
    return source_divergence.audit(spark.read.parquet(path))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, and list their records as read back from the files."""
    manifest = warc.write_archive(_table(spark, folder, "pages"), run_folder(spark, "warc"))
    records = warc.read_archive(manifest, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
