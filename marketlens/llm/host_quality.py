"""Quality rules on documents, and on the hosts they come from.

``measure`` counts what the rules look at, ``failed`` applies them: a text fails if it is
short, repeats its words or lines, or is full of symbols. ``host_verdicts`` turns the failures of all
documents of a host into one verdict for the host, and ``judge`` keeps the documents
that pass both. Everything is built from DataFrame functions.

A host's share of failing documents is shrunk towards the corpus: host failure rates
follow a beta prior whose two parameters are fitted to all hosts by their moments. A
host with few documents stays near the corpus average, so it is not rejected on thin
evidence; a host is rejected only if its failure rate exceeds the limit even at the
lower bound of its posterior.

Defined results: a NULL text counts as empty, and an empty text fails. Documents with a
NULL host form no host and are judged by their own text alone. Repeated rows are
judged alike. Further columns pass through; a column named like a measure is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import SEPARATORS, bind, words

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
#: What only the rules need: lines with a word, of which ``n_dup_lines`` repeat another.
LINES = "n_lines"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Prose holds hardly any symbols; tables and code stay below one in ten words.
MAX_SYMBOLS_PERCENT = 10
#: Good texts of a few lines may repeat one in three.
MAX_REPEATED_LINES_PERCENT = 40
#: A host whose failure rate lies above this, even at the lower bound, loses all documents.
MAX_HOST_FAILURE_RATE = 0.5
#: Standard deviations of the posterior between its mean and the lower bound.
BOUND_WIDTH = 2.0


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window occurring twice or more in the text."""
    starts = F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 2, F.lit(0)))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            def has_twin(row: Column, j: Column) -> Column:
                before, after = F.get(rows, j - 1)["h"], F.get(rows, j + 1)["h"]
                return F.coalesce(row["h"] == before, F.lit(False)) | F.coalesce(row["h"] == after, F.lit(False))

            return F.sort_array(F.transform(F.filter(rows, has_twin), lambda row: row["i"]))

        def total(positions: Column) -> Column:
            fresh = F.transform(positions, lambda p, k: F.least(F.lit(3), F.coalesce(p - F.get(positions, k - 1), F.lit(3))))
            return F.aggregate(fresh, F.lit(0), lambda a, b: a + b)

        some = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(some, bind(bind(ordered, repeated), total)).otherwise(0)

    windows = F.transform(starts, lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return bind(windows, covered)


def _lines(text: Column) -> Column:
    """How many lines hold a word, and how many of these repeat another."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SEPARATORS, "") != "")
    return bind(
        lines,
        lambda a: F.struct(
            F.size(a).cast("long").alias("all"), (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("repeated")
        ),
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts the rules use; ``base_failed`` marks short texts and repeated words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = F.translate(text, SEPARATORS, "")
    counts = bind(
        words(text),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")),
    )
    measured = docs.withColumns(
        {
            "_counts": counts,
            "word_chars": F.char_length(solid).cast("long"),
            "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "_lines": _lines(text),
        }
    )
    measured = measured.withColumns(
        {
            "n_words": F.col("_counts.n_words"),
            "n_repeat_words": F.col("_counts.n_repeat_words"),
            "n_dup_lines": F.col("_lines.repeated"),
            LINES: F.col("_lines.all"),
        }
    ).drop("_counts", "_lines")
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return measured.withColumn("base_failed", too_short | repetitive)


def failed() -> Column:
    """Whether a measured text fails any of the rules."""
    symbols = 100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * F.col("n_words")
    lines = 100 * F.col("n_dup_lines") > MAX_REPEATED_LINES_PERCENT * F.col(LINES)
    return F.col("base_failed") | symbols | lines


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """One row per host: its documents, failures, posterior failure rate and verdict.

    The prior is fitted to the failure rates of all hosts. With fewer than two hosts, or
    hosts that all fail equally often, the prior weighs as much as one hundred documents.
    """
    hosts = (
        measured.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("documents"), F.sum(failed().cast("long")).alias("failures"))
    )
    rate = F.col("failures") / F.col("documents")
    corpus = hosts.agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("documents")).alias("noise"),
    )
    # The spread of observed rates holds sampling noise, which is not part of the prior.
    binomial = F.col("mean") * (1 - F.col("mean"))
    between = F.col("spread") - binomial * F.col("noise")
    weight = F.when(between > binomial / 101, binomial / between - 1).otherwise(100.0)
    prior = corpus.select(F.struct("mean", F.greatest(weight, F.lit(1.0)).alias("weight"))).scalar()
    posterior = hosts.withColumn("prior", prior)
    n = F.col("documents") + F.col("prior.weight")
    posterior = posterior.withColumn("failure_rate", (F.col("failures") + F.col("prior.weight") * F.col("prior.mean")) / n)
    mean = F.col("failure_rate")
    lower = mean - BOUND_WIDTH * F.sqrt(mean * (1 - mean) / (n + 1))
    return posterior.withColumn("rejected", lower > MAX_HOST_FAILURE_RATE).drop("prior")


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """Add ``kept``: false if the text fails its own rules or its host is rejected."""
    rejected = host_verdicts(measured, host).filter("rejected").select(F.col("host").alias("_host"), F.lit(True).alias("_rejected"))
    joined = measured.join(rejected, measured[host] == rejected["_host"], "left")
    return joined.withColumn("kept", ~failed() & F.col("_rejected").isNull()).drop("_host", "_rejected")
