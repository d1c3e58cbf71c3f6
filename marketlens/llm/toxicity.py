"""Toxicity scores of documents, learnt from labelled ones.

A string-kernel support vector machine (``string_kernel``) scores words. Labels are given
for whole texts, so the machine's examples are found first: words whose beginning occurs
in toxic documents more often than chance explains, against the words of clean
documents. A document's score is a logistic function of its worst words and of their
share in the text.

Defined results: NULL and empty texts, and texts without letters, get the score of a
text without any suspicious word. Labels of 1 mark toxic documents; rows with a NULL
label are ignored. Without labels of both kinds every document scores 0.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.string_kernel import Landmarks, Words, alphabet_of, train_svm
from marketlens.llm.tokens import number_distinct

#: Most labelled documents to learn from; of more, those with the smallest hashed ids are taken.
MAX_LABELLED = 3000
LANDMARKS = 300
#: Beginnings that may pass for telling by chance; few, but rare insults need a low bar.
CHANCE_STEMS = 10
#: Documents scored together; more would take memory and save little.
AT_ONCE = 2000
#: Most words of clean documents to learn from.
MAX_CLEAN_WORDS = 40_000

WORD = re.compile(r"[^\W\d_]\S*")


@dataclass
class Model:
    """Weights per character sequence, and of the document summary."""

    alphabet: str
    table: np.ndarray
    bias: float
    summary: np.ndarray


def words_of(texts: Iterable[str | None]) -> list[list[str]]:
    """Lower-cased words from their first letter on, with whatever is inserted in them."""
    return [WORD.findall((t or "").lower()) for t in texts]


def word_scores(model: Model, words: Sequence[str]) -> np.ndarray:
    """Score distinct words; above 0 the machine takes a word for an insult."""
    found = [Words.of(words[i : i + 50_000], model.alphabet).weighted(model.table) for i in range(0, len(words), 50_000)]
    return np.concatenate([*found, np.empty(0)]) + model.bias


def summaries(model: Model, texts: Iterable[str | None]) -> np.ndarray:
    """Per text: its three worst words, and how many words look like insults."""
    bags = words_of(texts)
    lengths = np.fromiter(map(len, bags), np.int64, len(bags))
    codes, distinct = number_distinct(bags)
    scores = np.clip(word_scores(model, distinct), -1.5, 1.5)[codes]
    doc = np.repeat(np.arange(len(bags)), lengths)
    order = np.lexsort((-scores, doc))
    starts = np.cumsum(lengths) - lengths
    worst = np.full((len(bags), 3), -1.5)
    for k in range(3):
        has = lengths > k
        worst[has, k] = scores[order[starts[has] + k]]
    many = np.bincount(doc, scores > 0, len(bags))
    return np.column_stack([worst, np.log1p(many), many / np.maximum(lengths, 20) * 20])


def predict(model: Model, texts: Iterable[str | None]) -> np.ndarray:
    """Probability that each text is labelled toxic."""
    x = summaries(model, texts)
    return 1 / (1 + np.exp(-np.clip(x @ model.summary[:-1] + model.summary[-1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([0.5] * (len(w) - 1) + [1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = np.maximum(p * (1 - p), 1e-6)
        w += np.linalg.solve((x * slope[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def _stems(word: str) -> list[str]:
    """Beginnings of a word under which its inflected forms are counted together."""
    return [word[:n] for n in range(4, 8) if n < len(word)] + [word]


def _originals(bags: list[set[str]]) -> np.ndarray:
    """Marks documents that share at most half of their longest words with earlier ones.

    Copies of one toxic document would make all its words look like evidence.
    """
    seen: set[str] = set()
    fresh = np.zeros(len(bags), bool)
    for i, bag in enumerate(bags):
        longest = sorted(bag, key=lambda w: (-len(w), zlib.crc32(w.encode("utf-8", "replace"))))[:8]
        fresh[i] = 2 * sum(w in seen for w in longest) <= len(longest)
        seen.update(longest)
    return fresh


def _telling_words(bags: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words with a beginning that toxic documents hold more often than chance explains.

    The bar rises with the number of beginnings, so that chance passes about one of all.
    """
    counts = [Counter(s for bag in group for s in {s for w in bag for s in _stems(w)})
              for group in ([b for b, y in zip(bags, toxic, strict=True) if y == label] for label in (True, False))]
    share = toxic.mean()
    bar = np.log((len(counts[0]) + len(counts[1])) / CHANCE_STEMS + 1)

    def evidence(stem: str) -> float:
        bad, n = counts[0][stem], counts[0][stem] + counts[1][stem]
        rate = bad / n
        if rate <= share:
            return 0.0
        return n * (rate * np.log(rate / share) + ((1 - rate) * np.log((1 - rate) / (1 - share)) if bad < n else 0.0))

    telling = {s for s in counts[0] if counts[0][s] > 2 and evidence(s) > bar}
    return sorted({w for bag, y in zip(bags, toxic, strict=True) if y for w in bag if not telling.isdisjoint(_stems(w))})


def _disguised(words: list[str], rng: np.random.Generator) -> list[str]:
    """The words with a character inserted or doubled, as writers do to pass filters."""
    places = rng.integers(1, [max(2, len(w)) for w in words])
    marks = rng.choice([".", "-", "*", "_", ""], len(words))
    return [w[:k] + (m or w[k - 1]) + w[k:] for w, k, m in zip(words, places.tolist(), marks.tolist(), strict=True)]


def _train_words(bags: list[set[str]], toxic: np.ndarray, seed: int) -> Model:
    """Learn which words make documents toxic."""
    rng = np.random.default_rng(seed)
    fresh = _originals(bags)
    bags, toxic = [bags[i] for i in np.flatnonzero(fresh)], toxic[fresh]
    insults = _telling_words(bags, toxic)
    clean = Counter(w for bag, y in zip(bags, toxic, strict=True) if not y for w in bag)
    ordinary = np.array([w for w, _ in clean.most_common(MAX_CLEAN_WORDS)], object)
    ordinary = ordinary[~np.isin(ordinary, insults)]
    if not insults or not len(ordinary):
        return Model("", np.zeros((1 << 18), np.float32), -1.0, np.zeros(6))
    insults += _disguised(insults, rng)
    alphabet = alphabet_of([*ordinary, *insults])
    picked = [rng.choice(w, min(len(w), LANDMARKS // 2), replace=False) for w in (np.array(insults, object), ordinary)]
    marks = Landmarks(np.concatenate(picked), alphabet)
    x = np.concatenate([marks.map(insults), marks.map(ordinary)])
    y = np.where(np.arange(len(x)) < len(insults), 1.0, -1.0)
    # A word of many clean documents would do harm in each of them.
    harm = np.sqrt([clean[w] for w in ordinary])
    weight = np.append(np.full(len(insults), 0.1 * len(ordinary) / len(insults)), harm)
    weights = train_svm(x, y, weight, c=10.0)
    return Model(alphabet, marks.fold(weights[:-1]), float(weights[-1]), np.zeros(6))


def train(texts: list[str | None], toxic: np.ndarray, seed: int = 0) -> Model:
    """Fit the word machine, and the document summary on documents it has not seen."""
    bags = [set(words) for words in words_of(texts)]
    toxic = np.asarray(toxic, bool)
    if not 0 < toxic.sum() < len(toxic):
        return Model("", np.zeros(1 << 18, np.float32), 0.0, np.array([0, 0, 0, 0, 0, -30.0]))
    half = np.random.default_rng(seed).permutation(len(bags)) % 2 == 0
    x, y = [], []
    for part in (half, ~half):
        if not 0 < toxic[part].sum() < part.sum():
            continue
        other = np.flatnonzero(~part)
        model = _train_words([bags[i] for i in np.flatnonzero(part)], toxic[part], seed)
        x.append(summaries(model, [texts[i] for i in other]))
        y.append(toxic[other])
    model = _train_words(bags, toxic, seed)
    if not x:
        x, y = [summaries(model, texts)], [toxic]
    model.summary = _logistic(np.concatenate(x), np.concatenate(y).astype(float))
    return model


def train_on(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Train on at most ``max_labelled`` documents of ``labels`` (``doc_id``, ``toxic``)."""
    known = labels.filter("toxic is not null").select(F.col("doc_id").alias("_id"), "toxic")
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "text", "toxic").toPandas()
    rows = rows.sort_values("_id")
    return train(rows.text.tolist(), rows.toxic.to_numpy() == 1)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1) to documents; the score depends on the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            parts = [predict(shared.value, batch.iloc[i : i + AT_ONCE]) for i in range(0, len(batch), AT_ONCE)]
            yield pd.Series(np.concatenate([*parts, np.empty(0)]))

    return docs.withColumn("score", F.pandas_udf(score, "double")(F.col("text")))
