"""A gapped-subsequence string kernel on words, and a support vector machine on top of it.

Two words are alike if they share sequences of three characters in the same order, also
with other characters between them. A shared sequence counts less the wider it is
stretched, up to ``SPAN`` characters. So ``idiot``, ``idi.ot`` and ``idiooot`` stay close,
and so do the inflected forms of one stem. Every word starts with a marker character,
which ties sequences to the start of words.

The classifier is trained in the space of its Nystroem landmarks: kernel values against a
few hundred chosen words, whitened by the landmarks' own kernel matrix. As all features
of the kernel are finite in number, the trained landmark weights fold into one weight per
character sequence, and scoring a word is a sum of table look-ups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

SPAN = 5
DECAY = 0.6
#: Characters told apart; rarer ones share code 0. Code 1 marks the start of a word.
ALPHABET = 62
#: Distances of the second and third character of a sequence from its first.
GAPS = list(combinations(range(1, SPAN + 1), 2))


@dataclass
class Words:
    """Coded characters of many words in a row, each behind a start marker."""

    codes: np.ndarray
    word: np.ndarray
    n: int

    @classmethod
    def of(cls, words: Sequence[str], alphabet: str) -> Words:
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        points = np.frombuffer("".join(["\0" + w for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
        table = np.zeros(0x110000, np.int32)
        table[[ord(c) for c in alphabet]] = np.arange(len(alphabet)) + 2
        codes = table[points]
        codes[np.cumsum(lengths) - lengths] = 1
        return cls(codes, np.repeat(np.arange(len(words)), lengths), len(words))

    def sequences(self):
        """For each kind of gap: the code of every sequence, its word and its weight."""
        size = ALPHABET + 2
        for a, b in GAPS:
            inside = np.flatnonzero(self.word[: -b or None][: max(0, len(self.word) - b)] == self.word[b:])
            code = (self.codes[inside] * size + self.codes[inside + a]) * size + self.codes[inside + b]
            yield code, self.word[inside], DECAY ** (b - 2)

    def norms(self) -> np.ndarray:
        """Length-based norms; scaling by any positive factor keeps the kernel valid."""
        total = np.full(self.n, 1e-9)
        for _, word, weight in self.sequences():
            total += weight**2 * np.bincount(word, minlength=self.n)
        return np.sqrt(total)

    def weighted(self, table: np.ndarray) -> np.ndarray:
        """Sum a weight per character sequence over each word, divided by the word's norm."""
        total = np.zeros(self.n)
        for code, word, weight in self.sequences():
            total += weight * np.bincount(word, table[code], self.n)
        return total / self.norms()


def alphabet_of(words: Sequence[str]) -> str:
    """The most frequent characters of some words."""
    return "".join(c for c, _ in Counter("".join(words)).most_common(ALPHABET))


class Landmarks:
    """Maps words to the space that a few landmark words span under the kernel."""

    def __init__(self, words: Sequence[str], alphabet: str):
        self.alphabet = alphabet
        marks = Words.of(words, alphabet)
        found = list(marks.sequences())
        # Sequences that no landmark has add nothing to a kernel value: they share the last row.
        self.known = np.unique(np.concatenate([code for code, _, _ in found]))
        self.column = np.full((ALPHABET + 2) ** 3, len(self.known), np.int32)
        self.column[self.known] = np.arange(len(self.known))
        self.rows = np.zeros((len(self.known) + 1, len(words)), np.float32)
        for code, word, weight in found:
            np.add.at(self.rows, (self.column[code], word), weight)
        self.rows /= marks.norms()
        values, vectors = np.linalg.eigh(self._kernel(words))
        keep = values > 1e-3 * values[-1]
        self.whiten = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)

    def _kernel(self, words: Sequence[str]) -> np.ndarray:
        """Kernel values of a block of words with all landmarks."""
        block = Words.of(words, self.alphabet)
        out = np.zeros((block.n, self.rows.shape[1]), np.float32)
        for code, word, weight in block.sequences():
            if len(word):
                first = np.flatnonzero(np.diff(word, prepend=-1))
                out[word[first]] += weight * np.add.reduceat(self.rows[self.column[code]], first)
        return out / block.norms()[:, None].astype(np.float32)

    def map(self, words: Sequence[str]) -> np.ndarray:
        """Coordinates of words, a block at a time to bound memory."""
        return np.concatenate([self._kernel(words[i : i + 2000]) @ self.whiten for i in range(0, max(1, len(words)), 2000)])

    def fold(self, weights: np.ndarray) -> np.ndarray:
        """One weight per character sequence, equal to ``weights`` in landmark space."""
        table = np.zeros(len(self.column), np.float32)
        table[self.known] = self.rows[:-1] @ (self.whiten @ weights)
        return table


def train_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, c: float = 1.0, steps: int = 12) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        rows = np.flatnonzero(y * (x @ w.astype(np.float32)) < 1)
        curve, pull = ridge.copy(), np.zeros(len(w))
        for i in range(0, len(rows), 5000):  # a block at a time, so that no second copy of all rows is made
            block = x[rows[i : i + 5000]].astype(float)
            weighted = block * (c * weight[rows[i : i + 5000], None])
            curve += weighted.T @ block
            pull += weighted.T @ y[rows[i : i + 5000]]
        w = np.linalg.solve(curve, pull)
    return w
