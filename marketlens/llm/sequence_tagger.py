"""A linear-chain conditional random field over word shapes, in numpy.

A token's features are its shape (kind and length of its characters, or itself for
punctuation and a few cue words) and the shapes up to two tokens away. Training
maximises the likelihood of a small labelled table; decoding runs Viterbi over many
sequences at once. Long sequences are decoded in blocks, so that memory is bounded for
any text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\s]")
#: Words that say what stands next to them.
CUES = (
    "at dot com org net tel phone fax call mobile card visa payment mail email contact ip host "
    "server version isbn page order invoice year room token price"
).split()
OFFSETS = (-2, -1, 0, 1, 2)
#: Tokens of a long sequence that are decoded together, and how many more are seen on either side.
BLOCK = 512
MARGIN = 32
#: Tokens decoded at once, with those that fill up shorter sequences.
AT_ONCE = 50_000


def _shape(token: str, glued: bool) -> str:
    if token.lower() in CUES:
        kind = token.lower()
    elif token[0].isdecimal():
        kind = "9" * min(len(token), 5) + ("+" if len(token) > 8 else "")
    elif token[0].isalpha():
        kind = "a" if len(token) < 4 else "aaaa"
    else:
        kind = token if token.isascii() else "?"
    return kind + ("_" if glued else "")


@dataclass
class Tokens:
    """Tokens of one text: where they start and end, and their shapes."""

    spans: list[tuple[int, int]]
    shapes: list[str]

    @classmethod
    def of(cls, text: str) -> Tokens:
        spans = [m.span() for m in TOKEN.finditer(text)]
        ends = [-1, *(e for _, e in spans)]
        return cls(spans, [_shape(text[s:e], ends[i] == s) for i, (s, e) in enumerate(spans)])


def _padded(rows: Sequence[Sequence[int]], fill: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows), default=0)), fill)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


class Tagger:
    """Learns and predicts one tag per token; tag 0 means nothing found."""

    def __init__(self, examples: Sequence[tuple[Tokens, Sequence[int]]], tags: int, steps: int = 250):
        known = sorted({s for t, _ in examples for s in t.shapes})
        self.number = {s: i + 2 for i, s in enumerate(known)}  # 0: beyond the text, 1: shape not seen
        self.emission = np.zeros((len(OFFSETS), len(known) + 2, tags))
        self.transition = np.zeros((tags, tags))
        self._fit(examples, steps)

    def _shapes(self, shapes: Sequence[Sequence[str]]) -> np.ndarray:
        return _padded([[self.number.get(s, 1) for s in row] for row in shapes], 0)

    def _scores(self, shapes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        around = np.pad(shapes, ((0, 0), (2, 2)))
        near = [around[:, 2 + o : 2 + o + shapes.shape[1]] for o in OFFSETS]
        return sum(w[x] for w, x in zip(self.emission, near, strict=True)), near

    def _fit(self, examples: Sequence[tuple[Tokens, Sequence[int]]], steps: int) -> None:
        shapes = self._shapes([t.shapes for t, _ in examples])
        gold = _padded([y for _, y in examples], 0)
        real = shapes > 0
        n, length = shapes.shape
        truth = np.eye(len(self.transition))[gold] * real[..., None]
        pairs = (real[:, 1:, None, None]) * truth[:, :-1, :, None] * truth[:, 1:, None, :]
        momentum = [np.zeros_like(self.emission), np.zeros_like(self.transition)]
        scale = [np.zeros_like(m) for m in momentum]
        for step in range(1, steps + 1):
            scores, near = self._scores(shapes)
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, length):
                new = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.transition, axis=1) + scores[:, t]
                forward[:, t] = np.where(real[:, t, None], new, forward[:, t - 1])
            total = np.logaddexp.reduce(forward[:, -1], axis=1)
            for t in range(length - 2, -1, -1):
                new = np.logaddexp.reduce(self.transition + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
                backward[:, t] = np.where(real[:, t + 1, None], new, 0.0)
            belief = np.exp(forward + backward - total[:, None, None]) * real[..., None]
            joint = np.exp(
                forward[:, :-1, :, None] + self.transition + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
            ) * real[:, 1:, None, None]
            slopes = [np.zeros_like(self.emission), (pairs - joint).sum((0, 1)) - 0.05 * self.transition]
            for slope, x in zip(slopes[0], near, strict=True):
                np.add.at(slope, x, truth - belief)
            slopes[0] -= 0.05 * self.emission
            for weights, slope, m, v in zip((self.emission, self.transition), slopes, momentum, scale, strict=True):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                weights += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def predict(self, tokens: Sequence[Tokens]) -> list[np.ndarray]:
        """The likeliest tags of every sequence; those of a long one are decided block by block."""
        out = [np.zeros(len(t.shapes), int) for t in tokens]
        blocks = [(i, b) for i, t in enumerate(tokens) for b in range(0, len(t.shapes), BLOCK)]
        seen = [tokens[i].shapes[max(0, b - MARGIN) : b + BLOCK + MARGIN] for i, b in blocks]
        # Blocks of like length are decoded together.
        order = sorted(range(len(blocks)), key=lambda k: -len(seen[k]))
        while order:
            count = max(1, AT_ONCE // len(seen[order[0]]))
            chosen, order = order[:count], order[count:]
            for k, tags in zip(chosen, self._decode([seen[k] for k in chosen]), strict=True):
                i, b = blocks[k]
                inner = tags[min(b, MARGIN) :][:BLOCK]
                out[i][b : b + len(inner)] = inner
        return out

    def _decode(self, shapes: Sequence[Sequence[str]]) -> Iterator[np.ndarray]:
        lengths = np.array([len(row) for row in shapes])
        scores, _ = self._scores(self._shapes(shapes))
        best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
        last = np.where(lengths == 1, best.argmax(1), 0)
        for t in range(1, scores.shape[1]):
            reach = best[:, :, None] + self.transition
            back[:, t] = reach.argmax(1)
            best = reach.max(1) + scores[:, t]
            last = np.where(lengths == t + 1, best.argmax(1), last)
        tags = np.zeros(scores.shape[:2], int)
        rows = np.arange(len(shapes))
        for t in range(scores.shape[1] - 1, -1, -1):
            tags[:, t] = np.where(t < lengths, last, 0)
            last = np.where(t < lengths, back[rows, t, last], last)
        return (row[:n] for row, n in zip(tags, lengths, strict=True))
