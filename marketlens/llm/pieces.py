"""SentencePiece encoding and decoding by suffix-array matching.

Words start at runs of spaces, which no piece holds behind another character. The distinct
words of a batch are laid out in one text, whose suffixes are sorted. Every
piece of the vocabulary then finds all its occurrences by binary search, as one range of
the sorted suffixes. The occurrences are edges between text positions; sorted by where they
end, they are relaxed in one pass: a position is reached by the one piece that the model
itself would put there.

The models are of the byte-pair kind: they merge neighbouring pieces, best score first. A
position's last piece is right if it follows the last piece of the position where it
starts without the model having merged across the two. ``BytePairs.follow`` decides this
from the pieces alone, so no merges are replayed on texts, and the ids equal those of the
SentencePiece library. Characters outside the vocabulary become their bytes.

Works for models with identity normalisation, a leading space and byte fallback. Defined
results: NULL and empty texts have no ids, and decode to an empty text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm.tokens import distinct_pieces, spread, utf8

SPACE = "▁"
#: Characters of the words whose suffixes are sorted together; more would take memory without finding more.
AT_ONCE = 80_000
#: Documents encoded together; more would take memory and save little.
DOCUMENTS = 3000
BYTE = re.compile(r"<0x([0-9A-F]{2})>")
#: A rank below all merges: single characters are there from the start.
CHARACTER = -1
BEGIN = -1
#: No piece has reached a position yet.
NONE = np.iinfo(np.int64).min


class BytePairs:
    """The vocabulary of a model file, with the order in which pieces are merged."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.byte_ids = {int(m[1], 16): i for i, p in enumerate(names) if (m := BYTE.fullmatch(p))}
        self.bytes = [p.replace(SPACE, " ").encode() for p in names]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        skipped = {i for i in range(len(names)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        for i in skipped - set(self.byte_ids.values()):
            self.bytes[i] = b""
        self.ids = {p: i for i, p in enumerate(names) if i not in skipped}
        merged = sorted((i for p, i in self.ids.items() if len(p) > 1), key=lambda i: (-model.get_score(i), i))
        self.names = names
        self.rank = dict.fromkeys(self.ids.values(), CHARACTER) | {i: r for r, i in enumerate(merged)}
        self.halves: dict[int, tuple[int, int]] = {}
        self.latest: dict[int, bool] = {}
        self.pairs, self.answers = np.array([np.iinfo(np.int64).max]), np.array([False])
        for i in merged:
            # Earlier merges are known by now, so this finds the last merge that makes the piece.
            name = names[i]
            for cut in range(1, len(name)):
                left, right = self.ids.get(name[:cut]), self.ids.get(name[cut:])
                if left is not None and right is not None and self._made(left, i) and self._made(right, i):
                    if self._apart(left, right, self.rank[i]):
                        self.halves[i] = left, right
                        break
        self.usable = [i for i in self.ids.values() if self.rank[i] == CHARACTER or i in self.halves]

    @staticmethod
    @functools.lru_cache(maxsize=2)
    def of(path: str) -> BytePairs:
        """The vocabulary of a file, kept for the next task of this worker."""
        return BytePairs(path)

    def _made(self, piece: int, before: int) -> bool:
        return self.rank[piece] == CHARACTER or (piece in self.halves and self.rank[piece] < self.rank[before])

    def _apart(self, left: int, right: int, limit: float) -> bool:
        """Whether nothing merges across the border of two pieces before ``limit``.

        The merges that made the two pieces are undone from the latest on. Whatever then
        meets at the border must not form a piece that would have been merged earlier; of
        equal merges the left one comes first.
        """
        while True:
            joined = self.ids.get(self.names[left] + self.names[right])
            if joined is not None and self.rank[joined] < limit:
                return False
            if self.rank[left] > self.rank[right]:
                limit, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] != CHARACTER:
                limit, right = self.rank[right] + 1, self.halves[right][0]
            else:
                return True

    def follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the model leaves each piece of ``right`` next to that of ``left``.

        Answers are kept: most in sorted arrays, the latest in a dictionary.
        """
        keys = left * len(self.names) + right
        place = np.searchsorted(self.pairs, keys)
        answers = self.answers[place]
        for i in np.flatnonzero(self.pairs[place] != keys).tolist():
            key = int(keys[i])
            if key not in self.latest:
                self.latest[key] = self._apart(int(left[i]), int(right[i]), np.inf)
            answers[i] = self.latest[key]
        if len(self.latest) > 5000:
            # The last entry lies above all keys, so that a search always ends inside.
            pairs = np.append(np.fromiter(self.latest, np.int64, len(self.latest)), self.pairs)
            answered = np.append(np.fromiter(self.latest.values(), bool, len(self.latest)), self.answers)
            order = np.argsort(pairs)
            self.pairs, self.answers, self.latest = pairs[order], answered[order], {}
        return answers

    @functools.cached_property
    def characters(self) -> np.ndarray:
        """A two-byte code for each character; those outside the vocabulary share code 1."""
        table = np.ones(0x110000, ">u2")
        used = sorted({ord(c) for i in self.usable for c in self.names[i]})
        table[used] = np.arange(2, len(used) + 2)
        return table

    @functools.cached_property
    def patterns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Usable pieces as fixed-width keys, the keys just behind them, and their lengths."""
        names = [self.names[i] for i in self.usable]
        lengths = np.array([len(n) for n in names])
        keys = np.zeros((len(names), lengths.max()), ">u2")
        filled = np.arange(lengths.max()) < lengths[:, None]
        keys[filled] = self.coded("".join(names))
        behind = np.where(filled, keys, 0xFFFF).astype(">u2")
        width = f"S{2 * lengths.max()}"
        return keys.view(width).ravel(), behind.view(width).ravel(), lengths

    def coded(self, text: str) -> np.ndarray:
        """The codes of a text's characters."""
        return self.characters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def edges(text: str, pairs: BytePairs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of every piece in a text: end, start and piece, sorted by end."""
    first, behind, lengths = pairs.patterns
    width = lengths.max()
    points = np.append(pairs.coded(text), np.zeros(width, ">u2")).astype(">u2")
    windows = np.lib.stride_tricks.sliding_window_view(points, width)[: len(text)]
    suffixes = np.ascontiguousarray(windows).view(f"S{2 * width}").ravel()
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    low, high = np.searchsorted(suffixes, first), np.searchsorted(suffixes, behind, "right")
    starts = spread(order, low, high - low)
    piece = np.repeat(np.arange(len(first)), high - low)
    ends = starts + lengths[piece]
    by_end = np.argsort(ends, kind="stable")
    return ends[by_end], starts[by_end], np.array(pairs.usable)[piece[by_end]]


def encode_words(words: Sequence[str], pairs: BytePairs) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and the number of each word's ids.

    Words are relaxed side by side: first all edges that end one character into their word,
    then those that end two characters in, and so on.
    """
    text = "\0".join([*words, ""])
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(sizes + 1) - sizes - 1
    ends, starts, pieces = edges(text, pairs)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    # Numbers below BEGIN stand for single characters, which never merge unless they are pieces.
    last, origin = np.append(BEGIN, BEGIN - 1 - points), np.arange(-1, len(text))
    last[ends] = NONE
    last[begins] = BEGIN
    inside = ends - np.repeat(begins, sizes + 1)[ends - 1]
    by_place = np.argsort(inside, kind="stable")
    ends, starts, pieces = ends[by_place], starts[by_place], pieces[by_place]
    steps = np.flatnonzero(np.diff(inside[by_place], prepend=-1, append=-1)).tolist()
    for a, b in zip(steps, steps[1:], strict=False):
        left = last[starts[a:b]]
        fits = (left < 0) & (left != NONE)
        known = np.flatnonzero(left >= 0)
        fits[known] = pairs.follow(left[known], pieces[a:b][known])
        last[ends[a:b][fits]], origin[ends[a:b][fits]] = pieces[a:b][fits], starts[a:b][fits]
    found, word, at = [], np.arange(len(words)), begins + sizes
    while len(word):
        found.append((word, last[at]))
        at = origin[at]
        more = at > begins[word]
        word, at = word[more], at[more]
    word, ids = (np.concatenate([x[k] for x in reversed(found)]) for k in (0, 1))
    order = np.argsort(word, kind="stable")
    word, ids = word[order], ids[order]
    ascii_ids = np.array([pairs.byte_ids[x] for x in range(128)])
    single = (ids < BEGIN) & (ids >= BEGIN - 128)
    ids[single] = ascii_ids[BEGIN - 1 - ids[single]]
    # Other characters outside the vocabulary become two bytes or more.
    other = ids < 0
    raw = [chr(BEGIN - 1 - x).encode("utf-8", "replace") for x in ids[other].tolist()]
    sizes = np.ones(len(ids), np.int64)
    sizes[other] = [len(r) for r in raw]
    ids, word, other = (np.repeat(x, sizes) for x in (ids, word, other))
    ids[other] = [pairs.byte_ids[x] for x in b"".join(raw)]
    return ids.astype(np.int32), np.bincount(word, minlength=len(words))


def encode(texts: pa.Array, pairs: BytePairs) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the number of each text's ids."""
    spaced = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "")
    offsets, data = utf8(pc.if_else(pc.equal(spaced, " "), "", spaced))
    spaces = data == ord(" ")
    spaces[1:] &= ~spaces[:-1]
    spaces[offsets[:-1][offsets[:-1] < len(data)]] = True
    codes, distinct = distinct_pieces(data, np.append(np.flatnonzero(spaces), len(data)))
    ids, lengths = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
    parts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE, prepend=-1, append=-1)).tolist()
    for a, b in zip(parts, parts[1:], strict=False):
        found, counts = encode_words([w.replace(" ", SPACE) for w in distinct[a:b]], pairs)
        ids.append(found)
        lengths.append(counts)
    all_ids, lengths = np.concatenate(ids), np.concatenate(lengths)
    per_text = np.diff(np.cumsum(np.append(0, spaces))[offsets])
    totals = np.diff(np.append(0, np.cumsum(lengths[codes]))[np.append(0, np.cumsum(per_text))])
    return spread(all_ids, (np.cumsum(lengths) - lengths)[codes], lengths[codes]), totals


def decode(ids: Iterable[int], pairs: BytePairs) -> str:
    """The text of some ids; bytes that form no character become replacement characters."""
    text = b"".join(map(pairs.bytes.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``text`` and ``piece_ids`` of every document; ``model`` is the path of the model file."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs.of(model)
        for batch in (b.slice(i, DOCUMENTS) for b in batches for i in range(0, b.num_rows, DOCUMENTS)):
            ids, counts = encode(batch.column("text"), pairs)
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["doc_id", "text", "piece_ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, text string, piece_ids array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that the ``piece_ids`` stand for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs.of(model)
        for batch in batches:
            lists = batch.column("piece_ids")
            texts = [decode(x.values.to_numpy(), pairs) if x.is_valid else None for x in lists]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    schema = encoded.schema.simpleString()[len("struct<") : -1]
    return encoded.mapInArrow(decoded, f"{schema},decoded:string")
