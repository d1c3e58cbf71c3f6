"""Fast encoding of many texts with a tokenizer file of the ``tokenizers`` library.

Byte-level tokenizers never merge across the start of a white-space run, nor from a letter
or digit to a punctuation mark, so a text can be cut there and the pieces encoded on their
own. Most pieces repeat, so each distinct piece of a batch is encoded once and its ids are
copied to where it occurs. Short pieces are kept with their ids for the next batches.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ALPHANUMERIC = np.zeros(256, bool)
_ALPHANUMERIC[[i for i in range(128) if chr(i).isalnum()]] = True
#: Marks that end words. The apostrophe is none of them, as tokenizers join it to letters ("'s").
MARKS = ",.;:!?"
#: The most pieces that an encoder keeps with their ids, and the most bytes of each.
KEPT = 1 << 19
KEPT_BYTES = 24
#: Pieces that keep their ids when line breaks stand between them, and how many go in one text.
PLAIN = re.compile(r" ?\S+")
AT_ONCE = 50


def spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at_once: int = 100_000) -> np.ndarray:
    """Concatenate the runs ``values[start:start + length]``, some runs at a time to save memory."""
    out, done = np.empty(int(lengths.sum()), values.dtype), 0
    for i in range(0, len(starts), at_once):
        size = lengths[i : i + at_once]
        ends = np.cumsum(size)
        total = int(ends[-1])
        out[done : done + total] = values[np.repeat(starts[i : i + at_once] - ends + size, size) + np.arange(total)]
        done += total
    return out


def number_distinct(groups: Iterable[Iterable[str]]) -> tuple[np.ndarray, list[str]]:
    """The number of every item of all groups among the distinct ones, and these in order of appearance."""
    items = list(chain.from_iterable(groups))
    distinct = list(dict.fromkeys(items))
    numbers = dict(zip(distinct, range(len(distinct)), strict=True))
    return np.fromiter(map(numbers.__getitem__, items), np.int64, len(items)), distinct


def cut_at(data: np.ndarray, cuts: np.ndarray) -> pa.LargeStringArray:
    """The pieces of UTF-8 bytes between each two cuts."""
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))


def distinct_pieces(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The number of each piece between two cuts among the distinct ones, and these."""
    pieces = cut_at(data, cuts).dictionary_encode()
    return pieces.indices.to_numpy(), pieces.dictionary.to_pylist()


def cut_points(data: np.ndarray, offsets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start in their UTF-8 bytes: at texts, runs of white space, and marks behind words.

    ``marks`` tells for each of the 256 bytes whether it is such a mark.

    Characters from the blocks that hold other white space are left joined to what follows
    them, so that no run of mixed white space is cut.
    """
    space = _SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    wide = np.flatnonzero(cut[1:] & (data[:-1] > 127)) + 1
    two = data[wide - 2] * np.int64(256) + data[wide - 1]
    three = data[wide - 3] * np.int64(256) + data[wide - 2]
    cut[wide[np.isin(two, [0xC285, 0xC2A0]) | np.isin(three, [0xE19A, 0xE280, 0xE281, 0xE380])]] = False
    cut[1:] |= marks[data[1:]] & _ALPHANUMERIC[data[:-1]]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.append(np.flatnonzero(cut), len(data))


class WordEncoder:
    """Encodes batches of texts; the name of a special token in a text becomes that token, as in the library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        (self.line_break,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        # A mark that stands in the name of an added token must not cut it.
        names = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = np.zeros(256, bool)
        self.marks[[ord(mark) for mark in MARKS if mark not in names]] = True
        self.kept = pa.array([], pa.large_string())
        self.kept_ids, self.kept_lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    @staticmethod
    @functools.lru_cache(maxsize=2)
    def of(path: str) -> WordEncoder:
        """The encoder of a file, kept for the next task of this worker."""
        return WordEncoder(path)

    def _encode_pieces(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of each piece's ids.

        Encoding one long text costs far less than many short ones. So plain pieces are
        joined by line breaks, whose id then marks where each piece ends.
        """
        plain = np.fromiter((PLAIN.fullmatch(p) is not None for p in pieces), bool, len(pieces))
        joined = pieces[plain]
        texts = ["\n".join([*joined[i : i + AT_ONCE], ""]) for i in range(0, len(joined), AT_ONCE)]
        texts += list(pieces[~plain])
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        n_joined = len(texts) - int((~plain).sum())
        ids = np.concatenate([*found[:n_joined], np.empty(0, np.uint32)])
        ends = np.flatnonzero(ids == self.line_break)
        lengths = np.empty(len(pieces), np.int64)
        lengths[plain] = np.diff(ends, prepend=-1) - 1
        lengths[~plain] = [len(x) for x in found[n_joined:]]
        # Put the ids of both kinds in the order of the pieces.
        starts = np.empty(len(pieces), np.int64)
        starts[plain] = ends - lengths[plain]
        starts[~plain] = len(ids) + np.cumsum(lengths[~plain]) - lengths[~plain]
        return spread(np.concatenate([ids, *found[n_joined:]]), starts, lengths), lengths

    def _keep(self, pieces: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Keep the ids of short new pieces as long as there is room."""
        short = np.flatnonzero(pc.binary_length(pieces).to_numpy() <= KEPT_BYTES)[: KEPT - len(self.kept)]
        self.kept = pa.concat_arrays([self.kept, pieces.take(pa.array(short))])
        self.kept_ids = np.append(self.kept_ids, spread(ids, (np.cumsum(lengths) - lengths)[short], lengths[short]))
        self.kept_lengths = np.append(self.kept_lengths, lengths[short])

    def _number_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each piece among the distinct ones, the ids of these in a row, and how many each has."""
        # Kept pieces go first and so keep their numbers. A small batch looks at few of them, to stay cheap.
        n = min(len(self.kept), len(pieces))
        numbered = pa.concat_arrays([self.kept[:n], pieces]).dictionary_encode()
        new = numbered.dictionary[n:]
        ids, lengths = self._encode_pieces(np.array([*new.to_pylist(), None], object)[:-1])
        kept_lengths = self.kept_lengths[:n]
        kept_ids = self.kept_ids[: kept_lengths.sum()]
        if n == len(self.kept) < KEPT:
            self._keep(new, ids, lengths)
        return numbered.indices.to_numpy()[n:], np.append(kept_ids, ids), np.append(kept_lengths, lengths)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end_id``, and the number of each text's ids."""
        offsets, data = utf8(texts)
        cuts = cut_points(data, offsets, self.marks)
        codes, ids, lengths = self._number_pieces(cut_at(data, cuts))
        # The end id is one more piece, set behind each text's own.
        last = np.searchsorted(cuts, offsets[1:])
        codes = np.insert(codes, last, len(lengths))
        ids, lengths = np.append(ids, np.uint32(end_id)), np.append(lengths, 1)
        ends = np.cumsum(lengths[codes])[last + np.arange(len(last))]
        return spread(ids, (np.cumsum(lengths) - lengths)[codes], lengths[codes]), np.diff(ends, prepend=0)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of all texts in a row; NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]
