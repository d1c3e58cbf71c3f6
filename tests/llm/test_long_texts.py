"""Very long and unusual texts: the same results as in small parts, in bounded memory. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import jaccard_join, personal_data, pieces, sequence_tagger, tokens


def test_numbers_without_end_are_searched():
    text = "3,14 " * 200_000 + "call (974) 555-3436 now"
    found = personal_data.find_spans([text, *["in 2024"] * 2000, "tel 974-555-3436"])
    assert text[found[0][-1]["start"] : found[0][-1]["end"]] == "(974) 555-3436"
    assert len(found[-1]) == 1 and not any(found[1:-1])


def test_blocks_tag_like_whole_sequences(monkeypatch):
    rng = random.Random(1)
    parts = ["974-555-3436", "1,299.00", "call", "jo (at) example.com", "192-0-2-55", "server", "in 2024", "tel"]
    long = [sequence_tagger.Tokens.of(" ".join(rng.choices(parts, k=n))) for n in (0, 1, 300, 900)]
    tagger = personal_data.trained_tagger()
    in_blocks = tagger.predict(long)
    monkeypatch.setattr(sequence_tagger, "BLOCK", 1 << 20)
    for a, b in zip(in_blocks, tagger.predict(long), strict=True):
        assert (a == b).all()


@pytest.mark.parametrize("at_once", [1, 50, pieces.AT_ONCE])
def test_characters_outside_the_vocabulary(tokenizers, monkeypatch, at_once):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(pieces, "AT_ONCE", at_once)
    model = f"{tokenizers}/piece_bpe_32k.model"
    texts = ["𓀀𓀁a𓀂 b𓀀", None, "𐍈" * 300 + "é", "\x01\x7f 𓀀", "plain words"]
    ids, counts = pieces.encode(pa.array(texts), pieces.BytePairs.of(model))
    library = SentencePieceProcessor(model_file=model)
    want = [library.encode(t or "") for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_a_long_word_outside_the_vocabulary(tokenizers):
    text = "".join(chr(0x13000 + i % 1000) for i in range(250_000))
    ids, _ = pieces.encode(pa.array([text]), pieces.BytePairs.of(f"{tokenizers}/piece_bpe_32k.model"))
    assert pieces.decode(ids.tolist(), pieces.BytePairs.of(f"{tokenizers}/piece_bpe_32k.model")) == text


def test_names_of_special_tokens(tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    name = "<|endoftext|>"
    texts = [name, f"a {name} b", f"a  {name}\n\n{name}{name}c", f"x{name}  y \n{name}", f"<|endof text|> {name[:-1]}"]
    ids, counts = tokens.WordEncoder.of(path).encode(pa.array(texts), 0)
    library = Tokenizer.from_file(path)
    want = [[*library.encode(t, add_special_tokens=False).ids, 0] for t in texts]
    assert np.split(ids, np.cumsum(counts)[:-1])[1].tolist() == want[1]
    assert ids.tolist() == [i for w in want for i in w]


@pytest.mark.parametrize("kept", [0, 5, tokens.KEPT])
def test_words_of_earlier_batches_keep_their_ids(tokenizers, monkeypatch, kept):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "KEPT", kept)
    path = f"{tokenizers}/byte_bpe_50k.json"
    encoder, library, encoded = tokens.WordEncoder(path), Tokenizer.from_file(path), []
    encode_pieces = encoder._encode_pieces
    monkeypatch.setattr(encoder, "_encode_pieces", lambda pieces: encoded.append(len(pieces)) or encode_pieces(pieces))
    first = ["It's a day, a 3.14; naïve, é.. x?!  y. z\n.a\u00a0,b it's.'s 日本.", "word, " * 9, None, "q" * 500 + ", <|endoftext|>."]
    for texts in (first, ["a"], [], first[::-1], ["word a day, word; day. naïve word!", *first]):
        ids, counts = encoder.encode(pa.array(texts, pa.string()), 0)
        want = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
        assert counts.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]
    assert len(encoder.kept) <= kept
    if kept > 5:
        # New are what a small batch doesn't look up, the long word, which is not kept, and the single "!".
        assert encoded[1:] == [1, 0, 1, 2]


def test_filter_loses_no_wanted_text(spark, monkeypatch):
    texts = spark.range(-500, 1500).selectExpr("id as doc_id", "'t' as text")
    wanted = texts.filter("doc_id % 10 = 3").select("doc_id")
    for bits, most in ((1 << 26, 160), (64, 2000)):
        monkeypatch.setattr(jaccard_join, "FILTER_BITS", bits)
        likely = jaccard_join._likely_in(texts, wanted)
        assert likely.columns == texts.columns and wanted.join(likely, "doc_id", "left_anti").isEmpty()
        assert likely.count() <= most
    assert jaccard_join._likely_in(texts, wanted.limit(0)).isEmpty()
