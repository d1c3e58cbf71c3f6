"""Text jobs against brute force, exact round trips and held-out labels, with odd rows throughout."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import (
    chat_repair,
    host_quality,
    jaccard_join,
    multiset_hash,
    packing,
    personal_data,
    pieces,
    queries,
    string_kernel,
    token_files,
    toxicity,
    url_reputation,
)

ODD = [None, "", " ", "\n\n", "a\0b", "über   naïve\tco-op 日本 😀\n x", "word " * 3000, "x" * 5000, "same text", "same text"]
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sentences(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) + str(rng.randint(0, 9999)) for _ in range(30)) for _ in range(n)]


def test_pieces_equal_the_library_and_decode_back(spark, documents, tokenizers):
    from sentencepiece import SentencePieceProcessor

    model = f"{tokenizers}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    rows = pieces.decode_documents(pieces.encode_documents(documents(*ODD, *sentences(1, 20)), model), model).collect()
    for row in rows:
        assert row["piece_ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "")
    assert pieces.encode_documents(documents(), model).count() == 0


def test_token_files_hold_every_id_in_order(spark, documents, tokenizers, scratch):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = [*ODD, "a\n\n  b   c　\n d", *sentences(2, 20)]
    index = token_files.write_token_files(documents(*texts), f"{scratch}/ids", path)
    start = 0
    for row, text in zip(token_files.read_digests(index).orderBy("doc_id").collect(), texts, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert row[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(documents(), f"{scratch}/none", path)
    assert token_files.read_digests(empty).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_ids_unpack(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def cheapest(roles: tuple[int, ...]) -> float:
    return min(
        sum(chat_repair.COSTS[r, a, b] for r, a, b in zip(roles, (chat_repair.START, *new), new, strict=False))
        for new in itertools.product(range(3), repeat=len(roles))
    )


def test_role_repair_is_cheapest_and_legal(spark):
    conversations = list(itertools.product(range(4), repeat=4))
    names = [*chat_repair.ROLES, None]
    turns = [(c, t, names[r], f"{c}-{t}") for c, roles in enumerate(conversations) for t, r in enumerate(roles)]
    long = [(999, t, names[t * t % 3], None) for t in range(3000)]
    rows = chat_repair.repair_roles(spark.createDataFrame([*turns, *long], "conv_id long, turn long, role string, text string"))
    by_conversation = {}
    for row in rows.orderBy("conv_id", "turn").collect():
        by_conversation.setdefault(row["conv_id"], []).append(row)
    for c, roles in enumerate(conversations):
        assert sum(r["cost"] for r in by_conversation[c]) == cheapest(roles)
    want = chat_repair.run_matrix([t * t % 3 for t in range(3000)])[chat_repair.START].min()
    assert sum(r["cost"] for r in by_conversation[999]) == want
    for found in by_conversation.values():
        said = [x for r in found for x in (r["inserted"], None if r["merged"] else r["new_role"]) if x]
        assert all(a != b for a, b in zip(said, said[1:], strict=False)) and "system" not in said[1:]


def test_urls_follow_rules_then_reputation(spark):
    rules = [url_reputation.Rule("com", "/", "allow"), url_reputation.Rule("a.com", "/x/", "block")]
    urls = ["http://A.com/x/1?q", "https://b.a.com/x/", "http://com/y#z", "http://a.com", "http://bad.org/1", "http://good.org/1", None, "none"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = [("http://bad.org/9", 1)] * 200 + [("http://good.org/9", 0)] * 200 + [("http://good.org/8", None)]
    judged = url_reputation.judge_urls(pages, spark.createDataFrame(known, "url string, bad int"), rules)
    got = [(r["rule"], r["verdict"]) for r in judged.orderBy("page_id").collect()]
    assert got == [("a.com/x/", "block"), ("a.com/x/", "block"), ("com/", "allow"), (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_fingerprints_add_up_and_ignore_order(spark):
    vector, text = multiset_hash.vector, multiset_hash.to_text
    row = spark.createDataFrame([("One a. Two b.\nThree", "Three\nOne a. Two b.", "Four\nFive", None)], "a string, b string, c string, n string")
    a, b, c = (vector(F.col(x)) for x in "abc")
    joined = vector(F.concat_ws("\n", "a", "c"))
    got = row.select(
        text(a) == text(b), text(a) == text(c), text(multiset_hash.combine(a, c)) == text(joined),
        text(multiset_hash.combine(joined, c, -1)) == text(a), multiset_hash.likeness(a, b), multiset_hash.likeness(a, vector(F.col("n"))),
    ).first()
    assert tuple(got) == (True, False, True, True, 1.0, 0.0)


def test_likeness_without_punctuation_or_spaces(spark):
    rng = random.Random(14)
    chinese = ["".join(chr(rng.randint(0x4E00, 0x5E00)) for _ in range(400)) for _ in range(2)]
    spaced = [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(400)) for _ in range(2)]
    rows = [(a, a[:200] + "😀x" + a[202:], a[: len(a) // 2] + b[len(b) // 2 :], b) for a, b in (chinese, spaced)]
    table = spark.createDataFrame(rows, "a string, near string, half string, other string")
    a = multiset_hash.vector(F.col("a"))
    for near, half, other in table.select(*(multiset_hash.likeness(a, multiset_hash.vector(F.col(c))) for c in ("near", "half", "other"))).collect():
        assert near > 0.9 and 0.25 < half < 0.75 and other < 0.3


def test_toxicity_on_held_out_texts(spark, documents):
    rng = random.Random(3)
    texts = sentences(4, 400)
    toxic = [i % 5 == 0 for i in range(400)]
    texts = [f"{t} {rng.choice(['blorgface', 'snarfwit'])} {t[:20]}" if y else t for t, y in zip(texts, toxic, strict=True)]
    model = toxicity.train(texts[:300], np.array(toxic[:300]))
    scored = toxicity.score_documents(documents(*texts[300:], *ODD), model).orderBy("doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == y for r, y in zip(scored, toxic[300:], strict=False)]) > 0.97
    assert all(0 <= r["score"] < 0.5 for r in scored[100:])
    scores = toxicity.word_scores(model, ["blorgface", "blorg.face", "blorgfface", "a12"])
    assert scores[:3].min() > scores[3]


def test_folded_weights_equal_kernel_space():
    words = ["alpha", "beta", "alphabet", "x", "gamma"]
    marks = string_kernel.Landmarks(words, string_kernel.alphabet_of(words))
    weights = np.random.default_rng(0).normal(size=marks.whiten.shape[1])
    folded = string_kernel.Words.of(["alpine", "beta"], marks.alphabet).weighted(marks.fold(weights))
    assert np.allclose(folded, marks.map(["alpine", "beta"]) @ weights, atol=1e-4)


def test_personal_data_is_found_and_masked(spark, documents):
    # Made-up addresses and numbers.
    text = "a.b@mail.example.com_x@y.org 192.0.2.7 999.1.1.1 or 4111 1111 1111 1111 +1 (212) 555-0143 or jo (at) example.com 😀"
    rows = personal_data.mask_personal_data(documents(text, *ODD)).orderBy("doc_id").collect()
    assert rows[0]["text"] == "<email><email> <ip> 999.1.1.1 or <card> <phone> or <email> 😀"
    assert [r["text"] for r in rows[1:]] == ODD
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(3000):
        noise = "".join(rng.choice("ab1@@.._- ") for _ in range(25))
        assert [m.span() for m in pattern.finditer(noise)] == list(personal_data._emails(noise))


@pytest.mark.parametrize("before", ["", "abc;def," * 20, '{"a":"' + "xyz" * 30 + '",', "这是一个测试句子没有空格" * 8])
def test_personal_data_deep_inside_unspaced_lines(before):
    # Made-up addresses and numbers.
    for data, after in (("(974) 555-3436", '"}'), ("0151-5550-1234", ";end"), ("jo.li(at)example(dot)com", '","b":1')):
        text = f'{before}"tel":"{data}{after}'
        (span,) = personal_data.find_spans([text])[0]
        assert text[span["start"] : span["end"]] == data


def near_copies(n: int) -> list[str]:
    rng = random.Random(6)
    base = [f"w{k}" for k in range(120)]
    out = []
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(120)] = f"v{rng.randrange(10**6)}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("region", [jaccard_join.REGION, 6000])
def test_near_duplicates_equal_brute_force(spark, documents, monkeypatch, region):
    monkeypatch.setattr(jaccard_join, "REGION", region)
    texts = [*ODD, "Same TEXT", *near_copies(60), *sentences(7, 20)]
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(1, len(texts) + 1))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = jaccard_join.near_duplicate_groups(documents(*texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in got] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_one_row_of_every_group_stays(spark):
    a, b, c, d, e = sentences(11, 5)
    near = f"{a} {b} {c} {d}"
    rows = [
        (None, f"{a} {e}"), (None, f"{b} {e}"), (None, f"{b} {e}"),  # clean rows without an id, one twice
        (7, f"{c} {e}"), (7, f"{c} {e}"),  # one document twice
        (1, near), (9, f"{near} more"), (9, f"{d} {e}"), (None, near),  # two texts with one id, one of them a near copy
        (3, ""), (4, None),
    ]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    want = [(None, f"{a} {e}"), (None, f"{b} {e}"), (7, f"{c} {e}"), (1, near), (9, f"{d} {e}"), (3, ""), (4, None)]
    assert Counter(map(tuple, kept.collect())) == Counter(want)


def test_near_duplicates_of_nothing(spark, documents):
    assert jaccard_join.near_duplicate_groups(documents()).count() == 0


def test_quality_counts_equal_brute_force(spark, documents):
    texts = [*ODD, "a b c a b c d\na b c\na b c\n\n# $x", *near_copies(3)]
    for row, text in zip(host_quality.judge(host_quality.measure(documents(*texts))).orderBy("doc_id").collect(), texts, strict=True):
        words = WORDS.findall(text or "")
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[m] for m in host_quality.MEASURES[:5]) == want


def test_bad_hosts_lose_all_documents(spark, documents):
    good, bad = near_copies(300), ["too short"] * 290 + near_copies(10)
    docs = documents(*good, source="good").union(documents(*bad, source="bad"))
    kept = host_quality.judge(host_quality.measure(docs)).filter("kept").groupBy("source").count().collect()
    assert [tuple(r) for r in kept] == [("good", 300)]
    assert host_quality.judge(host_quality.measure(documents())).count() == 0


def test_symbols_and_repeated_lines_fail(spark, documents):
    clean, other = sentences(9, 2)
    lines = [f"{clean} {other}", *["one more time"] * 4]
    texts = [f"{clean} {other}", f"{clean} {other} # $", f"{clean} {other}" + " #$" * 10, "\n".join(lines), "\n".join(lines[:3])]
    judged = host_quality.judge(host_quality.measure(documents(*texts, source=None))).orderBy("doc_id").collect()
    assert [r["base_failed"] for r in judged] == [False] * 5
    assert [r["kept"] for r in judged] == [True, True, False, False, True]
    bad = documents(*[f"{t} {t[::-1]}" + " <|>" * 20 for t in sentences(10, 300)], source="bad")
    assert [r["rejected"] for r in host_quality.host_verdicts(host_quality.measure(bad)).collect()] == [True]


def test_packing_keeps_everything_and_every_conflict_apart(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([0, 10, 300, 900, 1000, 2500]), rng.choice(["hot", "hot", "b", "c", None]), rng.choice([1, 2, None])) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, length long, source string, cluster long")
    packed = packing.pack_documents(docs, capacity=1000)
    totals = {r[0]: r[1] for r in packed.groupBy("doc_id").agg(F.sum("length")).collect()}
    assert totals == {r[0]: r[1] for r in rows}
    assert packed.groupBy("sequence").agg(F.sum("length").alias("n")).filter("n > 1000").isEmpty()
    for key in ("source", "cluster"):
        both = packed.join(docs.select("doc_id", key), "doc_id").filter(F.col(key).isNotNull() & (F.col("length") < 1000))
        assert both.groupBy("sequence", key).count().filter("count > 1").isEmpty()
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_near_copies_never_share_a_sequence(spark, scratch):
    base = " ".join(sentences(12, 4))
    texts = [*(f"{base} {i}" for i in range(12)), *sentences(13, 12), None]
    rows = [(i if i % 3 else None, t, f"source {i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    clusters = packing.measured_with_near_copies(spark.read.parquet(f"{scratch}/documents.parquet")).collect()
    assert len(clusters) == len(texts) and len({r["cluster"] for r in clusters}) == 14
    packed = queries.packed_sequences(spark, scratch).collect()
    copies = [r["sequence"] for r in packed if r["doc_id"] is not None and r["doc_id"] < 12]
    assert len(packed) == len(texts) and len(set(copies)) == len(copies) == 8


def test_texts_that_arrive_as_slices():
    texts = pa.array(["skipped", None, "a b", ""]).slice(1)
    from marketlens.llm.shingles import shingle_sets

    assert [len(s) for s in shingle_sets(texts)] == [0, 1, 0]


def test_keys_of_many_shingle_sets_are_found_together():
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (1, 40, 900)]
    shared = [rng.integers(0, 1 << 63, 80, dtype=np.uint64) for _ in range(400)]
    for s in shared:  # pairs with 80 shingles in common out of 100
        sets += [np.append(s, rng.integers(0, 1 << 63, 10, dtype=np.uint64)) for _ in range(2)]
    keys = jaccard_join.region_keys(np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])]))
    assert keys.shape == (len(sets), jaccard_join.BANDS)
    for one, found in zip(sets[:5], keys, strict=False):
        assert (jaccard_join.region_keys(one, np.array([0]))[0] == found).all()
    same = (keys[3::2] == keys[4::2]).mean()
    assert abs(same - 0.8**jaccard_join.ROWS) < 0.02
    assert (keys[3::2] == keys[4::2]).any(axis=1).all()
