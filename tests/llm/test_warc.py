"""Web archives: round trips, equal bytes on every run, and revisits. All pages are made up."""

from __future__ import annotations

import glob
import hashlib
import os
import random

import pytest

from marketlens.llm import warc
from marketlens.llm.queries import archived_pages

PAGES = "page_id long, url string, html string, shard string, original long"


def rows_of(pages):
    return [(i, url, html, "x", None) for i, url, html in pages]


def made_up(n=300, seed=2):
    draw = random.Random(seed)
    long = "".join(draw.choices("abcé \r\n日", k=900))
    pages = [(i * 7, f"http://a.example/é {i}\r\n", "".join(draw.choices("<p>xyz ß\r\n", k=draw.randrange(3000)))) for i in range(n)]
    pages += [(i, None, long) for i in (5, 1_000_003, 12, 900)] + [(i, "u", "short") for i in (1, 2)]
    return pages + [(3, "u", None), (4, "u", ""), (6, "u", "ü" * 500), (8, "v", "ü" * 500), (9, "v", "ü" * 499), (10, "v", "ü" * 499)]


def expected(pages, least=1000):
    last = {}
    for i, _, html in pages:
        data = (html or "").encode()
        if len(data) >= least and i is not None:
            last[data] = max(i, last.get(data, i))
    out = []
    for i, _, html in pages:
        data = (html or "").encode()
        refers = last.get(data) if i is not None and last.get(data) != i else None
        out.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


def write(spark, pages, folder, parts=3, **how):
    return warc.write_archive(spark.createDataFrame(rows_of(pages), PAGES).repartition(parts), folder, **how)


def test_round_trip_and_equal_bytes(spark, scratch):
    pages = made_up()
    how = {"shard_pages": 50, "file_bytes": 20_000}
    first = write(spark, pages, f"{scratch}/a", **how)
    found = warc.read_archive(first).collect()
    assert sorted([tuple(r)[:5] for r in found], key=str) == expected(pages)
    texts = {i: (html or "").encode() for i, _, html in pages}
    assert all(bytes(r["payload"]) == texts[r["page_id"]] for r in found if r["record_type"] == "response")

    files = first.orderBy("name").collect()
    assert len({r["shard"] for r in files}) > 3 and max(r["number"] for r in files) > 0
    again = write(spark, random.Random(1).sample(pages, len(pages)), f"{scratch}/b", parts=5, **how)
    assert [r[:-1] for r in again.orderBy("name").collect()] == [r[:-1] for r in files]
    for r in files:
        with open(r["path"], "rb") as file:
            assert hashlib.sha256(file.read()).hexdigest() == r["sha256"]
    assert len(glob.glob(f"{scratch}/a/*.warc.gz")) == len(files) and not os.listdir(f"{scratch}/a/writing")
    # Ids rise through the files.
    ids = [int(h["X-Page-ID"]) for r in files for h, _ in warc.read_records(r["path"])]
    assert ids == sorted(ids)


def test_odd_pages(spark, scratch):
    same = "s" * 2000
    pages = [(None, None, same), (None, "u", None), (1, "u", same), (1, "u", same), (2, "u", same), (2, "u", same), (2, "u", "other")]
    found = warc.read_archive(write(spark, pages, f"{scratch}/odd"), with_payload=False).collect()
    assert sorted([tuple(r)[:5] for r in found], key=str) == expected(pages)
    assert write(spark, [], f"{scratch}/none").collect() == []
    assert warc.read_archive(warc.read_manifest(spark, f"{scratch}/none")).collect() == []


def test_whole_table(spark, scratch):
    pages = made_up(40)
    spark.createDataFrame(rows_of(pages), PAGES).write.parquet(f"{scratch}/pages.parquet")
    assert sorted([tuple(r) for r in archived_pages(spark, scratch).collect()], key=str) == expected(pages)


def test_repeated_move_and_broken_file(spark, scratch):
    file = write(spark, made_up(5), f"{scratch}/a").first()
    rows = spark.read.parquet(f"{scratch}/a/written").toPandas()
    assert len(list(warc._move([rows], f"{scratch}/a"))) == 1  # the file is there already
    with open(file["path"], "rb+") as broken:
        broken.truncate(file["bytes"] - 9)
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(file["path"]))
    with pytest.raises(FileNotFoundError):
        list(warc._move([rows], f"{scratch}/a"))
