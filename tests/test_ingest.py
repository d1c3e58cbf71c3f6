"""Ingest of landed pages: per-date marks, replays, quarantine and the stream."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import ingest
from marketlens.operators.staging import first_category_id
from marketlens.plans import ingest_jobs
from marketlens.sources.tables import Tables, scan_raw
from marketlens.streaming import state
from marketlens.streaming.landing import run_landing_ingest

ZONED = re.compile(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$")


def parse(text):
    """Reference parser for creation dates: ISO-8601 with an explicit zone, else None."""
    if not text or not ZONED.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def brute_force_ingest(root):
    """Run-by-run ingest in plain Python: one run per landed date, mark raised as rows append."""
    raw = pq.read_table(os.path.join(root, "listing_raw.parquet"), columns=["item_creation_date"]).column(0).to_pylist()
    mark = max((c for c in raw if c is not None), default=None)
    pages = pq.read_table(os.path.join(root, "search_pages.parquet")).to_pylist()
    by_day = {}
    for p in pages:
        day = p["landed_at"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
        for e in p["itemSummaries"] or []:
            by_day.setdefault(day, []).append(e)
    accepted = []
    for day in sorted(by_day):
        run = [(e["itemId"], parse(e["itemCreationDate"]), day) for e in by_day[day]]
        keep = [r for r in run if r[1] is not None and (mark is None or r[1] > mark)]
        accepted += keep
        if keep:
            mark = max(mark, max(r[1] for r in keep)) if mark else max(r[1] for r in keep)
    return Counter((i, c.replace(tzinfo=None), d) for i, c, d in accepted), sum(len(v) for v in by_day.values())


def spark_keys(df):
    return Counter(
        (r["item_id"], r["item_creation_date"], r["batch_id"])
        for r in df.select("item_id", "item_creation_date", "batch_id").collect()
    )


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ingest_matches_run_by_run(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    expected, elements = brute_force_ingest(root)
    got = spark_keys(ingest_jobs.ingest_landed_pages(spark, root))
    assert got == expected
    refused = ingest_jobs.listing_drop_report(spark, root)
    assert sum(got.values()) + refused.count() == elements
    assert {r["reason"] for r in refused.select("reason").distinct().collect()} <= {"undated", "not_newer"}


def test_flatten_keeps_every_element_and_parses_dates(spark, sf):
    pages = Tables(spark, sf).search_pages()
    flat = ingest.flatten_listings(pages)
    elements = pages.select(F.sum(F.size(F.coalesce("itemSummaries", F.array())))).first()[0]
    assert flat.count() == elements
    dated = ingest.drop_undated(flat)
    assert dated.filter(F.col("item_creation_date").isNull()).count() == 0
    bad = flat.filter(F.col("item_creation_date").isNull()).count()
    _, n = brute_force_ingest(sf)
    assert bad + dated.count() == n
    # JSON arrays are never NULL text.
    assert flat.filter(F.col("buying_options").isNull() | F.col("shipping_options").isNull()).count() == 0


def test_replay_equals_first_run(spark, sf, data_dir):
    appended = ingest_jobs.ingest_landed_pages(spark, sf)
    dates = sorted(r[0] for r in appended.select("batch_id").distinct().collect())
    date = dates[len(dates) // 2]
    first = spark_keys(appended.filter(F.col("batch_id") == date))
    replayed = spark_keys(ingest_jobs.replay_batch(spark, sf, date))
    assert replayed == first
    assert sum(first.values()) > 0


def _land(spark, sf, landing, days=None):
    pages = Tables(spark, sf).search_pages().withColumn("_day", F.date_format("landed_at", "yyyy-MM-dd"))
    if days is not None:
        pages = pages.filter(F.col("_day").isin(days))
    pages.repartition("_day").write.mode("append").partitionBy("_day").parquet(landing)


def test_stream_restart_gives_the_batch_result(spark, sf, scratch):
    t = Tables(spark, sf)
    days = sorted(r[0] for r in t.search_pages().select(F.date_format("landed_at", "yyyy-MM-dd")).distinct().collect())
    landing = os.path.join(scratch, "landing")
    target = os.path.join(scratch, "raw")
    ckpt = os.path.join(scratch, "ckpt")
    state_root = os.path.join(scratch, "state")
    aggs = [state.CategoryCounts(), state.LatestSellerFeedback(), state.DailyWindows()]
    half = len(days) // 2
    _land(spark, sf, landing, days[:half])
    run_landing_ingest(spark, landing, t.listing_raw(), target, ckpt, state_root, aggs, max_files_per_trigger=7)
    _land(spark, sf, landing, days[half:])
    run_landing_ingest(spark, landing, t.listing_raw(), target, ckpt, state_root, aggs, max_files_per_trigger=7)
    # A run with nothing new appends nothing.
    run_landing_ingest(spark, landing, t.listing_raw(), target, ckpt, state_root, aggs)
    streamed = scan_raw(spark, target)
    expected, _ = brute_force_ingest(sf)
    assert spark_keys(streamed) == expected

    cat = {r["category_id"]: (r["listings"], r["distinct_items"]) for r in aggs[0].result(spark, state_root).collect()}
    staged = streamed.select(first_category_id().alias("c"), "item_id")
    want = {
        r["c"]: (r["n"], r["d"])
        for r in staged.groupBy("c").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("item_id").alias("d")).collect()
    }
    assert cat == want

    latest = {r["seller_username"]: (r["listings"], r["seller_feedback_score"]) for r in aggs[1].result(spark, state_root).collect()}
    w = streamed.filter(F.col("seller_username").isNotNull()).groupBy("seller_username").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("load_timestamp", "item_creation_date", "item_id", "seller_feedback_score")).alias("m"),
    )
    assert latest == {r["seller_username"]: (r["n"], r["m"]["seller_feedback_score"]) for r in w.collect()}

    windows = aggs[2].result(spark, state_root)
    assert windows.agg(F.sum("listings")).first()[0] == streamed.count()


def test_high_water_mark_filter_is_strict(spark):
    rows = [
        (dt.datetime(2025, 1, 1, 0, 0, tzinfo=dt.timezone.utc), "a"),
        (dt.datetime(2025, 1, 2, 0, 0, tzinfo=dt.timezone.utc), "b"),
        (dt.datetime(2025, 1, 3, 0, 0, tzinfo=dt.timezone.utc), "c"),
        (dt.datetime(2025, 1, 3, 0, 0, tzinfo=dt.timezone.utc), "c"),
    ]
    batch = spark.createDataFrame(rows, "item_creation_date timestamp, item_id string")
    existing = batch.filter("item_id = 'b'")
    kept = ingest.high_water_mark_filter(batch, existing).collect()
    assert sorted(r["item_id"] for r in kept) == ["c", "c"]
    empty = spark.createDataFrame([], "item_creation_date timestamp, item_id string")
    assert ingest.high_water_mark_filter(batch, empty).count() == 4


def test_flatten_handles_null_sub_objects(spark):
    # A made-up page: one element without price, seller or location, one empty page.
    page = [{"page_path": "p", "landed_at": dt.datetime(2025, 5, 1, 6, tzinfo=dt.timezone.utc), "href": None, "total": 1,
             "itemSummaries": [{"itemId": "v1|1|0", "itemCreationDate": "2025-04-30T10:00:00Z"}]},
            {"page_path": "q", "landed_at": dt.datetime(2025, 5, 1, 6, tzinfo=dt.timezone.utc), "href": None, "total": 0,
             "itemSummaries": None}]
    pages = spark.createDataFrame(page, schemas.PAGE_TABLE)
    rows = ingest.flatten_listings(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["price_value"] is None and r["seller_username"] is None and r["item_location_country"] is None
    assert r["buying_options"] == "[]" and r["batch_id"] == "2025-05-01"


def test_mark_covers_raw_batches_after_the_landed_date(spark):
    """A raw row counts whatever its batch; appended rows count for later dates only."""
    from marketlens.operators.ingest import run_marks

    def rows(*pairs):
        return spark.createDataFrame(pairs, "batch_id string, created string").selectExpr(
            "batch_id", "cast(created as timestamp) as item_creation_date"
        )

    raw, appended = rows(("2025-05-09", "2025-05-02")), rows(("2025-05-01", "2025-05-03"), ("2025-05-04", "2025-05-20"))
    marks = run_marks(raw, appended, rows(("2025-05-01", "2025-05-05"), ("2025-05-02", "2025-05-06")))
    found = {r["batch_id"]: str(r["_mark"])[:10] for r in marks.collect()}
    assert found == {"2025-05-01": "2025-05-02", "2025-05-02": "2025-05-05"}


def test_invalid_json_is_null(spark):
    from pyspark.sql import functions as F

    from marketlens import schemas
    from marketlens.functions.parsing import parse_json_array

    valid = {
        '["a"]': ["a"], ' ["a", "b"] ': ["a", "b"], '["a"]\n': ["a"], "[]": [], '["a],\\"b\\":"]': ['a],"b":'], '["],", "x:"]': ["],", "x:"],
    }
    invalid = ["['a']", '["a"] x', "null", '["a"] x]', '["a"]["b"]', '["a", NaN]', '["a"],"z":[1]', '["a"', "", '["a"],', '["a"]}']
    texts = spark.createDataFrame([(t,) for t in [*valid, *invalid, None]], "t string")
    got = [r[0] for r in texts.select(parse_json_array(F.col("t"), schemas.LEAF_CATEGORY_IDS)).collect()]
    assert got == [*valid.values(), *[None] * (len(invalid) + 1)]


def test_late_pages_give_the_same_as_one_run_in_order(spark, sf, scratch):
    """The first days land last, which raises the marks of days already ingested."""
    t = Tables(spark, sf)
    created = t.listing_raw().agg(F.max("item_creation_date")).first()[0]
    early = t.listing_raw().filter(F.col("item_creation_date") < created - dt.timedelta(days=60))
    days = sorted(r[0] for r in t.search_pages().select(F.date_format("landed_at", "yyyy-MM-dd")).distinct().collect())
    aggs = [state.CategoryCounts(), state.LatestSellerFeedback(), state.DailyWindows()]
    results = []
    for name, parts in (("ordered", [days]), ("late", [days[4:], days[:4]])):
        root = os.path.join(scratch, name)
        for part in parts:
            _land(spark, sf, f"{root}/landing", part)
            run_landing_ingest(spark, f"{root}/landing", early, f"{root}/raw", f"{root}/ckpt", f"{root}/state", aggs)
        results.append([spark_keys(scan_raw(spark, f"{root}/raw"))])
        for agg in aggs:
            found = agg.result(spark, f"{root}/state")
            keys = [c for c in found.columns if c != "avg_price"]
            results[-1].append(Counter(tuple(r) for r in found.select(*keys).collect()))
    assert results[0] == results[1]
    assert len(results[0][0]) > 100


def test_a_rerun_that_accepts_nothing_leaves_no_old_row(spark, sf, scratch):
    t = Tables(spark, sf)
    target, quarantine = f"{scratch}/raw", f"{scratch}/refused"
    day = F.date_format("landed_at", "yyyy-MM-dd")
    last = t.search_pages().agg(F.max(day)).first()[0]
    pages = t.search_pages().filter(day == last)
    ingest_jobs.ingest_pages(spark, pages, t.listing_raw(), target, quarantine)
    assert scan_raw(spark, target).count() > 0
    # The same date again, its listings without creation dates, and then without any page.
    undated = pages.withColumn("itemSummaries", F.transform("itemSummaries", lambda e: e.withField("itemCreationDate", F.lit(None).cast("string"))))
    ingest_jobs.ingest_pages(spark, undated, t.listing_raw(), target, quarantine)
    assert scan_raw(spark, target).count() == 0
    assert spark.read.parquet(quarantine).count() > 0
    ingest_jobs.ingest_pages(spark, pages.limit(0), t.listing_raw(), target, quarantine, dates=[last])
    assert spark.read.parquet(quarantine).count() == 0


def test_other_read_errors_are_not_taken_for_a_missing_table(spark, scratch):
    from marketlens.sources.tables import read_if_present

    assert read_if_present(spark, f"{scratch}/nothing", "a int") is None
    with pytest.raises(Exception, match="PARSE|DATATYPE|UNSUPPORTED"):
        read_if_present(spark, scratch, "a nonsense_type")


def test_ship_to_locations_keep_their_order(spark):
    places = '{ "regionIncluded": [{"regionName": "X", "id": "2"}], "all": 1.50 }'
    texts = [places, None, "[oops", '"every \\"where\\""', "{}"]
    options = [{"shippingCostType": k, "shippingCost": c, "shipToLocations": p} for k, c in (("F", {"value": "5", "currency": "USD"}), (None, None)) for p in texts]
    page = [{"page_path": "p", "landed_at": dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc), "itemSummaries": [{"shippingOptions": o} for o in ([*options, None], [], None)]}]
    rows = ingest.flatten_listings(spark.createDataFrame(page, schemas.PAGE_TABLE)).select("shipping_options").collect()
    assert rows[1][0] == rows[2][0] == "[]"
    found = json.loads(rows[0][0])
    head = {"shippingCostType": "F", "shippingCost": {"value": "5", "currency": "USD"}}
    wanted = [json.loads(places), None, None, 'every "where"', {}]
    for (kind, text), option in zip([(k, w) for k in (head, {}) for w in wanted], found, strict=False):
        assert option == (kind if text is None else kind | {"shipToLocations": text})
    assert found[-1] is None
    assert '{"regionIncluded":[{"regionName":"X","id":"2"}],"all":1.5' in rows[0][0]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_lost_listings_are_recovered_once(spark, data_dir, scratch, name):
    t = Tables(spark, os.path.join(data_dir, name))
    pages, raw, target = t.search_pages(), t.listing_raw(), f"{scratch}/raw"
    ingest_jobs.recover_late(spark, pages, raw, target)
    assert not os.path.exists(target)
    ingest_jobs.ingest_pages(spark, pages, raw, target)
    before = scan_raw(spark, target).collect()
    held = {r[0] for r in raw.select("item_id").collect()} | {r["item_id"] for r in before}
    flat = ingest.flatten_listings(pages).select(*schemas.RAW_COLUMNS).collect()
    # Dated listings that were appended nowhere were refused as not newer.
    lost = Counter(r for r in flat if r["item_id"] is not None and r["item_creation_date"] is not None and r["item_id"] not in held)
    lost = Counter({tuple(r)[:-1]: n for r, n in lost.items()})
    assert lost

    def split():
        rows = scan_raw(spark, target).collect()
        return [r for r in rows if r["batch_id"] != "recovered"], Counter(tuple(r)[:-1] for r in rows if r["batch_id"] == "recovered")

    last = max(r["batch_id"] for r in before)
    day_pages = pages.filter(F.date_format("landed_at", "yyyy-MM-dd") == last)
    for step in ("first run", "second run", "after a replay"):
        if step == "after a replay":
            ingest_jobs.ingest_pages(spark, day_pages, raw, target)
        else:
            ingest_jobs.recover_late(spark, pages, raw, target)
        others, recovered = split()
        assert recovered == lost, step
        assert Counter(map(tuple, others)) == Counter(map(tuple, before)), step
    newest = max(r["item_creation_date"] for r in before)
    assert scan_raw(spark, target).agg(F.max("item_creation_date")).first()[0] == newest
