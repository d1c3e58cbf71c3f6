"""Offers of the same product: names read from titles, and prices against other sellers'."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators import offers

COLUMNS = (
    "item_id string, title string, seller_username string, price_value double, price_currency string, "
    "condition_id string, category_id string, load_timestamp timestamp"
)


@pytest.mark.parametrize(
    ("title", "product"),
    [
        ("Lumio Routers P-379 XL 4K", "lumio routers p379"),
        ("  lumio \t ROUTERS   p379", "lumio routers p379"),
        ("PS5 bundle", "ps5"),
        ("16GB RAM 4K 2-Pack", None),
        ("one two three four five six x100", None),
        ("x100éd", None),
        ("word " * 50_000, None),
        ("", None),
        (None, None),
    ],
)
def test_product_names(spark, title, product):
    row = spark.createDataFrame([(title,)], "t string").select(offers.product_name(offers.F.col("t"))).first()
    assert row[0] == product


def _offer(item, seller, price, product="Lumio Routers P379", currency="USD", condition="1000", day=1):
    return (item, f"{product} {item}", seller, price, currency, condition, "c", dt.datetime(2024, 1, day))


def test_only_other_sellers_prices_count(spark):
    rows = [
        _offer("a1", "a", 10.0),
        _offer("a2", "a", 40.0),
        _offer("b1", "b", 999.0),
        _offer("b1", "b", 20.0, day=2),  # The price was cut since.
        _offer("c1", "c", 80.0, currency=" usd"),
        _offer("d1", None, 1.0),
        _offer("e1", "e", None),
        _offer("f1", "f", 0.0),
        _offer("a3", "a", 5.0, product="Lumio Lamps K1"),
        _offer("a4", "a", 6.0, product="Lumio Lamps K1"),
    ]
    got = {r["item_id"]: r for r in offers.same_product_offers(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert set(got) == {"a1", "a2", "b1", "c1"}
    assert {(r["offers"], r["sellers"]) for r in got.values()} == {(4, 3)}
    # Others ask 20 and 80, whose geometric mean is 40.
    assert got["a1"]["price_ratio"] == pytest.approx(10 / 40)
    assert got["a2"]["price_ratio"] == pytest.approx(1.0)
    assert got["b1"]["price_ratio"] == pytest.approx(20 / (10 * 40 * 80) ** (1 / 3))
    assert {i for i, r in got.items() if r["underpriced"]} == {"a1", "b1"}


def test_currencies_and_conditions_are_levelled(spark):
    """Yen prices are a hundred times the dollar prices, and used items cost half."""
    rows = [
        _offer(f"{currency}{condition}{i}", f"{currency}{condition}{i}", base * rate * share, f"Lumio Routers P{i}", currency, condition)
        for i, base in enumerate([10.0, 20.0, 40.0])
        for currency, rate in (("USD", 1), ("JPY", 100))
        for condition, share in (("1000", 1.0), ("3000", 0.5))
    ]
    got = offers.same_product_offers(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == 12
    assert all(r["price_ratio"] == pytest.approx(1.0) for r in got)


def test_no_listings(spark):
    assert offers.same_product_offers(spark.createDataFrame([], COLUMNS)).collect() == []
