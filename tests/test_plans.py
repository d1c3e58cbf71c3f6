"""Physical-plan properties: no Python on the data path, pruned scans, few shuffles."""

from __future__ import annotations

import inspect
import os

import pytest

from marketlens.plans import ingest_jobs, queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Lazy queries (jobs that write are checked through the tables they write).
LAZY = [
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__
    and not name.startswith("_")
    and name
    not in {
        "snapshot_sellers",
        "quality_report",
        "rebuild_star_schema",
        "rebuild_marts",
        "publish_layers",
        "quarantine_failing_listings",
        "latest_listing_state",
        "upsert_listing_state",
        "shared_image_listing_groups",
    }
] + ["read_search_pages", "flatten_listings", "drop_undated", "high_water_mark_filter"]

# Windows without a partition key run over tables of one row per category or per
# landed date, never over listings.
SINGLE_PARTITION_WINDOWS = {"category_price_volatility"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _fn(name):
    return getattr(queries, name, None) or getattr(ingest_jobs, name)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_python_evaluation(spark, root, name):
    plan = _plan(_fn(name)(spark, root))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", sorted(LAZY))
def test_windows_are_partitioned(spark, root, name):
    if name in SINGLE_PARTITION_WINDOWS:
        return
    plan = _plan(_fn(name)(spark, root))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("], [], [" not in line for line in windows), name


def test_fact_is_one_projection(spark, root):
    plan = _plan(queries.fact_item_listing(spark, root))
    assert "Exchange" not in plan


def test_scan_reads_only_needed_columns(spark, root):
    df = queries.mart_condition_price_index(spark, root)
    text = df._jdf.queryExecution().executedPlan().toString()
    read_schemas = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read_schemas
    joined = " ".join(read_schemas)
    assert "condition_id" in joined and "price_value" in joined
    assert "title" not in joined and "shipping_options" not in joined


def test_partition_filter_reaches_the_scan(spark, root):
    df = queries.scd2_apply(spark, root, "2024-06-03")
    text = _plan(df)
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,2024-06-03)]" in text
