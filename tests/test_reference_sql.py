"""Every query that has DuckDB SQL returns the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import ingest_jobs, queries
from marketlens.plans.reference_sql import all_queries
from tests.compare import diff, duck, duck_rows, spark_rows

QUERY_FUNCTIONS = {
    name: getattr(queries, name, None) or getattr(ingest_jobs, name, None) for name in all_queries()
}
QUERY_FUNCTIONS["stage_listings"] = queries.stage_listings_query


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    return root


@pytest.mark.parametrize("name", sorted(all_queries()))
def test_query_matches_sql(spark, tables, name):
    fn = QUERY_FUNCTIONS[name]
    assert fn is not None, name
    cols, got = spark_rows(fn(spark, tables))
    dcols, want = duck_rows(duck(tables), all_queries()[name])
    assert cols == dcols
    assert got == want, diff(got, want)
