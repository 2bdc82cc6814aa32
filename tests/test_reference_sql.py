"""Every job with a reference statement returns exactly what the statement
returns, on the regular tables and on the copy with odd rows (nulls,
repeated rows and repeated keys)."""

import os

import pytest

from storepulse.plans import jobs
from storepulse.plans.reference import reference_sql, reference_sql_names
from storepulse.testing import compare_with_sql, duckdb_views

# Jobs whose row order is part of the result.
ORDERED = {
    "breach_by_store", "breach_by_rider", "breach_by_traffic", "breach_by_traffic_weather",
    "breach_by_load", "breach_by_load_traffic", "daily_breach_trend", "top_overstocked",
    "top_understocked", "store_health", "store_health_rank", "breach_by_promise_length",
    "breach_by_rider_tenure", "store_capacity_utilisation",
}

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duckdb_views(root)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    df = getattr(jobs, name)(spark, root)
    diff = compare_with_sql(df, con, reference_sql(name), ordered=name in ORDERED)
    assert diff is None, diff
