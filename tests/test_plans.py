"""Physical-plan shape of the reports: Spark-native operators only, the
top-20 lists as a top-k operator, one scan of orders for the load report,
and orders aggregated before they meet the condition flags."""

import contextlib
import io
import os

import pytest

from storepulse.plans import jobs
from storepulse.plans.reference import reference_sql_names


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", reference_sql_names())
def test_no_python_evaluation(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("name", ["top_overstocked", "top_understocked"])
def test_top_lists_use_a_top_k_operator(spark, root, name):
    assert "TakeOrderedAndProject" in plan_text(getattr(jobs, name)(spark, root))


def test_load_report_scans_orders_once(spark, root):
    text = plan_text(jobs.breach_by_load(spark, root))
    assert text.count("delivery_orders.parquet") == 1


def test_traffic_report_aggregates_before_joining_flags(spark, root):
    text = plan_text(jobs.breach_by_traffic(spark, root))
    join_at = text.find("BroadcastHashJoin") if "BroadcastHashJoin" in text else text.find("SortMergeJoin")
    # The plan string lists parents first: a partial aggregate below the join appears after it.
    assert "HashAggregate" in text[join_at:]
