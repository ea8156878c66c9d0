"""Plan shape: core results run JVM-side, prune columns at the scan, and join
only one-row tables without keys."""

from __future__ import annotations

import pytest

from marketlens.operators import rfm
from marketlens.plans import results
from marketlens.sources.tables import marketplace

CORE = ["rfm_segmentation", "customer_segment_counts", "seller_scorecard", "seller_facts",
        "purchase_labels", "training_set", "monthly_rfm_snapshots", "rfm_code_transitions",
        "history_window_split",
        "category_sales_translated", "rfm_histogram"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_udf_and_no_cartesian(spark, sf0001, name):
    plan = _plan(getattr(results, name)(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan, name
    assert "CartesianProduct" not in plan, name


def test_scans_read_only_named_columns(spark, sf0001):
    m = marketplace(spark, sf0001)
    plan = _plan(rfm.rfm_table(m.accounts, m.headers, m.payments))
    assert "order_status" not in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_purchase_timestamp:timestamp_ntz>" in plan


def _keyless_joins(node):
    """Yield every join without a condition in a logical plan tree."""
    if node.nodeName() == "Join" and node.condition().isEmpty():
        yield node
    children = node.children()
    for i in range(children.size()):
        yield from _keyless_joins(children.apply(i))


def _at_most_one_row(node) -> bool:
    rows = node.maxRows()
    return rows.isDefined() and rows.get() <= 1


def test_cross_joins_only_against_one_row(spark, sf0001):
    df = results.rfm_segmentation(spark, sf0001)
    plan = df._jdf.queryExecution().optimizedPlan()
    joins = list(_keyless_joins(plan))
    assert joins
    # every key-less join pairs the data with a one-row global aggregate of cut points
    for join in joins:
        assert _at_most_one_row(join.right()) or _at_most_one_row(join.left()), join.toString()
    assert "percentile(" in plan.toString()
