"""Plan shape: no Python UDFs or cartesian products, map-side reduction before shuffles."""

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import reports
from starloom.plans.star import build_star
from tests.helpers import D, make_sources, ts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_sales", "monthly_sales", "employee_performance", "sales_by_country",
                                  "product_sales", "source_validation", "fact_orphan_audit",
                                  "customer_cohort_retention", "sales_rollup_country_city"])
def test_no_python_or_cartesian_operators(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


def test_first_row_per_key_is_cut_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.consolidate_order_lines(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    df = jobs.monthly_sales(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ShipAddress" not in text and "ShipName" not in text


def test_lines_of_a_popular_product_are_not_gathered_in_one_task(spark):
    # Made-up sales: every order has a line of product 1. Products are not broadcast, as with a very large table.
    lines = [(o, p, D("2"), 1, D("0")) for o in range(60) for p in (1, o % 50 + 2)]
    sources = make_sources(spark, orders=[(o, "A", 1, ts(2022, 1, 3), None, None, 1, D("5")) for o in range(60)], lines=lines,
                           products=[(p, f"P{p}", 1, 1, D("2"), 1) for p in range(1, 60)], categories=[(1, "C")],
                           legacy_orders=[], legacy_lines=[], legacy_products=[(1, "old", False)])
    sources.primary["categories"] = F.broadcast(sources.primary["categories"])  # as any small stored table is
    large = {"autoBroadcastJoinThreshold": "-1", "adaptive.autoBroadcastJoinThreshold": "-1", "adaptive.coalescePartitions.enabled": "false",
             "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1", "adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "adaptive.advisoryPartitionSizeInBytes": "500"}
    before = {k: spark.conf.get(f"spark.sql.{k}") for k in large}
    try:
        for k, v in large.items():
            spark.conf.set(f"spark.sql.{k}", v)
        report = reports.product_sales(build_star(sources))
        rows = {r["ProductName"]: (r["TotalOrders"], r["TotalSales"]) for r in report.collect()}
        final = _plan(report).split("Initial Plan")[0]
    finally:
        for k, v in before.items():
            spark.conf.set(f"spark.sql.{k}", v)
    assert rows["P1"] == (60, D("120")) and rows["P2"] == (2, D("4")) and len(rows) == 51
    assert "SortMergeJoin(skew=true) [ProductID#" in final
