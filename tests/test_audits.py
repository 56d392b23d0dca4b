"""Audits, rollups and approximate counts on small invented tables."""

from pyspark.sql import functions as F

from starloom.plans import approx, sales_analysis
from starloom.plans.star import build_star
from tests.helpers import D, make_sources, ts

EMP = [(1, "Doe", "Jo", "Rep", "Rome", "Italy", None)]
SHIP = [(1, "Fast")]
CUST = [("A", "Alpha", "c", "Paris", "France"), ("B", "Beta", "c", None, "France")]


def _sources(spark):
    orders = [(1, "A", 1, ts(2022, 1, 3), None, ts(2022, 1, 2), 1, D("5")),
              (1, "A", 1, ts(2022, 1, 3), None, ts(2022, 1, 2), 1, D("5")),
              (2, "a", 99, ts(2022, 1, 4), None, None, 7, D("1")),
              (3, "B", None, ts(2022, 2, 4), None, None, None, None)]
    lines = [(1, 7, D("10"), 1, D("0")), (1, 7, D("10"), 1, D("0")), (1, 8, D("3"), 0, None),
             (2, 42, None, 1, D("0")), (9, 7, D("1"), -2, D("0"))]
    return make_sources(spark, orders=orders, lines=lines, customers=CUST,
                        products=[(7, "Tea", 1, 1, D("10"), 5), (8, "Jam", 1, 5, D("3"), 1)],
                        categories=[(1, "Drinks")], employees=EMP, shippers=SHIP,
                        legacy_orders=[], legacy_lines=[(3, 7, D("10"), 1, D("0"))])


def test_rollup_levels_are_told_apart_from_null_data(spark):
    star = build_star(_sources(spark))
    rows = {(r["Level"], r["Country"], r["City"]): r["TotalOrders"]
            for r in sales_analysis.sales_rollup_country_city(star).collect()}
    # Order 2's customer code is lower-cased, so it matches no customer and drops out.
    assert rows[("all", None, None)] == 2
    assert rows[("country", "France", None)] == 2
    assert rows[("city", "France", None)] == 1
    assert rows[("city", "France", "Paris")] == 1


def test_approximate_counts_are_exact_for_small_groups(spark):
    star = build_star(_sources(spark))
    approx_rows = {r["Country"]: (r["ApproxOrders"], r["ApproxCustomers"])
                   for r in approx.sales_by_country_approx(star).collect()}
    assert approx_rows == {"France": (2, 2)}
    big = spark.range(0, 20000).select((F.col("id") % 3).alias("g"), F.col("id").alias("o"))
    est = {r["g"]: r["n"] for r in big.groupBy("g").agg(approx.approx_distinct("o").alias("n")).collect()}
    assert all(abs(n - 6667) / 6667 < 0.05 for n in est.values())
