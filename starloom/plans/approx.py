"""Approximate distinct counts for quick trend checks at scale.

Estimates use mergeable HLL sketches (``hll_sketch_agg``): each map task builds a fixed-size
sketch per group, so there is no (group, order) shuffle as with an exact distinct count. With
``lg_k`` = 14 the relative standard error is about 0.8%, and small groups are counted exactly
because the sketch keeps individual hashes until it fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import join_dimension, sort_report
from starloom.plans.reports import with_dates
from starloom.plans.star import Star

LG_K = 14


def approx_distinct(col: str, lg_k: int = LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("long")


def monthly_orders_approx(star: Star, lg_k: int = LG_K) -> DataFrame:
    return (with_dates(star).groupBy("Year", "Month")
            .agg(F.sum("SalesAmount").alias("MonthlySales"), approx_distinct("OrderID", lg_k).alias("ApproxOrders"))
            .transform(sort_report("Year", "Month")))


def sales_by_country_approx(star: Star, lg_k: int = LG_K) -> DataFrame:
    """Each customer's lines become one sketch before the join, so a heavy customer is one row in it."""
    per_customer = star.fact.groupBy("CustomerID").agg(
        F.sum("SalesAmount").alias("SalesAmount"), F.hll_sketch_agg("OrderID", lg_k).alias("orders"))
    joined = join_dimension(per_customer, star.customers, "CustomerID", "CustomerKey")
    return (joined.groupBy(F.col("CustomerCountry").alias("Country"))
            .agg(F.sum("SalesAmount").alias("TotalSales"),
                 F.hll_sketch_estimate(F.hll_union_agg("orders")).cast("long").alias("ApproxOrders"),
                 approx_distinct("CustomerKey", lg_k).alias("ApproxCustomers"))
            .transform(sort_report(F.col("TotalSales").desc_nulls_last())))
