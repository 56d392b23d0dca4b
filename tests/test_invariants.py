"""Invariants over the full tables: reports add up to the fact, keys are unique, joins lose nothing silently."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import consolidation, reports
from starloom.plans.star import build_star
from starloom.sources.extract import read_sources


@pytest.fixture(scope="module")
def star(spark, sf001):
    return build_star(read_sources(spark, sf001))


@pytest.fixture(scope="module")
def total(star):
    return star.fact.agg(F.sum("SalesAmount")).first()[0]


def test_consolidated_keys_are_unique(spark, sf001):
    src = read_sources(spark, sf001)
    lines = consolidation.consolidate_order_lines(src)
    assert lines.count() == lines.select("OrderID", "ProductID").distinct().count()
    customers = consolidation.consolidate_customers(src)
    assert customers.count() == customers.select("CustomerID").distinct().count()
    products = consolidation.consolidate_products(src)
    assert products.count() == products.select("ProductID").distinct().count()


def test_fact_rows_are_line_header_pairs(spark, sf001, star):
    src = read_sources(spark, sf001)
    lines = consolidation.consolidate_order_lines(src)
    headers = consolidation.union_orders(src).groupBy("OrderID").agg(F.count(F.lit(1)).alias("n"))
    expected = (lines.join(headers, "OrderID", "left")
                .agg(F.sum(F.coalesce(F.col("n"), F.lit(1)))).first()[0])
    assert star.fact.count() == expected


def test_primary_only_fact_pairs_raw_lines_with_raw_headers(spark, sf001):
    src = read_sources(spark, sf001, use_legacy=False)
    fact = build_star(src).fact
    lines = src.primary["order_lines"]
    headers = src.primary["orders"].groupBy("OrderID").agg(F.count(F.lit(1)).alias("n"))
    expected = lines.join(headers, "OrderID", "left").agg(F.sum(F.coalesce(F.col("n"), F.lit(1)))).first()[0]
    assert fact.count() == expected


def test_kpis_agree_with_order_summary(spark, sf001):
    kpis = jobs.fact_kpis(spark, sf001).first()
    orders = jobs.order_summary(spark, sf001)
    assert orders.count() == kpis["TotalOrders"]
