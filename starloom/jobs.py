"""Ready-to-run jobs: each reads the two sources from a folder of tables and returns a DataFrame.

Every job takes ``(spark, source_dir)``: ``source_dir`` holds the primary tables (``order_header``,
``order_detail``, ``customer_master``, ...) and the legacy tables (``legacy_order_header``, ...) as
Parquet. Jobs that write (zones, warehouse) put their output in a fresh folder under the session's
``spark.checkpoint.dir`` unless a location is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions import (as_date, date_key, date_names, date_parts, full_name, money_label,
                                sales_amount, shipping_label)
from starloom.operators import attach_date_key, join_dimension
from starloom.plans import approx, audits, baskets, consolidation, customers, forecast, hierarchy, orders, reports, sales_analysis
from starloom.plans.star import Star, build_star, distinct_dates as _distinct_dates
from starloom.session import scratch_dir
from starloom.sources.extract import Sources, read_sources
from starloom.sources.warehouse import Warehouse


def sources(spark: SparkSession, source_dir: str, use_legacy: bool = True) -> Sources:
    return read_sources(spark, source_dir, use_legacy=use_legacy)


def star(spark: SparkSession, source_dir: str) -> Star:
    return build_star(sources(spark, source_dir))


# Consolidation ------------------------------------------------------------------------------

def union_orders(spark, source_dir) -> DataFrame:
    return consolidation.union_orders(sources(spark, source_dir))


def consolidate_order_lines(spark, source_dir) -> DataFrame:
    return consolidation.consolidate_order_lines(sources(spark, source_dir))


def consolidate_customers(spark, source_dir) -> DataFrame:
    return consolidation.consolidate_customers(sources(spark, source_dir))


def consolidate_products(spark, source_dir) -> DataFrame:
    return consolidation.consolidate_products(sources(spark, source_dir))


def customer_notes(spark, source_dir) -> DataFrame:
    src = sources(spark, source_dir)
    notes = consolidation.customer_notes(src.legacy.get("customers"))
    if notes is None:
        return spark.createDataFrame([], "CustomerID bigint, Notes string")
    return notes


def consolidation_audit(spark, source_dir) -> DataFrame:
    return consolidation.consolidation_audit(sources(spark, source_dir))


def distinct_dates(spark, source_dir) -> DataFrame:
    return _distinct_dates(consolidation.union_orders(sources(spark, source_dir)))


# Star -----------------------------------------------------------------------------------------

def dim_date(spark, source_dir) -> DataFrame:
    return star(spark, source_dir).date


def dim_customers(spark, source_dir) -> DataFrame:
    return star(spark, source_dir).customers


def dim_products(spark, source_dir) -> DataFrame:
    return star(spark, source_dir).products


def dim_employees(spark, source_dir) -> DataFrame:
    return star(spark, source_dir).employees


def dim_shippers(spark, source_dir) -> DataFrame:
    return star(spark, source_dir).shippers


def dim_suppliers(spark, source_dir) -> DataFrame:
    return star(spark, source_dir).suppliers


def fact_sales(spark, source_dir) -> DataFrame:
    return star(spark, source_dir).fact


# Notebook reports -------------------------------------------------------------------------------

def monthly_sales(spark, source_dir) -> DataFrame:
    return reports.monthly_sales(star(spark, source_dir))


def monthly_sales_summary(spark, source_dir) -> DataFrame:
    return reports.monthly_sales_summary(monthly_sales(spark, source_dir))


def employee_performance(spark, source_dir) -> DataFrame:
    return reports.employee_performance(star(spark, source_dir))


def category_volume(spark, source_dir) -> DataFrame:
    return reports.category_volume(star(spark, source_dir))


def category_share(spark, source_dir) -> DataFrame:
    return reports.category_share(category_volume(spark, source_dir))


def category_comparison(spark, source_dir) -> DataFrame:
    return reports.category_comparison(category_volume(spark, source_dir))


def fact_kpis(spark, source_dir) -> DataFrame:
    return reports.fact_kpis(star(spark, source_dir).fact)


def sales_by_country(spark, source_dir) -> DataFrame:
    return reports.sales_by_country(star(spark, source_dir))


def shipping_status(spark, source_dir) -> DataFrame:
    return reports.shipping_status(star(spark, source_dir).fact)


def shipping_share(spark, source_dir) -> DataFrame:
    return reports.shipping_share(shipping_status(spark, source_dir))


def product_sales(spark, source_dir) -> DataFrame:
    return reports.product_sales(star(spark, source_dir))


def top_employees(spark, source_dir) -> DataFrame:
    return reports.top_employees(employee_performance(spark, source_dir))


def top_categories(spark, source_dir) -> DataFrame:
    return reports.top_categories(category_share(spark, source_dir))


def top_countries(spark, source_dir) -> DataFrame:
    return reports.top_countries(sales_by_country(spark, source_dir))


def top_products(spark, source_dir) -> DataFrame:
    return reports.top_products(product_sales(spark, source_dir))


def top_customers(spark, source_dir) -> DataFrame:
    return reports.top_customers(star(spark, source_dir))


def top_products_per_category(spark, source_dir) -> DataFrame:
    return reports.top_products_per_category(product_sales(spark, source_dir))


# Further analyses --------------------------------------------------------------------------------

def monthly_sales_by_category(spark, source_dir) -> DataFrame:
    return sales_analysis.monthly_sales_by_category(star(spark, source_dir))


def monthly_sales_by_country(spark, source_dir) -> DataFrame:
    return sales_analysis.monthly_sales_by_country(star(spark, source_dir))


def employee_monthly_sales(spark, source_dir) -> DataFrame:
    return sales_analysis.employee_monthly_sales(star(spark, source_dir))


def quarterly_sales(spark, source_dir) -> DataFrame:
    return sales_analysis.quarterly_sales(star(spark, source_dir))


def sales_by_weekday(spark, source_dir) -> DataFrame:
    return sales_analysis.sales_by_weekday(star(spark, source_dir))


def sales_year_over_year(spark, source_dir) -> DataFrame:
    return sales_analysis.sales_year_over_year(monthly_sales(spark, source_dir))


def sales_running_total(spark, source_dir) -> DataFrame:
    return sales_analysis.sales_running_total(monthly_sales(spark, source_dir))


def monthly_sales_trend(spark, source_dir) -> DataFrame:
    return sales_analysis.monthly_sales_trend(monthly_sales(spark, source_dir))


def returns_by_category(spark, source_dir) -> DataFrame:
    return sales_analysis.returns_by_category(star(spark, source_dir))


def shipper_performance(spark, source_dir) -> DataFrame:
    return sales_analysis.shipper_performance(star(spark, source_dir))


def late_shipments_by_shipper(spark, source_dir) -> DataFrame:
    src = sources(spark, source_dir)
    return sales_analysis.late_shipments_by_shipper(consolidation.union_orders(src), src.primary["shippers"])


def freight_by_shipper(spark, source_dir) -> DataFrame:
    src = sources(spark, source_dir)
    return sales_analysis.freight_by_shipper(consolidation.union_orders(src), src.primary["shippers"])


def order_summary(spark, source_dir) -> DataFrame:
    return sales_analysis.order_summary(star(spark, source_dir).fact)


def customer_activity(spark, source_dir) -> DataFrame:
    return sales_analysis.customer_activity(star(spark, source_dir).fact)


def customer_cohort_retention(spark, source_dir) -> DataFrame:
    return sales_analysis.customer_cohort_retention(star(spark, source_dir).fact)


def discount_by_category(spark, source_dir) -> DataFrame:
    return sales_analysis.discount_by_category(star(spark, source_dir))


def price_variance_by_product(spark, source_dir) -> DataFrame:
    return sales_analysis.price_variance_by_product(star(spark, source_dir))


def inventory_value_by_category(spark, source_dir) -> DataFrame:
    return sales_analysis.inventory_value_by_category(star(spark, source_dir).products)


def sales_by_supplier(spark, source_dir) -> DataFrame:
    src = sources(spark, source_dir)
    return sales_analysis.sales_by_supplier(build_star(src), src.primary["products"])


def sales_rollup_country_city(spark, source_dir) -> DataFrame:
    return sales_analysis.sales_rollup_country_city(star(spark, source_dir))


def manager_rollup_sales(spark, source_dir) -> DataFrame:
    src = sources(spark, source_dir)
    return hierarchy.manager_rollup_sales(src.primary["employees"], build_star(src).fact)


def monthly_orders_approx(spark, source_dir) -> DataFrame:
    return approx.monthly_orders_approx(star(spark, source_dir))


def sales_by_country_approx(spark, source_dir) -> DataFrame:
    return approx.sales_by_country_approx(star(spark, source_dir))


# Audits --------------------------------------------------------------------------------------------

def source_validation(spark, source_dir) -> DataFrame:
    return audits.source_validation(sources(spark, source_dir))


def fact_orphan_audit(spark, source_dir) -> DataFrame:
    s = star(spark, source_dir)
    return audits.fact_orphan_audit(s.fact, s)


def double_counted_orders(spark, source_dir) -> DataFrame:
    return audits.double_counted_orders(sources(spark, source_dir))


def trusted_sales_fact(spark, source_dir, root: str | None = None) -> DataFrame:
    warehouse = Warehouse(root or scratch_dir(spark, "trusted-sales"))
    return orders.trusted_sales_fact(sources(spark, source_dir), warehouse)


def late_shipment_risk(spark, source_dir) -> DataFrame:
    return orders.late_shipment_risk(sources(spark, source_dir), scratch_dir(spark, "late-risk"))


# Customers and products over time ------------------------------------------------------------------

def unified_customers(spark, source_dir, root: str | None = None) -> DataFrame:
    warehouse = Warehouse(root or scratch_dir(spark, "customers"))
    return customers.unified_customers(sources(spark, source_dir), warehouse)


def customer_rfm_scores(spark, source_dir) -> DataFrame:
    return customers.customer_rfm_scores(star(spark, source_dir), scratch_dir(spark, "rfm"))


def products_bought_together(spark, source_dir) -> DataFrame:
    return baskets.products_bought_together(sources(spark, source_dir), scratch_dir(spark, "baskets"))


def product_demand_forecast(spark, source_dir) -> DataFrame:
    return forecast.product_demand_forecast(star(spark, source_dir).fact, scratch_dir(spark, "forecast"))


# Building blocks applied across the whole tables ---------------------------------------------------

def order_calendar(spark, source_dir) -> DataFrame:
    """Each order header's OrderDate as a date, its yyyyMMdd key, calendar parts and English names."""
    headers = consolidation.union_orders(sources(spark, source_dir))
    parts, names = date_parts("OrderDate"), date_names("OrderDate")
    return headers.select("OrderID", "OrderDate", as_date("OrderDate").alias("Date"),
                         date_key("OrderDate").alias("DateKey"),
                         *[parts[k].alias(k) for k in ["Year", "Quarter", "Month", "Day"]],
                         names["DayName"].alias("DayName"), names["MonthName"].alias("MonthName"))


def line_amounts(spark, source_dir) -> DataFrame:
    """Every consolidated order line with its exact amount, quantity x price x (1 - discount)."""
    lines = consolidation.consolidate_order_lines(sources(spark, source_dir))
    return lines.withColumn("SalesAmount", sales_amount("Quantity", "UnitPrice", "Discount"))


def fact_shipping_labels(spark, source_dir) -> DataFrame:
    """Every fact line with its shipping status label."""
    fact = star(spark, source_dir).fact
    return fact.select("OrderID", "ProductID", "ShippedDateKey",
                       shipping_label("ShippedDateKey").alias("ShippingStatus"))


def order_date_keys(spark, source_dir) -> DataFrame:
    """Order headers with their order and shipped date keys looked up in DimDate (two roles)."""
    s = star(spark, source_dir)
    headers = consolidation.union_orders(sources(spark, source_dir)).select("OrderID", "OrderDate", "ShippedDate")
    keyed = attach_date_key(headers, s.date, "OrderDate", "OrderDateKey")
    return attach_date_key(keyed, s.date, "ShippedDate", "ShippedDateKey")


def fact_product_lines(spark, source_dir) -> DataFrame:
    """Fact lines joined to the product dimension (lines with a null or unknown product drop out)."""
    s = star(spark, source_dir)
    return join_dimension(s.fact, s.products, "ProductID", "ProductKey").select(
        "OrderID", "ProductID", "ProductName", "CategoryName", "OrderQuantity", "SalesAmount")


def employee_names(spark, source_dir) -> DataFrame:
    """Each employee's display name: first name, a space, last name (null if either is missing)."""
    return star(spark, source_dir).employees.select(
        "EmployeeKey", full_name("FirstName", "LastName").alias("EmployeeName"))


def order_amount_labels(spark, source_dir) -> DataFrame:
    """Each order's amount from the fact, with its printed money label ('$1,234.56')."""
    summary = sales_analysis.order_summary(star(spark, source_dir).fact)
    return summary.select("OrderID", "OrderAmount", money_label("OrderAmount").alias("AmountLabel"))
