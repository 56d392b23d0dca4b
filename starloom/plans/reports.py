"""The reporting notebook's reports, over the star tables.

Conventions, shared by every report:

* a join to a dimension is an inner equality join, so null and unmatched keys drop out;
* ``TotalSales`` sums ``SalesAmount`` exactly as decimal(38,8), ignoring nulls;
* ``TotalOrders`` is the exact count of distinct non-null ``OrderID``;
* ``AvgOrderValue`` is the mean of non-null ``SalesAmount`` per fact row (a line, not an order);
* grouping by names compares text exactly; a null value is a group of its own. Reports that
  group by names accept ``collation="UTF8_LCASE_RTRIM"`` to ignore case and trailing spaces.

Aggregates are plain ``groupBy().agg()``; Spark aggregates partially on each map task before the
shuffle, and a distinct count first reduces lines to (group, order) pairs, so a hot group
(one employee or product on a large share of the lines) never lands whole in one task.
Dimensions are joined without hints: Spark broadcasts one when its size statistic or its measured
size is under the session's limits, and keeps a shuffle join (with skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import (date_key_to_date, date_names, date_parts, full_name, month_labels,
                                shipping_label)
from starloom.operators import (compare_measures, join_dimension, share_of_total, sort_report, top_n,
                                top_n_per_group)
from starloom.plans.star import Star


def text_group(name: str, collation: str | None = None, alias: str | None = None):
    """A grouping column compared exactly (default) or under a collation such as
    ``UTF8_LCASE_RTRIM``, which ignores case and trailing spaces."""
    col = F.col(name) if collation is None else F.collate(F.col(name), collation)
    return col.alias(alias or name)


def total_sales(col: str = "SalesAmount"):
    return F.sum(col).alias("TotalSales")


def total_orders():
    return F.count_distinct("OrderID").alias("TotalOrders")


def avg_order_value():
    return F.avg("SalesAmount").cast("double").alias("AvgOrderValue")


def date_attributes(key: str = "OrderDateKey") -> dict:
    """DimDate's attribute columns computed from a yyyyMMdd key."""
    day = date_key_to_date(key)
    return {"DateKey": F.col(key), "Date": day, **date_parts(day), **date_names(day)}


def with_dates(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows joined to DimDate on OrderDateKey (inner: null keys drop out).

    When the star's DimDate was built from the same headers as its fact, every non-null key
    has exactly one DimDate row, so the join is the same as computing the date attributes from
    the key; that avoids scanning the headers a second time and a join.
    """
    fact = star.fact if fact is None else fact
    if star.dates_cover_fact:
        return fact.where(F.col("OrderDateKey").isNotNull()).withColumns(date_attributes())
    return join_dimension(fact, star.date, "OrderDateKey", "DateKey")


def monthly_sales(star: Star) -> DataFrame:
    """Revenue and distinct orders per order month, with 'YYYY-MM' and 'Month YYYY' labels."""
    agg = (with_dates(star).groupBy("Year", "Month", "MonthName")
           .agg(F.sum("SalesAmount").alias("MonthlySales"), total_orders()))
    labels = month_labels("Year", "Month", "MonthName")
    return (agg.withColumns(labels)
            .select("Year", "Month", "MonthName", "MonthlySales", "TotalOrders", "YearMonth",
                    "YearMonthLabel")
            .transform(sort_report("Year", "Month")))


def monthly_sales_summary(monthly: DataFrame) -> DataFrame:
    """One row: period bounds, total, mean, best and worst month (earliest month on ties)."""
    sales = F.col("MonthlySales")
    known = sales.isNotNull()
    return monthly.agg(
        F.min("YearMonth").alias("FirstYearMonth"),
        F.max("YearMonth").alias("LastYearMonth"),
        F.sum(sales).alias("TotalSales"),
        F.avg(sales).cast("double").alias("MeanMonthlySales"),
        F.max(sales).alias("MaxMonthlySales"),
        F.min_by(F.when(known, F.col("YearMonthLabel")),
                 F.when(known, F.struct((-sales).alias("s"), F.col("YearMonth")))).alias("BestMonthLabel"),
        F.min(sales).alias("MinMonthlySales"),
        F.min_by(F.when(known, F.col("YearMonthLabel")),
                 F.when(known, F.struct(sales.alias("s"), F.col("YearMonth")))).alias("WorstMonthLabel"),
    )


def employee_performance(star: Star, collation: str | None = None) -> DataFrame:
    """Revenue, distinct orders and mean line value per salesperson, grouped by name and attributes."""
    joined = join_dimension(star.fact, star.employees, "EmployeeID", "EmployeeKey")
    agg = (joined.groupBy(*[text_group(c, collation) for c in ["FirstName", "LastName", "Title", "City", "Country"]])
           .agg(total_sales(), total_orders(), avg_order_value()))
    return (agg.select(full_name("FirstName", "LastName").alias("EmployeeName"), "Title", "City",
                       "Country", "TotalSales", "TotalOrders", "AvgOrderValue")
            .orderBy(F.col("TotalSales").desc_nulls_last()))


def category_volume(star: Star, collation: str | None = None) -> DataFrame:
    """Units, revenue, distinct orders and distinct products per category."""
    joined = join_dimension(star.fact, star.products, "ProductID", "ProductKey")
    return (joined.groupBy(text_group("CategoryName", collation))
            .agg(F.sum("OrderQuantity").cast("long").alias("TotalQuantity"), total_sales(),
                 total_orders(), F.count_distinct("ProductID").alias("TotalProducts"))
            .transform(sort_report(F.col("TotalQuantity").desc_nulls_last())))


def category_share(volume: DataFrame) -> DataFrame:
    """Category volume plus each category's share of all units, in percent to 2 places."""
    shares = share_of_total(volume, "TotalQuantity", 2)
    return shares.transform(sort_report(F.col("TotalQuantity").desc_nulls_last()))


def category_comparison(volume: DataFrame) -> DataFrame:
    """Long format: one row per category and measure (TotalQuantity, TotalSales) as double."""
    return compare_measures(volume, ["CategoryName", "TotalOrders", "TotalProducts"],
                            ["TotalQuantity", "TotalSales"])


def fact_kpis(fact: DataFrame) -> DataFrame:
    """One-row check of the loaded fact: orders, priced lines, revenue, mean line value, date span."""
    return fact.agg(
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.count("SalesAmount").alias("TotalOrderDetails"),
        F.sum("SalesAmount").alias("TotalRevenue"),
        F.avg("SalesAmount").cast("double").alias("AvgOrderValue"),
        F.min("OrderDateKey").alias("FirstOrderDateKey"),
        F.max("OrderDateKey").alias("LastOrderDateKey"),
    )


def customer_order_totals(fact: DataFrame) -> DataFrame:
    """Fact reduced to one row per (CustomerID, OrderID): its revenue and priced-line count.

    Reports grouped by customer attributes join this instead of the raw lines, so the join to
    a customer dimension too large to broadcast shuffles orders, not lines. Sums of sums and
    distinct counts over it equal the same measures over the lines, also when a customer key
    repeats in the dimension.
    """
    return (fact.groupBy("CustomerID", "OrderID")
            .agg(F.sum("SalesAmount").alias("_sales"), F.count("SalesAmount").alias("_priced")))


def sales_by_country(star: Star, collation: str | None = None) -> DataFrame:
    """Revenue, distinct orders, distinct buyers and mean line value per customer country."""
    joined = join_dimension(customer_order_totals(star.fact), star.customers, "CustomerID", "CustomerKey")
    agg = joined.groupBy(text_group("CustomerCountry", collation, "Country")).agg(
        F.sum("_sales").alias("TotalSales"),
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.count_distinct("CustomerKey").alias("TotalCustomers"),
        F.try_divide(F.sum("_sales").cast("double"), F.sum("_priced").cast("double")).alias("AvgOrderValue"))
    return agg.transform(sort_report(F.col("TotalSales").desc_nulls_last()))


def shipping_status(fact: DataFrame) -> DataFrame:
    """Lines, revenue and distinct orders by whether a shipped date exists."""
    return (fact.groupBy(shipping_label("ShippedDateKey").alias("ShippingStatus"))
            .agg(F.count(F.lit(1)).alias("OrderCount"), total_sales(),
                 F.count_distinct("OrderID").alias("UniqueOrders")))


def shipping_share(status: DataFrame) -> DataFrame:
    """Shipping status plus each status's share of lines, in percent to 1 place."""
    return share_of_total(status, "OrderCount", 1)


def product_sales(star: Star, collation: str | None = None) -> DataFrame:
    """Units, revenue, distinct orders and mean sale price per product name and category."""
    joined = join_dimension(star.fact, star.products, "ProductID", "ProductKey")
    # One row per product name: this grows with the product table, so the sort stays distributed.
    return (joined.groupBy(text_group("ProductName", collation), text_group("CategoryName", collation))
            .agg(F.sum("OrderQuantity").cast("long").alias("TotalQuantity"), total_sales(),
                 total_orders(), F.avg("SaleUnitPrice").cast("double").alias("AvgPrice"))
            .orderBy(F.col("TotalSales").desc_nulls_last()))


def top_employees(performance: DataFrame, n: int = 3) -> DataFrame:
    return top_n(performance, "TotalSales", n, ["EmployeeName", "Title", "City", "Country"])


def top_categories(share: DataFrame, n: int = 3) -> DataFrame:
    return top_n(share, "TotalQuantity", n, ["CategoryName"])


def top_countries(by_country: DataFrame, n: int = 10) -> DataFrame:
    return top_n(by_country, "TotalSales", n, ["Country"])


def top_products(products: DataFrame, n: int = 10) -> DataFrame:
    return top_n(products, "TotalSales", n, ["ProductName", "CategoryName"])


def top_products_per_category(products: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n_per_group(products, ["CategoryName"], "TotalSales", n, ["ProductName"])
    return ranked.select("CategoryName", "Rank", "ProductName", "TotalQuantity", "TotalSales",
                         "TotalOrders", "AvgPrice")


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The customers with the highest revenue, with company, country and distinct orders."""
    per_customer = (customer_order_totals(star.fact).groupBy("CustomerID")
                    .agg(F.sum("_sales").alias("_sales"), F.count("OrderID").alias("_orders")))
    joined = join_dimension(per_customer, star.customers, "CustomerID", "CustomerKey")
    agg = (joined.groupBy("CustomerKey", "CustomerCompanyName", "CustomerCountry")
           .agg(F.sum("_sales").alias("TotalSales"), F.max("_orders").cast("long").alias("TotalOrders")))
    return top_n(agg, "TotalSales", n, ["CustomerKey", "CustomerCompanyName", "CustomerCountry"])
