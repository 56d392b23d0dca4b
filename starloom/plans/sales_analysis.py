"""Further sales analyses over the star: time cuts, carriers, customers, products and suppliers.

Same conventions as ``starloom.plans.reports``: inner equality joins to dimensions, exact decimal
sums ignoring nulls, exact distinct order counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import date_key_to_date, month_index, year_month
from starloom.operators import join_dimension
from starloom.plans.reports import customer_order_totals, total_orders, total_sales, with_dates
from starloom.plans.star import Star


def _qty():
    return F.sum("OrderQuantity").cast("long").alias("TotalQuantity")


def monthly_sales_by_category(star: Star) -> DataFrame:
    joined = join_dimension(with_dates(star), star.products, "ProductID", "ProductKey")
    return (joined.groupBy("Year", "Month", "CategoryName")
            .agg(total_sales(), _qty(), total_orders()))


def monthly_sales_by_country(star: Star) -> DataFrame:
    """Monthly revenue, units and distinct orders per customer country."""
    per_order = (with_dates(star).groupBy("Year", "Month", "CustomerID", "OrderID")
                 .agg(F.sum("SalesAmount").alias("_sales"), F.sum("OrderQuantity").alias("_qty")))
    joined = join_dimension(per_order, star.customers, "CustomerID", "CustomerKey")
    return (joined.groupBy("Year", "Month", F.col("CustomerCountry").alias("Country"))
            .agg(F.sum("_sales").alias("TotalSales"), F.sum("_qty").cast("long").alias("TotalQuantity"),
                 total_orders()))


def employee_monthly_sales(star: Star) -> DataFrame:
    joined = join_dimension(with_dates(star), star.employees, "EmployeeID", "EmployeeKey")
    return (joined.groupBy("EmployeeKey", "Year", "Month")
            .agg(total_sales(), _qty(), total_orders()))


def quarterly_sales(star: Star) -> DataFrame:
    return (with_dates(star).groupBy("Year", "Quarter")
            .agg(total_sales(), _qty(), total_orders()))


def sales_by_weekday(star: Star) -> DataFrame:
    return (with_dates(star).groupBy("DayName")
            .agg(F.count(F.lit(1)).alias("Lines"), total_sales(), total_orders()))


def sales_year_over_year(monthly: DataFrame) -> DataFrame:
    """Each month beside the same month a year earlier, with the growth rate."""
    cur = monthly.select("Year", "Month", "MonthlySales")
    prev = monthly.select((F.col("Year") + 1).alias("_y"), F.col("Month").alias("_m"),
                          F.col("MonthlySales").alias("PrevYearSales"))
    joined = cur.join(prev, (cur["Year"] == prev["_y"]) & (cur["Month"] == prev["_m"]), "left")
    growth = F.try_divide((F.col("MonthlySales") - F.col("PrevYearSales")).cast("double"),
                          F.col("PrevYearSales").cast("double"))
    growth = F.when(F.col("PrevYearSales") == 0, F.lit(None)).otherwise(growth)
    return joined.select("Year", "Month", "MonthlySales", "PrevYearSales",
                         growth.cast("double").alias("Growth"))


def sales_running_total(monthly: DataFrame) -> DataFrame:
    """Year-to-date cumulative revenue per month (a window partitioned by year)."""
    ytd = Window.partitionBy("Year").orderBy("Month").rangeBetween(Window.unboundedPreceding, 0)
    return monthly.select("Year", "Month", "MonthlySales",
                          F.sum("MonthlySales").over(ytd).alias("YearToDateSales"))


def monthly_sales_trend(monthly: DataFrame) -> DataFrame:
    """Least-squares line through monthly revenue, x in calendar months since the first month.

    Slope is invariant to shifting x, so it is fitted on an absolute month index; the intercept
    is then moved to the first month: mean(y) - slope * (mean(x) - min(x)).
    """
    pts = (monthly.where(F.col("MonthlySales").isNotNull())
           .select(month_index("Year", "Month").cast("double").alias("x"),
                   F.col("MonthlySales").cast("double").alias("y")))
    agg = pts.agg(F.count(F.lit(1)).alias("Months"), F.regr_slope("y", "x").alias("_slope"),
                  F.avg("y").alias("_my"), F.avg("x").alias("_mx"), F.min("x").alias("_x0"))
    slope = F.when(F.col("Months") >= 2, F.col("_slope"))
    intercept = F.when(F.col("Months") >= 2, F.col("_my") - F.col("_slope") * (F.col("_mx") - F.col("_x0")))
    return agg.select(
        F.col("Months").cast("long").alias("Months"),
        slope.cast("double").alias("Slope"),
        intercept.cast("double").alias("Intercept"),
        F.when(slope < 0, F.lit("down")).when(slope > 0, F.lit("up")).otherwise(F.lit("flat")).alias("Direction"))


def shipper_performance(star: Star) -> DataFrame:
    """Per carrier: lines, revenue, distinct and shipped orders, mean days from order to shipment.

    Lines are first reduced to distinct (carrier, order, order date, shipped date) groups, so the
    mean of shipping days is taken once per such order and not once per line.
    """
    joined = join_dimension(star.fact, star.shippers, "ShipperID", "ShipperKey")
    per_order = (joined.groupBy("ShipperKey", "ShipperCompanyName", "OrderID", "OrderDateKey", "ShippedDateKey")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum("SalesAmount").alias("_sales")))
    both = F.col("OrderDateKey").isNotNull() & F.col("ShippedDateKey").isNotNull()
    days = F.datediff(date_key_to_date("ShippedDateKey"), date_key_to_date("OrderDateKey"))
    return per_order.groupBy("ShipperKey", "ShipperCompanyName").agg(
        F.sum("_lines").cast("long").alias("Lines"),
        F.sum("_sales").alias("TotalSales"),
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.count_distinct(F.when(F.col("ShippedDateKey").isNotNull(), F.col("OrderID"))).alias("ShippedOrders"),
        F.avg(F.when(both, days)).cast("double").alias("AvgDaysToShip"))


def late_shipments_by_shipper(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Per carrier: shipped orders (header rows) and the share shipped after the required date."""
    rows = orders.where(F.col("ShippedDate").isNotNull() & F.col("RequiredDate").isNotNull())
    joined = rows.join(shippers.select("ShipperID", "CompanyName"), rows["ShipVia"] == F.col("ShipperID"))
    late = F.to_date("ShippedDate") > F.to_date("RequiredDate")
    agg = joined.groupBy("ShipperID", "CompanyName").agg(
        F.count(F.lit(1)).alias("ShippedOrders"), F.count_if(late).alias("LateOrders"))
    return agg.withColumn("LateRate", (F.col("LateOrders") / F.col("ShippedOrders")).cast("double"))


def freight_by_shipper(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Freight per carrier, each (order, carrier, freight) counted once rather than once per line."""
    combos = orders.select("OrderID", "ShipVia", "Freight").distinct()
    joined = combos.join(shippers.select("ShipperID", "CompanyName"), combos["ShipVia"] == F.col("ShipperID"))
    return joined.groupBy("ShipperID", "CompanyName").agg(
        F.count_distinct("OrderID").alias("Orders"),
        F.sum("Freight").cast("decimal(29,4)").alias("TotalFreight"),
        F.avg("Freight").cast("double").alias("AvgFreight"))


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order in the fact: lines, units, amount, freight, customer and order date."""
    return (fact.where(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("OrderQuantity").cast("long").alias("TotalQuantity"),
        F.sum("SalesAmount").alias("OrderAmount"),
        F.max("Freight").alias("Freight"),
        F.min("CustomerID").alias("CustomerID"),
        F.min("OrderDateKey").alias("OrderDateKey")))


def customer_activity(fact: DataFrame) -> DataFrame:
    """Per customer code: first and last order date, orders, revenue and active months."""
    return (fact.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.min("OrderDateKey").alias("FirstOrderDateKey"),
        F.max("OrderDateKey").alias("LastOrderDateKey"),
        total_orders(), total_sales(),
        F.count_distinct((F.col("OrderDateKey") / 100).cast("int")).alias("ActiveMonths")))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Cohorts by first order month and how many of their customers order each later month.

    The fact is first reduced to distinct (customer, month) pairs with a partial aggregate, so a
    customer with a huge share of the orders contributes at most one row per month; the cohort
    month is then a window minimum per customer over those few rows.
    """
    key = F.col("OrderDateKey")
    months = (fact.where(F.col("CustomerID").isNotNull() & key.isNotNull())
              .select("CustomerID", ((key / 10000).cast("int") * 12 + ((key / 100).cast("int") % 100) - 1)
                      .alias("_m"))
              .distinct())
    first = months.withColumn("_c", F.min("_m").over(Window.partitionBy("CustomerID")))
    counts = (first.groupBy("_c", (F.col("_m") - F.col("_c")).alias("MonthsSince"))
              .agg(F.count(F.lit(1)).alias("ActiveCustomers")))
    size = F.max(F.when(F.col("MonthsSince") == 0, F.col("ActiveCustomers"))).over(Window.partitionBy("_c"))
    cohort = year_month((F.col("_c") / 12).cast("int"), (F.col("_c") % 12) + 1)
    return counts.select(cohort.alias("CohortMonth"), F.col("MonthsSince").cast("int"),
                         size.cast("long").alias("CohortSize"),
                         F.col("ActiveCustomers").cast("long"))


def discount_by_category(star: Star) -> DataFrame:
    """Gross sales, net sales and discount given per category, over priced lines."""
    joined = join_dimension(star.fact, star.products, "ProductID", "ProductKey")
    priced = joined.where(F.col("SalesAmount").isNotNull())
    gross = F.sum(F.col("OrderQuantity") * F.col("SaleUnitPrice")).cast("decimal(38,8)")
    net = F.sum("SalesAmount").cast("decimal(38,8)")
    agg = priced.groupBy("CategoryName").agg(gross.alias("GrossSales"), net.alias("NetSales"),
                                             F.count_if(F.col("Discount") > 0).alias("DiscountedLines"))
    return agg.select("CategoryName", "GrossSales", "NetSales",
                      (F.col("GrossSales") - F.col("NetSales")).cast("decimal(38,8)").alias("DiscountGiven"),
                      "DiscountedLines")


def price_variance_by_product(star: Star) -> DataFrame:
    """Per product: list price against the prices charged on its lines."""
    joined = join_dimension(star.fact, star.products, "ProductID", "ProductKey")
    below = F.col("SaleUnitPrice") < F.col("StandardPrice")
    return joined.groupBy("ProductKey", "StandardPrice").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.min("SaleUnitPrice").alias("MinSalePrice"),
        F.max("SaleUnitPrice").alias("MaxSalePrice"),
        F.avg("SaleUnitPrice").cast("double").alias("AvgSalePrice"),
        F.count_if(below).alias("BelowListLines"))


def inventory_value_by_category(products: DataFrame) -> DataFrame:
    """Stock on hand and its value at list price, per category of the product dimension."""
    value = F.col("UnitsInStock") * F.col("StandardPrice")
    return products.groupBy("CategoryName").agg(
        F.count(F.lit(1)).alias("Products"),
        F.sum("UnitsInStock").cast("long").alias("UnitsInStock"),
        F.sum(value).cast("decimal(38,4)").alias("StockValue"))


def sales_by_supplier(star: Star, products: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per supplier, reached through the products sold."""
    with_supplier = star.fact.select("ProductID", "OrderID", "SalesAmount", "OrderQuantity").join(products.select(F.col("ProductID").alias("_pid"), "SupplierID"),
                                     F.col("ProductID") == F.col("_pid"))
    joined = join_dimension(with_supplier, star.suppliers, "SupplierID", "SupplierKey")
    return joined.groupBy("SupplierKey", "SupplierCompanyName", "Country").agg(
        F.sum("SalesAmount").alias("TotalSales"), F.sum("OrderQuantity").cast("long").alias("TotalQuantity"),
        total_orders())


def sales_rollup_country_city(star: Star) -> DataFrame:
    """Revenue and distinct orders per (country, city), per country, and overall.

    ``grouping_id`` tells a subtotal from a data null. The overall row comes from a global
    aggregate, so that it is there when nothing was sold.
    """
    joined = join_dimension(customer_order_totals(star.fact), star.customers, "CustomerID", "CustomerKey")
    agg = (joined.rollup(F.col("CustomerCountry").alias("Country"), F.col("CustomerCity").alias("City"))
           .agg(F.sum("_sales").alias("TotalSales"), total_orders(), F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, F.lit("city")).otherwise(F.lit("country"))
    none = F.lit(None).cast("string")
    overall = joined.agg(F.sum("_sales").alias("TotalSales"), total_orders()).select(
        F.lit("all").alias("Level"), none.alias("Country"), none.alias("City"), "TotalSales", "TotalOrders")
    return agg.where("_gid < 3").select(
        level.alias("Level"), "Country", "City", "TotalSales", "TotalOrders").unionByName(overall)


def returns_by_category(star: Star) -> DataFrame:
    """Returned goods per category: lines with a negative quantity against the units sold.

    ReturnLines counts lines with OrderQuantity < 0; ReturnedUnits and ReturnedValue are their
    quantities and amounts as positive numbers; ReturnRate is returned units over units sold on
    positive lines (null when nothing was sold).
    """
    joined = join_dimension(star.fact, star.products, "ProductID", "ProductKey")
    returned = F.col("OrderQuantity") < 0
    sold = F.sum(F.when(F.col("OrderQuantity") > 0, F.col("OrderQuantity")))
    units = -F.sum(F.when(returned, F.col("OrderQuantity")))
    agg = joined.groupBy("CategoryName").agg(
        F.count_if(returned).alias("ReturnLines"),
        F.coalesce(units, F.lit(0)).cast("long").alias("ReturnedUnits"),
        (-F.sum(F.when(returned, F.col("SalesAmount")))).cast("decimal(38,8)").alias("ReturnedValue"),
        sold.cast("long").alias("_sold"))
    return agg.select("CategoryName", "ReturnLines", "ReturnedUnits", "ReturnedValue",
                      F.try_divide(F.col("ReturnedUnits").cast("double"), F.col("_sold").cast("double"))
                      .alias("ReturnRate"))
