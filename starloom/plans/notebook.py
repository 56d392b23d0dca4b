"""The reporting notebook as a batch job: seven stored reports, their top cuts and printed lines.

Each report is computed once and written as a table. Cuts and lines read those small tables, never
the fact. Charts are not drawn; every chart's data is one of the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import money_label
from starloom.plans import reports
from starloom.plans.star import Star
from starloom.session import path_join


def store_reports(star: Star, folder: str) -> dict[str, DataFrame]:
    """Write the seven reports as Parquet tables under ``folder`` and return them as stored."""
    built = {
        "monthly_sales": reports.monthly_sales(star),
        "employee_performance": reports.employee_performance(star),
        "category_share": reports.category_share(reports.category_volume(star)),
        "fact_kpis": reports.fact_kpis(star.fact),
        "sales_by_country": reports.sales_by_country(star),
        "shipping_share": reports.shipping_share(reports.shipping_status(star.fact)),
        "product_sales": reports.product_sales(star),
    }
    stored = {}
    for name, report in built.items():
        path = path_join(folder, name)
        report.write.parquet(path)
        stored[name] = report.sparkSession.read.parquet(path)
    return stored


def report_cuts(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The notebook's summary, comparison and top cuts, from the stored reports."""
    return {
        "monthly_sales_summary": reports.monthly_sales_summary(stored["monthly_sales"]),
        "top_employees": reports.top_employees(stored["employee_performance"], 3),
        "category_comparison": reports.category_comparison(stored["category_share"]),
        "top_categories": reports.top_categories(stored["category_share"], 3),
        "top_countries": reports.top_countries(stored["sales_by_country"], 10),
        "top_products": reports.top_products(stored["product_sales"], 10),
    }


def _line(*parts: str | Column) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("None"))


def _number(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("nan"))


def _money(name: str) -> Column:
    return F.coalesce(money_label(name), F.lit("$nan"))


def printed_lines(stored: dict[str, DataFrame]) -> DataFrame:
    """The lines printed under the reports: (Report, Line, Text), in the notebook's French.

    A missing text prints 'None' and a missing number 'nan'. The KPI report has no lines.
    """
    summary = reports.monthly_sales_summary(stored["monthly_sales"]).select(F.posexplode(F.array(
        _line("Période: ", _text("FirstYearMonth"), " à ", _text("LastYearMonth")),
        _line("CA Total: ", _money("TotalSales")),
        _line("CA Moyen mensuel: ", _money("MeanMonthlySales")),
        _line("CA Maximum: ", _money("MaxMonthlySales"), " (", _text("BestMonthLabel"), ")"),
        _line("CA Minimum: ", _money("MinMonthlySales"), " (", _text("WorstMonthLabel"), ")"),
    )).alias("place", "Text")).select((F.col("place") + 1).alias("Rank"), "Text")
    rank, sales = _line(_number("Rank"), ". "), _money("TotalSales")
    employees = _line(rank, _text("EmployeeName"), ": ", sales, " (", _number("TotalOrders"), " commandes)")
    categories = _line(rank, _text("CategoryName"), ": ", _number("TotalQuantity"), " unités (",
                       _number("Percentage"), "%) - CA: ", sales)
    countries = _line(rank, _text("Country"), ": ", sales, " (", _number("TotalOrders"), " commandes, ",
                      _number("TotalCustomers"), " clients)")
    products = _line(rank, _text("ProductName"), " (", _text("CategoryName"), "): ", sales, " (",
                     _number("TotalQuantity"), " unités)")
    shipping = _line(_text("ShippingStatus"), ": ", _number("OrderCount"), " lignes (", _number("Percentage"),
                     "%) - CA: ", sales)
    # The two statuses print in the order of their names.
    statuses = stored["shipping_share"].agg(F.sort_array(F.collect_list(F.struct(
        "ShippingStatus", "OrderCount", "Percentage", "TotalSales"))).alias("rows"))
    statuses = statuses.select(F.posexplode("rows")).select((F.col("pos") + 1).alias("Rank"), "col.*")
    lines = {
        "monthly_sales": summary,
        "employee_performance": reports.top_employees(stored["employee_performance"], 3).select("Rank", employees.alias("Text")),
        "category_share": reports.top_categories(stored["category_share"], 3).select("Rank", categories.alias("Text")),
        "sales_by_country": reports.top_countries(stored["sales_by_country"], 5).select("Rank", countries.alias("Text")),
        "shipping_share": statuses.select("Rank", shipping.alias("Text")),
        "product_sales": reports.top_products(stored["product_sales"], 5).select("Rank", products.alias("Text")),
    }
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("Report"), F.col("Rank").cast("int").alias("Line"), "Text")
        for name, df in lines.items()])


def run_notebook(star: Star, folder: str) -> DataFrame:
    """Store the reports, their cuts and the printed lines under ``folder``; (Report, RowCount) for each."""
    stored = store_reports(star, folder)
    derived = report_cuts(stored) | {"printed_lines": printed_lines(stored)}
    for name, df in derived.items():
        path = path_join(folder, name)
        df.write.parquet(path)
        stored[name] = df.sparkSession.read.parquet(path)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("RowCount")).select(F.lit(name).alias("Report"), "RowCount")
        for name, df in stored.items()])
