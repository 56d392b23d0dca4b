"""Report semantics on small invented stars."""
from starloom.operators import top_n
from starloom.plans import reports, sales_analysis
from starloom.plans.star import build_star
from tests.helpers import D, make_sources, ts

EMP = [(1, "Doe", None, "Rep", "Rome", "Italy", None), (2, "Roe", "Al", "Rep", "Oslo", "Norway", 1)]


def test_null_discount_gives_null_amount_counted_as_a_line(spark):
    src = make_sources(spark, orders=[(1, "A", 1, ts(2022, 1, 3), None, None, 1, D("5"))],
                       lines=[(1, 7, D("10"), 1, None), (1, 8, D("10"), 2, D("0"))])
    star = build_star(src)
    kpis = reports.fact_kpis(star.fact).first()
    assert kpis["TotalOrderDetails"] == 1 and kpis["TotalRevenue"] == D("20")
    status = reports.shipping_status(star.fact).first()
    assert status["OrderCount"] == 2 and status["ShippingStatus"] == "Non Livré"


def test_freight_repeats_per_line_and_average_is_per_line(spark):
    src = make_sources(spark, orders=[(1, "A", 1, ts(2022, 1, 3), None, ts(2022, 1, 5), 1, D("5"))],
                       lines=[(1, 7, D("10"), 1, D("0")), (1, 8, D("30"), 1, D("0"))],
                       employees=EMP)
    star = build_star(src)
    assert {r["Freight"] for r in star.fact.collect()} == {D("5.0000")}
    kpis = reports.fact_kpis(star.fact).first()
    assert kpis["AvgOrderValue"] == 20.0 and kpis["TotalOrders"] == 1
    perf = reports.employee_performance(star).first()
    assert perf["EmployeeName"] is None and perf["TotalOrders"] == 1


def test_products_sharing_a_name_merge(spark):
    src = make_sources(spark, orders=[(1, "A", 1, ts(2022, 1, 3), None, None, 1, D("5"))],
                       lines=[(1, 7, D("10"), 1, D("0")), (1, 8, D("30"), 1, D("0"))],
                       products=[(7, "Tea", 1, 1, D("10"), 5), (8, "Tea", 1, 1, D("30"), 5)],
                       categories=[(1, "Drinks")])
    rows = reports.product_sales(build_star(src)).collect()
    assert len(rows) == 1 and rows[0]["TotalQuantity"] == 2 and rows[0]["AvgPrice"] == 20.0


def test_ties_break_on_grouping_values(spark):
    df = spark.createDataFrame([("b", D("5")), ("a", D("5")), ("c", D("1")), (None, None)],
                               "Country string, TotalSales decimal(38,8)")
    got = [(r["Rank"], r["Country"]) for r in top_n(df, "TotalSales", 2, ["Country"]).collect()]
    assert got == [(1, "a"), (2, "b")]
    assert top_n(df, "TotalSales", 10, ["Country"]).count() == 4


def test_best_month_tie_takes_earlier_month(spark):
    monthly = spark.createDataFrame(
        [(2022, 2, "February", D("10"), 1, "2022-02", "February 2022"),
         (2022, 1, "January", D("10"), 1, "2022-01", "January 2022"),
         (2022, 3, "March", D("4"), 1, "2022-03", "March 2022"),
         (2022, 4, "April", None, 0, "2022-04", "April 2022")],
        "Year int, Month int, MonthName string, MonthlySales decimal(38,8), TotalOrders bigint, "
        "YearMonth string, YearMonthLabel string")
    s = reports.monthly_sales_summary(monthly).first()
    assert s["BestMonthLabel"] == "January 2022" and s["WorstMonthLabel"] == "March 2022"
    assert s["FirstYearMonth"] == "2022-01" and s["LastYearMonth"] == "2022-04"
    assert s["MeanMonthlySales"] == 8.0


def test_empty_monthly_summary_is_one_row_of_nulls(spark):
    monthly = spark.createDataFrame([], "Year int, Month int, MonthName string, MonthlySales decimal(38,8), "
                                        "TotalOrders bigint, YearMonth string, YearMonthLabel string")
    rows = reports.monthly_sales_summary(monthly).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_empty_fact_gives_empty_groups_and_a_zero_kpi_row(spark):
    star = build_star(make_sources(spark))
    assert reports.monthly_sales(star).count() == 0
    assert reports.category_volume(star).count() == 0
    kpis = reports.fact_kpis(star.fact).collect()
    assert len(kpis) == 1 and kpis[0]["TotalOrders"] == 0 and kpis[0]["TotalRevenue"] is None


def test_trend_slope_and_intercept(spark):
    monthly = spark.createDataFrame([(2022, 11, D("1")), (2022, 12, D("3")), (2023, 2, D("7"))],
                                    "Year int, Month int, MonthlySales decimal(38,8)")
    r = sales_analysis.monthly_sales_trend(monthly).first()
    assert r["Months"] == 3 and abs(r["Slope"] - 2.0) < 1e-9 and abs(r["Intercept"] - 1.0) < 1e-9
    assert r["Direction"] == "up"


def test_manager_rollup_covers_whole_reporting_line(spark):
    from starloom.plans.hierarchy import manager_rollup_sales
    emp = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99)], "EmployeeID bigint, ReportsTo bigint")
    fact = spark.createDataFrame([(10, 3, D("5")), (11, 2, D("7")), (12, 4, D("1"))],
                                 "OrderID bigint, EmployeeID bigint, SalesAmount decimal(37,8)")
    got = {r["EmployeeID"]: (r["Depth"], r["TeamSize"], r["TeamSales"], r["TeamOrders"])
           for r in manager_rollup_sales(emp, fact).collect()}
    assert got[1] == (0, 3, D("12"), 2)
    assert got[3] == (2, 1, D("5"), 1)
    assert got[4] == (0, 1, D("1"), 1)


def test_cohort_retention(spark):
    fact = spark.createDataFrame([("A", 1, 20220105), ("A", 2, 20220310), ("B", 3, 20220120), ("B", 4, 20220201)],
                                 "CustomerID string, OrderID bigint, OrderDateKey int")
    got = sorted(tuple(r) for r in sales_analysis.customer_cohort_retention(fact).collect())
    assert got == [("2022-01", 0, 2, 2), ("2022-01", 1, 2, 1), ("2022-01", 2, 2, 1)]


def test_collation_merges_spelling_variants(spark):
    src = make_sources(spark, orders=[(1, "A", 1, ts(2022, 1, 3), None, None, 1, D("5")),
                                      (2, "B", 1, ts(2022, 1, 3), None, None, 1, D("5"))],
                       lines=[(1, 7, D("10"), 1, D("0")), (2, 7, D("30"), 1, D("0"))],
                       customers=[("A", "Alpha", "c", "Bonn", "Germany"), ("B", "Beta", "c", "Köln", "GERMANY ")])
    star = build_star(src)
    assert reports.sales_by_country(star).count() == 2
    rows = reports.sales_by_country(star, collation="UTF8_LCASE_RTRIM").collect()
    assert len(rows) == 1 and rows[0]["TotalSales"] == D("40") and rows[0]["TotalCustomers"] == 2


def test_reporting_cycle_terminates(spark):
    from starloom.plans.hierarchy import manager_rollup_sales
    # Made-up employees where 1 and 2 report to each other.
    emp = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "EmployeeID bigint, ReportsTo bigint")
    fact = spark.createDataFrame([(10, 3, D("5"))], "OrderID bigint, EmployeeID bigint, SalesAmount decimal(37,8)")
    got = {r["EmployeeID"]: (r["TeamSize"], r["TeamSales"]) for r in manager_rollup_sales(emp, fact).collect()}
    assert got[1] == (3, D("5")) and got[2] == (3, D("5")) and got[3] == (1, D("5"))


def test_long_reporting_line_needs_no_session_setting(spark):
    from starloom.plans.hierarchy import manager_rollup_sales
    # Made-up employees: each reports to the one before, 150 levels deep.
    emp = spark.createDataFrame([(i, i - 1 if i else None) for i in range(150)], "EmployeeID bigint, ReportsTo bigint")
    fact = spark.createDataFrame([(10, 149, D("5"))], "OrderID bigint, EmployeeID bigint, SalesAmount decimal(37,8)")
    setting = "spark.sql.cteRecursionLevelLimit"
    before = spark.conf.get(setting)
    got = {r["EmployeeID"]: (r["Depth"], r["TeamSize"], r["TeamSales"]) for r in manager_rollup_sales(emp, fact).collect()}
    assert got == {i: (i, 150 - i, D("5")) for i in range(150)}
    assert spark.conf.get(setting) == before


def test_rollup_of_no_sales_has_its_total_row(spark):
    from starloom.plans.sales_analysis import sales_rollup_country_city
    rows = sales_rollup_country_city(build_star(make_sources(spark))).collect()
    assert [tuple(r) for r in rows] == [("all", None, None, None, 0)]
