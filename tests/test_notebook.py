"""The notebook's stored reports and printed lines, on hand-worked rows made up for the test."""

from starloom.plans import notebook
from starloom.plans.star import build_star
from starloom.session import scratch_dir
from tests.helpers import D, make_sources, ts


def test_printed_lines_come_from_stored_reports(spark):
    star = build_star(make_sources(
        spark,
        orders=[(1, "AAA", 1, ts(2022, 1, 5), None, ts(2022, 1, 9), 1, D("2")),
                (2, "AAA", 1, ts(2022, 2, 5), None, None, 1, D("2"))],
        lines=[(1, 1, D("1000.5"), 2, D("0")), (2, 2, D("10"), 1, D("0"))],
        customers=[("AAA", "Made-up Ltd", None, "Oslo", None)],
        products=[(1, "Tea", None, 1, D("1"), 1), (2, "Nut", None, None, D("1"), 1)],
        categories=[(1, "Drinks")], employees=[(1, "Lind", "Eva", None, None, None, None)]))
    stored = notebook.store_reports(star, scratch_dir(spark, "book-test"))
    assert len(stored) == 7 and stored["fact_kpis"].first()["TotalRevenue"] == D("2011")
    got = [(r.Report, r.Line, r.Text) for r in notebook.printed_lines(stored).orderBy("Report", "Line").collect()]
    assert got == [
        ("category_share", 1, "1. Drinks: 2 unités (66.67%) - CA: $2,001.00"),
        ("category_share", 2, "2. None: 1 unités (33.33%) - CA: $10.00"),
        ("employee_performance", 1, "1. Eva Lind: $2,011.00 (2 commandes)"),
        ("monthly_sales", 1, "Période: 2022-01 à 2022-02"),
        ("monthly_sales", 2, "CA Total: $2,011.00"),
        ("monthly_sales", 3, "CA Moyen mensuel: $1,005.50"),
        ("monthly_sales", 4, "CA Maximum: $2,001.00 (January 2022)"),
        ("monthly_sales", 5, "CA Minimum: $10.00 (February 2022)"),
        ("product_sales", 1, "1. Tea (Drinks): $2,001.00 (2 unités)"),
        ("product_sales", 2, "2. Nut (None): $10.00 (1 unités)"),
        ("sales_by_country", 1, "1. None: $2,011.00 (2 commandes, 1 clients)"),
        ("shipping_share", 1, "Livré: 1 lignes (50.0%) - CA: $2,001.00"),
        ("shipping_share", 2, "Non Livré: 1 lignes (50.0%) - CA: $10.00"),
    ]
