"""Reports over three orders, small enough to work out by hand.

Order 1 (Ann, customer A, Monday 3 January 2022) sells two teas for 20 and five jams at half price for 10; order 2 (Ann,
B, Tuesday 8 February 2022) one tea for 10; order 3 (Bob, A, Wednesday 4 January 2023) one mate for 12, and takes back a
jam for 4. So the orders bring 30, 10 and 8.
"""

import pytest

from starloom.plans import approx, consolidation, reports, sales_analysis
from starloom.plans.star import build_star
from tests.helpers import D, close_bags, make_sources, ts

TEA, MATE, JAM = ("Tea", "Drinks", 3, 30, 2, 10), ("Mate", "Drinks", 1, 12, 1, 12), ("Jam", "Food", 4, 6, 2, 4)

EXPECTED = {
    "category_comparison": [("Drinks", 3, 2, "TotalQuantity", 4), ("Drinks", 3, 2, "TotalSales", 42),
                            ("Food", 2, 1, "TotalQuantity", 4), ("Food", 2, 1, "TotalSales", 6)],
    "top_employees": [(1, "Ann Lee", "Rep", "Rome", "Italy", 40, 2, 40 / 3), (2, "Bob Ray", "Rep", "Oslo", "Norway", 8, 1, 4)],
    "top_categories": [(1, "Drinks", 4, 42, 3, 2, 50), (2, "Food", 4, 6, 2, 1, 50)],
    "top_countries": [(1, "France", 38, 2, 1, 9.5), (2, "Germany", 10, 1, 1, 10)],
    "top_products": [(1, *TEA), (2, *MATE), (3, *JAM)],
    "top_products_per_category": [("Drinks", 1, "Tea", *TEA[2:]), ("Drinks", 2, "Mate", *MATE[2:]), ("Food", 1, "Jam", *JAM[2:])],
    "top_customers": [(1, "A", "Alpha", "France", 38, 2), (2, "B", "Beta", "Germany", 10, 1)],
    "sales_year_over_year": [(2022, 1, 30, None, None), (2022, 2, 10, None, None), (2023, 1, 8, 30, -22 / 30)],
    "sales_running_total": [(2022, 1, 30, 30), (2022, 2, 10, 40), (2023, 1, 8, 8)],
    "late_shipments_by_shipper": [(1, "Fast", 2, 1, 0.5)],
    "freight_by_shipper": [(1, "Fast", 2, 8, 4), (2, "Slow", 1, 1, 1)],
    "customer_activity": [("A", 20220103, 20230104, 2, 38, 2), ("B", 20220208, 20220208, 1, 10, 1)],
    "inventory_value_by_category": [("Drinks", 2, 3, 30), ("Food", 1, 10, 50)],
    "sales_by_supplier": [(1, "Leaf", "India", 42, 4, 3), (2, "Pot", "UK", 6, 4, 2)],
    "monthly_orders_approx": [(2022, 1, 30, 1), (2022, 2, 10, 1), (2023, 1, 8, 1)],
    "monthly_sales_by_category": [(2022, 1, "Drinks", 20, 2, 1), (2022, 1, "Food", 10, 5, 1), (2022, 2, "Drinks", 10, 1, 1),
                                  (2023, 1, "Drinks", 12, 1, 1), (2023, 1, "Food", -4, -1, 1)],
    "monthly_sales_by_country": [(2022, 1, "France", 30, 7, 1), (2022, 2, "Germany", 10, 1, 1), (2023, 1, "France", 8, 0, 1)],
    "employee_monthly_sales": [(1, 2022, 1, 30, 7, 1), (1, 2022, 2, 10, 1, 1), (2, 2023, 1, 8, 0, 1)],
    "quarterly_sales": [(2022, 1, 40, 8, 2), (2023, 1, 8, 0, 1)],
    "sales_by_weekday": [("Monday", 2, 30, 1), ("Tuesday", 1, 10, 1), ("Wednesday", 2, 8, 1)],
    "shipper_performance": [(1, "Fast", 3, 40, 2, 2, 3), (2, "Slow", 2, 8, 1, 0, None)],
    "discount_by_category": [("Drinks", 42, 42, 0, 0), ("Food", 16, 6, 10, 1)],
    "price_variance_by_product": [(1, 10, 2, 10, 10, 10, 0), (2, 5, 2, 4, 4, 4, 2), (3, 12, 1, 12, 12, 12, 0)],
    "returns_by_category": [("Drinks", 0, 0, None, 0), ("Food", 1, 1, 4, 0.2)],
}


@pytest.fixture(scope="module")
def sources(spark):
    return make_sources(
        spark, orders=[(1, "A", 1, ts(2022, 1, 3), ts(2022, 1, 10), ts(2022, 1, 5), 1, D(5)),
                       (2, "B", 1, ts(2022, 2, 8), ts(2022, 2, 10), ts(2022, 2, 12), 1, D(3)),
                       (3, "A", 2, ts(2023, 1, 4), ts(2023, 1, 20), None, 2, D(1))],
        lines=[(1, 1, D(10), 2, D(0)), (1, 2, D(4), 5, D("0.5")), (2, 1, D(10), 1, D(0)), (3, 3, D(12), 1, D(0)), (3, 2, D(4), -1, D(0))],
        customers=[("A", "Alpha", "x", "Paris", "France"), ("B", "Beta", "y", "Bonn", "Germany")],
        products=[(1, "Tea", 1, 1, D(10), 3), (2, "Jam", 2, 2, D(5), 10), (3, "Mate", 1, 1, D(12), None)],
        categories=[(1, "Drinks"), (2, "Food")], shippers=[(1, "Fast"), (2, "Slow")], suppliers=[(1, "Leaf", "India"), (2, "Pot", "UK")],
        employees=[(1, "Lee", "Ann", "Rep", "Rome", "Italy", None), (2, "Ray", "Bob", "Rep", "Oslo", "Norway", 1)])


@pytest.mark.parametrize("name", EXPECTED)
def test_report(sources, name):
    star = build_star(sources)
    first_step = {"category_comparison": lambda: [reports.category_volume(star)], "top_employees": lambda: [reports.employee_performance(star)],
                  "top_categories": lambda: [reports.category_share(reports.category_volume(star))],
                  "top_countries": lambda: [reports.sales_by_country(star)], "top_products": lambda: [reports.product_sales(star)],
                  "top_products_per_category": lambda: [reports.product_sales(star)],
                  "sales_year_over_year": lambda: [reports.monthly_sales(star)], "sales_running_total": lambda: [reports.monthly_sales(star)],
                  "late_shipments_by_shipper": lambda: [consolidation.union_orders(sources), sources.primary["shippers"]],
                  "freight_by_shipper": lambda: [consolidation.union_orders(sources), sources.primary["shippers"]],
                  "customer_activity": lambda: [star.fact], "inventory_value_by_category": lambda: [star.products],
                  "sales_by_supplier": lambda: [star, sources.primary["products"]]}.get(name, lambda: [star])
    module = next(m for m in (reports, sales_analysis, approx) if hasattr(m, name))
    assert close_bags(getattr(module, name)(*first_step()).collect(), EXPECTED[name])
