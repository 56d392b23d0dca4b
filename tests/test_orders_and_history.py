"""The trusted fact, late shipments, customer versions and load changes on hand-worked rows."""

import datetime as dt

import pytest

from starloom import jobs
from starloom.plans import orders
from starloom.sources.warehouse import Warehouse
from tests.helpers import D, make_sources, ts

DAY = ts(2023, 5, 1)


def test_trusted_fact(spark, tmp_dir):
    order = lambda o, c="A", e=1, d=DAY, via=1: (o, c, e, d, None, None, via, D(1))
    sources = make_sources(
        spark, orders=[order(1), order(1, e=None), order(2, " a "), order(3, "zz", 99, via=None), order(5, "b ")],
        legacy_orders=[order(1, d=ts(2020, 1, 1)), order(4)], customers=[(c, c, None, None, None) for c in ("A", "B", "b")],
        employees=[(1, "Doe", "J", None, None, None, None)], shippers=[(1, "Fast")], products=[(7, "Tea", 1, 1, D(1), 1)],
        lines=[(o, 7, D(10), 1, D(0)) for o in (1, 2, 3, 4, 5, 6)] + [(1, 8, None, 1, D(0)), (1, None, D(1), 1, D(0))], legacy_lines=[(1, 7, D(99), 9, D(0))])
    warehouse = Warehouse(tmp_dir)
    found = {(r.OrderID, r.ProductID): (r.CustomerID, r.EmployeeID, r.OrderDateKey, r.Problems) for r in orders.trusted_sales_fact(sources, warehouse).collect()}
    assert found == {
        (1, 7): ("A", 1, 20230501, []), (1, 8): ("A", 1, 20230501, ["product", "amount"]), (1, None): ("A", 1, 20230501, ["product"]),
        (2, 7): ("A", 1, 20230501, []), (3, 7): ("zz", 99, 20230501, ["customer", "employee", "shipper"]), (4, 7): ("A", 1, 20230501, []),
        (5, 7): ("B", 1, 20230501, []), (6, 7): (None, None, None, ["order", "customer", "employee", "shipper"])}
    assert warehouse.read("TrustedSales").count() == 4 and warehouse.read("QuarantinedSales").count() == 4


def test_late_shipments_of_hand_worked_orders(spark, tmp_dir):
    def order(o, placed, shipped_after, via=1):
        return (o, "A", 1, placed, placed + dt.timedelta(days=10), shipped_after and placed + dt.timedelta(days=shipped_after), via, None)
    rows = [order(i, ts(2021, 3, 1), 12 if i < 6 else 10) for i in range(20)]            # 6 of 20 late, a year before
    rows += [order(20, ts(2022, 1, 1), 11), order(21, ts(2022, 12, 31), 3, None)]         # the tested year
    rows += [order(30, ts(2022, 12, 25), None), order(31, ts(2022, 12, 1), None)]         # open; the second was due already
    rows += [(40, "A", 1, ts(2022, 12, 1), None, None, 1, None)]                          # no required date
    found = {r.OrderID: (r.WasLate, round(r.LateProbability, 6)) for r in orders.late_shipment_risk(make_sources(spark, rows), tmp_dir, weight=10).collect()}
    share = 7 / 22
    assert found == {20: (True, 0.3), 21: (False, 0.3), 30: (None, round((7 + 10 * share) / 31, 6))}


def test_late_shipment_risk_is_as_good_as_the_plain_share(spark, sf001, tmp_dir):
    rows = jobs.late_shipment_risk(spark, sf001).where("WasLate is not null").select("OrderID", "WasLate", "LateProbability").collect()
    headers = {r.OrderID: r for r in orders.one_header_per_order(jobs.sources(spark, sf001)).where("RequiredDate is not null").collect()}
    group = lambda r: (r.ShipVia, (r.RequiredDate.date() - r.OrderDate.date()).days)
    tested, past = {r.OrderID for r in rows}, {}
    first = min(headers[o].OrderDate for o in tested).replace(day=1, hour=0, minute=0)
    for r in headers.values():
        if r.ShippedDate and r.OrderDate < first:
            for key in (group(r), None):
                past.setdefault(key, []).append(r.ShippedDate.date() > r.RequiredDate.date())
    guess = {o: sum(p) / len(p) for o in tested for p in [past.get(group(headers[o]), past[None])]}
    assert sum((r.LateProbability - r.WasLate) ** 2 for r in rows) <= 1.05 * sum((guess[r.OrderID] - r.WasLate) ** 2 for r in rows)
