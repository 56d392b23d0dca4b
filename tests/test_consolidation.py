"""Consolidation and star-building semantics on small invented tables."""

from pyspark.sql import functions as F

from starloom.operators import consolidate_by_key, union_sources
from starloom.plans import consolidation
from starloom.plans.star import build_star, dim_date
from tests.helpers import D, make_sources, ts

ORDER = (1, "QOVRA", 1, ts(2022, 3, 1), ts(2022, 3, 29), ts(2022, 3, 4), 1, D("5"))


def test_primary_wins_even_with_null_attribute(spark):
    primary = spark.createDataFrame([("K1", None)], "CustomerID string, CompanyName string")
    legacy = spark.createDataFrame([("K1", "Legacy Co")], "CustomerID string, CompanyName string")
    rows = consolidate_by_key([primary, legacy], ["CustomerID"]).collect()
    assert [tuple(r) for r in rows] == [("K1", None)]


def test_keyless_legacy_rows_collapse_to_one(spark):
    src = make_sources(spark, customers=[("A", "Alpha", "c", "Paris", "France"), ("B", "Beta", "c", "Oslo", "Norway")],
                       legacy_customers=[(12, "X", "Lyon", None), (10, "Y", "Nice", "n"), (11, "Z", "Metz", "")])
    merged = consolidation.consolidate_customers(src)
    rows = {r["CustomerID"]: r for r in merged.collect()}
    assert len(rows) == 3 and rows[None]["ID"] == 10 and rows[None]["City"] == "Nice"
    audit = {r["TableName"]: r for r in consolidation.consolidation_audit(
        make_sources(spark, customers=[("A", "Alpha", "c", "Paris", "France"), ("B", "Beta", "c", "Oslo", "Norway")],
                     legacy_customers=[(12, "X", "Lyon", None), (10, "Y", "Nice", "n"), (11, "Z", "Metz", "")],
                     legacy_orders=[], legacy_lines=[], legacy_products=[])).collect()}
    assert audit["Customers"]["DuplicatesRemoved"] == 2
    assert audit["Customers"]["RowsKept"] == 3


def test_null_order_ids_join_in_the_fact_but_not_in_reports(spark):
    src = make_sources(spark,
                       orders=[(None, "A", 1, ts(2022, 1, 3), None, None, 1, D("1")),
                               (None, "B", 1, ts(2022, 1, 4), None, None, 1, D("2"))],
                       lines=[(None, 7, D("10"), 1, D("0"))],
                       employees=[(1, "Doe", "Jo", "Rep", "Rome", "Italy", None)])
    star = build_star(src)
    assert star.fact.count() == 2
    from starloom.plans.reports import fact_kpis
    kpis = fact_kpis(star.fact).first()
    assert kpis["TotalOrders"] == 0 and kpis["TotalOrderDetails"] == 2


def test_order_in_both_sources_doubles_its_lines(spark):
    src = make_sources(spark, orders=[ORDER], lines=[(1, 7, D("10"), 1, D("0"))],
                       legacy_orders=[ORDER], legacy_lines=[])
    assert build_star(src).fact.count() == 2


def test_repeats_survive_without_legacy_and_collapse_with_it(spark):
    rows = [(1, 7, D("10"), 1, D("0")), (1, 7, D("10"), 1, D("0"))]
    alone = make_sources(spark, orders=[ORDER], lines=rows)
    assert consolidation.consolidate_order_lines(alone).count() == 2
    with_legacy = make_sources(spark, orders=[ORDER], lines=rows, legacy_lines=[])
    assert consolidation.consolidate_order_lines(with_legacy).count() == 1


def test_line_choice_prefers_primary_then_smallest_values(spark):
    src = make_sources(spark, orders=[ORDER],
                       lines=[(1, 7, D("12"), 2, D("0")), (1, 7, D("11"), 5, D("0.1")), (1, 8, None, 1, D("0"))],
                       legacy_lines=[(1, 7, D("1"), 1, D("0")), (1, 9, D("3"), 1, D("0"))])
    got = {(r["ProductID"]): (r["UnitPrice"], r["Quantity"]) for r in consolidation.consolidate_order_lines(src).collect()}
    assert got == {7: (D("11.0000"), 5), 8: (None, 1), 9: (D("3.0000"), 1)}


def test_consolidation_ignores_partitioning(spark):
    base = spark.range(0, 400).select((F.col("id") % 37).alias("k"), (F.col("id") * 7 % 11).alias("v"),
                                      F.col("id").alias("w"))
    one = consolidate_by_key([base.coalesce(1)], ["k"]).orderBy("k").collect()
    many = consolidate_by_key([base.repartition(13)], ["k"]).orderBy("k").collect()
    assert one == many and len(one) == 37


def test_dim_date_is_sparse_and_drops_time_of_day(spark):
    orders = spark.createDataFrame(
        [(1, "A", 1, ts(2022, 3, 1, 9), None, None, 1, D("1")), (2, "A", 1, ts(2022, 3, 1, 17), None, None, 1, D("1"))],
        "OrderID bigint, CustomerID string, EmployeeID bigint, OrderDate timestamp_ntz, RequiredDate timestamp_ntz, "
        "ShippedDate timestamp_ntz, ShipVia bigint, Freight decimal(19,4)")
    rows = dim_date(orders).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["DateKey"], r["Year"], r["Quarter"], r["Month"], r["Day"], r["DayName"], r["MonthName"]) == \
        (20220301, 2022, 1, 3, 1, "Tuesday", "March")


def test_unknown_category_orphan_line_and_lineless_order(spark):
    src = make_sources(spark,
                       orders=[ORDER, (2, "B", 1, ts(2022, 3, 2), None, None, 1, D("1"))],
                       lines=[(1, 7, D("10"), 1, D("0")), (99, 7, D("10"), 1, D("0"))],
                       products=[(7, "Tea", 1, 42, D("10"), 5)], categories=[(1, "Drinks")])
    star = build_star(src)
    assert star.products.first()["CategoryName"] is None
    fact = {r["OrderID"]: r for r in star.fact.collect()}
    assert set(fact) == {1, 99}
    assert fact[99]["CustomerID"] is None and fact[99]["OrderDateKey"] is None


def test_customer_notes_variants(spark):
    legacy = spark.createDataFrame([(1, "note"), (2, ""), (3, None)], "ID bigint, Notes string")
    assert sorted(tuple(r) for r in consolidation.customer_notes(legacy).collect()) == [(1, "note"), (2, "")]
    no_id = spark.createDataFrame([("x",), (None,)], "Notes string")
    assert [tuple(r) for r in consolidation.customer_notes(no_id).collect()] == [("x",)]
    no_notes = spark.createDataFrame([(1,)], "ID bigint")
    assert consolidation.customer_notes(no_notes) is None
    src = make_sources(spark, customers=[("A", "Alpha", "c", "Paris", "France")])
    assert build_star(src).customers.first()["CustomerNotes"] is None


def test_text_and_integer_ids_union_to_one_string_column(spark):
    a = spark.createDataFrame([("QOVRA",)], "CustomerID string")
    b = spark.createDataFrame([(7,)], "CustomerID bigint")
    out = union_sources(a, b)
    assert out.schema["CustomerID"].dataType.simpleString() == "string"
    assert sorted(r[0] for r in out.collect()) == ["7", "QOVRA"]
