"""Customer matching, scores, baskets, forecasts, repeated headers and the fact by month, on hand-worked rows."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from starloom import jobs, pipeline_jobs
from starloom.operators import with_rows_below
from starloom.plans import baskets, customers, forecast
from starloom.plans.star import build_star, with_order_month
from starloom.schemas import FACT_SALES_BY_MONTH
from starloom.sources.extract import Sources
from starloom.sources.warehouse import Warehouse
from tests.helpers import D, make_sources, ts


def test_unified_customers(spark, tmp_dir):
    primary = [("B", "Blue  Star", "Ann", "Oslo", "NO", "001"), ("A", " blue star ", "Bo", None, "NO", "001"),
               ("C", "Blue Star", "Cy", "Rome", "IT", "002"), ("D", "", None, None, None, "003")]
    legacy = [(7, "BLUE STAR", "J", "Doe", "Bergen", "NO", "001", "second"), (5, "Blue Star", None, "Roe", None, None, "001", "first"),
              (9, "Blue Star", "K", "Poe", None, None, None, "alone"),           # no postal code: agrees with nothing
              (3, "Red  Sun", "L", None, "Lyon", "FR", "9", ""), (2, "red sun", "M", "Moe", "Nice", "FR", "9", "sun"),
              (4, "", "N", "Noe", None, None, "003", None), (6, "Blué Star", "O", "Ooe", None, None, "001", None)]
    sources = Sources(
        {"customers": spark.createDataFrame(primary, "CustomerID string, CompanyName string, ContactName string, City string, Country string, PostalCode string")},
        {"customers": spark.createDataFrame(legacy, "ID bigint, Company string, first_name string, last_name string, City string, "
                                                    "country_region string, zip_postal_code string, Notes string")})
    warehouse = Warehouse(tmp_dir)
    found = {(r.CustomerID, r.LegacyID): tuple(r)[2:] for r in customers.unified_customers(sources, warehouse).collect()}
    assert found == {
        ("A", None): (" blue star ", "Bo", "NO", None, 2, ["first", "second"]), ("B", None): ("Blue  Star", "Ann", "NO", "Oslo", 0, []),
        ("C", None): ("Blue Star", "Cy", "IT", "Rome", 0, []), ("D", None): ("", None, None, None, 0, []),
        (None, 9): ("Blue Star", "K Poe", None, None, 1, ["alone"]), (None, 2): ("red sun", "M Moe", "FR", "Nice", 2, ["sun"]),
        (None, 4): ("", "N Noe", None, None, 1, []), (None, 6): ("Blué Star", "O Ooe", None, None, 1, [])}
    crosswalk = {r.LegacyID: (r.CustomerID, r.FirstLegacyID) for r in warehouse.read(customers.CROSSWALK).collect()}
    assert crosswalk == {7: ("A", None), 5: ("A", None), 9: (None, 9), 3: (None, 2), 2: (None, 2), 4: (None, 4), 6: (None, 6)}
    alone = customers.unified_customers(Sources(sources.primary), Warehouse(tmp_dir + "/alone"))
    assert alone.count() == 4 and alone.agg(F.sum("LegacyRows")).first()[0] == 0


def test_rows_below_over_many_ranges(spark, tmp_dir):
    rng = random.Random(2)
    values = [rng.choice([None, 1, 1, 1, rng.randint(-50, 500)]) for _ in range(2000)]
    frame = spark.createDataFrame([(v,) for v in values], "v int")
    smaller = lambda v: sum(x is None or x < v for x in values) if v is not None else 0
    assert all(r.below == smaller(r.v) for r in with_rows_below(frame, "v", "below", tmp_dir + "/v").distinct().collect())


def test_rfm_scores(spark, tmp_dir):
    day = [ts(2023, 1, 1), ts(2023, 1, 31), ts(2023, 1, 31), ts(2023, 1, 11), ts(2023, 2, 1)]
    orders = [(i, c, 1, d, None, None, 1, None) for i, (c, d) in enumerate(zip("AABCx", day))]
    lines = [(0, 1, D(10), 1, D(0)), (1, 1, D(5), 1, D(0)), (2, 1, D(20), 1, D(0)), (3, 1, None, 1, D(0)), (4, 1, D(99), 1, D(0))]
    star = build_star(make_sources(spark, orders, lines, customers=[(c, c, None, None, None) for c in "ABCD"]))
    found = {r.CustomerKey: tuple(r)[1:] for r in customers.customer_rfm_scores(star, tmp_dir).collect()}
    # x is unknown and D buys nothing. A and B last bought on the same day, so both beat only C.
    assert found == {"A": (0, 2, D(15), 2, 4, 2), "B": (0, 1, D(20), 2, 1, 4), "C": (20, 1, None, 1, 1, 1)}


def test_baskets_equal_brute_force(spark, tmp_dir):
    rng = random.Random(4)
    orders = {o: rng.sample(range(40), rng.randint(1, 6)) for o in range(60)} | {99: list(range(40))}
    lines = [(o, p, D(1), q, D(0)) for o, products in orders.items() for p in products for q in (1, 0)] + [(5, None, D(1), 1, D(0))]
    sources = make_sources(spark, lines=lines[::2], legacy_lines=lines[1::2])
    together = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    n = Counter(p for products in orders.values() for p in products)
    for block in (3, 256):  # an order larger than the block is dealt out
        found = baskets.products_bought_together(sources, f"{tmp_dir}/{block}", block).collect()
        assert {(r.ProductA, r.ProductB): tuple(r)[2:5] for r in found} == {(a, b): (c, n[a], n[b]) for (a, b), c in together.items()}
        assert all(abs(r.Lift - r.OrdersTogether * len(orders) / (r.OrdersA * r.OrdersB)) < 1e-9
                   and r.ConfidenceAB == r.OrdersTogether / r.OrdersA and r.ConfidenceBA == r.OrdersTogether / r.OrdersB for r in found)


FACT = "ProductID bigint, OrderDateKey int, OrderQuantity int"


def test_forecast_of_hand_worked_months(spark, tmp_dir):
    # Product 1 sells 10 a month in 2022 and 99 in the three tested months; product 2 sold once, long ago.
    rows = [(1, 20220001 + 100 * m, 10) for m in range(1, 13)] + [(1, 20230001 + 100 * m, 99) for m in (1, 2, 3)]
    rows += [(2, 20220101, 7), (2, 20220102, None), (None, 20230401, 5), (1, None, 5)]
    found = {(r.ProductID, r.YearMonth): (r.ActualUnits, r.ForecastUnits)
             for r in forecast.product_demand_forecast(spark.createDataFrame(rows, FACT), tmp_dir).collect()}
    assert found == ({(1, f"2023-0{m}"): (99, 10.0) for m in (1, 2, 3)} | {(1, f"2023-0{m}"): (None, 10.0) for m in (4, 5, 6)}
                     | {(2, f"2023-0{m}"): (0, 0.0) for m in (1, 2, 3)} | {(2, f"2023-0{m}"): (None, 0.0) for m in (4, 5, 6)})


def test_forecast_without_a_past(spark, tmp_dir):
    found = forecast.product_demand_forecast(spark.createDataFrame([(1, 20231231, 6)], FACT), tmp_dir).collect()
    assert [(r.YearMonth, r.ActualUnits, r.ForecastUnits) for r in sorted(found, key=lambda r: r.YearMonth)] == [
        ("2023-10", 0, 0.0), ("2023-11", 0, 0.0), ("2023-12", 6, 0.0), ("2024-01", None, 6.0), ("2024-02", None, 6.0), ("2024-03", None, 6.0)]
    assert forecast.product_demand_forecast(spark.createDataFrame([], FACT), tmp_dir + "/none").count() == 0


def test_forecast_beats_the_yearly_mean(spark, sf001):
    found = jobs.product_demand_forecast(spark, sf001).where("ActualUnits is not null").collect()
    tested = min(r.YearMonth for r in found)
    year, month = map(int, tested.split("-"))
    first = (year - 1) * 10000 + month * 100
    means = {r.ProductID: (r.n or 0) / 12 for r in jobs.fact_sales(spark, sf001).where(
        (F.col("OrderDateKey") >= first) & (F.col("OrderDateKey") < year * 10000 + month * 100)).groupBy("ProductID").agg(
            F.sum("OrderQuantity").alias("n")).collect()}
    error = sum(abs(r.ForecastUnits - r.ActualUnits) for r in found)
    assert error <= 1.01 * sum(abs(means.get(r.ProductID, 0) - r.ActualUnits) for r in found)


def test_fact_by_month(spark, sf0001, tmp_dir):
    stored = pipeline_jobs.fact_sales_by_month(spark, sf0001, tmp_dir)
    fact = with_order_month(jobs.fact_sales(spark, sf0001))
    assert stored.schema == FACT_SALES_BY_MONTH
    assert stored.exceptAll(fact).isEmpty() and fact.exceptAll(stored).isEmpty()
    march = stored.where("YearMonth = '2023-03'")
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(YearMonth" in plan
    assert {f.split("YearMonth=")[1].split("/")[0] for r in march.select(F.input_file_name()).distinct().collect() for f in r} == {"2023-03"}
    warehouse = Warehouse(tmp_dir)
    warehouse.replace("FactSalesByMonth", fact.where("YearMonth > '2023-03'"), "YearMonth")
    assert warehouse.read("FactSalesByMonth", FACT_SALES_BY_MONTH).where("YearMonth <= '2023-03' or YearMonth is null").isEmpty()
