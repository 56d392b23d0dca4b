"""One header for each order: a fact without double counting, and the risk of late shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators import union_sources
from starloom.plans import consolidation
from starloom.plans.star import fact_sales
from starloom.session import path_join, scratch_dir
from starloom.sources.extract import Sources
from starloom.sources.warehouse import Warehouse

TIEBREAK = ["OrderDate", "CustomerID", "EmployeeID", "RequiredDate", "ShippedDate", "ShipVia", "Freight"]


def one_header_per_order(sources: Sources) -> DataFrame:
    """The header of each order: the primary one if there is any, of several the smallest (nulls last)."""
    headers = union_sources(*[t["orders"].select("OrderID", *TIEBREAK).withColumn("_legacy", F.lit(k))
                              for k, t in enumerate([sources.primary, sources.legacy]) if t])
    first = Window.partitionBy("OrderID").orderBy("_legacy", *[F.asc_nulls_last(c) for c in TIEBREAK])
    return headers.withColumn("_row", F.row_number().over(first)).where("_row = 1").drop("_row", "_legacy")


def _unknown(df: DataFrame, key: str, table: DataFrame, table_key: str, name: str) -> DataFrame:
    """Add ``_<name>``: the name if ``key`` is null or not in ``table``, else null."""
    known = table.select(F.col(table_key).alias("_key"), F.lit(True).alias("_known")).where("_key is not null").distinct()
    joined = df.join(known, df[key] == known["_key"], "left")
    return joined.withColumn(f"_{name}", F.when(F.col("_known").isNull(), name)).drop("_key", "_known")


def with_master_codes(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Headers whose CustomerID is the master's code: the same one, or else one that differs in case or outer spaces."""
    plain = lambda c: F.lower(F.trim(c))
    codes = customers.select(F.col("CustomerID").alias("_code")).where("_code is not null").distinct()
    alike = codes.groupBy(plain("_code").alias("_plain")).agg(F.min("_code").alias("_alike"))
    return (headers.join(codes, headers["CustomerID"] == codes["_code"], "left").join(alike, plain("CustomerID") == F.col("_plain"), "left")
            .withColumn("CustomerID", F.coalesce("_code", "_alike", "CustomerID")).drop("_code", "_plain", "_alike"))


def trusted_sales_fact(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Every consolidated line once, with its one header, and in ``Problems`` what keeps it from a dimension.

    Stores lines without problems as ``TrustedSales`` and all others as ``QuarantinedSales``, and returns both.
    Keys of the header are checked once an order, before the lines join.
    """
    p = sources.primary
    headers = with_master_codes(one_header_per_order(sources), p["customers"])
    for key, table, table_key, name in [("CustomerID", "customers", "CustomerID", "customer"),
                                        ("EmployeeID", "employees", "EmployeeID", "employee"),
                                        ("ShipVia", "shippers", "ShipperID", "shipper")]:
        headers = _unknown(headers, key, p[table], table_key, name)
    headers = headers.withColumn("_faults", F.array("_customer", "_employee", "_shipper"))
    lines = consolidation.consolidate_order_lines(sources).dropDuplicates(["OrderID", "ProductID"])
    fact = _unknown(fact_sales(lines, headers, ("_faults",)), "ProductID", p["products"], "ProductID", "product")
    missing = F.array(*map(F.lit, ["order", "customer", "employee", "shipper"]))
    problems = F.array_compact(F.concat(F.coalesce("_faults", missing), F.array(
        "_product", F.when(F.col("SalesAmount").isNull(), "amount"))))
    checked = fact.select(*schemas.FACT_SALES.names, problems.alias("Problems"))
    spark = checked.sparkSession
    folder = scratch_dir(spark, "checked-sales")  # checked once for both tables
    checked.write.parquet(folder)
    stored, faultless = spark.read.parquet(folder), F.size("Problems") == 0
    warehouse.replace("TrustedSales", stored.where(faultless).select(schemas.FACT_SALES.names))
    warehouse.replace("QuarantinedSales", stored.where(~faultless))
    return warehouse.read("TrustedSales").withColumn("Problems", F.array().cast("array<string>")).unionByName(
        warehouse.read("QuarantinedSales"))


def late_shipment_risk(sources: Sources, folder: str, weight: float = 20.0) -> DataFrame:
    """The probability that an order ships after its required day, for open orders and for those of the last year.

    It is the late share among earlier orders with the same carrier and the same days to deliver, drawn
    towards the share of all orders as if ``weight`` more orders had that one, so that few orders don't
    decide. Orders of the last twelve months are judged by those placed before: their ``WasLate`` tests the
    method. ``folder`` takes the orders, which all steps read.
    """
    day = F.to_date
    (one_header_per_order(sources).where("RequiredDate is not null")
     .select("OrderID", "ShipVia", "OrderDate", day("RequiredDate").alias("required"),
             F.date_diff(day("RequiredDate"), day("OrderDate")).alias("days"),
             (day("ShippedDate") > day("RequiredDate")).alias("WasLate"))
     .write.parquet(path_join(folder, "orders")))
    orders = sources.primary["orders"].sparkSession.read.parquet(path_join(folder, "orders"))
    latest = orders.agg(F.max("OrderDate").alias("d"))
    test_from = latest.select(F.add_months(F.trunc("d", "month"), -11)).scalar()
    orders = orders.withColumn("recent", day("OrderDate") >= test_from)
    shipped, late = orders.where("WasLate is not null"), F.col("WasLate").cast("double")
    # All shipped orders judge the open ones; those placed before the last year judge that year.
    learnt = shipped.select("*", F.lit(False).alias("test")).union(shipped.where("not recent").select("*", F.lit(True)))
    overall = learnt.groupBy("test").agg(F.avg(late).alias("share"))
    alike = learnt.groupBy(F.col("test").alias("_test"), F.col("ShipVia").alias("_via"), F.col("days").alias("_days")).agg(F.count(F.lit(1)).alias("n"), F.sum(late).alias("late"))
    rows = orders.withColumn("test", F.col("WasLate").isNotNull()).where(
        F.when(F.col("test"), F.col("recent")).otherwise(F.col("required") >= latest.select(day("d")).scalar()))
    same = (F.col("test") == F.col("_test")) & F.col("ShipVia").eqNullSafe(F.col("_via")) & (F.col("days") == F.col("_days"))
    share = F.coalesce("share", F.lit(0.5))
    return rows.join(overall, "test", "left").join(alike, same, "left").select(
        "OrderID", "WasLate", ((F.coalesce("late", F.lit(0.0)) + weight * share) / (F.coalesce("n", F.lit(0)) + weight)).alias("LateProbability"))
