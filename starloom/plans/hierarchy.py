"""Reporting lines: revenue of each employee's whole team (itself plus all direct and indirect reports).

The transitive closure of ``ReportsTo`` grows by joining it with itself, which doubles the covered
depth each time, until no new pair appears. A chain stops at a null or unknown manager, and a
reporting cycle adds each of its pairs once. The fact is reduced to (employee, order) totals before
it meets the closure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import path_join, scratch_dir


def reporting_closure(employees: DataFrame) -> DataFrame:
    """(member, ancestor, steps) for every employee and every manager above it, itself at 0 steps.

    Each pair has one row, with the fewest steps between the two.
    """
    spark = employees.sparkSession
    folder = scratch_dir(spark, "reporting-lines")
    known = employees.select(F.col("EmployeeID").alias("member")).where("member is not null").distinct()
    direct = (employees.select(F.col("EmployeeID").alias("member"), F.col("ReportsTo").alias("ancestor"))
              .where("member != ancestor").distinct()
              .join(known.withColumnRenamed("member", "ancestor"), "ancestor", "left_semi"))
    reach = known.select("member", F.col("member").alias("ancestor"), F.lit(0).alias("steps")).unionByName(
        direct.withColumn("steps", F.lit(1)))
    pairs, step = -1, 0
    while True:
        path = path_join(folder, str(step))
        reach.write.parquet(path)
        closure = spark.read.parquet(path)
        before, pairs = pairs, closure.count()
        if pairs == before:
            return closure
        above = closure.select(F.col("member").alias("ancestor"), F.col("ancestor").alias("top"),
                               F.col("steps").alias("more"))
        reach = (closure.join(above, "ancestor").groupBy("member", F.col("top").alias("ancestor"))
                 .agg(F.min(F.col("steps") + F.col("more")).alias("steps")))
        step += 1


def manager_rollup_sales(employees: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per employee: depth below the top of its chain, team size, team revenue and orders."""
    closure = reporting_closure(employees)
    depth = closure.groupBy(F.col("member").alias("EmployeeID")).agg(F.max("steps").cast("int").alias("Depth"))
    size = closure.groupBy(F.col("ancestor").alias("EmployeeID")).agg(
        F.count("member").alias("TeamSize"))
    per_order = (fact.groupBy("EmployeeID", "OrderID")
                 .agg(F.sum("SalesAmount").alias("_sales")))
    team_rows = per_order.join(closure.select("member", "ancestor"),
                               per_order["EmployeeID"] == F.col("member"))
    sales = team_rows.groupBy(F.col("ancestor").alias("EmployeeID")).agg(
        F.sum("_sales").alias("TeamSales"), F.count_distinct("OrderID").alias("TeamOrders"))
    return (depth.join(size, "EmployeeID", "left").join(sales, "EmployeeID", "left")
            .select("EmployeeID", "Depth", F.col("TeamSize").cast("long"),
                    F.col("TeamSales").cast("decimal(38,8)"),
                    F.coalesce(F.col("TeamOrders"), F.lit(0)).cast("long").alias("TeamOrders")))
