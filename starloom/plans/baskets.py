"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import union_sources
from starloom.session import path_join
from starloom.sources.extract import Sources


def products_bought_together(sources: Sources, folder: str, block: int = 256) -> DataFrame:
    """Every pair of products that some order holds, with support, confidence and lift.

    An order is gathered once as the sorted set of its products, which repeated lines can't enlarge. Its
    pairs are then made inside a row, without a join; an order of very many products is first cut into
    rows of ``block`` products, each to be paired with all later ones, and these are dealt out to all
    tasks. ``folder`` takes the sets.
    """
    lines = union_sources(*[t["order_lines"].select("OrderID", "ProductID") for t in (sources.primary, sources.legacy) if t])
    (lines.where("ProductID is not null").groupBy("OrderID").agg(F.array_sort(F.collect_set("ProductID")).alias("products"))
     .write.parquet(path_join(folder, "baskets")))
    baskets = lines.sparkSession.read.parquet(path_join(folder, "baskets"))
    size = F.size("products")
    large = baskets.where(size > block).select("products", F.explode(F.sequence(F.lit(0), size - 1, F.lit(block))).alias("start"))
    rows = baskets.where(size.between(2, block)).select("products", F.lit(0).alias("start")).union(large.repartition("start", "products"))
    firsts = rows.select("products", "start", F.posexplode(F.slice("products", F.col("start") + 1, block)).alias("i", "ProductA"))
    pairs = (firsts.select("ProductA", F.explode(F.slice("products", F.col("start") + F.col("i") + 2, size)).alias("ProductB"))
             .groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("OrdersTogether")))
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: orders.select(F.col("product").alias(f"Product{side}"), F.col("n").alias(f"Orders{side}"))
    both = F.col("OrdersTogether").cast("double")
    total = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    return pairs.join(of("A"), "ProductA").join(of("B"), "ProductB").select(
        "ProductA", "ProductB", "OrdersTogether", "OrdersA", "OrdersB", (both / F.col("OrdersA")).alias("ConfidenceAB"),
        (both / F.col("OrdersB")).alias("ConfidenceBA"), (both * total / (F.col("OrdersA").cast("double") * F.col("OrdersB"))).alias("Lift"))
