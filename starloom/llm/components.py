"""Connected components: inside a task with arrays, across tasks with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import scratch_dir


class Forest:
    """Disjoint sets over 0..n-1. The root of a set is its smallest member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, x: np.ndarray) -> np.ndarray:
        root = self.parent[x]
        while (up := self.parent[root]).tobytes() != root.tobytes():
            root = up
        self.parent[x] = root
        return root

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the sets of a[i] and b[i], for every i."""
        while a.size:
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge to another one.

    ``edges`` has two long columns; a loop or a null connects nothing. Returns ``id`` and
    ``component_id``, the smallest id of the component.

    Each round points a node's larger neighbours, then its smaller ones, at the smallest id among
    them, which leaves a star per component after a logarithmic number of rounds. A hub is never
    gathered in one task: minima are aggregated before the shuffle and joined back. Every round is
    a written table, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "components")
    a, b = (F.col(c) for c in edges.columns[:2])
    links = edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    links.write.parquet(f"{folder}/0")
    step, moving = 0, True
    while moving:
        links = spark.read.parquet(f"{folder}/{step}").select("hi", "lo")
        lowest = links.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("least"))
        upper = (links.join(lowest, "lo", "left")
                 .groupBy("hi", F.coalesce("least", "lo").alias("lo"))
                 .agg(F.max(F.col("least").isNotNull()).alias("moved")))
        lowest = upper.groupBy("hi").agg(F.min("lo").alias("least"))
        joined = upper.join(lowest, "hi")
        lower = joined.where("lo != least")
        stars = joined.select("hi", F.col("least").alias("lo"), "moved").union(
            lower.select(F.col("lo").alias("hi"), F.col("least").alias("lo"), F.lit(True)))
        step += 1
        stars.groupBy("hi", "lo").agg(F.max("moved").alias("moved")).write.parquet(f"{folder}/{step}")
        moving = not spark.read.parquet(f"{folder}/{step}").where("moved").isEmpty()
    stars = spark.read.parquet(f"{folder}/{step}")
    return stars.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).union(
        stars.select("lo", "lo").distinct())
