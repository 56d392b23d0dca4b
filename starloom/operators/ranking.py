"""Top-k cuts with a 1-based Rank and a full, deterministic tie-break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, tiebreak: list[str]):
    return [F.col(f"`{measure}`").desc_nulls_last()] + [F.col(f"`{c}`").asc_nulls_first() for c in tiebreak]


def top_n(df: DataFrame, measure: str, n: int, tiebreak: list[str]) -> DataFrame:
    """The ``n`` rows with the largest ``measure`` (null last), ties broken by ``tiebreak``.

    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: each task keeps its own top ``n``
    and only those reach the final merge, so the cut never sorts the whole input. ``Rank`` is then
    numbered over at most ``n`` rows. Fewer rows come back when fewer exist.
    """
    order = _order(measure, tiebreak)
    cut = df.orderBy(*order).limit(n)
    ranked = cut.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("Rank", *[F.col(f"`{c}`") for c in df.columns]).orderBy("Rank")


def top_n_per_group(df: DataFrame, group: list[str], measure: str, n: int,
                    tiebreak: list[str]) -> DataFrame:
    """Rank rows inside each group and keep ranks 1..n; a null group value is one group.

    ``row_number() <= n`` plans as a ``WindowGroupLimit`` before and after the shuffle, so each
    map task forwards at most ``n`` rows per group.
    """
    window = Window.partitionBy(*[F.col(f"`{g}`") for g in group]).orderBy(*_order(measure, tiebreak))
    return (df.withColumn("Rank", F.row_number().over(window).cast("int"))
            .where(F.col("Rank") <= n))


def sort_report(*order):
    """A ``DataFrame.transform`` step sorting a report-sized result (a row per month, country, ...).

    The rows are gathered into one partition by a small shuffle and sorted there; a global
    ``orderBy`` would first run a sampling job to range-partition a result that fits in one task
    anyway. Only for outputs bounded by dimension cardinalities, never for fact-sized data.
    """
    def apply(df: DataFrame) -> DataFrame:
        return df.repartition(1).sortWithinPartitions(*order)
    return apply


def with_rows_below(df: DataFrame, measure: str, name: str, folder: str) -> DataFrame:
    """Add ``name``: the number of rows whose ``measure`` is smaller (null is smaller than any value).

    Exact without sorting all rows in one task: the distinct values are counted, dealt out by range and
    added up inside each range, and the ranges' totals give where each begins. ``folder`` takes the
    counted values, so that all steps see the same ranges.
    """
    value = F.col(f"`{measure}`")
    counts = df.groupBy(value.alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts.repartitionByRange("_value").withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    counts = df.sparkSession.read.parquet(folder)
    before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each range.
    begins = counts.groupBy("_range").agg(F.sum("_n").alias("_n")).select("_range", before(Window.orderBy("_range")).alias("_begin"))
    below = counts.join(begins, "_range").select(
        "_value", (F.col("_begin") + before(Window.partitionBy("_range").orderBy("_value"))).alias(name))
    return df.join(below, value.eqNullSafe(F.col("_value")), "left").drop("_value")
