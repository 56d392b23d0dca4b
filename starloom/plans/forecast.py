"""Monthly demand of each product, forecast from its own past."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import month_index, year_month
from starloom.session import path_join


def _median(values) -> F.Column:
    """Median of an array of numbers; null if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return F.when(n > 0, (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) / 2)


def product_demand_forecast(fact: DataFrame, folder: str, months: int = 3) -> DataFrame:
    """Units of each product for the next ``months`` months, and a test on the last ``months`` known ones.

    The forecast for a month is the middle of two medians: of the product's monthly units over the year and
    over the two years before. Medians keep a single large order from raising all later forecasts. The
    forecasts of the test only see sales from before the tested months, those for the future see all.
    Months without sales count 0. ``folder`` takes the monthly units.
    """
    year, month = (F.col("OrderDateKey") / 10000).cast("int"), (F.col("OrderDateKey") / 100).cast("int") % 100
    (fact.where("ProductID is not null and OrderDateKey is not null")
     .groupBy("ProductID", month_index(year, month).alias("month")).agg(F.coalesce(F.sum("OrderQuantity"), F.lit(0)).alias("units"))
     .write.parquet(path_join(folder, "units")))
    units = fact.sparkSession.read.parquet(path_join(folder, "units"))
    bounds = units.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    products = units.groupBy("ProductID").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("units")).select(
        "ProductID", "units", bounds.select("first").scalar().alias("first"), bounds.select("last").scalar().alias("last"))
    sold = lambda month: F.coalesce(F.try_element_at("units", month), F.lit(0))

    def past(end, length: int) -> F.Column:
        start = F.greatest(F.col("first"), end - length + 1)
        return _median(F.when(start <= end, F.transform(F.sequence(start, F.greatest(start, end)), sold)).otherwise(F.array().cast("array<bigint>")))

    expected = lambda end: F.coalesce((past(end, 12) + past(end, 24)) / 2, F.lit(0.0))
    last = F.col("last")
    rows = products.select("ProductID", "units", "last", expected(last - months).alias("tested"), expected(last).alias("next"),
                           F.explode(F.sequence(last - months + 1, last + months)).alias("month"))
    known = F.col("month") <= last
    return rows.select("ProductID", year_month((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1).alias("YearMonth"),
                       F.when(known, sold(F.col("month"))).alias("ActualUnits"),
                       F.when(known, F.col("tested")).otherwise(F.col("next")).alias("ForecastUnits"))
