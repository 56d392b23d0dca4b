"""Customers across both sources, and how loyal they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import date_key_to_date, full_name
from starloom.operators import ensure_column, with_rows_below
from starloom.plans.star import Star
from starloom.session import path_join
from starloom.sources.extract import Sources
from starloom.sources.warehouse import Warehouse

CROSSWALK = "LegacyCustomerMap"

LEGACY_COLUMNS = ["Company", "first_name", "last_name", "City", "country_region", "zip_postal_code", "Notes"]


def _with_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Just these columns; one that the source lacks is null."""
    return reduce(lambda d, name: ensure_column(d, name, "string"), names, df).select(names)


def _match_keys(df: DataFrame, name: str, postal_code: str) -> DataFrame:
    """The rows with ``_name`` and ``_postal``, null where a row can't agree with any other."""
    cleaned = F.regexp_replace(F.trim(F.lower(name)), " +", " ")
    complete = (cleaned != "") & F.col(postal_code).isNotNull()
    return df.withColumns({"_name": F.when(complete, cleaned), "_postal": F.when(complete, F.col(postal_code))})


def legacy_customer_map(customers: DataFrame, legacy: DataFrame) -> DataFrame:
    """The customer that each legacy row belongs to: (LegacyID, CustomerID, FirstLegacyID).

    A legacy row is a primary customer if company name (case and spacing aside) and postal code agree;
    of several it is the one with the smallest CustomerID. Other legacy rows are customers of their own,
    those that agree with each other together. These have a null CustomerID and are known by the smallest
    legacy id among them, ``FirstLegacyID``.
    """
    keys = ["_name", "_postal"]
    known = customers.where("_name is not null").groupBy(keys).agg(F.min("CustomerID").alias("CustomerID"))
    # A name shared by very many rows is one row here, so both joins below meet a small table.
    groups = (legacy.where("_name is not null").groupBy(keys).agg(F.min("ID").alias("_first"))
              .join(known, keys, "left"))
    return legacy.select("ID", *keys).distinct().join(groups, keys, "left").select(
        F.col("ID").alias("LegacyID"), "CustomerID",
        F.when(F.col("CustomerID").isNull(), F.coalesce("_first", "ID")).alias("FirstLegacyID"))


def unified_customers(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Every customer of either source once, with the notes of all legacy rows that are the same customer.

    Stores the legacy ids with their customers as the warehouse table ``LegacyCustomerMap``, so that other
    legacy data can be brought under the same customers, and reads it back for the result.
    """
    columns = ["CustomerID", "CompanyName", "ContactName", "Country", "City"]
    customers = _match_keys(_with_columns(sources.primary["customers"], [*columns, "PostalCode"]), "CompanyName", "PostalCode")
    legacy = sources.legacy.get("customers")
    if legacy is None:
        legacy = customers.sparkSession.createDataFrame([], "ID bigint")
    legacy = _match_keys(_with_columns(legacy, ["ID", *LEGACY_COLUMNS]).withColumn("ID", F.col("ID").cast("long")),
                         "Company", "zip_postal_code")
    warehouse.replace(CROSSWALK, legacy_customer_map(customers, legacy))
    mapped = legacy.join(warehouse.read(CROSSWALK), F.col("ID") == F.col("LegacyID")).drop("LegacyID")
    note = F.when(F.col("Notes") != "", F.struct("ID", "Notes"))
    grouped = mapped.groupBy("CustomerID", F.col("FirstLegacyID").alias("LegacyID")).agg(
        F.count("ID").alias("LegacyRows"), F.sort_array(F.collect_list(note))["Notes"].alias("Notes"),
        F.min(F.struct("ID", "Company", full_name("first_name", "last_name").alias("ContactName"), "country_region",
                       "City")).alias("_row"))
    own = grouped.where("CustomerID is null").select(
        "CustomerID", "LegacyID", F.col("_row.Company").alias("CompanyName"), "_row.ContactName",
        F.col("_row.country_region").alias("Country"), "_row.City", "LegacyRows", "Notes")
    return (customers.select(columns).join(grouped.where("CustomerID is not null").drop("LegacyID", "_row"), "CustomerID", "left")
            .select("CustomerID", F.lit(None).cast("long").alias("LegacyID"), *columns[1:],
                    F.coalesce("LegacyRows", F.lit(0)).cast("long").alias("LegacyRows"),
                    F.coalesce("Notes", F.array().cast("array<string>")).alias("Notes"))
            .unionByName(own))


def customer_rfm_scores(star: Star, folder: str) -> DataFrame:
    """Each buying customer's recency, frequency and revenue, scored 1 to 5 against all others.

    A score is 1 plus the fifth of the customers that do worse, so customers with equal values score alike.
    ``folder`` takes the figures of each customer, which all three scores read.
    """
    known = star.customers.select(F.col("CustomerKey").alias("CustomerID")).where("CustomerID is not null").distinct()
    (star.fact.join(known, "CustomerID", "left_semi").groupBy(F.col("CustomerID").alias("CustomerKey"))
     .agg(F.max("OrderDateKey").alias("_last"), F.countDistinct("OrderID").alias("TotalOrders"),
          F.sum("SalesAmount").alias("TotalSales"))
     .write.parquet(path_join(folder, "customers")))
    customers = star.fact.sparkSession.read.parquet(path_join(folder, "customers"))
    totals = customers.agg(F.count(F.lit(1)).alias("n"), F.max("_last").alias("last"))
    scored = customers
    for measure, score in [("_last", "RecencyScore"), ("TotalOrders", "FrequencyScore"), ("TotalSales", "MonetaryScore")]:
        scored = with_rows_below(scored, measure, score, path_join(folder, score))
    fifth = lambda below: (F.floor(5 * F.col(below) / totals.select("n").scalar()) + 1).cast("int").alias(below)
    days = F.date_diff(date_key_to_date(totals.select("last").scalar()), date_key_to_date("_last"))
    return scored.select("CustomerKey", days.alias("RecencyDays"), "TotalOrders", "TotalSales",
                         *map(fifth, ["RecencyScore", "FrequencyScore", "MonetaryScore"]))
