"""The whole load: sources -> raw zone -> star -> clean zone -> warehouse, fact last.

Steps:

1. extract the primary source (required; a missing table fails at once) and the legacy source
   (all or nothing; an unreadable table switches the run to the primary source alone, logged);
2. consolidate; the consolidated order lines and headers feed both the raw zone and the fact,
   so they are persisted for the run instead of being computed twice;
3. concurrently: write the raw zone (one CSV folder per consolidated table), replace each of the
   six dimensions, and stage the fact in the warehouse; every table's failure is isolated, except
   that a failed fact stops the run before anything is published;
4. write the clean zone from the loaded dimensions and the staged fact;
5. publish the fact in one step.

Every write replaces its target, so rerunning after a stop at any point ends in the same state as
one clean run; the fact becomes visible only once complete.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.plans import consolidation
from starloom.plans.star import Star, dim_customers, dim_date, dim_employees, dim_products, \
    dim_shippers, dim_suppliers, fact_sales
from starloom.session import exists, path_join
from starloom.sources.csv_zone import run_isolated, write_table, write_zone
from starloom.sources.extract import Sources, extract, extract_optional
from starloom.sources.tables import TableSource
from starloom.sources.warehouse import STAGING, Warehouse

log = logging.getLogger(__name__)

NOTES = "Customers_Access_Notes"
CLEAN_TABLES = ["DimDate", "DimCustomers", "DimProducts", "DimEmployees", "DimShippers", "FactSales"]


def consolidated_tables(sources: Sources) -> dict[str, DataFrame]:
    """The consolidated entities, each planned once."""
    return {
        "orders": consolidation.union_orders(sources),
        "order_lines": consolidation.consolidate_order_lines(sources),
        "customers": consolidation.consolidate_customers(sources),
        "products": consolidation.consolidate_products(sources),
        "suppliers": consolidation.consolidate_suppliers(sources),
    }


def raw_zone_tables(sources: Sources, out_dir: str, consolidated: dict[str, DataFrame] | None = None) -> dict[str, DataFrame | None]:
    """The consolidated source tables under their raw-zone names, plus the legacy notes for ``out_dir``."""
    p = sources.primary
    c = consolidated or consolidated_tables(sources)
    return {
        "Orders": c["orders"],
        "OrderDetails": c["order_lines"],
        "Customers_SQL": c["customers"],
        "Products": c["products"],
        "Suppliers": c["suppliers"],
        "Categories": p["categories"],
        "Employees": p["employees"],
        "Shippers": p["shippers"],
        NOTES: _notes(sources, path_join(out_dir, NOTES)),
    }


def _notes(sources: Sources, path: str) -> DataFrame | None:
    """The legacy notes; without any there is no table, but one that an earlier run left is emptied."""
    notes = consolidation.customer_notes(sources.legacy.get("customers"))
    if notes is not None and not notes.isEmpty():  # a one-row probe, not a count
        return notes
    spark = sources.primary["customers"].sparkSession
    return spark.createDataFrame([], "CustomerID bigint, Notes string") if exists(spark, path) else None


def export_raw(spark: SparkSession, sources: Sources, out_dir: str) -> DataFrame:
    return write_zone(spark, raw_zone_tables(sources, out_dir), out_dir)


def export_clean(spark: SparkSession, star: Star, out_dir: str) -> DataFrame:
    """Write the star except DimSuppliers, columns in declared order."""
    tables = star.tables()
    return write_zone(spark, {name: tables[name].select(*[f.name for f in schemas.STAR[name].fields])
                              for name in CLEAN_TABLES}, out_dir)


def star_dimensions(sources: Sources, consolidated: dict[str, DataFrame]) -> dict[str, DataFrame]:
    c = consolidated
    return {
        "DimDate": dim_date(c["orders"]),
        "DimCustomers": dim_customers(c["customers"]),
        "DimProducts": dim_products(c["products"], sources.primary["categories"]),
        "DimEmployees": dim_employees(sources.primary["employees"]),
        "DimShippers": dim_shippers(sources.primary["shippers"]),
        "DimSuppliers": dim_suppliers(c["suppliers"]),
    }


def extract_sources(spark: SparkSession, primary: TableSource, legacy: TableSource | None) -> Sources:
    tables = extract(spark, primary)
    others = extract_optional(spark, legacy, materialize=True) if legacy is not None else {}
    if legacy is not None and not others:
        log.warning("legacy source unreadable: loading from the primary source alone")
    return Sources(tables, others)


def run_etl(spark: SparkSession, primary: TableSource, legacy: TableSource | None,
            warehouse: Warehouse, raw_dir: str | None = None, clean_dir: str | None = None,
            parallel: int = 4) -> DataFrame:
    """Run the whole load; returns (TableName, RowCount) of each loaded star table.

    The consolidated tables are persisted for the run, so each is computed once even though the
    raw zone, the dimensions and the fact all read them; a lost executor recomputes only its
    partitions. The headers and lines are materialised first; the raw zone, the six dimensions
    and the fact staging then run as concurrent Spark jobs. The fact is published last, after the clean zone is written from
    the loaded dimensions and the staged fact.
    """
    sources = extract_sources(spark, primary, legacy)
    consolidated = {name: df.persist(StorageLevel.MEMORY_AND_DISK)
                    for name, df in consolidated_tables(sources).items()}
    try:
        consolidated["orders"].count()
        consolidated["order_lines"].count()
        dims = star_dimensions(sources, consolidated)
        tasks = {f"raw:{name}": (lambda df=df, name=name: write_table(df, path_join(raw_dir, name)))
                 for name, df in (raw_zone_tables(sources, raw_dir, consolidated).items() if raw_dir else [])
                 if df is not None}
        tasks.update({f"dim:{name}": (lambda df=df, name=name: warehouse.replace(name, df))
                      for name, df in dims.items()})
        tasks["fact"] = lambda: warehouse.stage(
            "FactSales", fact_sales(consolidated["order_lines"], consolidated["orders"]))
        results = dict(run_isolated(tasks, parallel))
    finally:
        for df in consolidated.values():
            df.unpersist()
    fact_rows = results.pop("fact")
    if fact_rows is None:
        raise RuntimeError("staging the fact failed; the published FactSales is unchanged")
    if clean_dir:
        staged = spark.read.schema(schemas.FACT_SALES).parquet(
            path_join(warehouse.table_dir("FactSales"), STAGING))
        tables = {name: warehouse.read(name) for name in CLEAN_TABLES
                  if results.get(f"dim:{name}") is not None}
        tables["FactSales"] = staged
        write_zone(spark, tables, clean_dir, parallel)
    warehouse.publish("FactSales")
    rows = [(name, results.get(f"dim:{name}")) for name in dims] + [("FactSales", fact_rows)]
    return spark.createDataFrame(rows, "TableName string, RowCount bigint")


def open_star(warehouse: Warehouse, register: bool = True) -> Star:
    """The loaded star, readable by name (temporary views) and as DataFrames."""
    return Star.from_tables(warehouse.open(register=register))


def warehouse_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """(TableName, RowCount) of every published star table, counted in one stacked aggregate."""
    tables = warehouse.open(register=True)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("RowCount")).select(F.lit(name).alias("TableName"), "RowCount")
        for name, df in tables.items()])
