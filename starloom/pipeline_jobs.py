"""Ready-to-run load jobs over a folder of source tables: extraction, zones, warehouse, ETL, notebook.

Outputs go to a fresh folder under the session's ``spark.checkpoint.dir`` (a shared location on a
cluster) unless ``out_dir`` is given. Each job returns a small status DataFrame.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.plans import notebook, pipeline
from starloom.plans.star import STAR_FIELDS, Star, build_star, with_order_month
from starloom.session import path_join, scratch_dir
from starloom.sources.extract import extract, extract_optional, read_sources
from starloom.sources.tables import LEGACY_TABLES, PRIMARY_TABLES, FileSource
from starloom.sources.warehouse import Warehouse


def _table_stats(spark: SparkSession, tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    if not tables:
        return spark.createDataFrame([], "TableName string, RowCount bigint, ColumnCount int")
    # Hashing whole rows makes the scan read every column; an empty table counts 0.
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.xxhash64(*df.columns)).alias("RowCount")).select(
            F.lit(names[role]).alias("TableName"), "RowCount", F.lit(len(df.columns)).cast("int").alias("ColumnCount"))
        for role, df in tables.items()])


def source_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the eight primary tables, read whole with declared schemas."""
    tables = extract(spark, FileSource(source_dir, dict(PRIMARY_TABLES)))
    return _table_stats(spark, tables, PRIMARY_TABLES)


def source_optional(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the legacy tables, or no rows when any cannot be read."""
    tables = extract_optional(spark, FileSource(source_dir, dict(LEGACY_TABLES)), materialize=True)
    return _table_stats(spark, tables, LEGACY_TABLES)


def raw_zone_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_dir(spark, "raw-zone")
    return pipeline.export_raw(spark, read_sources(spark, source_dir), out_dir)


def clean_zone_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_dir(spark, "clean-zone")
    return pipeline.export_clean(spark, build_star(read_sources(spark, source_dir)), out_dir)


def dimension_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    warehouse = Warehouse(root or scratch_dir(spark, "warehouse"))
    star = build_star(read_sources(spark, source_dir))
    tables = star.tables()
    return warehouse.load_dimensions({name: tables[name] for name in
                                      ["DimDate", "DimCustomers", "DimProducts", "DimEmployees",
                                       "DimShippers", "DimSuppliers"]})


def fact_staged_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    warehouse = Warehouse(root or scratch_dir(spark, "warehouse"))
    return warehouse.load_fact(build_star(read_sources(spark, source_dir)).fact)


def fact_sales_by_month(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the fact split by order month and read it back; a filter on ``YearMonth`` skips other months' files.

    A rerun publishes a whole new version, so months that no longer occur vanish.
    """
    warehouse = Warehouse(root or scratch_dir(spark, "warehouse"))
    warehouse.replace("FactSalesByMonth", with_order_month(build_star(read_sources(spark, source_dir)).fact), "YearMonth")
    return warehouse.read("FactSalesByMonth", schemas.FACT_SALES_BY_MONTH)


def _etl(spark: SparkSession, source_dir: str, root: str | None, legacy: FileSource | None) -> tuple[DataFrame, Warehouse]:
    base = root or scratch_dir(spark, "etl")
    warehouse = Warehouse(path_join(base, "warehouse"))
    status = pipeline.run_etl(spark, FileSource(source_dir, dict(PRIMARY_TABLES)), legacy, warehouse,
                              raw_dir=path_join(base, "raw"), clean_dir=path_join(base, "clean"))
    return status, warehouse


def etl_full_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Whole load of both sources; (TableName, RowCount) per loaded star table."""
    status, _ = _etl(spark, source_dir, root, FileSource(source_dir, dict(LEGACY_TABLES)))
    return status


def warehouse_scan(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the warehouse, then open it and count each star table by name."""
    _, warehouse = _etl(spark, source_dir, root, FileSource(source_dir, dict(LEGACY_TABLES)))
    return pipeline.warehouse_counts(spark, warehouse)


def report_notebook_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the warehouse, then store every notebook report from it; (Report, RowCount) per report."""
    base = root or scratch_dir(spark, "notebook")
    _, warehouse = _etl(spark, source_dir, base, FileSource(source_dir, dict(LEGACY_TABLES)))
    return notebook.run_notebook(pipeline.open_star(warehouse), scratch_dir(spark, "reports"))


def sales_report_book(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the seven reports as tables under ``out_dir`` and return the lines printed from them."""
    folder = out_dir or scratch_dir(spark, "reports")
    star = build_star(read_sources(spark, source_dir))
    path = path_join(folder, "fact")  # built once for all reports
    star.fact.write.parquet(path)
    tables = {field: partial(getattr, star, field) for field in STAR_FIELDS}
    stored_fact = Star(star.dates_cover_fact, **tables | {"fact": spark.read.parquet(path)})
    return notebook.printed_lines(notebook.store_reports(stored_fact, folder))
