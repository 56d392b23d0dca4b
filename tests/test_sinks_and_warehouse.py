"""CSV zones, the versioned warehouse, source fallback and merges."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.plans.pipeline import run_etl
from starloom.sources.csv_zone import read_table, write_zone
from starloom.sources.extract import SchemaMismatchError, extract, extract_optional
from starloom.sources.tables import LEGACY_TABLES, PRIMARY_TABLES, FileSource, MissingTableError
from starloom.sources.warehouse import NotLoadedError, Warehouse
import datetime as dt

from tests.helpers import D, ts


def test_csv_round_trip_keeps_awkward_text(spark, tmp_dir):
    # Made-up customer rows with separators, quotes, accents, a newline and outer spaces.
    rows = [("K1", 'Café "Le; Coin"', "  line one\nline two  ", "01234", D("0"), ts(2022, 3, 1, 9, 30), True),
            ("K2", "", None, "00010", D("12.5"), dt.datetime(2022, 3, 1, 9, 30, 0, 250000), None)]
    schema = ("CustomerID string, CompanyName string, Notes string, PostalCode string, Amount decimal(37,8), "
              "Seen timestamp_ntz, Active boolean")
    df = spark.createDataFrame(rows, schema)
    status = write_zone(spark, {"Customers": df}, tmp_dir).collect()
    assert [tuple(r) for r in status] == [("Customers", 2)]
    back = {r["CustomerID"]: r for r in read_table(spark, os.path.join(tmp_dir, "Customers"),
                                                   df.schema).collect()}
    assert back["K1"]["CompanyName"] == 'Café "Le; Coin"'
    assert back["K1"]["Notes"] == "  line one\nline two  "
    assert back["K1"]["PostalCode"] == "01234" and back["K1"]["Amount"] == D("0")
    assert back["K2"]["CompanyName"] is None
    assert back["K1"]["Seen"] == ts(2022, 3, 1, 9, 30) and back["K1"]["Active"] is True
    assert back["K2"]["Seen"] == dt.datetime(2022, 3, 1, 9, 30, 0, 250000)
    text = "".join(open(os.path.join(tmp_dir, "Customers", f), encoding="utf-8").read()
                   for f in os.listdir(os.path.join(tmp_dir, "Customers")) if f.endswith(".csv"))
    assert "0E-8" not in text and "0.00000000" in text and "2022-03-01 09:30:00;true" in text


def test_failed_table_does_not_stop_the_others(spark, tmp_dir):
    good = spark.createDataFrame([(1,)], "a int")
    bad = spark.createDataFrame([(1,)], "a int").select(F.raise_error(F.lit("boom")).alias("a"))
    status = {r["TableName"]: r["RowCount"] for r in write_zone(spark, {"Bad": bad, "Good": good}, tmp_dir).collect()}
    assert status == {"Bad": None, "Good": 1}


def test_fact_publish_is_all_or_nothing(spark, tmp_dir):
    wh = Warehouse(tmp_dir)
    with pytest.raises(NotLoadedError):
        wh.read("FactSales")
    fact = spark.createDataFrame([], schemas.FACT_SALES).unionByName(
        spark.range(5).select(F.col("id").alias("OrderID")), allowMissingColumns=True)
    fact = fact.select(*[F.col(f.name).cast(f.dataType) for f in schemas.FACT_SALES.fields])
    wh.load_fact(fact)
    assert wh.read("FactSales").count() == 5
    failing = fact.withColumn("OrderID", F.when(F.col("OrderID") == 3, F.raise_error(F.lit("stop")))
                              .otherwise(F.col("OrderID")).cast("long"))
    with pytest.raises(Exception):
        wh.load_fact(failing)
    assert wh.read("FactSales").count() == 5
    wh.load_fact(fact.where("OrderID < 2"))
    assert wh.read("FactSales").count() == 2


def test_missing_primary_table_fails_and_missing_legacy_falls_back(spark, sf0001, tmp_dir):
    with pytest.raises(MissingTableError):
        extract(spark, FileSource(tmp_dir, dict(PRIMARY_TABLES)))
    renamed = dict(LEGACY_TABLES, customers="no_such_table")
    assert extract_optional(spark, FileSource(sf0001, renamed)) == {}
    assert set(extract_optional(spark, FileSource(sf0001, dict(LEGACY_TABLES)))) == set(LEGACY_TABLES)


def test_incompatible_required_column_type_fails(spark, tmp_dir):
    path = os.path.join(tmp_dir, "category_master.parquet")
    spark.createDataFrame([(True, "x")], "CategoryID boolean, CategoryName string").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        extract(spark, FileSource(tmp_dir, {"categories": "category_master"}), roles=["categories"])


def test_etl_twice_equals_once(spark, sf0001, tmp_dir):
    wh = Warehouse(os.path.join(tmp_dir, "wh"))
    primary = FileSource(sf0001, dict(PRIMARY_TABLES))
    legacy = FileSource(sf0001, dict(LEGACY_TABLES))
    first = sorted(tuple(r) for r in run_etl(spark, primary, legacy, wh).collect())
    fact1 = wh.read("FactSales")
    second = sorted(tuple(r) for r in run_etl(spark, primary, legacy, wh,
                                              raw_dir=os.path.join(tmp_dir, "raw"),
                                              clean_dir=os.path.join(tmp_dir, "clean")).collect())
    assert first == second
    assert wh.read("FactSales").exceptAll(fact1).count() == 0
    assert len(wh.versions("FactSales")) == 2
    assert {d for d in os.listdir(os.path.join(tmp_dir, "clean"))} == {
        "DimDate", "DimCustomers", "DimProducts", "DimEmployees", "DimShippers", "FactSales"}


def test_loaded_tables_and_clean_zone_equal_the_star(spark, sf0001, tmp_dir):
    from pyspark.sql import types as T

    from starloom.plans.star import build_star
    from starloom.sources.extract import read_sources
    wh = Warehouse(os.path.join(tmp_dir, "wh"))
    clean = os.path.join(tmp_dir, "clean")
    run_etl(spark, FileSource(sf0001, dict(PRIMARY_TABLES)), FileSource(sf0001, dict(LEGACY_TABLES)), wh,
            clean_dir=clean)
    star = build_star(read_sources(spark, sf0001)).tables()
    from starloom.plans.pipeline import open_star
    open_star(wh)
    assert spark.sql("SELECT COUNT(*) FROM FactSales").first()[0] == star["FactSales"].count()
    assert spark.sql("SELECT COUNT(*) FROM DimCustomers WHERE CustomerKey IS NULL").first()[0] == 1
    for name, expected in star.items():
        loaded = wh.read(name)
        assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0, name
        if name == "DimSuppliers":
            assert not os.path.exists(os.path.join(clean, name))
            continue
        # Empty strings come back from CSV as null; everything else must survive exactly.
        blank_to_null = [F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name)
                         for f in schemas.STAR[name].fields]
        back = read_table(spark, os.path.join(clean, name), schemas.STAR[name])
        want = expected.select(*blank_to_null)
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0, name


def test_raw_zone_round_trip(spark, sf0001, tmp_dir):
    from pyspark.sql import types as T

    from starloom.plans.pipeline import export_raw, raw_zone_tables
    from starloom.sources.extract import read_sources
    src = read_sources(spark, sf0001)
    status = {r["TableName"]: r["RowCount"] for r in export_raw(spark, src, tmp_dir).collect()}
    tables = raw_zone_tables(src, tmp_dir)
    assert set(status) == set(tables) and all(v is not None for v in status.values())
    for name, df in tables.items():
        want = df.select(*[F.when(F.col(f"`{f.name}`") == "", None).otherwise(F.col(f"`{f.name}`")).alias(f.name)
                           if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                           for f in df.schema.fields])
        back = read_table(spark, os.path.join(tmp_dir, name), df.schema)
        assert status[name] == df.count()
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0, name


def test_failed_dimension_is_isolated(spark, tmp_dir):
    wh = Warehouse(tmp_dir)
    good = spark.createDataFrame([(1, "Fast")], "ShipperKey bigint, ShipperCompanyName string")
    bad = good.select(F.raise_error(F.lit("broken source")).cast("bigint").alias("ShipperKey"),
                      "ShipperCompanyName")
    status = {r["TableName"]: r["RowCount"] for r in wh.load_dimensions({"DimShippers": good, "DimBroken": bad}).collect()}
    assert status == {"DimShippers": 1, "DimBroken": None}
    assert wh.is_loaded("DimShippers") and not wh.is_loaded("DimBroken")


def test_no_notes_table_without_notes(spark, tmp_dir):
    from starloom.plans.pipeline import raw_zone_tables
    from tests.helpers import make_sources
    with_notes = make_sources(spark, legacy_customers=[(1, "X", "Lyon", "")], legacy_orders=[], legacy_lines=[],
                              legacy_products=[])
    assert raw_zone_tables(with_notes, tmp_dir)["Customers_Access_Notes"] is not None
    without = make_sources(spark, legacy_customers=[(1, "X", "Lyon", None)], legacy_orders=[], legacy_lines=[],
                           legacy_products=[])
    assert raw_zone_tables(without, tmp_dir)["Customers_Access_Notes"] is None


def test_a_rerun_without_notes_leaves_none(spark, tmp_dir):
    from starloom.plans.pipeline import NOTES, export_raw
    from tests.helpers import make_sources
    for note, rows in (("call Ann", 1), (None, 0)):  # made-up note
        sources = make_sources(spark, legacy_customers=[(1, "X", "Lyon", note)], legacy_orders=[], legacy_lines=[], legacy_products=[])
        status = {r.TableName: r.RowCount for r in export_raw(spark, sources, tmp_dir).collect()}
        assert status[NOTES] == rows
        assert read_table(spark, os.path.join(tmp_dir, NOTES), T.StructType.fromDDL("CustomerID bigint, Notes string")).count() == rows


def test_csv_source_is_cast_to_declared_types(spark, tmp_dir):
    path = os.path.join(tmp_dir, "category_master.csv")
    spark.createDataFrame([(1, "Drinks")], "CategoryID bigint, CategoryName string") \
        .write.option("header", "true").csv(path)
    src = FileSource(tmp_dir, {"categories": "category_master"}, fmt="csv", suffix=".csv",
                     options={"header": "true"})
    df = extract(spark, src, roles=["categories"])["categories"]
    assert df.schema["CategoryID"].dataType.simpleString() == "bigint"
    assert [tuple(r) for r in df.collect()] == [(1, "Drinks")]
