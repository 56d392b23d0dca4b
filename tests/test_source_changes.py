"""Jobs see data as it is now: new files, changed cells, damaged and empty tables. All rows are made up."""

import glob
import os

from starloom.pipeline_jobs import _table_stats
from starloom.sources.extract import extract_optional
from starloom.sources.tables import LEGACY_TABLES, FileSource


def test_a_file_added_inside_a_partition_is_read(spark, tmp_dir):
    source = FileSource(tmp_dir, {"order_lines": "lines"})
    rows = spark.range(10).selectExpr("id as OrderID", "1 as part")
    rows.write.partitionBy("part").parquet(f"{tmp_dir}/lines.parquet")
    assert source.read(spark, "order_lines").count() == 10
    rows.drop("part").write.mode("append").parquet(f"{tmp_dir}/lines.parquet/part=1")
    assert source.read(spark, "order_lines").count() == 20


def test_damaged_pages_in_one_legacy_table_leave_out_the_legacy_source(spark, sf0001, tmp_dir):
    for name in LEGACY_TABLES.values():
        spark.read.parquet(f"{sf0001}/{name}.parquet").coalesce(1).write.parquet(f"{tmp_dir}/{name}.parquet")
    source = FileSource(tmp_dir, dict(LEGACY_TABLES))
    assert set(extract_optional(spark, source, materialize=True)) == set(LEGACY_TABLES)
    path, = glob.glob(f"{tmp_dir}/legacy_order_header.parquet/part-*.parquet")
    with open(path, "r+b") as file:  # data pages come before the footer, which stays readable
        file.seek(8)
        file.write(b"\xff" * (os.path.getsize(path) // 2))
    for crc in glob.glob(f"{tmp_dir}/legacy_order_header.parquet/.part-*.crc"):
        with open(crc, "wb") as file:
            file.write(b"crc\0\0\0\x02\0")
    assert extract_optional(spark, source, materialize=True) == {}


def test_an_empty_table_counts_zero(spark):
    empty = spark.createDataFrame([], "ShipperID bigint, CompanyName string")
    assert _table_stats(spark, {"shippers": empty}, {"shippers": "shipper_master"}).collect() == [("shipper_master", 0, 2)]
