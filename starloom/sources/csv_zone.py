"""The raw and clean zones: one semicolon-separated CSV folder per table.

Dialect: ';' separator, a header line, UTF-8, '"' quotes escaped by doubling, no trimming, and
null and the empty string both written as an empty field. Decimals are written in plain notation
(Spark's CSV writer would print a zero of scale 8 as ``0E-8``), timestamps as
'yyyy-MM-dd HH:mm:ss' with a fraction only when there is one, dates as yyyy-MM-dd, booleans in
lower case. Each table is written by one distributed job; a failing table is reported and does
not stop the others. Row counts come from an observation on the write itself, not a second scan.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import path_join

log = logging.getLogger(__name__)

WRITE_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = dict(WRITE_OPTIONS, multiLine="true", mode="FAILFAST",
                    timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
                    timestampFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]")

STATUS_SCHEMA = "TableName string, RowCount bigint"


def _plain_values(df: DataFrame) -> DataFrame:
    """Decimals and timestamps as their plain text: '0.00000000', '2022-03-01 09:30:00.25'."""
    plain = (T.DecimalType, T.TimestampType, T.TimestampNTZType)
    cols = [F.col(f"`{f.name}`").cast("string").alias(f.name) if isinstance(f.dataType, plain)
            else F.col(f"`{f.name}`") for f in df.schema.fields]
    return df.select(*cols)


def write_table(df: DataFrame, path: str) -> int:
    """Overwrite one CSV table and return the number of rows written."""
    obs = Observation()
    observed = _plain_values(df).observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def run_isolated(tasks: dict[str, Callable[[], int]], parallel: int = 4) -> list[tuple[str, int | None]]:
    """Run independent table jobs, at most ``parallel`` at a time; a failure yields None for that table.

    Spark accepts jobs from several driver threads, so small tables do not wait for each other and
    the cluster stays busy while one large table is written.
    """
    def attempt(name: str, task: Callable[[], int]) -> tuple[str, int | None]:
        try:
            return name, task()
        except Exception as exc:
            log.error("%s failed: %s", name, exc)
            return name, None

    if parallel <= 1 or len(tasks) <= 1:
        return [attempt(name, task) for name, task in tasks.items()]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(attempt, name, task) for name, task in tasks.items()]
        return [f.result() for f in futures]


def write_zone(spark: SparkSession, tables: dict[str, DataFrame | None], out_dir: str,
               parallel: int = 4) -> DataFrame:
    """Write each table to ``<out_dir>/<name>``; returns (TableName, RowCount), null on failure."""
    tasks = {name: (lambda df=df, name=name: write_table(df, path_join(out_dir, name)))
             for name, df in tables.items() if df is not None}
    return spark.createDataFrame(run_isolated(tasks, parallel), STATUS_SCHEMA)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a zone table back with its declared schema; empty strings return as null."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
