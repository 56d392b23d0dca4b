"""The warehouse: star tables stored as versioned Parquet folders, published in one step.

Layout, per table ``<root>/<Table>/``:

* ``_staging/``   the next version while it is being written (replaced by every load);
* ``v<seq>/``     complete versions; a version is visible only once it holds ``_PUBLISHED``.

A load writes ``_staging`` with one distributed job, renames it to a new version folder and then
creates the ``_PUBLISHED`` marker. Creating a file is a single atomic step on every Hadoop file
system, so readers see either the previous complete table or the new complete one, never a mix.
A failure (or a killed run) before the marker leaves the previous version current; the next load
overwrites the leftover staging. Older versions stay for readers still using them.

Readers resolve the newest published version of each table and can register the tables as
temporary views so reports query them by name.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.sources.csv_zone import run_isolated
from starloom.session import exists, list_dir, path_join, touch

log = logging.getLogger(__name__)

MARKER = "_PUBLISHED"
STAGING = "_staging"
STATUS_SCHEMA = "TableName string, RowCount bigint"


class NotLoadedError(RuntimeError):
    """A table has no published version yet."""


@dataclass
class Warehouse:
    root: str

    def _spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()

    def table_dir(self, name: str) -> str:
        return path_join(self.root, name)

    def versions(self, name: str) -> list[str]:
        spark = self._spark()
        tdir = self.table_dir(name)
        return [v for v in list_dir(spark, tdir)
                if v.startswith("v") and exists(spark, path_join(tdir, v, MARKER))]

    def current_path(self, name: str, back: int = 0) -> str:
        """Folder of the newest published version, or of the one ``back`` versions before it."""
        published = self.versions(name)
        if len(published) <= back:
            raise NotLoadedError(f"{name} has {len(published)} published versions under {self.root}")
        return path_join(self.table_dir(name), published[-1 - back])

    def is_loaded(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, schema: T.StructType | None = None, back: int = 0) -> DataFrame:
        spark = self._spark()
        schema = schema or schemas.STAR.get(name)
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(self.current_path(name, back))

    def stage(self, name: str, df: DataFrame, split_by: str | None = None) -> int:
        """Write ``df`` to the table's staging folder (replacing leftovers); returns its row count.

        ``split_by`` names a column whose values get a folder each, so that queries limited to some of
        them skip the other files. Rows are first gathered by it, a large value over several tasks.
        """
        obs = Observation()
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = (observed.hint("rebalance", split_by).write.partitionBy(split_by) if split_by else observed.write)
        writer.mode("overwrite").parquet(path_join(self.table_dir(name), STAGING))
        return int(obs.get["rows"])

    def publish(self, name: str) -> str:
        """Turn the staged folder into the newest version and make it visible in one step."""
        spark = self._spark()
        tdir = self.table_dir(name)
        last = max((int(v[1:].split("-")[0]) for v in self.versions(name)), default=0)
        version = f"v{last + 1:020d}-{uuid.uuid4().hex[:6]}"
        jvm = spark.sparkContext._jvm
        src = jvm.org.apache.hadoop.fs.Path(path_join(tdir, STAGING))
        dst = jvm.org.apache.hadoop.fs.Path(path_join(tdir, version))
        fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not move staged {name} into {version}")
        touch(spark, path_join(tdir, version, MARKER))
        return version

    def replace(self, name: str, df: DataFrame, split_by: str | None = None) -> int:
        """Stage and publish one table; returns the rows loaded."""
        rows = self.stage(name, df, split_by)
        self.publish(name)
        return rows

    def load_dimensions(self, dims: dict[str, DataFrame], parallel: int = 4) -> DataFrame:
        """Replace each dimension on its own; a failed table gets a null RowCount."""
        spark = self._spark()
        tasks = {name: (lambda df=df, name=name: self.replace(name, df)) for name, df in dims.items()}
        return spark.createDataFrame(run_isolated(tasks, parallel), STATUS_SCHEMA)

    def load_fact(self, fact: DataFrame, name: str = "FactSales") -> DataFrame:
        """Stage the new fact, then publish it in one step; on failure the old fact stays."""
        rows = self.stage(name, fact.select(*[f.name for f in schemas.FACT_SALES.fields]))
        self.publish(name)
        return self._spark().createDataFrame([(name, rows)], STATUS_SCHEMA)

    def open(self, names: list[str] | None = None, register: bool = True) -> dict[str, DataFrame]:
        """The published star tables by name, optionally registered as temporary views."""
        names = names or list(schemas.STAR)
        tables = {}
        for name in names:
            tables[name] = self.read(name)
            if register:
                tables[name].createOrReplaceTempView(name)
        return tables
