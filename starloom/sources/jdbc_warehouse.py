"""A warehouse in a JDBC database: dimensions replaced table by table, the fact swapped from staging.

Spark writes every table in parallel through the JDBC writer (``batchsize`` rows per insert
batch, one connection per task). The fact goes to a staging table first; publishing then runs
``DELETE`` and ``INSERT ... SELECT`` from staging in one transaction on a single connection opened
by the Spark driver, so readers of the database see the old fact or the new one. The target fact
table is created from the staging table on the first load, and columns are matched by name.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.sources.csv_zone import run_isolated

log = logging.getLogger(__name__)

STATUS_SCHEMA = "TableName string, RowCount bigint"


@dataclass
class JdbcWarehouse:
    url: str
    properties: dict = field(default_factory=dict)
    batchsize: int = 10000
    staging_suffix: str = "_staging"

    def _spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()

    def _write(self, df: DataFrame, table: str) -> int:
        obs = Observation()
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        (observed.write.format("jdbc").mode("overwrite").option("url", self.url).option("dbtable", table)
         .option("batchsize", self.batchsize).options(**self.properties).save())
        return int(obs.get["rows"])

    def replace(self, name: str, df: DataFrame) -> int:
        """Drop and recreate one table with the rows of ``df``."""
        return self._write(df, name)

    def load_dimensions(self, dims: dict[str, DataFrame], parallel: int = 4) -> DataFrame:
        tasks = {name: (lambda df=df, name=name: self.replace(name, df)) for name, df in dims.items()}
        return self._spark().createDataFrame(run_isolated(tasks, parallel), STATUS_SCHEMA)

    def _connection(self):
        jvm = self._spark().sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            if key not in ("driver",):
                props.setProperty(key, str(value))
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def load_fact(self, fact: DataFrame, name: str = "FactSales") -> DataFrame:
        """Stage the fact with Spark, then swap it into ``name`` in one transaction."""
        columns = [f.name for f in schemas.FACT_SALES.fields]
        staging = name + self.staging_suffix
        rows = self._write(fact.select(*columns), staging)
        conn = self._connection()
        try:
            meta = conn.getMetaData()
            exists = meta.getTables(None, None, name, None).next() or \
                meta.getTables(None, None, name.upper(), None).next()
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            col_list = ", ".join(columns)
            if not exists:
                stmt.executeUpdate(f"CREATE TABLE {name} AS SELECT {col_list} FROM {staging} WITH NO DATA"
                                   if "derby" in self.url else
                                   f"CREATE TABLE {name} AS SELECT {col_list} FROM {staging} WHERE 1 = 0")
            stmt.executeUpdate(f"DELETE FROM {name}")
            stmt.executeUpdate(f"INSERT INTO {name} ({col_list}) SELECT {col_list} FROM {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()
        return self._spark().createDataFrame([(name, rows)], STATUS_SCHEMA)

    def read(self, name: str, partitioning: tuple | None = None) -> DataFrame:
        """A table of the warehouse; ``partitioning`` = (column, lower, upper, parts) reads it in parallel."""
        reader = self._spark().read.format("jdbc").option("url", self.url).option("dbtable", name) \
            .options(**self.properties)
        if partitioning:
            column, lower, upper, parts = partitioning
            reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                      .option("upperBound", upper).option("numPartitions", parts))
        return reader.load()

    def open(self, names: list[str] | None = None, register: bool = True) -> dict[str, DataFrame]:
        tables = {}
        for name in names or list(schemas.STAR):
            tables[name] = self.read(name)
            if register:
                tables[name].createOrReplaceTempView(name)
        return tables
