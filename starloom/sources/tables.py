"""Where source tables live: files (Parquet, CSV, ORC) under a folder, or a JDBC database.

Tables are addressed by role (``orders``, ``order_lines``, ...); each source maps roles to its
physical table names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starloom.session import exists, path_join

# Physical table names of the primary order database, by role.
PRIMARY_TABLES = {
    "orders": "order_header",
    "order_lines": "order_detail",
    "customers": "customer_master",
    "products": "product_master",
    "categories": "category_master",
    "employees": "employee_master",
    "shippers": "shipper_master",
    "suppliers": "supplier_master",
}

# Physical table names of the legacy desktop database, by role. It has no categories,
# employees, shippers or suppliers of its own.
LEGACY_TABLES = {
    "orders": "legacy_order_header",
    "order_lines": "legacy_order_detail",
    "customers": "legacy_customer",
    "products": "legacy_product",
}


class MissingTableError(RuntimeError):
    """A source table could not be found or read."""


class TableSource:
    """A database-like source of named tables."""

    tables: dict[str, str]

    def read(self, spark: SparkSession, role: str) -> DataFrame:
        raise NotImplementedError

    def describe(self, role: str) -> str:
        return self.tables.get(role, role)


@dataclass
class FileSource(TableSource):
    """Tables stored as ``<root>/<name><suffix>`` in a Spark file format.

    Reading resolves the file's schema from its metadata only; the data is scanned lazily, so
    filters and column pruning still reach the files.
    """

    root: str
    tables: dict[str, str] = field(default_factory=lambda: dict(PRIMARY_TABLES))
    fmt: str = "parquet"
    suffix: str = ".parquet"
    options: dict = field(default_factory=dict)

    def path(self, role: str) -> str:
        name = self.tables[role]
        return path_join(self.root, name + self.suffix)

    def read(self, spark: SparkSession, role: str) -> DataFrame:
        if role not in self.tables:
            raise MissingTableError(f"no table for role {role!r} in {self.root}")
        path = self.path(role)
        if not exists(spark, path):
            raise MissingTableError(f"table {self.tables[role]!r} not found at {path}")
        try:
            return spark.read.format(self.fmt).options(**self.options).load(path)
        except Exception as exc:  # analysis errors, unreadable files
            raise MissingTableError(f"table {self.tables[role]!r} unreadable: {exc}") from exc


@dataclass
class JdbcSource(TableSource):
    """Tables of a JDBC database, read in parallel when partition bounds are given.

    ``partitioning`` maps a role to ``(column, lower, upper, num_partitions)``; without it a table
    is read by one task, which is only suitable for small dimension tables.
    """

    url: str
    tables: dict[str, str] = field(default_factory=lambda: dict(PRIMARY_TABLES))
    properties: dict = field(default_factory=dict)
    partitioning: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, role: str) -> DataFrame:
        if role not in self.tables:
            raise MissingTableError(f"no table for role {role!r} at {self.url}")
        name = self.tables[role]
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", name)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        if role in self.partitioning:
            column, lower, upper, parts = self.partitioning[role]
            reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                      .option("upperBound", upper).option("numPartitions", parts))
        try:
            df = reader.load()
            df.schema  # resolve now so a missing table fails here
            return df
        except Exception as exc:
            raise MissingTableError(f"table {name!r} unreadable: {exc}") from exc
