"""Column conformance: rename-and-select, optional columns, id column resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, renames: dict[str, str], columns: list[str] | T.StructType) -> DataFrame:
    """Rename columns (absent ones are skipped), then select a fixed, ordered list.

    With a ``StructType`` each selected column is also cast to its declared type. Selecting a
    column that does not exist is an error.
    """
    present = {c.lower(): c for c in df.columns}
    applicable = {present[old.lower()]: new for old, new in renames.items() if old.lower() in present}
    renamed = df.withColumnsRenamed(applicable) if applicable else df
    if isinstance(columns, T.StructType):
        have = {f.name.lower(): f.dataType for f in renamed.schema.fields}
        return renamed.select(*[F.col(f"`{f.name}`") if have.get(f.name.lower()) == f.dataType
                                else F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                                for f in columns.fields])
    return renamed.select(*[F.col(f"`{c}`") for c in columns])


def ensure_column(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Add ``name`` as a typed all-null column when the table lacks it."""
    if name.lower() in {c.lower() for c in df.columns}:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def resolve_id_column(df: DataFrame, candidates: list[str], as_name: str) -> DataFrame | None:
    """Rename the first present candidate (exact spelling) to ``as_name``; None when none exists."""
    for cand in candidates:
        if cand in df.columns:
            return df if cand == as_name else df.withColumnRenamed(cand, as_name)
    return None
