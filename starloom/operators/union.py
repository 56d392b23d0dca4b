"""Bag union of source tables by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def align_types(dfs: list[DataFrame]) -> list[DataFrame]:
    """Cast a column to string in every input where the inputs disagree on text versus non-text.

    Spark's union would otherwise coerce the text side to the numeric type, and a text id such as
    'QOVRA' would fail at run time. Numeric-versus-numeric clashes are left to Spark's widening.
    """
    types: dict[str, list[T.DataType]] = {}
    for df in dfs:
        for field in df.schema.fields:
            types.setdefault(field.name.lower(), []).append(field.dataType)
    clash = {name for name, seen in types.items()
             if any(_is_text(t) for t in seen) and not all(_is_text(t) for t in seen)}
    if not clash:
        return dfs
    out = []
    for df in dfs:
        cols = [F.col(f"`{f.name}`").cast("string").alias(f.name) if f.name.lower() in clash
                else F.col(f"`{f.name}`") for f in df.schema.fields]
        out.append(df.select(*cols))
    return out


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping every row (a bag union).

    Columns a table lacks are null in its rows; the result's columns are the first table's, then
    each later table's new columns in order. Names differing only by case are one column.
    """
    frames = [df for df in dfs if df is not None]
    if not frames:
        raise ValueError("union_sources needs at least one table")
    frames = align_types(frames)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
