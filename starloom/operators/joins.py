"""Joins of the ETL and of the reports.

Two null behaviours coexist on purpose: lookups while building the star match a null key to a
null key (null-safe equality), while report joins to a dimension use plain equality, so null or
unmatched keys drop out. The join algorithm is left to Spark: a side is broadcast only when its
size statistic (for stored tables, their file size) is under ``spark.sql.autoBroadcastJoinThreshold``
or its measured shuffle output is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
otherwise the join shuffles, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(left: DataFrame, right: DataFrame, key: str, columns: list[str] | None = None,
           null_safe: bool = True) -> DataFrame:
    """Left join ``right`` onto ``left`` by ``key``, by default with null-safe equality.

    Rows of ``left`` without a match keep nulls; repeated keys on the right multiply rows.
    ``columns`` limits what is taken from ``right`` (the key is always dropped from it).
    Null-safe equality still plans as an equi-join (Spark joins on the coalesced key plus an
    is-null flag), so it shuffles or broadcasts like any other key.
    """
    right_cols = [c for c in (columns or right.columns) if c != key]
    r = right.select(F.col(f"`{key}`").alias("_lookup_key"), *[F.col(f"`{c}`") for c in right_cols])
    cond = (left[f"`{key}`"].eqNullSafe(r["_lookup_key"]) if null_safe
            else left[f"`{key}`"] == r["_lookup_key"])
    joined = left.join(r, cond, "left")
    return joined.drop("_lookup_key")


def attach_date_key(df: DataFrame, dim_date: DataFrame, date_col: str, as_name: str) -> DataFrame:
    """Look up the DateKey of ``date_col``'s calendar date in ``dim_date``; null date, null key."""
    dates = dim_date.select(F.col("Date").alias("_dd_date"), F.col("DateKey").alias(as_name))
    joined = df.join(dates, F.to_date(df[f"`{date_col}`"]) == dates["_dd_date"], "left")
    return joined.drop("_dd_date")


def join_dimension(fact: DataFrame, dim: DataFrame, fk: str, pk: str) -> DataFrame:
    """Inner join of fact rows to a dimension; null and unmatched keys drop out."""
    return fact.join(dim, fact[f"`{fk}`"] == dim[f"`{pk}`"], "inner")
