"""Distinct non-null values of several columns stacked into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, cols: list[str], as_name: str = "value", transform=None) -> DataFrame:
    """One row per distinct non-null value found in any of ``cols``.

    ``transform`` maps each value first (for example to its calendar date). The columns are
    stacked with ``explode(array(...))``, so the table is read once; ``distinct`` runs as a
    partial aggregate on each map task before the shuffle.
    """
    values = [F.col(f"`{c}`") if transform is None else transform(F.col(f"`{c}`")) for c in cols]
    return (df.select(F.explode(F.array(*values)).alias(as_name))
            .where(F.col(as_name).isNotNull())
            .distinct())
