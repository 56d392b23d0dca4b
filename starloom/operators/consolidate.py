"""Keep one whole row per key across sources, the higher-priority source winning.

The rule is deterministic without relying on physical row order: rows are ranked by source
priority, then by explicit tie-break columns (ascending, nulls first), and the first row wins.
Null keys are equal to each other, so all keyless rows collapse to one.

Plan: ``row_number() == 1`` over a window partitioned by the key. Spark turns this into a
``WindowGroupLimit`` on each map partition *before* the shuffle and again after it, so a hot key
(for example, every legacy row sharing the null key) is cut to one row per map task before any
data moves. Nothing is collected per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.union import union_sources

SOURCE_RANK = "_source_rank"


def _orderable(dtype: T.DataType) -> bool:
    """Whether Spark can sort by a column of this type (maps and variants cannot be ordered)."""
    return not isinstance(dtype, (T.MapType, T.VariantType))


def consolidate_by_key(sources: list[DataFrame | None], keys: list[str],
                       tiebreak: list[str] | None = None) -> DataFrame:
    """Union ``sources`` (highest priority first) by name and keep the first row per ``keys``.

    ``tiebreak`` orders rows of the same source; by default every remaining orderable column is
    used, so the choice never depends on partitioning. Columns are never merged across rows.
    """
    frames = [df for df in sources if df is not None]
    ranked = [df.withColumn(SOURCE_RANK, F.lit(i)) for i, df in enumerate(frames)]
    union = union_sources(*ranked)
    key_set = {k.lower() for k in keys}
    if tiebreak is None:
        tiebreak = [f.name for f in union.schema.fields
                    if f.name.lower() not in key_set and f.name != SOURCE_RANK
                    and _orderable(f.dataType)]
    else:
        # Make the choice total: explicit columns first, then the rest.
        rest = [f.name for f in union.schema.fields
                if f.name.lower() not in key_set and f.name != SOURCE_RANK
                and f.name not in tiebreak and _orderable(f.dataType)]
        tiebreak = list(tiebreak) + rest
    order = [F.col(SOURCE_RANK).asc()] + [F.col(f"`{c}`").asc_nulls_first() for c in tiebreak]
    window = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return (union.withColumn("_row", F.row_number().over(window))
            .where(F.col("_row") == 1)
            .drop("_row", SOURCE_RANK))
