"""Generic relational operators the builders and reports are made of."""

from starloom.operators.union import union_sources, align_types
from starloom.operators.consolidate import consolidate_by_key, SOURCE_RANK
from starloom.operators.columns import conform, ensure_column, resolve_id_column
from starloom.operators.distinct_values import distinct_values
from starloom.operators.joins import lookup, attach_date_key, join_dimension
from starloom.operators.ranking import sort_report, top_n, top_n_per_group, with_rows_below

__all__ = ["union_sources", "align_types", "consolidate_by_key", "SOURCE_RANK", "conform",
           "ensure_column", "resolve_id_column", "distinct_values", "lookup", "attach_date_key",
           "join_dimension", "sort_report", "top_n", "top_n_per_group",
           "with_rows_below"]
