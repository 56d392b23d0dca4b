"""Consolidation of the two sources into one table per entity.

Priority is explicit: primary rows beat legacy rows for the same key. Orders are stacked and never
deduplicated, so an order held in both sources keeps both header rows. Deduplication of lines,
customers and products runs only when the legacy source is present; with the primary source alone
its tables pass through unchanged, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import consolidate_by_key, resolve_id_column, union_sources
from starloom.sources.extract import Sources

LINE_COLUMNS = ["OrderID", "ProductID", "UnitPrice", "Quantity", "Discount"]


def union_orders(sources: Sources) -> DataFrame:
    """All order headers of both sources as a bag, matched by column name."""
    return union_sources(sources.primary["orders"], sources.legacy.get("orders"))


def consolidate_order_lines(sources: Sources) -> DataFrame:
    """One line per (OrderID, ProductID), the primary line winning; losing lines are dropped.

    Within a source the line with the smallest UnitPrice, then Quantity, then Discount (nulls
    first) is kept; the output is those five columns, so rows tying on all of them are
    interchangeable and the result is independent of row order. Only the five columns travel
    through the shuffle.
    """
    primary = sources.primary["order_lines"].select(*LINE_COLUMNS)
    legacy = sources.legacy.get("order_lines")
    if legacy is None:
        return primary
    return consolidate_by_key([primary, legacy.select(*LINE_COLUMNS)], ["OrderID", "ProductID"],
                              tiebreak=["UnitPrice", "Quantity", "Discount"])


def consolidate_entity(sources: Sources, role: str, key: str, legacy_tiebreak: list[str]) -> DataFrame:
    """Widened union of an entity's tables, one whole row per ``key``, primary first."""
    primary = sources.primary[role]
    legacy = sources.legacy.get(role)
    if legacy is None:
        return primary
    return consolidate_by_key([primary, legacy], [key], tiebreak=legacy_tiebreak)


def consolidate_customers(sources: Sources) -> DataFrame:
    """Customers of both sources, one row per CustomerID.

    Legacy customers have no CustomerID, so they share the null key and only the one with the
    smallest ``ID`` survives, as a keyless row; aligning the legacy names first (with
    ``conform``) is the caller's choice.
    """
    return consolidate_entity(sources, "customers", "CustomerID", ["ID"])


def consolidate_products(sources: Sources) -> DataFrame:
    """Products of both sources, one row per ProductID (legacy rows share the null key)."""
    return consolidate_entity(sources, "products", "ProductID", ["ID"])


def consolidate_suppliers(sources: Sources) -> DataFrame:
    """Suppliers: the primary table, merged with a legacy supplier table if the source has one."""
    return consolidate_entity(sources, "suppliers", "SupplierID", ["ID"])


def customer_notes(legacy_customers: DataFrame | None) -> DataFrame | None:
    """Legacy customer notes before deduplication: (CustomerID = the legacy id, Notes).

    Rows with a null note are left out; empty strings and long texts are kept untouched. Without
    an id column the notes come alone; without a Notes column there is nothing (None).
    """
    if legacy_customers is None or "Notes" not in legacy_customers.columns:
        return None
    with_id = resolve_id_column(legacy_customers, ["CustomerID", "Customer Id", "ID", "Id"], "CustomerID")
    cols = ["CustomerID", "Notes"] if with_id is not None else ["Notes"]
    base = with_id if with_id is not None else legacy_customers
    return base.select(*[F.col(f"`{c}`") for c in cols]).where(F.col("Notes").isNotNull())


def consolidation_audit(sources: Sources) -> DataFrame:
    """Per consolidated table: input rows of each source, rows kept and duplicates removed.

    Each table is counted by a single aggregate over its inputs and its output; the counts are
    stacked into one small table.
    """
    pairs = [
        ("Orders", "orders", union_orders(sources)),
        ("OrderDetails", "order_lines", consolidate_order_lines(sources)),
        ("Customers", "customers", consolidate_customers(sources)),
        ("Products", "products", consolidate_products(sources)),
    ]
    parts = []
    for name, role, merged in pairs:
        primary = sources.primary[role].select(F.lit(0).alias("_part"))
        legacy = sources.legacy.get(role)
        parts.append(primary.withColumn("_t", F.lit(name)))
        # A table that is empty in both sources still gets its row.
        parts.append(primary.sparkSession.range(1).select(F.lit(-1).alias("_part"), F.lit(name).alias("_t")))
        if legacy is not None:
            parts.append(legacy.select(F.lit(1).alias("_part")).withColumn("_t", F.lit(name)))
        parts.append(merged.select(F.lit(2).alias("_part")).withColumn("_t", F.lit(name)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy(F.col("_t").alias("TableName")).agg(
        F.count_if(F.col("_part") == 0).cast("long").alias("PrimaryRows"),
        F.count_if(F.col("_part") == 1).cast("long").alias("SecondaryRows"),
        F.count_if(F.col("_part") == 2).cast("long").alias("RowsKept"))
    return counts.withColumn(
        "DuplicatesRemoved",
        (F.col("PrimaryRows") + F.col("SecondaryRows") - F.col("RowsKept")).cast("long"))
