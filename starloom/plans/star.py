"""The star schema: six dimensions around an order-line sales fact.

Dimension keys are the source ids renamed, not surrogates. Builders only compose lazy plans; a
report that needs the fact and one dimension computes just those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import as_date, date_key, date_names, date_parts, sales_amount, year_month
from starloom.operators import conform, distinct_values, ensure_column, lookup
from starloom.plans import consolidation
from starloom.sources.extract import Sources

ORDER_DATE_COLUMNS = ["OrderDate", "RequiredDate", "ShippedDate"]


def distinct_dates(orders: DataFrame) -> DataFrame:
    """Distinct calendar dates of the order, required and shipped dates (times of day dropped)."""
    return distinct_values(orders, ORDER_DATE_COLUMNS, as_name="Date", transform=as_date)


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar date occurring in the orders (no calendar fill)."""
    dates = distinct_dates(orders)
    parts = date_parts("Date")
    names = date_names("Date")
    return dates.select(date_key("Date").alias("DateKey"), F.col("Date"),
                        parts["Year"].alias("Year"), parts["Quarter"].alias("Quarter"),
                        parts["Month"].alias("Month"), parts["Day"].alias("Day"),
                        names["DayName"].alias("DayName"), names["MonthName"].alias("MonthName"))


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension from consolidated customers; Notes becomes CustomerNotes (null if absent)."""
    with_notes = ensure_column(customers, "Notes", "string")
    return conform(with_notes, {"CustomerID": "CustomerKey", "CompanyName": "CustomerCompanyName",
                                "ContactName": "CustomerContactName", "Country": "CustomerCountry",
                                "City": "CustomerCity", "Notes": "CustomerNotes"},
                   schemas.DIM_CUSTOMERS)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: consolidated products with their category name (null when unknown)."""
    named = lookup(products, categories.select("CategoryID", "CategoryName"), "CategoryID",
                   null_safe=False)
    return conform(named, {"ProductID": "ProductKey", "UnitPrice": "StandardPrice"},
                   schemas.DIM_PRODUCTS)


def dim_employees(employees: DataFrame) -> DataFrame:
    """Employee dimension from the primary employee table."""
    return conform(employees, {"EmployeeID": "EmployeeKey"}, schemas.DIM_EMPLOYEES)


def dim_shippers(shippers: DataFrame) -> DataFrame:
    """Shipper dimension from the primary shipper table."""
    return conform(shippers, {"ShipperID": "ShipperKey", "CompanyName": "ShipperCompanyName"},
                   schemas.DIM_SHIPPERS)


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """Supplier dimension (loaded, but no fact column refers to it)."""
    return conform(suppliers, {"SupplierID": "SupplierKey", "CompanyName": "SupplierCompanyName"},
                   schemas.DIM_SUPPLIERS)


def fact_sales(lines: DataFrame, orders: DataFrame, header_columns: tuple[str, ...] = ()) -> DataFrame:
    """The order-line fact: each line paired with every header row of its order.

    A line without a header keeps null header columns, headers without lines give nothing, and
    repeated headers multiply their lines. The date keys are computed from the header dates with
    the same expression that builds DimDate's keys, which equals looking them up in a DimDate built
    from these headers, without a join. The one join is a shuffle (or, when adaptive execution
    measures a small side, broadcast) equi-join on OrderID with null-safe equality. ``header_columns``
    names further columns of ``orders`` to keep.
    """
    headers = orders.select(F.col("OrderID").alias("_h_order"), "CustomerID", "EmployeeID",
                            "ShipVia", "Freight", "OrderDate", "ShippedDate", *header_columns)
    joined = lines.join(headers, lines["OrderID"].eqNullSafe(headers["_h_order"]), "left")
    return joined.select(
        F.col("OrderID").cast("long").alias("OrderID"),
        F.col("CustomerID").cast("string").alias("CustomerID"),
        F.col("EmployeeID").cast("long").alias("EmployeeID"),
        F.col("ShipVia").cast("long").alias("ShipperID"),
        F.col("ProductID").cast("long").alias("ProductID"),
        date_key("OrderDate").alias("OrderDateKey"),
        date_key("ShippedDate").alias("ShippedDateKey"),
        F.col("Quantity").cast("int").alias("OrderQuantity"),
        F.col("UnitPrice").cast(schemas.MONEY).alias("SaleUnitPrice"),
        F.col("Discount").cast(schemas.FRACTION).alias("Discount"),
        sales_amount("Quantity", "UnitPrice", "Discount").cast(schemas.LINE_AMOUNT).alias("SalesAmount"),
        F.col("Freight").cast(schemas.MONEY).alias("Freight"), *header_columns,
    )


def with_order_month(fact: DataFrame) -> DataFrame:
    """The fact with ``YearMonth`` ('2023-03') of its order date; null for a line without a header."""
    key = F.col("OrderDateKey")
    return fact.withColumn("YearMonth", year_month((key / 10000).cast("int"), (key / 100).cast("int") % 100))


STAR_FIELDS = {"date": "DimDate", "customers": "DimCustomers", "products": "DimProducts",
               "employees": "DimEmployees", "shippers": "DimShippers", "suppliers": "DimSuppliers",
               "fact": "FactSales"}


class Star:
    """The star tables as DataFrames, each built on first use.

    A table is given either as a DataFrame or as a function that builds it; a report that needs
    only the fact and DimDate never builds the other plans.
    """

    def __init__(self, dates_cover_fact: bool = False, **tables):
        unknown = set(tables) - set(STAR_FIELDS)
        if unknown:
            raise TypeError(f"unknown star tables: {sorted(unknown)}")
        self._given = tables
        self._built: dict[str, DataFrame] = {}
        # True when DimDate was built from the very headers the fact was built from, so every
        # non-null OrderDateKey of the fact has exactly one DimDate row.
        self.dates_cover_fact = dates_cover_fact

    def __getattr__(self, field: str) -> DataFrame:
        if field.startswith("_") or field not in STAR_FIELDS:
            raise AttributeError(field)
        if field not in self._built:
            value = self._given[field]
            self._built[field] = value() if callable(value) else value
        return self._built[field]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, field) for field, name in STAR_FIELDS.items()}

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Star":
        return cls(**{field: tables[name] for field, name in STAR_FIELDS.items()})


def build_star(sources: Sources) -> Star:
    """All star tables from the extracted sources; plans are built when first used.

    Customers and products come out of a shuffle of their own (``rebalance``), so adaptive execution knows their size
    before a report joins them to the fact. It broadcasts a small one, and the fact isn't dealt out by product, which
    would put a popular product's lines into one task. With a large one it can split such a product.
    """
    memo: dict[str, DataFrame] = {}

    def orders() -> DataFrame:
        if "orders" not in memo:
            memo["orders"] = consolidation.union_orders(sources)
        return memo["orders"]

    return Star(
        dates_cover_fact=True,
        date=lambda: dim_date(orders()),
        customers=lambda: dim_customers(consolidation.consolidate_customers(sources)).hint("rebalance"),
        products=lambda: dim_products(consolidation.consolidate_products(sources),
                                      sources.primary["categories"]).hint("rebalance"),
        employees=lambda: dim_employees(sources.primary["employees"]),
        shippers=lambda: dim_shippers(sources.primary["shippers"]),
        suppliers=lambda: dim_suppliers(consolidation.consolidate_suppliers(sources)),
        fact=lambda: fact_sales(consolidation.consolidate_order_lines(sources), orders()),
    )
