"""Shared test helpers: building small source sets from invented rows, comparing row bags.

Every customer, product, employee and order in the tests is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import types as T

from starloom.sources.extract import Sources

D = decimal.Decimal

ORDERS = ("OrderID bigint, CustomerID string, EmployeeID bigint, OrderDate timestamp_ntz, "
          "RequiredDate timestamp_ntz, ShippedDate timestamp_ntz, ShipVia bigint, Freight decimal(19,4)")
LINES = "OrderID bigint, ProductID bigint, UnitPrice decimal(19,4), Quantity int, Discount decimal(5,4)"
CUSTOMERS = "CustomerID string, CompanyName string, ContactName string, City string, Country string"
PRODUCTS = ("ProductID bigint, ProductName string, SupplierID bigint, CategoryID bigint, "
            "UnitPrice decimal(19,4), UnitsInStock int")
CATEGORIES = "CategoryID bigint, CategoryName string"
EMPLOYEES = ("EmployeeID bigint, LastName string, FirstName string, Title string, City string, "
             "Country string, ReportsTo bigint")
SHIPPERS = "ShipperID bigint, CompanyName string"
SUPPLIERS = "SupplierID bigint, CompanyName string, Country string"
LEGACY_CUSTOMERS = "ID bigint, Company string, City string, Notes string"
LEGACY_PRODUCTS = "ID bigint, product_name string, Discontinued boolean"


def ts(y, m, d, h=0, mi=0):
    return dt.datetime(y, m, d, h, mi)


def make_sources(spark, orders=(), lines=(), customers=(), products=(), categories=(), employees=(),
                 shippers=(), suppliers=(), legacy_orders=None, legacy_lines=None,
                 legacy_customers=None, legacy_products=None) -> Sources:
    primary = {
        "orders": spark.createDataFrame(list(orders), ORDERS),
        "order_lines": spark.createDataFrame(list(lines), LINES),
        "customers": spark.createDataFrame(list(customers), CUSTOMERS),
        "products": spark.createDataFrame(list(products), PRODUCTS),
        "categories": spark.createDataFrame(list(categories), CATEGORIES),
        "employees": spark.createDataFrame(list(employees), EMPLOYEES),
        "shippers": spark.createDataFrame(list(shippers), SHIPPERS),
        "suppliers": spark.createDataFrame(list(suppliers), SUPPLIERS),
    }
    legacy = {}
    if legacy_orders is not None:
        legacy["orders"] = spark.createDataFrame(list(legacy_orders), ORDERS)
    if legacy_lines is not None:
        legacy["order_lines"] = spark.createDataFrame(list(legacy_lines), LINES)
    if legacy_customers is not None:
        legacy["customers"] = spark.createDataFrame(list(legacy_customers), LEGACY_CUSTOMERS)
    if legacy_products is not None:
        legacy["products"] = spark.createDataFrame(list(legacy_products), LEGACY_PRODUCTS)
    return Sources(primary, legacy)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, float(v))
    if isinstance(v, (int, float, D)):
        f = float(v)
        return (1, round(f, 6) if math.isfinite(f) else f)
    if isinstance(v, (dt.date, dt.datetime)):
        return (2, v.isoformat())
    return (3, str(v))


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (order-insensitive, numeric-type-insensitive)."""
    return sorted(tuple(_norm(x) for x in tuple(r)) for r in rows)


def close_bags(a, b, rel=1e-9) -> bool:
    """Bags equal, with a relative tolerance on numbers."""
    a, b = bag(a), bag(b)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka != kb:
                return False
            if ka == 1:
                if not math.isclose(va, vb, rel_tol=rel, abs_tol=1e-6):
                    return False
            elif va != vb:
                return False
    return True


def schema_of(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


__all__ = ["D", "ts", "make_sources", "bag", "close_bags", "schema_of", "T"]
