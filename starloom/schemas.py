"""Declared schemas: the columns each source table must provide, and the star tables' exact types.

Source tables may carry more columns than listed here; those are kept and widened by name. A
listed column that is missing, or whose type cannot be cast safely, fails the read at once.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
FRACTION = T.DecimalType(5, 4)
LINE_AMOUNT = T.DecimalType(37, 8)

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
DATE = T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Columns the jobs read from each primary table (roles, not physical table names).
PRIMARY = {
    "orders": struct(("OrderID", LONG), ("CustomerID", STR), ("EmployeeID", LONG),
                     ("OrderDate", TS), ("RequiredDate", TS), ("ShippedDate", TS),
                     ("ShipVia", LONG), ("Freight", MONEY)),
    "order_lines": struct(("OrderID", LONG), ("ProductID", LONG), ("UnitPrice", MONEY),
                          ("Quantity", INT), ("Discount", FRACTION)),
    "customers": struct(("CustomerID", STR), ("CompanyName", STR), ("ContactName", STR),
                        ("City", STR), ("Country", STR)),
    "products": struct(("ProductID", LONG), ("ProductName", STR), ("SupplierID", LONG),
                       ("CategoryID", LONG), ("UnitPrice", MONEY), ("UnitsInStock", INT)),
    "categories": struct(("CategoryID", LONG), ("CategoryName", STR)),
    "employees": struct(("EmployeeID", LONG), ("LastName", STR), ("FirstName", STR),
                        ("Title", STR), ("City", STR), ("Country", STR), ("ReportsTo", LONG)),
    "shippers": struct(("ShipperID", LONG), ("CompanyName", STR)),
    "suppliers": struct(("SupplierID", LONG), ("CompanyName", STR), ("Country", STR)),
}

# Columns read from the legacy source. Its customers and products use their own key ``ID``.
LEGACY = {
    "orders": PRIMARY["orders"],
    "order_lines": struct(("OrderID", LONG), ("ProductID", LONG), ("UnitPrice", MONEY),
                          ("Quantity", INT), ("Discount", FRACTION)),
    "customers": struct(("ID", LONG)),
    "products": struct(("ID", LONG)),
}

DIM_DATE = struct(("DateKey", INT), ("Date", DATE), ("Year", INT), ("Quarter", INT),
                  ("Month", INT), ("Day", INT), ("DayName", STR), ("MonthName", STR))
DIM_CUSTOMERS = struct(("CustomerKey", STR), ("CustomerCompanyName", STR),
                       ("CustomerContactName", STR), ("CustomerCountry", STR),
                       ("CustomerCity", STR), ("CustomerNotes", STR))
DIM_PRODUCTS = struct(("ProductKey", LONG), ("ProductName", STR), ("CategoryName", STR),
                      ("StandardPrice", MONEY), ("UnitsInStock", INT))
DIM_EMPLOYEES = struct(("EmployeeKey", LONG), ("LastName", STR), ("FirstName", STR),
                       ("Title", STR), ("City", STR), ("Country", STR))
DIM_SHIPPERS = struct(("ShipperKey", LONG), ("ShipperCompanyName", STR))
DIM_SUPPLIERS = struct(("SupplierKey", LONG), ("SupplierCompanyName", STR), ("Country", STR))
FACT_SALES = struct(("OrderID", LONG), ("CustomerID", STR), ("EmployeeID", LONG),
                    ("ShipperID", LONG), ("ProductID", LONG), ("OrderDateKey", INT),
                    ("ShippedDateKey", INT), ("OrderQuantity", INT), ("SaleUnitPrice", MONEY),
                    ("Discount", FRACTION), ("SalesAmount", LINE_AMOUNT), ("Freight", MONEY))

# The fact as stored by month: ``YearMonth`` ('2023-03') names the folder of a row.
FACT_SALES_BY_MONTH = T.StructType([*FACT_SALES.fields, T.StructField("YearMonth", STR, True)])

STAR = {
    "DimDate": DIM_DATE,
    "DimCustomers": DIM_CUSTOMERS,
    "DimProducts": DIM_PRODUCTS,
    "DimEmployees": DIM_EMPLOYEES,
    "DimShippers": DIM_SHIPPERS,
    "DimSuppliers": DIM_SUPPLIERS,
    "FactSales": FACT_SALES,
}

DIMENSIONS = ["DimDate", "DimCustomers", "DimProducts", "DimEmployees", "DimShippers", "DimSuppliers"]
