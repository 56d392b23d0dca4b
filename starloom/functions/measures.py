"""Line measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sales_amount(quantity="Quantity", unit_price="UnitPrice", discount="Discount") -> Column:
    """Quantity x sale price x (1 - discount), exact and unrounded; null when any input is null.

    With an int quantity, decimal(19,4) price and decimal(5,4) discount the result is
    decimal(37,8), so sums never depend on how rows are partitioned.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount) if isinstance(discount, str) else discount
    return q * p * (F.lit(1) - d)
