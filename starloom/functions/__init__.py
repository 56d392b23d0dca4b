"""Column expressions used by the builders and reports. All are built-in Spark expressions."""

from starloom.functions.dates import (as_date, date_key, date_key_to_date, date_names, date_parts,
                                      month_index, month_labels, year_month)
from starloom.functions.measures import sales_amount

__all__ = ["as_date", "date_key", "date_key_to_date", "date_names", "date_parts", "month_index",
           "month_labels", "year_month", "sales_amount"
           ]
