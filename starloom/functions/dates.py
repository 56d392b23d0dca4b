"""Calendar expressions: date coercion, the integer yyyyMMdd key, parts, English names, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(c) -> Column:
    """Calendar date of a date, timestamp or ISO string; the time of day is dropped.

    Under ANSI mode a string that is not a date raises instead of silently becoming null.
    """
    return F.to_date(_col(c))


def date_key(c) -> Column:
    """The integer key year*10000 + month*100 + day of the calendar date; null for a null date."""
    d = as_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_to_date(key) -> Column:
    """Inverse of ``date_key``."""
    k = _col(key)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def date_parts(c) -> dict[str, Column]:
    """Year, Quarter (1-4), Month (1-12) and Day (day of month) as integer columns."""
    d = as_date(c)
    return {"Year": F.year(d).cast("int"), "Quarter": F.quarter(d).cast("int"),
            "Month": F.month(d).cast("int"), "Day": F.dayofmonth(d).cast("int")}


def date_names(c) -> dict[str, Column]:
    """Full English weekday and month names ('Monday', 'January').

    ``date_format`` with 'EEEE' and 'MMMM' gives the full names; ``dayname``/``monthname``
    abbreviate.
    """
    d = as_date(c)
    return {"DayName": F.date_format(d, "EEEE"), "MonthName": F.date_format(d, "MMMM")}


def year_month(year, month) -> Column:
    """'YYYY-MM' with a two-digit month."""
    return F.concat(_col(year).cast("string"), F.lit("-"), F.lpad(_col(month).cast("string"), 2, "0"))


def month_labels(year, month, month_name) -> dict[str, Column]:
    """YearMonth ('2022-03') and YearMonthLabel ('March 2022')."""
    return {"YearMonth": year_month(year, month),
            "YearMonthLabel": F.concat(_col(month_name), F.lit(" "), _col(year).cast("string"))}


def month_index(year, month) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return (_col(year) * 12 + _col(month) - 1).cast("int")
