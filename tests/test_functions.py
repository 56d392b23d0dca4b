"""Column expressions on small invented values."""

import datetime as dt

import pytest

from starloom.functions import (as_date, date_key, date_key_to_date, date_names, date_parts,
                                month_labels)


def test_date_key_parts_names_and_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 12, 31, 23, 59),)], "ts timestamp_ntz")
    parts, names = date_parts("ts"), date_names("ts")
    r = df.select(date_key("ts").alias("k"), *[v.alias(k) for k, v in parts.items()],
                  *[v.alias(k) for k, v in names.items()]).first()
    assert (r["k"], r["Year"], r["Quarter"], r["Month"], r["Day"], r["DayName"], r["MonthName"]) == \
        (20231231, 2023, 4, 12, 31, "Sunday", "December")
    back = df.select(date_key_to_date(date_key("ts")).alias("d")).first()["d"]
    assert back == dt.date(2023, 12, 31)
    labels = spark.createDataFrame([(2022, 3, "March")], "y int, m int, n string").select(
        *[v.alias(k) for k, v in month_labels("y", "m", "n").items()]).first()
    assert (labels["YearMonth"], labels["YearMonthLabel"]) == ("2022-03", "March 2022")


def test_unparseable_date_text_raises(spark):
    df = spark.createDataFrame([("not a date",)], "s string")
    with pytest.raises(Exception):
        df.select(as_date("s")).collect()
