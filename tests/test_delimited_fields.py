"""Fields of delimited lines: which texts are taken, and with which value."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.session import conf_set
from daymart.sources.delimited import parse_lines

PAYMENTS = (
    T.StructType().add("price", T.DecimalType(18, 2)).add("paid_at", T.TimestampType()).add("dt", T.StringType())
)
GOOD = ("10.00", "2023-11-01 10:00:00.123456", "20231101")


def parse(spark, price, paid_at, day):
    lines = spark.createDataFrame([("\t".join([price, paid_at, day]),)], "value string")
    return parse_lines(lines, PAYMENTS).withColumn("paid_at", F.unix_micros("paid_at")).first()


@pytest.mark.parametrize(
    "text, value",
    [("10.00", "10"), ("7", "7"), (" 5.5 ", "5.5"), ("1e3", "1000"), ("-0.01", "-0.01"), ("10.005", None),
     ("9999999999999999.99", "9999999999999999.99"), ("99999999999999999", None), ("cheap", None), ("", None)],
)
def test_prices_are_taken_only_if_nothing_is_rounded(spark, text, value):
    row = parse(spark, text, *GOOD[1:])
    assert row.price == (None if value is None else Decimal(value))
    assert row._reason == ("bad price" if value is None else None)


@pytest.mark.parametrize(
    "text, valid",
    [("2023-03-12 02:30:00.000001", True), ("2024-02-29 23:59:59.999999", True), ("2023-02-29 10:00:00.000000", False),
     ("2023-11-01 24:00:00.000000", False), ("2023-11-01T10:00:00.000000", False), ("2023-11-01 10:00:00", False),
     (" 2023-11-01 10:00:00.00000", False), ("2023-11-01 10:00:00.000000\r", False)],
)
def test_times_are_utc_and_in_the_fixed_form(spark, text, valid):
    with conf_set(spark, "spark.sql.session.timeZone", "America/New_York"):
        row = parse(spark, GOOD[0], text, GOOD[2])
    expected = None
    if valid:
        passed = dt.datetime.fromisoformat(text) - dt.datetime(1970, 1, 1)
        expected = passed // dt.timedelta(microseconds=1)
    assert row.paid_at == expected
    assert row._reason == (None if valid else "bad paid_at")


@pytest.mark.parametrize(
    "text, valid",
    [("20231101", True), ("20240229", True), ("20230229", False), ("20231301", False), ("2023-11-01", False),
     ("2023111", False), ("20231101\r", False), ("", False)],
)
def test_days_are_valid_keys(spark, text, valid):
    assert parse(spark, *GOOD[:2], text)._reason == (None if valid else "bad dt")
