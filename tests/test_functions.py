"""Column functions: time and count typing, flag parsing and masks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelstar.functions.masking import mask_email, mask_npi
from funnelstar.functions.parsing import parse_count, parse_do_not_contact, parse_time


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()[0]


def one_named(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr("v").alias("r")).first()[0]


@pytest.mark.parametrize("text,want", [
    ("2026-07-01 01:02:03", dt.datetime(2026, 7, 1, 1, 2, 3)),
    ("2026-07-01 01:02:03.5", dt.datetime(2026, 7, 1, 1, 2, 3, 500000)),
    ("2026-07-01 01:02:03.1234567", dt.datetime(2026, 7, 1, 1, 2, 3, 123456)),
    ("07/01/2026 12:02:03 AM", dt.datetime(2026, 7, 1, 0, 2, 3)),
    ("07/01/2026 12:02:03 PM", dt.datetime(2026, 7, 1, 12, 2, 3)),
    ("07/01/2026 01:02:03 PM", dt.datetime(2026, 7, 1, 13, 2, 3)),
    ("2026-02-29 00:00:00", None), ("2026-13-01 00:00:00", None), ("2026-07-01 24:00:00", None),
    ("2026-07-01 23:59:60", None), ("07/01/2026 00:02:03 AM", None), ("07/01/2026 13:02:03 PM", None),
    ("00/00/0000", None), ("#VALUE!", None), ("N/A", None), (" 2026-07-01 01:02:03", None),
    ("2026-7-1 01:02:03", None), ("2026-07-01 01:02:3Z", None), ("2026-07-01 01:02:3 ", None),
    ("2026-07-01 01:02:03Z", None), (None, None),
])
def test_parse_time(spark, text, want):
    assert one_named(spark, parse_time, text) == want


def test_common_times_need_no_regular_expression(spark):
    """The cheap layout check stands before the expressions that every other text has to pass."""
    plan = spark.range(1).select(F.col("id").cast("string").alias("v")).select(parse_time("v"))._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.index("length(v") < plan.index("RLIKE")


@pytest.mark.parametrize("text,want", [("12", 12), ("-3", -3), ("+5", 5), ("12,345", None), (" 1", None),
                                       ("99999999999999999999", None), (None, None), ("", None)])
def test_parse_count(spark, text, want):
    assert one(spark, parse_count, text) == want


@pytest.mark.parametrize("text,want", [("TRUE", True), ("true", True), ("True", True), (" true", False),
                                       ("Y", False), ("1", False), (None, False), ("FALSE", False)])
def test_do_not_contact(spark, text, want):
    assert one(spark, parse_do_not_contact, text) is want


# Email addresses and NPIs below are made up for the test.
@pytest.mark.parametrize("text,want", [
    ("jane@x.org", "j***@x.org"), ("a@b@c", "a***@c"), ("@x.org", "@x.org"), ("nope", "nope"),
    (" j@x", " ***@x"), ("a@b\nc", "a@b\nc"), (None, None), ("é@x", "é***@x")])
def test_mask_email(spark, text, want):
    assert one(spark, lambda c: mask_email(c, "DATA_ANALYST"), text) == want
    assert one(spark, lambda c: mask_email(c, "PII_VIEWER"), text) == text


@pytest.mark.parametrize("text,want", [("1234567890", "XXXXXXXXXX7890"), ("ANONYMIZED", "XXXXXXXXXXIZED"),
                                       ("12", "XXXXXXXXXX12"), (None, None)])
def test_mask_npi(spark, text, want):
    assert one(spark, lambda c: mask_npi(c, "DATA_ANALYST"), text) == want
    assert one(spark, lambda c: mask_npi(c, "ACCOUNTADMIN"), text) == text
