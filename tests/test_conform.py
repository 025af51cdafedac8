"""Conforming text and doubles to target types, independent of ANSI mode."""

from __future__ import annotations

from decimal import Decimal

import datetime as dt
import pytest
from pyspark.sql import functions as F

from lakeload.functions import conform


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12", 12), (" 12 ", 12), ("+5", 5), ("-7", -7), ("3000012345.0", 3000012345), ("12.", 12), ("12.00", 12),
        ("12.7", None), (".5", None), ("1e3", None), ("abc", None), ("", None), ("9223372036854775808", None),
        ("1,000", None), (None, None),
    ],
)
def test_text_to_bigint(spark, text, expected):
    assert _one(spark, conform.text_to_bigint, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1.005", Decimal("1.01")), ("1.004", Decimal("1.00")), ("-2.675", Decimal("-2.68")), ("1.2e+03", Decimal("1200.00")),
        (" 7 ", Decimal("7.00")), ("n/a", None), ("NaN", None), ("1,234.50", None), ("1e17", None),
        ("9999999999999999.99", Decimal("9999999999999999.99")), ("12345678901234567", None), ("", None),
    ],
)
def test_text_to_amount(spark, text, expected):
    assert _one(spark, conform.text_to_amount, text) == expected


@pytest.mark.parametrize(
    "value,expected",
    [(1.005, Decimal("1.01")), (float("nan"), None), (float("inf"), None), (1e12, Decimal("1000000000000.00")), (1e17, None), (None, None)],
)
def test_double_to_amount(spark, value, expected):
    assert _one(spark, conform.double_to_amount, value, "double") == expected


@pytest.mark.parametrize(
    "text,expected",
    [("true", True), ("TRUE", True), (" yes ", True), ("Y", True), ("1", True), ("t", True), ("no", False), ("F", False),
     ("0", False), ("false", False), ("maybe", None), ("on", None), ("", None)],
)
def test_text_to_flag(spark, text, expected):
    assert _one(spark, conform.text_to_flag, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2024-03-01", dt.date(2024, 3, 1)), ("2024-02-30", None), ("03/01/2024", None), ("2020", None), ("2024-3-1", None),
     ("00/00/0000", None), ("2024-02-29", dt.date(2024, 2, 29))],
)
def test_text_to_date(spark, text, expected):
    assert _one(spark, conform.text_to_date, text) == expected


def test_space_trim_only_removes_u0020(spark):
    # Values made up for the test: padding with spaces, a tab, a no-break space, only spaces.
    rows = [("  a b  ",), ("\tx ",), (" y ",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "v string").select(conform.space_trim(F.col("v")).alias("r"))
    assert [r.r for r in df.collect()] == ["a b", "\tx", " y", "", None]


def test_conforming_does_not_depend_on_ansi(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for flag in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", flag)
            df = spark.createDataFrame([("abc", "n/a", "maybe", "2024-02-30")], "a string, b string, c string, d string")
            results.append(
                df.select(
                    conform.text_to_bigint("a"), conform.text_to_amount("b"), conform.text_to_flag("c"), conform.text_to_date("d")
                ).first()
            )
        assert results[0] == results[1] == (None, None, None, None)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
