"""Trim, cast, stamp and the standard chain."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeload.operators import cleaning


def test_trim_columns_skips_absent_and_differently_cased_names(spark):
    df = spark.createDataFrame([("  Ann ", " a@x ", " 1 ", 5)], "name string, email string, `a.b` string, n int")
    out = cleaning.trim_columns(df, ["name", "Email", "a.b", "missing", "n"]).first()
    assert out == ("Ann", " a@x ", "1", 5)


def test_trim_all_strings_leaves_nested_and_non_strings(spark):
    df = spark.createDataFrame([(" a ", [" t "], 1.5)], "s string, tags array<string>, x double")
    assert cleaning.trim_all_strings(df).first() == ("a", [" t "], 1.5)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t ab", max_size=6)), min_size=1, max_size=8))
def test_trim_is_idempotent_and_keeps_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = cleaning.trim_all_strings(df)
    twice = cleaning.trim_all_strings(once)
    assert once.collect() == twice.collect()
    assert once.count() == len(values)


def test_cast_columns_skips_absent_and_impossible_casts(spark):
    df = spark.createDataFrame([("12.0", "x", 3, "yes")], "customer_id string, amount string, n int, is_active string")
    out = cleaning.cast_columns(df, {"customer_id": "BIGINT", "amount": "DECIMAL(18,2)", "n": "DATE", "order_date": "DATE", "is_active": "BOOLEAN", "bad": "NOPE"})
    assert out.schema["customer_id"].dataType.simpleString() == "bigint"
    assert out.schema["n"].dataType.simpleString() == "int"
    assert out.first() == (12, None, 3, True)


def test_cast_columns_unknown_type_name_leaves_column(spark):
    df = spark.createDataFrame([("1",)], "customer_id string")
    out = cleaning.cast_columns(df, {"customer_id": "NOT_A_TYPE"})
    assert out.schema["customer_id"].dataType.simpleString() == "string"


def test_add_load_date_replaces_in_place_ignoring_case(spark):
    df = spark.createDataFrame([(1, dt.date(2000, 1, 1), "x")], "id int, LOAD_DT date, s string")
    out = cleaning.add_load_date(df, "2024-03-01")
    assert out.columns == ["id", "LOAD_DT", "s"]
    assert out.first()["LOAD_DT"] == dt.date(2024, 3, 1)


def test_add_load_date_defaults_to_one_date(spark):
    df = spark.range(5)
    out = cleaning.add_load_date(df)
    assert out.select("load_dt").distinct().count() == 1
    assert out.columns[-1] == "load_dt"


def test_standardize_is_one_projection_without_exchange_or_python(spark):
    df = spark.createDataFrame([(" 1 ", " e ", "yes", "1.5")], "customer_id string, email string, is_active string, amount string")
    out = cleaning.standardize(df, load_date="2024-03-01", cast_map={"customer_id": "BIGINT", "is_active": "BOOLEAN", "amount": "DECIMAL(18,2)"})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert out.first() == (1, "e", True, Decimal("1.50"), dt.date(2024, 3, 1))


def test_standardize_cast_and_stamp_can_be_switched_off(spark):
    df = spark.createDataFrame([(" 1 ", " e ")], "customer_id string, email string")
    out = cleaning.standardize(df, cast=False, stamp=False)
    assert out.columns == ["customer_id", "email"] and out.first() == (" 1 ", "e")


def test_filter_load_date_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 2))], "id int, load_dt date")
    df.write.partitionBy("load_dt").parquet(scratch + "/t")
    out = cleaning.filter_load_date(spark.read.parquet(scratch + "/t"), "2024-03-02")
    assert [r.id for r in out.collect()] == [2]
    assert "PartitionFilters: [isnotnull(load_dt" in out._jdf.queryExecution().executedPlan().toString()


def test_consolidate_keeps_duplicates_and_tags(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    b = spark.createDataFrame([("y", 1)], "v string, id int")
    out = cleaning.consolidate({"csv": a, "json": b}, ["id", "v"])
    assert sorted(out.collect()) == sorted([(1, "x", "csv"), (1, "x", "csv"), (1, "y", "json")])


def test_apply_transforms_runs_steps_in_order(spark):
    df = spark.createDataFrame([(1,)], "x int")
    out = cleaning.apply_transforms(df, [lambda d: d.withColumn("x", F.col("x") + 1), lambda d: d.withColumn("x", F.col("x") * 10)])
    assert out.first().x == 20
