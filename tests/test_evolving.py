"""One table over drops whose columns change."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest

from lakeload.plans.evolving import append_drops


def test_columns_are_added_and_bound_by_name(spark, scratch):
    path = lambda name: os.path.join(scratch, name)
    spark.sql("SELECT 1L AS customer_id, ' a@b.c ' AS email, 2.345D AS amount").write.parquet(path("first"))
    spark.sql("SELECT array('x') AS tags, 7.0D AS amount, 'b@b.c' AS EMAIL, 2L AS customer_id").write.parquet(path("second"))
    spark.sql("SELECT 3L AS customer_id, 's-1' AS sender").write.parquet(path("third"))
    table, day = f"evolving_{uuid.uuid4().hex[:8]}.t", lambda d: dt.date(2024, 1, d)
    drops = [(day(3), path("third")), (day(1), path("first")), (day(2), path("second"))]
    loaded = append_drops(spark, drops[1:2], table, location=path("table"))
    assert loaded.columns == ["customer_id", "email", "amount", "load_dt"]
    loaded = append_drops(spark, [drops[0], drops[2]], table, location=path("table"))
    assert loaded.columns == ["customer_id", "email", "amount", "tags", "sender", "load_dt"]
    assert [tuple(r) for r in loaded.orderBy("customer_id").collect()] == [
        (1, "a@b.c", Decimal("2.35"), None, None, day(1)), (2, "b@b.c", Decimal("7.00"), ["x"], None, day(2)), (3, None, None, None, "s-1", day(3)),
    ]
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 3
    with pytest.raises(Exception, match="(?i)cannot|incompatible"):
        spark.sql("SELECT array(1) AS customer_id").write.parquet(path("wrong"))
        append_drops(spark, [(day(4), path("wrong"))], table)
    assert spark.table(table).count() == 3
