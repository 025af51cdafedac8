"""Purging customers from, and merging files of, single days of a table."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from lakeload import catalog, sinks
from lakeload.plans import maintenance

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


@pytest.fixture()
def table(spark, scratch):
    """Customers 0 to 9 twice on the first day, 10 to 19 on the second, 20 on the third, each day in many files."""
    name = f"upkeep_{uuid.uuid4().hex[:8]}.t"
    catalog.create_database(spark, name.split(".")[0])
    rows = [(c, f"n{c}", 0.5, DAYS[0]) for c in [*range(10)] * 2] + [(c, None, None, DAYS[1]) for c in [*range(10, 20), None]] + [(20, "x", 1.0, DAYS[2])]
    df = spark.createDataFrame(rows, "customer_id long, name string, amount double, load_dt date").repartition(5)
    sinks.write_table(df, name, "append", path=os.path.join(scratch, "t"), partition_by=["load_dt"])
    return name


def _rows(spark, table):
    return sorted(map(str, spark.table(table).collect()))


def _files(spark, table, day):
    return sorted(r[0] for r in spark.table(table).where(F.col("load_dt") == day).select("_metadata.file_path").distinct().collect())


def test_purge_rewrites_only_days_with_deleted_customers(spark, table):
    deleted = spark.createDataFrame([(3,), (20,), (99,)], "customer_id long")
    before, untouched = _rows(spark, table), _files(spark, table, DAYS[1])
    assert maintenance.purge_customers(deleted, table) == [DAYS[0], DAYS[2]]
    assert _rows(spark, table) == [r for r in before if "customer_id=3," not in r and "customer_id=20," not in r]
    assert _files(spark, table, DAYS[1]) == untouched
    location = catalog.table_detail(spark, table)["Location"]
    assert spark.read.option("recursiveFileLookup", "true").parquet(location).where("customer_id in (3, 20)").count() == 0
    assert maintenance.purge_customers(deleted, table) == []


@pytest.mark.parametrize("replaced", [False, True])
def test_an_interrupted_purge_is_finished_by_the_next(spark, table, monkeypatch, replaced):
    before, replace = _rows(spark, table), sinks.replace_partitions

    def dies(df, name):
        if replaced:
            # As if the session died when the old day was gone and the new one not yet in place.
            sinks.replace_day(df.where("false").drop("load_dt"), name, DAYS[0])
        raise RuntimeError("session lost")

    monkeypatch.setattr(sinks, "replace_partitions", dies)
    deleted = spark.createDataFrame([(3,)], "customer_id long")
    with pytest.raises(RuntimeError):
        maintenance.purge_customers(deleted, table)
    monkeypatch.setattr(sinks, "replace_partitions", replace)
    maintenance.purge_customers(deleted, table)
    assert _rows(spark, table) == [r for r in before if "customer_id=3," not in r]
    assert len([t for t in spark.catalog.listTables(table.split(".")[0]) if not t.isTemporary]) == 1


def test_deleted_customers_are_those_missing_from_the_last_load(spark):
    loads = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 3), (3, None), (1, None)], "load_id long, customer_id long")
    assert [r[0] for r in maintenance.deleted_customers(loads).collect()] == [2]
    assert maintenance.deleted_customers(loads.limit(0)).count() == 0


def test_merged_files_hold_the_same_rows(spark, table, monkeypatch):
    before = _rows(spark, table)
    assert len(_files(spark, table, DAYS[0])) > 1
    digests = maintenance.day_digests
    monkeypatch.setattr(maintenance, "day_digests", lambda rows, c: digests(rows, c).withColumn("hashes", F.rand()))
    with pytest.raises(RuntimeError, match="differ"):
        maintenance.compact_days(spark, table)
    monkeypatch.setattr(maintenance, "day_digests", digests)
    assert _rows(spark, table) == before
    report = {r.load_dt: (r.rows, r.files_after) for r in maintenance.compact_days(spark, table).collect()}
    assert report == {DAYS[0]: (20, 1), DAYS[1]: (11, 1), DAYS[2]: (1, 1)} and _rows(spark, table) == before
    files = [_files(spark, table, day) for day in DAYS]
    again = maintenance.compact_days(spark, table).collect()
    assert all(r.files_before == r.files_after == 1 for r in again) and [_files(spark, table, day) for day in DAYS] == files
