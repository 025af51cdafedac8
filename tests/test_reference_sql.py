"""Queries compared with their reference SQL, run on DuckDB over the same landing tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

import uuid

from lakeload import workspace
from lakeload.plans import gold, history, ingest, master, reports, steps


def _fresh_master(spark, sf_dir):
    db = f"m_{uuid.uuid4().hex[:8]}"
    return master.upsert_customer_master(spark, sf_dir, database=db, location=workspace.fresh_location(spark, "sql-master"))

CASES = {
    "late_file_report": (reports.late_file_report, reports.LATE_FILE_REPORT_SQL),
    "key_skew_profile": (reports.key_skew_profile, reports.KEY_SKEW_PROFILE_SQL),
    "snapshot_as_of_version": (history.snapshot_as_of_version, history.SNAPSHOT_AS_OF_VERSION_SQL),
    "snapshot_as_of_time": (history.snapshot_as_of_time, history.SNAPSHOT_AS_OF_TIME_SQL),
    "load_history": (history.load_history, history.LOAD_HISTORY_SQL),
    "find_rerun_duplicates": (history.find_rerun_duplicates, history.FIND_RERUN_DUPLICATES_SQL),
    "snapshot_changes": (history.snapshot_changes, history.SNAPSHOT_CHANGES_SQL),
    "change_summary_by_load": (history.change_summary_by_load, history.CHANGE_SUMMARY_BY_LOAD_SQL),
    "customer_validity_intervals": (history.customer_validity_intervals, history.CUSTOMER_VALIDITY_INTERVALS_SQL),
    "trim_columns": (steps.trim_columns, steps.TRIM_COLUMNS_SQL),
    "trim_all_strings": (steps.trim_all_strings, steps.TRIM_ALL_STRINGS_SQL),
    "add_load_date": (steps.add_load_date, steps.ADD_LOAD_DATE_SQL),
    "ingest_parquet_source": (ingest.ingest_parquet_source, ingest.INGEST_PARQUET_SOURCE_SQL),
    "build_order_facts": (gold.build_order_facts, gold.ORDER_FACTS_SQL),
    "upsert_customer_master": (_fresh_master, master.UPSERT_CUSTOMER_MASTER_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, (Decimal, float)):
        return "NaN" if v != v else round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, f)}')")
    return con.execute(sql).fetchall()


# The odd tables hold drop rows tied on (updated_ts, arrival, file id) that differ elsewhere;
# the master may keep either, so its SQL is only an exact statement where no such ties exist.
ONLY_WITHOUT_TIES = {"upsert_customer_master"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    if scale == "odd" and name in ONLY_WITHOUT_TIES:
        pytest.skip("ties on the version order make the kept row a free choice")
    sf_dir = os.path.join(data_root, scale)
    fn, sql = CASES[name]
    got = Counter(tuple(_norm(v) for v in r) for r in fn(spark, sf_dir).collect())
    expected = Counter(tuple(_norm(v) for v in r) for r in duck(sf_dir, sql))
    assert got == expected


def test_version_filter_reaches_the_scan(spark, data_root):
    plan = history.snapshot_as_of_version(spark, os.path.join(data_root, "sf0.01"), 3)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(load_id), EqualTo(load_id,3)]" in plan
