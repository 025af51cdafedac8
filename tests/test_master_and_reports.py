"""Customer master merges, per-file record counts, sketches and the restartable ingest."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landing_fixtures import file_row, text_lines, write_zone
from lakeload import catalog, workspace
from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.plans import ingest, master, quality, reports, restart
from lakeload.sources.landing import LandingZone

UTC = dt.timezone.utc


def _drop(file_id, cid, amount, updated, name="n"):
    return {
        "file_id": file_id, "customer_id": cid, "customer_name": name, "email": " e@x ", "phone": None, "address": None,
        "city": None, "state": None, "zip_code": None, "country": None, "registration_date": None, "is_active": True,
        "amount": amount, "tags": ["a"], "updated_ts": updated,
    }


@pytest.fixture()
def drops_zone(scratch):
    # Drops made up for the test: a late file carrying an older version, a tie on updated_ts
    # broken by arrival, a row without a customer id, and a repeated drop row.
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    files = [
        file_row(1, "parquet", "2024-01-01", arrived=t0),
        file_row(2, "PARQUET", "2024-01-02", arrived=t0 + dt.timedelta(days=1)),
        file_row(3, "parquet", "2024-01-01", arrived=t0 + dt.timedelta(days=5)),
    ]
    drops = [
        _drop(1, 10, 1.0, t0), _drop(1, 11, 2.0, t0), _drop(1, None, 3.0, t0),
        _drop(2, 10, 1.5, t0 + dt.timedelta(hours=5)), _drop(2, 11, 2.5, t0 + dt.timedelta(hours=1)), _drop(2, 11, 2.5, t0 + dt.timedelta(hours=1)),
        _drop(3, 10, 0.5, t0 + dt.timedelta(hours=2)), _drop(3, 11, 9.0, t0 + dt.timedelta(hours=1), name="late-tie"),
    ]
    return write_zone(os.path.join(scratch, "z"), files=files, drops=drops)


def _master(spark, zone_root, ids_in_order):
    db = f"m_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db)
    loc = workspace.fresh_location(spark, "test-master")
    zone = LandingZone(spark, zone_root)
    for ids in ids_in_order:
        master.merge_into_master(master.cleaned_versions(zone.restricted(ids).drops("arrived_ts")), f"{db}.m", loc)
    return sorted((r.customer_id, r.customer_name, float(r.amount), r.email) for r in spark.table(f"{db}.m").collect())


def test_master_is_order_independent_and_idempotent(spark, drops_zone):
    all_at_once = _master(spark, drops_zone, [[1, 2, 3]])
    assert all_at_once == [(10, "n", 1.5, "e@x"), (11, "late-tie", 9.0, "e@x")]
    assert _master(spark, drops_zone, [[3], [1], [2]]) == all_at_once
    assert _master(spark, drops_zone, [[1], [2], [2], [3], [1]]) == all_at_once


def test_views_of_a_zone_read_its_schemas_once(spark, drops_zone):
    zone = LandingZone(spark, drops_zone)
    whole, group = zone.table("customer_drops"), f"views-{uuid.uuid4().hex[:8]}"
    spark.sparkContext.setJobGroup(group, "views of a zone")
    views = [view.table("customer_drops") for view in (zone.restricted([1]), zone.restricted([2]).restricted([2]))]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    assert [v.count() for v in views] == [3, 3] and all(v.schema == whole.schema for v in views)


def test_append_snapshot_numbers_loads_and_rejects_empty(spark, drops_zone, scratch):
    db = f"s_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db)
    snap = f"{db}.snap"
    spark.sql(f"CREATE TABLE {snap} (load_id bigint, load_ts timestamp, {ingest.CONSOLIDATED_DDL.replace(', source_system string, load_dt date', '')}, load_dt date) USING parquet LOCATION '{scratch}/snap'")
    m = master.upsert_customer_master(spark, drops_zone, database=db, location=workspace.fresh_location(spark, "m2"))
    first = master.append_snapshot(m, snap, "2024-04-07 02:15:00")
    second = master.append_snapshot(m, snap, "2024-04-21 23:59:00")
    assert {r.load_id for r in first.collect()} == {1} and {r.load_id for r in second.collect()} == {2}
    assert {r.load_dt for r in second.collect()} == {dt.date(2024, 4, 21)}
    with pytest.raises(ValueError):
        master.append_snapshot(m.limit(0), snap, "2024-05-01 00:00:00")


def test_records_per_file_absent_empty_and_corrupt(spark, scratch):
    # Files made up for the test: a header-only CSV, a listed CSV with no lines, a JSON file
    # with one broken line, and a Parquet drop with no rows.
    files = [file_row(1, "csv", "2024-01-01"), file_row(2, "csv", "2024-01-01"), file_row(3, "json", "2024-01-02"), file_row(4, "parquet", "2024-01-03")]
    header = ",".join(TARGET_COLUMNS)
    root = write_zone(
        os.path.join(scratch, "z"), files=files, csv=text_lines(1, [header]), json=text_lines(3, ['{"customer_id": 1}', '{"broken']),
    )
    got = {r.file_id: (r.format, r.records, r.corrupt) for r in reports.records_per_file(LandingZone(spark, root)).collect()}
    assert got == {1: ("csv", 0, 0), 2: ("csv", None, None), 3: ("json", 2, 1), 4: ("parquet", 0, 0)}


def test_top_customers_equal_exact_counts(spark, sf0001):
    got = reports.approx_top_customers(spark, sf0001, k=5).collect()
    counts = spark.read.parquet(f"{sf0001}/customer_drops.parquet").where("customer_id is not null").groupBy("customer_id").count()
    exact = dict(counts.collect())
    assert [r.rows_estimate for r in got] == sorted(exact.values(), reverse=True)[:5]
    assert all(exact[r.customer_id] == r.rows_estimate for r in got)


def test_approx_distinct_is_exact_for_small_days(spark, drops_zone):
    got = {r.drop_date: r.customers_estimate for r in reports.approx_distinct_customers_by_day(spark, drops_zone).collect()}
    assert got == {dt.date(2024, 1, 1): 2.0, dt.date(2024, 1, 2): 2.0}


@pytest.mark.parametrize("step,calls", [("commit_files", 1), ("append_files", 2)])
def test_restart_at_any_point_matches_uninterrupted(spark, sf0001, monkeypatch, step, calls):
    def run(stop):
        name = f"r_{uuid.uuid4().hex[:8]}.t"
        loc, log = workspace.fresh_location(spark, "r"), workspace.fresh_location(spark, "r-log")
        if stop is not None:
            whole, left = getattr(restart, step), iter(range(stop))

            def interrupted(*args):
                if next(left, None) is None:
                    raise InterruptedError
                return whole(*args)

            with monkeypatch.context() as patched, pytest.raises(InterruptedError):
                patched.setattr(restart, step, interrupted)
                restart.restartable_ingest(spark, sf0001, name, loc, log, files_per_job=3)
        out = restart.restartable_ingest(spark, sf0001, name, loc, log, files_per_job=3)
        assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == ["load_dt"]
        return Counter(tuple(r) for r in out.collect())

    clean = run(None)
    assert run(calls) == clean
    consolidated = Counter(
        tuple(r)
        for r in ingest.consolidated_rows(LandingZone(spark, sf0001), "2024-03-01").drop("load_dt", "source_system").collect()
    )
    assert Counter(k[:12] for k in clean.elements()) == consolidated


def test_committing_often_does_not_parse_often(spark, sf0001, monkeypatch):
    raw_source, read = ingest.raw_source, []
    monkeypatch.setattr(ingest, "raw_source", lambda zone, fmt: read.append(fmt) or raw_source(zone, fmt))
    log = workspace.fresh_location(spark, "r-log")
    restart.restartable_ingest(spark, sf0001, f"r_{uuid.uuid4().hex[:8]}.t", workspace.fresh_location(spark, "r"), log, files_per_job=2)
    assert sorted(read) == ["csv", "json", "parquet"]
    assert restart.committed_files(spark, log).count() == 12


def test_a_resumed_load_reads_only_new_and_changed_files(spark, scratch, monkeypatch):
    # Made-up files: between the runs, file 2 is sent again with other content and file 4 arrives.
    def zone(second, *more):
        files = [file_row(1, "csv", "2024-01-01"), file_row(2, "csv", "2024-01-02", arrived=second), file_row(3, "json", "2024-01-03"), *more]
        csv = [*text_lines(1, ["customer_id", "1"]), *text_lines(2, ["customer_id", str(second.day)]), *text_lines(4, ["customer_id", "4"])]
        return write_zone(os.path.join(scratch, "z"), files=files, csv=csv, json=text_lines(3, ['{"customer_id": 3}']))

    raw_source, read = ingest.raw_source, []
    monkeypatch.setattr(ingest, "raw_source", lambda zone, fmt: read.append((fmt, zone.files_of(fmt).count())) or raw_source(zone, fmt))
    to = f"r_{uuid.uuid4().hex[:8]}.t", workspace.fresh_location(spark, "r"), workspace.fresh_location(spark, "r-log")
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(restart, "commit_files", lambda *args: 1 / 0)
        restart.restartable_ingest(spark, zone(dt.datetime(2024, 1, 2, tzinfo=UTC)), *to, files_per_job=1)
    assert sorted(read) == [("csv", 2), ("json", 1)]
    read.clear()
    out = restart.restartable_ingest(spark, zone(dt.datetime(2024, 1, 20, tzinfo=UTC), file_row(4, "csv", "2024-01-04")), *to)
    assert sorted((r.file_id, r.customer_id) for r in out.collect()) == [(1, 1), (2, 20), (3, 3), (4, 4)]
    assert read == [("csv", 2)]


def test_audit_counts_repeats_and_sums_exactly(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, "csv", 1, True, "0.10"), (day, "csv", 1, True, "0.20"), (day, "csv", None, None, None), (day, "json", 2, False, None)]
    table = spark.createDataFrame(rows, "load_dt date, source_system string, customer_id long, is_active boolean, amount string")
    got = {tuple(r)[1:] for r in reports.audit_by_day(table.withColumn("amount", F.col("amount").cast("decimal(18,2)"))).collect()}
    assert got == {("csv", 3, 1, 2, Decimal("0.30")), ("json", 1, 1, 0, None)}


def test_daily_appends_do_not_search_all_drops_again(spark, sf0001, monkeypatch):
    monkeypatch.setattr(LandingZone, "restricted", lambda *args: pytest.fail("searches the drops for one day's files"))
    loaded = ingest.ingest_incremental_daily(spark, sf0001, database=f"inc_{uuid.uuid4().hex[:8]}")
    days = LandingZone(spark, sf0001).drops("drop_date").groupBy("drop_date").count().collect()
    assert {tuple(r) for r in loaded.groupBy("load_dt").count().collect()} == {tuple(r) for r in days}


def test_an_unreadable_commit_log_stops_the_load(spark, scratch):
    with open(os.path.join(scratch, "part-0.parquet"), "wb") as broken:
        broken.write(b"made-up bytes that are no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        restart.committed_files(spark, scratch).collect()
    assert restart.committed_files(spark, os.path.join(scratch, "none")).count() == 0


def test_one_day_of_optional_sources(spark, scratch):
    files = [file_row(1, "CSV", "2024-01-01"), file_row(2, "json", "2024-01-01"), file_row(3, "parquet", "2024-01-02"), file_row(4, "csv", "2024-01-02")]
    zone = write_zone(scratch, files=files, csv=[*text_lines(1, ["customer_id,amount", "1,5", "2,6"]), *text_lines(4, ["customer_id"])], drops=[{"file_id": 3}] * 2)
    day = lambda d: {r.source: (r.status, r.rows) for r in reports.read_optional_source(spark, zone, d).collect()}
    assert day("2024-01-01") == {"csv": ("loaded", 2), "json": ("skipped", None), "parquet": ("skipped", None)}
    assert day("2024-01-02") == {"csv": ("loaded", 0), "json": ("skipped", None), "parquet": ("loaded", 2)}
    assert {r.source: r.rows for r in reports.count_source_rows(spark, zone).collect()} == {"csv": 2, "json": 0, "parquet": 2}


def test_required_columns_stop_rejected_files(spark, scratch):
    # Files made up for the test: one CSV file lacks the amount column, one JSON file has no
    # record with a zip_code key.
    full = ",".join(TARGET_COLUMNS)
    short = ",".join(c for c in TARGET_COLUMNS if c != "amount")
    files = [file_row(1, "csv", "2024-01-01"), file_row(2, "csv", "2024-01-01"), file_row(3, "json", "2024-01-02")]
    csv = text_lines(1, [full, "1" + "," * 11]) + text_lines(2, [short, "2" + "," * 10])
    root = write_zone(os.path.join(scratch, "z"), files=files, csv=csv, json=text_lines(3, ['{"customer_id": 3}']))
    zone = LandingZone(spark, root)
    report = {r.file_id: (r.missing, r.accepted) for r in reports_missing(zone).collect()}
    assert report[1] == ([], True) and report[2] == (["amount"], False)
    assert report[3][1] is False and "zip_code" in report[3][0]
    db = f"g_{uuid.uuid4().hex[:8]}"
    ingest.load_source(spark, zone, "csv", database=db, load_date="2024-03-01", required_columns=TARGET_COLUMNS,
                       location=workspace.fresh_location(spark, "gate"))
    assert [r.customer_id for r in spark.table(f"{db}.customer_csv").collect()] == [1]


def reports_missing(zone):
    from lakeload.sources.columns import missing_columns

    return missing_columns(zone)


def test_quarantine_summary_adds_up(spark, sf0001, scratch):
    rejected = quality.validate_and_quarantine(spark, sf0001, database="summary_case")
    got = quality.quarantine_summary(rejected, sf0001, "summary_case.by_sender").collect()
    rows = rejected.collect()
    sender = {r.file_id: r.sender for r in spark.read.parquet(f"{sf0001}/landing_files.parquet").collect()}
    want = Counter((sender[r.file_id], r.reason) for r in rows)
    assert {(r.sender, r.reason): r.records for r in got} == dict(want) and rows
    first = min((r.file_id, r.line_no) for r in rows if (sender[r.file_id], r.reason) == (got[0].sender, got[0].reason))
    assert got[0].example_line_no == first[1]


def test_empty_strings_are_counted_for_text_only(spark):
    df = spark.createDataFrame([("", False, 0), (None, True, 1)], "a string, b boolean, c int")
    got = {r.column_name: (r.nulls, r.empties) for r in quality.column_null_profile_of(df).collect()}
    assert got == {"a": (1, 1), "b": (0, 0), "c": (0, 0)}
