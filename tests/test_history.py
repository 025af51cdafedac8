"""Snapshot history: versions, diffs, replay and validity intervals against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from landing_fixtures import write_zone
from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.plans import history

UTC = dt.timezone.utc


def _snap(load_id, cid, amount, email="e@x", dup=1):
    ts = dt.datetime(2024, 1, 14, 2, 15, tzinfo=UTC) + dt.timedelta(days=14 * (load_id - 1))
    row = {
        "load_id": load_id, "load_ts": ts, "customer_id": cid, "customer_name": f"c{cid}", "email": email, "phone": None,
        "address": "1 Rd", "city": "T", "state": "CA", "zip_code": "00501", "country": "US",
        "registration_date": dt.date(2023, 1, 1), "is_active": True, "amount": Decimal(amount), "load_dt": ts.date(),
    }
    return [dict(row) for _ in range(dup)]


@pytest.fixture()
def zone(scratch):
    # Snapshots made up for the test: inserts, deletes, a returning customer, a rerun duplicate,
    # a customer with two rows in one load and a row without a customer id.
    rows = []
    rows += _snap(1, 1, "1.00") + _snap(1, 2, "2.00") + _snap(1, 3, "3.00") + _snap(1, None, "9.00")
    rows += _snap(2, 1, "1.00") + _snap(2, 2, "2.50") + _snap(2, 4, "4.00")
    rows += _snap(3, 1, "1.00", dup=2) + _snap(3, 2, "2.50") + _snap(3, 2, "2.75") + _snap(3, 3, "3.00")
    rows += _snap(4, 1, "1.00") + _snap(4, 3, "3.00")
    return write_zone(os.path.join(scratch, "z"), snapshots=rows), rows


def _images(rows, load):
    out = defaultdict(set)
    for r in rows:
        if r["load_id"] == load and r["customer_id"] is not None:
            out[r["customer_id"]].add(tuple(r[c] for c in TARGET_COLUMNS))
    return out


def _brute_changes(rows, v1, v2):
    a, b = _images(rows, v1), _images(rows, v2)
    out = []
    for k in set(a) | set(b):
        if k not in b:
            out += [(*r, "delete") for r in a[k]]
        elif k not in a:
            out += [(*r, "insert") for r in b[k]]
        elif a[k] != b[k]:
            out += [(*r, "update_preimage") for r in a[k]] + [(*r, "update_postimage") for r in b[k]]
    return sorted(out, key=repr)


@pytest.mark.parametrize("v1,v2", [(1, 2), (2, 3), (1, 4), (3, 4)])
def test_snapshot_changes_match_brute_force(spark, zone, v1, v2):
    root, rows = zone
    got = sorted((tuple(r) for r in history.snapshot_changes(spark, root, v1, v2).collect()), key=repr)
    assert got == _brute_changes(rows, v1, v2)


def test_change_summary_counts_customers(spark, zone):
    root, rows = zone
    got = {r.to_load: (r.from_load, r.inserted, r.deleted, r.updated) for r in history.change_summary_by_load(spark, root).collect()}
    for v in (2, 3, 4):
        ch = _brute_changes(rows, v - 1, v)
        ids = lambda kind: len({c[0] for c in ch if c[-1].startswith(kind)})
        assert got[v] == (v - 1, ids("insert"), ids("delete"), ids("update"))


@pytest.mark.parametrize("version", [1, 2, 3, 4])
def test_replay_rebuilds_each_stored_version(spark, zone, version):
    root, rows = zone
    got = sorted(tuple(r) for r in history.rebuild_snapshot_by_replay(spark, root, version).collect())
    expected = sorted({t for imgs in _images(rows, version).values() for t in imgs})
    assert got == expected


def test_versions_by_id_and_time(spark, zone):
    root, rows = zone
    assert history.snapshot_as_of_version(spark, root, 3).count() == 5
    assert history.snapshot_as_of_version(spark, root, 9).count() == 0
    at = history.snapshot_as_of_time(spark, root, "2024-02-11 02:15:00")
    assert at.count() == 5 and "load_id" not in at.columns
    assert history.snapshot_as_of_time(spark, root, "2024-01-01 00:00:00").count() == 0


def test_load_history_and_rerun_duplicates(spark, zone):
    root, _ = zone
    h = {r.load_id: (r.rows, r.customers) for r in history.load_history(spark, root).collect()}
    assert h == {1: (4, 3), 2: (3, 3), 3: (5, 3), 4: (2, 2)}
    assert [tuple(r) for r in history.find_rerun_duplicates(spark, root).collect()] == [(3, 1, 2)]


def test_validity_intervals(spark, zone):
    root, rows = zone
    got = history.customer_validity_intervals(spark, root).collect()
    spans = sorted((r.customer_id, r.amount, r.valid_from_load, r.valid_to_load, r.is_current) for r in got)
    assert spans == sorted([
        (1, Decimal("1.00"), 1, 4, True),
        (2, Decimal("2.00"), 1, 1, False),
        (2, Decimal("2.50"), 2, 2, False),
        (2, Decimal("2.50"), 3, 3, False),
        (2, Decimal("2.75"), 3, 3, False),
        (3, Decimal("3.00"), 1, 1, False),
        (3, Decimal("3.00"), 3, 4, True),
        (4, Decimal("4.00"), 2, 2, False),
    ])
    first = next(r for r in got if r.customer_id == 2 and r.valid_from_load == 1)
    assert first.valid_to_ts == dt.datetime(2024, 1, 28, 2, 15)


def test_replay_rejects_an_unknown_version(spark, sf0001):
    with pytest.raises(ValueError, match="no load"):
        history.rebuild_snapshot_by_replay(spark, sf0001, version=99)


def test_changes_read_only_the_two_versions(spark, sf0001):
    plan = history.snapshot_changes(spark, sf0001, 2, 4)._jdf.queryExecution().toString()
    scans = [line for line in plan.split("PushedFilters: ")[1:]]
    assert scans and all("load_id" in s.split("]")[0] for s in scans)
