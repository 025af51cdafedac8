"""Daily runs over a small landing zone: what is loaded, rejected and logged, and reruns."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from landing_fixtures import file_row, text_lines, write_zone

from lakeload.plans import daily
from lakeload.sources.landing import LandingZone

HEADER = "customer_id,customer_name,amount"


def _at(day, hour=6):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def _zone(root):
    """Made-up files: three arrive on the first day, one of them empty, and a late one on the third."""
    files = [file_row(1, "CSV", "2024-01-01", arrived=_at(1)), file_row(2, "json", "2024-01-01", arrived=_at(1, 23)),
             file_row(3, "csv", "2024-01-01", arrived=_at(1)), file_row(4, "parquet", "2024-01-01", arrived=_at(3, 0)),
             file_row(5, "csv", "2024-01-04", arrived=_at(4))]
    csv = text_lines(1, [HEADER, "1,Ann,5", "1,Ann,5", "2,Bob,n/a", ",Cid,1", "3,Dee"]) + text_lines(5, [HEADER])
    js = text_lines(2, [json.dumps({"customer_id": 4}), '{"customer_id":'])
    stamp = _at(1)
    drops = [{"file_id": 4, "customer_id": c, "updated_ts": stamp} for c in (1, 5, 5, None)]
    return write_zone(root, files=files, csv=csv, json=js, drops=drops)


def test_runs_are_logged_and_can_be_repeated(spark, scratch):
    root, database = _zone(os.path.join(scratch, "zone")), f"daily_{uuid.uuid4().hex[:8]}"
    days = daily.arrival_days(LandingZone(spark, root))
    assert days == [dt.date(2024, 1, d) for d in (1, 3, 4)]
    log = [tuple(r) for r in daily.run_daily_loads(spark, root, database).orderBy("run_date").collect()]
    assert log == [(days[0], 3, 7, 4, 3, 2, 2), (days[1], 1, 4, 0, 4, 1, 3), (days[2], 1, 0, 0, 0, 0, 3)]
    tables = [*daily.TABLES, daily.RUN_LOG]
    content = lambda: {t: sorted(map(str, spark.table(f"{database}.{t}").collect())) for t in tables}
    before = content()
    reasons = {(r.file_id, r.line_no): r.reason for r in spark.table(f"{database}.{daily.QUARANTINE}").collect()}
    assert reasons == {(1, 4): "bad_amount", (1, 5): "missing_id", (1, 6): "field_count", (2, 2): "corrupt_json"}
    for day in (days[1], days[0], dt.date(2024, 1, 2)):
        daily.run_day(spark, root, day, database)
    assert content() == before


def test_a_day_that_turns_out_empty_is_cleared(spark, scratch):
    database, day = f"daily_{uuid.uuid4().hex[:8]}", dt.date(2024, 1, 3)
    daily.run_day(spark, _zone(os.path.join(scratch, "zone")), day, database)
    assert spark.table(f"{database}.{daily.CUSTOMERS}").count() == 4
    emptied = write_zone(os.path.join(scratch, "emptied"), files=[file_row(4, "parquet", "2024-01-01", arrived=_at(3, 0))])
    daily.run_day(spark, emptied, day, database)
    assert spark.table(f"{database}.{daily.CUSTOMERS}").count() == 0
    assert [tuple(r) for r in spark.table(f"{database}.{daily.RUN_LOG}").collect()] == [(day, 1, 0, 0, 0, 0, 0)]


def test_overdue_days_are_caught_up_together(spark, scratch, monkeypatch):
    root, run_days, groups, logs = _zone(os.path.join(scratch, "zone")), daily.run_days, [], []
    monkeypatch.setattr(daily, "run_days", lambda *args: groups.append(len(args[2])) or run_days(*args))
    for at_once in (1, 2, daily.DAYS_AT_ONCE):
        monkeypatch.setattr(daily, "DAYS_AT_ONCE", at_once)
        database = f"daily_{uuid.uuid4().hex[:8]}"
        daily.run_daily_loads(spark, root, database)
        logs.append({t: sorted(map(str, spark.table(f"{database}.{t}").collect())) for t in [*daily.TABLES, daily.RUN_LOG]})
    assert groups == [1, 1, 1, 2, 1, 3] and logs[0] == logs[1] == logs[2]
