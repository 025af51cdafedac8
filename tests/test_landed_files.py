"""What senders' files hold, compared with what was declared and expected."""

from __future__ import annotations

import datetime as dt

from landing_fixtures import file_row, text_lines, write_zone

from lakeload.plans import quality, reports


def test_inferred_csv_types_fit_every_value(spark, scratch):
    csv = text_lines(1, ["id,big,amount,day,flag,seen,both,mixed", "1,3000000000,2,2024-01-01,true,2024-01-01 10:00:00,2024-01-01,1", "2,4,2.5,2024-02-29,false,,2024-01-01T10:00,x"])
    csv += text_lines(2, ["amount,id,extra", "7,8"])
    zone = write_zone(scratch, files=[file_row(1, "csv", "2024-01-01"), file_row(2, "csv", "2024-01-02")], csv=csv)
    got = sorted(tuple(r) for r in quality.infer_csv_schema(spark, zone).select("position", "column_name", "data_type").collect())
    assert [r[1:] for r in got] == [
        ("id", "int"), ("big", "bigint"), ("amount", "double"), ("day", "date"), ("flag", "boolean"), ("seen", "timestamp"), ("both", "timestamp"),
        ("mixed", "string"), ("extra", "string"),
    ]


def test_senders_and_their_control_totals(spark, scratch):
    late = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    files = [
        file_row(1, "csv", "2024-01-01", declared=2), file_row(2, "csv", "2024-01-01", declared=5, arrived=late),
        file_row(3, "json", "2024-01-01", declared=1, sender="s-02"), file_row(4, "parquet", "2024-01-01", sender="s-02"),
        file_row(5, "parquet", "2024-01-01", declared=0, sender="s-02"),
    ]
    csv = [*text_lines(1, ["id", "1", "2"]), *text_lines(2, ["id", "1"])]
    senders = [{"sender": f"s-0{i}", "enabled": i != 3} for i in (1, 2, 3)]
    zone = write_zone(scratch, files=files, csv=csv, drops=[{"file_id": 4}, {"file_id": 5}], senders=senders)
    assert {tuple(r) for r in reports.sender_load_summary(spark, zone).collect()} == {
        ("s-01", True, 2, 3, 1), ("s-02", True, 3, 2, 0), ("s-03", False, 0, 0, 0)
    }
    issues = {r.file_id: (r.declared_rows, r.records, r.issue) for r in reports.reconcile_declared_rows(spark, zone).collect()}
    assert issues == {2: (5, 1, "under"), 3: (1, None, "absent"), 4: (None, 1, "undeclared"), 5: (0, 1, "over")}
