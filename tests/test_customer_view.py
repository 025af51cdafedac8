"""The single customer view against plain Python, in one go and merged file by file."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

import pytest
from landing_fixtures import file_row, text_lines, write_zone
from pyspark.sql import functions as F

from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.plans import customer_view
from lakeload.sources.landing import LandingZone


@pytest.fixture()
def landed(scratch):
    """Made-up records of few customers with many gaps, ties and repeats."""
    rng = random.Random(3)
    at = lambda: dt.datetime(2024, 1, rng.randint(1, 4), tzinfo=dt.timezone.utc)
    name, city = lambda: rng.choice([None, "", "  ", "Ann", "ann ", "Éva"]), lambda: rng.choice([None, "Rome", "Oslo"])
    files, csv, js, drops = [], [], [], []
    for i in range(1, 5):
        files += [file_row(i, "csv", "2024-01-01", arrived=at()), file_row(10 + i, "json", "2024-01-01", arrived=at(), multiline=i % 2 == 0),
                  file_row(20 + i, "parquet", "2024-01-01", arrived=at())]
        rows = [f"{rng.randint(1, 6)},{name() or ''},{city() or ''},{rng.choice(['yes', 'no', ''])}" for _ in range(8)]
        csv += text_lines(i, ["customer_id,customer_name,city,is_active", *rows])
        records = [json.dumps({"customer_id": rng.choice([None, 1, 2, 7]), "customer_name": name(), "city": city()}) for _ in range(6)]
        js += text_lines(10 + i, ["[", *(r + "," for r in records[:-1]), records[-1], "]"] if i % 2 == 0 else records)
        drops += [{"file_id": 20 + i, "customer_id": rng.randint(1, 8), "customer_name": name(), "city": city(),
                   "is_active": rng.choice([None, True, False]), "amount": rng.choice([None, 1.5, -2.0]), "updated_ts": at()} for _ in range(12)]
    return write_zone(os.path.join(scratch, "zone"), files=files, csv=csv, json=js, drops=drops)


def _expected(rows):
    out = {}
    for r in rows:
        view = out.setdefault(r.customer_id, {"sources": set(), "seen": r.ts})
        view["sources"].add(r.source_system)
        view["seen"] = max(view["seen"], r.ts)
        for c in TARGET_COLUMNS[1:]:
            if r[c] is not None and (not isinstance(r[c], str) or r[c].strip(" ")):
                order = (r.ts, r.file_id, r.line_no, r.element, r[c].encode() if isinstance(r[c], str) else r[c])
                view[c] = max(view.get(c, (order, r[c])), (order, r[c]), key=lambda v: v[0])
    return {k: (*(v[c][1] if c in v else None for c in TARGET_COLUMNS[1:]), sorted(v["sources"]), v["seen"]) for k, v in out.items()}


def test_latest_present_values_win_in_any_order(spark, landed):
    zone, database = LandingZone(spark, landed), f"view_{uuid.uuid4().hex[:8]}"
    rows = customer_view.sightings(zone).collect()
    assert len(rows) > 80 and all(r.customer_id is not None for r in rows)
    read = lambda df: {r.customer_id: tuple(r)[1:] for r in df.collect()}
    whole = customer_view.build_customer_view(spark, landed, database)
    assert whole.columns == customer_view.VIEW_COLUMNS and read(whole) == _expected(rows)
    for ids in ([22, 3, 14], [1, 2, 4, 21, 22], [11, 12, 13, 23, 24, 3]):
        part = zone.of_files(F.col("file_id").isin(ids))
        merged = customer_view.build_customer_view(spark, landed, database, "merged", zone=part, merge=True)
    assert read(merged) == _expected(rows)


def test_records_are_dealt_out_before_they_are_sorted(spark, landed, monkeypatch):
    plans, latest = [], customer_view.latest_values
    monkeypatch.setattr(customer_view, "latest_values", lambda seen: plans.append(seen._jdf.queryExecution().optimizedPlan().toString()) or latest(seen))
    customer_view.build_customer_view(spark, landed, f"view_{uuid.uuid4().hex[:8]}")
    assert plans[0].startswith("RebalancePartitions")
