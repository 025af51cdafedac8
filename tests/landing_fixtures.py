"""Build small landing zones on disk from rows written in a test."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

FILES_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("source_system", pa.string()),
        ("path", pa.string()),
        ("drop_date", pa.date32()),
        ("arrived_ts", pa.timestamp("us", tz="UTC")),
        ("multiline", pa.bool_()),
        ("byte_size", pa.int64()),
        ("declared_rows", pa.int64()),
        ("sender", pa.string()),
    ]
)
LINES_SCHEMA = pa.schema([("file_id", pa.int64()), ("line_no", pa.int32()), ("line", pa.string())])
DROPS_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("customer_id", pa.int64()),
        ("customer_name", pa.string()),
        ("email", pa.string()),
        ("phone", pa.string()),
        ("address", pa.string()),
        ("city", pa.string()),
        ("state", pa.string()),
        ("zip_code", pa.string()),
        ("country", pa.string()),
        ("registration_date", pa.date32()),
        ("is_active", pa.bool_()),
        ("amount", pa.float64()),
        ("tags", pa.list_(pa.string())),
        ("updated_ts", pa.timestamp("us", tz="UTC")),
    ]
)
SNAP_SCHEMA = pa.schema(
    [
        ("load_id", pa.int64()),
        ("load_ts", pa.timestamp("us", tz="UTC")),
        ("customer_id", pa.int64()),
        ("customer_name", pa.string()),
        ("email", pa.string()),
        ("phone", pa.string()),
        ("address", pa.string()),
        ("city", pa.string()),
        ("state", pa.string()),
        ("zip_code", pa.string()),
        ("country", pa.string()),
        ("registration_date", pa.date32()),
        ("is_active", pa.bool_()),
        ("amount", pa.decimal128(18, 2)),
        ("load_dt", pa.date32()),
    ]
)
SENDERS_SCHEMA = pa.schema(
    [("sender", pa.string()), ("default_format", pa.string()), ("contact_email", pa.string()), ("time_zone", pa.string()), ("enabled", pa.bool_())]
)


def file_row(file_id, fmt, day, *, arrived=None, multiline=False, declared=None, sender="s-01"):
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    arrived = arrived or dt.datetime(day.year, day.month, day.day, 6, 0, tzinfo=dt.timezone.utc)
    ext = {"csv": "csv", "json": "jsonl", "parquet": "parquet"}.get(fmt.lower(), "dat")
    path = f"landing/customers/{fmt.lower()}/{day:%Y/%m/%d}/f{file_id}.{ext}"
    return {
        "file_id": file_id, "source_system": fmt, "path": path, "drop_date": day, "arrived_ts": arrived,
        "multiline": multiline, "byte_size": 100, "declared_rows": declared, "sender": sender,
    }


def text_lines(file_id, text_lines_):
    return [{"file_id": file_id, "line_no": i + 1, "line": t} for i, t in enumerate(text_lines_)]


def write_zone(root, *, files=(), csv=(), json=(), drops=(), snapshots=(), senders=()):
    os.makedirs(root, exist_ok=True)
    for name, rows, schema in (
        ("landing_files", files, FILES_SCHEMA),
        ("csv_lines", csv, LINES_SCHEMA),
        ("json_lines", json, LINES_SCHEMA),
        ("customer_drops", drops, DROPS_SCHEMA),
        ("customer_snapshots", snapshots, SNAP_SCHEMA),
        ("sender_contacts", senders, SENDERS_SCHEMA),
    ):
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(root, f"{name}.parquet"))
    return root
