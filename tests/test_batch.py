"""One batch over sources that load, are absent or are broken, and what is checked after a load."""

from __future__ import annotations

import os
import uuid

from landing_fixtures import file_row, text_lines, write_zone

from lakeload.plans import ingest

FILES = [file_row(1, "csv", "2024-01-01"), file_row(2, "json", "2024-01-01"), file_row(3, "parquet", "2024-01-01")]


def test_a_skipped_or_failed_source_keeps_its_table(spark, scratch):
    database = f"batch_{uuid.uuid4().hex[:8]}"
    csv = text_lines(1, ["customer_id,amount", "1,5", "2,6"])
    zone = write_zone(os.path.join(scratch, "first"), files=FILES, csv=csv, json=text_lines(2, ['{"customer_id": 3}', "{"]), drops=[{"file_id": 3, "customer_id": 4}])
    outcome = lambda folder: {r.source: (r.table_name, r.status, r.rows) for r in ingest.ingest_batch(spark, folder, "2024-01-02", database).collect()}
    assert outcome(zone) == {"csv": ("customer_csv", "loaded", 2), "json": ("customer_json", "loaded", 2), "parquet": ("customer_parquet", "loaded", 1)}

    later = write_zone(os.path.join(scratch, "later"), files=FILES, csv=csv[:2])
    with open(os.path.join(later, "customer_drops.parquet"), "wb") as broken:
        broken.write(b"made-up bytes that are no Parquet file")
    assert outcome(later) == {"csv": ("customer_csv", "loaded", 1), "json": ("customer_json", "skipped", None), "parquet": ("customer_parquet", "failed", None)}
    ids = lambda table: sorted(str(r.customer_id) for r in spark.table(f"{database}.{table}").collect())
    assert (ids("customer_csv"), ids("customer_json"), ids("customer_parquet")) == (["1"], ["3", "None"], ["4"])


def test_counts_after_a_load(spark, scratch):
    database = f"batch_{uuid.uuid4().hex[:8]}"
    zone = write_zone(os.path.join(scratch, "zone"), files=FILES, csv=text_lines(1, ["customer_id,amount", "1,5", "1,5", "x"]), drops=[{"file_id": 3}] * 3)
    assert [tuple(r) for r in ingest.verify_load(spark, zone, "2024-01-02", database).collect()] == [("customer_csv", True, 3, 13)]
    counts = {r.source: tuple(r)[1:] for r in ingest.reconcile_row_counts(spark, zone, "2024-01-02", database).collect()}
    assert counts == {"csv": (3, 3, True), "json": (None, None, None), "parquet": (3, 3, True)}
