"""Folders of real files into one table: headers, options, outcomes per path."""

from __future__ import annotations

import json
import os
import uuid
from decimal import Decimal

import pytest

from lakeload import catalog
from lakeload.plans.files import FileSource, load_files
from lakeload.sources import readers


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture()
def landed(spark, scratch):
    """Made-up customer files of every kind, as senders with different habits write them."""
    csv = os.path.join(scratch, "csv")
    _write(csv, "a b.csv", 'customer_id,customer_name,amount,address\n1, Ann ,1.005,"1 High St\nFlat \\"2\\""\n\n2,Bob,n/a\n')
    _write(csv, "c[1].csv", "amount,notes,customer_id\n7.5,hello,3\n8,x,4.0,surplus\n")
    _write(csv, "empty.csv", "")
    _write(os.path.join(scratch, "semicolons"), "d.txt", "customer_id;email\n5; e@x.org \n")
    lines = [json.dumps({"amount": 1.2e3, "customer_id": "6", "zip_code": "00123"}), '{"customer_id": 7, "ama', "", '{"customer_id": 8}']
    _write(os.path.join(scratch, "json"), "e.jsonl", "\n".join(lines) + "\n")
    _write(os.path.join(scratch, "documents"), "f.json", json.dumps([{"customer_id": 9}, {"customer_id": 10, "is_active": "yes"}], indent=2))
    spark.range(11, 13).selectExpr("id AS customer_id", "0.125D AS amount").write.parquet(os.path.join(scratch, "parquet"))
    _write(os.path.join(scratch, "broken"), "g.parquet", "this is no Parquet file")
    return scratch


def test_every_path_loads_by_its_own_rules(spark, landed):
    table = f"files_{uuid.uuid4().hex[:8]}.customers"
    source = lambda name, fmt, **options: FileSource(os.path.join(landed, name), fmt, options)
    sources = [source("csv", "CSV"), source("semicolons", "csv", sep=";", pathGlobFilter="*.txt"), source("json", "Json"),
               source("documents", "json", multiLine="true"), source("parquet", "parquet"), source("broken", "parquet"), source("nowhere", "csv")]
    report = {os.path.basename(r.path): (r.status, r.records) for r in load_files(spark, sources, table, load_date="2024-04-01").collect()}
    assert report == {"csv": ("loaded", 4), "semicolons": ("loaded", 1), "json": ("loaded", 3), "documents": ("loaded", 2),
                      "parquet": ("loaded", 2), "broken": ("failed", None), "nowhere": ("skipped", None)}
    rows = {r.customer_id: r for r in spark.table(table).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12]
    assert rows[1].address == '1 High St\nFlat "2"' and rows[1].amount == Decimal("1.01") and rows[1].customer_name == " Ann "
    assert rows[2].amount is None and rows[3].amount == Decimal("7.50") and rows[5].email == "e@x.org"
    assert rows[6].amount == 1200 and rows[6].zip_code == "00123" and rows[10].is_active and rows[11].amount == Decimal("0.13")
    assert {r.source_system for r in rows.values()} == {"csv", "json", "parquet"}

    assert load_files(spark, sources[-2:], table).where("status = 'loaded'").count() == 0
    assert spark.table(table).count() == 11
    load_files(spark, sources[1:2], table, mode="append", load_date="2024-04-02")
    assert spark.table(table).count() == 12
    load_files(spark, sources[1:2], table)
    assert spark.table(table).count() == 1
    assert [t.name for t in spark.catalog.listTables(table.split(".")[0]) if not t.isTemporary] == ["customers"]


def test_modes_that_keep_a_table_are_refused(spark, landed):
    with pytest.raises(ValueError, match="overwrite or append"):
        load_files(spark, [], "no_such_db.t", mode="ignore")
    assert not catalog.table_exists(spark, "no_such_db.t")


def test_numbers_of_a_document_are_not_read_one_by_one(spark, scratch):
    path = os.path.join(scratch, "numbers.json")
    _write(scratch, "numbers.json", json.dumps([{"customer_id": i, "amount": i + 0.5} for i in range(20_000)], indent=1))
    statistics = lambda: sum(x.getBytesRead() for x in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())
    before = statistics()
    rows = readers.read_json(spark, path, multiline=True, schema="customer_id string, amount string").where("amount LIKE '%.5'")
    assert rows.count() == 20_000
    assert statistics() - before < 3 * os.path.getsize(path)
