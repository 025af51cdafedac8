"""Order facts and masked customers on small made-up tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from landing_fixtures import file_row, text_lines, write_zone

from lakeload.plans import gold


def test_every_order_has_one_row(spark):
    day = dt.datetime(2024, 1, 5, 23, 30)
    orders = spark.createDataFrame([(1, 7, 10.0, day), (2, 8, 5.0, day), (3, 99, 1.0, None), (4, None, None, day)],
                                   "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp")
    lines = spark.createDataFrame([(1, 2.0, 100.0, 0.1), (1, 2.0, 100.0, 0.1), (1, None, 50.0, None), (2, None, None, 0.0), (50, 1.0, 1.0, 0.0)],
                                  "l_orderkey long, l_quantity double, l_extendedprice double, l_discount double")
    customers = spark.createDataFrame([(7, "Ann ", "AUTO", 1), (8, "Bob", None, 5)], "c_custkey long, c_name string, c_mktsegment string, c_nationkey int")
    nations = spark.createDataFrame([(1, "PERU")], "n_nationkey int, n_name string")
    got = [tuple(r) for r in gold.order_facts(orders, lines, customers, nations).orderBy("order_key").collect()]
    assert got == [
        (1, day.date(), 7, "Ann ", "AUTO", "PERU", 10.0, 3, 4.0, 180.0), (2, day.date(), 8, "Bob", None, None, 5.0, 1, None, None),
        (3, None, 99, None, None, None, 1.0, 0, None, None), (4, day.date(), None, None, None, None, None, 0, None, None),
    ]


def test_masked_people_still_match_and_no_plain_value_is_stored(spark, scratch):
    # Made-up people.
    csv = ["customer_id,customer_name,email,city", "1, Ann LEE ,A@B.org,Oslo", "2,\tann lee,a@b.ORG ,Rome", "3, \t ,,Ulm"]
    drops = [{"file_id": 2, "customer_id": 4, "customer_name": "Ann Lee", "email": "É@b.org", "city": "Bonn"}]
    files = [file_row(1, "csv", "2024-01-01"), file_row(2, "parquet", "2024-01-01")]
    zone = write_zone(os.path.join(scratch, "zone"), files=files, csv=text_lines(1, csv), drops=drops)
    table = gold.publish_masked_customers(spark, zone, "s3cret", load_date="2024-04-01", database=f"masked_{uuid.uuid4().hex[:8]}")
    rows = {r.customer_id: r for r in table.collect()}
    mask = lambda text: hashlib.sha256(f"s3cret{text}".encode()).hexdigest()
    assert rows[1].customer_name == rows[2].customer_name == rows[4].customer_name == mask("ann lee")
    assert rows[1].email == rows[2].email == mask("a@b.org") and rows[4].email == mask("É@b.org")
    assert rows[3].customer_name is None and rows[3].email is None and rows[3].city == "Ulm"
    stored = b"".join(open(f.removeprefix("file:"), "rb").read() for f in table.inputFiles()).lower()
    assert b"ulm" in stored and b"ann lee" not in stored and b"b.org" not in stored
