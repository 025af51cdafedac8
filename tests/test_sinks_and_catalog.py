"""Write modes, locations and table management on the session catalog."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from lakeload import catalog, sinks
from lakeload.sources import readers


def _db(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, name, comment="test database")
    return name


def _rows(spark, ids, day="2024-03-01"):
    return spark.createDataFrame([(i, f"n{i}", dt.date.fromisoformat(day)) for i in ids], "id bigint, name string, load_dt date")


def _ids(spark, table):
    return sorted(r.id for r in spark.table(table).collect())


@pytest.mark.parametrize("mode", ["overwrite", "append", "ignore", "error"])
def test_modes_on_absent_target_create_the_table(spark, scratch, mode):
    t = f"{_db(spark)}.t"
    sinks.write_table(_rows(spark, [1, 2]), t, mode.upper(), path=os.path.join(scratch, "t"))
    assert _ids(spark, t) == [1, 2]


def test_modes_on_present_target(spark, scratch):
    db = _db(spark)
    for mode, expected in (("overwrite", [3]), ("append", [1, 2, 3]), ("ignore", [1, 2])):
        t = f"{db}.{mode}"
        loc = os.path.join(scratch, mode)
        sinks.write_table(_rows(spark, [1, 2]), t, "overwrite", path=loc)
        sinks.write_table(_rows(spark, [3]), t, mode, path=loc)
        assert _ids(spark, t) == expected
    t = f"{db}.err"
    sinks.write_table(_rows(spark, [1]), t, "error", path=os.path.join(scratch, "err"))
    with pytest.raises(Exception, match="err"):
        sinks.write_table(_rows(spark, [2]), t, "errorifexists", path=os.path.join(scratch, "err"))
    assert _ids(spark, t) == [1]


@pytest.mark.parametrize("mode,expected", [("append", [1, 2, 3]), ("ignore", [1, 2])])
def test_unregistered_location_keeps_its_files(spark, scratch, mode, expected):
    db = _db(spark)
    t, loc = f"{db}.t", os.path.join(scratch, "t")
    sinks.write_table(_rows(spark, [1, 2]), t, "overwrite", path=loc)
    catalog.drop_table(spark, t)
    sinks.write_table(_rows(spark, [3]), t, mode, path=loc)
    assert _ids(spark, t) == expected


def test_unknown_mode_and_missing_partition_column_fail_before_writing(spark, scratch):
    t = f"{_db(spark)}.t"
    with pytest.raises(ValueError, match="unknown write mode"):
        sinks.write_table(_rows(spark, [1]), t, "upsert", path=os.path.join(scratch, "t"))
    with pytest.raises(ValueError, match="partition columns"):
        sinks.write_table(_rows(spark, [1]), t, "overwrite", path=os.path.join(scratch, "t"), partition_by=["nope"])
    assert not catalog.table_exists(spark, t)
    assert not os.path.exists(os.path.join(scratch, "t"))


def test_append_binds_by_name(spark, scratch):
    t = f"{_db(spark)}.t"
    sinks.write_table(_rows(spark, [1]), t, "overwrite", path=os.path.join(scratch, "t"))
    df = _rows(spark, [2])
    sinks.write_table(df.select("load_dt", "name", "id"), t, "append", path=os.path.join(scratch, "t"))
    assert sorted((r.id, r.name) for r in spark.table(t).collect()) == [(1, "n1"), (2, "n2")]


def test_replace_partitions_touches_only_batch_days(spark, scratch):
    t = f"{_db(spark)}.t"
    both = _rows(spark, [1, 2], "2024-01-31").unionByName(_rows(spark, [3], "2024-02-29"))
    sinks.write_table(both, t, "overwrite", path=os.path.join(scratch, "t"), partition_by=["load_dt"])
    for _ in range(2):
        sinks.replace_partitions(_rows(spark, [4], "2024-02-29"), t)
    assert _ids(spark, t) == [1, 2, 4]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_unavailable_format_fails_without_fallback(spark, scratch):
    t = f"{_db(spark)}.t"
    with pytest.raises(Exception, match="(?i)delta"):
        sinks.write_table(_rows(spark, [1]), t, "overwrite", format="delta", path=os.path.join(scratch, "t"))
    assert not catalog.table_exists(spark, t)
    with pytest.raises(Exception, match="(?i)delta"):
        catalog.create_table(spark, t, "id bigint, load_dt date", format="delta", partition_by=["load_dt"])
    assert not catalog.table_exists(spark, t)
    with pytest.raises(RuntimeError, match="Delta"):
        readers.read_delta(spark, os.path.join(scratch, "t")).collect()


def test_managed_table_lives_in_warehouse_and_drop_removes_files(spark):
    t = f"{_db(spark)}.m"
    sinks.write_table(_rows(spark, [1]), t)
    detail = catalog.table_detail(spark, t)
    assert detail["Type"] == "MANAGED"
    path = detail["Location"].replace("file:", "")
    assert os.path.exists(path)
    catalog.drop_table(spark, t)
    assert not os.path.exists(path)


def test_same_table_name_in_two_databases_is_independent(spark, scratch):
    a, b = f"{_db(spark)}.t", f"{_db(spark)}.t"
    sinks.write_table(_rows(spark, [1]), a, path=os.path.join(scratch, "a"))
    sinks.write_table(_rows(spark, [2]), b, path=os.path.join(scratch, "b"))
    assert _ids(spark, a) == [1] and _ids(spark, b) == [2]


def test_truncate_external_and_managed(spark, scratch):
    db = _db(spark)
    ext, man = f"{db}.ext", f"{db}.man"
    sinks.write_table(_rows(spark, [1, 2]), ext, path=os.path.join(scratch, "ext"), partition_by=["load_dt"])
    sinks.write_table(_rows(spark, [1, 2]), man)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        catalog.truncate_table(spark, ext)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    catalog.truncate_table(spark, man)
    for t in (ext, man):
        assert catalog.row_and_column_count(spark, t).first() == (0, 3)


def test_drop_external_keeps_files_and_if_exists(spark, scratch):
    t, loc = f"{_db(spark)}.t", os.path.join(scratch, "t")
    sinks.write_table(_rows(spark, [1, 2]), t, path=loc)
    catalog.drop_table(spark, t)
    catalog.drop_table(spark, t, if_exists=True)
    with pytest.raises(Exception):
        catalog.drop_table(spark, t, if_exists=False)
    assert spark.read.parquet(loc).count() == 2


def test_describe_keeps_columns_and_details_apart(spark, scratch):
    t = f"{_db(spark)}.t"
    df = spark.createDataFrame([(1, "x")], "id bigint, Location string")
    sinks.write_table(df, t, path=os.path.join(scratch, "t"))
    rows = {(r.section, r.name): r.value for r in catalog.describe_table(spark, t).collect()}
    assert rows[("column", "Location")] == "string" and rows[("column", "id")] == "bigint"
    assert rows[("detail", "Provider")] == "parquet" and rows[("detail", "Type")] == "EXTERNAL"
    assert rows[("detail", "Location")].endswith("/t")
    with pytest.raises(ValueError):
        catalog.describe_table(spark, f"{t}_missing")


def test_list_tables_excludes_temp_views(spark, scratch):
    db = _db(spark)
    sinks.write_table(_rows(spark, [1]), f"{db}.a", path=os.path.join(scratch, "a"))
    spark.range(1).createOrReplaceTempView("a_view")
    assert [tuple(r) for r in catalog.list_tables(spark, db).collect()] == [(db, "a")]
    assert db in [r.database_name for r in catalog.list_databases(spark).collect()]


def test_create_table_partitioned_declares_column_once_and_discovers(spark, scratch):
    db = _db(spark)
    loc = os.path.join(scratch, "p")
    _rows(spark, [1, 2], "2024-01-31").unionByName(_rows(spark, [3], "2024-02-29")).write.partitionBy("load_dt").parquet(loc)
    t = f"{db}.p"
    catalog.create_table(spark, t, "id bigint, name string, load_dt date", location=loc, partition_by=["load_dt"], properties={"k": "v"})
    counts = {r.load_dt.isoformat(): r.n for r in spark.table(t).groupBy("load_dt").agg(F.count("*").alias("n")).collect()}
    assert counts == {"2024-01-31": 2, "2024-02-29": 1}
    assert spark.table(t).columns == ["id", "name", "load_dt"]


def test_readers_on_small_files(spark, scratch):
    # Files made up for the test: a short and a long CSV row, a quoted empty field, a broken
    # JSON line and a pretty-printed JSON array.
    csv_path = os.path.join(scratch, "c.csv")
    with open(csv_path, "w") as f:
        f.write('a,b,c\n1,2\n3,4,5,6\n7,"",9\n')
    rows = readers.read_csv(spark, csv_path).orderBy("a").collect()
    assert [tuple(r) for r in rows] == [(1, 2, None), (3, 4, 5), (7, None, 9)]
    json_path = os.path.join(scratch, "j.json")
    with open(json_path, "w") as f:
        f.write('{"a": 1}\n{"a": \n')
    df = readers.read_json(spark, json_path)
    assert "_corrupt_record" in df.columns
    arr_path = os.path.join(scratch, "arr.json")
    with open(arr_path, "w") as f:
        f.write('[\n  {"a": 1},\n  {"a": 2}\n]\n')
    assert readers.read_by_format(spark, arr_path, "JSON", multiline=True).count() == 2
    status, frame = readers.read_optional_source(spark, "missing/dir", "csv", root=scratch)
    assert status == "skipped" and frame is None
    assert readers.infer_schema(readers.read_csv(spark, csv_path)).collect()[0] == (1, "a", "int")


def test_quoted_csv_with_schema_and_dated_folders(spark, scratch):
    # A file made up for the test: an escaped quote, a comma and a line break inside quotes.
    path = os.path.join(scratch, "q.csv")
    with open(path, "w") as f:
        f.write('id,name,note\n1,"Al \\"Big\\" Smith","a, b\nc"\n2,Bo,\n')
    df = readers.read_csv_quoted(spark, path, schema="id bigint, name string, note string")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, 'Al "Big" Smith', "a, b\nc"), (2, "Bo", None)]
    day = dt.date(2024, 3, 5)
    folder = readers.day_paths(os.path.join(scratch, "drops"), day)
    assert folder.endswith("drops/2024/03/05")
    spark.range(4).write.parquet(folder)
    assert readers.read_dated_path(spark, os.path.join(scratch, "drops"), day).count() == 4
    assert readers.join_root("s3a://b/root", "x/y") == "s3a://b/root/x/y"
    assert readers.join_root("s3a://b/root", "/abs/y") == "/abs/y"
    with pytest.raises(Exception):
        readers.read_by_format(spark, folder, "no_such_format").schema


@pytest.mark.parametrize("external", [False, True])
@pytest.mark.parametrize("partition_by", [None, ["day"]])
def test_failed_overwrite_keeps_the_old_rows(spark, scratch, external, partition_by):
    table = f"{_db(spark)}.kept"
    path = os.path.join(scratch, "kept") if external else None
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id int, day string")
    sinks.write_table(good, table, path=path, partition_by=partition_by)
    fails = good.withColumn("id", F.expr("if(id = 2, raise_error('bad row'), id)").cast("int"))
    with pytest.raises(Exception, match="bad row"):
        sinks.write_table(fails, table, path=path, partition_by=partition_by)
    assert sorted(spark.table(table).select("id", "day").collect()) == [(1, "a"), (2, "b")]
    sinks.write_table(good.limit(1), table, path=path, partition_by=partition_by)
    assert spark.table(table).count() == 1
