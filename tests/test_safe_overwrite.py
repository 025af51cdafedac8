"""An overwrite that fails, early or late, leaves the table that was there."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from lakeload import catalog, sinks


@pytest.fixture()
def database(spark):
    name = f"safe_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, name)
    return name


def _rows(spark, start, end):
    return spark.range(start, end).select("id", (F.col("id") % 3).alias("part"), F.lit("x").alias("text"))


def _ids(spark, table):
    return sorted(r.id for r in spark.table(table).collect())


def _all_tables(spark, database):
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


@pytest.mark.parametrize("external", [False, True])
@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_failed_overwrites_keep_the_old_rows(spark, scratch, database, external, partition_by):
    table, path = f"{database}.t", os.path.join(scratch, "t") if external else None
    write = lambda df, **more: sinks.write_table(df, table, "overwrite", path=path, **{"partition_by": partition_by, **more})
    write(_rows(spark, 0, 10))
    bad_row = F.when(F.col("id") == 19, F.raise_error(F.lit("broken source"))).otherwise(F.col("text"))
    with pytest.raises(Exception, match="broken source"):
        write(_rows(spark, 10, 20).withColumn("text", bad_row))
    with pytest.raises(Exception, match="(?i)codec"):
        write(_rows(spark, 10, 20), options={"compression": "no such codec"})
    with pytest.raises(Exception, match="(?i)partition"):
        write(_rows(spark, 10, 20), partition_by=["id", "part", "text"])
    assert _ids(spark, table) == list(range(10)) and _all_tables(spark, database) == ["t"]
    for start in (20, 30):
        write(_rows(spark, start, start + 10))
        assert _ids(spark, table) == list(range(start, start + 10)) and _all_tables(spark, database) == ["t"]
    sinks.write_table(_rows(spark, 40, 42), table, "append", path=path, partition_by=partition_by)
    assert _ids(spark, table) == [*range(30, 42)]
    if partition_by:
        assert spark.sql(f"SHOW PARTITIONS {table}").count() == 3


def test_a_name_that_cannot_be_exchanged_keeps_the_old_table(spark, database, monkeypatch):
    table = f"{database}.t"
    sinks.write_table(_rows(spark, 0, 5), table)
    rename = sinks.rename_table

    def failing(spark, name, new):
        if "__new_" in name:
            raise RuntimeError("the catalog is gone")
        rename(spark, name, new)

    monkeypatch.setattr(sinks, "rename_table", failing)
    with pytest.raises(RuntimeError):
        sinks.write_table(_rows(spark, 5, 9), table)
    assert _ids(spark, table) == list(range(5))


def test_a_table_may_be_overwritten_from_itself(spark, database):
    table = f"{database}.t"
    sinks.write_table(_rows(spark, 0, 5), table)
    sinks.write_table(spark.table(table).where("id > 2"), table)
    assert _ids(spark, table) == [3, 4]
    location = catalog.table_detail(spark, table)["Location"].removeprefix("file:")
    catalog.drop_table(spark, table)
    assert not os.path.exists(location)
    sinks.write_table(_rows(spark, 7, 8), table)
    assert _ids(spark, table) == [7]
