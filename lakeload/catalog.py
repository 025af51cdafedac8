"""Table management on the session catalog: databases, declarations, truncate, drop, describe.

Every identifier is backtick-quoted before it reaches SQL. These are driver-side catalog
commands; the only executor work is the empty rewrite that truncates an external table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeload import workspace


def quote_ident(name: str) -> str:
    """Backtick-quote a possibly qualified name: ``db.t`` becomes ```db`.`t```."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def _sql_string(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, comment: str | None = None, location: str | None = None) -> None:
    """Create the database if it is absent (with an optional comment and location)."""
    sql = f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}"
    if comment:
        sql += f" COMMENT {_sql_string(comment)}"
    if location:
        sql += f" LOCATION {_sql_string(location)}"
    spark.sql(sql)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def tables_exist(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``(table_name, table_exists)`` for each name asked."""
    rows = [(n, table_exists(spark, n)) for n in names]
    return spark.createDataFrame(rows, "table_name string, table_exists boolean")


def create_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    *,
    format: str = "parquet",
    location: str | None = None,
    partition_by: Sequence[str] | None = None,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Declare a typed table if it is absent.

    With ``location`` it is external over existing (or future) files. Partition columns are
    listed once, in the column list; ``PARTITIONED BY`` names them without repeating types.
    """
    sql = f"CREATE TABLE IF NOT EXISTS {quote_ident(name)} ({schema_ddl}) USING {format}"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(quote_ident(c) for c in partition_by) + ")"
    if location:
        sql += f" LOCATION {_sql_string(location)}"
    if comment:
        sql += f" COMMENT {_sql_string(comment)}"
    if properties:
        sql += " TBLPROPERTIES (" + ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items()) + ")"
    spark.sql(sql)
    if partition_by and location and workspace.has_data_files(spark, location, format):
        discover_partitions(spark, name)


def register_location(
    spark: SparkSession,
    name: str,
    location: str,
    *,
    format: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Register existing files at ``location`` as table ``name``, taking the schema from them."""
    schema = spark.read.format(format).load(location).schema
    data_cols = [f for f in schema.fields if f.name not in set(partition_by or [])]
    part_cols = [schema[c] for c in (partition_by or []) if c in schema.fieldNames()]
    ddl = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in data_cols + part_cols)
    create_table(spark, name, ddl, format=format, location=location, partition_by=partition_by)


def extend_to(df: DataFrame, table: str) -> DataFrame:
    """Add the columns of ``df`` that ``table`` lacks to the table's definition, and those that ``df``
    lacks to ``df`` as NULL. Names are compared without regard to case."""
    spark = df.sparkSession
    known = {c.lower() for c in spark.table(table).columns}
    new = [f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {quote_ident(table)} ADD COLUMNS ({', '.join(new)})")
    present = {c.lower(): c for c in df.columns}
    columns = [
        (F.col(f"`{present[f.name.lower()]}`") if f.name.lower() in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in spark.table(table).schema.fields
    ]
    return df.select(*columns)


def discover_partitions(spark: SparkSession, name: str) -> None:
    """Register partition directories already present under a partitioned table's location."""
    spark.catalog.recoverPartitions(name)


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    """Unregister a table. External files stay; a managed table's files are removed."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{quote_ident(name)}")


def _is_external(spark: SparkSession, name: str) -> bool:
    return table_detail(spark, name).get("Type", "").upper() == "EXTERNAL"


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove every row and keep the definition, for managed and external tables alike.

    Spark refuses ``TRUNCATE`` on external tables, so those are rewritten empty with a static
    overwrite (forced even when the session prefers dynamic partition overwrite, which would
    otherwise keep every partition). Either the table ends empty or an error is raised.
    """
    if not _is_external(spark, name):
        spark.sql(f"TRUNCATE TABLE {quote_ident(name)}")
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        empty = spark.table(name).limit(0)
        spark.createDataFrame([], empty.schema).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)
    remaining = spark.table(name).limit(1).count()
    if remaining:
        raise RuntimeError(f"truncate left rows in {name}")


def table_detail(spark: SparkSession, name: str) -> dict[str, str]:
    """The detail section of ``DESCRIBE TABLE EXTENDED`` (Provider, Type, Location, ...)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}").collect()
    detail, in_detail = {}, False
    for r in rows:
        col = (r["col_name"] or "").strip()
        if col.startswith("# Detailed Table Information"):
            in_detail = True
            continue
        if in_detail and col and not col.startswith("#"):
            detail[col] = r["data_type"]
    return detail


_DESCRIBE_SCHEMA = StructType(
    [StructField("section", StringType()), StructField("name", StringType()), StructField("value", StringType())]
)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns and details as ``(section, name, value)`` rows; a missing table raises.

    Columns come under section ``column`` (value: the type) and details under ``detail``, so a
    column named like a detail (``Location``) never overwrites it.
    """
    if not table_exists(spark, name):
        raise ValueError(f"table {name} does not exist")
    table = spark.table(name)
    rows = [("column", f.name, f.dataType.simpleString()) for f in table.schema.fields]
    rows += [("detail", k, v) for k, v in table_detail(spark, name).items()]
    return spark.createDataFrame(rows, _DESCRIBE_SCHEMA)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """``(database_name, table_name)`` of the database's tables, without temporary views."""
    rows = [(database, t.name) for t in spark.catalog.listTables(database) if not t.isTemporary]
    return spark.createDataFrame(rows, "database_name string, table_name string")


def list_databases(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(d.name,) for d in spark.catalog.listDatabases()], "database_name string")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by name; an unknown name raises instead of returning nothing."""
    return spark.table(name)


def row_and_column_count(spark: SparkSession, name: str) -> DataFrame:
    """One row ``(row_count, column_count)`` for a table."""
    table = spark.table(name)
    return table.agg(F.count(F.lit(1)).alias("row_count")).withColumn("column_count", F.lit(len(table.columns)))
