"""Writing DataFrames to catalog tables.

Four save modes, case-insensitive: ``overwrite`` (the default; create or replace), ``append``
(add rows by column name, create if absent), ``ignore`` (write only if absent) and ``error`` /
``errorifexists`` (fail if present). Any other name is rejected before anything is written.

Hazards handled here:

* appending (or ignoring) to a location that already holds files while the catalog has
  forgotten the table would silently replace those files, so the location is registered first
  (with its partitions) and the write then goes through the existing table;
* partition columns are validated against the data before a write starts;
* overwriting an existing table writes the new rows once, as a table and folder of their own, and
  then exchanges the names, so a load that fails at any point leaves the old table as it was;
* replacing single partitions uses an explicit dynamic-overwrite insert, restoring the session
  setting afterwards, so other partitions are never wiped;
* a storage format the session lacks (such as Delta without its plugin) fails with Spark's
  error; nothing falls back to another format.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import catalog, workspace

MODES = {"overwrite": "overwrite", "append": "append", "ignore": "ignore", "error": "errorifexists", "errorifexists": "errorifexists"}


def normalize_mode(mode: str | None) -> str:
    """Spark save-mode name for ``mode``; raises ``ValueError`` on an unknown name."""
    key = (mode or "overwrite").strip().lower()
    if key not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; use overwrite, append, ignore or error")
    return MODES[key]


def validate_partition_columns(df: DataFrame, partition_by: Sequence[str] | None) -> list[str]:
    cols = list(partition_by or [])
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns {missing} are not in the data; columns are {df.columns}")
    return cols


def rename_table(spark: SparkSession, table: str, new: str) -> None:
    """Rename a table. A managed table's files move along, so its partitions are found anew."""
    spark.sql(f"ALTER TABLE {catalog.quote_ident(table)} RENAME TO {catalog.quote_ident(new)}")
    if any(c.isPartition for c in spark.catalog.listColumns(new)):
        spark.sql(f"MSCK REPAIR TABLE {catalog.quote_ident(new)} SYNC PARTITIONS")


@contextmanager
def replacement(spark: SparkSession, table: str, path: str | None = None) -> Iterator[tuple[str, str | None]]:
    """The name and folder of a new table that takes the place of ``table`` when the block ends.

    If the block fails, the new table is dropped and the old one stays as it was; if it creates no
    table, nothing changes. Should the session die between the renames, both tables are still
    there, under ``table`` followed by ``__old_`` or ``__new_``. The files of an external table that
    is replaced stay where they are, as they do when it is dropped; the new ones are in a folder
    beside ``path``, which the table's details name.
    """
    mark = uuid.uuid4().hex[:12]
    draft, old = f"{table}__new_{mark}", f"{table}__old_{mark}"
    exists = catalog.table_exists(spark, table)
    try:
        yield draft, f"{path.rstrip('/')}-{mark}" if path and exists else path
    except BaseException:
        catalog.drop_table(spark, draft)
        raise
    if not catalog.table_exists(spark, draft):
        return
    if exists:
        rename_table(spark, table, old)
    try:
        rename_table(spark, draft, table)
    except BaseException:
        if exists:
            rename_table(spark, old, table)
        raise
    if exists:
        catalog.drop_table(spark, old)


def write_table(
    df: DataFrame,
    table: str,
    mode: str | None = "overwrite",
    *,
    format: str = "parquet",
    path: str | None = None,
    partition_by: Sequence[str] | None = None,
    options: dict | None = None,
    extend: bool = False,
) -> str:
    """Save ``df`` as catalog table ``table`` and return the Spark mode used.

    With ``path`` the table is external (its files survive a drop); without it the table is
    managed and lives under the warehouse directory. Rows added to an existing table go where that
    table is, whatever ``path`` says. With ``extend``, appended rows may bring new columns, which the
    table then gets, and may lack others, which are NULL in them.
    """
    spark = df.sparkSession
    save_mode = normalize_mode(mode)
    cols = validate_partition_columns(df, partition_by)
    exists = catalog.table_exists(spark, table)
    if path is not None and not exists and save_mode in ("append", "ignore") and workspace.has_data_files(spark, path, format):
        catalog.register_location(spark, table, path, format=format, partition_by=cols or None)
        exists = True
    if exists and save_mode == "append" and extend:
        df = catalog.extend_to(df, table)
    elif exists and save_mode == "append":
        target_cols = spark.table(table).columns
        extra = [c for c in df.columns if c not in target_cols]
        if extra:
            raise ValueError(f"columns {extra} are not in table {table}")
    writer = df.write.format(format).options(**(options or {}))
    if cols:
        writer = writer.partitionBy(*cols)
    if exists and save_mode == "overwrite":
        with replacement(spark, table, path) as (draft, folder):
            (writer.option("path", folder) if folder else writer).mode("errorifexists").saveAsTable(draft)
        return save_mode
    if path is not None and not exists:
        writer = writer.option("path", path)
    writer.mode(save_mode).saveAsTable(table)
    return save_mode


def replace_day(df: DataFrame, table: str, day: dt.date, column: str = "load_dt") -> None:
    """Make one day's partition hold exactly ``df``, also when ``df`` has no rows."""
    if not df.isEmpty():
        return replace_partitions(df.withColumn(column, F.lit(day)), table)
    spark = df.sparkSession
    partition = f"{catalog.quote_ident(column)} = DATE'{day}'"
    none = spark.createDataFrame([], spark.table(table).drop(column).schema)
    spark.sql(f"INSERT OVERWRITE {catalog.quote_ident(table)} PARTITION ({partition}) SELECT * FROM {{none}}", none=none)
    spark.catalog.refreshTable(table)


def replace_days(df: DataFrame, table: str, days: Sequence[dt.date], column: str = "load_dt") -> None:
    """Make the partitions of ``days`` hold exactly ``df``, which has rows of no other days."""
    spark = df.sparkSession
    held = {r[0] for r in spark.table(table).where(F.col(column).isin(list(days))).select(column).distinct().collect()}
    emptied = held - {r[0] for r in df.select(column).distinct().collect()} if held else held
    replace_partitions(df.hint("rebalance", column), table)
    for day in sorted(emptied):
        replace_day(df.where("false").drop(column), table, day, column)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Overwrite only the partitions of ``table`` that occur in ``df``; others are untouched."""
    spark = df.sparkSession
    target = spark.table(table)
    missing = [c for c in target.columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} of table {table} are not in the data")
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*target.columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)
    # Replaced partitions leave earlier file listings of the table stale; drop them.
    spark.catalog.refreshTable(table)
