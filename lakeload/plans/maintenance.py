"""Rewrite single days of a partitioned table: purge customers from its history, merge small files.

The new rows of the days concerned are first written to a table of their own. Only when that is
complete do they replace the days, and only then is it dropped. If the replacing is interrupted, the next
call finishes it first, so no row is lost at any point; until then nothing else may write those days.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import catalog, sinks

FILE_BYTES = 128 << 20


def finish_rewrite(spark: SparkSession, table: str, layout: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Let a complete rewrite take the place of the days it holds."""
    complete = f"{table}__rewritten"
    if catalog.table_exists(spark, complete):
        sinks.replace_partitions(layout(spark.table(complete)), table)
        catalog.drop_table(spark, complete)


def rewrite_days(
    rows: DataFrame, table: str, column: str, *,
    check: Callable[[DataFrame], None] = lambda rows: None, layout: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Replace the days that occur in ``rows``, which may be derived from the table itself.

    ``check`` sees the new rows before anything is replaced and may refuse them by an exception.
    """
    spark, draft = rows.sparkSession, f"{table}__draft_{uuid.uuid4().hex[:12]}"
    try:
        sinks.write_table(rows, draft, "error", partition_by=[column])
        check(spark.table(draft))
        sinks.rename_table(spark, draft, f"{table}__rewritten")
    except BaseException:
        catalog.drop_table(spark, draft)
        raise
    finish_rewrite(spark, table, layout)


# --- purging -------------------------------------------------------------------------------


def deleted_customers(snapshots: DataFrame) -> DataFrame:
    """Customers of any full load that are missing from the last one."""
    last = snapshots.agg(F.max("load_id")).scalar()
    latest = snapshots.where("customer_id is not null").groupBy("customer_id").agg(F.max("load_id").alias("latest"))
    return latest.where(F.col("latest") < last).select("customer_id")


def purge_customers(deleted: DataFrame, table: str, column: str = "load_dt") -> list[dt.date]:
    """Remove all rows of the customers in ``deleted``; rows without a customer stay."""
    return purge_rows(deleted, table, "customer_id", column)


def purge_rows(deleted: DataFrame, table: str, key: str, column: str = "load_dt") -> list[dt.date]:
    """Remove the rows whose ``key`` is in ``deleted`` from a table partitioned by day.

    Returns the days that held any, which are the only ones whose files change. Rows without a
    key stay.
    """
    spark = deleted.sparkSession
    finish_rewrite(spark, table)
    held = spark.table(table)
    days = sorted(r[0] for r in held.join(deleted, key, "left_semi").select(column).distinct().collect())
    if not days:
        return days
    kept = held.where(F.col(column).isin(days)).join(deleted, key, "left_anti").select(held.columns)
    left = {r[0] for r in kept.select(column).distinct().collect()}
    rewrite_days(kept.hint("rebalance", column), table, column)
    for day in days:
        if day not in left:
            sinks.replace_day(held.where("false").drop(column), table, day, column)
    return days


def replace_files(rows: DataFrame, table: str, file_ids: Sequence[int], column: str = "load_dt") -> None:
    """Make a table partitioned by day hold exactly ``rows`` of the given files.

    Rows that it already holds of them, as after a repeated load, are removed first.
    """
    spark = rows.sparkSession
    finish_rewrite(spark, table)
    held = spark.table(table)
    if not held.where(F.col("file_id").isin(list(file_ids))).isEmpty():
        purge_rows(spark.createDataFrame([(i,) for i in file_ids], "file_id bigint"), table, "file_id", column)
    sinks.write_table(rows.select(held.columns).hint("rebalance", column), table, "append", partition_by=[column])


# --- merging files -------------------------------------------------------------------------


def day_files(table: DataFrame, column: str) -> DataFrame:
    """Per day: rows, data files and their size in bytes."""
    files = table.select(column, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    per_file = files.groupBy(column, "file").agg(F.count("*").alias("rows"), F.first("size").alias("size"))
    return per_file.groupBy(column).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def day_digests(rows: DataFrame, column: str) -> DataFrame:
    """Per day the number of rows and a sum over their hashes, which do not depend on their order."""
    hashed = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(rows.columns)]).cast("decimal(38,0)")
    return rows.groupBy(column).agg(F.count("*").alias("rows"), F.sum(hashed).alias("hashes"))


def compact_days(spark: SparkSession, table: str, column: str = "load_dt", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the data files of each day to one per started ``file_bytes``, without changing a row.

    Returns per day its rows and its files before and after. Days that have no more files than that
    are left alone, so a second call does nothing. The merged rows are compared with the old ones
    before these are replaced.
    """
    finish_rewrite(spark, table)
    held = spark.table(table)
    before = {r[column]: r for r in day_files(held, column).collect()}
    pieces = {day: -(-r.bytes // file_bytes) for day, r in before.items() if r.files > -(-r.bytes // file_bytes)}
    if pieces:
        chosen = held.where(F.col(column).isin(list(pieces)))
        count = F.create_map(*(F.lit(v) for pair in pieces.items() for v in pair))[F.col(column)]

        def check(rows: DataFrame) -> None:
            old, new = day_digests(chosen, column), day_digests(rows, column)
            if old.exceptAll(new).count() or new.exceptAll(old).count():
                raise RuntimeError(f"merged rows of {table} differ from the old ones; nothing was replaced")

        def layout(rows: DataFrame) -> DataFrame:
            piece = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), count)
            return rows.withColumn("_piece", piece).repartition(column, "_piece").drop("_piece")

        rewrite_days(chosen, table, column, check=check, layout=layout)
    after = {r[column]: r.files for r in day_files(spark.table(table), column).collect()}
    out = [(day, r.rows, r.files, after[day]) for day, r in before.items()]
    return spark.createDataFrame(out, f"{column} date, rows bigint, files_before bigint, files_after bigint")
