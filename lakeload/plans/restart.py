"""Restartable, file-grained ingest of every landed file into the consolidated table.

A run reads and cleans all pending files at once, into a table of its own in the shared folder that
is cut into chunks of files in arrival order. It then takes chunk after chunk: appends the files'
rows to the table, partitioned by load date, and then the file ids to a commit log. So the costly
part does not depend on how often progress is committed, and only one chunk's file ids reach the
driver at a time. On restart, committed files are skipped. What a run left in the table without
logging it, wholly or in part, is removed first, by rewriting the days of those files alone. So any
stop and restart gives the same table as one uninterrupted run.

Where the cleaned rows of a run are is noted beside the commit log once they are complete, so the next
run takes up those of the files that were not committed instead of reading the files again. Files that
have been announced anew since then, say with another arrival time, are read again.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import catalog, sinks, workspace
from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.plans import ingest, maintenance
from lakeload.sources.json_text import CORRUPT
from lakeload.sources.landing import FORMATS, LandingZone

log = logging.getLogger(__name__)

#: Chunks of a run whose size the caller leaves open: what a stop can cost is one of them.
CHUNKS = 6
RESTART_COLUMNS = [*TARGET_COLUMNS, "source_system", "file_id", "load_dt"]
RESTART_DDL = ", ".join([f"{c} {ingest.TARGET_TYPES[c]}" for c in TARGET_COLUMNS] + ["source_system string", "file_id bigint", "load_dt date"])
PLAN_COLUMNS = ["file_id", "format", "arrived_ts", "load_dt"]


def committed_files(spark: SparkSession, commit_log: str) -> DataFrame:
    """Ids of the files that the log holds; none only if it has not been started."""
    if not workspace.has_data_files(spark, commit_log):
        return spark.createDataFrame([], "file_id bigint")
    return spark.read.parquet(commit_log).select("file_id").distinct()


def commit_files(spark: SparkSession, file_ids: Sequence[int], commit_log: str) -> None:
    spark.createDataFrame([(i,) for i in file_ids], "file_id bigint").write.mode("append").parquet(commit_log)
    log.info("committed %d files", len(file_ids))


def _rows_of(zone: LandingZone, fmt: str) -> DataFrame:
    """Cleaned records of a zone's files of one format, stamped with each file's drop day."""
    raw = ingest.raw_source(zone, fmt)
    if fmt == "json":
        raw = raw.where(F.col(CORRUPT).isNull())
    days = zone.files_of(fmt).select("file_id", F.col("drop_date").alias("file_day"))
    cleaned = ingest.clean_source(raw.join(days, "file_id", "inner"), fmt, None, keep=("file_id", "file_day"))
    return cleaned.select(*TARGET_COLUMNS, F.lit(fmt).alias("source_system"), "file_id", F.col("file_day").alias("load_dt"))


def pending_files(zone: LandingZone, commit_log: str) -> DataFrame:
    """The landed files that the log does not hold."""
    files = zone.files().where(F.col("format").isin(list(FORMATS))).withColumn("load_dt", F.col("drop_date"))
    return files.join(committed_files(zone.spark, commit_log), "file_id", "left_anti").select(*PLAN_COLUMNS)


def _notes(commit_log: str) -> str:
    return f"{commit_log.rstrip('/')}-prepared"


def prepare_files(zone: LandingZone, pending: DataFrame, chunks: int, commit_log: str) -> tuple[DataFrame, DataFrame]:
    """Read and clean the pending files and note where their rows are; returns the plan and the rows.

    The plan has the files cut into arrival-ordered chunks by a distributed range partitioning,
    written once so that every chunk keeps the same files while the run proceeds.
    """
    spark = zone.spark
    plan_path, rows_path = workspace.fresh_location(spark, "ingest-plan"), workspace.fresh_location(spark, "ingest-rows")
    cut = pending.repartitionByRange(chunks, "arrived_ts", "file_id").withColumn("chunk", F.spark_partition_id())
    cut.write.partitionBy("chunk").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    part = zone.of_files(plan.select("file_id"))
    rows = reduce(DataFrame.unionByName, [_rows_of(part, r.format) for r in plan.select("format").distinct().collect()])
    placed = rows.join(plan.select("file_id", "chunk"), "file_id").hint("rebalance", "chunk", "load_dt")
    placed.write.partitionBy("chunk").parquet(rows_path)
    note = spark.range(0, 1, 1, 1).select(F.current_timestamp().alias("at"), F.lit(plan_path).alias("plan"), F.lit(rows_path).alias("rows"))
    note.write.mode("append").parquet(_notes(commit_log))
    return plan, _prepared_rows(spark, rows_path)


def _prepared_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{RESTART_DDL}, chunk int").parquet(path)


def left_prepared(spark: SparkSession, pending: DataFrame, commit_log: str) -> tuple[DataFrame, DataFrame] | None:
    """Plan and rows of the pending files that the last run had prepared, if they are still there.

    A run prepares files only after it has loaded what was left, so no earlier run can have left any.
    """
    if not workspace.has_data_files(spark, _notes(commit_log)):
        return None
    last = spark.read.parquet(_notes(commit_log)).orderBy(F.desc("at")).first()
    if not all(workspace.has_data_files(spark, path) for path in (last.plan, last.rows)):
        return None
    plan = workspace.cut_lineage(spark.read.parquet(last.plan).join(pending, PLAN_COLUMNS, "left_semi"))
    return plan, _prepared_rows(spark, last.rows).join(plan.select("file_id"), "file_id", "left_semi")


def load_chunks(plan: DataFrame, rows: DataFrame, table: str, commit_log: str) -> None:
    """Append the rows of each chunk of files to the table, then log its files."""
    for k in [r.chunk for r in plan.select("chunk").distinct().orderBy("chunk").collect()]:
        append_files(rows.where(F.col("chunk") == k).select(*RESTART_COLUMNS), table)
        commit_files(plan.sparkSession, [r.file_id for r in plan.where(F.col("chunk") == k).select("file_id").collect()], commit_log)


def restartable_ingest(
    spark: SparkSession,
    source_dir: str,
    table: str,
    location: str,
    commit_log: str,
    *,
    files_per_job: int | None = None,
) -> DataFrame:
    """Load every landed file with content exactly once into ``table`` at ``location``.

    Progress is committed after every ``files_per_job`` files, or else ``CHUNKS`` times a run.
    """
    zone = LandingZone(spark, source_dir)
    db = table.split(".")[0] if "." in table else None
    if db:
        catalog.create_database(spark, db)
    if not catalog.table_exists(spark, table):
        catalog.create_table(spark, table, RESTART_DDL, location=location, partition_by=["load_dt"])
    pending = pending_files(zone, commit_log)
    n = pending.count()
    if n == 0:
        return spark.table(table).select(*RESTART_COLUMNS)
    held = spark.table(table).select("load_dt", "file_id").join(pending, ["load_dt", "file_id"], "left_semi")
    maintenance.purge_rows(workspace.cut_lineage(held.select("file_id").distinct()), table, "file_id")
    left = left_prepared(spark, pending, commit_log)
    if left:
        load_chunks(*left, table, commit_log)
        pending = pending_files(zone, commit_log)
        n = pending.count()
    if n:
        chunks = math.ceil(n / files_per_job) if files_per_job else min(n, CHUNKS)
        load_chunks(*prepare_files(zone, pending, chunks, commit_log), table, commit_log)
    return spark.table(table).select(*RESTART_COLUMNS)


def append_files(rows: DataFrame, table: str) -> None:
    sinks.write_table(rows, table, "append", partition_by=["load_dt"])


def restart_interrupted_ingest(
    spark: SparkSession,
    source_dir: str,
    database: str = "etl_restart",
    table: str = "customer_consolidated",
    location: str | None = None,
    commit_log: str | None = None,
    files_per_job: int | None = None,
) -> DataFrame:
    """Run the restartable ingest to completion and return the consolidated table."""
    name = f"{database}.{table}"
    loc = location or ingest.table_location(spark, database, table)
    log_path = commit_log or workspace.location(spark, "commits", database, table)
    return restartable_ingest(spark, source_dir, name, loc, log_path, files_per_job=files_per_job)
