"""Structured Streaming jobs driven by file arrivals.

A landing system announces files as they land by dropping a small Parquet file with their
``landing_files`` rows, one or many, into an *arrivals* folder (as object-store event
notifications do). These jobs read that folder with ``readStream`` (oldest first, a bounded number of
announcements per micro-batch), look up each announced file's content in the landing zone
tables, and write with ``foreachBatch``.

Every sink write is idempotent per file, so a micro-batch replayed after a failure, or a
restart from the checkpoint, changes nothing: drops, alerts and per-file counts are appended
after removing what their table already holds of the same files, and the master merge is a
``max``. Tables are partitioned by day, so their partitions do not grow with the files. Progress (offsets and commits) and per-file state
live in the checkpoint folder, under the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import catalog
from lakeload.functions.dates import utc_date
from lakeload.plans import ingest, maintenance, master
from lakeload.plans.reports import records_per_file
from lakeload.sources.json_text import CORRUPT, json_records
from lakeload.sources.landing import LandingZone

ARRIVAL_SCHEMA = (
    "file_id bigint, source_system string, path string, drop_date date, arrived_ts timestamp, "
    "multiline boolean, byte_size bigint, declared_rows bigint, sender string"
)
DROP_COLUMNS = [*ingest.TARGET_COLUMNS, *ingest.PARQUET_EXTRA, "load_dt"]


def arrivals(spark: SparkSession, arrivals_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The stream of announced files, oldest announcement first."""
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(arrivals_dir)
        .withColumn("format", F.lower(F.col("source_system")))
    )


def run_until_caught_up(stream: DataFrame, batch: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything announced so far, then stop; the checkpoint records progress.

    Micro-batches run in a session cloned from the caller's, so callers refresh the tables the
    batches wrote before reading them.
    """
    query = (
        stream.writeStream.foreachBatch(batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_ids(batch: DataFrame, fmt: str | None = None) -> list[int]:
    rows = batch if fmt is None else batch.where(F.col("format") == fmt)
    return sorted({r.file_id for r in rows.select("file_id").collect()})


# --- drops into the partitioned table ------------------------------------------------------


def stream_ingest_drops(
    spark: SparkSession, source_dir: str, arrivals_dir: str, table: str, location: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Load Parquet drops as they are announced into ``table``, partitioned by load date.

    Each file's rows get ``load_dt`` = its drop day, late files included.
    """
    if not catalog.table_exists(spark, table):
        ddl = ", ".join(
            [f"{c} {ingest.TARGET_TYPES[c]}" for c in ingest.TARGET_COLUMNS]
            + ["tags array<string>", "updated_ts timestamp", "file_id bigint", "load_dt date"]
        )
        catalog.create_table(spark, table, ddl, location=location, partition_by=["load_dt"])
    zone = LandingZone(spark, source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        ids = _file_ids(batch, "parquet")
        if not ids:
            return
        part = zone.restricted(ids)
        drops = part.drops("drop_date")
        rows = ingest.clean_source(drops, "parquet", None, keep=("file_id", "drop_date"))
        rows = rows.withColumn("load_dt", F.col("drop_date"))
        maintenance.replace_files(rows, table, ids)

    run_until_caught_up(arrivals(spark, arrivals_dir, files_per_batch), write, checkpoint)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*DROP_COLUMNS)


# --- the customer master -------------------------------------------------------------------


def stream_upsert_customers(
    spark: SparkSession, source_dir: str, arrivals_dir: str, table: str, location: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Merge each micro-batch of announced Parquet drops into the master by customer id."""
    zone = LandingZone(spark, source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        ids = _file_ids(batch, "parquet")
        if not ids:
            return
        drops = zone.restricted(ids).drops("arrived_ts")
        master.merge_into_master(master.cleaned_versions(drops), table, location)

    run_until_caught_up(arrivals(spark, arrivals_dir, files_per_batch), merge, checkpoint)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*master.MASTER_COLUMNS)


# --- running counts per drop day and format ------------------------------------------------


def stream_daily_record_counts(
    spark: SparkSession, source_dir: str, arrivals_dir: str, table: str, location: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep per (drop day, format) the files, records and late records seen so far.

    Each micro-batch counts the records of its announced files (reading only those files'
    rows) and writes one fact row per file into a state table kept with the checkpoint, in
    place of that file's earlier one, so replays never double count. The running
    totals are then re-derived from the state table, which has one row per file, and a late
    file simply updates its own drop day's row.
    """
    state_table = f"{table}_files"
    if not catalog.table_exists(spark, state_table):
        catalog.create_table(
            spark,
            state_table,
            "source_system string, records bigint, late_records bigint, file_id bigint, drop_date date",
            location=f"{checkpoint.rstrip('/')}/state",
            partition_by=["drop_date"],
        )
    zone = LandingZone(spark, source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        ids = _file_ids(batch)
        if not ids:
            return
        counts = records_per_file(zone.restricted(ids)).select("file_id", "records")
        late = utc_date(F.col("arrived_ts")) > F.col("drop_date")
        facts = batch.select("file_id", "drop_date", F.col("format").alias("source_system"), late.alias("late"))
        facts = facts.dropDuplicates(["file_id"]).join(counts, "file_id", "left")
        facts = facts.select(
            "drop_date",
            "source_system",
            F.col("records").cast("bigint").alias("records"),
            F.when(F.col("late"), F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("late_records"),
            "file_id",
        )
        maintenance.replace_files(facts, state_table, ids, "drop_date")

    run_until_caught_up(arrivals(spark, arrivals_dir, files_per_batch), write, checkpoint)
    spark.catalog.refreshTable(state_table)
    totals = spark.table(state_table).groupBy("drop_date", "source_system").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("late_records"), F.lit(0)).cast("bigint").alias("late_records"),
    )
    totals.write.mode("overwrite").option("path", location).saveAsTable(table)
    return spark.table(table)


# --- corrupt JSON alerts -------------------------------------------------------------------


def stream_corrupt_json_alerts(
    spark: SparkSession, source_dir: str, arrivals_dir: str, table: str, location: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Append an alert per unparsable JSON line (or document) of each announced JSON file."""
    if not catalog.table_exists(spark, table):
        catalog.create_table(
            spark, table, "line_no int, line string, sender string, file_id bigint, load_dt date", location=location, partition_by=["load_dt"]
        )
    zone = LandingZone(spark, source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        ids = _file_ids(batch, "json")
        if not ids:
            return
        part = zone.restricted(ids)
        bad = json_records(part).where(F.col(CORRUPT).isNotNull())
        senders = part.files().select("file_id", "sender", F.col("drop_date").alias("load_dt"))
        alerts = bad.join(senders, "file_id", "inner").select("line_no", F.col(CORRUPT).alias("line"), "sender", "file_id", "load_dt")
        maintenance.replace_files(alerts, table, ids)

    run_until_caught_up(arrivals(spark, arrivals_dir, files_per_batch), write, checkpoint)
    spark.catalog.refreshTable(table)
    return spark.table(table).select("file_id", "line_no", "line", "sender")
