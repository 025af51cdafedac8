"""The scheduled load: each day takes the files that arrived, whatever day they were meant for.

A run writes one partition, its own day's, in each of three tables: the customers loaded, the
records rejected, and the customers seen for the first time. Its line in the run log comes last.
Running a day again replaces exactly these, so a run that stopped midway is simply repeated. Days
that are overdue are caught up many at a time, with the same result as one after the other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import catalog, sinks, workspace
from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.functions.dates import utc_date
from lakeload.plans import ingest
from lakeload.plans.quality import checked_csv_records
from lakeload.sources.json_text import CORRUPT
from lakeload.sources.landing import LandingZone

#: Overdue days that are loaded together.
DAYS_AT_ONCE = 31
CUSTOMERS, QUARANTINE, FIRST_SEEN, RUN_LOG = "customers", "customers_quarantine", "customers_first_seen", "run_log"
RECORD_COLUMNS = ["file_id", "line_no", "source_system", "reason", "record", *TARGET_COLUMNS]
TABLES = {
    CUSTOMERS: ingest.CONSOLIDATED_DDL,
    QUARANTINE: "file_id bigint, line_no int, source_system string, reason string, record string, load_dt date",
    FIRST_SEEN: "customer_id bigint, load_dt date",
}


def arrival_days(zone: LandingZone) -> list[dt.date]:
    """The UTC days on which any file arrived, in order; one row per day."""
    return [r.day for r in zone.files().select(utc_date(F.col("arrived_ts")).alias("day")).distinct().orderBy("day").collect()]


def checked_records(zone: LandingZone, formats: list[str], day: dt.date) -> DataFrame:
    """All records of a zone in target types; rejected ones have a ``reason`` and their ``record``.

    CSV records are rejected when fields are missing, surplus or of the wrong type, JSON when it does
    not parse.
    """
    parts = []
    if "csv" in formats:
        parts.append(checked_csv_records(zone, day).withColumn("record", F.to_json("raw")))
    if "json" in formats:
        cleaned = ingest.clean_source(ingest.raw_source(zone, "json"), "json", day, keep=("file_id", "line_no"))
        parts.append(cleaned.withColumn("reason", F.when(F.col(CORRUPT).isNotNull(), "corrupt_json")).withColumn("record", F.col(CORRUPT)))
    if "parquet" in formats:
        cleaned = ingest.clean_source(ingest.raw_source(zone, "parquet"), "parquet", day, keep=("file_id",))
        parts.append(cleaned.withColumns({c: F.lit(None) for c in ("line_no", "reason", "record")}))
    known = [f for f in ("csv", "json", "parquet") if f in formats]
    tagged = [p.withColumn("source_system", F.lit(f)).select(*RECORD_COLUMNS) for f, p in zip(known, parts, strict=True)]
    return reduce(DataFrame.unionByName, tagged)


def run_day(spark: SparkSession, source_dir: str, day: dt.date, database: str) -> None:
    """Load the files that arrived on ``day`` and log the run; a day without files does nothing."""
    run_days(spark, source_dir, [day], database)


def run_days(spark: SparkSession, source_dir: str, days: Sequence[dt.date], database: str) -> None:
    """Load the files that arrived on each of ``days`` and log a run for each day that had any.

    Customers count as new when no earlier day loaded them. Days are meant to run in order: when an
    earlier day is loaded anew with other files, later days have to be run again too.
    """
    arrived = utc_date(F.col("arrived_ts"))
    zone = LandingZone(spark, source_dir).of_files(arrived.isin(list(days)))
    listed = zone.files().groupBy(arrived.alias("day"), "format").count().collect()
    if not listed:
        return
    days, formats = sorted({r.day for r in listed}), {r.format for r in listed}
    if unknown := formats - set(ingest.FORMATS):
        raise ValueError(f"files of unknown formats {sorted(unknown)} arrived between {days[0]} and {days[-1]}")
    catalog.create_database(spark, database)
    name = lambda table: f"{database}.{table}"
    for table, ddl in TABLES.items():
        catalog.create_table(spark, name(table), ddl, location=ingest.table_location(spark, database, table), partition_by=["load_dt"])

    file_days = zone.files().select("file_id", arrived.alias("load_dt"))
    records = workspace.cut_lineage(checked_records(zone, list(formats), days[0]).join(file_days, "file_id"))
    loaded, rejected = records.where("reason is null"), records.where("reason is not null")
    sinks.replace_days(loaded.select(*TARGET_COLUMNS, "source_system", "load_dt"), name(CUSTOMERS), days)
    sinks.replace_days(rejected.select(*RECORD_COLUMNS[:5], "load_dt"), name(QUARANTINE), days)
    first = loaded.where("customer_id is not null").groupBy("customer_id").agg(F.min("load_dt").alias("load_dt"))
    seen = spark.table(name(FIRST_SEEN)).where(~F.col("load_dt").isin(days)).select("customer_id", F.col("load_dt").alias("seen_dt"))
    known = (first.customer_id == seen.customer_id) & (F.col("seen_dt") < F.col("load_dt"))
    sinks.replace_days(workspace.cut_lineage(first.join(seen, known, "left_anti")), name(FIRST_SEEN), days)

    runs = zone.files().groupBy(arrived.alias("run_date")).agg(F.count("*").alias("files"))
    counts = records.groupBy(F.col("load_dt").alias("run_date")).agg(F.count("*").alias("records_read"), F.count("reason").alias("records_rejected"))
    new = spark.table(name(FIRST_SEEN)).groupBy("load_dt").agg(F.count("*").alias("customers"))
    totals = runs.select("run_date").join(new, F.col("load_dt") <= F.col("run_date"), "left").groupBy("run_date").agg(
        F.sum(F.when(F.col("load_dt") == F.col("run_date"), F.col("customers"))).alias("new_customers"),
        F.sum("customers").alias("known_customers"),
    )
    lines = runs.join(counts, "run_date", "left").join(totals, "run_date", "left").na.fill(0).select(
        "run_date", "files", "records_read", "records_rejected",
        (F.col("records_read") - F.col("records_rejected")).alias("records_loaded"), "new_customers", "known_customers",
    )
    if catalog.table_exists(spark, name(RUN_LOG)):
        lines = lines.unionByName(spark.table(name(RUN_LOG)).where(~F.col("run_date").isin(days)))
    sinks.write_table(lines.coalesce(1), name(RUN_LOG), "overwrite", path=ingest.table_location(spark, database, RUN_LOG))


def run_daily_loads(spark: SparkSession, source_dir: str, database: str = "etl_daily") -> DataFrame:
    """Run every day on which files arrived, in order, and return the run log."""
    days = arrival_days(LandingZone(spark, source_dir))
    for i in range(0, len(days), DAYS_AT_ONCE):
        run_days(spark, source_dir, days[i : i + DAYS_AT_ONCE], database)
    return spark.table(f"{database}.{RUN_LOG}")
