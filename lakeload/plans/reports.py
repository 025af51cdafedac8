"""Post-load reports over the landing zone and the loaded tables.

Every report is one distributed aggregation (partial aggregates on the map side, a shuffle of
one row per group); per-file results are joined to the file listing, which holds one row per
file and is broadcast only when a count shows it is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.dates import utc_date
from lakeload.plans import ingest
from lakeload.sources.csv_text import landed_csv_records
from lakeload.sources.json_text import CORRUPT, json_records
from lakeload.sources.landing import FORMATS, LandingZone

# --- records per landed file ---------------------------------------------------------------


def records_per_file(zone: LandingZone) -> DataFrame:
    """``file_id, format, records, corrupt`` for every listed file.

    ``records`` counts what the format's reader returns for the file (CSV records, JSON records
    including corrupt ones, Parquet rows); 0 for a header-only or empty file; NULL for a text
    file with no lines at all. ``corrupt`` counts corrupt JSON rows (0 for other formats).
    """
    files = zone.files().select("file_id", "format")
    unknown = files.where(~F.col("format").isin(list(FORMATS))).select("format").limit(1).collect()
    if unknown:
        raise ValueError(f"landing_files lists an unknown format {unknown[0]['format']!r}")
    present = (
        zone.lines("csv").select("file_id").unionByName(zone.lines("json").select("file_id"))
        .groupBy("file_id").agg(F.lit(True).alias("has_lines"))
    )
    csv_counts = landed_csv_records(zone).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.lit(0).cast("bigint").alias("bad")
    )
    json_counts = json_records(zone).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.col(CORRUPT)).alias("bad")
    )
    drop_counts = zone.table("customer_drops").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.lit(0).cast("bigint").alias("bad")
    )
    counts = csv_counts.unionByName(json_counts).unionByName(drop_counts)
    out = files.join(present, "file_id", "left").join(counts, "file_id", "left")
    text = F.col("format").isin("csv", "json")
    absent = text & F.col("has_lines").isNull()
    return out.select(
        "file_id",
        "format",
        F.when(absent, F.lit(None)).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("records"),
        F.when(absent, F.lit(None)).otherwise(F.coalesce("bad", F.lit(0))).cast("bigint").alias("corrupt"),
    )


def read_by_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each landed file's reader returned: ``file_id, format, records, corrupt``."""
    return records_per_file(LandingZone(spark, source_dir))


def count_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each source's reader returns over all its files, before cleaning (0 when none)."""
    per_file = records_per_file(LandingZone(spark, source_dir))
    formats = spark.createDataFrame([(f,) for f in FORMATS], "source string")
    totals = per_file.groupBy(F.col("format").alias("source")).agg(F.sum("records").alias("rows"))
    return formats.join(totals, "source", "left").select("source", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def read_optional_source(spark: SparkSession, source_dir: str, day: dt.date | str = "2024-01-15") -> DataFrame:
    """For one drop day: each format is ``loaded`` with its record count, or ``skipped``."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    per_file = records_per_file(LandingZone(spark, source_dir).of_files(F.col("drop_date") == F.lit(day)))
    # A text file counts as present when it has any line; a Parquet file when it is listed.
    present = per_file.where((F.col("format") == "parquet") | F.col("records").isNotNull())
    totals = present.groupBy(F.col("format").alias("source")).agg(F.sum("records").alias("rows"))
    formats = spark.createDataFrame([(f,) for f in FORMATS], "source string")
    return formats.join(totals, "source", "left").select(
        "source",
        F.when(F.col("rows").isNull(), "skipped").otherwise("loaded").alias("status"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def reconcile_declared_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files whose record count disagrees with the sender's declared control total."""
    zone = LandingZone(spark, source_dir)
    per_file = records_per_file(zone)
    files = zone.files().select("file_id", "sender", "declared_rows")
    out = files.join(per_file, "file_id", "inner")
    issue = (
        F.when(F.col("records").isNull(), "absent")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("records") > F.col("declared_rows"), "over")
        .when(F.col("records") < F.col("declared_rows"), "under")
    )
    return out.select("file_id", "sender", "declared_rows", "records", issue.alias("issue")).where(F.col("issue").isNotNull())


# --- arrivals ------------------------------------------------------------------------------


def late_files(zone: LandingZone) -> DataFrame:
    arrival_day = utc_date(F.col("arrived_ts"))
    return zone.files().where(arrival_day > F.col("drop_date")).select(
        "file_id",
        F.col("format").alias("source_system"),
        "drop_date",
        "arrived_ts",
        F.datediff(arrival_day, F.col("drop_date")).cast("int").alias("days_late"),
    )


def late_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files that landed (UTC date of arrival) after their drop folder's day."""
    return late_files(LandingZone(spark, source_dir))


LATE_FILE_REPORT_SQL = """
SELECT file_id, lower(source_system) AS source_system, drop_date, arrived_ts,
       CAST(date_diff('day', drop_date, CAST(timezone('UTC', arrived_ts) AS DATE)) AS INTEGER) AS days_late
FROM landing_files
WHERE CAST(timezone('UTC', arrived_ts) AS DATE) > drop_date
"""


def sender_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sender: files announced, records delivered and late files, including idle senders."""
    zone = LandingZone(spark, source_dir)
    per_file = records_per_file(zone).select("file_id", "records")
    late = late_files(zone).select("file_id", F.lit(1).alias("late"))
    files = zone.files().select("file_id", "sender").join(per_file, "file_id", "left").join(late, "file_id", "left")
    per_sender = files.groupBy("sender").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.count("late").alias("late_files"),
    )
    return zone.senders().select("sender", "enabled").join(per_sender, "sender", "left").select(
        "sender",
        "enabled",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("late_files", F.lit(0)).cast("bigint").alias("late_files"),
    )


# --- loaded tables -------------------------------------------------------------------------


def source_totals(spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None, database: str = ingest.DATABASE) -> DataFrame:
    """Run the batch, then per source table: rows, active rows, zero-led zip codes, balance."""
    ingest.run_batch(spark, source_dir, load_date=load_date, database=database)
    frames = []
    for fmt in FORMATS:
        t = spark.table(f"{database}.{ingest.SOURCE_TABLES[fmt]}")
        if fmt == "json":
            t = t.where(F.col(CORRUPT).isNull())
        frames.append(t.select(F.lit(fmt).alias("source"), "is_active", "zip_code", "amount"))
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_active"), 1)).alias("active_rows"),
        F.count(F.when(F.col("zip_code").startswith("0"), 1)).alias("zero_zip_rows"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_total"),
    )


def key_skew_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How drop rows spread over customer ids: group count, mean, stddev, min, max, top key.

    The per-key count is partially aggregated before the shuffle, so a hot key costs one row
    per map task, not one per input row.
    """
    per_key = LandingZone(spark, source_dir).table("customer_drops").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    top = F.min_by(F.col("customer_id"), F.struct(-F.col("n"), F.col("customer_id").isNotNull(), F.col("customer_id")))
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.avg("n").alias("mean_rows"),
        F.stddev_samp("n").alias("stddev_rows"),
        F.min("n").alias("min_rows"),
        F.max("n").alias("max_rows"),
        top.alias("top_key"),
    )


KEY_SKEW_PROFILE_SQL = """
WITH g AS (SELECT customer_id, count(*) AS n FROM customer_drops GROUP BY customer_id)
SELECT count(*) AS keys, avg(n) AS mean_rows, stddev_samp(n) AS stddev_rows,
       min(n) AS min_rows, max(n) AS max_rows,
       (SELECT customer_id FROM g ORDER BY n DESC, customer_id ASC NULLS FIRST LIMIT 1) AS top_key
FROM g
"""


# --- the consolidated and daily tables -----------------------------------------------------


def count_table_rows(spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None) -> DataFrame:
    """Consolidate the sources, then count the consolidated table's rows."""
    table = ingest.consolidate_sources(spark, source_dir, load_date)
    return table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(ingest.CONSOLIDATED_TABLE).alias("table_name"), "rows")


def cross_source_overlap(spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None) -> DataFrame:
    """How many customers arrive through each combination of sources.

    Each customer's sources are folded into a bit mask with ``bit_or``, which is partially
    aggregated, so the shuffle carries one small row per customer and map task.
    """
    rows = ingest.consolidated_rows(LandingZone(spark, source_dir), load_date).where(F.col("customer_id").isNotNull())
    bit = F.when(F.col("source_system") == "csv", 1).when(F.col("source_system") == "json", 2).otherwise(4)
    masks = rows.groupBy("customer_id").agg(F.bit_or(bit).alias("mask"))
    names = F.concat_ws(
        ",",
        *[F.when(F.col("mask").bitwiseAND(b) > 0, F.lit(n)) for n, b in (("csv", 1), ("json", 2), ("parquet", 4))],
    )
    return masks.groupBy(names.alias("sources")).agg(F.count(F.lit(1)).alias("customers"))


def audit_by_day(table: DataFrame) -> DataFrame:
    """Per load day and source: rows, distinct customers, active rows and exact balance total."""
    return table.groupBy("load_dt", "source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.when(F.col("is_active"), 1)).alias("active_rows"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_total"),
    )


def load_audit_of(table: DataFrame) -> DataFrame:
    """Row count with the first and last load date of a loaded table."""
    return table.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("load_dt").alias("first_load_dt"),
        F.max("load_dt").alias("last_load_dt"),
    )


# --- sketches ------------------------------------------------------------------------------


def approx_distinct_customers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per drop day of the Parquet drops, in one scan.

    One theta sketch per day, merged across tasks: exact up to its 16,384 entries, within about
    2 % beyond. Days whose drops name no customer count 0.
    """
    sketch = F.theta_sketch_agg("customer_id", 14)
    return LandingZone(spark, source_dir).drops("drop_date").groupBy("drop_date").agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias("customers_estimate")
    )


def approx_amount_quantiles(
    spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of cleaned balances per source, from a quantile sketch.

    ``percentile_approx`` (a mergeable Greenwald-Khanna summary) returns values present in the
    data with rank error at most ``1/accuracy``; no global sort is needed.
    """
    rows = ingest.consolidated_rows(LandingZone(spark, source_dir), load_date).where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("source_system").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "source_system", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_customers(spark: SparkSession, source_dir: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The customers with the most drop rows, with estimated counts, from one mergeable sketch."""
    rows = LandingZone(spark, source_dir).table("customer_drops").where(F.col("customer_id").isNotNull())
    top = rows.agg(F.expr(f"approx_top_k(customer_id, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("customer_id"), F.col("count").cast("double").alias("rows_estimate")
    )
