"""Load jobs: landed CSV, JSON and Parquet customer files into catalog tables.

Each job reads the landing zone under ``source_dir``, cleans with the standard steps (trim the
configured columns, cast to the target types, stamp the load date) and writes catalog tables
whose files live under the session's shared folder. Row counts before and after cleaning are
taken with ``DataFrame.observe`` during the write itself, so a load scans its source once.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload import catalog, sinks, workspace
from lakeload.functions.conform import DEFAULT_TRIM_COLUMNS, TARGET_COLUMNS, TARGET_TYPES
from lakeload.operators.cleaning import Transform, add_load_date, standardize, trim_columns
from lakeload.sources.columns import accepted_files
from lakeload.sources.csv_text import bind_by_header, landed_csv_records
from lakeload.sources.json_text import CORRUPT, json_records
from lakeload.sources.landing import FORMATS, LandingZone

log = logging.getLogger(__name__)

DATABASE = "etl_db"
SOURCE_TABLES = {"csv": "customer_csv", "json": "customer_json", "parquet": "customer_parquet"}
CONSOLIDATED_TABLE = "customer_consolidated"
# Cast map that conforms every source to the target types of the customer tables.
TARGET_CAST_MAP = {c: TARGET_TYPES[c].upper() for c in ("customer_id", "customer_name", "registration_date", "is_active", "amount")}
PARQUET_EXTRA = ["tags", "updated_ts"]


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """Default external location of ``database.table`` (database-qualified, so no clashes)."""
    return workspace.location(spark, "tables", database, table)


# --- reading -------------------------------------------------------------------------------


def read_csv_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of all landed CSV files, the twelve columns as written (``file_id, line_no`` key)."""
    return bind_by_header(landed_csv_records(LandingZone(spark, source_dir)), TARGET_COLUMNS)


def raw_source(zone: LandingZone, fmt: str) -> DataFrame:
    """A source's records as its reader returns them, before any cleaning."""
    if fmt == "csv":
        return bind_by_header(landed_csv_records(zone), TARGET_COLUMNS)
    if fmt == "json":
        return json_records(zone).select("file_id", "line_no", "element", *TARGET_COLUMNS, CORRUPT)
    if fmt == "parquet":
        return zone.drops()
    raise ValueError(f"unknown source format {fmt!r}")


def clean_source(
    raw: DataFrame,
    fmt: str,
    load_date: dt.date | str | None,
    transforms: Iterable[Transform] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Standard cleaning of one source's raw records into its target-table columns.

    ``keep`` names extra raw columns (such as ``file_id``) to carry through in front.
    """
    if fmt == "csv":
        cols = [*keep, *TARGET_COLUMNS]
    elif fmt == "json":
        cols = [*keep, *TARGET_COLUMNS, CORRUPT]
    else:
        cols = [*keep, *TARGET_COLUMNS, *PARQUET_EXTRA]
    out = standardize(
        raw.select(*cols),
        trim=DEFAULT_TRIM_COLUMNS,
        cast_map=TARGET_CAST_MAP,
        load_date=load_date,
        transforms=transforms,
    )
    if fmt == "json":
        out = out.select(*[c for c in out.columns if c != CORRUPT], CORRUPT)
    return out


# --- loading -------------------------------------------------------------------------------


@dataclass
class LoadReport:
    source: str
    table_name: str
    status: str
    rows: int | None = None
    rows_written: int | None = None
    error: str | None = None


def _has_input(zone: LandingZone, fmt: str) -> bool:
    if fmt == "parquet":
        return zone.drops().limit(1).count() > 0
    return zone.lines(fmt).limit(1).count() > 0


def load_source(
    spark: SparkSession,
    zone: LandingZone,
    fmt: str,
    *,
    database: str = DATABASE,
    table: str | None = None,
    mode: str = "overwrite",
    load_date: dt.date | str | None = None,
    location: str | None = None,
    partition_by: Sequence[str] | None = None,
    transforms: Iterable[Transform] | None = None,
    required_columns: Sequence[str] | None = None,
) -> LoadReport:
    """Read, count, clean and write one source; raises on failure.

    With ``required_columns``, files lacking any of them are rejected before casting: their
    records never reach the table (see ``quality.require_columns`` for the report).
    """
    table = table or SOURCE_TABLES[fmt]
    name = f"{database}.{table}"
    catalog.create_database(spark, database)
    read_obs, write_obs = Observation(f"read_{fmt}"), Observation(f"written_{fmt}")
    raw = raw_source(zone, fmt)
    if required_columns is not None and fmt in ("csv", "json"):
        raw = raw.join(accepted_files(zone, required_columns), "file_id", "left_semi")
    raw = raw.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_source(raw, fmt, load_date, transforms).observe(write_obs, F.count(F.lit(1)).alias("rows"))
    sinks.write_table(
        cleaned,
        name,
        mode,
        path=location or table_location(spark, database, table),
        partition_by=partition_by,
    )
    rows = read_obs.get.get("rows", 0) if read_obs.get else 0
    written = write_obs.get.get("rows", 0) if write_obs.get else 0
    log.info("loaded %s into %s: %s rows read, %s written", fmt, name, rows, written)
    return LoadReport(fmt, table, "loaded", rows, written)


def _load_job(fmt: str, spark: SparkSession, source_dir: str, load_date, database: str) -> DataFrame:
    load_source(spark, LandingZone(spark, source_dir), fmt, database=database, load_date=load_date)
    return spark.table(f"{database}.{SOURCE_TABLES[fmt]}")


def ingest_csv_source(spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None, database: str = DATABASE) -> DataFrame:
    """Load every landed CSV file into ``customer_csv`` (overwrite); returns the table."""
    return _load_job("csv", spark, source_dir, load_date, database)


def ingest_json_source(spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None, database: str = DATABASE) -> DataFrame:
    """Load every landed JSON file into ``customer_json`` (overwrite), corrupt lines kept as marked rows."""
    return _load_job("json", spark, source_dir, load_date, database)


def ingest_parquet_source(spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None, database: str = DATABASE) -> DataFrame:
    """Load every Parquet drop into ``customer_parquet`` (overwrite); returns the table."""
    return _load_job("parquet", spark, source_dir, load_date, database)


# The Parquet load stated in SQL: email space-trimmed, the balance rounded half up to cents
# from its shortest decimal text (NaN, infinities and overflow give NULL), stamped today.
INGEST_PARQUET_SOURCE_SQL = """
SELECT d.customer_id, d.customer_name, trim(d.email, ' ') AS email, d.phone, d.address, d.city, d.state,
       d.zip_code, d.country, d.registration_date, d.is_active,
       TRY_CAST(CAST(d.amount AS VARCHAR) AS DECIMAL(18,2)) AS amount, d.tags, d.updated_ts,
       current_date AS load_dt
FROM customer_drops d JOIN landing_files f USING (file_id)
WHERE lower(f.source_system) = 'parquet'
"""

_REPORT_SCHEMA = "source string, table_name string, status string, rows bigint"


def run_batch(
    spark: SparkSession,
    source_dir: str,
    *,
    load_date: dt.date | str | None = None,
    database: str = DATABASE,
    formats: Sequence[str] = FORMATS,
) -> list[LoadReport]:
    """Ensure the database, then load each source; one source's failure never stops the others.

    A source with no landed line or row is ``skipped``; one whose read or write raised is
    ``failed`` and its table is left as it was.
    """
    catalog.create_database(spark, database)
    if load_date is None:
        load_date = spark.sql("SELECT current_date() AS d").first()["d"]
    zone = LandingZone(spark, source_dir)
    reports = []
    for fmt in formats:
        table = SOURCE_TABLES[fmt]
        try:
            if not _has_input(zone, fmt):
                reports.append(LoadReport(fmt, table, "skipped"))
                continue
            reports.append(load_source(spark, zone, fmt, database=database, load_date=load_date))
        except Exception as exc:
            log.warning("load of %s failed: %s", fmt, exc)
            reports.append(LoadReport(fmt, table, "failed", error=str(exc).splitlines()[0] if str(exc) else repr(exc)))
    return reports


def ingest_batch(spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None, database: str = DATABASE) -> DataFrame:
    """Run the CSV, JSON and Parquet loads as one batch and report each source's outcome."""
    reports = run_batch(spark, source_dir, load_date=load_date, database=database)
    rows = [(r.source, r.table_name, r.status, r.rows if r.status == "loaded" else None) for r in reports]
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def reconcile_row_counts(spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None, database: str = DATABASE) -> DataFrame:
    """Rows read before cleaning against rows in each table after the batch's write."""
    reports = run_batch(spark, source_dir, load_date=load_date, database=database)
    rows = []
    for r in reports:
        written = spark.table(f"{database}.{r.table_name}").count() if r.status == "loaded" else None
        rows.append((r.source, r.rows, written, None if r.rows is None or written is None else r.rows == written))
    return spark.createDataFrame(rows, "source string, rows_read bigint, rows_written bigint, matched boolean")


# --- one-off, dated and incremental loads --------------------------------------------------


def _preview(df: DataFrame, n: int) -> DataFrame:
    return df.limit(n)


def ingest_adhoc(
    spark: SparkSession,
    source_dir: str,
    drop_date: dt.date | str = "2024-01-01",
    table: str = "customer_adhoc",
    mode: str = "overwrite",
    trim: Sequence[str] = (),
    load_date: dt.date | str | None = None,
    database: str = DATABASE,
    location: str | None = None,
) -> DataFrame:
    """Load one day's Parquet drop into a named table with a chosen mode and trim list, no cast.

    After the write the table is verified (it exists, its row count) and previewed.
    """
    save_mode = sinks.normalize_mode(mode)
    day = dt.date.fromisoformat(drop_date) if isinstance(drop_date, str) else drop_date
    zone = LandingZone(spark, source_dir)
    rows = zone.drops("drop_date").where(F.col("drop_date") == F.lit(day)).drop("drop_date", "file_id")
    rows = add_load_date(trim_columns(rows, trim), load_date)
    name = f"{database}.{table}"
    catalog.create_database(spark, database)
    sinks.write_table(rows, name, save_mode, path=location or table_location(spark, database, table))
    report = verify_table(spark, name)
    log.info("adhoc load verified: %s", report.first().asDict())
    log.info("preview: %s", [r.asDict() for r in _preview(spark.table(name), 5).collect()])
    return spark.table(name)


def verify_table(spark: SparkSession, name: str) -> DataFrame:
    """One row: table_name, table_exists, row_count and column_count (NULL when absent)."""
    if not catalog.table_exists(spark, name):
        return spark.createDataFrame([(name.split(".")[-1], False, None, None)], "table_name string, table_exists boolean, row_count bigint, column_count int")
    t = spark.table(name)
    return t.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name.split(".")[-1]).alias("table_name"),
        F.lit(True).alias("table_exists"),
        F.col("row_count"),
        F.lit(len(t.columns)).cast("int").alias("column_count"),
    )


def verify_load(spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None, database: str = DATABASE) -> DataFrame:
    """Load the CSV source, then confirm ``customer_csv`` exists with its row and column counts."""
    load_source(spark, LandingZone(spark, source_dir), "csv", database=database, load_date=load_date)
    return verify_table(spark, f"{database}.{SOURCE_TABLES['csv']}")


_DAY_FOLDER = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def path_day(path_col: str = "path") -> Column:
    """The YYYY/MM/DD folder of a landing path as a date."""
    p = F.col(path_col)
    text = F.concat_ws("-", *[F.regexp_extract(p, _DAY_FOLDER, i) for i in (1, 2, 3)])
    return F.when(p.rlike(_DAY_FOLDER), text.try_cast("date"))


def drop_days(zone: LandingZone) -> list[dt.date]:
    """The YYYY/MM/DD day folders that hold Parquet drops, ascending (one row per day)."""
    days = zone.files_of("parquet").select(path_day().alias("day")).where(F.col("day").isNotNull()).distinct()
    return [r.day for r in days.orderBy("day").collect()]


def drop_files_of_day(zone: LandingZone, day: dt.date) -> list[int]:
    """File ids of the Parquet drops in one day's folder (a short list)."""
    files = zone.files_of("parquet").where(path_day() == F.lit(day)).select("file_id")
    return [r.file_id for r in files.collect()]


def cleaned_drops_of_files(zone: LandingZone, file_ids: Sequence[int], load_date: dt.date) -> DataFrame:
    """Cleaned rows of the given Parquet files, stamped with ``load_date``.

    A day's file ids are a short list, so they are pushed to the Parquet scan as an ``IN``
    filter and only the matching row groups are read.
    """
    return clean_source(zone.restricted(file_ids).table("customer_drops"), "parquet", load_date)


def append_day(cleaned: DataFrame, day: dt.date, name: str, location: str | None) -> int:
    """Append one day's cleaned drop into the table partitioned by ``load_dt``."""
    obs = Observation(f"day_{day}")
    rows = cleaned.observe(obs, F.count(F.lit(1)).alias("rows"))
    sinks.write_table(rows, name, "append", path=location, partition_by=["load_dt"])
    return (obs.get or {}).get("rows", 0)


def ingest_dated_drop(
    spark: SparkSession,
    source_dir: str,
    day: dt.date | str = "2024-01-15",
    table: str = "customer_daily",
    database: str = DATABASE,
    location: str | None = None,
) -> DataFrame:
    """Load one day's drop, found by its YYYY/MM/DD folder, under that day's load date."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    name = f"{database}.{table}"
    catalog.create_database(spark, database)
    zone = LandingZone(spark, source_dir)
    ids = drop_files_of_day(zone, day)
    if ids:
        append_day(cleaned_drops_of_files(zone, ids, day), day, name, location or table_location(spark, database, table))
    if not catalog.table_exists(spark, name):
        return clean_source(zone.table("customer_drops").limit(0), "parquet", day)
    return spark.table(name).where(F.col("load_dt") == F.lit(day))


def ingest_incremental_daily(
    spark: SparkSession,
    source_dir: str,
    table: str = "customer_daily",
    database: str = DATABASE,
    location: str | None = None,
) -> DataFrame:
    """Append each day's Parquet drop in ascending day order, one append per drop day.

    The drops are first sorted into a folder per day, so that every append reads only its own
    rows. The table is partitioned by ``load_dt`` and each day lands in its own partition, late
    files under their drop day.
    """
    name = f"{database}.{table}"
    catalog.create_database(spark, database)
    zone = LandingZone(spark, source_dir)
    loc = location or table_location(spark, database, table)
    drops = zone.drops("path").withColumn("drop_day", path_day()).where("drop_day is not null").drop("path")
    folder = workspace.fresh_location(spark, "drops-by-day")
    drops.hint("rebalance", "drop_day").write.partitionBy("drop_day").parquet(folder)
    by_day = spark.read.schema(drops.schema).parquet(folder)
    for day in drop_days(zone):
        append_day(clean_source(by_day.where(F.col("drop_day") == F.lit(day)), "parquet", day), day, name, loc)
    if not catalog.table_exists(spark, name):
        return clean_source(zone.table("customer_drops").limit(0), "parquet", None)
    return spark.table(name)


# --- consolidation -------------------------------------------------------------------------


def consolidated_rows(
    zone: LandingZone,
    load_date: dt.date | str | None,
    keep: Sequence[str] = (),
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Cleaned records of all sources stacked by name and tagged with ``source_system``.

    Corrupt JSON rows are left out; duplicates are kept; zip codes keep their digits as written.
    """
    frames = []
    for fmt in formats:
        raw = raw_source(zone, fmt)
        if fmt == "json":
            raw = raw.where(F.col(CORRUPT).isNull())
        cleaned = clean_source(raw, fmt, load_date, keep=keep)
        frames.append(cleaned.select(*keep, *TARGET_COLUMNS, F.lit(fmt).alias("source_system"), "load_dt"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


CONSOLIDATED_DDL = ", ".join([f"{c} {TARGET_TYPES[c]}" for c in TARGET_COLUMNS] + ["source_system string", "load_dt date"])


def consolidate_sources(
    spark: SparkSession,
    source_dir: str,
    load_date: dt.date | str | None = None,
    database: str = "etl_consolidated",
    table: str = CONSOLIDATED_TABLE,
    location: str | None = None,
) -> DataFrame:
    """Write the union of the cleaned sources as ``customer_consolidated``, partitioned by load date."""
    if load_date is None:
        load_date = spark.sql("SELECT current_date() AS d").first()["d"]
    name = f"{database}.{table}"
    catalog.create_database(spark, database)
    rows = consolidated_rows(LandingZone(spark, source_dir), load_date)
    sinks.write_table(rows, name, "overwrite", path=location or table_location(spark, database, table), partition_by=["load_dt"])
    return spark.table(name)


def timed_csv_load(spark: SparkSession, path: str, schema: StructType, table: str) -> DataFrame:
    """Load CSV files with a header into ``table``, overwriting it, and report rows and speed.

    The schema is given, so the files are scanned once. Only reading and writing are timed, not
    the count of the finished table.
    """
    began = time.monotonic()
    rows = spark.read.schema(schema).option("header", True).csv(path)
    rows.write.mode("overwrite").saveAsTable(table)
    seconds = max(time.monotonic() - began, 1e-9)
    return spark.createDataFrame([(spark.table(table).count(), seconds)], "rows long, seconds double").withColumn(
        "rows_per_second", F.col("rows") / F.col("seconds")
    )
