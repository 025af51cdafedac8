"""The customer master: the latest version of every customer, kept current by merging drops.

The winning version of a customer is the row with the greatest ``updated_ts``; ties go to the
file that arrived later, then to the greater ``file_id``. The merge is a ``max`` over that
ordering, so it is associative, commutative and idempotent: merging drops one by one in any
order, all at once, or the same drop twice gives the same master. ``max`` is partially
aggregated on the map side, so a house account holding a large share of all rows costs one
row per map task in the shuffle.

Parquet tables have no ``MERGE``; a merge writes the new master to a fresh version folder and
repoints the table there, so readers never see a half-written master.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import catalog, sinks, workspace
from lakeload.functions.conform import DEFAULT_TRIM_COLUMNS, TARGET_COLUMNS
from lakeload.functions.dates import utc_date
from lakeload.operators.cleaning import standardize
from lakeload.plans import ingest
from lakeload.sources.landing import LandingZone

MASTER_COLUMNS = [*TARGET_COLUMNS, "updated_ts"]
ORDER_COLUMNS = ["updated_ts", "source_arrived_ts", "source_file_id"]
STORED_MASTER_COLUMNS = [*MASTER_COLUMNS, "source_arrived_ts", "source_file_id"]


def cleaned_versions(drops: DataFrame) -> DataFrame:
    """Drop rows (with ``arrived_ts``) cleaned as in the Parquet load, ready to merge."""
    columns = drops.select("file_id", "arrived_ts", *MASTER_COLUMNS)
    cleaned = standardize(columns, trim=DEFAULT_TRIM_COLUMNS, cast_map=ingest.TARGET_CAST_MAP, stamp=False)
    return cleaned.where(F.col("customer_id").isNotNull()).select(
        *MASTER_COLUMNS, F.col("arrived_ts").alias("source_arrived_ts"), F.col("file_id").alias("source_file_id")
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per customer: the greatest version by (updated_ts, arrival, file id)."""
    rest = [c for c in STORED_MASTER_COLUMNS if c not in ORDER_COLUMNS and c != "customer_id"]
    best = F.max(F.struct(*[F.col(c) for c in ORDER_COLUMNS], *[F.col(c) for c in rest])).alias("best")
    reduced = versions.groupBy("customer_id").agg(best)
    return reduced.select("customer_id", *[F.col(f"best.{c}").alias(c) for c in STORED_MASTER_COLUMNS if c != "customer_id"]).select(
        *STORED_MASTER_COLUMNS
    )


def merge_into_master(updates: DataFrame, master: str, base_location: str) -> str:
    """Merge cleaned versions into the master table (created when absent); returns its location."""
    spark = updates.sparkSession
    merged = updates.select(*STORED_MASTER_COLUMNS)
    if catalog.table_exists(spark, master):
        merged = spark.table(master).select(*STORED_MASTER_COLUMNS).unionByName(merged)
    target = f"{base_location.rstrip('/')}/version={uuid.uuid4().hex[:16]}"
    latest_versions(merged).write.mode("errorifexists").parquet(target)
    if catalog.table_exists(spark, master):
        spark.sql(f"ALTER TABLE {catalog.quote_ident(master)} SET LOCATION '{target}'")
        spark.catalog.refreshTable(master)
    else:
        catalog.register_location(spark, master, target)
    return target


def upsert_customer_master(
    spark: SparkSession,
    source_dir: str,
    database: str = "etl_master",
    table: str = "customer_master",
    location: str | None = None,
    drop_date_until: dt.date | str | None = None,
) -> DataFrame:
    """Merge the Parquet drops into the master table and return the master's customer columns."""
    zone = LandingZone(spark, source_dir)
    drops = zone.drops("arrived_ts", "drop_date")
    if drop_date_until is not None:
        until = dt.date.fromisoformat(drop_date_until) if isinstance(drop_date_until, str) else drop_date_until
        drops = drops.where(F.col("drop_date") <= F.lit(until))
    catalog.create_database(spark, database)
    name = f"{database}.{table}"
    merge_into_master(cleaned_versions(drops), name, location or ingest.table_location(spark, database, table))
    return spark.table(name).select(*MASTER_COLUMNS)


# The master stated in SQL: per customer the drop row with the greatest (updated_ts, arrival,
# file id), cleaned as in the Parquet load; rows tied on all three are equal by construction.
UPSERT_CUSTOMER_MASTER_SQL = """
WITH v AS (
  SELECT d.*, f.arrived_ts
  FROM customer_drops d JOIN landing_files f USING (file_id)
  WHERE lower(f.source_system) = 'parquet' AND d.customer_id IS NOT NULL),
best AS (
  SELECT customer_id, arg_max(v, (updated_ts, arrived_ts, file_id)) AS r FROM v GROUP BY customer_id)
SELECT customer_id, r.customer_name, trim(r.email, ' ') AS email, r.phone, r.address, r.city, r.state,
       r.zip_code, r.country, r.registration_date, r.is_active,
       TRY_CAST(CAST(r.amount AS VARCHAR) AS DECIMAL(18,2)) AS amount, r.updated_ts
FROM best
"""

SNAPSHOT_COLUMNS = ["load_id", "load_ts", *TARGET_COLUMNS, "load_dt"]


def append_snapshot(master: DataFrame, snapshot_table: str, load_ts: dt.datetime | str) -> DataFrame:
    """Append the master as the next full load of ``snapshot_table``; returns the appended rows.

    The new ``load_id`` is one more than the greatest present (1 for an empty table);
    ``load_dt`` is the UTC date of ``load_ts``. An empty master is rejected, because an empty
    load would be invisible to every history query.
    """
    spark = master.sparkSession
    ts = F.lit(load_ts).cast("timestamp")
    if master.limit(1).count() == 0:
        raise ValueError("refusing to append an empty snapshot")
    last = spark.table(snapshot_table).agg(F.max("load_id").alias("m")).first()["m"]
    load_id = (last or 0) + 1
    rows = master.select(
        F.lit(load_id).cast("bigint").alias("load_id"),
        ts.alias("load_ts"),
        *TARGET_COLUMNS,
        utc_date(ts).alias("load_dt"),
    )
    sinks.write_table(rows, snapshot_table, "append")
    return spark.table(snapshot_table).where(F.col("load_id") == F.lit(load_id))


def append_full_snapshot(
    spark: SparkSession,
    source_dir: str,
    snapshot_table: str,
    day: dt.date | str = "2024-03-31",
    load_ts: dt.datetime | str = "2024-04-07 02:15:00",
    database: str = "etl_master",
) -> DataFrame:
    """Build the master from drops up to ``day`` and append it to the snapshot table."""
    master = upsert_customer_master(
        spark,
        source_dir,
        database=database,
        table=f"customer_master_{uuid.uuid4().hex[:8]}",
        location=workspace.fresh_location(spark, "master"),
        drop_date_until=day,
    )
    return append_snapshot(master, snapshot_table, load_ts)
