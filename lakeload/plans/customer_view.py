"""The single customer view: one row per customer, each column with the latest value any source sent.

Every value competes with the time and place it was sent, and the greatest wins. A maximum does not
depend on the order of its inputs or on repeats, so files can be loaded in any order, twice, or merged
into an existing view without reading the earlier ones again; to that end the view keeps the time
and place of each of its values. Maxima are formed before the shuffle, so a customer with a large share
of all records costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import catalog, sinks
from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.plans import ingest
from lakeload.sources.json_text import CORRUPT
from lakeload.sources.landing import FORMATS, LandingZone

VALUES = [c for c in TARGET_COLUMNS if c != "customer_id"]
PLACE = ["ts", "file_id", "line_no", "element"]
VIEW_COLUMNS = [*TARGET_COLUMNS, "sources", "last_seen_ts"]


def sightings(zone: LandingZone) -> DataFrame:
    """Cleaned records of all sources with their customer, format, time and place.

    A Parquet record was true at its ``updated_ts``, any other when its file arrived.
    """
    arrivals = zone.files().select("file_id", "arrived_ts")
    parts = []
    for fmt in FORMATS:
        raw = ingest.raw_source(zone, fmt)
        if fmt == "json":
            raw = raw.where(F.col(CORRUPT).isNull())
        raw = raw.withColumns({c: F.lit(0) for c in ("line_no", "element") if c not in raw.columns})
        rows = ingest.clean_source(raw, fmt, "1970-01-01", keep=("file_id", "line_no", "element")).join(arrivals, "file_id")
        ts = F.col("updated_ts" if fmt == "parquet" else "arrived_ts").alias("ts")
        parts.append(rows.select(*TARGET_COLUMNS, F.lit(fmt).alias("source_system"), ts, *PLACE[1:]))
    return reduce(DataFrame.unionByName, parts).where("customer_id is not null")


def latest_values(seen: DataFrame) -> DataFrame:
    """The customer view of ``sightings``: per customer and column, the latest value that is present.

    NULL and texts of nothing but spaces are not present. Equal times go to the greater file id, then
    to the record further down; records without a place of their own go by the greater value.
    """
    types = dict(seen.dtypes)
    present = lambda c: F.trim(c) != "" if types[c] == "string" else F.col(c).isNotNull()
    competing = [F.when(present(c), F.struct(*PLACE, F.col(c).alias("value"))).alias(c) for c in VALUES]
    return _greatest(seen.select("customer_id", *competing, F.array("source_system").alias("sources"), F.col("ts").alias("last_seen_ts")))


def merge_views(view: DataFrame, more: DataFrame) -> DataFrame:
    """The view of everything that either view has seen."""
    placed = [F.when(F.col(c).isNotNull(), F.struct(*(F.col(f"seen.{c}.{p}") for p in PLACE), F.col(c).alias("value"))).alias(c) for c in VALUES]
    columns = ["customer_id", *placed, "sources", "last_seen_ts"]
    return _greatest(view.select(*columns).unionByName(more.select(*columns)))


def _greatest(competing: DataFrame) -> DataFrame:
    senders = [F.max(F.array_contains("sources", f)).alias(f"from_{f}") for f in FORMATS]
    best = competing.groupBy("customer_id").agg(*(F.max(c).alias(c) for c in VALUES), *senders, F.max("last_seen_ts").alias("last_seen_ts"))
    place = lambda c: F.when(F.col(c).isNotNull(), F.struct(*(F.col(c)[p].alias(p) for p in PLACE))).alias(c)
    return best.select(
        "customer_id", *(F.col(c)["value"].alias(c) for c in VALUES),
        F.array_compact(F.array(*(F.when(F.col(f"from_{f}"), f) for f in sorted(FORMATS)))).alias("sources"),
        "last_seen_ts", F.struct(*map(place, VALUES)).alias("seen"),
    )


def build_customer_view(
    spark: SparkSession, source_dir: str, database: str = "etl_view", table: str = "customer_view", *, zone: LandingZone | None = None, merge: bool = False
) -> DataFrame:
    """Write the view of all landed files as a table, replacing the previous one, and return it.

    With ``merge``, what the table already holds counts too; ``zone`` may then show new files only.
    """
    name = f"{database}.{table}"
    catalog.create_database(spark, database)
    # A maximum of texts is found by sorting, and every value brings its place along. Dealt out evenly,
    # the records that one task has to sort do not grow with the files.
    view = latest_values(sightings(zone or LandingZone(spark, source_dir)).hint("rebalance"))
    if merge and catalog.table_exists(spark, name):
        view = merge_views(spark.table(name), view)
    sinks.write_table(view, name, "overwrite", path=ingest.table_location(spark, database, table))
    return spark.table(name).select(*VIEW_COLUMNS)
