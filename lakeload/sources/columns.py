"""Which target columns each landed text file carries: header names or parsed JSON keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.sources.csv_text import split_fields
from lakeload.sources.json_text import CORRUPT, json_records
from lakeload.sources.landing import LandingZone


def file_columns(zone: LandingZone) -> DataFrame:
    """``file_id, columns``: header names of CSV files, keys seen in parsed JSON records."""
    csv_cols = zone.lines("csv").where(F.col("line_no") == 1).select(
        "file_id", split_fields(F.col("line")).alias("columns")
    )
    parsed = json_records(zone).where(F.col(CORRUPT).isNull())
    keys = parsed.select("file_id", F.explode(F.json_object_keys("text")).alias("key")).distinct()
    json_cols = keys.groupBy("file_id").agg(F.collect_set("key").alias("columns"))
    json_files = zone.lines("json").select("file_id").distinct()
    json_cols = json_files.join(json_cols, "file_id", "left").select(
        "file_id", F.coalesce("columns", F.array().cast("array<string>")).alias("columns")
    )
    return csv_cols.unionByName(json_cols)


def missing_columns(zone: LandingZone, required: Sequence[str] | None = None) -> DataFrame:
    """Per CSV or JSON file with any line: the required columns it lacks, and whether accepted."""
    need = F.array(*[F.lit(c) for c in (required or TARGET_COLUMNS)])
    cols = file_columns(zone)
    missing = F.array_sort(F.array_except(need, F.coalesce("columns", F.array().cast("array<string>"))))
    return cols.select("file_id", missing.alias("missing")).withColumn("accepted", F.size("missing") == 0)


def accepted_files(zone: LandingZone, required: Sequence[str] | None = None) -> DataFrame:
    """File ids that carry every required column; a load joined to this skips rejected files."""
    return missing_columns(zone, required).where("accepted").select("file_id")
