"""Load folders of CSV, JSON and Parquet files, named by path and format, into one customer table."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeload import catalog, sinks
from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.plans.ingest import clean_source
from lakeload.sources import readers
from lakeload.sources.json_text import CORRUPT, RECORD_SCHEMA

log = logging.getLogger(__name__)

#: How customer files are written, unless their options say otherwise: CSV fields may hold escaped
#: quotes and line breaks, and JSON is read strictly.
DIALECTS = {
    "csv": {"quote": '"', "escape": "\\", "multiLine": "true"},
    "json": {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": CORRUPT},
    "parquet": {"mergeSchema": "true"},
}


@dataclass(frozen=True)
class FileSource:
    """A folder, file or pattern of one format; ``options`` are Spark's reader options."""

    path: str
    format: str
    options: Mapping[str, str] = field(default_factory=dict)


def read_files(spark: SparkSession, source: FileSource) -> DataFrame:
    """The customer records of a source as its reader returns them, before any cleaning.

    CSV and JSON values are text; JSON that does not parse is kept in ``_corrupt_record``.
    """
    fmt = source.format.strip().lower()
    options = {**DIALECTS.get(fmt, {}), **source.options}
    if fmt == "csv":
        return readers.read_csv_by_header(spark, source.path, TARGET_COLUMNS, options=options)
    if fmt == "json":
        return readers.read_json(spark, source.path, schema=RECORD_SCHEMA, options=options)
    rows = readers.read_by_format(spark, source.path, fmt, options=options)
    missing = [c for c in TARGET_COLUMNS if c not in rows.columns]
    return rows.withColumns({c: F.lit(None).cast("string") for c in missing})


def clean_files(rows: DataFrame, fmt: str, load_date: dt.date | str | None) -> DataFrame:
    """Records of ``read_files`` in target types, tagged with their format; corrupt ones are left out."""
    fmt = fmt.strip().lower()
    if fmt == "json":
        rows = rows.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    cleaned = clean_source(rows.select(*TARGET_COLUMNS), "csv", load_date)
    return cleaned.select(*TARGET_COLUMNS, F.lit(fmt).alias("source_system"), "load_dt")


def load_files(
    spark: SparkSession,
    sources: Iterable[FileSource],
    table: str,
    *,
    mode: str = "overwrite",
    load_date: dt.date | str | None = None,
    location: str | None = None,
    partition_by: Sequence[str] = ("load_dt",),
) -> DataFrame:
    """Load all sources into ``table`` and report each as loaded, skipped or failed.

    Returns path, format, status, records (as read, before cleaning; NULL unless loaded) and error.
    A path that does not exist is skipped; one that cannot be read fails without leaving rows, and
    the others still load. Each source is written once. In overwrite mode the rows of all loaded
    sources replace the table together, and if none was loaded it stays as it was.
    """
    save_mode = sinks.normalize_mode(mode)
    if save_mode not in ("overwrite", "append"):
        raise ValueError(f"sources are loaded in overwrite or append mode, not {mode!r}")
    if "." in table:
        catalog.create_database(spark, table.rsplit(".", 1)[0])
    if load_date is None:
        load_date = spark.sql("SELECT current_date() AS d").first()["d"]
    outcomes = []

    def load(source: FileSource, target: str, folder: str | None) -> None:
        seen = Observation()
        try:
            rows = read_files(spark, source).observe(seen, F.count(F.lit(1)).alias("records"))
            sinks.write_table(clean_files(rows, source.format, load_date), target, "append", path=folder, partition_by=partition_by)
            outcomes.append((source.path, source.format, "loaded", seen.get["records"], None))
        except Exception as exc:
            missing = isinstance(exc, AnalysisException) and exc.getCondition() == "PATH_NOT_FOUND"
            status, error = "skipped" if missing else "failed", str(exc).split("\n")[0]
            log.warning("%s %s: %s", status, source.path, error)
            outcomes.append((source.path, source.format, status, None, error))

    if save_mode == "append":
        for source in sources:
            load(source, table, location)
    else:
        with sinks.replacement(spark, table, location) as (draft, folder):
            for source in sources:
                load(source, draft, folder)
    return spark.createDataFrame(outcomes, "path string, format string, status string, records bigint, error string")
