"""Readers for landed files on storage: CSV, JSON, Parquet and (with its plugin) Delta.

These are thin, option-complete wrappers around ``DataFrameReader`` with the loader's
defaults: CSV with a header, schema inference, comma delimiter, empty string as NULL and
``NaN`` as the NaN token; JSON one object per line unless ``multiline``; Parquet as is. Spark's
permissive mode applies: short CSV rows are padded with NULL, long ones cut, and unparsable
JSON lands in ``_corrupt_record``.

Passing an explicit schema (``schema=``) skips inference, so a load scans its input once.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

log = logging.getLogger(__name__)

CSV_DEFAULTS = {"header": "true", "inferSchema": "true", "sep": ",", "nullValue": "", "nanValue": "NaN"}


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """CSV files with a header; inference unless a schema is given."""
    opts = dict(CSV_DEFAULTS)
    if schema is not None:
        opts["inferSchema"] = "false"
    opts.update(options or {})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


#: Reader options that pick files, which apply to text files as well.
FILE_OPTIONS = {"recursivefilelookup", "pathglobfilter", "modifiedbefore", "modifiedafter", "linesep"}


def read_csv_by_header(
    spark: SparkSession, path: str | Sequence[str], columns: Sequence[str], *, options: Mapping[str, str] | None = None
) -> DataFrame:
    """The named text columns of CSV files that each order their columns by a header of their own.

    Spark binds the columns of all files by the header of one. So the files are sorted by their first
    lines, and those that share a header are read together; usually there are few headers. A column
    that a file lacks is NULL in its records, and other columns are left out.
    """
    options = {**CSV_DEFAULTS, "inferSchema": "false", **(options or {})}
    lines = spark.read.options(**{k: v for k, v in options.items() if k.lower() in FILE_OPTIONS}).text(path)
    first = F.when(F.col("_metadata.file_block_start") == 0, F.struct(F.monotonically_increasing_id().alias("at"), "value"))
    headers = lines.select(F.col("_metadata.file_path").alias("file"), first.alias("first")).groupBy("file").agg(F.min("first").alias("first"))
    layouts = headers.where("first is not null").groupBy("first.value").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("value")
    parts = []
    for layout in layouts.collect():
        # Spark reports paths with URL escapes, and reads them as patterns.
        files = [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(f)) for f in layout.files]
        names = spark.read.options(**{**options, "multiLine": "false"}).csv(files[0]).columns
        rows = spark.read.options(**options).schema(StructType([StructField(n, StringType()) for n in names])).csv(files)
        present = {c.strip().lower(): c for c in rows.columns}
        parts.append(rows.select(*(
            (F.col(f"`{present[c.lower()]}`") if c.lower() in present else F.lit(None)).cast("string").alias(c) for c in columns
        )))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))


def read_csv_quoted(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    quote: str = '"',
    escape: str = "\\",
    multiline: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """CSV with a custom quote and escape, records that span lines, and an optional schema."""
    return read_csv(spark, path, schema=schema, options={"quote": quote, "escape": escape, "multiLine": str(multiline).lower()})


#: Never part of a JSON text, whose strings may hold control characters only as escapes.
DOCUMENT_END = "\x00\x00"


def read_json(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    multiline: bool = False,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """JSON lines, or one document per file (a top-level array gives one row per element).

    Reading numbers as text, Spark goes back to the file for each number of a multi-line document. So
    with a schema, documents are read as files of one long line, which is done in one go.
    """
    opts = {"multiline": str(multiline).lower(), **{k.lower(): v for k, v in (options or {}).items()}}
    if schema is not None and str(opts["multiline"]).lower() == "true" and not opts.keys() & {"encoding", "charset", "linesep"}:
        opts |= {"multiline": "false", "linesep": DOCUMENT_END}
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parquet files as they are; ``options={"mergeSchema": "true"}`` unites differing columns."""
    reader = spark.read.options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def read_delta(spark: SparkSession, path: str, *, options: Mapping[str, str] | None = None) -> DataFrame:
    """The latest snapshot of a Delta table; fails clearly when the Delta plugin is absent."""
    try:
        return spark.read.format("delta").options(**(options or {})).load(path)
    except Exception as exc:
        if "DATA_SOURCE_NOT_FOUND" not in str(exc):
            raise
        raise RuntimeError(f"cannot read Delta at {path}: the Delta Lake plugin is not available") from exc


_READERS = {"csv": read_csv, "json": read_json, "parquet": read_parquet, "delta": read_delta}


def read_by_format(
    spark: SparkSession, path: str, format: str, *, options: Mapping[str, str] | None = None, **arguments
) -> DataFrame:
    """Read with the reader a format name picks, case-insensitively; other names go to Spark.

    ``options`` are Spark's reader options; other arguments are those of the reader.
    """
    fmt = format.strip().lower()
    if fmt in _READERS:
        return _READERS[fmt](spark, path, options=options, **arguments)
    return spark.read.format(fmt).options(**{**arguments, **(options or {})}).load(path)


def join_root(root: str | None, path: str) -> str:
    """A relative path joined to the storage root; absolute paths and URIs stay as given."""
    if root is None or "://" in path or path.startswith("/"):
        return path
    return f"{root.rstrip('/')}/{path}"


def read_optional_source(spark: SparkSession, path: str, format: str, *, root: str | None = None, **options) -> tuple[str, DataFrame | None]:
    """Read a source if its path exists, else report it ``skipped`` instead of failing.

    Only a missing path counts as skipped; any other error propagates.
    """
    full = join_root(root, path)
    try:
        return "loaded", read_by_format(spark, full, format, **options)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            log.warning("source %s not found; skipped", full)
            return "skipped", None
        raise


def day_paths(root: str, day: dt.date, *, template: str = "{root}/{yyyy}/{mm}/{dd}") -> str:
    """The folder of one day's drop under a year/month/day tree."""
    return template.format(root=root.rstrip("/"), yyyy=f"{day.year:04d}", mm=f"{day.month:02d}", dd=f"{day.day:02d}")


def read_dated_path(spark: SparkSession, root: str, day: dt.date, format: str = "parquet", **options) -> DataFrame:
    """Read one day's drop from a ``root/YYYY/MM/DD`` folder tree."""
    return read_by_format(spark, day_paths(root, day), format, **options)


def infer_schema(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type)`` rows of a DataFrame's schema."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")
