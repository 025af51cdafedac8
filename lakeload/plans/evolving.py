"""Keep loading Parquet drops into one table while their columns come, go and change places."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lakeload import catalog, sinks
from lakeload.functions.conform import DEFAULT_TRIM_COLUMNS
from lakeload.operators.cleaning import standardize
from lakeload.plans.ingest import TARGET_CAST_MAP
from lakeload.sources import readers


def append_drops(
    spark: SparkSession, drops: Iterable[tuple[dt.date, str]], table: str, *, location: str | None = None, options: dict | None = None
) -> DataFrame:
    """Append the Parquet files at each path under its day's ``load_dt``, in the order of the days.

    Columns bind by name. The table starts with the columns of the first drop and is extended when
    a later one brings more. Rows hold NULL in the columns their file lacks, so earlier rows read
    NULL in new columns; nothing already loaded is rewritten.
    """
    if "." in table:
        catalog.create_database(spark, table.rsplit(".", 1)[0])
    for day, path in sorted(drops):
        rows = readers.read_parquet(spark, path, options={"mergeSchema": "true", **(options or {})})
        cleaned = standardize(rows, trim=DEFAULT_TRIM_COLUMNS, cast_map=TARGET_CAST_MAP, load_date=day)
        sinks.write_table(cleaned, table, "append", path=location, partition_by=["load_dt"], extend=True)
    return spark.table(table)
