"""The cleaning steps as jobs over landed data, with the standard rule parameters.

Each job applies one library operator (or the fixed chain of them) to a landing table, so the
step can be run and inspected on its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.conform import DEFAULT_CAST_MAP, DEFAULT_TRIM_COLUMNS
from lakeload.operators import cleaning
from lakeload.plans import ingest
from lakeload.sources.landing import LandingZone

# The trim list of the column-trim step: two names the drops have, two they do not.
TRIM_COLUMNS_EXAMPLE = ["customer_name", "description", "email", "Phone"]


def trim_columns(spark: SparkSession, source_dir: str, columns: Sequence[str] = tuple(TRIM_COLUMNS_EXAMPLE)) -> DataFrame:
    """Space-trim the listed columns of the Parquet drops, skipping names they lack."""
    return cleaning.trim_columns(LandingZone(spark, source_dir).table("customer_drops"), columns)


_DROP_COLUMNS_SQL = (
    "file_id, customer_id, {customer_name}, {email}, {phone}, {address}, {city}, {state}, {zip_code}, "
    "{country}, registration_date, is_active, amount, tags, updated_ts"
)
_TEXT_COLUMNS = ["customer_name", "email", "phone", "address", "city", "state", "zip_code", "country"]


def _drops_sql(trimmed: Sequence[str]) -> str:
    cols = {c: (f"trim({c}, ' ') AS {c}" if c in trimmed else c) for c in _TEXT_COLUMNS}
    return f"SELECT {_DROP_COLUMNS_SQL.format(**cols)} FROM customer_drops"


# The drops with the example trim list applied (only the two names the drops have).
TRIM_COLUMNS_SQL = _drops_sql(["customer_name", "email"])
# The drops with every top-level text column space-trimmed.
TRIM_ALL_STRINGS_SQL = _drops_sql(_TEXT_COLUMNS)
# The drops stamped with today's date.
ADD_LOAD_DATE_SQL = "SELECT *, current_date AS load_dt FROM customer_drops"


def trim_all_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Space-trim every top-level text column of the Parquet drops."""
    return cleaning.trim_all_strings(LandingZone(spark, source_dir).table("customer_drops"))


def add_load_date(spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None) -> DataFrame:
    """Stamp the Parquet drops with the load date (today when not given)."""
    return cleaning.add_load_date(LandingZone(spark, source_dir).table("customer_drops"), load_date)


def cast_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast the CSV records (as text) by the standard cast map."""
    return cleaning.cast_columns(ingest.read_csv_as_text(spark, source_dir), DEFAULT_CAST_MAP)


def standardize_records(
    spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None, cast: bool = True, stamp: bool = True
) -> DataFrame:
    """The standard cleaning of the CSV records: trim, cast by the standard map, stamp."""
    return cleaning.standardize(
        ingest.read_csv_as_text(spark, source_dir),
        trim=DEFAULT_TRIM_COLUMNS,
        cast_map=DEFAULT_CAST_MAP,
        load_date=load_date,
        cast=cast,
        stamp=stamp,
    )


def upper_case_state(df: DataFrame) -> DataFrame:
    """An example user step: state codes in upper case."""
    return df.withColumn("state", F.upper(F.col("state")))


def custom_transform(
    spark: SparkSession,
    source_dir: str,
    transforms: Iterable[cleaning.Transform] = (upper_case_state,),
    load_date: dt.date | str | None = None,
) -> DataFrame:
    """The Parquet load's cleaning followed by user-supplied whole-dataset steps."""
    drops = LandingZone(spark, source_dir).drops()
    return ingest.clean_source(drops, "parquet", load_date, transforms=transforms)


def cleaned_drops_between(zone: LandingZone, first_day: dt.date, last_day: dt.date, load_date: dt.date | str) -> DataFrame:
    """Cleaned Parquet drop rows of files dropped between two days (inclusive), one load date."""
    files = zone.files_of("parquet").where(F.col("drop_date").between(F.lit(first_day), F.lit(last_day))).select("file_id")
    ids = [r.file_id for r in files.collect()]
    drops = zone.table("customer_drops").where(F.col("file_id").isin(ids))
    return ingest.clean_source(drops, "parquet", load_date)
