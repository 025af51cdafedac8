"""Data-quality checks on landed files and loaded records.

Checks run before a load (required columns, malformed records, unparsable JSON, inferred
schemas) or after it (cast failures, column profiles, validation with a quarantine table).
Each is one distributed pass; per-file facts are aggregated to one row per file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload import catalog, sinks, workspace
from lakeload.functions.conform import TARGET_COLUMNS, conform_text
from lakeload.plans import ingest
from lakeload.sources.csv_text import bind_by_header, landed_csv_records, split_fields
from lakeload.sources.json_text import CORRUPT, json_records
from lakeload.sources.columns import missing_columns
from lakeload.sources.landing import LandingZone

CAST_CHECK_COLUMNS = ["customer_id", "registration_date", "is_active", "amount"]
#: Whether Spark's variants may be parsed from objects that repeat a key.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


# --- file-level checks ---------------------------------------------------------------------


def require_columns(spark: SparkSession, source_dir: str, required: Sequence[str] | None = None) -> DataFrame:
    """Per CSV or JSON file with any line: the required columns it lacks, and whether accepted."""
    return missing_columns(LandingZone(spark, source_dir), required)


def malformed_csv_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSV records whose field count differs from their header's, as a lenient reader pads or cuts."""
    recs = landed_csv_records(LandingZone(spark, source_dir))
    return recs.where(F.size("fields") != F.size("header")).select(
        "file_id",
        "line_no",
        F.size("header").alias("expected_fields"),
        F.size("fields").alias("actual_fields"),
    )


def corrupt_json_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """JSON lines (or whole multi-line documents, at line 1) that cannot be parsed."""
    recs = json_records(LandingZone(spark, source_dir))
    return recs.where(F.col(CORRUPT).isNotNull()).select("file_id", "line_no", F.col(CORRUPT).alias("line"))


def read_json_multiline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of multi-line JSON documents, one per array element, the twelve keys as text."""
    zone = LandingZone(spark, source_dir)
    multi = zone.files_of("json").where(F.col("multiline")).select("file_id")
    recs = json_records(zone).join(multi, "file_id", "inner").where(F.col(CORRUPT).isNull())
    return recs.select("file_id", F.col("element").cast("int").alias("element"), *TARGET_COLUMNS)


# --- schema inference ----------------------------------------------------------------------

_INT = r"^[+-]?[0-9]+$"
_DOUBLE = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
_BOOLEAN = r"(?i)^(?:true|false)$"
# Candidate types in the order inference tries them.
CSV_TYPE_ORDER = ["int", "bigint", "double", "date", "timestamp", "boolean"]


def _accepts(v: Column) -> dict[str, Column]:
    return {
        "int": v.rlike(_INT) & v.try_cast("int").isNotNull(),
        "bigint": v.rlike(_INT) & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(_DOUBLE),
        "date": v.rlike(_DATE) & v.try_cast("date").isNotNull(),
        "timestamp": v.rlike(_TIMESTAMP) & v.try_cast("timestamp").isNotNull(),
        "boolean": v.rlike(_BOOLEAN),
    }


def infer_csv_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column names (header order, first file first) and the narrowest type fitting every value."""
    recs = landed_csv_records(LandingZone(spark, source_dir))
    cells = recs.select(
        "file_id",
        F.posexplode("header").alias("pos", "column_name"),
        "fields",
    ).select(
        "file_id", "pos", "column_name", F.try_element_at("fields", (F.col("pos") + 1).cast("int")).alias("v")
    )
    accepts = _accepts(F.col("v"))
    stats = cells.groupBy("column_name").agg(
        F.min(F.struct("file_id", "pos")).alias("first_seen"),
        *[F.bool_and(F.col("v").isNull() | accepts[t]).alias(t) for t in CSV_TYPE_ORDER],
        F.count("v").alias("non_null"),
    )
    # Header names of files that have no records still define columns (typed string).
    headers = (
        LandingZone(spark, source_dir).lines("csv").where(F.col("line_no") == 1)
        .select("file_id", F.posexplode(split_fields(F.col("line"))).alias("pos", "column_name"))
        .groupBy("column_name").agg(F.min(F.struct("file_id", "pos")).alias("first_seen"))
    )
    dtype = F.lit("string")
    for t in reversed(CSV_TYPE_ORDER):
        dtype = F.when((F.col("non_null") > 0) & F.col(t), F.lit(t)).otherwise(dtype)
    out = headers.join(stats.drop("first_seen"), "column_name", "left").select(
        "first_seen", "column_name", F.when(F.col("non_null").isNull(), "string").otherwise(dtype).alias("data_type")
    )
    ranked = out.select(
        F.row_number().over(Window.orderBy("first_seen")).cast("int").alias("position"),
        "column_name",
        "data_type",
    )
    return ranked


def _spark_type_name(variant_type: str) -> str:
    """Translate a variant schema string (``OBJECT<a: BIGINT, ...>``) to an inferred type name."""
    s = variant_type.strip()
    up = s.upper()
    if up.startswith("OBJECT<"):
        inner = s[len("OBJECT<") : -1]
        fields, depth, start = [], 0, 0
        for i, ch in enumerate(inner):
            if ch in "<(":
                depth += 1
            elif ch in ">)":
                depth -= 1
            elif ch == "," and depth == 0:
                fields.append(inner[start:i])
                start = i + 1
        if inner.strip():
            fields.append(inner[start:])
        parts = []
        for f in fields:
            name, _, t = f.strip().partition(":")
            parts.append((name.strip().strip("`"), _spark_type_name(t)))
        parts.sort(key=lambda p: p[0].encode())
        return "struct<" + ",".join(f"{n}:{t}" for n, t in parts) + ">"
    if up.startswith("ARRAY<"):
        return "array<" + _spark_type_name(s[len("ARRAY<") : -1]) + ">"
    if up in ("BIGINT", "INT", "SMALLINT", "TINYINT"):
        return "bigint"
    if up.startswith("DECIMAL"):
        scale = up[up.index("(") + 1 : -1].split(",")[1].strip() if "(" in up else "0"
        return "bigint" if scale == "0" else "double"
    if up in ("DOUBLE", "FLOAT"):
        return "double"
    if up == "BOOLEAN":
        return "boolean"
    return "string"


def infer_json_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level keys of all parsed JSON records (name order) with their inferred types.

    Types are merged across records on the executors with ``schema_of_variant_agg``; only the
    merged schema string (one row) reaches the driver. Of a key that a record repeats, the last
    value counts.
    """
    recs = json_records(LandingZone(spark, source_dir))
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        agg = recs.agg(
            F.expr(f"schema_of_variant_agg(CASE WHEN {CORRUPT} IS NULL THEN try_parse_json(text) END)").alias("schema"),
            F.count(F.col(CORRUPT)).alias("corrupt"),
        ).first()
    finally:
        spark.conf.set(REPEATED_KEYS, before)
    names: list[tuple[str, str]] = []
    schema = agg["schema"]
    if schema and schema.upper().startswith("OBJECT<"):
        struct = _spark_type_name(schema)[len("struct<") : -1]
        depth, start, fields = 0, 0, []
        for i, ch in enumerate(struct):
            if ch == "<":
                depth += 1
            elif ch == ">":
                depth -= 1
            elif ch == "," and depth == 0:
                fields.append(struct[start:i])
                start = i + 1
        if struct:
            fields.append(struct[start:])
        names = [tuple(f.split(":", 1)) for f in fields]
    if agg["corrupt"]:
        names.append((CORRUPT, "string"))
    names.sort(key=lambda p: p[0].encode())
    rows = [(i + 1, n, t) for i, (n, t) in enumerate(names)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


# --- record-level checks -------------------------------------------------------------------


def _raw_text_sources(zone: LandingZone) -> DataFrame:
    csv = bind_by_header(landed_csv_records(zone), TARGET_COLUMNS).select(F.lit("csv").alias("source"), *TARGET_COLUMNS)
    js = json_records(zone).where(F.col(CORRUPT).isNull()).select(F.lit("json").alias("source"), *TARGET_COLUMNS)
    return csv.unionByName(js)


def cast_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and cast column: values present before conforming, those that became NULL,
    and the smallest failing text."""
    rows = _raw_text_sources(LandingZone(spark, source_dir))
    aggs = []
    for c in CAST_CHECK_COLUMNS:
        conformed = conform_text(F.col(c), ingest.TARGET_CAST_MAP[c])
        failed = F.col(c).isNotNull() & conformed.isNull()
        aggs += [
            F.count(F.col(c)).alias(f"{c}__present"),
            F.count(F.when(failed, 1)).alias(f"{c}__failed"),
            F.min(F.when(failed, F.col(c))).alias(f"{c}__example"),
        ]
    wide = rows.groupBy("source").agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__present`, `{c}__failed`, `{c}__example`" for c in CAST_CHECK_COLUMNS)
    return wide.select(
        "source", F.expr(f"stack({len(CAST_CHECK_COLUMNS)}, {stack}) AS (column_name, present, failed, example)")
    )


def column_null_profile_of(df: DataFrame) -> DataFrame:
    """Per column: total rows, NULLs, empty strings (0 for columns of other types), distinct values."""
    types = dict(df.dtypes)
    parts = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        empty = F.coalesce(col == F.lit(""), F.lit(False)) if types[c] == "string" else F.lit(False)
        parts.append(F.struct(F.lit(c).alias("column_name"), col.cast("string").alias("v"), empty.alias("e")))
    cells = df.select(F.explode(F.array(*parts)).alias("cell")).select("cell.*")
    per_value = cells.groupBy("column_name", "v", "e").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column_name").agg(
        F.sum("n").alias("total"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("e"), F.col("n"))), F.lit(0)).alias("empties"),
        F.count("v").alias("distinct_values"),
    )
    return out.select(
        "column_name", *[F.col(c).cast("bigint").alias(c) for c in ("total", "nulls", "empties", "distinct_values")]
    )


def column_null_profile(spark: SparkSession, source_dir: str, load_date: dt.date | str | None = None) -> DataFrame:
    """Profile of the consolidated customer table, column by column."""
    return column_null_profile_of(ingest.consolidate_sources(spark, source_dir, load_date))


def checked_csv_records(zone: LandingZone, load_date: dt.date | str | None) -> DataFrame:
    """CSV records in target types with ``reason``, why a record is to be rejected (NULL if it is not).

    ``raw`` holds the texts of the columns that are cast. Of several reasons the first counts:
    field_count, missing_id, bad_id, bad_date, bad_flag, bad_amount.
    """
    text = bind_by_header(landed_csv_records(zone), TARGET_COLUMNS, keep=("file_id", "line_no", "fields", "header"))
    raw = text.select(
        "*", F.struct(*CAST_CHECK_COLUMNS).alias("raw"), (F.size("fields") != F.size("header")).alias("bad_count")
    )
    cleaned = ingest.clean_source(raw, "csv", load_date, keep=("file_id", "line_no", "raw", "bad_count"))
    failed = lambda c: F.col("raw")[c].isNotNull() & F.col(c).isNull()
    reason = (
        F.when(F.col("bad_count"), "field_count")
        .when(F.col("raw.customer_id").isNull(), "missing_id")
        .when(failed("customer_id"), "bad_id")
        .when(failed("registration_date"), "bad_date")
        .when(failed("is_active"), "bad_flag")
        .when(failed("amount"), "bad_amount")
    )
    return cleaned.withColumn("reason", reason).drop("bad_count")


def validate_and_quarantine(
    spark: SparkSession,
    source_dir: str,
    load_date: dt.date | str | None = None,
    database: str = "etl_validated",
    table: str = "customer_csv",
    quarantine_table: str = "customer_csv_quarantine",
) -> DataFrame:
    """Split the CSV load into valid rows (the table) and rejected records with a reason.

    The tagged records are materialised once in the shared folder, so both writes read the
    same rows and every record lands in exactly one of the two tables.
    """
    tagged = workspace.cut_lineage(checked_csv_records(LandingZone(spark, source_dir), load_date))
    catalog.create_database(spark, database)
    valid = tagged.where(F.col("reason").isNull()).select(*TARGET_COLUMNS, "load_dt")
    rejected = tagged.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", *[F.col("raw")[c].alias(f"raw_{c}") for c in CAST_CHECK_COLUMNS])
    sinks.write_table(valid, f"{database}.{table}", "overwrite", path=ingest.table_location(spark, database, table))
    sinks.write_table(rejected, f"{database}.{quarantine_table}", "overwrite", path=ingest.table_location(spark, database, quarantine_table))
    return spark.table(f"{database}.{quarantine_table}").select("file_id", "line_no", "reason")


def quarantine_summary(rejected: DataFrame, source_dir: str, list_table: str) -> DataFrame:
    """Per sender and reason, the quarantined CSV records with the first one as an example.

    ``rejected`` has file_id, line_no and reason, as ``validate_and_quarantine`` returns them. The
    full list to send back (path, line number, reason, text) is written to ``list_table``,
    partitioned by sender.
    """
    spark = rejected.sparkSession
    zone = LandingZone(spark, source_dir)
    listed = rejected.join(zone.table("csv_lines"), ["file_id", "line_no"]).join(
        zone.table("landing_files").select("file_id", "path", "sender"), "file_id"
    )
    sinks.write_table(
        listed.select("file_id", "path", "line_no", "reason", "line", "sender"), list_table, "overwrite", partition_by=["sender"]
    )
    example = F.min(F.struct("file_id", "line_no", "path", "line")).alias("example")
    totals = spark.table(list_table).groupBy("sender", "reason").agg(
        F.count("*").alias("records"), F.count_distinct("file_id").alias("files"), example
    )
    return totals.join(zone.senders().select("sender", "contact_email"), "sender", "left").select(
        "sender", "reason", "contact_email", "records", "files", F.col("example.path").alias("example_path"),
        F.col("example.line_no").alias("example_line_no"), F.col("example.line").alias("example_line"),
    )
