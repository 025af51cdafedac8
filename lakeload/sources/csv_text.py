"""CSV records from the physical lines of landed CSV files.

Dialect: comma delimiter; a field that starts with ``"`` is quoted and ends at the next unescaped
``"``; inside it a backslash escapes the next character and line breaks belong to the field.
Line 1 of each file is its header, and fields bind to columns by header name.

A record can span several physical lines, so whether a line starts a record depends on the
quote state left by every earlier line of its file. Each line is a function of that state
(stay, toggle, or force in/out of a quoted field), computed by regex on the JVM; the state at
every line is then an exact running composition, done with ``prefix_aggregate`` so that one
huge file never lands in a single task. Only lines of multi-line records are regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.workspace import cut_lineage
from lakeload.operators.scan import DEFAULT_BLOCK_ROWS, prefix_aggregate

# Java regular expressions for the dialect. Possessive quantifiers keep matching linear and
# stack-safe on lines of several kilobytes.
_QUOTED = r'"(?:[^"\\]++|\\.)*+"[^,]*+'
_UNQUOTED = r'[^,"][^,]*+'
_OPEN_QUOTED = r'"(?:[^"\\]++|\\.)*+\\?\z'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
# Line ends inside a quoted field when it started outside one.
ENDS_QUOTED_FROM_OUTSIDE = rf"(?s)^(?:{_FIELD}?,)*+{_OPEN_QUOTED}"
# Line ends inside a quoted field when it started inside one.
ENDS_QUOTED_FROM_INSIDE = rf'(?s)^(?:[^"\\]++|\\.)*+(?:\\?\z|"[^,]*+,(?:{_FIELD}?,)*+{_OPEN_QUOTED})'
# One match per field of a record, the field (with its quotes) in group 1.
FIELD_SPLIT = rf"(?s)(?:^|(?<=,))({_QUOTED}|{_UNQUOTED}|{_OPEN_QUOTED}|)(?:,|\z)"
_QUOTED_PARTS = r'(?s)^"((?:[^"\\]++|\\.)*+)"?(.*)$'


def split_fields(text: Column) -> Column:
    """Split one record's text into its field values (quotes removed, escapes resolved).

    Unquoted and quoted empty fields are NULL; nothing is trimmed.
    """
    # Text without a quote splits on commas directly; only quoted records need the regex.
    raw = F.when(text.contains('"'), F.regexp_extract_all(text, F.lit(FIELD_SPLIT), 1)).otherwise(F.split(text, ",", -1))

    def clean(f: Column) -> Column:
        inner = F.regexp_extract(f, _QUOTED_PARTS, 1)
        tail = F.regexp_extract(f, _QUOTED_PARTS, 2)
        unquoted = F.concat(F.regexp_replace(inner, r"(?s)\\(.)", "$1"), tail)
        value = F.when(f.startswith('"'), unquoted).otherwise(f)
        return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, clean)


def _quote_states(body: DataFrame, block_rows: int) -> DataFrame:
    """Add ``starts_inside``: whether each line begins inside a quoted field.

    Each line acts on the quote state as one of four functions: keep it (no quote), toggle it,
    or force it outside/inside (``eo`` and ``ei`` are the end states from outside and inside).
    The state at a line is the composition of all earlier lines' functions, computed exactly in
    one two-level pass: inside each block of ``block_rows`` lines a window gives the toggle
    parity and the last forcing line before each row; a table with one row per block composes
    whole blocks in order; joining it back settles the rows that precede their block's first
    forcing line. No group larger than one block is ever formed.
    """
    blk = F.floor(F.col("line_no") / F.lit(block_rows)).cast("bigint")
    staged = body.select(
        "*",
        blk.alias("blk"),
        (F.col("eo") & ~F.col("ei")).cast("int").alias("tog"),
        (F.col("eo") == F.col("ei")).alias("forcing"),
    )
    w = Window.partitionBy("file_id", "blk").orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parity = staged.select(
        "*",
        (F.coalesce(F.sum("tog").over(before), F.lit(0)) % 2).cast("int").alias("p_before"),
        (F.sum("tog").over(upto) % 2).cast("int").alias("p_upto"),
    )
    mark = F.when(F.col("forcing"), F.struct(F.col("line_no"), F.col("eo").cast("int").bitwiseXOR(F.col("p_before")).alias("q")))
    local = parity.withColumn("mark", mark).select(
        "*", F.max("mark").over(before).alias("last_force"), F.max("mark").over(upto).alias("last_force_upto")
    )
    ends = local.groupBy("file_id", "blk").agg(F.max_by(F.struct("p_upto", "last_force_upto"), F.col("line_no")).alias("e"))
    blocks = ends.select(
        "file_id",
        "blk",
        F.col("e.p_upto").alias("tog_b"),
        F.col("e.last_force_upto").isNotNull().alias("forcing_b"),
        F.col("e.last_force_upto.q").bitwiseXOR(F.col("e.p_upto")).alias("end_b"),
    )
    wb = Window.partitionBy("file_id").orderBy("blk")
    tb_before = (F.coalesce(F.sum("tog_b").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2).cast("int")
    tb_upto = (F.sum("tog_b").over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)) % 2).cast("int")
    blocks = blocks.select("*", tb_before.alias("tb_before"), tb_upto.alias("tb_upto"))
    mark_b = F.when(F.col("forcing_b"), F.struct(F.col("blk"), F.col("end_b").bitwiseXOR(F.col("tb_upto")).alias("q")))
    blocks = blocks.withColumn("mark_b", mark_b).select(
        "file_id",
        "blk",
        F.coalesce(F.max("mark_b").over(wb.rowsBetween(Window.unboundedPreceding, -1))["q"], F.lit(0))
        .bitwiseXOR(F.col("tb_before"))
        .alias("start_b"),
    )
    joined = local.join(blocks, ["file_id", "blk"], "inner")
    state = F.when(F.col("last_force").isNotNull(), F.col("last_force.q")).otherwise(F.col("start_b")).bitwiseXOR(F.col("p_before"))
    return joined.select("file_id", "line_no", "line", "eo", "ei", (state == 1).alias("starts_inside"))


def csv_records(lines: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Assemble records from ``(file_id, line_no, line)`` rows of CSV files.

    Returns ``file_id, line_no, fields, header``: ``line_no`` is the record's first physical
    line, ``fields`` its values in file order and ``header`` the file's column names. Blank lines
    between records are skipped; repeated records are kept.
    """
    block_rows = block_rows or DEFAULT_BLOCK_ROWS
    headers = lines.where(F.col("line_no") == 1).select(
        "file_id", split_fields(F.col("line")).alias("header")
    )
    body = lines.where(F.col("line_no") > 1).select(
        "file_id",
        "line_no",
        "line",
        # A line without a quote keeps the state as it is, so only quoted lines need the regexes.
        (F.col("line").contains('"') & F.col("line").rlike(ENDS_QUOTED_FROM_OUTSIDE)).alias("eo"),
        (~F.col("line").contains('"') | F.col("line").rlike(ENDS_QUOTED_FROM_INSIDE)).alias("ei"),
    )
    body = _quote_states(body, block_rows).select(
        "file_id",
        "line_no",
        "line",
        "starts_inside",
        F.when(F.col("starts_inside"), F.col("ei")).otherwise(F.col("eo")).alias("ends_inside"),
    )
    # Both record branches below read these states; storing them once in the shared checkpoint
    # folder keeps Spark from recomputing the scan for each branch.
    body = cut_lineage(body)
    starts = ~F.col("starts_inside") & (F.col("line") != F.lit(""))
    single = body.where(starts & ~F.col("ends_inside")).select("file_id", "line_no", F.col("line").alias("text"))
    # Lines of records that span several physical lines: a small share of all lines.
    multi = body.where((starts & F.col("ends_inside")) | F.col("starts_inside"))
    multi = prefix_aggregate(
        multi,
        ["file_id"],
        "line_no",
        {"record_start": ("max", F.when(~F.col("starts_inside"), F.col("line_no")))},
        inclusive=True,
        block_rows=block_rows,
    ).where(F.col("record_start").isNotNull())
    joined = (
        multi.groupBy("file_id", "record_start")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
        .select(
            "file_id",
            F.col("record_start").alias("line_no"),
            F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("text"),
        )
    )
    records = single.unionByName(joined).select("file_id", "line_no", split_fields(F.col("text")).alias("fields"))
    return records.join(headers, "file_id", "inner")


def landed_csv_records(zone) -> DataFrame:
    """Records of every CSV file listed in a landing zone (see ``csv_records``)."""
    return csv_records(zone.lines("csv"))


def bind_by_header(records: DataFrame, columns: list[str], keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Pick each named column from ``fields`` by its position in ``header``.

    Names the header lacks and fields past the end of a short record are NULL; surplus fields
    and unrequested header columns (such as ``notes``) are dropped.
    """
    out = [F.col(k) for k in keep]
    for c in columns:
        pos = F.array_position(F.col("header"), F.lit(c)).cast("int")
        out.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos)).alias(c))
    return records.select(*out)
