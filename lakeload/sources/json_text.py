"""JSON records from the physical lines of landed JSON files.

Two layouts exist. A file flagged ``multiline`` holds one document (its lines joined by line
breaks) whose top-level array elements are the records; any other file holds one object per
non-blank line. A line or document that does not parse is kept as one *corrupt* row: twelve NULL
fields and ``_corrupt_record`` holding its text, as Spark's permissive JSON reader does.

Parsing is Spark's own ``from_json`` on the JVM. Multi-line documents written one element per
line (the usual export) are split by line after a per-file layout check; documents of any
other layout are cut into their top-level elements line by line by a vectorised helper. Each
element is parsed on its own, so no document is gathered into a single row unless it fails to
parse and its text has to be reported.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.operators.scan import prefix_aggregate
from lakeload.sources.landing import LandingZone

CORRUPT = "_corrupt_record"
RECORD_SCHEMA = ", ".join(f"{c} string" for c in TARGET_COLUMNS) + f", {CORRUPT} string"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **_STRICT}
_MARK = "<end of value>"
# Objects and arrays inside an object, innermost first. Looking for the bracket before looking at what
# precedes it keeps the search fast on long texts.
_NESTED = r"(?=[{\[])(?<=[:,\[]\s{0,9})(\{[^{}\[\]]*\}|\[[^{}\[\]]*\])"
_NUMBER_LITERAL = r"-?[0-9][0-9.eE+\-]*"


def _number_literal(text: Column, key: str, parsed: Column) -> Column:
    """Keep a JSON number's literal text (``1.2e+03`` stays as written, not ``1200.0``).

    Nested values may hold the same key, so only a literal of the parsed value counts; where the text
    has several, those outside the innermost nested values are tried first.
    """
    def literals(t: Column) -> Column:
        return F.regexp_extract_all(t, F.lit(rf'"{key}"\s*:\s*({_NUMBER_LITERAL})'), F.lit(1))

    looks_fractional = parsed.rlike(r"^-?[0-9][0-9]*[.eE]")
    own = F.regexp_replace(F.regexp_replace(text, _NESTED, "0"), _NESTED, "0")
    found = F.when(F.size(literals(text)) > 1, F.concat(literals(own), literals(text))).otherwise(literals(text))
    same = F.filter(found, lambda v: v.try_cast("double") == parsed.try_cast("double"))
    return F.when(looks_fractional, F.coalesce(F.get(same, F.lit(0)), parsed)).otherwise(parsed)


def parse_records(df: DataFrame, text: str = "text") -> DataFrame:
    """Parse one JSON object per row of ``text`` into the twelve keys as text plus corrupt text.

    Strings come as written; numbers and booleans as their JSON literal text; nested values as
    compact JSON; absent or null keys as NULL.
    """
    parsed = F.from_json(F.col(text), RECORD_SCHEMA, _PARSE_OPTIONS)
    # As the only element of an array, the parsed value is made once for each text. Filters on it would
    # otherwise be moved below and parse the text again for every mention.
    staged = df.select("*", F.explode(F.array(parsed)).alias("__p"))
    is_corrupt = F.col(f"__p.{CORRUPT}").isNotNull() | F.col("__p").isNull()
    cols = [
        F.when(~is_corrupt, _number_literal(F.col(text), c, F.col(f"__p.{c}"))).alias(c) for c in TARGET_COLUMNS
    ]
    corrupt = F.when(is_corrupt, F.coalesce(F.col(f"__p.{CORRUPT}"), F.col(text))).alias(CORRUPT)
    rest = [c for c in df.columns if c != text]
    return staged.select(*rest, F.col(text), *cols, corrupt)


def is_json_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value, with nothing after it and no lenient spelling.

    The text is parsed as the first of two array elements, the second being a fixed mark: text
    after the value either does not parse or moves the mark.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == _MARK), F.lit(False))


# Strings never span lines in valid JSON, so per line: brackets outside strings, and whether a
# string is left open (which makes the document invalid).
_STRINGS = r'"(?:[^"\\]++|\\.)*+"'
PIECES_SCHEMA = StructType(
    [
        StructField("commas", IntegerType()),
        StructField("tops", IntegerType()),
        StructField("bad", BooleanType()),
        StructField("pieces", ArrayType(StructType([StructField("k", IntegerType()), StructField("text", StringType())]))),
    ]
)


def _split_line(line: str, depth: int, kind: str) -> tuple[int, int, bool, list[tuple[int, str]]]:
    """Cut one line of a multi-line document into pieces of top-level elements.

    ``depth`` is the bracket depth at the line's start and ``kind`` the document's first
    character (``[`` for an array, ``{`` for a single object). Returns the number of top-level
    commas, top-level openers, whether the line has content outside the document, and the
    ``(k, text)`` pieces, ``k`` counting elements from the one open at the line's start.
    """
    commas = tops = 0
    bad = kind not in "[{"
    pieces: list[tuple[int, str]] = []
    buf: list[str] = []
    k, in_str, esc = 0, False, False
    for ch in line:
        if in_str:
            buf.append(ch)
            if esc:
                esc = False
            elif ch == "\\":
                esc = True
            elif ch == '"':
                in_str = False
            continue
        if depth == 0:
            if ch.isspace():
                continue
            if ch == kind and not bad:
                tops += 1
                depth = 1
                if kind == "{":
                    buf.append(ch)
                continue
            bad = True
            continue
        if ch == '"':
            in_str = True
            buf.append(ch)
        elif ch in "[{":
            depth += 1
            buf.append(ch)
        elif ch in "]}":
            depth -= 1
            if depth == 0:
                if kind == "{":
                    buf.append(ch)
                pieces.append((k, "".join(buf)))
                buf = []
            else:
                buf.append(ch)
        elif ch == "," and depth == 1 and kind == "[":
            pieces.append((k, "".join(buf)))
            buf, k, commas = [], k + 1, commas + 1
        else:
            buf.append(ch)
    if depth > 0:
        pieces.append((k, "".join(buf)))
    return commas, tops, bad, pieces


def _split_lines(lines: pd.Series, depths: pd.Series, kinds: pd.Series) -> pd.DataFrame:
    out = [_split_line(t, int(d), k or "") for t, d, k in zip(lines, depths, kinds)]
    return pd.DataFrame(
        {
            "commas": [o[0] for o in out],
            "tops": [o[1] for o in out],
            "bad": [o[2] for o in out],
            "pieces": [[{"k": k, "text": t} for k, t in o[3]] for o in out],
        }
    )


# Ship this module's task code by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
split_document_lines = F.pandas_udf(_split_lines, PIECES_SCHEMA)


def _documents(zone: LandingZone, lines: DataFrame) -> DataFrame:
    """Records of multi-line documents, split into top-level elements without joining files.

    Bracket depth at each line comes from a running sum (``prefix_aggregate``); a vectorised
    per-line helper cuts the elements; element numbers are a second running sum of top-level
    commas; each element's pieces are regrouped on their own. Per-file checks (one opener,
    depth back to zero, nothing outside the document, every element valid JSON) decide
    whether a document parses; only a document that does not is joined into one text, since
    that text is what is reported.
    """
    body = lines.select("file_id", "line_no", "line")
    no_strings = F.regexp_replace(F.col("line"), _STRINGS, "")

    def count(chars: str) -> Column:
        return F.length(no_strings) - F.length(F.regexp_replace(no_strings, chars, ""))

    body = body.select(
        "*",
        (count(r"[\[{]") - count(r"[\]}]")).alias("delta"),
        no_strings.contains('"').alias("open_string"),
    )
    body = prefix_aggregate(body, ["file_id"], "line_no", {"depth": ("sum", F.col("delta"))})
    first = (
        body.where(F.trim("line") != "")
        .groupBy("file_id")
        .agg(F.min_by(F.substring(F.ltrim("line"), 1, 1), F.col("line_no")).alias("kind"))
    )
    body = body.join(first, "file_id", "left")
    split = body.select("*", split_document_lines(F.col("line"), F.col("depth"), F.col("kind")).alias("sp"))
    split = prefix_aggregate(split, ["file_id"], "line_no", {"commas_before": ("sum", F.col("sp.commas"))})
    pieces = split.select(
        "file_id", "line_no", "commas_before", F.explode("sp.pieces").alias("p")
    ).select("file_id", "line_no", (F.col("commas_before") + F.col("p.k") + 1).cast("int").alias("element"), F.col("p.text").alias("piece"))
    elements = pieces.groupBy("file_id", "element").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "piece"))), lambda x: x["piece"]), "\n").alias("text"),
        F.min("line_no").alias("first_line"),
    )
    blank = F.trim(F.col("text")) == ""
    element_checks = elements.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.count(F.when(blank, 1)).alias("n_blank"),
        F.count(F.when(~blank & ~is_json_value(F.col("text")), 1)).alias("n_invalid"),
    )
    line_checks = split.groupBy("file_id").agg(
        F.sum("delta").alias("final_depth"),
        F.min("depth").alias("min_depth"),
        F.sum("sp.tops").alias("tops"),
        F.count(F.when(F.col("sp.bad") | F.col("open_string"), 1)).alias("n_bad"),
    )
    checks = line_checks.join(element_checks, "file_id", "left")
    empty_array = (F.col("n_elements") == 1) & (F.col("n_blank") == 1)
    valid = (
        (F.col("final_depth") == 0)
        & (F.col("min_depth") >= 0)
        & (F.col("tops") == 1)
        & (F.col("n_bad") == 0)
        & (F.coalesce(F.col("n_invalid"), F.lit(0)) == 0)
        & ((F.coalesce(F.col("n_blank"), F.lit(0)) == 0) | empty_array)
    )
    verdict = checks.select("file_id", valid.alias("valid"))
    good = elements.join(verdict.where("valid"), "file_id", "inner").where(~blank).select(
        "file_id", F.lit(1).alias("line_no"), "element", "text", F.lit(False).alias("broken")
    )
    broken = (
        lines.join(verdict.where(~F.col("valid")), "file_id", "inner")
        .groupBy("file_id")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
        .select(
            "file_id",
            F.lit(1).alias("line_no"),
            F.lit(1).alias("element"),
            F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("text"),
            F.lit(True).alias("broken"),
        )
    )
    return good.unionByName(broken)


def _line_per_element(multi: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents written one element per line, and the ids of documents of any other layout.

    A per-file aggregate checks the layout: ``[`` first, ``]`` last, every line between is one
    object ending in a comma except the last. Such documents are split by line and numbered
    with a running count, with no helper and no regrouping.
    """
    stripped = F.trim(F.col("line"))
    multi = multi.select("file_id", "line_no", "line", stripped.alias("s"))
    kind = (
        F.when(F.col("s") == "", "blank")
        .when(F.col("s") == "[", "open")
        .when(F.col("s") == "]", "close")
        .when(F.col("s").startswith("{") & F.col("s").endswith("},"), "elem_more")
        .when(F.col("s").startswith("{") & F.col("s").endswith("}"), "elem_last")
        .otherwise("other")
    )
    multi = multi.withColumn("kind", kind)
    elem_text = F.when(F.col("kind") == "elem_more", F.expr("substring(s, 1, length(s) - 1)")).otherwise(F.col("s"))
    multi = multi.withColumn("etext", F.when(F.col("kind").startswith("elem"), elem_text))
    multi = multi.withColumn("bad_elem", F.col("kind").startswith("elem") & ~is_json_value(F.col("etext")))

    def line_of(cond: Column) -> Column:
        return F.when(cond, F.col("line_no"))

    shape = multi.groupBy("file_id").agg(
        F.count(line_of(F.col("kind") == "open")).alias("n_open"),
        F.count(line_of(F.col("kind") == "close")).alias("n_close"),
        F.count(line_of(F.col("kind") == "other")).alias("n_other"),
        F.count(line_of(F.col("bad_elem"))).alias("n_bad"),
        F.count(line_of(F.col("kind") == "elem_last")).alias("n_last"),
        F.min(line_of(F.col("kind") != "blank")).alias("first_line"),
        F.max(line_of(F.col("kind") != "blank")).alias("last_line"),
        F.min(line_of(F.col("kind") == "open")).alias("open_line"),
        F.max(line_of(F.col("kind") == "close")).alias("close_line"),
        F.max(line_of(F.col("kind").startswith("elem"))).alias("last_elem"),
        F.max(line_of(F.col("kind") == "elem_last")).alias("last_plain"),
    )
    regular = (
        (F.col("n_open") == 1)
        & (F.col("n_close") == 1)
        & (F.col("n_other") == 0)
        & (F.col("n_bad") == 0)
        & (F.col("open_line") == F.col("first_line"))
        & (F.col("close_line") == F.col("last_line"))
        & (
            (F.col("last_elem").isNull() & (F.col("n_last") == 0))
            | ((F.col("n_last") == 1) & (F.col("last_plain") == F.col("last_elem")))
        )
    )
    verdict = shape.select("file_id", regular.alias("regular"))
    fast = multi.join(F.broadcast(verdict.where("regular").select("file_id")), "file_id", "left_semi").where(
        F.col("kind").startswith("elem")
    )
    fast = prefix_aggregate(fast, ["file_id"], "line_no", {"element": ("sum", F.lit(1))}, inclusive=True)
    fast = fast.select(
        "file_id", F.lit(1).alias("line_no"), F.col("element").cast("int").alias("element"), F.col("etext").alias("text"),
        F.lit(False).alias("broken"),
    )
    return fast, verdict.where(~F.col("regular")).select("file_id")


def json_texts(zone: LandingZone) -> DataFrame:
    """One row per JSON record text: ``file_id, line_no, element, text, broken``.

    ``broken`` marks a line or document that is known not to parse (its text is the whole
    line or document). Element numbers count from 1 within a multi-line document, whose
    records all report line 1. Elsewhere every line that is not blank is one record; an array on
    a line has no keys and reads as an empty object.
    """
    lines = zone.lines("json", "multiline")
    line = F.col("line")
    whole = line.rlike(r"^\s*[\[{]") & is_json_value(line)
    keyless = whole & line.rlike(r"^\s*\[")
    out = lines.where(~F.col("multiline") & line.rlike(r"\S")).select(
        "file_id", "line_no", F.lit(1).alias("element"), F.when(keyless, "{}").otherwise(line).alias("text"), (~whole).alias("broken")
    )
    if zone.files_of("json").where(F.col("multiline")).limit(1).count() == 0:
        return out
    multi = lines.where(F.col("multiline"))
    fast, other_ids = _line_per_element(multi)
    out = out.unionByName(fast)
    other = [r.file_id for r in other_ids.collect()]
    if other:
        out = out.unionByName(_documents(zone, multi.where(F.col("file_id").isin(other))))
    return out


def json_records(zone: LandingZone) -> DataFrame:
    """Parsed JSON records: ``file_id, line_no, element, text``, the twelve keys as text, and
    ``_corrupt_record`` (NULL for parsed records)."""
    texts = json_texts(zone)
    parsed = parse_records(texts.select("file_id", "line_no", "element", "text", "broken"))
    cols = [F.when(~F.col("broken"), F.col(c)).alias(c) for c in TARGET_COLUMNS]
    corrupt = F.when(F.col("broken"), F.col("text")).otherwise(F.col(CORRUPT)).alias(CORRUPT)
    return parsed.select("file_id", "line_no", "element", "text", *cols, corrupt)
