"""The standard cleaning steps: trim, cast, stamp the load date, and user-supplied steps.

Each step is a projection over its input, so a chain of them plans as one ``Project`` above the
scan: no shuffle, no Python in the data path, and the row count never changes.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeload.functions.conform import DEFAULT_CAST_MAP, DEFAULT_TRIM_COLUMNS, conform_text, space_trim

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing U+0020 from the listed string columns, in place.

    Names match exactly (case-sensitive); names the data lacks and non-string columns are
    skipped. Tabs and no-break spaces stay; an all-space value becomes ''.
    """
    wanted = set(columns)
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    targets = [c for c in df.columns if c in wanted and c in strings]
    if not targets:
        return df
    return df.withColumns({c: space_trim(F.col(_quoted(c))) for c in targets})


def trim_all_strings(df: DataFrame) -> DataFrame:
    """Trim every top-level string column; nested strings are left alone."""
    return trim_columns(df, [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)])


def trim_step(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """``None`` trims all strings, a list trims just those names, ``[]`` trims nothing."""
    return trim_all_strings(df) if columns is None else trim_columns(df, columns)


def cast_columns(df: DataFrame, cast_map: Mapping[str, str] | None) -> DataFrame:
    """Cast by a column-to-type map; bad values become NULL.

    Columns the data lacks are skipped. A type name Spark does not know, or a cast Spark cannot
    do at all (such as int to date), leaves that column unchanged with a warning. Text is
    conformed with explicit rules (integer text may carry a '.0' fraction, flags accept
    yes/no words, amounts round half up), independent of the session's ANSI setting.
    """
    if not cast_map:
        return df
    present = {c: t for c, t in cast_map.items() if c in df.columns}
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    exprs = {}
    for c, t in present.items():
        src = F.col(_quoted(c))
        try:
            exprs[c] = conform_text(src, t) if isinstance(types[c], StringType) else src.try_cast(t.lower())
        except ParseException as exc:
            log.warning("skipping cast of %s to %s: %s", c, t, str(exc).splitlines()[0])
    try:
        # One analysis for the whole map; per-column checks only when some cast is impossible.
        df.withColumns(exprs).schema
        updates = exprs
    except AnalysisException:
        updates = {}
        for c, expr in exprs.items():
            try:
                df.select(expr.alias(c)).schema
            except AnalysisException as exc:
                log.warning("skipping cast of %s to %s: %s", c, present[c], str(exc).splitlines()[0])
                continue
            updates[c] = expr
    return df.withColumns(updates) if updates else df


def add_load_date(df: DataFrame, load_date: dt.date | str | None = None, column: str = "load_dt") -> DataFrame:
    """Stamp every row with the load date.

    When ``load_date`` is omitted, today's date in the session time zone is resolved once, so
    all rows of the run agree even across midnight. An existing column with the same name in
    any letter case is replaced in place; otherwise the column is added at the end.
    """
    if load_date is None:
        load_date = df.sparkSession.sql("SELECT current_date() AS d").first()["d"]
    if isinstance(load_date, str):
        load_date = dt.date.fromisoformat(load_date)
    value = F.lit(load_date).cast("date")
    existing = [c for c in df.columns if c.lower() == column.lower()]
    if existing:
        return df.select(*[(value.alias(c) if c == existing[0] else F.col(_quoted(c))) for c in df.columns])
    return df.withColumn(column, value)


def apply_transforms(df: DataFrame, steps: Iterable[Transform] | None) -> DataFrame:
    """Run user-supplied whole-DataFrame steps in order (the extension hook)."""
    for step in steps or ():
        df = df.transform(step)
    return df


def standardize(
    df: DataFrame,
    *,
    trim: Sequence[str] | None = tuple(DEFAULT_TRIM_COLUMNS),
    cast_map: Mapping[str, str] | None = None,
    load_date: dt.date | str | None = None,
    load_date_column: str = "load_dt",
    cast: bool = True,
    stamp: bool = True,
    transforms: Iterable[Transform] | None = None,
) -> DataFrame:
    """The standard cleaning, in its fixed order: trim, then cast, then stamp, then user steps.

    Trimming always runs (``None`` means every string column); casting and stamping can each be
    switched off. Trimming before casting means padding never changes a cast result.
    """
    out = trim_step(df, None if trim is None else list(trim))
    if cast:
        out = cast_columns(out, DEFAULT_CAST_MAP if cast_map is None else cast_map)
    if stamp:
        out = add_load_date(out, load_date, load_date_column)
    return apply_transforms(out, transforms)


def filter_load_date(df: DataFrame, day: dt.date | str, column: str = "load_dt") -> DataFrame:
    """Rows of one day's load; on a table partitioned by the column this prunes partitions."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return df.where(F.col(_quoted(column)) == F.lit(day))


def consolidate(sources: Mapping[str, DataFrame], columns: Sequence[str], tag: str = "source_system") -> DataFrame:
    """Stack several cleaned sources by column name, tagging each row with its source name.

    Duplicates within and across sources are kept (``UNION ALL``).
    """
    frames = [df.select(*[F.col(_quoted(c)) for c in columns]).withColumn(tag, F.lit(name)) for name, df in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
