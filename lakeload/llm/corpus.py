"""What the corpus operators share: words of a text and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; every other character belongs to a word.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; empty for NULL, empty and all-blank texts."""
    body = F.trim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, BLANK_RUN))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bucket_of(key: Column, buckets: int) -> Column:
    """crc32 of a key written as text, modulo ``buckets``: the fold a row belongs to."""
    return F.crc32(key.cast("string").cast("binary")) % buckets


def bounded_sample(df: DataFrame, key: str, rows: int, by: str | None = None) -> DataFrame:
    """The ``rows`` rows of ``df`` with the smallest hash of ``key``; with ``by``, as many of each
    of its values, which must be few (classes). The same rows on every run, whatever the
    partitioning; each task keeps no more than the rows asked for."""
    order = [F.xxhash64(key), F.col(key)]
    if by is None:
        return df.orderBy(*order).limit(rows)
    classes = sorted(r[0] for r in df.select(by).where(F.col(by).isNotNull()).distinct().collect())
    parts = [df.where(F.col(by) == c).orderBy(*order).limit(rows) for c in classes]
    out = parts[0] if parts else df.limit(0)
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sampled_rows(df: DataFrame, key: str, rows: int, by: str | None = None) -> DataFrame:
    """All columns of the rows that ``bounded_sample`` picks, found by their keys alone first."""
    narrow = df.select(key, *([by] if by else []))
    keys = bounded_sample(narrow, key, rows, by).select(key).distinct()
    return df.join(F.broadcast(keys), key, "left_semi")
