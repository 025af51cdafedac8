"""Document quality: structural counts and a likelihood ratio against trusted text.

Tokens (runs of letters and runs of other characters) and pairs of neighbouring tokens are hashed
into a fixed number of buckets. Two multinomials over the buckets, one of trusted documents and
one of the whole corpus, give every bucket a log-likelihood ratio; a document's score is the mean
ratio of its n-grams, and one fixed threshold decides.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.corpus import words

SYMBOLS = r"[#*$%&|<>]"
TOKEN = r"\p{L}+|[^\p{L}\x20\x09-\x0D]+"
BUCKETS = 1 << 14
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5


def ngram_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """Buckets of all tokens and token pairs of a text; empty for NULL or blank texts."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    return F.transform(tokens, lambda t: F.pmod(F.hash(t), F.lit(buckets)))


def with_pairs(singles: str, buckets: int = BUCKETS) -> Column:
    """The buckets in column ``singles`` followed by those of its neighbouring pairs."""
    after = lambda i: F.get(F.col(singles), i + 1)
    pairs = F.transform(F.col(singles), lambda b, i: F.pmod(F.hash(b, F.coalesce(after(i), F.lit(-1))), F.lit(buckets)))
    return F.concat(F.col(singles), pairs)


def log_ratios(docs: DataFrame, trusted: DataFrame, *, key: str = "doc_id", buckets: int = BUCKETS) -> list[float]:
    """Per bucket, the log of its share in trusted documents over its share in all of ``docs``.

    ``trusted`` holds the keys of trusted documents; its size must be bounded by the caller, as it
    is sent to every task. The trusted share is drawn towards the corpus share by one n-gram per
    bucket, so buckets without evidence stay near 0. All n-grams of ``docs`` count. The result has
    ``buckets`` numbers, whatever the size of the corpus.
    """
    marked = (
        docs.select(F.col(key).alias("key"), ngram_buckets(F.col("text"), buckets).alias("singles"))
        .join(F.broadcast(trusted.select(F.col(key).alias("key"), F.lit(1).alias("trusted")).distinct()), "key", "left")
        .select("trusted", F.explode(with_pairs("singles", buckets)).alias("bucket"))
    )
    counts = marked.groupBy("bucket").agg(F.count("*").alias("everywhere"), F.count("trusted").alias("in_trusted"))
    rows = counts.collect()
    n_all, n_trusted = (sum(r[i] for r in rows) for i in (1, 2))
    out = [0.0] * buckets
    for bucket, everywhere, in_trusted in rows:
        share = everywhere / n_all
        out[bucket] = math.log((in_trusted + buckets * share) / (n_trusted + buckets) / share)
    return out


def structure(text: Column) -> dict[str, Column]:
    """Counts that need one look at a text: words, characters in words, symbols, repeated lines."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.length(F.trim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    return {
        "words": words(text),
        "n_symbols": F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long"),
        "lines": lines,
    }


def repeated_words(df: DataFrame, words_column: str, out: str) -> DataFrame:
    """Add how many words lie in windows of five words that occur twice or more in the text.

    Windows are compared by 64-bit hashes: sorted with their positions, equal ones are
    neighbours, so the work grows as n log n with the length of a text.
    """
    at = lambda array, i: F.get(F.col(array), i)
    df = df.withColumn("_hash", F.transform(words_column, lambda w: F.xxhash64(w)))
    df = df.withColumn(
        "_windows",
        F.transform(
            F.slice("_hash", 1, F.greatest(F.size("_hash") - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[at("_hash", i + k) for k in range(1, WINDOW)]),
        ),
    )
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = df.withColumn(
        "_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(placed))
    )
    same = lambda x, i: (
        F.coalesce(at("_sorted", i + 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.when(i > 0, at("_sorted", i - 1)["h"]) == x["h"], F.lit(False))
    )
    df = df.withColumn("_found", F.sort_array(F.transform(F.filter("_sorted", same), lambda x: x["i"])))
    covered = F.transform("_found", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(at("_found", i + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn(out, F.coalesce(total, F.lit(0).cast("long"))).drop("_hash", "_windows", "_sorted", "_found")


def judge_quality(
    docs: DataFrame, trusted: DataFrame, *, key: str = "doc_id", threshold: float = -0.3, buckets: int = BUCKETS
) -> DataFrame:
    """Structural counts, the score and the verdict for every document.

    Returns ``key``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    score and kept. ``base_failed`` marks texts of under 10 words or with over 20 % of their words
    in repeated windows; the rest are kept when the score reaches ``threshold``. NULL texts count
    as empty and fail; an empty table gives an empty result; without trusted documents every score
    is 0. Other columns of ``docs`` are ignored.
    """
    ratios = F.from_json(F.lit(json.dumps(log_ratios(docs, trusted, key=key, buckets=buckets))), "array<double>")
    seen = docs.select(
        F.col(key), ngram_buckets(F.col("text"), buckets).alias("singles"),
        *[c.alias(name) for name, c in structure(F.col("text")).items()],
    )
    scored = repeated_words(seen, "words", "n_repeat_words").withColumn("grams", with_pairs("singles", buckets))
    total = F.aggregate("grams", F.lit(0.0), lambda a, b: a + F.get(ratios, b))
    n_words = F.size("words").cast("long")
    failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words)
    score = F.coalesce(F.try_divide(total, F.size("grams")), F.lit(0.0))
    return scored.select(
        key, n_words.alias("n_words"), F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        failed.alias("base_failed"), score.alias("score"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
