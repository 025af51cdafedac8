"""Passages that repeat themselves over and over: find every periodic run of words and collapse it.

A run of period q is a stretch in which words q apart are equal. Periods are searched by octaves,
those from B/2 to B - 1 in tiles of 2B words that begin every B words. A run is long enough to cover
the start of some tile by more than half a tile, so a tile whose first words do not repeat at any
of its periods is passed over. In the others, two Z-functions tell how far every period reaches
from the tile's start to the right and to the left. Tiles are solved alone; their fragments meet by
text and period, where neighbouring ones are stitched to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.arrow_text import blocks
from lakeload.llm.corpus import words
from lakeload.workspace import fresh_location

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_COPIES = 6, 4
#: First words of a tile that are compared at all its periods before it is solved.
PROBE = 8


def z_function(s: Sequence[int]) -> list[int]:
    """For every place, how many items from there on equal the first ones of ``s``; 0 at place 0."""
    n, z, left, right = len(s), [0] * len(s), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def repeated_periods(z: Sequence[int], size: int) -> set[int]:
    """Periods below ``size`` at which the first words only repeat a shorter period."""
    out: set[int] = set()
    for p in range(1, size // 2 + 1):
        if p not in out:
            out.update(range(2 * p, min(z[p] + p, size - 1) + 1, p))
    return out


def solve_tile(codes: np.ndarray, at: int, size: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of the stretches around ``at`` whose words equal those a period later.

    Periods are those from ``size / 2`` on below ``size``. A stretch reaches ``size`` words back at
    most, and ahead a little more, as the next tile may be passed over when little of the stretch
    lies in it. Left out are stretches that end inside the tile and are too short for a run.
    """
    low = max(at - size, 0)
    right = z_function(codes[at : at + 2 * size + PROBE].tolist())
    before = codes[low:at][::-1].tolist()
    left = z_function([*before, None, *codes[low : at + size - 1][::-1].tolist()])
    shorter = repeated_periods(right, size)
    for q in range(size // 2, size):
        if q not in shorter:
            ahead, behind = min(right[q], size + PROBE), min(left[len(before) + size - q], size)
            if behind == size or ahead == size + PROBE or ahead + behind >= max(MIN_WORDS - q, (MIN_COPIES - 1) * q):
                yield q, at - behind, at + ahead


def candidate_tiles(codes: np.ndarray, size: int) -> np.ndarray:
    """Starts of the tiles whose first words repeat at one of the octave's periods.

    A run's stretch has ``max(MIN_WORDS - q, 3 * q)`` words, of which fewer than ``size`` lie before
    the first tile that starts in it.
    """
    first = range(size // 2, size)
    probe = min(PROBE, *(max(MIN_WORDS - q, (MIN_COPIES - 1) * q) - size + 1 for q in first))
    count = (len(codes) - PROBE) // size
    same = np.ones((count, size // 2), dtype=bool)
    for i in range(probe):
        tiles = codes[i : i + count * size].reshape(count, size)
        same &= tiles[:, size // 2 :] == tiles[:, :1]
    return np.flatnonzero(same.any(axis=1)) * size


def fragments(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(text number, period, start, end) of all tiles' stretches in a block of texts.

    All texts stand in one array of word codes, each followed by a code of its own. A stretch that
    is kept is longer than its period, so it cannot pass such a code.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    lengths = lists.value_lengths().to_numpy()
    starts = np.concatenate([[0], np.cumsum(lengths + 1, dtype=np.int64)])
    longest = int(lengths.max(initial=0))
    octaves = [1 << k for k in range(1, longest.bit_length() + 1) if MIN_COPIES << (k - 1) <= longest]
    tail = octaves[-1] + PROBE if octaves else 0
    codes = -1 - np.arange(starts[-1] + tail, dtype=np.int32)
    own = np.ones(starts[-1], dtype=bool)
    own[starts[1:] - 1] = False
    codes[: starts[-1]][own] = lists.flatten().dictionary_encode().indices.to_numpy()
    found = [f for size in octaves for at in candidate_tiles(codes, size) for f in solve_tile(codes, int(at), size)]
    period, start, end = np.array(found, dtype=np.int64).reshape(-1, 3).T
    text = np.searchsorted(starts, start, side="right") - 1
    return text, period, start - starts[text], end - starts[text]


def find_fragments(texts: DataFrame) -> DataFrame:
    """``text_id, period, start, end`` for the texts of ``text_id, text``."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                number, *columns = fragments(rows.column("text"))
                ids = rows.column("text_id").take(pa.array(number))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["text_id", "period", "start", "end"])

    return texts.select("text_id", "text").mapInArrow(solve, "text_id string, period long, start long, end long")


def stitch(found: DataFrame) -> DataFrame:
    """Whole runs, ``text_id, start, length, period``, from fragments that touch or overlap.

    Equal texts give equal fragments, which are merged before they are sent anywhere.
    """
    order = Window.partitionBy("text_id", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = found.distinct().withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = opened.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    whole = numbered.groupBy("text_id", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    return whole.select("text_id", "start", length.alias("length"), "period").where(
        F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_COPIES * F.col("period"))
    )


def runs_by_text(runs: DataFrame) -> DataFrame:
    """Per text all runs in order, and the disjoint ranges of words that collapsing them drops."""
    drops = runs.select("*", (F.col("start") + F.col("period")).alias("from"), (F.col("start") + F.col("length")).alias("last"))
    order = Window.partitionBy("text_id").orderBy("from", "last").rowsBetween(Window.unboundedPreceding, -1)
    ranged = drops.withColumn("first", F.greatest("from", F.max("last").over(order)))
    return ranged.groupBy("text_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"),
        F.sort_array(F.collect_list(F.when(F.col("first") < F.col("last"), F.struct("first", "last")))).alias("dropped"),
    )


def without(words_: Column, dropped: Column) -> Column:
    """The words outside the ranges ``dropped``."""
    begins = lambda i: F.coalesce(F.get(dropped, i - 1)["last"], F.lit(0))
    stops = lambda i: F.coalesce(F.get(dropped, i)["first"], F.size(words_))
    cut = lambda i: F.slice(words_, (begins(i) + 1).cast("int"), (stops(i) - begins(i)).cast("int"))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), cut))


def collapse_runs(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    A run is a stretch of words with smallest period q, at least 6 words and 4 periods long, that no
    neighbouring word extends. Returns the columns of ``docs`` with ``runs`` (start, period and
    length in words, by start) and ``collapsed`` (the words kept, one space apart); columns of these
    names are replaced. A word is dropped when it lies in any run after that run's first q words.
    NULL and blank texts have no runs and collapse to an empty text; repeated rows stay.

    Runs depend on the text alone, so they are stored by its digest and joined to the documents;
    Spark sends the texts nowhere while the runs are few.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("text_id", F.sha2("text", 256))
    path = fresh_location(docs.sparkSession, "periodic-runs")
    runs_by_text(stitch(find_fragments(rows))).write.parquet(path)
    joined = rows.join(docs.sparkSession.read.parquet(path), "text_id", "left")
    # The words are bound once, as the only item of an array, instead of being split for every range.
    left = F.transform(F.array(words(F.col("text"))), lambda w: F.when(F.col("dropped").isNull(), w).otherwise(without(w, F.col("dropped"))))
    none = F.array().cast("array<struct<start:bigint,period:bigint,length:bigint>>")
    return joined.select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in ("runs", "collapsed")),
        F.coalesce("runs", none).alias("runs"), F.array_join(F.get(left, F.lit(0)), " ").alias("collapsed"),
    )
