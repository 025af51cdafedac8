"""Mixing sources to target weights along a training run.

Every source has a weight that changes linearly over training. Its integral sets how many words
the mix takes from the source; inverting the source's cumulative demand gives each document the
moment at which its words are due; sorting by that moment yields the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.scan import prefix_aggregate
from lakeload.workspace import cut_lineage

#: Documents of a source are put in hash order and summed in this many blocks of the hash range.
HASH_BLOCKS = 4096


def source_targets(sizes: DataFrame, schedule: DataFrame, max_repeats: int) -> DataFrame:
    """Words to take from each source: the total shared by mean weight, no source above
    ``max_repeats`` times its size, the excess shared among the others by weight.

    ``sizes`` has (source, source_size), ``schedule`` (source, start_weight, end_weight). Filling
    goes by rising ``cap / weight``: a source is full if its cap is reached at the level at which
    what is left of the total, shared by the weights not yet full, would stand.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    known = (
        sizes.alias("a")
        .join(schedule.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
        .select("a.source", "source_size", "start_weight", "end_weight", weight.alias("weight"))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
    )
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - full_before) / open_weight
    return (
        known.withColumn("level", level)
        .withColumn("is_open", F.col("fill") > F.col("level"))
        .withColumn("level", F.max(F.when(F.col("is_open"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .select("source", "source_no", "source_size", "start_weight", "end_weight", "target")
    )


def due_at(share: Column, start: Column, end: Column) -> Column:
    """When a source with a weight going from ``start`` to ``end`` has met ``share`` of its demand.

    Solves ``start*t + (end-start)*t^2/2 = share*(start+end)/2`` for t in 0..1, in the form that
    stays exact when start and end are equal.
    """
    demand = share * (start + end)
    return F.least(F.lit(1.0), F.try_divide(demand, start + F.sqrt(start * start + (end - start) * demand)))


def mix_sources(docs: DataFrame, schedule: DataFrame, *, key: str = "doc_id", max_repeats: int = 3) -> DataFrame:
    """Decide for each document how many of its words the mix takes, and when.

    ``docs`` needs ``key``, ``source`` and ``size`` (words; other columns are ignored);
    ``schedule`` has one row per source. Returns key, source, size, source_size, target, taken
    (words, repeats counted) and positions (training time, 0 to 1, of each copy), sorted by the
    first position with documents left out at the end.

    A source's documents form a stream in hash order, run through as often as the target needs,
    so all but one of them are taken whole or not at all in each pass. NULL is a source of its
    own; documents without words take nothing; an empty table gives an empty result; rows with
    equal keys are taken one after the other.
    """
    sized = cut_lineage(
        docs.select(F.col(key).alias("key"), "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, schedule, max_repeats)
    placed = (
        sized.alias("d")
        .join(F.broadcast(targets.alias("t")), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("key", "d.source", "size", "source_no", "source_size", "start_weight", "end_weight", "target")
        .withColumn("place", F.xxhash64("key"))
    )
    placed = prefix_aggregate(
        placed, ["source_no"], "place", {"before": ("sum", F.col("size"))}, block_rows=2**64 // HASH_BLOCKS
    )
    passes = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    start = lambda n: F.col("before") + n * F.col("source_size")
    takes = F.transform(
        passes, lambda n: F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start(n)))
    )
    times = F.transform(
        F.filter(passes, lambda n: (start(n) < F.round("target")) & (F.col("size") > 0)),
        lambda n: due_at(start(n) / F.col("target"), F.col("start_weight"), F.col("end_weight")),
    )
    return (
        placed.withColumn("taken", F.aggregate(takes, F.lit(0).cast("long"), lambda a, x: a + x))
        .withColumn("positions", times)
        .select(F.col("key").alias(key), "source", "size", "source_size", "target", "taken", "positions")
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), key)
    )


def repeating_schedule(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), tilt: float = 0.5) -> DataFrame:
    """A schedule that gives the sources, in code point order with NULL last, ``weights`` in turn.

    Sources at odd places lose ``tilt`` of their weight over the run, the others gain as much.
    """
    ranked = docs.select("source").distinct().withColumn(
        "n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("n") % len(weights))
    lean = F.when(F.col("n") % 2 == 0, F.lit(tilt)).otherwise(F.lit(-tilt))
    return ranked.select("source", (weight * (1 + lean)).alias("start_weight"), (weight * (1 - lean)).alias("end_weight"))
