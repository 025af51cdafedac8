"""Exact running aggregates along an ordered key, without putting a whole group in one task.

A window partitioned by ``file_id`` and ordered by ``line_no`` sends every line of a file to one
task; a single huge file would then be processed by one core. ``prefix_aggregate`` computes the
same running sums and maxima in two levels instead:

1. rows are cut into fixed-size blocks of the order column; a window partitioned by
   ``(key, block)`` gives each row its running value inside its block (bounded work per group);
2. a per-block total (a partially aggregated ``groupBy``) is scanned over the blocks of each key,
   a table ``block_rows`` times smaller than the input, and joined back on ``(key, block)``.

Both steps are plain DataFrame operations, so Catalyst keeps the join co-partitioned with the
block window and the only wide shuffles are on ``(key, block)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 8192

_COMBINE = {
    "sum": (F.sum, lambda a, b: a + b),
    "max": (F.max, F.greatest),
}


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    specs: Mapping[str, tuple[str, Column]],
    *,
    inclusive: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add one running aggregate column per entry of ``specs``.

    ``specs`` maps an output column name to ``(kind, value)`` where kind is ``"sum"`` or
    ``"max"``. For each row the output is the aggregate of ``value`` over the rows of the same
    ``keys`` with a smaller ``order`` value (``inclusive=True`` also counts the row itself).
    Sums of no rows are 0; maxima of no rows are NULL. ``order`` must be an integral column that
    is unique within each key.
    """
    keys = list(keys)
    blk = "__blk"
    frame_end = Window.currentRow if inclusive else -1
    staged = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_rows)).cast("bigint"))
    for name, (_, value) in specs.items():
        staged = staged.withColumn(f"__v_{name}", value)

    w_in = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    within = staged
    for name, (kind, _) in specs.items():
        agg, _ = _COMBINE[kind]
        within = within.withColumn(f"__w_{name}", agg(f"__v_{name}").over(w_in))

    totals = staged.groupBy(*keys, blk).agg(
        *[_COMBINE[kind][0](f"__v_{name}").alias(f"__t_{name}") for name, (kind, _) in specs.items()]
    )
    w_blocks = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *keys,
        blk,
        *[
            _COMBINE[kind][0](f"__t_{name}").over(w_blocks).alias(f"__b_{name}")
            for name, (kind, _) in specs.items()
        ],
    )

    joined = within.join(before, on=[*keys, blk], how="inner")
    out = joined
    for name, (kind, _) in specs.items():
        w, b = F.col(f"__w_{name}"), F.col(f"__b_{name}")
        if kind == "sum":
            val = F.coalesce(b, F.lit(0)) + F.coalesce(w, F.lit(0))
        else:
            val = F.greatest(b, w)
        out = out.withColumn(name, val)
    drop = [blk] + [f"__{p}_{n}" for n in specs for p in ("v", "w", "b")]
    return out.drop(*drop)
