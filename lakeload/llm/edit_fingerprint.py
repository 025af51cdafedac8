"""Document fingerprints that survive edits.

A random walk copies a text to a longer string: at each step it writes the character it stands
on and moves ahead or stays, by a coin that depends on the step and the character. All texts share
the coins. After an edit two walks soon fall into step again, so few edits leave few differing
places, and comparing a fixed choice of places estimates how much two texts share.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lakeload.workspace import cut_lineage

#: Places compared, one byte each.
PLACES = 64
#: Coins repeat after this many steps and after this many character codes.
PERIOD, CODES = 1 << 14, 64
#: Places are cut into so many blocks or more; two blocks make a band.
BLOCKS = 16
#: Texts are taken out of an Arrow batch so many rows at a time, to hold few copies of them.
ROWS = 256
#: Fingerprints are compared in bundles of about so many, with up to so many others in a task.
MEMBERS, LEAVES = 2_000, 10_000


def walk_table() -> list[list[int]]:
    """How many steps a walk stays on a character, by its code and the step it arrives at."""
    coins = np.random.default_rng(3).random((CODES, 2 * PERIOD)) < 0.5
    coins[:, PERIOD:] = coins[:, :PERIOD]
    steps = np.arange(2 * PERIOD)
    ahead = np.minimum.accumulate(np.where(coins, steps, 4 * PERIOD)[:, ::-1], axis=1)[:, ::-1]
    return (ahead - steps + 1)[:, :PERIOD].tolist()


def sampled_places() -> np.ndarray:
    """For each compared place, the steps it can take, by growing length of the walk.

    A place lies at its largest step below the walk's length: uniform over the walk, and the same
    for two walks unless a new step falls between their ends.
    """
    rng, out = np.random.default_rng(5), np.zeros((PLACES, 64))
    for column in range(1, out.shape[1]):
        out[:, column] = np.floor((out[:, column - 1] + 1) / rng.random(PLACES))
    return np.minimum(out, 2.0**60).astype("i8")


def fingerprint(text: str, table: list[list[int]], places: np.ndarray) -> str:
    """The characters written at the sampled places, a hexadecimal byte each; zeros if empty."""
    if not text:
        return "00" * PLACES
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    mixed = (codes * np.uint32(0x9E3779B1)) >> np.uint32(24)
    step, arrivals, last = 0, [], PERIOD - 1
    arrive = arrivals.append
    for code in (mixed & np.uint32(CODES - 1)).tolist():
        arrive(step)
        step += table[code][step & last]
    chosen = places[np.arange(PLACES), (places < step).sum(axis=1) - 1]
    return bytes(int(mixed[bisect_right(arrivals, p) - 1]) for p in chosen.tolist()).hex()


def fingerprints(docs: DataFrame, columns: dict[str, str], *, packed: dict[str, str] | None = None) -> DataFrame:
    """Replace each text column by the fingerprint of its whole text; other columns stay.

    ``columns`` maps a text column to the fingerprint's name. NULL and empty texts share one
    fingerprint of zeros; equal texts have equal fingerprints. ``packed`` maps a text column to a
    column that keeps its text compressed (``unpack``), for texts that have yet to be shuffled.
    """
    packed = packed or {}
    rest = [c for c in docs.columns if c not in columns]

    def embedded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, places, pack = walk_table(), sampled_places(), zstandard.ZstdCompressor().compress
        for batch in batches:
            prints, kept = {c: [] for c in columns}, {c: [] for c in packed}
            for part in (batch.slice(at, ROWS) for at in range(0, len(batch), ROWS)):
                for c in columns:
                    texts = [text or "" for text in part[c].to_pylist()]
                    prints[c] += [fingerprint(text, table, places) for text in texts]
                    if c in packed:
                        kept[c] += [pack(text.encode("utf-8", "replace")) for text in texts]
            found = [*(pa.array(p, pa.string()) for p in prints.values()), *(pa.array(k, pa.binary()) for k in kept.values())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in rest), *found], names=[*rest, *columns.values(), *packed.values()]
            )

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema]
    new = [*(f"`{c}` string" for c in columns.values()), *(f"`{c}` binary" for c in packed.values())]
    return docs.mapInArrow(embedded, ", ".join([*kinds, *new]))


def unpack(text: bytes) -> str:
    """A text that ``fingerprints`` kept compressed."""
    return zstandard.decompress(text).decode("utf-8")


def agreement(a: Iterable[str], b: Iterable[str]) -> np.ndarray:
    """Share of compared places at which two fingerprints agree, for one pair after the other."""
    places = lambda prints: np.frombuffer("".join(prints).encode(), dtype="u2").reshape(-1, PLACES)
    return (places(a) == places(b)).mean(axis=1)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``agreement`` of two columns of fingerprints."""
    return pd.Series(agreement(a, b))


def bands(threshold: float) -> list[tuple[int, int, int, int]]:
    """Bands as (start, end, start, end) of two blocks of places; alike fingerprints share one.

    ``threshold`` limits how many blocks can hold a difference. The blocks are dealt into one group
    fewer than must be equal, so two equal ones meet in a group, and all pairs of a group are bands.
    """
    differ = PLACES - math.ceil(threshold * PLACES)
    count = max(BLOCKS, differ + 2)
    ends = [i * PLACES // count for i in range(count + 1)]
    groups = count - differ - 1
    return [(ends[i], ends[i + 1], ends[k], ends[k + 1]) for i in range(count) for k in range(i + groups, count, groups)]


def smallest_alike(rows: DataFrame, threshold: float) -> DataFrame:
    """``first`` and ``other``: the smallest member of a bundle that is below a leaf and alike.

    ``rows`` come sorted by (bundle, part, role, first): those with role 0 are the bundle's members,
    those with role 1 the leaves.
    """
    needed = math.ceil(threshold * PLACES)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, keys, members, held = None, [], [], None
        for batch in batches:
            found = []
            prints = np.frombuffer("".join(batch["fingerprint"].to_pylist()).encode(), dtype="u2").reshape(-1, PLACES)
            columns = [batch[c].to_pylist() for c in ("bundle", "part", "role", "first")]
            for own, (bundle, part, role, first) in zip(prints, zip(*columns, strict=True), strict=True):
                if at != (bundle, part):
                    at, keys, members, held = (bundle, part), [], [], None
                if role == 0:
                    keys.append(first)
                    members.append(own)
                    continue
                held = np.array(members) if held is None else held
                alike = np.count_nonzero(held[: bisect_left(keys, first)] == own, axis=1) >= needed
                if alike.any():
                    found.append((first, keys[int(alike.argmax())]))
            kind = batch["first"].type
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k in (0, 1)], names=["first", "other"])

    kind = rows.schema["first"].dataType.simpleString()
    return rows.select("bundle", "part", "role", "first", "fingerprint").mapInArrow(compared, f"first {kind}, other {kind}")


def near_duplicates(prints: DataFrame, *, key: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """``key`` and ``duplicate_of``: the smallest key with a likeness of ``threshold`` or more;
    only rows that have one.

    Equal fingerprints are first taken together. Alike ones share a band, and bands are wide enough
    that unrelated texts seldom do. Each text is compared with the smallest key of every band it is
    in, which settles most copies. Where a band may hold a smaller match than the one found, its
    other members are compared too: each lies in one bundle, by its most common band, and a bundle
    is compared at once, so rows do not grow with the square of a group.
    """
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    block = lambda start, end: F.substring("fingerprint", 2 * start + 1, 2 * (end - start))
    hashes = [F.xxhash64(F.lit(i), block(*b[:2]), block(*b[2:])) for i, b in enumerate(bands(threshold))]
    same = Window.partitionBy("band")
    banded = distinct.select("first", F.explode(F.array(*hashes)).alias("band"))
    shared = cut_lineage(
        banded.select("*", F.min("first").over(same).alias("head"), F.count("*").over(same).alias("n")).where("n > 1")
    )
    pairs = shared.where("first > head").select("first", "head").distinct()
    heads = distinct.select(F.col("first").alias("head"), F.col("fingerprint").alias("head_fingerprint"))
    close = cut_lineage(pairs.join(distinct, "first").join(heads, "head").where(
        likeness(F.col("fingerprint"), F.col("head_fingerprint")) >= threshold
    ).groupBy("first").agg(F.min("head").alias("other")))

    rooted = shared.groupBy("first").agg(F.max(F.struct("n", "band")).alias("most")).select("first", F.col("most.band").alias("root"))
    parts = rooted.groupBy("root").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    homes = cut_lineage(rooted.join(parts, "root").select("first", F.xxhash64("root", F.pmod(F.xxhash64("first"), "parts")).alias("bundle")))
    known = shared.join(homes, "first").join(close, "first", "left").withColumn("best", F.coalesce("other", "first"))
    lows = known.where("first > head").groupBy("band", F.col("bundle").alias("near")).agg(F.min("first").alias("low"))
    unsettled = known.where("head < best").select("band", "first", "best")
    wanted = cut_lineage(unsettled.join(lows, "band").where("low < best").select(F.col("near").alias("bundle"), "first").distinct())

    shares = wanted.groupBy("bundle").agg(F.ceil(F.count("*") / LEAVES).cast("int").alias("parts"))
    leaves = wanted.join(shares, "bundle").select("bundle", F.pmod(F.hash("first"), "parts").alias("part"), F.lit(1).alias("role"), "first")
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    members = homes.join(shares, "bundle").select("bundle", each, F.lit(0).alias("role"), "first")
    rows = leaves.unionByName(members).join(distinct, "first").repartition("bundle", "part")
    more = smallest_alike(rows.sortWithinPartitions("bundle", "part", "role", "first"), threshold)

    linked = close.unionByName(more).groupBy("first").agg(F.min("other").alias("other"))
    found = prints.select(key, "fingerprint").join(distinct, "fingerprint").join(linked, "first", "left")
    best = F.least("first", "other")
    return found.where(best < F.col(key)).select(key, best.alias("duplicate_of"))


def with_next(
    docs: DataFrame, key: str, columns: list[str], *, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger ``key``; the last row gets the first.

    Rows are cut into ranges of the key, as many as shuffle partitions; the first row of each
    range is also placed at the end of the range before it, so every window stays within a range.
    ``prepare`` is applied to the rows where they are read, before they are shuffled; ``columns`` are
    those it returns.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = docs.select(F.percentile_approx(key, [i / count for i in range(1, count)] or [0.5], 10_000)).first()[0] or []
    marks = F.array(*[F.lit(m) for m in sorted(set(marks))]).cast("array<long>")
    ranged = docs.withColumn("_range", F.size(F.filter(marks, lambda m: m < F.col(key))))
    firsts = sorted(ranged.groupBy("_range").agg(F.min(key)).collect())
    if not firsts:
        return prepare(docs).select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    guests = docs.join(F.broadcast(docs.sparkSession.createDataFrame(before, "_first long, _range int")), F.col(key) == F.col("_first"))
    rows = ranged.withColumn("_guest", F.lit(False)).unionByName(guests.drop("_first").withColumn("_guest", F.lit(True)))
    order = Window.partitionBy("_range").orderBy("_guest", key)
    return (
        prepare(rows).select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
        .where(~F.col("_guest")).drop("_range", "_guest")
    )
