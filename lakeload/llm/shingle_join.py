"""Similarity join of texts on their sets of word shingles, by a prefix tree.

A set is written as its shingles' hashes in rising order, an order all sets share. Sorted sets
are the leaves of a prefix tree in depth-first order. Against a bundle of other sets the tree is
walked once: what a branch has in common with them is counted for the branch, not for each leaf,
and a leaf is left as soon as what remains of it cannot reach the needed overlap with any.

Which sets meet at all is decided by slices. The range of hashes is cut into more slices than two
linked sets can have differing shingles, so at least one slice holds the same shingles in both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.components import component_labels
from lakeload.workspace import cut_lineage

#: Sets are grouped by size in steps of this factor; slices are numbered within a group.
GROWTH = 1.5
#: Sets with more slices than NARROW get wider ones, each hit by WIDE differences on average at
#: most, so that a common passage seldom fills a slice. SLICES of them, from several different
#: cuts, are used: all are hit with a probability below 1e-7.
SLICES, NARROW, WIDE = 64, 16, 1.5
#: Small sets are cut this often, as some of their slices are empty.
CUTS = 4
#: Sets are compared in bundles of about so many tokens, with up to so many leaves in a task.
BUNDLE_TOKENS, LEAVES = 100_000, 1_000
#: What a branch of the tree has in common with a bundle is kept each so many tokens.
PIECE = 64
#: Key lists up to this length are sent to all tasks, longer ones are joined by a shuffle.
SMALL_ROWS = 500_000
U8 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U8(32))) * U8(0xD6E8FEB86659FD93)
    return x ^ (x >> U8(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, computed over all their bytes at once."""
    lengths = np.fromiter(map(len, words), dtype="i8", count=len(words))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    place = np.arange(ends[-1]) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(min(int(lengths.max()), 1 << 16), 0x9E3779B97F4A7C15, dtype=U8))
    letters = np.frombuffer(b"".join(words), dtype="u1").astype(U8) + U8(1)
    rounds = (place >> 16).astype(U8)
    return mix(np.add.reduceat(mix(letters * powers[place & 0xFFFF] + rounds), starts) + lengths.astype(U8))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct hashes of a text's shingles in rising order.

    Only A-Z are lower-cased and only ASCII white space separates words. A text of fewer than
    ``width`` words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=U8)
    hashes = word_hashes(words)
    span = min(width, len(hashes))
    out = np.full(len(hashes) - span + 1, span, dtype=U8)
    for k in range(span):
        out = mix(out + hashes[k : k + len(out)])
    return np.unique(out)


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if ``100 * common >= percent * union`` for their sets of shingles."""

    width: int = 5
    percent: int = 80

    def needed(self, a: int | np.ndarray, b: int) -> int | np.ndarray:
        """Common shingles that sets of these sizes need."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def slices(self, group: int) -> int:
        """One more than linked sets can differ by whose larger one lies in the size group."""
        largest = math.ceil(GROWTH ** (group + 1)) - 1
        return (100 - self.percent) * 2 * largest // (100 + self.percent) + 1

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        """Hashes of the set's non-empty slices, for its size group and the next if in reach."""
        size = len(tokens)
        group = int(math.log(size + 1e-9) / math.log(GROWTH) + 1e-9)
        while GROWTH ** (group + 1) <= size:
            group += 1
        reach = 100 * size >= self.percent * math.ceil(GROWTH ** (group + 1))
        out = [mix(np.array([tokens.sum() + U8(size)]))]
        for g in (group, group + 1) if reach else (group,):
            count = self.slices(g)
            cuts = CUTS
            if count > NARROW:
                count = math.ceil(count / WIDE)
                cuts = -(-SLICES // count)
            for cut in range(cuts):
                at = tokens >> U8(32) if cut == 0 else mix(tokens + U8(cut)) >> U8(32)
                slot = ((at * U8(count)) >> U8(32)).astype("i8")
                order = slice(None) if cut == 0 else np.argsort(slot, kind="stable")
                slot, held = slot[order], mix(tokens)[order]
                first = np.flatnonzero(np.diff(slot, prepend=-1))
                sums = np.add.reduceat(held, first)
                names = (slot[first] + (g << 40) + (cut << 32)).astype(U8)
                out.append(mix(mix(sums) + names)[slot[first] + cut * count < max(SLICES, CUTS * NARROW)])
        return np.unique(np.concatenate(out))


def signed(values: np.ndarray) -> np.ndarray:
    return values.view("i8")


def lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype("i4")
    return pa.ListArray.from_arrays(ends, signed(np.concatenate([np.empty(0, U8), *arrays])))


def read_sets(docs: DataFrame, similar: Similarity, *, full: bool) -> DataFrame:
    """``id``, ``n`` (set size) and, if ``full``, the set as ``tokens``, else ``sign`` and ``keys``."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, similar.width) for t in batch["text"].to_pylist()]
            size = pa.array([len(s) for s in sets], pa.int64())
            if full:
                yield pa.RecordBatch.from_arrays([batch["id"], size, lists(sets)], names=["id", "n", "tokens"])
                continue
            sign = signed(np.array([mix(mix(s).sum(keepdims=True) + U8(len(s)))[0] for s in sets], dtype=U8))
            keys = lists([similar.keys(s) if len(s) else s for s in sets])
            yield pa.RecordBatch.from_arrays([batch["id"], size, pa.array(sign), keys], names=["id", "n", "sign", "keys"])

    kinds = "id long, n long, tokens array<long>" if full else "id long, n long, sign long, keys array<long>"
    return docs.mapInArrow(scanned, kinds)


class Bundle:
    """Sets that the leaves of a prefix tree are compared with, all at once.

    Leaves come in the order of their tokens. What a branch has in common with every set is kept
    each PIECE tokens, so that the next leaf goes on from where it leaves the last one.
    """

    def __init__(self, ids: list[int], sets: list[np.ndarray], similar: Similarity) -> None:
        self.ids, self.similar = ids, similar
        self.sizes = np.array([len(s) for s in sets], dtype="i8")
        flat = np.concatenate([np.empty(0, dtype=U8), *sets])
        order = np.argsort(flat, kind="stable")
        self.tokens, self.owner = flat[order], np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.component = np.arange(len(sets))
        self.last, self.common = flat[:0], [np.zeros(len(sets), dtype="i8")]

    def overlaps(self, piece: np.ndarray) -> np.ndarray:
        """How many tokens of the piece each set holds."""
        low = np.searchsorted(self.tokens, piece)
        count = np.searchsorted(self.tokens, piece, side="right") - low
        places = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(self.owner[places], minlength=len(self.sizes))

    def connect(self, leaf: int, tokens: np.ndarray) -> list[int]:
        """One id of every component of the bundle that the leaf is linked with; they become one."""
        size = len(tokens)
        needed = self.similar.needed(self.sizes, size)
        needed = np.where(needed > np.minimum(self.sizes, size), np.iinfo("i8").max, needed)
        short = min(len(self.last), size)
        differ = np.flatnonzero(self.last[:short] != tokens[:short])
        known = min((int(differ[0]) if len(differ) else short) // PIECE, len(self.common) - 1)
        common, depth = self.common[: known + 1], known * PIECE
        while depth < size and np.any(common[-1] + (size - depth) >= needed):
            common.append(common[-1] + self.overlaps(tokens[depth : depth + PIECE]))
            depth += PIECE
        self.last, self.common = tokens.copy(), common
        if depth < size:
            return []
        joined = np.unique(self.component[common[-1] >= needed])
        if len(joined) > 1:
            self.component[np.isin(self.component, joined)] = joined[0]
        return [self.ids[k] for k in joined if self.ids[k] != leaf]


def walk_tree(rows: DataFrame, similar: Similarity) -> DataFrame:
    """Links (a, b) that connect what is linked between the leaves and the sets of each bundle.

    ``rows`` come sorted by (bundle, part, role, tokens): those with role 0 are the bundle's sets,
    those with role 1 the leaves.
    """

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, sets, bundle = None, [], [], None
        for batch in batches:
            found, flat, ends = [], batch["tokens"].values.to_numpy().view(U8), batch["tokens"].offsets.to_numpy()
            columns = [batch[c].to_pylist() for c in ("bundle", "part", "role", "id")]
            for i, (name, part, role, key) in enumerate(zip(*columns, strict=True)):
                tokens = flat[ends[i] : ends[i + 1]]
                if at != (name, part):
                    at, ids, sets, bundle = (name, part), [], [], None
                if role == 0:
                    ids.append(key)
                    sets.append(tokens.copy())
                    continue
                bundle = bundle or Bundle(ids, sets, similar)
                found += [(other, key) for other in bundle.connect(key, tokens)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"]
            )

    return rows.mapInArrow(walked, "a long, b long")


def to_all_if_small(rows: DataFrame) -> DataFrame:
    """Mark stored rows for a broadcast join if they are at most SMALL_ROWS."""
    return F.broadcast(rows) if rows.count() <= SMALL_ROWS else rows


def compare(wanted: DataFrame, homes: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """Compare every ``id`` of ``wanted`` with all sets of the ``bundle`` beside it."""
    wanted = cut_lineage(wanted)
    shares = wanted.groupBy("bundle").agg(F.ceil(F.count("*") / LEAVES).cast("int").alias("parts"))
    leaves = wanted.join(shares, "bundle").select("bundle", F.pmod(F.hash("id"), "parts").alias("part"), F.lit(1).alias("role"), "id")
    parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    heads = homes.join(shares, "bundle").select("bundle", parts, F.lit(0).alias("role"), "id")
    placed = to_all_if_small(cut_lineage(leaves.unionByName(heads)))
    rows = sets.select("id", "tokens").join(placed, "id").repartition("bundle", "part")
    ordered = rows.sortWithinPartitions("bundle", "part", "role", "tokens")
    return cut_lineage(walk_tree(ordered.select("bundle", "part", "role", "id", "tokens"), similar))


def open_pairs(ends: DataFrame, homes: DataFrame) -> DataFrame:
    """Which ``id`` is still to be compared with which ``bundle``.

    ``ends`` has the least and greatest component of each bundle's sets in each slice. Pairs are
    planned between bundles, so their number does not grow with every set that holds a common slice.
    Of a pair, the sets of the smaller bundle are compared with the larger one.
    """
    side = lambda s: ends.select("slice", *(F.col(c).alias(f"{s}_{c}") for c in ("bundle", "first", "low", "high")))
    connected = "a_low = a_high and b_low = b_high and a_low = b_low"
    pairs = side("a").join(side("b"), "slice").where(
        f"a_bundle <= b_bundle and a_bundle != b_first and b_bundle != a_first and not ({connected})"
    ).select("a_bundle", "b_bundle").distinct()
    sizes = cut_lineage(homes.groupBy("bundle").agg(F.count("*").alias("n")))
    sized = pairs.join(sizes.toDF("a_bundle", "a_n"), "a_bundle").join(sizes.toDF("b_bundle", "b_n"), "b_bundle")
    smaller = F.least(F.struct("a_n", "a_bundle"), F.struct(F.col("b_n").alias("a_n"), F.col("b_bundle").alias("a_bundle")))["a_bundle"]
    other = F.when(smaller == F.col("a_bundle"), F.col("b_bundle")).otherwise(F.col("a_bundle"))
    return sized.select(smaller.alias("from"), other.alias("to")).join(homes.select("id", F.col("bundle").alias("from")), "from").select(
        F.col("to").alias("bundle"), "id"
    )


def link_texts(docs: DataFrame, similar: Similarity = Similarity(), *, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, per row.

    Texts with equal sets are taken as one from the start. The others are bundled by the most
    common slice they hold, and each is compared with the first bundle of its slice, which joins
    most copies. Then bundles that share a slice are compared with each other, but for those whose
    sharing sets are all connected by then. NULL and blank texts have no shingles and no
    links. Keys must be unique; other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("id"), "text")
    seen = cut_lineage(read_sets(texts, similar, full=False))
    distinct = seen.where("n > 0").groupBy("sign").agg(F.min(F.struct("id", "n", "keys")).alias("first"))
    keyed = distinct.select("first.id", "first.n", F.explode("first.keys").alias("slice"))
    shared = keyed.groupBy("slice").agg(F.count("*").alias("members")).where("members > 1")
    groups = cut_lineage(keyed.join(shared, "slice").select("slice", "members", "id", "n"))

    rooted = groups.groupBy("id", "n").agg(F.max(F.struct("members", "slice")).alias("most"))
    rooted = cut_lineage(rooted.select("id", "n", F.col("most.slice").alias("root")))
    parts = rooted.groupBy("root").agg(F.ceil(F.sum("n") / BUNDLE_TOKENS).alias("parts"))
    bundle = lambda part: F.xxhash64("root", part.cast("long"))
    homes = cut_lineage(rooted.join(parts, "root").select(
        "id", bundle(F.lit(0)).alias("first"), bundle(F.pmod(F.xxhash64("id"), "parts")).alias("bundle")
    ))
    sets = cut_lineage(read_sets(texts.join(to_all_if_small(homes.select("id")), "id", "left_semi"), similar, full=True))

    links = compare(homes.select(F.col("first").alias("bundle"), "id"), homes, sets, similar)
    labels = component_labels(links)
    known = groups.select("slice", "id").join(homes.join(labels.withColumnRenamed("node", "id"), "id", "left"), "id")
    ends = known.withColumn("component", F.coalesce("component", "id")).groupBy("slice", "bundle", "first").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    rest = open_pairs(cut_lineage(ends), homes)
    labels = component_labels(links.unionByName(compare(rest, homes, sets, similar)))

    members = seen.select("id", "n", "sign").join(distinct.select("sign", F.col("first.id").alias("node")), "sign", "left")
    joined = members.join(labels, "node", "left")
    return joined.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "node", "id").alias("component_id")
    )
