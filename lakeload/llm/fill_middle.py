"""Fill-in-the-middle training texts: cut each text twice and move its middle to the end.

The pieces of all texts of a batch move at once. Every byte keeps its order within its piece, so
its new place is its old one plus a displacement that changes only at cuts. The changes stand in a
sparse difference array, their running sum gives each byte's displacement, and one numpy scatter
writes the output. ``restore`` gathers the bytes back by the inverse displacements.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrow_text import blocks, bytes_of, texts_of

#: What stands before the prefix, the suffix and the middle in an output.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Bytes whose displacements are held at a time.
WINDOW = 1 << 20


def displaced(size: int, at: np.ndarray, by: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each of ``size`` bytes moves, a window at a time.

    The displacement grows by ``by[i]`` from byte ``at[i]`` on; ``at`` ascends.
    """
    carry = 0
    for low in range(0, size, WINDOW):
        high = min(low + WINDOW, size)
        inside = slice(*np.searchsorted(at, (low, high)))
        moves = np.zeros(high - low, dtype=np.int64)
        np.add.at(moves, at[inside] - low, by[inside])
        moves[0] += carry
        np.cumsum(moves, out=moves)
        carry = moves[-1]
        yield slice(low, high), moves + np.arange(low, high)


def changes(starts: Sequence[np.ndarray], places: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where displacements change, and by how much, when each text's pieces that begin at
    ``starts`` move to ``places``; empty pieces change nothing in the sum."""
    at = np.column_stack(starts).ravel()
    return at, np.diff(np.column_stack(places).ravel() - at, prepend=0)


def ends(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of the bytes that begin a unit: a run of ASCII letters, or any other character."""
    letter = ((data | 32) - np.uint8(97)) < 26
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def arrange(texts: pa.Array, forms: np.ndarray, draws: np.ndarray, markers: Sequence[str]) -> list[pa.Array]:
    """Cut, arrange and mark texts; returns units, output, and characters of prefix and middle.

    The two ``draws`` of a text, modulo its number of units plus one, are its cuts.
    """
    data, offsets = bytes_of(texts)
    begin, end = offsets[:-1], offsets[1:]
    units = np.append(unit_starts(data, offsets), len(data))
    first = np.searchsorted(units[:-1], offsets)
    n = np.diff(first)
    cuts = np.sort(draws % (n[:, None] + 1), axis=1) + first[:-1, None]
    cut, cut2 = units[cuts[:, 0]], units[cuts[:, 1]]

    marks = [np.frombuffer(m.encode(), dtype=np.uint8) for m in markers]
    p, s, m = map(len, marks)
    plain, spm = forms == PLAIN, forms == SPM
    out = ends(end - begin + np.where(plain, 0, p + s + m))
    start = out[:-1]
    before, after = cut - begin, end - cut2
    prefix = start + p + np.where(spm, s + after, 0)
    suffix = start + s + np.where(spm, 0, p + before)
    middle = start + p + s + m + before + after
    places = [np.where(plain, start + old - begin, new) for old, new in ((begin, prefix), (cut, middle), (cut2, suffix))]

    arranged = np.empty(out[-1], dtype=np.uint8)
    for window, place in displaced(len(data), *changes((begin, cut, cut2), places)):
        arranged[place] = data[window]
    for mark, place in zip(marks, (prefix, suffix, middle), strict=True):
        arranged[(place[~plain] - len(mark))[:, None] + np.arange(len(mark))] = mark

    trailing = np.flatnonzero((data & 0xC0) == 0x80)
    chars = lambda a, b: pa.array(b - a - np.searchsorted(trailing, b) + np.searchsorted(trailing, a), mask=plain)
    return [pa.array(n), texts_of(arranged, out), chars(begin, cut), chars(cut, cut2)]


def find(data: np.ndarray, mark: bytes) -> np.ndarray:
    """Every place where ``mark`` begins."""
    places = np.flatnonzero(data[: max(len(data) - len(mark) + 1, 0)] == mark[0])
    for i, byte in enumerate(mark[1:], 1):
        places = places[data[places + i] == byte]
    return places


def rebuild(outputs: pa.Array, forms: np.ndarray, markers: Sequence[str]) -> pa.Array:
    """The texts that ``arrange`` was given, from its outputs and their forms alone."""
    data, offsets = bytes_of(outputs)
    begin, end = offsets[:-1], offsets[1:]
    plain, spm = forms == PLAIN, forms == SPM
    places = []
    for mark in markers:
        found = find(data, mark.encode())
        place = begin.copy()
        place[~plain] = found[~plain[np.searchsorted(offsets, found, side="right") - 1]]
        places.append(place)
    prefix, suffix, middle = (place + np.where(plain, 0, len(m.encode())) for place, m in zip(places, markers, strict=True))
    before = np.where(plain, end - begin, np.where(spm, places[2], places[1]) - prefix)
    between = np.where(plain, 0, end - middle)
    out = ends(end - begin - np.where(plain, 0, sum(len(m.encode()) for m in markers)))
    starts = (out[:-1], out[:-1] + before, out[:-1] + before + between)
    origins = [np.where(plain, begin + new - out[:-1], old) for new, old in zip(starts, (prefix, middle, suffix), strict=True)]
    restored = np.empty(out[-1], dtype=np.uint8)
    for window, place in displaced(len(restored), *changes(starts, origins)):
        restored[window] = data[place]
    return texts_of(restored, out)


def mapped(df: DataFrame, text: str, drop: Sequence[str], add: str, work: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Replace the columns ``drop`` by those that ``work`` makes of a block of rows."""
    kept = [c for c in df.columns if c not in drop]
    schema = df.select(*(F.col(f"`{c}`") for c in kept)).schema.simpleString()[len("struct<") : -1]
    names = kept + [part.split()[0] for part in add.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, text):
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *work(rows)], names=names)

    return df.mapInArrow(run, f"{schema}, {add}" if kept else add)


def fill_in_middle(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", markers: Sequence[str] = MARKERS,
    plain_percent: int = 10, spm_percent: int = 20, seed: str = "1",
) -> DataFrame:
    """Turn every text into a fill-in-the-middle text, or leave it plain.

    Both cuts fall between units (runs of ASCII letters, or single other characters) and depend,
    like the form, on ``seed`` and ``key`` alone, so reruns agree. ``plain_percent`` of the texts
    stay plain, as do empty ones and those that hold a marker; of the others ``spm_percent`` put the
    suffix first. A marker's first character must not occur elsewhere in the markers, so that no
    text can blur one.

    Returns the columns of ``docs`` without ``text``, and n (units), form (plain, psm or spm),
    output, prefix_chars and middle_chars (NULL for plain texts). Columns of these names are
    replaced. NULL texts count as empty, NULL keys as an empty key; repeated rows give equal rows.
    """
    head = markers[0][0]
    if any(not m.startswith(head) or head in m[1:] for m in markers) or len(set(markers)) < 3:
        raise ValueError(f"markers {markers} must differ and share a first character that occurs in them only there")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    body = F.coalesce(F.col(text), F.lit(""))
    stays = (body == "") | (draw(2) % 100 >= 100 - plain_percent)
    for marker in markers:
        stays = stays | body.contains(marker)
    form = F.when(stays, PLAIN).when(draw(3) % 100 < spm_percent, SPM).otherwise(PSM)
    made = ("n", "form", "output", "prefix_chars", "middle_chars")
    rows = docs.select(
        *(F.col(f"`{c}`") for c in docs.columns if c not in (text, *made)),
        body.alias("_text"), form.alias("form"), draw(0).alias("_draw"), draw(1).alias("_draw2"),
    )

    def work(rows: pa.RecordBatch) -> list[pa.Array]:
        draws = np.column_stack([rows.column(c).to_numpy() for c in ("_draw", "_draw2")])
        forms = rows.column("form").to_numpy(zero_copy_only=False)
        return arrange(rows.column("_text"), forms, draws, markers)

    return mapped(rows, "_text", ("_text", "_draw", "_draw2"), "n long, output string, prefix_chars long, middle_chars long", work)


def restore(outputs: DataFrame, *, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Add ``text``, rebuilt from ``output`` and ``form`` alone; a column of that name is replaced."""
    work = lambda rows: [rebuild(rows.column("output"), rows.column("form").to_numpy(zero_copy_only=False), markers), rows.column("output")]
    kept = outputs.drop("text")
    return mapped(kept, "output", ("output",), "text string, output string", work)
