"""Fill-in-the-middle texts against a plain Python version, and their way back."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lakeload.llm import arrow_text, fill_middle

SCHEMA = "doc_id long, text string, n long, source string"


def plainly(key, text: str | None, markers=fill_middle.MARKERS) -> tuple:
    """The same transformation of one text, piece by piece."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    before, between, after = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    p, s, m = markers
    if not text or any(mark in text for mark in markers) or draws[2] % 100 >= 90:
        return len(units), "plain", text, None, None
    if draws[3] % 100 < 20:
        return len(units), "spm", s + after + p + before + m + between, len(before), len(between)
    return len(units), "psm", p + before + s + after + m + between, len(before), len(between)


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: mixed scripts, marker pieces, empty, NULL, long and repeated ones."""
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice("ab Zé<PSM>\n\x00😀中1") for _ in range(rng.randint(0, 60))), 7, "s") for i in range(400)]
    rows += [(1000, None, None, None), (None, "no key", 1, "x"), (1001, "", 1, "x"), (1002, "a <P> b", 1, "x"), (1003, "é" * 30_000, 1, "x")]
    rows += [(1004, "twice the same", 1, "x")] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("block, window", [(1 << 23, 1 << 20), (50, 7)])
@pytest.mark.parametrize("markers", [fill_middle.MARKERS, ("<|pre|>", "<|suffix|>", "<|mid|>")])
def test_outputs_equal_plain_python_and_restore_every_text(texts, monkeypatch, block, window, markers):
    monkeypatch.setattr(arrow_text, "BLOCK_BYTES", block)
    monkeypatch.setattr(fill_middle, "WINDOW", window)
    given = [(r.doc_id, r.text) for r in texts.collect()]
    made = fill_middle.fill_in_middle(texts, markers=markers)
    assert set(made.columns) == {"doc_id", "source", "n", "form", "output", "prefix_chars", "middle_chars"}
    rows = fill_middle.restore(made, markers=markers).collect()
    got = sorted(((r.doc_id, r.text, r.n, r.form, r.output, r.prefix_chars, r.middle_chars) for r in rows), key=repr)
    assert got == sorted(((k, t or "", *plainly(k, t, markers)) for k, t in given), key=repr)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_empty_table_and_unclear_markers(texts):
    assert fill_middle.restore(fill_middle.fill_in_middle(texts.limit(0))).count() == 0
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(texts, markers=("<a", "<b<", "<c"))


def test_shares_of_forms(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some words here").alias("text"))
    counts = dict(fill_middle.fill_in_middle(rows, plain_percent=50, spm_percent=50).groupBy("form").count().collect())
    assert abs(counts["plain"] - 2000) < 200 and abs(counts["spm"] - 1000) < 150
