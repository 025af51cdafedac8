"""Periodic runs against a version that tries every period of every text."""

from __future__ import annotations

import random

import pytest

from lakeload.llm import arrow_text, periodic_runs

SCHEMA = "doc_id long, text string, runs int, text_id string, row string"


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, by its definition."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((start, q, length) for (start, length), q in found.items())


def collapsed(words: list[str]) -> str:
    dropped = {i for start, q, length in runs_of(words) for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts of few words with nested, touching and long repetitions."""
    rng = random.Random(6)
    out = [None, "", " \n\t ", "word", "a " * 5, " a\x0b" * 6, "a " * 700]
    for _ in range(250):
        words: list[str] = []
        for _ in range(rng.randint(1, 5)):
            part = rng.choices("ab", k=rng.randint(1, 6)) if rng.random() < 0.5 else rng.choices("abcdefgh", k=rng.randint(1, 40))
            words += (part * rng.randint(1, 9))[: rng.randint(1, 200)]
        out.append(rng.choice([" ", "\n", " \t"]).join(words))
    nested = ("x y x y x y x y x y z q w e r t y u i o p ".split() * 6)[3:]
    out += [" ".join(nested)] * 3
    rows = [(i if i else None, t, 1, "x", "y") for i, t in enumerate(out)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA).repartition(3)


@pytest.mark.parametrize("block", [1 << 23, 300])
def test_runs_and_collapsed_texts_equal_brute_force(texts, monkeypatch, block):
    monkeypatch.setattr(arrow_text, "BLOCK_BYTES", block)
    result = periodic_runs.collapse_runs(texts)
    assert result.columns == ["doc_id", "text", "text_id", "row", "runs", "collapsed"]
    got = sorted(((r.doc_id, r.text, [tuple(x) for x in r.runs], r.collapsed) for r in result.collect()), key=repr)
    words = lambda t: (t or "").split()
    want = [(r.doc_id, r.text, runs_of(words(r.text)), collapsed(words(r.text))) for r in texts.collect()]
    assert got == sorted(want, key=repr) and sum(bool(r[2]) for r in got) > 100


def test_long_text_of_one_word_and_empty_table(spark, texts):
    docs = spark.createDataFrame([(1, "a " * 200_000)], "doc_id long, text string")
    (row,) = periodic_runs.collapse_runs(docs).collect()
    assert [tuple(r) for r in row.runs] == [(0, 1, 200_000)] and row.collapsed == "a"
    assert periodic_runs.collapse_runs(texts.limit(0)).count() == 0
