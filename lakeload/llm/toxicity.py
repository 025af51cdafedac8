"""Toxicity scores from averaged subword embeddings under a linear softmax.

A text is a bag of its words' character n-grams. Their embeddings are averaged and fed to a
linear softmax, both trained together, so a misspelt insult still shares most of its vectors with
the spelling seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from lakeload.llm.grams import hashed, pieces

BITS = 17
SIZES = (4, 5, 6)
WIDTH = 8
#: ASCII characters that end a word.
BREAKS = np.array([not chr(c).isalnum() for c in range(128)])


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of the n-grams inside words, a word's edges counting as one character each."""
    for codes in pieces(f" {text.lower()} ", max(SIZES) - 1):
        edge = np.zeros(len(codes), dtype=bool)
        plain = codes < 128
        edge[plain] = BREAKS[codes[plain]]
        codes = np.where(edge, np.uint32(32), codes)
        edges = np.concatenate([[0], np.cumsum(edge)])
        for n in SIZES:
            grams = hashed(codes, n, BITS)
            count = len(grams)
            inside = edges[n - 1 : n - 1 + count] == edges[1 : 1 + count]
            yield grams[inside]


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's subwords and the share of each."""
    total = np.zeros(1 << BITS)
    for grams in subwords(text):
        total += np.bincount(grams, minlength=1 << BITS)
    found = np.flatnonzero(total)
    return found, total[found] / max(total.sum(), 1.0)


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], share: float, *, epochs: int = 3, rate: float = 0.1) -> np.ndarray:
    """Train on (label, buckets, shares) rows and return the log-odds each bucket contributes.

    The average is linear, so embeddings and softmax fold into one number per bucket; the last
    entry is the constant. ``share`` is the share of label 1 among all labelled rows; it corrects
    the constant when the rows are balanced.
    """
    rng = np.random.default_rng(11)
    vectors = rng.uniform(-1, 1, (1 << BITS, WIDTH)) / WIDTH
    output, constant = rng.uniform(-1, 1, (WIDTH, 2)), np.zeros(2)
    steps_v, steps_o, steps_c = np.full(1 << BITS, 1e-8), 1e-8, 1e-8
    gain = 100.0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            label, at, shares = rows[i]
            mean = gain * (shares @ vectors[at])
            scores = mean @ output + constant
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            into = output @ error
            steps_v[at] += (gain * shares) ** 2 * (into @ into)
            steps_o += (mean @ mean) * (error @ error)
            steps_c += error @ error
            vectors[at] -= np.outer(rate * gain * shares / np.sqrt(steps_v[at]), into)
            output -= rate / np.sqrt(steps_o) * np.outer(mean, error)
            constant -= rate / np.sqrt(steps_c) * error
    seen = np.bincount([r[0] for r in rows], minlength=2) + 1e-9
    prior = np.log(max(share, 1e-6) / max(1 - share, 1e-6)) - np.log(seen[1] / seen[0])
    side = output[:, 1] - output[:, 0]
    return np.append(gain * (vectors @ side), constant[1] - constant[0] + prior).astype("f4")


def train(labelled: DataFrame, share: float) -> np.ndarray:
    """Fit on the ``text`` and ``toxic`` (0 or 1) of ``labelled``, whose size the caller must bound.

    ``share`` is the share of toxic rows among all labelled ones. Texts are counted on the
    executors. Without rows of both labels every score is ``share``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bag(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch({
                "toxic": batch["toxic"], "buckets": pa.array([f[0] for f in found], pa.list_(pa.int32())),
                "shares": pa.array([f[1] for f in found], pa.list_(pa.float32())),
            })

    rows = labelled.selectExpr("text", "cast(toxic as int) as toxic").dropna()
    table = rows.mapInArrow(counted, "toxic int, buckets array<int>, shares array<float>").toArrow()
    columns = table["toxic"].to_pylist(), table["buckets"], table["shares"]
    data = [(label, at.values.to_numpy(), part.values.to_numpy()) for label, at, part in zip(*columns, strict=True)]
    if len({d[0] for d in data}) < 2:
        return np.append(np.zeros(1 << BITS), np.log(max(share, 1e-6) / max(1 - share, 1e-6))).astype("f4")
    return fit(sorted(data, key=lambda r: (r[0], len(r[1]), int(r[1].sum()), float(r[2].max(initial=0)))), share)


def score(docs: DataFrame, odds: np.ndarray, *, key: str = "doc_id") -> DataFrame:
    """``key`` and the toxicity score, 0 to 1, of every whole text.

    NULL and empty texts get the score that the constant alone gives. Other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                total, count = 0.0, 0
                for grams in subwords(text or ""):
                    total, count = total + float(odds[grams].sum(dtype="f8")), count + len(grams)
                found.append(total / max(count, 1) + float(odds[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(1 / (1 + np.exp(-np.clip(found, -60, 60))), pa.float64())], names=[key, "score"]
            )

    narrow = docs.select(key, "text")
    return narrow.mapInArrow(scored, StructType([narrow.schema[key], StructField("score", DoubleType())]))
