"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters. Weights are trained by
follow-the-regularised-leader with L1 and L2 penalties; a temperature fitted on rows kept apart
turns the model's scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakeload.llm.grams import hashed, pieces

BITS = 15
SIZES = (1, 2, 3)
UNKNOWN = "und"


def counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams and how often each occurs."""
    total = np.zeros(1 << BITS, dtype="i8")
    for codes in pieces(text.lower(), max(SIZES) - 1):
        total += np.bincount(np.concatenate([hashed(codes, n, BITS) for n in SIZES]), minlength=1 << BITS)
    found = np.flatnonzero(total)
    return found, total[found]


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per bucket and one for the constant, a column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def vector(self, buckets: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = (1 + np.log(times)) * self.idf[buckets]
        return np.append(buckets, len(self.idf)), np.append(values / max(np.sqrt(values @ values), 1e-9), 1.0)

    def probabilities(self, text: str) -> np.ndarray:
        at, values = self.vector(*counts(text))
        return softmax(values @ self.weights[at] / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(
    rows: list[tuple[str, np.ndarray, np.ndarray]], *, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
    l1: float = 0.02, l2: float = 0.1,
) -> LanguageModel:
    """Train on (language, buckets, times) rows; every fifth is kept apart for the temperature."""
    languages = tuple(sorted({r[0] for r in rows}))
    size, k = 1 << BITS, len(languages)
    rows = [rows[i] for i in np.random.default_rng(7).permutation(len(rows))]
    seen = np.zeros(size)
    for _, buckets, _ in rows:
        seen[buckets] += 1
    model = LanguageModel(languages, np.log((1 + len(rows)) / (1 + seen)) + 1, np.zeros((size + 1, k)), 1.0)
    data = [(languages.index(r[0]), *model.vector(r[1], r[2])) for r in rows]
    apart = data[::5]
    learn = [d for i, d in enumerate(data) if i % 5] or data
    z, n = np.zeros((size + 1, k)), np.zeros((size + 1, k))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for label, at, values in learn:
            z_at, n_at = z[at], n[at]
            w = weights(z_at, n_at)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = np.outer(values, error)
            squares = n_at + gradient * gradient
            z[at] = z_at + gradient - (np.sqrt(squares) - np.sqrt(n_at)) / alpha * w
            n[at] = squares
    final = weights(z, n)
    scores, labels = np.array([v @ final[at] for _, at, v in apart]), np.array([d[0] for d in apart])
    grid = np.logspace(-2, 1, 61)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return LanguageModel(languages, model.idf.astype("f4"), final.astype("f4"), float(grid[int(np.argmin(loss))]))


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit on the ``text`` and ``lang`` of ``labelled``, whose size the caller must bound.

    Whole texts are counted on the executors; the driver receives sparse counts of at most 2**15
    buckets a row. None if no row has both a text and a language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [counts(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch({
                "lang": batch["lang"], "buckets": pa.array([f[0] for f in found], pa.list_(pa.int32())),
                "times": pa.array([f[1] for f in found], pa.list_(pa.int32())),
            })

    rows = labelled.select("text", "lang").dropna().mapInArrow(counted, "lang string, buckets array<int>, times array<int>")
    table = rows.toArrow()
    columns = table["lang"].to_pylist(), table["buckets"], table["times"]
    data = [(lang, at.values.to_numpy(), n.values.to_numpy()) for lang, at, n in zip(*columns, strict=True) if len(at)]
    return fit(sorted(data, key=lambda r: (r[0], len(r[1]), int(r[1].sum()), int(r[2].sum())))) if data else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to ``docs``, from the whole ``text``.

    Texts that are NULL or hold no letter, and all texts when there is no model, are ``und`` with
    score 0. All other columns are kept as they are; columns named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*[f"`{c}`" for c in kept])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                if model is None or text is None or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                p = model.probabilities(text)
                found.append((model.languages[int(p.argmax())], min(1.0, float(p.max()))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(judged, StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
