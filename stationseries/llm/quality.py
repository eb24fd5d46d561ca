"""Document quality by a factorisation machine.

Inputs are hashed words, statistics of the text's structure, and metadata.
Besides a weight, each input has a short vector; the products of the vectors
weigh every pair of inputs.  All pairs are summed in linear time, as half the
difference between the squared sum and the sum of squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.llm.text import encoded, pieces
from stationseries.llm.training import Adam, class_weights, labelled_sample, sigmoid

#: Hashed words, and length of an input's vector.
WORDS, RANK = 1 << 10, 6
#: Training documents at most.
MAX_SAMPLE = 4000
STEPS, RATE, PENALTY = 120, 0.02, 1e-4
#: Documents scored at once.
BATCH = 512
_UPPER = bytes(range(65, 91))
_KINDS = [b"#*$%&", b"|<>{}[]=~^\\", b"!?", b".,;:", b"0123456789", _UPPER]


def structure(text: bytes, words: list[bytes], n_chars: int | None) -> list[float]:
    """Shares of kinds of characters, repeats, and the length as text and as metadata."""
    size, n = max(1, len(text)), max(1, len(words))
    kinds = [1 - len(text.translate(None, kind)) / size for kind in _KINDS]
    lines = [x for x in text.split(b"\n") if x]
    return [
        *kinds,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        len(text) / n / 10,
        np.log1p(n) / 10,
        np.log1p(len(lines)) / 10,
        np.log1p(max(0, len(text) if n_chars is None else n_chars)) / 10,
    ]


def features(texts: list[bytes], n_chars: list[int | None]) -> np.ndarray:
    """A row for each text: hashed words, scaled to length 1, then its structure."""
    split = [t.split() for t in texts]
    rows = np.repeat(np.arange(len(texts)), list(map(len, split)))
    codes = np.fromiter((c for ws in split for c in map(zlib.crc32, ws)), np.int64, len(rows)) % WORDS
    hashed = np.log1p(np.bincount(rows * WORDS + codes, minlength=len(texts) * WORDS).reshape(-1, WORDS))
    hashed /= np.maximum(1e-9, np.linalg.norm(hashed, axis=1, keepdims=True))
    own = np.array([structure(*x) for x in zip(texts, split, n_chars)])
    return np.concatenate([hashed, own], axis=1).astype(np.float32)


class FactorisationMachine:
    def __init__(self, x: np.ndarray, y: np.ndarray):
        """Fit to rows ``x`` with labels 0 and 1; without rows every score is 0.5."""
        width = x.shape[1]
        self.mean, self.scale = np.zeros(width, np.float32), np.ones(width, np.float32)
        self.bias, self.weight = np.zeros(1, np.float32), np.zeros(width, np.float32)
        self.factors = np.random.default_rng(0).normal(0, 0.01, (width, RANK)).astype(np.float32)
        if not len(y):
            self.factors[:] = 0
            return
        self.mean[WORDS:], self.scale[WORDS:] = x[:, WORDS:].mean(axis=0), x[:, WORDS:].std(axis=0) + 1e-3
        x = (x - self.mean) / self.scale
        share, squares = class_weights(y).astype(np.float32), x * x
        descent = Adam([self.bias, self.weight, self.factors], RATE)
        for _ in range(STEPS):
            sums = x @ self.factors
            error = (sigmoid(self._raw(x, squares, sums)) - y).astype(np.float32) * share
            pull = x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * self.factors
            descent.step([error.sum(keepdims=True), x.T @ error + PENALTY * self.weight, pull + PENALTY * self.factors])

    def _raw(self, x: np.ndarray, squares: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return self.bias + x @ self.weight + 0.5 * ((sums**2).sum(axis=1) - squares @ (self.factors**2).sum(axis=1))

    def score(self, x: np.ndarray) -> np.ndarray:
        # Structure far outside what training saw says no more than its edge.
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return sigmoid(self._raw(x, x * x, x @ self.factors).astype(np.float64))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | str = "true", max_sample: int = MAX_SAMPLE) -> DataFrame:
    """``doc_id, score`` of every row; higher means likelier of good quality.

    The model learns from ``labels.quality`` of at most ``max_sample``
    documents that meet ``learn_from``, a condition on ``doc_id``.  Inputs
    are the text and, as metadata, ``n_chars``; where that is missing or
    null, the text's length stands in.  A null text is scored as an empty
    one.  Without usable labels every score is 0.5.
    """
    length = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    rows = docs.select("doc_id", "text", length.alias("n_chars"))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p.slice(i, BATCH) for p in pieces(batches) for i in range(0, p.num_rows, BATCH)):
            x = features(encoded(piece.column("text")), piece.column("n_chars").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), piece.column("label").cast(pa.float64())], ["x", "label"])

    sample = labelled_sample(rows, labels, "quality", learn_from, max_sample).mapInArrow(sampled, "x binary, label double").toArrow()
    x = np.frombuffer(b"".join(sample.column("x").to_pylist()), np.float32).reshape(sample.num_rows, -1) if sample.num_rows else features([b""], [None])[:0]
    sent = docs.sparkSession.sparkContext.broadcast(FactorisationMachine(x, sample.column("label").to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p.slice(i, BATCH) for p in pieces(batches) for i in range(0, p.num_rows, BATCH)):
            found = sent.value.score(features(encoded(piece.column("text")), piece.column("n_chars").to_pylist()))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def without_poor(docs: DataFrame, labels: DataFrame, learn_from: Column | str = "true", least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns.

    A row without a ``doc_id`` stays.
    """
    poor = score_quality(docs, labels, learn_from).where(F.col("score") < least)
    return docs.join(poor.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
