"""Toxic documents by a linear classifier over character n-grams.

A document's features are the n-grams that it holds, each scaled by the
log-ratio of how often toxic and other training documents hold it (a naive
Bayes estimate).  A regularised logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.llm.text import encoded, pieces
from stationseries.llm.training import Adam, class_weights, labelled_sample, sigmoid

#: Characters in an n-gram, and bits of its hash.
GRAM, BITS = 8, 20
#: Training documents at most.
MAX_SAMPLE = 6000
#: An n-gram counts if so many training documents hold it and its log-ratio is so far from 0.
MIN_DOCS, MIN_RATIO = 4, 0.7
PENALTY, STEPS, RATE = 1e-3, 80, 0.03
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 16


def characters(text: bytes) -> np.ndarray:
    """Code points of UTF-8 text between two spaces, A-Z in lower case; spaces fill up a text shorter than an n-gram."""
    raw = (b" " + text.translate(_LOWER) + b" ").ljust(GRAM)
    if raw.isascii():
        return np.frombuffer(raw, np.uint8)
    return np.frombuffer(raw.decode(errors="replace").ljust(GRAM).encode("utf-32-le"), np.uint32)


def hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashed n-grams of the whole text, repeats included; none for an empty text."""
    raw = characters(text) if text else np.zeros(0, np.uint8)
    for i in range(0, len(raw) - GRAM + 1, _CHUNK):
        code, done = raw[i : i + _CHUNK + GRAM - 1].astype(np.uint64), 1
        # Codes of 2, 4 and then 8 characters, each from two of half the length.
        while done < GRAM:
            code = (code[:-done] * _MIX) ^ (code[:-done] >> np.uint64(29)) ^ code[done:]
            done *= 2
        yield ((code * _MIX) >> np.uint64(64 - BITS)).astype(np.int32)


def distinct(x: np.ndarray) -> np.ndarray:
    """Distinct values in order, by sorting."""
    x = np.sort(x)
    return x[np.r_[True, x[1:] != x[:-1]][: len(x)]]


def grams(text: bytes) -> np.ndarray:
    """Distinct hashed n-grams."""
    return distinct(np.concatenate([np.zeros(0, np.int32), *map(distinct, hashes(text))]))


def total(text: bytes, weight: np.ndarray) -> float:
    """Sum of the weights of the distinct n-grams; most have none and are passed over."""
    held = [x[weight[x] != 0] for x in hashes(text)]
    return float(weight[distinct(np.concatenate(held))].sum(dtype=np.float64)) if held else 0.0


def log_ratios(held: DataFrame) -> DataFrame:
    """``gram, ratio``: how much likelier toxic documents hold an n-gram than others do, as a logarithm.

    ``held`` has the distinct ``grams`` and the ``label`` of each document.
    N-grams that are rare or tell little are left out; the others are
    ``2 ** BITS`` at most.
    """
    toxic, other = F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)
    all_toxic, all_other = held.agg(toxic, other).first()
    counts = held.select(F.explode("grams").alias("gram"), "label").groupBy("gram").agg(toxic.alias("toxic"), other.alias("other"))
    ratio = F.log((F.col("toxic") + 1) / (all_toxic + 2)) - F.log((F.col("other") + 1) / (all_other + 2))
    return counts.where(F.col("toxic") + F.col("other") >= MIN_DOCS).select("gram", ratio.alias("ratio")).where(F.abs("ratio") >= MIN_RATIO)


def fit(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of each n-gram, its scale included, and the bias.

    ``rows`` lists the numbers of the n-grams that a document holds, ``ratio``
    has the scale of each.
    """
    weight, bias = np.zeros(len(ratio)), np.zeros(1)
    if not len(y):
        return weight, 0.0
    gram, row = np.concatenate(rows), np.repeat(np.arange(len(rows), dtype=np.int32), list(map(len, rows)))
    share, descent = class_weights(y), Adam([weight, bias], RATE)
    for _ in range(STEPS):
        error = (sigmoid(np.bincount(row, weights=(weight * ratio)[gram], minlength=len(y)) + bias) - y) * share
        descent.step([np.bincount(gram, weights=error[row], minlength=len(ratio)) * ratio + PENALTY * weight, error.sum(keepdims=True)])
    return weight * ratio, float(bias[0])


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | str = "true", max_sample: int = MAX_SAMPLE) -> DataFrame:
    """``doc_id, score`` of every row; higher means likelier toxic.

    The model learns from ``labels.toxic`` of at most ``max_sample``
    documents that meet ``learn_from``, a condition on ``doc_id``; nothing
    but the text enters it.  A null text is scored as an empty one.  Without
    usable labels every score is 0.5.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array([grams(t) for t in encoded(piece.column("text"))], pa.list_(pa.int32())), piece.column("label").cast(pa.float64())], ["grams", "label"])

    held = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", learn_from, max_sample).mapInArrow(features, "grams array<int>, label double").checkpoint()
    chosen = log_ratios(held).toArrow().sort_by("gram")
    kept, ratio = (chosen.column(c).to_numpy() for c in ("gram", "ratio"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.full(1 << BITS, -1, np.int32)
        number[kept] = np.arange(len(kept))
        for batch in batches:
            rows = [found[found >= 0] for x in batch.column("grams") for found in [number[x.values.to_numpy()]]]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch.column("label")], ["grams", "label"])

    # Only the chosen n-grams of a document reach the driver.
    sample = held.mapInArrow(numbered, held.schema).toArrow()
    found, bias = fit([x.values.to_numpy() for x in sample.column("grams")], sample.column("label").to_numpy(), ratio)
    weights = np.zeros(1 << BITS, np.float32)
    weights[kept] = found
    sent = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = sent.value
        for piece in pieces(batches):
            sums = np.array([total(t, weight) for t in encoded(piece.column("text"))])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sigmoid(sums + bias))], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
