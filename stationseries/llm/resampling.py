"""Choosing documents that look like a target: importance resampling by hashed n-grams.

An n-gram's gain is the logarithm of how much likelier its bucket is in the
target texts than in all documents.  A document's weight is the mean gain of
its n-grams; noise from a Gumbel distribution on top of the weights makes the
highest scores a sample drawn in proportion to importance, without replacement.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.llm.text import pieces
from stationseries.operators.merge import number_rows

#: Everything but letters, digits and characters beyond ASCII parts words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_ngrams(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words, ngrams, bucket``: numbers of words and n-grams by text, and each n-gram's bucket.

    Buckets stand text by text.  Words are coded by a dictionary, and an
    n-gram extends the one a word shorter by the next word's code, so each
    distinct word and n-gram is hashed once.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN_WORDS)
    words = pc.list_flatten(split)
    text = pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(words, "")
    words, text = words.filter(filled), text[filled.to_numpy(zero_copy_only=False)]
    coded = words.dictionary_encode()
    code, names = coded.indices.to_numpy().astype(np.int64), [w.encode() for w in coded.dictionary.to_pylist()]
    n_words = np.bincount(text, minlength=len(texts))
    gram, crc = code, np.array([zlib.crc32(w) for w in names], np.int64)
    of_text, bucket = [text], [crc[gram] % buckets]
    for n in range(2, longest + 1):
        same = text[n - 1 :] == text[: len(text) - n + 1]
        pair = gram[: len(code) - n + 1] * len(names) + code[n - 1 :]
        distinct, gram = np.unique(pair, return_inverse=True)
        # A checksum goes on from that of the shorter n-gram.
        crc = np.array([zlib.crc32(b" " + names[p % len(names)], int(crc[p // len(names)])) for p in distinct.tolist()], np.int64)
        of_text.append(text[: len(same)][same])
        bucket.append((crc[gram] % buckets)[same])
    of_text, bucket = np.concatenate(of_text), np.concatenate(bucket)
    order = np.argsort(of_text, kind="stable") if longest > 1 else slice(None)
    return n_words, np.bincount(of_text, minlength=len(texts)), bucket[order]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """N-grams of all texts in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in pieces(batches):
            total += np.bincount(hashed_ngrams(piece.column("text"), longest, buckets)[2], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(buckets, np.int64)
    found[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    return found


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares, rounded down."""
    s_all, t_all, size = int(source.sum()), int(target.sum()), len(source)
    ratio = ((t + 1) * (s_all + size) / ((s + 1) * (t_all + size)) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _noise(doc_id: object, seed: int) -> int:
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10000, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every row.

    Of the documents with at least ``min_words`` words, ``percent`` percent
    are drawn: those with the highest scores, equal ones by ``doc_id``.  They
    are ranked from 1; the others have a null rank.  Features are runs of 1
    to ``longest`` words, repeats counted.  ``target`` needs a column ``text``.

    A null text has no words and weight 0.  Rows that repeat a ``doc_id``
    each count and may each be drawn.  Without target texts, documents of
    common words weigh less than those of rare ones.
    """
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            n_words, n, bucket = hashed_ngrams(piece.column("text"), longest, buckets)
            total, some = np.zeros(len(n), np.int64), np.flatnonzero(n)
            if len(some):
                total[some] = np.add.reduceat(gain.value[bucket], (np.cumsum(n) - n)[some])
            weight = total // np.maximum(n, 1)
            score = weight + np.array([_noise(i, seed) for i in piece.column("doc_id").to_pylist()], np.int64)
            columns = [piece.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_words, n, weight, score))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select("doc_id", "text")
    scored = rows.mapInArrow(weigh, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long, score long").checkpoint()
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    place = number_rows(scored, [eligible.desc(), F.col("score").desc(), F.col("doc_id")], 0, "place")
    return place.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
