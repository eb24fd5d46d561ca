"""Removing word passages that an earlier document already holds.

Windows of consecutive words are compared exactly across all documents.
Consecutive windows that share a minimiser, the smallest hash among their
short phrases, travel together as one packed string to the minimiser's
bucket.  Equal windows have equal minimisers, so they meet in one bucket,
where a sort finds them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.llm.text import encoded, pieces

#: Words of the phrases among which a window's minimiser is chosen.
PHRASE = 3
#: Text packed at once, and text in a bucket, in bytes, about.
PIECE_BYTES = 4 << 20
BUCKET_BYTES = 6 << 20
#: Documents, about, among which common phrases are looked for, and the share of them that makes a phrase common.
COMMON_SAMPLE = 2000
COMMON_SHARE = 0.005
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LATE = np.uint64(1 << 63)
_TO_SPACE = bytes(32 if c in b"\t\n\x0b\x0c\r" else c for c in range(256))


def _one_spaced(text: bytes) -> bytes:
    text = text.translate(_TO_SPACE)
    return b" ".join(text.split(b" ")) if b"  " not in text and text[:1] != b" " and text[-1:] != b" " else b" ".join(text.split())


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 ** 64."""
    low = np.cumprod(np.r_[np.uint64(1), np.full(4095, base)])
    high = np.cumprod(np.r_[np.uint64(1), np.full(n // 4096, low[-1:] * base)])
    return (high[:, None] * low[None, :]).ravel()[:n]


class _Lines:
    """Words of lines of text, their places, and hashes of word sequences."""

    def __init__(self, data: bytes):
        """``data``: lines parted by newlines, words in a line by one space; no line is empty."""
        self.data, n = data, len(data)
        raw = np.frombuffer(data, np.uint8)
        gaps = np.flatnonzero((raw == 32) | (raw == 10))
        self.start, self.end = np.r_[0, gaps + 1], np.r_[gaps, n]
        self.line = np.r_[0, np.cumsum(raw[gaps] == 10)]
        self.first = np.flatnonzero(np.r_[True, self.line[1:] != self.line[:-1]])
        self.sums = np.r_[np.uint64(0), np.cumsum(raw * _powers(_BASE, n), dtype=np.uint64)]
        #: Brings a sum to what it would be at the data's start, so that hashes don't depend on the place.
        self.shift = _powers(_INVERSE, n)[self.start]

    def hashes(self, size: int) -> np.ndarray:
        """Hash of each ``size`` consecutive words, by the first word's number; lines aren't looked at."""
        a, b = self.start[: max(0, len(self.start) - size + 1)], self.end[size - 1 :]
        h = (self.sums[b] - self.sums[a]) * self.shift[: len(a)]
        h = (h ^ (h >> np.uint64(32))) * _MIX
        return h ^ (h >> np.uint64(29))

    def whole(self, size: int) -> np.ndarray:
        """True where ``size`` consecutive words lie in one line."""
        return self.line[size - 1 :] == self.line[: max(0, len(self.line) - size + 1)]


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    done = 1
    while done < size:
        step = min(done, size - done)
        x, done = np.minimum(x[:-step], x[step:]), done + step
    return x


def _columns(*arrays: np.ndarray) -> bytes:
    """Numbers as bytes, equal places together, which compresses well."""
    return b"".join(x.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for x in arrays)


def _from_columns(data: bytes, n: int, count: int) -> list[np.ndarray]:
    cut = np.frombuffer(data, np.uint8, 8 * n * count).reshape(count, 8, n)
    return [np.ascontiguousarray(x.T).view("<i8").ravel() for x in cut]


def _ranges(doc: np.ndarray, at: np.ndarray, window: int) -> pa.Table:
    """Marked windows of documents as ranges of words, neighbours joined."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)][: len(doc)])
    last = (np.r_[new[1:], len(doc)] - 1)[: len(new)]
    return pa.table({"doc_id": doc[new], "from": at[new], "to": at[last] + window})


def _pack(piece: pa.RecordBatch, window: int, buckets: int, common: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """``bucket, n, packed`` rows: n > 0 strings for a bucket, or -n ranges already known to repeat.

    Within the piece only the earliest document's copy of a string travels.
    """
    ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    texts = encoded(piece.column("text"))
    texts = [(ids[i], t) for i in order if (t := _one_spaced(texts[i]))]
    if not texts:
        return
    ids = np.array([i for i, _ in texts], np.int64)
    lines = _Lines(b"\n".join(t for _, t in texts))
    whole = np.flatnonzero(lines.whole(window))
    if not len(whole):
        return
    phrases = lines.hashes(PHRASE)
    late = common[np.searchsorted(common, phrases).clip(max=len(common) - 1)] == phrases if len(common) else False
    least = _sliding_min(np.where(late, phrases | _LATE, phrases & ~_LATE), window - PHRASE + 1)[whole]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (whole[1:] != whole[:-1] + 1)])
    begin, last = whole[new], whole[np.r_[new[1:], len(whole)] - 1]
    doc, at = ids[lines.line[begin]], begin - lines.first[lines.line[begin]]
    data = lines.data
    strings = [data[a:b] for a, b in zip(lines.start[begin].tolist(), lines.end[last + window - 1].tolist())]
    earliest: dict[bytes, int] = {}
    known = np.fromiter((earliest.setdefault(s, d) for s, d in zip(strings, doc.tolist())), np.int64, len(strings)) != doc
    squeeze = zstandard.ZstdCompressor(level=3).compress
    if n := int(known.sum()):
        yield int(ids[0] % buckets), -n, squeeze(_columns(doc[known], at[known], (at + last - begin + window)[known]))
    bucket = ((least[new] * _MIX) >> np.uint64(20)) % np.uint64(buckets)
    travels = np.flatnonzero(~known)
    travels = travels[np.argsort(bucket[travels], kind="stable")]
    for part in np.split(travels, np.flatnonzero(np.diff(bucket[travels])) + 1):
        packed = _columns(np.diff(doc[part], prepend=0), at[part]) + b"\n".join([strings[i] for i in part])
        yield int(bucket[part[0]]), len(part), squeeze(packed)


def _repeats(bucket: pa.Table, window: int) -> pa.Table:
    """Ranges of words whose windows also start in an earlier document."""
    expand = zstandard.ZstdDecompressor().decompress
    out, docs, ats, texts = [], [], [], []
    for n, packed in zip(bucket.column("n").to_pylist(), bucket.column("packed").to_pylist()):
        data = expand(packed)
        if n < 0:
            out.append(pa.table(dict(zip(("doc_id", "from", "to"), _from_columns(data, -n, 3)))))
            continue
        steps, at = _from_columns(data, n, 2)
        docs.append(np.cumsum(steps))
        ats.append(at)
        texts.append(data[16 * n :])
    if texts:
        lines, doc, at = _Lines(b"\n".join(texts)), np.concatenate(docs), np.concatenate(ats)
        whole = np.flatnonzero(lines.whole(window))
        hashes = lines.hashes(window)[whole]
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        again = whole[order[np.r_[False, same] | np.r_[same, False]]]
        # Equal hashes only nominate; the windows' own words decide.
        data, codes = lines.data, {}
        code = np.fromiter(
            (codes.setdefault(data[a:b], len(codes)) for a, b in zip(lines.start[again].tolist(), lines.end[again + window - 1].tolist())),
            np.int64,
            len(again),
        )
        line = lines.line[again]
        owner = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(owner, code, doc[line])
        later = doc[line] > owner[code]
        out.append(_ranges(doc[line][later], (at[line] + again - lines.first[line])[later], window))
    return pa.concat_tables(out)


def common_phrases(docs: DataFrame, share: float = COMMON_SHARE, sample: int = COMMON_SAMPLE) -> np.ndarray:
    """Hashes of phrases that at least ``share`` of the documents hold, about.

    They are chosen as minimisers last, so that a phrase in very many
    documents doesn't draw their differing windows into one bucket.  This
    only spreads the work; a sample of documents is enough for it.  They are at
    most a document's phrases divided by ``share``, however many documents there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, max_bytes=PIECE_BYTES):
            for text in filter(None, map(_one_spaced, encoded(piece.column("text")))):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(_Lines(text).hashes(PHRASE)).view(np.int64))], ["phrase"])

    total = max(1, docs.count())
    some = docs.select("text").where(F.rand(7) < sample / total)
    least = max(3, share * min(sample, total))
    found = some.mapInArrow(run, "phrase long").groupBy("phrase").count().where(F.col("count") >= least).select("phrase")
    return np.sort(np.array([r[0] for r in found.collect()], np.int64).view(np.uint64))


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Take out every word covered by a ``window`` that also starts in an earlier document.

    Returns ``doc_id, n_words, n_removed, text`` for every row; ``text`` is
    the kept words joined by single spaces.  Earlier means a smaller
    ``doc_id``.  Windows are judged on the input as given, whole texts
    throughout.

    A null or empty text has no words.  A row without a ``doc_id`` keeps all
    its words and takes none from others.  Rows that repeat a ``doc_id`` are
    one document: none takes words from another, and what one loses all lose.
    """
    if window < PHRASE:
        raise ValueError(f"window must have {PHRASE} words at least")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = rows.where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    overlap = 1 + 2 * (window - 1) / (window - PHRASE + 2)  # text in the packed strings, times the input
    buckets = max(1, math.ceil(size * overlap / BUCKET_BYTES))
    common = common_phrases(known)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, max_bytes=PIECE_BYTES):
            packed = list(zip(*_pack(piece, window, buckets, common)))
            if packed:
                yield pa.RecordBatch.from_arrays([pa.array(packed[0], pa.int64()), pa.array(packed[1], pa.int64()), pa.array(packed[2], pa.binary())], ["bucket", "n", "packed"])

    ranges = known.mapInArrow(pack, "bucket long, n long, packed binary").groupBy("bucket").applyInArrow(lambda t: _repeats(t, window), "doc_id long, from long, to long")
    of_doc = ranges.groupBy("doc_id").agg(F.collect_list("from").alias("from"), F.collect_list("to").alias("to"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            n_words, n_removed, kept = [], [], []
            for text, begin, end in zip(encoded(piece.column("text")), piece.column("from").to_pylist(), piece.column("to").to_pylist()):
                words = text.split()
                n_words.append(len(words))
                if begin:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, np.minimum(begin, len(words)), 1)
                    np.add.at(depth, np.minimum(end, len(words)), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(n_words), pa.array(n_removed), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return rows.join(of_doc, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
