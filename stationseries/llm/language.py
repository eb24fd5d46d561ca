"""Languages of texts, mixed-language texts included.

Each word is scored in every language by its character n-grams; the word's
script rules out languages that aren't written in it.  The Viterbi algorithm
then labels the words of a text so that changing language costs a penalty,
which gives spans of one language each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.llm.text import encoded, pieces

#: Bytes in an n-gram, and bits of its hash.
GRAM, BITS = 4, 16
#: Training documents of one language at most, about.
MAX_SAMPLE = 800
#: What a change of language costs, and a language in a script that it doesn't use, in units of log-likelihood.
SWITCH, WRONG_SCRIPT = 12.0, 30.0
#: A language is written in a script if so large a share of its letters is.
SCRIPT_SHARE = 0.02
UNKNOWN = "und"
PIECE_BYTES = 8 << 20
#: Languages from which on texts are worked on in smaller pieces, as a word has a score in each.
MANY_LANGUAGES = 16
_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if c in b"\t\n\x0b\x0c\r" else c for c in range(256))
_ASCII_LETTERS = bytes([*range(65, 91), *range(97, 123)])

#: First UTF-8 bytes of letters by script.
SCRIPTS = {
    "Latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "Greek": [0xCE, 0xCF],
    "Cyrillic": range(0xD0, 0xD4),
    "Armenian": [0xD5],
    "Hebrew": [0xD6, 0xD7],
    "Arabic": range(0xD8, 0xDC),
    "South and Southeast Asian": [0xE0],
    "Georgian, Ethiopic, Khmer": [0xE1],
    "Kana": [0xE3],
    "Han": range(0xE4, 0xEA),
    "Hangul": range(0xEA, 0xEE),
}
#: Script number of a first byte; 0 for none.
_SCRIPT_OF = np.zeros(256, np.int64)
for _number, _first in enumerate(SCRIPTS.values(), 1):
    _SCRIPT_OF[list(_first)] = _number


def has_letter(text: bytes) -> bool:
    """True if any character is a letter in any script."""
    return len(text.translate(None, _ASCII_LETTERS)) < len(text) or any(map(str.isalpha, text.decode()))


class _Words:
    """The words of several texts: bounds, text numbers, scripts and hashed n-grams."""

    def __init__(self, texts: list[bytes]):
        data = b" " + b" ".join(t.translate(_LOWER) for t in texts) + b" " * GRAM
        raw = np.frombuffer(data, np.uint8)
        letter = np.r_[False, raw[1:] != 32]
        edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        self.start, self.end = edge[::2], edge[1::2]
        text_start = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.text = np.searchsorted(text_start, self.start, side="right") - 1
        self.sizes = np.bincount(self.text, minlength=len(texts))
        self.scripts = _SCRIPT_OF[raw]
        code = np.zeros(len(raw) - GRAM + 1, np.uint32)
        for k in range(GRAM):
            code = (code << np.uint32(8)) | raw[k : len(raw) - GRAM + 1 + k]
        #: The n-gram that starts one byte before each place: a word's first holds the space before it.
        self.grams = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int32)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values``, one for each n-gram, by word."""
        if not len(self.start):
            return np.zeros(0, values.dtype)
        return np.add.reduceat(values, np.stack([self.start - 1, self.end - 1], axis=1).ravel())[::2]

    def script(self) -> np.ndarray:
        """Script of each word's first letter; 0 for a word without letters."""
        places = np.flatnonzero(self.scripts)
        if not len(places) or not len(self.start):
            return np.zeros(len(self.start), np.int64)
        first = places[np.searchsorted(places, self.start).clip(max=len(places) - 1)]
        return np.where((first >= self.start) & (first < self.end), self.scripts[first], 0)


class Model:
    def __init__(self, names: list[str], grams: list[tuple[np.ndarray, np.ndarray]], scripts: np.ndarray):
        """``grams``: the n-grams that occur in each language, and their counts; ``scripts``: counts by language (rows) and script."""
        self.names, self.grams = names, grams
        used = scripts[:, 1:] >= SCRIPT_SHARE * scripts[:, 1:].sum(axis=1, keepdims=True)
        # A script that no language uses tells nothing, nor does a word without letters.
        self.cost = np.c_[np.zeros(len(names)), np.where(used | ~used.any(axis=0), 0, WRONG_SCRIPT)].astype(np.float32)

    def table(self, language: int) -> np.ndarray:
        """Log-likelihood of every n-gram in a language."""
        places, counts = self.grams[language]
        total = counts.sum() + 0.5 * (1 << BITS)
        table = np.full(1 << BITS, np.log(0.5 / total), np.float32)
        table[places] = np.log((counts + 0.5) / total)
        return table

    def label(self, words: _Words) -> np.ndarray:
        """Language number of every word.

        Only languages that use one of a text's scripts are tried on it, so
        texts with the same scripts are labelled together.
        """
        script = words.script()
        seen = np.zeros(len(words.sizes), np.int64)
        np.bitwise_or.at(seen, words.text, np.where(script > 0, 1 << script, 0))
        groups = []
        for scripts in np.unique(seen):
            used = [s for s in range(1, len(SCRIPTS) + 1) if scripts >> s & 1]
            tried = np.flatnonzero((self.cost[:, used] == 0).any(axis=1)) if used else np.zeros(1, np.int64)
            inside = np.flatnonzero(seen[words.text] == scripts)
            groups.append((tried, inside, words.sizes[seen == scripts], np.zeros((len(inside), len(tried)), np.float32)))
        for language, cost in enumerate(self.cost):
            columns = [(own, k, inside) for tried, inside, _, own in groups if (k := np.searchsorted(tried, language)) < len(tried) and tried[k] == language]
            if columns:
                score = np.where(script > 0, words.sums(self.table(language)[words.grams]) - cost[script], 0)
                for own, k, inside in columns:
                    own[:, k] = score[inside]
        labels = np.zeros(len(script), np.int64)
        for tried, inside, sizes, own in groups:
            labels[inside] = tried[viterbi(own, sizes)]
        return labels


def viterbi(own: np.ndarray, sizes: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Best labels of several sequences, laid end to end, when each change costs ``switch``.

    All sequences advance together, the longest first, so that a step is a
    few array operations whatever their number.
    """
    order = np.argsort(-sizes, kind="stable")
    begin = (np.cumsum(sizes) - sizes)[order]
    longest = int(sizes.max(initial=0))
    # How many sequences have more than t words.
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), side="right")
    kind = np.min_scalar_type(own.shape[1])
    came = np.empty(own.shape, kind)
    stay = np.arange(own.shape[1], dtype=kind)
    total = np.zeros((len(sizes), own.shape[1]), np.float32)
    for t in range(longest):
        k = active[t]
        now, at = total[:k], begin[:k] + t
        top = now.argmax(axis=1)
        jump = now[np.arange(k), top][:, None] - switch
        came[at] = np.where(now >= jump, stay, top[:, None])
        np.maximum(now, jump, out=now)
        now += own[at]
        now -= now.max(axis=1, keepdims=True)
    labels = np.zeros(len(own), kind)
    state = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        k = active[t]
        at = begin[:k] + t
        labels[at] = state[:k]
        state[:k] = came[at, state[:k]]
    return labels


def fit(docs: DataFrame, learn_from: Column | str = "true", max_sample: int = MAX_SAMPLE) -> Model:
    """Learn from ``text`` and ``lang`` of about ``max_sample`` documents of each language.

    Documents are taken by a hash of their id.  The counts are summed on the
    cluster; those of n-grams that occur, ``2 ** BITS`` a language at most,
    reach the driver.
    """
    known = docs.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null").where(learn_from)
    sizes = known.groupBy("lang").count().collect()
    names = sorted(r["lang"] for r in sizes)
    number = {name: i for i, name in enumerate(names)}
    shares = docs.sparkSession.createDataFrame([(r["lang"], number[r["lang"]], max_sample / r["count"]) for r in sizes], "lang string, number long, share double")
    chosen = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("text", "number")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, max_bytes=PIECE_BYTES):
            texts, langs = encoded(piece.column("text")), piece.column("number").to_numpy()
            for lang in np.unique(langs):
                words = _Words([texts[i] for i in np.flatnonzero(langs == lang)])
                inside = np.flatnonzero(words.scripts[1 : len(words.grams) + 1])
                sums = np.r_[np.bincount(words.grams[inside], minlength=1 << BITS), np.bincount(words.scripts, minlength=len(SCRIPTS) + 1)]
                place = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), lang)), pa.array(place), pa.array(sums[place])], ["lang", "place", "n"])

    found = chosen.mapInArrow(count, "lang long, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    lang, place, n = (found.column(c).to_numpy() for c in ("lang", "place", "n"))
    is_gram = place < 1 << BITS
    scripts = np.zeros((len(names), len(SCRIPTS) + 1))
    scripts[lang[~is_gram], place[~is_gram] - (1 << BITS)] = n[~is_gram]
    order = np.flatnonzero(is_gram)[np.argsort(lang[is_gram], kind="stable")]
    ends = np.searchsorted(lang[order], np.arange(1, len(names)))
    return Model(names, list(zip(np.split(place[order], ends), np.split(n[order], ends))) if names else [], scripts)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang, score, spans`` of every row.

    ``spans`` lists ``from, to, lang``: ranges of word numbers in one
    language, over the whole text.  ``lang`` is the language with the most
    bytes of words, the alphabetically first of equals, and ``score`` its
    share.  A text that is null or has no letter gets ``und``, score 0 and
    no spans; so does every text if the model knows no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("from", pa.int64()), ("to", pa.int64()), ("lang", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = pa.array([*model.names, UNKNOWN])
        for piece in pieces(batches, max_bytes=PIECE_BYTES * MANY_LANGUAGES // max(MANY_LANGUAGES, len(model.names))):
            texts = [t if model.names and has_letter(t) else b"" for t in encoded(piece.column("text"))]
            words = _Words(texts)
            count = len(model.names)
            labels = model.label(words) if len(words.start) else np.zeros(0, np.int64)
            length = np.bincount(words.text * max(1, count) + labels, weights=words.end - words.start, minlength=len(texts) * max(1, count)).reshape(len(texts), -1)
            total = length.sum(axis=1)
            best = np.where(total > 0, length.argmax(axis=1), count)
            score = length.max(axis=1) / np.maximum(1, total)
            new = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (words.text[1:] != words.text[:-1])][: len(labels)])
            first = np.cumsum(words.sizes) - words.sizes
            begin = new - first[words.text[new]]
            end = np.r_[new[1:], len(labels)][: len(new)] - first[words.text[new]]
            spans = pa.StructArray.from_arrays([pa.array(begin, pa.int64()), pa.array(end, pa.int64()), names.take(pa.array(labels[new], pa.int64()))], fields=list(span))
            offsets = np.r_[0, np.cumsum(np.bincount(words.text[new], minlength=len(texts)))]
            columns = [piece.column("doc_id"), names.take(pa.array(best, pa.int64())), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "score", "spans"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang string, score double, spans array<struct<`from`:long,`to`:long,lang:string>>")
