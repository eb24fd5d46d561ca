"""Log-probabilities of texts under a smoothed n-gram model of the corpus.

A word's probability after the word before it comes from the count of the pair,
smoothed by the word's own share of the corpus.  Counts of pairs are kept in a
Bloom filter of quantised counts: a pair seen 2**k times or more is entered with
the levels 1 to k + 1.  A reader asks for one level after another until one is
missing; the last one found tells the count's magnitude.

Different pairs grow with the corpus, and so does the filter.  It is cut into
parts of bounded size, and texts send their pairs to the parts that hold them.
Counts of single words are exact.  Those of the commonest words are sent to the
workers; all others are joined, and kept beside the pairs that end in them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.llm.text import encoded, pieces

#: Words at most whose exact counts are sent to every worker.
TABLE_WORDS = 1 << 18
#: Bits of the filter for each entry, and bits set for each, all in one block of 64.
BITS, HASHES = 16, 5
#: Training tokens for each part of the filter, and parts at least.
PART_TOKENS, PARTS = 4_000_000, 16
#: Added to every word's count.
ADDED = 0.1
#: Weight of a word's share of the corpus, in tokens, beside the pairs seen after a word.
PRIOR = 300.0
#: Stands after the last word of a text; no word holds it.
END = b"\n"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x632BE59BD9B4E0)
#: Marks codes of words outside the table.
_RARE = np.uint64(1 << 31)
_WORD = np.uint64(0xFFFFFFFF)


def _tokens(piece: pa.RecordBatch) -> tuple[list[bytes], np.ndarray]:
    """Words of all texts laid end to end, each text followed by the end mark, and each text's number of tokens."""
    texts = [[*t.translate(_LOWER).split(), END] for t in encoded(piece.column("text"))]
    return list(chain.from_iterable(texts)), np.fromiter(map(len, texts), np.int64, len(texts))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, the end mark included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = Counter(_tokens(piece)[0])
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The commonest words with their counts, and a code for every word."""

    def __init__(self, words: list[bytes], counts: list[int]):
        # Low numbers for frequent words make packed pairs small.
        order = np.argsort(-np.array(counts, np.int64), kind="stable")
        self.number = {words[j]: i for i, j in enumerate(order.tolist())}
        self.counts = np.array(counts, np.int64)[order]

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number in the table, -1 for words outside it, and its code: the number or a marked hash."""
        number = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        codes, rare = number.astype(np.uint64), np.flatnonzero(number < 0)
        codes[rare] = np.fromiter((zlib.crc32(words[i]) for i in rare.tolist()), np.uint64, len(rare)) >> np.uint64(1) | _RARE
        return number, codes


def common_words(counts: DataFrame, most: int) -> Vocabulary:
    """The words above the lowest count, in steps of a tenth, that ``most`` words or fewer reach."""
    step = F.floor(F.log2("n") * 8)
    sizes = sorted(((r["step"], r["words"]) for r in counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).collect()), reverse=True)
    least, held = None, 0
    for level, words in sizes:
        held += words
        if held > most:
            break
        least = level
    table = counts.where(step >= least if least is not None else F.lit(False)).toArrow()
    return Vocabulary(table.column("word").to_pylist(), table.column("n").to_pylist())


def pair_codes(codes: np.ndarray, sizes: np.ndarray, end_code: np.uint64) -> np.ndarray:
    """Each word beside the word before it; a text starts after an end mark."""
    before = np.r_[end_code, codes[:-1]]
    before[np.cumsum(sizes) - sizes] = end_code
    return before << np.uint64(32) | codes


def parts_of(pairs: np.ndarray, n_parts: int) -> np.ndarray:
    """The part that holds each pair; all pairs that end in the same rare word share one."""
    word = pairs & _WORD
    mixed = np.where(word & _RARE, word, pairs) * _MIX
    return ((mixed >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.uint16 if n_parts <= 1 << 16 else np.int64)


def packed(pairs: np.ndarray) -> bytes:
    """Pairs for a shuffle: all first bytes, then all second ones and so on, compressed."""
    return pa.compress(np.ascontiguousarray(pairs).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True) if len(pairs) else b""


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` pairs that :func:`packed` was given."""
    if not n:
        return np.zeros(0, np.uint64)
    plain = pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, n).T).view(np.uint64).ravel()


def summed(pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs in ascending order, each with the sum of its counts."""
    order = np.argsort(pairs)
    pairs = pairs[order]
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)])
    return pairs[starts], np.add.reduceat(n[order], starts) if len(starts) else n


class CountFilter:
    """Quantised counts of pairs in a Bloom filter."""

    def __init__(self, blocks: bytes):
        self.blocks = np.frombuffer(blocks, np.uint64)

    @staticmethod
    def places(pairs: np.ndarray, level: int, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """The block for each pair with a level, and the bits that stand for it there."""
        h = (pairs + np.uint64(level) * _STEP) * _MIX
        h = (h ^ (h >> np.uint64(32))) * _MIX
        bits = np.zeros(len(h), np.uint64)
        for i in range(HASHES):
            bits |= np.uint64(1) << (h >> np.uint64(6 * i) & np.uint64(63))
        h = (h ^ (h >> np.uint64(31))) * _MIX
        return (h >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32), bits

    @classmethod
    def holding(cls, pairs: np.ndarray, levels: np.ndarray) -> CountFilter:
        """A filter that holds the pairs with all their levels."""
        blocks = np.zeros(1 + int(levels.sum()) * BITS // 64, np.uint64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            np.bitwise_or.at(blocks, *cls.places(pairs[levels >= level], level, len(blocks)))
        return cls(blocks.tobytes())

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """The highest level that each pair has with all levels below it; 0 if it has none."""
        found, left, level = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), 0
        while len(left):
            level += 1
            at, bits = self.places(pairs[left], level, len(self.blocks))
            left = left[self.blocks[at] & bits == bits]
            found[left] = level
        return found


def magnitude(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for: 1, or about the mean of its range, where small counts prevail."""
    return np.where(level > 1, 1.25 * np.exp2(level - 1.0), level)


@dataclass
class Model:
    """A fitted model; only ``words`` is sent to every worker, and has a bounded size."""

    words: Vocabulary
    #: ``part`` and the contents of each :class:`Part`, and their number.
    parts: DataFrame
    n_parts: int
    #: Training tokens, and the sum of all smoothed counts of words.
    tokens: int
    smoothed_tokens: float


@dataclass
class Part:
    """Pairs in one part of the filter, and exact counts of the words outside the table that they end in."""

    pairs: CountFilter
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, bits: bytes = bytes(8), words: bytes = b"", counts: bytes = b"") -> Part:
        return cls(CountFilter(bits), np.frombuffer(words, np.uint64), np.frombuffer(counts, np.int64))

    def gains(self, pairs: np.ndarray, table: np.ndarray, smoothed_tokens: float) -> np.ndarray:
        """By how much, in log10, pairs seen in training make each word likelier than its share alone.

        ``table`` has the counts of the commonest words.
        """
        word, n, gains = pairs & _WORD, np.zeros(len(pairs), np.int64), np.zeros(len(pairs))
        rare = (word & _RARE) > 0
        n[~rare] = table[word[~rare].astype(np.int64)]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, word[rare]), len(self.words) - 1)
            n[rare] = np.where(self.words[at] == word[rare], self.counts[at], 0)
        # An unseen word is in no pair.
        known = np.flatnonzero(n)
        seen = magnitude(self.pairs.levels(pairs[known]))
        gains[known] = np.log10(1 + seen * smoothed_tokens / (PRIOR * (n[known] + ADDED)))
        return gains


def fit(docs: DataFrame, counts: DataFrame) -> Model:
    """Learn from all texts of ``docs``, whose :func:`word_counts` are ``counts``."""
    words = common_words(counts, TABLE_WORDS)
    tokens, known = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_parts = max(PARTS, -(-tokens // PART_TOKENS))
    sent, end_code = docs.sparkSession.sparkContext.broadcast(words), words.look_up([END])[1][0]

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found, sizes = _tokens(piece)
            pairs, n = np.unique(pair_codes(sent.value.look_up(found)[1], sizes, end_code), return_counts=True)
            part = parts_of(pairs, n_parts)
            order = np.argsort(part, kind="stable")
            ends = np.cumsum(np.bincount(part, minlength=n_parts))[:-1]
            columns = [packed(x) for x in np.split(pairs[order], ends)], [x.tobytes() for x in np.split(n[order].astype(np.uint32), ends)]
            yield pa.RecordBatch.from_arrays([pa.array(range(n_parts), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], ["part", "pairs", "n"])

    def build(table: pa.Table) -> pa.Table:
        counted = [np.frombuffer(x, np.uint32) for x in table.column("n").to_pylist()]
        pairs = [unpacked(x, len(n)) for x, n in zip(table.column("pairs").to_pylist(), counted)]
        pairs, n = summed(np.concatenate(pairs), np.concatenate(counted).astype(np.int64))
        rare = (pairs & _RARE) > 0
        held = CountFilter.holding(pairs, np.floor(np.log2(n)).astype(np.int64) + 1)
        contents = zip(("bits", "words", "counts"), (held.blocks, *summed(pairs[rare] & _WORD, n[rare])))
        return pa.table({"part": table.column("part")[:1], **{c: pa.array([x.tobytes()], pa.binary()) for c, x in contents}})

    pairs = docs.select("text").mapInArrow(count_pairs, "part long, pairs binary, n binary")
    parts = pairs.groupBy("part").applyInArrow(build, "part long, bits binary, words binary, counts binary").checkpoint()
    return Model(words, parts, n_parts, tokens, tokens + ADDED * (known + 1))


def text_gains(docs: DataFrame, model: Model) -> DataFrame:
    """``key, gain, n``: the sum of :meth:`Part.gains` over the texts with a key, and their tokens."""
    n_parts, smoothed_tokens = model.n_parts, model.smoothed_tokens
    sent, end_code = docs.sparkSession.sparkContext.broadcast(model.words), model.words.look_up([END])[1][0]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found, sizes = _tokens(piece)
            pairs = pair_codes(sent.value.look_up(found)[1], sizes, end_code)
            part, text = parts_of(pairs, n_parts), np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(part, kind="stable")
            keys, rows = piece.column("key").to_numpy(), []
            ends = np.cumsum(np.bincount(part, minlength=n_parts))[:-1]
            for here, asked in zip(np.split(text[order], ends), np.split(pairs[order], ends)):
                starts = np.flatnonzero(np.r_[True, here[1:] != here[:-1]][: len(here)])
                rows.append((keys[here[starts]].tobytes(), np.diff(np.r_[starts, len(here)]).astype(np.uint32).tobytes(), packed(asked)))
            columns = [pa.array(c, pa.binary()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([pa.array(range(n_parts), pa.int64()), *columns], ["part", "keys", "sizes", "pairs"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Part.of()
        for batch in batches:
            for i in range(batch.num_rows):
                row = [column[i].as_py() for column in batch.columns]
                if row[0] is not None:
                    held = Part.of(*row[:3])
                elif row[3]:
                    keys, sizes = np.frombuffer(row[3], np.int64), np.frombuffer(row[4], np.uint32)
                    gains = held.gains(unpacked(row[5], int(sizes.sum())), sent.value.counts, smoothed_tokens)
                    sums = np.add.reduceat(gains, np.cumsum(sizes, dtype=np.int64) - sizes)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums.astype(np.float32)), pa.array(sizes.astype(np.int32))], ["key", "gain", "n"])

    asked = docs.select("key", "text").mapInArrow(ask, "part long, keys binary, sizes binary, pairs binary")
    # Each task has one part of the filter, which comes before the pairs that ask for it.
    both = model.parts.unionByName(asked, allowMissingColumns=True).repartitionById(n_parts, F.col("part").cast("int")).sortWithinPartitions(F.col("bits").isNull())
    return both.drop("part").mapInArrow(answer, "key long, gain float, n int").groupBy("key").agg(F.sum("gain").alias("gain"), F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learn_from: Column | str = "true") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    The model learns from all texts that meet ``learn_from``, a condition on
    ``doc_id``.  Tokens are a text's words, A-Z in lower case, and one end
    mark; ``n_known`` of them occur in the ``train_tokens`` tokens learned
    from.  ``score`` is the model's log10 probability of the text;
    ``base_score`` that by smoothed counts of single words.

    A null text is an empty one: its only token is the end mark.  Repeated
    rows are learned from and scored each.  With nothing to learn from, all
    words are equally unknown and scores are finite.
    """
    # Equal rows share a key; what is summed by key is dealt out among them.
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    learned = rows.where(learn_from)
    counts = word_counts(learned).checkpoint()
    model = fit(learned, counts)
    sent = docs.sparkSession.sparkContext.broadcast(model.words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.r_[sent.value.counts, 0]
        known_logs, context_logs = np.log10(n + ADDED), np.log10(n / PRIOR + 1)
        for piece in pieces(batches):
            tokens, sizes = _tokens(piece)
            starts = np.cumsum(sizes) - sizes
            number = np.fromiter(map(sent.value.number.get, tokens, repeat(-1)), np.int64, len(tokens))
            rare = np.flatnonzero(number < 0)
            bounds = np.searchsorted(rare, np.r_[starts, len(tokens)]).astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(bounds), pa.array([tokens[i] for i in rare.tolist()], pa.binary()))
            sums = [pa.array(np.add.reduceat(logs[number], starts)) for logs in (known_logs, context_logs)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("key"), pa.array(sizes), pa.array(sizes - np.diff(bounds)), *sums, others],
                ["doc_id", "key", "n_tokens", "n_common", "by_word", "as_context", "others"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, key long, n_tokens long, n_common long, by_word double, as_context double, others array<binary>"
    # Written out with its row numbers, so that they stay the same when a task is repeated.
    scored = rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Words outside the table were taken as unseen; those that were seen are put right.
    more = F.log10(F.col("n") + ADDED) - F.log10(F.lit(ADDED))
    found = scored.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row")
    found = found.agg(F.sum(more).alias("more"), F.sum(F.log10(F.col("n") / PRIOR + 1)).alias("more_context"), F.count(F.lit(1)).alias("n_found"))
    by_word = F.col("by_word") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(model.smoothed_tokens))
    # A text's words, with its end, are also the words that come before them.
    as_context = F.col("as_context") + F.coalesce("more_context", F.lit(0.0))
    gain = F.col("gain") * F.col("n_tokens") / F.col("n")
    return scored.drop("others").join(found, "row", "left").join(text_gains(rows, model), "key").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        by_word.alias("base_score"),
        (by_word - as_context + gain).alias("score"),
    )
