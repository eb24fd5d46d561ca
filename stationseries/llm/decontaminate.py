"""Finding benchmark items inside training documents.

The test items form an inverted index with BM25 weights.  Every passage of
every document is a query against it.  An item can only reach the threshold
if the passage holds enough of its rarest words, which dismisses most passages
at once; the others go through block-max WAND, which returns every item above
the threshold.  An item counts as leaked only if the document also repeats its
question and its answer nearly word for word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.llm.text import encoded, pieces

#: Words in half a passage; passages overlap by half, so that an entry of the index lies whole in one.
HALF = 64
#: Items in one broadcast index.  A larger benchmark is searched in several passes.
ITEMS_A_PASS = 1 << 16
#: Share of an entry's weight that a passage must hold in the entry's rarest words, at least, to be looked at closer.
RAREST = 0.1
#: Matches of rarest words that are summed at once.
MATCHES = 1 << 21
#: Entries whose highest weights are kept together.
BLOCK = 4
K1, B = 1.2, 0.75
SHINGLE = 5
#: Words by which inserted or missing ones may shift a short answer from its place after the question.
SLACK = 2
#: Lower case for A-Z, and a space for every ASCII symbol.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: UTF-8 of Latin-1 symbols and of general and CJK punctuation.
_WIDE_MARKS = re.compile(rb"\xc2[\x80-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf]|\xe2\x80[\x80-\xbf]|\xe3\x80[\x80-\x84\x88-\x9f]")


def folded_words(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z), split at white space and symbols."""
    return (text if text.isascii() else _WIDE_MARKS.sub(b" ", text)).translate(_FOLD).split()


def answer_start(text: bytes) -> int:
    """Number of words before the item's last sentence; 0 if it has only one."""
    body = text.rstrip(b" .?!\n\t\r")
    cut = max(body.rfind(mark) for mark in (b". ", b"? ", b"! ", b".\n", b"?\n", b"!\n"))
    return len(folded_words(body[: cut + 1])) if cut >= 0 else 0


def _by_term(term: np.ndarray, entry: np.ndarray, weight: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each term's postings start, and the entries and weights of all terms one after another."""
    order = np.argsort(term, kind="stable")
    return np.r_[0, np.cumsum(np.bincount(term, minlength=n_terms))], entry[order], weight[order]


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each range, ``size`` of them."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _parts(words: list[bytes]) -> list[list[bytes]]:
    """An item's entries: itself or, if it is longer than half a passage, its parts."""
    return [words[k : k + HALF] for k in range(0, len(words), HALF)]


class Index:
    """BM25 postings of test items; an item's weights sum to 1.

    If ``items`` are only some of a benchmark's, ``rarity`` gives the number
    of entries of the whole benchmark, their mean length, and in how many
    of them each word occurs.  ``threshold`` is the lowest that passages will
    be searched with.
    """

    def __init__(self, items: list[tuple[int, bytes]], rarity: tuple[int, float, Mapping[bytes, int]] | None = None, threshold: float = 0.6):
        known: dict[bytes, bytes] = {}
        self.items = [(i, [known.setdefault(w, w) for w in words], answer_start(text)) for i, text in items if (words := folded_words(text))]
        entries = [(n, part) for n, (_, words, _) in enumerate(self.items) for part in _parts(words)]
        self.item_of = [n for n, _ in entries]
        counted = [Counter(words) for _, words in entries]
        seen_in = Counter(chain.from_iterable(counted))
        count, mean = len(entries), sum(len(words) for _, words in entries) / max(1, len(entries))
        self.vocabulary = {w: i for i, w in enumerate(seen_in)}
        if rarity:
            count, mean, seen_in = rarity
        held = np.fromiter((seen_in[w] for w in self.vocabulary), np.float64, len(self.vocabulary))
        term = np.fromiter((self.vocabulary[w] for words in counted for w in words), np.int32)
        times = np.fromiter(chain.from_iterable(words.values() for words in counted), np.float64)
        entry = np.repeat(np.arange(len(entries), dtype=np.int32), list(map(len, counted)))
        norm = K1 * (1 - B + B * np.array([len(words) for _, words in entries]) / mean) if entries else np.zeros(0)
        weight = np.log(1 + (count - held[term] + 0.5) / (held[term] + 0.5)) * times * (K1 + 1) / (times + norm[entry])
        weight /= np.bincount(entry, weights=weight, minlength=len(entries))[entry]

        order = np.lexsort((held[term], entry))
        before = np.cumsum(weight[order]) - weight[order]
        # The weights of each entry sum to 1; all words but the rarest together stay below the threshold.
        rarest = before - entry[order] < 1 - threshold + RAREST
        chosen = np.sort(order[rarest])
        #: Weight of each entry outside its rarest words.
        self.other = 1 - np.bincount(entry[chosen], weights=weight[chosen], minlength=len(entries))
        self.rarest = _by_term(term[chosen], entry[chosen], weight[chosen], len(self.vocabulary))
        #: Words of each entry with their weights, one entry after another.
        self.words_at, self.word, self.weight = np.r_[0, np.cumsum(np.bincount(entry, minlength=len(entries)))], term, weight
        self.all = _by_term(term, entry, weight, len(self.vocabulary))

    def postings(self, term: int, blocks: np.ndarray | None = None) -> list[tuple[int, float]]:
        """Entries that hold a word, in order, with its weight in each; of all blocks or some."""
        at, entry, weight = self.all
        entry, weight = entry[at[term] : at[term + 1]], weight[at[term] : at[term + 1]]
        if blocks is not None:
            start, end = np.searchsorted(entry, [blocks * BLOCK, (blocks + 1) * BLOCK])
            inside = _spread(start, end - start)
            entry, weight = entry[inside], weight[inside]
        return list(zip(entry.tolist(), weight.tolist()))

    def promising(self, keys: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Passages, and for each a block of entries of which one may be above the threshold.

        ``keys`` are sorted and distinct: a passage's number times the size
        of the vocabulary, plus a word.  Entries are found by their rarest
        words; of those that could still reach the threshold with all their
        other words, these are looked up too.
        """
        at, entry, weight = self.rarest
        n_terms, n_entries = len(self.vocabulary), len(self.other)
        passage, term = keys // max(1, n_terms), keys % max(1, n_terms)
        if not len(keys):
            return passage, passage
        sizes = (at[1:] - at[:-1])[term]
        starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        group = np.cumsum(np.add.reduceat(sizes, starts)) // MATCHES
        cuts = [*starts[np.r_[True, group[1:] != group[:-1]]].tolist(), len(passage)]
        found = [np.zeros(0, np.int64)]
        for i, j in pairwise(cuts):
            match = _spread(at[term[i:j]], sizes[i:j])
            pair = np.repeat(passage[i:j], sizes[i:j]) * n_entries + entry[match]
            order = np.argsort(pair, kind="stable")
            pair = pair[order]
            first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][: len(pair)])
            if not len(first):
                continue
            able = pair[first][np.add.reduceat(weight[match][order], first) + self.other[pair[first] % n_entries] >= threshold - 1e-6]
            for part in np.array_split(able, len(able) * HALF // MATCHES + 1):
                own = part % n_entries
                n = (self.words_at[1:] - self.words_at[:-1])[own]
                word = _spread(self.words_at[own], n)
                wanted = np.repeat(part // n_entries, n) * n_terms + self.word[word]
                held = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
                score = np.bincount(np.repeat(np.arange(len(part)), n), weights=self.weight[word] * held, minlength=len(part))
                found.append(part[score >= threshold - 1e-6])
        able = np.concatenate(found)
        n_blocks = n_entries // BLOCK + 1
        return np.divmod(np.unique(able // n_entries * n_blocks + able % n_entries // BLOCK), n_blocks)

    def above(self, terms: list[int], threshold: float, blocks: np.ndarray | None = None) -> list[tuple[int, float]]:
        """Entries, of some blocks or all, whose weights for the distinct ``terms`` reach the threshold, by block-max WAND."""
        end = len(self.item_of)
        postings = {t: p for t in terms if (p := self.postings(t, blocks))}
        highest = {t: max(w for _, w in p) for t, p in postings.items()}
        bounds: dict[int, dict[int, float]] = {t: {} for t in postings}
        for t, p in postings.items():
            for e, w in p:
                bounds[t][e // BLOCK] = max(w, bounds[t].get(e // BLOCK, 0.0))
        lists = [[p[0][0], 0, t] for t, p in postings.items()]
        found = []
        while True:
            lists.sort()
            bound, pivot = 0.0, None
            for k, (entry, _, t) in enumerate(lists):
                if entry == end:
                    break
                bound += highest[t]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                return found
            entry = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == entry:
                pivot += 1
            here = lists[: pivot + 1]
            if sum(bounds[t].get(entry // BLOCK, 0.0) for _, _, t in here) < threshold - 1e-6:
                # Nothing up to the block's end, or to the next list's entry, can reach the threshold.
                target = (entry // BLOCK + 1) * BLOCK
                if pivot + 1 < len(lists):
                    target = min(target, lists[pivot + 1][0])
            else:
                target = entry + 1
            score = 0.0
            for item in here:
                p, at = postings[item[2]], item[1]
                at = bisect_left(p, (entry,), at)
                if target == entry + 1 and at < len(p) and p[at][0] == entry:
                    score += p[at][1]
                at = bisect_left(p, (target,), at)
                item[0], item[1] = (p[at][0] if at < len(p) else end), at
            if score >= threshold:
                found.append((entry, score))

    def overlaps(self, item: int, words: list[bytes]) -> tuple[float, float]:
        """Shares of the question and of the answer that ``words`` repeat, by word shingles.

        A shingle belongs to the part in which it ends.  An item of one
        sentence is all question; its answer share is then the same.  A
        change at the question's end doesn't count against the answer:
        shingles wholly inside the answer are enough, and an answer shorter
        than a shingle is compared word by word where the question puts it.
        """
        _, own, answer = self.items[item]
        size = min(SHINGLE, len(own))
        own_at = defaultdict(list)
        for k, shingle in enumerate(zip(*(own[i:] for i in range(size)))):
            own_at[shingle].append(k)
        hits, starts = [False] * (len(own) - size + 1), set()
        for at, shingle in enumerate(zip(*(words[i:] for i in range(size)))):
            for k in own_at.get(shingle, ()):
                hits[k] = True
                starts.add(at - k)
        cut = max(0, answer - size + 1)
        share = lambda x: sum(x) / len(x)
        answered = share(hits[cut:] or hits)
        if inside := hits[answer:]:
            answered = max(answered, share(inside))
        elif short := own[answer:]:
            places = {max(0, start + answer + shift) for start in starts for shift in range(-SLACK, SLACK + 1)}
            answered = max((sum(map(bytes.__eq__, short, words[p : p + len(short)])) / len(short) for p in places), default=0.0)
        return share(hits[:cut] or hits), answered


def _search(index: Index, words: list[list[bytes]], threshold: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """``document number, item number, score, question overlap, answer overlap`` of each leak."""
    none = len(index.vocabulary)
    terms = np.fromiter((t for ws in words for t in map(index.vocabulary.get, ws, repeat(none))), np.int32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    halves = -(-sizes // HALF)
    doc = np.repeat(np.arange(len(words)), halves)
    if not len(doc):
        return
    inside = (np.arange(len(doc)) - np.repeat(np.cumsum(halves) - halves, halves)) * HALF
    start = np.repeat(np.cumsum(sizes) - sizes, halves) + inside
    goes_on = np.r_[doc[1:] == doc[:-1], False]
    # A passage is a half and the next of the same document; a last half is a passage only if it is alone.
    is_passage = goes_on | (inside == 0)
    at = np.flatnonzero(terms < none)
    half = np.searchsorted(start, at, side="right") - 1
    second = half[goes_on[half - 1] & (half > 0)], at[goes_on[half - 1] & (half > 0)]
    first = half[is_passage[half]], at[is_passage[half]]
    keys = np.r_[first[0] * none + terms[first[1]], (second[0] - 1) * none + terms[second[1]]]
    keys.sort()
    keys = keys[np.r_[True, keys[1:] != keys[:-1]][: len(keys)]]
    passage = keys // max(1, none)
    best: dict[tuple[int, int], float] = defaultdict(float)
    shares: dict[tuple[int, int], tuple[float, float]] = {}
    able, blocks = index.promising(keys, threshold)
    for k in np.unique(able).tolist():
        first, last = np.searchsorted(passage, [k, k + 1])
        for entry, score in index.above((keys[first:last] % none).tolist(), threshold, blocks[able == k]):
            key = (int(doc[k]), index.item_of[entry])
            _, own, _ = index.items[key[1]]
            around = words[key[0]][max(0, inside[k] - len(own)) : inside[k] + 2 * HALF + len(own)]
            question, answer = index.overlaps(key[1], around)
            if min(question, answer) >= overlap and score > best[key]:
                best[key], shares[key] = score, (question, answer)
    for (d, item), score in best.items():
        yield d, item, score, *shares[d, item]


def _entry_counts(items: DataFrame) -> DataFrame:
    """``part, word, entries, words``: how many entries of each part hold a word.

    The row without a word counts all entries of the part and their words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            entries, words = Counter(), Counter()
            for number, text in zip(piece.column("part").to_pylist(), encoded(piece.column("text"))):
                for entry in _parts(folded_words(text)):
                    entries.update((number, w) for w in {None, *entry})
                    words[number, None] += len(entry)
            rows = [(*key, n, words[key]) for key, n in entries.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("part", pa.int64()), ("word", pa.binary()), ("entries", pa.int64()), ("words", pa.int64())])
    counted = items.select("part", "text").mapInArrow(run, "part long, word binary, entries long, words long")
    return counted.groupBy("part", "word").agg(F.sum("entries").alias("entries"), F.sum("words").alias("words"))


def leaked_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` of every leak.

    ``threshold`` is the BM25 score as a share of what the whole item would
    score against itself; ``overlap`` is the least share of the question's
    and of the answer's five-word shingles that the document must repeat; of
    an answer of fewer words, the share of its words.  The answer is an
    item's last sentence.

    An index is built and broadcast for about ``ITEMS_A_PASS`` items at a
    time; the rarity of words is that in all items.  Items and documents without words, and null texts, never match.
    Repeated documents or items give repeated matches.  Without items the
    result is empty.
    """
    spark = docs.sparkSession
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, score double, question_overlap double, answer_overlap double"
    known = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = max(1, math.ceil(known.count() / ITEMS_A_PASS))
    known = known.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    if passes > 1:
        counts = _entry_counts(known).checkpoint()
        overall = counts.groupBy("word").agg(F.sum("entries").alias("entries"), F.sum("words").alias("words")).checkpoint()
        total = overall.where("word is null").first()

    def rarity(number: int) -> tuple[int, float, dict[bytes, int]] | None:
        if passes == 1 or total is None:
            return None
        seen_in = overall.join(counts.where(F.col("part") == number).select("word"), "word").select("word", "entries").toArrow()
        return total["entries"], total["words"] / total["entries"], dict(zip(*(c.to_pylist() for c in seen_in.columns)))

    def one_pass(number: int) -> DataFrame:
        part = known.where(F.col("part") == number)
        index = Index([(r["item_id"], r["text"].encode()) for r in part.orderBy("item_id", "text").collect()], rarity(number), threshold)
        sent = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = sent.value
            for piece in pieces(batches, max_bytes=2 << 20):
                if index.items and (found := list(_search(index, [folded_words(t) for t in encoded(piece.column("text"))], threshold, overlap))):
                    doc, item, *figures = zip(*found)
                    columns = [piece.column("doc_id").take(pa.array(doc)), pa.array([index.items[i][0] for i in item], pa.int64()), *map(pa.array, figures)]
                    yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, map(one_pass, range(passes)))


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """The documents that hold no item, with all their columns.

    A row without a ``doc_id`` stays.
    """
    return docs.join(leaked_items(docs, items, threshold, overlap).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
