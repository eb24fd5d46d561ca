"""Texts rearranged for learning to fill in a missing middle.

Two cuts part a text into prefix, middle and suffix, which are written with a
mark before each and the middle last.  A model trained on such texts learns to
write what belongs between two given parts.

Cuts are drawn in words or characters and made in UTF-8 bytes.  Between the
two units lies a sparse index: only characters of several bytes are recorded,
with the bytes that they have beyond the first.  Everywhere else a character
is a byte, and its place follows by subtraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseries.llm.text import pieces

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARKS = "<[PSM]>"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes beyond the first of a character, by its first byte; 0 for bytes that start no long character.
_EXCESS = np.zeros(256, np.int64)
_EXCESS[0xC0:0xE0], _EXCESS[0xE0:0xF0], _EXCESS[0xF0:] = 1, 2, 3


class WideCharacters:
    """Where a UTF-8 text's characters of several bytes are, and how many bytes they add."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        self.excess = np.r_[0, np.cumsum(_EXCESS[data[self.at]])]
        #: The same places counted in characters.
        self.characters_at = self.at - self.excess[:-1]

    def to_characters(self, byte: np.ndarray) -> np.ndarray:
        """Characters before each byte place that starts a character or ends the text."""
        return byte - self.excess[np.searchsorted(self.at, byte)]

    def to_bytes(self, character: np.ndarray) -> np.ndarray:
        """Bytes before each character."""
        return character + self.excess[np.searchsorted(self.characters_at, character)]


class Cuttable:
    """Texts laid end to end, which can be cut after any number of units.

    With ``unit="word"`` a unit is a word with the white space before it;
    white space at a text's end is one more.  With ``unit="character"`` it is
    a code point.
    """

    def __init__(self, texts: pa.Array, unit: str):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        self.start, self.end = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
        self.wide = WideCharacters(self.data)
        self.by_word = unit == "word"
        if self.by_word:
            space = _SPACE[self.data]
            stops = np.r_[space[1:], True][: len(space)]
            filled = self.end[self.end > self.start]
            stops[filled - 1] = True
            #: Byte places after the words of all texts.
            self.word_ends = np.flatnonzero(stops & ~space) + 1
            self.first = np.searchsorted(self.word_ends, self.start, side="right")
            self.words = np.searchsorted(self.word_ends, self.end, side="right") - self.first
            trailing = np.zeros(len(texts), bool)
            trailing[self.end > self.start] = space[filled - 1]
            self.units = self.words + trailing
        else:
            self.units = self.wide.to_characters(self.end) - self.wide.to_characters(self.start)

    def after(self, units: np.ndarray) -> np.ndarray:
        """The byte place after so many units of each text."""
        if not self.by_word:
            return self.wide.to_bytes(self.wide.to_characters(self.start) + units)
        inside = (units > 0) & (units <= self.words)
        place = np.where(units > 0, self.end, self.start)
        place[inside] = self.word_ends[(self.first + units - 1)[inside]]
        return place


def _draws(ids: list, seed: int) -> np.ndarray:
    """Four 32-bit draws for each document, from a hash of the seed and its id."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42, unit: str = "word") -> DataFrame:
    """``doc_id, text, form, n_units, prefix_chars, middle_chars`` of every row.

    ``percent`` of the texts are rearranged, and of these
    ``suffix_first_percent`` start with the suffix (form ``spm``), the others
    with the prefix (``psm``).  The other texts stay as they are (``plain``;
    their lengths of parts are null), as do empty texts and those that
    already hold a mark.  Choices and cuts depend on ``seed`` and ``doc_id``
    only, so repeated ids are treated alike.  A null text counts as empty; a
    null ``doc_id`` draws like an id written as nothing.  Parts may be empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = pc.fill_null(piece.column("text"), "")
            cut, draw = Cuttable(texts, unit), _draws(piece.column("doc_id").to_pylist(), seed)
            lower, upper = np.sort(draw[:, :2] % (cut.units + 1)[:, None], axis=1).T
            a, b = cut.after(lower), cut.after(upper)
            marked = pc.match_substring_regex(texts, _MARKS).to_numpy(zero_copy_only=False)
            plain = (cut.end == cut.start) | marked | (draw[:, 2] % 100 >= percent)
            form = np.where(plain, "plain", np.where(draw[:, 3] % 100 < suffix_first_percent, "spm", "psm"))
            data, out = memoryview(cut.data), []
            for kind, start, i, j, end in zip(form.tolist(), cut.start.tolist(), a.tolist(), b.tolist(), cut.end.tolist()):
                if kind == "plain":
                    out.append(bytes(data[start:end]))
                elif kind == "psm":
                    out.append(b"".join((PREFIX, data[start:i], SUFFIX, data[j:end], MIDDLE, data[i:j])))
                else:
                    out.append(b"".join((SUFFIX, data[j:end], PREFIX, data[start:i], MIDDLE, data[i:j])))
            count = cut.wide.to_characters
            lengths = [pa.array(x, pa.int64(), mask=plain) for x in (count(a) - count(cut.start), count(b) - count(a))]
            columns = [piece.column("doc_id"), pa.array(out, pa.binary()).cast(pa.string()), pa.array(form.tolist(), pa.string()), pa.array(cut.units, pa.int64()), *lengths]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "form", "n_units", "prefix_chars", "middle_chars"])

    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, text string, form string, n_units long, prefix_chars long, middle_chars long")


def restored(text: Column, form: Column) -> Column:
    """The original of a text that :func:`fill_in_middle` made, as a built-in expression."""
    parts = F.split(text, _MARKS)
    part = lambda i: F.get(parts, i)
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(text)
