"""Words and Arrow batches of texts, shared by the operators of this package.

A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``.
``bytes.split()`` splits UTF-8 text at exactly those bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that a task works on at once; a longer text is worked on alone.
PIECE_BYTES = 4 << 20


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``max_bytes`` of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if len(sizes) > start:
            yield batch.slice(start)


def encoded(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null is an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def one_spaced(text: Column) -> Column:
    """The text with every white-space character as a space, none at its ends; null is empty.

    Chained ``replace`` calls search for one byte each, far faster than
    ``translate`` or a regular expression.
    """
    plain = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\x0c\r", F.coalesce(text, F.lit("")))
    return F.trim(plain)


def words(text: Column) -> Column:
    """Array of a text's words as a built-in expression; null text has none."""
    return F.array_remove(F.split(one_spaced(text), " "), "")


def held_out(doc_id: Column, modulus: int, remainder: int) -> Column:
    """True for documents that no model learns from: ``crc32(id as text) mod modulus = remainder``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus == remainder, F.lit(False))
