"""Near-duplicate documents by SimHash fingerprints compared in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stationseries.llm.text import encoded, pieces
from stationseries.operators.graph import connected_components

#: The fingerprint's 64 bits are cut into this many parts; tiles hold fingerprints with equal bit counts in every part.
PARTS = 4
#: Fingerprints in a tile at most, about; two tiles are compared in one numpy operation.
TILE = 1024
SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash: a bit is set if over half of the shingles' hashes have it.

    A-Z count as lower case.  A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, _CHUNK):
        part = hashes[i : i + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [fingerprint(t, shingle_words) for t in encoded(piece.column("text"))]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _near_offsets(radius: int, parts: int) -> list[int]:
    """Differences between the signatures of tiles that can hold a linked pair.

    ``radius`` flipped bits change the parts' bit counts by ``radius`` in
    total at most.  One of each two opposite differences suffices.
    """
    base = 128
    steps = (v for v in product(range(-radius, radius + 1), repeat=parts) if sum(map(abs, v)) <= radius)
    codes = {sum(d * base**i for i, d in enumerate(v)) for v in steps}
    return sorted(c for c in codes if c >= 0)


def linked_fingerprints(distinct: DataFrame, max_bits: int, parts: int = PARTS, tile: int = TILE) -> DataFrame:
    """All pairs ``a, b`` of different fingerprints at most ``max_bits`` bits apart.

    Exact: each tile is compared with every tile whose bit counts are within
    the radius, by exclusive-or and bit counts over the two whole tiles; all
    other pairs of tiles are skipped.  A signature with many fingerprints
    gets several tiles, so no task holds more than two tiles at a time.
    """
    width = 64 // parts
    mask = (1 << width) - 1
    bits = [F.bit_count(F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit(mask))).cast("long") for i in range(parts)]
    signature = sum((b * F.lit(128**i) for i, b in enumerate(bits)), F.lit(0))
    signed = distinct.select("fingerprint", signature.alias("signature"))
    # There are at most (64 / parts + 1) ** parts signatures, whatever the input.
    splits = signed.groupBy("signature").agg(F.ceil(F.count(F.lit(1)) / tile).alias("splits"))
    tiles = (
        signed.join(F.broadcast(splits), "signature")
        .groupBy("signature", F.pmod(F.xxhash64("fingerprint"), "splits").alias("split"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .checkpoint()
    )
    near = F.explode(F.array(*map(F.lit, _near_offsets(max_bits, parts))))
    left = tiles.select("*", near.alias("offset")).select(
        F.col("members").alias("left"), (F.col("signature") + F.col("offset")).alias("signature"), F.when(F.col("offset") == 0, F.col("split")).otherwise(0).alias("from")
    )
    # A tile is sent to each tile of the other signature by name, so that the pairs of a common signature spread over tasks.
    aimed = left.join(F.broadcast(splits), "signature").select("left", "signature", F.explode(F.sequence("from", F.col("splits") - 1)).alias("split"))
    pairs = aimed.join(tiles, ["signature", "split"]).select("left", F.col("members").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            sides = [(c.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(c.value_lengths().to_numpy(zero_copy_only=False))]) for c in batch.columns]
            (x, x_at), (y, y_at) = sides
            for i in range(batch.num_rows):
                a, b = x[x_at[i] : x_at[i + 1]], y[y_at[i] : y_at[i + 1]]
                p, q = np.nonzero(np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= max_bits)
                if len(p):
                    found.append(np.stack([a[p], b[q]]))
            if found:
                both = np.concatenate(found, axis=1)
                both = both[:, both[0] != both[1]]
                yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits
    or fewer; ``component_id`` is the smallest ``doc_id`` that links reach,
    the document's own included.  Equal fingerprints are one class from the
    start, so a large group of copies costs one fingerprint; classes, links
    and components all stay on the cluster.

    Null and empty texts share fingerprint 0 and are linked like any others.
    Repeated rows each get a row.  A null ``doc_id`` never becomes a
    component's id unless the whole component has none.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    found = connected_components(linked_fingerprints(classes.select("fingerprint"), max_bits)).withColumnRenamed("id", "fingerprint")
    known = classes.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = known.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(of_class, "fingerprint").select("doc_id", hexed.alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents left when one of each near-duplicate group stays.

    The one with the smallest ``doc_id`` stays, with all its columns.  Rows
    that repeat a ``doc_id`` stay or go together; a row without a ``doc_id``
    stays, as nothing tells it from others.
    """
    gone = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(gone.distinct(), "doc_id", "left_anti").select(docs.columns)
