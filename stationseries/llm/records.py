"""Token ids as length-delimited binary records, with an offset index.

A record is, in little-endian order::

    8 bytes   length n of the sequence in bytes
    4 bytes   masked checksum of those 8 bytes
    n bytes   the sequence: ids as 2-byte or 4-byte unsigned integers
    4 bytes   masked checksum of the sequence

A checksum is the CRC-32, rotated right by 15 bits and moved by a constant,
so that checksums of data that holds checksums stay independent.  Records
follow each other in ascending ``doc_id`` order within a file and from file
to file.  The index, a Parquet table beside the files, holds each record's
file, place and length, so that a reader can take records in any order.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationseries.llm.text import pieces

INDEX = "doc_id long, file string, file_number int, offset long, length long, width int, start_in_file long, n_tokens long"
#: Encoded words that a task remembers, and the longest of them.
REMEMBERED, LONGEST = 500_000, 64
#: Words encoded as one text, and bytes of text encoded at once.
TOGETHER, PIECE_BYTES = 256, 2 << 20
_NEXT_WORD = re.compile(r" (?=\S)")
_GAP = re.compile(r" (?:\s|$)")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(ids: bytes) -> bytes:
    """A sequence as a record."""
    size = struct.pack("<Q", len(ids))
    return b"".join((size, struct.pack("<I", masked_crc(size)), ids, struct.pack("<I", masked_crc(ids))))


def unframed(record: bytes) -> bytes | None:
    """The sequence in a record; None if its length or a checksum is wrong."""
    ids = record[12:-4]
    return ids if framed(ids) == record else None


class Encoder:
    """Texts to ids with a tokenizer that never joins across the start of a word.

    A byte-level tokenizer splits text before a space that a visible
    character follows, so each word with its space can be encoded once and
    remembered.  ``exact_words`` is false for other kinds of tokenizers;
    they encode every text whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        split = str(self.tokenizer.pre_tokenizer)
        self.exact_words = split.startswith("ByteLevel(") and "add_prefix_space=False" in split and "use_regex=True" in split and self.tokenizer.normalizer is None
        self.seen: dict[str, bytes] = {}
        #: Ids of tokens that start with a space, written as this letter in byte-level vocabularies.
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words, each with a space before it.

        Many go through the tokenizer as one text, which is faster; a token
        that starts with a space then starts a word.
        """
        parts = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        for part, found in zip(parts, self.tokenizer.encode_batch_fast([" " + " ".join(p) for p in parts], add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) != len(part) or starts[0]:
                self.seen.update(zip(part, self._ids([" " + w for w in part])))
                continue
            packed, cuts = ids.tobytes(), [*(starts * self.width).tolist(), len(ids) * self.width]
            self.seen.update(zip(part, (packed[a:b] for a, b in pairwise(cuts))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if not self.exact_words:
            return self._ids(texts)
        # Words but the first of a text stand for themselves with the space before them.
        split = [t.split(" ") if not _GAP.search(t) else _NEXT_WORD.split(t) for t in texts]
        flat = list(chain.from_iterable(split))
        ends = list(accumulate(map(len, split)))
        begins = [0, *ends[:-1]]
        packed = list(map(self.seen.get, flat))
        for i, ids in zip(begins, self._ids([ws[0] for ws in split])):
            packed[i] = ids
        missing = [i for i, ids in enumerate(packed) if ids is None]
        new = {flat[i] for i in missing}
        if len(self.seen) + len(new) > REMEMBERED:
            self.seen = {}
        # Words with inner spaces are runs of several and are encoded alone.
        plain = [w for w in new if " " not in w and len(w) <= LONGEST]
        self._learn(plain)
        other = list(new.difference(plain))
        self.seen.update(zip(other, self._ids([" " + w for w in other])))
        for i in missing:
            packed[i] = self.seen[flat[i]]
        for w in other:
            del self.seen[w]
        return [b"".join(packed[a:b]) for a, b in zip(begins, ends)]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def write_records(docs: DataFrame, tokenizer_path: str, out_dir: str, end_id: int | None = None) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write record files and their index.

    ``out_dir`` is a folder URI that all executors reach.  Files lie in
    ``records``, the index in ``index``; the index is returned as read back.
    Each attempt of a task writes a file of its own name and only the
    finished attempt's name enters the index, so lost executors and repeated
    tasks leave no half-written or doubled record in it.

    A null text is an empty sequence.  Rows without a ``doc_id`` come first;
    rows that repeat one each get a record, in no set order among them.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path)
        end = b"" if end_id is None else np.array([end_id], own.dtype).tobytes()
        number, name = TaskContext.get().partitionId(), f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.records"
        store, root = fs.FileSystem.from_uri(out_dir)
        store.create_dir(f"{root}/records", recursive=True)
        offset = start = 0
        with store.open_output_stream(f"{root}/records/{name}") as out:
            for piece in pieces(batches, max_bytes=PIECE_BYTES):
                rows = []
                for ids in own.encode([t or "" for t in piece.column("text").to_pylist()]):
                    ids += end
                    record = framed(ids)
                    out.write(record)
                    rows.append((name, number, offset, len(record), own.width, start, len(ids) // own.width))
                    offset, start = offset + len(record), start + rows[-1][-1]
                types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns], [c.split()[0] for c in INDEX.split(", ")])

    ordered.mapInArrow(write, INDEX).write.parquet(f"{out_dir}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{out_dir}/index")


def record_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """The offset index with ``start``, the count of ids in all records before each."""
    index = spark.read.schema(INDEX).parquet(f"{out_dir}/index")
    # One row a file, so the running total stays small.
    totals = index.groupBy("file_number", "file").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("file", (F.sum("n").over(W.orderBy("file_number")) - F.col("n")).alias("before"))
    return index.join(before, "file").withColumn("start", F.col("before") + F.col("start_in_file")).drop("before")


def read_records(out_dir: str, rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the records that ``rows``, taken from the index, name.

    ``ids`` are packed as 4-byte little-endian integers, whatever the width
    in the file.  A task reads whole files, each front to back, and checks
    every length and checksum; a damaged record raises ``ValueError`` with
    its place.
    """
    by_file = rows.select("doc_id", "start", "n_tokens", "file", "offset", "length", "width").repartition("file").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(out_dir)
        name, source = None, None
        for piece in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            found = []
            for file, offset, length, width in zip(*(piece.column(c).to_pylist() for c in ("file", "offset", "length", "width"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/records/{file}")
                source.seek(offset)
                ids = unframed(source.read(length))
                if ids is None:
                    raise ValueError(f"damaged record in {file} at byte {offset}")
                found.append(np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(found, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return by_file.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
