"""Token ids in binary files with compressed document boundaries.

A corpus is a folder of shard files. Each holds the ids of many documents one
after another, in rising order of document id, and ends with two Elias-Fano
lists: the document ids and the position at which each document ends. Such a
list splits a rising sequence into low bits, stored as they are, and high
bits, stored in unary; it takes about two bits more per entry than the
logarithm of the mean gap, and any entry can be looked up without unpacking
the list.

    ids | packed document ids | packed ends | trailer (fixed length)
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acceltide.llm.pieces import PieceEncoder
from acceltide.session import materialize

MAGIC = b"TOKENIDS"
# magic, bytes per id, documents, ids, rows without a document id, smallest
# document id, bytes of the packed document ids, bytes of the packed ends
TRAILER = "<8sQQQQqQQ"
LIST_HEAD = "<QQQ"  # entries, low bits per entry, bytes of low bits
JUMP = 256
# Bytes of high bits that are counted at once, and documents whose ends are looked up at once.
BLOCK, RUN = 1 << 16, 4096


@dataclass
class RisingList:
    """A sequence of non-negative integers that never falls, packed."""

    count: int
    low_bits: int
    low: np.ndarray   # bit stream of the low parts
    high: np.ndarray  # bit stream: a one for each entry, at its high part plus its index

    def __post_init__(self):
        """Note where every ``JUMP``-th entry lies: its byte in ``high`` and the
        ones before it in that byte. Counts are made for one block at a time."""
        jumps, before, seen = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint8)], 0
        for at in range(0, len(self.high), BLOCK):
            bits = np.bitwise_count(self.high[at:at + BLOCK])
            ones = np.cumsum(bits, dtype=np.uint32)
            wanted = np.arange(-seen % JUMP, min(int(ones[-1]), self.count - seen), JUMP)
            byte = np.searchsorted(ones, wanted, "right")
            jumps.append((byte + at).astype(np.uint32))
            before.append((wanted - (ones[byte] - bits[byte])).astype(np.uint8))
            seen += int(ones[-1])
        self._jumps, self._before = np.concatenate(jumps), np.concatenate(before)

    @classmethod
    def pack(cls, values: np.ndarray) -> RisingList:
        values = np.asarray(values, np.uint64)
        n = len(values)
        gap = int(values[-1]) // n if n else 0
        low_bits = max(0, gap.bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"))

    def to_bytes(self) -> bytes:
        return struct.pack(LIST_HEAD, self.count, self.low_bits, len(self.low)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> RisingList:
        count, low_bits, n = struct.unpack_from(LIST_HEAD, data)
        rest = np.frombuffer(data, np.uint8, offset=struct.calcsize(LIST_HEAD))
        return cls(count, low_bits, rest[:n], rest[n:])

    def select(self, first: int, last: int) -> np.ndarray:
        """Entries ``first`` to ``last`` (exclusive). Only the bytes between the
        jumps around them are read."""
        if not 0 <= first <= last <= self.count:
            raise IndexError((first, last))
        if first == last:
            return np.zeros(0, np.int64)
        jump, end = first // JUMP, -(-last // JUMP)
        byte = int(self._jumps[jump])
        stop = int(self._jumps[end]) + 1 if end < len(self._jumps) else len(self.high)
        skip = first % JUMP + int(self._before[jump])
        places = np.flatnonzero(np.unpackbits(self.high[byte:stop], bitorder="little"))[skip:skip + last - first]
        values = places + 8 * byte - np.arange(first, last) << self.low_bits
        begin, size = first * self.low_bits, (last - first) * self.low_bits
        low = np.unpackbits(self.low[begin >> 3:begin + size + 7 >> 3], bitorder="little")[begin & 7:][:size]
        for k in range(self.low_bits):
            values |= low[k::self.low_bits].astype(np.int64) << k
        return values


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write the ids below ``folder``.

    ``folder`` is a path or URI that all executors share. Each document's ids
    are followed by ``end_id``; a NULL or empty text has that id alone.
    Documents are stored in rising order of id, rows without an id first, rows
    that repeat an id side by side. Returns the table of files, in order:
    ``file``, ``first_id`` (ids in all files before it), ``n_docs``, ``n_ids``.
    A task that runs twice writes under a new name, and the table lists each
    part of the corpus once.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(tokenizer_path)
        most = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id)
        kind = np.dtype("<u2") if most < 1 << 16 else np.dtype("<u4")
        end = np.array([end_id], "<u4").tobytes()
        store, root = arrow_fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:")
                                                   else f"file://{folder}")
        store.create_dir(root, recursive=True)
        name = f"{root}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids"
        doc_ids, sizes, without = [], [], 0
        with store.open_output_stream(name) as out:
            for batch in batches:
                for doc_id, data in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1)), strict=True):
                    ids = np.frombuffer(data + end, "<u4")
                    out.write(ids.astype(kind).tobytes())
                    sizes.append(len(ids))
                    without += doc_id is None
                    if doc_id is not None:
                        doc_ids.append(doc_id)
            least = doc_ids[0] if doc_ids else 0
            names = RisingList.pack(np.array(doc_ids, np.int64) - least).to_bytes()
            ends = RisingList.pack(np.cumsum(sizes, dtype=np.int64)).to_bytes()
            out.write(names + ends + struct.pack(TRAILER, MAGIC, kind.itemsize, len(sizes), sum(sizes), without, least,
                                                  len(names), len(ends)))
        if sizes:
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [name.removeprefix(root + "/")],
                 "n_docs": pa.array([len(sizes)], pa.int64()), "n_ids": pa.array([sum(sizes)], pa.int64())})
        else:
            store.delete_file(name)

    text = F.col(f"`{text_col}`")
    ordered = (docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text"),
                           F.xxhash64(text).alias("same_id"))
               .repartitionByRange("id", "same_id").sortWithinPartitions("id", "same_id"))
    files = materialize(ordered.select("id", "text").mapInArrow(write, "part int, file string, n_docs long, n_ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"), "n_docs", "n_ids")


class TokenFile:
    """One shard file, opened for reading."""

    def __init__(self, store: arrow_fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        size = self.file.size()
        end = size - struct.calcsize(TRAILER)
        tail = self.file.read_at(size - end, end)
        magic, self.width, self.n_docs, self.n_ids, self.without, self.least, a, b = struct.unpack(TRAILER, tail)
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        lists = self.file.read_at(a + b, end - a - b)
        self.names, self.ends = RisingList.from_bytes(lists[:a]), RisingList.from_bytes(lists[a:])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids from one position to another."""
        data = self.file.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """Ids of the file's ``i``-th document, with the end id."""
        return self.ids(*self.bounds(i, i + 1).tolist())

    def bounds(self, first: int, last: int) -> np.ndarray:
        """Where documents ``first`` to ``last`` (exclusive) begin, and where the last one ends."""
        return self.ends.select(first - 1, last) if first else np.append(0, self.ends.select(0, last))

    def doc_ids(self, first: int = 0, last: int | None = None) -> list[int | None]:
        """Ids of documents ``first`` to ``last`` (exclusive), by default of all."""
        last = self.n_docs if last is None else last
        nameless = max(0, min(last, self.without) - first)
        return [None] * nameless + (self.names.select(max(0, first - self.without), max(0, last - self.without)) + self.least).tolist()


def read_token_files(spark: SparkSession, folder: str, files: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per stored document, in no set order: ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens`` with the end id, ``ids_crc32``
    (CRC-32 of the ids as little-endian unsigned 32-bit integers) and, if asked
    for, the ids. Files are read in runs of documents, never whole."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:")
                                                   else f"file://{folder}")
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenFile(store, f"{root}/{row['file']}")
                first = 0
                while first < shard.n_docs:
                    ends = shard.bounds(first, min(first + RUN, shard.n_docs))
                    ends = ends[:max(2, int(np.searchsorted(ends, ends[0] + (1 << 20), "right")))]
                    last = first + len(ends) - 1
                    ids, cuts = shard.ids(int(ends[0]), int(ends[-1])), ends - ends[0]
                    docs = [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
                    out = {"doc_id": pa.array(shard.doc_ids(first, last), pa.int64()),
                           "start": pa.array(ends[:-1] + row["first_id"], pa.int64()),
                           "n_tokens": pa.array(np.diff(cuts), pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(d.tobytes()) for d in docs], pa.int64())}
                    if with_ids:
                        out["ids"] = pa.array([d.astype(np.int64) for d in docs], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_pydict(out)
                    first = last

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    spread = spark.sparkContext.defaultParallelism * 4
    return files.repartition(spread, "file").mapInArrow(read, schema)
