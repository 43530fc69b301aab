"""Remove byte sequences that an earlier document holds as well.

Stretches of text that share an anchor are compared through an enhanced suffix
array: their suffixes in order, with the length of the prefix that neighbours
have in common. A scan with a stack turns those lengths into the tree of
common-prefix intervals. An interval whose suffixes are preceded by different
bytes can't be extended to the left: it is a maximal repeat, and the interval
lists all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from acceltide.llm.columns import text_groups
from acceltide.llm.repeats import RepeatSearch, Stretches, cover, covered_by_repeats
from acceltide.llm.word_hashes import text_bytes

# A number below the k-th value has at most k bytes.
BYTE_STEPS = np.array([1 << 8 * k for k in range(8)], np.uint64)


def suffix_array(data: np.ndarray, cuts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of at least ``shortest`` bytes of several strings, in order;
    the common prefix of each with the one before; and each one's string."""
    sizes = np.maximum(0, np.diff(cuts) - shortest + 1)
    string = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(sizes.sum()) + np.repeat(cuts[:-1] - (np.cumsum(sizes) - sizes), sizes)
    left = cuts[string + 1] - place
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    eight = np.zeros(len(data), np.uint64)  # eight bytes from each place on, as one number
    for k in range(8):
        eight = (eight << np.uint64(8)) | padded[k:k + len(data)]
    keys = []
    for k in range(0, int(left.max(initial=0)), 8):
        rest = np.clip(left - k, 0, 8)
        word = eight[np.minimum(place + k, len(data) - 1)]
        shift = (8 * (8 - rest)).astype(np.uint64)
        keys.append(np.where(rest > 0, word >> np.minimum(shift, np.uint64(63)) << np.minimum(shift, np.uint64(63)), 0))
    order = np.lexsort([left, *reversed(keys)]) if keys else np.zeros(0, np.int64)
    common = np.zeros(len(order), np.int64)
    alike = np.ones(max(0, len(order) - 1), bool)
    for key in keys:
        other = key[order][1:] ^ key[order][:-1]
        common[1:] += np.where(alike, 8 - np.searchsorted(BYTE_STEPS, other, "right"), 0)
        alike &= other == 0
    common[1:] = np.minimum(common[1:], np.minimum(left[order][1:], left[order][:-1]))
    return place[order], common, string[order]


def prefix_intervals(common: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Intervals (length, first, last exclusive) of suffixes that share a
    prefix of at least ``shortest``, inner ones before outer ones."""
    stack: list[tuple[int, int]] = []  # length and first suffix of the open intervals
    deep = np.flatnonzero(common >= shortest)
    for i, length in zip(deep.tolist(), common[deep].tolist(), strict=True):
        first = i - 1
        if stack and common[i - 1] < shortest:
            while stack:
                open_length, open_first = stack.pop()
                yield open_length, open_first, end
        while stack and stack[-1][0] > length:
            open_length, first = stack.pop()
            yield open_length, first, i
        if not stack or stack[-1][0] < length:
            stack.append((length, first))
        end = i + 1
    while stack:
        open_length, open_first = stack.pop()
        yield open_length, open_first, end


def maximal_repeats(data: np.ndarray, cuts: np.ndarray, shortest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and strings of all occurrences of every maximal repeat."""
    places, common, strings = suffix_array(data, cuts, shortest)
    before = np.where(places > cuts[strings], data[places - 1].astype(np.int64), -1 - np.arange(len(places)))
    for length, first, last in prefix_intervals(common, shortest):
        if (before[first:last] != before[first]).any():
            yield length, places[first:last], strings[first:last]


def covered_elsewhere(stretches: Stretches, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of stretches that repeat one in a document with a smaller id."""
    found = [(np.zeros(0, np.int64),) * 3]
    for length, places, strings in maximal_repeats(stretches.units, stretches.cuts, window):
        docs = stretches.doc[strings]
        later = docs > docs.min()
        if later.any():
            low = places[later] - stretches.cuts[strings[later]]
            found.append((strings[later], low, low + length))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def byte_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(texts)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 50) -> DataFrame:
    """Remove from every text each byte that is covered by a ``window``-byte
    string which also starts in a document with a smaller id.

    Texts are UTF-8 bytes and judged as they came in. Returns one row per input
    row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept_sha256`` and ``kept``, the bytes that stay. A NULL text has
    no bytes. Repeats inside one document stay, as do those between rows that
    share an id; rows without an id are left as they are.
    """
    search = RepeatSearch(byte_units, window, 16, "u1", True, lambda s: covered_elsewhere(s, window))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            data, first = text_bytes(batch.column("text"))
            out = {n: [] for n in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
            for a, b, parts in zip(first, first[1:], batch.column("parts").to_pylist(), strict=False):
                gone = cover(parts, int(b - a)) if parts else np.zeros(int(b - a), bool)
                kept = data[a:b][~gone].tobytes()
                row = (len(gone), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                       hashlib.sha256(kept).hexdigest(), kept)
                for column, value in zip(out.values(), row, strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(
                out.values(), kinds, strict=True))], ["id", *out])

    rows = covered_by_repeats(docs, search, id_col, text_col)
    return rows.mapInArrow(keep, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
                           ).withColumnRenamed("id", id_col)
