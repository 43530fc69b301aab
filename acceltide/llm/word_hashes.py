"""Hashes of the words of many texts at once, in numpy.

A word's hash is a polynomial over its bytes. With running sums over the whole
buffer it costs a few vector operations per byte, not a Python step per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def letters(lower_ascii: bool = False, also_spaces: bytes = b"") -> np.ndarray:
    """Value of each byte in a word hash; 0 for bytes between words."""
    table = np.arange(1, 257, dtype=np.uint16)
    if lower_ascii:
        table[ord("A"):ord("Z") + 1] += 32
    table[list(SPACES + also_spaces)] = 0
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and the offset of each text
    (one more than there are texts). A NULL text has no bytes."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def hashed_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts, the number of words before each text (one
    more than there are texts), and each word's first byte and end in
    ``text_bytes``."""
    data, offsets = text_bytes(texts)
    n = len(data)
    values = table[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = values > 0
    cut = np.zeros(n + 2, bool)
    cut[offsets + 1] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[1:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[2:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    if n:
        np.cumsum(values * np.cumprod(np.full(n, BASE)), out=sums[1:])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, BASE_INVERSE)]))
    hashes = mixed((sums[ends] - sums[starts]) * back[starts])
    return hashes, np.searchsorted(starts, offsets), starts, ends


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring words."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * BASE + words[k:k + n]
    return mixed(total)
