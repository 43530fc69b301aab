"""Remove word sequences that occur earlier in the corpus.

The suffixes of a corpus form a tree in which every internal node is a sequence
that repeats. The tree is far too large to build in one place, so suffixes are
split by content into groups that fit in memory, each holding whole subtrees.
In a group the tree grows from the root, one word at a time, and branches with a
single suffix are dropped at once. The nodes left at the wanted depth are the
repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from acceltide.llm.columns import text_groups
from acceltide.llm.repeats import RepeatSearch, Stretches, cover, covered_by_repeats
from acceltide.llm.word_hashes import hashed_words, letters, text_bytes


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The node at ``depth`` of each suffix that shares one: which suffixes,
    and a number for the node. ``suffixes`` are places in ``words``."""
    alive, node = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)
    for level in range(depth):
        if not len(alive):
            break
        branch = np.lexsort((words[suffixes[alive] + level], node))
        alive, node = alive[branch], node[branch]
        word = words[suffixes[alive] + level]
        new = np.ones(len(alive), bool)
        new[1:] = (node[1:] != node[:-1]) | (word[1:] != word[:-1])
        node = np.cumsum(new)
        shared = ~(new & np.append(new[1:], True))
        alive, node = alive[shared], node[shared]
    return alive, node


def covered_before(stretches: Stretches, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of stretches that occur before, in an earlier document or
    further up in the same one."""
    sizes = np.maximum(0, np.diff(stretches.cuts) - window + 1)
    which = np.repeat(np.arange(len(sizes)), sizes)
    low = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    alive, node = deep_nodes(stretches.units, stretches.cuts[which] + low, window)
    doc, start = stretches.doc[which[alive]], stretches.start[which[alive]] + low[alive]
    order = np.lexsort((start, doc, node))
    new = np.ones(len(order), bool)
    new[1:] = node[order][1:] != node[order][:-1]
    first = order[new][np.cumsum(new) - 1]  # rows that share an id can share a place as well
    later = alive[order[(doc[order] != doc[first]) | (start[order] != start[first])]]
    return which[later], low[later], low[later] + window


def word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hashed_words(texts, letters())[:2]


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 20) -> DataFrame:
    """Remove from every text each word that is covered by ``window`` words in
    a row which also start earlier: in a document with a smaller id, or further
    up in the same document.

    Words are cut at white space and compared as they are; windows are judged
    on the texts as they came in. Returns one row per input row: the id,
    ``n_words``, ``n_removed``, ``kept_sha256`` of the kept words joined by one
    space, and those words as ``kept``. NULL texts have no words. Rows that
    repeat an id and text are treated alike; rows without an id stay as they are.
    """
    search = RepeatSearch(word_units, window, 4, "<u4", False, lambda s: covered_before(s, window))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            _, first, starts, ends = hashed_words(batch.column("text"), letters())
            out = {n: [] for n in ("n_words", "n_removed", "kept_sha256", "kept")}
            for i, parts in enumerate(batch.column("parts").to_pylist()):
                a, b = int(first[i]), int(first[i + 1])
                gone = cover(parts, b - a) if parts else np.zeros(b - a, bool)
                text, shift = data[offsets[i]:offsets[i + 1]].tobytes(), int(offsets[i])
                stay = np.flatnonzero(~gone) + a
                kept = b" ".join([text[x:y] for x, y in zip((starts[stay] - shift).tolist(), (ends[stay] - shift).tolist(),
                                                            strict=True)])
                row = (b - a, int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode())
                for column, value in zip(out.values(), row, strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(
                out.values(), kinds, strict=True))], ["id", *out])

    rows = covered_by_repeats(docs, search, id_col, text_col)
    return rows.mapInArrow(keep, "id long, n_words long, n_removed long, kept_sha256 string, kept string"
                           ).withColumnRenamed("id", id_col)
