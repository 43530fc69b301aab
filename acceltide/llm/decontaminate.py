"""Find documents that contain benchmark passages, also in another order.

Greedy string tiling compares a benchmark item with a document: the longest
word sequence that both share is marked in both, then the longest among what is
not marked, and so on. The share of the item's words that end up marked is its
coverage. Moving sentences around does not lower it.

Rolling hashes of short word runs find where a match can start, so only
documents that share a run with some item are tiled. The benchmark is read in
blocks of bounded size; every block is compared with all documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.llm.columns import text_groups
from acceltide.llm.word_hashes import hashed_words, letters, window_hashes

# Marks that don't belong to a word when passages are compared.
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BLOCK_BYTES = 4_000_000


def tile(item: np.ndarray, text: np.ndarray, starts: list[tuple[int, int]], shortest: int) -> tuple[int, int]:
    """Words of ``item`` covered by tiles, and the number of tiles.

    ``starts`` lists (item position, text position) of equal runs of
    ``shortest`` words. Runs next to each other on a diagonal form one match.
    """
    matches, open_runs = [], {}
    for i, j in sorted(starts):
        first = open_runs.pop((i - 1, j - 1), (i, j))
        open_runs[i, j] = first
    for (i, j), (a, b) in open_runs.items():
        matches.append((-(i - a + shortest), a, b))
    heapq.heapify(matches)
    item_free, text_free = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles = 0
    while matches:
        length, a, b = heapq.heappop(matches)
        free = item_free[a:a - length] & text_free[b:b - length]
        if free.all():
            item_free[a:a - length] = text_free[b:b - length] = False
            tiles += 1
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], free.astype(np.int8), [0]])))
        for x, y in edges.reshape(-1, 2).tolist():
            if y - x >= shortest:
                heapq.heappush(matches, (x - y, a + x, b + x))
    return int(len(item) - item_free.sum()), tiles


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, pa.Array]]:
    """Benchmark items in blocks of at most about ``BLOCK_BYTES`` of text."""
    ids, texts, size = [], [], 0
    for row in benchmark.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield ids, pa.array(texts, pa.large_string())
            ids, texts, size = [], [], 0
    if ids:
        yield ids, pa.array(texts, pa.large_string())


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", shortest: int = 5,
                      coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Case and ASCII punctuation don't matter. A tile has at least ``shortest``
    words; a pair is returned when tiles cover at least ``coverage`` of the
    item. Columns: the document id, the item id, ``item_words``,
    ``covered_words``, ``tiles`` and ``coverage``. Items with fewer than
    ``shortest`` words are too common to show a leak and match nothing, like
    NULL and empty texts. Repeated rows of either table give repeated pairs.
    """
    table = letters(lower_ascii=True, also_spaces=PUNCTUATION)
    columns = "id long, item long, item_words int, covered_words int, tiles int, coverage double"

    def against(ids: list, texts: pa.Array):
        words, first, _, _ = hashed_words(pc.utf8_lower(texts), table)
        items = [words[a:b] for a, b in zip(first, first[1:], strict=False)]
        places = [(h, k, i) for k, item in enumerate(items) for i, h in enumerate(window_hashes(item, shortest).tolist())]
        seeds = np.array(sorted({p[0] for p in places}), np.uint64)
        index: dict[int, list[tuple[int, int]]] = {}
        for h, k, i in places:
            index.setdefault(h, []).append((k, i))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_groups(batches, "text"):
                words, first, _, _ = hashed_words(pc.utf8_lower(batch.column("text")), table)
                runs = window_hashes(words, shortest)
                at = np.searchsorted(seeds, runs)
                hits = np.flatnonzero(seeds[np.minimum(at, len(seeds) - 1)] == runs)
                owner = np.searchsorted(first, hits, "right") - 1
                hits, owner = (x[hits + shortest <= first[owner + 1]] for x in (hits, owner))
                pairs: dict[tuple[int, int], list[tuple[int, int]]] = {}
                for hit, doc in zip(hits.tolist(), owner.tolist(), strict=True):
                    for k, i in index[int(runs[hit])]:
                        pairs.setdefault((doc, k), []).append((i, hit - int(first[doc])))
                names, found = batch.column("id"), []
                for (doc, k), starts in pairs.items():
                    covered, tiles = tile(items[k], words[first[doc]:first[doc + 1]], starts, shortest)
                    if covered >= coverage * len(items[k]):
                        found.append((names[doc].as_py(), ids[k], len(items[k]), covered, tiles, covered / len(items[k])))
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64())
                values = zip(*found, strict=True) if found else [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds, strict=True)],
                                                 [c.split()[0] for c in columns.split(", ")])
        return run if len(seeds) else None

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    items = benchmark.select(F.col(f"`{item_col}`").cast("long"), F.col(f"`{item_text_col}`"))
    out = None
    for ids, texts in _blocks(items.where(F.col(items.columns[1]).isNotNull())):
        if run := against(ids, texts):
            part = rows.mapInArrow(run, columns)
            out = part if out is None else out.unionByName(part)
    out = out if out is not None else docs.sparkSession.createDataFrame([], columns)
    return out.withColumnsRenamed({"id": id_col, "item": item_col})
