"""Token counts that follow edits without encoding whole texts again.

A document is cut into segments of some hundred characters, at places where no
token can span the cut. A segment tree over them holds the characters and tokens
of each subtree. An edit finds its segments from the top, encodes only them and
one neighbour on each side, whose edge it may have changed, and corrects the
sums on the way up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.llm.pieces import CUT, PieceEncoder

SEGMENT_CHARS = 256


class TokenTree:
    """Segments of one text with a tree of character and token sums."""

    def __init__(self, segments: list[str], tokens: list[int], encoder: PieceEncoder):
        self.encoder, self.segments = encoder, segments or [""]
        self.size = 1 << (len(self.segments) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size:self.size + len(segments)] = [(len(s), t) for s, t in zip(segments, tokens, strict=True)] or 0
        level = self.size
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2
        self.encoded_chars = 0

    @property
    def chars(self) -> int:
        return int(self.sums[1, 0])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _find(self, place: int) -> tuple[int, int]:
        """Segment that holds a character, and the character's place in it."""
        node = 1
        while node < self.size:
            node *= 2
            if place >= self.sums[node, 0] and self.sums[node + 1, 0]:
                place -= int(self.sums[node, 0])
                node += 1
        return node - self.size, place

    def _set(self, segment: int, text: str) -> None:
        self.segments[segment] = text
        node = segment + self.size
        change = np.array([len(text), len(self.encoder.encode(text)) // 4]) - self.sums[node]
        self.encoded_chars += len(text)
        while node:
            self.sums[node] += change
            node //= 2

    def _beside(self, segment: int, step: int) -> int:
        """The next segment with text, or the same if there is none."""
        at = segment + step
        while 0 <= at < len(self.segments) and not self.segments[at]:
            at += step
        return at if 0 <= at < len(self.segments) else segment

    def edit(self, start: int, end: int, text: str) -> None:
        """Replace characters ``start`` to ``end`` of the current text. Places
        outside the text are moved to its nearest end."""
        start = min(max(start, 0), self.chars)
        end = min(max(end, start), self.chars)
        first, offset = self._find(start)
        last, rest = self._find(end)
        left, right = self._beside(first, -1), self._beside(last, 1)
        before = "".join(self.segments[left:first]) + self.segments[first][:offset]
        after = self.segments[last][rest:] + "".join(self.segments[last + 1:right + 1])
        for segment in range(left + 1, right + 1):
            if self.segments[segment]:
                self._set(segment, "")
        self._set(left, before + text + after)


def cut_segments(text: str, length: int = SEGMENT_CHARS) -> list[str]:
    """Segments of at least ``length`` characters, cut before a single space."""
    cuts, at = [0], CUT.search(text, length)
    while at:
        cuts.append(at.start())
        at = CUT.search(text, at.start() + length)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def token_trees(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Segments and counts of every document, to be kept between edits: the id,
    ``text``, ``segment_chars`` and ``segment_tokens``. NULL is the empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(tokenizer_path)
        for batch in batches:
            chars, tokens = [], []
            for text in batch.column("text"):
                segments = cut_segments(text.as_py() or "")
                chars.append([len(s) for s in segments])
                tokens.append([len(ids) // 4 for ids in encoder.encode_all(segments)])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "text": batch.column("text"),
                "segment_chars": pa.array(chars, pa.list_(pa.int32())),
                "segment_tokens": pa.array(tokens, pa.list_(pa.int32()))})

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(run, "id long, text string, segment_chars array<int>, segment_tokens array<int>"
                           ).withColumnRenamed("id", id_col)


def count_after_edits(trees: DataFrame, edits: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """Token counts of every document before and after its edits.

    ``edits`` has the document id, ``step`` (edits of a document apply in this
    order), ``start``, ``end`` and ``replacement`` in characters of the text as
    it then is. NULL replacements delete; edits without a place or for unknown
    documents are left out. Returns the id, ``n_edits``, ``tokens_before``,
    ``tokens_after``, ``n_chars`` after the edits and ``encoded_chars``, the
    characters that had to be encoded for them.
    """
    names = ["id", "n_edits", "tokens_before", "tokens_after", "n_chars", "encoded_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text, chars, tokens, steps in zip(*batch.columns, strict=True):
                text, steps, ends = text.as_py() or "", steps.as_py() or [], np.cumsum([0, *chars.as_py()]).tolist()
                tree = TokenTree([text[a:b] for a, b in zip(ends, ends[1:], strict=False)], tokens.as_py(), encoder)
                before = tree.tokens
                for step in steps:
                    tree.edit(step["start"], step["end"], step["replacement"] or "")
                rows.append((doc_id.as_py(), len(steps), before, tree.tokens, tree.chars, tree.encoded_chars))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    steps = (edits.where("start is not null and end is not null")
             .groupBy(F.col(id_col).alias("_edited"))
             .agg(F.array_sort(F.collect_list(F.struct("step", "start", "end", "replacement"))).alias("steps")))
    rows = trees.join(steps, trees[id_col] == steps["_edited"], "left")
    return rows.select(F.col(id_col).alias("id"), "text", "segment_chars", "segment_tokens", "steps").mapInArrow(
        run, ", ".join(f"{n} long" for n in names)).withColumnRenamed("id", id_col)
