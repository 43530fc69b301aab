"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acceltide.session import materialize

# A word: a run of characters other than space, tab, LF, VT, FF and CR.
WORD_SQL = r"[^\x20\x09-\x0D]+"


def broadcast_if_small(table: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """Store a table of short rows and mark it for broadcast if it has at most
    ``most_rows``. A larger one is left to a join by key."""
    table = materialize(table)
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the one column of ``ids``; rows
    without an id stay."""
    drop = broadcast_if_small(ids.toDF("_dropped_id").distinct())
    return docs.join(drop, docs[id_col] == drop["_dropped_id"], "left_anti")


def without_repeated_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each id and text, the least by its other columns; rows
    without an id stay. Only rows whose id repeats are shuffled with their text."""
    ids = docs.where(docs[id_col].isNotNull()).groupBy(F.col(id_col).alias("_repeated_id")).agg(F.count("*").alias("_n"))
    often = broadcast_if_small(ids.where("_n > 1").select("_repeated_id"))
    match = docs[id_col] == often["_repeated_id"]
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    first = F.min(F.struct(F.lit(0).alias("_"), *others)).alias("_first")
    again = docs.join(often, match, "left_semi").groupBy(id_col, text_col).agg(first)
    again = again.select(*[F.col("_first")[c].alias(c) if c in others else F.col(c) for c in docs.columns])
    return docs.join(often, match, "left_anti").unionByName(again)


def word_count(text: Column) -> Column:
    """Number of words, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_SQL)), F.lit(0)).cast("long")


def text_groups(batches: Iterator[pa.RecordBatch], column: str,
                most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` of text, which bounds
    the memory of vectorised steps; a longer text forms a slice of its own."""
    for batch in batches:
        texts = batch.column(column)
        sizes = np.array([0 if x is None else x for x in pc.binary_length(texts).to_pylist()], np.int64)
        part = np.cumsum(sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
