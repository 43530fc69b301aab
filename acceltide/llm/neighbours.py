"""Nearest vectors by several shifted Hilbert curves.

A vector is projected to a few dimensions and placed on a space-filling curve,
on which near points tend to have near keys. Several curves, each with its own
projection and shift, make up for the neighbours that a single one separates.
Rows are dealt out by key range, a query visits the ranges next to its own key
on every curve, and what it finds there is ranked by the true cosine. Vectors
that lie close together can share a key, which no range can split; a crowded
range is dealt out in parts of bounded size, and its queries visit each part.

How far a query looks to each side is measured: on a bounded sample, the window
grows until it holds the wanted share of true neighbours. Where vectors have no
structure the curves can't rule out much, and the windows get wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acceltide.llm.word_hashes import mixed
from acceltide.session import materialize

BITS, DIMENSIONS = 8, 6
SAMPLE_ROWS = 6000


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates below
    ``2 ** bits``, as a number from 0 to 1."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations of each level, from the coarsest down
        low = q - 1
        for i in range(n):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros(x.shape[1], np.float64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key * 2 + ((x[i] >> bit) & 1)
    return key / 2.0 ** (bits * n)


class Curves:
    """Projections, shifts and the key ranges of several curves."""

    def __init__(self, sample: np.ndarray, curves: int, ranges: int, recall: float, k: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        size = sample.shape[1]
        self.axes = [np.linalg.qr(rng.normal(size=(size, min(size, DIMENSIONS))))[0] for _ in range(curves)]
        self.scale = [3 * np.abs(sample @ a).std(axis=0).clip(1e-9) + np.abs(sample @ a).mean(axis=0) for a in self.axes]
        self.shift = rng.uniform(-0.25, 0.25, (curves, 1))
        keys = [np.sort(self.keys(sample, c)) for c in range(curves)]
        self.cuts = [k[(np.arange(1, ranges) * len(k)) // ranges] for k in keys]
        self.ranges = ranges
        self.reach = self._reach(sample, recall, k)

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        place = (vectors @ self.axes[curve] / self.scale[curve] + self.shift[curve] + 1.25) / 2.5
        return hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1))

    def range_of(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.cuts[curve], self.keys(vectors, curve), "right")

    def _reach(self, sample: np.ndarray, recall: float, k: int) -> int:
        """Ranges to visit on each side so that the wanted share of the
        sample's true neighbours is met on some curve."""
        asked = sample[:400]
        near = np.argsort(-(asked @ sample.T), axis=1, kind="stable")[:, 1:k + 1]
        apart = np.min([np.abs(r[:len(asked), None] - r[near]) for r in
                        (self.range_of(sample, c) for c in range(len(self.axes)))], axis=0)
        return int(np.quantile(apart, recall, method="higher")) if apart.size else 0


def _rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and their lengths."""
    rows = np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    return rows, np.sqrt((rows * rows).sum(axis=1))


def _unit(column: pa.Array) -> np.ndarray:
    rows, lengths = _rows(column)
    return rows / lengths[:, None]


def range_sizes(vectors: DataFrame, plan: Curves) -> np.ndarray:
    """Number of vectors in every range of every curve."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros((len(plan.axes), plan.ranges), np.int64)
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch.column("v"))
                for curve, row in enumerate(sizes):
                    row += np.bincount(plan.range_of(unit, curve), minlength=plan.ranges)
        curve, place = np.nonzero(sizes)
        yield pa.RecordBatch.from_pydict({"curve": pa.array(curve, pa.int32()), "place": pa.array(place, pa.int32()),
                                          "n": pa.array(sizes[curve, place], pa.int64())})

    out = np.zeros((len(plan.axes), plan.ranges), np.int64)
    found = vectors.select("v").mapInArrow(count, "curve int, place int, n long")
    for curve, place, n in found.groupBy("curve", "place").agg(F.sum("n")).collect():
        out[curve, place] = n
    return out


# What a task is dealt by: a range of a curve, a part of its vectors and a share of the queries.
TASK = ("curve", "place", "part", "block")


def deal_out(candidates: DataFrame, queries: DataFrame, plan: Curves, part_rows: int, blocks: int) -> DataFrame:
    """Vectors and queries (``id``, ``v``) with the tasks in which they meet.
    A task gets about ``part_rows`` vectors at most."""
    parts = range_sizes(candidates, plan) // part_rows + 1

    def place(batches: Iterator[pa.RecordBatch], asks: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit, ids = _unit(batch.column("v")), batch.column("id").to_numpy()
            spread = mixed(ids.astype(np.uint64))
            for curve in range(len(plan.axes)):
                at = plan.range_of(unit, curve)
                for step in range(-plan.reach, plan.reach + 1) if asks else range(blocks):
                    goal = at + step if asks else at
                    fits = np.flatnonzero((goal >= 0) & (goal < plan.ranges))
                    among = parts[curve, goal[fits]]
                    part = (spread[fits] % among.astype(np.uint64)).astype(np.int64)
                    for turn in range(int(among.max(initial=0)) if asks else 1):
                        if asks:  # one part of every range at a time
                            fits, part = fits[among > turn], np.full(int((among > turn).sum()), turn)
                            among = among[among > turn]
                        block = (spread[fits] >> np.uint64(32)) % np.uint64(blocks) if asks else np.full(len(fits), step)
                        yield pa.RecordBatch.from_pydict({
                            "curve": pa.array(np.full(len(fits), curve), pa.int32()), "place": pa.array(goal[fits], pa.int32()),
                            "part": pa.array(part, pa.int32()), "block": pa.array(block.astype(np.int32)),
                            "id": pa.array(ids[fits], pa.int64()), "v": batch.column("v").take(pa.array(fits)),
                            "asks": pa.array(np.full(len(fits), asks))})

    kind = "curve int, place int, part int, block int, id long, v array<double>, asks boolean"
    return (candidates.select("id", "v").mapInArrow(lambda b: place(b, False), kind)
            .unionByName(queries.select("id", "v").mapInArrow(lambda b: place(b, True), kind)))


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 5, curves: int = 4, recall: float = 0.98, rows_per_range: int = 20_000,
                    queries_per_task: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``;
    equal scores are ranked by id. A query is no neighbour of itself. Vectors
    that are NULL or zero, hold a NULL or non-finite component, or differ in
    length from most others take no part, nor do rows without an id. Rows that
    repeat an id count once. With fewer candidates than ``k`` all are returned.
    """
    value = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double"))
    fit = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
           & F.exists(value, lambda x: x != 0))
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), value.alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(fit & F.col("id").isNotNull())
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    found = "query_id long, id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == usual["n"]).withColumn("same", F.xxhash64("v"))
    total = usual["count"]

    # Of equal vectors only the k + 1 smallest ids can be among the nearest. Many copies are thinned out in two steps.
    first = F.row_number().over(Window.partitionBy("same", F.pmod(F.xxhash64("id"), F.lit(256))).orderBy("id"))
    last = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    single = materialize(rows.groupBy("id").agg(F.min(F.struct("same", "v", "asks")).alias("r")).select("id", "r.*"))
    candidates = single.withColumn("n", first).where(F.col("n") <= k + 1).withColumn("n", last).where(F.col("n") <= k + 1)

    sample = np.array([r[0] for r in single.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("v").collect()])
    sample /= np.sqrt((sample * sample).sum(axis=1))[:, None]
    plan = Curves(sample, curves, max(12, total // rows_per_range), recall, k)
    blocks = single.where("asks").count() // queries_per_task + 1
    placed = deal_out(candidates, single.where("asks"), plan, 2 * rows_per_range, blocks)

    def search(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy(zero_copy_only=False)
        ids, (rows, lengths) = group.column("id").to_numpy(), _rows(group.column("v"))
        there, out = ids[~asks], ([], [], [])
        if len(there):
            points, sizes, asked = rows[~asks], lengths[~asks], np.flatnonzero(asks)
            unit = points / sizes[:, None]
            for at, close in ((q, c) for a in range(0, len(asked), 256) for q, c in zip(
                    asked[a:a + 256], rows[asked[a:a + 256]] / lengths[asked[a:a + 256], None] @ unit.T, strict=True)):
                # Unit vectors only preselect, with room for rounding and for all that tie; originals decide.
                query, most = ids[at], min(len(there), k + 1)
                some = np.flatnonzero(close >= np.partition(close, -most)[-most] - 1e-9)
                some = some[there[some] != query]
                exact = (points[some] * rows[at]).sum(axis=1) / (sizes[some] * lengths[at])
                best = np.lexsort((there[some], -exact))[:k]
                for column, values in zip(out, (np.full(len(best), query), there[some][best], exact[best]), strict=True):
                    column.append(values)
        query, near, score = (np.concatenate(c) if c else np.zeros(0) for c in out)
        return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(near, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    met = placed.groupBy(*TASK).applyInArrow(search, found).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
