"""Groups of near-duplicate documents by min-max hashing.

A document is its set of word shingles. Each hash function over the set gives
two signature values, the smallest and the largest hash, so that half as many
hash functions are evaluated as with minima alone; both agree between two sets
with the probability of their Jaccard similarity. Bands of seven values make
buckets. Documents that meet in a bucket form clusters, and inside a cluster
the similarity is computed on the full sets.

Equal sets are handled as one. Large clusters are dealt out in blocks, and a
task passes on only the links that join groups, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.llm.columns import broadcast_if_small, text_groups
from acceltide.llm.components import connected_components
from acceltide.llm.word_hashes import BASE, hashed_words, letters, mixed, window_hashes
from acceltide.session import materialize

# Values in a band. Two sets at a similarity of 0.85 share none of 40 buckets
# with a probability of 2 in 10 million, at 0.8 none of 56 with 2 in a million.
ROWS = 7
# Shingles that one task compares at once.
TASK_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``length`` words. A text
    with fewer words has one for the whole sequence, one without words none."""
    words, first, _, _ = hashed_words(texts, letters(lower_ascii=True))
    runs = window_hashes(words, length)
    out = []
    for a, b in zip(first, first[1:], strict=False):
        if b - a >= length:
            out.append(np.unique(runs[a:b - length + 1]))
        elif b > a:
            out.append(window_hashes(words[a:b], int(b - a)) + np.uint64(b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """Bucket keys of non-empty sets: one row per set, one column per band."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(20).integers(1, 1 << 32, (bands * ROWS + 1) // 2, np.uint64).astype(np.uint32)
    signature = []
    for factor in factors:
        hashes = values * (factor | np.uint32(1))
        hashes ^= hashes >> np.uint32(15)
        signature += [np.minimum.reduceat(hashes, starts), np.maximum.reduceat(hashes, starts)]
    keys = np.zeros((len(sets), bands), np.uint64)
    for band in range(bands):
        total = np.full(len(sets), band + 1, np.uint64)
        for row in signature[band::bands][:ROWS]:  # a minimum and its maximum never share a band for even numbers of bands
            total = total * BASE + row
        keys[:, band] = mixed(total)
    return keys


def similar_groups(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between documents at or above the similarity, as few as needed to
    join each group. An index from shingle to documents counts what a document
    shares with all others at once."""
    n = len(ids)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    posts, ends = owner[order], np.cumsum(counts)
    begin = ends - counts
    which = np.split(which, np.cumsum(sizes)[:-1])
    group = np.arange(n)
    links = []
    for i in range(1, n):
        mine = which[i][counts[which[i]] > 1]
        if not len(mine):
            continue
        lengths = counts[mine]
        jumps = np.repeat(begin[mine] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        shared = np.bincount(posts[jumps + np.arange(len(jumps))], minlength=n)[:i]
        near = group[:i][100 * shared >= percent * (sizes[:i] + sizes[i] - shared)]
        for other in np.unique(near[near != group[i]]):
            links.append((int(ids[i]), int(ids[other])))
            low, high = sorted((group[i], other))
            group[group == high] = low
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80, bands: int = 56) -> DataFrame:
    """Near-duplicate group of every document.

    Texts are lower-cased in A-Z and cut at white space. Two documents are
    linked when ``100 * |A & B| >= percent * |A | B|`` for their sets of
    ``shingle``-word runs. Returns one row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id that can be reached over
    links, or the document's own) and ``kept``, true for that smallest
    document. Texts without words are linked with nothing, rows without an id
    neither: their component is NULL and they are kept. Rows that repeat an id
    share its component.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            sets = shingle_sets(batch.column("text"), shingle)
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(full, bands).astype(np.int64) if full else ())
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "same": pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets],
                                 pa.binary()),
                "keys": pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    signed = materialize(rows.mapInArrow(sign, "id long, n_shingles long, same binary, keys array<long>"))
    classes = materialize(signed.where("id is not null and same is not null").groupBy("same")
                          .agg(F.min(F.struct("id", "n_shingles", "keys")).alias("first")).select("same", "first.*"))

    buckets = classes.select("id", F.explode("keys").alias("key"))
    heads = buckets.groupBy("key").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = buckets.join(heads, "key").where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b"))
    clusters = connected_components(met)

    links = materialize(_links(rows, classes.select("id", "n_shingles"), clusters, shingle, percent))
    linked = connected_components(links)
    groups = (classes.select("same", "id").join(linked, F.col("id") == F.col("node"), "left")
              .select("same", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.drop("keys").join(groups, "same", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _links(rows: DataFrame, classes: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links inside clusters, on full sets."""
    sized = clusters.join(classes, F.col("node") == F.col("id")).select("id", "component", "n_shingles")
    sized = materialize(sized)
    bins = int((sized.agg(F.sum("n_shingles")).first()[0] or 0) // TASK_SHINGLES) + 1
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("blocks"))
    # Small clusters share a bin. A large one is cut into blocks, and every pair of blocks meets in one task.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.col("component").alias("cluster"), F.least(k, block).alias("i"), F.greatest(k, block).alias("j")))
    shared = F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(bins)).alias("cluster"),
                              F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    placed = sized.join(blocks, "component").select(
        "id", F.when(F.col("blocks") > 1, others).otherwise(shared).alias("tasks"))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            sets = shingle_sets(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([s.tobytes() for s in sets], pa.binary()), batch.column("tasks")],
                ["id", "hashes", "tasks"])

    def compare(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in group.column("hashes").to_pylist()]
        found = similar_groups(group.column("id").to_numpy(), sets, percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()),
                         "b": pa.array([x for _, x in found], pa.int64())})

    task = "struct<cluster:long,i:int,j:int>"
    return (rows.join(broadcast_if_small(placed), "id").select("id", "text", "tasks").mapInArrow(collect_sets, f"id long, hashes binary, tasks array<{task}>")
            .select("id", "hashes", F.explode("tasks").alias("task")).select("id", "hashes", "task.*")
            .groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long"))
