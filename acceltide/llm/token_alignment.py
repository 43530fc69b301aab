"""Alignment of two tokenizers' ids over the same texts, and which pairs are usual.

Tokens are byte intervals of a text. Sorted by start, the intervals of both
tokenizers are merged while they overlap: where a start reaches the greatest end so far,
both have just ended a token and a new group begins. Inside a group
every token of one side is linked to every one of the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from acceltide.llm.columns import text_groups
from acceltide.llm.pieces import CUT, UNEVEN
from acceltide.session import materialize, shared_work_dir

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


# Pairs that every task gets a copy of: the most frequent ones. Others are joined.
FREQUENT_PAIRS = 1_000_000


def words(text: str) -> list[str]:
    """A text cut at each single space between visible characters. Without
    other spaces, the much faster plain split finds the same places."""
    return CUT.split(text) if text[0] == " " or text[-1] == " " or UNEVEN.search(text) else text.split(" ")


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    visible Latin-1 characters are themselves, the others follow from 256 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


def merged_groups(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Group number of each interval, from 0; overlapping intervals share one."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reach[:-1])
    return group


class PairAligner:
    """Aligns texts piece by piece. Both tokenizers end a token before each
    single space between visible characters, so a word aligns alike wherever it
    stands, and a worker aligns it once.

    A piece's record holds its number of tokens on either side, its groups as text
    and its links as codes, ``id of A * size of B + id of B``.
    """

    _of_paths: dict[tuple[str, str], PairAligner] = {}

    def __init__(self, path_a: str, path_b: str, most_kept: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # their strings are ordinary text
        self.b = SentencePieceProcessor(model_file=path_b)
        self.size_b = self.b.get_piece_size()
        letters = byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for entry, number in vocabulary.items():
            self.bytes_a[number] = bytes(letters.get(c, 0) for c in entry)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.size_b))]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b))
        self.numbers = list(map(str, range(max(len(self.bytes_a), self.size_b))))
        self.most_kept = most_kept
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    @classmethod
    def shared(cls, path_a: str, path_b: str) -> PairAligner:
        """One aligner for each pair of files and Python worker."""
        if (path_a, path_b) not in cls._of_paths:
            cls._of_paths[path_a, path_b] = cls(path_a, path_b)
        return cls._of_paths[path_a, path_b]

    def learn(self, pieces: list[str]) -> dict[str, tuple | None]:
        """Records of pieces, each with a space in front; None where the bytes
        of either side's tokens aren't those of the piece."""
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)]
        ids_b = self.b.encode(pieces, num_threads=1)
        found = dict.fromkeys(pieces)
        sound = [t == b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b))
                 for t, a, b in zip((f" {p}".encode() for p in pieces), ids_a, ids_b, strict=True)]
        if not any(sound):
            return found
        pieces, ids_a, ids_b = (list(compress(rows, sound)) for rows in (pieces, ids_a, ids_b))
        flat = [np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b)]
        lengths = [self.lengths_a[flat[0]], self.lengths_b[flat[1]]]
        ends = [np.cumsum(n) for n in lengths]
        group = merged_groups(np.concatenate([e - n for e, n in zip(ends, lengths, strict=True)]), np.concatenate(ends))
        groups = group[:len(flat[0])], group[len(flat[0]):]
        cuts = [np.searchsorted(g, np.arange(group[-1] + 2)) for g in groups]
        # Every A token with all B tokens of its group.
        partners = np.diff(cuts[1])[groups[0]]
        before = np.cumsum(partners) - partners
        place = np.arange(partners.sum()) - np.repeat(before - cuts[1][groups[0]], partners)
        codes = (np.repeat(flat[0], partners) * self.size_b + flat[1][place]).astype("<u4").tobytes()
        links = np.append(before, partners.sum()).tolist()
        names = [list(map(self.numbers.__getitem__, chain.from_iterable(ids))) for ids in (ids_a, ids_b)]
        sides = [[",".join(n[i:j]) if j - i > 1 else n[i] for i, j in pairwise(c.tolist())]
                 for n, c in zip(names, cuts, strict=True)]
        texts = list(map("|".join, zip(*sides, strict=True)))
        counts = [list(map(len, ids)) for ids in (ids_a, ids_b)]
        tokens = np.cumsum([0, *counts[0]])
        bounds = np.append(groups[0], group[-1] + 1)[tokens].tolist()
        links = (4 * np.append(before, partners.sum())[tokens]).tolist()
        for piece, a, b, (i, j), (k, m) in zip(pieces, *counts, pairwise(bounds), pairwise(links), strict=True):
            found[piece] = a, b, ";".join(texts[i:j]), codes[k:m]
        return found

    def prepare(self, pieces: set[str]) -> dict[str, tuple | None]:
        """Records of at least these pieces. Those not met for long are forgotten."""
        if len(self.known) > self.most_kept:
            self.older, self.known = self.known, {}
        new = pieces.difference(self.known)
        again = new.intersection(self.older)
        self.known.update((p, self.older[p]) for p in again)
        if len(again) < len(new):
            self.known.update(self.learn(list(new - again)))
        return self.known

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, np.ndarray] | None]:
        """For each text: tokens of A and of B, groups and link codes; None if it
        is empty or one side's tokens lose or change a byte."""
        cut = [words(t) if t else [] for t in texts]
        known = self.prepare(set(chain.from_iterable(cut)))
        for pieces in cut:
            records = [known[p] for p in pieces]
            if not records or None in records:
                yield None
            else:
                a, b, groups, codes = zip(*records, strict=True)
                yield sum(a), sum(b), ";".join(groups), np.frombuffer(b"".join(codes), "<u4")


ALIGNED = ("row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs binary, times binary")

SCORED = ("row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "n_best long, count_sum long, pair array<long>, times array<long>")
SCORED_NAMES = [c.split()[0] for c in SCORED.split(", ")]


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align every text (columns ``id`` and ``text``); ``pairs`` holds a text's
    distinct link codes and ``times`` how often each occurs."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = PairAligner.shared(path_a, path_b)
        row = TaskContext.get().partitionId() << 40
        for batch in text_groups(batches, "text"):
            found = []
            for item in aligner.align(batch.column("text").to_pylist()):
                if item is None:
                    found.append((0, 0, 0, 0, "", b"", b""))
                    continue
                a, b, groups, codes = item
                pairs, times = np.unique(codes, return_counts=True)
                found.append((a, b, groups.count(";") + 1, len(codes), hashlib.sha256(groups.encode()).hexdigest(),
                              pairs.tobytes(), times.astype("<u4").tobytes()))
            rows = pa.array(range(row, row + len(found)), pa.int64())
            row += len(found)
            yield pa.RecordBatch.from_arrays([rows, batch.column("id"), *map(pa.array, zip(*found, strict=True))],
                                             [c.split()[0] for c in ALIGNED.split(", ")])

    return docs.select("id", "text").mapInArrow(align, ALIGNED)


def count_pairs(aligned: DataFrame, size_b: int, most_held: int = 4_000_000) -> DataFrame:
    """For each pair of ids, in how many texts it is linked (``n``), and whether
    no other pair with its A id is in more (``best``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], ["pair", "n"])

        for batch in batches:
            held.append(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"))
            size += len(held[-1])
            if size > most_held:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    pairs = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / size_b)))
    return pairs.select("pair", "n", (F.col("n") == most).alias("best"))


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text",
                     frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Align two tokenizers over every whole text and score the links by how
    usual they are in all texts.

    ``path_a`` is a byte-level tokenizer's file, ``path_b`` a SentencePiece model that
    puts a space in front of a text; the first gets that space as well. Returns
    for each row the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` (links to a partner that the A id has in most texts), ``count_sum`` (over
    links, the number of texts with that link) and ``groups_sha256`` (of the groups as
    ``a1,a2|b1;a3|b2``). Texts that are NULL, empty or don't come back byte
    for byte have zeros and an empty hash. A repeated row counts as one more text; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    aligner = PairAligner.shared(path_a, path_b)
    if len(aligner.bytes_a) * aligner.size_b > 1 << 32:
        raise ValueError("the two vocabularies have too many pairs for 32-bit codes")
    folder = shared_work_dir(spark, "token-alignment")
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    align_texts(rows, path_a, path_b).write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    count_pairs(aligned, aligner.size_b).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    top = pairs.orderBy(F.desc("n"), "pair").limit(frequent_pairs).toArrow().sort_by("pair")
    frequent = spark.sparkContext.broadcast([top.column(c).to_numpy() for c in ("pair", "n", "best")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = frequent.value
        for batch in batches:
            texts = batch.column("pairs").to_pylist()
            codes = np.frombuffer(b"".join(texts), "<u4").astype(np.int64)
            times = np.frombuffer(b"".join(batch.column("times").to_pylist()), "<u4").astype(np.int64)
            at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
            hit = known[at] == codes if len(known) else np.zeros(len(codes), bool)
            cuts = np.cumsum([0, *(len(t) // 4 for t in texts)])

            def summed(values: np.ndarray, cuts: np.ndarray = cuts) -> pa.Array:
                return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[cuts]))

            n = np.where(hit, times * counts[at], 0) if len(known) else times * 0
            b = np.where(hit, times * best[at], 0) if len(known) else times * 0
            left = np.concatenate([[0], np.cumsum(~hit)])[cuts].astype(np.int32)
            rare = [pa.ListArray.from_arrays(pa.array(left), pa.array(v[~hit])) for v in (codes, times)]
            keep = [batch.column(c) for c in ("row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")]
            yield pa.RecordBatch.from_arrays([*keep, summed(b), summed(n), *rare], SCORED_NAMES)

    found = aligned.mapInArrow(score, SCORED)
    if top.num_rows == frequent_pairs:  # there may be others
        found = materialize(found)
        rare = found.select("row", F.explode(F.arrays_zip("pair", "times")).alias("link")).select("row", "link.*")
        rare = rare.join(pairs, "pair").groupBy("row").agg(
            F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
        found = found.join(rare, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))})
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
