"""Where word or byte sequences of a fixed length repeat across a corpus.

Comparing every window with every other one would move many times the corpus.
Instead each window names its *anchor*, the short run inside it with the
smallest hash. Equal windows have equal anchors at the same place, and windows
next to each other mostly share one, so a text has few of them.

1. Anchors are counted by hash; most occur once and are done with.
2. Texts with repeated anchors send the stretch around each, that is all the
   windows that chose it, to the task for that anchor.
3. There a finder compares the stretches and says which windows have an earlier
   copy. Equal stretches are handled as one.

Finders are exact, so anchors only decide where a comparison happens, never
its outcome. Texts are identified by their id and a hash of id and text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.llm.columns import text_groups
from acceltide.llm.word_hashes import BASE, mixed

LOW = np.uint64((1 << 32) - 1)
# Text whose anchors one task counts, and text whose stretches one task compares.
COUNT_BYTES, COMPARE_BYTES = 32_000_000, 8_000_000
# Units that a finder compares at once; stretches of one anchor stay together.
FINDER_UNITS = 700_000


@dataclass
class Stretches:
    """Distinct stretches of text around anchors, one after another.

    ``units`` holds bytes or word hashes, ``cuts`` the offset of each stretch
    (one more than there are stretches); ``doc`` and ``start`` tell where each
    occurs first.
    """

    units: np.ndarray
    cuts: np.ndarray
    doc: np.ndarray
    start: np.ndarray


# Given stretches, the first and last unit (exclusive) of every part of a
# stretch that is covered by windows with an earlier copy, and the stretch.
Finder = Callable[[Stretches], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class RepeatSearch:
    """What is searched: ``units_of`` turns texts into units and the offset of
    each text, ``window`` is the length that counts, ``gram`` (a power of two)
    that of anchors. ``kind`` is the type in which units travel. With
    ``across`` only copies in documents with a smaller id count."""

    units_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int
    kind: str
    across: bool
    finder: Finder


def gram_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` units, a power of two."""
    total, step = units.astype(np.uint64) + np.uint64(1), 1
    while step < length:
        factor = np.uint64(pow(int(BASE), step, 1 << 64))
        total = total[:-step] * factor + total[step:] if len(total) > step else total[:0]
        step *= 2
    return mixed(total)


def anchors(units: np.ndarray, first: np.ndarray, search: RepeatSearch) -> tuple[np.ndarray, ...]:
    """Text, hash, and first and last window start of every anchor."""
    n = len(units) - search.window + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    grams = gram_hashes(units, search.gram)
    least = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64)  # the leftmost of equal hashes wins
    width, step = search.window - search.gram + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[:step - width], least[width - step:])
    place = (least & LOW).astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    inside = np.arange(n) + search.window <= first[text + 1]
    new = np.ones(n, bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], n) - 1
    begin, end = begin[inside[begin]], end[inside[begin]]
    return text[begin], grams[place[begin]], begin, end


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(buckets, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        if len(part):
            yield int(buckets[part[0]]), part


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)],
                                      [name for name, _ in fields])


PACKED = "target int, ids binary, names binary, sizes binary, data binary"


def _packed(found: list[tuple[int, int, bytes]], targets: int) -> pa.Table:
    """Results for texts (id, name, data), packed into one row for each task
    that gathers them."""
    names = np.array([f[1] for f in found], np.int64)
    out = []
    for target, part in _by_bucket(names % targets if found else names):
        rows = [found[i] for i in part.tolist()]
        out.append((target, np.array([r[0] for r in rows], "<i8").tobytes(), names[part].astype("<i8").tobytes(),
                    np.array([len(r[2]) for r in rows], "<u4").tobytes(), b"".join(r[2] for r in rows)))
    return pa.Table.from_batches([_batch(PACKED, out)])


def _unpacked(group: pa.Table) -> pa.Table:
    """One row per text with all that was found for it."""
    found: dict[tuple[int, int], list[bytes]] = {}
    for ids, names, sizes, data in zip(*(group.column(c).to_pylist() for c in ("ids", "names", "sizes", "data")), strict=True):
        ends = np.cumsum(np.frombuffer(sizes, "<u4")).tolist()
        for doc, name, a, b in zip(np.frombuffer(ids, "<i8").tolist(), np.frombuffer(names, "<i8").tolist(),
                                   [0, *ends], ends, strict=False):
            found.setdefault((doc, name), []).append(data[a:b])
    return pa.Table.from_batches([_batch("id long, row long, data binary",
                                         [(doc, name, b"".join(parts)) for (doc, name), parts in found.items()])])


def covered_by_repeats(docs: DataFrame, search: RepeatSearch, id_col: str, text_col: str) -> DataFrame:
    """Every row's ``id`` and ``text``, with ``parts``: packed pairs of unit
    offsets (unsigned 32 bit) that cover all windows with an earlier copy, in
    no order, or NULL. Rows without an id take no part."""
    text = F.col(f"`{text_col}`")
    # Both joins below use the same columns and key, so the texts are shuffled once.
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text"),
                       F.xxhash64(F.col(f"`{id_col}`"), text).alias("row"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    counting, comparing = int(size // COUNT_BYTES) + 1, int(size // COMPARE_BYTES) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            doc, hashes, _, _ = anchors(*search.units_of(batch.column("text")), search)
            names, out = batch.column("row").to_numpy(), []
            for bucket, part in _by_bucket((hashes % np.uint64(counting)).astype(np.int64)):
                owners, counts = np.unique(doc[part], return_counts=True)
                out.append((bucket, (hashes[part] >> np.uint64(32)).astype("<u4").tobytes(),
                            names[owners].astype("<i8").tobytes(), counts.astype("<u4").tobytes()))
            yield _batch("bucket int, hashes binary, names binary, counts binary", out)

    def repeated(group: pa.Table) -> pa.Table:
        hashes, names, counts = (np.frombuffer(b"".join(group.column(c).to_pylist()), t)
                                 for c, t in (("hashes", "<u4"), ("names", "<i8"), ("counts", "<u4")))
        ordered = np.sort(hashes)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        owner = np.repeat(np.arange(len(names)), counts)
        hit = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes) if len(twice) else ()
        out = [(0, int(names[o]), hashes[hit[p]].tobytes()) for o, p in _by_bucket(owner[hit])] if len(hit) else []
        return _packed(out, comparing)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, "text"):
            units, first = search.units_of(batch.column("text"))
            doc, hashes, begin, end = anchors(units, first, search)
            wanted = np.unique(np.frombuffer(b"".join(batch.column("hashes").to_pylist()), "<u4"))
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            keep = np.flatnonzero(np.isin(short, wanted))
            doc, hashes, begin, end = doc[keep], hashes[keep], begin[keep], end[keep] + search.window
            small = (units if search.kind == "u1" else units >> np.uint64(32)).astype(search.kind)
            ids, names, out = batch.column("id").to_numpy(), batch.column("row").to_numpy(), []
            pack = zstandard.ZstdCompressor(level=1).compress
            for bucket, part in _by_bucket((hashes % np.uint64(comparing)).astype(np.int64)):
                owners, counts = np.unique(doc[part], return_counts=True)
                stretches = b"".join(small[a:b].tobytes() for a, b in zip(begin[part].tolist(), end[part].tolist(), strict=True))
                out.append((bucket, *(pack(x) for x in (
                    short[keep][part].astype("<u4").tobytes(), ids[owners].astype("<i8").tobytes(),
                    names[owners].astype("<i8").tobytes(), counts.astype("<u4").tobytes(),
                    (begin - first[doc])[part].astype("<u4").tobytes(), (end - begin)[part].astype("<u2").tobytes(), stretches))))
            yield _batch(sent, out)

    def compare(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        hashes, ids, names, counts, starts, sizes, units = (
            np.frombuffer(b"".join(unpack(x) for x in group.column(c).to_pylist()), t) for c, t in (
                ("hashes", "<u4"), ("ids", "<i8"), ("names", "<i8"), ("counts", "<u4"), ("starts", "<u4"), ("sizes", "<u2"),
                ("units", search.kind)))
        found = _compare(hashes, np.repeat(ids, counts), np.repeat(names, counts), starts.astype(np.int64),
                         sizes.astype(np.int64), units, search)
        return _packed(found, comparing)

    known = rows.where("id is not null and text is not null")
    lists = (known.mapInArrow(count, "bucket int, hashes binary, names binary, counts binary")
             .groupBy("bucket").applyInArrow(repeated, PACKED)
             .groupBy("target").applyInArrow(_unpacked, "id long, row long, data binary")
             .select("row", F.col("data").alias("hashes")))
    sent = ("bucket int, hashes binary, ids binary, names binary, counts binary, starts binary, sizes binary, "
            "units binary")
    parts = (rows.join(lists, "row").select("id", "row", "text", "hashes").mapInArrow(send, sent)
             .groupBy("bucket").applyInArrow(compare, PACKED)
             .groupBy("target").applyInArrow(_unpacked, "id long, row long, data binary")
             .select("row", F.col("data").alias("parts")))
    return rows.join(parts, "row", "left").select("id", "text", "parts")


def _content_hashes(units: np.ndarray, begin: np.ndarray, sizes: np.ndarray, at_once: int = 10_000) -> np.ndarray:
    """Hash of each stretch; some at a time, which keeps the arrays small."""
    powers = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, BASE))
    out = np.zeros(len(begin), np.uint64)
    for a in range(0, len(begin), at_once):
        size, first = sizes[a:a + at_once], begin[a]
        local = begin[a:a + at_once] - first
        part = units[first:first + local[-1] + size[-1]].astype(np.uint64) + np.uint64(1)
        part *= powers[np.arange(len(part)) - np.repeat(local, size)]
        out[a:a + at_once] = mixed(np.add.reduceat(part, local) + size.astype(np.uint64))
    return out


def _compare(hashes: np.ndarray, ids: np.ndarray, names: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
             units: np.ndarray, search: RepeatSearch) -> list[tuple[int, int, bytes]]:
    """Covered parts of every row in one bucket of stretches."""
    begin = np.cumsum(sizes) - sizes
    content = _content_hashes(units, begin, sizes)
    # Equal stretches side by side, the earliest first; all of an anchor's stretches in one run.
    order = np.lexsort((starts, ids, content, hashes))
    same = np.zeros(len(order), bool)
    same[1:] = (content[order][1:] == content[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    lead = order[~same]
    leader = np.cumsum(~same) - 1
    # A row that is there twice is no earlier copy of itself.
    later = ids[order] > ids[lead][leader]
    if not search.across:
        later |= (ids[order] == ids[lead][leader]) & (starts[order] > starts[lead][leader])
    ranges = [(order[later], starts[order[later]], starts[order[later]] + sizes[order[later]])]

    edges = np.flatnonzero(np.diff(hashes[lead])) + 1
    bounds, filled = [0], np.cumsum(sizes[lead])
    for edge in [*edges.tolist(), len(lead)]:
        if filled[edge - 1] - (filled[bounds[-1] - 1] if bounds[-1] else 0) >= FINDER_UNITS or edge == len(lead):
            bounds.append(edge)
    several = np.zeros(len(lead), bool)  # anchors with different stretches
    several[1:] = hashes[lead][1:] == hashes[lead][:-1]
    several[:-1] |= several[1:]
    for a, b in zip(bounds, bounds[1:], strict=False):
        some = np.flatnonzero(several[a:b]) + a
        if not len(some):
            continue
        at, length = begin[lead[some]], sizes[lead[some]]
        cuts = np.concatenate([[0], np.cumsum(length)])
        gathered = units[np.arange(cuts[-1]) + np.repeat(at - cuts[:-1], length)]
        which, low, high = search.finder(Stretches(gathered, cuts, ids[lead[some]], starts[lead[some]]))
        # What holds for the first occurrence holds for its equals in the same document.
        group = some[which]
        members = np.flatnonzero(~later)
        first_of = np.searchsorted(leader[members], group, "left")
        last_of = np.searchsorted(leader[members], group, "right")
        times = last_of - first_of
        repeat = np.repeat(np.arange(len(group)), times)
        member = order[members[np.repeat(first_of - (np.cumsum(times) - times), times) + np.arange(times.sum())]]
        ranges.append((member, starts[member] + low[repeat], starts[member] + high[repeat]))
    who, low, high = (np.concatenate(c) for c in zip(*ranges, strict=True))
    if not len(who):
        return []
    out = []
    by = np.lexsort((low, names[who], ids[who]))
    who, low, high = who[by], low[by], high[by]
    new = np.flatnonzero((np.diff(names[who]) != 0) | (np.diff(ids[who]) != 0)) + 1
    for a, b in zip([0, *new.tolist()], [*new.tolist(), len(who)], strict=True):
        top = np.maximum.accumulate(high[a:b])
        gap = np.flatnonzero(low[a + 1:b] > top[:-1]) + 1
        pairs = np.column_stack([low[a:b][np.concatenate([[0], gap])], top[np.concatenate([gap - 1, [b - a - 1]])]])
        out.append((int(ids[who[a]]), int(names[who[a]]), pairs.astype("<u4").tobytes()))
    return out


def cover(parts: bytes | None, length: int) -> np.ndarray:
    """True for each unit of a text that lies in one of its parts."""
    pairs = np.frombuffer(parts or b"", "<u4").reshape(-1, 2)
    steps = np.bincount(pairs[:, 0], minlength=length + 1)[:length + 1] - np.bincount(pairs[:, 1], minlength=length + 1)[:length + 1]
    return np.cumsum(steps)[:length] > 0
