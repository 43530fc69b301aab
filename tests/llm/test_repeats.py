"""Substring dedup against plain Python over all windows."""

import hashlib
import random

import numpy as np
import pytest

from acceltide.llm.byte_repeats import maximal_repeats, remove_repeated_bytes
from acceltide.llm.word_repeats import remove_repeated_words

WORDS = ["tree", "stone", "river", "a", "the", "of", "Straße", "naïve", "x1"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    shared, other = sentence(rng, 60), sentence(rng, 25)
    rows = [(i, " ".join([sentence(rng, rng.randrange(40)), rng.choice([shared, other, shared[7:200], ""]),
                          sentence(rng, rng.randrange(40))])) for i in range(40)]
    return rows + [(40, shared), (41, shared), (42, other + " " + other), (43, ""), (44, None), (45, "w " * 3000),
                   (46, shared), (46, shared), (None, shared)]


def kept_bytes(rows, window=50):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - window + 1 if doc is not None else 0):
            first[data[i:i + window]] = min(doc, first.get(data[i:i + window], doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1 if doc is not None else 0):
            if first[data[i:i + window]] < doc:
                gone[i:i + window] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out.append((doc, len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    return out


def kept_words(rows, window=20):
    first, out = {}, []
    for doc, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1 if doc is not None else 0):
            key = tuple(words[i:i + window])
            first[key] = min((doc, i), first.get(key, (doc, i)))
    for doc, text in rows:
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1 if doc is not None else 0):
            if first[tuple(words[i:i + window])] < (doc, i):
                gone[i:i + window] = [True] * window
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        out.append((doc, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def by_text(rows):
    return sorted(rows, key=str)


def test_bytes_equal_all_windows(documents, texts):
    out = remove_repeated_bytes(documents(*texts)).select("doc_id", "n_bytes", "n_removed", "kept_sha256").collect()
    assert by_text(map(tuple, out)) == by_text(kept_bytes(texts))


def test_words_equal_all_windows(documents, texts):
    out = remove_repeated_words(documents(*texts)).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert by_text(map(tuple, out)) == by_text(kept_words(texts))


def test_a_repeated_row_is_no_earlier_copy_of_itself(documents):
    rng = random.Random(8)
    alone, inner = sentence(rng, 70), sentence(rng, 30)
    rows = [(1, alone), (1, alone), (2, inner + " " + inner), (2, inner + " " + inner),
            (3, "one " + sentence(rng, 30)), (4, alone[:300])]
    rows += [(3, rows[4][1] + " more"), (3, rows[4][1] + " words")]
    out = remove_repeated_words(documents(*rows)).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert by_text(map(tuple, out)) == by_text(kept_words(rows))
    assert [r["n_removed"] for r in out if r["doc_id"] == 1] == [0, 0]


def test_empty_table(documents, spark):
    none = documents((1, "x")).limit(0)
    assert remove_repeated_bytes(none).count() == remove_repeated_words(none).count() == 0


def test_maximal_repeats_list_all_occurrences():
    rng = random.Random(2)
    strings = ["".join(rng.choice("ab") for _ in range(rng.randrange(5, 40))) for _ in range(12)]
    cuts = np.cumsum([0] + [len(s) for s in strings])
    data = np.frombuffer("".join(strings).encode(), np.uint8)
    found = {}
    for length, places, owners in maximal_repeats(data, cuts, 4):
        start = places[0] - cuts[owners[0]]
        found[strings[owners[0]][start:start + length]] = sorted((int(o), int(p - cuts[o])) for p, o in zip(places, owners, strict=True))
    wanted = {}
    for i, s in enumerate(strings):
        for a in range(len(s)):
            for b in range(a + 4, len(s) + 1):
                wanted.setdefault(s[a:b], []).append((i, a))

    def differ(text, where, side):
        at = [(strings[i][a - 1] if a else (i, a)) if side < 0 else
              (strings[i][a + len(text)] if a + len(text) < len(strings[i]) else (i, a)) for i, a in where]
        return len(set(at)) > 1

    wanted = {t: w for t, w in wanted.items() if len(w) > 1 and differ(t, w, -1) and differ(t, w, 1)}
    assert found == wanted
