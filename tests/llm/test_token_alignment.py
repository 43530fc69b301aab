"""Alignment of two tokenizers against whole-text encoding and plain loops."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from acceltide.llm.token_alignment import align_tokenizers, byte_letters

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text):
    """Groups of ids between places where tokens of both sides end."""
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    if not text:
        return []
    letters, sides = byte_letters(), []
    encoded = a.encode(" " + text, add_special_tokens=False)
    sides.append([(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)])
    sides.append([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                  for i in b.encode(text)])
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
        return []
    ends = [set() for _ in sides]
    for side, found in zip(sides, ends, strict=True):
        at = 0
        for _, token in side:
            at += len(token)
            found.add(at)
    cuts = sorted(ends[0] & ends[1])
    groups = [([], []) for _ in cuts]
    for k, side in enumerate(sides):
        at, group = 0, 0
        for number, token in side:
            at += len(token)
            groups[group][k].append(number)
            group += at == cuts[group]
    return groups


def expected(rows):
    groups = [groups_of(text) for _, text in rows]
    links = [[(a, b) for x, y in found for a in x for b in y] for found in groups]
    counts = Counter(pair for found in links for pair in set(found))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    for (doc_id, _), found, pairs in zip(rows, groups, links, strict=True):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found)
        yield (doc_id, sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(pairs),
               sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("frequent", [1_000_000, 3, 1])
def test_equals_plain_alignment(documents, frequent):
    rows = [(1, "The quick brown fox, the lazy dog."), (2, "  two  spaces \n\tand lines "), (3, None), (4, ""), (5, " "),
            (6, "<|endoftext|> is text, <s> too"), (7, "a▁b is not a space"), (8, "日本語 ünïcode 🙂🙂 \x00"), (8, "the fox"),
            (8, "the fox"), (None, "donaudampfschifffahrt " * 400), (9, "x"), (10, "1234567 890 don't")]
    found = align_tokenizers(documents(*rows), *PATHS, frequent_pairs=frequent).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows)))


def test_empty_table(documents, spark):
    assert align_tokenizers(documents((1, "x")).where("false"), *PATHS).count() == 0
