"""Fast encoding of many texts with one tokenizer.

A byte-level tokenizer never joins text across a single space between two
visible characters, so a text can be cut there and its pieces encoded one by
one. Words repeat a lot; a worker encodes each piece once and keeps its ids.
New pieces of many texts are encoded in one go, joined by spaces again: only the
first id of a piece starts with a space, which tells where the next one begins.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

CUT = re.compile(r"(?<=\S) (?=\S)")
# A space beside other white space. As it begins with a plain space, the search skips from one to the next.
UNEVEN = re.compile(r" (?:\s|(?<=\s ))")
LONGEST_KEPT = 64
# New pieces that are joined to one text, and characters of text that are cut up at once.
JOINED, AT_ONCE = 500, 1 << 20
SPACE = "Ġ"  # how byte-level vocabularies write a space


class PieceEncoder:
    """Encodes texts to ids, as bytes of little-endian unsigned 32-bit integers.

    The result equals ``Tokenizer.encode(text, add_special_tokens=False)``.
    Texts that hold the string of a special token go to the tokenizer whole.
    """

    _of_path: dict[str, PieceEncoder] = {}

    def __init__(self, path: str, most_kept: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.most_kept = most_kept
        self.known: dict[str, bytes] = {}  # pieces that follow a space

    @classmethod
    def shared(cls, path: str) -> PieceEncoder:
        """One encoder for each tokenizer file and Python worker."""
        if path not in cls._of_path:
            cls._of_path[path] = cls(path)
        return cls._of_path[path]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces that follow a space and begin and end with a visible character."""
        spaced = [p for p in pieces if " " in p]
        found = dict(zip(spaced, self._ids([" " + p for p in spaced]), strict=True)) if spaced else {}
        pieces = [p for p in pieces if p not in found]
        for a in range(0, len(pieces), JOINED):
            some = pieces[a:a + JOINED]
            data = self._ids([" " + " ".join(some)])[0]
            begins = (4 * np.flatnonzero(self.opens[np.frombuffer(data, "<u4")])).tolist()
            if len(begins) == len(some):
                begins.append(len(data))
                found.update({p: data[begins[i]:begins[i + 1]] for i, p in enumerate(some)})
            else:  # a vocabulary that splits the space off or joins it to other signs
                found.update(zip(some, self._ids([" " + p for p in some]), strict=True))
        return found

    def _cut(self, text: str | None) -> tuple[str, list[str], str]:
        """A text's beginning, the pieces that follow a space, and its end where
        that has white space behind it."""
        if not text or any(s in text for s in self.specials):
            return text or "", [], ""
        # Without neighbouring spaces, the much faster plain split finds the same places.
        first, *rest = CUT.split(text) if UNEVEN.search(text) else text.split(" ")
        last = " " + rest.pop() if rest and (not rest[-1] or rest[-1][-1].isspace()) else ""
        return first, rest, last

    def encode_all(self, texts: Iterable) -> Iterator[bytes]:
        """Ids of each text (strings or Arrow values); NULL texts are encoded as empty ones."""
        some, size = [], 0
        for text in texts:
            some.append(text if text is None or isinstance(text, str) else text.as_py())
            size += len(some[-1] or "")
            if size >= AT_ONCE:
                yield from self._encode_some(some)
                some, size = [], 0
        yield from self._encode_some(some)

    def _encode_some(self, texts: list[str | None]) -> list[bytes]:
        cut = [self._cut(t) for t in texts]
        ends = [end for first, _, last in cut for end in (first, last) if end]
        ends = iter(self._ids(ends) if ends else ())
        known = self.known
        new = set().union(*(rest for _, rest, _ in cut)).difference(known)
        if new:
            if len(known) + len(new) > self.most_kept:  # what was met first is mostly frequent
                self.known = dict(islice(known.items(), self.most_kept // 2))
            learned = self._learn(new)
            known |= learned
            if self.known is not known:
                self.known |= learned
        out = [b"".join((next(ends) if first else b"", *map(known.__getitem__, rest), next(ends) if last else b""))
               for first, rest, last in cut]
        for piece in new:
            if len(piece) > LONGEST_KEPT:
                del self.known[piece]
        return out

    def encode(self, text: str | None) -> bytes:
        """Ids of one text."""
        return self._encode_some([text])[0]
