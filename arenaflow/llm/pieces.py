"""Encoding texts by their repeated pieces, so that a tokenizer sees each distinct piece once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

# Byte-level tokenizers start a new match at every space that a non-space follows, so a text may be cut there.
CUT = re.compile(r" (?=\S)")
LOOSE = re.compile(r" (?:\s|$)")


def cut(text: str) -> list[str]:
    """Pieces whose encodings, put together, are the text's; each but the first lacks its leading space."""
    return CUT.split(text) if LOOSE.search(text) else text.split(" ")


class PieceEncoder:
    """Encodes texts through a store of encoded pieces.

    encode_all turns a list of strings into packed ids, one bytes object each. The store is emptied
    when it holds most pieces, which bounds a worker's memory. Workers are used again, so a large store
    should be cleared when a task ends.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]], most: int = 600_000):
        self.encode_all, self.most = encode_all, most
        self.known: dict[str, bytes] = {}

    def clear(self) -> None:
        self.known = {}

    def encode(self, texts: list[str | None], characters: int = 250_000) -> Iterator[bytes]:
        """Packed ids of each text, in order; a null text has none.

        Texts are taken in groups of about so many characters, so that long ones never pile up.
        """
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= characters:
                yield from self._encode(group)
                group, size = [], 0
        if group:
            yield from self._encode(group)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        parts = [cut(t) for t in texts]
        if len(self.known) > self.most:
            self.clear()
        # The first piece of a text has no space before it, and is encoded by itself.
        first = self.encode_all([p[0] for p in parts])
        new = list(set().union(*(p[1:] for p in parts)).difference(self.known))
        self.known.update(zip(new, self.encode_all([" " + p for p in new])))
        get = self.known.__getitem__
        for head, part in zip(first, parts):
            yield head + b"".join(map(get, part[1:]))
