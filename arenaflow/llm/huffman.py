"""Canonical, length-limited Huffman coding of token ids."""

from __future__ import annotations

import numpy as np

MAX_BITS = 20


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code, the best under max_bits (package-merge); every count must be positive."""
    if len(counts) > 1 << max_bits:
        raise ValueError("more symbols than codes of this length")
    order = np.argsort(counts, kind="stable")
    leaves, merged, levels = counts[order], np.zeros(0, np.int64), []
    for _ in range(max_bits):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        levels.append(rank < len(leaves))
    lengths, take = np.zeros(len(counts), np.uint8), 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return np.maximum(lengths, 1)


class Code:
    """Canonical code for ids with the given code lengths: both lists follow from the lengths alone."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.bits = ids[order].astype(np.uint32), lengths[order].astype(np.int64)
        self.longest = int(self.bits[-1])
        span = np.int64(1) << (self.longest - self.bits)  # table entries that begin with the code
        self.codes = ((np.cumsum(span) - span) >> (self.longest - self.bits)).astype(np.uint64)
        self.span = span
        self.place = np.zeros(int(self.ids.max()) + 1, np.int64)
        self.place[self.ids] = np.arange(len(ids))
        self.table: np.ndarray | None = None

    def encode(self, ids: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
        """Bit stream of ids, and the bit offset at which every block of that many ids begins."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        at = self.place[ids]
        bits, codes = self.bits[at], self.codes[at]
        ends = np.cumsum(bits)
        starts = ends - bits
        word, free = starts >> 6, 64 - (starts & 63) - bits  # free < 0: the code runs into the next word
        out = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
        high = np.where(free >= 0, codes << np.maximum(free, 0).astype(np.uint64), codes >> np.maximum(-free, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(high, first)
        over = np.flatnonzero(free < 0)
        out[word[over] + 1] |= codes[over] << (64 + free[over]).astype(np.uint64)
        return out.astype(">u8").tobytes()[:int(ends[-1] + 7) >> 3], starts[::block].copy()

    def decode(self, data: bytes, offsets: np.ndarray, block: int, count: int) -> np.ndarray:
        """The count ids of a bit stream. All blocks are read side by side, one id of each at a time."""
        if self.table is None:
            self.table = np.repeat(np.arange(len(self.ids)), np.append(self.span[:-1], (1 << self.longest) - self.span[:-1].sum()))
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        out, at, last = np.empty((block, len(offsets)), np.uint32), offsets.copy(), len(window) - 1
        for step in range(min(block, count)):
            seen = window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)
            symbol = self.table[seen >> np.uint32(32 - self.longest)]
            out[step] = self.ids[symbol]
            at += self.bits[symbol]
        return out.T.reshape(-1)[:count]
