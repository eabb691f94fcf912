"""Passages that occur more than once in a corpus, found by blocks at fixed places and removed.

A repeat of `window` words holds a whole block of about half that length, wherever the blocks of a text
begin. So the blocks of every text, end to end, are the index, and every run of so many words is looked
up in it. Hits are extended to both sides: each window around one is compared with all others, and
windows that recur join into maximal repeats.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.common import map_batches, pack, table, unpack
from arenaflow.session import stage

GROUP_WORDS = 2_000_000  # words whose hashes one task compares at once
LEAST_GROUPS = 64
SEEDS = (42, 1337)
SPACE = re.compile(rb"[\x20\x09-\x0d]")
PIECE = 1 << 20  # bytes of a text that are cut into words at once
MIX = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


class WordHashes(dict):
    """64-bit hashes of words, kept while they fit into a bounded table."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: bytes) -> np.ndarray:
        """Hash of every word of a text, which is cut a piece at a time."""
        parts, at = [], 0
        while at < len(text):
            space = SPACE.search(text, at + PIECE)
            end = space.start() if space else len(text)
            words = text[at:end].split()
            parts.append(np.fromiter(map(self.__getitem__, words), np.uint64, len(words)))
            at = end
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def rolling(hashes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of every run of length consecutive values, built from runs of one, two, four and so on."""

    def join(a, b):
        mixed = a * MIX[0] + b * MIX[1]
        mixed ^= mixed >> np.uint64(32)
        return mixed * MIX[2]

    power, size, out = hashes ^ np.uint64(seed), 1, None
    while length:
        if length & 1:
            out = power if out is None else join(out[:max(0, len(out) - size)], power[len(power) - max(0, len(out) - size):])
        length >>= 1
        if length:
            power, size = join(power[:-size], power[size:]), 2 * size
    return out


class Words:
    """The words of a pack's texts in one row of hashes."""

    def __init__(self, rows: bytes, known: WordHashes):
        self.table = unpack(rows)
        each = [known.of(t.as_py() or b"") for t in self.table["text"]]
        self.sizes = np.array([len(h) for h in each], np.int64)
        self.hashes = np.concatenate(each)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes

    def runs(self, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of length words that lies in one text."""
        if len(self.hashes) < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        values = rolling(self.hashes, length, seed)
        whole = np.arange(len(values)) + length <= np.repeat(self.ends, self.sizes)[:len(values)]
        at = np.flatnonzero(whole)
        return at, values[at]

    def offset(self, at: np.ndarray) -> np.ndarray:
        """Place in its own text of each word of the row."""
        return at - np.repeat(self.starts, self.sizes)[at]


def _key(values: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Group and rest of a hash: both together name an anchor."""
    return ((values >> np.uint64(32)) % np.uint64(groups)).astype(np.int32), values.astype("<u4")


def _by_group(pack_id: int, groups: np.ndarray, values: np.ndarray, marks: np.ndarray):
    """Rows of the exchange: for each group the distinct values of a pack, whether each occurs in it twice or
    more (bit 1), and whether one of them carries a mark (bit 0)."""
    order = np.lexsort((values, groups))
    groups, values, marks = groups[order], values[order], marks[order]
    first = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (groups[1:] != groups[:-1])]) if len(values) else np.zeros(0, np.int64)
    flags = np.logical_or.reduceat(marks, first).astype(np.uint8) if len(first) else np.zeros(0, np.uint8)
    flags |= ((np.diff(np.r_[first, len(values)]) > 1) * 2).astype(np.uint8)
    groups, values = groups[first], values[first]
    cuts = np.r_[np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]), len(groups)] if len(groups) else np.zeros(1, np.int64)
    spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
    return pa.RecordBatch.from_arrays([
        pa.array([int(groups[a]) for a, _ in spans], pa.int32()), pa.array([pack_id] * len(spans), pa.int64()),
        pa.array([values[a:b].tobytes() for a, b in spans], pa.binary()),
        pa.array([flags[a:b].tobytes() for a, b in spans], pa.binary())], ["group", "pack", "values", "flags"])


def _recurring(hashes: DataFrame, kind: str) -> DataFrame:
    """Of the packs' values those that occur twice or more and carry a mark somewhere, as (pack, found).

    A value comes once from each pack, however often it occurs there, so that a very frequent passage
    does not make its group large.
    """

    def run(part: pa.Table) -> pa.Table:
        rows = part.combine_chunks()
        values = np.frombuffer(b"".join(rows["values"].to_pylist()), kind)
        flags = np.frombuffer(b"".join(rows["flags"].to_pylist()), np.uint8)
        order = np.argsort(values, kind="stable")
        first = np.flatnonzero(np.r_[True, values[order][1:] != values[order][:-1]])
        times = np.add.reduceat(1 + (flags[order] >> 1), first, dtype=np.int64)
        marked = np.bitwise_or.reduceat(flags[order], first) & 1
        kept = np.empty(len(values), bool)
        kept[order] = np.repeat((times > 1) & (marked > 0), np.diff(np.r_[first, len(values)]))
        ends = np.cumsum([len(v) for v in rows["flags"].to_pylist()])
        found = [values[a:b][kept[a:b]].tobytes() for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())]
        return pa.table({"pack": rows["pack"], "group": rows["group"], "found": pa.array(found, pa.binary())})

    found = hashes.groupBy("group").applyInArrow(run, "pack long, group int, found binary").where("octet_length(found) > 0")
    return found.groupBy("pack").agg(F.collect_list(F.struct("group", "found")).alias("found"))


def drop_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from each text of docs(doc_id, text) the words of every passage that also begins elsewhere.

    A passage is window consecutive words of one text, parted by ASCII white space and compared as they
    are; a second place may lie in the same text and may overlap the first. All places of a passage lose
    it. Returns one row per row of docs: doc_id, n_words, n_removed and text, the kept words joined by one
    space. Null and blank texts have no words. Ids may be null or occur twice. Other columns are ignored.

    Windows are compared by 64 bits and by their group, whose number grows with the corpus: even among
    10^13 windows, less than one pair is expected to be taken for equal by mistake.
    """
    block = (window + 1) // 2
    packs = stage(pack(docs.select("doc_id", F.col("text").cast("binary").alias("text"))), "texts")
    sizes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(LEAST_GROUPS, sizes // 6 // GROUP_WORDS)

    def anchors(batches):
        known = WordHashes()
        for pack_id, rows in _rows(batches):
            words = Words(rows, known)
            at, values = words.runs(block, SEEDS[0])
            yield _by_group(pack_id, *_key(values, groups), words.offset(at) % block == 0)

    def windows(batches):
        known = WordHashes()
        for pack_id, rows, found in _rows(batches):
            words = Words(rows, known)
            at, values = words.runs(block, SEEDS[0])
            group, rest = _key(values, groups)
            hit = np.zeros(len(words.hashes) + 1, np.int64)
            hit[at + 1] = np.isin(group.astype(np.uint64) << np.uint64(32) | rest, np.concatenate(
                [np.frombuffer(f["found"], "<u4").astype(np.uint64) | np.uint64(f["group"] << 32) for f in found]))
            hits = np.cumsum(hit)
            at, values = words.runs(window, SEEDS[0])
            near = hits[at + window - block + 1] > hits[at]
            other = words.runs(window, SEEDS[1])[1][near]
            yield _by_group(pack_id, (other % np.uint64(groups)).astype(np.int32), values[near], np.ones(near.sum(), bool))

    def kept(batches):
        known = WordHashes()
        for _, rows, found in _rows(batches):
            words = Words(rows, known)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            if found:
                at, values = words.runs(window, SEEDS[0])
                again = at[np.isin(values, np.concatenate([np.frombuffer(f["found"], "<u8") for f in found]))]
                change[again] += 1
                change[again + window] -= 1
            keep = np.cumsum(change)[:-1] == 0
            removed = words.sizes - np.diff(np.r_[0, np.cumsum(keep)][np.r_[words.starts, len(keep)]])
            for at in range(0, len(words.sizes), 500):
                part = range(at, min(at + 500, len(words.sizes)))
                texts = [_joined(words.table["text"][i].as_py(), keep[words.starts[i]:words.ends[i]]) for i in part]
                yield pa.RecordBatch.from_arrays(
                    [words.table["doc_id"].slice(at, len(part)).combine_chunks(), pa.array(words.sizes[part.start:part.stop]),
                     pa.array(removed[part.start:part.stop]), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])

    hashes = "group int, pack long, values binary, flags binary"
    hits = _recurring(map_batches(packs.select("pack", "rows"), anchors, hashes), "<u4")
    near = map_batches(packs.join(hits, "pack").select("pack", "rows", "found"), windows, hashes)
    repeats = _recurring(near, "<u8")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(packs.join(repeats, "pack", "left").select("pack", "rows", "found"), kept,
                       f"doc_id {kind}, n_words long, n_removed long, text string")


def _rows(batches):
    """The rows of Arrow batches as tuples."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(c[i].as_py() for c in batch.columns)


def _joined(text: bytes | None, keep: np.ndarray) -> bytes:
    words = (text or b"").split()
    return b" ".join(words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k])


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 35 words that occur elsewhere are removed."""
    kept = drop_repeats(table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
