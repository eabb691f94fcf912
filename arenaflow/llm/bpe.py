"""Byte-level BPE encoding by replaying the merges over a corpus, and decoding."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from arenaflow.llm.common import map_batches, table
from arenaflow.llm.pieces import PieceEncoder

# The split pattern of the rank files: a merge never crosses from one match to the next.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Contents of a rank file; folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class MergeReplay:
    """Merges of a vocabulary, applied to many words at once."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line)
        self.rank = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.end = max(self.token) + 1  # parts words; merges with nothing
        self.gone = self.end + 1  # a place whose token went into the one before it
        self.base = self.end + 2  # a pair of tokens a, b is written as a * base + b
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)])
        self.merged: dict[int, int] = {}
        self.pieces = PieceEncoder(self.encode_pieces)

    def forget(self) -> None:
        """Give back the memory of encoded pieces and known merges."""
        self.merged = {}
        self.pieces.clear()

    def merge(self, pair: int) -> int:
        """Rank of the token that a pair makes, -1 if there is none."""
        a, b = divmod(pair, self.base)
        rank = -1 if max(a, b) >= self.end else self.rank.get(self.token[a] + self.token[b], -1)
        self.merged[pair] = rank
        return rank

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word.

        All words lie in one row of tokens. An inverted index holds, for each merge, the positions of
        its token pairs. Merges are taken in rank order; each changes only its own positions and enters
        the pairs that its neighbours now form.
        """
        if len(self.merged) > 300_000:
            self.merged = {}
        sizes = np.array([len(w) for w in words], np.int64)
        tokens = np.full(int(sizes.sum()) + len(words) + 2, self.end)
        starts = np.cumsum(sizes + 1) - sizes
        inner = np.ones(len(tokens), bool)
        inner[0] = inner[-1] = False
        inner[starts + sizes] = False
        tokens[inner] = self.byte[np.frombuffer(b"".join(words), np.uint8)]

        pairs, group = np.unique(tokens[:-1] * self.base + tokens[1:], return_inverse=True)
        known, merge, base, gone = self.merged.get, self.merge, self.base, self.gone
        ranks = np.array([merge(p) for p in pairs.tolist()])[group]
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0):]
        cuts = np.flatnonzero(np.diff(ranks[order])) + 1
        index = {int(ranks[part[0]]): part.tolist() for part in np.split(order, cuts) if len(part)}
        row, after, before = tokens.tolist(), list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue = sorted(index)
        while queue:
            rank = heappop(queue)
            for i in sorted(index.pop(rank)):
                j = after[i]
                if known(row[i] * base + row[j]) != rank:
                    continue  # an earlier merge took one of the two
                row[i], row[j] = rank, gone
                after[i] = k = after[j]
                before[k] = i
                h = before[i]
                for at, pair in ((h, row[h] * base + rank), (i, rank * base + row[k])):
                    new = known(pair)
                    if new is None:
                        new = merge(pair)
                    if new >= 0:
                        if new in index:
                            index[new].append(at)
                        else:
                            index[new] = [at]
                            heappush(queue, new)
        tokens = np.array(row)
        ends = np.cumsum((tokens < self.end) * 4)
        packed = tokens[tokens < self.end].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(ends[starts - 1].tolist(), ends[starts + sizes].tolist())]

    def encode_pieces(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, every match of the split pattern encoded by itself."""
        split = regex.compile(PATTERN).findall
        words = [split(t) for t in texts]
        distinct = list(set().union(*words))
        known = dict(zip(distinct, self.encode_words([w.encode("utf-8", "replace") for w in distinct])))
        return [b"".join([known[w] for w in part]) for part in words]


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> MergeReplay:
    """The merges of a rank file, kept for a worker's later tasks."""
    return MergeReplay(ranks)


def _with(docs: DataFrame, read: str, steps: list[tuple], end=lambda: None) -> DataFrame:
    """Add a column to docs for each of steps (name, type, make), a batch at a time.

    The first make gets the values of column read, each later one those of the column before its own. end
    is called after a task's last batch.
    """
    names = [name for name, _, _ in steps]
    source = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in names))
    at = source.columns.index(read)

    def run(batches):
        for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            made = [batch.column(at)]
            for _, _, make in steps:
                made.append(make(made[-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *made[1:]], [*batch.schema.names, *names])
        end()

    return map_batches(source, run, StructType([*source.schema, *(StructField(name, kind) for name, kind, _ in steps)]))


def _encoding(ranks: bytes) -> tuple:
    def make(texts):
        packed = list(vocabulary(ranks).pieces.encode(texts.to_pylist()))
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return "token_ids", ArrayType(IntegerType()), make


def _decoding(ranks: bytes) -> tuple:
    def make(ids):
        token = vocabulary(ranks).token.__getitem__
        return pa.array([b"".join(map(token, v.values.to_numpy(zero_copy_only=False).tolist())) if v.is_valid else b""
                         for v in ids], pa.binary())

    return "decoded", BinaryType(), make


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add token_ids, the BPE token ids of the whole text, to docs(text, ...).

    A null or empty text has no tokens. A column of docs already called token_ids is replaced.
    """
    return _with(docs, "text", [_encoding(ranks)], lambda: vocabulary(ranks).forget())


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Add decoded, the bytes that token_ids stand for, to tokens(token_ids, ...); null ids give no bytes.

    A column already called decoded is replaced. An id outside the vocabulary is an error.
    """
    return _with(tokens, "token_ids", [_decoding(ranks)])


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """`encode`, then `decode`, in one pass: each task then needs one Python worker and not two."""
    return _with(docs, "text", [_encoding(ranks), _decoding(ranks)], lambda: vocabulary(ranks).forget())


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes decoded from them."""
    ranks = rank_file(tokenizer_dir)
    tokens = encode_and_decode(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
