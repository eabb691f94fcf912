"""Language identification: first the language family, then linear classifiers within it."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from arenaflow.llm.common import map_batches, table

# Families of languages by ISO 639-1 code; any other label is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
DIMENSIONS = 4096
UNKNOWN = "und"
# Letters of ASCII in lower case and all bytes of other characters; anything else counts as a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def profile(text: str | None) -> np.ndarray | None:
    """Hashed counts of a text's two- and three-byte sequences, as a unit vector; None without letters."""
    if not text or not re.search("[A-Za-z]", text) and not any(map(str.isalpha, text)):
        return None
    clean = b" ".join(text.encode("utf-8", "replace").translate(LETTERS).split())
    codes = np.frombuffer(b" " + clean + b" ", np.uint8).astype(np.uint32)
    two = codes[:-1] << 8 | codes[1:]
    grams = np.concatenate([two, (two[:-1] << 8 | codes[2:]) + np.uint32(1 << 24)])
    counts = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    roots = np.sqrt(counts.astype(np.float32))
    return roots / np.linalg.norm(roots)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 150) -> np.ndarray:
    """Weights (the last is the intercept) of a linear support vector machine with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    # All in single precision: a mixed product would copy x to double precision in every step.
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = past = np.zeros(x.shape[1], np.float32)
    rate = 1 / (1 + 4 * cost)
    for step in range(steps):  # accelerated gradient descent
        ahead = w + step / (step + 3) * (w - past)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        past, w = w, ahead - rate * (ahead - 2 * cost * (x.T @ (share * slack * y)))
    return w


class LanguageModel:
    """Pairwise classifiers between families, and between the languages of each family."""

    def __init__(self, x: np.ndarray, labels: list[str]):
        langs = np.array(labels)
        families = np.array([FAMILY_OF.get(v, v) for v in labels])
        self.levels = {"": self._fit(x, families)}
        for family in set(families.tolist()):
            own = families == family
            self.levels[family] = self._fit(x[own], langs[own])

    @staticmethod
    def _fit(x: np.ndarray, labels: np.ndarray):
        classes = sorted(set(labels.tolist()))
        pairs = list(combinations(range(len(classes)), 2))
        weights = []
        for a, b in pairs:
            own = (labels == classes[a]) | (labels == classes[b])
            weights.append(fit_svm(x[own], labels[own] == classes[a]))
        return classes, pairs, np.array(weights).reshape(len(pairs), x.shape[1] + 1).T

    def _choose(self, level: str, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        classes, pairs, weights = self.levels[level]
        sure = 1 / (1 + np.exp(-4 * (x @ weights[:-1] + weights[-1])))
        votes = np.zeros((len(x), len(classes)))
        for k, (a, b) in enumerate(pairs):
            votes[:, a] += sure[:, k]
            votes[:, b] += 1 - sure[:, k]
        best = votes.argmax(1)
        return np.array(classes, object)[best], votes.max(1) / max(1, len(classes) - 1) if pairs else np.ones(len(x))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each profile: the lower score of the two levels."""
        family, score = self._choose("", x)
        lang = family.copy()
        for name in set(family.tolist()):
            own = family == name
            lang[own], inner = self._choose(name, x[own])
            score[own] = np.minimum(score[own], inner)
        return lang, score


def train(labelled: DataFrame, rows_per_language: int = 1000) -> LanguageModel | None:
    """Fit on about rows_per_language rows of labelled(doc_id, text, lang) for each language.

    Rows are taken by a hash of doc_id, so the same table gives the same model. Only the sample's
    profiles reach the driver. Rows with a null lang or a text without letters teach nothing; None if
    no row is left.
    """
    labelled = labelled.where("lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, rows_per_language / n)))
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    sample = labelled.where(place < share[F.col("lang")]).select("lang", "text")

    def run(batches):
        for batch in batches:
            rows = [(k, v) for k, v in zip(batch.column(0).to_pylist(), map(profile, batch.column(1).to_pylist()))
                    if v is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in rows], pa.string()), pa.array([v.tobytes() for _, v in rows], pa.binary())],
                ["lang", "profile"])

    rows = sorted((r["lang"], bytes(r["profile"])) for r in map_batches(sample, run, "lang string, profile binary").collect())
    if not rows:
        return None
    return LanguageModel(np.frombuffer(b"".join(p for _, p in rows), np.float32).reshape(len(rows), -1), [k for k, _ in rows])


def identify(docs: DataFrame, model: LanguageModel | None, chunk: int = 500) -> DataFrame:
    """Add lang_pred and score to the rows of docs(text, ...), from the whole text alone.

    A null text, one without letters, and any text under no model get `und` with score 0. Columns of
    docs already called lang_pred or score are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    source = docs.select(*(F.col(f"`{c}`") for c in kept))
    at = kept.index("text")

    def run(batches):
        for batch in (b.slice(i, chunk) for b in batches for i in range(0, b.num_rows, chunk)):
            found = [profile(t) for t in batch.column(at).to_pylist()] if model else [None] * batch.num_rows
            known = [i for i, v in enumerate(found) if v is not None]
            langs, scores = [UNKNOWN] * len(found), [0.0] * len(found)
            if known:
                for i, lang, score in zip(known, *model.predict(np.stack([found[i] for i in known]))):
                    langs[i], scores[i] = str(lang), float(score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])

    schema = StructType([*source.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return map_batches(source, run, schema)


def held_out():
    """One document in five, by a checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model fitted on four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    found = identify(docs.select("doc_id", "text"), train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
