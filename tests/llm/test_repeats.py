"""Removal of repeated passages against a brute-force version, on made-up rows."""

import random
from collections import Counter

import pytest

from arenaflow.llm import repeats
from tests.llm.test_operators import sentence


def brute_force(texts, window):
    """(words, removed words, kept text) of each text."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("window", [35, 8, 1])
def test_equals_brute_force(spark, window):
    rng = random.Random(window)
    passages = [sentence(rng, n) for n in (34, 35, 36, 60, 200)]
    texts = [" ".join(rng.choice([sentence(rng, rng.randint(1, 60)), rng.choice(passages)]) for _ in range(rng.randint(1, 5))) for _ in range(120)]
    texts += [texts[0], texts[0], None, "", " \n\t", "a " * 34, "b " * 35, "c " * 36, "é 中\x1f😀\x0b" * 40, sentence(rng, 40_000) + passages[1]]
    docs = spark.createDataFrame([(i if i % 7 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = repeats.drop_repeats(docs.repartition(5), window)
    assert found.columns == ["doc_id", "n_words", "n_removed", "text"]
    expected = [(i if i % 7 else None, *row) for i, row in enumerate(brute_force(texts, window))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_an_empty_table_stays_empty(spark):
    assert repeats.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rolling_hashes_tell_runs_apart():
    known = repeats.WordHashes()
    row = known.of(b"a b c d e a b c d e b a")
    for length in range(1, 13):
        values = repeats.rolling(row, length, 1)
        words = b"a b c d e a b c d e b a".split()
        runs = [tuple(words[i:i + length]) for i in range(13 - length)]
        assert len(values) == len(runs) and len(set(values.tolist())) == len(set(runs))
