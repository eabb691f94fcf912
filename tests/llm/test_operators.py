"""Corpus operators against brute force and exact round trips, on made-up rows with odd ones among them."""

import base64
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from arenaflow.llm import bpe, decontamination, language, licenses, sharding, simhash, sketches, token_store, warc
from arenaflow.llm.graph import _to_smallest, components
from arenaflow.llm.huffman import Code, code_lengths
from arenaflow.llm.windows import shingles
from arenaflow.session import fresh_location, stage

DOCS = "doc_id long, text string, lang string, source string"


def sentence(rng, words):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, null, empty, blank and long texts, and a null id."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4] + " end", None, "", "  \n", "!!!", "é 中 😀", sentence(rng, 30_000)]
    return [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)] + [(None, "no id", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).cache()


def test_near_duplicates_equal_brute_force(spark, rows, docs):
    found = {r["doc_id"]: (r["simhash"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.simhash(t and t.encode(), 3) for i, t, *_ in rows}
    group = {i: i for i in prints if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if (prints[a] ^ prints[b] & (1 << 64) - 1).bit_count() <= 2 or prints[a] == prints[b]:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    assert {i: v for i, v in found.items() if i is not None} == {i: (prints[i], group[i]) for i in group}
    assert found[60][1] == found[61][1] == 3 and found[63][0] == 0


def test_every_pair_within_the_distance_is_found(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(20)]
    prints = sorted({b ^ f for b in base for f in [0, 1, 3, 1 << 62, (1 << 40) + (1 << 3), 7, 0xFF]})
    found = {tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(p, p) for p in prints], "node long, simhash long"), 2).collect()}
    assert found == {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}


def test_the_fingerprint_index_is_never_broadcast(spark):
    pairs = simhash.near_pairs(stage(spark.createDataFrame([(1, 1), (2, 3)], "node long, simhash long")), 2)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_copies_of_the_smallest_neighbours_are_never_broadcast(spark):
    tied = _to_smallest(stage(spark.createDataFrame([(2, 1), (3, 2), (2, 3)], "node long, other long")))
    assert "Broadcast" not in tied._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, tied.select("node", "other", "least").collect())) == [(2, 1, 1), (2, 3, 1), (3, 2, 2)]


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).distinct().collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_bpe_equals_the_library_and_decodes_exactly(spark, rows, docs):
    ranks = bpe.rank_file()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    found = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    for i, text, *_ in rows:
        assert found[i]["token_ids"] == library.encode_ordinary(text or "") and bytes(found[i]["decoded"]) == (text or "").encode()
    rng, pieces = random.Random(3), bpe.vocabulary(ranks).pieces
    for _ in range(500):
        text = "".join(rng.choices(["  ", "\n", " ", " a", "the", "é", "中", "1", "'s", "!", "aaa", "\x85", "　", "😀"], k=rng.randint(0, 20)))
        assert np.frombuffer(next(pieces.encode([text])), "<u4").tolist() == library.encode_ordinary(text)


def test_token_store_round_trip(spark, rows, docs):
    from tokenizers import Tokenizer

    definition, path = token_store.tokenizer_file(), fresh_location(spark, "tokens")
    token_store.write_store(docs, path, definition)
    found = {r["doc_id"]: r for r in token_store.read_store(spark, path).collect()}
    library, start = Tokenizer.from_str(definition), 0
    for i, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i]["start"] == start and np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        start += len(ids)
    empty = fresh_location(spark, "tokens")
    token_store.write_store(docs.limit(0), empty, definition)
    assert token_store.read_store(spark, empty).isEmpty()


@pytest.mark.parametrize("counts", [[1], [1, 1], [5, 1, 1], [2**i for i in range(40)], list(range(1, 3000))])
def test_huffman_round_trip_within_the_length_limit(counts):
    lengths = code_lengths(np.array(counts), 15)
    assert lengths.max() <= 15 and sum(2.0 ** -int(n) for n in lengths) <= 1
    code, rng = Code(np.arange(len(counts)) * 3, lengths), np.random.default_rng(1)
    ids = (rng.integers(0, len(counts), 5000) * 3).astype(np.uint32)
    bits, offsets = code.encode(ids, 64)
    assert (code.decode(bits, offsets, 64, len(ids)) == ids).all()


def test_benchmark_items_and_licenses_are_found(spark, rows):
    item, other = sentence(random.Random(8), 30), sentence(random.Random(9), 12)
    texts = [f"{rows[0][1]} {item.upper()}!\n{rows[1][1]}", f"{item} {rows[2][1]} {other}", " ".join(item.split()[:14]), rows[5][1], None, "",
             f"x. Released under the MIT\nLicense. {other}", " ".join(item.split()[1:])]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, hashes string")
    items = spark.createDataFrame([(0, item), (1, other), (2, None), (3, "")], "item_id long, text string")
    leaks = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(table, items).collect()}
    assert leaks == {(0, 0), (1, 0), (1, 1), (6, 1), (7, 0)}
    assert decontamination.contaminated(table, items.limit(0)).isEmpty()
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    assert [(r["doc_id"], r["license"]) for r in licenses.licensed(table, notices).collect()] == [(6, "MIT")]


def test_similar_notices_are_told_apart_at_every_place(spark):
    gpl = "This work is licensed under the GNU General Public License, version {}."
    filler = sentence(random.Random(4), 40)
    texts = [gpl.format(3), gpl.format(2), f"{gpl.format(3)} {filler} {gpl.format(2)}", f"{filler} {gpl.format(2)} {filler} {gpl.format(2)}", filler]
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    found = licenses.licensed(docs, spark.createDataFrame(licenses.NOTICES, "license string, text string")).collect()
    assert {(r["doc_id"], r["license"], r["start_shingle"], r["containment"]) for r in found} == {
        (None, "GPL-3.0-only", 0, 1), (1, "GPL-2.0-only", 0, 1), (2, "GPL-3.0-only", 0, 1), (2, "GPL-2.0-only", 52, 1), (3, "GPL-2.0-only", 40, 1)}
    assert len(found) == 5


def test_whole_license_texts_and_standard_headers_are_told_apart(spark):
    header = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License
        as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
    texts = [t for t in licenses.known_templates() if t not in licenses.NOTICES]
    texts += [("GPL-2.0-or-later", header.format("General", 2)), ("GPL-3.0-or-later", header.format("General", 3)),
              ("LGPL-2.1-or-later", header.format("Lesser General", "2.1")), ("AGPL-3.0-or-later", header.format("Affero General", 3))]
    docs = spark.createDataFrame([(i, f"Copyright (c) A. Name\n{t}\nint main() {{}}") for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = licenses.licensed(docs, spark.createDataFrame(licenses.known_templates(), "license string, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, name) for i, (name, _) in enumerate(texts)]
    assert {"ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense", "AGPL-3.0-only", "LGPL-2.1-only"} < {name for name, _ in texts}


def test_containment_equals_brute_force_over_all_windows(spark):
    rng = random.Random(6)
    words = [w for w in dict.fromkeys(sentence(rng, 90).split())]
    template = words[:40] + words[:8] + words[40:60]
    texts = []
    for _ in range(40):
        text = list(template)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 2)] = rng.choices(words, k=rng.randint(0, 3))
        texts.append(rng.choices(words, k=rng.randint(0, 9)) + text + rng.choices(words, k=rng.randint(0, 9)))

    def parts(text):
        return [tuple(text[i:i + 5]) for i in range(len(text) - 4)]

    own, expected = parts(template), {}
    for i, text in enumerate(map(parts, texts)):
        best = max(len(set(own) & set(text[s:s + len(own)])) for s in range(len(text))) / len(set(own))
        if best >= 0.8:
            expected[i] = best
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = licenses.licensed(docs, spark.createDataFrame([("own", " ".join(template))], "license string, text string")).collect()
    assert {r["doc_id"]: r["containment"] for r in found} == expected and 5 < len(expected) < 40


def test_edited_passages_equal_brute_force_over_all_windows(spark):
    rng = random.Random(7)
    words = list(dict.fromkeys(sentence(rng, 200).split()))
    item = words[:60]
    texts = [[*words[70:90], "x", *item[1:30], "y", "z", *item[30:59], "x", *words[90:110]]]
    for _ in range(60):
        text = list(item)
        for _ in range(rng.randint(1, 3)):
            at = rng.choice([0, 1, 30, 31, 58, 59])
            text[at:at + rng.randint(0, 2)] = rng.choices(words[60:], k=rng.randint(0, 2))
        texts.append(rng.choices(words, k=rng.choice([0, 30])) + text[rng.randint(0, 3):] + rng.choices(words, k=rng.choice([0, 3, 70])))

    def parts(text):
        return [tuple(text[i:i + 5]) for i in range(len(text) - 4)]

    own, expected = Counter(parts(item)), {}
    for i, text in enumerate(map(parts, texts)):
        windows = [Counter(text[s:s + own.total()]) for s in range(len(text))]
        best = max((own & w).total() / (own | w).total() for w in windows)
        if best >= 0.8:
            expected[i] = pytest.approx(best)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["similarity"] for r in found} == expected and 0 in expected and 10 < len(expected) < 61


def test_sketches_equal_brute_force(spark, docs):
    rng = random.Random(12)
    words = sentence(rng, 400).split()
    texts = [(" ".join(words), " ".join(words[:200] + words[:150]), " ".join(words[200:])), ("", None, ""), ("a b", "a b", "c d")]
    versions = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, edited string, next_text string")
    hashed = versions.select(*(shingles(versions[c]).alias(c) for c in ("text", "edited", "next_text"))).collect()

    def kept(hashes):
        low = {h for h in hashes if h + 2**63 < 2**64 / 8}
        return low or ({min(hashes)} if hashes else set())

    def alike(a, b):
        return len(a & b) / min(len(a), len(b)) if a and b else float(len(a) == len(b))

    found = sketches.compared(versions).orderBy("doc_id").collect()
    for row, own in zip(found, hashed, strict=True):
        text, edited, following = map(kept, own)
        assert row["fingerprint"] == "".join(f"{h % 2**64:016x}" for h in sorted(text))
        assert (row["near_edited"], row["near_next"]) == (alike(text, edited), alike(text, following))
    assert [r["n_chars"] for r in found] == [len(t[0]) for t in texts] and 0.3 < found[0]["near_edited"] <= 1
    same = docs.select("doc_id", sketches.sketch(docs.text).alias("a")).collect()
    values = {r["doc_id"]: r["a"] for r in same}
    assert values[3] == values[60] and values[63] == []


def test_shards_cover_all_rows_evenly(spark, rows):
    table = spark.createDataFrame([(i, f"{i} " * (i % 50), "en", "s") for i in range(3000)] + [(None, None, None, None)] + [(9000 + i, "copy " * 9, "en", str(i)) for i in range(5)], DOCS)
    found = sharding.shard(table, 8).collect()
    sizes, slots = {}, {}
    for r in found:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(found) == 3006 and set(sizes) == set(range(8)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in found if (r["doc_id"] or 0) >= 9000}) == 1
    assert sharding.shard(table.limit(0), 8).isEmpty()


def test_archive_restores_every_payload(spark):
    pages = [(1, "u", "a" * 2000), (2, "u\r\nX: y", "a" * 2000), (3, None, "a" * 2000), (4, "u", None), (5, "u", "é\r\n\r\nWARC/1.1\r\n"), (6, "u", "é\r\n\r\nWARC/1.1\r\n")]
    path = fresh_location(spark, "warc")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r["headers"]["WARC-Record-ID"]: r for r in warc.restore(warc.read_archive(spark, path)).collect()}
    for i, _, html in pages:
        record = found[f"<urn:page:{i}>"]
        assert bytes(record["payload"]) == (html or "").encode()
        assert record["headers"]["WARC-Type"] == ("revisit" if i in (1, 2) else "response")
        assert record["headers"].get("WARC-Refers-To") == ("<urn:page:3>" if i in (1, 2) else None)


def test_languages_on_held_out_rows(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.train(table.where(~language.held_out()), 150)
    found = language.identify(table.where(language.held_out()), model).select("lang", "lang_pred", "score").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.98 * len(found) and all(0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.identify(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert {r["lang_pred"] for r in language.identify(odd, language.train(table.limit(0))).collect()} == {"und"}


def test_simhash_of_known_shingles():
    import xxhash

    assert simhash.simhash(b"One  two\tTHREE", 3) == np.uint64(xxhash.xxh64_intdigest(b"one two three", 42)).astype(np.int64)
    assert simhash.simhash(None, 3) == simhash.simhash(b" \n", 3) == 0
