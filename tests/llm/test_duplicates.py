"""Exact and near-duplicates of texts and vectors, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from quizlens.llm import cells, exact_dedup, simhash_dedup, vector_dedup
from quizlens.llm.components import connected_components


def groups(items, linked):
    """The smallest member that each item reaches over links."""
    parent = {i: i for i in items}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in items:
        for b in items:
            if a < b and linked(a, b):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in items}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["stone", "river", "Été", "lamp", "\U0001F600", "the", "of"]
    rows = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    rows += rows[:10] + [r.replace(" ", "\n\t ", 3) for r in rows[:10]] + [r + " end" for r in rows[10:20]]
    rows += [None, "", " ", "\n", " ", "word " * 30_000, "word " * 30_000] + ["same text"] * 40
    return dict(enumerate(rows))


def test_golomb_lists_round_trip():
    rng = np.random.default_rng(1)
    for n, low, high in ((1, 0, 1), (1, 5, 2**64 - 1), (1000, 2**63, 2**64 - 1), (500, 7, 600)):
        values = np.unique(rng.integers(low, high, n, dtype=np.uint64, endpoint=True))
        code = exact_dedup.golomb_encode(values, low)
        assert np.array_equal(exact_dedup.golomb_decode(code, len(values), low), values)
    assert len(exact_dedup.golomb_encode(np.arange(10_000, dtype=np.uint64), 0)) < 3_000


def test_equal_texts(spark, texts):
    rows = [(i, t, i, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id long, kept string").repartition(5)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
           for r in exact_dedup.duplicate_texts(docs).collect()}
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for i, text in plain.items():
        same = [j for j in plain if plain[j] == text]
        assert got[i] == (min(same), len(same), i == min(same), hashlib.sha256(text.encode()).hexdigest())


def test_equal_texts_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (None, "b"), (4, "c"), (4, "c")], "doc_id long, text string")
    got = sorted((r["text_sha256"], str(r["doc_id"]), r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.duplicate_texts(docs).collect())
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in "abc"}
    assert got == sorted([(digest["a"], "None", None, 2, True)] * 2 + [(digest["b"], "3", 3, 2, True), (digest["b"], "None", 3, 2, False)]
                         + [(digest["c"], "4", 4, 2, True)] * 2)
    assert exact_dedup.duplicate_texts(docs.limit(0)).collect() == []


def test_near_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string")
    prints = {i: simhash_dedup.text_fingerprint(t) for i, t in texts.items()}
    want = groups(texts, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in texts}
    assert simhash_dedup.near_duplicates(docs.limit(0)).collect() == []


def test_fingerprint_hash_is_sparks(spark):
    """A text of one shingle has that shingle's hash as its fingerprint."""
    row = spark.sql("SELECT xxhash64('one two été') AS h").first()
    assert simhash_dedup.text_fingerprint("ONE\n two  été") == row["h"] % 2**64
    assert simhash_dedup.text_fingerprint(" \n") == simhash_dedup.text_fingerprint(None) == 0


def test_trees_and_blocks_lose_no_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "SHARD_ROWS", 20)
    monkeypatch.setattr(simhash_dedup, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 500, dtype=np.uint64)
    near = base[:200].copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64)
    bits = sorted({int(x) for x in np.concatenate([base, near]).view(np.int64)})
    links = simhash_dedup.linked_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits long"))
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = groups(bits, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert {b: roots.get(b, b) for b in bits} == want


@pytest.mark.parametrize("small_cells", [False, True])
def test_near_vectors(spark, monkeypatch, small_cells):
    if small_cells:
        monkeypatch.setattr(vector_dedup, "CELL_ROWS", 20)
        monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 8))
    rows = np.concatenate([base, base[:60] + rng.normal(0, 0.06, (60, 8)), base[:20] * 3, np.repeat(base[:1], 30, 0)]).astype(np.float32)
    vectors = [(i, [float(x) for x in v], i % 7 and 1) for i, v in enumerate(rows)]
    n = len(vectors)
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, vectors[1][1]]
    vectors += [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 10, vectors[1][1], None), (n + 11, [1.0, 2.0], 1), (n + 12, [1.0, 2.0], 1)]

    def usable(v, label):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    by_id = {i: (np.array(v), label) for i, v, label in vectors if usable(v, label)}

    def linked(a, b):
        (x, p), (y, q) = by_id.get(a, (None, 0)), by_id.get(b, (None, 0))
        return (x is not None and y is not None and p == q and len(x) == len(y)
                and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.98)

    ids = [i for i, *_ in vectors]
    want = groups(ids, linked)
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_dedup.near_vectors(frame).collect()}
    assert got == {i: (sum(linked(i, j) for j in ids if j != i), want[i], want[i] == i) for i in ids}
    assert vector_dedup.near_vectors(frame.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (150, 99)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 99 for i in range(100, 160)}}


def test_labels_merge_to_the_smallest():
    label = np.arange(6)
    cells.merge_labels(label, np.array([5, 4, 1]), np.array([4, 2, 3]))
    assert label.tolist() == [0, 1, 2, 1, 2, 2]
