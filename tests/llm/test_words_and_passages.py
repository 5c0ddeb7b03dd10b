"""Spelling variants, passage quality and token alignment on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quizlens.llm import bpe_codec, passage_quality, spelling_variants, token_alignment


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts: dict[str, int], times: int = 5) -> dict:
    """Every pair compared, as plainly as possible."""
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best is not None and counts[best] >= times * counts[w] else None

    def root(w):
        return w if forms[w] is None else root(forms[w])

    return {w: (counts[w], forms[w], root(w), len(near[w]), forms[w] and counts[forms[w]]) for w in counts}


@pytest.mark.parametrize("most_blocks", [spelling_variants.MOST_BLOCKS, 7])
def test_variants_equal_comparing_all_words(spark, most_blocks):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(250)} | {"a" * 70, "a" * 69, "a" * 68 + "b", "漢字かな", "漢字かの", "\U0001F600ab"}
    counts = {w: rng.choice([1, 1, 2, 5, 10, 30, 130, 700]) for w in sorted(words)}
    rows = spark.createDataFrame([*counts.items(), (None, 3), ("", 4)], "word string, n long").repartition(4)
    got = {r["word"]: (r["n"], r["form"], r["root"], r["n_near"], r["form_n"]) for r in spelling_variants.group_variants(rows, most_blocks=most_blocks).collect()}
    assert got == variants(counts)
    assert any(v[2] != v[1] for v in got.values() if v[1]), "the words should have chains of forms"


def test_vocabulary_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße straßen, ÉCOLE-Schools x1schools", "w"), (2, None, "w"), (3, "", "w"), (None, "SCHOOLS\nécoles " * 3, "w")],
                                 "doc_id long, text string, word string")
    runs = spelling_variants.letter_runs(docs)
    assert Counter(r["word"] for r in runs.collect()) == {"straße": 1, "straßen": 1, "schools": 5, "écoles": 3}
    assert {(r["word"], r["n"]) for r in spelling_variants.vocabulary(runs).collect()} == {("schools", 5)}
    assert spelling_variants.group_variants(spelling_variants.vocabulary(runs.limit(0))).collect() == []


def test_gradient_of_attention_matches_differences():
    rng = np.random.default_rng(3)
    model = passage_quality.new_model()
    counts, labels = np.array([1, 4, 2]), np.array([1.0, 0.0, 1.0])
    features = rng.random((7, passage_quality.FEATURES))
    _, grad = passage_quality.gradients(model, features, counts, labels)
    for name, weights in model.items():
        at, losses = (0,) * weights.ndim, []
        value = weights[at]
        for step in (1e-5, -1e-5):
            weights[at] = value + step
            losses.append(passage_quality.gradients(model, features, counts, labels)[0])
        weights[at] = value
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grad[name][at], rel=1e-3, abs=1e-8)


def test_quality_of_held_out_texts(spark):
    """Junk is told apart even if it is one passage of a long clean text."""
    rng = random.Random(1)
    syllables = ["ka", "lo", "mi", "tar", "en", "sus", "re", "vo"]

    def clean(n):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)) + "."

    def junk():
        return rng.choice([lambda: "BUY NOW!! " * 60, lambda: "ka### lo$$$ " * 60, lambda: "vore | mi | " * 50])()

    rows = [(i, clean(rng.randint(20, 600)) + (" " + junk() + clean(100) if i % 2 else ""), 1 - i % 2) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x", 0.0) for i, t, _ in rows] + [(900, None, "x", 0.0), (901, "", "x", 0.0), (902, "x" * 2_000_000, "x", 0.0), (None, "a", "x", 0.0)],
                                 "doc_id long, text string, text_to_keep string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 300] + [(None, 1), (5000, 0), (3, None)], "doc_id long, quality int")
    model = passage_quality.fit(docs, labels, "quality")
    got = {r["doc_id"]: r["score"] for r in passage_quality.score(docs, model).collect()}
    assert len(got) == 404 and all(0 <= s <= 1 for s in got.values())
    assert got[900] == got[901]
    assert np.mean([(got[i] >= 0.5) == (q == 1) for i, _, q in rows if i >= 300]) >= 0.95
    assert passage_quality.fit(docs, labels.where("quality = 1"), "quality") is None
    assert {r["score"] for r in passage_quality.score(docs, None).collect()} == {0.5}
    assert passage_quality.score(docs.limit(0), model).collect() == []


TEXTS = [None, "", " ", "a", "Hello world, it's fine.", "Hello world, it's fine.", "  two  spaces \n\n lines\tand tabs \r\n", "été 漢字 \U0001F600\U0001F600 ½",
         "a ▁b", "<|endoftext|> <s> <0x0A> <unk>", "\x00 nul \x1c\x85 odd space", "word " * 3000, "x" * 5000, "!- " * 400, "def f(x):\n    return x\n"]


def plain_alignment(texts: list) -> list[tuple]:
    """Token by token, with the byte-level tokenizer's own definition."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = bpe_codec.byte_alphabet()
    docs = []
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled = ([bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]],
                   [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelled):
            docs.append(None)
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in spelled]
        links, i, j = [], 0, 0
        while i < len(ids[0]):
            links.append((ids[0][i], ids[1][j]))
            i, j = i + (ends[0][i] <= ends[1][j]), j + (ends[1][j] <= ends[0][i])
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids[k], ends[k]) if last < e <= end) for k in (0, 1)))
            last = end
        docs.append((len(ids[0]), len(ids[1]), groups, links))
    counts = Counter(pair for doc in docs if doc for pair in set(doc[3]))
    most: dict = {}
    for (x, _), n in counts.items():
        most[x] = max(n, most.get(x, 0))
    return [(0, 0, 0, 0, 0, 0, "") if doc is None else
            (doc[0], doc[1], len(doc[2]), len(doc[3]), sum(counts[p] == most[p[0]] for p in doc[3]), sum(counts[p] for p in doc[3]),
             hashlib.sha256(";".join(doc[2]).encode()).hexdigest()) for doc in docs]


def test_alignment_equals_walking_over_the_tokens(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in enumerate(TEXTS)], "doc_id long, text string, block string, pairs array<int>").repartition(3)
    index = token_alignment.link_index(docs, folder)
    counts = token_alignment.pair_counts(index)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.document_links(index, counts).collect()}
    want = plain_alignment(TEXTS)
    assert [got[i] for i in range(len(TEXTS))] == want
    assert counts.agg(F.sum("n_links")).first()[0] == sum(x[3] for x in want)
    empty = token_alignment.link_index(docs.limit(0), folder)
    assert token_alignment.document_links(empty, token_alignment.pair_counts(empty)).collect() == []
