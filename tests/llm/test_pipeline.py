"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from quizlens.llm import bpe_codec

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, copy int, passes int"
WORDS = {"aa": ["kala", "mano", "tiki", "palu", "noko"], "bb": ["strü", "schö", "grimm", "horst", "zwerg"]}


def row(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, len(text or ""), "own", 7, None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return [" ".join(rng.choice(WORDS[lang]) + str(rng.randrange(10)) for _ in range(60)) for lang in ("aa", "bb") for _ in range(40)]


@pytest.fixture(scope="module")
def rows(texts):
    found = [row(i, t, "aa" if i < 40 else "bb", "web" if i % 8 else "books") for i, t in enumerate(texts)]
    return found + [
        row(100, texts[0]), row(101, texts[0].replace(" ", "\n\n")),    # copies
        row(5, texts[1]),                                               # a copy under the id of a clean text
        row(None, texts[2]), row(None, "palu mano " * 20, source=None),  # no id: a copy and a clean text
        row(102, None), row(103, ""), row(104, "123 --")]               # nothing to read


def test_stages_lose_no_clean_text(spark, texts, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        got = docs.collect()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert {r["text"] for r in got} >= {*texts, "palu mano " * 20}, name
        assert {(r["score"], r["copy"], r["passes"]) for r in got} == {("own", 7, None)}, name
        ids = {r["doc_id"] for r in got}
        assert not ids & {102, 103, 104}, name
        assert (name == "language ID") == bool(ids & {100, 101}), name
    web, books = (sum(r["source"] == s for r in got) for s in ("web", "books"))
    assert books > 10 and web < 80


def test_mixed_corpus_is_stored_in_the_order_of_its_plan(spark, texts, monkeypatch):
    docs = spark.createDataFrame([row(i, t, source="web" if i % 8 else "books") for i, t in enumerate(texts)], SCHEMA)
    whole = corpus_pipeline.source_mixing.mixing_plan
    monkeypatch.setattr(corpus_pipeline.source_mixing, "mixing_plan", lambda *args, **more: whole(*args, **more, block_tokens=1000))
    plan = corpus_pipeline.source_mixing.mixing_plan(docs, entropy_gain=0.2, max_passes=1.5, budget_ratio=None)
    want = [r["doc_id"] for r in plan.orderBy("block", "place").collect()]
    assert [r["doc_id"] for r in corpus_pipeline.mix_sources(spark, docs, "").collect()] == want
    assert plan.select("block").distinct().count() > 3


def test_whole_run(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "some" / "documents.parquet"))
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path / "some"))
    assert set(range(80)) <= {r["doc_id"] for r in encoded.where("size(ids) > 0").collect()}
    decoded = bpe_codec.decode(encoded, bpe_codec.tokenizer_file()).where("doc_id = 3").first()["decoded"]
    assert decoded == rows[3][1]
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []
