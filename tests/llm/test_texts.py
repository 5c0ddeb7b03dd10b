"""Language, encoding, secrets, chats, token totals, mixing and fixity on small made-up rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quizlens.llm import (bpe_codec, byte_gru, chat_format, language_id, secret_scan, source_mixing, token_rollups,
                          warc_fixity)

ODD_TEXTS = [None, "", " ", "\n\n  a  b\t\tc \n", "it's we'll 'S x's", "<|endoftext|>", "a <|endoftext|>  <|endoftext|>!!<|endoftext|> \n",
             "!<|x", "été 漢字かな \U0001F600\U0001F600", "a  b  c\x85d\x1ce", "x" * 3000, "1234 ½ ² ٣", "é ‍ -- ...'", "word " * 20_000,
             "\U0001F600-" * 20_000 + " -\U0001F600" * 5000]


def ranks_path():
    return bpe_codec.tokenizer_file(name="byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("table_words", [bpe_codec.TABLE_WORDS, 3, 0])
def test_codec_equals_the_tokenizer(spark, table_words):
    from tokenizers import Tokenizer

    path = bpe_codec.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string").repartition(3)
    for r in bpe_codec.decode(bpe_codec.encode(docs, path, max_words=table_words), path).collect():
        ids = tokenizer.encode(ODD_TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == tokenizer.decode(ids, skip_special_tokens=False) == (ODD_TEXTS[r["doc_id"]] or "")
    assert bpe_codec.encode(docs.limit(0), path).collect() == []


def test_decoding_broken_ids(spark):
    rows = spark.createDataFrame([(1, [222, 50256, -1, 99999]), (2, None), (3, [])], "doc_id long, ids array<int>")
    got = {r["doc_id"]: r["decoded"] for r in bpe_codec.decode(rows, bpe_codec.tokenizer_file()).collect()}
    assert got == {1: "�<|endoftext|>", 2: "", 3: ""}


def test_gradient_matches_differences():
    model = {k: v.astype(np.float64) for k, v in byte_gru.new_model(3).items()}
    windows, labels = np.random.default_rng(1).integers(60, 200, (7, 5)), np.array([0, 1, 2, 1, 0])
    _, grad = byte_gru.gradients(model, windows, labels)
    for name, weights in model.items():
        at = (1, int(windows[3, 2])) if name == "embed" else (weights.shape[0] - 1, 0)
        value, losses = weights[at], []
        for step in (1e-3, -1e-3):
            weights[at] = value + step
            losses.append(byte_gru.gradients(model, windows, labels)[0])
        weights[at] = value
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(grad[name][at], rel=1e-2, abs=1e-5)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"aa": ["kala", "mano", "tiki", "palu"], "bb": ["strü", "schö", "grimm", "horst"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(3, 80))), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 80"))
    odd = spark.createDataFrame([(500, None, None), (501, "", None), (502, "12 … —", None), (503, "kala " * 40_000, None)], docs.schema)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(docs.unionByName(odd), model).collect()}
    assert np.mean([got[i][0] == lang for i, _, lang in rows if i >= 80]) > 0.95
    assert [got[i] for i in (500, 501, 502)] == [("und", 0.0)] * 3
    assert got[503][0] == "aa" and all(0 <= score <= 1 for _, score in got.values())
    unknown = language_id.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify(docs, unknown).collect()} == {"und"}


def test_copies_take_no_language_out_of_the_sample(spark):
    rows = [(f"kala mano {i}", "aa") for i in range(60)] + [("tiki palu", "aa")] * 30_000 + [(f"grimm horst {i}", "bb") for i in range(60)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=30)
    assert model.languages == ["aa", "bb"]


def test_secrets():
    """The credentials are made up for this test."""
    with open(ranks_path(), "rb") as file:
        encoding = secret_scan.load_ranks(file.read())

    def found(text):
        return [(kind, text[a:b]) for kind, a, b in secret_scan.find_secrets(text, encoding)]

    key = "AKIA" + "QX7Z" * 4
    assert found(f"é {key} AKIA123 paſſword=abcdefghi") == [("access", key)]
    assert found("Api-Key API_KEY: 'abc.def-gh' token=short secret  =  12345678") == [
        ("assign", "API_KEY: 'abc.def-gh"), ("assign", "secret  =  12345678")]
    assert found("token: secret: abcdefghij") == []
    digest = "0123456789abcdef" * 2
    assert found("token=" + digest) == [("assign", "token=" + digest), ("hex", digest)]
    assert found("go x9Kq2LmZ7vR4tWp8Yb3NfQ now") == [("random", "x9Kq2LmZ7vR4tWp8Yb3NfQ")]
    for harmless in ("d41d8cd98f00b204E9800998ecf8427e", "123e4567-e89b-12d3-a456-426614174000", "maximumNumberOfRetries_v2", "internationalisation", ""):
        assert [k for k, _ in found(harmless)] == []


def test_random_strings_of_any_alphabet():
    """The keys are drawn at random for this test."""
    with open(ranks_path(), "rb") as file:
        encoding = secret_scan.load_ranks(file.read())
    rng = random.Random(6)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for letters, length, least in ((lower, 32, 0.9), (upper, 32, 0.95), (digits, 24, 0.95), (upper + "234567", 32, 0.99),
                                   (lower + upper + digits, 16, 0.95), (upper + "234567", 16, 0.95)):
        keys = ["".join(rng.choices(letters, k=length)) for _ in range(300)]
        found = [secret_scan.find_secrets(f"go {key} now", encoding) == [("random", 3, 3 + length)] for key in keys]
        assert np.mean(found) >= least, (letters, length)
    for harmless in ("2024-01-15-10-30-45-001", "4111111111111111", "0" * 30, "docs/en/reference/index/page", "getUserByIdAndName",
                     "Donaudampfschifffahrtsgesellschaft", "application/x-www-form-urlencoded"):
        assert secret_scan.find_secrets(harmless, encoding) == []


def test_secret_scan_handles_any_row(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "secret=0123456789", "x")], "doc_id long, text string, spans string")
    got = {r["doc_id"]: len(r["spans"]) for r in secret_scan.scan(docs, ranks_path()).collect()}
    assert got == {1: 0, 2: 0, None: 1}


def transcript(turns: list[tuple[str, str, str]]) -> tuple[str, list[str]]:
    """The text of (role, marker, text) turns, and the state of each of its lines."""
    states = [("" if i else "*" if marker else "+") + role for role, marker, text in turns for i, _ in enumerate(text.split("\n"))]
    return "\n".join(marker + text for _, marker, text in turns), states


def test_chats_keep_every_character(spark):
    """The conversations are made up for this test: 1,000 speaker names, words before colons, blank lines, long talks."""
    rng = random.Random(3)
    texts = ["what now?", "Note: the build fails?", "do this.\n\n    indented\n\nTodo: more of it", "Warning: hot\n", "so.", "  why is that"]
    names = [f"{rng.choice(['Ann', 'Bo', 'Zoë', 'Lee'])} {i}" for i in range(1000)]

    def talk(turns):
        users = rng.sample(names, 2)
        return [(("user", "assistant")[k % 2], "" if rng.random() < 0.05 else (f"{rng.choice(users)}: ", "Agent: ")[k % 2], rng.choice(texts)) for k in range(turns)]

    rows = [(i, *transcript(talk(12)), "x") for i in range(900)]
    model = chat_format.fit(spark.createDataFrame(rows, "id long, text string, roles array<string>, turns string"))
    talks = {i: talk(200 if i == 0 else 10) for i in range(40)}
    data = [(i, transcript(t)[0], "x") for i, t in talks.items()]
    got = {r["conv_id"]: r for r in chat_format.format_chats(spark.createDataFrame(data + data[:1], "conv_id long, text string, known string"), model).collect()}
    right = [(t["role"], t["text"]) in {(role, text) for role, _, text in talks[i]} for i, r in got.items() for t in r["turns"]]
    assert sum(right) / sum(len(t) for t in talks.values()) >= 0.9
    for i, r in got.items():
        # Whatever is cut is a marker of this transcript.
        rest = data[i][1]
        for t in r["turns"]:
            marker, found, rest = rest.partition(t["text"])
            assert found == t["text"] and (marker.lstrip("\n") == "" or marker.lstrip("\n") in {m for _, m, _ in talks[i]})
        assert rest == ""
    assert sum(len(t["text"]) for t in got[0]["turns"]) >= sum(len(text) for _, _, text in talks[0])


def test_chats_of_odd_transcripts(spark):
    rows = [(i, *transcript([("user", "User: ", "why?"), ("assistant", "Bot: ", "so.\nand so")])) for i in range(30)]
    model = chat_format.fit(spark.createDataFrame(rows, "id long, text string, roles array<string>"))
    texts = [(1, "User: why?\nBot: so.\n\nand so"), (2, None), (3, " \n"), (4, "User: " + "why " * 100_000), (5, "\n\nUser: why?"), (None, "why?")]
    got = {r["conv_id"]: r for r in chat_format.format_chats(spark.createDataFrame(texts, "conv_id long, text string"), model).collect()}
    assert got[1]["chat"] == "<|user|>\nwhy?<|end|>\n<|assistant|>\nso.\n\nand so<|end|>\n"
    assert got[2]["turns"] == got[3]["turns"] == [] and got[2]["chat"] == ""
    assert got[4]["turns"][0]["text"] == "why " * 100_000 and got[5]["turns"][0]["text"] == "why?" and len(got) == 6
    assert chat_format.format_chats(spark.createDataFrame([], "conv_id long, text string"), model).collect() == []
    nothing = chat_format.fit(spark.createDataFrame([], "id long, text string, roles array<string>"))
    assert len(chat_format.format_chats(spark.createDataFrame(texts[:1], "conv_id long, text string"), nothing).collect()) == 1


def test_best_path_is_the_best_of_all():
    from itertools import product

    rng = np.random.default_rng(4)
    shown, follow, n = rng.random((4, len(chat_format.STATES))), rng.random((len(chat_format.STATES) + 1, len(chat_format.STATES))), len(chat_format.STATES)

    def score(path):
        names = [chat_format.STATES[s] for s in path]
        if names[0][0] not in "*+" or any(b[0] not in "*+" and a.lstrip("*+") != b for a, b in zip(names, names[1:])):
            return -math.inf
        return sum(follow[a + 1 if i else 0, b] + shown[i, b] for i, (a, b) in enumerate(zip([0, *path], path)))

    assert tuple(chat_format.likeliest_states(shown, follow)) == max(product(range(n), repeat=4), key=score)


def test_rollups_follow_changes_once(spark, tmp_path):
    path, ranks = str(tmp_path / "totals"), ranks_path()

    def commit(batch, rows):
        changes = spark.createDataFrame(rows, "source string, lang string, change_type string, text string")
        return token_rollups.commit_batch(spark, path, batch, token_rollups.count_tokens(changes, ranks, "v1"))

    def totals():
        return {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in token_rollups.current_totals(spark, path).collect()}

    assert commit("1", [("a", "en", "insert", "one two"), ("a", "en", "insert", "one"), (None, None, "insert", None), ("b", "en", "insert", "x"), ("b", "en", None, "x")])
    first = totals()
    assert first == {("a", "en"): (2, 3), (None, None): (1, 0), ("b", "en"): (1, 1)}
    change = [("a", "en", "update_preimage", "one"), ("a", "en", "update_postimage", "one two three"), ("b", "en", "delete", "x")]
    assert commit("2", change) and not commit("2", change) and not commit("1", change)
    assert totals() == {("a", "en"): (2, 5), (None, None): (1, 0)}


def test_mixing_in_small_parts_changes_nothing_about_the_sums(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "word " * (i % 17), "ab"[i % 7 == 0]) for i in range(300)], "doc_id long, text string, source string")
    monkeypatch.setattr(source_mixing, "BUCKET_TOKENS", 40)
    plans = []
    for buckets in (4096, 3):
        monkeypatch.setattr(source_mixing, "SHELF_BUCKETS", buckets)
        plans.append(sorted(map(tuple, source_mixing.mixing_plan(docs, block_tokens=100).collect())))
    assert plans[0] == plans[1] and len(plans[0]) > 200


def test_mixing(spark):
    rows = [(i, "w " * (5 + i % 7), "big" if i % 10 else "small") for i in range(3000)] + [(9000 + i, "w w w", None) for i in range(200)]
    rows += [(9990, None, "big"), (9991, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mixing.mixing_plan(docs, entropy_gain=0.3, max_passes=3.0, budget_ratio=None, block_tokens=2000).toPandas()
    assert set(plan["doc_id"]) == {r[0] for r in rows} and not plan.duplicated(["doc_id", "copy"]).any()
    used = plan.groupby("source", dropna=False)["n_tokens"].sum() / plan["n_tokens"].sum()
    weight = plan.groupby("source", dropna=False)["weight"].first()
    assert abs(used - weight).max() < 0.005 and weight.sum() == pytest.approx(1)
    tokens = docs.groupBy("source").agg(F.sum(source_mixing.piece_count(F.col("text"))).alias("t")).toPandas().set_index("source")["t"]
    share = tokens[tokens > 0] / tokens.sum()
    entropy = [-sum(p * math.log(p) for p in x if p > 0) for x in (share, weight)]
    assert entropy[1] == pytest.approx(entropy[0] + 0.3 * (math.log(3) - entropy[0]), abs=1e-4)
    inner = plan[plan["block"] == 3]
    assert (inner[inner["source"] == "big"]["n_tokens"].sum() / inner["n_tokens"].sum()) == pytest.approx(weight["big"], abs=0.03)
    capped = source_mixing.mixing_plan(docs, entropy_gain=1.0, max_passes=1.5).toPandas()
    assert capped["copy"].max() == 1
    assert source_mixing.mixing_plan(docs.limit(0)).collect() == []


def test_mixing_counts_unspaced_scripts(spark):
    texts = {"这是没有空格的句子。": 10, "ภาษาไทย": 7, "日本語のテスト": 7, "two words": 3, "a1234, é": 5, " \u3000\n": 0}
    docs = spark.createDataFrame([(t, t, "x") for t in texts], "doc_id string, text string, source string")
    plan = source_mixing.mixing_plan(docs, budget_ratio=None).where("copy = 0")
    assert {r["doc_id"]: r["n_tokens"] for r in plan.collect()} == texts


def test_fixity_audit_finds_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", "<p>" * (i % 50)) for i in range(400)] + [(None, None, None)] * 2,
                                  "page_id long, url string, html string")
    records = warc_fixity.archive(pages, file_records=100).cache()
    assert warc_fixity.audit(records, records).collect() == []
    some = [(r["file"], r["offset"]) for r in records.where("record_id IN (5, 77, 200)").orderBy("record_id").collect()]
    at = F.concat_ws(":", "file", "offset")
    # Deliberately corrupted for this test: one record changed, one lost, one added.
    replica = records.where(at != "%d:%d" % some[0]).withColumn(
        "record", F.when(at == "%d:%d" % some[1], F.lit(b"?")).otherwise(F.col("record")))
    extra = spark.createDataFrame([(some[2][0], 10**9, None, b"new")], records.schema)
    got = {(r["file"], r["offset"]): r["state"] for r in warc_fixity.audit(records, replica.unionByName(extra)).collect()}
    assert got == {some[0]: "missing", some[1]: "changed", (some[2][0], 10**9): "added"}
    assert warc_fixity.audit(records.limit(0), records.limit(0)).collect() == []


def test_tokenizer_folder_is_a_parameter():
    assert bpe_codec.tokenizer_file("/data", "x.json") == os.path.join("/data", "x.json")
