"""Encoding, chat formatting, mixing and language scores on small texts made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardledger.llm import bpe, chat, language_model, mixing

PIECES = ["a", "the", " ", "  ", "\n", "\t", "　", "\xa0", "é", "<|endoftext|>", "'s", "12", "!!", "\x85", "中", "😀", "x" * 70, "\x00"]


def test_ids_and_text_are_those_of_the_library(spark):
    tokenizer = bpe.read_tokenizer()
    library, rng = Tokenizer.from_str(tokenizer), random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(400)] + [None, "", "word " * 30_000]
    rows = spark.createDataFrame([(i, t, b"old") for i, t in enumerate(texts)], "`doc id` int, text string, token_ids binary")
    back = bpe.decode_ids(bpe.encode_texts(rows, tokenizer), tokenizer).collect()
    assert len(back) == len(texts)
    for row in back:
        text = texts[row["doc id"]] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
    assert bpe.encode_texts(rows.limit(0), tokenizer).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(
    st.sampled_from(["user", "assistant", "system", "", "[TEXT]", "\\"]),
    st.lists(st.sampled_from(["[INST]", "[/INST]", "</s>", "[ROLE]", "[TEXT]", "\\", " ", "ok", "\n", "["]), max_size=6).map("".join),
), max_size=5))
def test_every_conversation_can_be_read_back(turns):
    formatted, spans = chat.format_turns(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]


def test_conversations_with_nulls_and_repeated_rows(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]", 0), (1, 0, "user", None, 0), (2, None, None, "x", 0), (2, 0, "user", "y", 0), (2, 0, "user", "y", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns int")
    back = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(table), "n_turns").collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", ""), ("assistant", "</s>[INST] ok [/INST]")]
    assert back[1].loss_text == "</s>[INST] ok [/INST]"
    assert [tuple(t) for t in back[2].turns] == [("", "x"), ("user", "y"), ("user", "y")] and back[2].n_turns == 3
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_targets_stop_at_the_cap_and_share_the_excess():
    targets = mixing.capped_targets({"a": 10, "b": 100, "c": 0}, {"a": 3, "b": 1, "c": 2}, 165, 2)
    assert targets == {"a": 20, "b": 145, "c": 0}


def test_flow_fills_overlapping_sources_before_repeating():
    taken = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 120, "b": 90}, 2)
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert mixing.route({("a",): 10}, {"a": 50}, 2) == {("a",): 20}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(1, 60), [rng.choice(["x", "y", None])], "kept") for i in range(900)]
    rows += [(1000, None, ["x"], "kept"), (1001, "a b", None, None), (1002, "", [], None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>, _source string")
    weights = lambda sources: [(3, 1, 2)[i % 3] for i in range(len(sources))]
    mixed = mixing.mix_documents(table, weights).collect()
    assert len(mixed) == len(rows) and sorted(mixed) == sorted(mixing.mix_documents(table, weights).collect())
    for source in ("x", "y", None):
        own = [r for r in mixed if r.sources == [source]]
        size = sum(r["size"] for r in own)
        assert {r.source_size for r in own} == {size} and max(r.repeats for r in own) <= 2
        assert abs(sum(r.repeats * r["size"] for r in own) - own[0].target) <= 60
    assert {r.repeats for r in mixed if not r.sources} == {0}
    assert mixing.mix_documents(table.limit(0), weights).count() == 0


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(7)
    return [" ".join(f"{a} likes {b}" for a, b in (rng.choice([("anna", "tea"), ("ben", "milk")]) for _ in range(40))) for _ in range(300)]


def test_language_scores_prefer_known_order(spark, sentences):
    rows = [(i, t) for i, t in enumerate(sentences)] + [(900, None), (901, "..."), (902, sentences[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    network = language_model.train(table, rounds=12)
    shuffled = spark.createDataFrame([(1, "tea tea likes anna milk " * 20)], table.schema)
    scores = {r.id: r for r in language_model.score_documents(table, network).collect()}
    assert scores[0].perplexity < 2.2 < language_model.score_documents(shuffled, network).first().perplexity
    assert scores[0][1:] == scores[902][1:] and scores[900][1:] == scores[901][1:] == (0, 0.0, None)
    assert language_model.score_documents(table.limit(0), language_model.train(table.limit(0))).count() == 0


def test_rare_words_get_their_own_share_of_probability(spark):
    # Invented words: "often" ones occur 40 times, "seldom" ones twice.
    words = [f"often{i}" for i in range(400)] * 40 + [f"seldom{i}" for i in range(4000)] * 2
    random.Random(5).shuffle(words)
    table = spark.createDataFrame([(i, " ".join(words[i : i + 100])) for i in range(0, len(words), 100)], "doc_id long, text string")
    probes = [f"often{i}" for i in range(400)] + [f"seldom{i}" for i in range(4000)] + ["never"]
    probe = spark.createDataFrame(list(enumerate(probes)) + [(400, probes[400])], table.schema)
    whole, joined = (
        {r.id: r.log_likelihood for r in language_model.score_documents(probe, language_model.train(table, dictionary=size)).collect()}
        for size in (10_000, 1000)
    )
    assert whole.keys() == joined.keys() and all(abs(whole[i] - joined[i]) < 1e-3 for i in whole)
    assert max(whole[i] for i in range(400, 4401)) < min(whole[i] for i in range(400)) and whole[4400] < whole[400]
    assert 0.9 < sum(math.exp(whole[i]) for i in range(4400)) < 1.001


def test_nodes_next_to_the_root_learn_like_all_others(monkeypatch):
    rng, tables = np.random.default_rng(5), []
    frequent, shares = np.arange(1, 41, dtype=np.uint64), rng.random(50)
    context, word = rng.integers(0, 51, (300, 4)), rng.integers(1, 51, 300)
    for top in (1, 8, 1000):
        monkeypatch.setattr(language_model, "TOP", top)
        network = language_model.Network.untrained(frequent, shares / shares.sum())
        seen = np.zeros_like(network.table)
        for _ in range(3):
            network.step(context, word, seen)
        tables.append((network.table, network.log_probabilities(context, word)))
    for table, logs in tables[1:]:
        assert np.allclose(table, tables[0][0], atol=1e-4) and np.allclose(logs, tables[0][1], atol=1e-4)
