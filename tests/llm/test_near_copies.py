"""Near copies, repeated lines, toxicity and licences, on small texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardledger.llm import licences, line_dedup, set_join, toxicity
from cardledger.llm.bitmap import maybe_among
from cardledger.llm.union_find import union_find


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(n))


def edited(rng: random.Random, text: str, times: int) -> str:
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = "new" + str(rng.randrange(1000))
    return " ".join(words)


def smallest_members(items, linked) -> dict:
    parent = {i: i for i in items}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in items}


def test_union_find_equals_a_local_one(spark):
    rng = random.Random(2)
    links = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(250)] + [(i, i + 1) for i in range(1000, 1200)]
    links += [(5000, i) for i in range(5001, 5400)]
    found = {r.item: r.root for r in union_find(spark.createDataFrame(links, "src long, dst long")).collect()}
    linked = [(a, b) for a, b in links if a != b]
    assert found == smallest_members({x for link in linked for x in link}, linked)


@pytest.fixture(scope="module")
def corpus():
    rng, rows = random.Random(4), []
    for g in range(60):
        base = sentence(rng, 120)
        rows += [base, base.upper() + "!"] + [edited(rng, base, rng.randrange(1, 4)) for _ in range(rng.choice([0, 1, 5]))]
    base = sentence(rng, 150)
    rows += [edited(rng, base, 1) for _ in range(120)]
    return [(i, t, i) for i, t in enumerate(rows + ["", None, "...", "one two", "one two", sentence(rng, 20_000)])]


@pytest.mark.parametrize("large_bucket", [2000, 20])
def test_similar_documents_equal_brute_force(spark, corpus, large_bucket):
    table = spark.createDataFrame(corpus, "doc_id long, text string, item int")
    found = {r.id: r for r in set_join.similar_documents(table, large_bucket=large_bucket).collect()}
    words = {i: tuple(re.findall(r"[a-z0-9]+", (t or "").lower())) for i, t, _ in corpus}
    sets = {i: {w[k : k + 5] for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert {i: r["class"] for i, r in found.items()} == smallest_members(sets, pairs)
    partners = defaultdict(set)
    for a, b in pairs:
        for i, j in ((a, b), (b, a)):
            partners[i].add(j if words[a] == words[b] else words[j])
    assert {i: r.links for i, r in found.items()} == {i: len(partners[i] - {words[i]}) for i in found}


def test_repeated_lines_stay_once(spark):
    rng = random.Random(6)
    shared, near = sentence(rng, 30), sentence(rng, 30)
    rows = [
        (1, f"{sentence(rng, 30)}\n{shared}\n---", "x"), (2, f"{shared.upper()}\n{near}\n\n---", None), (3, near[:-1] + "z", "x"),
        (4, None, "x"), (5, "", "x"), (6, f"{sentence(rng, 30)}\n ab\nab", "x"), (7, f"{near[:60]}q{near[61:]}\nown words here", "x"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, class string")
    left = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table).collect()}
    assert left[1].text == rows[0][1] and left[2].text == f"{near}\n\n---" and 3 not in left
    assert left[4].text is None and left[5].text == "" and left[6].text == rows[5][1][:-3] and left[7].text == "own words here"
    assert left[1]["class"] == "x"
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    vile = ["vilbo", "vilban", "grotz"]  # invented insults

    def text(toxic: int) -> str:
        words = sentence(rng, 60).split()
        for _ in range(4 * toxic):
            words[rng.randrange(60)] = rng.choice(vile)
        return " ".join(words)

    labels = [(i, int(i % 6 == 0)) for i in range(900)]
    documents = spark.createDataFrame([(i, text(y), 0.5) for i, y in labels] + [(2000, None, None), (2001, "", None)], "doc_id long, text string, score double")
    known = spark.createDataFrame(labels + [(2000, None)], "doc_id long, toxic int")
    index = toxicity.learn(documents, toxicity.labelled_examples(documents, known))
    held = {r.doc_id: r for r in toxicity.score_documents(documents, index).withColumn("held", toxicity.held_out()).collect()}
    right = [(held[i].score >= 0.5) == bool(y) for i, y in labels if held[i].held]
    assert sum(right) >= 0.97 * len(right) and held[2000].score == held[2001].score < 0.1
    empty = toxicity.learn(documents, toxicity.labelled_examples(documents, known.limit(0)))
    assert {r.score for r in toxicity.score_documents(documents, empty).collect()} == {0.0}


def test_nearest_examples_equal_a_plain_cosine(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 40)  # so that some words are kept by block and others aren't
    rng = random.Random(9)
    texts = [" ".join(f"word{int(rng.random() ** 2 * 60) + 30 * (i % 2)}" for _ in range(rng.randrange(1, 40))) for i in range(1200)]
    toxic = [i % 2 for i in range(900)]
    documents = spark.createDataFrame(list(enumerate(texts)) + [(5000, "never seen"), (5001, texts[7] + " never seen")], "doc_id long, text string")
    examples = spark.createDataFrame([(i, texts[i], y) for i, y in enumerate(toxic)], "id long, text string, toxic int")
    index = toxicity.learn(documents, examples)
    assert len(index.ids) == 900 and index.most.shape[1] > 5

    held = Counter(w for text in [*texts, texts[7]] for w in set(text.split()))
    among = Counter(w for text in texts[:900] for w in set(text.split()))
    marked = Counter(w for text, y in zip(texts, toxic) if y for w in set(text.split()))

    def weight(word: str) -> float:
        if word not in among:
            return math.log(2 + 900) * toxicity.PLAIN_WEIGHT
        n, a, y = among[word], marked[word], sum(toxic)
        relation = abs(a * 900 - n * y) / math.sqrt(max(n * (900 - n) * y * (900 - y), 1))
        return math.log(1 + 1202 / held[word]) * (toxicity.PLAIN_WEIGHT + relation)

    weights = {w: weight(w) for w in {*held, "never", "seen"}}

    def vector(text: str) -> dict:
        entries = {w: (1 + math.log(n)) * weights[w] for w, n in Counter(text.split()).items()}
        length = math.sqrt(sum(x * x for x in entries.values()))
        return {w: x / length for w, x in entries.items()}

    known = [vector(text) for text in texts[:900]]
    probes = [*texts[850:1000], "never seen", "", texts[7] + " never seen"]
    for text, (vote, at, similarity) in zip(probes, index.votes(pa.array(probes))):
        own = vector(text)
        cosines = {i: sum(x * other.get(w, 0) for w, x in own.items()) for i, other in enumerate(known)}
        expected = sorted((c for c in cosines.values() if c > 0), reverse=True)[: toxicity.NEIGHBOURS]
        assert similarity.tolist() == pytest.approx(expected, abs=1e-6)
        assert [cosines[i] for i in index.ids[at].tolist()] == pytest.approx(expected, abs=1e-6)
        assert vote == pytest.approx(sum(s * toxic[i] for s, i in zip(similarity, index.ids[at])) / (sum(similarity) or 1))


def test_licence_notices(spark):
    rng = random.Random(10)
    rows = [(i, "\n".join(sentence(rng, 12) for _ in range(4)), "x") for i in range(200)]
    rows += [
        (500, "words\nReleased under the MIT License.", None), (501, "Licensed under the Apache License, Version 2.0 (the License)", None),
        (502, None, None), (503, "", None), (504, "My driving licence was released under the bed", None),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, family string")
    found = licences.licence_notices(table, licences.train(table)).collect()
    assert sorted((r.id, r.line_no, r.family) for r in found) == [(500, 1, "MIT"), (501, 0, "Apache")]
    assert all(0.5 <= r.probability <= 1 for r in found)


def test_licence_notices_name_the_right_family(spark):
    rng = random.Random(12)
    ordinary = [(i, "\n".join(sentence(rng, 12) for _ in range(4))) for i in range(200)]
    notices = [
        ("licensed under the GNU Affero General Public License, version 3", [(0, "AGPL")]),
        ("This work is licensed under the GNU General Public License, version 3", [(0, "GPL")]),
        ("Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", [(0, "CC BY-ND")]),
        ("Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", [(0, "CC BY-NC-SA")]),
        ("Licensed under the Eclipse Public License 2.0", [(0, "EPL")]),
        ("Licensed under the Mozilla Public License 2.0", [(0, "MPL")]),
        ("words\nLicensed under the Apache\nLicense, Version 2.0\nwords", [(1, "Apache")]),
        ("you can redistribute it and/or modify it under\nthe terms of the GNU General Public License", [(0, "GPL")]),
        ("words\nLicensed under CC BY-SA 4.0\nwords", [(1, "CC BY-SA")]),
        ("", []),
    ]
    table = spark.createDataFrame(ordinary + [(1000 + i, text) for i, (text, _) in enumerate(notices)] * 2, "doc_id long, text string")
    model = licences.train(table)
    found = Counter((r.id, r.line_no, r.family) for r in licences.licence_notices(table, model).collect())
    assert found == {(1000 + i, line, family): 2 for i, (_, expected) in enumerate(notices) for line, family in expected}
    assert licences.licence_notices(table.limit(0), model).count() == 0


def test_all_ordinary_paragraphs_set_the_lead_of_a_licence(spark):
    rng = random.Random(13)
    known = [text for _, text in licences.NOTICES if "licen" not in text.lower()]
    lines = [sentence(rng, 12) if rng.random() > 0.01 else rng.choice(known) + " " + " ".join(rng.choices("copy free general public any".split(), k=2)) for _ in range(12_000)]
    table = spark.createDataFrame([(i, "\n".join(lines[4 * i:4 * i + 4])) for i in range(3000)], "doc_id long, text string")
    model = licences.train(table)
    ordinary = licences.paragraphs(table, "doc_id", "text").where("not lower(text) rlike 'licen[cs]e|copyright'")
    hits = ordinary.select(licences.once(licences.words(F.col("text"))).alias("words")).select(
        licences.once(model.hits(licences.grams(F.col("words")))).alias("hits")
    )
    leads = sorted(r.lead for r in hits.select(F.array_max(model.scores(F.col("hits")))["score"].alias("lead")).collect())
    assert model.lead > 0 and model.lead == pytest.approx(leads[math.ceil(len(leads) * licences.STAYS_UNKNOWN) - 1], abs=1e-4)


def test_paragraphs_with_the_same_notice_words_are_learnt_as_one_row(spark, monkeypatch):
    written, materialize = [], licences.materialize
    monkeypatch.setattr(licences, "materialize", lambda df, purpose: written.append(materialize(df, purpose)) or written[-1])
    table = spark.createDataFrame([(i, f"zebra{i} of the\nquagga{i}\nunder the{i} terms") for i in range(300)], "doc_id long, text string")
    model = licences.train(table)
    assert sorted(r.paragraphs for r in written[0].collect()) == [300, 300, 300]

    text = "the terms of the licence of the licence: you may copy, may copy of"
    known = ["copy", "may copy", "of the", "the licence", "zebra"]
    own = licences.words(F.lit(text))
    hits = model.hits(licences.grams(own))
    row = spark.range(1).select(
        licences.known_grams(own, known).alias("known"), model.highest(hits).alias("highest"), F.array_max(model.scores(hits))["score"].alias("score")
    ).first()
    assert sorted(row.known) == ["copy", "may copy", "of the", "the licence"]
    assert row.highest >= row.score


def test_rows_are_ruled_out_before_a_join(spark):
    rows = spark.range(0, 20_000).selectExpr("id", "xxhash64(id) as item")
    wanted = rows.where("id % 1000 = 0").select("item")
    left = {r.id for r in maybe_among(rows, wanted, "item").collect()}
    assert {*range(0, 20_000, 1000)} <= left and len(left) < 30
    assert maybe_among(rows, wanted.limit(0), "item").count() == 0
