"""Repeated passages, collocations and conversation repair against brute force, on small rows made up for the test."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cardledger.llm import phrases, repeated_passages, turn_repair
from cardledger.llm.phrase_trie import PhraseTrie
from cardledger.llm.suffixes import eight_bytes, same_as_before, suffix_array


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_suffixes_are_in_order(letters):
    rng = np.random.default_rng(letters)
    for size in (0, 1, 2, 60, 1500):
        text = rng.integers(0, letters, size).astype(np.uint8)
        words, raw = eight_bytes(text), text.tobytes()
        order = suffix_array(text, words, 100)
        assert sorted(order) == list(range(size))
        heads = [raw[i : i + 100] for i in order]
        assert heads == sorted(heads)
        whole = order[order + 20 <= size]
        same = [False] + [raw[a : a + 20] == raw[b : b + 20] for a, b in zip(whole, whole[1:])]
        assert same_as_before(whole, words, 20).tolist() == same[: len(whole)]


def without_repeats(texts: list[tuple[int, str]], length: int) -> dict:
    seen, result = set(), {}
    for key, text in sorted(texts):
        raw = text.encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if raw[i : i + length] in seen:
                gone[i : i + length] = [True] * length
            seen.add(raw[i : i + length])
        runs = sum(a and not b for a, b in zip(gone, [False, *gone]))
        result[key] = (len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g))
    return result


@pytest.mark.parametrize("large_group", [10_000, 1])
def test_repeated_passages_go_wherever_they_start(spark, monkeypatch, large_group):
    monkeypatch.setattr(repeated_passages, "LARGE_GROUP", large_group)
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdé ,\n", k=rng.randrange(20, 160))) for _ in range(12)]
    texts = [(i, "".join(rng.choices(passages, k=rng.randrange(6))) + "x" * rng.randrange(9)) for i in range(-20, 60)]
    texts += [(100, "ab" * 300), (101, "-" * 500), (102, "ab" * 200)]
    rows = [(i, t, "old") for i, t in texts] + [(200, None, None), (201, "", None)]
    table = spark.createDataFrame(rows, "`doc id` int, text string, kept string").repartition(5)
    got = repeated_passages.drop_repeated_passages(table, "doc id", length=48).collect()
    want = without_repeats([(i, t or "") for i, t, _ in rows], 48)
    assert {r["doc id"]: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_rows_alike_lose_the_same_passages_and_empty_tables_stay_empty(spark):
    text = "the same words over and over again " * 4
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "short")], "doc_id long, text string")
    kept = {(r.doc_id, bytes(r.kept)) for r in repeated_passages.drop_repeated_passages(table).collect()}
    assert {i for i, k in kept if not k} == {1} and len(kept) == 3
    assert repeated_passages.drop_repeated_passages(table.limit(0)).count() == 0


def test_a_full_trie_gives_back_sorted_runs_and_loses_nothing():
    rng = random.Random(2)
    seen = [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 5))) for _ in range(5000)]
    trie, total = PhraseTrie(burst=10, room=60), Counter()
    runs = [run for i in range(0, 5000, 50) for run in trie.add("xy"[i % 2], seen[i : i + 50], [1] * 50)] + list(trie.spill())
    for _, run in runs:
        assert run == sorted(run)
        total.update(dict(run))
    assert total == Counter(seen) and trie.held == 0


def best_phrases(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, times in counts.items():
        frequent = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= times[p[i:j]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1):
            result.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(result)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(4)
    pieces = ["New York", "new york city", "É la", "é LA", "a", "b", "of the", "\t", ".", "\n", "a b a b a", " x", "\x00"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(pieces, k=rng.randrange(30)))) for _ in range(150)] + [("en", None), ("de", "")]
    table = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    got = sorted(map(tuple, phrases.collocations(table, least=5, best=25).collect()))
    assert got == best_phrases(rows, 5, 25)
    assert phrases.collocations(table.limit(0)).count() == 0


def cheapest_repair(rows: list[tuple]) -> tuple:
    """Dijkstra over all edits; ``rows`` are role and text."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("b" if not bare else "d" if (role, text) in seen else "" if bare[-1] in ".!?" else "t")
        seen.add((role, text))
    steps = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return tuple(map(faults.count, "bdt")), cost, audit, out
        if (i, state) in done:
            continue
        done.add((i, state))
        for role in ("user", "assistant"):
            if (state, role[0]) in steps:
                heapq.heappush(heap, (cost + 3, audit + "I", i, steps[state, role[0]], (*out, (role, ""))))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, out))
            if faults[i] not in ("b", "d"):
                extra = 3 * (faults[i] == "t")
                for edit, price, name in (("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")):
                    if (state, name[:1]) in steps:
                        step = (cost + extra + price, audit + edit, i + 1, steps[state, name[:1]], (*out, (name, text)))
                        heapq.heappush(heap, step)


@pytest.mark.parametrize("chunk", [10_000, 3])
def test_repairs_are_the_cheapest_however_a_conversation_is_cut(spark, chunk):
    rng = random.Random(chunk)
    talks = {
        f"c{i}": [
            (rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(["", " \n", "ok.", "cut of", f"fine {j}!", f"no {j}"]))
            for j in range(rng.randrange(1, 14))
        ]
        for i in range(60)
    }
    talks["long"] = [(("user", "assistant")[j % 2 if j < 90 else (j + 1) % 2], f"turn {j}.") for j in range(200)]
    rows = [(c, j, role, text, "x") for c, talk in talks.items() for j, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, edit string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", chunk)
    try:
        repaired, report = turn_repair.repair_conversations(table)
        turns = defaultdict(list)
        for r in repaired.orderBy("conv_id", "chunk", "place").collect():
            turns[r.conv_id].append((r.role, r.text))
        found = {r.conv_id: ((r.blank, r.duplicate, r.truncated), r.cost, r.audit, tuple(turns[r.conv_id])) for r in report.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {c: cheapest_repair(talk) for c, talk in talks.items()}


def test_conversations_with_missing_values(spark):
    rows = [(1, None, None, None), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Yes."), (None, 0, "user", "Lost.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired, report = turn_repair.repair_conversations(table)
    assert [tuple(r) for r in report.collect()] == [(1, 2, 1, 1, 0, 2, 8, "DKDK")]
    assert sorted((r.role, r.text) for r in repaired.collect()) == [("assistant", "Yes."), ("user", "Hi.")]
    assert turn_repair.repair_conversations(table.limit(0))[1].count() == 0


def test_phrases_are_handed_to_the_trie_in_small_parts(monkeypatch):
    handed = []

    class Trie(phrases.PhraseTrie):
        def add(self, language, found, counts):
            handed.append(len(found))
            return super().add(language, found, counts)

    monkeypatch.setattr(phrases, "PhraseTrie", Trie)
    monkeypatch.setattr(phrases, "HANDED", 3)
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": ["a b c d e f g", "A b. c d"]})
    counts = {r["phrase"]: r["n"] for part in phrases._count_phrases(iter([batch]), (1,), None) for r in part.to_pylist()}
    assert counts == {"": 11, "a": 2, "b": 2, "c": 2, "d": 2, "e": 1, "f": 1, "g": 1}
    assert max(handed) == 3


def test_phrases_that_cannot_be_frequent_never_become_text():
    """Words may all be frequent while most of their pairs and longer runs are rare."""
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "text": ["a b c", "A B c, b a", "c a b", ""]})
    frequent = np.zeros(phrases.BITS // 8, np.uint8)

    def mark(hashes):
        for bit in (hashes % np.uint64(phrases.BITS)).astype(int):
            frequent[bit >> 3] |= 1 << (bit & 7)

    def counted(size):
        found = {r["hash"]: r["n"] for part in phrases._count_hashes(iter([batch]), size, frequent) for r in part.to_pylist()}
        mark(np.array([h for h, n in found.items() if n > 1], np.uint64))
        return sorted(found.values())

    mark(phrases._joined(phrases._text_hashes(pa.array(["en"] * 3)), phrases._text_hashes(pa.array(["a", "b", "c"]))))
    assert counted(2) == [1, 1, 2, 3]
    assert counted(3) == [2]
    counts = {r["phrase"]: r["n"] for part in phrases._count_phrases(iter([batch]), (2, 3, 4, 5), frequent) for r in part.to_pylist()}
    assert counts == {"a b": 3, "b c": 2, "a b c": 2}
