"""Nearly built decks, archetypes and cheaper alternatives against brute force, on small rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cardledger.operators import archetypes
from test_decks import entries

UPLOADS = "list_path string, owner string, kind string"
CARDS = "uuid string, name string, type string, text string, color_identity array<string>, legalities map<string,string>, set_code string, set_name string"


def test_lists_are_in_the_archetype_that_fits_best(spark):
    rng = random.Random(2)
    lists = {f"{kind}{i}": ["Land", *(f"{kind} {c}" for c in rng.sample(range(12), 8))] for kind in "abc" for i in range(20)}
    lists["only land"] = ["Land"]  # left out, since every list holds it
    groups, centres = archetypes.deck_archetypes(entries(spark, lists), 3)
    rows = {r.list_path: r for r in groups.collect()}
    assert set(rows) == set(lists) - {"only land"}

    n = Counter(card for cards in lists.values() for card in cards)
    vectors = {path: {c: math.log(len(lists) / n[c]) for c in lists[path] if n[c] < len(lists)} for path in rows}
    sums = {r.archetype: Counter() for r in rows.values()}
    for path, vector in vectors.items():
        length = math.hypot(*vector.values())
        vectors[path] = {c: weight / length for c, weight in vector.items()}
        sums[rows[path].archetype].update(vectors[path])
    assert set(sums) == {1, 2, 3}
    for path, vector in vectors.items():
        fits = {i: sum(w * centre[c] for c, w in vector.items()) / math.hypot(*centre.values()) for i, centre in sums.items()}
        assert math.isclose(fits[rows[path].archetype], rows[path].fit, abs_tol=1e-9) and max(fits.values()) <= rows[path].fit + 0.0001

    repeated = {path: [(card, 3) for card in reversed(cards)] + cards[:1] for path, cards in lists.items()}
    again = archetypes.deck_archetypes(entries(spark, repeated), 3)[0].collect()
    assert {r.list_path: r.archetype for r in again} == {path: r.archetype for path, r in rows.items()}
    profiles = archetypes.archetype_profiles(groups, centres, 4).collect()
    assert sum(r.lists for r in profiles) == len(rows) and math.isclose(sum(r.share for r in profiles), 1)
    assert all(len(r.typical_cards) == 4 for r in profiles)


def test_no_archetype_is_empty_even_among_equal_lists(spark):
    same = {f"x{i}": ["Sun", "Moon"] for i in range(6)} | {"y": ["Star"]}
    groups, _ = archetypes.deck_archetypes(entries(spark, same), 5)
    assert {r.archetype for r in groups.collect()} == {1, 2, 3, 4, 5}
    few, _ = archetypes.deck_archetypes(entries(spark, {"a": ["Sun"], "b": ["Moon"]}), 8)
    assert sorted(r.archetype for r in few.collect()) == [1, 2]
    for lists in ({"a": ["Sun"]}, {"a": [("Sun", 0)]}):
        assert archetypes.deck_archetypes(entries(spark, lists), 8)[0].collect() == []
