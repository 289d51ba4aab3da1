"""List grammar, whitespace, name keys and price text on hand-written rows.

All card names here are made up for the tests.
"""

from __future__ import annotations

import pytest

from cardledger.functions.text import WS_CHARS, format_price, name_key, parse_filter, strip_ws
from cardledger.operators import lists


def _parse(spark, lines):
    df = spark.createDataFrame(
        [("l", i + 1, text) for i, text in enumerate(lines)], "list_path string, line_no int, line string"
    )
    return [(r.name, r.quantity) for r in lists.parse_list_entries(df).orderBy("line_no").collect()]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("Red Cog", [("Red Cog", 1)]),
        ("4 Red Cog", [("Red Cog", 4)]),
        ("Sideboard", []),
        ("SIDEBOARD", []),
        ("// note", []),
        ("SB: 2 Red Cog", [("Red Cog", 2)]),
        ("1 Æon Cög", [("Æon Cög", 1)]),
        ("0 Red Cog", [("Red Cog", 0)]),
        ("100 Red Cog", [("Red Cog", 100)]),
        ("4 [2AB] Red Cog", [("Red Cog", 4)]),
        ("4 [] Red Cog", [("Red Cog", 4)]),
        ("[DECK]", []),
        ("[/DECK]", []),
        ("[URL=http://example.invalid]", []),
        ("4x\tRed Cog", [("Red Cog", 4)]),
        ("SB: 2x\tRed Cog", [("Red Cog", 2)]),
        ("3x Red Cog", [("3x Red Cog", 1)]),
        ("[AB] Red Cog", [("[AB] Red Cog", 1)]),
        ("Sideboard:", [("Sideboard:", 1)]),
        ("7", [("7", 1)]),
        ("3x\t[AB] Red Cog", [("[AB] Red Cog", 3)]),
        ("3 [AB]", [("", 3)]),
        ("1 Cog // Pin", [("Cog // Pin", 1)]),
        ("SB:", []),
        ("   4 Red Cog\r", [("Red Cog", 4)]),
        ("﻿2 Red Cog", [("Red Cog", 2)]),
        ("99999999999 Red Cog", []),
        ("2147483647 Red Cog", [("Red Cog", 2147483647)]),
        ("2147483648 Red Cog", []),
        ("٤ Red Cog", [("٤ Red Cog", 1)]),
    ],
)
def test_grammar(spark, line, expected):
    assert _parse(spark, [line]) == expected


def test_sideboard_marker_keeps_later_cards(spark):
    assert _parse(spark, ["4 Red Cog", "Sideboard", "2 Blue Pin"]) == [("Red Cog", 4), ("Blue Pin", 2)]


def test_line_kinds_law(spark):
    lines = ["4 Red Cog", "// c", "4x\tBlue Pin", "Green Gear", "99999999999 X", "", "SB:"]
    df = spark.createDataFrame([("l", i, t) for i, t in enumerate(lines)], "list_path string, line_no int, line string")
    r = lists.list_line_kinds(df).first()
    assert r.lines == r.dropped + r.rule_tab + r.rule_quantity + r.rule_name
    assert (r.dropped, r.rule_tab, r.rule_quantity, r.rule_name, r.rejected, r.copies) == (3, 1, 2, 1, 1, 9)


def test_expand_quantities_law(spark):
    df = spark.createDataFrame(
        [("a", 1, "X", 3), ("a", 2, "Y", 0), ("b", 1, "X", 2)], "list_path string, line_no int, name string, quantity int"
    )
    out = lists.expand_quantities(df)
    per = {r.list_path: r["count"] for r in out.groupBy("list_path").count().collect()}
    assert per == {"a": 3, "b": 2}
    assert sorted(r.copy_no for r in out.where("list_path = 'a'").collect()) == [1, 2, 3]


def test_strip_matches_python(spark):
    samples = ["  a b ", "\x1c x \x1f", "　y ", "﻿z ", "", "​q​"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.o for r in df.select(strip_ws("s").alias("o")).collect()]
    assert got == [s.strip() for s in samples]
    assert set(WS_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_name_key_folds_ascii_only(spark):
    df = spark.createDataFrame([("  Æther Vial ",), ("æther vial",), ("RED  Cog",)], "n string")
    got = [r.k for r in df.select(name_key("n").alias("k")).collect()]
    assert got == ["Æther vial", "æther vial", "red  cog"]


def test_parse_filter():
    assert parse_filter(" aaab, ,Cc ") == ["AAAB", "CC"]
    assert parse_filter("") == []
    assert parse_filter(None) == []


def test_format_price(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1234.5,), (None,), (0.0,), (1234567.891,)], "p double")
    got = [r.t for r in df.select(format_price("p").alias("t")).collect()]
    assert got == ["0.12", "2.67", "1234.50", "0.00", "0.00", "1234567.89"]


# Vertical tab, a line separator and a trailing carriage return.
MIXED = "a\x0bb\u2028c d\r"



def test_names_relations_keep_duplicates_and_price_like_lists(spark):
    from cardledger.operators import lists as list_ops
    from cardledger.sources.names import entries_from_arrays, names_view

    arrays = spark.createDataFrame(
        [("a", ["Moor", "moor", None, "Zed"]), ("b", []), ("c", None)], "deck string, cards array<string>"
    )
    got = sorted(map(tuple, entries_from_arrays(arrays, "deck", "cards").collect()))
    assert got == [("a", 1, "Moor", 1), ("a", 2, "moor", 1), ("a", 4, "Zed", 1)]
    typed = names_view(spark, ["Zed", "Zed", "Nobody"], "typed_names")
    assert spark.sql("SELECT count(*) FROM typed_names").first()[0] == 3
    cards = spark.createDataFrame([("z1", "Zed", "S1", "Set 1")], "uuid string, name string, set_code string, set_name string")
    assert list_ops.match_names(typed, cards).count() == 2
    with pytest.raises(ValueError):
        names_view(spark, ["Zed"], "bad name; DROP")
    with pytest.raises(ValueError):
        names_view(spark, ["Zed"], "x" * 65)
