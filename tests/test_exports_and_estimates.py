"""JSON export, caller SQL and price estimates give the expected rows, on small rows made up for the test."""

from __future__ import annotations

import json

from cardledger.operators.imputation import impute_prices
from cardledger.plans import catalog, jobs

CARDS = [
    ("u1", "Æther Öl", "S1", "rare", ["W", "U"], {"modern": "Legal"}),
    ("u2", 'Ōkami "the\nWolf"', "S1", "rare", [], {}),
    ("u3", "æther öl", "S2", "common", None, None),
    ("u4", "ÆTHER öl", "S2", None, ["B"], None),
    ("u5", "Moon", "S1", "rare", None, None),
    ("u6", "Star", "S3", "rare", None, None),
    ("u7", "Sun", "S3", None, None, None),
    ("u8", " Æther Öl ", "S3", "common", None, None),
]
PRICES = [("u1", 4.0), ("u2", 1.0), ("u3", 9.0)]


def stored(spark, folder: str):
    cards = spark.createDataFrame(CARDS, "uuid string, name string, set_code string, rarity string, colors array<string>, legalities map<string,string>")
    prices = spark.createDataFrame(PRICES, "uuid string, average_price double")
    cards.write.parquet(f"{folder}/card_store.parquet")
    prices.write.parquet(f"{folder}/price_store.parquet")
    return cards, prices


def test_exported_json_keeps_every_character(spark, scratch):
    stored(spark, scratch)
    rows = {r.uuid: r.json_text for r in catalog.export_json(spark, scratch, f"{scratch}/json").collect()}
    assert "Æther Öl" in rows["u1"]
    names = ("uuid", "name", "set_code", "rarity", "colors", "legalities")
    want = {card[0]: {k: v for k, v in zip(names, card) if v is not None} for card in CARDS}
    assert {uuid: json.loads(text) for uuid, text in rows.items()} == want
    assert sorted(r.value for r in spark.read.text(f"{scratch}/json").collect()) == sorted(rows.values())


def test_caller_sql_binds_parameters_as_values(spark, scratch):
    stored(spark, scratch)
    query = "SELECT c.name, p.average_price FROM cards c JOIN card_prices p USING (uuid) WHERE c.name = ? AND p.average_price > ?"
    assert list(map(tuple, jobs.run_sql(spark, scratch, query, ["Æther Öl", 1.5]).collect())) == [("Æther Öl", 4.0)]
    assert jobs.run_sql(spark, scratch, query, ["x' OR '1'='1", 0.0]).collect() == []


def test_estimates_come_from_the_closest_level_with_prices(spark, scratch):
    got = {r.uuid: (r.estimated_price, r.basis, r.support) for r in impute_prices(*stored(spark, scratch)).collect()}
    assert got == {
        "u4": (None, None, None),  # only A-Z is folded in names, so Æ and æ differ, and it has no rarity
        "u5": (2.5, "set_rarity", 2),
        "u6": (2.5, "rarity", 2),
        "u7": (None, None, None),
        "u8": (4.0, "same_name", 1),
    }
