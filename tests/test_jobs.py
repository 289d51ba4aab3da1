"""Loads, exports and the command line, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cardledger import cli, schemas
from cardledger.operators import lists
from cardledger.operators.skew import hot_keys
from cardledger.plans import jobs, stored
from cardledger.sources.store import TableStore

EARLY, LATE = "feeds/2026-11-30", "feeds/2026-12-07"


def catalog_feed(spark, rows):
    """``feed_file, set_key, uuid, name`` as catalog sets of one card each."""
    table = spark.createDataFrame(rows, "feed_file string, set_key string, uuid string, card string")
    card = schemas.CATALOG_SETS_SCHEMA["cards"].dataType.elementType
    fields = [F.col("uuid" if f.name == "uuid" else "card").alias(f.name) if f.name in ("uuid", "name")
              else F.lit(None).cast(f.dataType).alias(f.name) for f in card.fields]
    return table.select("feed_file", "set_key", F.col("set_key").alias("code"), F.lit("A set").alias("name"),
                        F.array(F.struct(*fields)).alias("cards"))


def feed_of_prices(spark, rows):
    """``feed_file, uuid, price`` as a price feed with one retail price each."""
    table = spark.createDataFrame(rows, "feed_file string, uuid string, price double")
    series = F.create_map(F.lit("2026-11-01"), F.col("price"))
    retail = F.struct(F.struct(series.alias("normal")).alias("retail"))
    return table.select("feed_file", "uuid", F.struct(retail.alias("tcgplayer")).alias("paper"))


def test_a_huge_quantity_never_makes_a_huge_array(spark):
    rows = spark.createDataFrame([("l", 1, "Moorland", 2147483647), ("l", 2, "x", 0)], "list_path string, line_no int, name string, quantity int")
    copies = lists.expand_quantities(rows).select("copy_no").take(3)
    assert len(copies) == 3 and all(1 <= r.copy_no <= 2147483647 for r in copies)
    some = rows.withColumn("quantity", F.lit(lists.COPY_BLOCK + 2)).where("line_no = 1")
    copies = lists.expand_quantities(some).agg(F.count("*"), F.min("copy_no"), F.max("copy_no"), F.countDistinct("copy_no")).first()
    assert tuple(copies) == (lists.COPY_BLOCK + 2, 1, lists.COPY_BLOCK + 2, lists.COPY_BLOCK + 2)


@pytest.mark.parametrize("reverse", [False, True])
def test_the_later_feed_wins_and_added_columns_stay(spark, scratch, reverse):
    store = TableStore(spark, f"{scratch}/tables")
    old = spark.createDataFrame([("kept", "Old", "note")], "uuid string, name string, remark string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CARD_SCHEMA.fields if f.name not in ("uuid", "name")]
    store.write(old.select("uuid", "name", *missing, "remark"), "cards")
    turn = (lambda rows: rows[::-1]) if reverse else (lambda rows: rows)
    cards = catalog_feed(spark, turn([(EARLY, "Z", "a", "Early"), (LATE, "A", "a", "Late"), (EARLY, "Z", "b", "Only")]))
    prices = feed_of_prices(spark, turn([(EARLY, "a", 1.0), (LATE, "a", 2.0), (EARLY, "b", 3.0), (LATE, "b", None)]))
    jobs.setup_load(spark, store, cards, prices, "2026-12-10")
    assert {(r.uuid, r.name, r.remark) for r in store.read("cards").collect()} == {
        ("kept", "Old", "note"), ("a", "Late", None), ("b", "Only", None)}
    day = dt.date(2026, 12, 10)
    assert {tuple(r) for r in store.read("prices").collect()} == {("a", 2.0, day), ("b", 3.0, day)}


def test_list_export_command_writes_one_file_per_list(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    cards = catalog_feed(spark, [(EARLY, "S1", "u1", "Moorland"), (EARLY, "S2", "u2", 'Fox, "Red"')])
    jobs.setup_load(spark, store, cards, feed_of_prices(spark, [(EARLY, "u1", 1.5)]), "2026-12-10")
    for path, text in (("a/mine.txt", "2 Moorland\n"), ("b/mine.dec", '1 Fox, "Red"\n'), ("b/none.txt", "1 Unknown\n")):
        os.makedirs(os.path.dirname(f"{scratch}/lists/{path}"), exist_ok=True)
        with open(f"{scratch}/lists/{path}", "w", encoding="utf-8") as file:
            file.write(text)
    cli.main(["export-lists", "--tables", f"{scratch}/tables", "--lists", f"{scratch}/lists", "--out", f"{scratch}/out"])
    written = {}
    for path in glob.glob(f"{scratch}/out/lists/*/*.csv"):
        assert os.path.basename(path) == "mine_prices.csv"
        with open(path, "rb") as file:
            written["mine.txt" if "mine.txt" in os.path.dirname(path) else "mine.dec"] = file.read()
    header = b"Card Name,Set Code,Set Name,Price\r\n"
    assert written == {
        "mine.txt": header + b"Moorland,S1,A set,1.50\r\n" * 2,
        "mine.dec": header + b'"Fox, ""Red""",S2,A set,0.00\r\n',
    }
    assert spark.read.parquet(f"{scratch}/out/coverage").count() == 3


def test_verification_report_writes_its_breakdowns(spark, sf0001, scratch):
    row = stored.verification_report(spark, sf0001, f"{scratch}/report").first()
    read = lambda name: spark.read.parquet(f"{scratch}/report/{name}")
    assert read("cards_by_set").count() == row.total_sets
    assert read("rarity_distribution").count() > 0 and read("price_extremes").count() == 10


def test_a_hot_name_that_the_catalog_lacks_is_spread(spark):
    entries = spark.createDataFrame([(f"l{i % 3}", i, "Unknown", 1) for i in range(90)] + [("l0", 99, "Fox", 2)],
                                    "list_path string, line_no int, name string, quantity int")
    cards = spark.createDataFrame([("u", "Fox", "S", "A set")], "uuid string, name string, set_code string, set_name string")
    keyed, known = lists.keyed_entries(entries), lists.catalog_keys(cards)
    assert {(r.name_key, r["_buckets"]) for r in hot_keys(keyed, known, "name_key", 10, how="left").collect()} == {("unknown", 9)}
    found = {tuple(r) for r in lists.list_coverage(entries, cards, hot_key_rows=10).collect()}
    assert found == {("l0", 32, 2, 30), ("l1", 30, 0, 30), ("l2", 30, 0, 30)}
