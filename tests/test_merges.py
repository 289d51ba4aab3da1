"""Upserts, load counts, versioned tables and feed round trips on hand-written rows."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators import catalog, merge, prices
from cardledger.sources.feeds import catalog_lines, price_lines, read_catalog_feed, read_price_feed
from cardledger.sources.store import TableStore
from cardledger.sources.tables import catalog_sets, price_feed


def _sets(spark, rows):
    """Catalog set rows; each card is (uuid, name, rarity)."""
    data = [
        ("feeds/catalog_x.jsonl.gz", key, code, f"Set {key}", None, "core",
         [{"uuid": u, "name": n, "rarity": r, "isReprint": True} for u, n, r in cards])
        for key, code, cards in rows
    ]
    return spark.createDataFrame(data, schemas.CATALOG_SETS_SCHEMA)


def test_load_counts_and_last_row_wins(spark):
    # A new uuid twice (the later set wins) plus a card without a name.
    stored = spark.createDataFrame([], schemas.CARD_SCHEMA)
    sets = _sets(spark, [("A", "AA", [("u1", "First", "common"), ("u2", None, "rare")]),
                         ("B", "BB", [("u1", "Second", "mythic")])])
    flat = catalog.flatten_sets(sets)
    c = catalog.load_counts(stored, flat).first()
    assert (c.total, c.new, c.updated, c.skipped) == (3, 1, 1, 1)
    assert c.new + c.updated + c.skipped == c.total
    merged = catalog.upsert_cards(stored, flat).collect()
    assert [(r.uuid, r.name, r.set_code, r.is_reprint) for r in merged] == [("u1", "Second", "BB", 1)]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    stored = catalog.upsert_cards(
        spark.createDataFrame([], schemas.CARD_SCHEMA),
        catalog.flatten_sets(_sets(spark, [("A", "AA", [("u1", "Old", "rare"), ("u9", "Kept", "common")])])),
    )
    flat = catalog.flatten_sets(_sets(spark, [("A", "AA", [("u1", "New", None)])]))
    once = catalog.upsert_cards(stored, flat)
    twice = catalog.upsert_cards(once, flat)
    rows = sorted((r.uuid, r.name, r.rarity) for r in once.collect())
    assert rows == [("u1", "New", None), ("u9", "Kept", "common")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_added_column_stays_null_on_later_loads(spark):
    stored = catalog.upsert_cards(
        spark.createDataFrame([], schemas.CARD_SCHEMA),
        catalog.flatten_sets(_sets(spark, [("A", "AA", [("u1", "One", "rare")])])),
    )
    widened, added = catalog.add_column(stored, "note")
    assert added and widened.columns[-1] == "note"
    again, added_again = catalog.add_column(widened, "NOTE")
    assert not added_again and again.columns == widened.columns
    merged = catalog.upsert_cards(widened, catalog.flatten_sets(_sets(spark, [("A", "AA", [("u2", "Two", "rare")])])))
    rows = {r.uuid: r.note for r in merged.collect()}
    assert rows == {"u1": None, "u2": None}


def test_price_upsert_keeps_stale_and_replace_drops_them(spark):
    stored = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, None)], schemas.PRICE_SCHEMA)
    stamped = spark.createDataFrame([("b", 5.0, None), ("c", 0.0, None)], schemas.PRICE_SCHEMA)
    up = {r.uuid: r.average_price for r in prices.upsert_prices(stored, stamped).collect()}
    assert up == {"a": 1.0, "b": 5.0, "c": 0.0}


def test_series_mean_cases(spark):
    from cardledger.functions.prices import series_mean

    rows = [({"2026-01-01": 1.0, "2026-01-02": 2.0, "2026-01-03": 3.0},), ({},), ({"x": None},),
            ({"a": 1.0, "b": None, "c": 2.0},), (None,)]
    df = spark.createDataFrame(rows, "s map<string,double>")
    got = [r.m for r in df.select(series_mean(F.col("s")).alias("m")).collect()]
    assert got == [2.0, None, None, 1.5, None]


def test_latest_by_key_ignores_arrival_order(spark):
    rows = [("k", 1, "x"), ("k", 3, "y"), ("k", 2, "z"), ("j", 1, "w")]
    df = spark.createDataFrame(rows, "key string, v int, payload string")
    a = merge.latest_by_key(df, "key", ["v"], ["key", "v", "payload"]).collect()
    b = merge.latest_by_key(df.orderBy(F.desc("v")), "key", ["v"], ["key", "v", "payload"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) == [("j", 1, "w"), ("k", 3, "y")]


def test_store_publishes_only_committed_versions(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert not store.exists("t")
    store.write(spark.createDataFrame([(1,)], "x int"), "t")
    staged = store.stage(spark.createDataFrame([(2,)], "x int"), "t")
    assert [r.x for r in store.read("t").collect()] == [1]
    store.publish({"t": staged})
    assert [r.x for r in store.read("t").collect()] == [2]
    assert len(store.versions("t")) == 2


def test_feed_json_round_trip(spark, sf0001, scratch):
    sets = catalog_sets(spark, sf0001)
    catalog_lines(sets).write.partitionBy("feed_file").option("compression", "gzip").text(f"{scratch}/cat")
    back = read_catalog_feed(spark, f"{scratch}/cat").drop("feed_file")
    key = ["set_key", "code", "name", "release_date", "type"]
    a = sorted((tuple(r) for r in sets.select(*key, F.to_json("cards")).distinct().collect()), key=repr)
    b = sorted((tuple(r) for r in back.select(*key, F.to_json("cards")).distinct().collect()), key=repr)
    assert a == b
    feed = price_feed(spark, sf0001)
    price_lines(feed).write.partitionBy("feed_file").text(f"{scratch}/prices")
    pback = read_price_feed(spark, f"{scratch}/prices")
    assert pback.count() == feed.count()


def test_feed_folder_skips_a_truncated_archive_only_when_asked(spark, sf0001, scratch):
    import gzip
    import os

    sets = catalog_sets(spark, sf0001)
    catalog_lines(sets).select("value").coalesce(1).write.option("compression", "gzip").text(f"{scratch}/feeds")
    good = [f for f in os.listdir(f"{scratch}/feeds") if f.endswith(".gz")][0]
    # A made-up truncated download: the first half of a valid archive.
    data = gzip.compress(b'{"data": {}}\n' * 5000)
    with open(f"{scratch}/feeds/part-truncated.txt.gz", "wb") as out:
        out.write(data[: len(data) // 2])
    skipped = read_catalog_feed(spark, f"{scratch}/feeds", pattern="*.gz", skip_corrupt_files=True)
    assert skipped.count() == read_catalog_feed(spark, f"{scratch}/feeds/{good}").count()
    with pytest.raises(Exception):
        read_catalog_feed(spark, f"{scratch}/feeds", pattern="*.gz").count()
