"""Queries must not move rows that can't count, nor rewrite tables more often than needed. All rows here are made up for the test."""

from __future__ import annotations

import datetime
import random

import pytest

from cardledger import schemas
from cardledger.operators import  lists, prices
from cardledger.plans import prices as plans
from cardledger.sources.store import TableStore
from cardledger.sources.tables import card_store, catalog_sets, price_feed, price_store
from cardledger.streaming import feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _cards(spark, rows):
    return spark.createDataFrame(
        [{"uuid": u, "name": n, "set_code": s, "is_reprint": 0, "legalities": {"modern": "Legal"}} for u, n, s in rows], schemas.CARD_SCHEMA
    )


def _feed(spark, rows):
    def paper(series):
        return {"tcgplayer": {"currency": "USD", "retail": {"normal": series, "foil": None}, "buylist": None}, "cardkingdom": None}

    return spark.createDataFrame([(f"feeds/prices_{day}.jsonl.gz", uuid, paper(series)) for day, uuid, series in rows], schemas.PRICE_FEED_SCHEMA)


@pytest.mark.parametrize("kind", ["list_values", "prices", "cards"])
def test_landed_files_are_streamed_together(spark, sf0001, tmp_path, kind):
    store, landed = TableStore(spark, str(tmp_path / "tables")), str(tmp_path / "landed")
    cards, stored = card_store(spark, sf0001), price_store(spark, sf0001)
    if kind == "list_values":
        rows = [(f"l{i}", 1, f"2 {r.name}") for i, r in enumerate(cards.select("name").limit(30).collect())]
        spark.createDataFrame(rows, schemas.LIST_LINES_SCHEMA).repartition(3).write.parquet(f"{landed}/deck_lines.parquet")
        assert feeds.list_values_stream(spark, landed, store, cards, stored, str(tmp_path / "checkpoint")).count() == 30
        published = 1
    elif kind == "prices":
        price_feed(spark, sf0001).repartition(3).write.parquet(f"{landed}/price_feed.parquet")
        feeds.start_price_table(store, stored)
        feeds.price_stream(spark, landed, store, cards.select("uuid"), str(tmp_path / "checkpoint"))
        published = 2  # one for each feed
    else:
        catalog_sets(spark, sf0001).repartition(3).write.parquet(f"{landed}/catalog_sets.parquet")
        feeds.start_card_table(store, cards)
        feeds.catalog_stream(spark, landed, store, str(tmp_path / "checkpoint"))
        published = 2
    assert len(store.versions(kind)) == 1 + published


def test_the_days_of_a_printing_are_shuffled_together(spark):
    feed = _feed(spark, [("2026-11-30", "u1", {"2026-11-29": 1.0, "2026-11-30": 2.0}), ("2026-12-07", "u1", {"2026-11-30": 3.0})])
    merged = prices.merge_history(prices.history_entries(feed))
    plan = _plan(merged)
    assert "hashpartitioning(uuid#" in plan and ", price_date#" not in plan.split("hashpartitioning(")[1].split(")")[0]
    assert sorted((str(r.price_date), r.price) for r in merged.collect()) == [("2026-11-29", 1.0), ("2026-11-30", 3.0)]


def test_only_repeated_feed_rows_are_sorted(spark, monkeypatch):
    sorted_rows, distinct_rows = [], prices.distinct_rows
    monkeypatch.setattr(prices, "distinct_rows", lambda feed: sorted_rows.append(feed.count()) or distinct_rows(feed))
    series = {"2026-11-29": 1.0, "latest": None}
    points = prices.price_points(_feed(spark, [("2026-11-30", uuid, series) for uuid in ("u1", "u2", "u2", "u3")]))
    assert sorted((r.uuid, r.price_key) for r in points.collect()) == sorted((u, k) for u in ("u1", "u2", "u3") for k in series)
    assert sorted_rows == [2]


@pytest.mark.parametrize("formats", [None, "modern"])
def test_entries_of_other_sets_are_dropped_before_they_are_placed(spark, monkeypatch, formats):
    written, materialize = {}, lists.materialize

    def spy(df, purpose):
        rows = materialize(df, purpose)
        written[purpose] = rows.count()
        return rows

    monkeypatch.setattr(lists, "materialize", spy)
    cards = _cards(spark, [("u1", "Red Cog", "AA"), ("u2", "Blue Pin", "BB"), ("u3", "Red Cog", "BB")])
    entries = spark.createDataFrame([("l", i, name, 2) for i, name in enumerate(["Blue Pin", "red cog", "Other"])], "list_path string, line_no int, name string, quantity int")
    stored = spark.createDataFrame([("u1", 1.5)], "uuid string, average_price double")
    rows = lists.price_list(entries, cards, stored, sets="AA", formats=formats).select("row_pos", "line_no", "uuid", "price").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, "u1", 1.5), (2, 1, "u1", 1.5)]
    assert written["entries"] == 1


def test_list_values_are_summed_a_few_days_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(lists, "DAYS_AT_ONCE", 2)
    cards = _cards(spark, [("u1", "Red Cog", "AA"), ("u2", "Red Cog", "BB"), ("u3", "Blue Pin", "AA"), ("u4", "No Price", "AA")])
    rows = [("l", 1, "red cog", 2), ("l", 70_000, "Red Cog", 1), ("l", 3, "blue pin", 5), ("m", 1, "Blue Pin", 1), ("m", 2, "Red Cog", 0), ("n", 1, "no price", 1)]
    entries = spark.createDataFrame(rows, "list_path string, line_no int, name string, quantity int")
    days = [datetime.date(2026, 11, day) for day in (1, 2, 3, 5, 8)]
    prices_by_day = [(u, day, i + 0.5) for i, day in enumerate(days) for u in ("u1", "u2", "u3") if (u, i) not in {("u2", 1), ("u3", 4), ("u3", 0)}]
    found = lists.list_value_history(entries, cards, spark.createDataFrame(prices_by_day, "uuid string, price_date date, price double"))
    copies = {"l": {"u1": 3, "u2": 3, "u3": 5}, "m": {"u3": 1}}
    expected = {}
    for path, own in copies.items():
        for u, day, price in prices_by_day:
            if u in own:
                value, priced = expected.get((path, day), (0, 0))
                expected[path, day] = value + own[u] * price, priced + own[u]
    assert sorted(map(tuple, found.collect())) == sorted((*key, *sums) for key, sums in expected.items())


def test_entries_meet_the_edges_of_their_list_in_a_plain_join(spark, monkeypatch):
    keys, join = [], lists.salted_join
    monkeypatch.setattr(lists, "salted_join", lambda big, small, key, *args, **more: keys.append(key) or join(big, small, key, *args, **more))
    cards = _cards(spark, [("u1", "Red Cog", "AA"), ("u2", "Red Cog", "BB"), ("u3", "Blue Pin", "AA")])
    entries = spark.createDataFrame([("l", 1, "red cog", 7), ("l", 2, "blue pin", 1), ("l", 3, "Red Cog", 1)], "list_path string, line_no int, name string, quantity int")
    found = lists.preview_rows(entries, cards, spark.createDataFrame([("u1", 1.5)], "uuid string, average_price double"))
    rows = sorted((r.row_pos, r.total_rows, r.name_label, r.set_code) for r in found.collect())
    assert rows == [(1, 17, "Blue Pin", "AA"), *((i, 17, "Red Cog", "AA") for i in range(2, 10)), (10, 17, "Red Cog", "BB"), (17, 17, "Red Cog", "BB")]
    assert keys and ["list_path", "name_key"] not in keys


@pytest.mark.parametrize("at_once", [2_000_000, 0.1])
def test_history_by_day_is_written_without_a_second_sort(spark, scratch, monkeypatch, at_once):
    monkeypatch.setattr(plans, "ROWS_AT_ONCE", at_once)
    first = ("2026-01-03", "u1", {"2026-01-01": 1.0, "2026-01-02": 2.0, "no date": 9.0})
    early = _feed(spark, [first, first, ("2026-01-03", "u2", {"2026-01-02": None}), ("2026-01-03", "u3", None)])
    late = _feed(spark, [("2026-01-09", "u1", {"2026-01-02": 5.0}), ("2026-01-09", "u2", {"2026-01-08": 3.0})])
    for feed in (early, late, late.limit(0)):
        plans.append_to_history(spark, f"{scratch}/history", feed)
    kept = spark.read.parquet(f"{scratch}/history").select("uuid", "price_date", "price", "source_feed", "feed_day")
    everything = prices.history_entries(early.unionByName(late))
    merged = prices.merge_history(everything, by_day=True, tasks=3)
    assert sorted(kept.collect()) == sorted(merged.collect()) == sorted(prices.merge_history(everything).select(kept.columns).collect())
    assert sorted((r.uuid, r.price_date.day, r.price) for r in kept.collect()) == [("u1", 1, 1.0), ("u1", 2, 5.0), ("u2", 8, 3.0)]
    written = merged.sortWithinPartitions("price_date")
    written.collect()
    assert _plan(written).split("Initial Plan")[0].count("Sort [") == 1
