"""Queries on decks, owners and forecasts against brute force, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from cardledger.operators import forecast
from cardledger.plans import catalog as catalog_plans
from cardledger.sources.store import TableStore

ENTRIES = "list_path string, line_no int, name string, quantity int"


def entries(spark, lists: dict[str, list]):
    """A list's cards are names, or pairs of name and quantity."""
    rows = [(path, i, *(card if isinstance(card, tuple) else (card, 1))) for path, cards in lists.items() for i, card in enumerate(cards)]
    return spark.createDataFrame(rows, ENTRIES)


def feed(spark, series: dict[str, list[float]], end: dt.date):
    """A feed whose series end on ``end``; a null price stands for a day without one."""
    rows = [
        ("f", uuid, {(end - dt.timedelta(len(prices) - 1 - i)).isoformat(): p for i, p in enumerate(prices)} | {"2026-02-30": 99.0})
        for uuid, prices in series.items()
    ]
    flat = spark.createDataFrame(rows + rows[:1], "feed_file string, uuid string, series map<string,double>")
    return flat.select("feed_file", "uuid", F.struct(F.struct(F.struct(F.col("series").alias("normal")).alias("retail")).alias("tcgplayer")).alias("paper"))


def test_forecasts_use_the_past_only_and_beat_the_last_price_where_prices_swing(spark):
    rng, end = random.Random(8), dt.date(2026, 12, 7)
    swinging = {f"s{i}": [max(0.0, 10 + rng.gauss(0, 2)) for _ in range(60)] for i in range(30)} | {"gap": [1.0] * 40 + [None] * 20}
    cutoff = F.lit(end - dt.timedelta(7))
    rows = forecast.forecast_prices(forecast.dated_prices(feed(spark, swinging, end)), cutoff)
    errors = forecast.forecast_errors(rows).first()
    assert errors.days == 30 * 7 and errors.forecast_error < 0.9 * errors.last_price_error
    changed = {uuid: prices[:-7] + [1000.0] * 7 for uuid, prices in swinging.items()}
    again = forecast.forecast_prices(forecast.dated_prices(feed(spark, changed, end)), cutoff)
    keys = ["uuid", "price_date", "last_price", "forecast"]
    assert sorted(map(tuple, rows.select(*keys).collect())) == sorted(map(tuple, again.select(*keys).collect()))
    assert {(r.last_price, r.actual) for r in rows.where("uuid = 'gap'").collect()} == {(1.0, None)}


def test_forecast_errors_stay_near_those_of_the_last_price(spark, sf0001):
    from cardledger.plans.prices import price_forecast

    errors = forecast.forecast_errors(price_forecast(spark, sf0001)).first()
    assert errors.days > 0 and errors.forecast_error <= 1.02 * errors.last_price_error


def test_reissued_printings_leave_both_tables_in_one_commit(spark, sf0001, monkeypatch):
    commits = []
    publish = TableStore.publish
    monkeypatch.setattr(TableStore, "publish", lambda store, folders: commits.append((store, folders)) or publish(store, folders))
    gone = catalog_plans.reissued_printings(spark, sf0001).collect()
    store, folders = commits[-1]
    assert set(folders) == {"cards", "prices"}
    retired = {r.uuid for r in gone if r.successor}
    kept = {r.uuid for r in store.read("cards").select("uuid").collect()}
    assert not retired & kept and {r.uuid for r in gone if not r.successor} <= kept
    assert not retired & {r.uuid for r in store.read("prices").select("uuid").collect()}
