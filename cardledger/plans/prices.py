"""Price-feed queries over a data folder: means, points, stamps, merges and reports."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import catalog, forecast, imputation, lists, prices
from cardledger.plans.catalog import seeded_store
from cardledger.plans.params import (
    EXAMPLE_AS_OF,
    FIRST_PRICE_FEED,
    LATER_PRICE_FEED,
)
from cardledger.operators.skew import materialize
from cardledger.session import scratch_path
from cardledger.sources.store import TableStore
from cardledger.sources.tables import card_store, catalog_sets, deck_lines, price_feed, price_store

#: Rows of the price history that one task merges, about. They take 20 times the room in memory that they take
#: in a shuffle, so Spark, which goes by the shuffled size, would give a task more than it can hold.
ROWS_AT_ONCE = 2_000_000


def _feed_files(day: str) -> tuple[str, str]:
    return f"feeds/catalog_{day}.jsonl.gz", f"feeds/prices_{day}.jsonl.gz"


def known_uuids(spark: SparkSession, folder: str) -> DataFrame:
    """uuids of stored printings and of every catalog feed card that has one."""
    stored = card_store(spark, folder).select("uuid")
    listed = catalog_sets(spark, folder).select(F.explode("cards.uuid").alias("uuid"))
    return stored.unionByName(listed.where(F.col("uuid").isNotNull())).distinct()


def average_prices(spark: SparkSession, folder: str) -> DataFrame:
    return prices.average_prices(price_feed(spark, folder))


def price_points(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_points(price_feed(spark, folder))


def stamped_for_day(spark: SparkSession, folder: str, day: str, as_of: str) -> DataFrame:
    """A day's feed means for printings of the card table that day's catalog load gives."""
    catalog_file, price_file = _feed_files(day)
    cards = catalog.upsert_cards(card_store(spark, folder), catalog.flatten_sets(catalog_sets(spark, folder), catalog_file))
    means = prices.average_prices(price_feed(spark, folder).where(F.col("feed_file") == price_file))
    return prices.stamp_prices(means, cards.select("uuid"), as_of)


def stamp_prices(spark: SparkSession, folder: str, day: str = "2026-11-30",
                 as_of: str = EXAMPLE_AS_OF) -> DataFrame:
    return stamped_for_day(spark, folder, day, as_of)


def upsert_prices(spark: SparkSession, folder: str, day: str = "2026-11-30",
                  as_of: str = EXAMPLE_AS_OF) -> DataFrame:
    """Stored prices with the day's stamped prices merged in, as a new version."""
    store = seeded_store(spark, folder, "upsert-prices")
    merged = prices.upsert_prices(store.read("prices"), stamped_for_day(spark, folder, day, as_of))
    store.write(merged, "prices")
    return store.read("prices")


def replace_prices(spark: SparkSession, folder: str, day: str = "2026-12-07",
                   as_of: str = EXAMPLE_AS_OF) -> DataFrame:
    """A new price table holding only the day's stamped prices, published once written."""
    store = seeded_store(spark, folder, "replace-prices")
    store.write(stamped_for_day(spark, folder, day, as_of), "prices")
    return store.read("prices")


def price_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    return prices.feed_validation(price_feed(spark, folder), known_uuids(spark, folder))


def price_series_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prices.series_stats(price_feed(spark, folder))


def daily_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return prices.daily_index(price_feed(spark, folder))


def price_changes(spark: SparkSession, folder: str, old_feed: str = FIRST_PRICE_FEED,
                  new_feed: str = LATER_PRICE_FEED) -> DataFrame:
    return prices.price_changes(price_feed(spark, folder), old_feed, new_feed)


def price_history_merge(spark: SparkSession, folder: str, history_dir: str | None = None) -> DataFrame:
    """Daily price history built by appending each feed file in turn.

    The history is stored partitioned by day; each append rewrites only the
    days the new feed carries (dynamic partition overwrite), merging the
    stored rows of those days with the feed's entries.
    """
    target = history_dir or scratch_path(spark, "price-history")
    feed = price_feed(spark, folder)
    files = [r.feed_file for r in feed.select("feed_file").distinct().orderBy("feed_file").collect()]
    for f in files:
        append_to_history(spark, target, feed.where(F.col("feed_file") == f))
    return spark.read.parquet(target).select("uuid", "price_date", "price", "source_feed")


def price_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day price changes of every printing's merged daily history."""
    history = prices.merge_history(prices.history_entries(price_feed(spark, folder)))
    return prices.history_changes(history)


def list_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Value of every list of the corpus per day of the merged daily price history."""
    history = prices.merge_history(prices.history_entries(price_feed(spark, folder)))
    entries = lists.parse_list_entries(deck_lines(spark, folder))
    return lists.list_value_history(entries, card_store(spark, folder), history)


def set_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Priced printings and mean price per set and day of the merged daily price history."""
    history = prices.merge_history(prices.history_entries(price_feed(spark, folder)))
    return prices.set_price_trend(history, card_store(spark, folder))


def append_to_history(spark: SparkSession, history_dir: str, feed: DataFrame) -> None:
    """Merge one or more feed files into the stored history, touching only their days."""
    entries = prices.history_entries(feed)
    rows = feed.agg(F.sum(F.size(prices.RETAIL_NORMAL))).first()[0] or 0
    stored = _read_history(spark, history_dir)
    if stored is not None:
        days = materialize(entries.select("price_date").distinct(), "touched-days")
        touched = stored.join(days, "price_date", "left_semi").select(
            "uuid", "price_date", "price", "source_feed", "feed_day"
        )
        rows += touched.count()
        entries = touched.unionByName(entries)
    tasks = math.ceil(rows / ROWS_AT_ONCE)
    if tasks <= spark.sparkContext.defaultParallelism:
        tasks = None  # Spark makes as many by itself, and fewer files of few rows
    # The days being rewritten are also read here. Dynamic overwrite replaces
    # their files only after every task has read and written its rows.
    (
        prices.merge_history(entries, by_day=True, tasks=tasks).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("price_date")
        .parquet(history_dir)
    )


def _read_history(spark: SparkSession, history_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(history_dir)
    except AnalysisException:
        return None


def price_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return imputation.impute_prices(card_store(spark, folder), price_store(spark, folder))


def price_forecast(spark: SparkSession, folder: str, feed_file: str = LATER_PRICE_FEED) -> DataFrame:
    """The feed's last week as it would have been forecast a week earlier, beside what came.

    Also writes the forecast for the week after the feed (``price_forecast``) and the
    past forecast's error beside that of the last price (``forecast_errors``).
    """
    feed = price_feed(spark, folder).where(F.col("feed_file") == feed_file)
    points = materialize(forecast.dated_prices(feed), "dated-prices")
    day = F.to_date(F.regexp_extract(F.lit(feed_file), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
    past = materialize(forecast.forecast_prices(points, F.date_sub(day, forecast.HORIZON)), "past-forecast")
    store = TableStore(spark, scratch_path(spark, "price-forecast"))
    coming = forecast.forecast_prices(points, day).drop("actual")
    store.publish({
        "price_forecast": store.stage(coming, "price_forecast"),
        "forecast_errors": store.stage(forecast.forecast_errors(past), "forecast_errors"),
    })
    return past
