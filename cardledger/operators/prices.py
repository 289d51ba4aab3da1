"""Price feed: series means, long-form points, stamping, merges and reports.

A landed price feed has one row per printing per feed file, with nested maps
of date -> price. Per-row reductions (means, first and last points) run as
higher-order functions inside the row, with no shuffle; only reports keyed by
day or by printing across feeds shuffle, and they aggregate map-side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.prices import series_mean, valid_iso_date
from cardledger.operators import merge
from cardledger.operators.skew import materialize
from cardledger.schemas import FINISHES, PROVIDERS, SIDES

RETAIL_NORMAL = "paper.tcgplayer.retail.normal"


def feed_date(feed_file: Column) -> Column:
    """The yyyy-mm-dd date written in a feed file name."""
    return F.to_date(F.regexp_extract(feed_file, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))


def distinct_rows(feed: DataFrame) -> DataFrame:
    """One row per (feed_file, uuid); repeated rows of a feed are exact copies."""
    return feed.dropDuplicates(["feed_file", "uuid"])


def _each_once(feed: DataFrame) -> DataFrame:
    """Like ``distinct_rows``, for few repeats among wide rows: those without a repeat aren't shuffled."""
    repeated = materialize(
        feed.groupBy(F.col("feed_file").alias("_file"), F.col("uuid").alias("_uuid")).count().where("count > 1").drop("count"), "repeated-rows"
    )
    same = F.col("feed_file").eqNullSafe(F.col("_file")) & F.col("uuid").eqNullSafe(F.col("_uuid"))
    return feed.join(repeated, same, "left_anti").unionByName(distinct_rows(feed.join(repeated, same, "left_semi")))


def retail_series(feed: DataFrame) -> DataFrame:
    """``feed_file, uuid, series``: the retail normal prices, the only part of the record that is read and shuffled."""
    return distinct_rows(feed.select("feed_file", "uuid", F.col(RETAIL_NORMAL).alias("series")))


def average_prices(feed: DataFrame) -> DataFrame:
    """Mean of each row's retail normal series (null when it has no value).

    The mean is computed in the row first, so the de-duplication shuffles
    three narrow columns instead of the nested maps.
    """
    means = feed.select("feed_file", "uuid", series_mean(F.col(RETAIL_NORMAL)).alias("average_price"))
    return means.dropDuplicates(["feed_file", "uuid"])


def price_points(feed: DataFrame) -> DataFrame:
    """Long form: one row per entry of every provider/side/finish map.

    Only repeated rows are shuffled to drop the repeats: sorting the nested maps
    of a whole feed would take more memory than any other step.
    """
    combos = F.array(
        *[
            F.struct(
                F.lit(p).alias("provider"),
                F.lit(s).alias("side"),
                F.lit(f).alias("finish"),
                F.col(f"paper.{p}.{s}.{f}").alias("series"),
            )
            for p in PROVIDERS
            for s in SIDES
            for f in FINISHES
        ]
    )
    rows = _each_once(feed).select("feed_file", "uuid", F.inline(combos))
    points = rows.select(
        "feed_file", "uuid", "provider", "side", "finish", F.explode("series").alias("price_key", "price")
    )
    return points.select(
        "feed_file",
        "uuid",
        "provider",
        "side",
        "finish",
        "price_key",
        valid_iso_date(F.col("price_key")).alias("price_date"),
        "price",
    )


def stamp_prices(means: DataFrame, known: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Non-null means of known printings, stamped with the load date.

    ``means`` has ``feed_file, uuid, average_price``; of several feeds, the
    latest with a price for a printing counts. ``known`` has the ``uuid`` of
    every printing in the card table. The stamp is the load date
    (today when not given), not an observation date.
    """
    stamp = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return (
        means.where(F.col("average_price").isNotNull())
        .join(known.select("uuid"), "uuid", "left_semi")
        .groupBy("uuid").agg(F.max_by("average_price", F.struct("feed_file", "average_price")).alias("average_price"))
        .select("uuid", "average_price", stamp.alias("last_updated"))
    )


def upsert_prices(stored: DataFrame, stamped: DataFrame) -> DataFrame:
    """Stamped prices replace stored ones; printings without a new price keep theirs."""
    return merge.upsert(stored, stamped, "uuid")


def feed_validation(feed: DataFrame, known_uuids: DataFrame) -> DataFrame:
    """Per feed file: rows, repeats, unknown uuids, missing series and bad points."""
    raw = feed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("feed_rows"))
    series = F.col("series")
    day = feed_date(F.col("feed_file"))
    keys = F.coalesce(F.map_keys(series), F.array().cast("array<string>"))
    values = F.coalesce(F.map_values(series), F.array().cast("array<double>"))
    d = retail_series(feed).join(
        known_uuids.select("uuid").distinct().withColumn("_known", F.lit(True)), "uuid", "left"
    )
    per = d.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("uuids"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_uuids"),
        F.count(F.when(series.isNull(), 1)).alias("no_retail_series"),
        F.sum(F.size(keys)).alias("points"),
        F.sum(F.size(F.filter(values, lambda v: v.isNull()))).alias("null_points"),
        F.sum(F.size(F.filter(keys, lambda k: valid_iso_date(k).isNull()))).alias("bad_keys"),
        F.sum(F.size(F.filter(keys, lambda k: valid_iso_date(k) > day))).alias("late_points"),
    )
    out = raw.join(per, "feed_file", "left")
    return out.select(
        "feed_file",
        F.col("feed_rows").cast("long"),
        (F.col("feed_rows") - F.col("uuids")).cast("long").alias("repeated_rows"),
        F.col("uuids").cast("long"),
        F.col("unknown_uuids").cast("long"),
        F.col("no_retail_series").cast("long"),
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("null_points", F.lit(0)).cast("long").alias("null_points"),
        F.coalesce("bad_keys", F.lit(0)).cast("long").alias("bad_keys"),
        F.coalesce("late_points", F.lit(0)).cast("long").alias("late_points"),
    )


def _dated_points(series: Column) -> Column:
    """Sorted array of (date, price) for valid ISO keys with non-null prices."""
    entries = F.filter(
        F.map_entries(series), lambda e: valid_iso_date(e["key"]).isNotNull() & e["value"].isNotNull()
    )
    return F.array_sort(
        F.transform(entries, lambda e: F.struct(valid_iso_date(e["key"]).alias("d"), e["value"].alias("p")))
    )


def series_stats(feed: DataFrame) -> DataFrame:
    """Per (feed_file, uuid): points, first/last date and price, extremes, change.

    Computed inside each row over its sorted dated points; no shuffle beyond
    dropping repeated rows.
    """
    pts = retail_series(feed).select("feed_file", "uuid", _dated_points(F.col("series")).alias("_pts"))
    pts = pts.where(F.size("_pts") > 0)
    prices = F.transform("_pts", lambda x: x["p"])
    first = F.element_at("_pts", 1)
    last = F.element_at("_pts", -1)
    out = pts.select(
        "feed_file",
        "uuid",
        F.size("_pts").cast("long").alias("points"),
        first["d"].alias("first_date"),
        last["d"].alias("last_date"),
        first["p"].alias("first_price"),
        last["p"].alias("last_price"),
        F.array_min(prices).alias("min_price"),
        F.array_max(prices).alias("max_price"),
    )
    change = F.when(
        F.col("first_price") != 0,
        F.lit(100.0) * (F.col("last_price") - F.col("first_price")) / F.col("first_price"),
    )
    return out.withColumn("change_pct", change)


def daily_index(feed: DataFrame) -> DataFrame:
    """Per (feed_file, day): priced printings, mean and total of their prices."""
    entries = retail_series(feed).select("feed_file", F.explode("series").alias("_k", "price"))
    dated = entries.select("feed_file", valid_iso_date(F.col("_k")).alias("price_date"), "price").where(
        F.col("price_date").isNotNull()
    )
    return dated.groupBy("feed_file", "price_date").agg(
        F.count("price").alias("priced"),
        F.avg("price").alias("mean_price"),
        F.sum("price").alias("total_price"),
    )


def price_changes(feed: DataFrame, old_feed: str, new_feed: str) -> DataFrame:
    """Per printing: old and new mean, difference and added/removed/changed/unchanged.

    Both feeds are stacked and reduced per uuid in one aggregation, so no
    full outer join is needed and repeated rows collapse for free.
    """
    means = feed.where(F.col("feed_file").isin(old_feed, new_feed)).select(
        "uuid",
        F.col("feed_file"),
        series_mean(F.col(RETAIL_NORMAL)).alias("_p"),
    ).where(F.col("_p").isNotNull())
    per = means.groupBy("uuid").agg(
        F.max(F.when(F.col("feed_file") == old_feed, F.col("_p"))).alias("old_price"),
        F.max(F.when(F.col("feed_file") == new_feed, F.col("_p"))).alias("new_price"),
    )
    o, n = F.col("old_price"), F.col("new_price")
    status = (
        F.when(o.isNull(), F.lit("added"))
        .when(n.isNull(), F.lit("removed"))
        .when(o == n, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return per.select("uuid", "old_price", "new_price", (n - o).alias("difference"), status.alias("status"))


def history_entries(feed: DataFrame) -> DataFrame:
    """(uuid, price_date, price, source_feed, feed_day) for valid dated non-null entries."""
    e = feed.select("uuid", "feed_file", F.explode(F.col(RETAIL_NORMAL)).alias("_k", "price"))
    return e.select(
        "uuid",
        valid_iso_date(F.col("_k")).alias("price_date"),
        "price",
        F.col("feed_file").alias("source_feed"),
        feed_date(F.col("feed_file")).alias("feed_day"),
    ).where(F.col("price_date").isNotNull() & F.col("price").isNotNull())


def merge_history(entries: DataFrame, by_day: bool = False, tasks: int | None = None) -> DataFrame:
    """One row per (uuid, day): the price of the latest feed that has that day.

    Order-independent: any order of feeds gives the same rows. Rows are dealt
    by printing alone, so the days of one stay together and compress well.
    Each task sorts its rows by printing and day to merge them, or with
    ``by_day`` by day and printing: a table partitioned by day is then written
    in that order, without a second sort that holds all rows again. Without
    ``tasks``, Spark chooses their number.
    """
    keys = ["price_date", "uuid"] if by_day else ["uuid", "price_date"]
    dealt = entries.repartition("uuid") if tasks is None else entries.repartition(tasks, "uuid")
    won = dealt.groupBy(*keys).agg(
        F.max_by(F.struct("price", "source_feed", "feed_day"), F.struct("feed_day", "source_feed")).alias("_w")
    )
    return won.select(
        "uuid",
        "price_date",
        F.col("_w.price").alias("price"),
        F.col("_w.source_feed").alias("source_feed"),
        F.col("_w.feed_day").alias("feed_day"),
    )


def history_changes(history: DataFrame) -> DataFrame:
    """Each day of a printing's daily history against the printing's previous day in it.

    ``previous_date`` is the latest earlier day the history has (days without
    a price are skipped), ``change`` the price difference; the first day of a
    printing has nulls. The window holds one printing's days, which the date
    range of the feeds bounds.
    """
    w = Window.partitionBy("uuid").orderBy("price_date")
    return history.select(
        "uuid",
        "price_date",
        "price",
        F.lag("price_date").over(w).alias("previous_date"),
        F.lag("price").over(w).alias("previous_price"),
    ).withColumn("change", F.col("price") - F.col("previous_price"))


def set_price_trend(history: DataFrame, cards: DataFrame) -> DataFrame:
    """Per set code and day of a daily price history: priced printings and their mean price.

    Only printings of the card table count. One aggregation, combined on the
    map side, so a set holding a third of all rows costs no more than others.
    """
    joined = history.select("uuid", "price_date", "price").join(cards.select("uuid", "set_code"), "uuid")
    return joined.groupBy("set_code", "price_date").agg(
        F.count(F.lit(1)).alias("priced_printings"), F.avg("price").alias("mean_price")
    )
