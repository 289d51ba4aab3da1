"""Health reports and breakdowns of the stored card and price tables.

The one-row reports read both tables in a single aggregation over their
union instead of joining one-row results, so each table is scanned once and
the work stays a partial-then-final aggregate at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.prices import valid_iso_date
from cardledger.functions.text import rarity_label
from cardledger.operators.ranking import price_extremes, priced_cards


def _tagged_union(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """Cards and prices stacked with a tag, for one-pass aggregates."""
    c = cards.select(
        F.lit(1).alias("_t"),
        "uuid",
        "set_code",
        F.lit(None).cast("double").alias("_p"),
    )
    p = prices.select(
        F.lit(2).alias("_t"),
        "uuid",
        F.lit(None).cast("string").alias("set_code"),
        F.col("average_price").alias("_p"),
    )
    return c.unionByName(p)


def table_counts(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """Stored printings, distinct set codes ('' counts) and stored prices."""
    u = _tagged_union(cards, prices)
    is_card = F.col("_t") == 1
    return u.agg(
        F.count(F.when(is_card, 1)).alias("total_cards"),
        F.count_distinct(F.when(is_card, F.col("set_code"))).alias("total_sets"),
        F.count(F.when(~is_card, 1)).alias("total_prices"),
    )


def price_statistics(prices: DataFrame) -> DataFrame:
    """Minimum, maximum and mean price and distinct priced uuids; zeros when empty."""
    return prices.agg(
        F.coalesce(F.min("average_price"), F.lit(0.0)).alias("min_price"),
        F.coalesce(F.max("average_price"), F.lit(0.0)).alias("max_price"),
        F.coalesce(F.avg("average_price"), F.lit(0.0)).alias("avg_price"),
        F.count_distinct("uuid").alias("unique_cards_with_prices"),
    )


def unpriced_cards(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """Printings with no stored price row (a price of 0 counts as a price)."""
    return cards.select("uuid", "name", "set_code").join(prices.select("uuid"), "uuid", "left_anti")


def verification_report(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """One-row health report of both tables.

    total_cards, total_sets, total_prices, the price statistics and
    cards_without_prices come from one aggregation: each stored printing is
    tagged with whether a price row exists through a left join that reads the
    price table's uuids only.
    """
    has_price = prices.select("uuid", F.lit(True).alias("_has")).dropDuplicates(["uuid"])
    c = cards.select("uuid", "set_code").join(has_price, "uuid", "left").select(
        F.lit(1).alias("_t"),
        "uuid",
        "set_code",
        F.lit(None).cast("double").alias("_p"),
        F.col("_has").isNull().alias("_unpriced"),
    )
    p = prices.select(
        F.lit(2).alias("_t"),
        "uuid",
        F.lit(None).cast("string").alias("set_code"),
        F.col("average_price").alias("_p"),
        F.lit(False).alias("_unpriced"),
    )
    u = c.unionByName(p)
    is_card = F.col("_t") == 1
    is_price = F.col("_t") == 2
    return u.agg(
        F.count(F.when(is_card, 1)).alias("total_cards"),
        F.count_distinct(F.when(is_card, F.col("set_code"))).alias("total_sets"),
        F.count(F.when(is_price, 1)).alias("total_prices"),
        F.coalesce(F.min("_p"), F.lit(0.0)).alias("min_price"),
        F.coalesce(F.max("_p"), F.lit(0.0)).alias("max_price"),
        F.coalesce(F.avg("_p"), F.lit(0.0)).alias("avg_price"),
        F.count_distinct(F.when(is_price, F.col("uuid"))).alias("unique_cards_with_prices"),
        F.count(F.when(F.col("_unpriced"), 1)).alias("cards_without_prices"),
    )


def cards_by_set(cards: DataFrame) -> DataFrame:
    """Printings per set code with the smallest set name, ordered by code.

    The per-set rows are aggregated first (partial, then final); only the
    result, one row per set, is numbered.
    """
    per_set = cards.groupBy("set_code").agg(
        F.min("set_name").alias("set_name"), F.count(F.lit(1)).alias("card_count")
    )
    return per_set.select(
        F.row_number().over(Window.orderBy("set_code")).cast("int").alias("row_pos"),
        "set_code",
        "set_name",
        "card_count",
    )


def rarity_distribution(cards: DataFrame) -> DataFrame:
    """Printings per rarity (null is its own group), most common first."""
    per = cards.groupBy("rarity").agg(F.count(F.lit(1)).alias("card_count"))
    order = Window.orderBy(F.desc("card_count"), F.asc_nulls_last("rarity"))
    return per.select(
        F.row_number().over(order).cast("int").alias("row_pos"),
        "rarity",
        rarity_label("rarity").alias("rarity_label"),
        "card_count",
    )


def set_value(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """Per set: printings, priced printings, total, mean and highest price."""
    p = prices.select("uuid", F.col("average_price").alias("_p"))
    joined = cards.select("uuid", "set_code").join(p, "uuid", "left")
    agg = joined.groupBy("set_code").agg(
        F.count(F.lit(1)).alias("printings"),
        F.count("_p").alias("priced"),
        F.coalesce(F.sum("_p"), F.lit(0.0)).alias("total_price"),
        F.max("_p").alias("max_price"),
    )
    return agg.select(
        "set_code",
        "printings",
        "priced",
        "total_price",
        F.when(F.col("priced") > 0, F.col("total_price") / F.col("priced")).alias("mean_price"),
        "max_price",
    )


def set_release_years(catalog_sets: DataFrame) -> DataFrame:
    """``set_code, release_year`` for every non-empty set code of the catalog feeds.

    A code takes the release date of its row in the latest feed file (the
    greatest set key on a tie); a missing or invalid date gives a null year.
    """
    code = F.col("code")
    return (
        catalog_sets.where(code.isNotNull() & (code != ""))
        .groupBy(code.alias("set_code"))
        .agg(F.max_by("release_date", F.struct("feed_file", "set_key")).alias("_release"))
        .select("set_code", F.year(valid_iso_date(F.col("_release"))).alias("release_year"))
    )


def release_year_value(catalog_sets: DataFrame, cards: DataFrame, prices: DataFrame) -> DataFrame:
    """Per release year: catalog sets, their stored printings, priced printings and value.

    Stored printings are reduced per set code first (map-side combined), so
    the join with the per-code years and the final grouping see one row per
    set. A catalog set without stored printings counts with zeros.
    """
    per_set = set_value(cards, prices).select("set_code", "printings", "priced", "total_price")
    joined = set_release_years(catalog_sets).join(per_set, "set_code", "left")
    agg = joined.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("sets"),
        F.coalesce(F.sum("printings"), F.lit(0)).cast("long").alias("printings"),
        F.coalesce(F.sum("priced"), F.lit(0)).cast("long").alias("priced_printings"),
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_value"),
    )
    return agg.withColumn(
        "average_price",
        F.when(F.col("priced_printings") > 0, F.col("total_value") / F.col("priced_printings")),
    )


def price_quantiles(cards: DataFrame, prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile price per set with a bounded-memory sketch.

    percentile_approx keeps a quantile summary per set that merges across
    partitions, so a set holding a third of all printings never gathers its
    prices in one task. With accuracy 10,000 the returned rank is within
    0.01% of the group size of the exact one.
    """
    priced = priced_cards(cards, prices)
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        priced.groupBy("set_code")
        .agg(F.count(F.lit(1)).alias("priced"), q.alias("_q"))
        .select("set_code", "priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def health_reports(cards: DataFrame, prices: DataFrame) -> dict[str, DataFrame]:
    """The verification report and the breakdowns that go with it, by table name."""
    return {
        "verification_report": verification_report(cards, prices),
        "cards_by_set": cards_by_set(cards),
        "rarity_distribution": rarity_distribution(cards),
        "price_extremes": price_extremes(cards, prices, 5),
    }
