"""Set and format filters, price joins and top-N rankings of printings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.text import parse_filter

MAX_TOP_N = 100_000


def legal_in_any(formats: str | list[str] | None, legalities: str = "legalities") -> Column | None:
    """True when the card is 'Legal' in any requested format.

    Format names are compared ignoring case on both sides; the status must be
    exactly 'Legal'. A null or empty legalities map fails. None means no filter.
    """
    wanted = [f.lower() for f in parse_filter(formats)]
    if not wanted:
        return None
    return F.coalesce(
        F.exists(
            F.map_entries(F.col(legalities)),
            lambda e: F.lower(e["key"]).isin(wanted) & (e["value"] == F.lit("Legal")),
        ),
        F.lit(False),
    )


def in_sets(sets: str | list[str] | None, set_code: str = "set_code") -> Column | None:
    """True when set_code equals one of the upper-cased items; None means no filter.

    The stored code is not case-folded, so a lower-case code never passes.
    """
    wanted = parse_filter(sets)
    if not wanted:
        return None
    return F.col(set_code).isin(wanted)


def filter_cards(cards: DataFrame, sets=None, formats=None) -> DataFrame:
    """Apply the set filter and the format filter (AND); each is optional.

    The set predicate reaches the Parquet scan as a pushed filter; the map
    predicate runs right above it.
    """
    for cond in (in_sets(sets), legal_in_any(formats)):
        if cond is not None:
            cards = cards.where(cond)
    return cards


def filter_sets(cards: DataFrame, sets) -> DataFrame:
    return filter_cards(cards, sets=sets).select("uuid", "name", "set_code")


def filter_formats(cards: DataFrame, formats) -> DataFrame:
    return filter_cards(cards, formats=formats).select("uuid", "name", "set_code")


def priced_cards(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """Printings that have a stored price, one row each (zero prices kept)."""
    p = prices.select("uuid", F.col("average_price").alias("price"), "last_updated")
    return cards.select("uuid", "name", "set_code", "set_name").join(p, "uuid", "inner")


def attach_prices(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """Every printing with its price, 0 when unpriced, and a priced flag."""
    p = prices.select("uuid", F.col("average_price").alias("_price"), F.lit(True).alias("_has"))
    return (
        cards.select("uuid", "name", "set_code", "set_name")
        .join(p, "uuid", "left")
        .select(
            "uuid",
            "name",
            "set_code",
            "set_name",
            F.coalesce("_price", F.lit(0.0)).alias("price"),
            F.coalesce("_has", F.lit(False)).alias("priced"),
        )
    )


def check_top_n(n: int) -> int:
    if isinstance(n, bool) or not isinstance(n, int) or not 1 <= n <= MAX_TOP_N:
        raise ValueError(f"n must be an integer from 1 to {MAX_TOP_N}, got {n!r}")
    return n


def top_cards(cards: DataFrame, prices: DataFrame, n: int = 100, sets=None, formats=None) -> DataFrame:
    """The n most expensive priced printings passing the filters.

    One limit overall; ties go to the smaller uuid. Spark plans the sort and
    limit as a per-partition top-n plus one merge of at most n rows per
    partition, so only the final n rows (at most 100,000) meet in one task to
    receive their rank.
    """
    check_top_n(n)
    ranked = (
        priced_cards(filter_cards(cards, sets, formats), prices)
        .orderBy(F.desc("price"), F.asc("uuid"))
        .limit(n)
    )
    by_price = Window.orderBy(F.desc("price"), F.asc("uuid"))
    return ranked.select(
        F.row_number().over(by_price).cast("int").alias("rank"),
        "uuid",
        "name",
        "set_code",
        "set_name",
        "price",
    )


def price_extremes(cards: DataFrame, prices: DataFrame, k: int = 5) -> DataFrame:
    """The k most expensive priced printings and the k cheapest above zero."""
    priced = priced_cards(cards, prices)
    top = priced.orderBy(F.desc("price"), "uuid").limit(k).withColumn("side", F.lit("top"))
    bottom = (
        priced.where(F.col("price") > 0)
        .orderBy("price", "uuid")
        .limit(k)
        .withColumn("side", F.lit("bottom"))
    )
    picks = top.unionByName(bottom)
    order = F.when(F.col("side") == "top", -F.col("price")).otherwise(F.col("price"))
    w = Window.partitionBy("side").orderBy(order, "uuid")
    return picks.select(
        "side",
        F.row_number().over(w).cast("int").alias("rank"),
        "uuid",
        "name",
        "set_code",
        "price",
    )


def budget_cards(cards: DataFrame, prices: DataFrame, formats, threshold: float = 1.0) -> DataFrame:
    """Format-legal priced printings below the threshold, over the whole table."""
    if not parse_filter(formats):
        raise ValueError("budget_cards needs at least one format")
    return (
        priced_cards(filter_cards(cards, formats=formats), prices)
        .where(F.col("price") < F.lit(float(threshold)))
        .select("uuid", "name", "set_code", "set_name", "price")
    )
