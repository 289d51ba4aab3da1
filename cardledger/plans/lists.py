"""Queries over the list corpus of a data folder.

The corpus is ``deck_lines`` (list files already split into lines); uploaded
raw files are ``deck_files`` with their checksum manifest ``file_checksums``.
Pricing reads the stored ``card_store`` and ``price_store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import archetypes, catalog, decks, lists, similarity
from cardledger.plans.params import EXAMPLE_FORMATS, EXAMPLE_SETS, LATER_CATALOG_FEED, LATER_PRICE_FEED
from cardledger.session import scratch_path
from cardledger.sources import list_files
from cardledger.sources.tables import (
    card_store,
    catalog_sets,
    deck_files,
    deck_lines,
    file_checksums,
    list_uploads,
    price_feed,
    price_store,
)


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return lists.parse_list_entries(deck_lines(spark, folder))


def scan_list_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_files.scan_list_files(deck_files(spark, folder))


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_files.changed_files(deck_files(spark, folder), file_checksums(spark, folder))


def clean_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lists.clean_list_lines(deck_lines(spark, folder))


def parse_list_entries(spark: SparkSession, folder: str) -> DataFrame:
    return _entries(spark, folder)


def expand_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return lists.expand_quantities(_entries(spark, folder))


def list_line_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return lists.list_line_kinds(deck_lines(spark, folder))


def match_names(spark: SparkSession, folder: str) -> DataFrame:
    return lists.match_names(_entries(spark, folder), card_store(spark, folder))


def price_list(spark: SparkSession, folder: str) -> DataFrame:
    return lists.price_list(_entries(spark, folder), card_store(spark, folder), price_store(spark, folder))


def price_list_sets(spark: SparkSession, folder: str, sets: str = EXAMPLE_SETS) -> DataFrame:
    return lists.price_list(
        _entries(spark, folder), card_store(spark, folder), price_store(spark, folder), sets=sets
    )


def price_list_formats(spark: SparkSession, folder: str, formats: str = EXAMPLE_FORMATS) -> DataFrame:
    return lists.price_list(
        _entries(spark, folder), card_store(spark, folder), price_store(spark, folder), formats=formats
    )


def price_list_sets_formats(spark: SparkSession, folder: str, sets: str = EXAMPLE_SETS,
                            formats: str = EXAMPLE_FORMATS) -> DataFrame:
    return lists.price_list(
        _entries(spark, folder), card_store(spark, folder), price_store(spark, folder),
        sets=sets, formats=formats,
    )


def list_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    return lists.list_value_stats(_entries(spark, folder), card_store(spark, folder), price_store(spark, folder))


def list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return lists.list_coverage(_entries(spark, folder), card_store(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return lists.preview_rows(_entries(spark, folder), card_store(spark, folder), price_store(spark, folder))


def list_purchase_cost(spark: SparkSession, folder: str) -> DataFrame:
    return lists.list_purchase_cost(_entries(spark, folder), card_store(spark, folder), price_store(spark, folder))


def list_purchase_cost_sets_formats(spark: SparkSession, folder: str, sets: str = EXAMPLE_SETS,
                                    formats: str = EXAMPLE_FORMATS) -> DataFrame:
    return lists.list_purchase_cost(
        _entries(spark, folder), card_store(spark, folder), price_store(spark, folder), sets=sets, formats=formats
    )


def card_demand(spark: SparkSession, folder: str) -> DataFrame:
    return lists.card_demand(_entries(spark, folder), card_store(spark, folder))


def approx_distinct_list_names(spark: SparkSession, folder: str) -> DataFrame:
    return lists.distinct_names_estimate(_entries(spark, folder))


def approx_top_names(spark: SparkSession, folder: str) -> DataFrame:
    return lists.top_names(_entries(spark, folder))


def resolve_unknown_names(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.resolve_unknown_names(_entries(spark, folder), card_store(spark, folder))


def similar_lists(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_lists(_entries(spark, folder))


def cards_played_together(spark: SparkSession, folder: str, min_lists: int = 5) -> DataFrame:
    """Pairs of cards that lists hold together, with how much more often than by chance."""
    return decks.cards_played_together(_entries(spark, folder), min_lists)


def demand_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Cards that newly uploaded lists take up or drop from week to week."""
    return decks.demand_trends(_entries(spark, folder), list_uploads(spark, folder))


def shopping_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The cards that each owner has to buy to build all their decks."""
    return decks.shopping_lists(
        _entries(spark, folder), list_uploads(spark, folder), card_store(spark, folder), price_store(spark, folder)
    )


def deck_legality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each list may be played in each format, and how many cards stand in the way."""
    return decks.deck_legality(_entries(spark, folder), card_store(spark, folder))


def compare_shops(spark: SparkSession, folder: str, feed_file: str = LATER_PRICE_FEED) -> DataFrame:
    """What every list costs at each shop, and what the shop would pay for it."""
    feed = price_feed(spark, folder).where(F.col("feed_file") == feed_file)
    return decks.compare_shops(_entries(spark, folder), card_store(spark, folder), feed)


def legality_changes(spark: SparkSession, folder: str, feed_file: str = LATER_CATALOG_FEED) -> DataFrame:
    """Cards that a catalog feed allows or forbids in a format, and how many lists hold them."""
    before = card_store(spark, folder)
    after = catalog.upsert_cards(before, catalog.flatten_sets(catalog_sets(spark, folder), feed_file))
    return decks.legality_changes(before, after, _entries(spark, folder))


def trade_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Who could give which missing cards to whom."""
    return decks.trade_matches(_entries(spark, folder), list_uploads(spark, folder))


def buildable_decks(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The uploaded decks that each owner's collections come closest to building."""
    return decks.buildable_decks(_entries(spark, folder), list_uploads(spark, folder), n)


def deck_archetypes(spark: SparkSession, folder: str, k: int = 8, out_dir: str | None = None) -> DataFrame:
    """Every list's archetype and how well it fits.

    The lists, and each archetype's share of them with its most typical cards, are
    written as ``lists`` and ``profiles`` to ``out_dir`` or a new shared folder.
    """
    target = (out_dir or scratch_path(spark, "archetypes")).rstrip("/")
    groups, centres = archetypes.deck_archetypes(_entries(spark, folder), k)
    groups.write.parquet(f"{target}/lists")
    archetypes.archetype_profiles(groups, centres).write.parquet(f"{target}/profiles")
    return spark.read.parquet(f"{target}/lists")
