"""Queries over the stored card and price tables of a data folder.

Each function takes a session and the folder holding ``card_store.parquet``
and ``price_store.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import alternatives, ranking, reports
from cardledger.plans.params import EXAMPLE_FORMATS, EXAMPLE_SETS
from cardledger.session import scratch_path
from cardledger.sources.tables import card_store, price_store


def _cards_prices(spark: SparkSession, folder: str):
    return card_store(spark, folder), price_store(spark, folder)


def priced_cards(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.priced_cards(*_cards_prices(spark, folder))


def attach_prices(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.attach_prices(*_cards_prices(spark, folder))


def top_cards(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return ranking.top_cards(*_cards_prices(spark, folder), n=n)


def top_cards_sets(spark: SparkSession, folder: str, sets: str = EXAMPLE_SETS, n: int = 100) -> DataFrame:
    return ranking.top_cards(*_cards_prices(spark, folder), n=n, sets=sets)


def top_cards_formats(spark: SparkSession, folder: str, formats: str = EXAMPLE_FORMATS,
                      n: int = 100) -> DataFrame:
    return ranking.top_cards(*_cards_prices(spark, folder), n=n, formats=formats)


def top_cards_sets_formats(spark: SparkSession, folder: str, sets: str = EXAMPLE_SETS,
                           formats: str = EXAMPLE_FORMATS, n: int = 100) -> DataFrame:
    return ranking.top_cards(*_cards_prices(spark, folder), n=n, sets=sets, formats=formats)


def price_extremes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ranking.price_extremes(*_cards_prices(spark, folder), k=k)


def filter_sets(spark: SparkSession, folder: str, sets: str = EXAMPLE_SETS) -> DataFrame:
    return ranking.filter_sets(card_store(spark, folder), sets)


def filter_formats(spark: SparkSession, folder: str, formats: str = EXAMPLE_FORMATS) -> DataFrame:
    return ranking.filter_formats(card_store(spark, folder), formats)


def budget_cards(spark: SparkSession, folder: str, formats: str = EXAMPLE_FORMATS,
                 threshold: float = 1.0) -> DataFrame:
    return ranking.budget_cards(*_cards_prices(spark, folder), formats=formats, threshold=threshold)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_counts(*_cards_prices(spark, folder))


def cards_by_set(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cards_by_set(card_store(spark, folder))


def rarity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rarity_distribution(card_store(spark, folder))


def price_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_statistics(price_store(spark, folder))


def unpriced_cards(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unpriced_cards(*_cards_prices(spark, folder))


def verification_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The report's row; it and its breakdowns are also written to ``out_dir`` or a new shared folder."""
    target = (out_dir or scratch_path(spark, "verification")).rstrip("/")
    for name, table in reports.health_reports(*_cards_prices(spark, folder)).items():
        table.write.parquet(f"{target}/{name}")
    return spark.read.parquet(f"{target}/verification_report")


def set_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.set_value(*_cards_prices(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_quantiles(*_cards_prices(spark, folder))


def cheaper_alternatives(spark: SparkSession, folder: str, formats: str = "legacy", threshold: float = 1.0) -> DataFrame:
    """For every expensive card legal in a format, the budget card there whose text is most like it."""
    return alternatives.cheaper_alternatives(*_cards_prices(spark, folder), formats, threshold)
