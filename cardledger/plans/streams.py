"""Streaming runs over a data folder: the landed tables are read as streams.

Each run starts a new table store and checkpoint under the session's shared
checkpoint folder, seeds it from the stored tables, processes everything
available and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.skew import materialize
from cardledger.session import scratch_path
from cardledger.sources.store import TableStore
from cardledger.sources.tables import card_store, catalog_sets, price_store
from cardledger.streaming import feeds


def catalog_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Card table after applying every catalog feed file in turn to the stored cards."""
    root = scratch_path(spark, "catalog-stream")
    store = TableStore(spark, f"{root}/tables")
    feeds.start_card_table(store, card_store(spark, folder))
    return feeds.catalog_stream(spark, folder, store, f"{root}/checkpoint")


def price_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Price table after applying every price feed file in turn to the stored prices."""
    root = scratch_path(spark, "price-stream")
    store = TableStore(spark, f"{root}/tables")
    feeds.start_price_table(store, price_store(spark, folder))
    listed = (
        catalog_sets(spark, folder)
        .select(F.explode("cards").alias("c"))
        .where(F.col("c.uuid").isNotNull() & F.col("c.name").isNotNull())
        .select(F.col("c.uuid").alias("uuid"))
    )
    known = materialize(card_store(spark, folder).select("uuid").unionByName(listed).distinct(), "known-printings")
    return feeds.price_stream(spark, folder, store, known, f"{root}/checkpoint")


def list_stream_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per-list value totals after streaming every list line."""
    root = scratch_path(spark, "list-stream")
    store = TableStore(spark, f"{root}/tables")
    return feeds.list_values_stream(
        spark, folder, store, card_store(spark, folder), price_store(spark, folder), f"{root}/checkpoint"
    )
