"""Setting up from scratch: both stored tables built anew from feeds as they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators import catalog, prices
from cardledger.operators.skew import materialize
from cardledger.plans.catalog import seeded_store
from cardledger.plans.jobs import write_reports
from cardledger.plans.params import EXAMPLE_AS_OF
from cardledger.sources.documents import document_members
from cardledger.sources.feeds import PRICE_RECORD
from cardledger.sources.store import TableStore
from cardledger.sources.tables import read_table

CATALOG_FOLDER = "published/catalog/"
PRICE_FOLDER = "published/prices/"


def published_cards(members: DataFrame) -> DataFrame:
    """All cards of published catalog documents, flattened; a value of the wrong type is null.

    ``feed_file`` is a document's path with the set's place in it, since a later
    set wins over an earlier one whatever their keys.
    """
    sets = members.select(
        F.struct("path", "member_no").alias("feed_file"),
        F.col("member_key").alias("set_key"),
        F.from_json("member", schemas.FEED_SET_SCHEMA).alias("_set"),
    )
    return catalog.flatten_sets(sets.select("feed_file", "set_key", "_set.code", "_set.name", "_set.cards"))


def published_prices(members: DataFrame) -> DataFrame:
    """``feed_file, uuid, average_price`` of published price documents."""
    feed = members.select(
        F.struct("path", "member_no").alias("feed_file"), F.col("member_key").alias("uuid"), F.from_json("member", PRICE_RECORD).alias("_record")
    )
    return prices.average_prices(feed.select("feed_file", "uuid", "_record.paper"))


def fresh_setup_load(store: TableStore, documents: DataFrame, as_of: str) -> DataFrame:
    """Build the card and price tables anew from published documents; returns the verification report.

    ``documents`` has ``path, content``: catalogs under ``published/catalog/``,
    prices under ``published/prices/``; other files don't count. What the tables held before is gone
    once the new ones are published, and stays readable until then. Published
    with them are ``rejected_cards`` (no uuid or name) and ``skipped_documents``
    (broken archives). Invalid JSON and documents without any card are errors
    and publish nothing.
    """
    published = F.col("path").startswith(CATALOG_FOLDER) | F.col("path").startswith(PRICE_FOLDER)
    members = materialize(document_members(documents.where(published)), "members")
    whole = members.where("member_no is not null")
    flat = materialize(published_cards(whole.where(F.col("path").startswith(CATALOG_FOLDER))), "published-cards")
    if flat.isEmpty():
        raise ValueError("the documents hold no card")
    rejected = catalog.rejected(flat).withColumn("feed_file", F.col("feed_file.path"))
    skipped = members.where("member_no is null").select("path", F.lit("broken archive").alias("reason"))
    staged = {
        "cards": store.stage(catalog.feed_winners(flat), "cards"),
        "rejected_cards": store.stage(rejected, "rejected_cards"),
        "skipped_documents": store.stage(skipped, "skipped_documents"),
    }
    known = store.spark.read.parquet(staged["cards"]).select("uuid")
    means = published_prices(whole.where(F.col("path").startswith(PRICE_FOLDER)))
    staged["prices"] = store.stage(prices.stamp_prices(means, known, as_of), "prices")
    store.publish(staged)
    write_reports(store)
    return store.read("verification_report")


def fresh_setup(spark: SparkSession, folder: str, as_of: str = EXAMPLE_AS_OF) -> DataFrame:
    """The new card table with each card's price, after a fresh setup over the folder's stored tables."""
    store = seeded_store(spark, folder, "fresh-setup")
    fresh_setup_load(store, read_table(spark, folder, "feed_documents"), as_of)
    return store.read("cards").join(store.read("prices"), "uuid", "left")
