"""Catalog queries over a data folder: flattening, validation, merges and audits.

Queries whose job includes a write (a quarantine table, a new table version)
write into a new versioned store under the session's shared checkpoint folder
and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import catalog, graph, reports
from cardledger.operators.skew import materialize
from cardledger.plans.params import FIRST_CATALOG_FEED, LATER_CATALOG_FEED
from cardledger.schemas import CARD_COLUMNS
from cardledger.session import scratch_path
from cardledger.sources.store import TableStore
from cardledger.sources.tables import card_store, catalog_sets, price_store, table_path

FLAT_COLUMNS = [*CARD_COLUMNS, "set_key", "card_pos"]


def _flat(spark: SparkSession, folder: str, feed_file: str) -> DataFrame:
    return catalog.flatten_sets(catalog_sets(spark, folder), feed_file)


def seeded_store(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    """A new store whose current card and price tables are the folder's stored tables."""
    store = TableStore(spark, scratch_path(spark, purpose))
    store.publish({"cards": table_path(folder, "card_store"), "prices": table_path(folder, "price_store")})
    return store


def flatten_catalog(spark: SparkSession, folder: str, feed_file: str = FIRST_CATALOG_FEED) -> DataFrame:
    return _flat(spark, folder, feed_file).select(*FLAT_COLUMNS)


def validate_cards(spark: SparkSession, folder: str, feed_file: str = FIRST_CATALOG_FEED) -> DataFrame:
    """Every card of the feed with its reject reason; rejected rows go to quarantine."""
    checked = catalog.validate_cards(_flat(spark, folder, feed_file))
    quarantine = TableStore(spark, scratch_path(spark, "quarantine"))
    quarantine.write(checked.where(F.col("reject_reason").isNotNull()), "rejected_cards")
    return checked.select("set_key", "card_pos", "uuid", "name", "set_code", "reject_reason")


def upsert_cards(spark: SparkSession, folder: str, feed_file: str = FIRST_CATALOG_FEED) -> DataFrame:
    """The stored card table merged with one feed, published as a new version."""
    store = seeded_store(spark, folder, "upsert-cards")
    merged = catalog.upsert_cards(store.read("cards"), _flat(spark, folder, feed_file))
    store.write(merged, "cards")
    return store.read("cards")


def card_load_counts(spark: SparkSession, folder: str, feed_file: str = FIRST_CATALOG_FEED) -> DataFrame:
    return catalog.load_counts(card_store(spark, folder), _flat(spark, folder, feed_file))


def catalog_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.feed_validation(catalog_sets(spark, folder))


def catalog_changes(spark: SparkSession, folder: str, feed_file: str = LATER_CATALOG_FEED) -> DataFrame:
    return catalog.catalog_changes(card_store(spark, folder), _flat(spark, folder, feed_file))


def add_column(spark: SparkSession, folder: str, column: str = "market_note",
               spark_type: str = "string") -> DataFrame:
    """Add a nullable column to the stored card table when absent; report the outcome."""
    store = seeded_store(spark, folder, "add-column")
    widened, added = catalog.add_column(store.read("cards"), column, spark_type)
    if added:
        store.write(widened, "cards")
    count = len(store.read("cards").columns)
    return spark.createDataFrame(
        [(column, added, count)], "column_name string, added boolean, column_count int"
    )


def export_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every stored card as a JSON object; the objects are written as UTF-8 JSON Lines."""
    rows = catalog.json_rows(card_store(spark, folder))
    target = out_dir or scratch_path(spark, "cards-json")
    rows.select("json_text").write.mode("errorifexists").text(target)
    return rows


def set_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of sets linked by reprinted non-basic card names.

    Each name links its sets as a star around the name's smallest set code,
    so a name printed in many sets adds one edge per set, never all pairs.
    """
    cards = card_store(spark, folder)
    pairs = catalog.non_basic_name_sets(cards)
    hub = pairs.groupBy("name_key").agg(F.min("set_code").alias("dst"))
    edges = pairs.join(hub, "name_key").select(F.col("set_code").alias("src"), "dst")
    nodes = cards.select(F.col("set_code").alias("node")).distinct()
    comp = graph.connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("set_code"), "component", F.col("component_size").cast("long")
    )




def set_release_value(spark: SparkSession, folder: str) -> DataFrame:
    """Stored value of the catalog's sets grouped by their release year."""
    return reports.release_year_value(
        catalog_sets(spark, folder), card_store(spark, folder), price_store(spark, folder)
    )


def reissued_printings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored printings that the feeds dropped; those with a successor leave both stored tables, in one commit."""
    store = seeded_store(spark, folder, "reissued-printings")
    cards, stored_prices = store.read("cards"), store.read("prices")
    listed = catalog_sets(spark, folder).select(F.explode("cards.uuid").alias("uuid"))
    gone = materialize(catalog.reissued_printings(cards, stored_prices, listed), "reissued")
    retired = gone.where(F.col("successor").isNotNull()).select("uuid")
    store.publish({
        name: store.stage(table.join(retired, "uuid", "left_anti"), name)
        for name, table in (("cards", cards), ("prices", stored_prices))
    })
    return gone


def missing_printings(spark: SparkSession, folder: str) -> DataFrame:
    """Printings that stored cards mention but the card table lacks."""
    return catalog.missing_printings(card_store(spark, folder))
