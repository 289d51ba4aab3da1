"""End-to-end jobs: setup and update loads, exports and ad hoc SQL.

Loads write every new table version first and publish them together in one
commit of the table store, so readers see the old tables until the whole
load has succeeded; a failed load leaves them current and readable.
"""

from __future__ import annotations

import logging
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.text import format_price, label30, parse_filter
from cardledger.operators import catalog, lists, prices, ranking, reports
from cardledger.operators.skew import materialize, ordered_positions
from cardledger.plans.params import (
    EXAMPLE_AS_OF,
    FIRST_CATALOG_FEED,
    FIRST_PRICE_FEED,
    LATER_CATALOG_FEED,
    LATER_PRICE_FEED,
)
from cardledger.plans.catalog import seeded_store
from cardledger.schemas import CARD_SCHEMA, PRICE_SCHEMA
from cardledger.session import checkpoint_dir, scratch_path
from cardledger.sinks.files import CSV_HEADER, csv_line, write_file_per_group, write_single_text_file
from cardledger.sources import list_files
from cardledger.sources.store import TableStore
from cardledger.sources.tables import card_store, catalog_sets, deck_files, price_feed, price_store

log = logging.getLogger(__name__)

LOAD_SCHEMA = (
    "cards_new bigint, cards_updated bigint, cards_skipped bigint, "
    "cards_total bigint, prices_loaded bigint, prices_total bigint"
)


def write_reports(store: TableStore):
    """The verification report and its companions, published as report tables.

    Returns the report's single row.
    """
    cards, stored_prices = store.read("cards"), store.read("prices")
    store.publish({name: store.stage(table, name) for name, table in reports.health_reports(cards, stored_prices).items()})
    return store.read("verification_report").first()


def _load(spark: SparkSession, store: TableStore, catalog_feed: DataFrame, feed: DataFrame,
          as_of: str, replace: bool) -> DataFrame:
    # The flattened feed feeds the counts, the upsert and the rejects: parse
    # the JSON once into the shared checkpoint folder and read that thrice.
    flat = materialize(catalog.flatten_sets(catalog_feed), "flat_cards")
    # The stored table keeps its own columns, also those added to it since it was created.
    old_cards = store.read("cards") if store.exists("cards") else store.read("cards", CARD_SCHEMA)
    counts = catalog.load_counts(old_cards, flat).first()
    staged: dict[str, str] = {}
    if counts["total"] > 0:
        staged["cards"] = store.stage(catalog.upsert_cards(old_cards, flat), "cards")
        staged["rejected_cards"] = store.stage(catalog.rejected(flat), "rejected_cards")
        new_cards = spark.read.parquet(staged["cards"])
        cards_new, cards_updated, cards_skipped = counts["new"], counts["updated"], counts["skipped"]
    elif replace:
        log.warning("the catalog feed has no cards; the card table stays as it is")
        new_cards = old_cards
        cards_new = cards_updated = cards_skipped = 0
    else:
        raise ValueError("the catalog feed has no cards")
    stamped = prices.stamp_prices(prices.average_prices(feed),
                                  new_cards.select("uuid"), as_of)
    stamped_path = store.stage(stamped, "stamped_prices")
    if replace:
        staged["prices"] = stamped_path
    else:
        staged["prices"] = store.stage(
            prices.upsert_prices(store.read("prices", PRICE_SCHEMA), spark.read.parquet(stamped_path)), "prices"
        )
    store.publish(staged)
    report = write_reports(store)
    row = (
        int(cards_new),
        int(cards_updated),
        int(cards_skipped),
        int(report["total_cards"]),
        spark.read.parquet(stamped_path).count(),
        int(report["total_prices"]),
    )
    return spark.createDataFrame([row], LOAD_SCHEMA)


def setup_load(spark: SparkSession, store: TableStore, catalog_feed: DataFrame, feed: DataFrame,
               as_of: str) -> DataFrame:
    """Setup: merge the catalog feed into the card table and upsert the feed's prices.

    A catalog feed without cards is an error and writes nothing.
    """
    return _load(spark, store, catalog_feed, feed, as_of, replace=False)


def update_load(spark: SparkSession, store: TableStore, catalog_feed: DataFrame, feed: DataFrame,
                as_of: str) -> DataFrame:
    """Update: merge the catalog feed into the cards and replace every price.

    Both tables must exist. A catalog feed without cards only warns; prices
    are still replaced.
    """
    if not (store.exists("cards") and store.exists("prices")):
        raise FileNotFoundError(f"the card and price tables must exist in {store.root}")
    return _load(spark, store, catalog_feed, feed, as_of, replace=True)


def load_catalog(spark: SparkSession, folder: str, as_of: str = EXAMPLE_AS_OF) -> DataFrame:
    """Setup with the first catalog and price feeds over the folder's stored tables."""
    store = seeded_store(spark, folder, "setup")
    sets = catalog_sets(spark, folder).where(F.col("feed_file") == FIRST_CATALOG_FEED)
    feed = price_feed(spark, folder).where(F.col("feed_file") == FIRST_PRICE_FEED)
    return setup_load(spark, store, sets, feed, as_of)


def refresh_catalog(spark: SparkSession, folder: str, as_of: str = EXAMPLE_AS_OF) -> DataFrame:
    """Update with the later catalog and price feeds over the folder's stored tables."""
    store = seeded_store(spark, folder, "update")
    sets = catalog_sets(spark, folder).where(F.col("feed_file") == LATER_CATALOG_FEED)
    feed = price_feed(spark, folder).where(F.col("feed_file") == LATER_PRICE_FEED)
    return update_load(spark, store, sets, feed, as_of)


def export_name(prefix: str, sets=None, formats=None) -> str:
    """``<prefix>[_sets_<A_B>][_formats_<X_Y>].csv`` with the filters as parsed."""
    name = prefix
    if parse_filter(sets):
        name += "_sets_" + "_".join(parse_filter(sets))
    if parse_filter(formats):
        name += "_formats_" + "_".join(parse_filter(formats))
    return name + ".csv"


def top_export_rows(cards: DataFrame, stored_prices: DataFrame, n: int = 100, sets=None,
                    formats=None) -> DataFrame:
    """``row_pos, card_name, set_code, set_name, price_text`` of the top n, in file order."""
    top = ranking.top_cards(cards, stored_prices, n=n, sets=sets, formats=formats)
    return top.select(
        F.col("rank").alias("row_pos"),
        F.col("name").alias("card_name"),
        "set_code",
        "set_name",
        format_price("price").alias("price_text"),
        csv_line(F.col("name"), F.col("set_code"), F.col("set_name"), F.col("price")).alias("line"),
    )


def write_top_export(rows: DataFrame, out_dir: str, n: int, sets=None, formats=None) -> str:
    """Write the top-n rows as one CSV file named by the filters; no rows is an error."""
    if rows.limit(1).count() == 0:
        raise ValueError("no printing matches the filters; nothing was written")
    spark = rows.sparkSession
    header = spark.createDataFrame([(0, CSV_HEADER)], "row_pos int, line string")
    lines = header.unionByName(rows.select("row_pos", "line"))
    path = f"{out_dir.rstrip('/')}/{export_name(f'top_{n}_cards', sets, formats)}"
    return write_single_text_file(lines, ["row_pos"], path)


def export_top(spark: SparkSession, folder: str, n: int = 100, sets=None, formats=None,
               out_dir: str | None = None) -> DataFrame:
    """The top-n printings written as a CSV file; returns the written rows."""
    rows = top_export_rows(card_store(spark, folder), price_store(spark, folder), n, sets, formats)
    write_top_export(rows, out_dir or scratch_path(spark, "export-top"), n, sets, formats)
    return rows.drop("line")


def preview_top_export(rows: DataFrame, first: int = 10) -> DataFrame:
    """The first rows of a top-n export, and the last when there are more, with shortened names."""
    total = rows.agg(F.count("*").alias("total_rows"))  # one row; the export itself has at most n
    return rows.join(F.broadcast(total), F.lit(True)).where((F.col("row_pos") <= first) | (F.col("row_pos") == F.col("total_rows"))).select(
        "row_pos", "total_rows", label30("card_name").alias("name_label"), "set_code", "price_text"
    )


def export_top_preview(spark: SparkSession, folder: str, n: int = 100, sets=None, formats=None,
                       out_dir: str | None = None) -> DataFrame:
    """The preview of a top-n export, once its file is written."""
    return preview_top_export(export_top(spark, folder, n, sets, formats, out_dir))


def csv_export_lines(cards: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Header plus one CSV line per priced printing, most expensive first."""
    priced = ranking.priced_cards(cards, stored_prices)
    numbered = ordered_positions(
        priced.withColumn("_neg", -F.col("price")), ["_neg", "uuid"], out="row_pos"
    )
    body = numbered.select(
        "row_pos", csv_line(F.col("name"), F.col("set_code"), F.col("set_name"), F.col("price")).alias("csv_line")
    )
    header = cards.sparkSession.createDataFrame([(0, CSV_HEADER)], "row_pos bigint, csv_line string")
    return header.unionByName(body)


def export_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Priced printings rendered as CSV lines and written as one file (none when empty)."""
    lines = csv_export_lines(card_store(spark, folder), price_store(spark, folder))
    if lines.where(F.col("row_pos") > 0).limit(1).count() > 0:
        target = f"{(out_dir or scratch_path(spark, 'export-csv')).rstrip('/')}/priced_cards.csv"
        write_single_text_file(lines.withColumnRenamed("csv_line", "line"), ["row_pos"], target)
    return lines


def write_list_exports(list_lines: DataFrame, cards: DataFrame, stored_prices: DataFrame, target: str,
                       sets=None, formats=None) -> DataFrame:
    """Price lists and write, under ``target``, a CSV file for each and summaries of all.

    ``lists/list_path=<path>/<file stem>_prices[...].csv`` holds a list's priced
    rows; a list without matches gets none. ``value_stats``, ``coverage`` (lists
    without matches included) and ``previews`` are Parquet tables. No parsed
    entry at all is an error. Returns the exported rows.
    """
    checkpoint_dir(list_lines.sparkSession)
    entries = lists.parse_list_entries(list_lines).checkpoint(eager=True)
    if entries.isEmpty():
        raise ValueError("no list entry could be parsed")
    rows = lists.price_list(entries, cards, stored_prices, sets, formats).select(
        "list_path",
        "row_pos",
        F.col("name").alias("card_name"),
        "set_code",
        "set_name",
        format_price("price").alias("price_text"),
        csv_line(F.col("name"), F.col("set_code"), F.col("set_name"), F.col("price")).alias("line"),
    ).checkpoint(eager=True)
    header = rows.select("list_path").distinct().select(
        "list_path", F.lit(0).cast("long").alias("row_pos"), F.lit(CSV_HEADER).alias("line")
    )
    files = header.unionByName(rows.select("list_path", "row_pos", "line"))
    suffix = export_name("_prices", sets, formats)
    write_file_per_group(
        files, "list_path", ["row_pos"], f"{target}/lists", lambda path: PurePosixPath(path).stem + suffix
    )
    lists.list_value_stats(entries, cards, stored_prices, sets, formats).write.parquet(f"{target}/value_stats")
    lists.list_coverage(entries, cards).write.parquet(f"{target}/coverage")
    lists.preview_rows(entries, cards, stored_prices, sets=sets, formats=formats).write.parquet(f"{target}/previews")
    return rows.drop("line")


def export_lists(spark: SparkSession, folder: str, sets=None, formats=None,
                 out_dir: str | None = None) -> DataFrame:
    """Price every uploaded list file (see ``write_list_exports``) into ``out_dir`` or a new shared folder."""
    target = (out_dir or scratch_path(spark, "export-lists")).rstrip("/")
    return write_list_exports(
        list_files.scan_list_files(deck_files(spark, folder)), card_store(spark, folder), price_store(spark, folder),
        target, sets, formats,
    )


RUN_SQL_EXAMPLE = (
    "SELECT c.set_code, count(*) AS printings, round(sum(p.average_price), 2) AS value "
    "FROM cards c JOIN card_prices p ON p.uuid = c.uuid "
    "WHERE c.rarity = ? AND p.average_price >= ? GROUP BY c.set_code"
)


def run_sql(spark: SparkSession, folder: str, query: str = RUN_SQL_EXAMPLE,
            args: list | None = None) -> DataFrame:
    """Run caller SQL with positional ``?`` parameters over the stored tables.

    The tables are visible as ``cards`` and ``card_prices`` (and under their
    stored names ``card_store`` and ``price_store``); the dialect is Spark SQL.
    """
    cards, stored_prices = card_store(spark, folder), price_store(spark, folder)
    for name, df in (("cards", cards), ("card_store", cards), ("card_prices", stored_prices),
                     ("price_store", stored_prices)):
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=list(args) if args is not None else ["rare", 1.0])
