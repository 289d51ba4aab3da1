"""Keep the card, price and list-value tables current as files arrive.

Each job is a Structured Streaming query over a landing folder with a
checkpoint, so a restart resumes where it stopped. The feed files of a micro-batch
are merged into a versioned table of the store one after another, and each is
published as a new version: the table after that file.

The merges are keyed and versioned, not positional: a stored row carries the
version it came from (the feed file, then the set key and card position), and
a row only replaces one of a lower version. So the result does not depend on
how the rows of a file are cut into batches, and replaying a batch after a
failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions.prices import series_mean
from cardledger.operators import catalog, lists, merge
from cardledger.operators.prices import RETAIL_NORMAL, feed_date
from cardledger.operators.skew import materialize
from cardledger.schemas import CARD_COLUMNS
from cardledger.sources.store import TableStore

CARD_VERSION = ["_prio", "_feed_file", "_set_key", "_card_pos"]
PRICE_VERSION = ["_prio", "_feed_day"]


#: Bytes of landed files that a micro-batch takes. Every batch rewrites its table, so batches must not be as many as files.
BATCH_BYTES = 2**30


def _stream(spark: SparkSession, folder: str, table: str, schema, batch_bytes: int):
    """Stream a landed table (``<folder>/<table>.parquet``), as many files per trigger as ``batch_bytes`` hold, at least one."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{folder.rstrip('/')}/{table}.parquet*")
    )


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _publish(store: TableStore, table: str, batch: DataFrame, merge_fn) -> None:
    merged = merge_fn(store.read(table), batch)
    store.write(merged, table)


def _feed_files(batch: DataFrame) -> list[str]:
    """The feed files of a batch in order: a handful of names, since each is a whole feed."""
    return sorted(row["feed_file"] for row in batch.select("feed_file").distinct().collect())


def start_card_table(store: TableStore, cards: DataFrame) -> None:
    """Seed the streamed card table with the stored cards (lowest version), unless it is there already.

    A restarted stream skips the files it has read, so their rows must stay.
    """
    if store.exists("cards"):
        return
    seeded = cards.select(
        *CARD_COLUMNS,
        F.lit(0).alias("_prio"),
        F.lit(None).cast("string").alias("_feed_file"),
        F.lit(None).cast("string").alias("_set_key"),
        F.lit(None).cast("int").alias("_card_pos"),
    )
    store.write(seeded, "cards")


def catalog_stream(spark: SparkSession, source_folder: str, store: TableStore, checkpoint: str,
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Apply catalog feed rows as they arrive; return the current card table.

    The store must hold a ``cards`` table started with ``start_card_table``.
    Rejected cards of every batch are appended to ``rejected_cards``.
    """
    sets = _stream(spark, source_folder, "catalog_sets", schemas.CATALOG_SETS_SCHEMA, batch_bytes)
    flat = catalog.validate_cards(catalog.flatten_sets(sets))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # One folder per batch, overwritten on replay, so a retried batch
        # never duplicates its rejects.
        batch.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
            f"{store.root}/rejected_cards/batch_id={batch_id}"
        )
        accepted = batch.where(F.col("reject_reason").isNull())
        for feed_file in _feed_files(batch):
            incoming = accepted.where(F.col("feed_file") == feed_file).select(
                *CARD_COLUMNS,
                F.lit(1).alias("_prio"),
                F.col("feed_file").alias("_feed_file"),
                F.col("set_key").alias("_set_key"),
                F.col("card_pos").alias("_card_pos"),
            )
            _publish(
                store, "cards", incoming,
                lambda old, new: merge.latest_by_key(
                    old.unionByName(new), "uuid", CARD_VERSION, old.columns
                ),
            )
        batch.unpersist()

    _run(flat.writeStream.foreachBatch(apply), checkpoint)
    return store.read("cards").select(*CARD_COLUMNS)


def start_price_table(store: TableStore, stored_prices: DataFrame) -> None:
    """Seed the streamed price table with the stored prices (lowest version), unless it is there already."""
    if store.exists("prices"):
        return
    seeded = stored_prices.select(
        "uuid", "average_price", "last_updated", F.lit(0).alias("_prio"), F.lit(None).cast("date").alias("_feed_day")
    )
    store.write(seeded, "prices")


def price_stream(spark: SparkSession, source_folder: str, store: TableStore, known: DataFrame,
                 checkpoint: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Apply price feed rows as they arrive; return the current price table.

    Rows of printings in ``known`` (a static ``uuid`` table) with a non-null
    retail normal mean replace a printing's price, stamped with the feed's
    date; a later feed wins over an earlier one whatever the arrival order,
    and printings a feed omits keep their price.
    """
    feed = _stream(spark, source_folder, "price_feed", schemas.PRICE_FEED_SCHEMA, batch_bytes)
    means = feed.select(
        "feed_file",
        "uuid",
        series_mean(F.col(RETAIL_NORMAL)).alias("average_price"),
        feed_date(F.col("feed_file")).alias("_feed_day"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        usable = batch.where(F.col("average_price").isNotNull()).join(known.select("uuid").distinct(), "uuid", "left_semi")
        for feed_file in _feed_files(batch):
            incoming = usable.where(F.col("feed_file") == feed_file).select(
                "uuid", "average_price", F.col("_feed_day").alias("last_updated"), F.lit(1).alias("_prio"), "_feed_day"
            )
            _publish(
                store, "prices", incoming,
                lambda old, new: merge.latest_by_key(old.unionByName(new), "uuid", PRICE_VERSION, old.columns),
            )
        batch.unpersist()

    _run(means.writeStream.foreachBatch(apply), checkpoint)
    return store.read("prices").select("uuid", "average_price", "last_updated")


def list_values_stream(spark: SparkSession, source_folder: str, store: TableStore, cards: DataFrame,
                       stored_prices: DataFrame, checkpoint: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Per-list value totals kept current as list lines arrive.

    Lines are parsed as they come and joined to the catalog reduced per name
    key (a static table); a streaming aggregation per list keeps copies,
    value and extremes in the checkpointed state, and every batch replaces
    the changed lists in the published table.
    """
    lines = _stream(spark, source_folder, "deck_lines", schemas.LIST_LINES_SCHEMA, batch_bytes)
    entries = lists.keyed_entries(lists.parse_list_entries(lines)).where(F.col("quantity") > 0)
    # Written once: every batch joins it, and Spark knows the size of what is written.
    per_key = materialize(lists.per_key_prices(cards, stored_prices), "name-prices")
    joined = entries.join(per_key, "name_key", "inner")
    q = F.col("quantity").cast("long")
    totals = joined.groupBy("list_path").agg(
        F.sum(q * F.col("_printings")).alias("total_cards"),
        F.sum(q * F.col("_sum")).alias("total_value"),
        F.max("_max").alias("max_value"),
        F.min("_minpos").alias("_minpos"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        _publish(
            store, "list_values", batch,
            lambda old, new: merge.upsert(old, new, "list_path"),
        )

    if not store.exists("list_values"):
        store.write(spark.createDataFrame([], "list_path string, total_cards bigint, total_value double, "
                                              "max_value double, _minpos double"), "list_values")
    _run(totals.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    v = store.read("list_values")
    return v.select(
        "list_path",
        "total_cards",
        "total_value",
        (F.col("total_value") / F.col("total_cards")).alias("average_value"),
        "max_value",
        F.coalesce(F.col("_minpos"), F.lit(0.0)).alias("min_value"),
    )
