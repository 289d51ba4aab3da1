"""Catalog feed: flattening, validation, upserts, load counts and change reports.

A landed catalog feed has one row per set per feed file with the set's cards
in an array. Flattening is a narrow ``posexplode``; everything keyed by card
uuid is one shuffle on uuid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.text import name_key
from cardledger.operators import merge
from cardledger.schemas import CARD_COLUMNS, CARD_FIELDS

#: What decides between rows of one printing: the later feed, then set key and position.
LOCATOR = ["feed_file", "set_key", "card_pos"]


def _card_columns(card: str = "_card", collection_name: str | None = None) -> list[Column]:
    cols = []
    for column, field, dtype in CARD_FIELDS:
        if column == "set_code":
            c = F.coalesce(F.col("code"), F.lit(""))
        elif column == "set_name":
            c = F.coalesce(F.col("name"), F.lit(""))
        elif column == "collection_name":
            c = F.lit(collection_name)
        elif column == "is_reprint":
            c = F.when(F.col(f"{card}.isReprint"), F.lit(1)).otherwise(F.lit(0))
        else:
            c = F.col(f"{card}.{field}")
        cols.append(c.cast(dtype).alias(column))
    return cols


def flatten_sets(sets: DataFrame, feed_file: str | None = None,
                 collection_name: str | None = None) -> DataFrame:
    """One typed 31-column row per card of every set row, plus its locator.

    Set rows with null or empty ``cards`` give no rows; a missing set code or
    name becomes ''. Adds ``feed_file``, ``set_key`` and ``card_pos`` (0-based
    position in the set's cards). Nothing is validated or deduplicated.
    """
    if feed_file is not None:
        sets = sets.where(F.col("feed_file") == feed_file)
    exploded = sets.select(
        "feed_file", "set_key", "code", "name", F.posexplode("cards").alias("card_pos", "_card")
    )
    return exploded.select(
        *_card_columns("_card", collection_name),
        "feed_file",
        "set_key",
        F.col("card_pos").cast("int").alias("card_pos"),
    )


def reject_reason() -> Column:
    return (
        F.when(F.col("uuid").isNull(), F.lit("missing uuid"))
        .when(F.col("name").isNull(), F.lit("missing name"))
        .otherwise(F.lit(None).cast("string"))
    )


def validate_cards(flat: DataFrame) -> DataFrame:
    """Every flattened card with a reject reason (null means accepted)."""
    return flat.withColumn("reject_reason", reject_reason())


def accepted(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("uuid").isNotNull() & F.col("name").isNotNull())


def rejected(flat: DataFrame) -> DataFrame:
    return validate_cards(flat).where(F.col("reject_reason").isNotNull())


def feed_winners(flat: DataFrame) -> DataFrame:
    """Accepted cards, one per uuid: the latest feed file, then the greatest set_key and card position, wins."""
    return merge.latest_by_key(accepted(flat), "uuid", LOCATOR, CARD_COLUMNS)


def upsert_cards(stored: DataFrame, flat: DataFrame) -> DataFrame:
    """Stored cards merged with a feed's accepted cards by uuid.

    Whole rows are replaced, incoming nulls overwrite, rejected rows change
    nothing and printings absent from the feed survive. Columns added to the
    stored table later stay null for incoming rows.
    """
    incoming = accepted(flat).select(*CARD_COLUMNS, *LOCATOR)
    return merge.upsert(stored, incoming, "uuid", LOCATOR)


def load_counts(stored: DataFrame, flat: DataFrame) -> DataFrame:
    """New, updated and skipped rows of a card load and its success rate.

    new counts distinct accepted uuids missing from the stored table; every
    other accepted row counts as updated, even if unchanged or repeated.
    """
    ok = F.col("uuid").isNotNull() & F.col("name").isNotNull()
    per_uuid = flat.groupBy("uuid", ok.alias("_ok")).agg(F.count(F.lit(1)).alias("_n"))
    known = stored.select("uuid").distinct().withColumn("_stored", F.lit(True))
    tagged = per_uuid.join(known, "uuid", "left")
    stored_flag = F.coalesce(F.col("_stored"), F.lit(False))
    totals = tagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_n"))), F.lit(0)).alias("_accepted"),
        F.count(F.when(F.col("_ok") & ~stored_flag, 1)).alias("new"),
        F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_n"))), F.lit(0)).alias("skipped"),
    )
    rate = F.when(F.col("total") > 0, F.lit(100.0) * (F.col("new") + F.col("updated")) / F.col("total")).otherwise(
        F.lit(0.0)
    )
    return (
        totals.withColumn("updated", F.col("_accepted") - F.col("new"))
        .select(
            F.col("total").cast("long"),
            F.col("new").cast("long"),
            F.col("updated").cast("long"),
            F.col("skipped").cast("long"),
        )
        .withColumn("success_rate", rate)
    )


def feed_validation(sets: DataFrame) -> DataFrame:
    """Data problems of each catalog feed file, before it is loaded."""
    # Only these fields of the cards are read.
    uuids, names, legalities = (F.col(f"cards.{field}") for field in ("uuid", "name", "legalities"))
    cards = F.coalesce(uuids, F.array().cast("array<string>"))
    unnamed = F.zip_with(uuids, names, lambda uuid, name: uuid.isNotNull() & name.isNull())
    per_set = sets.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("set_rows"),
        F.count_distinct("set_key").alias("_distinct_sets"),
        F.count(F.when(F.col("code").isNull() | (F.col("code") == ""), 1)).alias("sets_without_code"),
        F.count(F.when(F.size(cards) == 0, 1)).alias("sets_without_cards"),
        F.sum(F.size(cards)).alias("card_rows"),
        F.sum(F.size(F.filter(cards, lambda uuid: uuid.isNull()))).alias("cards_missing_uuid"),
        F.sum(F.when(uuids.isNotNull(), F.size(F.filter(unnamed, lambda missing: missing)))).alias("cards_missing_name"),
        F.sum(F.when(uuids.isNotNull(), F.size(F.filter(legalities, lambda l: l.isNull())))).alias("null_legalities"),
    )
    listed = sets.select("feed_file", F.explode("cards.uuid").alias("uuid")).where(F.col("uuid").isNotNull())
    repeated = (
        listed.groupBy("feed_file", "uuid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("feed_file")
        .agg(F.count(F.lit(1)).alias("repeated_uuids"))
    )
    out = per_set.join(repeated, "feed_file", "left")
    return out.select(
        "feed_file",
        F.col("set_rows").cast("long"),
        (F.col("set_rows") - F.col("_distinct_sets")).cast("long").alias("repeated_set_rows"),
        F.col("sets_without_code").cast("long"),
        F.col("sets_without_cards").cast("long"),
        F.coalesce(F.col("card_rows"), F.lit(0)).cast("long").alias("card_rows"),
        F.coalesce(F.col("cards_missing_uuid"), F.lit(0)).cast("long").alias("cards_missing_uuid"),
        F.coalesce(F.col("cards_missing_name"), F.lit(0)).cast("long").alias("cards_missing_name"),
        F.coalesce(F.col("repeated_uuids"), F.lit(0)).cast("long").alias("repeated_uuids"),
        F.coalesce(F.col("null_legalities"), F.lit(0)).cast("long").alias("null_legalities"),
    )


def _comparable(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(F.col(c)))
    return F.col(c)


def catalog_changes(stored: DataFrame, flat: DataFrame) -> DataFrame:
    """Per incoming uuid: added, changed (with the differing columns) or unchanged.

    Two nulls are equal, null differs from any value and from an empty array,
    maps are equal when they hold the same entries, and text compares exactly.
    """
    winners = feed_winners(flat)
    types = {f.name: f.dataType for f in stored.schema.fields}
    old = stored.select(
        "uuid", *[_comparable(c, types[c]).alias(f"_o_{c}") for c in CARD_COLUMNS if c != "uuid"]
    ).withColumn("_stored", F.lit(True))
    new = winners.select(
        "uuid", *[_comparable(c, types[c]).alias(f"_n_{c}") for c in CARD_COLUMNS if c != "uuid"]
    )
    j = new.join(old, "uuid", "left")
    diffs = F.filter(
        F.array(
            *[
                F.when(~F.col(f"_n_{c}").eqNullSafe(F.col(f"_o_{c}")), F.lit(c))
                for c in CARD_COLUMNS
                if c != "uuid"
            ]
        ),
        lambda x: x.isNotNull(),
    )
    j = j.withColumn("_diffs", diffs)
    is_added = F.col("_stored").isNull()
    status = (
        F.when(is_added, F.lit("added"))
        .when(F.size("_diffs") > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        "uuid",
        status.alias("status"),
        F.when(is_added, F.array().cast("array<string>")).otherwise(F.col("_diffs")).alias("changed_columns"),
    )


def add_column(table: DataFrame, column: str, spark_type: str = "string") -> tuple[DataFrame, bool]:
    """The table with a new nullable last column, unless one of that name exists.

    Names are compared ignoring case. Returns the (possibly unchanged) table
    and whether the column was added.
    """
    if column.lower() in {c.lower() for c in table.columns}:
        return table, False
    return table.withColumn(column, F.lit(None).cast(spark_type)), True


def json_rows(cards: DataFrame) -> DataFrame:
    """``uuid, json_text``: each card as one JSON object, non-ASCII text unescaped."""
    return cards.select("uuid", F.to_json(F.struct(*[F.col(c) for c in cards.columns])).alias("json_text"))


def non_basic_name_sets(cards: DataFrame) -> DataFrame:
    """Distinct (name_key, set_code) of printings whose supertypes lack 'Basic'."""
    basic = F.array_contains(F.coalesce(F.col("supertypes"), F.array().cast("array<string>")), "Basic")
    return (
        cards.where(~basic)
        .select(name_key("name").alias("name_key"), "set_code")
        .distinct()
    )


def reissued_printings(cards: DataFrame, prices: DataFrame, listed: DataFrame) -> DataFrame:
    """Stored printings that no feed lists any more, each with the listed printing that took its place.

    ``listed`` has the ``uuid`` of every card in the feeds. A successor has the same
    set, collector number and name key; a printing without a number has none.
    """
    place = ["set_code", "number", "name_key"]
    stored = cards.select("uuid", "name", "set_code", "number", name_key("name").alias("name_key"))
    current = listed.select("uuid").distinct()
    successors = stored.join(current, "uuid", "left_semi").groupBy(*place).agg(F.min("uuid").alias("successor"))
    price = prices.select("uuid", F.col("average_price").alias("price"))
    return (
        stored.join(current, "uuid", "left_anti").join(successors, place, "left").join(price, "uuid", "left")
        .join(price.select(F.col("uuid").alias("successor"), F.col("price").alias("successor_price")), "successor", "left")
        .select("uuid", "name", "set_code", "successor", "price", "successor_price")
    )


def missing_printings(cards: DataFrame) -> DataFrame:
    """Sets in which stored cards say they appeared, but whose printing of the card is not stored."""
    keyed = cards.select(name_key("name").alias("name_key"), "set_code", "printings").where("name_key != ''")
    mentioned = keyed.select("name_key", F.explode(F.array_distinct("printings")).alias("set_code")).where("set_code is not null")
    known = cards.select("set_code").distinct().withColumn("_known", F.lit(True))
    return (
        mentioned.groupBy("name_key", "set_code").agg(F.count("*").alias("mentions"))
        .join(keyed.select("name_key", "set_code"), ["name_key", "set_code"], "left_anti")
        .join(known, "set_code", "left")
        .select("name_key", "set_code", "mentions", F.coalesce("_known", F.lit(False)).alias("set_known"))
    )
