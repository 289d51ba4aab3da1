"""Deck and collection lists: cleaning, parsing, name matching and pricing.

A list corpus is a table of lines ``(list_path, line_no, line)``. No state
crosses lines, so cleaning and parsing are narrow, codegen'd projections. The
name join and every per-list summary follow two rules that keep the work
proportional to the input rather than to copies times printings:

* expand copies last: quantities ride through the join and rows are repeated
  only for row-level output;
* aggregate the catalog per name key before joining it to list entries when
  only sums, extremes or counts per list are wanted.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.text import (
    LINE_BREAK,
    WS,
    drop_bom,
    format_price,
    label30,
    name_key,
    strip_ws,
)
from cardledger.operators.ranking import filter_cards
from cardledger.operators.skew import (
    BUCKET_BITS,
    HOT_KEY_ROWS,
    bucketed_running_sum,
    materialize,
    salted_join,
    weighted_positions,
)

_TAB_RULE = r"(?s)^([0-9]+)x\t(.*)$"
_QTY_RULE = rf"(?sU)^([0-9]+){WS}+(.*)$"


#: Copies of one entry that are generated at a time.
COPY_BLOCK = 4096
#: Days whose prices are brought to the lists together, at most, and how many prices of names that may be.
DAYS_AT_ONCE = 16
PRICES_AT_ONCE = 4_000_000


def _dropped(line: Column) -> Column:
    return (
        (line == "")
        | line.startswith("//")
        | line.isin("[DECK]", "[/DECK]")
        | line.startswith("[URL=")
        | line.startswith("[/URL]")
        | (F.lower(line) == "sideboard")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Clean and parse every line, keeping dropped ones, for profiles.

    Adds ``kept`` (the cleaned line, null when dropped), ``rule`` ('tab',
    'quantity' or 'name', null when dropped), ``name`` and ``quantity`` (null
    when the written quantity does not fit a 32-bit int).
    """
    # Each step is its own column so that every regex runs once per row
    # instead of being inlined into every later reference.
    staged = lines.withColumn("_s", strip_ws(drop_bom(F.col("line"))))
    staged = staged.withColumn("_w", strip_ws(F.regexp_replace(F.col("_s"), r"^SB:", "")))
    s, w = F.col("_s"), F.col("_w")
    staged = staged.withColumn("kept", F.when(~_dropped(s) & (w != ""), w))
    k = F.col("kept")
    staged = staged.withColumn(
        "_tab", F.when(k.isNotNull(), F.regexp_extract_all(k, F.lit(_TAB_RULE), 1))
    )
    staged = staged.withColumn(
        "_qty", F.when(k.isNotNull(), F.regexp_extract_all(k, F.lit(_QTY_RULE), 1))
    )
    tab, qty = F.col("_tab"), F.col("_qty")
    rule = (
        F.when(k.isNull(), F.lit(None).cast("string"))
        .when(F.size(tab) > 0, F.lit("tab"))
        .when(F.size(qty) > 0, F.lit("quantity"))
        .otherwise(F.lit("name"))
    )
    staged = staged.withColumn("rule", rule)
    r = F.col("rule")
    digits = F.regexp_extract(k, r"^([0-9]+)", 1)
    quantity = F.when(r == "name", F.lit(1)).when(r.isNotNull(), F.expr("try_cast(_digits AS INT)"))
    rest_tab = F.regexp_extract(k, _TAB_RULE, 2)
    rest_qty = F.regexp_replace(F.regexp_extract(k, _QTY_RULE, 2), r"^\[[^\]]*\]", "")
    name = (
        F.when(r == "tab", strip_ws(rest_tab))
        .when(r == "quantity", strip_ws(rest_qty))
        .when(r == "name", k)
    )
    return (
        staged.withColumn("_digits", F.when(r.isin("tab", "quantity"), digits))
        .withColumn("quantity", quantity)
        .withColumn("name", name)
        .drop("_digits", "_s", "_w", "_tab", "_qty")
    )


def _keep_where(df: DataFrame, cond: Column, cols: list[Column]) -> DataFrame:
    """Rows where ``cond`` holds, as a zero-or-one explode of the kept columns.

    A plain filter would be pushed below the staged projections and inline
    every regex step into one oversized predicate; a generator keeps each
    step evaluated once per row.
    """
    kept = F.when(cond, F.array(F.struct(*cols))).otherwise(F.array())
    return df.select(F.inline(kept))


def clean_list_lines(lines: DataFrame) -> DataFrame:
    """Drop blank, comment, tag and sideboard-marker lines; strip an 'SB:' prefix."""
    return _keep_where(
        classify_lines(lines),
        F.col("kept").isNotNull(),
        [F.col("list_path"), F.col("line_no"), F.col("kept").alias("line")],
    )


def parse_list_entries(lines: DataFrame) -> DataFrame:
    """Quantity and name of every kept line; quantities beyond int drop the line."""
    return _keep_where(
        classify_lines(lines),
        F.col("kept").isNotNull() & F.col("quantity").isNotNull(),
        [F.col(c) for c in ("list_path", "line_no", "name", "quantity")],
    )


def copy_blocks(entries: DataFrame) -> DataFrame:
    """Entries cut into blocks of at most ``COPY_BLOCK`` copies; ``_copy0`` counts the copies before a block.

    Spark holds all rows that one row is expanded to, so a row must not stand
    for a number of copies that only its writer limits. Callers put a shuffle
    or a written table between the blocks and their expansion.
    """
    quantity = F.col("quantity").cast("long")
    start = F.explode(F.sequence(F.lit(0).cast("long"), quantity - 1, F.lit(COPY_BLOCK).cast("long")))
    return (
        entries.where(F.col("quantity") > 0).withColumn("_copy0", start)
        .withColumn("quantity", F.least(quantity - F.col("_copy0"), F.lit(COPY_BLOCK)).cast("int"))
    )


def _copy_numbers() -> Column:
    first = (F.col("_copy0") + 1).cast("int")
    return F.explode(F.sequence(first, (F.col("_copy0") + F.col("quantity")).cast("int"))).alias("copy_no")


def expand_quantities(entries: DataFrame) -> DataFrame:
    """One row per requested copy; a quantity of 0 gives none.

    The shuffle spreads the blocks of a large quantity over tasks.
    """
    blocks = copy_blocks(entries).repartition("list_path", "line_no", "_copy0")
    return blocks.select("list_path", "line_no", _copy_numbers(), "name")


def list_line_kinds(lines: DataFrame) -> DataFrame:
    """Per list: lines, dropped lines, lines per dialect rule, rejected lines, copies."""
    c = classify_lines(lines)
    r = F.col("rule")
    return c.groupBy("list_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(r.isNull(), 1)).alias("dropped"),
        F.count(F.when(r == "tab", 1)).alias("rule_tab"),
        F.count(F.when(r == "quantity", 1)).alias("rule_quantity"),
        F.count(F.when(r == "name", 1)).alias("rule_name"),
        F.count(F.when(r.isNotNull() & F.col("quantity").isNull(), 1)).alias("rejected"),
        F.coalesce(F.sum(F.when(r.isNotNull(), F.col("quantity").cast("long"))), F.lit(0)).alias("copies"),
    )


def keyed_entries(entries: DataFrame) -> DataFrame:
    return entries.withColumn("name_key", name_key("name"))


def _keyed_once(entries: DataFrame) -> DataFrame:
    """Entries with their name key, written once: a salted join reads them for its hot keys and for itself."""
    return materialize(keyed_entries(entries).select("list_path", "line_no", "quantity", "name_key"), "entries")


def catalog_keys(cards: DataFrame) -> DataFrame:
    """Printings with their name key (the catalog side of every name join)."""
    return cards.select("uuid", "name", "set_code", "set_name", name_key("name").alias("name_key"))


def match_names(entries: DataFrame, cards: DataFrame, hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Every entry paired with every printing of the same name key."""
    e = _keyed_once(entries)
    c = catalog_keys(cards).select("name_key", "uuid", "name", "set_code")
    return salted_join(e, c, "name_key", ["list_path", "line_no"], "inner", hot_key_rows).select(
        "list_path", "line_no", "quantity", "uuid", "name", "set_code"
    )


def _priced_catalog(cards: DataFrame, prices: DataFrame, sets=None, formats=None) -> DataFrame:
    """Filtered printings with name key and price (0 when unpriced)."""
    c = catalog_keys(filter_cards(cards, sets, formats))
    p = prices.select("uuid", F.col("average_price").alias("_p"))
    return c.join(p, "uuid", "left").withColumn("price", F.coalesce("_p", F.lit(0.0))).drop("_p")


def _positioned_entries(entries: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Entries with a positive quantity, in blocks of copies, with their name key and ``_before``.

    ``_before`` is the copies of the list's earlier lines with the same name
    key; every entry of one key matches the same printings, so it is the
    entry's offset inside each of those printings' runs of rows. The result
    feeds several joins and their hot-key counts, so it is written once to
    the shared checkpoint folder instead of re-parsing the lines per branch.
    With ``names``, only entries whose name key is there count.
    """
    e = keyed_entries(entries).where(F.col("quantity") > 0).select(
        "list_path", "line_no", "quantity", "name_key"
    )
    if names is not None:
        e = e.join(names, "name_key", "left_semi")
    summed = copy_blocks(bucketed_running_sum(e, ["list_path", "name_key"], "line_no", "quantity", "_before"))
    return materialize(summed.withColumn("_before", F.col("_before") + F.col("_copy0")), "entries")


def _ranked_catalog(cards: DataFrame, prices: DataFrame, sets=None, formats=None) -> DataFrame:
    """Filtered, priced printings with ``_rank`` (0-based, by set code and uuid) and
    ``_np`` (printings) within their catalog name.

    Computed on the catalog alone, which is a dimension table: one name has
    at most one printing per set.
    """
    cat = _priced_catalog(cards, prices, sets, formats)
    by_name = Window.partitionBy("name")
    return cat.withColumn("_rank", F.row_number().over(by_name.orderBy("set_code", "uuid")) - 1).withColumn(
        "_np", F.count(F.lit(1)).over(by_name)
    )


def _positioned_names(e: DataFrame, ranked: DataFrame, hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """One row per (list, catalog name) the list matches, with its run of rows.

    ``_q`` is the list's copies of the name key, ``_np`` the name's printings,
    ``_w = _q * _np`` the name's rows in the list and ``_nbase`` the rows of
    the list's names that sort earlier. This table has about one row per
    (list, name key), so it is the only one that is range-partitioned.
    """
    names = ranked.groupBy("name_key", "name").agg(F.max("_np").alias("_np"))
    per_list_key = e.groupBy("list_path", "name_key").agg(F.sum(F.col("quantity").cast("long")).alias("_q"))
    per_list_name = salted_join(per_list_key, names, "name_key", ["list_path"], "inner", hot_key_rows)
    per_list_name = per_list_name.withColumn("_w", F.col("_q") * F.col("_np"))
    return weighted_positions(per_list_name, ["list_path"], ["name"], "_w", "_nbase")


def _printing_rows(pairs: DataFrame, ranked: DataFrame, row_id: list[str], key: list[str],
                   hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Entry-name pairs joined to the printings of their name (on ``key``).

    Adds ``_start``: the printing's run starts at ``_nbase + _rank * _q``
    and the entry's copies at ``_before`` after that, so the entry's first
    copy of the printing sits at ``_start + 1``.
    """
    cat = ranked.select("name", "_rank", "uuid", "set_code", "set_name", "price")
    joined = salted_join(pairs, cat, key, row_id, "inner", hot_key_rows, weight="quantity")
    start = F.col("_nbase") + F.col("_rank") * F.col("_q") + F.col("_before")
    return joined.withColumn("_start", start.cast("long"))


def _priced_pairs(entries: DataFrame, cards: DataFrame, prices: DataFrame, sets=None, formats=None,
                  hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Entry-printing pairs that know where their copies sit in the list order.

    A list's priced rows are ordered by name, set code, uuid, line and copy.
    A pair's position is the sum of three offsets, each from a small table:
    the list's earlier names (one row per list and name), the printing's
    rank inside its name (the catalog alone) and the copies of the list's
    earlier lines with the same key (one row per entry). So the pairs, which
    are as many as the output, are never sorted or written out.

    A few sets hold few names. Entries of all others are dropped at once; the
    names are written first, so that Spark knows how few they are and broadcasts them.
    """
    ranked = _ranked_catalog(cards, prices, sets, formats)
    names = materialize(ranked.select("name_key").distinct(), "wanted-names") if sets else None
    e = _positioned_entries(entries, names)
    names = _positioned_names(e, ranked, hot_key_rows).select("list_path", "name_key", "name", "_q", "_nbase")
    pairs = salted_join(e, names, ["list_path", "name_key"], ["line_no", "_copy0"], "inner", hot_key_rows)
    return _printing_rows(pairs, ranked, ["list_path", "line_no", "_copy0"], ["name"], hot_key_rows)


def _expand(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "list_path", "line_no", _copy_numbers(), "uuid", "name", "set_code", "set_name", "price", "_start", "_copy0"
    ).withColumn("row_pos", F.col("_start") - F.col("_copy0") + F.col("copy_no")).drop("_copy0")


def priced_rows(entries: DataFrame, cards: DataFrame, prices: DataFrame, sets=None, formats=None,
                hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """One row per requested copy and matching printing, with its position in the list."""
    pairs = _priced_pairs(entries, cards, prices, sets, formats, hot_key_rows)
    return _expand(pairs).drop("_start")


def price_list(entries: DataFrame, cards: DataFrame, prices: DataFrame, sets=None, formats=None,
               hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Priced rows with their 1-based position in the list (name, set, uuid, line, copy).

    The join carries quantities; copies are expanded last, already numbered.
    """
    return priced_rows(entries, cards, prices, sets, formats, hot_key_rows).select(
        "list_path", "row_pos", "line_no", "copy_no", "uuid", "name", "set_code", "set_name", "price"
    )


def per_key_prices(cards: DataFrame, prices: DataFrame, sets=None, formats=None) -> DataFrame:
    """Catalog reduced to one row per name key: printings, price sum, max, positive min."""
    cat = _priced_catalog(cards, prices, sets, formats)
    return cat.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("_printings"),
        F.sum("price").alias("_sum"),
        F.max("price").alias("_max"),
        F.min(F.when(F.col("price") > 0, F.col("price"))).alias("_minpos"),
    )


def list_value_stats(entries: DataFrame, cards: DataFrame, prices: DataFrame, sets=None, formats=None,
                     hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Per list over its priced rows: copies, total and mean value, max and positive min.

    Equal to the sums over expanded rows, but computed from one row per
    entry: the catalog is first reduced per name key, so neither copies nor
    printings are ever materialised.
    """
    e = _keyed_once(entries.where(F.col("quantity") > 0))
    per_key = per_key_prices(cards, prices, sets, formats)
    j = salted_join(e, per_key, "name_key", ["list_path", "line_no"], "inner", hot_key_rows)
    q = F.col("quantity").cast("long")
    agg = j.groupBy("list_path").agg(
        F.sum(q * F.col("_printings")).alias("total_cards"),
        F.sum(q * F.col("_sum")).alias("total_value"),
        F.max("_max").alias("max_value"),
        F.coalesce(F.min("_minpos"), F.lit(0.0)).alias("min_value"),
    )
    return agg.select(
        "list_path",
        "total_cards",
        "total_value",
        (F.col("total_value") / F.col("total_cards")).alias("average_value"),
        "max_value",
        "min_value",
    )


def list_coverage(entries: DataFrame, cards: DataFrame, hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Per list: copies requested, priced rows produced and entries that matched nothing."""
    e = _keyed_once(entries)
    per_key = catalog_keys(cards).groupBy("name_key").agg(F.count(F.lit(1)).alias("_printings"))
    j = salted_join(e, per_key, "name_key", ["list_path", "line_no"], "left", hot_key_rows)
    q = F.col("quantity").cast("long")
    return j.groupBy("list_path").agg(
        F.sum(q).alias("copies_requested"),
        F.coalesce(F.sum(q * F.col("_printings")), F.lit(0)).cast("long").alias("result_rows"),
        F.count(F.when(F.col("_printings").isNull(), 1)).alias("unmatched_entries"),
    )


def preview_rows(entries: DataFrame, cards: DataFrame, prices: DataFrame, k: int = 10,
                 sets=None, formats=None, hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Each list's first k priced rows plus its last row when it has more.

    A list's row count is the sum of its names' rows. Only the names whose
    run starts before position k or ends the list are kept, and of those only
    the printing ranks that reach a kept position (at most k + 1 per list);
    they meet the entries of their key, and only the copy numbers that land
    on a kept position are generated. Neither the full pair table nor large
    quantities are ever expanded.
    """
    e = _positioned_entries(entries)
    ranked = _ranked_catalog(cards, prices, sets, formats)
    names = _positioned_names(e, ranked, hot_key_rows)
    totals = names.groupBy("list_path").agg(F.sum("_w").alias("total_rows"))
    nbase, total, q, np_ = F.col("_nbase"), F.col("total_rows"), F.col("_q"), F.col("_np")
    last_name = (nbase + F.col("_w") == total) & (total > k)
    edge = names.join(totals, "list_path").where((nbase < k) | last_name)
    head = F.least(np_, F.ceil((F.lit(k) - nbase) / q)).cast("int")
    ranks = F.when(head > 0, F.sequence(F.lit(0), head - 1)).otherwise(F.array().cast("array<int>"))
    ranks = F.when(last_name, F.array_union(ranks, F.array((np_ - 1).cast("int")))).otherwise(ranks)
    edge = edge.select(
        "list_path", "name_key", "name", "_q", "_nbase", "total_rows", F.explode(ranks).alias("_rank")
    )
    # An entry meets few rows of its list's edge, so counting hot keys first would move the entries more often than the join does.
    pairs = e.join(edge, ["list_path", "name_key"])
    rows = _printing_rows(pairs, ranked, ["list_path", "line_no"], ["name", "_rank"], hot_key_rows)
    start, qty = F.col("_start"), F.col("quantity")
    is_last = (start + qty == total) & (total > k)
    near = rows.where((start < k) | is_last)
    first = F.least(qty.cast("long"), F.greatest(F.lit(k) - start, F.lit(0))).cast("int")
    first_copies = F.when(first > 0, F.sequence(F.lit(1), first)).otherwise(F.array().cast("array<int>"))
    copies = F.when(is_last, F.array_union(first_copies, F.array(qty))).otherwise(first_copies)
    kept = near.select("list_path", "name", "set_code", "price", "total_rows", "_start", F.explode(copies).alias("_copy"))
    return kept.select(
        "list_path",
        (F.col("_start") + F.col("_copy")).cast("long").alias("row_pos"),
        "total_rows",
        label30("name").alias("name_label"),
        "set_code",
        format_price("price").alias("price_text"),
    )


def cheapest_prices(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """``name_key, cheapest``: the lowest stored price among the printings of every priced name."""
    return (
        catalog_keys(cards)
        .join(prices.select("uuid", "average_price"), "uuid", "inner")
        .groupBy("name_key")
        .agg(F.min("average_price").alias("cheapest"))
    )


def list_purchase_cost(entries: DataFrame, cards: DataFrame, prices: DataFrame, sets=None, formats=None,
                       hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Cost of buying each list at the cheapest priced printing of every name.

    With ``sets`` or ``formats`` only printings passing those filters can be
    bought; a name none of whose printings passes counts as unpriced.
    """
    cheapest = cheapest_prices(filter_cards(cards, sets, formats), prices).withColumnRenamed("cheapest", "_cheapest")
    e = _keyed_once(entries)
    j = salted_join(e, cheapest, "name_key", ["list_path", "line_no"], "left", hot_key_rows)
    q = F.col("quantity").cast("long")
    has = F.col("_cheapest").isNotNull()
    return j.groupBy("list_path").agg(
        F.coalesce(F.sum(F.when(has, q)), F.lit(0)).cast("long").alias("copies_priced"),
        F.coalesce(F.sum(F.when(~has, q)), F.lit(0)).cast("long").alias("copies_unpriced"),
        F.coalesce(F.sum(F.when(has, q * F.col("_cheapest"))), F.lit(0.0)).alias("purchase_cost"),
    )


def list_value_history(entries: DataFrame, cards: DataFrame, history: DataFrame) -> DataFrame:
    """Per list and day of a daily price history: the list's value at that day's prices.

    ``history`` holds ``uuid, price_date, price``. A list's rows are its
    copies times matching printings, as in list pricing; on a day, a row is
    worth its printing's price that day, and rows whose printing has no price
    that day count for nothing and are not ``priced_rows``. Entries and days
    are never paired in rows, which would be many times either table. Prices
    are summed per (name key, day) and brought to the lists a few days at a
    time, with a column for each day. The entries are dealt by list, so a
    list's sums are complete, or nearly, before anything is shuffled.
    """
    dealt = keyed_entries(entries).where(F.col("quantity") > 0).repartition(
        "list_path", F.shiftright("line_no", BUCKET_BITS)
    )
    dealt = materialize(dealt.select("list_path", "name_key", F.col("quantity").cast("long").alias("_q")), "entries-by-list")
    daily = catalog_keys(cards).select("uuid", "name_key").join(
        history.select("uuid", "price_date", "price"), "uuid"
    )
    daily = materialize(daily.groupBy("name_key", "price_date").agg(
        F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_priced")
    ), "name-prices-by-day")
    per_day = daily.groupBy("price_date").agg(F.count(F.lit(1)).alias("names")).orderBy("price_date").collect()
    at_once = min(DAYS_AT_ONCE, max(1, PRICES_AT_ONCE // max((r["names"] for r in per_day), default=1)))
    found = entries.sparkSession.createDataFrame([], "list_path string, price_date date, list_value double, priced_rows bigint")
    for begin in range(0, len(per_day), at_once):
        days = [r["price_date"] for r in per_day[begin:begin + at_once]]
        found = found.unionByName(materialize(_values_on_days(dealt, daily, days), "list-values"))
    return found


def _values_on_days(dealt: DataFrame, daily: DataFrame, days: list) -> DataFrame:
    """``list_path, price_date, list_value, priced_rows`` for a few days."""
    own = [F.col("price_date").eqNullSafe(F.lit(day)) for day in days]
    prices = daily.where(reduce(or_, own)).groupBy("name_key").agg(
        *(F.max(F.when(day, F.col(c))).alias(f"{c}{i}") for i, day in enumerate(own) for c in ("_sum", "_priced"))
    )
    totals = dealt.join(F.broadcast(prices), "name_key").groupBy("list_path").agg(
        *(F.sum(F.col("_q") * F.col(f"{c}{i}")).alias(f"{c}{i}") for i in range(len(days)) for c in ("_sum", "_priced"))
    )
    each = F.array(*(
        F.struct(F.lit(day).cast("date").alias("price_date"), F.col(f"_sum{i}").alias("list_value"), F.col(f"_priced{i}").alias("priced_rows"))
        for i, day in enumerate(days)
    ))
    return totals.select("list_path", F.inline(each)).where("priced_rows is not null")


def card_demand(entries: DataFrame, cards: DataFrame) -> DataFrame:
    """Per name key: copies requested, lists requesting it, and whether it is known.

    Entries are summed per (key, list) and then per key, both map-side
    combined, before the small per-key result meets the catalog's keys.
    """
    e = keyed_entries(entries)
    per_list = e.groupBy("name_key", "list_path").agg(F.sum(F.col("quantity").cast("long")).alias("_q"))
    per_key = per_list.groupBy("name_key").agg(
        F.sum("_q").alias("copies"), F.count(F.lit(1)).alias("lists")
    )
    known = catalog_keys(cards).select("name_key").distinct().withColumn("_known", F.lit(True))
    return per_key.join(known, "name_key", "left").select(
        "name_key", "copies", "lists", F.coalesce("_known", F.lit(False)).alias("known")
    )


def distinct_names_estimate(entries: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-empty name keys per list and over the whole corpus.

    One HyperLogLog sketch per list (relative standard error about 0.8% at
    lgConfigK 14, exact for small counts); the corpus figure is the union of
    the list sketches, so the entries are read once.
    """
    e = keyed_entries(entries)
    key = F.when(F.col("name_key") != "", F.col("name_key"))
    sketches = e.groupBy("list_path").agg(F.hll_sketch_agg(key, lg_config_k).alias("_sk"))
    per_list = sketches.select("list_path", F.hll_sketch_estimate("_sk").cast("double").alias("distinct_names"))
    overall = sketches.agg(F.hll_union_agg("_sk").alias("_sk")).select(
        F.lit(None).cast("string").alias("list_path"),
        F.hll_sketch_estimate("_sk").cast("double").alias("distinct_names"),
    )
    return per_list.unionByName(overall)


def top_names(entries: DataFrame, share: float = 0.001) -> DataFrame:
    """Name keys whose copies are at least ``share`` of all requested copies.

    Exact per-key sums (map-side combined, so hot names cost nothing extra);
    the corpus total is one scalar aggregate.
    """
    e = keyed_entries(entries)
    per_key = e.groupBy("name_key").agg(F.sum(F.col("quantity").cast("long")).alias("_copies"))
    total = e.agg(F.sum(F.col("quantity").cast("long"))).first()[0] or 0
    threshold = math.ceil(Fraction(str(share)) * total)
    return per_key.where(F.col("_copies") >= F.lit(threshold)).select(
        "name_key", F.col("_copies").cast("double").alias("copies")
    )


def split_lines(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Split decoded texts into numbered, stripped lines like str.splitlines.

    A trailing break does not start another line and an empty text gives no
    lines; blank lines inside stay.
    """
    t = drop_bom(F.col(text_col))
    body = F.regexp_replace(t, rf"(?:{LINE_BREAK})\z", "")
    parts = F.when(t != "", F.split(body, LINE_BREAK, -1)).otherwise(F.array().cast("array<string>"))
    return texts.select(
        "list_path", F.posexplode(parts).alias("_pos", "_raw")
    ).select(
        "list_path",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        strip_ws("_raw").alias("line"),
    )
