"""Price estimates for printings that have no stored price.

Printings of the same card name usually cost about the same, and rarity and
set drive most of the rest. The estimate backs off from the most specific
group that has priced printings to the least: same name key, then same set
and rarity, then same rarity; a printing with none of these stays
unestimated (null). Each level is one
grouped aggregate (partial, then final) and one join on its key; nothing
gathers a group's prices in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.text import name_key

LEVELS = [
    ("same_name", ["name_key"]),
    ("set_rarity", ["set_code", "rarity"]),
    ("rarity", ["rarity"]),
]


def impute_prices(cards: DataFrame, prices: DataFrame) -> DataFrame:
    """``uuid, name, set_code, rarity, estimated_price, basis, support`` per unpriced printing.

    ``basis`` names the level that gave the estimate and ``support`` the
    number of priced printings behind it.
    """
    keyed = cards.select("uuid", "name", "set_code", "rarity", name_key("name").alias("name_key"))
    p = prices.select("uuid", F.col("average_price").alias("_price"))
    priced = keyed.join(p, "uuid", "inner")
    missing = keyed.join(p, "uuid", "left_anti")
    out = missing
    for level, keys in LEVELS:
        stats = priced.where(F.col(keys[-1]).isNotNull()).groupBy(*keys).agg(
            F.avg("_price").alias(f"_m_{level}"), F.count(F.lit(1)).alias(f"_n_{level}")
        )
        out = out.join(stats, keys, "left")
    estimate = F.coalesce(*[F.col(f"_m_{lvl}") for lvl, _ in LEVELS])
    basis = F.coalesce(*[F.when(F.col(f"_m_{lvl}").isNotNull(), F.lit(lvl)) for lvl, _ in LEVELS])
    support = F.coalesce(*[F.when(F.col(f"_m_{lvl}").isNotNull(), F.col(f"_n_{lvl}")) for lvl, _ in LEVELS])
    return out.select(
        "uuid",
        "name",
        "set_code",
        "rarity",
        estimate.alias("estimated_price"),
        basis.alias("basis"),
        support.cast("long").alias("support"),
    )
