"""Sorts lists into a few archetypes by the cards they hold (spherical k-means).

A list is a vector with a weight for each card, higher for rarer cards, and length
1. A group's centre is the sum of its lists. Vectors stay one row per list and card,
so neither a long list nor a large group is ever held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.decks import held_names
from cardledger.operators.skew import materialize

#: A list changes its group only for a centre that fits better by more than this.
LEAST_GAIN = 0.0001
#: Groups are final when at most this share of lists would still change.
UNSETTLED = 0.01


def list_vectors(entries: DataFrame) -> DataFrame:
    """``list_path, name_key, weight``: per list, weights ln(lists / lists with the card), scaled to length 1."""
    held = materialize(held_names(entries), "held-names")
    lists = held.select("list_path").distinct().count()
    cards = held.groupBy("name_key").agg(F.count("*").alias("n")).where(F.col("n") < lists)
    weighed = held.join(cards.select("name_key", F.log(F.lit(float(lists)) / F.col("n")).alias("raw")), "name_key")
    lengths = weighed.groupBy("list_path").agg(F.sqrt(F.sum(F.col("raw") ** 2)).alias("length"))
    return weighed.join(lengths, "list_path").select("list_path", "name_key", (F.col("raw") / F.col("length")).alias("weight"))


def _centres(vectors: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """``name_key, centre``: each card's weight in the ``k`` centres, which have length 1."""
    sums = materialize(
        vectors.join(groups.select("list_path", "archetype"), "list_path").groupBy("name_key").agg(
            *(F.coalesce(F.sum(F.when(F.col("archetype") == i + 1, F.col("weight"))), F.lit(0.0)).alias(f"c{i}") for i in range(k))
        ), "centres",
    )
    lengths = sums.agg(*(F.sqrt(F.sum(F.col(f"c{i}") ** 2)) for i in range(k))).first()
    return sums.select("name_key", F.array(*(F.col(f"c{i}") / F.lit(lengths[i]) for i in range(k))).alias("centre"))


def _without_gaps(groups: DataFrame, k: int) -> DataFrame:
    """``groups`` with the worst fitting lists moved to groups that have none."""
    anchors = {r["archetype"]: r["anchor"] for r in groups.groupBy("archetype").agg(F.max_by("list_path", F.struct("fit", "list_path")).alias("anchor")).collect()}
    empty = [i for i in range(1, k + 1) if i not in anchors]
    if not empty:
        return groups
    worst = groups.where(~F.col("list_path").isin(list(anchors.values()))).orderBy("fit", "list_path").limit(len(empty)).collect()
    archetype = F.col("archetype")
    for number, row in zip(empty, worst):
        archetype = F.when(F.col("list_path") == row["list_path"], number).otherwise(archetype)
    return groups.withColumn("archetype", archetype)


def deck_archetypes(entries: DataFrame, k: int = 8) -> tuple[DataFrame, DataFrame]:
    """``list_path, archetype, fit`` for every list, and ``name_key, centre`` with the archetypes' centres.

    ``fit`` is the cosine between a list and its group's centre. Lists that hold only
    cards that all lists hold are left out. With fewer than ``k`` lists, each is a group.
    Every change of groups raises the total fit, so the search ends.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    vectors = materialize(list_vectors(entries), "list-vectors")
    lists = vectors.select("list_path").distinct()
    # Starts from k lists in an order that has nothing to do with their cards.
    first = [r["list_path"] for r in lists.orderBy(F.xxhash64("list_path"), "list_path").limit(k).collect()]
    k = len(first)
    if not k:
        return lists.select("list_path", F.lit(0).alias("archetype"), F.lit(0.0).alias("fit")), vectors.select("name_key", F.array("weight").alias("centre"))
    groups = entries.sparkSession.createDataFrame([(path, i + 1) for i, path in enumerate(first)], "list_path string, archetype int")
    while True:
        centres = _centres(vectors, groups, k)
        fits = vectors.join(centres, "name_key").groupBy("list_path").agg(
            F.array(*(F.sum(F.col("weight") * F.col("centre")[i]) for i in range(k))).alias("fits")
        )
        # Cards that no first list holds are in no centre yet, so a list can lack a fit.
        none = F.array(*(F.lit(0.0) for _ in range(k)))
        judged = lists.join(fits, "list_path", "left").join(groups.select("list_path", "archetype"), "list_path", "left").select(
            "list_path", "archetype", F.coalesce("fits", none).alias("fits")
        ).withColumn("fit", F.coalesce(F.element_at("fits", F.col("archetype")), F.lit(-1.0))).withColumn("best", F.array_max("fits"))
        moves = F.col("best") > F.col("fit") + LEAST_GAIN
        judged = materialize(judged.withColumn("moves", moves), "archetypes")
        moving, total = judged.agg(F.count_if("moves"), F.count("*")).first()
        if moving <= UNSETTLED * total:
            return judged.select("list_path", "archetype", "fit"), centres
        nearest = F.when(F.col("best") > 0, F.array_position("fits", F.col("best"))).otherwise(F.pmod(F.xxhash64("list_path"), F.lit(k)) + 1)
        groups = _without_gaps(
            judged.select("list_path", F.when(F.col("moves"), nearest.cast("int")).otherwise(F.col("archetype")).alias("archetype"),
                          F.greatest("fit", "best").alias("fit")), k,
        )


def archetype_profiles(groups: DataFrame, centres: DataFrame, cards: int = 10) -> DataFrame:
    """Per archetype: its lists, its share of all lists, and its ``cards`` most typical cards, most typical first."""
    sizes = groups.groupBy("archetype").agg(F.count("*").alias("lists"))
    total = groups.count()
    weights = centres.select("name_key", F.posexplode("centre").alias("at", "weight")).where("weight > 0")
    heaviest = Window.partitionBy("at").orderBy(F.desc("weight"), "name_key")
    typical = weights.withColumn("place", F.row_number().over(heaviest)).where(F.col("place") <= cards).groupBy(
        (F.col("at") + 1).alias("archetype")
    ).agg(F.array_sort(F.collect_list(F.struct("place", "name_key")))["name_key"].alias("typical_cards"))
    return sizes.join(typical, "archetype").select("archetype", "lists", (F.col("lists") / F.lit(total)).alias("share"), "typical_cards")
