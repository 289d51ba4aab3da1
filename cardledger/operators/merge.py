"""Keyed merges: keep, per key, the row with the greatest version.

An upsert of new rows over a stored table, a "last row per key wins" within a
feed, and a stream applying feed files in order are all the same operation:
stack the candidates, give each a version (stored rows lowest), and keep the
highest version per key. Done as one ``max_by`` aggregation it costs a single
shuffle, combines map-side (a hot key never reaches one task whole), and is
order-independent and idempotent: applying the same rows again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def align(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with the columns and types of ``like``; missing columns are null."""
    have = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in like.schema.fields
    ]
    return df.select(*cols)


def latest_by_key(candidates: DataFrame, key: str, version: Column | list[str],
                  columns: list[str]) -> DataFrame:
    """One row per ``key``: the ``columns`` of the row with the greatest ``version``.

    ``version`` is a column (or list of column names) whose ordering decides
    the winner; ties must not occur between different rows.
    """
    if isinstance(version, list):
        version = F.struct(*[F.col(c) for c in version])
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    won = candidates.groupBy(key).agg(F.max_by(payload, version).alias("_row"))
    return won.select(key, *[F.col(f"_row.{c}").alias(c) for c in columns if c != key]).select(*columns)


def upsert(stored: DataFrame, incoming: DataFrame, key: str, version: list[str] | None = None) -> DataFrame:
    """Stored rows whose key has no incoming row, plus the winning incoming row per key.

    Incoming rows replace whole stored rows (their nulls overwrite); columns
    the incoming rows lack are null. Among several incoming rows of one key
    the greatest ``version`` wins.
    """
    columns = stored.columns
    version = version or []
    have = set(incoming.columns)
    old = stored.select(
        *columns,
        F.lit(0).alias("_prio"),
        *[F.lit(None).cast(incoming.schema[v].dataType).alias(v) for v in version],
    )
    new = incoming.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in stored.schema.fields
        ],
        F.lit(1).alias("_prio"),
        *[F.col(v) for v in version],
    )
    return latest_by_key(old.unionByName(new), key, ["_prio", *version], columns)
