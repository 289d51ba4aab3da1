"""Bags of card names as list relations that join like parsed list entries.

A caller often has names rather than list files: an array column of names per
row of some table, or a handful of names typed on the command line. Both
become entries ``list_path, line_no, name, quantity`` with quantity 1 and
duplicates kept, so every list operator (matching, pricing, summaries)
accepts them unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A view name: a letter or underscore, then letters, digits or underscores,
# at most 64 characters in all.
VIEW_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]{0,63}")


def entries_from_arrays(df: DataFrame, list_col: str, names_col: str) -> DataFrame:
    """One entry per array element: the row's ``list_col`` as the list, the 1-based position as the line.

    Runs on the executors (a generator over each row), so the arrays may be
    as many and as long as the table holds. Null elements give no entry.
    """
    exploded = df.select(
        F.col(list_col).cast("string").alias("list_path"), F.posexplode(names_col).alias("_pos", "name")
    )
    return exploded.where(F.col("name").isNotNull()).select(
        "list_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "name", F.lit(1).alias("quantity")
    )


def names_view(spark: SparkSession, names: list[str], view_name: str, list_path: str = "names") -> DataFrame:
    """A small, caller-typed bag of names as entries of one list, registered as a temp view.

    The view name must be an identifier of at most 64 characters, since it
    is spliced into SQL text.
    """
    if not VIEW_NAME.fullmatch(view_name or ""):
        raise ValueError(f"not a valid view name: {view_name!r}")
    rows = [(list_path, i + 1, n, 1) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "list_path string, line_no int, name string, quantity int")
    df.createOrReplaceTempView(view_name)
    return df
