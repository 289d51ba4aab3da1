"""Skew-safe building blocks: salted joins on hot keys and ordered positions.

Two shapes recur in this library and break naively at scale:

* A many-to-many join whose key is hot on the large side (a handful of card
  names fill a fifth of all list lines). ``salted_join`` finds the hot keys
  with a map-side-combined count, spreads each hot key's rows over several
  salt buckets and copies the other side's rows of that key into every
  bucket, so no single task receives a whole hot key.
* 1-based positions inside a group (a list) in a sort order, where one group
  may hold a tenth of all rows. ``ordered_positions`` range-partitions on the
  group *and* the sort key, so a big group is cut into bounded chunks, then
  numbers rows per chunk and adds the counts of the group's earlier chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import scratch_path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor recomputes from the written files, not
    from the sources) and fixes any non-deterministic column, such as a
    partition id, to the value it had when written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

# Target number of output rows per salt bucket. A key whose estimated join
# output (its rows on the large side, weighted, times its rows on the other
# side) exceeds this is split into ceil(output / target) buckets. At most
# output / target keys can qualify. The hot-key table is not forced into a
# broadcast: adaptive execution measures it once computed and broadcasts it
# only under its broadcast threshold, else it sort-merge joins it and splits
# skewed partitions.
HOT_KEY_ROWS = 250_000


def hot_keys(big: DataFrame, small: DataFrame, key: str | list[str], target_rows: int,
             weight: str | None = None, how: str = "inner") -> DataFrame:
    """Keys whose estimated join output exceeds ``target_rows``, with a bucket count.

    Both sides are counted per key with map-side combining; the estimate is
    (sum of ``weight`` on ``big``, or its row count) times the rows of
    ``small``, or times one where a left join keeps rows that ``small`` lacks.
    Buckets never exceed the key's rows on ``big``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    b = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nb"), F.sum(w).alias("_wb"))
    s = small.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ns"))
    work = F.col("_wb") * F.coalesce(F.col("_ns"), F.lit(1))
    return (
        b.join(s, keys, how)
        .where(work >= target_rows)
        .select(
            *keys,
            F.least(F.ceil(work / F.lit(target_rows)), F.col("_nb")).cast("int").alias("_buckets"),
        )
    )


def salted_join(big: DataFrame, small: DataFrame, key: str | list[str], row_id: list[str],
                how: str = "inner", hot_key_rows: int | None = HOT_KEY_ROWS,
                weight: str | None = None) -> DataFrame:
    """Equi-join ``big`` and ``small`` on ``key`` with hot keys salted.

    ``row_id`` names columns of ``big`` that spread its rows over buckets;
    ``weight`` optionally names a column of ``big`` that multiplies each
    row's output downstream (such as a quantity expanded after the join).
    ``how`` is 'inner' or 'left' (rows of ``big`` are kept). With
    ``hot_key_rows`` None the join is a plain equi-join left to AQE.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if hot_key_rows is None:
        return big.join(small, keys, how)
    hot = hot_keys(big, small, keys, hot_key_rows, weight, how)
    salted_big = big.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(
            F.col("_buckets").isNotNull(),
            F.pmod(F.xxhash64(*row_id), F.col("_buckets").cast("long")).cast("int"),
        ).otherwise(F.lit(0)),
    ).drop("_buckets")
    copied_small = small.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(
            F.when(
                F.col("_buckets").isNotNull(), F.sequence(F.lit(0), F.col("_buckets") - 1)
            ).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_buckets")
    return salted_big.join(copied_small, [*keys, "_salt"], how).drop("_salt")


def weighted_positions(df: DataFrame, group_cols: list[str], order_cols: list[str], weight: str,
                       out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over earlier rows of the same group.

    Rows are ordered by ``order_cols`` inside each group (the order must be
    total). The table is range-partitioned on the group and order columns,
    so a very large group is cut into bounded chunks; every row's chunk is
    written with it to the shared checkpoint folder, which fixes it for the
    two passes below. Each chunk sums
    its own rows with a window per (chunk, group); the weight of a group's
    rows in earlier chunks is added from a correction table that has at most
    one row per chunk (only a chunk's first group can start earlier), which
    is therefore broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    staged = materialize(
        df.repartitionByRange(n, *keys).withColumn("_chunk", F.spark_partition_id()), "positions"
    )
    within = Window.partitionBy("_chunk", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = staged.withColumn("_local", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    sizes = staged.groupBy("_chunk", *group_cols).agg(F.sum(weight).alias("_w"))
    earlier = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = sizes.select(
        "_chunk", *group_cols, F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_carried")
    ).where(F.col("_carried") > 0)
    joined = local.join(F.broadcast(carried), ["_chunk", *group_cols], "left")
    return joined.withColumn(
        out, (F.coalesce(F.col("_carried"), F.lit(0)) + F.col("_local")).cast("long")
    ).drop("_chunk", "_local", "_carried")


# Rows per bucket of an integer order column (2**16): a group's running sum is
# taken per bucket, and a group with B buckets adds only B rows to the
# window that carries sums across its buckets.
BUCKET_BITS = 16


def bucketed_running_sum(df: DataFrame, group_cols: list[str], order_col: str, weight: str, out: str,
                         bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over earlier rows of the same group.

    ``order_col`` is an integer column, unique within a group. Rows are cut
    into buckets of ``2**bucket_bits`` consecutive order values, so no window
    partition holds more than that many rows of a group, however large the
    group. A bucket's earlier rows are summed by a window per (group, bucket);
    the buckets' totals are carried forward by a window over one row per
    bucket. The buckets are a function of the data, so nothing is written
    out and a recomputed task gives the same answer.
    """
    bucket = F.shiftright(F.col(order_col).cast("long"), bucket_bits)
    staged = df.withColumn("_bucket", bucket)
    part = Window.partitionBy(*group_cols, "_bucket")
    ordered = part.orderBy(order_col)
    local = (
        staged.withColumn(
            "_local",
            F.coalesce(F.sum(weight).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_head", F.row_number().over(ordered) == 1)
        .withColumn("_bsum", F.sum(weight).over(part))
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        local.where("_head")
        .select(*group_cols, "_bucket", F.sum("_bsum").over(earlier).alias("_carried"))
        .where(F.col("_carried") > 0)
    )
    # A null-safe condition keeps the optimizer from adding not-null filters
    # to one branch only, so both branches share the first shuffle.
    carried = carried.select([F.col(c).alias(f"_c_{c}") for c in [*group_cols, "_bucket"]] + ["_carried"])
    cond = [local[c].eqNullSafe(carried[f"_c_{c}"]) for c in [*group_cols, "_bucket"]]
    return (
        local.join(carried, cond, "left")
        .withColumn(out, (F.coalesce(F.col("_carried"), F.lit(0)) + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_head", "_bsum", "_carried", *[f"_c_{c}" for c in [*group_cols, "_bucket"]])
    )


def ordered_positions(df: DataFrame, order_cols: list[str], group_col: str | None = None,
                      out: str = "row_pos", partitions: int | None = None) -> DataFrame:
    """Add 1-based positions in ``order_cols`` order, within ``group_col`` if given.

    ``order_cols`` (with the group) must order rows totally. Rows are
    range-partitioned and sorted on the full key, tagged with their chunk
    and index in it, and written to the shared checkpoint folder, which fixes
    those tags for both passes below and cuts the lineage. Without a group, a row's position is
    the row count of earlier chunks plus its index in its chunk. With a group,
    rows are numbered per (chunk, group) and a group's rows in earlier chunks
    are added; only the first group of a chunk can have such rows, so that
    correction table has at most one row per chunk and is broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ([group_col] if group_col else []) + list(order_cols)
    staged = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_chunk", F.spark_partition_id())
        .withColumn(
            "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
        ),
        "positions",
    )
    if group_col is None:
        sizes = staged.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"))
        before = sizes.select(
            "_chunk",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("_before"),
        )
        numbered = staged.join(F.broadcast(before), "_chunk", "inner").withColumn(
            out, F.col("_before") + F.col("_idx") + 1
        )
        return numbered.drop("_chunk", "_idx", "_before")
    local = staged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_chunk", group_col).orderBy("_idx"))
    )
    sizes = staged.groupBy("_chunk", group_col).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group_col).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = (
        sizes.select("_chunk", group_col, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
        .where(F.col("_before") > 0)
    )
    numbered = local.join(F.broadcast(carried), ["_chunk", group_col], "left").withColumn(
        out, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("long")
    )
    return numbered.drop("_chunk", "_idx", "_local", "_before")
