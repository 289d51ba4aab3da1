"""Readers of the nested JSON catalog and price feeds.

A feed is one JSON document ``{"data": {key: value, ...}}`` or JSON Lines where
every line is such a document holding some of the members. Both forms are read
with the same explicit schema (gzip is transparent), and both in bounded memory:
a whole document is cut into its members as it is read. A value that doesn't
fit its field is null and the rest of the record is kept; text that isn't JSON
fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import schemas
from cardledger.sources.documents import document_members

PRICE_RECORD = T.StructType([T.StructField("paper", schemas.PAPER_SCHEMA)])


def _read(spark: SparkSession, paths, schema: T.StructType, whole_documents: bool,
          pattern: str | None, skip_corrupt_files: bool = False) -> DataFrame:
    """``feed_file, key, value``: the members of all feed files; invalid JSON fails the read.

    ``skip_corrupt_files`` skips files that cannot be read at all (such as a
    truncated gzip archive) instead of failing, as a folder scan of many
    downloaded feeds wants.
    """
    reader = spark.read.format("binaryFile" if whole_documents else "text")
    if skip_corrupt_files:
        reader = reader.option("ignoreCorruptFiles", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load([paths] if isinstance(paths, str) else list(paths))
    if whole_documents:
        members = document_members(files)
        broken = F.col("member_no").isNull()
        if not skip_corrupt_files:
            failed = F.raise_error(F.concat(F.lit("broken archive: "), "path"))
            members = members.withColumn("member_key", F.when(broken, failed).otherwise(F.col("member_key")))
        return members.where(F.col("member_key").isNotNull()).select(
            F.col("path").alias("feed_file"), F.col("member_key").alias("key"), F.from_json("member", schema).alias("value")
        )
    path = F.col("_metadata.file_path")
    valid = F.json_object_keys("value").isNotNull()
    line = F.when(valid, F.col("value")).otherwise(F.raise_error(F.concat(F.lit("not a JSON object: a line of "), "feed_file")))
    document = T.StructType([T.StructField("data", T.MapType(T.StringType(), schema))])
    lines = files.select("value", path.alias("feed_file")).where("trim(value) != ''")
    return lines.select("feed_file", F.explode(F.from_json(line, document)["data"]).alias("key", "value"))


def read_catalog_feed(spark: SparkSession, paths, whole_documents: bool = False,
                      pattern: str | None = None, skip_corrupt_files: bool = False) -> DataFrame:
    """Catalog feed files as ``feed_file, set_key, code, name, release_date, type, cards``."""
    sets = _read(spark, paths, schemas.FEED_SET_SCHEMA, whole_documents, pattern, skip_corrupt_files)
    return sets.select(
        "feed_file",
        F.col("key").alias("set_key"),
        F.col("value.code").alias("code"),
        F.col("value.name").alias("name"),
        F.col("value.releaseDate").alias("release_date"),
        F.col("value.type").alias("type"),
        F.col("value.cards").alias("cards"),
    )


def read_price_feed(spark: SparkSession, paths, whole_documents: bool = False,
                    pattern: str | None = None, skip_corrupt_files: bool = False) -> DataFrame:
    """Price feed files as ``feed_file, uuid, paper``."""
    records = _read(spark, paths, PRICE_RECORD, whole_documents, pattern, skip_corrupt_files)
    return records.select("feed_file", F.col("key").alias("uuid"), F.col("value.paper").alias("paper"))


def catalog_lines(sets: DataFrame) -> DataFrame:
    """Render catalog set rows as feed JSON Lines (one set per line)."""
    s = F.struct(
        F.col("code").alias("code"),
        F.col("name").alias("name"),
        F.col("release_date").alias("releaseDate"),
        F.col("type").alias("type"),
        F.col("cards").alias("cards"),
    )
    return sets.select("feed_file", F.to_json(F.struct(F.create_map(F.col("set_key"), s).alias("data"))).alias("value"))


def price_lines(feed: DataFrame) -> DataFrame:
    """Render price rows as feed JSON Lines (one printing per line)."""
    v = F.struct(F.col("paper").alias("paper"))
    return feed.select("feed_file", F.to_json(F.struct(F.create_map(F.col("uuid"), v).alias("data"))).alias("value"))
