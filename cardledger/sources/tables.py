"""Readers for the landed tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
the landed catalog and price feeds (``catalog_sets``, ``price_feed``), the list
corpus (``deck_lines``, ``deck_files``, ``file_checksums``) and the stored
tables of the previous load (``card_store``, ``price_store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger import schemas

_SCHEMAS = {
    "catalog_sets": schemas.CATALOG_SETS_SCHEMA,
    "price_feed": schemas.PRICE_FEED_SCHEMA,
    "card_store": schemas.CARD_SCHEMA,
    "price_store": schemas.PRICE_SCHEMA,
    "deck_lines": schemas.LIST_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; known tables are read with their explicit schema."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def card_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_store")


def price_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_store")


def catalog_sets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_sets")


def price_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_feed")


def deck_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deck_lines")


def deck_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deck_files")


def file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_checksums")


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "list_uploads")
