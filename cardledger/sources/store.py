"""Versioned Parquet tables published through a small commit log.

Parquet files cannot be updated in place, and a job must never overwrite a
table it is reading. So every write goes to a new folder, and a table only
becomes current when a row naming that folder is appended to the commit log.
One commit can publish several tables at once, so readers either see all of
a load's tables or none of them; a failed job leaves the previous versions
current and readable. The store assumes a single writer.
"""

from __future__ import annotations

import datetime as _dt
import uuid as _uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("commit_no", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


class TableStore:
    """Tables under ``root``; each published version is a separate folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log_rows(self) -> list:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path).collect()
        except AnalysisException:
            return []

    def versions(self, table: str) -> list[tuple[int, str]]:
        """(commit number, folder) of every published version, oldest first."""
        rows = [(r.commit_no, r.path) for r in self._log_rows() if r.table_name == table]
        return sorted(rows)

    def path(self, table: str) -> str | None:
        """Folder of the current version, or None when never published."""
        found = self.versions(table)
        return found[-1][1] if found else None

    def exists(self, table: str) -> bool:
        return self.path(table) is not None

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version; an empty typed frame when absent and a schema is given."""
        where = self.path(table)
        if where is None:
            if schema is None:
                raise FileNotFoundError(f"table {table!r} has no published version in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(where)

    def stage(self, df: DataFrame, table: str) -> str:
        """Write ``df`` to a new folder that is not yet published; return it."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        where = f"{self.root}/{table}/v{stamp}-{_uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(where)
        return where

    def publish(self, folders: dict[str, str]) -> int:
        """Make the given folders current in one commit; return its number."""
        rows = self._log_rows()
        commit_no = (max(r.commit_no for r in rows) + 1) if rows else 1
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        log = self.spark.createDataFrame(
            [(commit_no, t, p, now) for t, p in sorted(folders.items())], _LOG_SCHEMA
        )
        log.coalesce(1).write.mode("append").parquet(self._log_path)
        return commit_no

    def write(self, df: DataFrame, table: str) -> str:
        """Stage and publish one table; return its new folder."""
        where = self.stage(df, table)
        self.publish({table: where})
        return where

    def register(self, table: str, folder: str) -> int:
        """Publish an existing Parquet folder or file as the current version."""
        return self.publish({table: folder})
