"""Digests of files read in pieces, and streams that stop and go on. All files here are made up for the test."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F
from cardledger.sources.store import TableStore
from cardledger.sources.tables import card_store, catalog_sets, price_feed, price_store
from cardledger.streaming import feeds

FILES = {
    "empty.txt": b"", "line.txt": b"one", "ended.txt": b"one\n", "crlf.dek": b"a\r\nb\r\n\r\n", "feed.txt": b"\n", "feeds.txt": b"\n\n",
    "bom.txt": b"\xef\xbb\xbfone\ntwo\n", "bom_only.txt": b"\xef\xbb\xbf", "bytes.bin": bytes(range(256)) * 40, "packed.gz": gzip.compress(b"x" * 99),
    "a b+c%20/long.txt": b"".join(b"%d line\n" % i for i in range(40_000)),
}


@pytest.mark.parametrize("kind", ["cards", "prices"])
def test_a_stopped_stream_goes_on_with_one_version_per_feed_file(spark, sf0001, tmp_path, kind):
    landed, store = tmp_path / "landed", TableStore(spark, str(tmp_path / "tables"))
    name, table = ("catalog_sets", catalog_sets(spark, sf0001)) if kind == "cards" else ("price_feed", price_feed(spark, sf0001))
    files = sorted(r.feed_file for r in table.select("feed_file").distinct().collect())
    known = card_store(spark, sf0001).select("uuid")

    def run():
        if kind == "cards":
            return feeds.catalog_stream(spark, str(landed), store, str(tmp_path / "checkpoint"))
        return feeds.price_stream(spark, str(landed), store, known, str(tmp_path / "checkpoint"))

    def start():
        if kind == "cards":
            feeds.start_card_table(store, card_store(spark, sf0001))
        else:
            feeds.start_price_table(store, price_store(spark, sf0001))

    def land(part, rows):
        rows.coalesce(1).write.parquet(str(landed / f"{name}.parquet{part}"))

    start()
    land("-1", table.where(F.col("feed_file") == files[0]))
    run()
    assert len(store.versions(kind)) == 2
    start()  # a restart keeps what is there
    land("-2", table.where(F.col("feed_file") == files[1]))
    stopped = sorted(map(str, run().collect()))
    assert len(store.versions(kind)) == 3

    landed, store = tmp_path / "again", TableStore(spark, str(tmp_path / "other"))
    start()
    land("", table)
    (tmp_path / "checkpoint").rename(tmp_path / "old-checkpoint")
    assert sorted(map(str, run().collect())) == stopped
    assert len(store.versions(kind)) == 1 + len(files)
