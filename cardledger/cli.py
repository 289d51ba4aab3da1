"""Command line: setup and update loads, exports, reports and named queries.

    python -m cardledger.cli setup  --tables T --catalog-feed F.jsonl.gz --price-feed P.jsonl.gz --as-of 2026-12-10
    python -m cardledger.cli update --tables T --catalog-feed F.jsonl.gz --price-feed P.jsonl.gz --as-of 2026-12-10
    python -m cardledger.cli fresh-setup --tables T --documents DIR --as-of 2026-12-10
    python -m cardledger.cli export-top --tables T --out O [--limit 100] [--sets A,B] [--formats modern]
    python -m cardledger.cli export-lists --tables T --lists DIR --out O [--sets ...] [--formats ...]
    python -m cardledger.cli audit --files DIR --manifest M.parquet
    python -m cardledger.cli query NAME --data DIR [--show 20]

``--tables`` is a table store folder (created by setup). ``--data`` is a
folder of landed Parquet tables (``card_store.parquet``, ``deck_lines.parquet``
and so on).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from cardledger.plans import jobs
from cardledger.plans.published import fresh_setup_load
from cardledger.plans.registry import QUERIES
from cardledger.session import build_session
from cardledger.sources import list_files
from cardledger.sources.checksums import file_digests
from cardledger.sources.documents import read_documents
from cardledger.sources.feeds import read_catalog_feed, read_price_feed
from cardledger.sources.store import TableStore


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cardledger", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("setup", "update"):
        c = sub.add_parser(name)
        c.add_argument("--tables", required=True)
        c.add_argument("--catalog-feed", required=True, nargs="+")
        c.add_argument("--price-feed", required=True, nargs="+")
        c.add_argument("--as-of", default=dt.date.today().isoformat())
        c.add_argument("--whole-documents", action="store_true",
                       help="feeds are single JSON documents rather than JSON Lines")
    f = sub.add_parser("fresh-setup")
    f.add_argument("--tables", required=True)
    f.add_argument("--documents", required=True,
                   help="folder that holds published/catalog and published/prices")
    f.add_argument("--as-of", default=dt.date.today().isoformat())
    t = sub.add_parser("export-top")
    t.add_argument("--tables", required=True)
    t.add_argument("--out", required=True)
    t.add_argument("--limit", type=int, default=100)
    t.add_argument("--sets")
    t.add_argument("--formats")
    e = sub.add_parser("export-lists")
    e.add_argument("--tables", required=True)
    e.add_argument("--lists", required=True, help="folder of list files")
    e.add_argument("--out", required=True)
    e.add_argument("--sets")
    e.add_argument("--formats")
    a = sub.add_parser("audit")
    a.add_argument("--files", required=True, help="folder of files of any size")
    a.add_argument("--manifest", required=True, help="Parquet table of path (within the folder) and checksum_text")
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(QUERIES))
    q.add_argument("--data", required=True)
    q.add_argument("--show", type=int, default=20)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.command in ("setup", "update"):
        store = TableStore(spark, args.tables)
        sets = read_catalog_feed(spark, args.catalog_feed, args.whole_documents)
        feed = read_price_feed(spark, args.price_feed, args.whole_documents)
        load = jobs.setup_load if args.command == "setup" else jobs.update_load
        load(spark, store, sets, feed, args.as_of).show(truncate=False)
        store.read("verification_report").show(truncate=False)
    elif args.command == "fresh-setup":
        store = TableStore(spark, args.tables)
        fresh_setup_load(store, read_documents(spark, args.documents), args.as_of).show(truncate=False)
        store.read("skipped_documents").show(truncate=False)
    elif args.command == "export-top":
        store = TableStore(spark, args.tables)
        rows = jobs.top_export_rows(store.read("cards"), store.read("prices"), args.limit, args.sets, args.formats)
        print(jobs.write_top_export(rows, args.out, args.limit, args.sets, args.formats))
        jobs.preview_top_export(rows).orderBy("row_pos").show(args.limit, truncate=False)
    elif args.command == "export-lists":
        store = TableStore(spark, args.tables)
        files = list_files.read_list_files(spark, args.lists)
        lines, out = list_files.scan_list_files(files), args.out.rstrip("/")
        jobs.write_list_exports(lines, store.read("cards"), store.read("prices"), out, args.sets, args.formats)
        for summary in ("previews", "value_stats", "coverage"):
            spark.read.parquet(f"{out}/{summary}").show(truncate=False)
    elif args.command == "audit":
        manifest = spark.read.parquet(args.manifest)
        list_files.compare_digests(file_digests(spark, args.files), manifest).where("status != 'current'").show(100, truncate=False)
    elif args.command == "query":
        QUERIES[args.name](spark, args.data).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
