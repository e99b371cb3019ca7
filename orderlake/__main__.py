"""Command line: ``python -m orderlake <command> ...``.

Commands:
  refresh   land raw orders, clean them and rebuild the ten marts
  clean     write the cleaned table, the rejected rows and the funnel
  marts     rebuild the ten marts from an existing cleaned table
  feed      land the JSON order feed: valid rows to the raw layer, the rest to the quarantine
  updates   merge later status changes into the cleaned table
  generate  write generated dirty raw orders for load tests
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from orderlake.operators import synth
from orderlake.plans import jobs
from orderlake.sources.layers import RAW, Layout, read_layer
from orderlake.sources.tables import read_order_feed, read_raw_orders, read_status_updates, read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)

    def layer_options(p: argparse.ArgumentParser) -> None:
        p.add_argument("--database-prefix", required=True, help="the layers are the catalog tables <prefix><layer>.<table>")
        p.add_argument("--format", default="parquet")

    for name, table in (("refresh", "raw_orders"), ("clean", "raw_orders"), ("feed", "order_feed"), ("updates", "status_updates")):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help=f"folder holding {table}.parquet")
        layer_options(p)
    layer_options(sub.add_parser("marts"))
    sub.choices["refresh"].add_argument(
        "--with-feed", action="store_true", help="also land order_feed.parquet and clean its valid messages"
    )
    p = sub.add_parser("generate")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder holding orders.parquet (one order per row)")
    source.add_argument("--rows", type=int, help="number of orders to generate without an input table")
    p.add_argument("--output", required=True)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--as-of", default=dt.date.today().isoformat())
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlake-{args.command}").getOrCreate()
    if args.command == "generate":
        as_of = dt.date.fromisoformat(args.as_of)
        if args.rows is not None:
            dirty = synth.build_raw(spark, args.rows, args.seed, as_of)
        else:
            dirty = synth.generate_dirty_orders(read_table(spark, args.input, "orders"), args.seed, as_of)
        # A new folder: an existing output is refused rather than replaced.
        dirty.write.parquet(args.output)
        return
    layout = Layout(args.database_prefix, args.format)
    if args.command == "refresh":
        feed = read_order_feed(spark, args.input) if args.with_feed else None
        counts = jobs.refresh_all_layers(spark, read_raw_orders(spark, args.input), layout, feed=feed)
        print(json.dumps({r["table_name"]: r["row_count"] for r in counts.collect()}))
    elif args.command == "clean":
        jobs.land_raw_orders(spark, read_raw_orders(spark, args.input), layout)
        report = jobs.run_cleansing(spark, read_layer(spark, layout, RAW, jobs.RAW_TABLE), layout)
        print(json.dumps(report.__dict__))
    elif args.command == "marts":
        print(json.dumps(jobs.build_mart_tables(spark, layout)))
    elif args.command == "feed":
        print(json.dumps(jobs.ingest_order_feed(spark, read_order_feed(spark, args.input), layout).__dict__))
    elif args.command == "updates":
        report = jobs.merge_status_updates(spark, read_status_updates(spark, args.input), layout)
        print(json.dumps(report.__dict__))


if __name__ == "__main__":
    main()
