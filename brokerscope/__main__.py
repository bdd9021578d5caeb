"""Command line: run the chain of stages, or some of them, with spark-submit.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \\
        -m brokerscope run --feed /landing/feed.parquet --store hdfs:///warehouse/listings \\
        --stages ingest repair curate reports

Stages run in order, each reading what the previous one stored, so a single
stage can be rerun on its own.  ``report`` publishes one named report from
the stored query table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from brokerscope.operators.reports import REPORTS
from brokerscope.plans.curation import QUERY_TABLE
from brokerscope.plans.stages import STAGES, run_stages
from brokerscope.plans.publish import publish_report
from brokerscope.sources.storage import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brokerscope")
    sub = parser.add_subparsers(dest="command", required=True)
    pipe = sub.add_parser("run", help="run stages of the feed-to-reports chain")
    pipe.add_argument("--feed", required=True, help="feed table (Parquet) or JSON-lines files")
    pipe.add_argument("--feed-format", choices=["table", "jsonl"], default="table")
    pipe.add_argument("--store", required=True, help="folder of the published tables")
    pipe.add_argument("--format", default="parquet", help="Spark data source of the published tables")
    pipe.add_argument("--stages", nargs="+", choices=STAGES, default=list(STAGES))
    pipe.add_argument("--city", type=int, default=1, help="city id the reports cover")
    pipe.add_argument("--keep-unknown-fields", action="store_true")
    one = sub.add_parser("report", help="publish one report from the stored query table")
    one.add_argument("name", choices=[r.name for r in REPORTS])
    one.add_argument("--store", required=True)
    one.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("brokerscope").getOrCreate()
    store = TableStore(args.store, args.format)
    if args.command == "run":
        run_stages(
            spark,
            args.feed,
            store,
            stages=args.stages,
            city_id=args.city,
            feed_format=args.feed_format,
            keep_unknown_fields=args.keep_unknown_fields,
        )
    else:
        publish_report(spark, store.read(spark, QUERY_TABLE), args.name, store)


if __name__ == "__main__":
    main()
