"""Command line for the batch jobs, for use with ``spark-submit``.

    spark-submit --py-files gazetteer.zip gazetteer/cli.py reports TABLES OUTPUT [--resume]
    spark-submit --py-files gazetteer.zip gazetteer/cli.py text-reports CITIES COUNTRIES LANGUAGES OUTPUT [--no-escapes]
    spark-submit --py-files gazetteer.zip gazetteer/cli.py load TABLES TABLE_ROOT
    spark-submit --py-files gazetteer.zip gazetteer/cli.py stream LANDING STATE CHECKPOINT

The master, memory and ``spark.checkpoint.dir`` come from the submission.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gazetteer")
    sub = parser.add_subparsers(dest="command", required=True)
    reports = sub.add_parser("reports", help="write the four report folders")
    reports.add_argument("tables")
    reports.add_argument("output")
    reports.add_argument("--resume", action="store_true",
                         help="finish a stopped run, keeping completed folders")
    texts = sub.add_parser("text-reports", help="write the report folders from three folders of text files")
    for name in ("cities", "countries", "languages", "output"):
        texts.add_argument(name)
    texts.add_argument("--no-escapes", action="store_true",
                       help="read the language report's files as plain text between commas")
    load = sub.add_parser("load", help="upsert the city lines into the stored city table")
    load.add_argument("tables")
    load.add_argument("table_root")
    stream = sub.add_parser("stream", help="apply every landed delivery, then stop")
    stream.add_argument("landing")
    stream.add_argument("state")
    stream.add_argument("checkpoint")
    args = parser.parse_args(argv)

    from gazetteer import jobs
    from gazetteer.streaming import city_stream

    spark = SparkSession.builder.appName(f"gazetteer-{args.command}").getOrCreate()
    if args.command == "reports":
        rows = jobs.run_reports(spark, args.tables, args.output, resume=args.resume)
        print(f"wrote {rows.count()} report lines under {args.output}")
    elif args.command == "text-reports":
        rows = jobs.run_reports_from_files(spark, args.cities, args.countries, args.languages, args.output,
                                           escapes=not args.no_escapes)
        print(f"wrote {rows.count()} report lines under {args.output}")
    elif args.command == "load":
        print(f"current cities: {jobs.load_cities(spark, args.tables, args.table_root).count()}")
    else:
        city_stream.run_until_caught_up(spark, args.landing, args.state, args.checkpoint)
    return 0


if __name__ == "__main__":
    sys.exit(main())
