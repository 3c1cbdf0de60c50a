"""Command line for the daily jobs.

    python -m shopflat extract --tables DIR --out DIR [--day YYYY MM DD] [--gzip] [--files N]
    python -m shopflat extract --log AVRO_DIR --feed TEXT_DIR --out DIR [--split-bytes N]
    python -m shopflat flatten --tables DIR --day YYYY MM DD --table NAME --location DIR
    python -m shopflat restart --tables DIR --out DIR
    python -m shopflat load --tables DIR --url JDBC_URL --request-table T --response-table T
    python -m shopflat replace --tables DIR --out DIR --url JDBC_URL --request-table T --response-table T

Run it with ``spark-submit`` (or plain ``python`` for a local session); the
session's ``spark.checkpoint.dir`` should name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from shopflat.schema import DEFAULT_CHANNELS, DEFAULT_DATE_RANGE_DAYS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m shopflat")
    jobs = parser.add_subparsers(dest="job", required=True)

    extract = jobs.add_parser("extract", help="validated searches to delimited carrier rows")
    source = extract.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding the input tables")
    source.add_argument("--log", help="folder of Avro search logs (needs --feed)")
    extract.add_argument("--feed", help="folder of indicator text files, with --log")
    extract.add_argument("--split-bytes", type=int, default=1 << 30,
                         help="largest input split, with --log (default: 1 GiB)")
    extract.add_argument("--out", required=True, help="new output folder")
    extract.add_argument("--day", nargs=3, metavar=("YYYY", "MM", "DD"),
                         help="partition day to read (default: every day)")
    extract.add_argument("--channels", nargs="*", default=list(DEFAULT_CHANNELS))
    extract.add_argument("--date-range", type=int, default=DEFAULT_DATE_RANGE_DAYS)
    extract.add_argument("--sep", default="|")
    extract.add_argument("--robotic-sep", default=",")
    extract.add_argument("--files", type=int, help="number of output files")
    extract.add_argument("--gzip", action="store_true", help="compress the output")

    flatten = jobs.add_parser("flatten", help="one day's itineraries into a delimited table")
    flatten.add_argument("--tables", required=True)
    flatten.add_argument("--day", nargs=3, required=True, metavar=("YYYY", "MM", "DD"))
    flatten.add_argument("--table", required=True, help="target table name")
    flatten.add_argument("--location", required=True, help="target table folder")

    restart = jobs.add_parser("restart", help="re-run extract days that stopped or failed")
    restart.add_argument("--tables", required=True)
    restart.add_argument("--out", required=True)

    load = jobs.add_parser("load", help="append an extract run to the database tables")
    load.add_argument("--tables", required=True)
    load.add_argument("--url", required=True, help="JDBC URL of the database")
    load.add_argument("--request-table", required=True)
    load.add_argument("--response-table", required=True)
    load.add_argument("--batch-size", type=int, default=10_000)
    load.add_argument("--response-batch-size", type=int,
                      help="for the response table (default: --batch-size)")
    load.add_argument("--driver", help="JDBC driver class, when the URL does not imply one")
    load.add_argument("--day", nargs=3, metavar=("YYYY", "MM", "DD"))

    replace = jobs.add_parser("replace", help="load an extract run into the database tables, "
                                              "replacing the rows of its searches")
    replace.add_argument("--tables", required=True)
    replace.add_argument("--out", required=True, help="new folder for the table versions")
    replace.add_argument("--url", required=True, help="JDBC URL of the database")
    replace.add_argument("--request-table", required=True)
    replace.add_argument("--response-table", required=True)
    replace.add_argument("--batch-size", type=int, default=10_000)
    replace.add_argument("--response-batch-size", type=int,
                         help="for the response table (default: --batch-size)")
    replace.add_argument("--driver", help="JDBC driver class, when the URL does not imply one")
    replace.add_argument("--day", nargs=3, metavar=("YYYY", "MM", "DD"))
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "extract" and bool(args.log) != bool(args.feed):
        parser.error("--log and --feed belong together")
    from shopflat.session import build_session

    spark = build_session("shopflat-" + args.job)
    if args.job == "extract":
        from shopflat.plans.extract import run_extract_job, run_extract_job_on_files
        days = [tuple(args.day)] if args.day else None
        options = {"days": days, "channels": args.channels, "date_range_days": args.date_range,
                   "sep": args.sep, "robotic_sep": args.robotic_sep, "num_files": args.files,
                   "compress": args.gzip}
        if args.log:
            rows = run_extract_job_on_files(spark, args.log, args.feed, args.out,
                                            max_split_bytes=args.split_bytes, **options)
        else:
            rows = run_extract_job(spark, args.tables, args.out, **options)
        print(f"extract: {rows.count()} rows written under {args.out}")
        return 0
    if args.job == "flatten":
        from shopflat.plans.flatten import run_flatten_job
        status = run_flatten_job(spark, args.tables, *args.day, args.table, args.location)
        print(status)
        if status != "OK":
            print(f"For input params: {'/'.join(args.day)}")
        return 0 if status == "OK" else 1
    if args.job == "load":
        from shopflat.jobs import run_table_load_job
        props = {"driver": args.driver} if args.driver else None
        days = [tuple(args.day)] if args.day else None
        loaded = run_table_load_job(spark, args.tables, args.url, args.request_table,
                                    args.response_table, args.batch_size, props, days,
                                    args.response_batch_size)
        print(f"load: {loaded} rows appended to each table")
        return 0
    if args.job == "replace":
        from shopflat.jobs import run_database_load_job
        report = run_database_load_job(
            spark, args.tables, args.out, args.batch_size,
            args.response_batch_size or args.batch_size, args.url, args.request_table,
            args.response_table, {"driver": args.driver} if args.driver else None,
            [tuple(args.day)] if args.day else None)
        for row in report.collect():
            print(f"{row.table_name}: {row.rows_before} rows before, {row.rows_replaced} replaced, "
                  f"{row.rows_loaded} loaded, {row.rows_after} after")
        return 0
    from shopflat.jobs import run_extract_restart_job
    rows = run_extract_restart_job(spark, args.tables, args.out)
    print(f"restart: {rows.count()} rows written under {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
