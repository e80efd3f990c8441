"""CLI for running loads and predefined queries. See ``python -m basketlake --help``; supports ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from basketlake.plans.lake import Lake
from basketlake.plans.load import Mode, run_load
from basketlake.queries.catalogue import QUERIES
from basketlake.session import build_session
from basketlake.settings import Thresholds
from basketlake.sources.database import Database, DatabaseCursors, DatabaseSource
from basketlake.sources.holidays import read_holiday_files
from basketlake.sources.tables import Tables

# The URL may contain a password, so read it from the environment instead of the command line.
JDBC_URL_ENV_VAR = "BASKETLAKE_JDBC_URL"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketlake")
    parser.add_argument(
        "--master", help="such as 'local[*]'; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the ready-made queries")

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--tables", required=True, help="folder of <table>.parquet")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, some rows are shown",
    )

    load = subparsers.add_parser("load", help="bring a lake up to date")
    load.add_argument(
        "--lake", required=True, help="root of the lake, as any Hadoop URI"
    )
    source = load.add_mutually_exclusive_group()
    source.add_argument("--tables", help="extract from a folder of <table>.parquet")
    source.add_argument(
        "--database-schema",
        help=f"extract from this schema of the database in ${JDBC_URL_ENV_VAR}",
    )
    load.add_argument(
        "--holidays",
        help="folder of holidays_<country>_<year>.json; needed with a database",
    )
    load.add_argument(
        "--control-table",
        help="keep the cursor in this database table and not in the lake",
    )
    load.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="per table of the database",
    )
    load.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.INCREMENTAL.value
    )
    load.add_argument("--cursor", default="lake_main")
    load.add_argument(
        "--overlap-minutes",
        type=int,
        default=0,
        help="start this far before the cursor",
    )
    load.add_argument("--holiday-country", default="PE")
    load.add_argument(
        "--require-holidays",
        action="store_true",
        help="fail if a sales year has no sound holiday file",
    )
    load.add_argument(
        "--with-deliveries",
        action="store_true",
        help="also publish the sales delivered as files",
    )
    load.add_argument(
        "--landed-before",
        type=datetime.fromisoformat,
        help="rebuild as of this UTC time",
    )
    for field in fields(Thresholds):
        load.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=type(field.default),
            default=field.default,
        )

    expired = subparsers.add_parser(
        "expired", help="print the snapshot folders that no kept commit names"
    )
    expired.add_argument("--lake", required=True)
    expired.add_argument("--keep-commits", type=int, default=7)
    return parser


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    source = cursors = None
    if args.tables:
        source = Tables(spark, args.tables).source()
    if args.database_schema:
        database = Database(
            spark, os.environ[JDBC_URL_ENV_VAR], connections=args.connections
        )
        source = DatabaseSource(
            database, read_holiday_files(spark, args.holidays), args.database_schema
        )
        cursors = (
            DatabaseCursors(database, args.control_table)
            if args.control_table
            else None
        )
    thresholds = Thresholds(
        **{field.name: getattr(args, field.name) for field in fields(Thresholds)}
    )
    lake = Lake(spark, args.lake, cursors=cursors)
    overlap = timedelta(minutes=args.overlap_minutes)
    forwarded_args = (
        "holiday_country",
        "with_deliveries",
        "require_holidays",
        "landed_before",
    )
    load_kwargs = {name: getattr(args, name) for name in forwarded_args}
    run_record = run_load(
        lake, source, args.cursor, args.mode, thresholds, overlap=overlap, **load_kwargs
    )
    print(json.dumps(asdict(run_record), default=str))


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    if args.command == "load":
        if not (args.tables or args.database_schema or args.mode == Mode.REBUILD):
            parser.error("only a rebuild can do without --tables or --database-schema")
        if args.database_schema and not (
            args.holidays and JDBC_URL_ENV_VAR in os.environ
        ):
            parser.error(f"--database-schema needs --holidays and ${JDBC_URL_ENV_VAR}")
        if not args.database_schema and (args.holidays or args.control_table):
            parser.error("--holidays and --control-table go with --database-schema")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("basketlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.command == "load":
        _load(spark, args)
    elif args.command == "expired":
        for snapshot_dir in (
            Lake(spark, args.lake).snapshots().expired(args.keep_commits)
        ):
            print(snapshot_dir)
    elif args.output:
        QUERIES[args.name](spark, args.tables).write.parquet(args.output)
    else:
        QUERIES[args.name](spark, args.tables).show(truncate=False)


if __name__ == "__main__":
    main()
