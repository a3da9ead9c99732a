"""Command line: build the warehouse tables from raw tables or CSV files.

    python -m reelhouse build --tables DIR [--database NAME] [--tz ZONE]
    python -m reelhouse load --files DIR [--raw-database NAME] [--database NAME] [--tz ZONE]

``build`` reads movies.parquet, ratings.parquet and tags.parquet (all-text raw
tables) in DIR. ``load`` first adds the delivered CSV files in DIR to the raw
tables of the catalog, each file once however often it runs, and builds from all
that these hold; files or their folders are named after movies, ratings or tags.
The five warehouse tables are written to NAME in the session catalog, replacing a
previous run's tables; the row count of each is printed. Cluster settings (master, executors, warehouse and checkpoint
folders) come from spark-submit or spark-defaults as usual; the adaptive
execution and partition-size defaults of ``reelhouse.session`` fill in what
those leave unset.
"""

from __future__ import annotations

import argparse

from reelhouse.plans.deliveries import load_warehouse
from reelhouse.plans.warehouse import DEFAULT_DATABASE, build_warehouse
from reelhouse.session import build_session
from reelhouse.sources.raw import read_raw


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build the five warehouse tables")
    build.add_argument("--tables", required=True, help="folder of the raw Parquet tables")
    load = sub.add_parser("load", help="land CSV files, then build the five warehouse tables")
    load.add_argument("--files", required=True, help="folder of the delivered CSV files")
    load.add_argument("--raw-database", default="movie_raw", help="database of the raw tables")
    for command in (build, load):
        command.add_argument("--database", default=DEFAULT_DATABASE)
        command.add_argument("--tz", default="UTC", help="time zone of the calendar columns")
    args = parser.parse_args(argv)

    spark = build_session(f"reelhouse-{args.command}")
    if args.command == "load":
        result = load_warehouse(spark, args.files, args.raw_database, database=args.database, tz=args.tz).filter("layer = 'warehouse'")
    else:
        raw = [read_raw(spark, args.tables, name) for name in ("movies", "ratings", "tags")]
        result = build_warehouse(spark, *raw, database=args.database, tz=args.tz)
    for row in result.collect():
        print(f"{row['table_name']}\t{row['row_count']}")


if __name__ == "__main__":
    main()
