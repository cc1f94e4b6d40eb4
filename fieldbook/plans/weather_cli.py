"""Command line for the weather tables and the curation job.

``python -m fieldbook.plans.weather_cli declare --raw-folder R --curated-folder C``
creates the ``weather`` database if absent, declares the raw and curated text
tables over the folders, and prints the table list, both schemas, a preview and
the row counts (the load checks).

``python -m fieldbook.plans.weather_cli curate --output C [--export E]`` runs the
curation from the raw table into folder ``C``, points the curated table at it,
and optionally writes the date-ordered export (no minimum temperature) to ``E``.

``python -m fieldbook.plans.weather_cli deliver --files F --store S`` takes in the
reading files below folder ``F`` and brings the curated table up to date; ``S`` keeps
the deliveries.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fieldbook.plans import deliveries, weather, weather_jobs
from fieldbook.sources.catalog import describe_columns, list_tables
from fieldbook.sources.files import read_lines, write_csv_parts


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m fieldbook.plans.weather_cli")
    parser.add_argument("--database", default=weather_jobs.DEFAULT_DATABASE)
    parser.add_argument(
        "--database-location",
        help="folder of the database when it is created (default: the warehouse)",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    declare = commands.add_parser(
        "declare", help="declare the raw and curated tables and check them"
    )
    declare.add_argument("--raw-folder", required=True)
    declare.add_argument("--curated-folder", required=True)
    curate = commands.add_parser("curate", help="curate the raw table into a folder")
    curate.add_argument("--output", required=True)
    curate.add_argument("--export")
    deliver = commands.add_parser("deliver", help="take in delivered reading files")
    deliver.add_argument("--files", required=True)
    deliver.add_argument("--store", required=True)
    return parser


def declare_and_check(
    spark: SparkSession,
    database: str,
    raw_folder: str,
    curated_folder: str,
    database_location: str | None = None,
) -> None:
    """Declares both tables (if absent) and prints the checks: tables, schemas, previews, counts."""
    raw = weather_jobs.declare_raw_table(
        spark, raw_folder, database, database_location=database_location
    )
    curated = weather_jobs.declare_curated_table(
        spark, curated_folder, database, database_location=database_location
    )
    for table in list_tables(spark, database).toLocalIterator():
        print(f"{table.namespace}.{table.tableName}")
    describe_columns(
        spark, [(weather_jobs.RAW_TABLE, raw), (weather_jobs.CURATED_TABLE, curated)]
    ).show(30, truncate=False)
    weather.raw_sample(spark.table(raw)).show(truncate=False)
    weather.curated_sample(spark.table(curated), 10).show()
    print("raw rows:", spark.table(raw).count())
    print("curated rows:", spark.table(curated).count())


def curate_and_register(
    spark: SparkSession,
    database: str,
    output: str,
    export: str | None,
    database_location: str | None = None,
) -> None:
    """Runs the curation job and, if asked, writes the date-ordered export."""
    run = weather_jobs.run_curation_job(
        spark,
        f"{database}.{weather_jobs.RAW_TABLE}",
        output,
        f"{database}.{weather_jobs.CURATED_TABLE}",
        database_location,
    )
    print("raw rows:", run.raw_rows, "curated rows:", run.curated_rows)
    if export:
        write_csv_parts(weather.export_rows(run.curated), export)


def deliver_files(spark: SparkSession, database: str, files: str, store: str) -> None:
    """Runs the delivery job and prints how many readings and rejected lines there are."""
    readings = deliveries.run_delivery_job(
        spark,
        read_lines(spark, files),
        f"{database}.{weather_jobs.RAW_TABLE}",
        f"{database}.{weather_jobs.CURATED_TABLE}",
        store,
    )
    rejected = deliveries.ingested_rejects(spark, store).count()
    print("readings:", readings.count(), "rejected lines:", rejected)


def main(argv: list[str] | None = None) -> int:
    """Runs the ``declare``, ``curate`` or ``deliver`` command; returns the exit status."""
    args = _parser().parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("weather-curation").getOrCreate()
    if args.command == "declare":
        declare_and_check(
            spark, args.database, args.raw_folder, args.curated_folder, args.database_location
        )
    elif args.command == "deliver":
        deliver_files(spark, args.database, args.files, args.store)
    else:
        curate_and_register(spark, args.database, args.output, args.export, args.database_location)
    return 0


if __name__ == "__main__":
    sys.exit(main())
