"""Command-line interface. Run with ``python -m cartlake`` or ``spark-submit cartlake/__main__.py``."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartlake.jobs import JOBS, STREAMS, build_stream
from cartlake.plans.lake import STEPS, DataLake
from cartlake.session import build_session
from cartlake.sinks.database import DatabaseTable
from cartlake.sinks.table import Table
from cartlake.sources.catalog import SOURCES, TABLE_BY_FILE
from cartlake.sources.csv_files import read_table_files

PASSWORD_VARIABLE = "CARTLAKE_DB_PASSWORD"


class UsageError(Exception):
    """Raised when options are individually valid but cannot be used together."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartlake", description="Marketplace order analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run one job on a folder of exports")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per export"
    )
    run.add_argument(
        "--root", help="keep the tables that the job stores under this folder"
    )
    run.add_argument(
        "--cutoff",
        help="for models and late-payment jobs: the day that divides earlier from later",
    )
    run.add_argument(
        "--as-of", help="for volume alerts: the last day that should have been loaded"
    )
    run.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )

    refresh = subparsers.add_parser(
        "refresh", help="refresh the raw, bronze, silver and gold layers"
    )
    refresh.set_defaults(command=_refresh_lake)
    refresh.add_argument("--root", required=True, help="folder that holds the layers")
    input_group = refresh.add_mutually_exclusive_group()
    input_group.add_argument(
        "--csv-folder",
        help="folder with the CSV files of all five tables, subfolders included",
    )
    input_group.add_argument(
        "--uploads", help="Parquet table with upload_id, file_name and content"
    )
    refresh.add_argument(
        "--step", action="append", choices=STEPS, help="run only this step; repeatable"
    )
    refresh.add_argument(
        "--run-id", help="name of the run; give that of a stopped run to resume it"
    )
    kv_kwargs = {"action": "append", "default": [], "type": _parse_key_value}
    refresh.add_argument(
        "--file",
        metavar="NAME=TABLE",
        help="a further file name of a source table",
        **kv_kwargs,
    )
    refresh.add_argument(
        "--db-url",
        help=f"publish gold to this JDBC URL; the password is ${PASSWORD_VARIABLE}",
    )
    refresh.add_argument(
        "--db-table",
        default="revenue_by_state",
        help="name of the gold table in the database",
    )
    refresh.add_argument(
        "--db-option",
        metavar="KEY=VALUE",
        help="a Spark JDBC option, such as user",
        **kv_kwargs,
    )

    load = subparsers.add_parser(
        "load", help="fill bronze from CSV files under any names, without landing them"
    )
    load.set_defaults(command=_load_bronze)
    load.add_argument("--root", required=True, help="folder that holds the layers")
    for source in SOURCES:
        load.add_argument(
            f"--{source.name.replace('_', '-')}",
            required=True,
            help="a CSV file or a folder of them",
        )

    stream = subparsers.add_parser(
        "stream", help="fold newly arrived export files into a stored table"
    )
    stream.set_defaults(command=_run_stream)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--data",
        required=True,
        help="folder with one <table>.parquet folder per export",
    )
    stream.add_argument(
        "--root",
        required=True,
        help="folder that holds the tables and the saved progress",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    compact = subparsers.add_parser(
        "compact", help="rewrite a table as one folder and list the folders left unused"
    )
    compact.set_defaults(command=_compact_tables)
    compact.add_argument("table", help="the table's folder")
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = {
        name: value
        for name in ("root", "cutoff", "as_of")
        if (value := getattr(options, name))
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise UsageError(
            f"{options.job} does not take --{min(unsupported).replace('_', '-')}"
        )
    result_df = job(_get_spark_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _refresh_lake(options: argparse.Namespace) -> None:
    steps = options.step or STEPS
    if "ingest_datalake" in steps and not (options.csv_folder or options.uploads):
        raise UsageError("ingest_datalake needs --csv-folder or --uploads")
    if unknown_tables := {table for _, table in options.file} - set(
        TABLE_BY_FILE.values()
    ):
        raise UsageError(
            f"{min(unknown_tables)} is not one of {', '.join(TABLE_BY_FILE.values())}"
        )

    spark = _get_spark_session()
    uploads = (
        spark.read.parquet(options.uploads) if options.uploads else options.csv_folder
    )
    gold_table = None
    if options.db_url:
        credentials = (
            {"password": os.environ[PASSWORD_VARIABLE]}
            if PASSWORD_VARIABLE in os.environ
            else {}
        )
        gold_table = DatabaseTable(
            spark,
            options.db_url,
            options.db_table,
            dict(options.db_option) | credentials,
        )

    lake = DataLake(spark, options.root, gold_table, TABLE_BY_FILE | dict(options.file))
    lake.run(uploads, options.run_id, steps)
    if "aggregate_gold" in steps:
        lake.gold.read().show()


def _load_bronze(options: argparse.Namespace) -> None:
    paths = {source.name: getattr(options, source.name) for source in SOURCES}
    spark = _get_spark_session()
    DataLake(spark, options.root).bronze.refresh(read_table_files(spark, paths))


def _run_stream(options: argparse.Namespace) -> None:
    job = build_stream(options.stream, _get_spark_session(), options.data, options.root)
    job.follow(options.data, options.every).awaitTermination()


def _compact_tables(options: argparse.Namespace) -> None:
    table = Table(_get_spark_session(), options.table)
    table.compact()
    print(*table.expired_folders(), sep="\n")
