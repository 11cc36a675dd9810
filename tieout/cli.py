"""Command-line interface: run the daily comparison, process a trigger log, or run any job by name.

Credentials are read only from environment variables, because arguments are visible to other users
on the machine. Set TIEOUT_API_HOST, TIEOUT_API_USER and TIEOUT_API_TOKEN for the reporting API, and
TIEOUT_DB_URL, TIEOUT_DB_USER and TIEOUT_DB_PASSWORD for the warehouse.
"""

import argparse
import inspect
import os
import pkgutil
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tieout.catalog import jobs
from tieout.functions.dates import DateRange, as_day
from tieout.plans import rules
from tieout.plans.daily_run import Run, run_daily_job
from tieout.plans.serving import OUTBOX, serve_pending_triggers
from tieout.session import build_session, tune_shuffle_partitions
from tieout.sinks.outbox import AlertRouting, summary_json
from tieout.sources.report_source import ApiSettings, TableSource, open_report_source
from tieout.sources.tables import SCHEMAS, Tables
from tieout.sources.warehouse import DatabaseSettings, DatabaseWarehouse
from tieout.storage import size_in_bytes
from tieout.streaming.relay import relay_alerts

# Parsers for --set values, keyed by the type of the job parameter's default.
_PARSERS = {
    int: int,
    float: float,
    date: as_day,
    datetime: datetime.fromisoformat,
    DateRange: lambda text: DateRange.of(*text.split("..")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Mismatches do not change the exit code; errors do."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tieout", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    list_parser = subparsers.add_parser("list", help="show all jobs")
    list_parser.set_defaults(command=_list_jobs)

    daily_parser = subparsers.add_parser(
        "daily", help="compare one site, write its snapshot and its alert"
    )
    daily_parser.add_argument("--site-id", type=int, required=True)
    daily_parser.add_argument("--group-id", type=int, required=True)
    daily_parser.add_argument("--output-dir", required=True)
    daily_parser.add_argument(
        "--data-dir", help="read both sides from this folder, not from the logins"
    )
    daily_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="in UTC; default: now"
    )
    daily_parser.add_argument(
        "--dates", nargs=2, metavar=("START", "END"), help="default: last 30 days"
    )
    daily_parser.add_argument(
        "--metrics", nargs="+", choices=rules.ALL_METRICS, default=rules.METRICS
    )
    _add_connection_arguments(daily_parser)
    daily_parser.set_defaults(command=_run_daily)

    serve_parser = subparsers.add_parser(
        "serve", help="serve each new call of a trigger log"
    )
    serve_parser.add_argument("--data-dir", required=True)
    serve_parser.add_argument("--output-dir", required=True)
    serve_parser.add_argument(
        "--triggers", default="run_triggers", help="the log's table name or path"
    )
    serve_parser.add_argument(
        "--warehouse", choices=("files", "database"), default="files"
    )
    _add_connection_arguments(serve_parser)
    serve_parser.set_defaults(command=_serve)

    job_parser = subparsers.add_parser("job", help="run any job on a folder of tables")
    job_parser.add_argument("name", choices=jobs(), metavar="name")
    job_parser.add_argument("--data-dir", required=True)
    job_parser.add_argument(
        "--output-dir", help="where a job that keeps tables stores and resumes them"
    )
    job_parser.add_argument(
        "--result", help="write the result here as Parquet, in place of a preview"
    )
    job_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="change a number, date or time of the job; a range of days is START..END",
    )
    job_parser.set_defaults(command=_run_job)
    return parser


def _add_connection_arguments(command: argparse.ArgumentParser) -> None:
    """Add the options for source table names and alert routing."""
    command.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="what a source table is called in the database or in the folder",
    )
    command.add_argument("--success-topic", default=AlertRouting.success_topic)
    command.add_argument("--failure-topic", default=AlertRouting.failure_topic)
    command.add_argument(
        "--send",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="hand each new alert's topic, subject and message to this function",
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_daily(options: argparse.Namespace) -> None:
    run = Run(
        options.site_id,
        options.group_id,
        options.run_time or datetime.now(UTC),
        options.metrics,
        DateRange.of(*options.dates) if options.dates else None,
    )
    api_settings = db_settings = None
    if not options.data_dir:
        api_settings = ApiSettings(*_read_env_vars("API_HOST", "API_USER", "API_TOKEN"))
        db_settings = _get_database_settings()

    spark = _get_spark_session(options.data_dir)
    table_names = _get_table_names(options)
    if db_settings:
        warehouse = DatabaseWarehouse(spark, db_settings, relations=table_names)
        source = open_report_source(spark, api_settings)
    else:
        warehouse = Tables(spark, options.data_dir, names=table_names)
        source = TableSource(warehouse.read("feed_rows"))
    routing = AlertRouting(options.success_topic, options.failure_topic)
    summary_df = run_daily_job(
        spark, run, source, warehouse, options.output_dir, routing
    )
    if options.send:
        relay_alerts(spark, f"{options.output_dir}/outbox", options.send)
    print(summary_df.select(summary_json()).first()[0])


def _serve(options: argparse.Namespace) -> None:
    db_settings = _get_database_settings() if options.warehouse == "database" else None
    spark = _get_spark_session(options.data_dir)
    table_names = _get_table_names(options)
    tables = Tables(
        spark, options.data_dir, names={"run_triggers": options.triggers, **table_names}
    )
    warehouse = (
        DatabaseWarehouse(spark, db_settings, relations=table_names)
        if db_settings
        else tables
    )
    routing = AlertRouting(options.success_topic, options.failure_topic)
    results_df = serve_pending_triggers(tables, warehouse, options.output_dir, routing)
    if options.send and not results_df.isEmpty():
        relay_alerts(spark, f"{options.output_dir}/{OUTBOX}", options.send)
    results_df.groupBy("status", "error_reason").count().show()


def _get_table_names(options: argparse.Namespace) -> dict[str, str]:
    if unknown_tables := sorted(dict(options.table).keys() - SCHEMAS.keys()):
        raise SystemExit(f"there is no source table {unknown_tables[0]}")
    return dict(options.table)


def _get_database_settings() -> DatabaseSettings:
    return DatabaseSettings(*_read_env_vars("DB_URL", "DB_USER", "DB_PASSWORD"))


def _run_job(options: argparse.Namespace) -> None:
    job = jobs()[options.name]
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    for name, raw_value in options.set:
        parse = (
            _PARSERS.get(type(parameters[name].default)) if name in parameters else None
        )
        if parse is None:
            raise SystemExit(f"{options.name} has no number, date or time named {name}")
        job_kwargs[name] = parse(raw_value)
    if options.output_dir:
        if "output_dir" not in parameters:
            raise SystemExit(
                f"{options.name} keeps no tables; --result stores what it returns"
            )
        job_kwargs["output_dir"] = options.output_dir

    result_df = job(
        _get_spark_session(options.data_dir), options.data_dir, **job_kwargs
    )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=40)


def _get_spark_session(data_dir: str | None) -> SparkSession:
    spark = build_session()
    if data_dir:
        tune_shuffle_partitions(spark, size_in_bytes(spark, data_dir))
    return spark


def _read_env_vars(*names: str) -> list[str | None]:
    return [os.environ.get(f"TIEOUT_{name}") for name in names]
