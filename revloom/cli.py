"""Load files, build and test the warehouse, refresh live tables and run reports."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from revloom import queries
from revloom.period import RETENTION_WEEKS, DateWindow, Run, as_date
from revloom.plans import catalog, ingest
from revloom.plans.backfill import (
    process_new_loads,
    build_incremental,
    contiguous_window,
)
from revloom.plans.build import build, published_totals
from revloom.plans.warehouse import Tables, Warehouse
from revloom.quality import checks, suite
from revloom.session import local_session, submitted_session
from revloom.sources.bronze import SOURCE_FIELDS, read_bronze
from revloom.sources.deliveries import stream_lines
from revloom.streaming import refresh
from revloom.streaming.runner import stream_source

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

# Maps each live table to the source whose Parquet files it streams and the job that refreshes it.
LIVE_TABLES = {
    "staged_events": ("raw_events", refresh.staged_events),
    "daily_users": ("raw_events", refresh.daily_users),
    "daily_revenue": ("raw_events", refresh.daily_revenue),
    "user_ltv": ("raw_events", refresh.user_ltv),
    "refund_matches": ("raw_events", refresh.refund_matches),
    "current_mrr": ("raw_subscriptions", refresh.current_mrr),
}


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``revloom.queries``, keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{info.name}")
        for info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _run_from_options(options: argparse.Namespace) -> Run:
    calendar = DateWindow(*options.calendar) if options.calendar else None
    return Run(
        DateWindow.of(options.start, options.interval),
        calendar,
        options.run_date,
        options.loaded_before,
    )


def _make_source_reader(
    spark: SparkSession, options: argparse.Namespace, days: DateWindow | None = None
) -> Callable[[str], DataFrame]:
    if options.bronze:
        return lambda name: read_bronze(spark, options.bronze, [name])[name]
    return lambda name: Warehouse(spark, options.warehouse).source(name, days)


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, options.warehouse)
    delivery = ingest.read_delivery(spark, options.source, options.path)
    if not options.backfill:
        table = ingest.load(
            warehouse, options.source, delivery, options.append, options.fields
        )
        table.read().groupBy("is_corrupt").count().show()
    elif options.source == "raw_events":
        warehouse.add_columns(options.source, dict.fromkeys(options.fields, "string"))
        for window in DateWindow.runs_of(ingest.backfill_fields(warehouse, delivery)):
            log.info("backfilled %s", window)
    else:
        raise ValueError(f"only raw_events can be backfilled, not {options.source}")
    return 0


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, options.warehouse)
    run = replace(
        _run_from_options(options),
        retention_weeks=options.retention_weeks,
        added_fields=tuple(options.fields),
    )
    ingest.load_all(
        warehouse,
        {name: ingest.read_delivery(spark, name, path) for name, path in options.files},
    )
    models = catalog.select(
        *options.select, upstream=options.upstream or options.only_stale
    )
    if options.changed:
        models = [
            model
            for model in catalog.downstream_models(*options.changed)
            if model in models
        ]
    build_window = contiguous_window(warehouse, run.window, models)
    if options.window_only and build_window.first < run.window.first:
        raise ValueError(
            f"the days from {build_window.first} on are not built, so start there or drop --window-only"
        )

    read_source = _make_source_reader(
        spark, options, None if options.only_stale else build_window
    )
    bronze = {
        name: read_source(name)
        for model in models
        for name in model.reads
        if name in SOURCE_FIELDS
    }
    if options.only_stale:
        report = process_new_loads(bronze, warehouse, run, models)
    elif options.full_refresh or options.window_only:
        report = build(
            bronze,
            warehouse,
            run,
            models,
            full_refresh=options.full_refresh,
            resume=not options.restart,
        )
    else:
        report = build_incremental(
            bronze, warehouse, run, models, resume=not options.restart
        )
    if report is None:
        log.info("no day of %s is stale", run.window)
        return 0
    published_totals(report.tables, models).show(truncate=False)
    return int(options.strict and not report.passed)


def _test(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, options.warehouse)
    tables = Tables(
        spark,
        _make_source_reader(spark, options),
        _run_from_options(options),
        warehouse,
        stored=catalog.MODELS,
    )
    if options.whole_tables:
        tables = tables.unscoped()
    tests = suite.DATA_TESTS + (suite.RECONCILIATIONS if options.reconcile else ())
    results = suite.run_tests(tables, options.select, tests)
    suite.results_table(spark, results).show(len(results), truncate=False)
    if options.save_failures:
        checks.save_violations(
            suite.failure_rows(tables, results), options.save_failures
        )
    return int(not suite.all_passed(results))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    source, job = LIVE_TABLES[options.table]
    tables = Tables(
        spark, _make_source_reader(spark, options), _run_from_options(options)
    )
    extra_inputs = (
        [tables["stage_currency_rates"]] if _has_parameter(job, "rates") else []
    )
    raw_stream = stream_source(spark, source, options.path)
    job(
        raw_stream,
        Warehouse(spark, options.warehouse),
        tables.run.window,
        *extra_inputs,
    ).show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    report = refresh.bronze_events(
        stream_lines(spark, options.path), Warehouse(spark, options.warehouse)
    )
    report.orderBy("file_name", ascending=False).show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = all_queries()[options.name]
    if options.start and not _has_parameter(query, "run"):
        raise ValueError(
            f"{options.name} runs over windows of its own, so it takes no --start"
        )
    return _output_result(
        query(
            spark,
            options.data,
            **({"run": _run_from_options(options)} if options.start else {}),
        ),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    Warehouse(spark, options.warehouse).create_views()
    return _output_result(spark.sql(options.statement), options)


def _output_result(rows: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        rows.write.parquet(options.save)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _add_run_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    add = parser.add_argument
    add(
        "--start",
        type=as_date,
        required=required,
        help="first day of the window, as yyyyMMdd or yyyy-MM-dd",
    )
    add(
        "--interval",
        type=int,
        default=1,
        help="days after the start that also belong to it (default: 1)",
    )
    add(
        "--calendar",
        type=as_date,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="ledger days (default: all built)",
    )
    add(
        "--run-date",
        type=as_date,
        default=datetime.now(UTC).date(),
        help="stamped on spend (default: today)",
    )
    add(
        "--loaded-before",
        type=_instant,
        metavar="INSTANT",
        help="leave out the events loaded from then on",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="revloom", description=__doc__)
    parser.add_argument(
        "--local",
        metavar="CORES",
        help="run on this machine, not where spark-submit says",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    load_parser = add_command(
        "load", _load, "load a source's JSON or CSV files into bronze"
    )
    load_parser.add_argument("source", choices=SOURCE_FIELDS)
    load_parser.add_argument("path", help="a file, a folder or a glob")
    load_parser.add_argument(
        "--append", action="store_true", help="keep the rows that are stored already"
    )
    load_parser.add_argument(
        "--fields",
        nargs="+",
        default=(),
        metavar="NAME",
        help="further event fields to keep",
    )
    load_parser.add_argument(
        "--backfill",
        action="store_true",
        help="give stored event files the fields added since",
    )

    ingest_parser = add_command(
        "ingest",
        _ingest,
        "load the event files that are new in a folder into bronze, exactly once",
    )
    ingest_parser.add_argument("path", help="the folder where the files land")

    build_parser = add_command(
        "build",
        _build,
        "add a date window to the silver and gold tables, and test them",
    )
    build_parser.add_argument(
        "--files",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "PATH"),
        help="load these first",
    )
    build_parser.add_argument(
        "--upstream",
        action="store_true",
        help="also build what the selected models read",
    )
    build_parser.add_argument(
        "--fields",
        nargs="+",
        default=(),
        metavar="NAME",
        help="event fields to carry into silver",
    )
    build_parser.add_argument(
        "--retention-weeks",
        type=int,
        default=RETENTION_WEEKS,
        help="how far to follow cohorts",
    )
    build_parser.add_argument(
        "--restart", action="store_true", help="do not continue a build that stopped"
    )
    build_parser.add_argument(
        "--strict", action="store_true", help="exit with 1 if a data test fails"
    )
    scope_group = build_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--full-refresh",
        action="store_true",
        help="replace the tables, keeping no other day",
    )
    scope_group.add_argument(
        "--window-only", action="store_true", help="restate no day outside the window"
    )
    scope_group.add_argument(
        "--changed", nargs="+", metavar="TABLE", help="build just what depends on these"
    )
    scope_group.add_argument(
        "--only-stale",
        action="store_true",
        help="begin at the first day that new loads change",
    )

    test_parser = add_command(
        "test",
        _test,
        "run the data tests over stored tables, and exit with 1 if any fails",
    )
    test_parser.add_argument(
        "--whole-tables",
        action="store_true",
        help="test all stored days, not just the window",
    )
    test_parser.add_argument(
        "--reconcile",
        action="store_true",
        help="also recompute lifetime value and week 0",
    )
    test_parser.add_argument(
        "--save-failures",
        metavar="FOLDER",
        help="write the rows of each failed test here",
    )

    refresh_parser = add_command(
        "refresh",
        _refresh,
        "bring a live table up to date with the Parquet files in a folder",
    )
    refresh_parser.add_argument("table", choices=LIVE_TABLES)
    refresh_parser.add_argument("path", help="the folder where the files land")

    query_parser = add_command(
        "query", _query, "show or save the result of a ready-made job or report"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "data", help="a built warehouse, or a folder of input tables"
    )
    _add_run_options(query_parser, required=False)

    sql_parser = add_command(
        "sql", _sql, "show or save the result of Spark SQL over the stored tables"
    )
    sql_parser.add_argument("statement")

    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
    for subparser in (
        load_parser,
        ingest_parser,
        build_parser,
        test_parser,
        refresh_parser,
        sql_parser,
    ):
        subparser.add_argument(
            "--warehouse",
            required=True,
            metavar="FOLDER",
            help="where the tables are stored",
        )
    for subparser in (build_parser, test_parser, refresh_parser):
        subparser.add_argument(
            "--bronze",
            metavar="FOLDER",
            help="read <source>.parquet here, not the warehouse's bronze",
        )
        _add_run_options(subparser)
    for subparser in (build_parser, test_parser):
        model_names = list(catalog.MODELS)
        subparser.add_argument(
            "--select",
            nargs="+",
            choices=model_names,
            default=model_names,
            metavar="MODEL",
            help="%(choices)s",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if data tests fail, or 2 for invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("revloom").setLevel(logging.INFO)
    spark = local_session(options.local) if options.local else submitted_session()
    try:
        return options.action(spark, options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 2
