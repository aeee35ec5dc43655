"""Build the silver and gold tables for a date window."""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.period import Run
from revloom.plans.catalog import MODELS, Model, with_indexes
from revloom.plans.journal import BuildJournal
from revloom.plans.warehouse import Tables, Warehouse
from revloom.quality.suite import DataTestResult, all_passed, run_tests
from revloom.session import map_in_parallel
from revloom.sources.bronze import check_schemas

log = logging.getLogger(__name__)

ALL_MODELS = tuple(MODELS.values())


@dataclass(frozen=True)
class BuildReport:
    """The outcome of a build: models written, models reused from an interrupted attempt, and data test results."""

    built: list[str]
    resumed: list[str]
    tests: list[DataTestResult]
    tables: Tables

    @property
    def passed(self) -> bool:
        return all_passed(self.tests)


def build(
    bronze: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run: Run,
    models: Sequence[Model] = ALL_MODELS,
    *,
    full_refresh: bool = False,
    store_upstream: bool = True,
    resume: bool = True,
    test: bool = True,
) -> BuildReport:
    """Merge the run's window into each model's table, and run the model's data tests.

    Builds are idempotent and leave dates outside the window untouched, except that the ledger is kept
    in sync with its calendar. ``full_refresh`` overwrites the tables instead, as if building from
    scratch. Upstream models that are not being built are read from the warehouse; if ``store_upstream``
    is false, they are computed from bronze for the window only, which suits ad hoc runs. An interrupted
    build resumes when restarted with the same parameters, regardless of run date. Test failures are
    reported but do not stop the build.
    """
    check_schemas(bronze)
    models = with_indexes(models) if store_upstream else models
    names = [model.name for model in models]
    stored_names = set(MODELS if store_upstream else names)
    tables = Tables(
        warehouse.spark,
        bronze.__getitem__,
        run,
        warehouse,
        stored_names,
        fresh=full_refresh,
    )
    parameters = (replace(run, run_date=date.min), names, full_refresh, store_upstream)
    journal = BuildJournal.open(warehouse, repr(parameters), resume)
    finished = journal.finished()
    publish_futures = {name: Future() for name in names}

    def publish(model: Model) -> None:
        for name in publish_futures.keys() & model.reads:
            publish_futures[name].result()
        rows = model.rows(tables)
        warehouse.add_columns(model.name, model.added_columns(tables.run))
        table = warehouse.model(model.name)
        if full_refresh:
            table.replace(rows)
        else:
            model.merge(table, rows, model.scope(tables.run))
        if model.afterwards:
            model.afterwards(warehouse, tables)
        warehouse.note_built(model.name, run.window.last, afresh=full_refresh)
        journal.finish(model.name)
        log.info("built %s for %s", model.name, run.window)

    def publish_and_test(model: Model) -> list[DataTestResult]:
        try:
            if model.name not in finished:
                publish(model)
        except BaseException as error:
            publish_futures[model.name].set_exception(error)
            raise
        publish_futures[model.name].set_result(None)
        return run_tests(tables, [model.name]) if test else []

    # Each model waits only for its own dependencies, so Spark runs independent models concurrently.
    test_results = map_in_parallel(warehouse.spark, publish_and_test, models)
    journal.close()
    built = [name for name in names if name not in finished]
    return BuildReport(
        built,
        [name for name in names if name in finished],
        list(chain(*test_results)),
        tables,
    )


def published_totals(tables: Tables, models: Sequence[Model] = ALL_MODELS) -> DataFrame:
    """Return each model's layer, ``row_count`` and control total for the rows stored for the run."""

    def compute_totals(model: Model) -> DataFrame:
        control_total = (
            F.sum(model.control_column) if model.control_column else F.lit(None)
        )
        return tables[model.name].agg(
            F.lit(model.name).alias("model"),
            F.lit(model.layer).alias("layer"),
            F.count("*").alias("row_count"),
            control_total.cast("decimal(24,2)").alias("control_total"),
        )

    return reduce(
        DataFrame.union,
        (compute_totals(model) for model in models if not model.index_of),
    )
