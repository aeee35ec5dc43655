"""Data test definitions and test runner for the stored models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.models.acquisition import cac_matches_spend
from revloom.models.retention import cohort_event_window, affected_cohort_window
from revloom.models.staging import SUBSCRIPTION_RECORD_KEY, stage_currency_rates
from revloom.period import DateWindow
from revloom.plans.warehouse import Tables
from revloom.quality import checks, reconcile
from revloom.sources.literals import create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DataTest:
    """A data test for one model. ``offenders`` returns the failing rows for counting or inspection."""

    model: str
    test: str
    subject: str
    offenders: Callable[[Tables], DataFrame]


class DataTestResult(NamedTuple):
    model: str
    test: str
    subject: str
    failures: int
    passed: bool


def _not_null(model: str, *columns: str) -> list[DataTest]:
    return [
        DataTest(
            model,
            "not_null",
            column,
            lambda tables, column=column: checks.null_rows(tables[model], column),
        )
        for column in columns
    ]


def _unique(model: str, *key_columns: str) -> DataTest:
    test_type = "unique" if len(key_columns) == 1 else "unique_combination"
    return DataTest(
        model,
        test_type,
        ",".join(key_columns),
        lambda tables: checks.duplicate_keys(tables[model], key_columns),
    )


def _rate_mismatches(tables: Tables) -> DataFrame:
    return checks.unmatched_rows(
        tables["stage_currency_rates"], stage_currency_rates(tables["currency_rates"])
    )


def _cac_mismatches(tables: Tables) -> DataFrame:
    return checks.rule_violations(tables["cac_by_channel"], cac_matches_spend())


def ltv_mismatches(published: Tables, current: Tables) -> DataFrame:
    """Return users whose ``published`` LTV on the window's last day does not match their ``current`` amount history."""
    last_day = DateWindow.of(published.run.window.last, 0)
    return reconcile.ltv_mismatches(
        published.during("ltv_per_user", last_day), current.history("amounts_to_euros")
    )


def reconcile_week0(tables: Tables) -> DataFrame:
    """Compare week 0 retention with a recomputed value for each cohort affected by the run's window."""
    cohort_window = affected_cohort_window(tables.run.window)
    events = tables.during("stage_events", cohort_event_window(cohort_window))
    return reconcile.week0_recount(
        tables.during("weekly_cohort_retention", cohort_window), events
    )


DATA_TESTS = (
    *_not_null("stage_events", "event_id", "user_id"),
    _unique("stage_events", "event_id"),
    *_not_null("stage_subscriptions", "subscription_id", "user_id"),
    _unique("stage_subscriptions", *SUBSCRIPTION_RECORD_KEY),
    *_not_null("stage_marketing_spend", "spend_date", "channel", "spend"),
    _unique("stage_marketing_spend", "spend_date", "channel"),
    *_not_null("stage_currency_rates", "rate_date", "from_currency", "to_currency"),
    DataTest("stage_currency_rates", "equality", "", _rate_mismatches),
    *_not_null("users_first_event", "user_id", "first_event_date"),
    _unique("users_first_event", "user_id"),
    *_not_null("daily_active_users", "event_date", "user_id"),
    DataTest("cac_by_channel", "expression", "", _cac_mismatches),
    *_not_null("ltv_per_user", "user_id"),
    _unique("ltv_per_user", "user_id", "event_date"),
)

# Reconciliations recompute a model from its full history, so they run on demand rather than on every build.
RECONCILIATIONS = (
    DataTest(
        "ltv_per_user",
        "reconciliation",
        "ltv",
        lambda tables: ltv_mismatches(tables, tables),
    ),
    DataTest(
        "weekly_cohort_retention",
        "reconciliation",
        "week_0",
        lambda tables: reconcile_week0(tables).filter("failed"),
    ),
)

TESTED_MODELS = tuple(dict.fromkeys(test.model for test in DATA_TESTS))


def run_tests(
    tables: Tables, models: Collection[str], declared: Sequence[DataTest] = DATA_TESTS
) -> list[DataTestResult]:
    """Run the tests for ``models`` over the run's window, log any failures and return the results.

    All tests execute as a single Spark query that counts failing rows per test. Pass ``tables.unscoped()``
    to test all stored partitions, which also detects duplicate keys across windows.
    """
    tests = [test for test in declared if test.model in models]
    if not tests:
        return []
    violations = (
        test.offenders(tables).select(F.lit(index).alias("test"))
        for index, test in enumerate(tests)
    )
    failure_counts = dict(
        reduce(DataFrame.union, violations).groupBy("test").count().collect()
    )
    results = [
        DataTestResult(
            test.model,
            test.test,
            test.subject,
            failure_counts.get(index, 0),
            index not in failure_counts,
        )
        for index, test in enumerate(tests)
    ]
    for result in results:
        if not result.passed:
            log.warning("%s failed test %s(%s) %d times", *result[:4])
    return results


def failure_rows(
    tables: Tables, results: Sequence[DataTestResult]
) -> dict[str, DataFrame]:
    """Return the failing rows of each failed test, keyed by ``model.test[.subject]``."""
    failed_keys = {result[:3] for result in results if not result.passed}
    keyed_tests = (
        ((test.model, test.test, test.subject), test)
        for test in (*DATA_TESTS, *RECONCILIATIONS)
    )
    return {
        ".".join(filter(None, key)): test.offenders(tables)
        for key, test in keyed_tests
        if key in failed_keys
    }


def all_passed(results: Sequence[DataTestResult]) -> bool:
    return all(result.passed for result in results)


def results_table(spark: SparkSession, results: Sequence[DataTestResult]) -> DataFrame:
    return create_local_df(
        spark,
        results,
        "model string, test string, subject string, failures bigint, passed boolean",
    )
