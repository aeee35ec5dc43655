"""Tests that incremental warehouse builds produce the same results as a full build."""

import json
import shutil
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from revloom.period import DateWindow, Run
from revloom.plans import backfill, catalog, ingest
from revloom.plans.backfill import (
    process_new_loads,
    build_incremental,
    find_stale_window,
)
from revloom.plans.build import build
from revloom.plans.warehouse import Tables
from revloom.quality import suite
from revloom.queries import models
from revloom.sources.literals import create_local_df
from revloom.sources.tables import Table
from tests.rows import PERIOD, at, day, event, record, collect_sorted, source
from tests.test_build import read_model_rows

LEDGER_MODELS = catalog.select("mrr_daily", upstream=True)
RATIO_MODELS = catalog.select("ltv_cac_ratio", upstream=True)


def run(first_day: int, last_day: int, **options) -> Run:
    return Run(DateWindow(day(first_day), day(last_day)), run_date=day(9), **options)


@pytest.fixture(scope="module")
def bronze(spark):
    """Bronze sources with a signup two days after a purchase, a reused event ID and multi-day subscriptions."""
    events = [
        event("a", "purchase", 1, amount="60", event_id="reused"),
        event("a", "signup", 3, acquisition_channel="Search"),
        event("b", "purchase", 4, amount="7"),
        event("b", "login", 6, event_id="reused"),
    ]
    subscriptions = [
        record("open", "a", 1),
        record("ends", "a", 2, end_date="2026-01-03"),
        record("starts later", "b", 1, start_date="2026-01-05"),
        record("backdated", "b", 6),
    ]
    return {
        "raw_events": source(spark, "raw_events", *events),
        "raw_subscriptions": source(spark, "raw_subscriptions", *subscriptions),
        "marketing_spend": source(
            spark, "marketing_spend", ("2026-01-01", "Search", "30")
        ),
        "currency_rates": source(spark, "currency_rates"),
    }


def full_build_rows(
    spark, bronze, selected_models=tuple(catalog.MODELS.values())
) -> dict:
    tables = Tables(spark, bronze.__getitem__, run(1, 6))
    return {model.name: collect_sorted(tables[model.name]) for model in selected_models}


def test_incremental_build_backfills_gaps_and_restates_after_later_signup(
    spark, bronze, warehouse
):
    build_incremental(bronze, warehouse, run(1, 2), test=False)
    initial_files = set(
        warehouse.model("stage_events").read().inputFiles()
        + warehouse.model("mrr_daily").read().inputFiles()
    )
    assert collect_sorted(warehouse.model("cac_by_channel").read(), "cac") == [(None,)]

    report = build_incremental(bronze, warehouse, run(5, 6))
    stored_rows = read_model_rows(warehouse)
    assert stored_rows == full_build_rows(spark, bronze)
    assert stored_rows["cac_by_channel"] == [(day(1), "Search", 1, 30, 30)]
    assert {
        channel for user, channel, *_ in stored_rows["ltv_per_user"] if user == "a"
    } == {"Search"}
    assert (len(stored_rows["date_spine"]), len(stored_rows["mrr_daily"])) == (
        6,
        6 + 3 + 2 + 6,
    )
    assert initial_files < set(
        report.tables.whole("stage_events").inputFiles()
        + report.tables.whole("mrr_daily").inputFiles()
    )

    assert report.passed
    results = suite.run_tests(report.tables.unscoped(), ["stage_events"])
    assert [result[1:4] for result in results if not result.passed] == [
        ("unique", "event_id", 1)
    ]


@pytest.mark.parametrize("case", ["usual", "too many users", "lost day"])
def test_later_signup_rewrites_only_snapshots_with_stale_channel(
    spark, bronze, warehouse, monkeypatch, case
):
    events = [
        event("steady", "purchase", 1, amount="5"),
        event("late", "login", 1),
        event("late", "purchase", 3, amount="60"),
        event("late", "signup", 5, acquisition_channel="Search"),
    ]
    bronze = bronze | {"raw_events": source(spark, "raw_events", *events)}
    table = warehouse.model("ltv_per_user")
    build_incremental(bronze, warehouse, run(1, 4), RATIO_MODELS, test=False)
    unaffected_files = set(table.read([day(1), day(2)]).inputFiles())
    if case == "too many users":
        monkeypatch.setattr(backfill, "MAX_RELABELLED_USERS", 0)
    if case == "lost day":
        shutil.rmtree(f"{table.path}/event_date={day(3)}")

    build_incremental(bronze, warehouse, run(5, 6), RATIO_MODELS, test=False)
    restated_models = [catalog.LTV_PER_USER, catalog.LTV_CAC_RATIO]
    assert read_model_rows(warehouse, restated_models) == full_build_rows(
        spark, bronze, restated_models
    )
    assert (unaffected_files < set(table.read().inputFiles())) == (case == "usual")


def test_deleted_signup_resets_channel_in_earlier_snapshots(spark, bronze, warehouse):
    selected_models = catalog.select("ltv_per_user", upstream=True)
    build_incremental(bronze, warehouse, run(1, 3), selected_models, test=False)
    bronze_without_signups = bronze | {
        "raw_events": bronze["raw_events"].filter("event_type != 'signup'")
    }
    build_incremental(
        bronze_without_signups, warehouse, run(3, 3), selected_models, test=False
    )
    assert collect_sorted(warehouse.model("ltv_per_user").read()) == [
        ("a", "unknown", day(n), 60) for n in (1, 2, 3)
    ]


def test_incremental_mrr_ledger_matches_full_build(spark, inputs, warehouse):
    for first_day, last_day in [(1, 11), (11, 21), (21, 31), (31, 41), (31, 41)]:
        models.mrr_daily(
            spark, inputs["sf0.01"], run(first_day, last_day), warehouse.root
        )
    assert collect_sorted(warehouse.model("date_spine").read()) == [
        (date_day,) for date_day in PERIOD.days()
    ]
    assert collect_sorted(warehouse.model("mrr_daily").read()) == collect_sorted(
        models.mrr_daily(spark, inputs["sf0.01"], run(1, 41))
    )


def test_retry_after_interrupted_ledger_append_creates_no_duplicates(
    spark, bronze, warehouse, monkeypatch
):
    original_append = Table.append

    def append_then_fail(table, df):
        original_append(table, df)
        raise InterruptedError

    build(bronze, warehouse, run(1, 2), LEDGER_MODELS, test=False)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_then_fail)
        build(bronze, warehouse, run(3, 6), LEDGER_MODELS, test=False)
    build(bronze, warehouse, run(3, 6), LEDGER_MODELS, test=False)
    assert read_model_rows(warehouse, LEDGER_MODELS) == full_build_rows(
        spark, bronze, LEDGER_MODELS
    )


def test_process_new_loads_tracks_progress_per_model_and_restates_channels(
    spark, bronze, warehouse
):
    process_new_loads(
        bronze, warehouse, run(1, 2, loaded_before=at(3)), RATIO_MODELS, test=False
    )
    later_run = run(1, 6, loaded_before=at(7))
    process_new_loads(bronze, warehouse, later_run, [catalog.STAGE_EVENTS], test=False)
    assert (
        find_stale_window(bronze, warehouse, later_run, [catalog.STAGE_EVENTS]) is None
    )
    assert find_stale_window(bronze, warehouse, later_run, RATIO_MODELS) == DateWindow(
        day(3), day(6)
    )

    process_new_loads(bronze, warehouse, later_run, RATIO_MODELS, test=False)
    assert read_model_rows(warehouse, RATIO_MODELS) == full_build_rows(
        spark, bronze, RATIO_MODELS
    )


def test_late_arriving_subscription_marks_its_date_stale(spark, warehouse):
    def ingest_and_create_run(day_number: int) -> tuple[dict, Run]:
        text = json.dumps(
            {"subscription_id": "s", "user_id": "a", "created_at": str(day(day_number))}
        )
        files_df = create_local_df(
            spark, [("made-up.json", text)], "file_name string, file_text string"
        )
        ingest.load(warehouse, "raw_subscriptions", files_df, append=True)
        return {"raw_subscriptions": warehouse.source("raw_subscriptions")}, run(
            1, 6, loaded_before=datetime.now(UTC)
        )

    bronze, first_run = ingest_and_create_run(2)
    process_new_loads(
        bronze, warehouse, first_run, [catalog.STAGE_SUBSCRIPTIONS], test=False
    )
    bronze, second_run = ingest_and_create_run(4)
    assert ingest.days_loaded_since(
        warehouse, "raw_subscriptions", first_run.loaded_before
    ) == {day(4)}
    assert find_stale_window(
        bronze, warehouse, second_run, [catalog.STAGE_SUBSCRIPTIONS]
    ) == DateWindow(day(4), day(6))


def test_extended_retention_horizon_persists_across_runs(spark, warehouse):
    events = [
        event("a", "signup", 1),
        event("b", "signup", 1),
        event("a", "login", 31),
        event("b", "login", 36),
    ]
    bronze = {"raw_events": source(spark, "raw_events", *events)}
    selected_models = catalog.select("weekly_cohort_retention")

    def build_retention_from_week_4(run_config: Run) -> tuple:
        build(bronze, warehouse, run_config, selected_models, store_upstream=False)
        return collect_sorted(warehouse.model("weekly_cohort_retention").read())[0][5:]

    assert build_retention_from_week_4(run(1, 41)) == (None,)
    assert build_retention_from_week_4(replace(run(1, 41), retention_weeks=5)) == (
        0.5,
        0.5,
    )
    assert build_retention_from_week_4(run(1, 41)) == (0.5, 0.5)


def test_downstream_models_returns_only_dependents():
    downstream_names = [
        model.name for model in catalog.downstream_models("marketing_spend")
    ]
    assert downstream_names == [
        "stage_marketing_spend",
        "cac_by_channel",
        "ltv_cac_ratio",
    ]
