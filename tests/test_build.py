"""Test warehouse builds: incremental windows, reruns, model selection, resuming and late-arriving events."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revloom.period import DateWindow, Run
from revloom.plans import catalog
from revloom.plans.backfill import process_new_loads, load_log
from revloom.plans.build import build
from revloom.plans.warehouse import Tables, Warehouse
from revloom.queries import quality, value
from tests.rows import at, day, event, record, collect_sorted, source

RUN = Run(
    DateWindow(day(1), day(6)), calendar=DateWindow(day(1), day(6)), run_date=day(7)
)
VALUE_MODELS = catalog.select("daily_active_users", "ltv_per_user", upstream=True)

EVENTS = (
    event("a", "signup", 1, acquisition_channel="Search"),
    event("a", "purchase", 2, amount="10", tax="1", currency="USD"),
    event("b", "signup", 3, acquisition_channel="Email", event_id="reused"),
    event("b", "purchase", 3, amount="20", event_id="reused", loaded_at=at(9)),
    event("a", "refund", 5, amount="4"),
    event("c", "signup", 6),
)


@pytest.fixture(scope="module")
def bronze(spark):
    return {
        "raw_events": source(spark, "raw_events", *EVENTS),
        "raw_subscriptions": source(
            spark, "raw_subscriptions", record("s", "a", 2), record("s", "a", 5)
        ),
        "marketing_spend": source(
            spark,
            "marketing_spend",
            ("2026-01-01", "Search", "3"),
            ("2026-01-03", "Email", "8"),
        ),
        "currency_rates": source(
            spark, "currency_rates", ("2026-01-02", "USD", "EUR", "0.9")
        ),
    }


@pytest.fixture(scope="module")
def built(spark, bronze, tmp_path_factory):
    """Build a warehouse in one uninterrupted run and return it with the build report."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    return warehouse, build(bronze, warehouse, RUN)


def read_model_rows(warehouse, models=tuple(catalog.MODELS.values())):
    return {
        model.name: collect_sorted(warehouse.model(model.name).read())
        for model in models
    }


def test_materialized_models_match_models_computed_on_demand(spark, bronze, built):
    computed_tables = Tables(spark, bronze.__getitem__, RUN)
    assert read_model_rows(built[0]) == {
        name: collect_sorted(computed_tables[name]) for name in catalog.MODELS
    }


def test_failed_data_test_is_reported_without_aborting_build(built):
    _, report = built
    assert report.built == list(catalog.MODELS)
    assert len(report.tests) == 22
    failures = [result[:4] for result in report.tests if not result.passed]
    assert failures == [("stage_events", "unique", "event_id", 1)]
    assert not report.passed


def test_reports_read_from_built_warehouse(spark, built):
    root = built[0].root
    assert collect_sorted(
        value.top_users_by_ltv(spark, root, RUN), "channel", "ltv"
    ) == [("Email", 20.0), ("Search", 4.1)]
    assert quality.check_ltv_matches_source(spark, root, Run.of(day(4), 0)).isEmpty()


@settings(max_examples=2)
@given(cut=st.integers(2, 5), overlap=st.integers(0, 1))
def test_incremental_builds_match_full_build(
    spark, bronze, built, tmp_path_factory, cut, overlap
):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("windows")))
    first_window = DateWindow(day(1), day(cut))
    second_window = DateWindow(day(cut + 1 - overlap), day(6))
    for window in (first_window, second_window, first_window):
        build(bronze, warehouse, replace(RUN, window=window), test=False)
    assert read_model_rows(warehouse) == read_model_rows(built[0])


def test_selected_model_requires_materialized_upstream_tables(bronze, warehouse):
    selected_models = catalog.select("daily_revenue_net")
    with pytest.raises(FileNotFoundError, match="amounts_to_euros has not been built"):
        build({}, warehouse, RUN, selected_models)
    build(
        bronze,
        warehouse,
        RUN,
        catalog.select("amounts_to_euros", upstream=True),
        test=False,
    )
    assert build({}, warehouse, RUN, selected_models).built == ["daily_revenue_net"]
    assert collect_sorted(
        warehouse.model("daily_revenue_net").read(), "net_revenue"
    ) == [(-4.0,), (8.1,), (None,)]


def test_select_rejects_unknown_model():
    with pytest.raises(ValueError, match="unknown models"):
        catalog.select("revenue")


def test_interrupted_build_resumes_from_failed_model(bronze, warehouse, built):
    def fail_after_partial_merge(table, df, window):
        table.merge_window(df, DateWindow.of(window.first, 2))
        raise InterruptedError

    patched_models = [
        (
            replace(model, merge=fail_after_partial_merge)
            if model is catalog.LTV_PER_USER
            else model
        )
        for model in VALUE_MODELS
    ]
    with pytest.raises(InterruptedError):
        build(bronze, warehouse, RUN, patched_models, test=False)
    staged_files = warehouse.model("stage_events").read().inputFiles()

    next_day_run = replace(RUN, run_date=day(8))
    assert build(bronze, warehouse, next_day_run, VALUE_MODELS, test=False).built == [
        "ltv_per_user"
    ]
    assert warehouse.model("stage_events").read().inputFiles() == staged_files
    assert read_model_rows(warehouse, VALUE_MODELS) == read_model_rows(
        built[0], VALUE_MODELS
    )
    assert build(bronze, warehouse, RUN, VALUE_MODELS, test=False).resumed == []


def test_full_refresh_removes_rows_deleted_from_source(spark, bronze, warehouse):
    build(bronze, warehouse, RUN, VALUE_MODELS, test=False)
    updated_bronze = bronze | {"raw_events": source(spark, "raw_events", EVENTS[4])}
    refresh_run = replace(RUN, window=DateWindow(day(4), day(5)))
    build(
        updated_bronze,
        warehouse,
        refresh_run,
        VALUE_MODELS,
        full_refresh=True,
        test=False,
    )
    model_rows = read_model_rows(warehouse, VALUE_MODELS)
    assert model_rows["users_first_event"] == [("a", day(5))]
    assert model_rows["daily_active_users"] == [("a", day(5), day(5), 1)]
    assert model_rows["ltv_per_user"] == [("a", "unknown", day(5), -4.0)]


def test_new_loads_are_backfilled_from_earliest_affected_date(bronze, warehouse, built):
    def run_on_day(day_number):
        run = replace(
            RUN,
            window=DateWindow(day(1), day(min(day_number - 1, 6))),
            loaded_before=at(day_number),
        )
        return process_new_loads(bronze, warehouse, run, VALUE_MODELS, test=False)

    assert [run_on_day(day_number) is not None for day_number in (5, 7, 8, 10)] == [
        True,
        True,
        False,
        True,
    ]
    assert collect_sorted(load_log(warehouse).read().drop("model").distinct()) == [
        (at(5), day(1), day(4)),
        (at(7), day(5), day(6)),
        (at(10), day(3), day(6)),
    ]
    assert read_model_rows(warehouse, VALUE_MODELS) == read_model_rows(
        built[0], VALUE_MODELS
    )
