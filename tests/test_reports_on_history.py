"""Test that warehouse reports for a recent window match the reports for the full period."""

import pyarrow as pa
import pytest

from revloom.cli import all_queries
from revloom.period import DateWindow, Run
from revloom.plans.build import build
from revloom.plans.warehouse import Warehouse
from revloom.queries import DEFAULT_RUN
from revloom.queries.statements import SQL_FOLDER, Statements
from revloom.sources.bronze import read_bronze
from tests.comparing import assert_same_rows, computed_ahead, run_sql

LAST_WEEK_RUN = Run(
    DateWindow.between("2026-02-04", "2026-02-10"),
    DateWindow.between("2026-02-04", "2026-02-09"),
)

# For each report, the predicate that selects the last week's rows from the full-period output.
EXPECTED_ROWS = {
    "daily_kpi_summary": "event_date >= '2026-02-04'",
    "rolling_active_users": "event_date >= '2026-02-04'",
    "reconcile_net_revenue_with_ltv": "event_date >= '2026-02-04'",
    "revenue_by_subscriber_state": "event_date >= '2026-02-04'",
    "cac_payback": "event_date >= '2026-02-04'",
    "amounts_at_last_known_rate": "o_ts >= '2026-02-04'",
    "mrr_by_plan_in_euros": "date_day >= '2026-02-04'",
    "mrr_movements": "date_day >= '2026-02-04'",
    "recurring_revenue_retention": "date_day >= '2026-02-04'",
    "weekly_growth_accounting": "week_start >= '2026-02-02'",
    "channel_unit_economics": "true",
    "cohort_ltv_curve": "true",
    "ltv_deciles": "true",
    "match_refunds_to_purchases": "true",
    "overlapping_subscriptions": "true",
    "retention_by_channel": "true",
}


@pytest.fixture(scope="module")
def history(spark, inputs, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("history")))
    build(read_bronze(spark, inputs["awkward"]), warehouse, DEFAULT_RUN, test=False)
    return warehouse


@pytest.fixture(scope="module")
def results(request, spark, history):
    def run_query(name):
        return all_queries()[name](spark, history.root, LAST_WEEK_RUN).toArrow()

    with computed_ahead(request, run_query, "name") as futures:
        yield futures


def without_window_totals(table: pa.Table) -> pa.Table:
    """Drop ``net_revenue_to_date``, which accumulates from the window start and is expected to differ."""
    return table.select(
        [column for column in table.column_names if column != "net_revenue_to_date"]
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_short_window_report_matches_full_period(results, inputs, name):
    statement = (
        f"select * from ({Statements(SQL_FOLDER)[name]}) where {EXPECTED_ROWS[name]}"
    )
    expected = run_sql(statement, inputs["awkward"])
    assert_same_rows(
        without_window_totals(results[name,].result()), without_window_totals(expected)
    )


def test_short_window_forecast_trains_on_stored_history(spark, inputs, history):
    forecast = all_queries()["forecast_daily_revenue"]
    assert_same_rows(
        forecast(spark, history.root, LAST_WEEK_RUN).toArrow(),
        forecast(spark, inputs["awkward"]).toArrow(),
    )
