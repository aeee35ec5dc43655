"""Compare the warehouse state reported after each successive run with reference SQL for a full build."""

import pyarrow as pa
import pytest

from revloom.cli import all_queries
from revloom.queries.builds import GROWING_WINDOWS
from revloom.queries.statements import SQL_FOLDER, Statements
from tests.comparing import assert_same_rows, computed_ahead, run_sql

SQL = Statements(SQL_FOLDER)
FAILURES = f"select model, sum(failures)::bigint as failures from ({SQL['run_data_tests']}) group by model"


def incremental_build_sql(number: int, end_date: str) -> str:
    statement = f"""
        select {number} as run_number, totals.*, coalesce(failures, 0) as test_failures
        from ({SQL["table_totals"]}) totals left join ({FAILURES}) using (model)"""
    return statement.replace("2026-02-09", "2026-02-10").replace("2026-02-10", end_date)


def rebuild_sql(number: int, rebuilt_pattern: str, **reloaded_sources: str) -> str:
    ctes = ", ".join(
        f"{name} as (from ({SQL[query]}) where not is_corrupt)"
        for name, query in reloaded_sources.items()
    )
    return f"""{ctes and "with"} {ctes}
        select {number} as run_number, model, regexp_matches(model, '{rebuilt_pattern}') as rebuilt, row_count, control_total
        from ({SQL["table_totals"]})"""


def with_fifth_week(statement: str) -> str:
    retention_expr = "((200 * nullif(count(distinct user_id) filter (week = 5), 0) + count(distinct user_id))"
    retention_expr += " // (2 * count(distinct user_id)) * 0.01)"
    extended_sql = statement.replace("+ 28", "+ 35").replace(
        "as week_4", f"as week_4, {retention_expr} as week_5"
    )
    return extended_sql.replace("week_4]", "week_4, week_5]")


RELOADED = {"marketing_spend": "load_spend_files", "currency_rates": "load_rate_files"}
STATEMENTS = {
    "grow_all_layers": [
        incremental_build_sql(number, str(window.last))
        for number, window in enumerate(GROWING_WINDOWS, 1)
    ],
    "rebuild_affected_models": [
        rebuild_sql(1, "."),
        rebuild_sql(2, "spend|cac", marketing_spend="load_spend_files"),
        rebuild_sql(3, "rates|euros|revenue|ltv", **RELOADED),
        with_fifth_week(rebuild_sql(4, "retention", **RELOADED)),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, inputs):
    def run_query(name, data):
        return all_queries()[name](spark, inputs[data]).toArrow()

    with computed_ahead(request, run_query, "name", "data") as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_tables_match_full_build_after_each_run(results, inputs, name, data):
    expected = pa.concat_tables(
        run_sql(statement, inputs[data]) for statement in STATEMENTS[name]
    )
    assert_same_rows(results[name, data].result(), expected)
