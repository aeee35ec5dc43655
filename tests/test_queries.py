"""Compare each built-in query with its reference SQL on sample data, edge cases and empty tables."""

import pytest

from revloom.cli import all_queries
from revloom.queries.statements import SQL_FOLDER, Statements
from tests.comparing import assert_same_rows, computed_ahead, run_sql
from tests.test_successive_runs import STATEMENTS as SUCCESSIVE_RUNS

QUERIES = all_queries()
STATEMENTS = Statements(SQL_FOLDER)


@pytest.fixture(scope="module")
def results(request, spark, inputs):
    def run_query(name, data):
        return QUERIES[name](spark, inputs[data]).toArrow()

    with computed_ahead(request, run_query, "name", "data") as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
@pytest.mark.parametrize("data", ["sf0.001", "awkward", "empty"])
def test_query_matches_reference_sql(results, inputs, name, data):
    assert_same_rows(
        results[name, data].result(), run_sql(STATEMENTS[name], inputs[data])
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name not in STATEMENTS and name not in SUCCESSIVE_RUNS
    ],
)
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_estimate_is_empty_iff_input_is_empty(results, name, data):
    assert (results[name, data].result().num_rows == 0) == (data == "empty")
