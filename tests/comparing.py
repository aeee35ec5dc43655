"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest

from revloom.sources.bronze import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sorted_rows(table: pa.Table, float_mask: list[bool]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        """Sort by non-float columns first so that floating-point error does not change the order."""
        cells = sorted(zip(float_mask, row), key=lambda cell: cell[0])
        return [(value is None, value) for _, value in cells]

    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=sort_key,
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Floats must match to nine digits, other values exactly."""
    assert actual.column_names == expected.column_names
    float_mask = [pa.types.is_floating(field.type) for field in actual.schema]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, float_mask), _sorted_rows(expected, float_mask)
    ):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(float(value), rel=1e-9, abs=1e-12)
                    if is_float and value is not None
                    else value
                )
                for is_float, value in zip(float_mask, expected_row)
            )
            assert actual_row == tuple(approx_values)
    assert actual.num_rows == expected.num_rows


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, compute: Callable, *names: str
) -> Iterator[dict[tuple, Future]]:
    """Submit ``compute`` with the named parameters of each selected test that uses the requesting fixture.

    Small queries leave most cores idle, so several run concurrently in a thread pool.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        tuple(item.callspec.params[name] for name in names)
        for item in tests
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(compute, *case) for case in dict.fromkeys(cases)}
        pool.shutdown(cancel_futures=True)
