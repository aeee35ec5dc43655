"""Running aggregates and previous/next values for keys too large for one task.

A window partitioned by key sends all of a key's rows to one task. ``with_window_measures`` splits each
key into ordered slices and combines them through a single summary row per slice. Each window partition
holds at most one slice of a key, or one row for each of its slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revloom.functions.dates import MINUTE, time_bucket

_SLICE = "_slice"
_IS_FIRST_IN_SLICE = "_leads_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class Measure:
    """A decomposable window aggregate whose frame ends at offset ``reach`` from the current row.

    ``combine`` merges the partial result for the current slice with the result for the other slices.
    """

    value: str | Column
    aggregate: Callable[[str | Column], Column]
    combine: Callable[[Column, Column], Column]
    reach: int
    backwards: bool = False


def running_sum(value: str | Column) -> Measure:
    """Return a measure for the sum through the current row, or 0 if all values so far are null."""
    zero = F.lit(0)
    return Measure(
        value,
        F.sum,
        lambda slice_sum, prior_sum: F.coalesce(slice_sum, zero)
        + F.coalesce(prior_sum, zero),
        0,
    )


def running_min(value: str | Column) -> Measure:
    """Return a measure for the minimum non-null value through the current row."""
    return Measure(value, F.min, F.least, 0)


def key_total(value: str | Column) -> Measure:
    """Return a measure for the sum over all rows of the key."""
    return Measure(value, F.sum, lambda slice_sum, total_sum: total_sum, _LAST)


def previous_non_null(value: str | Column) -> Measure:
    """Return a measure for the nearest non-null value before the current row."""
    return Measure(value, _last_non_null, F.coalesce, -1)


def next_non_null(value: str | Column) -> Measure:
    """Return a measure for the nearest non-null value after the current row."""
    return Measure(value, _last_non_null, F.coalesce, -1, backwards=True)


def time_slice(timestamp: str | Column) -> Column:
    """Bucket timestamps into ten-minute slices, spreading a hot key over about 50,000 slices per year."""
    return time_bucket(timestamp, 10 * MINUTE)


def with_window_measures(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    slice_by: Column | None,
    **measures: Measure,
) -> DataFrame:
    """Add a column for each measure, computed over each key's rows in ascending ``order``.

    ``order`` must be unique within a key, and ``slice_by`` must be non-null and non-decreasing in that
    order. Pre-aggregate tied rows, since slicing cannot separate them. For keys known to be small,
    set ``slice_by`` to ``None`` to use one shuffle instead of three.
    """
    if slice_by is None:
        return rows.withColumns(
            {
                name: _unsliced_window_expr(measure, key, order)
                for name, measure in measures.items()
            }
        )

    def slice_window(descending: bool = False) -> WindowSpec:
        return Window.partitionBy(*key, _SLICE).orderBy(
            *_sort_columns(order, descending)
        )

    def cross_slice_window(descending: bool) -> WindowSpec:
        slice_unless_first = F.when(~F.col(_IS_FIRST_IN_SLICE), F.col(_SLICE))
        return Window.partitionBy(*key, slice_unless_first).orderBy(
            *_sort_columns([_SLICE], descending)
        )

    slice_summaries = {}
    cross_slice_summaries = {}
    results = {}
    for name, measure in measures.items():
        summary_col = f"_{name}_summary"
        current_slice = slice_window(measure.backwards)
        other_slices = cross_slice_window(measure.backwards).rowsBetween(
            _FIRST, _LAST if measure.reach == _LAST else -1
        )
        slice_summaries[summary_col] = F.when(
            F.col(_IS_FIRST_IN_SLICE),
            measure.aggregate(measure.value).over(
                current_slice.rowsBetween(_FIRST, _LAST)
            ),
        )
        cross_slice_summaries[summary_col] = measure.aggregate(summary_col).over(
            other_slices
        )
        results[name] = measure.combine(
            measure.aggregate(measure.value).over(
                current_slice.rowsBetween(_FIRST, measure.reach)
            ),
            _last_non_null(summary_col).over(slice_window().rowsBetween(_FIRST, _LAST)),
        )

    return (
        rows.withColumn(_SLICE, slice_by)
        .withColumn(_IS_FIRST_IN_SLICE, F.row_number().over(slice_window()) == 1)
        .withColumns(slice_summaries)
        .withColumns(cross_slice_summaries)
        .withColumns(results)
        .drop(_SLICE, _IS_FIRST_IN_SLICE, *slice_summaries)
    )


def value_ranks(rows: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Return the rank range of each distinct non-null numeric value within its key.

    Rows with the same ``value`` occupy the 1-based positions ``first_position`` to ``last_position``
    out of ``row_count``. This allows exact quantiles without collecting a key's values.
    """
    counts = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*key, value)
        .agg(F.count("*").alias("_rows"))
    )
    log_bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * 1000)
    ranked = with_window_measures(
        counts,
        key,
        [value],
        log_bucket,
        last_position=running_sum("_rows"),
        row_count=key_total("_rows"),
    )
    return ranked.withColumn(
        "first_position", F.col("last_position") - F.col("_rows") + 1
    ).drop("_rows")


def _unsliced_window_expr(
    measure: Measure, key: Sequence[str], order: Sequence[str]
) -> Column:
    window_spec = Window.partitionBy(*key).orderBy(
        *_sort_columns(order, measure.backwards)
    )
    result = measure.aggregate(measure.value).over(
        window_spec.rowsBetween(_FIRST, measure.reach)
    )
    return result if measure.reach == _LAST else measure.combine(result, F.lit(None))


def _last_non_null(value: str | Column) -> Column:
    return F.last(value, ignorenulls=True)


def _sort_columns(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.desc(name) if descending else F.asc(name) for name in order]
