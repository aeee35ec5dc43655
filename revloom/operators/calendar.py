"""Gap-free daily tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revloom.functions.dates import explode_date_range
from revloom.period import DateWindow


def side_by_side(window: DateWindow, *daily_tables: DataFrame) -> DataFrame:
    """Left join daily tables to the window's date spine on ``event_date``, leaving nulls for missing dates."""
    result = window.calendar(daily_tables[0].sparkSession)
    for table in daily_tables:
        result = result.join(table, "event_date", "left")
    return result


def cumulative_window(order_col: str, *key: str) -> WindowSpec:
    """Return a window spec through the current row, for tables already aggregated to one row per key and day."""
    return (
        Window.partitionBy(*key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def forward_fill(
    df: DataFrame,
    key: Sequence[str],
    valid_from_col: str,
    window: DateWindow,
    output_col: str,
) -> DataFrame:
    """Forward-fill each row daily within the window, from ``valid_from_col`` until its key's next row.

    ``df`` must have at most one row per key and day. The generated dates go in ``output_col``, so an
    equi-join on that column acts as an as-of join.
    """
    next_date = F.lead(valid_from_col).over(
        Window.partitionBy(*key).orderBy(valid_from_col)
    )
    intervals = df.withColumn(
        "_holds_to", F.least(F.date_sub(next_date, 1), F.lit(window.last))
    )
    dates = explode_date_range(
        F.greatest(valid_from_col, F.lit(window.first)), F.col("_holds_to")
    )
    return intervals.withColumn(output_col, dates).drop("_holds_to")
