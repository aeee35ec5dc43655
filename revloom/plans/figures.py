"""Reconciliation metrics from the stored tables, for comparing a warehouse before and after a run."""

from collections.abc import Callable
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.money import total
from revloom.operators.calendar import side_by_side
from revloom.period import DateWindow
from revloom.plans.catalog import MODELS, Model
from revloom.plans.warehouse import Warehouse

# Metric column prefixes for models whose metric is a ratio rather than an amount.
_METRICS = {
    "cac_by_channel": "cac",
    "weekly_cohort_retention": "week_",
    "ltv_cac_ratio": "ltv_cac_ratio",
}
_CONTROL_TOTAL_TYPE = "decimal(28,4)"


class DailyMetric(NamedTuple):
    """A daily aggregate over a model. On days without rows, counts are 0 and amounts are null."""

    model: str
    aggregate: Callable[[], Column]
    is_count: bool = True
    day: str = "event_date"


def _rows() -> Column:
    return F.count("*")


DAILY_METRICS = {
    "staged_events": DailyMetric("stage_events", _rows),
    "active_users": DailyMetric("daily_active_users", _rows),
    "new_users": DailyMetric("daily_active_users", lambda: F.sum("is_new_user")),
    "ledger_rows": DailyMetric("mrr_daily", _rows, day="date_day"),
    "acquired_users": DailyMetric("cac_by_channel", lambda: F.sum("new_user_count")),
    "gross_revenue": DailyMetric(
        "daily_revenue_gross", lambda: total("gross_revenue"), is_count=False
    ),
    "net_revenue": DailyMetric(
        "daily_revenue_net", lambda: total("net_revenue"), is_count=False
    ),
    "ltv_rows": DailyMetric("ltv_per_user", _rows),
    "total_ltv": DailyMetric("ltv_per_user", lambda: total("ltv"), is_count=False),
}


def daily_metrics(warehouse: Warehouse, window: DateWindow, *names: str) -> DataFrame:
    """Return one row per day in the window with the named ``DAILY_METRICS``. Each table is read once."""

    def get_source_key(name: str) -> tuple[str, str]:
        return DAILY_METRICS[name].model, DAILY_METRICS[name].day

    def read_model(model: str, date_column: str) -> DataFrame:
        table = warehouse.model(model)
        return table.read(window.days() if date_column == table.partition_by else None)

    metric_dfs = [
        read_model(model, date_column)
        .groupBy(F.col(date_column).alias("event_date"))
        .agg(*(DAILY_METRICS[name].aggregate().alias(name) for name in group))
        for (model, date_column), group in groupby(
            sorted(names, key=get_source_key), get_source_key
        )
    ]
    count_columns = [name for name in names if DAILY_METRICS[name].is_count]
    return (
        side_by_side(window, *metric_dfs)
        .fillna(0, count_columns)
        .select("event_date", *names)
    )


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return each model's full-table ``row_count`` and ``control_total``, the sum of its metric columns."""

    def compute_totals(model: Model) -> DataFrame:
        rows = warehouse.model(model.name).read()
        prefix = _METRICS.get(model.name, model.control_column)
        sums = F.array_compact(
            F.array(
                *(
                    F.sum(name)
                    for name in rows.columns
                    if prefix and name.startswith(prefix)
                )
            )
        )
        grand_total = F.aggregate(
            sums,
            F.lit(0).cast(_CONTROL_TOTAL_TYPE),
            lambda acc, x: (acc + x).cast(_CONTROL_TOTAL_TYPE),
        )
        control_total = F.when(F.size(sums) > 0, grand_total).alias("control_total")
        return rows.agg(
            F.lit(model.name).alias("model"),
            F.count("*").alias("row_count"),
            control_total,
        )

    return reduce(
        DataFrame.union,
        (compute_totals(model) for model in MODELS.values() if not model.index_of),
    )
