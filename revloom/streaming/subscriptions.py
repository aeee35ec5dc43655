"""Incrementally update monthly recurring revenue (MRR) from a stream of subscription records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from revloom.analytics.subscriptions import current_mrr
from revloom.functions.money import total
from revloom.models.staging import clean_subscriptions
from revloom.period import ALL_TIME, DateWindow
from revloom.plans.merges import merge_subscription_records
from revloom.plans.warehouse import Warehouse
from revloom.sources.tables import WriteDistribution, Partition, Table
from revloom.streaming.gate import open_window_buffer
from revloom.streaming.runner import for_each_batch


def mrr_subtotals(warehouse: Warehouse) -> Table:
    """Return the table of subtotals for current records, partitioned by their creation date, ``event_date``."""
    columns = "plan_id string, status string, currency string, subscriptions bigint, mrr decimal(18,2), event_date date"
    return warehouse.table(
        "gold",
        "live_mrr_subtotals",
        columns,
        "event_date",
        layout=WriteDistribution.SUMMARY,
    )


def mrr_totals(warehouse: Warehouse) -> DataFrame:
    groups = mrr_subtotals(warehouse).read().groupBy("plan_id", "status", "currency")
    return groups.agg(
        F.sum("subscriptions").alias("subscriptions"), total("mrr").alias("mrr")
    )


def update_mrr_totals(
    raw_df: DataFrame, warehouse: Warehouse, window: DateWindow
) -> DataStreamWriter:
    """Incrementally update ``mrr_totals`` from records that may arrive out of order.

    Each micro-batch is upserted into the table of current records, where only newer records replace
    existing ones. Subtotals are recomputed for just the rewritten partitions, which also removes a
    subscription from its previous group when its group changes.
    """

    def recompute_subtotals(current_df: DataFrame, days: set[Partition]) -> None:
        mrr_subtotals(warehouse).replace_partitions(
            current_mrr(current_df, "event_date"), days
        )

    def upsert_records(records: DataFrame, _: set[Partition]) -> None:
        merge_subscription_records(warehouse, records, recompute_subtotals)

    records = clean_subscriptions(raw_df, ALL_TIME)
    buffer = open_window_buffer(
        warehouse, "mrr_totals", records.schema, window, upsert_records
    )
    return for_each_batch(
        records, warehouse, "mrr_totals", lambda batch, _: buffer.admit(batch)
    )
