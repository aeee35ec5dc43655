"""Daily revenue, lifetime value and refund matching, kept current from a feed of staged events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from revloom.functions.dates import DAY
from revloom.functions.money import total
from revloom.models.currency import (
    convert_to_euros,
    euro_rates,
    is_purchase,
    is_refund,
    is_purchase_or_refund,
)
from revloom.models.revenue import gross_amount, lifetime_amount, net_amount
from revloom.models.staging import UNKNOWN_CHANNEL
from revloom.models.users import earliest_signup, is_signup
from revloom.operators.joins import prefilter_by_keys, salted_join
from revloom.plans.warehouse import Warehouse
from revloom.sources.scratch import cached
from revloom.sources.tables import WriteDistribution, Table
from revloom.streaming.changelog import METADATA_COLUMNS, Changelog
from revloom.streaming.runner import for_each_batch
from revloom.streaming.staging import EventFeed

REFUND_DAYS = 14

_REFUND_KEY = ["refund_date", "refund_id", "user_id", "refund_ts"]


def daily_revenue(warehouse: Warehouse) -> Table:
    schema_ddl = """event_date date, purchases bigint, refunds bigint, gross_revenue decimal(18,2),
        net_revenue decimal(18,2)"""
    return warehouse.table(
        "gold",
        "live_daily_revenue",
        schema_ddl,
        "event_date",
        layout=WriteDistribution.SUMMARY,
    )


def update_daily_revenue(feed: EventFeed, rates: DataFrame) -> DataStreamWriter:
    """Return a writer that maintains ``daily_revenue``. State is one row per day, and changed days are overwritten."""
    transactions = convert_to_euros(
        feed.follow().filter(is_purchase_or_refund()), euro_rates(rates)
    )
    daily_totals = transactions.groupBy("event_date").agg(
        F.count_if(is_purchase()).alias("purchases"),
        F.count_if(is_refund()).alias("refunds"),
        total(gross_amount()).alias("gross_revenue"),
        total(net_amount()).alias("net_revenue"),
    )
    table = daily_revenue(feed.warehouse)
    return for_each_batch(
        daily_totals,
        feed.warehouse,
        "daily_revenue",
        lambda batch_df, _: table.replace_partitions(batch_df),
    )


def user_ltv(warehouse: Warehouse) -> Changelog:
    schema_ddl = f"""user_id string, channel string, ltv decimal(18,2), purchases bigint, refunds bigint,
        last_money_ts timestamp, {METADATA_COLUMNS}"""
    return Changelog(
        warehouse.table(
            "gold",
            "live_user_ltv",
            schema_ddl,
            "slot",
            layout=WriteDistribution.SHUFFLED,
        ),
        ["user_id"],
    )


def update_user_ltv(feed: EventFeed, rates: DataFrame) -> DataStreamWriter:
    """Return a writer that maintains ``user_ltv``. State is one row per user, so a late signup still sets the channel."""
    events = convert_to_euros(
        feed.follow().filter(is_purchase_or_refund() | is_signup()), euro_rates(rates)
    )
    user_totals = events.groupBy("user_id").agg(
        F.coalesce(earliest_signup()["channel"], F.lit(UNKNOWN_CHANNEL)).alias(
            "channel"
        ),
        total(lifetime_amount()).alias("ltv"),
        F.count_if(is_purchase()).alias("purchases"),
        F.count_if(is_refund()).alias("refunds"),
        F.max(F.when(is_purchase_or_refund(), F.col("o_ts"))).alias("last_money_ts"),
    )
    buyers = user_totals.filter(F.col("last_money_ts").isNotNull())
    return for_each_batch(
        buyers, feed.warehouse, "user_ltv", user_ltv(feed.warehouse).upsert
    )


def refund_matches(warehouse: Warehouse) -> Table:
    schema_ddl = """refund_id string, user_id string, refund_ts timestamp, refund_amount double, purchase_id string,
        purchase_ts timestamp, purchase_amount double, refund_date date"""
    return warehouse.table("gold", "live_refund_matches", schema_ddl, "refund_date")


def match_refunds(
    refunds: DataFrame, purchases: DataFrame, refund_count: int | None = None
) -> DataFrame:
    """Left join each refund to the purchases it references, made by the same user 0 to 14 days earlier.

    An unmatched refund produces one row with null purchase columns.
    """
    refunds_df = refunds.select(
        F.col("event_id").alias("refund_id"),
        "user_id",
        F.col("o_ts").alias("refund_ts"),
        F.col("amount").alias("refund_amount"),
        F.col("event_date").alias("refund_date"),
        F.col("refers_to_event_id").alias("named_id"),
    )
    purchases_df = purchases.select(
        F.col("event_id").alias("named_id"),
        "user_id",
        F.col("event_id").alias("purchase_id"),
        F.col("o_ts").alias("purchase_ts"),
        F.col("amount").alias("purchase_amount"),
    )
    in_refund_window = (
        F.unix_micros("refund_ts") - F.unix_micros("purchase_ts")
    ).between(0, REFUND_DAYS * DAY)
    return salted_join(
        refunds_df,
        purchases_df,
        ["named_id", "user_id"],
        "left",
        refund_count,
        in_refund_window,
    ).drop("named_id")


def update_refund_matches(feed: EventFeed) -> DataStreamWriter:
    """Return a writer that maintains ``refund_matches``, whether a refund or its purchase arrives first.

    Each micro-batch rematches only its own refunds and those that reference one of its purchases. A refund
    therefore appears immediately as unmatched and is updated when its purchase arrives. A stream-stream
    outer join would not emit it until the watermark passed, which never happens at the end of the stream.
    """
    events_table = feed.table
    matches_table = refund_matches(feed.warehouse)
    join_keys = ["link_id", "user_id"]

    def add_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "link_id",
            F.when(is_refund(), F.col("refers_to_event_id")).otherwise(
                F.col("event_id")
            ),
        )

    def find_candidates(
        df: DataFrame, event_filter: Column, direction: int
    ) -> tuple[DataFrame, int]:
        """Return stored events that may match ``df``, looking ahead (+1) or back (-1), and the row count of ``df``."""
        daily_counts = dict(df.groupBy("event_date").count().collect())
        days = {
            day + timedelta(direction * offset)
            for day in daily_counts
            for offset in range(REFUND_DAYS + 1)
        }
        row_count = sum(daily_counts.values())
        return (
            prefilter_by_keys(
                add_join_key(events_table.read(days).filter(event_filter)),
                df,
                join_keys,
                row_count,
            ),
            row_count,
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(add_join_key(batch_df)) as new_events:
            affected_refunds, _ = find_candidates(
                new_events.filter(is_purchase()), is_refund(), +1
            )
            with cached(
                new_events.filter(is_refund()).unionByName(affected_refunds).distinct()
            ) as refunds:
                purchases, refund_count = find_candidates(refunds, is_purchase(), -1)
                if refund_count:
                    matches_table.upsert(
                        match_refunds(refunds, purchases, refund_count), _REFUND_KEY
                    )

    return for_each_batch(
        feed.follow().filter(is_purchase_or_refund()),
        feed.warehouse,
        "refund_matches",
        process_batch,
    )
