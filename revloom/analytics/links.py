"""Purchase reference chains and identity resolution for linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.money import sum_or_zero
from revloom.models.currency import is_purchase, is_refund, is_purchase_or_refund
from revloom.models.ltv import final_ltv
from revloom.operators.dedupe import keep_first_per_key
from revloom.operators.graph import connected_components, find_roots
from revloom.operators.joins import salted_join
from revloom.session import run_in_parallel
from revloom.sources.scratch import materialize, materialize_with_count


def purchase_chain_roots(events: DataFrame) -> DataFrame:
    """Resolve each purchase or refund id to its root event. The root is null if its references lead to a cycle."""
    transactions = events.filter(is_purchase_or_refund()).select(
        "event_id", "o_ts", "user_id", "event_type", "refers_to_event_id"
    )
    nodes = keep_first_per_key(
        transactions, ["event_id"], ["o_ts", "user_id", "event_type"]
    )
    node_roots = find_roots(
        nodes.select(
            F.col("event_id").alias("node"), F.col("refers_to_event_id").alias("parent")
        )
    )
    chain_sizes = node_roots.groupBy("root").agg(F.count("*").alias("chain_size"))
    return salted_join(node_roots, chain_sizes, ["root"], "left").select(
        F.col("node").alias("event_id"),
        F.col("root").alias("root_event_id"),
        F.col("depth").cast("int").alias("depth"),
        "chain_size",
        F.col("root").isNull().alias("in_loop"),
    )


def account_links(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Build edges between users who share a subscription, or a purchase and its refunds.

    Each user is linked to the smallest user id on the shared entity, which avoids generating all pairs.
    """
    subscribers = subscriptions.select(
        F.lit("subscription").alias("kind"),
        F.col("subscription_id").alias("shared_id"),
        "user_id",
        F.lit(True).alias("holds"),
        F.lit(True).alias("claims"),
    )
    purchase_id = F.when(is_purchase(), F.col("event_id")).otherwise(
        F.col("refers_to_event_id")
    )
    transaction_users = events.filter(
        is_purchase_or_refund() & (purchase_id != "")
    ).select(
        F.lit("purchase").alias("kind"),
        purchase_id.alias("shared_id"),
        "user_id",
        is_purchase().alias("holds"),
        is_refund().alias("claims"),
    )
    entity_users, entity_user_count = materialize_with_count(
        subscribers.unionByName(transaction_users).distinct(), "parties"
    )
    is_shared = (
        F.max("holds") & F.max("claims") & (F.min("user_id") != F.max("user_id"))
    )
    entities = entity_users.groupBy("kind", "shared_id").agg(
        F.min("user_id").alias("hub"), is_shared.alias("joint")
    )
    return salted_join(
        entity_users,
        entities.filter("joint"),
        ["kind", "shared_id"],
        row_count=entity_user_count,
    ).select("user_id", "hub")


def linked_account_ltv(
    events: DataFrame, subscriptions: DataFrame, amounts: DataFrame
) -> DataFrame:
    """Every user with the group of accounts that links connect them to, and its size and lifetime value."""
    all_users = (
        events.select("user_id")
        .distinct()
        .union(subscriptions.select("user_id").distinct())
        .distinct()
    )
    components, user_ltv = run_in_parallel(
        events.sparkSession,
        lambda: connected_components(
            account_links(events, subscriptions)
        ).withColumnRenamed("node", "user_id"),
        lambda: materialize(
            all_users.join(final_ltv(amounts), "user_id", "left"), "user-values"
        ),
    )
    group_id = F.coalesce("component", "user_id").alias("group_id")
    members, member_count = materialize_with_count(
        user_ltv.join(components, "user_id", "left").select("user_id", group_id, "ltv"),
        "members",
    )
    totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), sum_or_zero("ltv").alias("group_ltv")
    )
    return salted_join(
        members.drop("ltv"), totals, ["group_id"], row_count=member_count
    )
