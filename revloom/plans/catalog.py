"""Catalog of stored models, with their dependencies, schemas and merge strategies."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.models import (
    acquisition,
    currency,
    ltv,
    retention,
    revenue,
    staging,
    users,
)
from revloom.period import RETENTION_WEEKS, DateWindow, Run
from revloom.plans import ledger
from revloom.sources.bronze import SOURCE_FIELDS
from revloom.sources.tables import WriteDistribution, Table

if TYPE_CHECKING:
    from revloom.plans.warehouse import Tables, Warehouse


def _run_window(run: Run) -> DateWindow:
    return run.window


def _whole_table(run: Run) -> None:
    return None


def _open_cohort_window(run: Run) -> DateWindow:
    return retention.affected_cohort_window(run.window, run.retention_weeks)


def _no_columns(run: Run) -> Mapping[str, str]:
    return {}


def _event_fields(run: Run) -> Mapping[str, str]:
    return dict.fromkeys(run.added_fields, "string")


def _extra_week_columns(run: Run) -> Mapping[str, str]:
    return {
        f"week_{week + 1}": retention.RETENTION_RATE_TYPE
        for week in range(RETENTION_WEEKS, run.retention_weeks)
    }


def _overwrite_scope(table: Table, rows: DataFrame, scope: DateWindow | None) -> None:
    if scope is None:
        table.replace(rows)
    else:
        table.merge_window(rows, scope)


def _upsert_first_events(
    table: Table, rows: DataFrame, scope: DateWindow | None
) -> None:
    """Upsert users, keeping the earliest first event date. Existing users are never deleted."""
    table.upsert_better(rows, ["user_id"], ["first_event_date"])


@dataclass(frozen=True)
class Model:
    """The definition of a stored table and how a run updates it.

    ``rows`` computes the run's output from the tables named in ``reads``. ``scope`` returns the
    partition range the run owns, or None for the whole table, and ``merge`` writes the rows.
    ``afterwards`` is a post-write hook that syncs other partitions, and ``added_columns`` returns the
    columns a run adds to the declared schema. ``control_column`` is summed for the control total reported
    after a build. A model that is an ``index_of`` another is always built with it and is excluded from reports.
    """

    name: str
    layer: str
    reads: tuple[str, ...]
    columns: str
    rows: Callable[[Tables], DataFrame]
    partition_by: str | None = "event_date"
    layout: WriteDistribution = WriteDistribution.BALANCED
    cluster_by: str | None = None
    scope: Callable[[Run], DateWindow | None] = _run_window
    merge: Callable[[Table, DataFrame, DateWindow | None], None] = _overwrite_scope
    afterwards: Callable[[Warehouse, Tables], None] | None = None
    added_columns: Callable[[Run], Mapping[str, str]] = _no_columns
    control_column: str | None = None
    index_of: str | None = None


def _retention(tables: Tables) -> DataFrame:
    """Recompute whole cohorts. This needs five weeks of activity, so prefer stored daily active users to events."""
    cohort_window = _open_cohort_window(tables.run)
    weeks = tables.run.retention_weeks
    activity_window = retention.cohort_event_window(cohort_window, weeks)
    activity = tables.during("stage_events", activity_window)
    if tables.is_stored("daily_active_users"):
        active_users = tables.during("daily_active_users", activity_window).select(
            "user_id", "event_date"
        )
        activity = activity.filter(users.is_signup()).unionByName(
            active_users, allowMissingColumns=True
        )
    null_week_columns = {
        f"week_{week + 1}": F.lit(None) for week in range(weeks, RETENTION_WEEKS)
    }
    return retention.compute_cohort_retention(
        activity, cohort_window, weeks
    ).withColumns(null_week_columns)


def _active_users(tables: Tables) -> DataFrame:
    """Compute daily active users. If first event dates are not stored, derive them from the window's events alone."""
    first_events = (
        tables["users_first_event"] if tables.is_stored("users_first_event") else None
    )
    return users.daily_active_users(tables["stage_events"], first_events)


def _acquisition_cost(tables: Tables) -> DataFrame:
    """Compute CAC by channel. If first event dates are not stored, derive them and signups in one scan of the window."""
    spend = tables["stage_marketing_spend"]
    if not tables.is_stored("users_first_event"):
        return acquisition.cac_by_channel(
            spend,
            staging.stage_signups_and_days(tables["raw_events"], tables.run.window),
        )
    return acquisition.cac_by_channel(
        spend,
        tables.signup_events,
        tables.during("users_first_event", tables.run.window),
    )


def _sales(tables: Tables) -> DataFrame:
    """Return the window's euro amounts and all signups. If neither is stored, they are staged together."""
    if tables.is_stored("amounts_to_euros"):
        return ltv.union_signups(tables["amounts_to_euros"], tables.signup_events)
    events = tables["stage_events"].filter(
        currency.is_purchase_or_refund() | users.is_signup()
    )
    return currency.convert_to_euros(
        events, currency.euro_rates(tables["stage_currency_rates"])
    )


def _lifetime_value(tables: Tables) -> DataFrame:
    """Compute LTV per user. Snapshots include every user, so only the last one before the window is needed."""
    return ltv.ltv_per_user(
        _sales(tables), tables.run.window, tables.last_day_before_window("ltv_per_user")
    )


def _ltv_cac_ratio(tables: Tables) -> DataFrame:
    is_stored = tables.is_stored("ltv_per_user")
    ltv_df = (
        tables["ltv_per_user"]
        if is_stored
        else ltv.ltv_per_channel(_sales(tables), tables.run.window)
    )
    return acquisition.ltv_cac_ratio(ltv_df, tables["cac_by_channel"])


STAGE_EVENTS = Model(
    "stage_events",
    "silver",
    reads=("raw_events",),
    columns="""event_id string, user_id string, refers_to_event_id string, channel string, event_type string,
        page string, schema_version string, amount double, currency string, tax double, o_ts timestamp,
        event_date date""",
    rows=lambda tables: staging.stage_events(
        tables["raw_events"], tables.run.window, carry=tables.run.added_fields
    ),
    layout=WriteDistribution.SHUFFLED,
    cluster_by="event_type",
    added_columns=_event_fields,
)
# Partitioned by date, so restaging a date also updates or deletes its signups.
USER_SIGNUPS = Model(
    "user_signups",
    "silver",
    reads=("stage_events",),
    columns="user_id string, o_ts timestamp, event_id string, channel string, event_date date",
    rows=lambda tables: users.daily_signups(tables["stage_events"]),
    layout=WriteDistribution.SHUFFLED,
    index_of="stage_events",
)
STAGE_SUBSCRIPTIONS = Model(
    "stage_subscriptions",
    "silver",
    reads=("raw_subscriptions",),
    columns="""subscription_id string, user_id string, plan_id string, price double, status string,
        currency string, start_date date, created_at timestamp, event_date date, end_date date""",
    rows=lambda tables: staging.stage_subscriptions(
        tables["raw_subscriptions"], tables.run.window
    ),
)
STAGE_MARKETING_SPEND = Model(
    "stage_marketing_spend",
    "silver",
    reads=("marketing_spend",),
    columns="spend_date date, channel string, spend double, event_date date",
    rows=lambda tables: staging.stage_marketing_spend(
        tables["marketing_spend"], tables.run.window, tables.run.run_date
    ),
    partition_by="spend_date",
    layout=WriteDistribution.SUMMARY,
)
STAGE_CURRENCY_RATES = Model(
    "stage_currency_rates",
    "silver",
    reads=("currency_rates",),
    columns="rate_date date, from_currency string, to_currency string, rate double",
    rows=lambda tables: staging.stage_currency_rates(tables["currency_rates"]),
    partition_by=None,
    scope=_whole_table,
)
AMOUNTS_TO_EUROS = Model(
    "amounts_to_euros",
    "silver",
    reads=("stage_events", "stage_currency_rates"),
    columns="""event_id string, user_id string, amount double, channel string, tax double, currency string,
        event_type string, o_ts timestamp, event_date date, rate double, amount_in_euros decimal(12,2),
        tax_in_euros decimal(12,2)""",
    rows=lambda tables: currency.amounts_to_euros(
        tables["stage_events"],
        tables["stage_currency_rates"],
        tables.run.window,
        tables.run.added_fields,
    ),
    added_columns=_event_fields,
    control_column="amount_in_euros",
)
USERS_FIRST_EVENT = Model(
    "users_first_event",
    "silver",
    reads=("stage_events",),
    columns="user_id string, first_event_date date",
    rows=lambda tables: users.users_first_event(tables["stage_events"]),
    partition_by="first_event_date",
    scope=_whole_table,
    merge=_upsert_first_events,
)
DATE_SPINE = Model(
    "date_spine",
    "silver",
    reads=(),
    columns="date_day date",
    rows=lambda tables: tables.calendar.calendar(tables.spark, "date_day"),
    partition_by=None,
    scope=_whole_table,
)
DAILY_ACTIVE_USERS = Model(
    "daily_active_users",
    "gold",
    reads=("stage_events", "users_first_event"),
    columns="user_id string, event_date date, first_event_date date, is_new_user int",
    rows=_active_users,
    layout=WriteDistribution.SHUFFLED,
)
DAILY_REVENUE_GROSS = Model(
    "daily_revenue_gross",
    "gold",
    reads=("amounts_to_euros",),
    columns="event_date date, gross_revenue decimal(18,2)",
    rows=lambda tables: revenue.daily_revenue_gross(tables["amounts_to_euros"]),
    layout=WriteDistribution.SUMMARY,
    control_column="gross_revenue",
)
DAILY_REVENUE_NET = Model(
    "daily_revenue_net",
    "gold",
    reads=("amounts_to_euros",),
    columns="date_day date, net_revenue decimal(18,2), event_date date",
    rows=lambda tables: revenue.daily_revenue_net(tables["amounts_to_euros"]),
    layout=WriteDistribution.SUMMARY,
    control_column="net_revenue",
)
MRR_DAILY = Model(
    "mrr_daily",
    "gold",
    reads=("stage_subscriptions", "date_spine"),
    columns="""date_day date, subscription_id string, user_id string, mrr_value double, status string,
        event_date date""",
    rows=lambda tables: ledger.build_entries(
        tables["stage_subscriptions"], tables.calendar
    ),
    layout=WriteDistribution.AS_GIVEN,
    afterwards=lambda warehouse, tables: ledger.extend_other_days(
        warehouse, tables.run.window, tables.calendar
    ),
)
WEEKLY_COHORT_RETENTION = Model(
    "weekly_cohort_retention",
    "gold",
    reads=("stage_events", "daily_active_users"),
    columns="""cohort_week date, week_0 decimal(10,2), week_1 decimal(10,2), week_2 decimal(10,2),
        week_3 decimal(10,2), week_4 decimal(10,2)""",
    rows=_retention,
    partition_by="cohort_week",
    layout=WriteDistribution.SUMMARY,
    scope=_open_cohort_window,
    added_columns=_extra_week_columns,
)
CAC_BY_CHANNEL = Model(
    "cac_by_channel",
    "gold",
    reads=("stage_marketing_spend", "user_signups", "users_first_event"),
    columns="event_date date, channel string, new_user_count bigint, spend double, cac decimal(12,4)",
    rows=_acquisition_cost,
    layout=WriteDistribution.SUMMARY,
)
# First event dates determine how far back snapshots are restated after a later signup.
LTV_PER_USER = Model(
    "ltv_per_user",
    "gold",
    reads=("amounts_to_euros", "user_signups", "users_first_event"),
    columns="user_id string, channel string, event_date date, ltv decimal(18,2)",
    rows=_lifetime_value,
    layout=WriteDistribution.AS_GIVEN,
    control_column="ltv",
)
LTV_CAC_RATIO = Model(
    "ltv_cac_ratio",
    "gold",
    reads=("ltv_per_user", "cac_by_channel"),
    columns="""event_date date, channel string, total_ltv decimal(22,4), cac decimal(12,4),
        ltv_cac_ratio decimal(24,2)""",
    rows=_ltv_cac_ratio,
    layout=WriteDistribution.SUMMARY,
    control_column="total_ltv",
)

# In dependency order: each model comes after its upstream models.
MODELS = {
    model.name: model
    for model in (
        STAGE_EVENTS,
        USER_SIGNUPS,
        STAGE_SUBSCRIPTIONS,
        STAGE_MARKETING_SPEND,
        STAGE_CURRENCY_RATES,
        AMOUNTS_TO_EUROS,
        USERS_FIRST_EVENT,
        DATE_SPINE,
        DAILY_ACTIVE_USERS,
        DAILY_REVENUE_GROSS,
        DAILY_REVENUE_NET,
        MRR_DAILY,
        WEEKLY_COHORT_RETENTION,
        CAC_BY_CHANNEL,
        LTV_PER_USER,
        LTV_CAC_RATIO,
    )
}


def select(*names: str, upstream: bool = False) -> list[Model]:
    """Return the named models in dependency order, including their transitive dependencies if ``upstream`` is set."""
    unknown = sorted(set(names) - set(MODELS))
    if unknown:
        raise ValueError(f"unknown models {unknown}; choose from {list(MODELS)}")
    selected = set(names)
    for model in reversed(MODELS.values()):
        if upstream and model.name in selected:
            selected.update(model.reads)
    return [model for model in MODELS.values() if model.name in selected]


def downstream_models(*changed: str) -> list[Model]:
    """Return the changed models and everything downstream of a changed model or source, in dependency order."""
    unknown = sorted(set(changed) - {*MODELS, *SOURCE_FIELDS})
    if unknown:
        raise ValueError(
            f"unknown tables {unknown}; choose from {[*SOURCE_FIELDS, *MODELS]}"
        )
    affected = set(changed)
    for model in MODELS.values():
        if affected.intersection(model.reads):
            affected.add(model.name)
    return [model for model in MODELS.values() if model.name in affected]


def with_indexes(models: Iterable[Model]) -> list[Model]:
    """Return the models and their indexes, in dependency order."""
    models_by_name = {model.name: model for model in models}
    return [
        models_by_name.get(name, model)
        for name, model in MODELS.items()
        if name in models_by_name or model.index_of in models_by_name
    ]


def upstream_sources(models: Iterable[Model]) -> list[str]:
    """Return the bronze tables that the models depend on, directly or transitively."""
    lineage = select(*(model.name for model in models), upstream=True)
    return [name for model in lineage for name in model.reads if name not in MODELS]
