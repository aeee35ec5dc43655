"""Incremental runs that detect which stored dates need to be rebuilt."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.models.ltv import with_channels
from revloom.models.staging import UNKNOWN_CHANNEL, clean_events
from revloom.models.users import signups
from revloom.period import DateWindow, Run
from revloom.plans import catalog, ingest
from revloom.plans.build import ALL_MODELS, BuildReport, build
from revloom.plans.catalog import Model
from revloom.plans.warehouse import Tables, Warehouse
from revloom.sources.bronze import BRONZE_DAY, bronze_day
from revloom.sources.literals import create_local_df
from revloom.sources.scratch import cached
from revloom.sources.tables import Table, distinct_partitions

# Models whose history changes when a user signs up, because the signup attributes the user to a channel.
_CHANNEL_MODELS = ("cac_by_channel", "ltv_per_user", "ltv_cac_ratio")

# Maximum number of users whose channels are broadcast. Above this, snapshots are recomputed from the amounts.
MAX_RELABELLED_USERS = 500_000


def contiguous_window(
    warehouse: Warehouse, window: DateWindow, models: Sequence[Model] = ALL_MODELS
) -> DateWindow:
    """Extend the window back over any gap since the last built date, and forward over all later stored dates.

    Lifetime value and first event dates carry forward from day to day, so they cannot tolerate gaps.
    """
    tracked_names = [
        model.name for model in models if model.name in ("stage_events", "ltv_per_user")
    ]
    built_dates = (
        [warehouse.built_through(name), *warehouse.model(name).partitions()]
        for name in tracked_names
    )
    last_days = [max(filter(None, days)) for days in built_dates if any(days)]
    return DateWindow(
        min([window.first, *(day + timedelta(1) for day in last_days)]),
        max([window.last, *last_days]),
    )


def build_incremental(
    bronze: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run: Run,
    models: Sequence[Model] = ALL_MODELS,
    **options,
) -> BuildReport:
    """Build the run's window incrementally, with the same result as a full rebuild. This is the daily job.

    Only the ``contiguous_window`` is staged. Earlier acquisition costs and snapshots are then restated from
    the stored tables, as far back as the window's signups affect them. ``options`` are passed to ``build``.
    """
    run = replace(run, window=contiguous_window(warehouse, run.window, models))
    channel_models = [model for model in models if model.name in _CHANNEL_MODELS]
    if not channel_models or not any(
        day < run.window.first for day in warehouse.model("stage_events").partitions()
    ):
        return build(bronze, warehouse, run, models, **options)

    staged = build(
        bronze,
        warehouse,
        run,
        [model for model in models if model not in channel_models],
        **options,
    )
    with cached(
        _find_reattributed_users(staged.tables, channel_models)
    ) as reattributed_users:
        user_count, first_day = reattributed_users.agg(
            F.count("*"), F.min("first_event_date")
        ).first()
        backfill_window = DateWindow(first_day or run.window.first, run.window.last)
        if (
            catalog.LTV_PER_USER in channel_models
            and 0 < user_count <= MAX_RELABELLED_USERS
        ):
            channel_models[channel_models.index(catalog.LTV_PER_USER)] = (
                _ltv_reattribution_model(
                    warehouse, staged.tables, reattributed_users, backfill_window
                )
            )
        restated = build(
            bronze,
            warehouse,
            replace(run, window=backfill_window),
            channel_models,
            **options,
        )
    return BuildReport(
        staged.built + restated.built,
        staged.resumed + restated.resumed,
        staged.tests + restated.tests,
        restated.tables,
    )


def _find_reattributed_users(tables: Tables, models: Sequence[Model]) -> DataFrame:
    """Return users whose stored ``channel`` may differ from the channel of their earliest signup.

    Only stored tables are read, so a retry after a failure finds these users again.
    """
    window = tables.run.window
    model_names = {model.name for model in models}
    users = signups(tables.signup_events)
    is_reattributed = F.col("signup_date") >= window.first
    if (
        "ltv_per_user" in model_names
        and (previous_snapshot := tables.last_day_before_window("ltv_per_user"))
        is not None
    ):
        stored_channels = previous_snapshot.select(
            "user_id", F.col("channel").alias("stored")
        )
        users = users.join(stored_channels, "user_id", "full").fillna(
            UNKNOWN_CHANNEL, ["channel"]
        )
        is_reattributed |= F.col("stored") != F.col("channel")
    existing_users = tables.whole("users_first_event").filter(
        F.col("first_event_date") < window.first
    )
    return (
        users.filter(is_reattributed)
        .join(existing_users, "user_id")
        .select("user_id", "channel", "first_event_date")
    )


def _ltv_reattribution_model(
    warehouse: Warehouse, tables: Tables, moved: DataFrame, backfill_window: DateWindow
) -> Model:
    """Return an LTV model that computes only the run's window and corrects channels in earlier snapshots.

    Signups do not change amounts, so only partitions with a stale channel are rewritten, without a shuffle.
    If one is missing, e.g. after an interrupted write, the default model recomputes all of ``backfill_window``.
    """
    model = catalog.LTV_PER_USER
    table = warehouse.model("ltv_per_user")
    window = tables.run.window
    first_sale_date = min(
        warehouse.model("amounts_to_euros").partitions(), default=window.first
    )
    prior_dates = {
        day for day in backfill_window.days() if first_sale_date <= day < window.first
    }
    if (
        not prior_dates.issubset(table.partitions())
        or tables.last_day_before_window(model.name) is None
    ):
        return model
    channels = F.broadcast(
        moved.select("user_id", F.col("channel").alias("signup_channel")).distinct()
    )
    mismatched_rows = (
        table.read(prior_dates)
        .join(channels, "user_id")
        .filter(F.col("channel") != F.col("signup_channel"))
    )
    stale_dates = distinct_partitions(mismatched_rows, "event_date")
    return replace(
        model,
        rows=lambda _: model.rows(tables).unionByName(
            with_channels(table.read(stale_dates), channels)
        ),
        merge=lambda target, rows, _: target.replace_partitions(
            rows, {*stale_dates, *window.days()}
        ),
    )


def load_log(warehouse: Warehouse) -> Table:
    """Return the control table with the load watermark and restaged date range of each completed run and model."""
    return warehouse.table(
        "control",
        "load_log",
        "loaded_before timestamp, first_day date, last_day date, model string",
    )


def find_stale_window(
    bronze: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run: Run,
    models: Sequence[Model] = ALL_MODELS,
) -> DateWindow | None:
    """Return the range from the first stale date to the end of the run's window, or None if nothing is stale.

    A date is stale if any model has not built it, or if any source with ``loaded_at`` has new rows for it.
    """
    runs = (
        load_log(warehouse)
        .read()
        .filter(F.col("model").isin([model.name for model in models]))
    )
    progress = (
        runs.groupBy("model").agg(F.max("loaded_before"), F.max("last_day")).collect()
    )
    if len(progress) < len(models):
        return run.window
    _, watermark, built_through = map(min, zip(*progress))
    loaded_date_dfs = [
        _newly_loaded_days(
            warehouse, source, bronze[source], watermark.astimezone(UTC), run
        )
        for source in catalog.upstream_sources(models)
        if "loaded_at" in bronze[source].columns
    ]
    next_date_df = create_local_df(
        warehouse.spark, [(built_through + timedelta(1),)], "day date"
    )
    (first_stale_date,) = (
        reduce(DataFrame.union, loaded_date_dfs, next_date_df).agg(F.min("day")).first()
    )
    return (
        DateWindow(first_stale_date, run.window.last)
        if first_stale_date <= run.window.last
        else None
    )


def _newly_loaded_days(
    warehouse: Warehouse, source: str, raw_df: DataFrame, since: datetime, run: Run
) -> DataFrame:
    """Return the date of each newly loaded row in the window, scanning only the affected partitions if known."""
    new_rows = raw_df.filter(
        (F.col("loaded_at") >= since) & (F.col("loaded_at") < run.loaded_before)
    )
    if (
        BRONZE_DAY in raw_df.columns
        and (loaded_dates := ingest.days_loaded_since(warehouse, source, since))
        is not None
    ):
        new_rows = new_rows.filter(F.col(BRONZE_DAY).isin(sorted(loaded_dates)))
    if source == "raw_events":
        return clean_events(new_rows, run.window).select("event_date")
    return new_rows.select(bronze_day(source).alias("day")).filter(
        run.window.covers("day")
    )


def process_new_loads(
    bronze: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run: Run,
    models: Sequence[Model] = ALL_MODELS,
    test: bool = True,
) -> BuildReport | None:
    """Build the models and their dependencies over ``find_stale_window`` to pick up all rows loaded so far.

    The run's window limits how much history may be restaged. The run is logged only after its build
    completes, so the loads of a failed run are picked up by the next one.
    """
    if run.loaded_before is None:
        raise ValueError(
            "give the run a loaded_before, from which the next run goes on"
        )
    models = catalog.select(*(model.name for model in models), upstream=True)
    window = find_stale_window(bronze, warehouse, run, models)
    if window is None:
        return None
    report = build_incremental(
        bronze, warehouse, replace(run, window=window), models, test=test
    )
    log_table = load_log(warehouse)
    entries = [
        (run.loaded_before, window.first, window.last, model.name) for model in models
    ]
    log_table.append(
        create_local_df(warehouse.spark, entries, log_table.columns).coalesce(1)
    )
    return report
