"""Validate sketches against exact counts, and Markov attribution against a brute-force reference."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from revloom.analytics import attribution, sketches
from revloom.operators import markov
from revloom.plans.warehouse import Tables
from revloom.queries import DEFAULT_RUN, engagement, value
from revloom.queries.statements import SQL_FOLDER, Statements
from revloom.sources.literals import create_local_df
from tests.comparing import run_sql
from tests.rows import collect_sorted

SQL = Statements(SQL_FOLDER)


@pytest.fixture(params=["sf0.1", "awkward"])
def data(request, inputs) -> str:
    return inputs[request.param]


def exact_rows(query: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def test_approx_active_users_are_within_three_percent(spark, data):
    counts_query = f"""
        select d.event_date, coalesce(s.channel, 'unknown'), span, count(distinct user_id)
        from ({SQL["daily_active_users"]}) a left join ({SQL["earliest_signups"]}) s using (user_id),
            ({SQL["reporting_days"]}) d, (values (1), (7), (28)) spans (span)
        where d.event_date - a.event_date between 0 and span - 1
        group by all"""
    exact_counts = {row[:3]: row[3] for row in exact_rows(counts_query, data)}
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted(engagement.approx_active_users(spark, data))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - user_count) <= max(0.03 * user_count, 2)
        for key, user_count in exact_counts.items()
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    ltv_query = f"select event_date, channel, list(ltv::double order by ltv) from ({SQL['ltv_per_user']}) group by all"
    values_by_group = {row[:2]: row[2] for row in exact_rows(ltv_query, data)}
    estimates = collect_sorted(value.approx_ltv_quantiles(spark, data))
    assert len(estimates) == 6 * len(values_by_group)
    for event_date, channel, percentile, user_count, estimate in estimates:
        sorted_values = values_by_group[event_date, channel]
        target_rank = math.ceil(user_count * percentile / 100)
        tolerance = math.ceil(user_count / 200)
        assert user_count == len(sorted_values)
        assert (
            sorted_values[max(target_rank - tolerance, 1) - 1]
            <= estimate
            <= sorted_values[min(target_rank + tolerance, user_count) - 1]
        )
    assert all(
        row[4] <= next_row[4]
        for row, next_row in pairwise(estimates)
        if row[:2] == next_row[:2]
    )


def test_heavy_hitters_include_all_frequent_users_and_exclude_infrequent_ones(
    spark, data
):
    counts_query = f"""
        select event_date, user_id, count(*), sum(count(*)) over (partition by event_date)::bigint
        from ({SQL["stage_events"]}) group by 1, 2"""
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted(engagement.approx_heavy_users(spark, data))
    }
    for event_date, user_id, event_count, daily_total in exact_rows(counts_query, data):
        if (event_date, user_id) in heavy_hitters:
            assert event_count >= daily_total / 400
            assert heavy_hitters.pop((event_date, user_id)) == (
                daily_total,
                pytest.approx(event_count, abs=daily_total / 400),
            )
        else:
            assert event_count <= daily_total / 200
    assert not heavy_hitters


def test_finds_heavy_hitters_when_user_count_exceeds_sketch_capacity(spark):
    user_id_expr = """case when id % 3 = 0 then 'shared' when id % 180 = 1 then 'heavy' when id % 450 = 2 then 'light'
        else string(id) end"""
    events_df = spark.range(360_000).selectExpr(
        "date'2026-01-01' as event_date", f"{user_id_expr} as user_id"
    )
    estimates = dict(
        collect_sorted(
            sketches.find_heavy_hitters(events_df), "user_id", "estimated_events"
        )
    )
    assert estimates == pytest.approx({"shared": 120_000, "heavy": 2_000}, abs=900)


@pytest.mark.parametrize("dense_states", [markov.DENSE_STATES, 2])
def test_removal_effects_match_per_channel_markov_solution(spark, data, dense_states):
    paths_query = f"""
        with events as ({SQL["stage_events"]}),
            bought as (select user_id, min(o_ts) as at from events where event_type = 'purchase' group by all)
        select list(channel order by o_ts, channel), bought.at is not null
        from events left join bought using (user_id)
        where channel not in ('unknown', '') and (o_ts <= bought.at) is not false
        group by user_id, bought.at"""
    start, conversion, no_conversion = range(3)
    transition_counts = defaultdict(Counter)
    touchpoint_counts = Counter()
    for channels, converted in exact_rows(paths_query, data):
        touchpoint_counts.update(channels)
        for state, next_state in pairwise(
            [start, *channels, conversion if converted else no_conversion]
        ):
            transition_counts[state][next_state] += 1

    def compute_conversion_probability(removed_channel=None):
        states = [state for state in transition_counts if state != removed_channel]
        counts = np.array(
            [
                [transition_counts[state][target] for target in (*states, conversion)]
                for state in states
            ]
        )
        transition_matrix = counts / np.array(
            [[transition_counts[state].total()] for state in states]
        )
        return np.linalg.solve(
            np.eye(len(states)) - transition_matrix[:, :-1], transition_matrix[:, -1]
        )[states.index(start)]

    effects = {
        channel: 1
        - compute_conversion_probability(channel) / compute_conversion_probability()
        for channel in sorted(touchpoint_counts)
    }
    events_df = Tables.open(spark, data, DEFAULT_RUN)["stage_events"]
    assert collect_sorted(attribution.markov_attribution(events_df, dense_states)) == [
        (
            channel,
            touchpoint_counts[channel],
            pytest.approx(effect),
            pytest.approx(effect / sum(effects.values())),
        )
        for channel, effect in effects.items()
    ]


def test_long_tail_states_are_solved_exactly_without_full_dense_matrix(
    spark, monkeypatch
):
    num_states, rng = 5_000, np.random.default_rng(3)
    sources = np.concatenate(
        [np.repeat(np.arange(1, num_states), 3), rng.integers(1, 10, num_states)]
    )
    neighbors = (
        np.arange(1, num_states) + rng.integers(-3, 4, (2, num_states - 1))
    ) % num_states
    hubs = rng.integers(0, 10, num_states - 1)
    targets = np.concatenate(
        [np.column_stack([*neighbors, hubs]).ravel(), np.arange(num_states)]
    )
    weights = 0.9 / np.bincount(sources)[sources]
    transitions_df = create_local_df(
        spark,
        list(zip(map(str, sources), map(str, targets), weights)),
        "source string, target string, weight double",
    )

    edge_counts = []
    original_materialize = markov.materialize_measuring

    def materialize_spy(*args, **kwargs):
        df, metrics = original_materialize(*args, **kwargs)
        edge_counts.append(metrics["moves"])
        return df, metrics

    monkeypatch.setattr(markov, "materialize_measuring", materialize_spy)
    actual = {
        int(state): visits
        for state, *visits in markov.expected_visits(
            transitions_df, "0", dense_states=2_000
        ).collect()
    }
    assert (
        len(actual) == num_states
        and len(edge_counts) > 2
        and max(edge_counts) < 10 * num_states
    )

    def compute_visits_to(state):
        visits = np.zeros(num_states)
        for _ in range(400):
            visits = np.bincount(sources, weights * visits[targets], num_states) + (
                np.arange(num_states) == state
            )
        return visits

    assert [actual[state][1] for state in range(num_states)] == pytest.approx(
        compute_visits_to(0), rel=1e-9
    )
    for state in (*range(12), *range(100, num_states, 150)):
        assert actual[state][0] == pytest.approx(
            compute_visits_to(state)[state], rel=1e-9
        )
