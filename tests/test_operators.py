"""Tests comparing the skew-resistant operators with naive reference implementations."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from revloom.operators import ordered
from revloom.operators.calendar import forward_fill
from revloom.operators.dedupe import keep_first_per_key
from revloom.operators.graph import connected_components, find_roots
from revloom.operators.joins import salted_join, split_hot_keys
from revloom.period import DateWindow
from revloom.sources.literals import create_local_df
from tests.rows import day, collect_sorted

KEYS = ["hot"] * 4 + ["a", "b", "c", "", None]
TEXTS = [None, "B", "a", "\uffee", "😀"]


@given(
    st.lists(
        st.tuples(st.sampled_from(KEYS), st.sampled_from(TEXTS), st.integers(0, 3)),
        min_size=20,
    )
)
def test_keep_first_per_key_orders_nulls_last_and_strings_by_code_point(spark, rows):
    input_df = create_local_df(spark, rows, "key string, text string, number int")
    deduplicated_df = keep_first_per_key(input_df, ["key"], ["text", -F.col("number")])
    descending_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1], -row[2]), reverse=True
    )
    assert set(collect_sorted(deduplicated_df)) == set(
        {row[0]: row for row in descending_rows}.values()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    rng = random.Random(1)
    input_df = create_local_df(
        spark,
        [(rng.choice(KEYS), rng.randrange(50)) for _ in range(300)],
        "key string, left int",
    )
    lookup_df = create_local_df(
        spark,
        [("hot", 10), ("hot", 40), ("a", 25), (None, 99), ("z", 99)],
        "key string, right int",
    )
    condition = F.col("left") < F.col("right")
    expected_df = input_df.join(
        lookup_df, (input_df["key"] == lookup_df["key"]) & condition, how
    ).drop(lookup_df["key"])
    assert collect_sorted(
        salted_join(
            input_df, lookup_df, ["key"], how, condition=condition, rows_per_salt=10
        )
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    ("max_rows", "busy_keys"), [(2, {"hot", None}), (3, {"hot"}), (4, set())]
)
def test_split_hot_keys_isolates_all_rows_of_hot_keys(spark, max_rows, busy_keys):
    rows = list(enumerate(["hot"] * 4 + [None] * 3 + ["a", "a", ""]))
    cold_df, hot_df = split_hot_keys(
        create_local_df(spark, rows, "number int, key string"), ["key"], max_rows
    )
    assert collect_sorted(cold_df) == [row for row in rows if row[1] not in busy_keys]
    assert collect_sorted(hot_df) == [row for row in rows if row[1] in busy_keys]


@pytest.mark.parametrize("slice_width", [0, 1, 7, 1000])
def test_sliced_window_measures_match_native_window_functions(spark, slice_width):
    rng = random.Random(slice_width)
    rows = [
        (rng.choice(KEYS), position, rng.choice([None, None, *range(-3, 4)]))
        for position in range(300)
    ]
    input_df = create_local_df(spark, rows, "key string, position int, value int")
    actual_df = ordered.with_window_measures(
        input_df,
        ["key"],
        ["position"],
        F.floor(F.col("position") / slice_width) if slice_width else None,
        running=ordered.running_sum("value"),
        least=ordered.running_min("value"),
        total=ordered.key_total("value"),
        before=ordered.previous_non_null("value"),
        after=ordered.next_non_null("value"),
    )
    window = Window.partitionBy("key").orderBy("position")
    expected_df = input_df.withColumns(
        {
            "running": F.coalesce(F.sum("value").over(window), F.lit(0)),
            "least": F.min("value").over(window),
            "total": F.sum("value").over(Window.partitionBy("key")),
            "before": F.last("value", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.first("value", True).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


@given(
    st.lists(st.one_of(st.integers(-3, 3), st.integers(-(10**15), 10**15)), min_size=20)
)
def test_value_ranks_are_positions_in_sorted_order(spark, values):
    input_df = create_local_df(
        spark, [(value,) for value in [*values, None]], "value bigint"
    )
    ranked_df = ordered.value_ranks(input_df, [], "value")
    assert collect_sorted(
        ranked_df, "value", "first_position", "last_position", "row_count"
    ) == [
        (
            value,
            sum(other < value for other in values) + 1,
            sum(other <= value for other in values),
            len(values),
        )
        for value in sorted(set(values))
    ]


def test_forward_fill_repeats_row_until_next_record(spark):
    changes_df = create_local_df(
        spark,
        [(None, day(n)) for n in (1, 2, 5, 9)] + [("late", day(6))],
        "key string, since date",
    )
    filled_df = forward_fill(
        changes_df, ["key"], "since", DateWindow(day(4), day(6)), "day"
    )
    assert collect_sorted(filled_df) == [
        ("late", day(6), day(6)),
        (None, day(2), day(4)),
        (None, day(5), day(5)),
        (None, day(5), day(6)),
    ]


def test_find_roots_matches_naive_parent_traversal(spark):
    rng = random.Random(2)
    parents = {node: rng.choice([None, -1, *range(60)]) for node in range(60)}
    parents |= {node: node - 1 for node in range(100, 400)} | {
        500: 500,
        501: 500,
        502: 503,
        503: 504,
        504: 502,
    }

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(
        create_local_df(spark, list(parents.items()), "node int, parent int")
    )
    assert collect_sorted(roots_df) == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]


def test_connected_components_match_naive_set_union(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 1100), 100)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + list(
        zip(path, path[1:])
    )
    edges += [(599, leaf) for leaf in range(500, 600)] + edges[:10]

    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted(
            connected_components(create_local_df(spark, edges, "one int, other int"))
        )
        == expected
    )
