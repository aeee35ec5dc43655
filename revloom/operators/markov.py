"""Expected visit counts in a sparse absorbing Markov chain with any number of states.

Expected visits are given by the fundamental matrix, the inverse of I - Q, where Q holds the transition
probabilities. Only its diagonal and one column are needed. Low-degree states are eliminated iteratively,
replacing each two-hop path through them with a direct transition. The remaining core is inverted as a
dense matrix of bounded size. Back-substitution then computes the inverse only on the transposed sparsity
pattern, using the recurrences of Takahashi, Fagan and Chin (1973), so no table holds all pairs of states.

Transitions are DataFrames of ``source``, ``target`` and ``weight``. Solved transitions replace the weight
with ``visits``: the expected number of visits to the source in a walk starting at the target.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.operators.joins import salted_join
from revloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_measuring,
)

DENSE_STATES = 1_000
# Also invert a larger core within these limits once an iteration would eliminate less than this fraction of it.
MAX_DENSE_STATES = 4_000
MAX_DENSE_MOVES = 2_000_000
WORTHWHILE_SHARE = 0.1


def expected_visits(
    moves: DataFrame, goal_state: str, dense_states: int = DENSE_STATES
) -> DataFrame:
    """Compute expected ``own_visits`` (including the initial visit) and ``goal_visits`` per starting ``state``.

    The probability not assigned to a state's transitions in ``moves`` is its absorption probability, and
    every walk must terminate. ``dense_states`` only controls when to switch to the dense solver.
    """
    source, target = F.col("source"), F.col("target")
    moves = _with_placeholder_transitions(moves, goal_state)
    eliminations = []
    while True:
        moves, metrics = materialize_measuring(
            moves, "moves", moves=F.count("*"), states=F.count_if(source == target)
        )
        if metrics["states"] <= max(dense_states, 1):
            break
        pivots, pivot_count = materialize_with_count(
            _select_states_to_eliminate(moves, goal_state, metrics["moves"]),
            "eliminated",
        )
        fits_dense_solver = (
            metrics["states"] <= MAX_DENSE_STATES
            and metrics["moves"] <= MAX_DENSE_MOVES
        )
        if fits_dense_solver and pivot_count < WORTHWHILE_SHARE * metrics["states"]:
            break
        paths, path_count = materialize_with_count(
            _two_hop_paths(moves, pivots), "detours"
        )
        eliminations.append((pivots, paths, path_count))
        moves = _eliminate_states(moves, pivots, paths, metrics["moves"])

    solved = _solve_dense(moves)
    for pivots, paths, path_count in reversed(eliminations):
        solved = solved.unionByName(
            materialize(_back_substitute(solved, pivots, paths, path_count), "visits")
        )
    return solved.groupBy(target.alias("state")).agg(
        F.sum(F.when(source == target, F.col("visits"))).alias("own_visits"),
        F.sum(F.when(source == goal_state, F.col("visits")).otherwise(0.0)).alias(
            "goal_visits"
        ),
    )


def _with_placeholder_transitions(moves: DataFrame, goal_state: str) -> DataFrame:
    """Add zero-weight self-loops and transitions from the goal to each state, so their transposed entries are solved."""
    states = moves.select(F.explode(F.array("source", "target")).alias("target"))
    placeholders = states.select(
        F.explode(F.array("target", F.lit(goal_state))).alias("source"),
        "target",
        F.lit(0.0),
    )
    goal_self_loop = moves.sparkSession.range(1).select(
        F.lit(goal_state), F.lit(goal_state), F.lit(0.0)
    )
    return _sum_by_edge(
        moves.select("source", "target", "weight")
        .union(placeholders)
        .union(goal_self_loop),
        "weight",
    )


def _select_states_to_eliminate(
    moves: DataFrame, goal_state: str, transition_count: int
) -> DataFrame:
    """Select pivots: non-goal states with fewer two-hop paths than any non-goal neighbour, with ties broken by hash.

    Each pivot is returned as ``via``, along with ``stay``, its expected number of consecutive visits.
    """
    source, target = F.col("source"), F.col("target")
    endpoints = moves.withColumn(
        "via", F.explode(F.array_distinct(F.array(source, target)))
    ).filter(F.col("via") != goal_state)
    path_count = F.count_if(source != F.col("via")) * F.count_if(target != F.col("via"))
    states = materialize(
        endpoints.groupBy("via").agg(
            F.struct(
                path_count.alias("detours"), F.xxhash64("via").alias("lot"), "via"
            ).alias("cost"),
            (1 / (1 - F.sum(F.when(source == target, F.col("weight"))))).alias("stay"),
        ),
        "states",
    )
    neighbours = endpoints.filter(source != target).select(
        "via", F.when(source == F.col("via"), target).otherwise(source)
    )
    neighbour_costs = states.select("via", "cost").toDF("neighbour", "rival")
    min_neighbour_costs = (
        salted_join(
            neighbours.toDF("via", "neighbour"),
            neighbour_costs,
            ["neighbour"],
            row_count=2 * transition_count,
        )
        .groupBy("via")
        .agg(F.min("rival").alias("rival"))
    )
    is_local_minimum = F.col("rival").isNull() | (F.col("cost") < F.col("rival"))
    return (
        states.join(min_neighbour_costs, "via", "left")
        .filter(is_local_minimum)
        .select("via", "stay")
    )


def _two_hop_paths(moves: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return every two-hop path from ``source`` through a pivot to ``target``. No two pivots are adjacent."""
    non_self_loops = moves.filter(F.col("source") != F.col("target"))
    return pivots.join(non_self_loops.toDF("source", "via", "entering"), "via").join(
        non_self_loops.toDF("via", "target", "leaving"), "via"
    )


def _eliminate_states(
    moves: DataFrame, pivots: DataFrame, paths: DataFrame, transition_count: int
) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = salted_join(
            moves,
            pivots.withColumnRenamed("via", endpoint),
            [endpoint],
            "left",
            transition_count,
        )
        moves = joined.filter(F.col("stay").isNull()).drop("stay")
    direct_transitions = paths.select(
        "source",
        "target",
        (F.col("entering") * F.col("stay") * F.col("leaving")).alias("weight"),
    )
    return _sum_by_edge(moves.unionByName(direct_transitions), "weight")


def _solve_dense(moves: DataFrame) -> DataFrame:
    entries = moves.toArrow()
    states = pc.unique(entries["source"])
    source_idx, target_idx = (
        pc.index_in(entries[endpoint], states).to_numpy()
        for endpoint in ("source", "target")
    )
    matrix = np.eye(len(states))
    matrix[source_idx, target_idx] -= entries["weight"].to_numpy()
    visits = pa.array(np.linalg.inv(matrix)[target_idx, source_idx])
    return moves.sparkSession.createDataFrame(
        entries.select(["source", "target"]).append_column("visits", visits)
    )


def _back_substitute(
    solved: DataFrame, pivots: DataFrame, paths: DataFrame, path_count: int
) -> DataFrame:
    """Solve the pivots' incoming, outgoing and self-loop transitions from the solved transitions that bypass them."""
    solved_paths = salted_join(
        paths, solved, ["source", "target"], row_count=path_count
    )
    in_weight = F.col("entering") * F.col("stay")
    out_weight = F.col("leaving") * F.col("stay")
    entries = [
        ("source", "via", out_weight),
        ("via", "target", in_weight),
        ("via", "via", in_weight * out_weight),
    ]
    contributions = (
        F.struct(
            F.col(source).alias("source"),
            F.col(target).alias("target"),
            (factor * F.col("visits")).alias("visits"),
        )
        for source, target, factor in entries
    )
    return _sum_by_edge(
        solved_paths.select(F.inline(F.array(*contributions))).union(
            pivots.select("via", "via", "stay")
        ),
        "visits",
    )


def _sum_by_edge(edges: DataFrame, value: str) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum(value).alias(value))
