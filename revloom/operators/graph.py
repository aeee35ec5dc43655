"""Root finding and connected components for graphs of any depth, in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.operators.joins import salted_join
from revloom.sources.scratch import materialize_with_count, materialize_measuring


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of every ``node``, given one ``parent`` per node.

    A node whose parent is null or missing from ``nodes`` is a root. Both results are null for nodes in
    or leading into a cycle. Pointer jumping doubles the distance each unresolved node covers per
    iteration. If an iteration resolves no nodes, the remaining ones cannot reach a root.
    """
    nodes, node_count = materialize_with_count(nodes, "nodes")
    parent_lookup = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("_known")
    )
    has_parent = F.col("_known").isNotNull()
    state = salted_join(nodes, parent_lookup, ["parent"], "left", node_count).select(
        "node",
        F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("ancestor"),
        has_parent.cast("long").alias("depth"),
        (~has_parent).alias("at_root"),
    )

    resolved = []
    while True:
        state, metrics = materialize_measuring(
            state,
            "ancestors",
            rooted=F.count_if("at_root"),
            open=F.count_if(~F.col("at_root")),
        )
        resolved.append(state.filter("at_root"))
        unresolved = state.filter(~F.col("at_root"))
        all_nodes = reduce(DataFrame.union, resolved, unresolved)
        if not metrics["rooted"] or not metrics["open"]:
            break
        state = _jump_pointers(unresolved, all_nodes, metrics["open"])

    return all_nodes.select(
        "node",
        F.when(F.col("at_root"), F.col("ancestor")).alias("root"),
        F.when(F.col("at_root"), F.col("depth")).alias("depth"),
    )


def _jump_pointers(
    unresolved: DataFrame, all_nodes: DataFrame, unresolved_count: int
) -> DataFrame:
    ancestor_lookup = all_nodes.select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("_further"),
        F.col("depth").alias("_steps"),
        "at_root",
    )
    return salted_join(
        unresolved.drop("at_root"),
        ancestor_lookup,
        ["ancestor"],
        row_count=unresolved_count,
    ).select(
        "node",
        F.col("_further").alias("ancestor"),
        (F.col("depth") + F.col("_steps")).alias("depth"),
        "at_root",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting the minimum node itself.

    ``links`` is an undirected edge list with two non-null node columns. The large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), alternate until
    neither changes an edge, which leaves one star per component. The edge count never increases.
    """
    src_col, dst_col = links.columns
    edges = links.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges, metrics = materialize_measuring(edges.distinct(), "edges", rows=F.count("*"))

    step = _large_star
    next_step = _small_star
    unchanged_steps = 0
    while unchanged_steps < 2:
        merged = (
            step(edges, metrics["rows"])
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = materialize_measuring(
            merged, "edges", rows=F.count("*"), moved=F.count_if("moved")
        )
        edges = edges.drop("moved")
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
        step, next_step = next_step, step
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each edge's high endpoint to the minimum neighbour of its low endpoint."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, min_neighbours, ["low"], "left", edge_count).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's lower neighbours to its minimum neighbour."""
    is_moved = F.col("low") != F.col("least")
    return salted_join(
        edges, _min_neighbours(edges), ["high"], row_count=edge_count
    ).select(
        F.when(is_moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        is_moved.alias("moved"),
    )
