"""Sort-based exact deduplication, using only built-in Spark expressions.

Texts are range-partitioned by sampled splitters (range boundaries). Spark's external sort then makes equal
texts adjacent, and each text is compared in full with the previous one. Equality never relies on a hash.

A splitter may fall inside a duplicate group, which spreads a large group over many ranges. Such a
group sends one row from each of its ranges to a second, small sort that merges the partial results.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revloom.llm.sampling import uniform
from revloom.session import shuffle_partitions
from revloom.sources.scratch import materialize

SAMPLES_PER_RANGE = 40
SPLITTER_BYTES = 16

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]


def unchanged(text: Column) -> Column:
    return text


def fold_case_and_blanks(text: Column) -> Column:
    """Lowercase the text, collapse consecutive whitespace to one space and trim both ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
    **extra_columns: Column,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and any ``extra_columns`` for each input row.

    Texts of any length are duplicates if ``normalise`` gives the same bytes, with null treated as empty.
    Exactly one row per duplicate group is ``kept``: the one with the smallest or largest id, even if
    that row is itself repeated. Null ids sort last. Other columns are ignored, regardless of name,
    unless passed in ``extra_columns``. Empty input returns no rows.
    """
    keep_order = _keep_order(keep)
    payload = F.struct(
        "doc_id", *(column.alias(name) for name, column in extra_columns.items())
    )
    runs = materialize(
        _group_within_ranges(
            _partition_by_range(_normalise_content(docs, normalise, payload)),
            keep_order,
        ),
        "runs",
    )
    joined = runs.join(
        F.broadcast(_merge_boundary_runs(runs, keep_order)), ["range", "run"], "left"
    )
    return joined.select(
        "doc_id",
        F.coalesce("overall_id", "keep_id").alias("keep_id"),
        F.coalesce("overall_size", "group_size").alias("group_size"),
        (F.col("opens") & F.coalesce("holds_best", F.lit(True))).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in extra_columns),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged.

    Only the first row of a run can be kept, so no group sizes are computed and nothing is materialized.
    """
    id_order = _keep_order(keep)("doc_id")
    rows = _partition_by_range(_normalise_content(docs, normalise, F.struct("*")))
    range_window = Window.partitionBy("range").orderBy("content", id_order)
    interior_rows = _first_row_per_run(rows.filter(~F.col("at_splitter")), range_window)
    boundary_rows = _first_row_per_run(rows.filter("at_splitter"), range_window)
    return interior_rows.union(
        _first_row_per_run(
            boundary_rows, Window.partitionBy("content").orderBy(id_order)
        )
    ).select("carried.*")


def _keep_order(keep: KeepStrategy) -> Callable[[str], Column]:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last


def _normalise_content(
    docs: DataFrame, normalise: Normaliser, payload: Column
) -> DataFrame:
    content = normalise(F.coalesce("text", F.lit(""))).cast("binary")
    return docs.select("doc_id", content.alias("content"), payload.alias("carried"))


def _is_run_start(window: WindowSpec) -> Column:
    """Return whether a row's full ``content`` differs from that of the previous row in the window."""
    return ~F.col("content").eqNullSafe(F.lag("content").over(window))


def _first_row_per_run(rows: DataFrame, window: WindowSpec) -> DataFrame:
    return rows.withColumn("opens", _is_run_start(window)).filter("opens").drop("opens")


def _partition_by_range(rows: DataFrame) -> DataFrame:
    """Range-partition the rows, adding their ``range`` and an ``at_splitter`` flag for texts on a range boundary.

    The partition key is a text prefix, then a hash of the full text, then a hash of the id.
    This keeps splitters short and prevents skew from common prefixes or heavily duplicated texts.
    """
    num_ranges = shuffle_partitions(rows.sparkSession)
    text_key = F.concat_ws(
        "-",
        F.hex(F.substring("content", 1, SPLITTER_BYTES)),
        F.hex(F.xxhash64("content")),
    )
    # Use explode so the key is hashed once. Otherwise filters would recompute it at every binary search step.
    keyed = rows.withColumn(
        "key",
        F.explode(F.array(F.concat_ws("-", text_key, F.hex(F.xxhash64("doc_id"))))),
    )

    sample_size = num_ranges * SAMPLES_PER_RANGE
    sampled_rows = keyed.filter(
        uniform("doc_id", F.lit("splitters")) * rows.count() < sample_size
    )
    sample_keys = sorted(
        row.key for row in sampled_rows.select("key").limit(2 * sample_size).collect()
    )
    splitters = (
        [sample_keys[len(sample_keys) * i // num_ranges] for i in range(1, num_ranges)]
        if sample_keys
        else []
    )

    key_prefix = F.substring_index("key", "-", 2)
    with_range = keyed.select(
        *rows.columns,
        _bisect_right(splitters, F.col("key")).alias("range"),
        (
            _bisect_right(splitters, key_prefix)
            < _bisect_right(splitters, F.concat(key_prefix, F.lit(".")))
        ).alias("at_splitter"),
    )
    return with_range.repartitionById(num_ranges, "range")


def _bisect_right(splitters: list[str], key: Column) -> Column:
    """Count the sorted splitters that are less than or equal to ``key``, using binary search."""
    if not splitters:
        return F.lit(0)
    boundaries = F.split(F.lit(" ".join(splitters)), " ")
    steps = F.lit([1 << bit for bit in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: acc
        + F.when(F.get(boundaries, acc + step - 1) <= key, step).otherwise(0),
    )


def _group_within_ranges(
    rows: DataFrame, keep_order: Callable[[str], Column]
) -> DataFrame:
    """Number the runs of equal texts in each range. Only the first row of a boundary run retains its ``content``."""
    range_window = Window.partitionBy("range").orderBy("content", keep_order("doc_id"))
    flagged = rows.withColumns(
        {
            "opens": _is_run_start(range_window),
            "place": F.row_number().over(range_window),
        }
    ).withColumn(
        "content", F.when(F.col("opens") & F.col("at_splitter"), F.col("content"))
    )

    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = (
        Window.partitionBy("range", "run")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        flagged.withColumn("run", F.count_if("opens").over(cumulative_window))
        .withColumns(
            {
                "keep_id": F.first("doc_id").over(run_window),
                "group_size": F.count("*").over(run_window),
            }
        )
        .drop("place", "at_splitter")
    )


def _merge_boundary_runs(
    runs: DataFrame, keep_order: Callable[[str], Column]
) -> DataFrame:
    """Compute the global kept id and group size for boundary runs, of which there are at most two per range."""
    boundary_runs = runs.filter(F.col("content").isNotNull())
    content_window = Window.partitionBy("content").orderBy(
        keep_order("keep_id"), "range"
    )
    group_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return boundary_runs.select(
        "range",
        "run",
        F.first("keep_id").over(group_window).alias("overall_id"),
        F.sum("group_size").over(group_window).alias("overall_size"),
        (F.row_number().over(content_window) == 1).alias("holds_best"),
    )
