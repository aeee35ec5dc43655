"""Seeded global shuffle and sharding of a corpus, using only built-in Spark expressions.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of
all rows, which is split into shards of equal row counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.session import shuffle_partitions
from revloom.sources.literals import create_local_df

BUCKET_ROWS = 512


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Add a ``shard`` and a consecutive ``slot`` within it, both zero-based. Shard sizes differ by at most one row.

    The order depends on the ids, texts and parameters, but not on the partitioning, so task retries
    are deterministic. Duplicate texts are distributed by id. Every row gets a unique slot, including
    duplicate rows and rows with a null id or text. Texts may be any length. Existing ``shard`` and
    ``slot`` columns are overwritten; other columns pass through. Empty input returns no rows.
    """
    if shards < 1 or bucket_rows < 1:
        raise ValueError("shards and bucket_rows must be at least 1")
    row_count = docs.count()
    bucketed = _partition_buckets(
        docs, seed, bucket_count=max(1, -(-row_count // bucket_rows))
    )
    shuffled = _shuffle_buckets(bucketed, seed, max_rows=2 * bucket_rows)

    total = max(row_count, 1)
    sharded = shuffled.withColumn(
        "shard", F.expr(f"int(position * {shards} div {total})")
    ).withColumn(
        "slot", F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}")
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> DataFrame:
    """Write the shuffled rows to a new directory, partitioned by ``shard``, and read them back.

    Multiple tasks write each shard. Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded = shuffle_into_shards(docs, shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _partition_buckets(docs: DataFrame, seed: int, bucket_count: int) -> DataFrame:
    """Assign each ``task`` a contiguous range of hash buckets and add its global row offset as ``before_task``."""
    task_count = min(shuffle_partitions(docs.sparkSession), bucket_count)
    hashed = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    bucketed = hashed.withColumn(
        "bucket", F.pmod("draw", F.lit(bucket_count))
    ).withColumn("task", F.expr(f"int(bucket * {task_count} div {bucket_count})"))
    offset_rows, running_total = [], 0
    for task, size in sorted(bucketed.groupBy("task").count().collect()):
        offset_rows.append((task, running_total))
        running_total += size
    offsets = F.broadcast(
        create_local_df(docs.sparkSession, offset_rows, "task int, before_task long")
    )
    return bucketed.join(offsets, "task").repartitionById(task_count, "task")


def _shuffle_buckets(bucketed: DataFrame, seed: int, max_rows: int) -> DataFrame:
    """Shuffle each bucket and return every ``row`` with its global ``position``.

    Only heavily duplicated rows can push a bucket past ``max_rows``. Such buckets are shuffled in multiple blocks.
    """
    row_window = Window.partitionBy("task").orderBy("bucket", "draw", "row.doc_id")
    bucket_window = Window.partitionBy("task").orderBy("bucket")
    numbered = bucketed.withColumns(
        {
            "number": F.row_number().over(row_window) - 1,
            "bucket_start": F.rank().over(bucket_window) - 1,
            "bucket_end": F.count("*").over(bucket_window).cast("int"),
        }
    )
    index_in_block = (F.col("number") - F.col("bucket_start")) % max_rows
    blocks = numbered.withColumns(
        {"card": index_in_block, "deck_start": F.col("number") - index_in_block}
    )
    block_size = F.least(F.col("bucket_end") - F.col("deck_start"), F.lit(max_rows))
    block_offset = F.col("before_task") + F.col("deck_start")
    shuffled_index = fisher_yates_position(
        F.col("card"), block_size, F.xxhash64(F.lit(seed), block_offset)
    )
    return blocks.select("row", (block_offset + shuffled_index).alias("position"))


def fisher_yates_position(
    index: Column, block_size: Column, block_seed: Column
) -> Column:
    """Return the position of the element at ``index`` after a Fisher-Yates shuffle of its block.

    Step ``k`` swaps position ``k`` with a random position in ``[0, k]``. Swap targets are derived from
    hashes, so each element can replay its own swaps without materializing the block.
    """

    def apply_swap(acc: Column, k: Column) -> Column:
        swap_index = F.pmod(F.xxhash64(acc["seed"], k), k + 1).cast("int")
        new_position = F.when(k == index, swap_index).when(
            swap_index == acc["place"], k
        )
        return F.when(new_position.isNull(), acc).otherwise(
            acc.withField("place", new_position)
        )

    initial_state = F.struct(block_seed.alias("seed"), index.alias("place"))
    return F.aggregate(
        F.sequence(index, block_size - 1),
        initial_state,
        apply_swap,
        lambda acc: acc["place"],
    )
