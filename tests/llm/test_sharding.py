from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revloom.llm import queries
from revloom.llm.sharding import (
    fisher_yates_position,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, executed_plan, prose, read_rows


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    sizes = list(map(len, slots))
    assert slots == [list(range(size)) for size in sizes]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_fisher_yates_position_matches_in_place_shuffle(spark):
    index_col = F.col("id").cast("int")
    seed = F.lit(7).cast("long")
    swaps_df = spark.range(60).select(
        F.pmod(F.xxhash64(seed, index_col), index_col + 1),
        fisher_yates_position(index_col, F.lit(60), seed),
    )
    swap_indices, positions = zip(*swaps_df.collect())
    permutation = list(range(60))
    for i, j in enumerate(swap_indices):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    assert [permutation.index(item) for item in range(60)] == list(positions)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(seed: int, num_partitions: int) -> list[int]:
        docs_df = documents(
            spark, [(doc_id, "one text") for doc_id in range(3_000)], num_partitions
        )
        sharded_df = shuffle_into_shards(docs_df, 7, seed, bucket_rows=100)
        assert "Python" not in executed_plan(
            sharded_df
        ) and "Arrow" not in executed_plan(sharded_df)
        return [
            row.doc_id
            for row in sorted(sharded_df.select("shard", "slot", "doc_id").collect())
        ]

    baseline = get_shuffled_ids(seed=1, num_partitions=2)
    assert (
        baseline
        == get_shuffled_ids(seed=1, num_partitions=5)
        != get_shuffled_ids(seed=2, num_partitions=2)
    )
    assert abs(np.corrcoef(baseline, range(3_000))[0, 1]) < 0.06


@pytest.mark.parametrize("shards", [1, 8, 500])
def test_sharding_preserves_edge_case_rows(spark, shards):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(100_000, 1)]),
        (None, None),
        *[(3, "x")] * 100,
    ]
    sharded_rows = shuffle_into_shards(
        documents(spark, rows), shards, bucket_rows=8
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert all(row.bucket == "bucket" and row["a.b"] == "a.b" for row in sharded_rows)
    assert_balanced_and_contiguous(sharded_rows, shards)


def test_shard_files_are_ordered_by_slot(spark, tmp_path):
    write_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(5_000)]),
        str(tmp_path / "shards"),
        shards=2,
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(2_500))


def test_shuffled_shards_on_sample_documents(spark, samples):
    sharded_rows = queries.shuffled_shards(spark, samples["sf0.001"]).collect()
    expected_sizes = {
        row["doc_id"]: len(row["text"].encode()) + 1
        for row in read_rows(samples["sf0.001"], "documents")
    }
    assert {row.doc_id: row.size for row in sharded_rows} == expected_sizes
    assert_balanced_and_contiguous(sharded_rows, 8)
