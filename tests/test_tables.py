"""Test table writes and the materialization of intermediate tables in the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from revloom.period import DateWindow
from revloom.sources import scratch
from revloom.sources import folders, scratch
from revloom.sources.literals import create_local_df
from revloom.sources.tables import Table
from tests.rows import day, collect_sorted

COLUMNS = "id string, value int, event_date date"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(
        spark,
        [(key, value, day(day_number)) for key, value, day_number in rows],
        COLUMNS,
    )


@pytest.fixture
def table(warehouse, frame):
    target = warehouse.table("silver", "things", COLUMNS, "event_date")
    target.replace(frame(("a", 1, 1), ("b", 2, 2), ("c", 3, 3), ("d", 4, 3)))
    return target


def test_unwritten_table_reads_as_empty(warehouse):
    df = warehouse.table("silver", "things", COLUMNS, "event_date").read()
    assert df.dtypes == [("id", "string"), ("value", "int"), ("event_date", "date")]
    assert df.isEmpty()


def test_merge_window_overwrites_only_partitions_in_window(table, frame):
    untouched_files = table.read([day(1)]).inputFiles()
    written_partitions = table.merge_window(
        frame(("c", 30, 3), ("x", 0, 1), ("e", 5, 4)), DateWindow(day(2), day(4))
    )
    assert written_partitions == {day(3), day(4)}
    assert collect_sorted(table.read()) == [
        ("a", 1, day(1)),
        ("c", 30, day(3)),
        ("e", 5, day(4)),
    ]
    assert table.read([day(1)]).inputFiles() == untouched_files


def test_upsert_moves_row_across_partitions_without_duplicates(table, frame):
    untouched_files = table.read([day(1)]).inputFiles()
    for _ in range(2):
        table.upsert(frame(("b", None, 3), ("e", 5, 5)), ["id"])
        assert collect_sorted(table.read(), "id", "value") == [
            ("a", 1),
            ("b", None),
            ("c", 3),
            ("d", 4),
            ("e", 5),
        ]
    assert table.read([day(2)]).isEmpty()
    assert table.read([day(1)]).inputFiles() == untouched_files


def test_conditional_upsert_replaces_row_only_with_lower_value(table, frame):
    table.upsert_better(
        frame(("a", 9, 4), ("b", None, 4), ("c", 0, 4), ("e", None, 4)),
        ["id"],
        ["value"],
    )
    assert collect_sorted(table.read()) == [
        ("a", 1, day(1)),
        ("b", 2, day(2)),
        ("c", 0, day(4)),
        ("d", 4, day(3)),
        ("e", None, day(4)),
    ]


@pytest.mark.parametrize("conditional", [False, True])
def test_retry_completes_partially_committed_upsert(table, frame, conditional):
    updates = frame(("b", 0, 5))
    table.append(updates)
    if conditional:
        table.upsert_better(updates, ["id"], ["value"])
    else:
        table.upsert(updates, ["id"])
    assert collect_sorted(table.read().filter("id = 'b'")) == [("b", 0, day(5))]


def test_failed_merge_leaves_table_unchanged(table):
    before = collect_sorted(table.read())
    failing_df = table.read().withColumn(
        "value", F.when(F.col("id") == "d", F.raise_error("lost")).otherwise(0)
    )
    with pytest.raises(PySparkException):
        table.merge_window(failing_df, DateWindow(day(1), day(3)))
    assert collect_sorted(table.read()) == before


def test_failed_replace_leaves_table_unchanged(table, frame):
    before = collect_sorted(table.read())
    with pytest.raises(PySparkException):
        table.replace(
            frame(("e", 5, 5)).repartition(2).withColumn("value", F.raise_error("lost"))
        )
    assert collect_sorted(table.read()) == before


def test_upsert_recovers_from_lost_shuffle_output_and_cache(
    spark, table, frame, monkeypatch
):
    original_write = Table._write
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def write_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        original_write(*args)

    monkeypatch.setattr(Table, "_write", write_after_executor_loss)
    table.upsert_better(
        frame(("a", 9, 4), ("c", 0, 4)).repartition(3), ["id"], ["value"]
    )
    assert collect_sorted(table.read()) == [
        ("a", 1, day(1)),
        ("b", 2, day(2)),
        ("c", 0, day(4)),
        ("d", 4, day(3)),
    ]


def test_orphan_files_from_killed_append_are_not_committed(table, frame):
    df = frame(("e", 5, 5))
    task_output_path = (
        f"{table.path}/_temporary/0/task_202601010000000000_0001_m_000000"
    )
    df.write.partitionBy("event_date").parquet(task_output_path)
    table.append(df)
    assert collect_sorted(table.read([day(5)])) == [("e", 5, day(5))]


def test_materialize_writes_to_shared_folder(spark, frame):
    materialized_df, count = scratch.materialize_with_count(
        frame(("a", 1, 1), ("b", 2, 2)), "things"
    )
    assert count == 2
    assert all(
        scratch.shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_cluster_session({}))


def test_temporary_folder_cleanup_preserves_other_scratch_tables(spark):
    with scratch.temporary_folder(spark, "numbers") as path:
        spark.range(3).write.parquet(path)
        materialized_df = scratch.materialize(spark.read.parquet(path), "numbers")
    assert not folders.exists(spark, path) and materialized_df.count() == 3
