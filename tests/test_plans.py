"""Physical plan tests for the properties that jobs need in order to scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.analytics.subscriptions import status_history
from revloom.models import retention, subscriptions
from revloom.operators.joins import salted_join
from revloom.period import Run
from revloom.plans import catalog
from revloom.plans.build import build
from revloom.plans.warehouse import Tables
from revloom.quality import audits
from revloom.queries import DEFAULT_RUN, loads, merges, value
from revloom.sources.bronze import read_bronze
from tests import awkward

SLOW_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(spark, inputs) -> Tables:
    return Tables.open(spark, inputs["sf0.001"], DEFAULT_RUN)


@pytest.fixture
def shuffled_joins(spark):
    """Disable auto-broadcast and AQE partition coalescing so joins are planned as for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for key, setting in settings.items():
        spark.conf.set(key, setting)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("model", catalog.MODELS)
def test_model_avoids_cross_joins_and_python_udfs(tables, plan, model):
    assert not SLOW_OPERATOR_PATTERN.search(plan(tables[model]))


def test_revenue_filters_are_pushed_down(tables, plan):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan(tables["daily_revenue_net"]))
    )
    assert "In(event_type, [purchase,refund])" in pushed_filters
    assert "GreaterThanOrEqual(event_time,2025-12-31)" in pushed_filters


def test_daily_active_users_scans_once_with_column_pruning(tables, plan):
    read_schemas = re.findall("ReadSchema: (.*)", plan(tables["daily_active_users"]))
    assert read_schemas == ["struct<event_id:string,user_id:string,event_time:string>"]


def test_event_deduplication_uses_partial_aggregation_before_shuffle(tables, plan):
    staging_plan = plan(tables["stage_events"])
    assert "partial_min" in staging_plan
    assert len(re.findall(r"\) Exchange", staging_plan)) == 1


def test_status_history_adds_one_shuffle_after_two_deduplications(tables, plan):
    assert (
        len(
            re.findall(
                r"\) Exchange", plan(status_history(tables["stage_subscriptions"]))
            )
        )
        == 3
    )


def test_retention_shuffles_by_user_once_without_collect_list(spark, plan):
    events = spark.range(9).selectExpr(
        "id % 3 as user_id",
        "'signup' as event_type",
        "date_from_unix_date(id) as event_date",
    )
    retention_plan = plan(retention.weekly_cohort_retention(events))
    assert len(re.findall(r"hashpartitioning\(user_id", retention_plan)) == 1
    assert "collect_list" not in retention_plan


def test_top_users_uses_partial_window_group_limit(spark, inputs, plan):
    assert "row_number(), 10, Partial" in plan(
        value.top_users_by_ltv(spark, inputs["sf0.001"])
    )


def test_incremental_ltv_reads_only_signups_run_window_and_previous_snapshot(
    spark, inputs, warehouse
):
    models = catalog.select("ltv_per_user", upstream=True)
    build(
        read_bronze(spark, inputs["sf0.001"]),
        warehouse,
        Run.of("2026-01-01", 9),
        models,
        test=False,
    )
    incremental_tables = Tables.open(spark, warehouse.root, Run.of("2026-01-09"))
    scanned_partitions = {
        tuple(path.split("/")[-3:-1])
        for path in catalog.LTV_PER_USER.rows(incremental_tables).inputFiles()
    }
    assert scanned_partitions == {
        *(
            ("user_signups", f"event_date={day}")
            for day in warehouse.model("user_signups").partitions()
        ),
        ("ltv_per_user", "event_date=2026-01-08"),
        ("amounts_to_euros", "event_date=2026-01-09"),
        ("amounts_to_euros", "event_date=2026-01-10"),
    }


@pytest.mark.parametrize(
    ("model", "scans"),
    [("cac_by_channel", 1), ("ltv_per_user", 1), ("ltv_cac_ratio", 2)],
)
def test_model_has_no_redundant_raw_event_scans(tables, plan, model, scans):
    assert len(re.findall(r"Location: .*raw_events", plan(tables[model]))) == scans


def test_currency_conversion_uses_broadcast_join(tables, plan):
    conversion_plan = plan(tables["amounts_to_euros"])
    assert (
        "BroadcastHashJoin" in conversion_plan
        and "SortMergeJoin" not in conversion_plan
    )


def test_daily_run_prunes_bronze_partitions(spark, inputs, warehouse, plan):
    loaded_df = loads.ingest_event_files(
        spark, inputs["sf0.001"], warehouse.root
    ).where("not is_corrupt")
    run = Run.of("2026-01-09")
    scanned_partitions = {
        path.split("/")[-2]
        for path in warehouse.source("raw_events", run.window).inputFiles()
    }
    assert scanned_partitions == {"bronze_day=2026-01-09", "bronze_day=2026-01-10"}

    tables = Tables(spark, warehouse.source, run)
    assert re.search(
        r"PartitionFilters: .*bronze_day#\d+ >= 2026-01-09",
        plan(tables["stage_events"]),
    )
    outcomes = (
        audits.staging_outcomes(tables["raw_events"], run.window)
        .groupBy("outcome")
        .sum("row_count")
    )
    outcome_counts = dict(outcomes.collect())
    assert (
        outcome_counts["bad_time"] > 0
        and sum(outcome_counts.values()) == loaded_df.count()
    )


def test_spend_merge_job_count_does_not_scale_with_file_count(spark, tmp_path):
    def count_jobs(num_files: int) -> int:
        files = [
            {
                "file_id": n,
                "file_name": f"{n}.csv",
                "file_text": f"header\n2026-01-02,Search,{n}",
            }
            for n in range(num_files)
        ]
        (input_dir := tmp_path / str(num_files)).mkdir()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(input_dir))
        merged_df = merges.merge_marketing_spend(
            spark, awkward.write(input_dir, {"spend_files": files})
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert merged_df.select("spend", "file_id").collect() == [
            (num_files - 1, num_files - 1)
        ]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(input_dir)))

    assert count_jobs(500) <= count_jobs(5) + 1


def test_mrr_daily_matches_range_join_with_date_spine(tables):
    records = tables["stage_subscriptions"]
    date_spine = tables["date_spine"]
    actual = subscriptions.mrr_daily(records, tables.calendar)
    joined_df = records.join(
        date_spine, F.col("date_day").between(F.col("start_date"), F.col("end_date"))
    )
    expected = joined_df.withColumnRenamed("price", "mrr_value").select(*actual.columns)
    assert actual.exceptAll(expected).isEmpty()
    assert actual.count() == expected.count()


def test_salted_join_spreads_skewed_key_across_partitions(spark, shuffled_joins):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) as key")
    lookup_df = spark.range(30_000).toDF("key")

    def get_max_partition_rows(joined_df: DataFrame) -> int:
        return (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert get_max_partition_rows(skewed_df.join(lookup_df, "key")) > 10_000
    assert (
        get_max_partition_rows(
            salted_join(skewed_df, lookup_df, ["key"], rows_per_salt=100)
        )
        < 5_000
    )
