"""Test the CLI end to end, from synthetic input files to gold tables and reports."""

import json
import shlex

import pytest

from revloom import cli
from revloom.plans.warehouse import Warehouse
from tests.rows import day, event, collect_sorted, source

EVENTS = [
    {
        "event_id": "1",
        "user_id": "a",
        "event_type": "signup",
        "acquisition_channel": "Search",
        "timestamp": "2026-01-01",
    },
    {
        "event_id": "2",
        "user_id": "a",
        "event_type": "purchase",
        "amount": 100,
        "tax": 20,
        "timestamp": "2026-01-01",
    },
    {"event_id": "2", "user_id": "a", "event_type": "login", "timestamp": "2026-01-03"},
]
SUBSCRIPTIONS = [
    {
        "subscription_id": "s",
        "user_id": "a",
        "start_date": "2026-01-02",
        "created_at": "2026-01-01",
    }
]
FILES = {
    "raw_events": ("events.ndjson", "\n".join([*map(json.dumps, EVENTS), "{broken"])),
    "raw_subscriptions": ("subscriptions.json", json.dumps(SUBSCRIPTIONS, indent=1)),
    "marketing_spend": ("spend.csv", "date,channel,spend\n2026-01-01,Search,8\n"),
    "currency_rates": (
        "rates.csv",
        "\ufeffdate,from_currency,to_currency,rate\r\n2026-01-01,USD,EUR,0.5\r\n",
    ),
}


@pytest.fixture(scope="module")
def revloom(spark):
    """Yield a function that runs a CLI command in the test SparkSession and returns its exit code."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "submitted_session", lambda: spark)
        yield lambda command: cli.main(shlex.split(command))


@pytest.fixture(scope="module")
def built(spark, revloom, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("cli")
    for filename, content in FILES.values():
        (base_dir / filename).write_text(content, encoding="utf-8")
    file_args = " ".join(
        f"--files {source_name} {base_dir / filename}"
        for source_name, (filename, _) in FILES.items()
    )
    assert (
        revloom(
            f"build --warehouse {base_dir}/warehouse --start 20260101 --strict {file_args}"
        )
        == 0
    )
    return Warehouse(spark, f"{base_dir}/warehouse")


def test_builds_gold_tables_from_files(built):
    assert collect_sorted(built.model("ltv_cac_ratio").read()) == [
        (day(1), "Search", 40, 8, 5),
        (day(2), "Search", 40, None, None),
    ]
    assert collect_sorted(
        built.model("mrr_daily").read(), "date_day", "subscription_id"
    ) == [(day(2), "s")]


def test_exit_code_reflects_data_test_results(spark, revloom, built, tmp_path):
    common_args = f"--warehouse {built.root} --select stage_events --start 2026-01-01"
    assert revloom(f"test {common_args} --interval 2") == 0
    assert revloom(f"build {common_args} --interval 2") == 0
    assert revloom(f"test {common_args} --interval 2 --save-failures {tmp_path}") == 1
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/stage_events.unique.event_id")
    ) == [("2", 2)]
    assert revloom(f"build {common_args} --interval 2 --strict") == 1
    assert revloom(f"test {common_args} --interval 0") == 0
    assert revloom(f"test {common_args} --interval 0 --whole-tables") == 1


def test_window_only_build_rejects_date_gap(revloom, built, caplog):
    assert (
        revloom(f"build --warehouse {built.root} --start 20260109 --window-only") == 2
    )
    assert "the days from 2026-01-03 on are not built" in caplog.text


def test_lifetime_value_and_retention_reconcile(revloom, built, capsys):
    assert (
        revloom(
            f"test --warehouse {built.root} --start 20260102 --interval 0 --reconcile"
        )
        == 0
    )
    assert capsys.readouterr().out.count("reconciliation") == 2


def test_models_can_be_queried_with_sql(revloom, built, capsys):
    assert (
        revloom(f"sql 'select sum(ltv) from ltv_per_user' --warehouse {built.root}")
        == 0
    )
    assert "80.00" in capsys.readouterr().out


def test_query_saves_report(spark, revloom, built, tmp_path):
    assert (
        revloom(
            f"query daily_kpi_summary {built.root} --start 20260101 --save {tmp_path}/report"
        )
        == 0
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert collect_sorted(
        report_df, "event_date", "new_users", "net_revenue_to_date"
    ) == [(day(1), 1, 40), (day(2), 0, 40)]


def test_refresh_updates_live_table(spark, revloom, built, tmp_path, capsys):
    purchase = event("b", "purchase", 1, amount="24.68", currency="USD")
    source(spark, "raw_events", purchase).write.parquet(f"{tmp_path}/new")
    assert (
        revloom(
            f"refresh daily_revenue {tmp_path}/new --warehouse {built.root} --start 20260101"
        )
        == 0
    )
    assert "12.34" in capsys.readouterr().out


def test_loads_events_with_extra_field_or_as_stream(spark, revloom, tmp_path):
    (tmp_path / "new").mkdir()
    (tmp_path / "new" / "events.ndjson").write_text(
        '{"user_id": "a", "device": "phone"}'
    )
    for options in ("", "--append --fields device"):
        assert (
            revloom(
                f"load raw_events {tmp_path}/new --warehouse {tmp_path}/loaded {options}"
            )
            == 0
        )
        assert revloom(f"ingest {tmp_path}/new --warehouse {tmp_path}/streamed") == 0
    loaded_df = spark.read.parquet(
        f"{tmp_path}/loaded/bronze/raw_events", mergeSchema=True
    )
    assert collect_sorted(loaded_df, "user_id", "device") == [
        ("a", "phone"),
        ("a", None),
    ]
    assert collect_sorted(
        Warehouse(spark, f"{tmp_path}/streamed").source("raw_events"), "user_id"
    ) == [("a",)]


def test_backfilled_field_propagates_to_silver_and_sql(revloom, tmp_path, capsys):
    events_path = tmp_path / "events.ndjson"
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    events_path.write_text(json.dumps(EVENTS[0] | {"device": "tablet"}))
    assert revloom(f"load raw_events {events_path} {warehouse_arg}") == 0
    assert (
        revloom(
            f"load raw_events {events_path} {warehouse_arg} --backfill --fields device"
        )
        == 0
    )
    assert revloom(f"load raw_events {events_path} {warehouse_arg} --backfill") == 0
    assert (
        revloom(
            f"load raw_events {events_path} {warehouse_arg} --append --fields user_id"
        )
        == 2
    )
    for options in ("--fields device", ""):
        assert (
            revloom(
                f"build {warehouse_arg} --start 20260101 --changed raw_events --select stage_events {options}"
            )
            == 0
        )
    union_query = "select count(device) || max(device) from (select device from raw_events union all select device from stage_events)"
    assert revloom(f"sql '{union_query}' {warehouse_arg}") == 0
    assert "2tablet" in capsys.readouterr().out


def test_missing_input_is_reported_without_traceback(revloom, tmp_path, caplog):
    assert revloom(f"build --warehouse {tmp_path} --start 20260101") == 2
    assert "raw_events has not been loaded" in caplog.text
