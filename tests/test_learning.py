"""Tests of the ML jobs for held-out accuracy and target leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.learning import crossfit, forecast, marketing, predictions, segments
from revloom.period import DateWindow, Run
from revloom.plans.warehouse import Tables
from revloom.queries import DEFAULT_RUN, learning
from revloom.queries.statements import SQL_FOLDER, Statements
from revloom.sources.literals import create_local_df
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    PERIOD,
    day,
    euro_amounts,
    event,
    record,
    collect_sorted,
    staged_events,
    staged_subscriptions,
)

SQL = Statements(SQL_FOLDER)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def validate_against_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> pd.DataFrame:
    """Validate a model's output and return it as a pandas DataFrame.

    The last column holds the prediction and must be finite. The other columns must match the reference SQL.
    """
    table = result_df.toArrow()
    assert_same_rows(
        table.select(table.column_names[:-1]), run_sql(SQL[query_name], data_dir)
    )
    result_pdf = table.to_pandas()
    assert np.isfinite(result_pdf.iloc[:, -1]).all()
    return result_pdf


def test_churn_model_auc_and_calibration(spark, inputs):
    users_pdf = validate_against_sql(
        learning.predict_user_churn(spark, inputs["sf0.1"]),
        "churn_outcomes",
        inputs["sf0.1"],
    )
    assert area_under_curve(users_pdf.churn_score, users_pdf.churned == 1) >= 0.80
    assert users_pdf.churn_score.mean() == pytest.approx(
        users_pdf.churned.mean(), abs=0.05
    )


def test_current_churn_risk_predicts_out_of_time_outcomes(spark, inputs):
    scores_pdf = learning.current_churn_risk(
        spark, inputs["sf0.1"], Run(DateWindow(day(1), day(27)))
    ).toPandas()
    users_pdf = (
        run_sql(SQL["churn_outcomes"], inputs["sf0.1"])
        .to_pandas()
        .merge(scores_pdf, how="outer", validate="1:1")
    )
    assert not users_pdf.isna().any(axis=None)
    assert area_under_curve(users_pdf.churn_score, users_pdf.churned == 1) >= 0.80
    assert users_pdf.churn_score.mean() == pytest.approx(
        users_pdf.churned.mean(), abs=0.05
    )


def test_ltv_model_accuracy_and_calibration(spark, inputs):
    users_pdf = validate_against_sql(
        learning.predict_user_ltv(spark, inputs["sf0.1"]),
        "early_and_later_revenue",
        inputs["sf0.1"],
    )
    actual = users_pdf.later_revenue.astype(float)
    assert area_under_curve(users_pdf.predicted_revenue, actual > 0) >= 0.70
    assert (users_pdf.predicted_revenue - actual).abs().mean() < (
        actual.mean() - actual
    ).abs().mean()
    assert users_pdf.predicted_revenue.mean() == pytest.approx(actual.mean(), rel=0.15)


def test_cancellation_model_auc_and_calibration(spark, inputs):
    active_pdf = validate_against_sql(
        learning.predict_subscription_cancel(spark, inputs["sf0.1"]),
        "cancel_outcomes",
        inputs["sf0.1"],
    )
    assert area_under_curve(active_pdf.cancel_score, active_pdf.canceled == 1) >= 0.58
    assert active_pdf.cancel_score.mean() == pytest.approx(
        active_pdf.canceled.mean(), abs=0.05
    )


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, inputs, data):
    users_pdf = validate_against_sql(
        learning.segment_users(spark, inputs[data]), "user_traits", inputs[data]
    )
    log_features = np.log1p(
        users_pdf[["recency_days", "active_days", "ltv"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(users_pdf.segment).transform(
        "mean"
    )
    assert set(users_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.3 * (
        scaled_features**2
    ).to_numpy().sum()


def test_forecast_error_is_within_tolerance_of_last_week_baseline(spark, inputs):
    forecast_pdf = validate_against_sql(
        learning.forecast_daily_revenue(spark, inputs["sf0.1"]),
        "last_week_revenue",
        inputs["sf0.1"],
    )
    actual = forecast_pdf.actual_revenue.astype(float)
    baseline = forecast_pdf.baseline_revenue.astype(float)
    assert (forecast_pdf.forecast_revenue >= 0).all()
    assert (forecast_pdf.forecast_revenue - actual).abs().sum() <= 1.1 * (
        baseline - actual
    ).abs().sum()


@pytest.mark.parametrize(
    ("query", "facts"),
    [
        (learning.predict_user_churn, "churn_outcomes"),
        (learning.predict_user_ltv, "early_and_later_revenue"),
        (learning.predict_subscription_cancel, "cancel_outcomes"),
        (learning.segment_users, "user_traits"),
        (learning.forecast_daily_revenue, "last_week_revenue"),
    ],
)
def test_predictions_are_finite_for_edge_case_rows(spark, inputs, query, facts):
    validate_against_sql(query(spark, inputs["awkward"]), facts, inputs["awkward"])


def test_models_learn_synthetic_user_patterns(spark):
    """Repeat buyers stay subscribed, while one-time visitors cancel. One user has an empty ID."""
    buyers = ["", *(f"regular {n}" for n in range(20))]
    visitors = [f"visitor {n}" for n in range(20)]
    signups = [event(user, "signup", 1) for user in buyers + visitors]
    purchases = [
        event(user, "purchase", n, amount=str(n))
        for user in buyers
        for n in range(2, 41, 4)
    ]
    events_df = staged_events(
        spark, *signups, *signups, *purchases, event("visitor 1", None, 2, amount="n/a")
    )
    subscriptions_df = staged_subscriptions(
        spark,
        *(
            record(f"of {user}", user, 1)
            for user in [*buyers, *visitors, "without events"]
        ),
        *(record(f"of {user}", user, 30, status="canceled") for user in visitors),
    )

    def split_scores_by_group(result_df, score_col):
        scores = dict(collect_sorted(result_df, "user_id", score_col))
        assert None not in scores.values()
        return [scores[user] for user in buyers], [scores[user] for user in visitors]

    buyer_scores, visitor_scores = split_scores_by_group(
        predictions.predict_user_churn(events_df, day(27)), "churn_score"
    )
    assert max(buyer_scores) < 0.1 and min(visitor_scores) > 0.9
    buyer_scores, visitor_scores = split_scores_by_group(
        predictions.predict_subscription_cancel(subscriptions_df, events_df, day(27)),
        "cancel_score",
    )
    assert max(buyer_scores) < 0.5 < min(visitor_scores)
    ltv_df = predictions.predict_user_ltv(events_df, euro_amounts(events_df), day(41))
    buyer_scores, visitor_scores = split_scores_by_group(ltv_df, "predicted_revenue")
    assert buyer_scores == pytest.approx(
        [10 + 14 + 18 + 22 + 26] * len(buyers), rel=0.1
    )
    assert max(visitor_scores) < 9


def test_held_out_scores_do_not_depend_on_own_group_labels(spark):
    def compute_scores(group_7_label):
        label_expr = f"if(id div 3 = 7, {group_7_label}, id % 5 > id % 3)"
        examples_df = spark.range(150).selectExpr(
            "id", "id div 3 as family", "id % 5 as x", f"{label_expr} as y"
        )
        score = crossfit.held_out(
            examples_df,
            "family",
            lambda fold: crossfit.fit_probability(fold, ["x"], F.col("y")),
        )
        return np.array(collect_sorted(examples_df.select("id", score.alias("score"))))[
            :, 1
        ]

    unchanged = np.isclose(
        compute_scores(True), compute_scores(False), rtol=0, atol=1e-9
    )
    assert unchanged[21:24].all()
    assert not unchanged.all()


def test_activity_after_cutoff_does_not_leak_into_features(spark, inputs):
    events_df = Tables.open(spark, inputs["sf0.001"], DEFAULT_RUN)["stage_events"]
    augmented_df = events_df.union(
        events_df.where(F.col("event_date") > day(27)).withColumn(
            "event_date", F.lit(day(28))
        )
    )
    scored_dfs = (
        predictions.predict_user_churn(df, day(27)) for df in (events_df, augmented_df)
    )
    baseline_scores, augmented_scores = (
        dict(collect_sorted(scored_df, "user_id", "churn_score"))
        for scored_df in scored_dfs
    )
    assert augmented_scores == pytest.approx(baseline_scores, abs=1e-6)


def test_segmentation_handles_fewer_users_than_segments(spark):
    events_df = staged_events(
        spark, event("a", "login", 1), event("b", "login", 1), event("c", "login", 9)
    )
    segment_by_user = dict(
        collect_sorted(
            segments.segment_users(events_df, euro_amounts(events_df), day(9)),
            "user_id",
            "segment",
        )
    )
    assert segment_by_user["a"] == segment_by_user["b"] != segment_by_user["c"]


def test_forecast_follows_weekly_seasonality_and_ignores_holdout_actuals(spark):
    def seasonal_revenue(day_number):
        return 300 if day(day_number).weekday() == 5 else 100

    sales = [
        ("purchase", "EUR", day(n), seasonal_revenue(n) if n <= 34 else 10**6)
        for n in range(1, 42)
    ]
    amounts_df = create_local_df(
        spark,
        sales,
        "event_type string, currency string, event_date date, amount_in_euros bigint",
    )
    forecasts = dict(
        collect_sorted(
            forecast.forecast_daily_revenue(amounts_df, PERIOD),
            "event_date",
            "forecast_revenue",
        )
    )
    assert forecasts == pytest.approx(
        {day(n): seasonal_revenue(n) for n in range(35, 42)}, abs=0.02
    )


def test_forecast_fits_weekly_seasonality_per_currency(spark):
    rng = random.Random(1)
    sales = [
        ("purchase", currency, day(n), round(rng.gauss(mean_amount, mean_amount / 20)))
        for n in range(1, 42)
        for currency, mean_amount, weekdays in [
            ("EUR", 900, range(7)),
            ("GBP", 5_000, (0, 2, 4)),
            ("JPY", 50, (6,)),
        ]
        if day(n).weekday() in weekdays
    ]
    amounts_df = create_local_df(
        spark,
        sales,
        "event_type string, currency string, event_date date, amount_in_euros bigint",
    )
    forecast_pdf = forecast.forecast_daily_revenue(amounts_df, PERIOD).toPandas()
    actual = forecast_pdf.actual_revenue.astype(float)
    baseline = forecast_pdf.baseline_revenue.astype(float)
    assert (forecast_pdf.forecast_revenue - actual).abs().sum() <= 1.1 * (
        baseline - actual
    ).abs().sum()
    assert forecast_pdf.forecast_revenue[
        forecast_pdf.currency == "JPY"
    ].sum() == pytest.approx(50, rel=0.2)


def test_response_curve_is_fitted_with_nine_days_of_data(spark):
    spend = [100.0, 900.0, 400.0, 2500.0, 1600.0, 100.0, 3600.0, 400.0, 2500.0]
    rows = [
        (day(n), "New", round(10 * daily_spend**0.5), daily_spend)
        for n, daily_spend in enumerate(spend, 1)
    ]
    cac_df = create_local_df(
        spark,
        rows,
        "event_date date, channel string, new_user_count bigint, spend double",
    )
    assert collect_sorted(marketing.response_curves(cac_df), "elasticity", "lift") == [
        (0.5, pytest.approx(10 * 63 / 67))
    ]


def test_value_per_user_does_not_cap_outliers(spark):
    users = range(200)
    signups = (event(f"u{n}", "signup", 1, acquisition_channel="Search") for n in users)
    events_df = staged_events(
        spark,
        *signups,
        *(event(f"u{n}", "purchase", 2, amount="1" if n else "801") for n in users),
    )
    assert collect_sorted(
        marketing.value_per_user(events_df, euro_amounts(events_df))
    ) == [("Search", 5.0)]


def test_response_curve_recovers_known_parameters(spark):
    rng = random.Random(4)
    spend = [rng.uniform(100, 5000) for _ in range(41)]
    adstock = pd.Series(spend).ewm(alpha=1 - 0.4).mean()
    rows = [
        (day(n + 1), "Search", round(50 + 40 * adstock[n] ** 0.6), spend[n])
        for n in range(41)
    ]
    schema = "event_date date, channel string, new_user_count bigint, spend double"
    cac_df = create_local_df(spark, [*rows, (day(1), "Rare", None, 9.0)], schema)
    rare_curve, search_curve = collect_sorted(
        marketing.response_curves(cac_df), "channel", "lift", "carryover", "elasticity"
    )
    assert rare_curve[1] == 0
    assert search_curve[1:] == pytest.approx((40, 0.4, 0.6), rel=0.01)


def test_budget_allocation_matches_brute_force_optimum(spark):
    curves = [
        ("a", 40, 100.0, 3.0, 0.5, 10.0),
        ("b", 40, 200.0, 1.0, 0.7, 11.0),
        ("too new", 1, 50.0, 0.0, 1.0, 99.0),
    ]
    schema = "channel string, days int, current_spend double, lift double, elasticity double, value_per_user double"
    proposed_spend = dict(
        collect_sorted(
            marketing.allocate_budget(create_local_df(spark, curves, schema)),
            "channel",
            "proposed_spend",
        )
    )

    def objective(spend_a):
        return 30 * spend_a**0.5 + 11 * (300 - spend_a) ** 0.7

    assert proposed_spend["too new"] == 50
    assert proposed_spend["a"] + proposed_spend["b"] == pytest.approx(300)
    assert objective(proposed_spend["a"]) == pytest.approx(
        max(map(objective, range(50, 201))), rel=1e-4
    )


def test_budget_plan_preserves_total_spend_without_reducing_value(spark, inputs):
    totals = (
        learning.plan_channel_budget(spark, inputs["sf0.1"])
        .drop("channel")
        .toPandas()
        .astype(float)
        .sum()
    )
    assert totals.proposed_spend == pytest.approx(totals.current_spend, abs=0.1)
    assert totals.proposed_value >= totals.current_value
