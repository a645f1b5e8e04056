"""Tests for the ML models: holdout accuracy and absence of future data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_same_table, run_sql
from tests.made_up import parse_postings, write_data_dir
from tillroll.models import daily, members, visits
from tillroll.operators.selection import filter_purchases
from tillroll.queries import estimates
from tillroll.queries.catalog import QUERIES
from tillroll.sources.tables import load

# Query name -> (prediction column, lower bound, upper bound, reference SQL for all other columns).
MODELS = {
    "member_segments": ("segment", 0, 4, estimates.MEMBER_HABITS_SQL),
    "redemption_propensity": (
        "probability",
        0,
        1,
        estimates.RECENT_CHANCES_TO_REDEEM_SQL,
    ),
    "next_purchase_days": ("predicted_days", 1, 60, estimates.RECENT_WAITS_SQL),
    "lapse_risk": ("risk", 0, 1, estimates.LAPSED_MEMBERS_SQL),
    "member_spend_forecast": ("forecast", 0, 1e12, estimates.SPEND_AROUND_CUTOFF_SQL),
    "daily_redemption_forecast": (
        "forecast",
        0,
        1e12,
        estimates.RECENT_CREDIT_SPENT_SQL,
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    postings = (
        "a 2020-01-01 Activation 5\na 2020-03-01 Purchase 1\na 2020-06-01 Purchase -1"
    )
    return write_data_dir(
        tmp_path_factory.mktemp("tiny"), {"coded_ledger": parse_postings(postings)}
    )


@pytest.fixture(scope="module")
def one_week_dir(tmp_path_factory):
    postings = (
        "a 2020-01-01 Activation 5\na 2020-01-07 Purchase 9\nb 2020-01-07 Redemption -5"
    )
    return write_data_dir(
        tmp_path_factory.mktemp("week"), {"coded_ledger": parse_postings(postings)}
    )


@pytest.fixture
def result(spark, larger_sample_dir):
    return lambda name: QUERIES[name](spark, larger_sample_dir).toArrow().to_pandas()


def roc_auc(labels, scores):
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


@pytest.mark.parametrize(
    "folder", ["awkward_dir", "tiny_dir", "one_week_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", MODELS)
def test_exact_columns_match_sql_and_predictions_are_in_range(
    request, spark, name, folder
):
    data_dir = request.getfixturevalue(folder)
    prediction_col, lower_bound, upper_bound, reference_sql = MODELS[name]
    table = QUERIES[name](spark, data_dir).toArrow()
    assert_same_table(
        table.drop_columns(prediction_col), run_sql(data_dir, reference_sql)
    )
    assert all(
        lower_bound <= value <= upper_bound
        for value in table[prediction_col].to_pylist()
    )


def test_segments_form_compact_clusters(result):
    pdf = result("member_segments")
    log_features = [
        np.log(pdf.visits),
        np.log1p(pdf.mean_value.clip(0)),
        np.log1p(pdf.recency_days),
    ]
    points = np.column_stack([*log_features, pdf.discount_share])
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array(
        [points[pdf.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        < 0.5 * (points**2).sum()
    )
    assert (squared_distances.argmin(1) == pdf.segment).mean() > 0.95


def test_redemption_propensity_meets_auc_and_calibration_thresholds(result):
    pdf = result("redemption_propensity")
    assert roc_auc(pdf.redeemed, pdf.probability) > 0.7
    assert pdf.probability.mean() == pytest.approx(pdf.redeemed.mean(), abs=0.04)


def test_next_purchase_days_beats_mean_baseline(result):
    pdf = result("next_purchase_days")
    assert (
        (pdf.predicted_days - pdf.actual_days) ** 2
    ).mean() < 0.75 * pdf.actual_days.var()


def test_lapse_risk_meets_auc_and_calibration_thresholds(result):
    pdf = result("lapse_risk")
    assert roc_auc(pdf.lapsed, pdf.risk) > 0.82
    assert pdf.risk.mean() == pytest.approx(pdf.lapsed.mean(), abs=0.04)


def test_spend_forecast_beats_mean_baseline_and_approximates_total(result):
    pdf = result("member_spend_forecast")
    actual = pdf.actual_spend.astype(float)
    recent = pdf.recent_spend.astype(float)
    assert pdf.forecast.sum() == pytest.approx(actual.sum(), rel=0.15)
    assert (pdf.forecast - actual).abs().mean() < 0.7 * (
        recent.mean() - actual
    ).abs().mean()


@pytest.mark.parametrize(("days", "least_area"), [(175, 0.64), (366, 0.74)])
def test_models_train_on_short_history(spark, larger_sample_dir, days, least_area):
    ledger_df = load(spark, larger_sample_dir, "coded_ledger")
    recent_df = ledger_df.where(col("date") > date(2024, 12, 31) - timedelta(days))
    models = (
        members.lapse_risk,
        members.member_spend_forecast,
        visits.next_purchase_days,
    )
    risk_pdf, spend_pdf, interval_pdf = (
        model(recent_df).toArrow().to_pandas() for model in models
    )
    assert roc_auc(risk_pdf.lapsed, risk_pdf.risk) > least_area
    assert risk_pdf.risk.mean() == pytest.approx(risk_pdf.lapsed.mean(), abs=0.06)
    assert spend_pdf.forecast.sum() == pytest.approx(
        float(spend_pdf.actual_spend.sum()), rel=0.2
    )
    assert (
        (interval_pdf.predicted_days - interval_pdf.actual_days) ** 2
    ).mean() < 0.8 * interval_pdf.actual_days.var()


def test_model_logs_empty_training_set(spark, one_week_dir, caplog):
    daily.daily_redemption_forecast(load(spark, one_week_dir, "coded_ledger"))
    assert "no examples to learn from" in caplog.text


def test_daily_forecast_beats_constant_baseline(result, larger_sample_dir):
    pdf = result("daily_redemption_forecast")
    baseline_sql = f"""
        SELECT -sum(value) FILTER (value < 0 AND device = 'Loyalty Voucher')
               / (max(date) - min(date) + 1)
        FROM coded_ledger WHERE date < '{pdf.date.min()}'"""
    baseline = run_sql(larger_sample_dir, baseline_sql)[0][0].as_py()
    actual = pdf.actual.astype(float)
    assert (pdf.forecast - actual).abs().sum() < 0.95 * (baseline - actual).abs().sum()


@pytest.mark.parametrize(
    ("model", "learned", "changed_days", "dated"),
    [
        (visits.redemption_propensity, "probability", 80, True),
        (visits.next_purchase_days, "predicted_days", 100, True),
        (members.lapse_risk, "risk", 90, False),
        (members.member_spend_forecast, "forecast", 90, False),
        (daily.daily_redemption_forecast, "forecast", 28, False),
    ],
)
def test_future_rows_do_not_leak_into_predictions(
    spark, sample_dir, model, learned, changed_days, dated
):
    ledger_df = load(spark, sample_dir, "coded_ledger")
    (end_date,) = filter_purchases(ledger_df).agg(F.max("date")).first()
    is_within_cutoff = col("date") <= end_date - timedelta(changed_days)
    filtered_df = ledger_df.where(is_within_cutoff | (col("date") == end_date))

    def collect_predictions(df):
        predictions_df = model(df).where(is_within_cutoff) if dated else model(df)
        key_cols = [key for key in ("member", "date") if key in predictions_df.columns]
        return {
            tuple(row[key] for key in key_cols): row[learned]
            for row in predictions_df.collect()
        }

    before = collect_predictions(ledger_df)
    after = collect_predictions(filtered_df)
    assert before and before.keys() == after.keys()
    assert all(
        math.isclose(before[key], after[key], rel_tol=1e-6, abs_tol=1e-9)
        for key in before
    )


def assert_same_estimates(actual, expected, key_col, prediction_col):
    actual, expected = (
        dict(df.select(key_col, prediction_col).collect()) for df in (actual, expected)
    )
    assert actual and actual == pytest.approx(expected, rel=1e-6)


def drop_last_days(ledger_df, days):
    (end_date,) = filter_purchases(ledger_df).agg(F.max("date")).first()
    return ledger_df.where(col("date") <= end_date - timedelta(days))


def test_member_outlook_matches_holdout_predictions(spark, larger_sample_dir):
    ledger_df = load(spark, larger_sample_dir, "coded_ledger")
    outlook_df = members.member_outlook(drop_last_days(ledger_df, 90))
    assert_same_estimates(outlook_df, members.lapse_risk(ledger_df), "member", "risk")
    assert_same_estimates(
        outlook_df, members.member_spend_forecast(ledger_df), "member", "forecast"
    )


def test_redemption_outlook_matches_holdout_predictions(spark, larger_sample_dir):
    ledger_df = load(spark, larger_sample_dir, "coded_ledger")
    outlook_df = daily.redemption_outlook(drop_last_days(ledger_df, 28))
    assert_same_estimates(
        outlook_df, daily.daily_redemption_forecast(ledger_df), "date", "forecast"
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "one_week_dir", "empty_dir"])
def test_outlooks_cover_every_buyer_and_forecast_day(request, spark, folder):
    ledger_df = load(spark, request.getfixturevalue(folder), "coded_ledger")
    buyers = {row.member for row in filter_purchases(ledger_df).collect()}
    member_predictions = members.member_outlook(ledger_df).collect()
    assert sorted(row.member for row in member_predictions) == sorted(buyers)
    assert all(
        0 <= row.risk <= 1 and 0 <= row.forecast < 1e12 for row in member_predictions
    )

    (end_date,) = ledger_df.dropna(subset="value").agg(F.max("date")).first()
    forecast_by_date = dict(daily.redemption_outlook(ledger_df).collect())
    assert sorted(forecast_by_date) == (
        [end_date + timedelta(day) for day in range(1, 29)] if end_date else []
    )
    assert all(0 <= forecast < 1e12 for forecast in forecast_by_date.values())
