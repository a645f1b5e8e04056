"""Churn risk and spend forecasts per member for the months after a cutoff date.

Features are point-in-time snapshots as of the cutoff, and the models are trained on snapshots from
earlier dates. For snapshots less than one horizon before the cutoff, the label window is truncated
at the cutoff, so short ledgers can be used for training too. `member_outlook` uses the last
purchase date as the cutoff. `lapse_risk` and `member_spend_forecast` backtest the same models with
a cutoff one horizon earlier and also return the actual outcomes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from tillroll.functions.money import total
from tillroll.models.learning import fit_amount, fit_probability
from tillroll.operators.days import aggregate_daily_visits
from tillroll.operators.profile import observation_period
from tillroll.operators.selection import filter_purchases
from tillroll.sources.scratch import materialize

# Exactly 52 weeks, so that weekdays align year over year.
_DAYS_PER_YEAR = 364
_MIN_REGULAR_VISITS = 5


def _build_snapshots(ledger: DataFrame, horizon: int, held_back: int) -> DataFrame:
    """Build member features and labels as of the cutoff (`back` = 0) and several earlier dates.

    Each snapshot includes only members with a purchase on or before its date. The cutoff is
    `held_back` days before the last purchase. Labels cover the `span` days after the snapshot.
    """
    first_date, last_date = observation_period(filter_purchases(ledger)).first()
    history_days = max((last_date - first_date).days - held_back, 0) if last_date else 0
    # Training snapshots: the latest with a full horizon, one a year earlier, two for short ledgers.
    lags = {
        0,
        horizon,
        max(horizon, _DAYS_PER_YEAR),
        *(min(horizon, history_days // n) for n in (2, 3)),
    }
    age, lag = col("age"), col("back")
    is_past = age >= 0
    is_recent = age.between(0, horizon - 1)
    return materialize(
        aggregate_daily_visits(ledger)
        .repartition("member")
        .withColumn("back", explode(lit(sorted(lags))))
        .withColumn("span", least(when(lag > 0, lag), lit(horizon)))
        .withColumn("age", datediff(lit(last_date), "date") - held_back - lag)
        .where(age >= -col("span"))
        .groupBy("member", "back", "span")
        .agg(
            count_if(is_past).alias("visits"),
            count_if(is_recent).alias("recent_visits"),
            total("spend", is_past).alias("spend"),
            total("spend", is_recent).alias("recent_spend"),
            F.max(when(is_past, col("spend"))).alias("largest_visit"),
            F.min(when(is_past, age)).alias("idle_days"),
            F.max(age).alias("tenure"),
            bool_and(is_past).alias("lapsed"),
            total("spend", ~is_past).alias("actual_spend"),
        )
        .where(col("visits") > 0)
        .withColumn("quiet_before", history_days - lag + 1 - col("tenure"))
    )


def _visit_rate(horizon: int, but_last: Column | int = 0) -> Column:
    """Return visits per day, excluding the last `but_last` days from the period.

    The period is padded with days before the first visit to avoid inflated rates for new members.
    """
    padding_days = least("quiet_before", lit(horizon)) + horizon / 3
    return col("visits") / (padding_days + col("tenure") - but_last)


def _expected_visits(horizon: int) -> Column:
    return _visit_rate(horizon) * col("span")


def _typical_basket_value() -> Column:
    """Return mean spend per visit, floored at 1.

    For regular members the largest visit is excluded, as it may be a data entry error.
    """
    spend = col("spend").cast("double")
    visits = col("visits")
    trimmed = when(
        visits >= _MIN_REGULAR_VISITS, (spend - col("largest_visit")) / (visits - 1)
    )
    return greatest(coalesce(trimmed, spend / visits), lit(1.0))


def _activity_features(horizon: int) -> list[Column]:
    """Return member activity features. They saturate so that shared cards can't skew the fit."""
    idle_days = col("idle_days")
    expected_visits = _expected_visits(horizon)
    missed_visits = least(
        idle_days * _visit_rate(horizon, but_last=idle_days), lit(10.0)
    )
    return [
        missed_visits,
        exp(-missed_visits),
        exp(-expected_visits),
        least(expected_visits, lit(10.0)),
        log1p(idle_days / horizon),
        1 / col("visits"),
        1 / (col("recent_visits") + 1),
    ]


def _fit_churn_risk(snapshots: DataFrame, horizon: int) -> Column:
    examples = snapshots.where(col("back") > 0)
    baseline = 1 / (1 + _expected_visits(horizon))
    return fit_probability(
        examples, _activity_features(horizon), col("lapsed"), baseline
    ).alias("risk")


def _fit_spend(snapshots: DataFrame, horizon: int) -> Column:
    """Forecast spend as the member's historical run rate times a learned multiplier."""
    basket_value = _typical_basket_value()
    baseline = basket_value * _expected_visits(horizon)
    # The mean basket value is less reliable when it is based on few visits.
    features = [
        *_activity_features(horizon),
        log(basket_value) / sqrt("visits"),
        1 / sqrt("visits"),
    ]
    examples = snapshots.where(col("back") > 0)
    return fit_amount(examples, features, col("actual_spend"), baseline).alias(
        "forecast"
    )


def _select_at_cutoff(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    return snapshots.where(col("back") == 0).select("member", *columns)


def lapse_risk(ledger: DataFrame, horizon: int = 90) -> DataFrame:
    """Backtest each member's probability of no purchases in the ledger's last `horizon` days."""
    snapshots = _build_snapshots(ledger, horizon, held_back=horizon)
    return _select_at_cutoff(
        snapshots, "idle_days", "lapsed", _fit_churn_risk(snapshots, horizon)
    )


def member_spend_forecast(ledger: DataFrame, horizon: int = 90) -> DataFrame:
    """Backtest each member's spend forecast on the ledger's last `horizon` days."""
    snapshots = _build_snapshots(ledger, horizon, held_back=horizon)
    return _select_at_cutoff(
        snapshots, "recent_spend", "actual_spend", _fit_spend(snapshots, horizon)
    )


def member_outlook(ledger: DataFrame, horizon: int = 90) -> DataFrame:
    """Predict each member's churn `risk` and spend `forecast` for the next `horizon` days."""
    snapshots = _build_snapshots(ledger, horizon, held_back=0)
    predictions = _fit_churn_risk(snapshots, horizon), _fit_spend(snapshots, horizon)
    return _select_at_cutoff(snapshots, "idle_days", "recent_spend", *predictions)
