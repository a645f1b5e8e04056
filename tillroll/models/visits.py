"""Visit-level predictions based on point-in-time member features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log1p,
    when,
)

from tillroll.functions.money import TOTAL_TYPE, total
from tillroll.functions.postings import (
    has_date_and_value,
    is_purchase,
    is_redemption,
    credit_movement,
)
from tillroll.models.learning import fit_amount, fit_probability
from tillroll.operators.days import (
    last_purchase_date,
    member_date_window,
    member_history_window,
    aggregate_daily_visits,
)
from tillroll.operators.selection import filter_purchases
from tillroll.sources.scratch import materialize

# Recency imputed when the event has never occurred.
_MAX_RECENCY_DAYS = 365


def redemption_propensity(ledger: DataFrame, test_days: int = 90) -> DataFrame:
    """Predict the redemption probability for each visit with credit in the last `test_days`.

    Fits a logistic regression on earlier visits. Features use only the days before each visit:
    mainly the member's past redemption rate, their credit balance and how recently it was issued.
    """
    history_window = member_history_window(1)
    is_eligible = col("bought") & (col("credit") > 0)

    def days_since(condition: Column) -> Column:
        last_date = F.max(when(condition, col("date"))).over(history_window)
        return coalesce(datediff("date", last_date), lit(_MAX_RECENCY_DAYS))

    eligible_visits = materialize(
        ledger.where(has_date_and_value())
        .groupBy("member", "date")
        .agg(
            bool_or(is_purchase()).alias("bought"),
            bool_or(is_redemption()).alias("redeemed"),
            bool_or(credit_movement() > 0).alias("credited"),
            total(credit_movement()).alias("net"),
        )
        .withColumn("credit", F.sum("net").over(history_window).cast(TOTAL_TYPE))
        .withColumns(
            {
                "taken": count_if(is_eligible & col("redeemed")).over(history_window),
                "passed": count_if(is_eligible & ~col("redeemed")).over(history_window),
                "since_credit": days_since(col("credited")),
                "since_redemption": days_since(col("redeemed")),
                "since_visit": days_since(col("bought")),
                "age": datediff(last_purchase_date(ledger), "date"),
            }
        )
        .where(is_eligible)
    )
    history_cols = (
        "taken",
        "passed",
        "credit",
        "since_credit",
        "since_redemption",
        "since_visit",
    )
    redemption_rate = (col("taken") + 1) / (col("taken") + col("passed") + 2)
    features = [redemption_rate, *(log1p(name) for name in history_cols)]
    is_test = col("age") < test_days
    probability = fit_probability(
        eligible_visits.where(~is_test), features, col("redeemed"), redemption_rate
    )
    return eligible_visits.where(is_test).select(
        "member", "date", "credit", "redeemed", probability.alias("probability")
    )


def next_purchase_days(ledger: DataFrame, horizon: int = 60) -> DataFrame:
    """Predict the days to the next visit, capped at `horizon`, for the latest labeled visits.

    Visits one to two horizons before the ledger's last purchase are scored. The model is trained
    on earlier visits, with labels censored at the start of the scoring period or after one horizon,
    whichever comes first. Visit rates over several lookback windows each give an expected wait
    under a Poisson process, and a linear model combines these estimates.
    """
    lookbacks = (30, 90, 365)

    def count_prior_visits(lag_days: int) -> Column:
        return count("*").over(member_history_window(lag_days))

    first_purchase_date = filter_purchases(ledger).agg(F.min("date")).scalar()
    days_to_next_visit = datediff(lead("date").over(member_date_window()), "date")
    visits = materialize(
        aggregate_daily_visits(ledger).select(
            "member",
            "date",
            least(days_to_next_visit, lit(horizon)).alias("actual_days"),
            datediff(last_purchase_date(ledger), "date").alias("age"),
            datediff("date", F.min("date").over(member_history_window(0))).alias(
                "tenure"
            ),
            datediff("date", first_purchase_date).alias("ledger_days"),
            count_prior_visits(1).alias("visits"),
            *(
                (count_prior_visits(1) - count_prior_visits(n + 1)).alias(f"visits_{n}")
                for n in lookbacks
            ),
        )
    )

    age, tenure = col("age"), col("tenure")
    is_train = age > 2 * horizon
    observed_days = least(when(is_train, age - 2 * horizon), lit(horizon))
    # Include some days before the first visit to avoid overestimating a new member's visit rate.
    exposure_days = tenure + least(
        col("ledger_days") - tenure + horizon / 4, lit(horizon)
    )

    def expected_wait_ratio(count_col: str, days: Column) -> Column:
        expected_visits = observed_days * (col(count_col) + 1) / days
        return -expm1(-expected_visits) / expected_visits

    overall_ratio = expected_wait_ratio("visits", exposure_days)
    recent_ratios = (
        expected_wait_ratio(f"visits_{n}", least(exposure_days, lit(n + horizon / 4)))
        for n in lookbacks
    )
    features = [
        overall_ratio,
        *recent_ratios,
        (1 - overall_ratio) / (col("visits") + 1),
    ]
    censored_wait = least("actual_days", observed_days)
    raw_prediction = fit_amount(
        visits.where(is_train), features, censored_wait, observed_days, caution=0.1
    )
    prediction = least(greatest(raw_prediction, lit(1.0)), lit(float(horizon)))
    return visits.where(age.between(horizon, 2 * horizon - 1)).select(
        "member", "date", "actual_days", prediction.alias("predicted_days")
    )
