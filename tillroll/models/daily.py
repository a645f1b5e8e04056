"""Daily forecasts of voucher credit redemptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    dayofweek,
    explode,
    lit,
    when,
)

from tillroll.functions.money import total, zero_amount
from tillroll.functions.postings import credit_outflow, has_date_and_value
from tillroll.models.learning import fit_amount
from tillroll.operators.days import all_dates_window, fill_missing_dates
from tillroll.sources.scratch import materialize

# Shrink each month's coefficient towards zero as if this many extra days had matched the baseline.
_SHRINKAGE_DAYS = 3


def daily_redemption_forecast(ledger: DataFrame, horizon: int = 28) -> DataFrame:
    """Backtest on the last `horizon` days, returning `actual` and `forecast` daily redemptions."""
    return _forecast(ledger, horizon, held_back=horizon)


def redemption_outlook(ledger: DataFrame, horizon: int = 28) -> DataFrame:
    """Return the `forecast` redemptions for each of the `horizon` days after the ledger ends."""
    return _forecast(ledger, horizon, held_back=0).drop("actual")


def _forecast(ledger: DataFrame, horizon: int, held_back: int) -> DataFrame:
    """Forecast from the day-of-week mean, scaled by a trend and regularized monthly seasonality."""
    redemptions = ledger.where(has_date_and_value()).select(
        "date", (-credit_outflow()).alias("actual")
    )
    # Pad with zero-amount rows on the first and last forecast dates, which the ledger may not cover.
    bounds = array(*(date_add(F.max("date"), day - held_back) for day in (1, horizon)))
    padding = (
        redemptions.agg(bounds.alias("ends"))
        .select(explode("ends"), zero_amount())
        .dropna()
    )
    daily_totals = (
        redemptions.union(padding).groupBy("date").agg(total("actual").alias("actual"))
    )
    age = datediff(F.max("date").over(all_dates_window()), "date")
    is_history = col("age") >= horizon
    observed = when(is_history, col("actual").cast("double"))
    weekday_mean = coalesce(
        avg(observed).over(Window.partitionBy(dayofweek("date"))), lit(0)
    )
    daily_series = materialize(
        fill_missing_dates(daily_totals)
        .withColumn("age", age)
        .withColumn("weekday_mean", weekday_mean)
    )
    history = daily_series.where(is_history)

    features = [col("age") / 180, *(F.month("date") == month for month in range(1, 13))]
    baseline = col("weekday_mean")
    forecast = fit_amount(history, features, col("actual"), baseline, _SHRINKAGE_DAYS)
    return daily_series.where(~is_history).select(
        "date", "actual", forecast.alias("forecast")
    )
