"""Aggregations and windows for tables at daily or member-day grain.

Rows per member are bounded by the date range rather than by transaction volume, so even a heavily
shared card causes no partition skew. Standard window functions are therefore safe on these tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from tillroll.functions.money import total
from tillroll.functions.periods import calendar_months_between
from tillroll.operators.selection import filter_purchases


def aggregate_daily_visits(ledger: DataFrame) -> DataFrame:
    """Return the number of `purchases` and total `spend` per member and purchase date."""
    return (
        filter_purchases(ledger)
        .groupBy("member", "date")
        .agg(count("*").alias("purchases"), total("value").alias("spend"))
    )


def last_purchase_date(ledger: DataFrame) -> Column:
    """Return the ledger's latest purchase date as a scalar subquery."""
    return filter_purchases(ledger).agg(F.max("date")).scalar()


def member_date_window() -> WindowSpec:
    """Return a window partitioned by member and ordered by date, with range offsets in days."""
    return Window.partitionBy("member").orderBy(unix_date("date"))


def member_history_window(lag_days: int) -> WindowSpec:
    """Return a window from a member's first date through `lag_days` before the current date."""
    return member_date_window().rangeBetween(Window.unboundedPreceding, -lag_days)


def cumulative_date_window() -> WindowSpec:
    """Return a window through the current date, for a table with one row per `date`."""
    return Window.orderBy("date")


def all_dates_window() -> WindowSpec:
    """Return a window over all rows of a table with one row per `date`."""
    return cumulative_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def fill_missing_dates(daily_df: DataFrame) -> DataFrame:
    """Add a zero-filled row for each missing date in a table with one row per `date`."""
    fill_end_date = coalesce(
        date_sub(lead("date").over(cumulative_date_window()), 1), "date"
    )
    metric_cols = [name for name in daily_df.columns if name != "date"]
    is_original_row = col("days_on") == 0
    return (
        daily_df.withColumn("until", fill_end_date)
        .withColumn("days_on", explode(sequence(lit(0), datediff("until", "date"))))
        .select(
            date_add("date", "days_on").alias("date"),
            *(
                when(is_original_row, col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ),
        )
    )


def fill_missing_months(
    monthly_df: DataFrame, key: str, last_date: Column, zero_fill_cols: Sequence[str]
) -> DataFrame:
    """Add missing months for each key, from its first `month` through the month of `last_date`.

    Added rows have 0 in `zero_fill_cols`; all other columns are forward-filled.
    """
    next_month = lead("month").over(Window.partitionBy(key).orderBy("month"))
    is_original_row = col("months_on") == 0
    return (
        monthly_df.withColumn("until", coalesce(add_months(next_month, -1), last_date))
        .withColumn(
            "months_on",
            explode(sequence(lit(0), calendar_months_between("until", "month"))),
        )
        .withColumn("month", add_months("month", "months_on"))
        .withColumns(
            {
                name: when(is_original_row, col(name)).otherwise(0)
                for name in zero_fill_cols
            }
        )
        .select(*monthly_df.columns)
    )
