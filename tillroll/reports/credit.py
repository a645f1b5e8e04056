"""Voucher credit balance reports: per member, over time and in aggregate.

All reports use the same rows as the feature job: complete rows, excluding orphan redemptions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    lag,
    lead,
    lit,
    row_number,
    signum,
    when,
)

from tillroll.functions.money import TOTAL_TYPE, depth_below_zero, total
from tillroll.functions.periods import month_start
from tillroll.functions.postings import (
    credit_inflow,
    credit_outflow,
    is_purchase,
    credit_movement,
)
from tillroll.operators.days import (
    all_dates_window,
    cumulative_date_window,
    fill_missing_dates,
    fill_missing_months,
    member_date_window,
)
from tillroll.operators.features import BalanceRule, opening_credit
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.timelines import (
    last_matched_date,
    matched_period,
    matched_timelines,
)


def _with_running_sum(timelines: OrderedGroups) -> DataFrame:
    return timelines.with_columns(running=timelines.running_sum(credit_movement())).rows


def _aggregate_credit_by_period(
    timelines: OrderedGroups, period: Column | str
) -> DataFrame:
    """Aggregate credit `issued`, credit `spent` and the `lowest` running sum by member and period."""
    return (
        _with_running_sum(timelines)
        .groupBy("member", period)
        .agg(
            total(credit_inflow()).alias("issued"),
            total(-credit_outflow()).alias("spent"),
            F.min("running").alias("lowest"),
        )
    )


def _net_credit() -> Column:
    return col("issued") - col("spent")


def balance_rule_comparison(ledger: DataFrame) -> DataFrame:
    """Compare each member's opening credit and resulting balances under the two balance rules.

    `negative_rows` counts the negative balances under the largest-redemption rule, and
    `purchases_changed` counts the purchases whose two balances differ in sign.
    """
    timelines = matched_timelines(ledger)
    balances_df = timelines.with_columns(
        running=timelines.running_sum(credit_movement()),
        top_up_running=opening_credit(timelines, BalanceRule.RUNNING_MIN),
        top_up_movement=opening_credit(timelines, BalanceRule.MIN_MOVEMENT),
    ).rows
    running_min_sign = signum(col("running") + col("top_up_running"))
    min_movement_sign = signum(col("running") + col("top_up_movement"))
    return balances_df.groupBy("member", "top_up_running", "top_up_movement").agg(
        count_if(min_movement_sign < 0).alias("negative_rows"),
        count_if(is_purchase()).alias("purchases"),
        count_if(is_purchase() & (running_min_sign != min_movement_sign)).alias(
            "purchases_changed"
        ),
    )


def balance_history(ledger: DataFrame) -> DataFrame:
    """Return each member's point-in-time end-of-day balance as SCD Type 2 validity intervals.

    Opening credit is derived from the minimum running sum to date, so later rows never restate a
    balance. `valid_to` is the first day of the next interval, or null for the current one.
    """
    timelines = matched_timelines(ledger)
    # A row with no credit movement can only start an interval if it is the member's first.
    candidate_changes = timelines.where(
        (credit_movement() != 0) | timelines.starts_slice()
    )
    member_window = member_date_window()
    balance = F.sum(_net_credit()).over(member_window) + depth_below_zero(
        F.min("lowest").over(member_window)
    )
    return (
        _aggregate_credit_by_period(candidate_changes, "date")
        .withColumn("balance", balance.cast(TOTAL_TYPE))
        .withColumn("previous", lag("balance").over(member_window))
        .where(~col("balance").eqNullSafe(col("previous")))
        .select(
            "member",
            col("date").alias("valid_from"),
            lead("date").over(member_window).alias("valid_to"),
            "balance",
        )
    )


def daily_voucher_liability(ledger: DataFrame) -> DataFrame:
    """Compute credit issued, spent and outstanding, and the number of holders, per calendar day.

    Opening credit counts from the ledger's first day. Holder counts are accumulated from the days
    on which members start or stop holding credit, which avoids a member-by-date cross join.
    """
    opening_balance = depth_below_zero(
        F.min("lowest").over(Window.partitionBy("member"))
    )
    movements = matched_timelines(ledger).where(credit_movement() != 0)
    member_days_df = _aggregate_credit_by_period(movements, "date").withColumns(
        {
            "closing": opening_balance
            + F.sum(_net_credit()).over(member_date_window()),
            "opening": when(
                row_number().over(member_date_window()) == 1, opening_balance
            ),
        }
    )
    is_holder = col("closing") > 0
    was_holder = col("closing") - _net_credit() > 0
    boundary_dates = explode(array_compact(array("first_date", "last_date"))).alias(
        "date"
    )
    full_period_df = member_days_df.unionByName(
        matched_period(ledger).select(boundary_dates), allowMissingColumns=True
    )
    daily_df = full_period_df.groupBy("date").agg(
        total("issued").alias("issued"),
        total("spent").alias("spent"),
        total("opening").alias("opening"),
        count_if(col("opening") > 0).alias("opening_holders"),
        (count_if(is_holder) - count_if(was_holder)).alias("holders_gained"),
    )
    cumulative_window = cumulative_date_window()
    outstanding = F.sum("opening").over(all_dates_window()) + F.sum(_net_credit()).over(
        cumulative_window
    )
    holder_count = F.sum("opening_holders").over(all_dates_window()) + F.sum(
        "holders_gained"
    ).over(cumulative_window)
    return fill_missing_dates(daily_df).select(
        "date",
        "issued",
        "spent",
        outstanding.cast(TOTAL_TYPE).alias("outstanding"),
        holder_count.alias("holders"),
    )


def member_month_statements(ledger: DataFrame) -> DataFrame:
    """Build monthly statements from each member's first voucher movement to the end of the ledger.

    Months without a movement are included and carry the balance forward.
    """
    movements = matched_timelines(ledger).where(credit_movement() != 0)
    month_window = Window.partitionBy("member").orderBy("month")
    opening_balance = depth_below_zero(
        F.min("lowest").over(Window.partitionBy("member"))
    )
    active_months_df = _aggregate_credit_by_period(
        movements, month_start().alias("month")
    ).withColumn(
        "closing",
        (opening_balance + F.sum(_net_credit()).over(month_window)).cast(TOTAL_TYPE),
    )
    return (
        fill_missing_months(
            active_months_df, "member", last_matched_date(ledger), ["issued", "spent"]
        )
        .withColumn("opening", (col("closing") - _net_credit()).cast(TOTAL_TYPE))
        .select("member", "month", "opening", "issued", "spent", "closing")
    )


def dormant_credit_members(ledger: DataFrame, idle_days: int = 90) -> DataFrame:
    """Return members with remaining credit and no purchase for over `idle_days`, or none at all."""
    balance = depth_below_zero(F.min("running")) + F.sum(credit_movement())
    return (
        _with_running_sum(matched_timelines(ledger))
        .groupBy("member")
        .agg(
            balance.cast(TOTAL_TYPE).alias("balance"),
            F.max(when(is_purchase(), col("date"))).alias("last_purchase"),
        )
        .withColumn("idle_days", datediff(last_matched_date(ledger), "last_purchase"))
        .where((col("balance") > 0) & coalesce(col("idle_days") > idle_days, lit(True)))
    )
