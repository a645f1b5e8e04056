"""Voucher usage reports, computed from the feature columns of the prepared ledger.

Every purchase has one `state`: 'redeemed' if it used credit, 'missed' if credit was available but
not used, and 'empty' if no credit was available.

Order-dependent reports take timelines: either `member_timelines` of a stored prepared ledger, or
`build_timeline_features` of a clean ledger, which derives the features in the same shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
    year,
)

from tillroll.functions.money import total
from tillroll.functions.periods import ALL_PERIODS, month_label, month_start, year_label
from tillroll.functions.postings import is_activation, is_purchase
from tillroll.operators.ordered import OrderedGroups


def _voucher_state() -> Column:
    return (
        when(col("p_v_red"), "redeemed")
        .when(col("p_v_miss"), "missed")
        .otherwise("empty")
    )


def _share_within(group_col: str, count_col: str) -> Column:
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(group_col))


def missed_voucher_purchases(prepared: DataFrame) -> DataFrame:
    """Return the purchases that did not use available credit, with the balance at the time."""
    return prepared.where("p_v_miss").select(
        "seq", "member", "date", "value", "voucher_cumsum"
    )


def missed_voucher_streaks(timelines: OrderedGroups, min_length: int = 3) -> DataFrame:
    """Return streaks of consecutive missed purchases, with the next purchase's state, if any."""
    purchases = timelines.where(is_purchase())
    streak_end = purchases.next(
        when(~col("p_v_miss"), struct("seq", _voucher_state().alias("state")))
    )
    next_state = col("ender.state").alias("next_state")
    return (
        purchases.with_columns(ender=streak_end)
        .rows.where("p_v_miss")
        .groupBy("member", "ender")
        .agg(
            F.min(struct("date", "seq"))["seq"].alias("first_seq"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("purchases"),
            total("value").alias("spend"),
        )
        .where(col("purchases") >= min_length)
        .select(
            "first_seq",
            "member",
            "first_date",
            "last_date",
            "purchases",
            "spend",
            next_state,
        )
    )


def voucher_usage_rollup(prepared: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct members and spend per state by month, by year and for 'all'.

    For the longer periods, a member is counted only in their first month in that state. This makes
    the monthly counts additive and avoids duplicating member rows for each period.
    """

    def period_struct(label: Column, members_col: str) -> Column:
        return struct(label.alias("period"), col(members_col).alias("members"))

    periods = array(
        period_struct(month_label("month"), "in_month"),
        period_struct(year_label("month"), "new_in_year"),
        period_struct(lit(ALL_PERIODS), "new"),
    )
    previous_month = lag("month").over(
        Window.partitionBy("member", "state").orderBy("month")
    )
    return (
        prepared.where(is_purchase())
        .groupBy(
            "member", month_start().alias("month"), _voucher_state().alias("state")
        )
        .agg(count("*").alias("purchases"), total("value").alias("spend"))
        .withColumn("earlier", previous_month)
        .groupBy("month", "state")
        .agg(
            F.sum("purchases").alias("purchases"),
            total("spend").alias("spend"),
            count("*").alias("in_month"),
            count_if(~year("earlier").eqNullSafe(year("month"))).alias("new_in_year"),
            count_if(isnull("earlier")).alias("new"),
        )
        .select("state", "purchases", "spend", inline(periods))
        .groupBy("period", "state")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("members").alias("members"),
            total("spend").alias("spend"),
        )
        .withColumn("share", _share_within("period", "purchases"))
    )


def voucher_state_transitions(timelines: OrderedGroups) -> DataFrame:
    """Count the state transitions between each member's consecutive purchases."""
    purchases = timelines.where(is_purchase())
    return (
        purchases.with_columns(to_state=purchases.next(_voucher_state()))
        .rows.where(col("to_state").isNotNull())
        .groupBy(_voucher_state().alias("from_state"), "to_state")
        .agg(count("*").alias("pairs"))
        .withColumn("share", _share_within("from_state", "pairs"))
    )


def purchase_interval_by_flags(prepared: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 of days to the next purchase, by state and discount flag.

    The percentiles are exact. They are computed from a histogram with one row per interval length.
    """
    group_cols = ("state", "p_discount")
    histogram_df = (
        prepared.where(col("delta_p").isNotNull())
        .withColumn("state", _voucher_state())
        .groupBy(*group_cols, "delta_p")
        .count()
        .withColumn(
            "so_far",
            F.sum("count").over(Window.partitionBy(*group_cols).orderBy("delta_p")),
        )
        .withColumn("in_all", F.sum("count").over(Window.partitionBy(*group_cols)))
    )

    def exact_percentile(percent: int) -> Column:
        return F.min(
            when(col("so_far") * 100 >= col("in_all") * percent, col("delta_p"))
        )

    return histogram_df.groupBy(*group_cols).agg(
        F.sum("count").alias("intervals"),
        (F.sum(col("delta_p") * col("count")) / F.sum("count")).alias("mean_days"),
        exact_percentile(50).alias("median_days"),
        exact_percentile(90).alias("p90_days"),
    )


def member_summary(prepared: DataFrame) -> DataFrame:
    """Aggregate the prepared ledger to one row of features per member."""
    return prepared.groupBy("member").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_if(is_activation()).alias("activations"),
        count_if(is_purchase()).alias("purchases"),
        total("value", is_purchase()).alias("spend"),
        total("voucher_act").alias("credit_issued"),
        count_if("p_v_red").alias("redeemed_purchases"),
        count_if("p_v_miss").alias("missed_purchases"),
        count_if("p_v_empty").alias("empty_purchases"),
        count_if(is_purchase() & col("p_discount")).alias("discounted_purchases"),
        avg("delta_a").alias("mean_delta_a"),
        avg("delta_p").alias("mean_delta_p"),
    )
