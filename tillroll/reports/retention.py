"""Member activity and retention reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    first,
    inline,
    lead,
    least,
    lit,
    product,
    row_number,
    struct,
)

from tillroll.functions.money import total
from tillroll.functions.periods import month_start, calendar_months_between
from tillroll.functions.postings import has_date_and_value, is_purchase, is_redemption
from tillroll.operators.days import (
    cumulative_date_window,
    fill_missing_dates,
    fill_missing_months,
    last_purchase_date,
    member_date_window,
    aggregate_daily_visits,
)
from tillroll.operators.selection import filter_purchases


def repurchase_survival(ledger: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of days to next visit, for visits with and without a redemption.

    A member's last visit is right-censored at the ledger's latest purchase date.
    """
    durations_df = (
        ledger.where(has_date_and_value() & (is_purchase() | is_redemption()))
        .groupBy("member", "date")
        .agg(
            bool_or(is_purchase()).alias("bought"),
            bool_or(is_redemption()).alias("redeemed"),
        )
        .where("bought")
        .withColumn("comeback", lead("date").over(member_date_window()))
        .withColumn(
            "days", datediff(coalesce("comeback", last_purchase_date(ledger)), "date")
        )
        .groupBy("redeemed", "days")
        .agg(count("*").alias("visits"), count("comeback").alias("comebacks"))
    )
    curve_window = Window.partitionBy("redeemed")
    conditional_survival = 1 - col("comebacks") / col("at_risk")
    return (
        durations_df.withColumn(
            "at_risk", F.sum("visits").over(curve_window.orderBy(desc("days")))
        )
        .where(col("comebacks") > 0)
        .withColumn(
            "survival", product(conditional_survival).over(curve_window.orderBy("days"))
        )
        .select("redeemed", "days", "at_risk", "comebacks", "survival")
    )


def cohort_retention(ledger: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of a member's first purchase.

    Months in which a cohort has no purchases are included, up to the ledger's latest purchase.
    """
    cohort_activity_df = (
        filter_purchases(ledger)
        .groupBy("member", month_start().alias("month"))
        .agg(total("value").alias("spend"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("member")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_members"), total("spend").alias("spend"))
    )
    cohort_size = first("active_members").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    metric_cols = ["active_members", "spend"]
    all_months_df = fill_missing_months(
        cohort_activity_df.withColumn("cohort_size", cohort_size),
        "cohort",
        last_purchase_date(ledger),
        metric_cols,
    )
    return all_months_df.select(
        "cohort",
        calendar_months_between("month", "cohort").alias("months_since"),
        "cohort_size",
        *metric_cols,
        (col("active_members") / col("cohort_size")).alias("retention"),
    )


def rolling_active_members(
    ledger: DataFrame, spans: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """Count new members and exact distinct buyers in each trailing window, per calendar day.

    A member is active from a visit until the span elapses or their next visit occurs. A member's
    intervals never overlap, so a running sum of start and end deltas gives the distinct count.
    """
    days_to_next_visit = datediff(lead("date").over(member_date_window()), "date")
    visit_counts_df = (
        aggregate_daily_visits(ledger)
        .withColumn("gap", least(days_to_next_visit, lit(max(spans))))
        .withColumn("is_first", row_number().over(member_date_window()) == 1)
        .groupBy("date", "gap")
        .agg(count("*").alias("visits"), count_if("is_first").alias("first_visits"))
    )

    def build_delta(metric: str, offset_days: Column | int, amount: Column) -> Column:
        date = date_add("date", offset_days)
        return struct(
            lit(metric).alias("figure"), date.alias("date"), amount.alias("by")
        )

    span_by_metric = {f"active_{span}": span for span in spans}
    deltas = [build_delta("new_members", 0, col("first_visits"))]
    for metric, span in span_by_metric.items():
        deltas.append(build_delta(metric, 0, col("visits")))
        deltas.append(build_delta(metric, least("gap", lit(span)), -col("visits")))
    daily_deltas_df = (
        visit_counts_df.select(inline(array(*deltas)))
        .where(col("date") <= last_purchase_date(ledger))
        .groupBy("date")
        .pivot("figure", ["new_members", *span_by_metric])
        .sum("by")
        .fillna(0)
    )
    return fill_missing_dates(daily_deltas_df).withColumns(
        {
            metric: F.sum(metric).over(cumulative_date_window())
            for metric in span_by_metric
        }
    )
