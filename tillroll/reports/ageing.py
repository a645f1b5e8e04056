"""Credit ageing and expiry reports using first-in, first-out (FIFO) allocation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    datediff,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tillroll.functions.money import TOTAL_TYPE, total, zero_amount
from tillroll.functions.postings import credit_inflow, credit_outflow, credit_movement
from tillroll.operators.days import member_history_window
from tillroll.operators.features import opening_credit
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.timelines import last_matched_date, matched_timelines
from tillroll.sources.scratch import materialize


def voucher_fifo_matching(ledger: DataFrame) -> DataFrame:
    """Return one row per FIFO-matched spend and credit, with the amount and days held.

    `credit_seq` and `days_held` are null for opening credit.

    A member's credits and spends are each represented as consecutive intervals of cumulative
    amount, and a spend consumes the credits it overlaps. Every overlap begins at the start of an
    interval, so one sweep over the start points finds them all without joining credits to spends.
    """
    intervals = OrderedGroups.of(
        materialize(_credit_intervals(ledger)), ["member"], ["start", "is_spend"]
    )
    interval = struct("seq", "date", "end")
    start_points_df = intervals.with_columns(
        credit=intervals.latest(when(~col("is_spend"), interval)),
        spend=intervals.latest(when(col("is_spend"), interval)),
    ).rows
    overlap_end = least("spend.end", coalesce("credit.end", "opening"))
    return start_points_df.where(
        col("spend").isNotNull() & (overlap_end > col("start"))
    ).select(
        col("spend.seq").alias("spend_seq"),
        col("credit.seq").alias("credit_seq"),
        "member",
        (overlap_end - col("start")).cast(TOTAL_TYPE).alias("amount"),
        datediff("spend.date", "credit.date").alias("days_held"),
    )


def _credit_intervals(ledger: DataFrame) -> DataFrame:
    """Return each movement's cumulative amount interval, with issued credit after opening credit."""
    movements = matched_timelines(ledger).where(credit_movement() != 0)
    running_totals_df = movements.with_columns(
        opening=opening_credit(movements),
        issued=movements.running_sum(credit_inflow()),
        spent=movements.running_sum(-credit_outflow()),
    ).rows
    is_spend = credit_movement() < 0
    end = when(is_spend, col("spent")).otherwise(col("opening") + col("issued"))
    return running_totals_df.select(
        "member",
        "seq",
        "date",
        "opening",
        is_spend.alias("is_spend"),
        (end - F.abs(credit_movement())).cast(TOTAL_TYPE).alias("start"),
        end.cast(TOTAL_TYPE).alias("end"),
    )


def credit_expiry(ledger: DataFrame, valid_days: int = 180) -> DataFrame:
    """Split each member's issued credit into spent, expired and remaining at the ledger's end.

    Credit is valid from its issue date through `valid_days` later. No opening credit is assumed;
    spending not covered by valid credit is reported as `uncovered` and is not carried forward.
    """
    daily_df = (
        matched_timelines(ledger)
        .rows.where(credit_movement() != 0)
        .groupBy("member", "date")
        .agg(
            total(credit_inflow()).alias("issued"),
            total(-credit_outflow()).alias("asked"),
        )
        .withColumns(
            {
                "issued_so_far": F.sum("issued").over(member_history_window(0)),
                "too_old": F.sum("issued").over(member_history_window(valid_days + 1)),
                "age": datediff(last_matched_date(ledger), "date"),
            }
        )
    )
    # Expiry depends on earlier spending, so the days are folded in date order. The collected array
    # has at most one entry per calendar day.
    spending_day = when(
        col("asked") > 0, struct("date", "asked", "issued_so_far", "too_old")
    )
    initial_state = struct(
        *(lit(0).cast(TOTAL_TYPE).alias(name) for name in ("gone", "spent"))
    )
    member_totals_df = daily_df.groupBy("member").agg(
        total("issued").alias("issued"),
        total("asked").alias("asked"),
        total("issued", col("age") > valid_days).alias("too_old"),
        aggregate(
            sort_array(collect_list(spending_day)), initial_state, _apply_fifo_spend
        ).alias("used"),
    )
    spent_or_expired = greatest("used.gone", "too_old")
    spent = col("used.spent")
    return member_totals_df.select(
        "member",
        "issued",
        spent.alias("spent"),
        (spent_or_expired - spent).cast(TOTAL_TYPE).alias("expired"),
        (col("issued") - spent_or_expired).cast(TOTAL_TYPE).alias("remaining"),
        (col("asked") - spent).cast(TOTAL_TYPE).alias("uncovered"),
    )


def _apply_fifo_spend(used: Column, day: Column) -> Column:
    """Apply one day's spending. Under FIFO, `gone` (spent or expired) is always the oldest credit."""
    spent_or_expired = greatest(used["gone"], day["too_old"], zero_amount())
    allocated = least(day["asked"], day["issued_so_far"] - spent_or_expired)
    return struct(
        (spent_or_expired + allocated).cast(TOTAL_TYPE).alias("gone"),
        (used["spent"] + allocated).cast(TOTAL_TYPE).alias("spent"),
    )
