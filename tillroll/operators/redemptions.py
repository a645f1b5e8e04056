"""Match redemptions to purchases. With no receipt number, the join key is member and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from tillroll.functions.money import TOTAL_TYPE, prorate_amount, total, zero_amount
from tillroll.functions.postings import (
    credit_outflow,
    has_date_and_value,
    is_purchase,
    is_redemption,
)
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.selection import filter_purchases
from tillroll.operators.skew import spread_join
from tillroll.operators.timelines import member_timelines

MEMBER_DAY = ("member", "date")


def match_redemptions(ledger: DataFrame) -> DataFrame:
    """Reconcile redemptions (left) with purchases (right), one row per member and date.

    `pairs` is the number of rows that a full outer join of the two sides would produce. It is
    derived from the counts, because the join could yield billions of rows for a shared card's day.
    """
    redemption_count = count_if(is_redemption())
    purchase_count = count_if(is_purchase())
    side = when(purchase_count == 0, "left_only").when(
        redemption_count == 0, "right_only"
    )
    return (
        ledger.where(has_date_and_value() & (is_redemption() | is_purchase()))
        .groupBy(*MEMBER_DAY)
        .agg(
            side.otherwise("both").alias("side"),
            redemption_count.alias("redemptions"),
            purchase_count.alias("purchases"),
            (
                greatest(redemption_count, lit(1)) * greatest(purchase_count, lit(1))
            ).alias("pairs"),
            total("value", is_redemption()).alias("redemption_total"),
            total("value", is_purchase()).alias("purchase_total"),
        )
    )


def find_orphan_redemptions(ledger: DataFrame) -> DataFrame:
    """Return redemptions with no same-day purchase by the same member, including duplicates."""
    redemptions_df = ledger.where(has_date_and_value() & is_redemption())
    purchase_days_df = filter_purchases(ledger).select(*MEMBER_DAY).distinct()
    return spread_join(redemptions_df, purchase_days_df, MEMBER_DAY, "left_anti")


def propose_orphan_dates(ledger: DataFrame, days: int = 7) -> DataFrame:
    """Return each orphan redemption with its member's nearest purchase date within `days`, if any.

    An orphan close to a purchase was probably booked on the wrong day, and correcting its date
    brings its credit back into the balance. Ties resolve to the earlier date.
    """
    timelines = member_timelines(ledger.where(is_purchase() | is_redemption()))
    purchase_date = when(is_purchase(), col("date"))
    gaps_df = timelines.with_columns(
        since=datediff("date", timelines.running_max(purchase_date)),
        until=datediff(timelines.next(purchase_date), "date"),
    ).rows
    days_since = col("since")
    days_until = col("until")
    min_gap = least("since", "until")
    offset_days = when(
        min_gap <= days, when(days_since == min_gap, -days_since).otherwise(days_until)
    )
    return gaps_df.where(is_redemption() & ~days_since.eqNullSafe(0)).select(
        "seq",
        "member",
        "date",
        "value",
        date_add("date", offset_days).alias("proposed_date"),
        offset_days.alias("days_off"),
    )


def allocate_redemptions(ledger: DataFrame) -> DataFrame:
    """Allocate each member's daily redeemed credit across that day's purchases, pro rata by value.

    Each purchase gets the increase in the cumulative share, which is truncated to the cent, so the
    allocations sum exactly to the credit. On a day with no positive purchase, it is split evenly.
    """
    spends_credit = is_redemption() & (credit_outflow() < 0)
    postings_df = ledger.where(has_date_and_value() & (is_purchase() | spends_credit))
    weight = when(is_purchase(), greatest("value", zero_amount()))
    purchase_flag = is_purchase().cast("int")
    member_days = OrderedGroups.of(postings_df, MEMBER_DAY, ["seq"])
    purchases_df = member_days.with_columns(
        credit=member_days.overall(F.sum, when(is_redemption(), -credit_outflow())),
        weight=weight,
        weight_so_far=member_days.running_sum(weight),
        day_weight=member_days.overall(F.sum, weight),
        place=member_days.running_sum(purchase_flag),
        day_purchases=member_days.overall(F.sum, purchase_flag),
    ).rows.where(is_purchase())

    has_weight = col("day_weight") > 0
    row_weight = when(has_weight, col("weight")).otherwise(1)
    running_weight = when(has_weight, col("weight_so_far")).otherwise(col("place"))
    total_weight = when(has_weight, col("day_weight")).otherwise(col("day_purchases"))
    credit = col("credit")
    share = prorate_amount(credit, running_weight, total_weight) - prorate_amount(
        credit, running_weight - row_weight, total_weight
    )
    allocated = when(credit.isNotNull(), share).otherwise(0).cast(TOTAL_TYPE)
    return purchases_df.select(
        "seq", "member", "date", "value", allocated.alias("allocated")
    )
