"""Reports on member behavior after a voucher activation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from tillroll.functions.periods import month_start
from tillroll.functions.postings import (
    is_activation,
    has_date_and_value,
    is_purchase,
    is_redemption,
)
from tillroll.operators.days import all_dates_window, member_date_window
from tillroll.operators.timelines import matched_timelines, member_timelines
from tillroll.sources.tables import create_dimension_table


def activation_to_next_purchase(ledger: DataFrame) -> DataFrame:
    """Return each activation with the member's first purchase on or after its date, if any.

    Unlike `delta_a` in the prepared ledger, this ignores intervening activations.
    """
    timelines = member_timelines(ledger.where(is_activation() | is_purchase()))
    next_purchase = timelines.next(when(is_purchase(), struct("seq", "value", "date")))
    return (
        timelines.with_columns(purchase=next_purchase)
        .rows.where(is_activation())
        .select(
            "seq",
            "member",
            "date",
            col("purchase.seq").alias("purchase_seq"),
            col("purchase.value").alias("purchase_value"),
            datediff("purchase.date", "date").alias("days_to_purchase"),
        )
    )


def activation_funnel(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Count activations reaching each funnel step within `days`, by month and voucher value.

    The steps are a purchase, a visit with a redemption, and a subsequent visit.
    """
    timelines = matched_timelines(ledger)
    # A redemption sorts after same-day purchases, so its next purchase is on a later day.
    timelines = timelines.with_columns(
        next_purchase=timelines.next(when(is_purchase(), col("date")))
    )
    next_redemption = timelines.next(
        when(is_redemption(), struct("date", "next_purchase"))
    )

    def count_conversions(step_date_col: str) -> Column:
        return count_if(datediff(step_date_col, "date") <= days)

    return (
        timelines.with_columns(redemption=next_redemption)
        .rows.where(is_activation() & (col("value") > 0))
        .groupBy(month_start().alias("month"), col("value").alias("voucher_value"))
        .agg(
            count("*").alias("activations"),
            count_conversions("next_purchase").alias("purchased"),
            count_conversions("redemption.date").alias("redeemed"),
            count_conversions("redemption.next_purchase").alias("came_back"),
        )
    )


def purchase_rate_around_activation(ledger: DataFrame, days: int = 28) -> DataFrame:
    """Compute the purchase rate per day offset, from `days` before to `days` after an activation.

    An activation only counts for the offsets that fall within the ledger's date range.
    """
    valid_df = ledger.where(has_date_and_value())
    offsets = list(range(-days, days + 1))
    activation_count = count_if(is_activation()).alias("activations")

    observed_df = (
        valid_df.groupBy("date")
        .agg(activation_count)
        .withColumn("first", F.min("date").over(all_dates_window()))
        .withColumn("last", F.max("date").over(all_dates_window()))
        .withColumn("day_offset", explode(lit(offsets)))
        .where(date_add("date", "day_offset").between(col("first"), col("last")))
        .select("day_offset", "activations")
    )

    visit_date = when(col("bought"), col("date"))
    offset_window = member_date_window().rangeBetween(-days, days)
    purchase_offsets_df = (
        valid_df.where(is_activation() | is_purchase())
        .groupBy("member", "date")
        .agg(activation_count, bool_or(is_purchase()).alias("bought"))
        .withColumn("visits", collect_list(visit_date).over(offset_window))
        .where(col("activations") > 0)
        .withColumn("visit", explode("visits"))
        .select(
            datediff("visit", "date").alias("day_offset"),
            col("activations").alias("with_purchase"),
        )
    )

    return (
        create_dimension_table(ledger.sparkSession, "day_offset", offsets)
        .unionByName(observed_df, allowMissingColumns=True)
        .unionByName(purchase_offsets_df, allowMissingColumns=True)
        .groupBy("day_offset")
        .agg(*(F.sum(name).alias(name) for name in ("activations", "with_purchase")))
        .fillna(0)
        .withColumn("rate", try_divide("with_purchase", "activations"))
    )
