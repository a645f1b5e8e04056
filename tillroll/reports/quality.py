"""Data quality reports for ledger anomalies that the jobs do not flag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    row_number,
    when,
)

from tillroll.functions.postings import is_activation, is_purchase, is_redemption
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.selection import filter_purchases
from tillroll.sources.scratch import materialize


def duplicate_postings(ledger: DataFrame) -> DataFrame:
    """Return duplicated postings with their occurrence count and first and last `seq`."""
    content_cols = [name for name in ledger.columns if name != "seq"]
    return (
        ledger.groupBy(*content_cols)
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
        .select("first_seq", "last_seq", "copies", *content_cols)
    )


def late_row_profile(ledger: DataFrame) -> DataFrame:
    """Build a histogram of row lateness, in days behind the latest date seen so far."""
    dated_df = ledger.where(col("date").isNotNull()).select("seq", "member", "date")
    arrivals = OrderedGroups.of(dated_df, keys=[], order=["seq"])
    # These unpartitioned windows run over the aggregated histogram, one row per `days_late` value.
    cumulative_window = Window.orderBy("days_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        arrivals.with_columns(days_late=datediff(arrivals.running_max("date"), "date"))
        .rows.groupBy("days_late")
        .agg(count("*").alias("row_count"), count_distinct("member").alias("members"))
        .withColumn(
            "cumulative_share",
            F.sum("row_count").over(cumulative_window)
            / F.sum("row_count").over(total_window),
        )
    )


def purchase_outliers(
    ledger: DataFrame, min_purchases: int = 10, factor: int = 10
) -> DataFrame:
    """Return purchases over `factor` median absolute deviations (MAD) from their member's median.

    Members with fewer than `min_purchases` purchases, or with a MAD of 0, have no outliers.
    """
    purchases_df = filter_purchases(ledger).select("seq", "member", "value")
    deviations_df = materialize(
        _with_member_median(purchases_df, "value", "median_value")
        .where(col("purchases") >= min_purchases)
        .withColumn("distance", F.abs(col("value") - col("median_value")))
        .drop("purchases")
    )
    mad = col("median_deviation")
    return (
        _with_member_median(deviations_df, "distance", "median_deviation")
        .where((mad > 0) & (col("distance") > mad * factor))
        .select("seq", "member", "value", "median_value", "median_deviation")
    )


def _with_member_median(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add each member's `purchases` count and the exact lower median of `column`."""
    ordered = OrderedGroups.of(df, ["member"], [column, "seq"])
    ordered = ordered.with_columns(
        place=ordered.row_number(), purchases=ordered.overall(F.sum, lit(1))
    )
    upper_half = when(col("place") * 2 >= col("purchases"), col(column))
    return ordered.with_columns(
        **{output_col: ordered.overall(F.min, upper_half)}
    ).rows.drop("place")


def _daily_edge_case_flags() -> dict[str, Column]:
    activation_count, purchase_count, redemption_count = (
        count_if(predicate())
        for predicate in (is_activation, is_purchase, is_redemption)
    )
    return {
        "same_day_use": (activation_count > 0) & (redemption_count > 0),
        "lone_redemption": (redemption_count > 0) & (purchase_count == 0),
        "several_redemptions": (purchase_count > 0) & (redemption_count > 1),
    }


def extract_test_members(
    ledger: DataFrame, per_case: int = 5, min_rows: int = 10
) -> DataFrame:
    """Extract full timelines as test data, using the members with the fewest rows per edge case."""
    case_flags = _daily_edge_case_flags()
    matched_cases = (
        when(bool_or(col(case) & col("date").isNotNull()), case) for case in case_flags
    )
    row_count_window = Window.partitionBy("test_case").orderBy("rows", "member")
    selected_members_df = (
        ledger.groupBy("member", "date")
        .agg(
            count("*").alias("rows"),
            *(flag.alias(case) for case, flag in case_flags.items())
        )
        .groupBy("member")
        .agg(
            F.sum("rows").alias("rows"),
            array_compact(array(*matched_cases)).alias("cases"),
        )
        .where(col("rows") >= min_rows)
        .withColumn("test_case", explode("cases"))
        .withColumn("place", row_number().over(row_count_window))
        .where(col("place") <= per_case)
        .select("test_case", "member")
    )
    # Safe to broadcast: at most `per_case` members for each case.
    return ledger.join(broadcast(selected_members_df), "member").select(
        "test_case", *ledger.columns
    )
