"""Match returns to the purchases they reverse, using member and amount as the only available key.

Returns and purchases are sorted within each member and amount, and each return finds its purchase
with one window lookup, so candidate pairs are never enumerated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, explode, struct, when

from tillroll.functions.postings import has_date_and_value, is_purchase, is_return
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import spread_join
from tillroll.sources.scratch import materialize

# Maximum number of days between a purchase and its return.
RETURN_DAYS = 90


def _select_returns_and_candidates(raw: DataFrame) -> DataFrame:
    is_returnable = is_purchase() & has_date_and_value() & (col("value") > 0)
    filtered_df = raw.where(is_return() | (is_returnable & col("member").isNotNull()))
    return filtered_df.withColumn(
        "amount", when(is_return(), -col("value")).otherwise(col("value"))
    )


def _group_by_member_amount(df: DataFrame, *extra_keys: str) -> OrderedGroups:
    return OrderedGroups.of(
        df, ["member", "amount", *extra_keys], ["date", is_return(), "seq"]
    )


def _with_latest_purchase(groups: OrderedGroups, days: int) -> DataFrame:
    """Select returns, setting `purchase_seq` and `days_after` if the prior purchase is within `days`."""
    latest_purchase = groups.latest(when(is_purchase(), struct("seq", "date")))
    days_since_purchase = datediff("date", "purchase.date")

    def null_if_expired(column: Column) -> Column:
        return when(days_since_purchase <= days, column)

    return (
        groups.with_columns(purchase=latest_purchase)
        .rows.where(is_return())
        .withColumn("purchase_seq", null_if_expired(col("purchase.seq")))
        .withColumn("days_after", null_if_expired(days_since_purchase))
    )


def match_returns_to_purchases(raw: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Match each return to the member's latest purchase of that amount up to `days` earlier.

    `claims` is the number of returns matched to the same purchase.
    """
    matched_df = _with_latest_purchase(
        _group_by_member_amount(_select_returns_and_candidates(raw)), days
    )
    returns_df = materialize(
        matched_df.select(
            "seq", "member", "date", "value", "purchase_seq", "days_after"
        )
    )
    claim_counts_df = (
        returns_df.where(col("purchase_seq").isNotNull())
        .groupBy("purchase_seq")
        .agg(count("*").alias("claims"))
    )
    return spread_join(returns_df, claim_counts_df, ["purchase_seq"], "left")


def pair_returns(raw: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Pair returns one-to-one with purchases, each taking the latest unmatched purchase (LIFO).

    Unmatched purchases form a stack, and a running count gives its height at every row. A return
    matches the purchase that last brought the stack to its current height, so no loop is needed.
    """
    groups = _group_by_member_amount(_select_returns_and_candidates(raw))
    stack_height = groups.running_sum(
        when(is_return(), -1).otherwise(1)
    ) + is_return().cast("int")
    stacks_df = materialize(
        groups.with_columns(
            height=stack_height, has_return=groups.overall(F.max, is_return())
        )
        .rows.where("has_return")
        .select("seq", "member", "date", "trx_type", "amount", "height")
    )
    return (
        _with_latest_purchase(_group_by_member_amount(stacks_df, "height"), days)
        .dropna(subset="purchase_seq")
        .select(
            col("seq").alias("return_seq"),
            "purchase_seq",
            "member",
            "amount",
            "days_after",
        )
    )


def drop_return_pairs(raw: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Remove both the return and the purchase of each pair from the ledger.

    Removing a member's only purchase of the day orphans their redemptions on that day.
    """
    paired_seqs_df = pairs_df.select(
        explode(array("return_seq", "purchase_seq")).alias("seq")
    )
    return raw.join(paired_seqs_df, "seq", "left_anti")
