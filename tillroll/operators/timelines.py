"""Member timelines: each member's rows ordered by date, transaction type and arrival sequence.

Within a day, sorting by type puts activations first, then purchases, then redemptions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from tillroll.functions.postings import is_complete, is_purchase, is_redemption
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.profile import observation_period
from tillroll.operators.skew import KeySizes, spread_join
from tillroll.sources.scratch import materialize

TIMELINE_ORDER = ("date", "trx_type", "seq")


def member_timelines(
    ledger_df: DataFrame, key_sizes: KeySizes | None = None
) -> OrderedGroups:
    """Build member timelines from rows with a non-null date, type and value."""
    return OrderedGroups.of(
        ledger_df.where(is_complete()), ["member"], TIMELINE_ORDER, key_sizes
    )


def order_with_nulls_last() -> list[Column | str]:
    """Return the timeline sort order with null dates and types sorted last."""
    return [isnull("date"), "date", isnull("trx_type"), "trx_type", "seq"]


def drop_orphans(timelines: OrderedGroups) -> OrderedGroups:
    """Drop redemptions that have no same-day purchase by the same member.

    Purchases sort before redemptions, so checking the preceding rows is enough and avoids a join.
    """
    last_purchase_date = timelines.running_max(when(is_purchase(), col("date")))
    return timelines.where(~is_redemption() | (last_purchase_date == col("date")))


def matched_timelines(ledger_df: DataFrame) -> OrderedGroups:
    """Build the timelines used for balances: complete rows, excluding orphan redemptions."""
    return drop_orphans(member_timelines(ledger_df))


def matched_period(ledger_df: DataFrame) -> DataFrame:
    """Return one row with the `first_date` and `last_date` of `matched_timelines`.

    The timelines need not be built: a redemption is only kept if a purchase shares its date, so
    redemptions never affect either bound.
    """
    return observation_period(ledger_df.where(is_complete() & ~is_redemption()))


def last_matched_date(ledger_df: DataFrame) -> Column:
    """Return the `last_date` of `matched_period` as a scalar subquery."""
    return matched_period(ledger_df).select("last_date").scalar()


def order_ledger(ledger_df: DataFrame) -> DataFrame:
    """Add each row's 1-based position in the sorted ledger and in its member's timeline."""
    counts_df = materialize(ledger_df.groupBy("member").count())
    members = OrderedGroups.of(counts_df, keys=[], order=[isnull("member"), "member"])
    member_offsets = members.with_columns(
        rows_before=members.running_sum("count") - col("count")
    )
    offsets_df = materialize(member_offsets.rows.select("member", "rows_before"))
    timelines = OrderedGroups.of(ledger_df, ["member"], order_with_nulls_last())
    numbered_df = timelines.with_columns(member_position=timelines.row_number()).rows
    return spread_join(numbered_df, offsets_df, ["member"]).select(
        *ledger_df.columns,
        (col("rows_before") + col("member_position")).alias("position"),
        "member_position",
    )
