"""Features of the prepared ledger: voucher balances, days between events and purchase flags.

`prepare_features` computes them all with one shuffle. The individual steps are also exposed for
notebooks and custom pipelines, and produce the same rows when applied in this order:

    drop_orphan_redemptions, split_voucher_amounts, voucher_balance, attach_redemptions,
    days_after_activation, days_between_purchases, flag_voucher_use, flag_discounted

The balance must be computed before redemptions are attached, so that each purchase shows the
credit available to it. Timeline-based steps drop rows without a date, type or value. Steps that
track credit also drop orphan redemptions, so orphaned amounts are never deducted from the balance.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, least, lit, when

from tillroll.functions.discounts import (
    DEFAULT_THRESHOLD,
    discount_share,
    gross_value,
    is_discounted,
)
from tillroll.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    depth_below_zero,
    from_cents,
    to_cents,
    zero_amount,
)
from tillroll.functions.postings import (
    LOYALTY,
    credit_inflow,
    credit_outflow,
    is_activation,
    is_purchase,
    is_redemption,
    credit_movement,
)
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import KeySizes
from tillroll.operators.timelines import (
    matched_timelines,
    member_timelines,
    drop_orphans,
)


class BalanceRule(StrEnum):
    """Strategy for estimating a member's opening balance at the start of the ledger."""

    # The smallest opening balance that keeps the running total non-negative.
    RUNNING_MIN = "running_min"
    # The amount of the largest single redemption. Balances can still go negative.
    MIN_MOVEMENT = "min_movement"


def _min_balance(
    timelines: OrderedGroups, rule: BalanceRule, movements: Column
) -> Column:
    if BalanceRule(rule) is BalanceRule.RUNNING_MIN:
        return timelines.lowest_running_sum(movements)
    return timelines.overall(F.min, movements)


def opening_credit(
    timelines: OrderedGroups, rule: BalanceRule = BalanceRule.RUNNING_MIN
) -> Column:
    """Return the estimated opening balance of each row's member."""
    return depth_below_zero(_min_balance(timelines, rule, credit_movement()))


def _balance(timelines: OrderedGroups, rule: BalanceRule) -> Column:
    movement_cents = when(
        credit_movement() != zero_amount(), to_cents(credit_movement())
    )
    shortfall = least(_min_balance(timelines, rule, movement_cents), lit(0))
    return from_cents(timelines.running_sum(movement_cents) - shortfall)


def _next_redemption_amount(timelines: OrderedGroups) -> Column:
    return coalesce(timelines.next(credit_outflow()), zero_amount())


def _days_to_next(timelines: OrderedGroups, is_start: Column, is_end: Column) -> Column:
    """Return the days from each row matching `is_start` to the next row matching `is_end`."""
    return when(is_start, datediff(timelines.next(when(is_end, col("date"))), "date"))


def _activation_gap(timelines: OrderedGroups) -> Column:
    return _days_to_next(timelines, is_activation(), ~is_redemption())


def _purchase_gap(timelines: OrderedGroups) -> Column:
    return _days_to_next(timelines, is_purchase(), is_purchase())


def _voucher_flags() -> dict[str, Column]:
    redeemed = col("voucher_red")
    balance = col("voucher_cumsum")
    return {
        "p_v_red": is_purchase() & (redeemed < 0),
        "p_v_miss": is_purchase() & (redeemed == 0) & (balance > 0),
        "p_v_empty": is_purchase() & (balance == 0),
    }


def _with_features(
    timelines: OrderedGroups, balance: Column, threshold: float
) -> OrderedGroups:
    with_window_features = timelines.with_columns(
        voucher_act=credit_inflow(),
        voucher_red=_next_redemption_amount(timelines),
        voucher_cumsum=balance,
        delta_a=_activation_gap(timelines),
        delta_p=_purchase_gap(timelines),
    )
    return with_window_features.with_columns(
        **_voucher_flags(), p_discount=is_discounted(threshold)
    )


def build_timeline_features(
    ledger: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    rule: BalanceRule = BalanceRule.RUNNING_MIN,
    key_sizes: KeySizes | None = None,
) -> OrderedGroups:
    """Return member timelines with all features, before the redemption rows are dropped."""
    timelines = drop_orphans(member_timelines(ledger, key_sizes))
    return _with_features(timelines, _balance(timelines, rule), threshold)


def prepare_features(
    ledger: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    rule: BalanceRule = BalanceRule.RUNNING_MIN,
    key_sizes: KeySizes | None = None,
) -> DataFrame:
    """Return the prepared ledger, sorted so that each member's timeline is written in order.

    Pass precomputed per-member row counts as `key_sizes` to avoid an extra scan.
    """
    return (
        build_timeline_features(ledger, threshold, rule, key_sizes)
        .where(~is_redemption())
        .sorted_rows()
    )


def prepare_incremental_features(
    ends: DataFrame, opening_balance_col: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Prepare timeline rows from a cutoff date on, given the balance in `opening_balance_col`."""
    timelines = matched_timelines(ends)
    balance = (
        col(opening_balance_col) + timelines.running_sum(credit_movement())
    ).cast(AMOUNT_TYPE)
    return (
        _with_features(timelines, balance, threshold)
        .rows.where(~is_redemption())
        .drop(opening_balance_col)
    )


def drop_orphan_redemptions(ledger: DataFrame) -> DataFrame:
    """Drop incomplete rows and redemptions with no same-day purchase by the same member."""
    return matched_timelines(ledger).rows


def split_voucher_amounts(ledger: DataFrame) -> DataFrame:
    """Add credit issued (`voucher_act`), credit spent (`voucher_red`) and both (`voucher_all`)."""
    return ledger.withColumns(
        {
            "voucher_act": credit_inflow(),
            "voucher_red": credit_outflow(),
            "voucher_all": credit_movement(),
        }
    )


def voucher_running_total(ledger: DataFrame) -> DataFrame:
    """Drop orphans and add the split amounts and their `running_total`, without opening credit."""
    timelines = matched_timelines(ledger)
    with_totals = timelines.with_columns(
        running_total=timelines.running_sum(credit_movement()).cast(TOTAL_TYPE)
    )
    return split_voucher_amounts(with_totals.rows)


def voucher_balance(
    ledger: DataFrame, rule: BalanceRule = BalanceRule.RUNNING_MIN
) -> DataFrame:
    """Add `voucher_cumsum`, the opening credit plus cumulative movements; drop `voucher_all`."""
    timelines = matched_timelines(ledger)
    return timelines.with_columns(voucher_cumsum=_balance(timelines, rule)).rows.drop(
        "voucher_all"
    )


def attach_redemptions(ledger: DataFrame) -> DataFrame:
    """Set `voucher_red` to the credit spent in the next row, and drop the redemption rows.

    This attributes a day's first redemption to its last purchase. To allocate all of a day's
    redemptions across all its purchases, see `redemptions.allocate_redemptions`.
    """
    timelines = matched_timelines(ledger)
    with_redemptions = timelines.with_columns(
        voucher_red=_next_redemption_amount(timelines)
    )
    return with_redemptions.rows.where(~is_redemption())


def days_after_activation(ledger: DataFrame) -> DataFrame:
    """Add `delta_a`: days from each activation to the member's next non-redemption row."""
    timelines = member_timelines(ledger)
    return timelines.with_columns(delta_a=_activation_gap(timelines)).rows


def days_between_purchases(ledger: DataFrame) -> DataFrame:
    """Add `delta_p`: days from each purchase to the member's next purchase (0 if same-day)."""
    timelines = member_timelines(ledger)
    return timelines.with_columns(delta_p=_purchase_gap(timelines)).rows


def flag_voucher_use(ledger: DataFrame) -> DataFrame:
    """Flag purchases with credit redeemed (`p_v_red`), unused (`p_v_miss`) or zero (`p_v_empty`).

    Each purchase gets exactly one flag as long as balances cannot go negative.
    """
    return ledger.withColumns(_voucher_flags())


def discount_ratio(ledger: DataFrame) -> DataFrame:
    """Add `gross_value` and `discount_pct`, the discount as a fraction of the gross value."""
    return ledger.withColumns(
        {"gross_value": gross_value(), "discount_pct": discount_share()}
    )


def flag_discounted(
    ledger: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `p_discount`, true for rows of any type whose discount share is at least `threshold`."""
    return ledger.withColumn("p_discount", is_discounted(threshold))


def flag_purchase_kinds(ledger: DataFrame, device: str = LOYALTY) -> DataFrame:
    """Flag purchases paid with `device` (`p_device`) and refunds (`p_refund`).

    Cleaning merges the payment devices, so use a raw ledger to distinguish between them.
    """
    return ledger.withColumns(
        {
            "p_device": is_purchase() & col("device").eqNullSafe(device),
            "p_refund": is_purchase() & coalesce(col("value") < 0, lit(False)),
        }
    )
