"""Estimate the incremental spend caused by a voucher using coarsened exact matching.

Vouchers mostly go to recent buyers, who would have spent more anyway. To control for this
selection bias, each recipient is compared with members in the same stratum who received no voucher
that day. Strata are defined by binned recent visits, binned visits and spend over the lookback
window, and whether an earlier voucher may still have an effect.

Many controls receive a voucher a few days later. Excluding them would bias the control group
toward members who become inactive, so they are kept, and the difference in spend is divided by the
difference in vouchers received.

Matching requires every member's state on every day. A state only changes when a visit enters or
leaves a window, so states are computed as running sums of deltas. The cost scales with the ledger
size rather than with members times days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_add,
    datediff,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillroll.functions.money import total
from tillroll.functions.periods import ALL_PERIODS, month_label
from tillroll.functions.postings import (
    credit_inflow,
    is_activation,
    has_date_and_value,
    is_purchase,
)
from tillroll.operators.days import member_date_window

_STATE_COLUMNS = (
    "recent_visits",
    "visits",
    "spend",
    "outcome",
    "credit",
    "earlier",
    "vouchers",
)
# Metrics summed separately for the recipients and the controls in each stratum.
_METRIC_COLUMNS = ("members", "outcome", "squares", "spend", "vouchers")
# Matching keys, ordered from the finest stratification to the coarsest.
_STRATIFICATION_LEVELS = (
    ("is_buyer", "spend_band", "recent_band", "is_exposed", "visits_band"),
    ("is_buyer", "spend_band", "recent_band"),
    ("is_buyer", "spend_band"),
    ("is_buyer",),
)
# A recipient's weight is halved at this multiple of the average buyer's spend.
_SHRINKAGE_STRENGTH = 4


def voucher_uplift(
    ledger: DataFrame,
    outcome_days: int = 28,
    recent_days: int = 15,
    lookback_days: int = 180,
) -> DataFrame:
    """Estimate spend uplift over matched controls, by issue month and overall ('all').

    A recipient is a member-day with an activation that issues credit. Recipients are `matched` if
    they purchased within the lookback window and the ledger covers all their `outcome_days`. Those
    with no controls in their own stratum fall back to a coarser one and count as `pooled`. Very
    high spenders are downweighted because their spend varies far more than any voucher effect.

    `uplift` is mean `recipient_spend` minus mean `control_spend`, divided by `extra_vouchers`: the
    additional vouchers recipients got on the issue date and in the first half of the outcome
    window. `mean_credit` is the mean credit issued. `standard_error` assumes independent
    recipients, so it is somewhat underestimated. Unobserved confounders are not controlled for.

    `prior_gap` is a covariate balance check: the difference in lookback spend, scaled to
    `outcome_days`. The voucher cannot have caused it, so it should be small relative to `uplift`.
    """
    states = _build_member_states(ledger, outcome_days, recent_days, lookback_days)
    days_left = datediff(
        ledger.where(has_date_and_value()).agg(F.max("date")).scalar(), "date"
    )
    n_recipients = col("own.members")
    n_controls = col("peers.members")
    is_matched = (
        col("is_buyer") & isnotnull("peers") & (col("days_left") >= outcome_days)
    )

    def mean(group: str, metric: str) -> Column:
        return try_divide(f"{group}.{metric}", f"{group}.members")

    spend_ratio = mean("own", "spend") / greatest(mean("everyone", "spend"), lit(1.0))
    weight = when(
        is_matched, n_recipients / (1 + (spend_ratio / _SHRINKAGE_STRENGTH) ** 2)
    )

    def weighted_mean(metric: Column) -> Column:
        return F.sum(col("weight") * metric) / F.sum("weight")

    def mean_diff(metric: str) -> Column:
        return weighted_mean(mean("own", metric) - mean("peers", metric))

    variance = greatest(
        mean("peers", "squares") - mean("peers", "outcome") ** 2, lit(0.0)
    )
    sampling_variance = weighted_mean(
        col("weight") * variance * (1 / n_recipients + 1 / n_controls)
    ) / F.sum("weight")
    extra_vouchers = when(mean_diff("vouchers") > 0, mean_diff("vouchers"))
    return (
        _aggregate_by_stratum_and_day(states)
        .withColumn("days_left", days_left)
        .withColumn("weight", weight)
        .withColumn("period", explode(array(month_label(), lit(ALL_PERIODS))))
        .groupBy("period")
        .agg(
            F.sum(n_recipients).alias("recipients"),
            F.sum(n_recipients * is_matched.cast("int")).alias("matched"),
            F.sum(n_recipients * (is_matched & col("is_pooled")).cast("int")).alias(
                "pooled"
            ),
            weighted_mean(col("credit") / n_recipients).alias("mean_credit"),
            weighted_mean(mean("own", "outcome")).alias("recipient_spend"),
            weighted_mean(mean("peers", "outcome")).alias("control_spend"),
            mean_diff("vouchers").alias("extra_vouchers"),
            (mean_diff("outcome") / extra_vouchers).alias("uplift"),
            (sqrt(sampling_variance) / extra_vouchers).alias("standard_error"),
            (mean_diff("spend") * outcome_days / lookback_days).alias("prior_gap"),
        )
    )


def _build_member_states(
    ledger: DataFrame, outcome_days: int, recent_days: int, lookback_days: int
) -> DataFrame:
    """Return one row per member state change, valid from `date` to `until` (exclusive)."""

    def state_delta(offset_days: int, **deltas: Column) -> Column:
        fields = (deltas.get(name, lit(0)).alias(name) for name in _STATE_COLUMNS)
        return struct(date_add("date", offset_days).alias("date"), *fields)

    def sum_cents(amount: Column) -> Column:
        # Integer values sum exactly as doubles, and several times faster than wide decimals.
        return (total(amount) * 100).cast("double")

    one = lit(1)
    spend = col("spend")
    credit = col("credit")
    visit_deltas = array(
        state_delta(-outcome_days, outcome=spend),
        state_delta(0, outcome=-spend, recent_visits=one, visits=one, spend=spend),
        state_delta(recent_days, recent_visits=-one),
        state_delta(lookback_days, visits=-one, spend=-spend),
    )
    voucher_deltas = array(
        state_delta(-(outcome_days // 2), vouchers=one),
        state_delta(0, credit=credit),
        state_delta(1, credit=-credit, vouchers=-one, earlier=one),
        state_delta(outcome_days, earlier=-one),
    )
    return (
        ledger.where(
            has_date_and_value()
            & (is_purchase() | (is_activation() & (credit_inflow() > 0)))
        )
        .groupBy("member", "date", is_purchase().alias("is_visit"))
        .agg(
            sum_cents(col("value")).alias("spend"),
            sum_cents(credit_inflow()).alias("credit"),
        )
        .repartition("member")
        .select(
            "member",
            inline(when(col("is_visit"), visit_deltas).otherwise(voucher_deltas)),
        )
        .select(
            "date",
            lead("date").over(member_date_window()).alias("until"),
            *(
                F.sum(name).over(member_date_window()).alias(name)
                for name in _STATE_COLUMNS
            ),
        )
        .where(col("until") > col("date"))
        .withColumns({name: col(name) / 100 for name in ("spend", "outcome", "credit")})
    )


def _aggregate_by_stratum_and_day(states: DataFrame) -> DataFrame:
    """Aggregate metrics for each stratum and day that has a recipient.

    `own` sums the recipients, `peers` their matched controls and `everyone` all controls. The
    windows run over strata and days, so their size does not depend on the number of members.
    """

    def log_bin(col_name: str, bins_per_doubling: int) -> Column:
        return floor(log2(greatest(col_name, lit(0.0)) + 1) * bins_per_doubling)

    def sum_metrics(multiplier: Column) -> Column:
        return struct(
            *(F.sum(multiplier * col(name)).alias(name) for name in _METRIC_COLUMNS)
        )

    def sum_controls_by(keys: tuple[str, ...]) -> Column:
        window = Window.partitionBy(*keys).orderBy("date")
        totals = [
            F.sum(f"change.{name}").over(window).alias(name) for name in _METRIC_COLUMNS
        ]
        return when(totals[0] > 0, struct(*totals))

    derived_columns = {
        "is_buyer": col("visits") > 0,
        "spend_band": log_bin("spend", 1),
        "recent_band": log_bin("recent_visits", 2),
        "is_exposed": col("earlier") > 0,
        "visits_band": log_bin("visits", 2),
        "members": lit(1),
        "squares": col("outcome") ** 2,
    }
    entry_event, exit_event = (
        struct(col(date_col).alias("date"), lit(sign).alias("sign"))
        for date_col, sign in (("date", 1), ("until", -1))
    )
    is_recipient = col("credit") > 0
    recipient_flag = (is_recipient & (col("sign") > 0)).cast("int")
    controls_by_level = list(map(sum_controls_by, _STRATIFICATION_LEVELS))
    return (
        states.withColumns(derived_columns)
        .where(is_recipient | col("is_buyer"))
        .select(
            *derived_columns, *_STATE_COLUMNS, inline(array(entry_event, exit_event))
        )
        .groupBy(*_STRATIFICATION_LEVELS[0], "date")
        .agg(
            sum_metrics(recipient_flag).alias("own"),
            sum_metrics((~is_recipient).cast("int") * col("sign")).alias("change"),
            F.sum(recipient_flag * col("credit")).alias("credit"),
        )
        .withColumn("controls", array(*controls_by_level))
        .where(col("own.members") > 0)
        .withColumns(
            {
                "peers": get(array_compact("controls"), 0),
                "is_pooled": isnull(get("controls", 0)),
                "everyone": element_at("controls", -1),
            }
        )
    )
