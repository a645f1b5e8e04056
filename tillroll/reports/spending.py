"""Member spend and ranking reports. Duplicate and negative purchases are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    shiftleft,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tillroll.functions.discounts import discount_share
from tillroll.functions.money import TOTAL_TYPE, total
from tillroll.functions.periods import ALL_PERIODS, month_label, month_start
from tillroll.functions.postings import LOYALTY, PAYMENT
from tillroll.operators.days import (
    member_date_window,
    member_history_window,
    aggregate_daily_visits,
)
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.selection import filter_purchases
from tillroll.operators.skew import spread_join
from tillroll.sources.scratch import materialize


def trailing_spend(
    ledger: DataFrame, spans: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Compute the member's purchase count and spend in each span of days before a purchase's date."""

    def trailing_sum(metric: str, span: int) -> Column:
        # Two expanding frames run in linear time, whereas a sliding frame is recomputed per row.
        sum_through_previous_day, sum_before_span = (
            coalesce(F.sum(metric).over(member_history_window(lag_days)), lit(0))
            for lag_days in (1, span + 1)
        )
        return sum_through_previous_day - sum_before_span

    metrics = {}
    for span in spans:
        metrics[f"purchases_{span}"] = trailing_sum("purchases", span)
        metrics[f"spend_{span}"] = trailing_sum("spend", span).cast(TOTAL_TYPE)
    metrics["days_since_previous"] = datediff(
        "date", lag("date").over(member_date_window())
    )
    visit_metrics_df = (
        aggregate_daily_visits(ledger).withColumns(metrics).drop("purchases", "spend")
    )
    purchases_df = filter_purchases(ledger).select("seq", "member", "date")
    return spread_join(purchases_df, visit_metrics_df, ["member", "date"], "left")


def rfm_scores(ledger: DataFrame, grades: int = 5) -> DataFrame:
    """Score each member's recency, visits and spend from 1 to `grades`, where higher is better.

    Scores increase with the share of members who rank strictly lower, so ties get the same score.
    Only the quantile boundaries between scores are needed, so members are not ranked individually.
    """
    members_df = materialize(
        aggregate_daily_visits(ledger)
        .groupBy("member")
        .agg(
            F.max("date").alias("last_visit"),
            count("*").alias("visits"),
            total("spend").alias("spend"),
        )
    )
    member_count, latest_visit_date = members_df.agg(
        count("*"), F.max("last_visit")
    ).first()
    metrics = {
        "r_score": unix_date("last_visit"),
        "f_score": col("visits"),
        "m_score": col("spend"),
    }
    boundary_ranks = [
        (member_count * grade + grades - 1) // grades for grade in range(1, grades)
    ]
    boundaries = _compute_score_boundaries(members_df, metrics, boundary_ranks)

    def compute_score(name: str) -> Column:
        exceeded_flags = (
            (metrics[name] > boundary).cast("int")
            for boundary in boundaries.get(name, ())
        )
        return sum(exceeded_flags, lit(1)).alias(name)

    recency = datediff(lit(latest_visit_date), "last_visit").alias("recency_days")
    return members_df.select(
        "member", recency, "visits", "spend", *map(compute_score, metrics)
    )


def _compute_score_boundaries(
    members_df: DataFrame, metrics: dict[str, Column], places: Sequence[int]
) -> dict[str, Sequence]:
    """Return each metric's exact values at the ascending ranks given by `places`."""
    histograms_df = materialize(
        members_df.select(
            *(metric.cast(TOTAL_TYPE).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "name", "figure")
        .groupBy("name", "figure")
        .count()
    )
    ordered = OrderedGroups.of(histograms_df, ["name"], ["figure"])
    cumulative_df = ordered.with_columns(so_far=ordered.running_sum("count")).rows
    boundary_values = (
        F.min(when(col("so_far") >= rank, col("figure"))) for rank in places
    )
    return dict(cumulative_df.groupBy("name").agg(array(*boundary_values)).collect())


def top_members_by_month(ledger: DataFrame, places: int = 10) -> DataFrame:
    """Return each month's top spenders, with their rank among all members in the previous month.

    Ties are broken by the lower member code. The previous rank is computed by counting
    higher-ranked members, which avoids a full sort of any month.
    """
    monthly_df = materialize(
        filter_purchases(ledger)
        .groupBy(month_start().alias("month"), "member")
        .agg(total("value").alias("spend"), count("*").alias("purchases"))
    )
    # Spark pushes the row number filter down to each task, before the shuffle.
    rank_window = Window.partitionBy("month").orderBy(desc("spend"), "member")
    top_members_df = materialize(
        monthly_df.withColumn("place", row_number().over(rank_window)).where(
            col("place") <= places
        )
    )

    # Both broadcast tables have at most `places` rows per month.
    lookup_keys_df = top_members_df.select(
        add_months("month", -1).alias("month"), "member"
    )
    previous_spend_df = monthly_df.join(
        broadcast(lookup_keys_df), ["month", "member"]
    ).select("month", col("member").alias("leader"), col("spend").alias("mark"))
    is_self_or_wins_tie = (col("spend") == col("mark")) & (
        col("member") <= col("leader")
    )
    previous_ranks_df = (
        monthly_df.join(broadcast(previous_spend_df), "month")
        .where((col("spend") > col("mark")) | is_self_or_wins_tie)
        .groupBy(add_months("month", 1).alias("month"), col("leader").alias("member"))
        .agg(count("*").alias("previous_place"))
    )
    return top_members_df.join(previous_ranks_df, ["month", "member"], "left").select(
        "month", "place", "member", "spend", "purchases", "previous_place"
    )


def spend_concentration(ledger: DataFrame) -> DataFrame:
    """Compute the cumulative spend and lowest member total of the top 1%, 2%, ... 100% of members."""
    member_totals_df = materialize(
        filter_purchases(ledger).groupBy("member").agg(total("value").alias("own"))
    )
    member_count, total_spend = member_totals_df.agg(count("*"), total("own")).first()
    ordered = OrderedGroups.of(member_totals_df, keys=[], order=[-col("own"), "member"])
    ranked_df = ordered.with_columns(
        members=ordered.row_number(), spend=ordered.running_sum("own").cast(TOTAL_TYPE)
    ).rows

    def floor_percent(rank: Column) -> Column:
        return call_function("div", rank * 100, lit(member_count)).cast("int")

    # Each member emits the percentages reached at their rank but not at the preceding rank.
    first_pct = floor_percent(col("members") - 1) + 1
    last_pct = floor_percent(col("members"))
    return ranked_df.where(first_pct <= last_pct).select(
        explode(sequence(first_pct, last_pct)).alias("top_pct"),
        "members",
        "spend",
        col("own").alias("lowest_spend"),
        try_divide(col("spend").cast("double"), lit(float(total_spend))).alias("share"),
    )


def purchase_mix_cube(raw: DataFrame) -> DataFrame:
    """Aggregate raw purchases by month, payment device and sale or return, with 'all' subtotals.

    Each (device, kind) pair is assigned one bit, and a member's mix is the bitmask of their
    purchases. Members are counted per mix, and each subtotal sums the mixes that overlap its own
    bitmask. A `cube` with a distinct count would replicate every member for each subtotal.
    """
    device = col("device")
    is_return = col("value") < 0
    dimensions = {
        "month": month_start(),
        "device_group": when(device.isin(LOYALTY, PAYMENT), device).otherwise("other"),
        "kind": when(is_return, "return").otherwise("sale"),
    }
    device_bit = when(device == LOYALTY, 1).when(device == PAYMENT, 2).otherwise(4)
    purchase_bit = when(is_return, shiftleft(device_bit, 3)).otherwise(device_bit)
    purchases_df = filter_purchases(raw).withColumns(
        {**dimensions, "bit": purchase_bit}
    )

    cells_df = (
        purchases_df.groupBy(*dimensions, "bit")
        .agg(
            count("*").alias("purchases"),
            *(total(c).alias(c) for c in ("value", "discount")),
        )
        .withColumn("month", month_label("month"))
    )
    for dimension in dimensions:
        cells_df = cells_df.withColumn(
            dimension, explode(array(dimension, lit(ALL_PERIODS)))
        )
    subtotals_df = cells_df.groupBy(*dimensions).agg(
        bit_or("bit").alias("bits"),
        F.sum("purchases").alias("purchases"),
        total("value").alias("value_total"),
        total("discount").alias("discount_total"),
    )

    matching_mixes = F.filter("mixes", lambda x: x["mix"].bitwiseAND(col("bits")) != 0)
    member_count = aggregate(
        matching_mixes, lit(0).cast("bigint"), lambda acc, x: acc + x["count"]
    )
    return (
        subtotals_df.join(_count_members_by_mix(purchases_df), "month", "left")
        .withColumn("members", zeroifnull(member_count))
        .select(*dimensions, "purchases", "members", "value_total", "discount_total")
    )


def _count_members_by_mix(purchases_df: DataFrame) -> DataFrame:
    """Count members per purchase bitmask, collected into `mixes` for each month and for 'all'."""
    return (
        purchases_df.dropna(subset="member")
        .withColumn("month", explode(array("month", lit(None))))
        .groupBy("member", "month")
        .agg(bit_or("bit").alias("mix"))
        .groupBy("month", "mix")
        .count()
        .groupBy(coalesce(month_label("month"), lit(ALL_PERIODS)).alias("month"))
        .agg(collect_list(struct("mix", "count")).alias("mixes"))
    )


def discount_threshold_sweep(
    ledger: DataFrame, percents: Sequence[int] = tuple(range(5, 51, 5))
) -> DataFrame:
    """Summarize the purchases the discount flag would match at each threshold, in a single pass."""
    percents = sorted(percents)
    thresholds_met = sum(
        (col("share") >= percent / 100).cast("int") for percent in percents
    )
    # Purchases below every threshold are only counted, so their members are not shuffled.
    level_totals_df = (
        filter_purchases(ledger)
        .withColumn("share", discount_share())
        .withColumn("level", coalesce(thresholds_met, lit(0)))
        .groupBy(when(col("level") > 0, col("member")).alias("member"), "level")
        .agg(count("*").alias("purchases"), total("discount").alias("discount"))
        .withColumn(
            "is_best", col("level") == F.max("level").over(Window.partitionBy("member"))
        )
        .groupBy("level")
        .agg(
            F.sum("purchases").alias("purchases"),
            count_if("is_best").alias("members"),
            total("discount").alias("discount"),
        )
    )

    def summarize_threshold(level: int, percent: int) -> Column:
        is_flagged = col("level") >= level
        purchase_count, member_count = (
            coalesce(F.sum(when(is_flagged, col(c))), lit(0))
            for c in ("purchases", "members")
        )
        return struct(
            lit(percent).alias("threshold_pct"),
            purchase_count.alias("purchases"),
            member_count.alias("members"),
            total("discount", is_flagged).alias("discount_total"),
            try_divide(purchase_count, F.sum("purchases")).alias("share"),
        )

    summaries = array(
        *(
            summarize_threshold(level, percent)
            for level, percent in enumerate(percents, start=1)
        )
    )
    return level_totals_df.agg(summaries.alias("lines")).select(inline("lines"))
