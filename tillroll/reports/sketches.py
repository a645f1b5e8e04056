"""Sketch-based approximate metrics, for when shuffling by member is too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from tillroll.functions.money import from_cents, to_cents
from tillroll.functions.periods import (
    ALL_PERIODS,
    month_label,
    month_start,
    quarter_label,
    year_label,
)
from tillroll.operators.selection import filter_purchases
from tillroll.sources.scratch import materialize

# 2^14 HyperLogLog registers: at most 16 KB per month, with a standard error of 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.1%.
KLL_SIZE = 4096
# A large scan yields too many sketches per month for one task, so pre-merge across this many tasks.
MERGING_TASKS = 64


def _group_purchases_by_month_part(ledger: DataFrame) -> GroupedData:
    bucket = spark_partition_id() % MERGING_TASKS
    bucketed_df = filter_purchases(ledger).withColumns(
        {"month": month_start(), "part": bucket}
    )
    return bucketed_df.groupBy("month", "part")


def monthly_member_sketches(ledger: DataFrame) -> DataFrame:
    """Return each month's purchase count and a mergeable HyperLogLog sketch of its buyers."""
    # Hash the member codes first, because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("member"), HLL_PRECISION)
    return (
        _group_purchases_by_month_part(ledger)
        .agg(count("*").alias("purchases"), buyer_sketch.alias("buyers"))
        .groupBy("month")
        .agg(
            F.sum("purchases").alias("purchases"),
            hll_union_agg("buyers").alias("buyers"),
        )
    )


def approx_active_members(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, quarter, year and 'all' from the monthly sketches."""
    periods = array(
        month_label("month"),
        quarter_label("month"),
        year_label("month"),
        lit(ALL_PERIODS),
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("purchases").alias("purchases"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("members"),
        )
    )


def approx_purchase_quantiles(
    ledger: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of purchase value per month and for 'all'.

    The sketches store integer cents, so each estimate is an exact value observed in the period.
    """
    ranks = lit([percent / 100 for percent in percents])
    merged_sketch = kll_merge_agg_bigint("sketch", KLL_SIZE)
    return (
        _group_purchases_by_month_part(ledger)
        .agg(
            count("*").alias("purchases"),
            kll_sketch_agg_bigint(to_cents(col("value")), KLL_SIZE).alias("sketch"),
        )
        .withColumn("period", explode(array(month_label("month"), lit(ALL_PERIODS))))
        .groupBy("period")
        .agg(
            F.sum("purchases").alias("purchases"),
            kll_sketch_get_quantile_bigint(merged_sketch, ranks).alias("quantiles"),
        )
        .select("period", "purchases", posexplode("quantiles").alias("index", "cents"))
        .select(
            "period",
            get(lit(list(percents)), "index").alias("pct"),
            "purchases",
            from_cents(col("cents")).alias("estimate"),
        )
    )


def approx_heavy_members(ledger: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters (shared cards): all members with `share` of rows, none below half of that.

    Each task builds a fixed-size frequent-items sketch, and only the sketches are shuffled.
    `row_estimate` never overcounts, and undercounts by less than `share` / 4 of all rows,
    regardless of row order or partitioning.
    """
    # Spark sizes the sketch so that it overcounts by at most 2.7 / max_items_tracked of the rows.
    max_items_tracked = math.ceil(24 / share)
    bucket_sketches_df = ledger.groupBy(
        (spark_partition_id() % MERGING_TASKS).alias("lane")
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k(member, {max_items_tracked}, {max_items_tracked})").alias(
            "top"
        ),
    )
    # Every count in a sketch includes the same error offset to account for evicted items.
    error_offset = least(
        array_min("top.count") - 1, floor(col("rows") * 2.7 / max_items_tracked)
    )
    bucket_counts_df = materialize(
        bucket_sketches_df.withColumn("allowance", error_offset)
    )
    return (
        bucket_counts_df.select("allowance", inline("top"))
        .groupBy(col("item").alias("member"))
        .agg(F.sum(col("count") - col("allowance")).alias("row_estimate"))
        .withColumn("total_rows", bucket_counts_df.agg(F.sum("rows")).scalar())
        .where(col("row_estimate") >= col("total_rows") * (0.75 * share))
    )
