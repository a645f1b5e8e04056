"""Control totals, reconciliation and invariant checks for the feature job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tillroll.errors import require_no_violations
from tillroll.functions.money import TOTAL_TYPE, total
from tillroll.functions.periods import month_start
from tillroll.functions.postings import (
    PURCHASE,
    REDEMPTION,
    credit_outflow,
    is_activation,
    is_complete,
    is_purchase,
    is_redemption,
    credit_movement,
)
from tillroll.operators.features import build_timeline_features
from tillroll.operators.redemptions import find_orphan_redemptions
from tillroll.operators.timelines import matched_timelines
from tillroll.sources.tables import create_dimension_table

STAGES = ("input", "complete", "matched", "prepared")


def _explode_stages(
    df: DataFrame, stage: str, next_stage: str, reaches_next: Column
) -> DataFrame:
    stages = when(reaches_next, lit([stage, next_stage])).otherwise(lit([stage]))
    return df.withColumn("stage", explode(stages))


def control_totals(ledger: DataFrame) -> DataFrame:
    """Compute counts and sums after each stage of the feature job.

    The stages are 'input', 'complete' (rows with a date, type and value), 'matched' (also without
    orphan redemptions) and 'prepared'. Feature metrics are only populated for the last stage.
    """
    early_stages = _explode_stages(ledger, "input", "complete", is_complete())
    late_stages = _explode_stages(
        build_timeline_features(ledger).rows, "matched", "prepared", ~is_redemption()
    )
    feature_metrics = {
        "min_balance": F.min("voucher_cumsum"),
        "attached_total": total("voucher_red", is_purchase()),
        "delta_a_total": coalesce(F.sum("delta_a"), lit(0)),
        "delta_a_count": count("delta_a"),
        "delta_p_count": count("delta_p"),
    }
    is_prepared = col("stage") == "prepared"
    return (
        create_dimension_table(ledger.sparkSession, "stage", STAGES)
        .unionByName(early_stages, allowMissingColumns=True)
        .unionByName(late_stages, allowMissingColumns=True)
        .groupBy("stage")
        .agg(
            count("seq").alias("row_count"),
            count_distinct("member").alias("members"),
            count_if(is_activation()).alias("activations"),
            count_if(is_purchase()).alias("purchases"),
            count_if(is_redemption()).alias("redemptions"),
            total(credit_movement()).alias("voucher_total"),
            *(
                when(is_prepared, metric).alias(name)
                for name, metric in feature_metrics.items()
            ),
        )
    )


def reconcile_spent_credit(ledger: DataFrame) -> DataFrame:
    """Reconcile the credit `spent` in the input ledger with the prepared ledger, by month.

    `voucher_red` does not cover all spent credit; this accounts for the difference to the cent.
    Each amount is `ignored` (a required field is null), `orphaned`, attached `on_purchases` or
    `on_other_rows`, or `unattached` (the previous row is a redemption or does not exist). Rows
    without a date are grouped under a null month.
    """
    spent = -credit_outflow()
    booked_spend = ledger.where(spent > 0).select(
        "date", spent.alias("booked"), when(is_complete(), spent).alias("complete")
    )
    timelines = matched_timelines(ledger)
    previous_type = timelines.previous("trx_type")
    matched_spend = timelines.with_columns(
        after=previous_type, matched=spent
    ).rows.where(spent > 0)
    after_purchase = col("after") == PURCHASE
    after_redemption = col("after") == REDEMPTION
    return (
        booked_spend.unionByName(
            matched_spend.select("date", "after", "matched"), allowMissingColumns=True
        )
        .groupBy(month_start().alias("month"))
        .agg(
            total("booked").alias("spent"),
            (total("booked") - total("complete")).cast(TOTAL_TYPE).alias("ignored"),
            (total("complete") - total("matched")).cast(TOTAL_TYPE).alias("orphaned"),
            total("matched", after_purchase).alias("on_purchases"),
            total("matched", ~after_purchase & ~after_redemption).alias(
                "on_other_rows"
            ),
            total("matched", isnull("after") | after_redemption).alias("unattached"),
        )
    )


def check_balances(featured: DataFrame) -> None:
    """Check for orphan redemptions and negative balances before redemption rows are dropped."""
    require_no_violations(
        no_orphan_redemptions=find_orphan_redemptions(featured).count()
    )
    require_no_violations(
        no_negative_balance=featured.where(col("voucher_cumsum") < 0).count()
    )


def check_prepared(prepared: DataFrame) -> None:
    """Validate the invariants of a ledger prepared with `BalanceRule.RUNNING_MIN`."""
    flag_count = sum(
        col(flag).cast("int") for flag in ("p_v_red", "p_v_miss", "p_v_empty")
    )
    sort_key = struct("date", "seq")
    is_open_ended = is_purchase() & isnull("delta_p")
    member_stats = prepared.groupBy("member").agg(
        count_if(is_redemption()).alias("redemptions"),
        count_if(flag_count != is_purchase().cast("int")).alias("misflagged"),
        F.min(when(is_open_ended, sort_key)).alias("first_open_ended"),
        F.max(when(is_purchase(), sort_key)).alias("last_purchase"),
    )
    has_interval_mismatch = ~col("first_open_ended").eqNullSafe(col("last_purchase"))
    violations = member_stats.agg(
        F.sum("redemptions").alias("no_redemption_rows"),
        F.sum("misflagged").alias("one_voucher_flag_per_purchase"),
        count_if(has_interval_mismatch).alias("only_last_purchase_lacks_interval"),
    )
    require_no_violations(**violations.first().asDict())
