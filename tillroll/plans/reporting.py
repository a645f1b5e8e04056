"""Run a report or model on a stored ledger with custom settings."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import daily, members, segments, uplift, visits
from tillroll.operators import audit, redemptions, returns
from tillroll.plans.jobs import JobResult, finish_job, validate_disjoint_paths
from tillroll.reports import (
    activations,
    ageing,
    credit,
    privacy,
    quality,
    retention,
    sketches,
    spending,
    voucher_use,
)
from tillroll.sources.schemas import CODED_LEDGER, PREPARED_LEDGER, RAW_LEDGER
from tillroll.sources.scratch import discarding_intermediates
from tillroll.sources.tables import read_table, write_table

LEDGERS = {"raw": RAW_LEDGER, "clean": CODED_LEDGER, "prepared": PREPARED_LEDGER}


@dataclass(frozen=True)
class Report:
    """A report builder, which takes a ledger and settings, and the ledger type it reads."""

    build: Callable[..., DataFrame]
    reads: str


def _build_report_registry(
    ledger_type: str, *builders: Callable[..., DataFrame]
) -> dict[str, Report]:
    return {builder.__name__: Report(builder, ledger_type) for builder in builders}


REPORTS = {
    **_build_report_registry(
        "raw",
        quality.duplicate_postings,
        returns.match_returns_to_purchases,
        returns.pair_returns,
        spending.purchase_mix_cube,
    ),
    **_build_report_registry(
        "clean",
        activations.activation_funnel,
        activations.activation_to_next_purchase,
        activations.purchase_rate_around_activation,
        ageing.credit_expiry,
        ageing.voucher_fifo_matching,
        audit.control_totals,
        audit.reconcile_spent_credit,
        credit.balance_history,
        credit.balance_rule_comparison,
        credit.daily_voucher_liability,
        credit.dormant_credit_members,
        credit.member_month_statements,
        daily.daily_redemption_forecast,
        daily.redemption_outlook,
        members.lapse_risk,
        members.member_outlook,
        members.member_spend_forecast,
        privacy.reidentification_risk,
        quality.extract_test_members,
        quality.late_row_profile,
        quality.purchase_outliers,
        redemptions.allocate_redemptions,
        redemptions.find_orphan_redemptions,
        redemptions.match_redemptions,
        redemptions.propose_orphan_dates,
        retention.cohort_retention,
        retention.repurchase_survival,
        retention.rolling_active_members,
        segments.member_segments,
        sketches.approx_heavy_members,
        sketches.approx_purchase_quantiles,
        spending.discount_threshold_sweep,
        spending.rfm_scores,
        spending.spend_concentration,
        spending.top_members_by_month,
        spending.trailing_spend,
        uplift.voucher_uplift,
        visits.next_purchase_days,
        visits.redemption_propensity,
    ),
    **_build_report_registry(
        "prepared",
        voucher_use.member_summary,
        voucher_use.missed_voucher_purchases,
        voucher_use.purchase_interval_by_flags,
        voucher_use.voucher_usage_rollup,
    ),
}


@discarding_intermediates()
def write_report(
    spark: SparkSession, name: str, ledger_path: str, report_path: str, **settings: Any
) -> JobResult:
    """Write a report or model estimates for a stored ledger, overwriting any existing output."""
    validate_disjoint_paths(spark, [report_path], [ledger_path])
    report = REPORTS[name]
    ledger = read_table(spark, ledger_path, LEDGERS[report.reads])
    output_df = write_table(report.build(ledger, **settings), report_path)
    return finish_job(name, output_df, settings=settings, rows_out=output_df.count())
