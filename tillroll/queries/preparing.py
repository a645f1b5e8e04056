"""Feature preparation queries: end-to-end jobs, audit checks and individual transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tillroll.functions.money import TOTAL_TYPE, from_cents, to_cents
from tillroll.functions.postings import credit_movement
from tillroll.operators import audit, features, grouped
from tillroll.operators.features import BalanceRule
from tillroll.plans import end_to_end, preparing
from tillroll.queries.cleaning import CLEAN_LEDGER_SQL
from tillroll.queries.sql_parts import (
    RUNNING_BALANCES,
    LEDGER_COLUMNS,
    PREPARED,
    TIMELINE,
    prepared,
    discount_flag_sql,
)
from tillroll.sources.scratch import scratch_path
from tillroll.sources.tables import load, table_path, write_table


def _run_feature_job(
    spark: SparkSession, data_dir: str, rule: BalanceRule
) -> DataFrame:
    ledger_path = table_path(data_dir, "coded_ledger")
    output_path = scratch_path(spark, "prepared")
    return preparing.prepare_ledger(spark, ledger_path, output_path, rule=rule).rows


def prepare_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job with the running-minimum rule, which keeps balances non-negative."""
    return _run_feature_job(spark, data_dir, BalanceRule.RUNNING_MIN)


PREPARE_LEDGER_SQL = f"SELECT * FROM {PREPARED}"


def prepare_ledger_min_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job using each member's largest redemption as their opening credit."""
    return _run_feature_job(spark, data_dir, BalanceRule.MIN_MOVEMENT)


PREPARE_LEDGER_MIN_MOVEMENT_SQL = f"SELECT * FROM {prepared(top_up='largest_spend')}"


def raw_to_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning and feature jobs as a single restartable pipeline."""
    raw_path = table_path(data_dir, "raw_ledger")
    return end_to_end.raw_to_prepared(spark, raw_path, scratch_path(spark, "run")).rows


RAW_TO_PREPARED_SQL = (
    f"WITH clean AS ({CLEAN_LEDGER_SQL}) SELECT * FROM {prepared('clean')}"
)


def write_prepared_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features to Parquet in timeline order and read them back, without a report."""
    features_df = features.prepare_features(load(spark, data_dir, "coded_ledger"))
    return write_table(features_df, scratch_path(spark, "prepared"))


WRITE_PREPARED_LEDGER_SQL = PREPARE_LEDGER_SQL


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control counts and sums after each stage of the feature job."""
    return audit.control_totals(load(spark, data_dir, "coded_ledger"))


_STAGE_FIGURES = """
    count(*) AS row_count, count(DISTINCT member) AS members,
    count(*) FILTER (trx_type = 'Activation') AS activations,
    count(*) FILTER (trx_type = 'Purchase') AS purchases,
    count(*) FILTER (trx_type = 'Redemption') AS redemptions,
    coalesce(sum(value) FILTER (device = 'Loyalty Voucher'), 0)::DECIMAL(28,2) AS voucher_total"""

CONTROL_TOTALS_SQL = f"""
SELECT 'prepared' AS stage, {_STAGE_FIGURES}, min(voucher_cumsum) AS min_balance,
       coalesce(sum(voucher_red) FILTER (trx_type = 'Purchase'), 0)::DECIMAL(28,2)
           AS attached_total,
       coalesce(sum(delta_a), 0)::BIGINT AS delta_a_total,
       count(delta_a) AS delta_a_count, count(delta_p) AS delta_p_count
FROM {PREPARED}
UNION ALL BY NAME SELECT 'matched' AS stage, {_STAGE_FIGURES} FROM {RUNNING_BALANCES}
UNION ALL BY NAME SELECT 'complete' AS stage, {_STAGE_FIGURES} FROM coded_ledger
                  WHERE date IS NOT NULL AND trx_type IS NOT NULL AND value IS NOT NULL
UNION ALL BY NAME SELECT 'input' AS stage, {_STAGE_FIGURES} FROM coded_ledger"""


def reconcile_spent_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly spent credit into attached, unattached, orphaned and ignored amounts."""
    return audit.reconcile_spent_credit(load(spark, data_dir, "coded_ledger"))


RECONCILE_SPENT_CREDIT_SQL = f"""
WITH fates AS (
    SELECT date, -value AS amount,
           CASE WHEN date IS NULL OR trx_type IS NULL THEN 'ignored'
                WHEN kept IS NULL THEN 'orphaned'
                WHEN previous = 'Purchase' THEN 'on_purchases'
                WHEN previous <> 'Redemption' THEN 'on_other_rows' ELSE 'unattached' END AS fate
    FROM coded_ledger LEFT JOIN (
        SELECT seq, true AS kept, lag(trx_type) OVER ({TIMELINE}) AS previous FROM {RUNNING_BALANCES}
    ) USING (seq)
    WHERE device = 'Loyalty Voucher' AND value < 0
)
SELECT date_trunc('month', date)::DATE AS month, sum(amount)::DECIMAL(28,2) AS spent,
       sum(if(fate = 'ignored', amount, 0))::DECIMAL(28,2) AS ignored,
       sum(if(fate = 'orphaned', amount, 0))::DECIMAL(28,2) AS orphaned,
       sum(if(fate = 'on_purchases', amount, 0))::DECIMAL(28,2) AS on_purchases,
       sum(if(fate = 'on_other_rows', amount, 0))::DECIMAL(28,2) AS on_other_rows,
       sum(if(fate = 'unattached', amount, 0))::DECIMAL(28,2) AS unattached
FROM fates GROUP BY 1"""


def drop_orphan_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows and redemptions that have no same-day purchase."""
    return features.drop_orphan_redemptions(load(spark, data_dir, "coded_ledger"))


DROP_ORPHAN_REDEMPTIONS_SQL = f"SELECT {LEDGER_COLUMNS} FROM {RUNNING_BALANCES}"


def split_voucher_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the issued, spent and net voucher credit to each row."""
    return features.split_voucher_amounts(load(spark, data_dir, "coded_ledger"))


SPLIT_VOUCHER_AMOUNTS_SQL = """
SELECT *, CASE WHEN device = 'Loyalty Voucher' AND value > 0 THEN value ELSE 0 END AS voucher_act,
       CASE WHEN device = 'Loyalty Voucher' AND value < 0 THEN value ELSE 0 END AS voucher_red,
       (voucher_act + voucher_red)::DECIMAL(18,2) AS voucher_all
FROM coded_ledger"""


def voucher_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's running total of voucher movements, excluding opening credit."""
    totals_df = features.voucher_running_total(load(spark, data_dir, "coded_ledger"))
    amount_columns = ("voucher_act", "voucher_red", "voucher_all", "running_total")
    return totals_df.select("seq", "member", "date", "trx_type", *amount_columns)


VOUCHER_RUNNING_TOTAL_SQL = f"""
SELECT seq, member, date, trx_type, greatest(movement, 0) AS voucher_act,
       least(movement, 0) AS voucher_red, movement AS voucher_all,
       running::DECIMAL(28,2) AS running_total
FROM {RUNNING_BALANCES}"""


def voucher_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the non-negative voucher balance to each valid row, including redemptions."""
    return features.voucher_balance(
        load(spark, data_dir, "coded_ledger"), BalanceRule.RUNNING_MIN
    )


VOUCHER_BALANCE_SQL = f"""
SELECT {LEDGER_COLUMNS}, (running + opening)::DECIMAL(18,2) AS voucher_cumsum FROM {RUNNING_BALANCES}"""


def voucher_balance_min_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the voucher balance to each valid row, opening at the member's largest redemption."""
    return features.voucher_balance(
        load(spark, data_dir, "coded_ledger"), BalanceRule.MIN_MOVEMENT
    )


VOUCHER_BALANCE_MIN_MOVEMENT_SQL = f"""
SELECT {LEDGER_COLUMNS}, (running + largest_spend)::DECIMAL(18,2) AS voucher_cumsum
FROM {RUNNING_BALANCES}"""


def attach_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each member's first redemption of the day into the preceding row."""
    return features.attach_redemptions(load(spark, data_dir, "coded_ledger"))


ATTACH_REDEMPTIONS_SQL = f"SELECT {LEDGER_COLUMNS}, voucher_red FROM {PREPARED}"


def days_after_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete rows with the days from each activation to the member's next event."""
    return features.days_after_activation(load(spark, data_dir, "coded_ledger"))


_COMPLETE_WITH_FEATURES = f"""
    coded_ledger l LEFT JOIN {PREPARED} p USING (seq)
    WHERE l.date IS NOT NULL AND l.trx_type IS NOT NULL AND l.value IS NOT NULL"""

DAYS_AFTER_ACTIVATION_SQL = f"SELECT l.*, p.delta_a FROM {_COMPLETE_WITH_FEATURES}"


def days_between_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete rows with the days from each purchase to the member's next purchase."""
    return features.days_between_purchases(load(spark, data_dir, "coded_ledger"))


DAYS_BETWEEN_PURCHASES_SQL = f"SELECT l.*, p.delta_p FROM {_COMPLETE_WITH_FEATURES}"

_FLAG_EVIDENCE = ("seq", "member", "date", "trx_type", "voucher_red", "voucher_cumsum")


def _select_voucher_flag(spark: SparkSession, data_dir: str, flag: str) -> DataFrame:
    return features.prepare_features(load(spark, data_dir, "coded_ledger")).select(
        *_FLAG_EVIDENCE, flag
    )


def flag_voucher_redeemed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases in the prepared ledger that redeemed voucher credit."""
    return _select_voucher_flag(spark, data_dir, "p_v_red")


FLAG_VOUCHER_REDEEMED_SQL = (
    f"SELECT {', '.join(_FLAG_EVIDENCE)}, p_v_red FROM {PREPARED}"
)


def flag_voucher_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases in the prepared ledger that did not use available voucher credit."""
    return _select_voucher_flag(spark, data_dir, "p_v_miss")


FLAG_VOUCHER_MISSED_SQL = (
    f"SELECT {', '.join(_FLAG_EVIDENCE)}, p_v_miss FROM {PREPARED}"
)


def flag_voucher_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases in the prepared ledger made with a zero voucher balance."""
    return _select_voucher_flag(spark, data_dir, "p_v_empty")


FLAG_VOUCHER_EMPTY_SQL = (
    f"SELECT {', '.join(_FLAG_EVIDENCE)}, p_v_empty FROM {PREPARED}"
)


def flag_discounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows whose discount is at least 10% of their gross value."""
    return features.flag_discounted(load(spark, data_dir, "coded_ledger"))


FLAG_DISCOUNTED_SQL = (
    f"SELECT *, {discount_flag_sql('0.1::DOUBLE')} AS p_discount FROM coded_ledger"
)


def flag_purchase_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loyalty card purchases and refunds in the raw ledger."""
    return features.flag_purchase_kinds(load(spark, data_dir, "raw_ledger"))


FLAG_PURCHASE_KINDS_SQL = """
SELECT *, (trx_type = 'Purchase' AND device = 'Loyalty') IS TRUE AS p_device,
       (trx_type = 'Purchase' AND value < 0) IS TRUE AS p_refund
FROM raw_ledger"""


def discount_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross value, discount ratio and discount flag for each row."""
    ratios_df = features.discount_ratio(flag_discounted(spark, data_dir))
    return ratios_df.select("seq", "gross_value", "discount_pct", "p_discount")


DISCOUNT_RATIO_SQL = f"""
SELECT seq, (value::DECIMAL(19,2) + discount)::DECIMAL(19,2) AS gross_value,
       CASE WHEN value <> 0 OR discount <> 0
            THEN discount::DOUBLE / (value::DOUBLE + discount::DOUBLE) END AS discount_pct,
       p_discount
FROM ({FLAG_DISCOUNTED_SQL})"""


def grouped_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-negative balance over all rows by applying a Python function per member."""
    movement_cents = zeroifnull(to_cents(credit_movement()))
    ledger_df = load(spark, data_dir, "coded_ledger").withColumn(
        "cents", movement_cents
    )
    balances_df = grouped.grouped_transform(
        ledger_df,
        "cents",
        grouped.never_negative_balance,
        "decimal(28,0)",
        grouped.dip_and_recovery,
    )
    balance = (col("result") / 100).cast(TOTAL_TYPE).alias("result")
    return balances_df.select(
        "seq", "member", from_cents(col("cents")).alias("movement"), balance
    )


GROUPED_TRANSFORM_SQL = f"""
SELECT seq, member, voucher_all AS movement,
       (running - least(min(running) OVER (PARTITION BY member), 0))::DECIMAL(28,2) AS result
FROM (SELECT *, sum(voucher_all) OVER (
                 PARTITION BY member ORDER BY date NULLS LAST, trx_type NULLS LAST, seq) AS running
      FROM ({SPLIT_VOUCHER_AMOUNTS_SQL}))"""
