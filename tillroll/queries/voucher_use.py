"""Queries on voucher usage and purchase behavior around activations."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.features import build_timeline_features, prepare_features
from tillroll.queries.sql_parts import DATED, PREPARED, PURCHASES, TIMELINE
from tillroll.reports import activations, voucher_use
from tillroll.sources.tables import load

_STATES = f"""(
SELECT *, CASE WHEN voucher_red < 0 THEN 'redeemed' WHEN voucher_cumsum > 0 THEN 'missed'
               ELSE 'empty' END AS state
FROM {PREPARED} WHERE trx_type = 'Purchase')"""

_ACTIVATIONS = f"(SELECT * FROM {DATED} WHERE trx_type = 'Activation')"


def missed_voucher_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that did not use available voucher credit."""
    return voucher_use.missed_voucher_purchases(
        prepare_features(load(spark, data_dir, "coded_ledger"))
    )


MISSED_VOUCHER_PURCHASES_SQL = f"""
SELECT seq, member, date, value, voucher_cumsum FROM {_STATES} WHERE state = 'missed'"""


def missed_voucher_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more purchases that left credit unused, and the state after each."""
    timelines_df = build_timeline_features(load(spark, data_dir, "coded_ledger"))
    return voucher_use.missed_voucher_streaks(timelines_df)


MISSED_VOUCHER_STREAKS_SQL = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (state <> 'missed') OVER ({TIMELINE}) AS run,
           lead(state) OVER ({TIMELINE}) AS following
    FROM {_STATES}
)
SELECT first(seq ORDER BY date, seq) AS first_seq, member, min(date) AS first_date,
       max(date) AS last_date, count(*) AS purchases, sum(value)::DECIMAL(28,2) AS spend,
       max(following) FILTER (following <> 'missed') AS next_state
FROM runs WHERE state = 'missed' GROUP BY member, run HAVING count(*) >= 3"""


def voucher_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases by voucher state (redeemed, missed, empty) per month, year and overall."""
    return voucher_use.voucher_usage_rollup(
        prepare_features(load(spark, data_dir, "coded_ledger"))
    )


VOUCHER_USAGE_ROLLUP_SQL = f"""
SELECT period, state, count(*) AS purchases, count(DISTINCT member) AS members,
       sum(value)::DECIMAL(28,2) AS spend,
       count(*) / sum(count(*)) OVER (PARTITION BY period) AS share
FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
      FROM {_STATES})
GROUP BY period, state"""


def voucher_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voucher state transitions between each member's consecutive purchases."""
    timelines_df = build_timeline_features(load(spark, data_dir, "coded_ledger"))
    return voucher_use.voucher_state_transitions(timelines_df)


VOUCHER_STATE_TRANSITIONS_SQL = f"""
SELECT from_state, to_state, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share
FROM (SELECT state AS from_state, lead(state) OVER ({TIMELINE}) AS to_state FROM {_STATES})
WHERE to_state IS NOT NULL GROUP BY from_state, to_state"""


def purchase_interval_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics of days to the next purchase by voucher state and discount flag."""
    return voucher_use.purchase_interval_by_flags(
        prepare_features(load(spark, data_dir, "coded_ledger"))
    )


PURCHASE_INTERVAL_BY_FLAGS_SQL = f"""
SELECT state, p_discount, count(*) AS intervals, avg(delta_p) AS mean_days,
       list_sort(list(delta_p))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(delta_p))[(count(*) * 9 + 9) // 10] AS p90_days
FROM {_STATES} WHERE delta_p IS NOT NULL GROUP BY state, p_discount"""


def member_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the features to one row per member."""
    return voucher_use.member_summary(
        prepare_features(load(spark, data_dir, "coded_ledger"))
    )


MEMBER_SUMMARY_SQL = f"""
SELECT member, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (trx_type = 'Activation') AS activations,
       count(*) FILTER (trx_type = 'Purchase') AS purchases,
       coalesce(sum(value) FILTER (trx_type = 'Purchase'), 0)::DECIMAL(28,2) AS spend,
       sum(voucher_act)::DECIMAL(28,2) AS credit_issued,
       count(*) FILTER (p_v_red) AS redeemed_purchases,
       count(*) FILTER (p_v_miss) AS missed_purchases,
       count(*) FILTER (p_v_empty) AS empty_purchases,
       count(*) FILTER (p_discount AND trx_type = 'Purchase') AS discounted_purchases,
       avg(delta_a) AS mean_delta_a, avg(delta_p) AS mean_delta_p
FROM {PREPARED} GROUP BY member"""


def activation_to_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each activation to the member's next purchase."""
    return activations.activation_to_next_purchase(
        load(spark, data_dir, "coded_ledger")
    )


ACTIVATION_TO_NEXT_PURCHASE_SQL = f"""
SELECT a.seq, a.member, a.date, p.seq AS purchase_seq, p.value AS purchase_value,
       (p.date - a.date)::INT AS days_to_purchase
FROM {_ACTIVATIONS} a
ASOF LEFT JOIN (FROM {PURCHASES} QUALIFY seq = min(seq) OVER (PARTITION BY member, date)) p
  ON a.member = p.member AND a.date <= p.date"""


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activations followed by a purchase, a redemption and a repeat visit within 30 days."""
    return activations.activation_funnel(load(spark, data_dir, "coded_ledger"))


ACTIVATION_FUNNEL_SQL = f"""
WITH visits AS (
    SELECT member, date, bool_or(trx_type = 'Redemption') AS redeemed FROM {DATED}
    GROUP BY member, date HAVING bool_or(trx_type = 'Purchase')
), followed AS (
    SELECT a.seq, a.date, a.value, max(v.date) AS last_visit,
           min(v.date) FILTER (v.redeemed) AS first_redemption
    FROM {_ACTIVATIONS} a
    LEFT JOIN visits v ON v.member = a.member AND v.date BETWEEN a.date AND a.date + 30
    WHERE a.value > 0 GROUP BY ALL
)
SELECT date_trunc('month', date)::DATE AS month, value AS voucher_value, count(*) AS activations,
       count(last_visit) AS purchased, count(first_redemption) AS redeemed,
       count(*) FILTER (last_visit > first_redemption) AS came_back
FROM followed GROUP BY ALL"""


def purchase_rate_around_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily purchase rate for the 28 days before and after a voucher activation."""
    return activations.purchase_rate_around_activation(
        load(spark, data_dir, "coded_ledger")
    )


PURCHASE_RATE_AROUND_ACTIVATION_SQL = f"""
WITH targets AS (
    SELECT member, day_offset, date + day_offset AS date
    FROM (SELECT member, date, unnest(range(-28, 29))::INT AS day_offset FROM {_ACTIVATIONS})
), observed AS (
    SELECT day_offset, bought FROM targets
    LEFT JOIN (SELECT DISTINCT member, date, true AS bought FROM {PURCHASES}) USING (member, date)
    WHERE date BETWEEN (SELECT min(date) FROM {DATED}) AND (SELECT max(date) FROM {DATED})
)
SELECT n::INT AS day_offset, count(observed.day_offset) AS activations,
       count(bought) AS with_purchase, count(bought) / nullif(count(observed.day_offset), 0) AS rate
FROM range(-28, 29) offsets(n) LEFT JOIN observed ON observed.day_offset = n GROUP BY n"""
