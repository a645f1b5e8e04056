"""Queries for voucher credit redemptions, balances and ageing."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import redemptions
from tillroll.queries.sql_parts import (
    RUNNING_BALANCES,
    DATED,
    PURCHASES,
    TIMELINE,
    date_spine_sql,
)
from tillroll.reports import ageing, credit
from tillroll.sources.tables import load


def match_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile redemptions with purchases by member and date."""
    return redemptions.match_redemptions(load(spark, data_dir, "coded_ledger"))


MATCH_REDEMPTIONS_SQL = f"""
WITH days AS (SELECT member, date, trx_type, count(*) AS n, sum(value) AS amount
              FROM {DATED} GROUP BY ALL)
SELECT member, date,
       CASE WHEN p.n IS NULL THEN 'left_only' WHEN r.n IS NULL THEN 'right_only' ELSE 'both' END
           AS side,
       coalesce(r.n, 0) AS redemptions, coalesce(p.n, 0) AS purchases,
       coalesce(r.n * p.n, r.n, p.n) AS pairs,
       coalesce(r.amount, 0)::DECIMAL(28,2) AS redemption_total,
       coalesce(p.amount, 0)::DECIMAL(28,2) AS purchase_total
FROM (FROM days WHERE trx_type = 'Redemption') r
FULL JOIN (FROM days WHERE trx_type = 'Purchase') p USING (member, date)"""


def find_orphan_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redemptions with no same-day purchase, which the feature job drops."""
    return redemptions.find_orphan_redemptions(load(spark, data_dir, "coded_ledger"))


FIND_ORPHAN_REDEMPTIONS_SQL = f"""
SELECT * FROM {DATED} r WHERE trx_type = 'Redemption'
AND NOT EXISTS (SELECT 1 FROM {PURCHASES} p WHERE p.member = r.member AND p.date = r.date)"""


def propose_orphan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the member's nearest purchase date within seven days of each orphan redemption."""
    return redemptions.propose_orphan_dates(load(spark, data_dir, "coded_ledger"))


PROPOSE_ORPHAN_DATES_SQL = f"""
SELECT o.seq, o.member, o.date, o.value, v.date AS proposed_date, (v.date - o.date)::INT AS days_off
FROM ({FIND_ORPHAN_REDEMPTIONS_SQL}) o
LEFT JOIN (SELECT DISTINCT member, date FROM {PURCHASES}) v
  ON v.member = o.member AND v.date BETWEEN o.date - 7 AND o.date + 7
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY abs(v.date - o.date), v.date) = 1"""


def allocate_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each member's redeemed credit pro rata across their same-day purchases."""
    return redemptions.allocate_redemptions(load(spark, data_dir, "coded_ledger"))


ALLOCATE_REDEMPTIONS_SQL = f"""
WITH redeemed AS (
    SELECT member, date, (-sum(value) * 100)::HUGEINT AS cents FROM {DATED}
    WHERE trx_type = 'Redemption' AND device = 'Loyalty Voucher' AND value < 0 GROUP BY ALL
), weighted AS (
    SELECT *, CASE WHEN max(value) OVER (PARTITION BY member, date) > 0
                   THEN (greatest(value, 0)::DECIMAL(28,2) * 100)::HUGEINT ELSE 1 END AS weight
    FROM {PURCHASES} LEFT JOIN redeemed USING (member, date)
), given AS (
    SELECT *, coalesce(cents, 0) * sum(weight) OVER (PARTITION BY member, date ORDER BY seq)
              // sum(weight) OVER (PARTITION BY member, date) AS so_far
    FROM weighted
)
SELECT seq, member, date, value,
       ((so_far - lag(so_far, 1, 0) OVER (PARTITION BY member, date ORDER BY seq))::DECIMAL(28,0)
        * 0.01)::DECIMAL(28,2) AS allocated
FROM given"""


def balance_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the two balance rules for each member."""
    return credit.balance_rule_comparison(load(spark, data_dir, "coded_ledger"))


BALANCE_RULE_COMPARISON_SQL = f"""
SELECT member, max(opening)::DECIMAL(28,2) AS top_up_running,
       max(largest_spend)::DECIMAL(28,2) AS top_up_movement,
       count(*) FILTER (running + largest_spend < 0) AS negative_rows,
       count(*) FILTER (trx_type = 'Purchase') AS purchases,
       count(*) FILTER (trx_type = 'Purchase'
           AND sign(running + opening) <> sign(running + largest_spend)) AS purchases_changed
FROM {RUNNING_BALANCES} GROUP BY member"""


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's point-in-time credit balances with validity dates (SCD Type 2)."""
    return credit.balance_history(load(spark, data_dir, "coded_ledger"))


BALANCE_HISTORY_SQL = f"""
WITH day_ends AS (
    SELECT member, date, running - least(min(running) OVER ({TIMELINE}), 0) AS balance
    FROM {RUNNING_BALANCES} QUALIFY lead(date) OVER ({TIMELINE}) IS DISTINCT FROM date
), changes AS (
    SELECT * FROM day_ends
    QUALIFY lag(balance) OVER (PARTITION BY member ORDER BY date) IS DISTINCT FROM balance
)
SELECT member, date AS valid_from, lead(date) OVER (PARTITION BY member ORDER BY date) AS valid_to,
       balance::DECIMAL(28,2) AS balance
FROM changes"""


def daily_voucher_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outstanding voucher liability at the end of each day."""
    return credit.daily_voucher_liability(load(spark, data_dir, "coded_ledger"))


DAILY_VOUCHER_LIABILITY_SQL = f"""
WITH ledger AS {RUNNING_BALANCES},
moved AS (SELECT member, date, sum(greatest(movement, 0)) AS issued,
                 -sum(least(movement, 0)) AS spent FROM ledger GROUP BY ALL),
member_days AS (
    SELECT member, opening, unnest((SELECT list(date) FROM {date_spine_sql("ledger")})) AS date
    FROM (SELECT DISTINCT member, opening FROM ledger)
), held AS (
    SELECT *, opening + coalesce(sum(issued - spent) OVER (PARTITION BY member ORDER BY date), 0)
              AS balance
    FROM member_days LEFT JOIN moved USING (member, date)
)
SELECT date, coalesce(sum(issued), 0)::DECIMAL(28,2) AS issued,
       coalesce(sum(spent), 0)::DECIMAL(28,2) AS spent,
       sum(balance)::DECIMAL(28,2) AS outstanding, count(*) FILTER (balance > 0) AS holders
FROM held GROUP BY date"""


def member_month_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly voucher statements for each member."""
    return credit.member_month_statements(load(spark, data_dir, "coded_ledger"))


MEMBER_MONTH_STATEMENTS_SQL = f"""
WITH ledger AS {RUNNING_BALANCES},
moves AS (SELECT *, date_trunc('month', date) AS moved_in FROM ledger WHERE movement <> 0),
months AS (
    SELECT member, unnest(generate_series(
               min(moved_in), (SELECT max(date) FROM ledger), INTERVAL 1 MONTH))::DATE AS month
    FROM moves GROUP BY member
)
SELECT member, month,
       (max(moves.opening) + sum(if(moved_in < month, movement, 0)))::DECIMAL(28,2) AS opening,
       sum(if(moved_in = month AND movement > 0, movement, 0))::DECIMAL(28,2) AS issued,
       sum(if(moved_in = month AND movement < 0, -movement, 0))::DECIMAL(28,2) AS spent,
       (max(moves.opening) + sum(if(moved_in <= month, movement, 0)))::DECIMAL(28,2) AS closing
FROM months JOIN moves USING (member) GROUP BY member, month"""


def dormant_credit_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with a positive credit balance and no purchase for more than 90 days."""
    return credit.dormant_credit_members(load(spark, data_dir, "coded_ledger"))


DORMANT_CREDIT_MEMBERS_SQL = f"""
WITH ledger AS {RUNNING_BALANCES}, members AS (
    SELECT member, (max(opening) + sum(movement))::DECIMAL(28,2) AS balance,
           max(date) FILTER (trx_type = 'Purchase') AS last_purchase
    FROM ledger GROUP BY member
)
SELECT *, ((SELECT max(date) FROM ledger) - last_purchase)::INT AS idle_days FROM members
WHERE balance > 0
  AND (last_purchase IS NULL OR last_purchase + 90 < (SELECT max(date) FROM ledger))"""


def voucher_fifo_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each redemption to the issued credit it consumed, in FIFO order."""
    return ageing.voucher_fifo_matching(load(spark, data_dir, "coded_ledger"))


VOUCHER_FIFO_MATCHING_SQL = f"""
WITH ledger AS {RUNNING_BALANCES}, credits AS (
    SELECT member, seq, date, movement AS size, opening + sum(movement) OVER ({TIMELINE}) AS upto
    FROM ledger WHERE movement > 0
    UNION ALL SELECT DISTINCT member, NULL, NULL, opening, opening FROM ledger WHERE opening > 0
), spends AS (
    SELECT member, seq, date, -movement AS size, -sum(movement) OVER ({TIMELINE}) AS upto
    FROM ledger WHERE movement < 0
)
SELECT s.seq AS spend_seq, c.seq AS credit_seq, s.member,
       (least(s.upto, c.upto) - greatest(s.upto - s.size, c.upto - c.size))::DECIMAL(28,2)
           AS amount,
       (s.date - c.date)::INT AS days_held
FROM spends s JOIN credits c
  ON s.member = c.member AND c.upto - c.size < s.upto AND s.upto - s.size < c.upto"""


def credit_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each member's credit expires if vouchers are valid for 180 days."""
    return ageing.credit_expiry(load(spark, data_dir, "coded_ledger"))
