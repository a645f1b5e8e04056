"""Queries for approximate sketches and machine learning models.

Estimates are tested for accuracy. A model's reference SQL covers only the exact columns that are
returned alongside its estimate.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import daily, members, segments, uplift, visits
from tillroll.queries.sql_parts import DATED, PURCHASES
from tillroll.reports import sketches
from tillroll.sources.scratch import scratch_path
from tillroll.sources.tables import load, write_table

_LAST_PURCHASE = f"(SELECT max(date) FROM {PURCHASES})"
_AGED_PURCHASES = f"(SELECT *, {_LAST_PURCHASE} - date AS age FROM {PURCHASES})"


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per period from stored monthly sketches."""
    sketches_df = sketches.monthly_member_sketches(
        load(spark, data_dir, "coded_ledger")
    )
    return sketches.approx_active_members(
        write_table(sketches_df, scratch_path(spark, "sketches"))
    )


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of purchase value per month and overall."""
    return sketches.approx_purchase_quantiles(load(spark, data_dir, "coded_ledger"))


def approx_heavy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with a large share of ledger rows (heavy hitters), with approximate counts."""
    return sketches.approx_heavy_members(load(spark, data_dir, "coded_ledger"))


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into five segments."""
    return segments.member_segments(load(spark, data_dir, "coded_ledger"))


MEMBER_HABITS_SQL = f"""
SELECT member, count(DISTINCT date) AS visits, avg(value) AS mean_value,
       avg(if(discount > 0, 1, 0)) AS discount_share, min(age)::INT AS recency_days
FROM {_AGED_PURCHASES} GROUP BY member"""


def redemption_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the redemption probability for visits by members with credit in the last 90 days."""
    return visits.redemption_propensity(load(spark, data_dir, "coded_ledger"))


RECENT_CHANCES_TO_REDEEM_SQL = f"""
SELECT v.member, v.date,
       (sum(r.value) FILTER (r.device = 'Loyalty Voucher' AND r.date < v.date))::DECIMAL(28,2)
           AS credit,
       bool_or(r.trx_type = 'Redemption' AND r.date = v.date) AS redeemed
FROM (SELECT DISTINCT member, date FROM {_AGED_PURCHASES} WHERE age < 90) v
JOIN {DATED} r ON r.member = v.member GROUP BY v.member, v.date HAVING credit > 0"""


def next_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of days from one visit to the next, capped at 60."""
    return visits.next_purchase_days(load(spark, data_dir, "coded_ledger"))


RECENT_WAITS_SQL = f"""
SELECT v.member, v.date, least(min(p.date) - v.date, 60)::INT AS actual_days
FROM (SELECT DISTINCT member, date FROM {_AGED_PURCHASES} WHERE age BETWEEN 60 AND 119) v
LEFT JOIN {PURCHASES} p ON p.member = v.member AND p.date > v.date GROUP BY v.member, v.date"""


def lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each member's probability of churn (no purchase in the ledger's last 90 days)."""
    return members.lapse_risk(load(spark, data_dir, "coded_ledger"))


LAPSED_MEMBERS_SQL = f"""
SELECT member, (min(age) FILTER (age >= 90) - 90)::INT AS idle_days, min(age) >= 90 AS lapsed
FROM {_AGED_PURCHASES} GROUP BY member HAVING max(age) >= 90"""


def member_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each member's spend for the ledger's last 90 days."""
    return members.member_spend_forecast(load(spark, data_dir, "coded_ledger"))


SPEND_AROUND_CUTOFF_SQL = f"""
SELECT member, sum(if(age BETWEEN 90 AND 179, value, 0))::DECIMAL(28,2) AS recent_spend,
       sum(if(age < 90, value, 0))::DECIMAL(28,2) AS actual_spend
FROM {_AGED_PURCHASES} GROUP BY member HAVING max(age) >= 90"""


def member_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each member's churn probability and spend for the 90 days after the ledger ends."""
    return members.member_outlook(load(spark, data_dir, "coded_ledger"))


def daily_redemption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily redeemed credit for the ledger's last 28 days."""
    return daily.daily_redemption_forecast(load(spark, data_dir, "coded_ledger"))


RECENT_CREDIT_SPENT_SQL = f"""
SELECT date, sum(if(device = 'Loyalty Voucher' AND value < 0, -value, 0))::DECIMAL(28,2) AS actual
FROM (SELECT max(date) - unnest(range(28))::INT AS date FROM {DATED} HAVING count(*) > 0)
LEFT JOIN {DATED} USING (date) GROUP BY date"""


def redemption_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily redeemed credit for the 28 days after the ledger ends."""
    return daily.redemption_outlook(load(spark, data_dir, "coded_ledger"))


def voucher_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spend uplift in the 28 days after a voucher, versus similar members without one."""
    return uplift.voucher_uplift(load(spark, data_dir, "coded_ledger"))
