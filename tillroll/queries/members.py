"""Queries for member retention and spending."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.sql_parts import (
    DATED,
    PURCHASES,
    date_spine_sql,
    discount_flag_sql,
)
from tillroll.reports import retention, spending
from tillroll.sources.tables import load

_VISITS = f"(SELECT member, date, count(*) AS n, sum(value) AS spend FROM {PURCHASES} GROUP BY ALL)"


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves for the number of days until the next purchase."""
    return retention.repurchase_survival(load(spark, data_dir, "coded_ledger"))


REPURCHASE_SURVIVAL_SQL = f"""
WITH visits AS (
    SELECT date, lead(date) OVER (PARTITION BY member ORDER BY date) AS back,
           EXISTS (SELECT 1 FROM {DATED} r WHERE r.trx_type = 'Redemption'
                   AND r.member = v.member AND r.date = v.date) AS redeemed
    FROM {_VISITS} v
), durations AS (
    SELECT *, (coalesce(back, max(date) OVER ()) - date)::INT AS days FROM visits
), steps AS (
    SELECT redeemed, days,
           (SELECT count(*) FROM durations o WHERE o.redeemed = d.redeemed AND o.days >= d.days)
               AS at_risk,
           count(*) AS comebacks
    FROM durations d WHERE back IS NOT NULL GROUP BY redeemed, days
)
SELECT *, product(1 - comebacks / at_risk) OVER (PARTITION BY redeemed ORDER BY days) AS survival
FROM steps"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for each first-purchase cohort."""
    return retention.cohort_retention(load(spark, data_dir, "coded_ledger"))


COHORT_RETENTION_SQL = f"""
WITH bought AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY member))::DATE AS cohort
    FROM {PURCHASES}
), grid AS (
    SELECT cohort, count(DISTINCT member) AS cohort_size,
           unnest(range(date_diff('month', cohort, (SELECT max(date) FROM bought)) + 1))::INT
               AS months_since
    FROM bought GROUP BY cohort
)
SELECT g.cohort, months_since, cohort_size, count(DISTINCT member) AS active_members,
       coalesce(sum(value), 0)::DECIMAL(28,2) AS spend, active_members / cohort_size AS retention
FROM grid g LEFT JOIN bought b
  ON b.cohort = g.cohort AND date_diff('month', b.cohort, b.date) = months_since
GROUP BY g.cohort, months_since, cohort_size"""


def rolling_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per day and over rolling 30- and 365-day windows ending that day."""
    return retention.rolling_active_members(load(spark, data_dir, "coded_ledger"))


ROLLING_ACTIVE_MEMBERS_SQL = f"""
SELECT c.date, count(*) FILTER (v.date = c.date AND v.date = v.joined) AS new_members,
       count(DISTINCT member) FILTER (v.date = c.date) AS active_1,
       count(DISTINCT member) FILTER (v.date > c.date - 30) AS active_30,
       count(DISTINCT member) AS active_365
FROM {date_spine_sql(PURCHASES)} c
LEFT JOIN (SELECT *, min(date) OVER (PARTITION BY member) AS joined FROM {_VISITS}) v
  ON v.date <= c.date AND v.date > c.date - 365
GROUP BY c.date"""


def trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase, aggregate the member's purchases over the prior 30, 90 and 365 days."""
    return spending.trailing_spend(load(spark, data_dir, "coded_ledger"))


_TRAILING_FIGURES = ", ".join(
    f"""sum(if(v.date - e.date <= {days}, e.n, 0))::BIGINT AS purchases_{days},
        sum(if(v.date - e.date <= {days}, e.spend, 0))::DECIMAL(28,2) AS spend_{days}"""
    for days in (30, 90, 365)
)

TRAILING_SPEND_SQL = f"""
SELECT seq, figures.* FROM {PURCHASES} p JOIN (
    SELECT v.member, v.date, {_TRAILING_FIGURES}, (v.date - max(e.date))::INT AS days_since_previous
    FROM {_VISITS} v LEFT JOIN {_VISITS} e ON e.member = v.member AND e.date < v.date
    GROUP BY v.member, v.date
) figures ON p.member = figures.member AND p.date = figures.date"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each member from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return spending.rfm_scores(load(spark, data_dir, "coded_ledger"))


RFM_SCORES_SQL = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT member, (max(max(date)) OVER () - max(date))::INT AS recency_days,
             count(DISTINCT date) AS visits, sum(value)::DECIMAL(28,2) AS spend
      FROM {PURCHASES} GROUP BY member)"""


def top_members_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten members by spend, with their rank in the previous month."""
    return spending.top_members_by_month(load(spark, data_dir, "coded_ledger"))


TOP_MEMBERS_BY_MONTH_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend DESC, member) AS place
    FROM (SELECT date_trunc('month', date)::DATE AS month, member,
                 sum(value)::DECIMAL(28,2) AS spend, count(*) AS purchases
          FROM {PURCHASES} GROUP BY ALL)
)
SELECT p.month, p.place::INT AS place, p.member, p.spend, p.purchases, e.place AS previous_place
FROM placed p LEFT JOIN placed e ON e.member = p.member AND e.month + INTERVAL 1 MONTH = p.month
WHERE p.place <= 10"""


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of spend from the top N% of members, for N from 1 to 100."""
    return spending.spend_concentration(load(spark, data_dir, "coded_ledger"))


SPEND_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT sum(value) AS own, row_number() OVER (ORDER BY sum(value) DESC) AS place
    FROM {PURCHASES} GROUP BY member
), sizes AS (
    SELECT pct::INT AS top_pct, (pct * (SELECT count(*) FROM ranked) + 99) // 100 AS members
    FROM range(1, 101) percents(pct)
)
SELECT top_pct, members, sum(own)::DECIMAL(28,2) AS spend, min(own)::DECIMAL(28,2) AS lowest_spend,
       sum(own)::DOUBLE / nullif((SELECT sum(own) FROM ranked), 0)::DOUBLE AS share
FROM sizes JOIN ranked ON place <= members GROUP BY top_pct, members"""


def purchase_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw purchases by month, payment device and sale or return, with all subtotals."""
    return spending.purchase_mix_cube(load(spark, data_dir, "raw_ledger"))


PURCHASE_MIX_CUBE_SQL = """
SELECT coalesce(m, 'all') AS month, coalesce(d, 'all') AS device_group, coalesce(k, 'all') AS kind,
       count(*) AS purchases, count(DISTINCT member) AS members,
       sum(value)::DECIMAL(28,2) AS value_total,
       coalesce(sum(discount), 0)::DECIMAL(28,2) AS discount_total
FROM (SELECT *, strftime(date, '%Y-%m') AS m, if(value < 0, 'return', 'sale') AS k,
             if(device IN ('Loyalty', 'Payment'), device, 'other') AS d
      FROM raw_ledger WHERE trx_type = 'Purchase' AND date IS NOT NULL AND value IS NOT NULL)
GROUP BY CUBE (m, d, k) HAVING count(*) > 0"""


def discount_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the purchases flagged as discounted at thresholds from 5% to 50%."""
    return spending.discount_threshold_sweep(load(spark, data_dir, "coded_ledger"))


DISCOUNT_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT {percent} AS threshold_pct, count(*) AS purchases, count(DISTINCT member) AS members,
               coalesce(sum(discount), 0)::DECIMAL(28,2) AS discount_total,
               count(*) / nullif((SELECT count(*) FROM {PURCHASES}), 0) AS share
        FROM {PURCHASES} WHERE {discount_flag_sql(f"{percent}::DOUBLE / 100")}"""
    for percent in range(5, 51, 5)
)
