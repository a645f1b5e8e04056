"""Data quality and privacy queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import accounts, returns
from tillroll.plans import cleaning
from tillroll.plans import privacy as privacy_jobs
from tillroll.queries.sql_parts import PURCHASES
from tillroll.reports import privacy, quality
from tillroll.sources.scratch import scratch_path
from tillroll.sources.tables import load, table_path


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings in the raw ledger."""
    return quality.duplicate_postings(load(spark, data_dir, "raw_ledger"))


DUPLICATE_POSTINGS_SQL = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies,
       member, date, trx_type, device, value, discount
FROM raw_ledger GROUP BY ALL HAVING count(*) > 1"""


def match_returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the member's latest purchase of that amount in the prior 90 days."""
    return returns.match_returns_to_purchases(load(spark, data_dir, "raw_ledger"))


MATCH_RETURNS_TO_PURCHASES_SQL = """
SELECT *, nullif(count(purchase_seq) OVER (PARTITION BY purchase_seq), 0) AS claims FROM (
    SELECT r.seq, r.member, r.date, r.value, p.seq AS purchase_seq,
           (r.date - p.date)::INT AS days_after
    FROM (FROM raw_ledger WHERE trx_type = 'Return') r
    LEFT JOIN (FROM raw_ledger WHERE trx_type = 'Purchase' AND value > 0) p
      ON p.member = r.member AND p.value = -r.value AND p.date BETWEEN r.date - 90 AND r.date
    QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY p.date DESC, p.seq DESC) = 1)"""


def pair_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to purchases one-to-one, so that no purchase is returned twice."""
    return returns.pair_returns(load(spark, data_dir, "raw_ledger"))


PAIR_RETURNS_SQL = """
WITH counted AS (
    SELECT *, abs(value) AS amount, row_number() OVER alike AS place,
           sum(sign(value)) OVER alike AS kept
    FROM raw_ledger
    WHERE date IS NOT NULL
      AND (trx_type = 'Purchase' AND value > 0 OR trx_type = 'Return' AND value < 0)
    WINDOW alike AS (PARTITION BY member, abs(value) ORDER BY date, trx_type, seq)
)
SELECT r.seq AS return_seq, p.seq AS purchase_seq, r.member, r.amount,
       (r.date - p.date)::INT AS days_after
FROM (FROM counted WHERE value < 0) r JOIN (FROM counted WHERE value > 0) p
  ON p.member = r.member AND p.amount = r.amount AND p.place < r.place AND p.kept = r.kept + 1
QUALIFY p.place = max(p.place) OVER (PARTITION BY r.seq) AND days_after <= 90"""


def net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove fully returned purchases and their matching returns from the raw ledger."""
    output_dir = scratch_path(spark, "netting")
    return cleaning.net_of_returns(
        spark,
        table_path(data_dir, "raw_ledger"),
        f"{output_dir}/ledger",
        f"{output_dir}/pairs",
    ).rows


NET_OF_RETURNS_SQL = f"""
SELECT * FROM raw_ledger
WHERE seq NOT IN (SELECT unnest([return_seq, purchase_seq]) FROM ({PAIR_RETURNS_SQL}))"""


def late_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of posting lateness, in days behind the latest date seen so far."""
    return quality.late_row_profile(load(spark, data_dir, "coded_ledger"))


LATE_ROW_PROFILE_SQL = """
SELECT days_late, count(*) AS row_count, count(DISTINCT member) AS members,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT member, greatest(0, max(date) OVER (
                 ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - date)::INT
                 AS days_late
      FROM coded_ledger WHERE date IS NOT NULL)
GROUP BY days_late"""


def purchase_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier purchase amounts per member using the median absolute deviation."""
    return quality.purchase_outliers(load(spark, data_dir, "coded_ledger"))


PURCHASE_OUTLIERS_SQL = f"""
WITH distances AS (
    SELECT seq, member, value, median_value, abs(value::DECIMAL(19,2) - median_value) AS distance
    FROM {PURCHASES} JOIN (
        SELECT member, list_sort(list(value))[(count(*) + 1) // 2] AS median_value
        FROM {PURCHASES} GROUP BY member HAVING count(*) >= 10) USING (member)
)
SELECT seq, member, value, median_value, deviation::DECIMAL(19,2) AS median_deviation
FROM distances JOIN (
    SELECT member, list_sort(list(distance))[(count(*) + 1) // 2] AS deviation
    FROM distances GROUP BY member) USING (member)
WHERE deviation > 0 AND distance > 10 * deviation"""


def extract_test_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract short, complete member timelines that cover the known edge cases."""
    return quality.extract_test_members(load(spark, data_dir, "coded_ledger"))


EXTRACT_TEST_MEMBERS_SQL = """
WITH days AS (
    SELECT member, count(*) FILTER (trx_type = 'Activation') AS a,
           count(*) FILTER (trx_type = 'Purchase') AS p,
           count(*) FILTER (trx_type = 'Redemption') AS r
    FROM coded_ledger WHERE date IS NOT NULL GROUP BY member, date
), shown AS (
    SELECT 'same_day_use' AS test_case, member FROM days WHERE a > 0 AND r > 0
    UNION SELECT 'lone_redemption', member FROM days WHERE r > 0 AND p = 0
    UNION SELECT 'several_redemptions', member FROM days WHERE r > 1 AND p > 0
), chosen AS (
    SELECT test_case, member
    FROM shown JOIN (SELECT member, count(*) AS n FROM coded_ledger GROUP BY member) USING (member)
    WHERE n >= 10 QUALIFY row_number() OVER (PARTITION BY test_case ORDER BY n, member) <= 5
)
SELECT test_case, l.* FROM chosen JOIN coded_ledger l ON l.member = chosen.member"""


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a purchase's quasi-identifiers uniquely identify its member."""
    return privacy.reidentification_risk(load(spark, data_dir, "coded_ledger"))


REIDENTIFICATION_RISK_SQL = " UNION ALL ".join(
    f"""SELECT '{quasi_identifier}' AS known, count(*) AS group_count,
               coalesce(sum(n) FILTER (owners = 1), 0)::BIGINT AS exposed_purchases,
               count(DISTINCT owner) FILTER (owners = 1) AS exposed_members,
               exposed_members / nullif((SELECT count(DISTINCT member) FROM {PURCHASES}), 0)
                   AS exposed_share
        FROM (SELECT count(*) AS n, count(DISTINCT member) AS owners, min(member) AS owner
              FROM {PURCHASES} GROUP BY {group_columns})"""
    for quasi_identifier, group_columns in {
        "date": "date",
        "value": "value",
        "month_value": "year(date), month(date), value",
        "date_value": "date, value",
    }.items()
)


def link_swapped_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group card numbers into accounts using the connected components of the card swaps."""
    raw_df, swaps_df = (
        load(spark, data_dir, name) for name in ("raw_ledger", "card_swaps")
    )
    return accounts.link_swapped_cards(raw_df, swaps_df)


LINK_SWAPPED_CARDS_SQL = """
WITH RECURSIVE links AS (
    SELECT old_member AS one, new_member AS other FROM card_swaps
    UNION SELECT new_member, old_member FROM card_swaps
), reached(member, lower) AS (
    SELECT member, member FROM (SELECT member FROM raw_ledger UNION SELECT one FROM links)
    WHERE member IS NOT NULL
    UNION SELECT other, lower FROM reached JOIN links ON one = member WHERE lower < other
), cards AS (
    SELECT member, min(lower) AS account,
           (SELECT count(*) FROM raw_ledger l WHERE l.member = reached.member) AS n
    FROM reached GROUP BY member
)
SELECT member, account, count(*) OVER (PARTITION BY account) AS cards,
       (sum(n) OVER (PARTITION BY account))::BIGINT AS account_rows
FROM cards"""


def merge_swapped_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each card number in the raw ledger with its account's canonical number."""
    input_paths = (table_path(data_dir, name) for name in ("raw_ledger", "card_swaps"))
    return cleaning.merge_swapped_cards(
        spark, *input_paths, scratch_path(spark, "merged")
    ).rows


MERGE_SWAPPED_CARDS_SQL = f"""
SELECT l.* REPLACE (a.account AS member)
FROM raw_ledger l LEFT JOIN ({LINK_SWAPPED_CARDS_SQL}) a ON a.member = l.member"""


def publish_shareable_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize or suppress coded ledger postings until each matches at least five members."""
    paths = table_path(data_dir, "coded_ledger"), scratch_path(spark, "shareable")
    return privacy_jobs.publish_shareable_ledger(spark, *paths).rows


_IS_SHARED = (
    "count(DISTINCT member) OVER (PARTITION BY date, trx_type, device, value) >= 5"
)

PUBLISH_SHAREABLE_LEDGER_SQL = f"""
WITH exact AS (
    SELECT member, date, trx_type, device, value, 0 AS level, {_IS_SHARED} AS shared
    FROM coded_ledger WHERE date IS NOT NULL AND value IS NOT NULL
), in_tens AS (
    SELECT *, {_IS_SHARED} AS shared
    FROM (SELECT member, date, trx_type, device,
                 try_cast(value::DECIMAL(20,2) - (value % 10 + 10) % 10 AS DECIMAL(18,2)) AS value,
                 1 AS level
          FROM exact WHERE NOT shared)
    WHERE value IS NOT NULL
), in_months AS (
    SELECT *, {_IS_SHARED} AS shared
    FROM (SELECT member, date_trunc('month', date)::DATE AS date, trx_type, device, value, 2
          FROM in_tens WHERE NOT shared)
)
SELECT * EXCLUDE (shared)
FROM (FROM exact UNION ALL FROM in_tens UNION ALL FROM in_months) WHERE shared"""


def erase_inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts inactive for a year and list the retained ledger, member map and swap rows."""
    return privacy_jobs.erase_inactive_accounts(
        spark, data_dir, scratch_path(spark, "kept")
    ).rows


ERASE_INACTIVE_ACCOUNTS_SQL = f"""
WITH named AS (
    SELECT 'raw_ledger' AS table_name, seq AS row_key, member, date FROM raw_ledger
    UNION ALL SELECT 'member_codes', member, member, NULL FROM member_codes
    UNION ALL SELECT 'card_swaps', swap_id, coalesce(old_member, new_member), swap_date
              FROM card_swaps
), dated AS (
    SELECT *, (SELECT max(date) - 365 FROM raw_ledger) AS cutoff
    FROM named LEFT JOIN ({LINK_SWAPPED_CARDS_SQL}) USING (member)
)
SELECT table_name, row_key FROM dated
QUALIFY member IS NULL OR cutoff IS NULL
     OR max(date) OVER (PARTITION BY coalesce(account, member)) > cutoff"""
