"""Ledger profiling queries: row counts, value distributions, completeness, previews and order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.postings import PURCHASE
from tillroll.operators import profile, selection, timelines
from tillroll.sources.schemas import TABLES
from tillroll.sources.tables import load

LEDGERS = ("raw_ledger", "coded_ledger")


def _profile_ledgers(
    spark: SparkSession, data_dir: str, describe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return profile.profile_tables(
        {name: load(spark, data_dir, name) for name in LEDGERS}, describe
    )


def ledger_size_and_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct member count and date range of each ledger."""
    return _profile_ledgers(spark, data_dir, profile.size_and_period)


LEDGER_SIZE_AND_PERIOD_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT member) AS members,
               min(date) AS first_date, max(date) AS last_date FROM {table}"""
    for table in LEDGERS
)


def ledger_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and distinct member count of each ledger."""
    return _profile_ledgers(spark, data_dir, profile.ledger_size)


LEDGER_SIZE_SQL = (
    f"SELECT table_name, row_count, members FROM ({LEDGER_SIZE_AND_PERIOD_SQL})"
)


def observation_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date of each ledger."""
    return _profile_ledgers(spark, data_dir, profile.observation_period)


OBSERVATION_PERIOD_SQL = f"""
SELECT table_name, first_date, last_date FROM ({LEDGER_SIZE_AND_PERIOD_SQL})"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of every transaction type and device in each ledger."""
    return _profile_ledgers(spark, data_dir, profile.value_counts)


VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS level,
               count(*) AS row_count, count(*) / (SELECT count(*) FROM {table}) AS share
        FROM {table} GROUP BY {column}"""
    for table in LEDGERS
    for column in ("trx_type", "device")
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and non-null count of every column in each ledger."""
    return _profile_ledgers(spark, data_dir, profile.column_profile)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
               replace(lower(typeof(min({column}))), 'varchar', 'string') AS data_type,
               count({column}) AS non_null_count, count(*) - count({column}) AS null_count
        FROM {table}"""
    for table in LEDGERS
    for position, column in enumerate(TABLES[table])
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows in arrival order."""
    return selection.preview_rows(load(spark, data_dir, "coded_ledger"))


PREVIEW_ROWS_SQL = "SELECT * FROM coded_ledger ORDER BY seq LIMIT 5"


def select_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the row key, member and date of every purchase."""
    ledger_df = load(spark, data_dir, "coded_ledger")
    return selection.select_transactions(
        ledger_df, "trx_type", PURCHASE, ["seq", "member", "date"]
    )


SELECT_TRANSACTIONS_SQL = (
    "SELECT seq, member, date FROM coded_ledger WHERE trx_type = 'Purchase'"
)


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers across the sorted ledger and within each member's timeline."""
    return timelines.order_ledger(load(spark, data_dir, "coded_ledger"))


ORDER_LEDGER_SQL = """
SELECT *,
       row_number() OVER (ORDER BY member, date NULLS LAST, trx_type NULLS LAST, seq) AS position,
       row_number() OVER (PARTITION BY member ORDER BY date NULLS LAST, trx_type NULLS LAST, seq)
           AS member_position
FROM coded_ledger"""
