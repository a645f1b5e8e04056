"""Queries that backfill the streaming jobs by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import cleaning
from tillroll.queries.cleaning import EXTEND_MEMBER_CODES_SQL
from tillroll.queries.sql_parts import (
    ENTRIES,
    LEDGER_COLUMNS,
    PURCHASES,
    RENAMED_DEVICE,
    WITHOUT_RETURNS,
    running_balance_sql,
)
from tillroll.queries.upkeep import APPEND_ROWS_SQL, CORRECTED_LEDGER
from tillroll.sources.scratch import scratch_path
from tillroll.sources.tables import load, table_path
from tillroll.streaming.alerts import OrphanAlerts
from tillroll.streaming.balances import VoucherBalances
from tillroll.streaming.cleaning import StreamCleaning
from tillroll.streaming.corrections import LedgerCorrections
from tillroll.streaming.feeds import StreamJob, replay_as_feed
from tillroll.streaming.ingest import EntryIngest
from tillroll.streaming.spells import PurchaseSpells
from tillroll.streaming.totals import DailyTotals

_DATED_ENTRIES = (
    f"(SELECT * FROM {ENTRIES} WHERE date IS NOT NULL AND value IS NOT NULL)"
)


def _backfill(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    source_df = load(job.spark, data_dir, table_name)
    return job.catch_up(replay_as_feed(source_df, scratch_path(job.spark, "feed")))


def stream_ingest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed of new postings with exactly-once semantics."""
    return _backfill(
        EntryIngest(spark, scratch_path(spark, "store")), data_dir, "new_entries"
    )


STREAM_INGEST_ENTRIES_SQL = (
    f"SELECT *, (posted_at::DATE - date)::INT AS days_late FROM {ENTRIES}"
)


def stream_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw postings as they arrive, quarantining those whose member has no code yet."""
    job = StreamCleaning(
        spark, scratch_path(spark, "store"), table_path(data_dir, "member_codes")
    )
    return _backfill(job, data_dir, "raw_ledger")


STREAM_CLEAN_LEDGER_SQL = f"""
SELECT kept.* REPLACE (code AS member, {RENAMED_DEVICE} AS device)
FROM {WITHOUT_RETURNS} kept JOIN member_codes ON kept.member = member_codes.member"""


def release_held_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed clean ledger after extending the map and releasing quarantined rows."""
    raw_path, base_map_path = (
        table_path(data_dir, name) for name in ("raw_ledger", "member_codes")
    )
    store_path = scratch_path(spark, "store")
    extended_map_path = scratch_path(spark, "member-map")
    _backfill(StreamCleaning(spark, store_path, base_map_path), data_dir, "raw_ledger")
    cleaning.extend_member_codes(spark, raw_path, extended_map_path, base_map_path)
    return cleaning.release_held_back(spark, store_path, extended_map_path).rows


RELEASE_HELD_BACK_SQL = f"""
SELECT kept.* REPLACE (code AS member, {RENAMED_DEVICE} AS device)
FROM {WITHOUT_RETURNS} kept JOIN ({EXTEND_MEMBER_CODES_SQL}) codes ON kept.member = codes.member"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily purchase and voucher totals, updating them as late postings arrive."""
    return _backfill(
        DailyTotals(spark, scratch_path(spark, "store")), data_dir, "new_entries"
    )


STREAM_DAILY_TOTALS_SQL = f"""
SELECT date, count(*) AS entries, count(*) FILTER (trx_type = 'Purchase') AS purchases,
       sum(if(trx_type = 'Purchase', value, 0))::DECIMAL(28,2) AS spend,
       count(DISTINCT member) FILTER (trx_type = 'Purchase') AS buyers,
       sum(if(device = 'Loyalty Voucher' AND value > 0, value, 0))::DECIMAL(28,2) AS issued,
       sum(if(device = 'Loyalty Voucher' AND value < 0, -value, 0))::DECIMAL(28,2) AS spent
FROM {_DATED_ENTRIES} GROUP BY date"""


def stream_voucher_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's current voucher balance from the ledger and the feed."""
    job = VoucherBalances(
        spark, scratch_path(spark, "store"), table_path(data_dir, "coded_ledger")
    )
    return _backfill(job, data_dir, "new_entries")


STREAM_VOUCHER_BALANCE_SQL = f"""
WITH grown AS ({APPEND_ROWS_SQL})
SELECT member, max(opening)::DECIMAL(28,2) AS opening_credit,
       (max(opening) + sum(movement))::DECIMAL(28,2) AS balance, max(date) AS last_date
FROM {running_balance_sql("grown")} GROUP BY member"""


def stream_orphan_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for redemptions with no matching purchase posted within 24 hours."""
    return _backfill(
        OrphanAlerts(spark, scratch_path(spark, "store")), data_dir, "new_entries"
    )


STREAM_ORPHAN_REDEMPTIONS_SQL = f"""
SELECT entry_id, posted_at, member, date, value FROM {_DATED_ENTRIES} r
WHERE trx_type = 'Redemption' AND NOT EXISTS (
    SELECT 1 FROM {_DATED_ENTRIES} p
    WHERE p.trx_type = 'Purchase' AND p.member = r.member AND p.date = r.date
      AND p.posted_at BETWEEN r.posted_at - INTERVAL 24 HOUR AND r.posted_at + INTERVAL 24 HOUR)"""


def stream_purchase_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each member's purchases, starting a new session after a gap of over 30 days."""
    return _backfill(
        PurchaseSpells(spark, scratch_path(spark, "store")), data_dir, "coded_ledger"
    )


STREAM_PURCHASE_SPELLS_SQL = f"""
WITH gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY member ORDER BY date, seq) AS gap FROM {PURCHASES}
)
SELECT member, min(date) AS first_date, max(date) AS last_date, count(*) AS purchases,
       sum(value)::DECIMAL(28,2) AS spend
FROM (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY member ORDER BY date, seq) AS spell
      FROM gaps)
GROUP BY member, spell"""


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into a stored ledger as they arrive and return the corrected rows."""
    ledger_path = table_path(data_dir, "coded_ledger")
    job = LedgerCorrections(spark, scratch_path(spark, "store"), ledger_path)
    return _backfill(job, data_dir, "corrections")


STREAM_APPLY_CORRECTIONS_SQL = f"""
SELECT {LEDGER_COLUMNS}, last_correction_id FROM {CORRECTED_LEDGER} WHERE patched_fields > 0"""
