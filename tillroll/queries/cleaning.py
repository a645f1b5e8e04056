"""Queries for the raw ledger cleaning jobs and their individual steps."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import identity, selection
from tillroll.plans import cleaning
from tillroll.queries.sql_parts import RENAMED_DEVICE, WITHOUT_RETURNS, member_code_sql
from tillroll.sources.scratch import (
    discarding_intermediates,
    intermediate_path,
    materialize,
    scratch_path,
)
from tillroll.sources.tables import load, table_path, write_table


def exclude_trx_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter return transactions out of the raw ledger."""
    return selection.exclude_trx_types(load(spark, data_dir, "raw_ledger"))


EXCLUDE_TRX_TYPES_SQL = f"SELECT * FROM {WITHOUT_RETURNS}"


def recode_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the device names in the raw ledger."""
    return selection.recode_devices(load(spark, data_dir, "raw_ledger"))


RECODE_DEVICES_SQL = f"SELECT * REPLACE ({RENAMED_DEVICE} AS device) FROM raw_ledger"


def member_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mapping from card number to member code used by the cleaning job."""
    return identity.member_id_map(exclude_trx_types(spark, data_dir))


MEMBER_ID_MAP_SQL = f"""
SELECT ordinal, member, {member_code_sql("ordinal", "count(*) OVER ()")} AS code
FROM (SELECT member, row_number() OVER (ORDER BY min(seq)) AS ordinal
      FROM {WITHOUT_RETURNS} GROUP BY member)"""


def latest_member_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five members most recently assigned a code."""
    return identity.latest_member_codes(exclude_trx_types(spark, data_dir))


LATEST_MEMBER_CODES_SQL = (
    f"SELECT * FROM ({MEMBER_ID_MAP_SQL}) ORDER BY ordinal DESC LIMIT 5"
)


def _with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    filtered_df = exclude_trx_types(spark, data_dir)
    return identity.anonymize_members(
        filtered_df, materialize(identity.member_id_map(filtered_df))
    )


def anonymize_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop returns and replace card numbers with member codes. The mapping is not retained."""
    path = intermediate_path(spark)
    with discarding_intermediates():
        return write_table(_with_codes(spark, data_dir), path)


ANONYMIZE_MEMBERS_SQL = f"""
SELECT kept.* REPLACE (codes.code AS member)
FROM {WITHOUT_RETURNS} kept
JOIN ({MEMBER_ID_MAP_SQL}) codes ON kept.member IS NOT DISTINCT FROM codes.member"""


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, including its reports and validation check."""
    raw_path = table_path(data_dir, "raw_ledger")
    return cleaning.clean_ledger(spark, raw_path, scratch_path(spark, "clean")).rows


CLEAN_LEDGER_SQL = (
    f"SELECT * REPLACE ({RENAMED_DEVICE} AS device) FROM ({ANONYMIZE_MEMBERS_SQL})"
)


@discarding_intermediates()
def write_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned ledger to Parquet and read it back, skipping reports and checks."""
    clean_df = selection.recode_devices(_with_codes(spark, data_dir))
    return write_table(clean_df, scratch_path(spark, "clean"))


WRITE_CLEAN_LEDGER_SQL = CLEAN_LEDGER_SQL


def extend_member_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored member mapping with new members from the raw ledger."""
    return cleaning.extend_member_codes(
        spark,
        table_path(data_dir, "raw_ledger"),
        scratch_path(spark, "member-map"),
        first_map_path=table_path(data_dir, "member_codes"),
    ).rows


EXTEND_MEMBER_CODES_SQL = f"""
WITH added AS (
    SELECT member, (SELECT coalesce(max(ordinal), 0) FROM member_codes)
                   + row_number() OVER (ORDER BY min(seq)) AS ordinal
    FROM {WITHOUT_RETURNS}
    WHERE member IS NOT NULL AND member NOT IN (SELECT member FROM member_codes)
    GROUP BY member
)
SELECT member, ordinal, code, false AS is_new FROM member_codes
UNION ALL
SELECT member, ordinal, {member_code_sql("ordinal", "max(ordinal) OVER ()")}, true FROM added"""


def validate_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rule violation for each quarantined raw row."""
    output_dir = scratch_path(spark, "validation")
    return cleaning.validate_raw_ledger(
        spark,
        table_path(data_dir, "raw_ledger"),
        f"{output_dir}/passed",
        f"{output_dir}/quarantine",
    ).rows


VALIDATE_RAW_LEDGER_SQL = """
SELECT seq, 'missing_value' AS problem FROM raw_ledger
WHERE member IS NULL OR date IS NULL OR trx_type IS NULL OR device IS NULL
   OR value IS NULL OR discount IS NULL
UNION ALL
SELECT seq, 'unknown_type' FROM raw_ledger
WHERE trx_type NOT IN ('Activation', 'Purchase', 'Redemption', 'Return')
UNION ALL
SELECT seq, 'unknown_device' FROM raw_ledger
WHERE device NOT IN ('Payment', 'Loyalty', 'Financial Voucher')
UNION ALL
SELECT seq, 'device_mismatch' FROM raw_ledger
WHERE (trx_type = 'Purchase' AND device = 'Financial Voucher')
   OR (trx_type IN ('Activation', 'Redemption') AND device IN ('Payment', 'Loyalty'))
UNION ALL
SELECT seq, 'wrong_sign' FROM raw_ledger
WHERE (trx_type = 'Activation' AND value <= 0) OR (trx_type = 'Redemption' AND value >= 0)"""
