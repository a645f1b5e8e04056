"""Ledger maintenance queries: applying corrections and loading new postings."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import edits
from tillroll.plans import amending, monthly, refreshing
from tillroll.queries.sql_parts import ENTRIES, LEDGER_COLUMNS, PREPARED, prepared
from tillroll.sources.scratch import scratch_path
from tillroll.sources.tables import load, table_path


def _table_paths(data_dir: str, *table_names: str) -> list[str]:
    return [table_path(data_dir, name) for name in table_names]


def patch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the valid corrections to the ledger."""
    input_paths = _table_paths(data_dir, "coded_ledger", "corrections")
    return amending.patch_ledger(spark, *input_paths, scratch_path(spark, "patch")).rows


CORRECTED_LEDGER = r"""(
WITH winners AS (
    SELECT * FROM corrections
    WHERE CASE
        WHEN field_name IN ('member', 'trx_type', 'device') THEN new_value IS NOT NULL
        WHEN field_name IN ('value', 'discount')
            THEN regexp_full_match(new_value, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
        WHEN field_name = 'date'
            THEN regexp_full_match(new_value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND year(try_cast(new_value AS DATE)) >= 1900 END
    QUALIFY correction_id = max(correction_id) OVER (PARTITION BY seq, field_name)
), fixes AS (
    SELECT seq, map(list(field_name), list(new_value)) AS fix, count(*) AS fields,
           max(correction_id) AS last_correction_id
    FROM winners GROUP BY seq
)
SELECT seq, coalesce(fix['member'], member) AS member, coalesce(fix['date']::DATE, date) AS date,
       coalesce(fix['trx_type'], trx_type) AS trx_type, coalesce(fix['device'], device) AS device,
       coalesce(fix['value']::DECIMAL(18,2), value) AS value,
       coalesce(fix['discount']::DECIMAL(18,2), discount) AS discount,
       coalesce(fields, 0)::INT AS patched_fields, last_correction_id
FROM coded_ledger LEFT JOIN fixes USING (seq))"""

PATCH_ROWS_SQL = f"SELECT {LEDGER_COLUMNS}, patched_fields FROM {CORRECTED_LEDGER}"


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the new entries and append them to the ledger with new row keys."""
    ledger_df, entries_df = (
        load(spark, data_dir, name) for name in ("coded_ledger", "new_entries")
    )
    return edits.append_rows(ledger_df, entries_df)


_NUMBERED_ENTRIES = f"""(
SELECT (SELECT coalesce(max(seq), -1) FROM coded_ledger)
           + row_number() OVER (ORDER BY posted_at, entry_id) AS seq,
       member, date, trx_type, device, value, discount, entry_id
FROM {ENTRIES})"""

APPEND_ROWS_SQL = f"""
SELECT *, NULL::BIGINT AS entry_id FROM coded_ledger UNION ALL SELECT * FROM {_NUMBERED_ENTRIES}"""


def prepare_amended_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job with validation on the corrected ledger and the new entries."""
    input_paths = _table_paths(data_dir, "coded_ledger", "corrections", "new_entries")
    return amending.prepare_amended_ledger(
        spark, *input_paths, scratch_path(spark, "prepared")
    ).rows


PREPARE_AMENDED_LEDGER_SQL = f"""
WITH amended AS (
    SELECT {LEDGER_COLUMNS} FROM {CORRECTED_LEDGER}
    UNION ALL SELECT {LEDGER_COLUMNS} FROM {_NUMBERED_ENTRIES}
)
SELECT * FROM {prepared("amended")}"""


def refresh_prepared_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a stored prepared ledger with new entries, one month at a time."""
    input_paths = _table_paths(data_dir, "coded_ledger", "new_entries")
    return refreshing.refresh_prepared_ledger(
        spark, *input_paths, scratch_path(spark, "store")
    ).rows


REFRESH_PREPARED_LEDGER_SQL = (
    f"WITH grown AS ({APPEND_ROWS_SQL}) SELECT * FROM {prepared('grown')}"
)


def restate_corrected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared rows that the corrections insert, update or delete."""
    input_paths = _table_paths(data_dir, "coded_ledger", "corrections")
    return amending.restate_corrected_features(
        spark, *input_paths, scratch_path(spark, "store")
    ).rows


RESTATE_CORRECTED_FEATURES_SQL = f"""
WITH was AS {PREPARED}, now AS {prepared(CORRECTED_LEDGER)}
SELECT *, CASE WHEN seq IN (SELECT seq FROM was) THEN 'update' ELSE 'insert' END AS change
FROM (SELECT * FROM now EXCEPT SELECT * FROM was)
UNION ALL
SELECT *, 'delete' FROM was WHERE seq NOT IN (SELECT seq FROM now)"""


def merge_entries_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new entries into a ledger partitioned by month and return the monthly totals."""
    input_paths = _table_paths(data_dir, "coded_ledger", "new_entries")
    return monthly.merge_entries_by_month(
        spark, *input_paths, scratch_path(spark, "months")
    ).rows


MERGE_ENTRIES_BY_MONTH_SQL = f"""
SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS month, count(*) AS row_count,
       count(*) FILTER (added) AS added_rows, count(DISTINCT member) AS members,
       coalesce(sum(value), 0)::DECIMAL(28,2) AS value_total
FROM (SELECT date, member, value, false AS added FROM coded_ledger
      UNION ALL SELECT date, member, value, true FROM {ENTRIES})
GROUP BY 1"""
