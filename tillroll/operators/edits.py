"""Apply manual field-level corrections and append new postings to a ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, struct, when

from tillroll.functions.parsing import parse_amount, parse_date
from tillroll.operators.ordered import add_row_numbers
from tillroll.operators.skew import fits_broadcast, spread_join
from tillroll.sources.schemas import CODED_LEDGER
from tillroll.sources.scratch import materialize

CORRECTABLE_FIELDS = ("member", "date", "trx_type", "device", "value", "discount")
_PARSERS = {"date": parse_date, "value": parse_amount, "discount": parse_amount}


def _parse_new_value(field: str) -> Column:
    """Return the parsed value if the correction targets `field` and is valid, otherwise null."""
    raw_value = col("new_value")
    parsed_value = _PARSERS[field](raw_value) if field in _PARSERS else raw_value
    return when(col("field_name") == field, parsed_value)


def _has_valid_value() -> Column:
    return greatest(
        *(_parse_new_value(field).isNotNull() for field in CORRECTABLE_FIELDS)
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return one row per corrected `seq`, with a `fixes` struct covering every correctable field.

    Each struct field holds the `correction_id` and parsed `value` of the latest valid correction,
    or null if there is none. An invalid correction never overrides an older valid one.
    """

    def latest_correction(field: str) -> Column:
        value = _parse_new_value(field)
        return F.max(
            when(value.isNotNull(), struct("correction_id", value.alias("value")))
        )

    fixes = struct(
        *(latest_correction(field).alias(field) for field in CORRECTABLE_FIELDS)
    )
    valid_corrections = corrections.where(col("seq").isNotNull() & _has_valid_value())
    return valid_corrections.groupBy("seq").agg(fixes.alias("fixes"))


def find_invalid_corrections(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the corrections that cannot be applied, with the reason in `problem`."""
    target_rows = ledger.join(corrections.select("seq").distinct(), "seq", "left_semi")
    existing_keys = target_rows.select("seq", lit(True).alias("known"))
    is_correctable = coalesce(col("field_name").isin(*CORRECTABLE_FIELDS), lit(False))
    rejection_reason = (
        when(isnull("known"), "unknown_row")
        .when(~is_correctable, "unknown_field")
        .when(isnull("new_value"), "missing_value")
        .when(~_has_valid_value(), "malformed_value")
    )
    return (
        spread_join(
            corrections, existing_keys, ["seq"], "left", spread_by="correction_id"
        )
        .select(*corrections.columns, rejection_reason.alias("problem"))
        .where(col("problem").isNotNull())
    )


def patch_rows(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest valid corrections to the ledger; `patched_fields` counts them per row."""
    fixes = {field: col("fixes")[field] for field in CORRECTABLE_FIELDS}
    return (
        ledger.join(get_latest_corrections(corrections), "seq", "left")
        .withColumns(
            {field: coalesce(fix["value"], field) for field, fix in fixes.items()}
        )
        .withColumn(
            "patched_fields", sum(fix.isNotNull().cast("int") for fix in fixes.values())
        )
        .select(*ledger.columns, "patched_fields")
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Drop exact duplicates caused by redelivery. Entries with different IDs are all kept."""
    return entries.distinct()


def filter_new_entries(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate incoming entries and drop those whose `entry_id` already exists.

    An anti join can only broadcast its right side, so a large history is first filtered to the
    incoming IDs. For a small batch, this scans the history without shuffling it.
    """
    existing_ids = existing.select("entry_id").dropna()
    if not fits_broadcast(existing_ids):
        existing_ids = existing_ids.join(
            incoming.select("entry_id").distinct(), "entry_id", "left_semi"
        )
    return deduplicate_entries(incoming).join(existing_ids, "entry_id", "left_anti")


def assign_entry_seq(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Convert deduplicated entries to ledger rows with their `entry_id` and a new `seq`.

    Numbering continues from the ledger's maximum `seq`, or starts at 0 if the ledger is empty.
    Entries are ordered by `posted_at`, then `entry_id`.
    """
    (max_seq,) = ledger.agg(coalesce(F.max("seq"), lit(-1))).first()
    numbered_entries = add_row_numbers(
        entries, ["posted_at", "entry_id"], "seq", after=max_seq
    )
    return numbered_entries.select(*CODED_LEDGER, "entry_id")


def append_rows(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Append deduplicated entries to the ledger. Existing rows only gain a null `entry_id`."""
    new_rows = assign_entry_seq(ledger, materialize(deduplicate_entries(entries)))
    return ledger.unionByName(new_rows, allowMissingColumns=True)


def filter_by_members(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ledger rows for the given members."""
    return spread_join(ledger, members.select("member"), ["member"], "left_semi")


def compute_change_set(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two versions of a table keyed by `seq`.

    `change` is 'insert', 'update' or 'delete'. Deletes carry the old values; inserts and updates
    carry the new ones.
    """
    value_cols = [name for name in before.columns if name != "seq"]
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        before.select("seq", struct(*value_cols).alias("old"))
        .join(
            after.select("seq", struct(*value_cols).alias("new")), "seq", "full_outer"
        )
        .where(~old.eqNullSafe(new))
        .withColumn("row", coalesce(new, old))
        .select("seq", "row.*", change_type.alias("change"))
    )
