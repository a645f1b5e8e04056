"""Jobs that apply corrections to the ledger, to a feature run and to stored features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tillroll.concurrency import run_concurrently
from tillroll.functions.discounts import DEFAULT_THRESHOLD
from tillroll.functions.postings import is_redemption
from tillroll.operators.audit import check_balances, check_prepared
from tillroll.operators.edits import (
    append_rows,
    compute_change_set,
    find_invalid_corrections,
    patch_rows,
    filter_by_members,
    get_latest_corrections,
)
from tillroll.operators.features import build_timeline_features, prepare_features
from tillroll.operators.skew import spread_join
from tillroll.plans.jobs import (
    JobResult,
    finish_job,
    validate_disjoint_paths,
    count_by_value,
)
from tillroll.sources.batches import AppendTable, UpsertTable
from tillroll.sources.folders import Folder
from tillroll.sources.schemas import (
    CODED_LEDGER,
    CORRECTIONS,
    NEW_ENTRIES,
    PREPARED_LEDGER,
)
from tillroll.sources.scratch import discarding_intermediates, materialize
from tillroll.sources.tables import read_table, write_table


def patch_ledger(
    spark: SparkSession, ledger_path: str, corrections_path: str, output_dir: str
) -> JobResult:
    """Write the corrected ledger to `patched` and the invalid corrections to `rejected`.

    Invalid corrections never fail the job; the report counts them by problem.
    """
    validate_disjoint_paths(spark, [output_dir], [ledger_path, corrections_path])
    ledger_df = read_table(spark, ledger_path, CODED_LEDGER)
    corrections_df = read_table(spark, corrections_path, CORRECTIONS)
    patched_df, rejected_df = run_concurrently(
        spark,
        lambda: write_table(
            patch_rows(ledger_df, corrections_df), f"{output_dir}/patched"
        ),
        lambda: write_table(
            find_invalid_corrections(ledger_df, corrections_df),
            f"{output_dir}/rejected",
        ),
    )
    return finish_job(
        "patch_ledger", patched_df, invalid=count_by_value(rejected_df, "problem")
    )


@discarding_intermediates()
def prepare_amended_ledger(
    spark: SparkSession,
    ledger_path: str,
    corrections_path: str,
    entries_path: str,
    prepared_path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> JobResult:
    """Apply corrections, append new entries, then compute, validate and write the features.

    A failed check raises `DataQualityError` with the check's name and leaves existing output
    untouched.
    """
    validate_disjoint_paths(
        spark, [prepared_path], [ledger_path, corrections_path, entries_path]
    )
    ledger_df = read_table(spark, ledger_path, CODED_LEDGER)
    patched_df = patch_rows(ledger_df, read_table(spark, corrections_path, CORRECTIONS))
    appended_df = append_rows(patched_df, read_table(spark, entries_path, NEW_ENTRIES))
    amended_df = materialize(appended_df.select(*CODED_LEDGER))

    features_df = materialize(
        build_timeline_features(amended_df, threshold).sorted_rows()
    )
    prepared_df = features_df.where(~is_redemption())
    run_concurrently(
        spark, lambda: check_balances(features_df), lambda: check_prepared(prepared_df)
    )

    output_df = write_table(prepared_df, prepared_path)
    counts = {"rows_in": amended_df.count(), "rows_out": output_df.count()}
    return finish_job("prepare_amended_ledger", output_df, **counts)


def get_restated_table(spark: SparkSession, store_dir: str) -> UpsertTable:
    """Return the prepared ledger that `restate_corrected_features` maintains in `store_dir`."""
    return UpsertTable(spark, f"{store_dir}/prepared", PREPARED_LEDGER, ["seq"])


def merge_changes(
    prepared_table: UpsertTable, batch_id: int, changes_df: DataFrame
) -> None:
    """Apply a change set's upserts and deletes. Idempotent, since it contains full rows."""
    is_delete = col("change") == "delete"
    prepared_table.upsert(
        batch_id, changes_df.where(~is_delete), deleted=changes_df.where(is_delete)
    )


@discarding_intermediates()
def restate_corrected_features(
    spark: SparkSession,
    ledger_path: str,
    corrections_path: str,
    store_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> JobResult:
    """Incrementally apply corrections to a stored prepared ledger and return the change set.

    The first run initializes the store with the features of the uncorrected ledger.
    `corrections_path` holds all corrections to date. Later runs on the same ledger return only the
    effect of newly added corrections, and recompute only the affected members.

    Each change set is written to `changes/<batch>` and is final once that batch is committed to the
    table. If a run is interrupted before the merge, its change set is recomputed.
    """
    validate_disjoint_paths(spark, [store_dir], [ledger_path, corrections_path])
    Folder(spark, store_dir).pin_settings(threshold=threshold)
    ledger_df = read_table(spark, ledger_path, CODED_LEDGER)
    corrections_df = read_table(spark, corrections_path, CORRECTIONS)
    prepared_table = get_restated_table(spark, store_dir)
    if not prepared_table.has(0):
        prepared_table.replace_all(0, prepare_features(ledger_df, threshold))

    batch_id = prepared_table.last_batch() + 1
    applied_table = AppendTable(
        spark, f"{store_dir}/applied", {"correction_id": "bigint"}
    )
    pending_df = materialize(
        corrections_df.join(applied_table.read(), "correction_id", "left_anti")
    )
    members_df = materialize(
        _find_affected_members(ledger_df, corrections_df, pending_df)
    )
    restated_df = prepare_features(
        materialize(_get_corrected_member_rows(members_df, ledger_df, corrections_df)),
        threshold,
    )
    changes_df = compute_change_set(
        prepared_table.read(lambda df: filter_by_members(df, members_df)), restated_df
    )
    change_set_df = write_table(changes_df, f"{store_dir}/changes/{batch_id}")
    merge_changes(prepared_table, batch_id, change_set_df)
    applied_table.append(batch_id, pending_df)

    counts = count_by_value(change_set_df, "change")
    return finish_job(
        "restate_corrected_features", change_set_df, batch=batch_id, changes=counts
    )


def _find_affected_members(
    ledger_df: DataFrame, corrections_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Return each newly corrected row's original member and all it was ever reassigned to."""
    corrected_keys_df = get_latest_corrections(pending_df).select("seq")
    original_members_df = ledger_df.join(corrected_keys_df, "seq", "left_semi").select(
        "member"
    )
    reassignments_df = corrections_df.where(col("field_name") == "member")
    target_members_df = spread_join(
        reassignments_df,
        corrected_keys_df,
        ["seq"],
        "left_semi",
        spread_by="correction_id",
    )
    return original_members_df.union(target_members_df.select("new_value")).distinct()


def _get_corrected_member_rows(
    members_df: DataFrame, ledger_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return the rows that belong to the given members after all corrections are applied."""
    new_member = col("fixes.member.value").alias("moved_to")
    reassignments_df = materialize(
        get_latest_corrections(corrections_df).select("seq", new_member).dropna()
    )
    reassigned_df = ledger_df.join(reassignments_df, "seq", "left").withColumn(
        "member", coalesce("moved_to", "member")
    )
    return patch_rows(
        filter_by_members(reassigned_df, members_df), corrections_df
    ).select(*CODED_LEDGER)
