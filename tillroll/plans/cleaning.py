"""Jobs that validate and clean a raw ledger and maintain its member map."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    size,
    struct,
    zeroifnull,
)

from tillroll.concurrency import run_concurrently
from tillroll.errors import require_no_violations
from tillroll.functions.postings import is_return
from tillroll.operators import accounts, profile
from tillroll.operators.identity import (
    find_checksum_mismatches,
    anonymize_members,
    extend_member_map,
    assign_member_codes,
    member_checksums,
    verify_anonymization,
)
from tillroll.operators.returns import RETURN_DAYS, pair_returns, drop_return_pairs
from tillroll.operators.selection import exclude_trx_types, recode_devices
from tillroll.operators.validation import with_validation_problems
from tillroll.plans.jobs import (
    JobResult,
    finish_job,
    validate_disjoint_paths,
    count_by_value,
)
from tillroll.sources.member_maps import member_map_table, read_member_map
from tillroll.sources.schemas import CARD_SWAPS, CODED_LEDGER, RAW_LEDGER
from tillroll.sources.scratch import discarding_intermediates, materialize
from tillroll.sources.tables import read_table, write_table
from tillroll.streaming.cleaning import StreamCleaning


@discarding_intermediates()
def clean_ledger(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    map_path: str | None = None,
    labels_path: str | None = None,
) -> JobResult:
    """Drop returns, recode devices, replace card numbers with codes and write the clean ledger.

    The member map, which reverses the anonymization, is only written if `map_path` is set. Counts
    per type and device before and after cleaning are written to `labels_path`, which defaults to
    `_labels` in the clean ledger's directory, where ledger readers ignore it. No output is written
    unless the checksums confirm that each member's values are unchanged under that member's code.
    """
    validate_disjoint_paths(
        spark,
        [path for path in (clean_path, map_path, labels_path) if path],
        [raw_path],
    )
    labels_path = labels_path or f"{clean_path}/_labels"
    raw_df = read_table(spark, raw_path, RAW_LEDGER)
    filtered_df = raw_df.transform(exclude_trx_types).transform(recode_devices)

    date_range_aggs = F.min("date").alias("first_date"), F.max("date").alias(
        "last_date"
    )
    null_count_aggs = (
        count_if(isnull(col_name)).alias(f"null_{col_name}") for col_name in RAW_LEDGER
    )
    members = materialize(
        member_checksums(
            raw_df,
            ~is_return(),
            count("*").alias("rows_in"),
            *date_range_aggs,
            *null_count_aggs,
        )
    )
    retained_members_df = members.where(col("rows") > 0)
    member_map_df, metrics = run_concurrently(
        spark,
        lambda: materialize(assign_member_codes(retained_members_df)),
        lambda: _collect_raw_metrics(members),
    )
    staged_df = materialize(anonymize_members(filtered_df, member_map_df))
    value_counts_df = profile.profile_tables(
        {"raw": raw_df, "clean": staged_df}, profile.value_counts
    )
    mismatch_count, label_counts_df = run_concurrently(
        spark,
        lambda: find_checksum_mismatches(
            retained_members_df, staged_df, member_map_df
        ).count(),
        lambda: materialize(value_counts_df.drop("share")),
    )
    require_no_violations(member_values_unchanged=mismatch_count)

    clean_df = write_table(staged_df, clean_path)
    if map_path:
        write_table(member_map_df, map_path)
    write_table(label_counts_df, labels_path)
    return finish_job("clean_ledger", clean_df, **metrics, labels_path=labels_path)


def _collect_raw_metrics(members: DataFrame) -> dict[str, Any]:
    def sum_or_zero(col_name: str) -> Column:
        return zeroifnull(F.sum(col_name))

    metrics_df = members.agg(
        sum_or_zero("rows_in").alias("rows_in"),
        sum_or_zero("rows").alias("rows_out"),
        count("member").alias("members"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        struct(
            *(
                sum_or_zero(f"null_{col_name}").alias(col_name)
                for col_name in RAW_LEDGER
            )
        ).alias("nulls"),
    )
    return metrics_df.first().asDict(recursive=True)


def verify_clean_ledger(
    spark: SparkSession, raw_path: str, clean_path: str, map_path: str, faults_path: str
) -> JobResult:
    """Reconcile a clean ledger with its raw source and write any missing, extra or changed rows."""
    validate_disjoint_paths(spark, [faults_path], [raw_path, clean_path, map_path])
    source_df = exclude_trx_types(read_table(spark, raw_path, RAW_LEDGER))
    clean_df = read_table(spark, clean_path, CODED_LEDGER)
    member_map_df = read_member_map(spark, map_path)
    mismatches_df = write_table(
        verify_anonymization(source_df, clean_df, member_map_df), faults_path
    )
    return finish_job(
        "verify_clean_ledger",
        mismatches_df,
        faults=count_by_value(mismatches_df, "problem"),
    )


def validate_raw_ledger(
    spark: SparkSession, raw_path: str, passed_path: str, quarantine_path: str
) -> JobResult:
    """Split a raw ledger into valid rows and quarantined rows with their validation problems.

    The result has one row for each quarantined `seq` and `problem`.
    """
    validate_disjoint_paths(spark, [passed_path, quarantine_path], [raw_path])
    raw_df = read_table(spark, raw_path, RAW_LEDGER)
    checked_df = with_validation_problems(raw_df)
    is_valid = size("problems") == 0
    valid_df, quarantined_df = run_concurrently(
        spark,
        lambda: write_table(checked_df.where(is_valid).drop("problems"), passed_path),
        lambda: write_table(checked_df.where(~is_valid), quarantine_path),
    )

    counts = {
        "rows_in": raw_df.count(),
        "passed": valid_df.count(),
        "quarantined": quarantined_df.count(),
    }
    require_no_violations(
        rows_add_up=abs(counts["rows_in"] - counts["passed"] - counts["quarantined"])
    )
    problems_df = quarantined_df.select("seq", explode("problems").alias("problem"))
    return finish_job("validate_raw_ledger", problems_df, **counts)


@discarding_intermediates()
def merge_swapped_cards(
    spark: SparkSession, raw_path: str, swaps_path: str, merged_path: str
) -> JobResult:
    """Write a raw ledger with each group of swapped cards mapped to its lowest card number."""
    validate_disjoint_paths(spark, [merged_path], [raw_path, swaps_path])
    raw_df = read_table(spark, raw_path, RAW_LEDGER)
    swaps_df = read_table(spark, swaps_path, CARD_SWAPS)
    merged_df = write_table(accounts.merge_swapped_cards(raw_df, swaps_df), merged_path)
    return finish_job(
        "merge_swapped_cards",
        merged_df,
        rows_in=raw_df.count(),
        rows_out=merged_df.count(),
    )


@discarding_intermediates()
def net_of_returns(
    spark: SparkSession,
    raw_path: str,
    netted_path: str,
    pairs_path: str,
    days: int = RETURN_DAYS,
) -> JobResult:
    """Write a raw ledger without fully returned purchases and their matching returns.

    Cleaning drops a return but keeps its purchase, which then counts as a visit and as spend. Run
    this job first to avoid that. The removed purchase-return pairs are written to `pairs_path`.
    """
    validate_disjoint_paths(spark, [netted_path, pairs_path], [raw_path])
    raw_df = read_table(spark, raw_path, RAW_LEDGER)
    pairs_df = write_table(pair_returns(raw_df, days), pairs_path)
    netted_df = write_table(drop_return_pairs(raw_df, pairs_df), netted_path)

    rows_in, rows_out, pair_count = run_concurrently(
        spark, raw_df.count, netted_df.count, pairs_df.count
    )
    require_no_violations(two_rows_per_pair=abs(rows_in - rows_out - 2 * pair_count))
    return finish_job(
        "net_of_returns",
        netted_df,
        rows_in=rows_in,
        rows_out=rows_out,
        pairs=pair_count,
    )


@discarding_intermediates()
def extend_member_codes(
    spark: SparkSession, raw_path: str, map_dir: str, first_map_path: str | None = None
) -> JobResult:
    """Assign the next available codes to the ledger's new members, preserving existing codes.

    Each run writes a full new version of the map to `map_dir`, so an interrupted run leaves the
    previous version in effect. If no version exists yet, the job starts from the map at
    `first_map_path`, or from an empty map if that is not set.
    """
    validate_disjoint_paths(spark, [map_dir], [raw_path])
    map_table = member_map_table(spark, map_dir)
    version = map_table.last_batch() + 1
    if version == 0 and first_map_path:
        member_map_df = read_member_map(spark, first_map_path)
    else:
        member_map_df = map_table.read()
    filtered_df = exclude_trx_types(read_table(spark, raw_path, RAW_LEDGER))
    map_table.replace_all(version, extend_member_map(member_map_df, filtered_df))

    extended_df = map_table.read()
    member_count, added_count = extended_df.agg(count("*"), count_if("is_new")).first()
    return finish_job(
        "extend_member_codes",
        extended_df,
        version=version,
        members=member_count,
        added=added_count,
    )


def release_held_back(spark: SparkSession, store_dir: str, map_path: str) -> JobResult:
    """Append a cleaning stream's held-back rows to its clean ledger if they now have a member code.

    Run this job after extending the member map. It is idempotent: no row is released twice.
    """
    store = StreamCleaning(spark, store_dir, map_path)
    if not store.held_back.has(1):
        raise ValueError(f"{store_dir} is not the store of a cleaning stream")
    released_count = store.release().count()
    pending_count = store.waiting().count()
    return finish_job(
        "release_held_back",
        store.read(),
        released=released_count,
        waiting=pending_count,
    )
