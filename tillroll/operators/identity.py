"""Pseudonymize card numbers with member codes and verify that no other data changed.

A member map reverses the pseudonymization, so store it separately from any shared ledger.
Rows with a null card number are treated as one member.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.codes import member_code
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import null_safe_join, spread_join
from tillroll.sources.schemas import MEMBER_CODES
from tillroll.sources.scratch import materialize


def _first_seq_by_member(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("member").agg(F.min("seq").alias("first_seq"))


def member_checksums(
    ledger: DataFrame, condition: Column | bool = True, *extra_aggs: Column
) -> DataFrame:
    """Compute `first_seq`, `rows` and `checksum` for every member over rows matching `condition`.

    These are enough to assign codes and to verify the pseudonymization, so one shuffle serves both,
    as well as any `extra_aggs`.
    """
    condition = lit(condition)
    return ledger.groupBy("member").agg(
        F.min(when(condition, col("seq"))).alias("first_seq"),
        count_if(condition).alias("rows"),
        bit_xor(when(condition, xxhash64("seq", "value"))).alias("checksum"),
        *extra_aggs,
    )


def assign_member_codes(members_df: DataFrame, after: int = 0) -> DataFrame:
    """Number a materialized member table from `after + 1` by `first_seq` and assign codes."""
    groups = OrderedGroups.of(
        members_df.select("member", "first_seq"), keys=[], order=["first_seq"]
    )
    numbered = groups.with_columns(
        ordinal=groups.row_number() + after,
        highest=groups.overall(F.sum, lit(1)) + after,
    )
    code = member_code(col("ordinal"), col("highest"))
    return numbered.rows.select("ordinal", "member", code.alias("code"))


def member_id_map(ledger: DataFrame) -> DataFrame:
    """Number the members from 1 in order of first appearance and assign each a code."""
    return assign_member_codes(materialize(_first_seq_by_member(ledger)))


def latest_member_codes(ledger: DataFrame, limit: int = 5) -> DataFrame:
    """Return the last `limit` entries of `member_id_map` without numbering every member."""
    members_df = materialize(_first_seq_by_member(ledger))
    member_count = lit(members_df.count()).cast("bigint")
    newest_first = desc("first_seq")
    return (
        members_df.orderBy(newest_first)
        .limit(limit)
        .withColumn(
            "ordinal",
            member_count + 1 - row_number().over(Window.orderBy(newest_first)),
        )
        .select(
            "ordinal", "member", member_code(col("ordinal"), member_count).alias("code")
        )
    )


def extend_member_map(codes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Append the ledger's unmapped card numbers, flagged `is_new`, to the unchanged member map.

    New ordinals continue from the highest existing one, in order of first appearance.
    """
    (max_ordinal,) = codes.agg(coalesce(F.max("ordinal"), lit(0))).first()
    with_member_df = ledger.where(col("member").isNotNull())
    unmapped_df = materialize(
        _first_seq_by_member(with_member_df).join(codes, "member", "left_anti")
    )
    new_codes_df = assign_member_codes(unmapped_df, after=max_ordinal)
    existing_codes_df = codes.select(*MEMBER_CODES, lit(False).alias("is_new"))
    return existing_codes_df.unionByName(new_codes_df.withColumn("is_new", lit(True)))


def with_member_codes(ledger: DataFrame, codes: DataFrame) -> DataFrame:
    """Add a `code` column, which is null for members missing from the map."""
    return spread_join(ledger, codes.select("member", "code"), ["member"], "left")


def anonymize_members(ledger: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace each card number with its code, or with null if it is missing from the map."""
    return (
        with_member_codes(ledger, codes).withColumn("member", col("code")).drop("code")
    )


def find_checksum_mismatches(
    source_checksums: DataFrame, anonymized_df: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the codes whose row count or checksum differs between the source and anonymized data.

    This compares `member_checksums`, so it joins no ledger rows and is cheap enough for every run.
    Use `verify_anonymization` to find the mismatched rows.
    """
    expected_df = null_safe_join(source_checksums, codes, ["member"], "left")
    actual_df = member_checksums(anonymized_df).select(
        "member", -col("rows"), "checksum"
    )
    return (
        expected_df.select("code", "rows", "checksum")
        .union(actual_df)
        .groupBy("code")
        .agg(((F.sum("rows") != 0) | (bit_xor("checksum") != 0)).alias("differs"))
        .where("differs")
        .select("code")
    )


def verify_anonymization(
    source_df: DataFrame, anonymized_df: DataFrame, codes: DataFrame
) -> DataFrame:
    """Compare an anonymized ledger with its source by `seq` and list each mismatch with both values.

    `problem` is 'lost_row', 'extra_row', 'wrong_code' or 'changed_value'. Comparisons are null-safe.
    """
    coded_df = with_member_codes(source_df, codes)
    expected_df = coded_df.select("seq", struct("code", "value").alias("was"))
    actual_df = anonymized_df.select(
        "seq", struct(col("member").alias("code"), "value").alias("now")
    )
    expected, actual = col("was"), col("now")
    is_matched = expected.isNotNull() & actual.isNotNull()
    problems = array(
        when(actual.isNull(), "lost_row"),
        when(expected.isNull(), "extra_row"),
        when(is_matched & ~expected["code"].eqNullSafe(actual["code"]), "wrong_code"),
        when(
            is_matched & ~expected["value"].eqNullSafe(actual["value"]), "changed_value"
        ),
    )
    return (
        expected_df.join(actual_df, "seq", "full_outer")
        .where(~expected.eqNullSafe(actual))
        .select(
            "seq",
            explode(array_compact(problems)).alias("problem"),
            expected["value"].alias("source_value"),
            actual["value"].alias("copy_value"),
        )
    )
