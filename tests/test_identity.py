"""Tests for member codes and anonymized ledger verification. All card numbers are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, when

from tests.made_up import create_arrow_table
from tillroll.functions.codes import member_code
from tillroll.operators import identity
from tillroll.sources.schemas import RAW_LEDGER
from tillroll.sources.scratch import materialize


@pytest.fixture(scope="module")
def source(spark):
    cards_and_values = [
        (700, "1"),
        (300, "2"),
        (700, None),
        (None, "4"),
        (300, "5"),
        (None, "6"),
    ]
    rows = [
        (seq, card, "2020-01-01", "Purchase", "Payment", value, "0")
        for seq, (card, value) in enumerate(cards_and_values)
    ]
    return spark.createDataFrame(create_arrow_table(RAW_LEDGER, rows))


@pytest.fixture(scope="module")
def codes(source):
    return materialize(identity.member_id_map(source))


@pytest.fixture(scope="module")
def copy(source, codes):
    return materialize(identity.anonymize_members(source, codes))


def test_codes_are_assigned_in_order_of_first_appearance(copy):
    assert [row.member for row in copy.orderBy("seq").collect()] == [
        "1",
        "2",
        "1",
        "3",
        "2",
        "3",
    ]


def test_codes_are_zero_padded_but_never_truncated(spark):
    expected = {
        (1, 3): "1",
        (1, 15): "1",
        (1, 150): "01",
        (150, 150): "150",
        (1, 1500): "001",
        (10, 1500): "10",
        (1, 120_000): "00001",
        (10, 120_000): "0010",
        (100, 120_000): "100",
        (1000, 120_000): "1000",
        (119_999, 120_000): "119999",
    }
    actual_df = spark.range(1).select(
        *(member_code(lit(n), lit(max_id)) for n, max_id in expected)
    )
    assert list(actual_df.first()) == list(expected.values())


def test_valid_anonymized_ledger_passes_checksum_and_row_checks(source, copy, codes):
    assert identity.find_checksum_mismatches(
        identity.member_checksums(source), copy, codes
    ).isEmpty()
    assert identity.verify_anonymization(source, copy, codes).isEmpty()


@pytest.mark.parametrize(
    ("seq", "column", "value", "faults", "altered"),
    [
        (1, "value", 9, {(1, "changed_value")}, {"2"}),
        (2, "value", 0, {(2, "changed_value")}, {"1"}),
        (3, "member", "1", {(3, "wrong_code")}, {"1", "3"}),
        (0, "seq", 99, {(0, "lost_row"), (99, "extra_row")}, {"1"}),
    ],
)
def test_checksum_and_row_checks_detect_corruption(
    source, copy, codes, seq, column, value, faults, altered
):
    corrupted_df = copy.withColumn(
        column, when(col("seq") == seq, value).otherwise(col(column))
    )
    violations = identity.verify_anonymization(source, corrupted_df, codes).collect()
    assert {(row.seq, row.problem) for row in violations} == faults
    mismatches = identity.find_checksum_mismatches(
        identity.member_checksums(source), corrupted_df, codes
    ).collect()
    assert {row.code for row in mismatches} == altered
