"""Test applying a user-defined function to each member's values with `grouped_transform`."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.compare import assert_same_table
from tests.made_up import create_ledger_df, parse_postings, write_data_dir
from tillroll.operators.grouped import grouped_transform
from tillroll.operators.skew import HOT_KEY_ROWS_SETTING
from tillroll.queries.catalog import QUERIES
from tillroll.sources.tables import load

ROWS = """
a 2020-01-03 Purchase 3
b 2020-01-01 Purchase 7
a 2020-01-01 Purchase 1
a 2020-01-03 Activation 2
"""


def test_udf_receives_ordered_values_per_member(either_spark):
    def concat_values(values):
        return [" ".join(f"{value:.0f}" for value in values)] * len(values)

    rows = grouped_transform(
        create_ledger_df(either_spark, ROWS), "value", concat_values, "string"
    ).collect()
    assert {row.seq: row.result for row in rows} == {
        0: "1 2 3",
        1: "7",
        2: "1 2 3",
        3: "1 2 3",
    }


def test_raises_on_result_length_mismatch(spark):
    with pytest.raises(PythonException, match="1 results for 3 values"):
        grouped_transform(
            create_ledger_df(spark, ROWS), "seq", lambda values: [0], "int"
        ).collect()


def test_raises_when_condense_is_inconsistent_with_udf(either_spark, awkward_dir):
    ledger_df = load(either_spark, awkward_dir, "coded_ledger")
    with pytest.raises(PythonException, match="`condense` does not fit the rule"):
        grouped_transform(
            ledger_df, "seq", np.cumsum, "bigint", lambda v: v[-1:]
        ).collect()


def test_shuffles_slice_summaries_of_any_size(spark, splitting_spark, awkward_dir):
    def reverse_values(session, condense):
        ledger_df = load(session, awkward_dir, "coded_ledger")
        return grouped_transform(
            ledger_df, "value", lambda v: v[::-1], "decimal(18,2)", condense
        )

    assert_same_table(
        reverse_values(splitting_spark, list), reverse_values(spark, None)
    )


@pytest.mark.parametrize(("batch_rows", "partitions"), [(1, 1), (2, 3), (10_000, 1)])
def test_null_in_another_group_preserves_integer_precision(
    spark, batch_rows, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    points = expr(f"case member when 'a' then {2**53 + 1} when 'c' then 1 end")
    ledger_df = create_ledger_df(session, f"{ROWS}c 2020-01-01 Purchase 1").withColumn(
        "points", points
    )
    rows = grouped_transform(
        ledger_df, "points", lambda v: list(map(repr, v)), "string"
    ).collect()
    expected = {("a", str(2**53 + 1)), ("b", "None"), ("c", "1")}
    assert {(row.member, row.result) for row in rows} == expected


def test_balances_exceeding_int64_cents_stay_exact(spark, tmp_path):
    rows = parse_postings("a 2020-01-01 Activation 9999999999999999.99\n" * 12)
    data_dir = write_data_dir(tmp_path, {"coded_ledger": rows})
    (max_balance,) = (
        QUERIES["grouped_transform"](spark, data_dir).agg(F.max("result")).first()
    )
    assert max_balance == 12 * Decimal("9999999999999999.99")


def test_null_amounts_are_passed_to_udf_as_none(spark, awkward_dir):
    ledger_df = load(spark, awkward_dir, "coded_ledger")
    result_df = grouped_transform(
        ledger_df, "value", lambda values: values, "decimal(18,2)"
    )
    assert_same_table(
        result_df.selectExpr("seq", "result as value"), ledger_df.select("seq", "value")
    )


def test_result_is_independent_of_key_splitting_and_arrow_batch_size(
    spark, awkward_dir
):
    def compute_cumulative_share(session, condense):
        ledger_df = load(session, awkward_dir, "coded_ledger")
        return grouped_transform(
            ledger_df,
            "seq",
            lambda values: np.cumsum(values) / values.sum(),
            "double",
            condense,
        )

    small_batch_session = spark.newSession()
    small_batch_session.conf.set(HOT_KEY_ROWS_SETTING, "2")
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert_same_table(
        compute_cumulative_share(small_batch_session, lambda values: [values.sum()]),
        compute_cumulative_share(spark, None),
    )
