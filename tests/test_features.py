"""Test prepared ledger features against hand-computed results for synthetic members."""

import math

import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from tests.compare import assert_same_table
from tests.made_up import create_ledger_df
from tillroll.errors import DataQualityError
from tillroll.operators import features
from tillroll.operators.audit import check_balances, check_prepared
from tillroll.operators.features import BalanceRule, prepare_features
from tillroll.sources.tables import load

# This member redeems credit that predates the ledger, redeems a voucher on its issue date, and
# ends with a late-arriving redemption that has no matching purchase.
REGULAR_MEMBER_LEDGER = """
g 2018-01-10 Purchase 40
g 2018-03-09 Purchase 90 10
g 2018-03-09 Redemption -10
g 2018-05-15 Purchase 25.50
g 2018-07-02 Purchase 95 5
g 2018-10-22 Activation 5
g 2018-10-22 Purchase 60 20
g 2018-10-22 Redemption -5
g 2018-12-01 Purchase 12
g 2019-01-05 Activation 5
g 2019-04-09 Purchase 30
g 2019-05-09 Purchase 45 15
g 2019-06-20 Purchase 18
g 2019-08-01 Purchase 70
g 2019-08-01 Redemption -5
g 2018-04-01 Redemption -5
"""

REDEEMS_ISSUED_CREDIT_LEDGER = """
a 2020-01-01 Activation 10
a 2020-01-02 Purchase 50
a 2020-01-02 Redemption -10
a 2020-01-05 Purchase 20
"""

REDEEMS_PRIOR_CREDIT_TWICE_LEDGER = """
b 2020-01-01 Purchase 20
b 2020-01-01 Redemption -5
b 2020-01-02 Purchase 20
b 2020-01-02 Redemption -5
b 2020-01-03 Purchase 20
"""


def collect_by_seq(df, *columns):
    flags = concat_ws(
        "+", *(when(col(f"p_v_{f}"), f) for f in ("red", "miss", "empty"))
    )
    selected_df = df.withColumn("flags", flags).select("seq", *columns)
    return {seq: tuple(values) for seq, *values in selected_df.collect()}


@pytest.mark.parametrize("rule", BalanceRule)
def test_regular_member_features(either_spark, rule):
    prepared_df = prepare_features(
        create_ledger_df(either_spark, REGULAR_MEMBER_LEDGER), rule=rule
    )
    amount_cols = ("voucher_act", "voucher_red", "voucher_cumsum")
    assert collect_by_seq(
        prepared_df, *amount_cols, "delta_a", "delta_p", "flags", "p_discount"
    ) == {
        0: (0, 0, 10, None, 58, "miss", False),
        1: (0, -10, 10, None, 67, "red", True),
        3: (0, 0, 0, None, 48, "empty", False),
        4: (0, 0, 0, None, 112, "empty", False),
        5: (5, 0, 5, 0, None, "", False),
        6: (0, -5, 5, None, 40, "red", True),
        8: (0, 0, 0, None, 129, "empty", False),
        9: (5, 0, 5, 94, None, "", False),
        10: (0, 0, 5, None, 30, "miss", False),
        11: (0, 0, 5, None, 42, "miss", True),
        12: (0, 0, 5, None, 42, "miss", False),
        13: (0, -5, 5, None, None, "red", False),
    }


@pytest.mark.parametrize(
    ("rows", "rule", "expected"),
    [
        (
            REDEEMS_ISSUED_CREDIT_LEDGER,
            "running_min",
            [(10, ""), (10, "red"), (0, "empty")],
        ),
        (
            REDEEMS_ISSUED_CREDIT_LEDGER,
            "min_movement",
            [(20, ""), (20, "red"), (10, "miss")],
        ),
        (
            REDEEMS_PRIOR_CREDIT_TWICE_LEDGER,
            "running_min",
            [(10, "red"), (5, "red"), (0, "empty")],
        ),
        (
            REDEEMS_PRIOR_CREDIT_TWICE_LEDGER,
            "min_movement",
            [(5, "red"), (0, "red+empty"), (-5, "")],
        ),
    ],
)
def test_balance_rule_differences(spark, rows, rule, expected):
    actual = collect_by_seq(
        prepare_features(create_ledger_df(spark, rows), rule=rule),
        "voucher_cumsum",
        "flags",
    )
    assert [actual[seq] for seq in sorted(actual)] == expected


def test_rejects_unknown_balance_rule(spark):
    with pytest.raises(ValueError, match="generous"):
        prepare_features(
            create_ledger_df(spark, REGULAR_MEMBER_LEDGER), rule="generous"
        )


def test_attaches_first_redemption_to_last_purchase_of_day(either_spark):
    rows = """
    c 2020-01-01 Activation 15
    c 2020-01-03 Purchase 30
    c 2020-01-03 Redemption -5
    c 2020-01-03 Purchase 40
    c 2020-01-03 Redemption -10
    """
    assert collect_by_seq(
        prepare_features(create_ledger_df(either_spark, rows)),
        "voucher_red",
        "delta_p",
        "flags",
    ) == {
        0: (0, None, ""),
        1: (0, 0, "miss"),
        3: (-5, None, "red"),
    }


def test_days_after_activation_uses_next_row_of_any_type(spark):
    rows = """
    d 2020-01-01 Activation 5
    d 2020-01-04 Activation 5
    d 2020-01-10 Purchase 20
    d 2020-01-12 Activation 5
    """
    gaps = collect_by_seq(prepare_features(create_ledger_df(spark, rows)), "delta_a")
    assert gaps == {0: (3,), 1: (6,), 2: (None,), 3: (None,)}


def test_drops_all_orphan_duplicates_and_keeps_other_duplicates(spark):
    rows = """
    e 2020-01-01 Redemption -5
    e 2020-01-01 Redemption -5
    f 2020-01-01 Purchase 20
    f 2020-01-01 Purchase 20
    """
    filtered_df = features.drop_orphan_redemptions(create_ledger_df(spark, rows))
    assert sorted(row.seq for row in filtered_df.collect()) == [2, 3]


def test_discount_boundaries(spark):
    cases = [
        ("90", "10", 0.1, True),
        ("90.01", "9.99", 0.0999, False),
        ("2.70", "0.30", 0.09999999999999999, False),
        ("0", "5", 1.0, True),
        ("0", "0", None, False),
        ("-10", "10", math.inf, True),
        ("10", "-10", -math.inf, False),
        ("-50", "10", -0.25, False),
        ("-45", "-5", 0.1, True),
    ]
    rows = "\n".join(
        f"m 2020-01-01 Purchase {value} {discount}" for value, discount, *_ in cases
    )
    flagged_df = features.flag_discounted(
        features.discount_ratio(create_ledger_df(spark, rows))
    )
    actual = [
        (row.discount_pct, row.p_discount)
        for row in flagged_df.orderBy("seq").collect()
    ]
    assert actual == [(ratio, flag) for *_, ratio, flag in cases]


def test_chained_transforms_match_prepare_features(spark, awkward_dir):
    ledger_df = load(spark, awkward_dir, "coded_ledger")
    chained_df = (
        ledger_df.transform(features.drop_orphan_redemptions)
        .transform(features.split_voucher_amounts)
        .transform(features.voucher_balance)
        .transform(features.attach_redemptions)
        .transform(features.days_after_activation)
        .transform(features.days_between_purchases)
        .transform(features.flag_voucher_use)
        .transform(features.flag_discounted, 0.2)
    )
    assert_same_table(chained_df, prepare_features(ledger_df, 0.2))


def test_result_is_independent_of_input_partitioning(splitting_spark, awkward_dir):
    ledger_df = load(splitting_spark, awkward_dir, "coded_ledger")
    assert_same_table(
        prepare_features(ledger_df.repartition(5, "value")), prepare_features(ledger_df)
    )


def test_quality_checks_pass_on_edge_case_data(spark, awkward_dir):
    ledger_df = load(spark, awkward_dir, "coded_ledger")
    check_balances(features.voucher_balance(ledger_df))
    check_prepared(prepare_features(ledger_df))


@pytest.mark.parametrize(
    ("check", "seq", "column", "value", "broken"),
    [
        (check_balances, 9, "trx_type", "Redemption", "no_orphan_redemptions"),
        (check_balances, 3, "voucher_cumsum", -1, "no_negative_balance"),
        (check_prepared, 5, "trx_type", "Redemption", "no_redemption_rows"),
        (check_prepared, 0, "p_v_red", True, "one_voucher_flag_per_purchase"),
        (check_prepared, 4, "delta_p", None, "only_last_purchase_lacks_interval"),
        (check_prepared, 13, "delta_p", 1, "only_last_purchase_lacks_interval"),
    ],
)
def test_error_reports_failed_check_name(spark, check, seq, column, value, broken):
    corrupted_col = when(col("seq") == seq, lit(value)).otherwise(col(column))
    with pytest.raises(DataQualityError, match=broken):
        check(
            prepare_features(create_ledger_df(spark, REGULAR_MEMBER_LEDGER)).withColumn(
                column, corrupted_col
            )
        )
