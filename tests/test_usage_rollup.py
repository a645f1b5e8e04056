"""Test distinct member counts in the voucher usage rollup. All postings are synthetic."""

from tests.made_up import create_ledger_df
from tests.scans import recorded_rows
from tillroll.operators.features import prepare_features
from tillroll.reports.voucher_use import voucher_usage_rollup


def test_counts_distinct_members_without_expanding_rows_per_period(spark):
    visits = [(str(member), "2023-12-05") for member in range(1000)]
    visits += [
        ("0", "2023-03-01"),
        ("0", "2024-01-01"),
        ("0", "2024-12-01"),
        ("0", "2024-12-02"),
    ]
    rows = [
        (n, *visit, "Purchase", "Payment", "2", "0") for n, visit in enumerate(visits)
    ]
    with recorded_rows(spark, "HashAggregate") as group_counts:
        rollup = voucher_usage_rollup(
            prepare_features(create_ledger_df(spark, rows))
        ).collect()
    assert {row.period: (row.purchases, row.members) for row in rollup} == {
        "2023-03": (1, 1),
        "2023-12": (1000, 1000),
        "2024-01": (1, 1),
        "2024-12": (2, 1),
        "2023": (1001, 1000),
        "2024": (3, 1),
        "all": (1004, 1000),
    }
    assert 0 < max(group_counts) <= len(rows)
