"""Test credit expiry against a reference simulation that tracks each voucher individually."""

from collections import Counter

import pytest

from tests.compare import run_sql
from tests.made_up import create_ledger_df
from tillroll.queries.sql_parts import RUNNING_BALANCES
from tillroll.reports.ageing import credit_expiry
from tillroll.sources.tables import load

CREDIT_COLUMNS = ("issued", "spent", "expired", "remaining", "uncovered")


def reference_credit_expiry(movements, last_date, valid_days):
    totals, vouchers = Counter(), []
    for day, amount in sorted(
        movements, key=lambda movement: (movement[0], -movement[1])
    ):
        if amount > 0:
            totals["issued"] += amount
            vouchers.append({"day": day, "left": amount})
            continue
        outstanding = -amount
        for voucher in vouchers:
            if (day - voucher["day"]).days <= valid_days:
                redeemed = min(outstanding, voucher["left"])
                voucher["left"] -= redeemed
                outstanding -= redeemed
                totals["spent"] += redeemed
        totals["uncovered"] += outstanding
    for voucher in vouchers:
        is_valid = (last_date - voucher["day"]).days <= valid_days
        totals["remaining" if is_valid else "expired"] += voucher["left"]
    return tuple(totals[name] for name in CREDIT_COLUMNS)


def by_member(df):
    return {
        row.member: tuple(row[name] for name in CREDIT_COLUMNS) for row in df.collect()
    }


@pytest.mark.parametrize(
    ("folder", "valid_days"),
    [
        ("sample_dir", 180),
        ("awkward_dir", 180),
        ("awkward_dir", 10),
        ("empty_dir", 180),
    ],
)
def test_expiry_matches_reference_simulation(
    request, splitting_spark, folder, valid_days
):
    data_dir = request.getfixturevalue(folder)
    rows = run_sql(
        data_dir, f"SELECT member, date, movement FROM {RUNNING_BALANCES}"
    ).to_pylist()
    last_date = max((row["date"] for row in rows), default=None)
    movements_by_member = {}
    for row in rows:
        if row["movement"]:
            movements_by_member.setdefault(row["member"], []).append(
                (row["date"], row["movement"])
            )

    actual_df = credit_expiry(
        load(splitting_spark, data_dir, "coded_ledger"), valid_days
    )
    assert by_member(actual_df) == {
        member: reference_credit_expiry(movements, last_date, valid_days)
        for member, movements in movements_by_member.items()
    }


def test_credit_is_redeemable_through_last_valid_day(spark):
    rows = """
    in_time 2020-01-02 Activation 10
    in_time 2020-06-30 Purchase 1
    in_time 2020-06-30 Redemption -4
    too_late 2020-01-01 Activation 10
    too_late 2020-06-30 Purchase 1
    too_late 2020-06-30 Redemption -4
    """
    assert by_member(credit_expiry(create_ledger_df(spark, rows))) == {
        "in_time": (10, 4, 0, 6, 0),
        "too_late": (10, 0, 10, 0, 4),
    }
