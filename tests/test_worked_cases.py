"""Test reports against hand-computed results on small synthetic ledgers, and check invariants."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import groupby, pairwise

import pytest

from tests.made_up import make_edge_case_tables, parse_postings, write_data_dir
from tillroll.queries.catalog import QUERIES

# Member a spends 3 before receiving any credit, so the opening credit is 3.
# Member b's redemption has no matching purchase.
LEDGER = """
a 2020-01-30 Redemption -3
a 2020-01-30 Purchase 10
a 2020-01-31 Activation 5
a 2020-02-01 Activation 10
a 2020-02-03 Purchase 10
a 2020-02-03 Purchase 20
a 2020-02-03 Redemption -7
a 2020-03-02 Purchase 5
b 2020-01-31 Activation 5
b 2020-02-02 Redemption -5
b 2020-02-03 Purchase 40
"""


def plain(value):
    if isinstance(value, date):
        return f"{value:%m-%d}"
    return float(value) if isinstance(value, Decimal) else value


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, ledger=LEDGER, **tables):
        data_dir = write_data_dir(
            tmp_path, {"coded_ledger": parse_postings(ledger), **tables}
        )
        return {
            tuple(map(plain, row)) for row in QUERIES[name](spark, data_dir).collect()
        }

    return run_query


@pytest.fixture
def awkward(spark, awkward_dir):
    return (
        lambda name, *sort_cols: QUERIES[name](spark, awkward_dir)
        .orderBy(*sort_cols)
        .collect()
    )


def test_fifo_matching_consumes_oldest_credit_first(run):
    expected = {(0, None, "a", 3, None), (6, 2, "a", 5, 3), (6, 3, "a", 2, 2)}
    assert run("voucher_fifo_matching") == expected


def test_daily_redemptions_are_prorated_by_value_to_the_cent(run):
    allocated = {row[0]: row[-1] for row in run("allocate_redemptions")}
    assert allocated == {1: 3, 4: 2.33, 5: 4.67, 7: 0, 10: 0}


def test_balance_history(run):
    assert run("balance_history") == {
        ("a", "01-30", "01-31", 0),
        ("a", "01-31", "02-01", 5),
        ("a", "02-01", "02-03", 15),
        ("a", "02-03", None, 8),
        ("b", "01-31", None, 5),
    }


def test_daily_liability(run):
    days = sorted(run("daily_voucher_liability"))
    assert days[:5] == [
        ("01-30", 0, 3, 0, 0),
        ("01-31", 10, 0, 10, 2),
        ("02-01", 10, 0, 20, 2),
        ("02-02", 0, 0, 20, 2),
        ("02-03", 0, 7, 13, 2),
    ]
    assert (len(days), days[-1]) == (33, ("03-02", 0, 0, 13, 2))


def test_monthly_statements(run):
    assert run("member_month_statements") == {
        ("a", "01-01", 3, 5, 3, 5),
        ("a", "02-01", 5, 10, 7, 8),
        ("a", "03-01", 8, 0, 0, 8),
        ("b", "01-01", 0, 5, 0, 5),
        ("b", "02-01", 5, 0, 0, 5),
        ("b", "03-01", 5, 0, 0, 5),
    }


def test_funnel_includes_day_30_and_excludes_day_31(run):
    assert run("activation_funnel") == {
        ("01-01", 5, 2, 2, 1, 0),
        ("02-01", 10, 1, 1, 1, 1),
    }


def test_survival_counts_censored_visits_as_at_risk(run):
    ledger = f"{LEDGER}c 2020-02-01 Purchase 1\nc 2020-02-11 Purchase 1\nd 2020-02-21 Purchase 1"
    expected = {(True, 4, 2, 1, 0.5), (True, 28, 1, 1, 0), (False, 10, 4, 1, 0.75)}
    assert run("repurchase_survival", ledger) == expected


def test_member_is_active_for_exactly_30_days(run):
    days = run("rolling_active_members", f"{LEDGER}c 2020-02-01 Purchase 1")
    assert len(days) == 33
    assert days >= {
        ("01-30", 1, 1, 1, 1),
        ("01-31", 0, 0, 1, 1),
        ("02-03", 1, 2, 3, 3),
        ("03-01", 0, 0, 3, 3),
        ("03-02", 0, 1, 2, 3),
    }


def test_rfm_ties_get_same_score(run):
    assert run("rfm_scores", f"{LEDGER}c 2020-02-01 Purchase 45") == {
        ("a", 0, 3, 45, 4, 4, 2),
        ("b", 28, 1, 40, 2, 1, 1),
        ("c", 30, 1, 45, 1, 1, 2),
    }


def test_spend_concentration_rounds_member_count_up(run):
    rows = run("spend_concentration", f"{LEDGER}c 2020-02-01 Purchase -5")
    assert len(rows) == 100
    assert rows >= {
        (33, 1, 45, 45, 0.5625),
        (34, 2, 85, 40, 1.0625),
        (67, 3, 80, -5, 1),
    }


def test_flags_outliers_beyond_ten_deviations(run):
    values = {
        "a": [8, 9, 9, 10, 10, 11, 11, 12, 20, 20.01],
        "b": [5] * 9 + [900],
        "c": [1, 2, 900],
    }
    ledger = "\n".join(
        f"{m} 2020-01-01 Purchase {v}" for m in values for v in values[m]
    )
    assert run("purchase_outliers", ledger) == {(9, "a", 20.01, 10, 1)}


def test_links_swapped_cards_through_chains_and_cycles(run):
    raw_rows = [
        (n, card, None, None, None, None, None)
        for n, card in enumerate([9, 9, 3, 8, None])
    ]
    pairs = [(9, 5), (3, 5), (5, 9), (6, 6), (None, 7)]
    swaps = [(n, *pair, None) for n, pair in enumerate(pairs)]
    assert run("link_swapped_cards", raw_ledger=raw_rows, card_swaps=swaps) == {
        *((card, 3, 3, 3) for card in (3, 5, 9)),
        *((6, 6, 1, 0), (7, 7, 1, 0), (8, 8, 1, 1)),
    }


def test_control_totals(run):
    null_features = (None,) * 5
    assert run("control_totals") == {
        ("input", 11, 2, 3, 5, 3, 5, *null_features),
        ("complete", 11, 2, 3, 5, 3, 5, *null_features),
        ("matched", 10, 2, 3, 5, 2, 10, *null_features),
        ("prepared", 8, 2, 3, 5, 0, 20, 3, -10, 1 + 2 + 3, 3, 3),
    }


def test_purchase_sorts_before_same_day_redemption(run):
    positions = {row[0]: row[-2:] for row in run("order_ledger")}
    assert [positions[seq] for seq in (1, 0, 4, 5, 8)] == [
        (1, 1),
        (2, 2),
        (5, 5),
        (6, 6),
        (9, 1),
    ]


def test_matching_counts_pairs_by_day(run):
    assert run("match_redemptions") == {
        ("a", "01-30", "both", 1, 1, 1, -3, 10),
        ("a", "02-03", "both", 1, 2, 2, -7, 30),
        ("a", "03-02", "right_only", 0, 1, 1, 0, 5),
        ("b", "02-02", "left_only", 1, 0, 1, -5, 0),
        ("b", "02-03", "right_only", 0, 1, 1, 0, 40),
    }


def test_fifo_matching_covers_spends_without_overdrawing_credit(awkward):
    value_by_seq = {
        row[0]: Decimal(row[5] or 0) for row in make_edge_case_tables()["coded_ledger"]
    }
    spent = defaultdict(Decimal)
    drawn = defaultdict(Decimal)
    for row in awkward("voucher_fifo_matching", "spend_seq"):
        assert row.amount > 0 and (row.days_held or 0) >= 0
        spent[row.spend_seq] += row.amount
        drawn[row.credit_seq] += row.amount
    assert spent and all(amount == -value_by_seq[seq] for seq, amount in spent.items())
    assert all(
        amount <= value_by_seq[seq] for seq, amount in drawn.items() if seq is not None
    )


def test_liability_reconciles_with_issued_and_spent_amounts(awkward):
    days = awkward("daily_voucher_liability", "date")
    for prev_day, day in pairwise(days):
        assert 0 <= day.outstanding == prev_day.outstanding + day.issued - day.spent
    months = awkward("member_month_statements", "month")
    closing = sum(row.closing for row in months if row.month == months[-1].month)
    assert closing == days[-1].outstanding > 0


def test_balance_intervals_are_contiguous_and_change_value(awkward):
    for _, member_rows in groupby(
        awkward("balance_history", "member", "valid_from"), lambda r: r[0]
    ):
        intervals = list(member_rows)
        assert intervals[-1].valid_to is None and all(
            row.balance >= 0 for row in intervals
        )
        for prev_row, row in pairwise(intervals):
            assert (
                prev_row.valid_to == row.valid_from and prev_row.balance != row.balance
            )
