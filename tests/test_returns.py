"""Tests for matching returns to purchases, using a stack-based (LIFO) reference implementation."""

import pyarrow.parquet as pq
import pytest

from tests.made_up import write_rows
from tillroll.operators.returns import pair_returns
from tillroll.plans.cleaning import net_of_returns
from tillroll.sources.schemas import RAW_LEDGER
from tillroll.sources.tables import load


def reference_match_returns(rows, max_days):
    valid_rows = (
        row
        for row in rows
        if None not in (row.member, row.date, row.trx_type, row.value)
    )
    unmatched_purchases = {}
    for row in sorted(valid_rows, key=lambda row: (row.date, row.trx_type, row.seq)):
        if row.trx_type == "Purchase" and row.value > 0:
            unmatched_purchases.setdefault((row.member, row.value), []).append(row)
        elif row.trx_type == "Return":
            stack = unmatched_purchases.get((row.member, -row.value))
            if stack and (row.date - stack[-1].date).days <= max_days:
                yield row.seq, stack.pop().seq


@pytest.mark.parametrize(
    ("folder", "days"), [("sample_dir", 90), ("awkward_dir", 90), ("awkward_dir", 10)]
)
def test_pairs_match_reference_implementation(request, splitting_spark, folder, days):
    raw_df = load(splitting_spark, request.getfixturevalue(folder), "raw_ledger")
    actual = pair_returns(raw_df, days).select("return_seq", "purchase_seq").collect()
    assert actual and sorted(map(tuple, actual)) == sorted(
        reference_match_returns(raw_df.collect(), days)
    )


def test_purchase_matches_at_most_one_return(spark, tmp_path):
    # Synthetic postings for one card: two equal purchases with three full returns,
    # then one purchase with a partial return.
    values = ["9", "9", "-9", "-9", "-9", "20", "-5"]
    rows = [
        (
            seq,
            60,
            "2024-01-02",
            "Return" if "-" in value else "Purchase",
            "Payment",
            value,
            "0",
        )
        for seq, value in enumerate(values)
    ]
    raw_path = write_rows(tmp_path / "raw.parquet", RAW_LEDGER, rows)
    result = net_of_returns(spark, raw_path, f"{tmp_path}/netted", f"{tmp_path}/pairs")
    assert sorted(row.seq for row in result.rows.collect()) == [4, 5, 6]
    assert result.report == {"rows_in": 7, "rows_out": 3, "pairs": 2}
    pairs = pq.read_table(tmp_path / "pairs").to_pylist()
    assert {pair["return_seq"]: pair["purchase_seq"] for pair in pairs} == {2: 1, 3: 0}
