"""Tests that approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.made_up import create_ledger_df
from tillroll.operators.selection import filter_purchases
from tillroll.queries.catalog import QUERIES
from tillroll.reports import sketches
from tillroll.sources.tables import load


@pytest.fixture(
    scope="module", params=["larger_sample_dir", "awkward_dir", "empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


def purchases_by_period(spark, data_dir, get_periods):
    rows_by_period = {}
    for row in (
        filter_purchases(load(spark, data_dir, "coded_ledger")).toArrow().to_pylist()
    ):
        for period in get_periods(row["date"]):
            rows_by_period.setdefault(period, []).append(row)
    return rows_by_period


def test_approx_active_members_within_error_bounds(spark, data_dir):
    rows_by_period = purchases_by_period(
        spark,
        data_dir,
        lambda d: [f"{d:%Y-%m}", f"{d:%Y}-Q{(d.month + 2) // 3}", f"{d:%Y}", "all"],
    )
    actual = QUERIES["approx_active_members"](spark, data_dir).collect()
    assert {row.period: row.purchases for row in actual} == {
        p: len(r) for p, r in rows_by_period.items()
    }
    for row in actual:
        exact_count = len(
            {purchase["member"] for purchase in rows_by_period[row.period]}
        )
        assert row.members == pytest.approx(exact_count, rel=0.03, abs=1)


def test_approx_purchase_quantiles_within_rank_error(spark, data_dir):
    rows_by_period = purchases_by_period(
        spark, data_dir, lambda day: [f"{day:%Y-%m}", "all"]
    )
    values_by_period = {
        period: sorted(row["value"] for row in rows)
        for period, rows in rows_by_period.items()
    }
    actual = QUERIES["approx_purchase_quantiles"](spark, data_dir).collect()
    assert Counter(row.period for row in actual) == dict.fromkeys(values_by_period, 6)
    for row in actual:
        sorted_values = values_by_period[row.period]
        min_rank = bisect_left(sorted_values, row.estimate) + 1
        max_rank = bisect_right(sorted_values, row.estimate)
        tolerance = 0.002 * len(sorted_values) + 1
        assert row.purchases == len(sorted_values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_values) * row.pct / 100
            <= max_rank + tolerance
        )


def test_quantiles_preserve_decimal_precision(spark):
    ledger_df = create_ledger_df(spark, "a 2020-01-01 Purchase 9999999999999999.99")
    estimates = {
        row.estimate for row in sketches.approx_purchase_quantiles(ledger_df).collect()
    }
    assert estimates == {Decimal("9999999999999999.99")}


@pytest.mark.parametrize("layout", ["by_arrival", "by_member", "scattered"])
def test_approx_heavy_hitters_within_error_bounds(spark, data_dir, layout):
    ledger_df = load(spark, data_dir, "coded_ledger")
    exact_counts = Counter(ledger_df.toArrow()["member"].to_pylist())
    total_rows = exact_counts.total()
    df_by_layout = {
        "by_arrival": ledger_df,
        "by_member": ledger_df.orderBy("member"),
        "scattered": ledger_df.repartition(5, F.hash("seq")),
    }
    actual = {
        row.member: row
        for row in sketches.approx_heavy_members(df_by_layout[layout]).collect()
    }
    assert {
        member for member, count in exact_counts.items() if count >= 0.002 * total_rows
    } <= set(actual)
    for member, row in actual.items():
        assert exact_counts[member] >= 0.001 * total_rows
        assert 0 <= exact_counts[member] - row.row_estimate < 0.0005 * total_rows
        assert row.total_rows == total_rows
