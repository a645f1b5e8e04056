"""Tests for distinct member counts in the purchase mix cube. All cards and postings are synthetic."""

from tests.made_up import create_arrow_table
from tests.scans import recorded_rows
from tillroll.reports.spending import purchase_mix_cube
from tillroll.sources.schemas import RAW_LEDGER


def test_cube_counts_distinct_members_without_expanding_per_grouping_set(spark):
    purchases = [(card, "2024-01-05", "Payment", "2") for card in range(1000)]
    purchases += [(0, "2024-01-06", "Loyalty", "-1"), (0, "2024-02-01", "Payment", "2")]
    purchases += [(None, "2024-03-01", None, "2")]
    rows = [
        (seq, *purchase[:2], "Purchase", *purchase[2:], "0")
        for seq, purchase in enumerate(purchases)
    ]
    with recorded_rows(spark, "HashAggregate") as agg_row_counts:
        cube_rows = purchase_mix_cube(
            spark.createDataFrame(create_arrow_table(RAW_LEDGER, rows))
        ).collect()
    actual = {tuple(row[:3]): (row.purchases, row.members) for row in cube_rows}
    assert actual["all", "all", "all"] == (1003, 1000)
    assert (
        actual["2024-01", "all", "all"]
        == actual["all", "Payment", "sale"]
        == (1001, 1000)
    )
    assert actual["all", "all", "return"] == (1, 1)
    assert actual["2024-03", "all", "sale"] == actual["all", "other", "all"] == (1, 0)
    assert 0 < max(agg_row_counts) <= 2 * len(rows)
