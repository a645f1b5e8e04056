"""Tests for k-anonymous publishing and inactive account erasure. All card numbers are synthetic."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.made_up import parse_postings, write_data_dir, write_rows
from tests.stops import stopped_while_writing
from tillroll.errors import DataQualityError
from tillroll.operators import privacy
from tillroll.plans.privacy import erase_inactive_accounts, publish_shareable_ledger
from tillroll.sources.schemas import CODED_LEDGER

LEDGER = """
a 2020-01-05 Purchase 7
b 2020-01-05 Purchase 7
c 2020-01-05 Purchase 8
a 2020-01-05 Purchase -3
b 2020-01-05 Purchase -10
d 2020-01-20 Purchase 9.99
e 2020-01-05 Purchase 50
e 2020-01-05 Purchase 50
"""


def test_postings_are_released_at_lowest_k_anonymous_level(
    spark, tmp_path, monkeypatch
):
    ledger_path = write_rows(
        tmp_path / "l.parquet", CODED_LEDGER, parse_postings(LEDGER)
    )
    result = publish_shareable_ledger(
        spark, ledger_path, f"{tmp_path}/out", min_members=2
    )
    assert result.report == {"released": {0: 2, 1: 2, 2: 2}, "withheld": 2}
    assert Counter(
        (row.level, row.date, row.value) for row in result.rows.collect()
    ) == {
        (0, date(2020, 1, 5), 7): 2,
        (1, date(2020, 1, 5), -10): 2,
        (2, date(2020, 1, 1), 0): 2,
    }

    original_coarsen = privacy.coarsen_until_shared
    monkeypatch.setattr(
        privacy, "coarsen_until_shared", lambda df, _: original_coarsen(df, 1)
    )
    with pytest.raises(DataQualityError, match="every_group_is_shared"):
        publish_shareable_ledger(spark, ledger_path, f"{tmp_path}/out", min_members=2)
    assert pq.read_table(tmp_path / "out").num_rows == 6


def test_erasure_recovers_from_interruptions_and_purges_inactive_cards(spark, tmp_path):
    card_activity = [
        (101, "2024-12-31"),
        (102, "2020-01-01"),
        (201, "2024-01-01"),
        (201, None),
        (301, "2024-01-02"),
        (401, "2020-01-01"),
        (None, "2020-01-01"),
    ]
    tables = {
        "raw_ledger": [
            (seq, *row, "Return", None, "1", "0")
            for seq, row in enumerate(card_activity)
        ],
        "member_codes": [(102, 1, "1"), (202, 2, "2"), (501, 3, "3")],
        "card_swaps": [
            (0, 102, 101, "2020-02-01"),
            (1, 201, 202, None),
            (2, None, 401, "2024-06-01"),
            (3, None, None, None),
        ],
    }
    data_dir = write_data_dir(tmp_path / "data", tables)

    def run_erasure():
        rows = erase_inactive_accounts(
            spark, data_dir, f"{tmp_path}/store"
        ).rows.collect()
        return {
            name: sorted(key for table, key in rows if table == name) for name in tables
        }

    for failure_path in ("staged/card_swaps.parquet", "store/raw_ledger.parquet"):
        with stopped_while_writing(failure_path):
            run_erasure()
    retained_keys = {
        "raw_ledger": [0, 1, 4, 5, 6],
        "member_codes": [102],
        "card_swaps": [0, 2, 3],
    }
    assert run_erasure() == retained_keys
    for file in (tmp_path / "store").rglob("part-*.parquet"):
        values = {
            value for row in pq.read_table(file).to_pylist() for value in row.values()
        }
        assert not values & {201, 202, 501}
    assert run_erasure() == retained_keys
