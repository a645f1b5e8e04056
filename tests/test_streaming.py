"""Streaming jobs recover from interruptions and update stored results when data arrives late.

All card numbers and postings are synthetic.
"""

import random
import shutil
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_table, run_sql
from tests.made_up import make_edge_case_tables, parse_postings, write_rows
from tests.stops import stopped_while_writing
from tillroll.errors import SchemaMismatchError
from tillroll.plans.cleaning import extend_member_codes, release_held_back
from tillroll.queries.catalog import get_query_sql
from tillroll.sources.schemas import CODED_LEDGER, MEMBER_CODES, RAW_LEDGER
from tillroll.sources.tables import table_path
from tillroll.streaming.alerts import OrphanAlerts
from tillroll.streaming.balances import VoucherBalances
from tillroll.streaming.cleaning import StreamCleaning
from tillroll.streaming.corrections import LedgerCorrections
from tillroll.streaming.feeds import Feed
from tillroll.streaming.ingest import EntryIngest
from tillroll.streaming.spells import PurchaseSpells
from tillroll.streaming.totals import DailyTotals

# Query name -> (job class, source table, seed tables, last table written).
JOBS = {
    "stream_ingest_entries": (EntryIngest, "new_entries", [], "entries"),
    "stream_clean_ledger": (
        StreamCleaning,
        "raw_ledger",
        ["member_codes"],
        "held_back",
    ),
    "stream_daily_totals": (DailyTotals, "new_entries", [], "totals"),
    "stream_voucher_balance": (
        VoucherBalances,
        "new_entries",
        ["coded_ledger"],
        "balances",
    ),
    "stream_orphan_redemptions": (OrphanAlerts, "new_entries", [], "alerts"),
    "stream_purchase_spells": (PurchaseSpells, "coded_ledger", [], "spells"),
    "stream_apply_corrections": (
        LedgerCorrections,
        "corrections",
        ["coded_ledger"],
        "ledger",
    ),
}


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that adds a file to the feed, runs the job and returns its result."""
    feed_dir = tmp_path / "feed"

    def write_and_process(job, rows):
        write_rows(
            feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet", job.feed_schema, rows
        )
        return job.catch_up(Feed(str(feed_dir), files_per_batch=1))

    return write_and_process


@pytest.mark.parametrize("name", JOBS)
def test_restart_with_out_of_order_input_matches_sql(
    spark, awkward_dir, tmp_path, deliver, name
):
    job_class, source_table, seed_tables, last_written = JOBS[name]
    rows = make_edge_case_tables()[source_table]
    random.Random(3).shuffle(rows)

    def create_job():
        paths = [table_path(awkward_dir, table) for table in seed_tables]
        return job_class(spark, f"{tmp_path}/store", *paths)

    with stopped_while_writing(f"{last_written}/batch-00000001"):
        deliver(create_job(), rows[::2])
    assert_same_table(
        deliver(create_job(), rows[1::2]), run_sql(awkward_dir, get_query_sql(name))
    )


def test_late_purchase_merges_two_sessions(spark, tmp_path, deliver):
    job = PurchaseSpells(spark, f"{tmp_path}/store")
    rows = parse_postings(
        "a 2020-01-01 Purchase 1\na 2020-03-01 Purchase 2\na 2020-01-31 Purchase 4"
    )
    assert deliver(job, rows[:2]).count() == 2
    sessions = deliver(job, rows[2:]).collect()
    assert list(map(tuple, sessions)) == [
        ("a", date(2020, 1, 1), date(2020, 3, 1), 3, 7)
    ]


def test_alert_is_retracted_only_by_purchase_within_window(spark, tmp_path, deliver):
    def make_entry(entry_id, posted_at, member, trx_type):
        return entry_id, posted_at, member, "2020-01-01", trx_type, None, "5", None

    job = OrphanAlerts(spark, f"{tmp_path}/store")
    redemptions = [
        make_entry(n, "2020-01-01 10:00:00", m, "Redemption")
        for n, m in enumerate("ab")
    ]
    assert deliver(job, redemptions).count() == 2
    purchases = [
        make_entry(2, "2020-01-02 10:00:00", "a", "Purchase"),
        make_entry(3, "2020-01-02 10:00:00.000001", "b", "Purchase"),
    ]
    assert [row.member for row in deliver(job, purchases).collect()] == ["b"]


def test_older_correction_does_not_overwrite_newer_one(spark, tmp_path, deliver):
    ledger_path = write_rows(
        tmp_path / "l.parquet", CODED_LEDGER, parse_postings("a 2020-01-01 Purchase 1")
    )
    job = LedgerCorrections(spark, f"{tmp_path}/store", ledger_path)
    deliver(job, [(5, 0, "value", "5", None)])
    late_rows = [
        (3, 0, "value", "3", None),
        (2, 0, "member", "b", None),
        (9, 0, "value", "nine", None),
    ]
    (row,) = deliver(job, late_rows).collect()
    assert (row.member, row.value, row.last_correction_id) == ("b", 5, 5)
    rejected = job.rejected.read().collect()
    assert [(row.correction_id, row.problem) for row in rejected] == [
        (9, "malformed_value")
    ]


def test_rows_without_member_code_are_quarantined_unchanged(spark, tmp_path, deliver):
    codes_path = write_rows(tmp_path / "codes.parquet", MEMBER_CODES, [(60, 1, "01")])
    job = StreamCleaning(spark, f"{tmp_path}/store", codes_path)
    cases = [(60, "Purchase"), (61, "Purchase"), (None, None), (61, "Return")]
    rows = [
        (n, card, None, trx_type, "Loyalty", "1", "0")
        for n, (card, trx_type) in enumerate(cases)
    ]
    assert [(row.member, row.device) for row in deliver(job, rows).collect()] == [
        ("01", "Payment")
    ]
    quarantined = job.held_back.read().orderBy("seq").collect()
    assert [(row.member, row.device) for row in quarantined] == [
        (61, "Loyalty"),
        (None, "Loyalty"),
    ]


@pytest.mark.parametrize("stopped_at", ["held_back", "clean"])
def test_extending_code_map_before_restart_loses_no_rows(
    spark, tmp_path, deliver, stopped_at
):
    def create_job(*mapped_cards):
        codes = [(card, n, str(n)) for n, card in enumerate(mapped_cards, start=1)]
        path = write_rows(
            tmp_path / f"codes{len(mapped_cards)}.parquet", MEMBER_CODES, codes
        )
        return StreamCleaning(spark, f"{tmp_path}/store", path)

    rows = [
        (card, card, None, "Purchase", "Loyalty", "1", "0") for card in (60, 61, 62)
    ]
    with stopped_while_writing(f"{stopped_at}/batch-00000001"):
        deliver(create_job(60), rows)
    job = create_job(60, 61)
    stored_df = deliver(job, []).select("seq").union(job.held_back.read().select("seq"))
    assert sorted(row.seq for row in stored_df.collect()) == [60, 61, 62]


def test_quarantined_rows_are_released_once_mapped(spark, tmp_path, deliver):
    store_path = f"{tmp_path}/store"
    codes_path = f"{tmp_path}/map"
    cards = [60, 61, None, 61]
    rows = [
        (seq, card, None, "Purchase", "Loyalty", "1", "0")
        for seq, card in enumerate(cards)
    ]
    extend_member_codes(
        spark, write_rows(tmp_path / "first.parquet", RAW_LEDGER, rows[:1]), codes_path
    )
    with pytest.raises(ValueError, match="not the store of a cleaning stream"):
        release_held_back(spark, store_path, codes_path)

    job = StreamCleaning(spark, store_path, codes_path)
    deliver(job, rows[:3])
    extend_member_codes(spark, f"{tmp_path}/feed", codes_path)
    with stopped_while_writing("released/batch-00000000"):
        release_held_back(spark, store_path, codes_path)
    assert release_held_back(spark, store_path, codes_path).report == {
        "released": 1,
        "waiting": 1,
    }
    assert release_held_back(spark, store_path, codes_path).report == {
        "released": 0,
        "waiting": 1,
    }
    clean_rows = deliver(job, rows[3:]).select("seq", "member", "device").collect()
    assert sorted(clean_rows) == [
        (0, "1", "Payment"),
        (1, "2", "Payment"),
        (3, "2", "Payment"),
    ]


def test_store_rejects_different_job_or_settings(spark, tmp_path, deliver):
    store_path = f"{tmp_path}/store"
    deliver(OrphanAlerts(spark, store_path), [])
    for other_job in (
        OrphanAlerts(spark, store_path, hours=1),
        DailyTotals(spark, store_path),
    ):
        with pytest.raises(ValueError, match="was built with"):
            deliver(other_job, [])


def test_accepts_empty_feed_but_rejects_schema_mismatch(spark, tmp_path):
    job = EntryIngest(spark, f"{tmp_path}/store")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "_SUCCESS").touch()
    assert job.catch_up(Feed(str(feed_dir))).isEmpty()
    write_rows(
        feed_dir / "0.parquet", CODED_LEDGER, parse_postings("a 2020-01-01 Purchase 1")
    )
    with pytest.raises(SchemaMismatchError, match="'entry_id' is missing"):
        job.catch_up(Feed(str(feed_dir)))


def test_file_with_wrong_schema_blocks_stream_until_replaced(spark, tmp_path, deliver):
    def make_entry(entry_id):
        return (
            entry_id,
            "2020-01-01 10:00:00",
            "a",
            "2020-01-01",
            "Purchase",
            None,
            "5",
            None,
        )

    job = EntryIngest(spark, f"{tmp_path}/store")
    feed_dir = tmp_path / "feed"
    deliver(job, [make_entry(1)])
    write_rows(
        feed_dir / "1.parquet", CODED_LEDGER, parse_postings("a 2020-01-01 Purchase 1")
    )
    with pytest.raises(SchemaMismatchError, match="1.parquet: 'entry_id' is missing"):
        job.catch_up(Feed(str(feed_dir)))
    write_rows(feed_dir / "1.parquet", job.feed_schema, [make_entry(2)])
    assert sorted(
        row.entry_id for row in job.catch_up(Feed(str(feed_dir))).collect()
    ) == [1, 2]


def test_rejects_store_with_missing_checkpoint(spark, tmp_path, deliver):
    rows = parse_postings("a 2020-01-01 Purchase 1")
    deliver(PurchaseSpells(spark, f"{tmp_path}/store"), rows)
    ignore_checkpoint = shutil.ignore_patterns("checkpoint")
    shutil.copytree(tmp_path / "store", tmp_path / "copy", ignore=ignore_checkpoint)
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        deliver(PurchaseSpells(spark, f"{tmp_path}/copy"), rows)
