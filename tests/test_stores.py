"""Store updates scale with the data they affect, not with the length of the store's history."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_table
from tests.made_up import FIRST_DAY, create_arrow_table, create_ledger_df, write_rows
from tests.scans import recorded_rows, record_scan_row_counts
from tests.stops import stopped_while_writing
from tillroll.operators.features import prepare_features
from tillroll.plans.refreshing import PreparedStore
from tillroll.sources.batches import AppendTable, UpsertTable
from tillroll.sources.schemas import CODED_LEDGER, NEW_ENTRIES
from tillroll.sources.tables import load, table_path
from tillroll.streaming.balances import VoucherBalances
from tillroll.streaming.corrections import LedgerCorrections
from tillroll.streaming.spells import PurchaseSpells
from tillroll.streaming.totals import DailyTotals

PURCHASE = ("Purchase", "Payment", "9", "0")
ENTRY = (-1, "2025-03-01 10:00:00", "1234", "2023-06-15", *PURCHASE)


def get_scanned_partitions(df, table_dir):
    return {Path(file.split(table_dir)[1]).parts[1] for file in df.inputFiles()}


def test_appended_batches_are_compacted_in_tiers(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), {"id": "bigint"}, col("id") % 2, merge_every=2
    )
    for batch_id in range(7):
        if batch_id == 3:
            with stopped_while_writing("merged-00000003-00000004"):
                table.append(batch_id, spark.range(batch_id, batch_id + 1))
            assert table.read().count() == 4
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert sorted(row.id for row in table.read().collect()) == list(range(7))
    assert sorted(row.id for row in table.read(parts=[1]).collect()) == [1, 3, 5]
    assert len(get_scanned_partitions(table.read(), str(tmp_path))) <= 3


def test_small_upserts_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    schema = {"id": "bigint", "batch": "int"}
    table = UpsertTable(
        spark, str(tmp_path), schema, ["id"], col("id") % 2, merge_every=2
    )
    table.replace_all(0, spark.range(6).withColumn("batch", lit(0)))
    for batch_id in range(1, 5):
        updates_df = spark.range(batch_id, batch_id + 1).withColumn(
            "batch", lit(batch_id)
        )
        table.upsert(batch_id, updates_df, deleted=spark.range(batch_id // 2))
    assert sorted(map(tuple, table.read().collect())) == [
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 0),
    ]
    expected = {"snapshot-00000000", "merged-00000004-00000004"}
    assert get_scanned_partitions(table.read(), str(tmp_path)) == expected


@pytest.mark.parametrize(
    ("job_class", "backfill", "row", "stored_in"),
    [
        (VoucherBalances, None, ENTRY, "ledger_runs"),
        (LedgerCorrections, None, (1, 5, "value", "3", None), "ledger"),
        (PurchaseSpells, "coded_ledger", (-1, *ENTRY[2:]), "spells"),
        (DailyTotals, "new_entries", ENTRY, "entries"),
    ],
)
def test_single_row_batch_scans_only_its_partition(
    spark, larger_sample_dir, tmp_path, job_class, backfill, row, stored_in
):
    seed_paths = [] if backfill else [table_path(larger_sample_dir, "coded_ledger")]
    job = job_class(spark, f"{tmp_path}/store", *seed_paths)
    job.fill()
    if backfill:
        job.apply(load(spark, larger_sample_dir, backfill), 1)
    table_dir = tmp_path / "store" / stored_in
    total_rows = sum(
        pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet")
    )
    batch_path = write_rows(tmp_path / "one.parquet", job.feed_schema, [row])
    with record_scan_row_counts(spark, f"{table_dir}/") as scan_counts:
        job.apply(spark.read.parquet(batch_path), 2)
    assert 0 < max(scan_counts) < total_rows / 6


def test_recent_purchase_rewrites_only_tail_of_long_timeline(spark, tmp_path):
    days = [FIRST_DAY + timedelta(day) for day in range(365)]
    store = PreparedStore(spark, str(tmp_path))
    store.open(
        create_ledger_df(
            spark, [(seq, "guest", day, *PURCHASE) for seq, day in enumerate(days)]
        )
    )
    entry = (1, "2024-01-01 10:00:00", "guest", "2024-01-01", *PURCHASE)
    store.apply(spark.createDataFrame(create_arrow_table(NEW_ENTRIES, [entry])))
    assert pq.read_table(tmp_path / "prepared/batch-00000001").num_rows == 31 + 1


def test_batch_too_large_to_broadcast_does_not_shuffle_full_ledger(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    visits = [
        (str(n), FIRST_DAY + timedelta(day)) for n in range(20) for day in range(365)
    ]
    store = PreparedStore(session, str(tmp_path))
    store.open(
        create_ledger_df(
            session, [(seq, *visit, *PURCHASE) for seq, visit in enumerate(visits)]
        )
    )
    posted_at = "2024-01-01 10:00:00"
    entries = [(n, posted_at, str(n), "2024-01-01", *PURCHASE) for n in range(21)]
    entries.append(
        (21, posted_at, "0", "2023-01-02", "Redemption", "Loyalty Voucher", "-4", "0")
    )
    with recorded_rows(
        session, "Exchange", metric="shuffle records written"
    ) as shuffle_counts:
        store.apply(session.createDataFrame(create_arrow_table(NEW_ENTRIES, entries)))
    assert 0 < max(shuffle_counts) < len(visits) / 4
    assert_same_table(
        store.prepared.read(),
        prepare_features(store.ledger.read().select(*CODED_LEDGER)),
    )


def test_incremental_updates_match_full_recompute(spark, tmp_path):
    rng = random.Random(1)

    def generate_posting(start_step, end_step):
        trx_type, device, value = rng.choice(
            [PURCHASE[:3], ("Activation", "Loyalty Voucher", "5")] * 2
            + [
                ("Redemption", "Loyalty Voucher", "-4"),
                ("Adjustment", "Loyalty Voucher", "-6"),
            ]
        )
        day = FIRST_DAY + timedelta(20 * rng.randrange(start_step, end_step))
        return str(rng.randrange(60)), day, trx_type, device, value, "0"

    store = PreparedStore(spark, str(tmp_path))
    store.open(
        create_ledger_df(spark, [(seq, *generate_posting(0, 10)) for seq in range(600)])
    )
    for batch in range(2):
        rows = [
            (100 * batch + n, "2024-01-01 10:00:00", *generate_posting(6, 14))
            for n in range(80)
        ]
        store.apply(spark.createDataFrame(create_arrow_table(NEW_ENTRIES, rows)))
    assert_same_table(
        store.prepared.read(),
        prepare_features(store.ledger.read().select(*CODED_LEDGER)),
    )
