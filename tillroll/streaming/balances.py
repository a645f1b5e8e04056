"""Incrementally maintain each member's current voucher balance from the feed.

A late posting can change a member's minimum running balance and therefore their opening credit, so
a running total is not sufficient state. Instead, postings are pre-aggregated into one "run" per
member, day and type, holding the net movement and the minimum running sum. Balances are computed
from the runs alone, which also limits skew: a shared card has no more runs than a daily shopper.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.functions.money import TOTAL_TYPE, depth_below_zero, total
from tillroll.functions.postings import is_complete, credit_movement
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.redemptions import MEMBER_DAY
from tillroll.operators.timelines import drop_orphans
from tillroll.sources.batches import (
    AppendTable,
    UpsertTable,
    partition_by_member,
    get_store_parts,
)
from tillroll.sources.schemas import CODED_LEDGER, NEW_ENTRIES
from tillroll.sources.tables import read_table
from tillroll.streaming.feeds import StreamJob
from tillroll.streaming.ingest import EntryIngest

BALANCES = {
    "member": "string",
    "opening_credit": TOTAL_TYPE,
    "balance": TOTAL_TYPE,
    "last_date": "date",
}

_RUN_KEYS = ("member", "date", "trx_type")
_RUNS = {
    **{key: CODED_LEDGER[key] for key in _RUN_KEYS},
    "net": TOTAL_TYPE,
    "lowest": TOTAL_TYPE,
}


class VoucherBalances(StreamJob):
    """Maintains each member's opening credit, balance and last date, bootstrapped from a ledger.

    Within a day and type, ledger rows sort first, then feed entries by `posted_at` and `entry_id`.
    """

    feed_schema = NEW_ENTRIES

    def __init__(self, spark: SparkSession, store_dir: str, ledger_path: str):
        super().__init__(spark, store_dir, parts=get_store_parts(spark))
        partition_expr = partition_by_member(get_store_parts(spark))
        self.ledger_path = ledger_path
        self.ingest = EntryIngest(spark, store_dir)
        self.ledger_runs = AppendTable(
            spark, f"{store_dir}/ledger_runs", _RUNS, partition_expr
        )
        self.feed_runs = UpsertTable(
            spark, f"{store_dir}/feed_runs", _RUNS, MEMBER_DAY, partition_expr
        )
        self.balances = UpsertTable(
            spark, f"{store_dir}/balances", BALANCES, ["member"]
        )

    def fill(self) -> None:
        if not self.balances.has(0):
            ledger_df = read_table(self.spark, self.ledger_path, CODED_LEDGER)
            self.ledger_runs.append(0, _aggregate_runs(ledger_df, ["seq"]))
            run_dfs = self.ledger_runs.read(), self.feed_runs.read()
            self.balances.replace_all(
                0, _compute_balances(*run_dfs, self.ledger_runs.stored_rows())
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.balances.has(batch_id):
            return
        self.ingest.apply(batch_df, batch_id)
        entries_df = self.ingest.on_days_touched_by(batch_id)
        self.feed_runs.upsert(
            batch_id, _aggregate_runs(entries_df, ["posted_at", "entry_id"])
        )
        affected_members_df = (
            self.ingest.entries.read_batch(batch_id).select("member").distinct()
        )
        parts = self.ledger_runs.parts_of(affected_members_df)

        def filter_affected(runs_df: DataFrame) -> DataFrame:
            return runs_df.join(affected_members_df, "member", "left_semi")

        run_dfs = filter_affected(self.ledger_runs.read(parts)), self.feed_runs.read(
            filter_affected, parts
        )
        max_rows = self.ledger_runs.stored_rows(parts) + self.feed_runs.stored_rows(
            parts
        )
        self.balances.upsert(batch_id, _compute_balances(*run_dfs, max_rows))

    def read(self) -> DataFrame:
        return self.balances.read()


def _aggregate_runs(postings_df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    runs = OrderedGroups.of(postings_df.where(is_complete()), _RUN_KEYS, order_cols)
    return (
        runs.with_columns(running=runs.running_sum(credit_movement()))
        .rows.groupBy(*_RUN_KEYS)
        .agg(
            total(credit_movement()).alias("net"),
            F.min("running").cast(TOTAL_TYPE).alias("lowest"),
        )
    )


def _compute_balances(
    ledger_runs_df: DataFrame, feed_runs_df: DataFrame, expected_rows: int
) -> DataFrame:
    runs_df = ledger_runs_df.withColumn("from_feed", lit(False)).unionByName(
        feed_runs_df.withColumn("from_feed", lit(True))
    )
    timelines = drop_orphans(
        OrderedGroups.whole(
            runs_df, ["member"], ["date", "trx_type", "from_feed"], expected_rows
        )
    )
    opening_credit = depth_below_zero(F.min(col("before") + col("lowest")))
    return (
        timelines.with_columns(before=timelines.running_sum("net") - col("net"))
        .rows.groupBy("member")
        .agg(
            opening_credit.alias("opening_credit"),
            (opening_credit + F.sum("net")).cast(TOTAL_TYPE).alias("balance"),
            F.max("date").alias("last_date"),
        )
    )
