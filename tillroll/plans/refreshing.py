"""Incrementally refresh a stored prepared ledger as new postings arrive.

Opening credit depends on a member's full history, so one new posting can change that member's past
balances and flags. The store therefore keeps a monthly summary per member: net movement, minimum
running total and a purchase flag. These summaries show whether the opening credit has changed. If
not, only the tail of the timeline is recomputed, from the last purchase before the new postings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    greatest,
    isnotnull,
    lit,
    max_by,
    when,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.discounts import DEFAULT_THRESHOLD
from tillroll.functions.money import TOTAL_TYPE, from_cents, to_cents, zero_amount
from tillroll.functions.periods import month_start
from tillroll.functions.postings import is_complete, is_purchase, credit_movement
from tillroll.operators.edits import assign_entry_seq, filter_new_entries
from tillroll.operators.features import prepare_features, prepare_incremental_features
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import fits_broadcast, spread_join
from tillroll.operators.timelines import TIMELINE_ORDER, drop_orphans
from tillroll.plans.jobs import JobResult, finish_job, validate_disjoint_paths
from tillroll.sources.batches import (
    AppendTable,
    UpsertTable,
    partition_by_member,
    get_store_parts,
)
from tillroll.sources.folders import Folder
from tillroll.sources.schemas import CODED_LEDGER, NEW_ENTRIES, PREPARED_LEDGER
from tillroll.sources.scratch import discarding_intermediates, materialize
from tillroll.sources.tables import read_table

_MEMBER_MONTH = ["member", "month"]
_MONTHLY_SUMMARY_SCHEMA = {
    "member": "string",
    "month": "date",
    "net": TOTAL_TYPE,
    "lowest": TOTAL_TYPE,
    "bought": "boolean",
}

# Caps the size of the broadcast that prefilters the ledger, however many members a batch affects.
_MEMBER_BUCKETS = 2**21


class PreparedStore:
    """Store for a ledger and its prepared rows, updated in numbered batches.

    Each batch is written to `ledger`, then `prepared`, and is complete once written to `months`.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, threshold: float = DEFAULT_THRESHOLD
    ):
        Folder(spark, store_dir).pin_settings(
            threshold=threshold, parts=get_store_parts(spark)
        )
        partition_expr = partition_by_member(get_store_parts(spark))
        self.spark, self.threshold = spark, threshold
        self.ledger = AppendTable(
            spark,
            f"{store_dir}/ledger",
            {**CODED_LEDGER, "entry_id": "bigint"},
            partition_expr,
        )
        self.prepared = UpsertTable(
            spark, f"{store_dir}/prepared", PREPARED_LEDGER, ["seq"]
        )
        self.months = UpsertTable(
            spark,
            f"{store_dir}/months",
            _MONTHLY_SUMMARY_SCHEMA,
            _MEMBER_MONTH,
            partition_expr,
        )

    def open(self, initial_ledger: DataFrame) -> None:
        """Initialize an empty store from `initial_ledger`, or complete an interrupted batch."""
        self.ledger.append(
            0, initial_ledger.withColumn("entry_id", lit(None).cast("bigint"))
        )
        if not (self.prepared.has(0) and self.months.has(0)):
            stored_df = self.ledger.read_batch(0).select(*CODED_LEDGER)
            run_concurrently(
                self.spark,
                lambda: self.prepared.replace_all(
                    0, prepare_features(stored_df, self.threshold)
                ),
                lambda: self.months.replace_all(
                    0, _aggregate_by_month(_moves(stored_df))
                ),
            )
        self._restate(self.ledger.last_batch())

    def apply(self, entries: DataFrame) -> int:
        """Append the entries not yet in the store as one batch and return their count."""
        stored_df = self.ledger.read(self.ledger.parts_of(entries))
        new_df = materialize(
            filter_new_entries(entries, stored_df.where(isnotnull("entry_id")))
        )
        new_count = new_df.count()
        if new_count:
            last_id = self.ledger.last_batch()
            self.ledger.append(
                last_id + 1, assign_entry_seq(self.ledger.read_batch(last_id), new_df)
            )
            self._restate(last_id + 1)
        return new_count

    def _restate(self, batch_id: int) -> None:
        if self.months.has(batch_id):
            return
        batch_df = self.ledger.read_batch(batch_id).where(is_complete())
        affected_keys = materialize(
            batch_df.select("member", month_start().alias("month")).distinct()
        )
        movements = spread_join(
            _moves(self._ledger_from(affected_keys)), affected_keys, _MEMBER_MONTH
        )
        revised_months = materialize(_aggregate_by_month(materialize(movements)))

        stored_months = self.months.read_matching(affected_keys.select("member"))
        start_points = materialize(_starts(stored_months, revised_months))
        joined_df = spread_join(
            self._ledger_from(start_points), start_points, ["member"]
        )
        tail_df = materialize(joined_df.where("date >= month").drop("month"))
        self.prepared.upsert(
            batch_id,
            prepare_incremental_features(tail_df, "credit_before", self.threshold),
        )
        self.months.upsert(batch_id, revised_months)

    def _ledger_from(self, member_months: DataFrame) -> DataFrame:
        """Read a superset of the given members' ledger rows, from their earliest month onward.

        If there are too many members to broadcast, they are hashed into buckets. No member needs
        rows older than their bucket's earliest month, so those are dropped before any shuffle.
        """
        partitions, min_month = member_months.agg(
            collect_set(self.ledger.part), F.min("month")
        ).first()
        ledger_df = (
            self.ledger.read(partitions)
            .where(col("date") >= lit(min_month))
            .select(*CODED_LEDGER)
        )
        if fits_broadcast(member_months):
            return ledger_df
        bucket = partition_by_member(_MEMBER_BUCKETS)
        bucket_starts = member_months.groupBy(bucket.alias("bucket")).agg(
            F.min("month").alias("month")
        )
        join_condition = (bucket == col("bucket")) & (col("date") >= col("month"))
        return materialize(
            ledger_df.join(broadcast(bucket_starts), join_condition, "left_semi")
        )


def _amount_to_cents(amount: Column) -> Column:
    """Convert an amount to cents, skipping decimal arithmetic in the common case of zero."""
    return when(amount != zero_amount(), to_cents(amount)).otherwise(0)


def _cents_to_amount(cents: Column) -> Column:
    return when(cents != 0, from_cents(cents)).otherwise(zero_amount()).cast(TOTAL_TYPE)


def _moves(ledger: DataFrame) -> DataFrame:
    """Select the member, month, sort keys and credit movement in `cents` of each complete row."""
    return ledger.where(is_complete()).select(
        "member",
        month_start().alias("month"),
        *TIMELINE_ORDER,
        _amount_to_cents(credit_movement()).alias("cents"),
    )


def _aggregate_by_month(movements: DataFrame) -> DataFrame:
    monthly_groups = drop_orphans(
        OrderedGroups.of(movements, _MEMBER_MONTH, TIMELINE_ORDER)
    )
    return (
        monthly_groups.with_columns(running=monthly_groups.running_sum("cents"))
        .rows.groupBy(*_MEMBER_MONTH)
        .agg(
            _cents_to_amount(F.sum("cents")).alias("net"),
            _cents_to_amount(F.min("running")).alias("lowest"),
            bool_or(is_purchase()).alias("bought"),
        )
    )


def _starts(stored_months: DataFrame, revised_months: DataFrame) -> DataFrame:
    """Return each revised member's first `month` to recompute and the `credit_before` that month.

    A row looks ahead only as far as the next purchase, so recomputation starts at the last month
    with a purchase before the revised months, unless the opening credit has changed.
    `stored_months` holds these members' previous summaries; the old and new opening credit are
    computed in a single pass over both inputs.
    """
    month = col("month")
    is_revised = col("is_revised")
    is_current = col("is_current")
    combined_df = (
        stored_months.withColumn("is_revised", lit(False))
        .unionByName(revised_months.withColumn("is_revised", lit(True)))
        .withColumns({name: _amount_to_cents(col(name)) for name in ("net", "lowest")})
    )
    versions = OrderedGroups.whole(combined_df, ["member"], [month, is_revised])
    flagged = versions.with_columns(
        is_current=~versions.next(month).eqNullSafe(month),
        is_earlier=~versions.running_max(is_revised),
    )

    def sum_prior_net(condition: Column) -> Column:
        return when(
            condition, flagged.running_sum(when(condition, col("net"))) - col("net")
        )

    def opening_credit(prior_net_col: str) -> Column:
        return greatest(-F.min(col(prior_net_col) + col("lowest")), lit(0))

    resume_month = when(is_current & col("is_earlier") & col("bought"), month)
    can_resume = (opening_credit("now") == opening_credit("was")) & F.max(
        resume_month
    ).isNotNull()
    credit_before = opening_credit("now") + when(
        can_resume, max_by("now", resume_month)
    ).otherwise(0)
    return (
        flagged.with_columns(
            now=sum_prior_net(is_current), was=sum_prior_net(~is_revised)
        )
        .rows.groupBy("member")
        .agg(
            when(can_resume, F.max(resume_month))
            .otherwise(F.min(month))
            .alias("month"),
            _cents_to_amount(credit_before).alias("credit_before"),
        )
    )


@discarding_intermediates()
def refresh_prepared_ledger(
    spark: SparkSession,
    ledger_path: str,
    entries_path: str,
    store_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> JobResult:
    """Apply the entries to the store in one batch per posting month, oldest first.

    The ledger at `ledger_path` is only used to initialize an empty store. Previously applied
    entries are skipped, so the job is idempotent. Late-arriving entries are always accepted.
    """
    validate_disjoint_paths(spark, [store_dir], [ledger_path, entries_path])
    store = PreparedStore(spark, store_dir, threshold)
    store.open(read_table(spark, ledger_path, CODED_LEDGER))

    entries = read_table(spark, entries_path, NEW_ENTRIES)
    posting_month = month_start(col("posted_at").cast("date"))
    months = sorted(
        month for (month,) in entries.select(posting_month).distinct().collect()
    )
    added_counts = {
        f"{month:%Y-%m}": store.apply(entries.where(posting_month == month))
        for month in months
    }
    return finish_job(
        "refresh_prepared_ledger", store.prepared.read(), added=added_counts
    )
