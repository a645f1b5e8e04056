"""Alerts for redemptions whose matching purchase is not posted in time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_dt_interval, when

from tillroll.functions.postings import is_purchase, is_redemption
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.redemptions import MEMBER_DAY
from tillroll.sources.batches import UpsertTable
from tillroll.sources.schemas import NEW_ENTRIES
from tillroll.sources.scratch import materialize
from tillroll.streaming.feeds import StreamJob
from tillroll.streaming.ingest import EntryIngest

ALERTS = {
    name: NEW_ENTRIES[name]
    for name in ("entry_id", "posted_at", "member", "date", "value")
}


class OrphanAlerts(StreamJob):
    """Tracks redemptions with no purchase for the same member and day posted within `hours`.

    An alert is raised immediately and retracted when a matching purchase arrives, however late.
    """

    feed_schema = NEW_ENTRIES

    def __init__(self, spark: SparkSession, store_dir: str, hours: int = 24):
        super().__init__(spark, store_dir, hours=hours)
        self.hours = hours
        self.ingest = EntryIngest(spark, store_dir)
        self.alerts = UpsertTable(spark, f"{store_dir}/alerts", ALERTS, ["entry_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.alerts.has(batch_id):
            return
        self.ingest.apply(batch_df, batch_id)
        entries_df = self.ingest.on_days_touched_by(batch_id).where(
            is_purchase() | is_redemption()
        )
        redemptions_df = materialize(self._match(entries_df))
        new_alerts_df = redemptions_df.where(
            ~col("matched") & (col("batch") == batch_id)
        )
        retracted_df = self.alerts.read_matching(
            redemptions_df.where("matched").select("entry_id")
        )
        self.alerts.upsert(batch_id, new_alerts_df, deleted=retracted_df)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _match(self, entries_df: DataFrame) -> DataFrame:
        """Return redemptions, flagged `matched` if the previous or next purchase is within `hours`."""
        days = OrderedGroups.of(entries_df, MEMBER_DAY, ["posted_at", "entry_id"])
        posted_ts = col("posted_at")
        purchase_ts = when(is_purchase(), col("posted_at"))
        max_gap = make_dt_interval(hours=lit(self.hours))
        is_match = (days.latest(purchase_ts) >= posted_ts - max_gap) | (
            days.next(purchase_ts) <= posted_ts + max_gap
        )
        flagged_df = days.with_columns(matched=coalesce(is_match, lit(False))).rows
        return flagged_df.where(is_redemption()).select(*ALERTS, "batch", "matched")
