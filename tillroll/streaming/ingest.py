"""Exactly-once ingestion of new postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, datediff, lit

from tillroll.functions.postings import has_date_and_value
from tillroll.operators.edits import filter_new_entries
from tillroll.operators.redemptions import MEMBER_DAY
from tillroll.operators.skew import spread_join
from tillroll.sources.batches import AppendTable, partition_by_month
from tillroll.sources.schemas import NEW_ENTRIES
from tillroll.streaming.feeds import StreamJob


class EntryIngest(StreamJob):
    """Deduplicates and stores entries, no matter how late a duplicate arrives."""

    feed_schema = NEW_ENTRIES

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        schema = {**NEW_ENTRIES, "batch": "bigint"}
        self.entries = AppendTable(
            spark, f"{store_dir}/entries", schema, partition_by_month()
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        if self.entries.has(batch):
            return
        # A duplicate falls in the same month partition as the original. IDs increase over time, so
        # filtering on the ID range lets Parquet statistics skip most data in those partitions.
        pruning_aggs = (
            collect_set(partition_by_month()),
            F.min("entry_id"),
            F.max("entry_id"),
        )
        months, min_id, max_id = batch_df.agg(*pruning_aggs).first()
        existing_df = self.entries.read(months).where(
            col("entry_id").between(min_id, max_id)
        )
        new_entries_df = filter_new_entries(batch_df, existing_df)
        self.entries.append(
            batch, new_entries_df.withColumn("batch", lit(batch).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Return the entries with `days_late`, the days from business date to posting date."""
        days_late = datediff(col("posted_at").cast("date"), "date")
        return self.entries.read().select(*NEW_ENTRIES, days_late.alias("days_late"))

    def on_days_touched_by(self, batch: int) -> DataFrame:
        """Return all entries for the (member, date) keys to which the batch added an entry.

        Entries without a date or value are ignored, both in the batch and in the result.
        """
        affected_keys_df = (
            self.entries.read_batch(batch)
            .where(has_date_and_value())
            .select(*MEMBER_DAY)
        )
        months, dates = affected_keys_df.agg(
            collect_set(partition_by_month()), collect_set("date")
        ).first()
        existing_df = self.entries.read(months).where(
            has_date_and_value() & col("date").isin(dates)
        )
        return spread_join(
            existing_df,
            affected_keys_df.distinct(),
            MEMBER_DAY,
            "left_semi",
            "entry_id",
        )
