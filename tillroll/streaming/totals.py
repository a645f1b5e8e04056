"""Incremental aggregation of daily purchase and voucher totals from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillroll.functions.money import TOTAL_TYPE, total
from tillroll.functions.postings import credit_inflow, credit_outflow, is_purchase
from tillroll.sources.batches import UpsertTable
from tillroll.sources.schemas import NEW_ENTRIES
from tillroll.streaming.feeds import StreamJob
from tillroll.streaming.ingest import EntryIngest

_METRICS_SCHEMA = {
    "entries": "bigint",
    "purchases": "bigint",
    "spend": TOTAL_TYPE,
    "buyers": "bigint",
    "issued": TOTAL_TYPE,
    "spent": TOTAL_TYPE,
}


class DailyTotals(StreamJob):
    """Maintains one row of totals per business date and updates it when late entries arrive."""

    feed_schema = NEW_ENTRIES

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.ingest = EntryIngest(spark, store_dir)
        schema = {"date": "date", **_METRICS_SCHEMA}
        self.totals = UpsertTable(spark, f"{store_dir}/totals", schema, ["date"])

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        if self.totals.has(batch):
            return
        self.ingest.apply(batch_df, batch)
        deltas_df = _compute_batch_deltas(self.ingest.on_days_touched_by(batch), batch)
        updated_totals_df = (
            deltas_df.unionByName(self.totals.read(), allowMissingColumns=True)
            .groupBy("date")
            .agg(
                *(
                    F.sum(name).cast(data_type).alias(name)
                    for name, data_type in _METRICS_SCHEMA.items()
                ),
                count("member").alias("additions"),
            )
            .where(col("additions") > 0)
        )
        self.totals.upsert(batch, updated_totals_df)

    def read(self) -> DataFrame:
        return self.totals.read()


def _compute_batch_deltas(entries_df: DataFrame, batch: int) -> DataFrame:
    """Compute the batch's metric deltas per member and date.

    A member is counted as a buyer only in the first batch with a purchase by them on that date.
    """
    is_new = col("batch") == batch
    first_purchase_batch = F.min(when(is_purchase(), col("batch")))
    return entries_df.groupBy("member", "date").agg(
        count_if(is_new).alias("entries"),
        count_if(is_new & is_purchase()).alias("purchases"),
        total("value", is_new & is_purchase()).alias("spend"),
        first_purchase_batch.eqNullSafe(batch).cast("bigint").alias("buyers"),
        total(credit_inflow(), is_new).alias("issued"),
        total(-credit_outflow(), is_new).alias("spent"),
    )
