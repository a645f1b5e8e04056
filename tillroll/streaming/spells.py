"""Sessionization of each member's purchases into spells, separated by gaps of inactivity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff

from tillroll.functions.money import TOTAL_TYPE, total
from tillroll.operators.days import aggregate_daily_visits
from tillroll.sources.batches import UpsertTable, partition_by_member, get_store_parts
from tillroll.sources.schemas import CODED_LEDGER
from tillroll.streaming.feeds import StreamJob

SPELLS = {
    "member": "string",
    "first_date": "date",
    "last_date": "date",
    "purchases": "bigint",
    "spend": TOTAL_TYPE,
}


class PurchaseSpells(StreamJob):
    """Maintains each member's purchase spells; a gap of more than `gap_days` starts a new one.

    The spells table is the only state. Each new visit is treated as a one-day spell, which can
    extend an existing spell or merge two of them.
    """

    feed_schema = CODED_LEDGER

    def __init__(self, spark: SparkSession, store_dir: str, gap_days: int = 30):
        super().__init__(
            spark, store_dir, gap_days=gap_days, parts=get_store_parts(spark)
        )
        partition_expr = partition_by_member(get_store_parts(spark))
        self.gap_days = gap_days
        self.spells = UpsertTable(
            spark, f"{store_dir}/spells", SPELLS, ["member"], partition_expr
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        visit_date = col("date")
        visits_df = aggregate_daily_visits(batch_df).withColumns(
            {"first_date": visit_date, "last_date": visit_date}
        )
        existing_df = self.spells.read_matching(visits_df.select("member").distinct())
        self.spells.upsert(
            batch,
            merge_spells(existing_df.union(visits_df.select(*SPELLS)), self.gap_days),
        )

    def read(self) -> DataFrame:
        return self.spells.read()


def merge_spells(spells_df: DataFrame, gap_days: int) -> DataFrame:
    """Merge each member's spells that overlap or are at most `gap_days` apart.

    The input has at most two rows per (member, first_date), so the size of each window partition
    is bounded by the date range.
    """
    member_window = Window.partitionBy("member").orderBy("first_date", "last_date")
    prev_max_last_date = F.max("last_date").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells_df.withColumn(
            "after_gap", datediff("first_date", prev_max_last_date) > gap_days
        )
        .withColumn("spell", count_if("after_gap").over(member_window))
        .groupBy("member", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("purchases").alias("purchases"),
            total("spend").alias("spend"),
        )
        .drop("spell")
    )
