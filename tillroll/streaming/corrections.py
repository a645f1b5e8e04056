"""Streaming job that applies corrections to a stored ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from tillroll.operators.edits import (
    CORRECTABLE_FIELDS,
    find_invalid_corrections,
    get_latest_corrections,
)
from tillroll.sources.batches import (
    AppendTable,
    UpsertTable,
    partition_by_seq,
    get_store_parts,
)
from tillroll.sources.schemas import CODED_LEDGER, CORRECTIONS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_table
from tillroll.streaming.feeds import StreamJob

# Maps each correctable field to the column holding the ID of the correction that set its value.
_CORRECTION_ID_COLUMNS = {
    field: f"{field}_correction_id" for field in CORRECTABLE_FIELDS
}


class LedgerCorrections(StreamJob):
    """Upserts corrected rows, keeping each field's latest correction regardless of arrival order.

    Invalid corrections are appended to the `rejected` table with the reason in `problem`.
    """

    feed_schema = CORRECTIONS

    def __init__(self, spark: SparkSession, store_dir: str, ledger_path: str):
        super().__init__(spark, store_dir, parts=get_store_parts(spark))
        partition_expr = partition_by_seq(get_store_parts(spark))
        self.ledger_path = ledger_path
        schema = {
            **CODED_LEDGER,
            **dict.fromkeys(_CORRECTION_ID_COLUMNS.values(), "bigint"),
        }
        self.ledger = UpsertTable(
            spark, f"{store_dir}/ledger", schema, ["seq"], partition_expr
        )
        self.rejected = AppendTable(
            spark, f"{store_dir}/rejected", {**CORRECTIONS, "problem": "string"}
        )

    def fill(self) -> None:
        if not self.ledger.has(0):
            null_correction_ids = dict.fromkeys(
                _CORRECTION_ID_COLUMNS.values(), lit(None).cast("bigint")
            )
            initial_df = read_table(self.spark, self.ledger_path, CODED_LEDGER)
            self.ledger.replace_all(0, initial_df.withColumns(null_correction_ids))

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        if self.ledger.has(batch):
            return
        matched_df = materialize(
            self.ledger.read_matching(batch_df.select("seq").dropna().distinct())
        )
        self.rejected.append(batch, find_invalid_corrections(matched_df, batch_df))
        corrected_df = matched_df.join(
            get_latest_corrections(batch_df), "seq"
        ).withColumns(_build_correction_updates())
        self.ledger.upsert(batch, corrected_df)

    def read(self) -> DataFrame:
        """Return the corrected rows, each with the highest correction ID applied to it."""
        return (
            self.ledger.read()
            .select(
                *CODED_LEDGER,
                greatest(*_CORRECTION_ID_COLUMNS.values()).alias("last_correction_id"),
            )
            .where(col("last_correction_id").isNotNull())
        )


def _build_correction_updates() -> dict[str, Column]:
    updates = {}
    for field, id_column in _CORRECTION_ID_COLUMNS.items():
        correction = col("fixes")[field]
        latest_id = greatest(correction["correction_id"], id_column)
        is_latest = correction["correction_id"] == latest_id
        updates[field] = when(is_latest, correction["value"]).otherwise(col(field))
        updates[id_column] = latest_id
    return updates
