"""Streaming job that cleans raw postings as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillroll.operators.identity import with_member_codes
from tillroll.operators.selection import exclude_trx_types, recode_devices
from tillroll.sources.batches import AppendTable
from tillroll.sources.member_maps import read_member_map
from tillroll.sources.schemas import CODED_LEDGER, RAW_LEDGER
from tillroll.streaming.feeds import StreamJob


class StreamCleaning(StreamJob):
    """Drops returns, recodes devices and replaces card numbers with codes from a stored member map.

    Each batch uses the latest version of the map. Rows with an unmapped member are quarantined
    unchanged in the `held_back` table, and can be released once the map has been extended.
    """

    feed_schema = RAW_LEDGER

    def __init__(self, spark: SparkSession, store_dir: str, map_path: str):
        super().__init__(spark, store_dir)
        self.map_path = map_path
        self.clean = AppendTable(spark, f"{store_dir}/clean", CODED_LEDGER)
        self.held_back = AppendTable(spark, f"{store_dir}/held_back", RAW_LEDGER)
        self.released = AppendTable(spark, f"{store_dir}/released", CODED_LEDGER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        filtered_df = exclude_trx_types(batch_df)
        if self.held_back.has(batch_id):
            # The map may have grown before this retry. Rows already quarantined stay quarantined.
            filtered_df = filtered_df.join(
                self.held_back.read_batch(batch_id), "seq", "left_anti"
            )
        coded_df = self._with_codes(filtered_df)
        self.held_back.append(batch_id, coded_df.where(isnull("code")))
        self.clean.append(batch_id, _recode_rows(coded_df))

    def read(self) -> DataFrame:
        return self.clean.read().unionByName(self.released.read())

    def waiting(self) -> DataFrame:
        """Return the quarantined rows that have not been released."""
        return self.held_back.read().join(self.released.read(), "seq", "left_anti")

    def release(self) -> DataFrame:
        """Clean and return the quarantined rows whose member now has a code.

        They are appended to a table that the stream never writes to, so the stream can keep running.
        """
        batch_id = self.released.last_batch() + 1
        self.released.append(batch_id, _recode_rows(self._with_codes(self.waiting())))
        return self.released.read_batch(batch_id)

    def _with_codes(self, df: DataFrame) -> DataFrame:
        return with_member_codes(df, read_member_map(self.spark, self.map_path))


def _recode_rows(df: DataFrame) -> DataFrame:
    return recode_devices(df.dropna(subset="code")).withColumn("member", col("code"))
