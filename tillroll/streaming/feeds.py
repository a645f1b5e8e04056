"""Micro-batch processing of Parquet files as they arrive in a directory."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    raise_error,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.absent_columns import (
    build_sentinel_checks,
    with_sentinel_defaults,
)
from tillroll.sources.folders import Folder
from tillroll.sources.schemas import Schema
from tillroll.sources.scratch import discarding_intermediates
from tillroll.sources.tables import read_table

_STREAM_METADATA_FILE = "_stream.json"


@dataclass(frozen=True)
class Feed:
    """A streaming source directory and the maximum number of files to read per micro-batch."""

    path: str
    files_per_batch: int | None = None


def replay_as_feed(df: DataFrame, path: str, num_batches: int = 3) -> Feed:
    """Write a table, unchanged, as a multi-batch feed for backfilling a streaming job."""
    rows_per_file = max(1, math.ceil(df.count() / (2 * num_batches)))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    files = df.sparkSession.read.schema(df.schema).parquet(path)._jdf.inputFiles()
    return Feed(path, math.ceil(len(files) / num_batches))


def _with_required_column_checks(rows: DataFrame, schema: Schema) -> DataFrame:
    """Fail on a missing column or null key, even in files that arrive after the stream starts."""
    key_column = rows.columns[0]
    violations = [
        when(is_missing | isnull(name) if name == key_column else is_missing, name)
        for name, is_missing in build_sentinel_checks(schema).items()
    ]
    message = format_string(
        "a delivered row has no '%s' in %s", "_absent", "_metadata.file_path"
    )
    assert_valid = when(isnull("_absent"), True).otherwise(raise_error(message))
    # Overwrite the column metadata so the sentinel defaults don't propagate to the stored tables.
    output_columns = (
        col(name).alias(name, metadata={"checked": True}) for name in schema
    )
    return (
        rows.withColumn("_absent", coalesce(*violations))
        .where(assert_valid)
        .select(*output_columns)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in `store_dir`.

    On restart, Spark replays the unfinished batch with the same batch ID. Writes are idempotent
    because the tables skip batches they have already committed, so no row is lost or duplicated.
    """

    # Schema of the input rows. The first column is the key.
    feed_schema: Schema

    def __init__(self, spark: SparkSession, store_dir: str, **settings: int):
        """`settings` are options that affect the stored results and cannot be changed later."""
        self.spark = spark
        self.store_dir = store_dir
        self._settings = {"job": type(self).__name__, **settings}

    def fill(self) -> None:
        """Run the initial load, if the job has one and it has not already been written."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch to the tables. Batch numbers start at 1; 0 is the initial load."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(self, feed: Feed, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or else `availableNow`."""
        if Folder(self.spark, feed.path).holds_data():
            # Validate the schema first: if the path is wrong, the stream would store missing
            # columns as nulls.
            read_table(self.spark, feed.path, self.feed_schema)
        Folder(self.spark, self.store_dir).pin_settings(**self._settings)
        self.fill()
        reader = self.spark.readStream.schema(with_sentinel_defaults(self.feed_schema))
        if feed.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", feed.files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            reader.parquet(feed.path)
            .transform(_with_required_column_checks, self.feed_schema)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.store_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed: Feed) -> DataFrame:
        """Process all currently available files and return the result."""
        self.start(feed).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._require_own_checkpoint()
        with discarding_intermediates():
            self.apply(batch_df, batch_id + 1)

    def _require_own_checkpoint(self) -> None:
        """Raise if the store's original checkpoint has been replaced.

        A new checkpoint would restart batch numbers at 1, and the tables would skip those batches.
        """
        store = Folder(self.spark, self.store_dir)
        current_metadata = store.read_note("checkpoint/metadata")
        original_metadata = store.read_note(_STREAM_METADATA_FILE)
        if original_metadata is None:
            store.write_note(_STREAM_METADATA_FILE, current_metadata)
        elif current_metadata != original_metadata:
            raise ValueError(
                f"{self.store_dir} has lost its checkpoint; backfill a new store"
            )
