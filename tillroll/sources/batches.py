"""Crash-safe Parquet tables that are written incrementally, one batch at a time.

Each batch is written to its own folder and is committed once that folder has a success marker.
Readers skip uncommitted folders and rewriting a committed batch is a no-op, so a job can safely
retry an interrupted batch. A table supports one writer at a time.

Folders with a similar number of batches are compacted `merge_every` at a time, so both the number
of folders to read and the write amplification are logarithmic in the number of batches. Superseded
folders are no longer read and can be expired by a retention policy.

A table can be partitioned by an expression, which lets readers prune to the partitions they need.
"""

import heapq
import math
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    month,
    pmod,
    xxhash64,
    year,
    zeroifnull,
)

from tillroll.operators.skew import fits_broadcast, null_safe_join, spread_join
from tillroll.sources.folders import Folder
from tillroll.sources.schemas import Schema, to_ddl
from tillroll.sources.tables import SUCCESS_MARKER, empty_table, write_table

# Session config: the number of partitions a new store uses when partitioning by member or `seq`.
STORE_PARTS_SETTING = "spark.tillroll.storeParts"
DEFAULT_STORE_PARTS = 16

PART = "part"
# Co-locate consecutive rows in ranges of this size, since corrections tend to target recent rows.
_SEQ_RANGE_SIZE = 4096

_BATCH = "batch"
_MERGED = "merged"
_SNAPSHOT = "snapshot"


def get_store_parts(spark: SparkSession) -> int:
    """The session's number of parts. A store must be continued with the one it was built with."""
    return int(spark.conf.get(STORE_PARTS_SETTING, str(DEFAULT_STORE_PARTS)))


def partition_by_member(parts: int) -> Column:
    """Return an expression that hash-partitions by `member`."""
    return pmod(xxhash64("member"), lit(parts))


def partition_by_seq(parts: int) -> Column:
    """Return an expression that assigns fixed-size `seq` ranges to partitions round-robin."""
    return pmod(expr(f"seq div {_SEQ_RANGE_SIZE}"), lit(parts))


def partition_by_month() -> Column:
    """Return an expression that partitions by the month of `date`; null dates go to partition 0."""
    return zeroifnull(year("date") * 100 + month("date"))


class _BatchRange(NamedTuple):
    """A folder covering batches `first` to `last`. Ranges that sort higher take precedence."""

    last: int
    kind: str
    span: int

    @property
    def first(self) -> int:
        return self.last - self.span + 1

    @property
    def name(self) -> str:
        suffix = f"-{self.span:08d}" if self.kind == _MERGED else ""
        return f"{self.kind}-{self.last:08d}{suffix}"


def _parse_batch_range(kind: str, last: int | str, span: int | str = 1) -> _BatchRange:
    return _BatchRange(
        int(last), kind, int(last) + 1 if kind == _SNAPSHOT else int(span)
    )


class _BatchFolders:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        part: Column | None = None,
        merge_every: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part = part
        self.merge_every = merge_every
        self._folder = Folder(spark, path)

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return next((folder.last for folder in self._in_force()), -1)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Batches are written in ascending order."""
        return batch_id <= self.last_batch()

    def parts_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct partitions of `df`. Config or the date range bounds their number."""
        return [part for (part,) in df.select(self.part).distinct().collect()]

    def stored_rows(self, parts: Collection[int] | None = None) -> int:
        """Count the rows a read would scan, including replaced versions. No columns are read."""
        return self._read(list(self._in_force()), self.schema, parts).count()

    def _in_force(self) -> Iterator[_BatchRange]:
        """Yield the committed folders that have not been superseded, newest first.

        Success markers are not checked for superseded folders, so those cost no storage requests.
        """
        listings = (
            (
                _parse_batch_range(*name.split("-"))
                for name in self._folder.names_descending(f"{kind}-")
            )
            for kind in (_BATCH, _MERGED, _SNAPSHOT)
        )
        min_covered_id = None
        for folder in heapq.merge(*listings, reverse=True):
            is_needed = min_covered_id is None or folder.last < min_covered_id
            if is_needed and self._folder.holds(f"{folder.name}/{SUCCESS_MARKER}"):
                yield folder
                if (min_covered_id := folder.first) == 0:
                    return

    def _write(self, folder: _BatchRange, df: DataFrame) -> None:
        path = f"{self.path}/{folder.name}"
        if self.part is None:
            write_table(df, path)
        else:
            rebalanced_df = df.withColumn(PART, self.part).hint("rebalance", PART)
            # Sort by date so that readers can skip data using Parquet min/max statistics.
            sort_cols = [PART, "date"] if "date" in self.schema else [PART]
            write_table(
                rebalanced_df.sortWithinPartitions(*sort_cols), path, partition_by=PART
            )

    def _read(
        self,
        folders: Sequence[_BatchRange],
        schema: Schema,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        paths = [f"{self.path}/{folder.name}" for folder in folders]
        if self.part is None:
            return self.spark.read.schema(to_ddl(schema)).parquet(*paths)
        reader = self.spark.read.schema(to_ddl({**schema, PART: "bigint"}))
        df = reduce(DataFrame.union, map(reader.parquet, paths))
        return (df if parts is None else df.where(col(PART).isin(*parts))).drop(PART)

    def _merge_newest(
        self, merge_fn: Callable[[Sequence[_BatchRange]], DataFrame]
    ) -> None:
        def get_tier(folder: _BatchRange) -> int:
            return sum(self.merge_every**power <= folder.span for power in range(32))

        while True:
            folders = [
                folder for folder in self._in_force() if folder.kind != _SNAPSHOT
            ]
            to_merge = list(
                takewhile(
                    lambda folder: get_tier(folder) <= get_tier(folders[0]), folders
                )
            )
            if len(to_merge) < self.merge_every:
                return
            last, first = to_merge[0].last, to_merge[-1].first
            self._write(
                _parse_batch_range(_MERGED, last, last - first + 1), merge_fn(to_merge)
            )


class AppendTable(_BatchFolders):
    """An append-only table."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append `df` to the table. No-op if the batch is already committed."""
        if not self.has(batch_id):
            self._write(_parse_batch_range(_BATCH, batch_id), df.select(*self.schema))
            self._merge_newest(lambda folders: self._read(folders, self.schema))

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read all committed batches, optionally limited to the given partitions."""
        return self._read(list(self._in_force()), self.schema, parts)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by a single committed batch."""
        return self._read([_parse_batch_range(_BATCH, batch_id)], self.schema)


class UpsertTable(_BatchFolders):
    """A merge-on-read table in which a batch replaces all earlier rows for the keys it contains.

    Each batch is stored as a delta of only those keys, so write cost is proportional to batch size.
    Readers merge the latest snapshot with the deltas after it. A new snapshot is written only when
    the deltas are larger than both that snapshot and `slack_bytes`, or after `snapshot_every`
    batches if that is set.

    `part` must depend only on the key columns. If the keys are skewed, set `spread_by` to a column
    that distinguishes the rows of one key, to salt the join with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        part: Column | None = None,
        spread_by: str | None = None,
        merge_every: int = 8,
        snapshot_every: float = math.inf,
        slack_bytes: int = 2**30,
    ):
        super().__init__(spark, path, schema, part, merge_every)
        self.keys = list(keys)
        self.spread_by = spread_by
        self.snapshot_every = snapshot_every
        self.slack_bytes = slack_bytes
        self._stamped = {**schema, "_deleted": "boolean", "_batch": "bigint"}

    def replace_all(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with `df`. No-op if the batch is already committed."""
        if not self.has(batch_id):
            self._write(
                _parse_batch_range(_SNAPSHOT, batch_id), df.select(*self.schema)
            )

    def upsert(
        self, batch_id: int, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key. No-op if the batch is already committed.

        Keys that are in `deleted` but not in `df` are removed from the table.
        """
        if self.has(batch_id):
            return
        changes_df = df.select(*self.schema, lit(False).alias("_deleted"))
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        versioned_df = changes_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        self._write(_parse_batch_range(_BATCH, batch_id), versioned_df)
        if self._needs_snapshot():
            self._write(_parse_batch_range(_SNAPSHOT, batch_id), self.read())
        else:
            self._merge_newest(self._newest_changes)

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited by `prefilter` and to the given partitions.

        `prefilter` is applied before versions are resolved. Spark would not push a semi join down
        that far by itself, and could shuffle the whole table to find a few rows.
        """
        snapshot, deltas = self._snapshot_and_later()
        base_df = self._read(snapshot, self.schema, parts)
        if not deltas:
            return prefilter(base_df).select(*self.schema)
        changes_df = self._read(deltas, self._stamped, parts)
        versions_df = prefilter(
            base_df.unionByName(
                changes_df.where("not _deleted"), allowMissingColumns=True
            )
        )
        return self._current(versions_df, changes_df).select(*self.schema)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the current rows with `keys_df` on all its columns. Assumes no hot keys."""
        parts = None if self.part is None else self.parts_of(keys_df)
        return self.read(
            lambda df: df.join(keys_df, keys_df.columns, "left_semi"), parts
        )

    def _snapshot_and_later(self) -> tuple[list[_BatchRange], list[_BatchRange]]:
        folders = list(self._in_force())
        deltas = [folder for folder in folders if folder.kind != _SNAPSHOT]
        return folders[len(deltas) :], deltas

    def _current(self, versions_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = changes_df.groupBy(*self.keys).agg(F.max("_batch").alias("_newest"))
        if self.spread_by:
            joined_df = spread_join(
                versions_df, latest_df, self.keys, "left", self.spread_by
            )
        else:
            # A hash join on the changed keys avoids sorting the whole table.
            lookup_df = (
                latest_df
                if fits_broadcast(latest_df)
                else latest_df.hint("shuffle_hash")
            )
            joined_df = null_safe_join(versions_df, lookup_df, self.keys, "left")
        return joined_df.where(col("_batch").eqNullSafe(col("_newest"))).drop("_newest")

    def _newest_changes(self, folders: Sequence[_BatchRange]) -> DataFrame:
        changes_df = self._read(folders, self._stamped)
        return self._current(changes_df, changes_df)

    def _needs_snapshot(self) -> bool:
        def total_bytes(folders: Sequence[_BatchRange]) -> int:
            return sum(
                Folder(self.spark, f"{self.path}/{folder.name}").size()
                for folder in folders
            )

        snapshot, deltas = self._snapshot_and_later()
        is_due = sum(folder.span for folder in deltas) >= self.snapshot_every
        return is_due or self.slack_bytes < total_bytes(deltas) > total_bytes(snapshot)
