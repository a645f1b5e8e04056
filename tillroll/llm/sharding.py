"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A key's home shard owns the first virtual node at
or after the key's hash. If that shard is full, the key moves clockwise to the first with capacity.

Keys on the same arc (between two adjacent virtual nodes) share a probe sequence, so placement is
computed from one row count per arc, regardless of table size. A row's rank within its arc then
determines its shard.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    element_at,
    expr,
    struct,
    xxhash64,
)

from tillroll.operators.ordered import OrderedGroups

_SLOT_RANGE_TYPE = pa.struct(
    {"first": pa.int64(), "shard": pa.int32(), "slot": pa.int64()}
)
_PLAN_SCHEMA = pa.schema(
    {"arc": pa.int32(), "runs": pa.list_(_SLOT_RANGE_TYPE), "home_shard": pa.int32()}
)


class SlotRange(NamedTuple):
    """Maps an arc's rows, starting at rank `first`, to consecutive slots of `shard` from `slot`."""

    first: int
    shard: int
    slot: int


@dataclass(frozen=True)
class HashRing:
    """Hash ring for shards 0 to `shards` - 1. Virtual node positions don't depend on the shard count.

    `slack` is the fraction by which a shard may exceed an even share of the rows. With no slack, row
    counts differ by at most one. With more, fewer keys leave their home shard when the table or the
    ring changes.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and a slack of 0 or more"
            )

    @cached_property
    def points(self) -> list[tuple[int, int]]:
        """The (signed 64-bit position, shard) pair of each virtual node, in clockwise order."""
        return sorted(
            (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def arc_of(self, position: Column) -> Column:
        """Return the index of the first virtual node at or after `position`."""
        arc_ends = np.array([end for end, _ in self.points])

        @arrow_udf("int")
        def find_arc(positions: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(arc_ends, positions.to_numpy()) % len(arc_ends),
                pa.int32(),
            )

        return find_arc(position)

    def capacities(self, num_rows: int) -> list[int]:
        """Return the capacity of each shard for a table of `num_rows` rows."""
        total = num_rows + math.ceil(num_rows * self.slack)
        return [
            (total + self.shards - 1 - shard) // self.shards
            for shard in range(self.shards)
        ]

    def place(self, arc_counts: Mapping[int, int]) -> dict[int, list[SlotRange]]:
        """Assign the rows of each arc to slot ranges.

        Shards are filled with their own keys first, so only the overflow moves. An overloaded shard
        sheds the same fraction of each of its arcs, spreading the overflow over all its neighbours.
        """
        owners = [shard for _, shard in self.points]
        capacity = self.capacities(sum(arc_counts.values()))
        load = [0] * self.shards
        slot_ranges: dict[int, list[SlotRange]] = {
            arc: [] for arc in sorted(arc_counts)
        }
        placed = dict.fromkeys(slot_ranges, 0)

        def allocate(arc: int, shard: int, num_rows: int) -> None:
            if num_rows := min(num_rows, capacity[shard] - load[shard]):
                slot_ranges[arc].append(SlotRange(placed[arc], shard, load[shard]))
                placed[arc] += num_rows
                load[shard] += num_rows

        pending = Counter()
        for arc in slot_ranges:
            pending[owners[arc]] += arc_counts[arc]
        for arc in slot_ranges:
            home, num_rows = owners[arc], arc_counts[arc]
            allocate(
                arc,
                home,
                min(
                    num_rows, num_rows * (capacity[home] - load[home]) // pending[home]
                ),
            )
            pending[home] -= num_rows
        for arc in slot_ranges:
            point = arc
            while overflow := arc_counts[arc] - placed[arc]:
                allocate(arc, owners[point % len(owners)], overflow)
                point += 1
        return slot_ranges


def assign_shards(
    df: DataFrame, ring: HashRing, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add `shard`, `slot` (zero-based and contiguous within each shard) and the key's `home_shard`.

    The result depends only on the keys, not on row order or partitioning. Null is treated like any
    other key. Rows with the same key, including exact duplicates, each get their own slot and may
    land in different shards; the `tie_break` columns order them and allow a hot key to be split
    across tasks. Empty input produces empty output. Other columns, including null or arbitrarily
    long text, pass through unchanged, unless they share a name with one of the three added columns.
    """
    position = xxhash64(key)
    sort_key = struct(position, xxhash64(key, *tie_break)).alias("order")
    with_arc_df = df.select(
        ring.arc_of(position).alias("arc"), sort_key, struct("*").alias("row")
    )
    # Bounded by the ring size: one count and one row of slot ranges per virtual node.
    slot_ranges = ring.place(dict(with_arc_df.groupBy("arc").count().collect()))
    home_shards = [ring.points[arc][1] for arc in slot_ranges]
    plan = pa.table(
        [list(slot_ranges), list(slot_ranges.values()), home_shards], _PLAN_SCHEMA
    )

    arc_groups = OrderedGroups.of(with_arc_df, ["arc"], ["order"])
    ranked_df = arc_groups.with_columns(rank=arc_groups.row_number() - 1).rows
    with_plan_df = ranked_df.join(
        broadcast(df.sparkSession.createDataFrame(plan)), "arc"
    )
    slot_range = element_at(F.filter("runs", lambda r: r["first"] <= col("rank")), -1)
    assigned_row = (
        col("row")
        .withField("shard", col("run.shard"))
        .withField("slot", expr("run.slot + rank - run.first"))
        .withField("home_shard", col("home_shard"))
    )
    return (
        with_plan_df.withColumn("run", slot_range)
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`. Files sorted by name are in slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
