"""Select the inverted lists that each set probes in the Jaccard join, and probe them by block.

Edited copies that fall just below the threshold collide with most of their group in every list
they probe. These collisions are handled inside the task that holds the block, where the size and
parity filters prune nearly all of them. Only pairs that could meet the threshold become rows.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.segments import BAND_MASK, Segmentation
from tillroll.operators.skew import spread_join
from tillroll.sources.scratch import materialize

# Added to a signature to form the key of its deletion list.
_DELETION_KEY_OFFSET = BAND_MASK + 1
_SHINGLES_PER_BLOCK = 500_000
# Components larger than this get dedicated blocks, which their own members never probe.
_POOLED_MEMBERS = 64

_PROBE_SCHEMA = (
    "node bigint, band int, signature bigint, cost double, is_deletion boolean"
)
_BLOCK_KEY_COLUMNS = ["owner_members", "owner", "piece"]
_SET_COLUMNS = ["node", "band", "size", "members", "group", "parity"]


def allocate_probes(index_df: DataFrame) -> DataFrame:
    """Return the lists each set must probe, keyed by `signature` and `is_deletion`, with their `cost`.

    Probing for equal subsets proves a segment's first difference. Proving a second also requires
    probing the deletion lists for its subset and the subset lists for its deletions. Each set skips
    its `spare` most expensive steps. Lists that contain no other component cost nothing and need no
    probe, and the members of a component have a combined cost of 1. A set with no probes cannot
    gain any more edges.
    """
    exploded_signatures = posexplode("signatures").alias("at", "signature")
    is_deletion = col("at") >= col("subsets")
    postings_df = index_df.select("*", exploded_signatures)
    list_costs_df = materialize(
        postings_df.groupBy("signature")
        .agg(
            F.sum(when(~is_deletion, 1 / col("members"))).alias("as_subset"),
            zeroifnull(F.sum(when(is_deletion, 1 / col("members")))).alias(
                "as_deletion"
            ),
            (F.min("group") != F.max("group")).alias("is_mixed"),
        )
        .where("is_mixed and as_subset is not null")
        .drop("is_mixed")
    )
    segment_cols = get("segments", "at").alias("segment"), is_deletion.alias(
        "is_deletion"
    )
    entries_df = postings_df.select("node", "band", "spare", "signature", *segment_cols)
    return (
        spread_join(
            entries_df,
            list_costs_df.hint("shuffle_hash"),
            ["signature"],
            spread_by="node",
        )
        .groupBy(pmod(xxhash64("node"), lit(_estimate_block_count(index_df))))
        .applyInArrow(_select_cheapest_probes, _PROBE_SCHEMA)
        .join(index_df.select("node", "band", "members", "group"), ["node", "band"])
    )


def _estimate_block_count(sets_df: DataFrame) -> int:
    return math.ceil((sets_df.agg(F.sum("size")).first()[0] or 1) / _SHINGLES_PER_BLOCK)


def _select_cheapest_probes(entries: pa.Table) -> pa.Table:
    names = ("band", "spare", "segment", "is_deletion", "as_subset", "as_deletion")
    columns = (entries[name].to_numpy() for name in names)
    band, spare, segment, is_deletion, subset_cost, deletion_cost = columns
    node = (
        entries["node"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    set_key = node * (BAND_MASK + 1) + band
    segment_keys, segment_indices = np.unique(
        set_key << 32 | segment, return_inverse=True
    )
    first_cost = np.bincount(segment_indices, subset_cost * ~is_deletion)
    second_cost = np.bincount(
        segment_indices, np.where(is_deletion, subset_cost, deletion_cost)
    )
    # A second step includes the cost of the first and sorts before it, so it is dropped earlier.
    step_costs = np.column_stack([first_cost + second_cost, first_cost]).ravel()
    step_sets = np.repeat(segment_keys >> 32, 2)
    cost_rank = np.empty_like(step_sets)
    cost_rank[np.lexsort((-step_costs, step_sets))] = np.arange(
        len(step_sets)
    ) - np.searchsorted(step_sets, step_sets)
    keep_second, keep_first = cost_rank.reshape(-1, 2)[segment_indices].T >= spare

    def build_probes(
        is_selected: np.ndarray, targets_deletions: bool, costs: np.ndarray
    ) -> pa.Table:
        selected = entries.select(["node", "band", "signature"]).append_column(
            "cost", [costs]
        )
        selected = selected.filter(is_selected & (costs > 0))
        return selected.append_column(
            "is_deletion", [np.full(len(selected), targets_deletions)]
        )

    subset_probes = build_probes(
        np.where(is_deletion, keep_second, keep_first), False, subset_cost
    )
    return pa.concat_tables(
        [subset_probes, build_probes(keep_second & ~is_deletion, True, deletion_cost)]
    )


def find_candidate_pairs(
    probes_df: DataFrame, index_df: DataFrame, scheme: Segmentation
) -> DataFrame:
    """Pair each `node` with every potentially similar `other` set in the lists it probes.

    Either set of a similar pair would find the other, so only the one in the smaller component probes.
    """
    sets_df = materialize(
        index_df.join(probes_df.select("node", "band").distinct(), ["node", "band"])
    )
    build_side_df = _assign_blocks(sets_df)
    list_key = _inverted_list_key(col("signature"), col("is_deletion"))
    lookups_df = probes_df.select(
        "node", "band", "members", "group", list_key.alias("key")
    )
    postings_df = build_side_df.select(
        *_BLOCK_KEY_COLUMNS, explode("keys").alias("key")
    )
    probed_keys_df = materialize(lookups_df.select("key").distinct()).hint(
        "shuffle_hash"
    )
    key_blocks_df = materialize(
        spread_join(
            postings_df, probed_keys_df, ["key"], "left_semi", "piece"
        ).distinct()
    )
    probe_side_df = (
        spread_join(lookups_df, key_blocks_df, ["key"], spread_by="node")
        .where("members <= owner_members and group != owner")
        .groupBy(*_BLOCK_KEY_COLUMNS, "node", "band")
        .agg(collect_list("key").alias("keys"))
        .join(sets_df.select(*_SET_COLUMNS), ["node", "band"])
    )
    return (
        build_side_df.withColumn("is_visiting", lit(False))
        .unionByName(probe_side_df.withColumn("is_visiting", lit(True)))
        .repartition(*_BLOCK_KEY_COLUMNS)
        .sortWithinPartitions(*_BLOCK_KEY_COLUMNS, "is_visiting")
        .mapInArrow(
            lambda batches: _probe_blocks(batches, scheme), "node bigint, other bigint"
        )
        .distinct()
    )


def _inverted_list_key(signature: Column, is_deletion: Column) -> Column:
    return signature + is_deletion.cast("int") * _DELETION_KEY_OFFSET


def _assign_blocks(sets_df: DataFrame) -> DataFrame:
    """Return each set with its block key and the `keys` of all inverted lists that contain it."""
    is_pooled = col("members") <= _POOLED_MEMBERS
    num_dedicated_blocks = ceil(col("members") * F.pow(2, "band") / _SHINGLES_PER_BLOCK)
    num_blocks = when(is_pooled, _estimate_block_count(sets_df)).otherwise(
        num_dedicated_blocks
    )
    keys = transform(
        "signatures",
        lambda signature, i: _inverted_list_key(signature, i >= col("subsets")),
    )
    return sets_df.select(
        greatest("members", lit(_POOLED_MEMBERS)).alias("owner_members"),
        when(is_pooled, -1).otherwise(col("group")).alias("owner"),
        pmod(xxhash64("node"), num_blocks).alias("piece"),
        *_SET_COLUMNS,
        keys.alias("keys"),
    )


def _probe_blocks(
    batches: Iterator[pa.RecordBatch], scheme: Segmentation
) -> Iterator[pa.RecordBatch]:
    """Index each block's build-side rows, which must come first, then stream its probe-side rows."""
    rows = (
        row for batch in batches for row in batch.to_pandas().itertuples(index=False)
    )
    for _, block_rows in groupby(rows, lambda row: row[: len(_BLOCK_KEY_COLUMNS)]):
        for is_probe_side, sets in groupby(block_rows, lambda row: row.is_visiting):
            if not is_probe_side:
                block_index = _BlockIndex(list(sets))
                continue
            for probe in sets:
                if len(candidates := block_index.within_reach(probe, scheme)):
                    nodes = np.full_like(candidates, probe.node)
                    yield pa.record_batch({"node": nodes, "other": candidates})


class _BlockIndex:
    """In-memory inverted index over the sets of one block."""

    def __init__(self, sets: list[tuple]):
        self._nodes, self._sizes, self._members, self._groups = np.array(
            [(row.node, row.size, row.members, row.group) for row in sets]
        ).T
        self._parities = np.concatenate([row.parity for row in sets]).view(np.uint64)
        self._parity_starts = np.cumsum([0, *(len(row.parity) for row in sets)])
        keys = np.concatenate([row.keys for row in sets])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._holders = np.repeat(
            np.arange(len(sets)), [len(row.keys) for row in sets]
        )[order]

    def within_reach(self, probe: tuple, scheme: Segmentation) -> np.ndarray:
        """Return the probed nodes from larger components that pass the size and parity filters."""
        is_hit = np.zeros(len(self._nodes), bool)
        bounds = (
            np.searchsorted(self._keys, probe.keys, side) for side in ("left", "right")
        )
        for start, end in zip(*bounds):
            is_hit[self._holders[start:end]] = True
        hits = np.flatnonzero(is_hit)
        member_diff = self._members[hits] - probe.members
        hits = hits[
            np.where(
                member_diff == 0, self._groups[hits] > probe.group, member_diff > 0
            )
        ]

        parities = self._parities[
            self._parity_starts[hits, None] + np.arange(len(probe.parity))
        ]
        hamming = np.bitwise_count(parities ^ probe.parity.view(np.uint64)).sum(
            1, dtype=np.int64
        )
        min_differences = np.maximum(hamming, np.abs(self._sizes[hits] - probe.size))
        max_allowed = scheme.most_differences(self._sizes[hits] + probe.size)
        return self._nodes[hits[min_differences <= max_allowed]]
