"""Connected components of a graph stored as an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020): each node is mapped to the lowest-hash node in its neighbourhood,
self-loops are dropped, and the remaining graph is contracted again. A path roughly halves in each
iteration, and fully contracted components are excluded from later iterations.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.skew import spread_join
from tillroll.sources.scratch import materialize


def connected_components(
    pairs: DataFrame, src_col: str, dst_col: str, links_per_task: int = 0
) -> DataFrame:
    """Map each linked `node` to `group`, the representative node of its connected component.

    Node IDs are bigint. Self-loops and edges with a null endpoint are ignored. If `links_per_task`
    is set, each partition first runs union-find in Python on batches of that many edges, which
    reduces the number of contraction iterations. Graphs of any size are supported either way.
    """
    edges = _distinct_links(pairs, src_col, dst_col)
    if links_per_task:
        edges = _distinct_links(
            _contract_to_stars(edges, links_per_task), "node", "group"
        )
    mappings = []
    while edges.count():
        endpoints = edges.withColumn("node", explode(array("low", "high"))).withColumn(
            "other", when(col("node") == col("low"), col("high")).otherwise(col("low"))
        )
        mapping = materialize(_moves(endpoints, seed=len(mappings)))
        mappings.append(mapping)
        contracted_edges = (
            spread_join(endpoints, mapping, ["node"], spread_by="other")
            .groupBy("low", "high")
            .agg(F.min("group").alias("one"), F.max("group").alias("another"))
        )
        edges = _distinct_links(contracted_edges, "one", "another")

    components = mappings.pop() if mappings else edges.toDF("node", "group")
    for mapping in reversed(mappings):
        final_labels = components.select(
            col("node").alias("group"), col("group").alias("final")
        )
        components = spread_join(
            mapping, final_labels, ["group"], "left", spread_by="node"
        ).select("node", coalesce("final", "group").alias("group"))
    return components


def _distinct_links(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = pairs.where(col(src_col) != col(dst_col)).select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return materialize(edges.distinct())


def _moves(ends: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    candidates = (
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("low", "high")
    )
    return ends.groupBy("node").agg(F.min(least(*candidates))["node"].alias("group"))


def _contract_to_stars(edges: DataFrame, batch_size: int) -> DataFrame:
    """Replace each partition's edges with `node`-to-`group` stars that preserve connectivity.

    Each star's root is the node with the lowest first-iteration hash, so an isolated star is fully
    contracted in that iteration.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        while (stars := _union_find(islice(rows, batch_size))).num_rows:
            yield stars

    hashes = (
        xxhash64(lit(0), endpoint).alias(f"{endpoint}_hash")
        for endpoint in ("low", "high")
    )
    return edges.select("low", "high", *hashes).mapInArrow(
        contract_partition, "node bigint, group bigint"
    )


def _union_find(edges: Iterable[tuple[int, int, int, int]]) -> pa.RecordBatch:
    parent: dict[int, int] = {}
    hashes: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = parent[parent_node]
            node = parent_node
        return node

    for low, high, low_hash, high_hash in edges:
        hashes[low], hashes[high] = low_hash, high_hash
        root, child = sorted((find_root(low), find_root(high)), key=hashes.get)
        parent[child] = root
    nodes = list(parent)
    columns = [
        pa.array(column, pa.int64()) for column in (nodes, map(find_root, nodes))
    ]
    return pa.record_batch(columns, names=["node", "group"])
