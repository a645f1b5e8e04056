"""Test connected components with different limits on the edges pre-merged per partition."""

from collections import defaultdict

import pyarrow as pa
import pytest

from tillroll.operators import components
from tillroll.operators.components import connected_components


@pytest.mark.parametrize("links_per_task", [0, 20, 1000])
def test_finds_chain_star_and_cycle_components(spark, links_per_task):
    chain = [(n, n + 1) for n in range(40)]
    star = [(100, n) for n in range(101, 130)]
    edges = [
        *chain,
        *star,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-3, -1),
        (500, 500),
        (None, 501),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["a", "b"])
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        edges_df, "a", "b", links_per_task
    ).collect():
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    expected = [[-3, -2, -1], list(range(41)), list(range(100, 130))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def test_small_graph_converges_in_one_contraction_pass(spark, monkeypatch):
    seeds, original_moves = [], components._moves

    def spy_moves(endpoints, seed):
        seeds.append(seed)
        return original_moves(endpoints, seed)

    monkeypatch.setattr(components, "_moves", spy_moves)
    chain_df = spark.range(200, numPartitions=1).selectExpr("id as a", "id + 1 as b")
    component_by_node = dict(connected_components(chain_df, "a", "b", 1000).collect())
    assert (
        sorted(component_by_node) == list(range(201))
        and len(set(component_by_node.values())) == 1
    )
    assert seeds == [0]
