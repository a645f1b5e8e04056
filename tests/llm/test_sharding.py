"""Test hash ring invariants: bounded loads, contiguous slots, clockwise overflow, few key moves."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.llm import corpus
from tests.llm.corpus import create_documents_df
from tillroll.llm import queries
from tillroll.llm.sharding import HashRing, assign_shards, write_shards


def keys(spark, count, num_partitions=3):
    return spark.range(0, count, 1, num_partitions).withColumnRenamed("id", "doc_id")


def assert_balanced(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    loads = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(loads) - min(loads) <= 1


def test_overflow_skips_only_full_shards():
    ring = HashRing(6, virtual_nodes=3, slack=0.1)
    owners = [shard for _, shard in ring.points]
    rows_per_arc = {arc: (arc * 37) % 50 + 400 * (arc == 17) + 1 for arc in range(18)}
    placements = ring.place(rows_per_arc)
    loads = Counter()
    for arc, runs in placements.items():
        for run, end in zip(
            runs, [*(run.first for run in runs[1:]), rows_per_arc[arc]]
        ):
            loads[run.shard] += end - run.first
    capacities = ring.capacities(sum(rows_per_arc.values()))
    assert loads.total() == sum(rows_per_arc.values())
    assert all(loads[shard] <= capacities[shard] for shard in range(6))
    assert len(placements[17]) > 1
    for arc, runs in placements.items():
        probe_order = owners[arc:] + owners[:arc]
        for run in runs:
            assert all(
                loads[shard] == capacities[shard]
                for shard in probe_order[: probe_order.index(run.shard)]
            )


def test_reassigns_only_overflow_rows_regardless_of_partitioning(spark):
    rows = assign_shards(keys(spark, 10_007), HashRing(24)).collect()
    assert_balanced(rows, 24)
    home_loads = Counter(row.home_shard for row in rows)
    loads = Counter(row.shard for row in rows)
    assert (
        sum(row.shard != row.home_shard for row in rows)
        == (home_loads - loads).total()
        > 0
    )
    assert sorted(
        assign_shards(keys(spark, 10_007, 7), HashRing(24)).collect()
    ) == sorted(rows)


def test_adding_a_shard_moves_few_keys(spark):
    before, after = (
        dict(
            assign_shards(keys(spark, 20_000), ring).select("doc_id", "shard").collect()
        )
        for ring in (HashRing(24, slack=0.1), HashRing(25, slack=0.1))
    )
    assert 0.03 < sum(before[key] != after[key] for key in before) / len(before) < 0.06


def test_edge_cases_and_skewed_key(either_spark):
    rows = (
        [(None, f"t{n}") for n in range(90)]
        + [(1, "same")] * 9
        + [(2, None), (3, "x" * 10**6)]
    )
    docs = corpus.with_conflicting_columns(
        create_documents_df(either_spark, rows)
    ).withColumn("slot", lit(""))
    results = assign_shards(docs, HashRing(7), tie_break=["text"]).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    assert_balanced(results, 7)
    corpus.assert_conflicting_columns_preserved(results)


def test_empty_table(spark):
    assert assign_shards(create_documents_df(spark, []), HashRing(3)).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(keys(spark, 300), HashRing(3)), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [s for f in files for s in pq.read_table(f)["slot"].to_pylist()] == list(
            range(100)
        )


def test_document_shards_query_returns_sizes_and_checksums(spark, tmp_path):
    create_documents_df(spark, [(1, "é"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = queries.document_shards(spark, str(tmp_path)).collect()
    assert sorted(row[:3] for row in results) == [
        (1, 10, zlib.crc32("é".encode())),
        (2, 8, 0),
    ]
    assert_balanced(results, queries.NUM_SHARDS)
