"""Test that windows and joins split hot keys across partitions without changing the results."""

import itertools
import random
import uuid
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_table
from tillroll.operators.features import prepare_features
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import estimate_key_sizes, null_safe_join, spread_join


def make_skewed_rows(num_rows=600):
    """Generate rows with two hot keys, one null. Values are sparse, so some slices are all null."""
    rng = random.Random(7)
    return [
        {
            "key": rng.choice(["hot", None, f"small {rng.randrange(30)}"]),
            "seq": seq,
            "value": rng.randint(-9, 9) if rng.random() < 0.04 else None,
        }
        for seq in rng.sample(range(10 * num_rows), num_rows)
    ]


def create_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def reference_window_values(group):
    values = [row["value"] for row in group]
    running_sums = list(itertools.accumulate(value or 0 for value in values))
    for row_number, row in enumerate(group, start=1):
        up_to_current = [value for value in values[:row_number] if value is not None]
        following = [value for value in values[row_number:] if value is not None]
        yield row | {
            "number": row_number,
            "running": running_sums[row_number - 1],
            "lowest": min(running_sums),
            "highest": max(up_to_current, default=None),
            "least": min(up_to_current + following, default=None),
            "latest": up_to_current[-1] if up_to_current else None,
            "previous": next(
                (v for v in reversed(values[: row_number - 1]) if v is not None), None
            ),
            "next": following[0] if following else None,
        }


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("partitions", [1, 5, 8, 23])
def test_window_functions_match_reference(spark, keys, partitions):
    session = spark.newSession()
    session.conf.set("spark.tillroll.hotKeyRows", "2")
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    rows = make_skewed_rows()
    groups = OrderedGroups.of(create_df(session, rows), keys, ["seq"])
    actual_df = groups.with_columns(
        number=groups.row_number(),
        running=groups.running_sum("value"),
        lowest=groups.lowest_running_sum("value"),
        highest=groups.running_max("value"),
        least=groups.overall(F.min, "value"),
        latest=groups.latest("value"),
        previous=groups.previous("value"),
        next=groups.next("value"),
    ).rows

    rows_by_key = {}
    for row in sorted(rows, key=lambda row: row["seq"]):
        rows_by_key.setdefault(row["key"] if keys else None, []).append(row)
    expected = {
        row["seq"]: row
        for group in rows_by_key.values()
        for row in reference_window_values(group)
    }
    assert {row.seq: row.asDict() for row in actual_df.collect()} == expected


def test_only_keys_above_threshold_are_hot(spark, splitting_spark):
    assert (
        len(
            estimate_key_sizes(
                create_df(splitting_spark, make_skewed_rows()), ["key"]
            ).hot
        )
        == 2
    )
    assert not estimate_key_sizes(create_df(spark, make_skewed_rows()), ["key"]).hot


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_duplicate_postings_are_evenly_partitioned_with_default_config(spark):
    ledger_df = spark.range(900_000).selectExpr(
        "id as seq",
        "if(id % 3 = 0, 'guest', string(id % 50000)) as member",
        "date'2024-01-01' as date",
        "'Purchase' as trx_type",
        "'Payment' as device",
        "cast(5 as decimal(18,2)) as value",
        "cast(0 as decimal(18,2)) as discount",
    )
    assert max_partition_share(prepare_features(ledger_df)) < 1.25 / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(splitting_spark, how):
    skewed_df = create_df(splitting_spark, make_skewed_rows())
    lookup_df = create_df(
        splitting_spark, [{"key": key, "label": 1} for key in (None, "small 3", "none")]
    )
    assert_same_table(
        spread_join(skewed_df, lookup_df, ["key"], how),
        null_safe_join(skewed_df, lookup_df, ["key"], how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.tillroll.hotKeyRows", "2")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = create_df(session, make_skewed_rows())
    joined_df = spread_join(skewed_df, skewed_df.select("key").distinct(), ["key"])
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    partition_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == "hot"
    )
    assert max(partition_counts.values()) < partition_counts.total() / 3


def get_triggered_job_ids(spark, build_fn):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        build_fn()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return sc.statusTracker().getJobIdsForGroup(job_group_id)


def test_skips_sampling_for_small_table_or_lookup(spark):
    small_df = spark.range(1000)
    large_df = spark.range(5_000_000)
    assert not get_triggered_job_ids(
        spark, lambda: OrderedGroups.of(small_df, ["id"], ["id"])
    )
    assert not get_triggered_job_ids(
        spark, lambda: spread_join(large_df, small_df, ["id"], spread_by="id")
    )
    assert get_triggered_job_ids(
        spark, lambda: spread_join(large_df, large_df, ["id"], spread_by="id")
    )
