"""Hot key detection and skew-tolerant joins.

A shared guest card can account for a third of a ledger. The estimates made here only affect how
work is distributed across tasks; they never change results.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

# Session config: minimum row count for a key to be worth splitting.
HOT_KEY_ROWS_SETTING = "spark.tillroll.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Session config: approximate maximum rows per task when sorting and aggregating whole groups.
TASK_ROWS_SETTING = "spark.tillroll.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Expected sample count for a key at the hot key threshold; estimates its size to within about 15%.
_SAMPLES_PER_HOT_KEY = 50
# Salt buckets per average-sized partition. Small buckets limit the skew when several of them hash
# to the same partition.
_SALT_BUCKETS_PER_PARTITION = 8
# Approximate size of a ledger row in Parquet.
_BYTES_PER_ROW = 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the configured row count below which a key is never split."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], expected_rows: float
) -> DataFrame:
    """Repartition by key, scaling the partition count with the expected row count.

    AQE sizes partitions by compressed bytes, but sorting and aggregating ledger rows needs many
    times that much memory. The count is left to AQE only when one task per core is enough.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_partitions = math.ceil(expected_rows / rows_per_task)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes, so no job is triggered."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type, including nulls. A collision only causes an unneeded split."""
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


@dataclass(frozen=True)
class KeySizes:
    """Estimated row counts for a table and for its hot keys (by key hash, largest first).

    `leading` holds each hot key's value in the first key column.
    """

    keys: Sequence[str]
    rows: float
    hot: dict[int, float]
    leading: Sequence = ()

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return key_hash(self.keys).isin(list(self.hot))

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Filter to hot keys, adding a value filter for Parquet pushdown where possible."""
        if self.leading and all(isinstance(value, int | str) for value in self.leading):
            df = df.where(col(self.keys[0]).isin(list(self.leading)))
        return df.where(self.is_hot())


def estimate_key_sizes(df: DataFrame, keys: Sequence[str]) -> KeySizes:
    """Find keys larger than both an average shuffle partition and the hot key threshold.

    Scans the key columns once, unless the whole table is below the threshold. There are always
    fewer hot keys than shuffle partitions, regardless of table size. If `keys` is empty, the whole
    table is treated as a single hot key.
    """
    if not keys:
        row_count = max(df.count(), 1)
        return KeySizes(keys, row_count, {0: row_count})
    threshold = get_hot_key_threshold(df.sparkSession)
    if (estimated_rows := _estimated_bytes(df) // _BYTES_PER_ROW) < threshold:
        return KeySizes(keys, estimated_rows, {})
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    candidates_df = (
        df.select(*keys)
        .sample(fraction=sample_fraction, seed=0)
        .rollup(struct(*keys).alias("key"))
        .agg((F.count("*") / sample_fraction).alias("size"))
        # Without this filter, every task would return as many small keys as there are partitions.
        .where(isnull("key") | (col("size") > threshold))
    )
    return _extract_hot_keys(candidates_df, keys)[0]


def count_key_sizes(
    df: DataFrame, key: str, agg_expr: Column
) -> tuple[KeySizes, int, int]:
    """Return exact key sizes, the non-null key count and the sum of `agg_expr` over all keys.

    All three are computed in a single pass.
    """
    key_stats_df = df.groupBy(key).agg(
        F.count("*").alias("size"), agg_expr.alias("tally")
    )
    is_large = col("size") > get_hot_key_threshold(df.sparkSession)
    # Every key contributes to the grand total (null group); large keys also get their own group.
    grouping_keys = F.slice(array(lit(None), struct(key)), 1, 1 + is_large.cast("int"))
    candidates_df = (
        key_stats_df.withColumn("key", explode(grouping_keys))
        .groupBy("key")
        .agg(
            F.sum("size").alias("size"),
            F.count(key).alias("keys"),
            F.sum("tally").alias("tally"),
        )
    )
    key_sizes, totals = _extract_hot_keys(candidates_df, [key])
    return key_sizes, totals.get("keys", 0), totals.get("tally", 0)


def _extract_hot_keys(
    candidates_df: DataFrame, keys: Sequence[str]
) -> tuple[KeySizes, dict]:
    """Return the hot keys and the grand total row.

    `candidates_df` holds the `size` of each large `key`, plus a grand total row with a null `key`.
    """
    spark = candidates_df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    hashed_df = candidates_df.withColumn(
        "hash", key_hash([f"key.{name}" for name in keys])
    )
    top_rows = hashed_df.orderBy(desc("size")).take(num_partitions + 1)
    totals = next((row.asDict() for row in top_rows if row.key is None), {"size": 0})
    threshold = max(get_hot_key_threshold(spark), totals["size"] / num_partitions)
    hot_keys = [row for row in top_rows if row.key is not None and row.size > threshold]
    size_by_hash = {row.hash: row.size for row in hot_keys}
    leading_values = [row.key[0] for row in hot_keys]
    return KeySizes(keys, totals["size"], size_by_hash, leading_values), totals


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys`, treating nulls as equal like `groupBy` does. Column order is preserved.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def spread_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "seq",
) -> DataFrame:
    """Run a `null_safe_join` between a possibly skewed DataFrame and a lookup with unique keys.

    If the lookup is small enough it is broadcast, and `df` is neither sampled nor shuffled.
    Otherwise rows with a hot key are salted by their `spread_by` column, and the matching lookup
    row is replicated once per salt value. Other keys are not replicated.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    key_sizes = estimate_key_sizes(df, keys)
    if not key_sizes.hot:
        return null_safe_join(df, lookup_df, keys, how)
    num_buckets = _salt_bucket_count(key_sizes, get_shuffle_partitions(df.sparkSession))
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salt_bucket_count(key_sizes: KeySizes, num_partitions: int) -> Column:
    """Return the number of salt buckets for each row's key.

    Counts are rounded up to a power of two, so a few set lookups cover any number of hot keys.
    """
    rows_per_bucket = key_sizes.rows / (num_partitions * _SALT_BUCKETS_PER_PARTITION)
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, size in key_sizes.hot.items():
        hashes_by_bucket_count[
            2 ** math.ceil(math.log2(size / rows_per_bucket))
        ].append(hash_value)
    hash_col = key_hash(key_sizes.keys)
    cases = (
        when(hash_col.isin(hashes), count)
        for count, hashes in hashes_by_bucket_count.items()
    )
    return coalesce(*cases, lit(1))
