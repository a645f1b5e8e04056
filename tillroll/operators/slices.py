"""Range partitioning of hot groups into contiguous slices, one per shuffle partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tillroll.operators.skew import KeySizes, key_hash

SLICE = "_slice"

_SORT_KEY = "_position"
_SAMPLES_PER_SLICE = 40


def build_sort_key(order_by: Sequence[Column]) -> Column:
    """Combine the columns into a single struct with the same sort order."""
    return struct(
        *(column.alias(f"by_{index}") for index, column in enumerate(order_by))
    )


def build_range_partitioner(
    hot_df: DataFrame,
    key_sizes: KeySizes,
    order_by: Sequence[Column],
    num_partitions: int,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds `SLICE`, each row's target partition ID.

    Hot groups are split into equal-sized ranges by key hash and sort order, so slice IDs ascend
    with the sort order within a group. All other groups are hash partitioned. The range boundaries
    are embedded in the plan as literals, so they are stable across passes and task retries.
    """
    group_hash = key_hash(key_sizes.keys)
    is_hot = key_sizes.is_hot()
    sort_key = build_sort_key([group_hash, *order_by])
    sample_fraction = min(
        1.0, _SAMPLES_PER_SLICE * num_partitions / sum(key_sizes.hot.values())
    )
    sample_df = hot_df.select(sort_key.alias(_SORT_KEY)).sample(
        fraction=sample_fraction, seed=0
    )
    boundaries = _select_range_boundaries(sample_df, num_partitions)
    # Parsed JSON has nullable fields; a sort key of any other type would be copied at every step.
    boundary_type = sample_df.schema[_SORT_KEY].dataType.toNullable()
    hot_sort_key = when(is_hot, sort_key.cast(boundary_type))

    def with_slice_id(df: DataFrame) -> DataFrame:
        # Binary search that resolves one bit of the slice ID per step. Unrolled, it is compiled
        # with the scan; as a higher-order function it would cost more than the window functions.
        search_df = df.withColumns({_SORT_KEY: hot_sort_key, SLICE: lit(0)})
        for bit in reversed(range(len(boundaries).bit_length())):
            step_boundaries = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
            midpoints = from_json(lit(f"[{step_boundaries}]"), ArrayType(boundary_type))
            in_upper_half = coalesce(
                col(_SORT_KEY) >= get(midpoints, SLICE), lit(False)
            )
            slice_prefix = shiftleft(SLICE, 1).bitwiseOR(in_upper_half.cast("int"))
            search_df = search_df.withColumn(SLICE, slice_prefix)
        hash_partition = pmod(group_hash, lit(num_partitions)).cast("int")
        slice_id = when(isnull(_SORT_KEY), hash_partition).otherwise(col(SLICE))
        return search_df.withColumn(SLICE, slice_id).drop(_SORT_KEY)

    return with_slice_id


def _select_range_boundaries(sample_df: DataFrame, num_partitions: int) -> list[str]:
    """Return the sort keys that split the sample into equal ranges, as JSON to preserve types."""
    sorted_samples = sort_array(collect_list(_SORT_KEY)).alias("draws")
    stride = size("draws") / num_partitions
    quantiles = transform(
        sequence(lit(1), lit(num_partitions)),
        lambda index: to_json(get("draws", (index * stride).cast("int"))),
    )
    (boundaries,) = (
        sample_df.agg(sorted_samples).select(array_compact(quantiles)).first()
    )
    return boundaries[: num_partitions - 1]
