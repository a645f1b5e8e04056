"""Bloom filtering to drop most non-matching rows before a join shuffles them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    collect_list,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from tillroll.functions.bits import bit_mask
from tillroll.operators.skew import key_hash

_BITS_PER_KEY = 16
# Every task receives the bitmap, so cap it at 8 MB. Past that, the false positive rate rises.
_MAX_BLOCKS = 2**20


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose keys are in `keys_df`, with a false positive rate of about 1 in 16.

    This is a single-hash Bloom filter for a materialized `keys_df` that may be too large to
    broadcast. The join keys must have the same types on both sides; matching is null-safe.
    """
    num_blocks = min(keys_df.count() * _BITS_PER_KEY // 64 + 1, _MAX_BLOCKS)
    block_index = (shiftrightunsigned(key_hash(keys), 6) % num_blocks).alias("block")
    mask = bit_mask(key_hash(keys))
    empty_blocks_df = keys_df.sparkSession.range(num_blocks, numPartitions=1).select(
        "id", lit(0)
    )
    masks_df = keys_df.select(block_index, mask.alias("bits")).union(empty_blocks_df)
    blocks_df = masks_df.groupBy("block").agg(bit_or("bits").alias("bits"))
    bitmap_df = blocks_df.agg(sort_array(collect_list(struct("block", "bits")))["bits"])
    return df.where(
        get(bitmap_df.scalar(), block_index.cast("int")).bitwiseAND(mask) != 0
    )
