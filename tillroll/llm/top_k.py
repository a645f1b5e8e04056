"""Exact top-k search by integer inner product over a bit-sliced index.

The index is a table of blocks. Blocks are hash-bucketed by `lane` and queries by `group`, and each
(lane, group) pair is cogrouped into one tile. Neither side is broadcast, so memory per task is
independent of the number of vectors and queries.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tillroll.llm import bit_slices
from tillroll.sources.scratch import materialize

_BLOCK_SCHEMA = "ids array<bigint>, lowest array<bigint>, width int, slices binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "ids": pa.list_(pa.int64()),
        "lowest": pa.list_(pa.int64()),
        "width": pa.int32(),
        "slices": pa.binary(),
    }
)
_HIT_COLUMNS = ("query_id", "vec_id", "score")

_BLOCKS_PER_TILE = 4
# Queries are batched so that one bit slice of their sums has this many words, for cache efficiency.
_WORDS_PER_BATCH = 512


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each element x of `embedding` to floor(scale * x), in double precision.

    Returns `vec_id` and `components`. Drops rows with a null id, a null vector, or a null or
    non-finite component. Other columns are ignored.
    """

    def is_finite(x: Column) -> Column:
        return coalesce(F.abs(x) < math.inf, lit(False))

    valid_df = vectors.where(isnotnull("vec_id") & forall("embedding", is_finite))
    components = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid_df.select(col("vec_id").cast("bigint"), components.alias("components"))


def build_index(quantized: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build and materialize the index without a shuffle, with one row per block.

    Each block stores its sorted `ids`, the minimum of each dimension (`lowest`), and the bit
    `slices` of the offsets from that minimum, with `width` slices per dimension.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_blocks = math.ceil(len(batch) / block_rows)
            for i in range(num_blocks):
                rows = batch[
                    len(batch) * i // num_blocks : len(batch) * (i + 1) // num_blocks
                ]
                yield pa.RecordBatch.from_pylist(
                    [_build_block(rows.sort_by("vec_id"))], _BLOCK_ARROW_SCHEMA
                )

    return materialize(
        quantized.select("vec_id", "components").mapInArrow(build_blocks, _BLOCK_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, tile_queries: int = 1024
) -> DataFrame:
    """Return the top k rows per quantized query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the exact inner product, with ties broken by the smaller id. Rows with the query's
    own id are excluded; if fewer than k remain, all are returned. Shorter vectors, including empty
    ones, are zero-padded. Duplicate index rows count separately, while queries are deduplicated by
    id, keeping the lexicographically smallest vector. The result is empty if either input is empty.
    Raises an error if a score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = materialize(
        queries.groupBy("vec_id").agg(F.min("components").alias("components"))
    )
    num_groups = max(1, math.ceil(query_df.count() / tile_queries))
    num_lanes = max(1, math.ceil(index.count() / _BLOCKS_PER_TILE))

    def hash_bucket(num_buckets: int, *columns: str) -> Column:
        return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    block_df = index.withColumns(
        {
            "lane": hash_bucket(num_lanes, "ids", "slices"),
            "group": explode_buckets(num_groups),
        }
    )
    query_df = query_df.withColumns(
        {"lane": explode_buckets(num_lanes), "group": hash_bucket(num_groups, "vec_id")}
    )
    tiles = block_df.groupBy("lane", "group").cogroup(query_df.groupBy("lane", "group"))
    hits = tiles.applyInArrow(
        lambda block_table, query_table: _search_tile(block_table, query_table, k),
        ", ".join(f"{name} bigint" for name in _HIT_COLUMNS),
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _build_block(rows: pa.RecordBatch) -> dict:
    values = _to_matrix(rows["components"])
    min_values = values.min(axis=0)
    slices = bit_slices.to_bit_slices(values - min_values)
    ids = rows["vec_id"].to_numpy()
    return {
        "ids": ids,
        "lowest": min_values,
        "width": slices.shape[1],
        "slices": slices.tobytes(),
    }


def _search_tile(blocks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["components"])
    hits = [np.zeros((len(_HIT_COLUMNS), 0), np.int64)]
    for block in blocks.to_pylist():
        hits += _search_block(block, query_ids, query_vectors, k)
    return pa.table(list(np.hstack(hits)), names=_HIT_COLUMNS)


def _search_block(
    block: dict, query_ids: np.ndarray, query_vectors: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    ids = np.array(block["ids"])
    min_values = np.array(block["lowest"])
    num_dims = min(len(min_values), query_vectors.shape[1])
    slices = np.frombuffer(block["slices"], "<u8").reshape(
        len(min_values), block["width"], -1
    )[:num_dims]
    step = max(1, _WORDS_PER_BATCH // slices.shape[2])
    for start in range(0, len(query_ids), step):
        batch_ids = query_ids[start : start + step]
        weights = query_vectors[start : start + step, :num_dims]
        candidates = bit_slices.pack_bitmaps(ids != batch_ids[:, None])
        top_k_mask = bit_slices.select_top_k_rows(
            bit_slices.weighted_sums(slices, weights), candidates, k
        )
        query_idx, row_idx = np.nonzero(top_k_mask)
        hit_vectors = (
            bit_slices.decode_rows(slices, row_idx).astype(np.int64)
            + min_values[:num_dims]
        )
        yield np.array(
            [
                batch_ids[query_idx],
                ids[row_idx],
                _inner_products(hit_vectors, weights[query_idx]),
            ]
        )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if np.abs(left.astype(float) * right).sum(axis=1).max(initial=0) < 2**62:
        return (left * right).sum(axis=1)
    # Fall back to Python integers, which don't wrap around; the cast to int64 raises on overflow.
    return (left.astype(object) * right.astype(object)).sum(axis=1).astype(np.int64)
