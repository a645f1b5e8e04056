"""Count the segment subsets that are unique to each text in a corpus.

There are about two subsets for every three words, so they are shuffled as arrays in fixed-size
buckets instead of one row each: first by signature, then back by owner.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tillroll.llm.segments import BAND_MASK, Segmentation
from tillroll.llm.texts import slice_by_size

_BUCKET_SCHEMA = "band bigint, bucket bigint, keys array<bigint>, values array<bigint>"

# Sentinel owner ID for a signature shared by several texts.
_MULTIPLE_OWNERS = 0
_TEXT_BYTES_PER_BATCH = 2**23
# Total required differences of the sets in one bucket. Each difference takes about 1.5 subsets.
_REQUIRED_SUBSETS_PER_BUCKET = 1_000_000


def owner_id(digest: Column | str) -> Column:
    """Return a numeric ID shared by all exact copies of a text. Never equals `_MULTIPLE_OWNERS`."""
    return xxhash64(digest).bitwiseOR(1)


def count_unique_subsets(
    texts_df: DataFrame, scheme: Segmentation, required_by_band: Mapping[int, int]
) -> DataFrame:
    """Count unique subsets (`own`) per `holder` and `band`, given `digest` and `text` columns."""
    bucket_counts = np.ones(BAND_MASK + 1, np.int64)
    for band, required in required_by_band.items():
        bucket_counts[band] = math.ceil(required / _REQUIRED_SUBSETS_PER_BUCKET)

    def bucket_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for rows in (
                batch[chunk] for chunk in slice_by_size(sizes, _TEXT_BYTES_PER_BATCH)
            ):
                subsets = list(map(scheme.filled_subsets, rows["text"].to_pylist()))
                owners = np.repeat(rows["holder"].to_numpy(), list(map(len, subsets)))
                signatures, owners = _deduplicate_signatures(
                    np.concatenate(subsets), owners
                )
                yield _partition_into_buckets(
                    signatures & BAND_MASK, signatures, owners, bucket_counts
                )

    def count_unique_in_bucket(rows: pa.Table) -> pa.Table:
        band, signatures, owners = _concat_bucket_rows(rows)
        _, owners = _deduplicate_signatures(signatures, owners)
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table(
            _partition_into_buckets(
                np.full_like(counts, band), owners, counts, bucket_counts
            )
        )

    return (
        texts_df.dropna(subset="text")
        .select(owner_id("digest").alias("holder"), col("text").cast("binary"))
        .mapInArrow(bucket_signatures, _BUCKET_SCHEMA)
        .groupBy("band", "bucket")
        .applyInArrow(count_unique_in_bucket, _BUCKET_SCHEMA)
        .groupBy("band", "bucket")
        .applyInArrow(_count_by_owner, "holder bigint, own bigint, band bigint")
    )


def _deduplicate_signatures(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate signatures, marking those shared between texts with `_MULTIPLE_OWNERS`.

    This keeps even the most frequent signature from skewing its bucket. Input order is preserved
    because runs of the same owner compress well.
    """
    order = np.argsort(signatures)
    is_duplicate = signatures[order[1:]] == signatures[order[:-1]]
    duplicate_indices = order[1:][is_duplicate]
    first_indices = order[
        np.maximum.accumulate(np.arange(1, len(order)) * ~is_duplicate)[is_duplicate]
    ]
    owners = owners.copy()
    owners[first_indices[owners[first_indices] != owners[duplicate_indices]]] = (
        _MULTIPLE_OWNERS
    )
    return np.delete(signatures, duplicate_indices), np.delete(
        owners, duplicate_indices
    )


def _partition_into_buckets(
    bands: np.ndarray, keys: np.ndarray, values: np.ndarray, bucket_counts: np.ndarray
) -> pa.RecordBatch:
    """Group keys and values into one row per bucket, with `bucket_counts[band]` buckets per band."""
    buckets = (np.cumsum(bucket_counts) - bucket_counts)[bands] + (
        keys >> 8
    ) % bucket_counts[bands]
    order = np.argsort(
        buckets.astype(np.min_scalar_type(bucket_counts.sum())), kind="stable"
    )
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    offsets = np.append(starts, len(order)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, column[order]) for column in (keys, values)
    )
    names = ["band", "bucket", "keys", "values"]
    return pa.record_batch(
        [bands[order[starts]], buckets[order[starts]], *list_arrays], names
    )


def _concat_bucket_rows(rows: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys, values = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("keys", "values")
    )
    return rows["band"][0].as_py(), keys, values


def _count_by_owner(rows: pa.Table) -> pa.Table:
    band, owners, partial_counts = _concat_bucket_rows(rows)
    owners, owner_indices = np.unique(owners, return_inverse=True)
    totals = np.bincount(owner_indices, partial_counts).astype(np.int64)
    return pa.table(
        {"holder": owners, "own": totals, "band": np.full_like(totals, band)}
    )
