"""Shared helpers for text operators: size-bounded UDF batching, hashing and exact thresholds."""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    sha2,
    substring,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Processing a text can take 100x its size in memory.
CHUNK_BYTES = 2**20
# Spark's default 64 MB batches are held in several copies, off-heap and in the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

ChunkFunction = Callable[[list[bytes]], list | pa.Array]


def map_texts(
    text: Column | str, make_fn: Callable[[], ChunkFunction], result_type: str
) -> Column:
    """Map a text column in chunks with an Arrow UDF. Other columns stay in the JVM.

    Each task calls `make_fn` once to create a function that maps a list of UTF-8 texts to one
    result per text. Nulls are passed as empty texts. A chunk holds at most `CHUNK_BYTES`, excluding
    its last text. Also sets the session's Arrow batch size to suit text data, unless it is already
    configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = make_fn()
        for batch in batches:
            sizes = pc.binary_length(batch).to_numpy()
            for chunk in slice_by_size(sizes, CHUNK_BYTES):
                yield pa.array(chunk_fn(batch[chunk].to_pylist()), arrow_type)

    return arrow_udf(map_chunks, spark_type)(null_to_empty(text).cast("binary"))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is below `limit`."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def decoded(text: bytes) -> str:
    """Decode UTF-8 text, replacing invalid bytes with U+FFFD."""
    return text.decode(errors="replace")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    for _ in range(2):
        values = (values ^ values >> 32) * GOLDEN_RATIO
    return values ^ values >> 32


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte SHA-256 prefix to shuffle in place of the text. Null is hashed as empty."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it in an array lambda."""
    return transform(array(value), body)[0]


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a ratio of small integers for exact comparisons."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return ratio
