"""NumPy backend for `line_words`. Requires Python on the executors but uses far less CPU time."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from tillroll.llm.line_words import (
    SEPARATORS,
    SKETCH,
    deduplicate_by_fingerprint,
    explode_lines,
)
from tillroll.llm.texts import (
    CHUNK_BYTES,
    decoded,
    map_texts,
    null_to_empty,
    slice_by_size,
    mix64,
)
from tillroll.operators.skew import KeySizes

_SKETCHES = "struct<size: bigint, parity: bigint, half: bigint, prefix: array<bigint>>"
_COUNTS = "first int, counts array<bigint>"
_PACKS = "bucket bigint, postings binary"
_POSTING = np.dtype(
    [(name, "<i8") for name in ("token", "line_id", "parity", "half")]
    + [(name, "<i4") for name in ("size", "rest")]
)
_TO_SPACES = bytes.maketrans(SEPARATORS.encode(), b" " * len(SEPARATORS))

_COUNTERS_PER_ROW = 4096
_HASH_BITS = 40
# A token (hash plus a 7-bit frequency class) and its line index must fit in one int64 sort key.
_TOKEN_BITS = _HASH_BITS + 7
_LINES_AT_ONCE = 2 ** (63 - _TOKEN_BITS)
_POSTINGS_PER_BUCKET = 500_000
# If a posting has more potential matches than this, skip the filters and treat all as candidates.
_CROWDED = 1024


@contextmanager
def sketched_lines(
    texts: DataFrame, threshold: Fraction, counters: int
) -> Iterator[DataFrame]:
    """Yield the deduplicated lines, with their text replaced by a sketch.

    Word frequencies are counted over all words in the input.
    """
    freq_classes = (2 * np.log2(_count_words(texts, counters) + 1)).astype(np.uint8)

    def sketch_batch(texts: list[bytes]) -> pa.Array:
        chunks = (
            texts[i : i + _LINES_AT_ONCE] for i in range(0, len(texts), _LINES_AT_ONCE)
        )
        return pa.concat_arrays(
            [_compute_sketches(chunk, freq_classes, threshold) for chunk in chunks]
        )

    sketched_df = explode_lines(texts).withColumn(
        "sketch", map_texts("line", lambda: sketch_batch, _SKETCHES)
    )
    yield deduplicate_by_fingerprint(
        sketched_df.select("*", "sketch.*").drop("line", "sketch")
    )


def suspects_among(
    lines: DataFrame, token_sizes: KeySizes, threshold: Fraction
) -> DataFrame:
    """Return the `line_id` of each line that passes the filters with another on a non-hot token.

    Postings are packed by token bucket before the shuffle, so Spark does not have to sort them
    individually. All postings of a candidate line are marked as `passed`.
    """
    buckets = max(1, math.ceil(token_sizes.rows / _POSTINGS_PER_BUCKET))
    pack_batch = partial(
        _pack_postings, buckets=buckets, hot=np.array(token_sizes.leading, np.int64)
    )
    sketches_df = lines.select("line_id", *SKETCH, "prefix")
    by_bucket = sketches_df.mapInArrow(
        lambda batches: map(pack_batch, batches), _PACKS
    ).groupBy("bucket")
    candidates_df = by_bucket.applyInArrow(
        lambda table: _find_candidates(table, threshold), "line_id bigint"
    )
    return candidates_df.withColumn("passed", lit(-1).cast("bigint"))


def similar_to_any(
    own: DataFrame, other: DataFrame, on: Column, threshold: Fraction
) -> DataFrame:
    """Return each `own.line_id` whose exact Jaccard similarity to a joined line meets the threshold."""
    numerator, denominator = threshold.as_integer_ratio()

    @arrow_udf("boolean")
    def meets_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        word_sets = (
            (set(_normalize_line(x.as_py()).split(b" ")) - {b""} for x in side)
            for side in (left, right)
        )
        results = [
            len(a & b) * denominator >= len(a | b) * numerator
            for a, b in zip(*word_sets)
        ]
        return pa.array(results, pa.bool_())

    is_similar = meets_threshold(
        col("own.line").cast("binary"), col("other.line").cast("binary")
    )
    return own.join(other, on).where(is_similar).select("own.line_id").distinct()


def _normalize_line(text: bytes) -> bytes:
    lowered = text.lower() if text.isascii() else decoded(text).lower().encode()
    return lowered.translate(_TO_SPACES)


def _hash_words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the word count of each line."""
    content = b"\n".join([b"", *map(_normalize_line, lines), b" " * 8])
    codes = np.frombuffer(content, np.uint8)
    in_word = (codes != ord(" ")) & (codes != ord("\n"))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    # A word of up to 16 bytes is fully covered by its first and last 8 bytes.
    windows = np.ndarray(len(codes) - 7, "<u8", content, strides=1)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    hashes = mix64((windows[starts] << excess_bits) + excess_bits)
    long_words = np.flatnonzero(lengths > 8)
    tail_hashes = mix64(windows[ends[long_words] - 8]) * (
        2 * lengths[long_words] + 1
    ).view(np.uint64)
    hashes[long_words] = mix64(hashes[long_words] + tail_hashes)
    for i in long_words[lengths[long_words] > 16].tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(content[starts[i] : ends[i]])
    line_breaks = np.flatnonzero(codes == ord("\n"))
    return hashes.view(np.int64), np.diff(np.searchsorted(starts, line_breaks))


def _count_words(texts: DataFrame, counters: int) -> np.ndarray:
    """Count words by hash into one array per task, then sum the arrays chunk by chunk."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.int64)
        for batch_texts in (batch["text"] for batch in batches):
            for chunk in slice_by_size(
                pc.binary_length(batch_texts).to_numpy(), CHUNK_BYTES
            ):
                np.add.at(
                    counts,
                    _hash_words(batch_texts[chunk].to_pylist())[0] & counters - 1,
                    1,
                )
        return _to_count_batches(counts)

    sum_counts = partial(_sum_count_batches, counters=counters)
    counts_df = (
        texts.select(null_to_empty("text").cast("binary").alias("text"))
        .mapInArrow(count_partition, _COUNTS)
        .repartition("first")
        .mapInArrow(lambda batches: _to_count_batches(sum_counts(batches)), _COUNTS)
    )
    return sum_counts(counts_df.toArrow().to_batches())


def _to_count_batches(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(counts), _COUNTERS_PER_ROW):
        if (chunk := counts[start : start + _COUNTERS_PER_ROW]).any():
            yield pa.record_batch({"first": np.int32([start]), "counts": [chunk]})


def _sum_count_batches(batches: Iterator[pa.RecordBatch], counters: int) -> np.ndarray:
    counts = np.zeros(counters, np.int64)
    for batch in batches:
        for start, chunk in zip(batch["first"].to_pylist(), batch["counts"]):
            counts[start : start + len(chunk)] += chunk.values.to_numpy()
    return counts


def _compute_sketches(
    lines: list[bytes], freq_classes: np.ndarray, threshold: Fraction
) -> pa.Array:
    hashes, word_counts = _hash_words(lines)
    tokens = freq_classes[hashes & len(freq_classes) - 1].astype(np.int64) << _HASH_BITS
    tokens |= hashes >> 64 - _HASH_BITS & 2**_HASH_BITS - 1
    line_keys = np.arange(len(lines)) << _TOKEN_BITS
    keys = np.sort(np.repeat(line_keys, word_counts) | tokens)
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    line_starts = np.searchsorted(keys, line_keys)
    sizes = np.diff(line_starts, append=len(keys))

    bits = 1 << (keys & 63)
    parities = (
        np.bitwise_xor.reduceat(masks, line_starts)
        for masks in (bits, bits * (keys >> 6 & 1))
    )
    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    offsets = np.append(0, prefix_lengths.cumsum())
    prefix_indices = np.arange(offsets[-1]) + np.repeat(
        line_starts - offsets[:-1], prefix_lengths
    )
    prefixes = pa.ListArray.from_arrays(
        offsets, keys[prefix_indices] & 2**_TOKEN_BITS - 1
    )
    names = ["size", "parity", "half", "prefix"]
    return pa.StructArray.from_arrays([sizes, *parities, prefixes], names)


def _pack_postings(
    lines: pa.RecordBatch, buckets: int, hot: np.ndarray
) -> pa.RecordBatch:
    """Serialize the lines' postings into one binary row per bucket, excluding `hot` tokens."""
    tokens = lines["prefix"].flatten().to_numpy()
    prefix_lengths = lines["prefix"].value_lengths().to_numpy()
    token_indices = np.flatnonzero(~np.isin(tokens, hot))
    token_indices = token_indices[np.argsort(tokens[token_indices] % buckets)]
    line_indices = np.repeat(np.arange(len(lines)), prefix_lengths)[token_indices]

    postings = np.empty(len(token_indices), _POSTING)
    for name in ("line_id", *SKETCH):
        postings[name] = lines[name].to_numpy()[line_indices]
    positions = token_indices - (prefix_lengths.cumsum() - prefix_lengths)[line_indices]
    postings["token"], postings["rest"] = (
        tokens[token_indices],
        postings["size"] - positions,
    )

    bucket_ids = postings["token"] % buckets
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    payloads = [chunk.tobytes() for chunk in np.split(postings, bucket_starts)[1:]]
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "postings": pa.array(payloads, pa.binary()),
        }
    )


def _find_candidates(packed_postings: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the `line_id` of each candidate line in a bucket.

    Once sorted by token and size, a posting can only match a contiguous range of those after it.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = np.frombuffer(
        b"".join(packed_postings["postings"].to_pylist()), _POSTING
    )
    token_codes = pa.array(postings["token"]).dictionary_encode().indices.to_numpy()
    sort_keys = token_codes.astype(np.int64) << 32 | postings["size"]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    names = ("line_id", "size", "rest", "parity", "half")
    line_ids, size, rest, parity, half = (
        postings[name].astype(np.int64)[order] for name in names
    )
    parity_halves = (parity ^ half).view(np.uint64), half.view(np.uint64)

    max_size = np.clip(
        rest * (denominator + numerator) // numerator - size, 0, 2**32 - 1
    )
    left = np.arange(len(line_ids))
    ends = np.searchsorted(sort_keys, sort_keys - size + max_size, side="right")
    exceeds_limit = ends - left > _CROWDED
    is_candidate = np.maximum.accumulate(ends * exceeds_limit) > left
    left = left[~exceeds_limit]
    for offset in range(1, _CROWDED):
        if not len(left := left[left + offset < ends[left]]):
            break
        right = left + offset
        size_sum = size[left] + size[right]
        hamming = sum(
            np.bitwise_count(bits[left] ^ bits[right]) for bits in parity_halves
        )
        passes = (
            np.minimum(rest[right], (size_sum - hamming) // 2)
            * (denominator + numerator)
            >= size_sum * numerator
        )
        is_candidate[left[passes]] = is_candidate[right[passes]] = True
    return pa.table({"line_id": np.unique(line_ids[is_candidate])})
