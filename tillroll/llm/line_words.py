"""Word-level steps of line deduplication, implemented with DataFrame functions only.

A line's sketch consists of its `size`, two parity bitmaps and a `prefix` of its rarest tokens. A
token is a word's frequency class followed by bits of its hash. In `parity`, each word flips at
most one of 64 bits; `half` is the same, but covers only half of the hash space. The Hamming
distance between two lines' bitmaps is a lower bound on the number of words in which they differ
(Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_remove,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    ltrim,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.bits import bit_mask
from tillroll.operators.skew import KeySizes
from tillroll.session import tuned
from tillroll.sources.scratch import materialize

SEPARATORS = " \t\r"
SKETCH = ["size", "parity", "half"]
# Exact duplicates are identified by a 128-bit fingerprint: two hashes seeded with these names.
FINGERPRINT = ["high", "low"]
# `version` is a hash of the text, which distinguishes documents that share an id.
DOCUMENT = ["doc_id", "version"]
PLACE = [*DOCUMENT, "line_no"]

# Lines with more words than this need the second parity bitmap to filter out unrelated lines.
_LONG_LINE = 72
# A token is a word's hash with the highest byte replaced by the frequency class.
_CLASS_SHIFT = 56
# Tokens at or above this value have a count of roughly 64 or more.
_FREQUENT_TOKEN = 12 << _CLASS_SHIFT
# Maximum ratio between line sizes in the same band.
_BAND_WIDTH = 1.4
# Each counting task shuffles all its counters, so it should read far more words than counters.
_LINES_PER_COUNTING_TASK = 500_000

# Each batch of hashes is copied several times when cached to disk, so it should fit the CPU cache.
_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.batchSize": "500"}
# Size Spark's fastest aggregation hash map to hold a million counters.
_COUNTING_SETTINGS = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}


def has_words(line: Column) -> Column:
    """Return whether the line contains any non-separator character."""
    # Trim only the left side: a right trim makes Spark index every character of the line.
    return ltrim(line, lit(SEPARATORS)) != ""


def explode_lines(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per non-blank line, with `line_no`, `line` and a fingerprint."""
    exploded = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = texts.select("*", exploded).drop("text").where(has_words(col("line")))
    return lines.withColumns(
        {name: xxhash64(lit(name), "line") for name in FINGERPRINT}
    )


def deduplicate_by_fingerprint(lines: DataFrame) -> DataFrame:
    """Keep the first row in corpus order for each fingerprint."""
    row_number = F.row_number().over(Window.partitionBy(*FINGERPRINT).orderBy(*PLACE))
    return (
        lines.withColumn("occurrence", row_number)
        .where("occurrence = 1")
        .drop("occurrence")
    )


@contextmanager
def sketched_lines(
    texts: DataFrame, threshold: Fraction, counters: int
) -> Iterator[DataFrame]:
    """Yield the lines kept by `deduplicate_by_fingerprint`, with a sketch in place of their text.

    Word frequencies are counted over all lines, including duplicates. While the context is open,
    the word hashes are persisted on executor disks so that counting and sketching can reuse them.
    Spark recomputes the partitions of any lost executor.
    """
    hashes = transform(_split_words(col("line")), lambda word: xxhash64(word))
    distinct_hashes = array_except(hashes, array(xxhash64(lit(""))))
    hashed = explode_lines(texts).withColumn("hashes", distinct_hashes).drop("line")
    try:
        with tuned(texts.sparkSession, _CACHE_SETTINGS):
            hashed.persist(StorageLevel.DISK_ONLY)
        deduped = deduplicate_by_fingerprint(
            _compute_prefixes(hashed, threshold, counters)
        )
        sketched = deduped.join(_parities(hashed).hint("shuffle_hash"), FINGERPRINT)
        yield sketched.withColumn("half", when(col("size") > _LONG_LINE, col("half")))
    finally:
        hashed.unpersist(blocking=True)


def _compute_prefixes(
    lines: DataFrame, threshold: Fraction, counters: int
) -> DataFrame:
    """Compute each line's `size` and the `prefix` of its rarest tokens.

    Spark interprets lambda bodies without codegen, so the per-word expression is kept minimal.
    """
    bits = max(counters.bit_length() - 1, 64 - _CLASS_SHIFT)

    def to_token(word_hash: Column) -> Column:
        token = word_hash.bitwiseXOR(get("masks", _counter_index(word_hash, bits)))
        # Spark sorts an array without boxing only if its elements are non-nullable.
        return coalesce(token, lit(0))

    size = F.size("hashes").cast("bigint")
    max_misses = (
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    prefix = F.slice(
        sort_array(transform("hashes", to_token)), 1, max_misses.cast("int") + 1
    )
    # Lambdas cannot contain subqueries. This column is used only once, so it is inlined, not copied.
    return lines.withColumn(
        "masks", _frequency_class_masks(lines, bits).scalar()
    ).select(*FINGERPRINT, *PLACE, size.alias("size"), prefix.alias("prefix"))


def _parities(lines: DataFrame) -> DataFrame:
    """Compute both parity bitmaps per fingerprint using aggregates, which support codegen.

    Each word is ORed into the bitmap for its quarter of the hash space, so duplicate lines do not
    affect the result. When those bitmaps are XORed together, each word flips at most one bit.
    """
    word = col("word")
    q1, q2, q3, q4 = (
        bit_or(
            (word.bitwiseAND(3 << 6) == quarter << 6).cast("bigint") * bit_mask(word)
        )
        for quarter in range(4)
    )
    half = q1.bitwiseXOR(q2)
    parity = half.bitwiseXOR(q3).bitwiseXOR(q4)
    words = lines.select(*FINGERPRINT, explode("hashes").alias("word"))
    return words.groupBy(*FINGERPRINT).agg(parity.alias("parity"), half.alias("half"))


def explode_postings(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per prefix token; `rest` counts the line's tokens from that one onward."""
    exploded = posexplode("prefix").alias("position", "token")
    tokens = lines.select("line_id", *SKETCH, *extra_cols, exploded)
    return tokens.withColumn("rest", col("size") - col("position")).drop("position")


def posting_bit() -> Column:
    """Return the posting's bit in its line's bitmask. Bits can collide for very long lines."""
    return bit_mask(col("rest"))


def split_by_size_band(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Split each frequent token in the postings into one token per line-size band.

    Two lines join in the band of the larger one. Each posting is therefore replicated from its own
    line's band up to the band of the largest line with which it could pass the positional filter.
    """
    num, denom = threshold.as_integer_ratio()

    def to_band(size: Column) -> Column:
        band_index = floor(log(size) / math.log(_BAND_WIDTH))
        return when(col("token") >= _FREQUENT_TOKEN, band_index).otherwise(0)

    max_size = greatest("size", expr(f"rest * {denom + num} div {num} - size"))
    banded = postings.withColumn(
        "band", explode(sequence(to_band(col("size")), to_band(max_size)))
    )
    # Fold the band into the token, because Spark uses radix sort only for a single numeric key.
    return banded.withColumn("token", col("token") + col("band")).drop("band")


def suspects_among(
    lines: DataFrame, token_sizes: KeySizes, threshold: Fraction
) -> DataFrame:
    """Return the `line_id` of each line that passes the filters with another on a non-hot token.

    A line appears at least once per such token, with its `posting_bit` as `passed`.
    """
    postings = split_by_size_band(
        explode_postings(lines).where(~token_sizes.is_hot()), threshold
    )
    shares_token = expr("own.token = other.token and own.line_id != other.line_id")
    # Both sides of the self-join have the same plan, so they reuse one shuffle.
    right = postings.hint("merge").alias("other")
    hits = postings.alias("own").join(
        right, passes_filters(threshold) & shares_token, "left_semi"
    )
    return hits.select("line_id", posting_bit().alias("passed"))


def similar_to_any(
    own: DataFrame, other: DataFrame, on: Column, threshold: Fraction
) -> DataFrame:
    """Return the `line_id` of each line whose exact similarity to a joined line meets `threshold`.

    The semi join stops comparing a line after its first match.
    """
    shared = array_intersect(
        _split_words(col("own.line")), _split_words(col("other.line"))
    )
    are_similar = _meets_overlap_threshold(
        F.size(array_remove(shared, "")).cast("bigint"), threshold
    )
    return own.join(other, on & are_similar, "left_semi").select("line_id")


def passes_filters(threshold: Fraction) -> Column:
    """Return whether every upper bound on a pair's overlap meets the threshold.

    Assumes the pair is joined on its first shared token.
    """

    def max_overlap(distance: Column) -> Column:
        return shiftright(col("own.size") + col("other.size") - distance, 1)

    parity_xor = expr("own.parity ^ other.parity")
    half_xor = expr("own.half ^ other.half")
    split_distance = zeroifnull(
        bit_count(half_xor) + bit_count(parity_xor.bitwiseXOR(half_xor))
    )
    length_bound = least("own.size", "other.size")
    position_bound = least("own.rest", "other.rest")
    # Apply the parity filter first, since it rejects nearly all pairs.
    return _meets_overlap_threshold(
        max_overlap(bit_count(parity_xor)), threshold
    ) & _meets_overlap_threshold(
        least(length_bound, position_bound, max_overlap(split_distance)), threshold
    )


def _meets_overlap_threshold(overlap: Column, threshold: Fraction) -> Column:
    num, denom = threshold.as_integer_ratio()
    return overlap * (denom + num) >= (col("own.size") + col("other.size")) * num


def _split_words(line: Column) -> Column:
    """Split the line into lowercase words. Consecutive separators produce empty strings."""
    other_seps = SEPARATORS[1:]
    has_other_seps = reduce(or_, (line.contains(separator) for separator in other_seps))
    normalized = when(
        has_other_seps, regexp_replace(line, f"[{other_seps}]", " ")
    ).otherwise(line)
    # Splitting on a literal character takes a third of the time of a regex split.
    return split(lower(normalized), " ")


def _counter_index(word_hash: Column, bits: int) -> Column:
    return shiftrightunsigned(word_hash, 64 - bits).cast("int")


def _frequency_class_masks(lines: DataFrame, bits: int) -> DataFrame:
    """Return one row with an array of XOR masks, one per counter, that convert hashes to tokens.

    All hashes in a counter share the same highest byte. A counter's frequency class increases with
    its word count.
    """

    def to_mask(packed: Column) -> Column:
        highest_byte = shiftright(packed, bits)
        return shiftleft(packed.bitwiseXOR(highest_byte), _CLASS_SHIFT)

    spark = lines.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism, lines.count() // _LINES_PER_COUNTING_TASK
    )
    words = lines.coalesce(num_tasks).select(explode("hashes").alias("word"))
    counts = words.groupBy(_counter_index(col("word"), bits).alias("counter")).count()
    all_counters = spark.range(2**bits).withColumn("count", lit(1))
    frequency_class = floor(2 * log2(F.sum("count"))).alias("class")
    by_counter = counts.union(all_counters).groupBy("counter").agg(frequency_class)
    packed_classes = sort_array(collect_list(col("counter") * 256 + col("class")))
    with tuned(spark, _COUNTING_SETTINGS):
        return materialize(
            by_counter.agg(transform(packed_classes, to_mask).alias("masks"))
        )
