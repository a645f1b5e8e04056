"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is an exact set-similarity self-join (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection", 2008). With each line's words sorted by ascending frequency, two similar
lines must share a word within a short prefix of both. Candidate pairs that share a prefix word go
through length, positional and parity filters, and are then verified word by word; see `line_words`.

One earlier match is enough to drop a line, so the pairs within a cluster of duplicates are never
enumerated.
"""

import math
from fractions import Fraction
from types import ModuleType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm import line_words, line_words_numpy
from tillroll.llm.line_words import (
    DOCUMENT,
    PLACE,
    SEPARATORS,
    SKETCH,
    has_words,
    passes_filters,
    posting_bit,
    explode_postings,
)
from tillroll.llm.texts import as_fraction, let, null_to_empty
from tillroll.operators.prefilter import apply_bloom_filter
from tillroll.operators.skew import estimate_key_sizes, null_safe_join, spread_join
from tillroll.session import tuned
from tillroll.sources.scratch import materialize, materialize_result

# Factor by which the sample of indexed lines grows from one probe pass to the next.
_GROWTH = 16
# Intermediate tables are mostly hashes, which do not benefit from Parquet dictionary encoding.
_STORAGE_SETTINGS = {"parquet.enable.dictionary": "false"}


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    counters: int = 2**20,
    with_numpy: bool = False,
) -> DataFrame:
    """Remove duplicate lines from `text` and add their zero-based numbers as `removed_lines`.

    Each line is treated as the set of its lowercased words, split on spaces, tabs and carriage
    returns. A line is removed if its Jaccard similarity with any earlier line, kept or not, is at
    least `threshold`. Lines are ordered by `doc_id` (nulls first) and then by position, so
    duplicates within a document are removed too. Corpus-wide word frequencies are counted in
    `counters` hash buckets; this must be a power of two and only affects performance. By default
    only DataFrame functions are used; `with_numpy` gives the same result in less CPU time.

    Blank lines are always kept, so null and empty texts are unchanged. Texts and lines are never
    truncated. Rows with the same id and text are treated as one document and all get the same
    result; other rows that share an id are ordered by a hash of their text. Empty input returns an
    empty DataFrame. An existing `removed_lines` column is overwritten; all other columns are
    preserved regardless of name.
    """
    deduped = _remove_duplicate_lines(
        docs, threshold, counters, with_numpy, keep_emptied=True
    )
    row = col("row").withField("removed_lines", col("removed"))
    return deduped.select(row.alias("row")).select("row.*")


def drop_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    counters: int = 2**20,
    with_numpy: bool = False,
) -> DataFrame:
    """Like `dedup_lines`, but add no column and drop documents that lose all their words."""
    return _remove_duplicate_lines(
        docs, threshold, counters, with_numpy, keep_emptied=False
    ).select("row.*")


def _remove_duplicate_lines(
    docs: DataFrame,
    threshold: float,
    counters: int,
    with_numpy: bool,
    keep_emptied: bool,
) -> DataFrame:
    """Return each `row` with its deduplicated text, along with the `removed` line numbers."""
    ratio = as_fraction(threshold)
    text_hash = xxhash64("text").alias("version")
    texts = docs.select("doc_id", text_hash, "text")
    backend = line_words_numpy if with_numpy else line_words
    spark = docs.sparkSession
    with tuned(spark, _STORAGE_SETTINGS):
        kept = materialize_result(
            spark, lambda: _find_lines_to_keep(texts, ratio, counters, backend)
        )

    rows = docs.select("doc_id", text_hash, struct("*").alias("row"))
    joined = null_safe_join(rows, kept.hint("shuffle_hash"), DOCUMENT, "left")
    if not keep_emptied:
        was_blank = ~null_to_empty("row.text").rlike(f"[^{SEPARATORS}\n]")
        joined = joined.where(isnotnull("kept") | was_blank)
    rebuilt = inline(array(let(split("row.text", "\n"), _rebuild_text)))
    text = when(isnotnull("row.text"), col("text"))
    return joined.select("row", rebuilt).withColumn(
        "row", col("row").withField("text", text)
    )


def _rebuild_text(lines: Column) -> Column:
    empty_array = array().cast("array<int>")
    non_blank = transform(lines, lambda line, line_no: when(has_words(line), line_no))
    removed = array_except(array_compact(non_blank), coalesce("kept", empty_array))

    def drop_lines(line_numbers: Column) -> Column:
        remaining = array_except(sequence(lit(0), array_size(lines) - 1), line_numbers)
        text = array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")
        return struct(
            text.alias("text"), coalesce(line_numbers, empty_array).alias("removed")
        )

    unchanged = struct(col("row.text").alias("text"), empty_array.alias("removed"))
    all_kept = array_size("kept") == array_size(lines)
    return when(all_kept, unchanged).otherwise(let(removed, drop_lines))


def _find_lines_to_keep(
    texts: DataFrame, threshold: Fraction, counters: int, words: ModuleType
) -> DataFrame:
    """Return, per document, the numbers of the non-blank lines that match no earlier line."""
    with words.sketched_lines(texts, threshold, counters) as sketched:
        line_id = monotonically_increasing_id().alias("line_id")
        lines = materialize(sketched.select(line_id, *PLACE, *SKETCH, "prefix"))
    candidates = materialize(
        _attach_text_and_ordered_ids(
            _filter_candidate_lines(lines, threshold, words), texts
        )
    )
    duplicate_ids = _find_duplicate_line_ids(candidates, threshold, words)
    duplicates = candidates.join(duplicate_ids, "line_id", "left_semi")
    combined = lines.select(*PLACE).unionByName(
        duplicates.select(*DOCUMENT, col("line_no").alias("repeat")),
        allowMissingColumns=True,
    )
    kept = array_except(collect_list("line_no"), collect_list("repeat")).alias("kept")
    # A document's lines are spread across files, so map-side partial aggregation would not help.
    return (
        combined.repartition(*DOCUMENT)
        .groupBy(*DOCUMENT)
        .agg(kept)
        .where("size(kept) > 0")
    )


def _filter_candidate_lines(
    lines: DataFrame, threshold: Fraction, words: ModuleType
) -> DataFrame:
    """Return the lines that pass the filters with any other line, without enumerating pairs.

    `passed` is a bitmask of the postings that passed; no other posting can produce a match.
    Postings of hot tokens, which are too frequent for one task, pass unchecked; later joins salt
    those tokens.
    """
    postings = explode_postings(lines)
    token_sizes = estimate_key_sizes(postings, ["token"])
    candidates = words.suspects_among(lines, token_sizes, threshold)
    hot_postings = postings.where(token_sizes.is_hot()).select("line_id", posting_bit())
    passed_mask = bit_or("passed").alias("passed")
    ids = materialize(
        candidates.union(hot_postings).groupBy("line_id").agg(passed_mask)
    )
    return materialize(apply_bloom_filter(lines, ids, ["line_id"]).join(ids, "line_id"))


def _candidate_postings(lines: DataFrame) -> DataFrame:
    postings = explode_postings(lines, "passed")
    return postings.where(col("passed").bitwiseAND(posting_bit()) != 0).drop("passed")


def _attach_text_and_ordered_ids(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each line's text as `line` and reassign `line_id` to increase in corpus order."""
    line_structs = collect_list(struct("line_no", *SKETCH, "prefix", "passed")).alias(
        "wanted"
    )
    by_document = lines.repartition(*DOCUMENT).groupBy(*DOCUMENT).agg(line_structs)
    with_text = let(
        split("text", "\n"),
        lambda all_lines: transform(
            "wanted", lambda line: line.withField("line", all_lines[line["line_no"]])
        ),
    )
    prefiltered = apply_bloom_filter(texts, lines, DOCUMENT)
    joined = null_safe_join(
        prefiltered, by_document.hint("shuffle_hash"), DOCUMENT, "inner"
    )
    exploded = materialize(joined.select(*DOCUMENT, inline(with_text)))
    deduped = (
        exploded.repartitionByRange(*PLACE)
        .dropDuplicates(PLACE)
        .sortWithinPartitions(*PLACE)
    )
    return deduped.withColumn("line_id", monotonically_increasing_id())


def _find_duplicate_line_ids(
    lines: DataFrame, threshold: Fraction, words: ModuleType
) -> DataFrame:
    """Return the `line_id` of every line that is similar to an earlier one.

    Unmatched lines probe progressively larger random samples of the index, ending with the full
    index. A line with many matches finds one in a small sample and stops, so it joins with about
    `_GROWTH` of them regardless of the total. In all but the last pass, each line is verified only
    against its most likely match.
    """
    postings = materialize(_candidate_postings(lines))
    max_postings = postings.groupBy("token").count().agg(F.max("count")).first()[0] or 1
    matched = lines.select("line_id").limit(0)
    for step in reversed(range(max(1, math.ceil(math.log(max_postings, _GROWTH))))):
        sample = postings.where(xxhash64("line_id") % _GROWTH**step == 0)
        # A hash join avoids sorting the probes, but cannot spill, which the full index may require.
        sample = sample.hint("shuffle_hash") if step else sample
        probes = _candidate_postings(lines.join(matched, "line_id", "left_anti"))
        hits = spread_join(
            sample.alias("other"), probes.alias("own"), ["token"], spread_by="line_id"
        )
        candidates = hits.where(
            passes_filters(threshold) & expr("other.line_id < own.line_id")
        )
        later_id = col("own.line_id").alias("later")
        nearest_id = expr(
            "min_by(other.line_id, bit_count(own.parity ^ other.parity)) line_id"
        )
        if step:
            pairs = candidates.groupBy(later_id).agg(nearest_id)
        else:
            pairs = candidates.select(later_id, "other.line_id").distinct()
        verified = _verified(materialize(pairs), lines, threshold, words)
        matched = matched.union(materialize(verified))
    return matched


def _verified(
    pairs: DataFrame, lines: DataFrame, threshold: Fraction, words: ModuleType
) -> DataFrame:
    """Verify candidate pairs and return the `later` id of each similar pair as `line_id`."""
    texts = lines.select("line_id", "size", "line")
    earlier_lines = spread_join(pairs, texts, ["line_id"], spread_by="later").alias(
        "other"
    )
    join_condition = expr("later = own.line_id")
    return words.similar_to_any(
        texts.alias("own"), earlier_lines, join_condition, threshold
    )
