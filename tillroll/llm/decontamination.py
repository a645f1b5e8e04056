"""Detect benchmark contamination in training documents, including fuzzy and partial matches.

The benchmark is broadcast to the executors in blocks of bounded size. Each block takes one pass
over the documents, without a shuffle. See `edit_matching` for the search algorithm.
"""

import math
import re
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    least,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.edit_matching import Match, PatternSet
from tillroll.llm.texts import ChunkFunction, decoded, map_texts
from tillroll.sources.scratch import materialize

_MATCHES_TYPE = "array<struct<item_id: bigint, distance: int, start: int, end: int, whole: boolean>>"
_INSIDE_WORD_PATTERN = re.compile(r"(?<=\w)(?=\w)")


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 16,
    block_chars: int = 2_000_000,
    passage_words: int = 13,
) -> DataFrame:
    """Add `contaminated`, and `matches` with the best match for each item found in `text`.

    Texts and items (`item_id`, `text`) are lowercased and their whitespace is collapsed. An item
    matches if a substring of the text is within Levenshtein distance floor(`error_rate` * length)
    of it or, failing that, of one of its passages (n-grams of `passage_words` words), whose limit
    is based on the passage's length. There are no false negatives. Each match has the `item_id`,
    the edit `distance`, the `start` and `end` of the words it overlaps (0-based, end-exclusive code
    point offsets into the original text), and `whole`, which is false for a passage match. Ties on
    distance go to the first occurrence.

    Items shorter than `min_chars` must match exactly and must not start or end inside a word.
    Null and blank items are ignored.

    Null and empty texts have no matches, and texts are never truncated. Duplicate rows each get a
    result, and duplicate items count once. An empty benchmark flags no documents, and empty input
    returns no rows. Existing columns are preserved unless they share a name with an output column.
    Each pass searches for about `block_chars` characters of items and passages.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(
            f"the error rate must be at least 0 and below 1, not {error_rate}"
        )
    if passage_words < 1:
        raise ValueError("a passage needs at least one word")
    rate = Fraction(error_rate).limit_denominator(10_000)
    make_matcher = partial(
        _make_benchmark_matcher,
        rate=rate,
        min_chars=min_chars,
        passage_words=passage_words,
    )
    result_df = docs_df.withColumn("matches", array().cast(_MATCHES_TYPE))
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, block_chars, passage_words)
    ):
        broadcast_items = docs_df.sparkSession.sparkContext.broadcast(items)
        block_matches = map_texts(
            "text", lambda b=broadcast_items: make_matcher(b.value), _MATCHES_TYPE
        )
        # Materialize between passes so that a worker holds only one block in memory at a time.
        previous_df = materialize(result_df) if block_index else result_df
        result_df = previous_df.withColumn(
            "matches", sort_array(concat("matches", block_matches))
        )
    return result_df.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the original rows for which `find_benchmark_items` finds no match with `options`."""
    wrapped_df = docs_df.select("text", struct("*").alias("row"))
    flagged_df = find_benchmark_items(wrapped_df, benchmark, **options)
    return flagged_df.where("not contaminated").select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int, passage_words: int
) -> Iterator[list[tuple[int, str]]]:
    items_df = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    # Each character counts once for its item and once for each of up to `passage_words` passages.
    n_words = size(split("text", r"(?U)\s+"))
    n_passages = when(n_words > passage_words, n_words - passage_words + 1).otherwise(0)
    pattern_chars = F.length("text").cast("bigint") * (
        1 + least(n_passages, lit(passage_words))
    )
    n_blocks = math.ceil(
        (items_df.agg(F.sum(pattern_chars)).first()[0] or 0) / block_chars
    )
    for block_index in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        yield list(map(tuple, items_df.where(in_block).collect()))


def _normalize_text(text: str) -> str:
    return " ".join(text.lower().split())


def _word_ngrams(item: str, n: int) -> list[str]:
    """Return the item's distinct word n-grams, or an empty list if it has at most `n` words."""
    words = item.split()
    starts = range(len(words) - n + 1) if len(words) > n else ()
    return list(dict.fromkeys(" ".join(words[start : start + n]) for start in starts))


def _make_exact_matcher(
    patterns: list[str], first_number: int
) -> Callable[[str], list[Match]]:
    """Build a matcher for each pattern's first occurrence that does not start or end mid-word."""
    automaton = ahocorasick.Automaton()
    for pattern_id, pattern in enumerate(patterns, first_number):
        automaton.add_word(pattern, (pattern_id, len(pattern)))
    automaton.make_automaton()

    def find_exact(text: str) -> list[Match]:
        matches: dict[int, Match] = {}
        for last_index, (pattern_id, length) in (
            automaton.iter(text) if patterns else ()
        ):
            span = last_index + 1 - length, last_index + 1
            if pattern_id not in matches and not any(
                _INSIDE_WORD_PATTERN.match(text, pos) for pos in span
            ):
                matches[pattern_id] = Match(pattern_id, 0, *span)
        return list(matches.values())

    return find_exact


def _make_benchmark_matcher(
    items: list[tuple[int, str]], rate: Fraction, min_chars: int, passage_words: int
) -> ChunkFunction:
    ids_by_text: dict[str, list[int]] = {}
    for item_id, text in items:
        if pattern := _normalize_text(text):
            ids_by_text.setdefault(pattern, []).append(item_id)
    long_items = [text for text in ids_by_text if len(text) >= min_chars]
    short_items = [text for text in ids_by_text if len(text) < min_chars]
    fuzzy_patterns, parent_ids = list(long_items), {}
    for parent_id, item in enumerate(long_items):
        for passage in _word_ngrams(item, passage_words):
            parent_ids[len(fuzzy_patterns)] = parent_id
            fuzzy_patterns.append(passage)
    pattern_set = PatternSet(
        fuzzy_patterns, [int(rate * len(text)) for text in fuzzy_patterns], parent_ids
    )
    find_exact = _make_exact_matcher(short_items, first_number=len(fuzzy_patterns))
    item_ids_by_pattern = [
        ids_by_text.get(text) for text in fuzzy_patterns + short_items
    ]

    def build_match_rows(
        text: str, normalized: str, matches: list[Match]
    ) -> list[tuple]:
        word_spans = (
            [word.span() for word in re.finditer(r"\S+", text)] if matches else []
        )
        best_matches: dict[int, Match] = {}
        for match in sorted(matches, key=lambda m: (m.distance, m.end)):
            best_matches.setdefault(parent_ids.get(match.pattern, match.pattern), match)
        rows = []
        for parent_id, (pattern_id, distance, start, end) in best_matches.items():
            first_word = normalized.count(" ", 0, start + 1)
            last_word = normalized.count(" ", 0, end - 1)
            span = word_spans[first_word][0], word_spans[last_word][1]
            rows += [
                (item_id, distance, *span, pattern_id == parent_id)
                for item_id in item_ids_by_pattern[parent_id]
            ]
        return rows

    def match_chunk(encoded_texts: list[bytes]) -> list[list[tuple]]:
        texts = list(map(decoded, encoded_texts))
        normalized = list(map(_normalize_text, texts))
        matches = (
            fuzzy + find_exact(text)
            for fuzzy, text in zip(pattern_set.find(normalized), normalized)
        )
        return list(map(build_match_rows, texts, normalized, matches))

    return match_chunk
