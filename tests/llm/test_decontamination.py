"""Test fuzzy matching against reference edit distances, and decontamination on injected items."""

import random

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    random_text,
    create_df,
)
from tillroll.llm.decontamination import drop_contaminated, find_benchmark_items
from tillroll.llm.edit_matching import PatternSet

BENCHMARK_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark item.
QUESTION = "Which river runs through the old town of Balaro, and why?"


def reference_edit_distances(pattern, text, allow_any_start=True):
    """Return the minimum edit distance from `pattern` to a substring ending at each position."""
    code_points = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    row = positions * (not allow_any_start)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row


@pytest.mark.parametrize("rate", [0, 0.01, 0.1, 0.3])
@pytest.mark.parametrize("alphabet", ["ab", "abcdeš\n😀"])
def test_matches_reference_edit_distances(rate, alphabet):
    rng = random.Random(1)
    patterns = [
        "".join(rng.choices(alphabet, k=n)) for n in (1, 9, 20, 63, 64, 65, 130, 250)
    ]
    max_distances = [int(rate * len(pattern)) for pattern in patterns]
    texts = [""]
    for pattern, max_distance in zip(patterns * 8, max_distances * 8):
        prefix, suffix = (
            rng.choices(alphabet, k=rng.choice([0, 30])) for _ in range(2)
        )
        variant = apply_random_edits(
            rng, pattern, rng.randrange(2 * max_distance + 2), alphabet
        )
        texts.append("".join(prefix + variant + suffix))

    for text, matches in zip(texts, PatternSet(patterns, max_distances).find(texts)):
        distances = [reference_edit_distances(pattern, text) for pattern in patterns]
        expected = [
            (i, d.min(), d.argmin())
            for i, d in enumerate(distances)
            if d.min() <= max_distances[i]
        ]
        assert [(m.pattern, m.distance, m.end) for m in matches] == expected
        for m in matches:
            assert (
                reference_edit_distances(
                    patterns[m.pattern], text[m.start : m.end], False
                )[-1]
                == m.distance
            )


@pytest.mark.parametrize("block_chars", [10_000, 60])
def test_finds_injected_items_and_handles_edge_cases(spark, block_chars):
    long_text = random_text(random.Random(2), 300_000)
    other_item = "Name the seventh moon of Kilora."
    uppercased = QUESTION.upper().replace(" ", " \n ")
    cases = [
        (1, f"İİ  {QUESTION} after", [(7, 0, QUESTION), (8, 0, QUESTION)]),
        (2, uppercased, [(7, 0, uppercased), (8, 0, uppercased)]),
        (
            3,
            "x Name teh seventh mon of Kilora. y",
            [(None, 3, "Name teh seventh mon of Kilora.")],
        ),
        (4, "Name teh sevnth mon of Kilora.", []),
        (5, f"{long_text} {other_item}", [(None, 0, other_item)]),
        *((6, None, []), (7, "", []), (None, long_text, [])),
        *[(8, "yes", [(10, 0, "yes")])] * 2,
    ]
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (8, QUESTION),
        (None, other_item),
        (9, None),
        (10, "yes"),
    ]
    docs = corpus.with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    results = find_benchmark_items(docs, benchmark, block_chars=block_chars).collect()
    actual = [
        (
            row.doc_id,
            [(m.item_id, m.distance, row.text[m.start : m.end]) for m in row.matches],
        )
        for row in results
    ]
    assert sorted(actual, key=repr) == sorted(
        [(case[0], case[2]) for case in cases], key=repr
    )
    assert all(row.contaminated == bool(row.matches) for row in results)
    corpus.assert_conflicting_columns_preserved(results)


def test_finds_every_13_gram_of_an_item(spark):
    rng = random.Random(3)
    words = corpus.words(rng, 40)
    item = " ".join(words)
    ngrams = [" ".join(words[start : start + 13]) for start in range(28)]
    # The typos are synthetic.
    mistyped = f"{ngrams[5][:20]}##{ngrams[5][22:]}"
    cases = [
        *((ngram, [(0, ngram, False)]) for ngram in ngrams),
        (mistyped, [(2, mistyped, False)]),
        (" ".join(words[3:30]), [(0, ngrams[3], False)]),
        (item, [(0, item, True)]),
        (" ".join(words[10:20]), []),
    ]
    texts = [
        f"{random_text(rng, 20)} {snippet} {random_text(rng, 20)}"
        for snippet, _ in cases
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(7, item)])
    results = sorted(find_benchmark_items(docs, benchmark).collect())
    for (_, expected), row in zip(cases, results, strict=True):
        assert [
            (m.distance, row.text[m.start : m.end], m.whole) for m in row.matches
        ] == expected
        assert all(m.item_id == 7 for m in row.matches)


def test_short_items_require_exact_whole_word_match(spark):
    # Synthetic benchmark items.
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(1, "Moon of Kilora"), (2, "7+5=?")]
    )
    cases = [
        ("the MOON\nof  Kilora, they say", [(1, 0, "MOON\nof  Kilora,")]),
        ("honeymoon of Kilora or moon of Kilora", [(1, 0, "moon of Kilora")]),
        ("7+5=? and 7+5=?", [(2, 0, "7+5=?")]),
        *(("moon of Kiloran", []), ("moon of Kilara", []), ("17+5=?", [])),
    ]
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    results = sorted(find_benchmark_items(docs, benchmark).collect())
    actual = [
        [(m.item_id, m.distance, r.text[m.start : m.end]) for m in r.matches]
        for r in results
    ]
    assert actual == [expected for _, expected in cases]


def test_empty_tables(spark):
    docs = create_documents_df(spark, [(1, QUESTION)])
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    assert drop_contaminated(docs, benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).collect() == docs.collect()
    assert (
        drop_contaminated(
            docs, create_df(spark, BENCHMARK_SCHEMA, [(1, " ")])
        ).collect()
        == docs.collect()
    )
    assert find_benchmark_items(docs.limit(0), benchmark).collect() == []
