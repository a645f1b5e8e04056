"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    apply_random_edits,
    random_text,
    words,
)
from tillroll.llm import jaccard_join
from tillroll.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups


def shingles(text, shingle_size):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(tokens) - shingle_size + 1)) if tokens else ()
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def brute_force_groups(rows, threshold=Fraction(3, 4), shingle_size=5):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a & b and len(a & b) >= threshold * len(a | b) and id_b not in groups[id_a]:
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    )


def make_near_duplicate_clusters(rng):
    """Generate star and chain clusters near the threshold, plus texts with a long shared prefix."""
    texts = []
    for size in (1, 3, 5, 8, 12, 19, 21, 35, 37, 66, 70, 130, 135, 400):
        original = variant = words(rng, size)
        for _ in range(6):
            variant = apply_random_edits(
                rng, variant, rng.randrange(1 + size // 25)
            ) + words(rng, rng.randrange(3))
            texts += [
                variant,
                apply_random_edits(rng, original, rng.randrange(2 + size // 20)),
            ]
    shared_prefix = words(rng, 60)
    texts += [shared_prefix + words(rng, rng.randrange(7, 22)) for _ in range(40)]
    texts += [words(rng, rng.randrange(30, 90), WORDS[:2]) for _ in range(25)]
    return list(zip(rng.sample(range(-50, 10_000), len(texts)), map(" ".join, texts)))


def collect_groups(docs, *args):
    return sorted(map(tuple, near_duplicate_groups(docs, *args).collect()))


def test_matches_brute_force(spark):
    rows = make_near_duplicate_clusters(random.Random(1))
    expected = brute_force_groups(rows)
    assert 40 < len({component for _, _, component in expected}) < len(rows) - 60
    assert collect_groups(create_documents_df(spark, rows)) == expected


def test_probing_full_posting_lists_alone_matches_brute_force(
    splitting_spark, monkeypatch
):
    original_list_heads = jaccard_join._list_heads
    monkeypatch.setattr(
        jaccard_join, "_list_heads", lambda *args: original_list_heads(*args).limit(0)
    )
    rows = make_near_duplicate_clusters(random.Random(2))
    assert collect_groups(
        create_documents_df(splitting_spark, rows), 0.8, 2
    ) == brute_force_groups(rows, Fraction(4, 5), 2)


def test_edge_cases_and_threshold_boundary(spark):
    long_text = random_text(random.Random(3), 100_000)
    cases = [
        (1, "a b c d e f g", 3, 1),
        (2, "A\tb\nc\x0bd\x0ce\rf  g h", 4, 1),
        (3, "q r s t u v", 2, 3),
        (4, "q r s t u v w", 3, 4),
        (5, None, 0, 5),
        (6, "", 0, 6),
        (7, " \n", 0, 7),
        (8, "", 0, 8),
        (9, "Été x", 1, 9),
        (10, "été x", 1, 10),
        (11, "été\u00a0x", 1, 11),
        (12, "twice", 1, 12),
        (12, "twice", 1, 12),
        (None, "TWICE", 1, 12),
        (None, "alone", 1, None),
        (12, "q r s t u v", 2, 3),
        (13, long_text, 99_996, 13),
        (14, f"{long_text} and more", 99_998, 13),
    ]
    docs = corpus.with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    actual = map(tuple, near_duplicate_groups(docs).collect())
    assert sorted(actual, key=repr) == sorted(
        [(c[0], c[2], c[3]) for c in cases], key=repr
    )


def test_deduplicates_large_group_without_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    original_verified = jaccard_join._verified

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verified_spy)
    base_words = words(rng, 140)
    rows = [
        (n, " ".join(apply_random_edits(rng, base_words, 3 * (n != 700))))
        for n in range(1500)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, "twice"),
        (-3, "twice"),
        (-3, "TWICE"),
        (None, "no id"),
    ]
    results = drop_near_duplicates(
        corpus.with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert sorted((row.doc_id for row in results), key=str) == [-1, -2, -3, 0, None]
    corpus.assert_conflicting_columns_preserved(results)
    assert sum(pair_counts) < 5 * len(rows)


def test_empty_table(spark):
    assert collect_groups(create_documents_df(spark, [])) == []


@pytest.mark.parametrize("settings", [(0, 5), (1.5, 5), (0.75, 0)])
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        near_duplicate_groups(create_documents_df(spark, []), *settings)
