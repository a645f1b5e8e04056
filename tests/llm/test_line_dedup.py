"""Line deduplication against a comparison of every line with every earlier one."""

import random
import re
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
from tillroll.llm import line_dedup, line_words, line_words_numpy
from tillroll.llm.line_dedup import dedup_lines, drop_repeated_lines
from tillroll.operators.skew import KeySizes, key_hash


def brute_force_dedup(rows, threshold):
    earlier, result = set(), {}
    for doc_id, text in sorted(rows):
        kept, removed = [], []
        for number, line in enumerate(text.split("\n")):
            own = frozenset(re.findall(r"[^ \t\r]+", line.lower()))
            if own and any(
                len(own & other) >= threshold * len(own | other) for other in earlier
            ):
                removed.append(number)
            else:
                kept.append(line)
            earlier.add(own)
        result[doc_id] = ("\n".join(kept), removed)
    return result


@pytest.fixture(params=[False, True], ids=["functions", "numpy"])
def with_numpy(request):
    return request.param


def collect_deduplicated(docs, with_numpy, threshold=0.8):
    found = dedup_lines(docs, threshold, 512, with_numpy).collect()
    return {row.doc_id: (row.text, row.removed_lines) for row in found}


@pytest.mark.parametrize(
    ("session", "threshold"), [("spark", "4/5"), ("splitting_spark", "3/5")]
)
def test_equals_brute_force(request, with_numpy, session, threshold):
    rng = random.Random(1)
    sizes = [1, 2, 3, 4, 5, 8, 9, 10, 15, 20, 40, 300]
    originals = [
        words(rng, size, among) for size in sizes for among in (WORDS, WORDS[:12])
    ]

    def line():
        original = rng.choice(originals)
        variant = apply_random_edits(
            rng, original, rng.randrange(2 + len(original) // 4)
        )
        return rng.choice([" ", "\t", "  "]).join(variant) + rng.choice(["", "\r"])

    ids = rng.sample(range(-100, 10_000), 120)
    rows = [
        (doc_id, "\n".join(line() for _ in range(rng.randrange(1, 9))))
        for doc_id in ids
    ]
    expected = brute_force_dedup(rows, Fraction(threshold))
    assert sum(len(removed) for _, removed in expected.values()) > 100
    assert sum(len(text.splitlines()) for text, _ in expected.values()) > 50
    docs = create_documents_df(request.getfixturevalue(session), rows)
    assert (
        collect_deduplicated(docs, with_numpy, float(Fraction(threshold))) == expected
    )


def test_odd_rows(spark, with_numpy):
    long_line = " ".join(f"w{number}" for number in range(50_000))
    many_lines = "\n".join(f"only{number}" for number in range(20_000))
    cases = [
        (None, "first of all", "first of all", []),
        (1, "a b c d e\n\n \nFirst OF all", "a b c d e\n\n ", [3]),
        (2, "a b c d\na b c x", "a b c x", [0]),
        (3, "a b c d y", "", [0]),
        (4, None, None, []),
        (5, "", "", []),
        (6, "twice\ntwice", "twice", [1]),
        (6, "twice\ntwice", "twice", [1]),
        (7, "same id", "same id", []),
        (7, "other words", "other words", []),
        (8, long_line, long_line, []),
        (9, f"{many_lines}\n{long_line} more", many_lines, [20_000]),
        (10, "ÉTÉ Über\nété\tüBER", "ÉTÉ Über", [1]),
    ]
    docs = corpus.with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    found = dedup_lines(docs, counters=512, with_numpy=with_numpy).collect()
    seen = [(row.doc_id, row.text, row.removed_lines) for row in found]
    assert sorted(seen, key=repr) == sorted(
        [(c[0], c[2], c[3]) for c in cases], key=repr
    )
    corpus.assert_conflicting_columns_preserved(found)


def test_a_large_group_of_near_copies_is_not_paired_off(spark, with_numpy, monkeypatch):
    shared = random_text(random.Random(2), 40)
    compared, verified = [], line_dedup._verified

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_verified", counting)
    rows = [(n, f"{shared} own{n}") for n in range(2000)] + [(-1, None), (-2, " \n")]
    kept = drop_repeated_lines(
        create_documents_df(spark, rows), counters=512, with_numpy=with_numpy
    )
    assert kept.columns == ["doc_id", "text"]
    assert {row.doc_id for row in kept.collect()} == {0, -1, -2}
    assert sum(compared) < 20 * len(rows)


@pytest.mark.parametrize(
    "steps", [line_words, line_words_numpy], ids=["functions", "numpy"]
)
def test_suspects_meet_in_any_bucket_and_hot_tokens_are_left_out(spark, steps):
    prefixes = {
        1: [10, 11],
        2: [10, 12],
        3: [23, 24],
        4: [23, 25],
        5: [31, 39],
        6: [32, 39],
    }
    lines = spark.createDataFrame(
        [(line_id, 5, 0, 0, prefix) for line_id, prefix in prefixes.items()],
        "line_id bigint, size bigint, parity bigint, half bigint, prefix array<bigint>",
    )

    def suspects(hot):
        postings = line_words.explode_postings(lines)
        hashes = (
            postings.where(postings.token.isin(hot))
            .select(key_hash(["token"]))
            .collect()
        )
        tokens = KeySizes(["token"], 3_500_000, {row[0]: 1e6 for row in hashes}, hot)
        found = steps.suspects_among(lines, tokens, Fraction(4, 5))
        return {row.line_id for row in found.collect()}

    # Lines 5 and 6 meet too late in their prefixes to be similar.
    assert suspects(hot=[]) == {1, 2, 3, 4}
    assert suspects(hot=[10, 11, 12]) == {3, 4}


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
def test_size_bands_part_unlike_lines_and_none_that_may_match(spark, threshold):
    shapes = [(size, rest) for size in range(1, 60) for rest in range(1, size + 1)]
    shapes = [(size, rest) for size, rest in shapes if rest >= threshold * size]
    postings = spark.createDataFrame(
        [(2**62, *shape) for shape in shapes], "token bigint, size bigint, rest bigint"
    )
    tokens = {shape: set() for shape in shapes}
    for row in line_words.split_by_size_band(postings, threshold).collect():
        tokens[row.size, row.rest].add(row.token)

    part, whole = threshold.as_integer_ratio()
    for one, another in combinations(shapes, 2):
        if min(one[1], another[1]) * (whole + part) >= (one[0] + another[0]) * part:
            assert tokens[one] & tokens[another]
    assert not tokens[10, 10] & tokens[59, 59]


def test_lines_of_only_frequent_words_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{number}" for number in range(30)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randrange(1, 29)))) for n in range(600)
    ]
    expected = brute_force_dedup(rows, Fraction(4, 5))
    assert 50 < sum(len(removed) for _, removed in expected.values()) < 550
    assert (
        collect_deduplicated(create_documents_df(spark, rows), with_numpy=False)
        == expected
    )


def test_only_texts_and_postings_that_can_match_are_joined(spark, monkeypatch):
    joined = []

    def counting(join):
        def counted(rows, *rest, **named):
            joined.append(rows.count())
            return join(rows, *rest, **named)

        return counted

    for name in ("null_safe_join", "spread_join"):
        monkeypatch.setattr(line_dedup, name, counting(getattr(line_dedup, name)))
    shared = " ".join(f"shared{number}" for number in range(40))
    rows = [(n, f"only{n} here{n}") for n in range(500)]
    rows += [(n, f"{shared} a{n} b{n} c{n} d{n}") for n in (500, 501)]
    found = (
        dedup_lines(create_documents_df(spark, rows))
        .where("size(removed_lines) > 0")
        .collect()
    )
    assert [row.doc_id for row in found] == [501]
    texts, postings = joined[:2]
    assert texts < 50
    # Each of the two lines has nine, and meets the other early enough on the fifth alone.
    assert postings == 2


def test_empty_table(spark, with_numpy):
    assert collect_deduplicated(create_documents_df(spark, []), with_numpy) == {}
