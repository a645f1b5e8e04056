"""Test URL rules against hand-computed cases, and the boosted trees' held-out accuracy."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import corpus
from tests.llm.corpus import create_df, words
from tillroll.llm import url_filter
from tillroll.llm.boosting import BoostingParams, fit_boosted_trees
from tillroll.llm.queries import URL_RULES

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def untrained(spark):
    return url_filter.train(create_df(spark, LABELLED_URLS_SCHEMA, []))


def test_parses_urls_and_matches_rules(spark, untrained):
    long_path = "/es/" + "x1" * 100_000
    cases = [
        ("https://a.example.org/de/1", "a.example.org", "/de/1", "org/", "allow"),
        (
            "https://EXAMPLE.org/es/x?a=/b#c",
            "example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("https://example.org/ES/x", "example.org", "/ES/x", "org/", "allow"),
        (
            "http://m.example.org/en/17",
            "m.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://Ä.com/fr/x://y.org/", "Ä.com", "/fr/x://y.org/", "com/fr/", "allow"),
        ("http://telecom/de/", "telecom", "/de/", None, "allow"),
        (
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = corpus.with_conflicting_columns(
        create_df(spark, "url string", [case[:1] for case in cases])
    )
    pages_df = pages_df.withColumn("host", lit(1))
    classified_rows = url_filter.classify_urls(pages_df, URL_RULES, untrained).collect()
    actual = [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in classified_rows
    ]
    assert sorted(actual, key=repr) == sorted(cases, key=repr)
    corpus.assert_conflicting_columns_preserved(classified_rows)


def test_empty_table(spark, untrained):
    assert (
        url_filter.classify_urls(
            create_df(spark, "url string", []), [], untrained
        ).collect()
        == []
    )


def test_entropy(spark):
    urls_df = create_df(spark, "url string", [("",), ("aaaa",), ("abab",), ("aabé",)])
    actual = urls_df.select(url_filter._entropy(col("url"))).collect()
    assert [bits for (bits,) in actual] == pytest.approx([0, 0, 1, 1.5])


def test_single_stump_leaf_values_equal_newton_step(spark):
    train_df = create_df(
        spark, "x int, label boolean", [(x, x > 4) for x in range(1, 9)]
    )
    model = fit_boosted_trees(
        train_df, ["x"], BoostingParams(trees=1, depth=1, learning_rate=1.0)
    )
    assert model.prior == 0
    assert model.trees[0].splits == {1: ("x", 4.0)}
    assert model.trees[0].values == {1: 0, 2: -1, 3: 1}


def test_held_out_accuracy(splitting_spark):
    rng = random.Random(1)

    def make_example():
        """Return a synthetic URL and label: blocked if it has four parameters or a deep `.invalid` path."""
        suffix, depth, num_params = map(
            rng.choice, (["test", "invalid"], range(6), range(5))
        )
        query = "&".join(f"{name}=a" for name in words(rng, num_params))
        url = (
            f"https://{words(rng, 1)[0]}.{suffix}/{'/'.join(words(rng, depth))}?{query}"
        )
        return url, num_params == 4 or suffix == "invalid" and depth > 2

    train_rows = [make_example() for _ in range(1500)] + [
        (None, True),
        ("no label", None),
    ]
    model = url_filter.train(
        create_df(splitting_spark, LABELLED_URLS_SCHEMA, train_rows),
        1000,
        BoostingParams(trees=4),
    )
    test_df = create_df(
        splitting_spark, LABELLED_URLS_SCHEMA, [make_example() for _ in range(300)]
    )
    predictions = url_filter.classify_urls(test_df, [], model).collect()
    assert sum((row.verdict == "block") == row.blocked for row in predictions) >= 295
