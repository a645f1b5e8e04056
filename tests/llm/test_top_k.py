"""Test bit-sliced top-k search against brute-force inner products."""

import math
import random

import duckdb
import pytest
from pyspark.errors import PythonException

from tests.llm import corpus
from tillroll.llm import queries, top_k

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, is_query, k):
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hits = []
    for query_id, query in {
        i: vector for i, vector in quantized if is_query(i)
    }.items():
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in quantized
            if i != query_id
        ]
        hits += [
            (query_id, n + 1, i, -score)
            for n, (score, i) in enumerate(sorted(scored)[:k])
        ]
    return sorted(hits)


def collect_top_k(spark, rows, query_stride, k):
    input_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, VECTORS_SCHEMA, rows)
    ).coalesce(2)
    vectors_df = top_k.quantize(input_df)
    index = top_k.build_index(vectors_df, block_rows=70)
    result_df = top_k.search(
        index, vectors_df.where(f"vec_id % {query_stride} = 0"), k, tile_queries=25
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize("values", ["spread", "tied"])
def test_matches_brute_force(spark, values):
    rng = random.Random(1)

    def random_value():
        return rng.gauss(0, 3) if values == "spread" else rng.choice([-1.0, 0.0, 1.0])

    rows = [
        (i, [random_value() for _ in range(5)])
        for i in rng.sample(range(-200, 900), 700)
    ]
    assert collect_top_k(spark, rows, 10, 10) == brute_force_top_k(
        rows, lambda i: i % 10 == 0, 10
    )


def test_edge_case_vectors_match_brute_force(spark):
    rows = [
        *(
            (1, None),
            (2, [1.0, None]),
            (3, [math.nan, 1.0]),
            (4, [-math.inf]),
            (None, [1.0]),
        ),
        *(
            (5, []),
            (6, [0.0, 0.0]),
            (7, [-0.0001]),
            (8, [1e9, -2.5]),
            (9, [0.5] * 3000),
        ),
        *((10, [1.0, 2.0]), (10, [1.0, 2.0])),
    ]
    assert collect_top_k(spark, rows, 1, 10) == brute_force_top_k(
        rows, lambda _: True, 10
    )


def test_raises_on_int64_score_overflow(spark):
    with pytest.raises(PythonException, match="OverflowError"):
        collect_top_k(spark, [(1, [1e9]), (2, [1e9])], 1, 1)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert collect_top_k(spark, rows, 1, 3) == []


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
    expected = sorted(conn.sql(queries.NEAREST_VECTORS_SQL).fetchall())
    actual = queries.nearest_vectors(spark, sample_dir).collect()
    assert actual and sorted(map(tuple, actual)) == expected
