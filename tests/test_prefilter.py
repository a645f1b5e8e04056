"""Tests for the Bloom filter applied before joins and for temporary Spark config overrides."""

from pyspark.sql.functions import lit, nullif

from tillroll.operators.prefilter import apply_bloom_filter
from tillroll.session import tuned


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.where("key is null or key % 20 = 0")
    matched_keys = {
        row.key for row in apply_bloom_filter(df, keys_df, ["key"]).collect()
    }
    assert matched_keys >= {None, *range(20, 20_000, 20)}
    assert len(matched_keys) < 3_000


def test_bloom_filter_returns_no_rows_for_empty_key_set(spark):
    df = spark.range(100)
    assert apply_bloom_filter(df, df.limit(0), ["id"]).count() == 0


def test_config_overrides_are_scoped_and_respect_session_settings(spark):
    session = spark.newSession()
    explicit_key = "spark.sql.inMemoryColumnarStorage.batchSize"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    session.conf.set(explicit_key, "7")
    with tuned(session, {explicit_key: "500", unset_key: "9"}):
        assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
            "7",
            "9",
        )
    assert (session.conf.get(explicit_key), session.conf.get(unset_key, None)) == (
        "7",
        None,
    )
