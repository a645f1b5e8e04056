"""Run the corpus operators with production settings on a directory of `<table>.parquet` files.

Where a result can be expressed in SQL, the equivalent DuckDB query is defined next to the function.
"""

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, lit

from tillroll.llm import bpe, top_k, toxicity, url_filter
from tillroll.llm.decontamination import find_benchmark_items
from tillroll.llm.jaccard_join import near_duplicate_groups
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.line_dedup import dedup_lines
from tillroll.llm.sharding import HashRing, assign_shards
from tillroll.llm.texts import null_to_empty
from tillroll.llm.url_filter import ALLOW, BLOCK, Rule
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import table_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
NUM_SHARDS = 24
# Storage overhead per record, in addition to its text.
RECORD_BYTES = 8
VOCABULARY_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether the document is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in `data_dir`, excluding the holdout set."""
    return toxicity.train(
        docs_df, read(spark, data_dir, "labels").where(~is_held_out())
    )


def resolve_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(vocabulary_dir, VOCABULARY_FILE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and holdout flag."""
    docs_df = read(spark, data_dir, "documents")
    scored_df = toxicity.score_documents(
        docs_df, train_toxicity_model(spark, docs_df, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to trees trained on the rule-labelled pages."""
    pages_df = read(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train(url_filter.label_by_rules(pages_df, URL_RULES))
    return url_filter.classify_urls(pages_df, URL_RULES, model).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot. Shard row counts differ by at most one."""
    content = null_to_empty("text").cast("binary")
    records_df = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + RECORD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    assigned_df = assign_shards(
        materialize(records_df), HashRing(NUM_SHARDS), tie_break=["size", "text_crc32"]
    )
    law_col = lit("rows").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assigned_df.select(
        *records_df.columns, law_col, "shard", "slot", grown_shard_col, "home_shard"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    vocabulary = resolve_vocabulary()

    # Use an iterator UDF, like the encoder, so Spark runs both in the same Python worker.
    @arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = bpe.make_decoder(vocabulary)
        for id_lists in batches:
            yield pa.array(
                {
                    "n_tokens": len(ids),
                    "ids_sha256": sha256(
                        ids.values.to_numpy().astype("<u4")
                    ).hexdigest(),
                    "decoded_sha256": sha256(text.as_buffer()).hexdigest(),
                }
                for ids, text in zip(id_lists, decode(id_lists))
            )

    docs_df = read(spark, data_dir, "documents")
    digests_df = docs_df.select(
        "doc_id", compute_digests(bpe.encode("text", vocabulary)).alias("digests")
    )
    return digests_df.select("doc_id", "digests.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th vector by integer inner product, excluding itself."""
    vectors_df = top_k.quantize(read(spark, data_dir, "embeddings"), scale=1024)
    return top_k.search(
        top_k.build_index(vectors_df), vectors_df.where("vec_id % 100 = 0"), k=10
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS components
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, coalesce(
        list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.components, v.components)]), 0
    )::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full or partial benchmark items in each document, allowing an edit rate of up to 10%."""
    docs_df = read(spark, data_dir, "documents")
    benchmark_df = read(spark, data_dir, "benchmark")
    return find_benchmark_items(docs_df, benchmark_df).select(
        "doc_id", "contaminated", "matches"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that have a Jaccard similarity of 0.8 or more to an earlier line."""
    docs_df = read(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs_df)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the location and text of each match."""
    docs_df = read(spark, data_dir, "documents")
    return scan_licenses(docs_df).select("doc_id", "licenses", "findings")
