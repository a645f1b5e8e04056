"""From raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains the `documents`, `labels` and `benchmark` tables. Each stage processes the full
output of the previous one, and all but the last preserve the input schema. Extra columns are passed
through regardless of their names or null values, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tillroll.llm import queries
from tillroll.llm.bpe import tokenize_documents
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.toxicity import drop_toxic
from tillroll.session import get_session
from tillroll.sources.scratch import discarding_intermediates, materialize_result
from tillroll.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table.

    Null and empty texts are kept, long texts are scored without truncation, and duplicate rows are
    kept or dropped together.
    """
    return drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents made up only of duplicates, and recompute `n_chars`.

    Null and empty texts are unchanged. Among duplicate lines, the one with the smallest document id
    is kept. Duplicate rows are treated as one document and all receive the same result.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Texts with no words, including nulls, are always kept. Other duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or any 13 consecutive words from one.

    Partial matches count because line deduplication can leave only part of an item behind.
    Null and empty texts are kept, long texts are searched without truncation, and duplicate rows
    are kept or dropped together.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens` without truncation. Null and empty texts yield no tokens."""
    return tokenize_documents(docs, queries.resolve_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""

    def apply_stages() -> DataFrame:
        docs = queries.read(spark, sf_dir, "documents")
        *filter_stages, (_, final_stage) = STAGES
        for _, stage in filter_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, apply_stages)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    with discarding_intermediates():
        write_table(run(get_session("corpus-pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
