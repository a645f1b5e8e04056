"""Test the pipeline on a synthetic corpus with one injected case per stage."""

import random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import random_text, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus_dir(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts
    ]
    tables = {
        "documents": corpus.with_conflicting_columns(
            create_df(spark, DOCUMENTS_SCHEMA, rows)
        ),
        "labels": create_df(spark, "doc_id bigint, toxic int", labels),
        "benchmark": create_df(spark, "item_id bigint, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {
        doc_id: f"{random_text(rng, 30)}\n{random_text(rng, 30)}"
        for doc_id in range(150)
    }
    clean |= {
        150: None,
        151: "",
        152: random_text(rng, 50_000),
        None: "a text without an id",
    }
    toxic = {
        n: f"{random_text(rng, 20)} zorkhead {random_text(rng, 20)}"
        for n in range(200, 240)
    }
    item = random_text(rng, 15)
    unique_line = random_text(rng, 10)
    words_to_rewrap = clean[1].split()
    injected = [
        (300, clean[0]),
        (
            301,
            "\n".join(
                " ".join(words_to_rewrap[start : start + 10])
                for start in range(0, 60, 10)
            ),
        ),
        (302, f"{random_text(rng, 40)} {item[:-3]} {random_text(rng, 40)}"),
        (303, f"{clean[2].splitlines()[0]}\n{unique_line}"),
        (3, clean[3]),
    ]
    labels = [
        *((n, 0) for n in range(152)),
        *((n, 1) for n in range(200, 235)),
        (152, None),
    ]
    texts = [*clean.items(), *toxic.items(), *injected]
    docs = write_corpus_dir(spark, tmp_path, texts, labels, [(1, item)])

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*docs.columns, "token_ids", "n_tokens"]
    rows = result_df.collect()
    assert len(rows) == len(clean) + 1
    assert {row.doc_id: row.text for row in rows} == {**clean, 303: unique_line}
    assert all(bool(row.n_tokens) == bool(row.text) for row in rows)
    assert result_df.where(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
    corpus.assert_conflicting_columns_preserved(rows)


def test_detects_partial_benchmark_item_after_line_dedup(spark, tmp_path):
    rng = random.Random(2)
    first = random_text(rng, 15)
    middle = random_text(rng, 12)
    last = random_text(rng, 6)
    item = f"{first}\n{middle}\n{last}"
    texts = [
        (n, f"{random_text(rng, 30)} {item} {random_text(rng, 30)}") for n in (1, 2)
    ]
    docs = write_corpus_dir(
        spark, tmp_path, [*texts, (3, random_text(rng, 60))], [], [(1, item)]
    )

    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    remaining_text = deduped_df.where("doc_id = 2").first().text
    assert first in remaining_text and middle not in remaining_text
    decontaminated_df = corpus_pipeline.remove_contaminated(
        spark, deduped_df, str(tmp_path)
    )
    assert [row.doc_id for row in decontaminated_df.collect()] == [3]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("no_corpus"))
    write_corpus_dir(spark, data_dir, [], [], [])
    return data_dir


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_table(spark, empty_folder, name):
    docs = spark.read.parquet(f"{empty_folder}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, empty_folder)
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert result_df.collect() == []
