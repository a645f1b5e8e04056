"""Test BPE against the `tokenizers` library and with encode/decode round trips."""

import os
import random
import struct
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import create_documents_df, random_text, create_df
from tillroll.llm import bpe, queries


@pytest.fixture(scope="module")
def vocabulary():
    return queries.resolve_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def make_edge_case_texts():
    rng = random.Random(1)
    fragments = [
        *"ab1 '\n\t\r\x00\x1c\x85\xa0é中😀",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
        "<|end",
    ]
    unicode_chars = [
        chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000
    ]
    return [
        *(
            None,
            "",
            " ",
            "aaaaaaa",
            "twice",
            "twice",
            "<|endoftext|>",
            "\u0558's \U000323b0's",
        ),
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
        *("'s".join(rng.choices(unicode_chars, k=200)) for _ in range(50)),
        "a" * 50_001,
        random_text(rng, 20_000).replace(" ", ""),
        random_text(rng, 250_000),
    ]


def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, vocabulary, library
):
    texts = make_edge_case_texts()
    docs = corpus.with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    encoded_df = bpe.tokenize_documents(
        docs.withColumn("n_tokens", lit("")), vocabulary
    )
    results = encoded_df.withColumn(
        "back", bpe.decode("token_ids", vocabulary)
    ).collect()
    assert len(results) == len(texts)
    corpus.assert_conflicting_columns_preserved(results)
    for row in results:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.back) == (len(row.token_ids), row.text or "")


def test_decodes_arbitrary_token_ids(spark, vocabulary, library):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(300), 50_256, 60_000], k=12) for _ in range(200)]
    ids_df = create_df(
        spark,
        "ids array<int>",
        [(ids,) for ids in [None, [], [None, -1, 64], *id_lists]],
    )
    actual = [
        text
        for (text,) in ids_df.coalesce(1)
        .select(bpe.decode("ids", vocabulary))
        .collect()
    ]
    assert actual == [
        None,
        "",
        "a",
        *library.decode_batch(id_lists, skip_special_tokens=False),
    ]


def test_empty_table(spark, vocabulary):
    assert (
        bpe.tokenize_documents(create_documents_df(spark, []), vocabulary).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_model():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, sample_dir, library):
    docs = queries.read(spark, sample_dir, "documents")
    rows = queries.token_round_trip(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(row.text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == sha256(row.text.encode()).hexdigest()
