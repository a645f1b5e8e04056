"""Test the CRF against brute-force enumeration of tag sequences, and the tagger's held-out accuracy."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import create_documents_df, random_text, create_df, words
from tillroll.llm import queries, toxicity
from tillroll.llm.crf import LinearChainCrf

# Synthetic insults.
INSULTS = ("zorkhead", "quibface", "wuzzbag")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths, coupling = [1, 7, 2, 5], 1.7
    sequences = [rng.normal(size=length) * 3 for length in lengths]
    marginals = []
    pair_marginals = []
    log_partition = 0.0
    for scores in sequences:
        paths = np.array(list(product([0, 1], repeat=len(scores))))
        pairs = paths[:, :-1] * paths[:, 1:]
        weights = np.exp(paths @ scores + coupling * pairs.sum(axis=1))
        marginals += list(weights @ paths / weights.sum())
        pair_marginals += [0, *(weights @ pairs / weights.sum())]
        log_partition += np.log(weights.sum())

    starts = np.concatenate([np.arange(length) == 0 for length in lengths])
    crf = LinearChainCrf(np.concatenate(sequences), coupling, starts)
    assert crf.marginals() == pytest.approx(marginals)
    assert crf.pair_marginals() == pytest.approx(pair_marginals)
    assert crf.log_normalizers().sum() == pytest.approx(log_partition)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = []
    for doc_id in range(300):
        tokens = words(rng, rng.randrange(20, 80))
        for _ in range(2 * (doc_id % 6 == 0)):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(tokens)))
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows]
    # Near-duplicates of a toxic document must not cause its benign words to be tagged as toxic.
    rows += [
        (n, f"{n} the bystander watched that zorkhead leave") for n in range(300, 400)
    ]
    labels += [(n, 1) for n in range(300, 400)]
    rows += [(400, None), (401, ""), (None, "no id"), rows[0]]
    labels += [(400, 0), (401, None), (None, 1), (999, 1), labels[0]]
    return toxicity.train(
        create_documents_df(spark, rows), create_df(spark, LABELS_SCHEMA, labels)
    )


def test_spans_and_scores_for_edge_case_documents(spark, model):
    long_text = random_text(random.Random(2), 300_000)
    texts = [
        "é😀 bala, Zorkhead! dela",
        "the bystander watched",
        None,
        "",
        "?!",
        long_text,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, f"{long_text} wuzzbag")]
    docs_df = corpus.with_conflicting_columns(create_documents_df(spark, rows))
    scored_rows = toxicity.score_documents(docs_df, model).collect()
    corpus.assert_conflicting_columns_preserved(scored_rows)
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert [row for row in scored_rows if row.doc_id == 0] == [rows_by_id[0]] * 2
    assert [rows_by_id[doc_id].predicted for doc_id in range(6)] == [1, 0, 0, 0, 0, 0]
    assert [rows_by_id[doc_id].score for doc_id in (2, 3, 4)] == [0, 0, 0]
    spans = {
        i: [row.text[s.start : s.end] for s in row.spans]
        for i, row in rows_by_id.items()
    }
    assert spans == {
        0: ["Zorkhead"],
        None: ["wuzzbag"],
        **dict.fromkeys(range(1, 6), []),
    }
    non_toxic_ids = {
        row.doc_id for row in toxicity.drop_toxic(docs_df, model).collect()
    }
    assert non_toxic_ids == {row.doc_id for row in scored_rows if not row.predicted}


def test_tagger_learns_multi_token_spans(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        tokens = [
            *words(rng, 3),
            "utter",
            "fool",
            *words(rng, 3),
            "fool",
            *words(rng, 2),
            "fool",
        ]
        rows.append((tokens, [i in (3, 4) for i in range(len(tokens))]))
    tagger = toxicity.fit_tagger(
        create_df(spark, "tokens array<string>, tags array<boolean>", rows)
    )
    docs_df = create_documents_df(spark, [(1, "bala fool dela utter fool kilo")])
    (scored,) = toxicity.score_documents(docs_df, tagger).collect()
    assert [scored.text[span.start : span.end] for span in scored.spans] == [
        "utter fool"
    ]


def test_empty_training_set_predicts_non_toxic(spark):
    untrained = toxicity.train(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        toxicity.score_documents(create_documents_df(spark, []), untrained).collect()
        == []
    )
    assert (
        toxicity.score_documents(create_documents_df(spark, [(1, "any")]), untrained)
        .first()
        .score
        < 0.01
    )


def test_held_out_accuracy(spark, larger_sample_dir):
    scores_df = queries.toxicity_scores(spark, larger_sample_dir).where("held_out")
    rows = scores_df.join(
        queries.read(spark, larger_sample_dir, "labels"), "doc_id"
    ).collect()
    toxic_doc_predictions = [row.predicted for row in rows if row.toxic]
    assert len(toxic_doc_predictions) >= 5 and np.mean(toxic_doc_predictions) >= 0.7
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.95
