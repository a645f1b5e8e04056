"""Toxic span detection with a linear-chain CRF, and document scoring from its marginals.

The tagger is trained on token-level labels. When only document-level labels are available,
`label_tokens` derives token labels from them. `train` runs both steps and then calibrates the
document score.
"""

import math
import re
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    concat,
    count_if,
    exists,
    explode,
    get,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.crf import LinearChainCrf, fit_crf, minimize_lbfgs
from tillroll.llm.texts import decoded, map_texts, null_to_empty
from tillroll.sources.scratch import discarding_intermediates, materialize

_TOKEN_PATTERN = re.compile(r"\w+")
# Prefix stems of these lengths let a word share features with its inflections and compounds.
_STEM_LENGTHS = (4, 5, 6, 7)
_PREDICTION_TYPE = """struct<
    score: double, spans: array<struct<start: int, end: int, probability: double>>
>"""

# A cue must be at least this many times as frequent in toxic documents as in non-toxic ones.
_CUE_RATIO = 20
# Family-wise error rate of the cue significance test, and the minimum count for a form to be tested.
_CUE_RISK, _SEEN_OFTEN_ENOUGH = 0.01, 5
_WINDOW_TOKENS = 16
_TAGGER_PENALTY = 0.3
_CALIBRATION_PENALTY = 0.3
# Without calibration, a document's odds equal its expected number of toxic tokens.
_DEFAULT_CALIBRATION = (0.0, 1.0, 0.0, 0.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """CRF vocabulary and weights per feature template, plus the score calibration coefficients."""

    values: list[pa.Array]
    weights: list[np.ndarray]
    bias: float
    coupling: float
    calibration: tuple[float, ...] = _DEFAULT_CALIBRATION

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the text's `score` and toxic `spans`; see `score_documents`."""
        return map_texts(text, lambda: partial(_score_texts, self), _PREDICTION_TYPE)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if score >= 0.5) and `spans`, based only on `text`.

    A span is a run of consecutive tokens that each have a toxic probability of at least 0.5. It has
    `start` and `end` offsets in code points (0-based, end exclusive) and the maximum `probability`
    of its tokens.

    Texts that are null, empty or have no tokens score 0 and have no spans. Each text is tagged as
    a single sequence, without truncation. Identical texts, including duplicate rows, get identical
    results. Empty input gives empty output. Existing columns are preserved, unless they share a
    name with one of the three output columns.
    """
    prediction = model.judge("text")
    predicted = (prediction["score"] >= 0.5).cast("int")
    return docs.withColumns(
        {
            "score": prediction["score"],
            "predicted": predicted,
            "spans": prediction["spans"],
        }
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `score_documents` predicts to be toxic, leaving the rest unchanged."""
    return docs.where(model.judge("text")["score"] < 0.5)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_windows: int = 12_000,
) -> ToxicityModel:
    """Train a model from document-level `labels` (`doc_id`, `toxic`).

    Samples the `max_documents` labels with the lowest id hash and deduplicates by text. Null ids
    and labels are ignored, and a text with conflicting labels counts as toxic. Without any toxic
    examples, the model finds no spans and all scores are near 0. See `fit_tagger` for
    `max_windows`.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    with discarding_intermediates():
        examples = materialize(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        return _calibrate(fit_tagger(label_tokens(examples), max_windows), examples)


def label_tokens(examples: DataFrame) -> DataFrame:
    """Derive `tokens` and `tags` arrays from a bounded sample of documents (`text`, `toxic`).

    A token is tagged if its document is toxic and the word or one of its stems is a cue, meaning a
    form significantly associated with toxic documents. Toxic counts are capped at the estimated
    number of distinct neighbouring tokens, so duplicate documents add almost no evidence.
    """
    tokens = map_texts("text", lambda: _tokenize_lowercase, "array<string>")
    tokenized = materialize(examples.select("toxic", tokens.alias("tokens")))
    cues = _cues(tokenized)

    def is_toxic_token(token: Column) -> Column:
        return col("toxic") & exists(
            _word_and_stems(token), lambda form: form.isin(cues)
        )

    return tokenized.select("tokens", transform("tokens", is_toxic_token).alias("tags"))


def _word_and_stems(token: Column) -> Column:
    return array(
        concat(token, lit(" ")), *(token.substr(1, length) for length in _STEM_LENGTHS)
    )


def _cues(tokenized: DataFrame) -> list[str]:
    token_counts = dict(tokenized.groupBy("toxic").agg(F.sum(size("tokens"))).collect())
    toxic_rate = (token_counts.get(True, 0) + 1) / (sum(token_counts.values()) + 2)

    def neighbour_bitmap(offset: int) -> Column:
        """Hash the neighbouring tokens in toxic documents into a 64-bit linear counting bitmap."""
        neighbour_hash = F.hash(get("tokens", col("at") + offset))
        bit = call_function("shiftleft", lit(1).cast("bigint"), neighbour_hash)
        return bit_or(when(col("toxic"), bit))

    word_stats = (
        tokenized.select("*", posexplode("tokens").alias("at", "token"))
        .groupBy("token")
        .agg(
            count_if("toxic").alias("toxic"),
            count_if(~col("toxic")).alias("clean"),
            neighbour_bitmap(-1).alias("left"),
            neighbour_bitmap(1).alias("right"),
        )
    )
    form_stats = (
        word_stats.withColumn(
            "form", explode(array_distinct(_word_and_stems(col("token"))))
        )
        .groupBy("form")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            least(*(bit_count(bit_or(side)) for side in ("left", "right"))).alias(
                "bits"
            ),
        )
    )
    distinct_neighbours = -64 * log1p(-col("bits") / 64)
    toxic = least("toxic", distinct_neighbours)
    clean = col("clean")
    null_loglik = toxic * log(lit(toxic_rate)) + clean * log(lit(1 - toxic_rate))
    max_loglik = sum(
        zeroifnull(n * log(try_divide(n, toxic + clean))) for n in (toxic, clean)
    )
    is_overrepresented = toxic / toxic_rate >= _CUE_RATIO * clean / (1 - toxic_rate)
    candidates = materialize(
        form_stats.where(col("toxic") + clean >= _SEEN_OFTEN_ENOUGH)
    )
    min_log_ratio = math.log((candidates.count() + 1) / _CUE_RISK)
    cues_df = candidates.where(
        is_overrepresented & (max_loglik - null_loglik >= min_log_ratio)
    )
    return [row.form for row in cues_df.select("form").collect()]


def fit_tagger(labelled_tokens: DataFrame, max_windows: int = 12_000) -> ToxicityModel:
    """Fit the CRF to rows with a `tokens` array and a boolean `tags` array.

    Rows are split into 16-token windows. Up to `max_windows` tagged and `max_windows` untagged
    windows are sampled by hash and weighted by the inverse of their sampling rate.
    """
    start = explode(sequence(lit(1), size("tokens"), lit(_WINDOW_TOKENS)))
    slices = (
        F.slice(name, col("first"), _WINDOW_TOKENS).alias(name)
        for name in ("tokens", "tags")
    )
    windows = materialize(
        labelled_tokens.where(size("tokens") > 0)
        .select("tokens", "tags", start.alias("first"))
        .select(*slices)
        .withColumn("is_tagged", array_contains("tags", True))
    )
    class_counts = dict(windows.groupBy("is_tagged").count().collect())
    if True not in class_counts:
        return ToxicityModel([], [], -np.inf, 0.0)
    sample = pa.concat_tables(
        windows.where(col("is_tagged") == is_tagged)
        .orderBy(xxhash64("tokens", "tags"))
        .limit(max_windows)
        .withColumn("weight", lit(max(1.0, count / max_windows)))
        .toArrow()
        for is_tagged, count in sorted(class_counts.items())
    )
    lengths = pc.list_value_length(sample["tokens"]).to_numpy()
    words = pc.list_flatten(sample["tokens"]).combine_chunks()
    encoded = [column.dictionary_encode() for column in _extract_features(words)]
    offsets = np.cumsum([0, *(len(column.dictionary) for column in encoded)])
    weights, bias, coupling = fit_crf(
        np.array(
            [
                column.indices.to_numpy() + offset
                for column, offset in zip(encoded, offsets)
            ]
        ),
        pc.list_flatten(sample["tags"]).to_numpy().astype(np.int64),
        _starts(lengths),
        np.repeat(sample["weight"].to_numpy(), lengths),
        _TAGGER_PENALTY,
    )
    vocabularies = [column.dictionary for column in encoded]
    return ToxicityModel(vocabularies, np.split(weights, offsets[1:-1]), bias, coupling)


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Calibrate the document score by logistic regression, regularized towards the default."""
    if not model.values:
        return model

    def featurize(texts: list[bytes]) -> list[np.ndarray]:
        return list(map(_summary, _compute_marginals(model, list(map(decoded, texts)))))

    rows = examples.select(
        map_texts("text", lambda: featurize, "array<double>"), "toxic"
    ).collect()
    features, labels = map(np.array, zip(*sorted(rows)))

    def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (features * (delta + _DEFAULT_CALIBRATION)).sum(axis=1)
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        return loss, (features.T * (_sigmoid(log_odds) - labels)).sum(axis=1)

    delta = minimize_lbfgs(
        objective, 1 + (features**2).sum(axis=0), _CALIBRATION_PENALTY
    )
    return replace(model, calibration=tuple(map(float, delta + _DEFAULT_CALIBRATION)))


def _tokenize_lowercase(texts: list[bytes]) -> list[list[str]]:
    return [
        [token.lower() for token in _TOKEN_PATTERN.findall(decoded(text))]
        for text in texts
    ]


def _extract_features(words: pa.Array) -> list[pa.Array]:
    """Return one array per feature template: the lowercased word, its stems, suffix and length."""
    words = pc.utf8_lower(words)
    stems = [pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS]
    return [words, *stems, pc.utf8_slice_codeunits(words, -3), pc.utf8_length(words)]


def _starts(lengths: np.ndarray) -> np.ndarray:
    is_start = np.zeros(lengths.sum(), bool)
    is_start[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    return is_start


def _compute_marginals(model: ToxicityModel, texts: list[str]) -> list[np.ndarray]:
    """Return, for each text, the marginal probability that each token is toxic."""
    tokens = pa.array(
        map(_TOKEN_PATTERN.findall, texts), pa.list_(pa.string()), size=len(texts)
    )
    words = tokens.flatten().dictionary_encode()
    scores = np.full(len(words.dictionary), model.bias)
    for column, vocab, weights in zip(
        _extract_features(words.dictionary), model.values, model.weights
    ):
        indices = pc.index_in(column, value_set=vocab)
        scores += pa.array(weights).take(indices).fill_null(0).to_numpy()
    offsets = tokens.offsets.to_numpy()
    crf = LinearChainCrf(
        scores[words.indices.to_numpy()], model.coupling, _starts(np.diff(offsets))
    )
    return np.split(crf.marginals(), offsets[1:-1])


def _summary(marginals: np.ndarray) -> np.ndarray:
    """Return calibration features: intercept, expected toxic count, length and top-2 confidence."""
    top2, top1 = np.partition(np.append(marginals, [0, 0]), -2)[-2:]
    # Ignore small marginals, which would otherwise accumulate in any sufficiently long text.
    expected_count = max(marginals[marginals > 0.1].sum(), top1) + 1e-3
    uncertainty = 1 - top1 + 1e-3
    return np.array(
        [1, np.log(expected_count), np.log1p(len(marginals)), np.log(uncertainty), top2]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _score_texts(model: ToxicityModel, encoded: list[bytes]) -> list[dict]:
    texts = list(map(decoded, encoded))
    results = []
    for text, marginals in zip(texts, _compute_marginals(model, texts)):
        score = (
            _sigmoid(_summary(marginals) @ model.calibration) if len(marginals) else 0.0
        )
        # Round for determinism: the last digits depend on the text's position within its chunk.
        results.append(
            {"score": round(float(score), 9), "spans": _extract_spans(text, marginals)}
        )
    return results


def _extract_spans(text: str, marginals: np.ndarray) -> list[tuple[int, int, float]]:
    is_toxic = marginals >= 0.5
    if not is_toxic.any():
        return []
    token_spans = [token.span() for token in _TOKEN_PATTERN.finditer(text)]
    run_bounds = np.flatnonzero(np.diff(is_toxic, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [
        (
            token_spans[start][0],
            token_spans[end - 1][1],
            round(float(marginals[start:end].max()), 9),
        )
        for start, end in run_bounds
    ]
