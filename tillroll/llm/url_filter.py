"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

Everything, including training, is implemented with DataFrame functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from tillroll.llm.texts import null_to_empty
from tillroll.operators.skew import spread_join
from tillroll.sources.scratch import discarding_intermediates, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SUFFIX_COLUMNS = ("host_suffix", "file_suffix")
# Pseudo-count of URLs used to smooth each suffix's block rate towards the overall rate.
_SMOOTHING = 20


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching a lowercase host, including subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is '{ALLOW}' or '{BLOCK}', not '{self.verdict}'"
            )

    @property
    def name(self) -> str:
        """Host and path, such as `example.org/es/`."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus training counts (`urls`, `blocked`) per `kind` and `suffix`."""

    forest: BoostedTrees
    suffix_counts: DataFrame
    block_rate: float


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: from the first `://` to `/`, `?` or `#`; empty if none."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path: everything after the host up to `?` or `#`."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(df: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` for each row's `url`.

    The longest matching rule sets the verdict, with block rules taking precedence in a tie. If no
    rule matches, `rule` is null and the URL is blocked when `block_probability` exceeds 0.5.

    URLs that are null, empty or lack `://` get an empty host and path and fall back to the model.
    URLs are never truncated, and duplicate rows get identical results. Empty input gives empty
    output. Existing columns are preserved, unless they share a name with one of the five output
    columns.
    """
    parsed = _parse_urls(df.select("url", struct("*").alias("row")))
    scored = _with_features(parsed, model.suffix_counts, model.block_rate).withColumns(
        {
            "block_probability": model.forest.probability(),
            "fitting": _longest_matching_rule(rules),
        }
    )
    model_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    output_row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("fitting.rule"))
        .withField("verdict", coalesce("fitting.verdict", model_verdict))
        .withField("block_probability", col("block_probability"))
    )
    return scored.select(output_row.alias("row")).select("row.*")


def label_by_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build training examples (`url`, `blocked`) for `train` from the rows that match a rule."""
    verdict = _longest_matching_rule(rules)["verdict"]
    labelled = _parse_urls(df.select("url")).select(
        "url", (verdict == BLOCK).alias("blocked")
    )
    return labelled.dropna(subset="blocked")


def train(
    labelled: DataFrame,
    max_examples: int = 2_000_000,
    params: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Train a model from `url` and a boolean `blocked` label, ignoring unlabelled rows.

    Suffix statistics use all labelled rows. The trees do too, unless there are more than
    `max_examples` rows, in which case about that many are sampled by URL hash.
    """
    parsed = _parse_urls(
        labelled.select("url", col("blocked").alias("label")).dropna(subset="label")
    )
    counts = materialize(
        parsed.unpivot("label", list(_SUFFIX_COLUMNS), "kind", "suffix")
        .groupBy("kind", "suffix")
        .agg(count("*").alias("urls"), count_if("label").alias("blocked"))
    )
    totals = (zeroifnull(F.sum(name)) for name in ("urls", "blocked"))
    num_urls, num_blocked = (
        counts.where(col("kind") == _SUFFIX_COLUMNS[0]).agg(*totals).first()
    )
    block_rate = (num_blocked + 1) / (num_urls + 2)
    sample = parsed.where(pmod(xxhash64("url"), lit(max(num_urls, 1))) < max_examples)
    feature_names = list(_feature_columns(block_rate))
    with discarding_intermediates():
        examples = materialize(
            _with_features(sample, counts, block_rate).select(*feature_names, "label")
        )
        return UrlModel(
            fit_boosted_trees(examples, feature_names, params), counts, block_rate
        )


def _parse_urls(df: DataFrame) -> DataFrame:
    parts = {
        "url": null_to_empty("url"),
        "host": extract_host("url"),
        "path": extract_path("url"),
    }
    file_name = lower(substring_index("path", "/", -1))
    extension = when(file_name.contains("."), substring_index(file_name, ".", -1))
    return df.withColumns(parts).withColumns(
        {
            "host_suffix": substring_index("host", ".", -1),
            "file_suffix": null_to_empty(extension),
        }
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _with_features(
    parsed: DataFrame, counts: DataFrame, block_rate: float
) -> DataFrame:
    for kind in _SUFFIX_COLUMNS:
        kind_counts = counts.where(col("kind") == kind).select(
            "suffix", "urls", "blocked"
        )
        lookup = kind_counts.toDF(kind, f"{kind}_urls", f"{kind}_blocked")
        parsed = spread_join(parsed, lookup, [kind], "left", spread_by="url")
    return parsed.withColumns(_feature_columns(block_rate))


def _feature_columns(block_rate: float) -> dict[str, Column]:
    length = F.length("url")
    query = regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    features = {
        "length": length,
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": regexp_count("host", lit(r"[^.]+")),
        "path_depth": regexp_count("path", lit("[^/]+")),
        "digit_ratio": regexp_count("url", lit("[0-9]")) / greatest(length, lit(1)),
        "entropy": _entropy(col("url")),
        "parameters": regexp_count(query, lit("[^&;]+")),
        "numeric_parameters": regexp_count(query, lit("=[0-9]+(?![^&;])")),
    }
    for kind in _SUFFIX_COLUMNS:
        num_urls = zeroifnull(f"{kind}_urls")
        num_blocked = zeroifnull(f"{kind}_blocked")
        excess_rate = (num_blocked - block_rate * num_urls) / (num_urls + _SMOOTHING)
        # Clip at zero so that an unseen suffix is treated the same as a benign one.
        features[f"{kind}_excess_blocked"] = greatest(excess_rate, lit(0.0))
    return features


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's characters, in bits."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - try_divide(F.length(replace(text, char)), F.length(text))
        return acc - zeroifnull(frequency * log2(frequency))

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)
