"""Group near-duplicate documents with an exact Jaccard self-join on their word shingles.

The join partitions the shingle universe (Deng, Li, Wen and Feng, "An efficient partition based
method for exact set similarity joins", 2015); see `segments`. Each set allocates its required
number of differences across its segments so that the posting lists it probes are as short as
possible.

- Most sets can cover all required differences with subsets that no other set has. That allocation
  has zero cost and yields no candidates, so only the remaining sets have their one-deletion
  neighbourhoods indexed.
- In a cluster of near-duplicates, every pair would be a candidate. To avoid this, each set is
  first compared only with the most representative set in its posting lists. After that, postings
  from a set's own component add no cost, and the final pass, which probes the full lists, only
  pairs sets from different components.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    log,
    max_by,
    mode,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.list_probing import allocate_probes, find_candidate_pairs
from tillroll.llm.own_subsets import count_unique_subsets, owner_id
from tillroll.llm.segments import BAND_MASK, Segmentation
from tillroll.llm.texts import as_fraction, text_digest, map_texts
from tillroll.operators.components import connected_components
from tillroll.operators.skew import null_safe_join, spread_join
from tillroll.sources.scratch import materialize, materialize_result

_OUTLINE = "struct<size: bigint, needed: map<int, int>>"
_ENTRIES = """array<struct<
    band: int, subsets: int, spare: int, segments: array<int>, signatures: array<bigint>,
    parity: array<bigint>
>>"""

_SAMPLED_SEGMENTS = 64
# Limits the memory used by union-find in a Python worker.
_LINKS_PER_TASK = 500_000
# Probe the full posting lists once they average at most this many other components per probe...
_CHEAP_PROBE = 256
# ...or once a pass over only the list heads leaves more than this fraction of the cost.
_STALLED = 0.9


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles` and `component_id`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its
    distinct n-grams of `shingle_words` words, or a single shingle of all its words if it has
    fewer. Two documents share an edge if their Jaccard similarity is at least `threshold`, and
    `component_id` is the smallest id in the connected component. The components are exact: no edge
    that would change one is missed.

    Null, empty and whitespace-only texts have an empty set and match nothing. Texts are never
    truncated. Each row is treated as a separate document, even if it duplicates another row or
    shares its id; null ids are ignored when choosing `component_id`. Empty input returns an empty
    DataFrame. Columns other than `doc_id` and `text` are ignored.
    """
    return _members(docs, threshold, shingle_words).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken arbitrarily. Rows without words are
    always kept.
    """
    members = _members(docs, threshold, shingle_words)
    keys = ["doc_id", "digest"]
    key_counts = members.where("group_rows > 1").groupBy(*keys, "is_first").count()
    rows = docs.select(
        "doc_id", text_digest("text").alias("digest"), struct("*").alias("row")
    )
    to_drop = key_counts.where("not is_first or count > 1").select(*keys)
    deduped = null_safe_join(rows, to_drop.hint("shuffle_hash"), keys, "left_anti")
    ties = materialize(key_counts.where("is_first and count > 1").select(*keys))
    if not ties.isEmpty():
        deduped = deduped.union(
            null_safe_join(rows, ties, keys, "left_semi").dropDuplicates(keys)
        )
    return deduped.select("row.*")


def _members(docs: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    scheme = Segmentation(as_fraction(threshold), shingle_words)
    texts = docs.select("doc_id", text_digest("text").alias("digest"), "text")

    def compute_members() -> DataFrame:
        with_stats = texts.withColumn(
            "outline", _map_each_text(scheme.outline, _OUTLINE)
        )
        set_stats = materialize(with_stats.select("doc_id", "digest", "outline.*"))
        sets = materialize(_candidate_sets(texts, set_stats, scheme))
        return _assign_component_ids(
            set_stats, sets, _find_connected_components(sets, scheme)
        )

    return materialize_result(docs.sparkSession, compute_members)


def _map_each_text(function: Callable[[bytes], object], result_type: str) -> Column:
    return map_texts(
        "text", lambda: lambda texts: list(map(function, texts)), result_type
    )


def _candidate_sets(
    texts: DataFrame, set_stats: DataFrame, scheme: Segmentation
) -> DataFrame:
    """Return the distinct texts with too few unique subsets in some band, each with a `node` id."""
    bands = set_stats.select("*", explode("needed").alias("band", "count"))
    band_totals = dict(bands.groupBy("band").sum("count").collect())
    required = bands.groupBy("digest", "size", "band", "count").agg(
        F.min("doc_id").alias("doc_id")
    )
    # If two texts collide on `holder`, the count is valid for neither, so both remain candidates.
    no_collision = count("*").over(Window.partitionBy("holder", "band")) == 1
    candidates = (
        required.withColumn("holder", owner_id("digest"))
        .join(
            count_unique_subsets(texts, scheme, band_totals), ["holder", "band"], "left"
        )
        .withColumn("is_free", no_collision & (zeroifnull("own") >= col("count")))
        .where("not is_free")
        .select("doc_id", "digest", "size")
        .distinct()
    )
    lookup = materialize(candidates).hint("shuffle_hash")
    joined = null_safe_join(
        texts, lookup, ["doc_id", "digest"], "inner"
    ).dropDuplicates(["digest"])
    return joined.select(
        monotonically_increasing_id().alias("node"), "digest", "size", "text"
    )


def _find_connected_components(sets: DataFrame, scheme: Segmentation) -> DataFrame:
    """Return the connected component (`group`) of every `node` that has an edge."""
    entries = inline(_map_each_text(scheme.index_entries, _ENTRIES))
    edge_batches = []

    def update_components(pairs: DataFrame) -> DataFrame:
        edge_batches.append(materialize(_verified(materialize(pairs), sets, scheme)))
        edges = reduce(DataFrame.union, edge_batches)
        return connected_components(edges, "node", "other", _LINKS_PER_TASK)

    components = update_components(_list_heads(_rank_by_subset_frequency(sets, scheme)))
    active_nodes = sets.select("node")
    prev_cost = math.inf
    while True:
        active_sets = sets.join(_with_groups(active_nodes, components), "node")
        index = materialize(
            active_sets.select("node", "size", "group", "members", entries)
        )
        probes = materialize(allocate_probes(index))
        num_probes, cost = probes.agg(count("*"), F.sum("cost")).first()
        if not num_probes:
            return components
        active_nodes = probes.select("node").distinct()
        if cost <= num_probes * _CHEAP_PROBE or cost > prev_cost * _STALLED:
            return update_components(find_candidate_pairs(probes, index, scheme))
        randomly_ranked = probes.withColumn(
            "rank", xxhash64("node", lit(len(edge_batches)))
        )
        components = update_components(_list_heads(randomly_ranked))
        prev_cost = cost


def _rank_by_subset_frequency(sets: DataFrame, scheme: Segmentation) -> DataFrame:
    """Sample subsets from each set and add a `rank` that increases with their frequency.

    Among many edited copies of a document, the original ranks highest.
    """
    sample_subsets = partial(scheme.filled_subsets, segments=_SAMPLED_SEGMENTS)
    signature = explode(_map_each_text(sample_subsets, "array<bigint>")).alias(
        "signature"
    )
    band = col("signature").bitwiseAND(BAND_MASK)
    sample = materialize(sets.select("node", signature)).withColumn("band", band)
    shared_signatures = materialize(
        sample.groupBy("signature").count().where("count > 1")
    )
    rank = (
        F.sum(log("count")).over(Window.partitionBy("node", "band"))
        + F.hash("node") / 2**42
    )
    postings = spread_join(sample, shared_signatures, ["signature"], spread_by="node")
    return materialize(postings.withColumns({"group": col("node"), "rank": rank}))


def _list_heads(probes: DataFrame) -> DataFrame:
    """Pair each `node`, per band, with the `other` set most often top-ranked in its lists."""
    heads = probes.groupBy("signature").agg(
        max_by("node", "rank").alias("other"),
        max_by("group", "rank").alias("other_group"),
    )
    hits = spread_join(probes, heads, ["signature"], spread_by="node").where(
        "group != other_group"
    )
    return (
        hits.groupBy("node", "band")
        .agg(mode("other").alias("other"))
        .drop("band")
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, scheme: Segmentation) -> DataFrame:
    @arrow_udf("boolean")
    def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        text_pairs = (
            (left.as_py(), right.as_py())
            for left, right in zip(left_texts, right_texts)
        )
        return pa.array([scheme.are_similar(*pair) for pair in text_pairs], pa.bool_())

    texts = sets.select("node", col("text").cast("binary"))
    with_other = spread_join(
        pairs, texts.toDF("other", "other_text"), ["other"], spread_by="node"
    )
    with_texts = with_other.join(texts, "node")
    return with_texts.where(are_similar("text", "other_text")).select("node", "other")


def _with_groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's component (`group`) and that component's size (`members`)."""
    sizes = components.groupBy("group").agg(count("*").alias("members"))
    joined = nodes.join(
        spread_join(components, sizes, ["group"], spread_by="node"), "node", "left"
    )
    return joined.withColumn("group", coalesce("group", "node")).fillna({"members": 1})


def _assign_component_ids(
    set_stats: DataFrame, sets: DataFrame, groups: DataFrame
) -> DataFrame:
    """Label every row with the smallest id and the row count of its component."""
    texts = (
        set_stats.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
        .join(sets.select("node", "digest").join(groups, "node"), "digest", "left")
        .where("rows > 1 or group is not null")
        .withColumn("lone_text", when(isnull("group"), col("digest")))
        .transform(materialize)
    )
    keys = ["group", "lone_text"]
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "digest"))
    totals = texts.groupBy(*keys).agg(
        first_doc.alias("first"), F.sum("rows").alias("group_rows")
    )
    labels = spread_join(texts, totals, keys, spread_by="digest")
    labelled = spread_join(
        set_stats,
        labels.select("digest", "first", "group_rows"),
        ["digest"],
        "left",
        "doc_id",
    )
    is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & expr(
        "digest = first.digest"
    )
    return labelled.select(
        "doc_id",
        "digest",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("group_rows", lit(1)).alias("group_rows"),
        (isnull("first") | is_first).alias("is_first"),
    )
