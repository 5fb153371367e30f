"""Near-duplicate clustering with locality-sensitive hashing (LSH) of DartMinHash signatures.

Two texts are linked if they share an LSH band and the exact weighted Jaccard similarity of their
shingle counts meets the threshold. Near-duplicate classes are the connected components of these
links, computed without enumerating all pairs in any bucket:

1. Identical texts are deduplicated into a single node.
2. Each node is compared with one representative, the most central node across its buckets. This
   links most near-duplicates at the cost of one comparison each.
3. Buckets that still span several groups may contain further links. Exact prefix filtering on the
   rarest shingles reduces their nodes to a few candidate pairs, which are also verified.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.batches import to_list_array, map_arrow_column
from ratingflow.llm.corpus import (
    doc_key,
    with_doc_key,
    join_lookup_table,
    text_or_empty,
    drop_rejected_docs,
)
from ratingflow.llm.darts import WeightedSets, band_keys, compute_dart_signatures
from ratingflow.llm.link_classes import find_link_components
from ratingflow.operators.joins import balanced_join
from ratingflow.workspace import keeps_only_result, materialize

# Prevents floating-point rounding in a bound from dropping a pair exactly at the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Shingling, similarity threshold and LSH settings.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``.
    With the defaults, this false negative rate is three in a million at the threshold and lower
    above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    seed: int = 42

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"unusable settings: {self}")


@keeps_only_result
def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return doc_id, class_id, class_size, is_duplicate and doc_key for each input row.

    ``class_id`` is the lowest doc_id in the class; all other documents in it are duplicates.
    Comparison ignores case and the amount of whitespace. A text shorter than one shingle only
    matches texts with the same words, so null, empty and blank texts form one class. Null ids sort
    last. Duplicate rows count towards ``class_size`` and get the same result. Empty input produces
    empty output.
    """

    def compute_buckets(texts):
        shingle_sets = WeightedSets.of_shingles(texts, settings.shingle_words)
        signatures = compute_dart_signatures(
            shingle_sets, settings.bands * settings.band_rows, settings.seed
        )
        keys = band_keys(signatures, settings.bands)
        return [to_list_array(keys.ravel(), np.full(len(texts), settings.bands))]

    texts = docs.select(doc_key(), text_or_empty()).withColumn("digest", _text_digest())
    bucketed = map_arrow_column(texts, compute_buckets, "buckets array<long>")
    bucketed = materialize(bucketed.withColumn("node", F.monotonically_increasing_id()))
    nodes = materialize(bucketed.groupBy("digest").agg(F.min("node").alias("node")))
    links = _find_duplicate_links(
        texts, bucketed.join(nodes.select("node"), "node", "semi"), settings
    )

    components = nodes.join(find_link_components(links), "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    members = materialize(
        balanced_join(bucketed.select("doc_key", "digest"), components, "digest")
    )
    canonical_docs = members.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_key.doc_id"), "doc_key"))["doc_key"].alias("head"),
        F.count("*").alias("class_size"),
    )
    return balanced_join(members, canonical_docs, "component").select(
        "doc_key.doc_id",
        F.col("head.doc_id").alias("class_id"),
        "class_size",
        (F.col("doc_key") != F.col("head")).alias("is_duplicate"),
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate class: the one with the lowest id."""
    duplicates = materialize(
        near_duplicate_classes(docs, settings)
        .where(F.col("class_size") > 1)
        .groupBy("doc_key", "is_duplicate")
        .count()
        .where(F.col("is_duplicate") | (F.col("count") > 1))
    )
    retained_docs = drop_rejected_docs(docs, duplicates)
    repeated_canonical_keys = duplicates.where(~F.col("is_duplicate")).select("doc_key")
    if repeated_canonical_keys.isEmpty():
        return retained_docs
    deduplicated = (
        join_lookup_table(
            with_doc_key(docs), repeated_canonical_keys, "doc_key", "semi"
        )
        .groupBy("doc_key")
        .agg(F.min_by("document", F.to_json("document")).alias("document"))
    )
    return retained_docs.union(deduplicated.select("document.*"))


def _text_digest() -> Column:
    """Return a 128-bit hash of the text column."""
    return F.struct(
        F.xxhash64("text").alias("low"), F.xxhash64(F.lit(1), "text").alias("high")
    )


@keeps_only_result
def _find_duplicate_links(
    texts: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return enough verified links (node, other) to recover the full graph's connected components."""
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        memberships.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .where("members > 1")
    )
    memberships = materialize(
        join_lookup_table(memberships, materialize(bucket_sizes), "bucket")
    )
    representatives = materialize(_link_to_representatives(memberships))
    shingle_sets = materialize(
        _build_shingle_sets(texts, nodes, representatives, settings)
    )

    verified_links = materialize(
        _verify_pairs(representatives.where("node != other"), shingle_sets, settings)
    )
    assignments = verified_links.select("node", F.col("other").alias("group"))
    groups = materialize(
        representatives.join(assignments, "node", "left").withColumn(
            "group", F.coalesce("group", "node")
        )
    )
    unresolved_sets = join_lookup_table(
        shingle_sets, materialize(_find_unresolved_nodes(memberships, groups)), "node"
    )
    candidate_pairs = materialize(
        _find_candidate_pairs(unresolved_sets, settings.threshold)
    )
    return verified_links.union(_verify_pairs(candidate_pairs, shingle_sets, settings))


def _link_to_representatives(memberships: DataFrame) -> DataFrame:
    """Return (node, other), where ``other`` is the most central node in any of the node's buckets.

    A node's centrality is the sum of its bucket sizes.
    """
    centrality = materialize(
        memberships.groupBy("node").agg(F.sum("members").alias("centrality"))
    )
    bucket_representatives = (
        join_lookup_table(memberships, centrality, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("centrality", "node")).alias("best"))
    )
    candidates = balanced_join(memberships, bucket_representatives, "bucket")
    return candidates.groupBy("node").agg(F.max("best")["node"].alias("other"))


def _build_shingle_sets(
    texts: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return (node, strips, buckets) for the nodes in ``candidates``.

    Texts that share no bucket don't need a shingle set.
    """

    def compute_strips(text_batch):
        shingle_sets = WeightedSets.of_shingles(text_batch, settings.shingle_words)
        return [to_list_array(shingle_sets.strips.view(np.int64), shingle_sets.sizes)]

    nodes = materialize(
        join_lookup_table(
            nodes.drop("doc_key"), candidates.select("node"), "node", "semi"
        )
    )
    node_texts = join_lookup_table(
        texts.select("digest", "text"), nodes.select("digest", "node"), "digest"
    )
    node_texts = node_texts.groupBy("node").agg(F.first("text").alias("text"))
    node_texts = node_texts.join(nodes.select("node", "buckets"), "node")
    return map_arrow_column(node_texts, compute_strips, "strips array<long>")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the ``pairs`` (node, other) that share a band and meet the similarity threshold."""
    other_sets = shingle_sets.select(
        F.col("node").alias("other"), F.struct("strips", "buckets").alias("its")
    )
    other_sets = join_lookup_table(other_sets, pairs.select("other"), "other", "semi")
    joined = balanced_join(
        join_lookup_table(shingle_sets, pairs, "node"), other_sets, "other", "inner"
    )
    overlap = F.size(F.array_intersect("strips", "its.strips"))
    total_size = F.size("strips").cast("long") + F.size("its.strips")
    is_similar = (
        overlap
        >= total_size * (settings.threshold / (1 + settings.threshold)) - _TOLERANCE
    )
    return joined.where(F.arrays_overlap("buckets", "its.buckets") & is_similar).select(
        "node", "other"
    )


def _find_unresolved_nodes(memberships: DataFrame, groups: DataFrame) -> DataFrame:
    """Return (node, group) for nodes in buckets that may still contain a cross-group link."""
    memberships = join_lookup_table(memberships, groups, "node")
    is_compared_pair = (
        (F.count("*") == 2)
        & (F.min("other") == F.max("other"))
        & F.bool_or(F.col("node") == F.col("other"))
    )
    is_single_group = F.min("group") == F.max("group")
    buckets = memberships.groupBy("bucket").agg(
        (is_single_group | is_compared_pair).alias("settled")
    )
    unresolved = balanced_join(
        memberships, buckets.where("not settled"), "bucket", "semi"
    )
    return unresolved.select("node", "group").distinct()


def _find_candidate_pairs(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return every cross-group pair (node, other) that could meet the similarity threshold.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, WWW 2008), with strips ordered by
    ascending document frequency. A pair's overlap is at most the number of strips either set has
    left from their first common strip onwards, so ``reach`` is the maximum size of a set first
    matched at that strip. Boilerplate sorts last, where this bound only admits true
    near-duplicates, which are already grouped.
    """
    strips = shingle_sets.select(
        "node",
        "group",
        F.size("strips").alias("size"),
        F.explode("strips").alias("strip"),
    )
    doc_frequencies = (
        strips.groupBy("strip").agg(F.count("*").alias("holders")).where("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("strip")
    )
    suffix_length = F.row_number().over(frequency_window)
    prefixes = materialize(
        balanced_join(strips, doc_frequencies, "strip", "inner")
        .withColumn(
            "reach",
            F.floor(suffix_length * (1 + 1 / threshold) - F.col("size") + _TOLERANCE),
        )
        .where(F.col("reach") >= threshold * F.col("size") - _TOLERANCE)
        .drop("holders")
    )

    # Pairs within a strip's largest group aren't needed, so only the other groups probe for matches.
    strip_stats = (
        prefixes.groupBy("strip", "group")
        .agg(F.count("*").alias("members"), F.min("size").alias("smallest"))
        .groupBy("strip")
        .agg(
            F.max(F.struct("members", "group"))["group"].alias("largest_group"),
            F.min("smallest").alias("smallest"),
            F.count("*").alias("groups"),
        )
        .where("groups > 1")
    )
    candidates = balanced_join(prefixes, strip_stats, "strip", "inner")
    candidates = materialize(candidates.where("reach >= smallest"))
    inverted_index = candidates.select(
        "strip", F.struct("node", "group", "size", "reach").alias("its")
    )
    return (
        balanced_join(
            candidates.where("group != largest_group"), inverted_index, "strip", "inner"
        )
        .where("its.group = largest_group or its.group > group")
        .where("its.size <= reach and size <= its.reach")
        .select(F.least("node", "its.node"), F.greatest("node", "its.node"))
        .toDF("node", "other")
        .distinct()
    )
