"""Detect short benchmark items in long documents using size-partitioned MinHash containment.

A whole-document MinHash can't detect a passage that is a tiny fraction of the document. Items are
therefore partitioned by size, and documents are split into shingle windows sized for each
partition. A window's MinHash matches one of an item's shingles with probability equal to the
window's containment in the item, and always matches if a copy of the item spans the window. Each
match yields a candidate pair, whose exact containment is then computed from the unhashed shingles.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.corpus import (
    doc_key,
    join_lookup_table,
    text_or_empty,
    drop_rejected_docs,
)
from ratingflow.operators.joins import balanced_join
from ratingflow.workspace import keeps_only_result, materialize

_NON_WORD_PATTERN = r"[^\p{L}\p{N}\p{M}]+"
MAX_WINDOW = 64


@dataclass(frozen=True)
class ContainmentSettings:
    """A document leaks an item if it contains at least ``threshold`` of its distinct word shingles.

    Shingles in more than ``template_items`` items are boilerplate. Items are indexed by their other
    shingles, with smaller windows, so that boilerplate doesn't pair every item with every document.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    template_items: int = 16

    def __post_init__(self):
        if self.shingle_words < 2 or not 0 < self.threshold <= 1:
            raise ValueError(f"unusable settings: {self}")


@keeps_only_result
def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return (doc_id, item_id, shared_shingles, item_shingles, containment, doc_key) per leak.

    ``items`` has item_id and text. Words are runs of letters and digits, compared in lowercase.
    Windows are small enough to find every copy that still meets the threshold after word
    substitutions, insertions or deletions, regardless of document length.

    Null texts, empty texts and texts shorter than one shingle match nothing. Duplicate rows on
    either side are reported once, and null ids are treated like any other id. The result is empty
    if either input is empty.
    """
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    item_shingles = materialize(
        items.select(item_key, "text")
        .distinct()
        .select("item", _distinct_shingles(settings))
        .withColumn("hash", _hash_shingle("shingle"))
        .withColumn("item_shingles", F.count("*").over(Window.partitionBy("item")))
    )
    docs = docs.select(doc_key(), "text")
    candidates = materialize(
        _find_candidates(docs, _build_shingle_index(item_shingles, settings), settings)
    )

    candidate_docs = join_lookup_table(
        docs, candidates.select("doc_key"), "doc_key", "semi"
    )
    doc_shingles = candidate_docs.select("doc_key", _distinct_shingles(settings))
    doc_shingles = doc_shingles.withColumn("hash", _hash_shingle("shingle"))
    doc_shingles = join_lookup_table(
        doc_shingles, item_shingles.select("hash"), "hash", "semi"
    ).drop("hash")
    candidate_item_shingles = balanced_join(candidates, item_shingles, "item", "inner")
    return (
        balanced_join(
            candidate_item_shingles, doc_shingles, ["doc_key", "shingle"], "semi"
        )
        .groupBy("doc_key", "item", "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .where(F.col("shared_shingles") >= _min_shared_shingles(settings))
        .select(
            "doc_key.doc_id",
            "item.item_id",
            "shared_shingles",
            "item_shingles",
            (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
            "doc_key",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, leaving the other rows unchanged."""
    return drop_rejected_docs(docs, find_leaks(docs, items, settings))


def _build_shingle_index(
    item_shingles: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Build the inverted index (window, hash, item), where window is the item's size partition."""
    item_counts = item_shingles.groupBy("hash").agg(F.count("*").alias("items"))
    per_item = Window.partitionBy("item")
    max_missing = F.col("item_shingles") - _min_shared_shingles(settings)
    rarity_rank = F.row_number().over(per_item.orderBy("items", "hash"))
    # A leak contains at least one of any ``max_missing + 1`` shingles, so always index that many.
    indexed = (
        balanced_join(item_shingles, item_counts, "hash")
        .withColumn("rarity", rarity_rank)
        .where(
            (F.col("items") <= settings.template_items)
            | (F.col("rarity") <= max_missing + 1)
        )
        .withColumn("indexed", F.count("*").over(per_item))
    )
    # Each edit splits the copy once and removes at least ``shingle_words - 1`` shingles.
    # The longest contiguous run then always covers a full window of half its length.
    num_unindexed = F.col("item_shingles") - F.col("indexed")
    max_runs = F.floor(max_missing / (settings.shingle_words - 1)) + num_unindexed + 1
    longest_run = F.ceil((F.col("indexed") - max_missing) / max_runs)
    window_size = F.lit(1)
    for power in range(1, MAX_WINDOW.bit_length()):
        window_size = F.when(longest_run >= (2 << power) - 1, 1 << power).otherwise(
            window_size
        )
    return materialize(indexed.select(window_size.alias("window"), "hash", "item"))


def _find_candidates(
    docs: DataFrame, index: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return (doc_key, item) pairs where a window's MinHash is indexed for that window size."""
    window_sizes = sorted(
        row.window for row in index.select("window").distinct().collect()
    ) or [1]

    def build_sketch(hashes: Column, window_size: int) -> Column:
        min_hashes = _map_sliding_windows(hashes, window_size, window_size, F.array_min)
        return F.struct(F.lit(window_size).alias("window"), min_hashes.alias("minima"))

    sketches = _evaluate_once(
        _shingles(settings, F.xxhash64),
        lambda hashes: F.array(*(build_sketch(hashes, size) for size in window_sizes)),
    )
    probes = docs.select("doc_key", F.inline(sketches)).select(
        "doc_key", "window", F.explode("minima").alias("hash")
    )
    return (
        join_lookup_table(probes, index, ["window", "hash"])
        .select("doc_key", "item")
        .distinct()
    )


def _min_shared_shingles(settings: ContainmentSettings) -> Column:
    return F.ceil(
        F.col("item_shingles") * F.lit(settings.threshold).cast("decimal(10,9)")
    )


def _distinct_shingles(settings: ContainmentSettings) -> Column:
    shingles = _shingles(settings, lambda words: F.array_join(words, " "))
    return F.explode(F.array_distinct(shingles)).alias("shingle")


def _hash_shingle(column: str) -> Column:
    return F.xxhash64(F.split(column, " "))


def _shingles(
    settings: ContainmentSettings, func: Callable[[Column], Column]
) -> Column:
    words = F.array_remove(F.split(F.lower(text_or_empty()), _NON_WORD_PATTERN), "")
    return _evaluate_once(
        words,
        lambda tokens: _map_sliding_windows(tokens, settings.shingle_words, 1, func),
    )


def _map_sliding_windows(
    values: Column, length: int, step: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each full window of ``length`` values, with a stride of ``step``."""
    last_start = F.size(values) - length + 1
    starts = F.when(
        last_start >= 1, F.sequence(F.lit(1), last_start, F.lit(step))
    ).otherwise(F.array())
    return F.transform(starts, lambda start: func(F.slice(values, start, length)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
