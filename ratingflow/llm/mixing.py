"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are concatenated into a word stream, reshuffled every epoch, and split into
fixed-size blocks. Slot ``i`` of the mix selects a source by looking up the ``i``-th golden-ratio
point in the cumulative weights, and a source's ``n``-th slot is assigned its ``n``-th block. As a
result, any contiguous range of the mix approximates the target weights.

Uses only DataFrame functions; neither a single source nor the source list has to fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.corpus import WORD_PATTERN, doc_key, with_doc_key, join_lookup_table
from ratingflow.llm.ordering import with_exclusive_prefix_sums
from ratingflow.workspace import keeps_only_result, materialize

GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
STRIDE_CANDIDATES = 64
POINT_BUCKETS = 4096


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. ``budget`` is a multiple of the corpus word count; ``max_epochs`` is per source."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 42

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(f"unusable settings: {self}")


@dataclass(frozen=True)
class MixPlan:
    """The source allocations and read schedule for a mix.

    * ``sizes``: row_key, doc_key, source and size in words for each input row.
    * ``sources``: source_size, weight and target word count for each source.
    * ``pieces``: document segments to read in (slot, block_offset) order. Each spans ``words``
      words starting at offset ``first_word`` and records its source and epoch.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_key, source, size, source_size, target, words taken and first_slot per input row."""
        row_usage = self.pieces.groupBy("row_key").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = _join_on_source(self.sizes, self.sources).join(
            row_usage, "row_key", "left"
        )
        return joined.withColumn("taken", F.zeroifnull("taken")).select(
            "doc_key", "source", "size", "source_size", "target", "taken", "first_slot"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return full rows of ``docs``, each repeated as many times as the mix reads it.

        A partial read at the end of a source's stream counts if it covers at least half the
        document. Duplicate rows split their count evenly, and documents with no words are dropped.
        """
        copy_counts = materialize(
            self.usage()
            .groupBy("doc_key", F.xxhash64("source").alias("source_hash"))
            .agg(
                F.round(F.try_divide(F.sum("taken"), F.sum("size")))
                .cast("int")
                .alias("copies")
            )
            .where(F.col("copies") > 0)
        )
        keyed_docs = with_doc_key(docs).withColumn(
            "source_hash", F.xxhash64("document.source")
        )
        copy_index = F.explode(F.sequence(F.lit(1), "copies"))
        copies = join_lookup_table(
            keyed_docs, copy_counts, ["doc_key", "source_hash"]
        ).select("document", copy_index)
        return copies.select("document.*")


def repeating_weights(
    sources: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin in code point order, nulls last."""
    sort_keys = sources.select(F.isnull("source").alias("is_null"), "source")
    ranked = with_exclusive_prefix_sums(sort_keys, sort_keys.columns, rank=F.lit(1))
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select("source", weights[F.col("rank") % len(cycle)].alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Callable[[DataFrame], DataFrame],
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, text, source).

    ``weights`` is a (source, weight) DataFrame, or a function that builds one from the sources
    DataFrame. The budget is allocated by weight, and any shortfall caused by ``max_epochs`` is
    redistributed to the other sources by weight. Each source meets its target to the nearest word,
    so only its last block can be partial. The plan depends on the seed, not on input partitioning.

    Null is treated as a distinct source, and sources without a positive weight get no allocation.
    Null or empty text has size 0 and is never read. Duplicate rows and rows with null IDs are
    treated as ordinary documents. Empty input returns empty DataFrames.
    """
    word_count = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    row_key = F.monotonically_increasing_id().alias("row_key")
    sizes = materialize(docs.select(row_key, doc_key(), "source", word_count))
    sources = _plan_sources(sizes, weights, settings)
    return MixPlan(
        sizes,
        sources.select("source", "source_size", "weight", "target"),
        _schedule_segments(sizes, sources, settings),
    )


def find_golden_stride(num_slots: int) -> int:
    """Return a stride near ``num_slots * GOLDEN_FRACTION`` that visits every slot exactly once.

    Picks the nearby coprime with the smallest sum of partial quotients, for the most even spread.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * GOLDEN_FRACTION)
    candidates = range(max(ideal - STRIDE_CANDIDATES, 1), ideal + STRIDE_CANDIDATES)
    coprimes = [stride for stride in candidates if math.gcd(stride, num_slots) == 1]
    return min(
        coprimes,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


@keeps_only_result
def _plan_sources(sizes: DataFrame, weights, settings: MixSettings) -> DataFrame:
    """Compute each source's target word count and its global stream and block offsets."""
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weights_df = weights if isinstance(weights, DataFrame) else weights(sources)
    weights_df = weights_df.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    sources = materialize(
        _join_on_source(sources, weights_df).withColumn("weight", weight)
    )

    max_words = F.col("source_size") * settings.max_epochs
    target = F.least(
        max_words,
        F.col("weight") * _solve_words_per_weight(sources, max_words, settings.budget),
    )
    quota = F.round(target).cast("long")
    allocations = sources.select(
        "*",
        target.alias("target"),
        quota.alias("quota"),
        _ceiling_div(quota, F.greatest("source_size", F.lit(1))).alias("epochs"),
        _ceiling_div(quota, F.lit(settings.block_words)).alias("blocks"),
    )
    return with_exclusive_prefix_sums(
        allocations,
        ["source"],
        first_block=F.col("blocks"),
        stream_start=F.col("epochs") * F.col("source_size"),
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Find the words per unit weight at which targets, capped at ``max_words``, sum to the budget.

    Uses water-filling: sources saturate in ``max_words / weight`` order. Assuming all preceding
    sources are saturated gives a lower bound that is exact for the first unsaturated source.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    prefix_sums = with_exclusive_prefix_sums(
        sources.where(F.col("weight") > 0).withColumn(
            "full_at", max_words / F.col("weight")
        ),
        ["full_at", "source"],
        full_words=max_words,
        full_weight=F.col("weight"),
    )
    words_per_weight = F.try_divide(
        budget * total_words - F.col("full_words"), total_weight - F.col("full_weight")
    )
    return prefix_sums.agg(F.max(words_per_weight)).first()[0]


@keeps_only_result
def _schedule_segments(
    sizes: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    active_sources = sources.where(F.col("blocks") > 0)
    segments = _split_at_block_boundaries(sizes, active_sources, settings).join(
        _schedule_blocks(active_sources), "block"
    )
    return segments.select(
        "slot",
        "block_offset",
        F.col("doc_key.doc_id"),
        "first_word",
        "words",
        "source",
        "epoch",
        "row_key",
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Return the (slot, block) assignment for every slot in the mix.

    Points are measured in blocks, and the golden ratio is rounded to an integer stride. The points
    form a permutation of the block indices, so each source gets exactly one slot per block.
    """
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    modulus = max(num_slots, 1)
    point = (
        F.col("id").cast("decimal(19,0)") * find_golden_stride(modulus) % modulus
    ).cast("long")
    bucket_width = F.lit(-(-modulus // POINT_BUCKETS))
    points = sources.sparkSession.range(num_slots).select(
        F.col("id").alias("slot"),
        point.alias("point"),
        _div(point, bucket_width).alias("bucket"),
    )
    last_block = F.col("first_block") + F.col("blocks") - 1
    buckets = F.sequence(
        _div(F.col("first_block"), bucket_width), _div(last_block, bucket_width)
    )
    intervals = sources.select(
        "first_block", "blocks", F.explode(buckets).alias("bucket")
    )
    assignments = join_lookup_table(points, intervals, "bucket").where(
        F.col("point").between(F.col("first_block"), last_block)
    )
    # Ranking by (source, slot) gives each source consecutive block indices starting at first_block.
    sort_cols = ["first_block", "slot"]
    return with_exclusive_prefix_sums(
        assignments.select(*sort_cols), sort_cols, block=F.lit(1)
    ).select("slot", "block")


def _split_at_block_boundaries(
    sizes: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Split shuffled documents into segments at block boundaries, up to each source's quota."""
    epoch = F.explode(F.sequence(F.lit(0), F.col("epochs").cast("int") - 1)).alias(
        "epoch"
    )
    doc_epochs = (
        _join_on_source(sizes.where(F.col("size") > 0), sources, "inner")
        .select(*sizes.columns, "quota", "first_block", "stream_start", epoch)
        .withColumn("draw", F.xxhash64(F.lit(settings.seed), "epoch", "doc_key"))
    )
    sort_cols = ["first_block", "epoch", "draw", "doc_key", "row_key"]
    streams = with_exclusive_prefix_sums(doc_epochs, sort_cols, before=F.col("size"))

    block_size = F.lit(settings.block_words)
    start = F.col("before") - F.col("stream_start")
    end = F.least(start + F.col("size"), "quota")
    block_index = F.explode(
        F.sequence(_div(start, block_size), _div(end - 1, block_size))
    ).alias("number")
    block_start = F.col("number") * block_size
    segment_start = F.greatest(start, block_start)
    return (
        streams.where(start < F.col("quota"))
        .select("*", block_index)
        .withColumns(
            {
                "block": F.col("first_block") + F.col("number"),
                "block_offset": segment_start - block_start,
                "first_word": segment_start - start,
                "words": F.least(end, block_start + block_size) - segment_start,
            }
        )
    )


def _join_on_source(
    df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``source``, wrapping the key in a struct to make the join null-safe."""
    join_key = F.struct("source")
    lookup_df = lookup_df.withColumn("source_key", join_key).drop("source")
    joined = join_lookup_table(
        df.withColumn("source_key", join_key), lookup_df, "source_key", how
    )
    return joined.drop("source_key")


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _ceiling_div(dividend: Column, divisor: Column) -> Column:
    return _div(dividend + divisor - 1, divisor)
