"""Passage deduplication using sliding windows of sentences (based on Raffel et al., JMLR 2020).

Each span of consecutive sentences is hashed, and the hashes are matched across the corpus.
The first occurrence of a span is kept; sentences covered by any other occurrence are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.batches import splitmix64, slice_batches
from ratingflow.llm.corpus import doc_key, join_lookup_table, text_or_empty
from ratingflow.workspace import keeps_only_result

# A sentence ends after its closing punctuation and trailing whitespace, or at the end of a line.
SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…。！？\n](?:(?<=[.!?…])["'”’»)\]]*\s+|(?<=[。！？\n])\s*)"""
)
# Approximate number of spans a task buffers and deduplicates locally before the shuffle.
SPAN_BUFFER_SIZE = 2_000_000


@dataclass(frozen=True)
class SpanSettings:
    """Minimum span lengths, used to rule out coincidental matches.

    A span is eligible if it has at least ``sentences`` sentences and ``min_words`` words. Fewer
    sentences qualify if they total ``enough_words`` words, so a few long sentences aren't missed.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 20

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(f"unusable settings: {self}")


def remove_repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Return doc_id, the remaining text, removed_chars and the ``removed`` ranges for each row.

    A sentence is removed if and only if it is in an eligible span that also starts earlier, either
    in a document with a lower id or in the same document. Comparison ignores case and the amount of
    whitespace, and the remaining text is unchanged. ``removed`` holds (start, stop) code point
    offsets into the original text.

    Null and empty texts are preserved. Null ids sort last. Duplicate rows count as one occurrence
    and get the same result. Empty input produces empty output.
    """
    removal_ranges = _find_removal_ranges(docs, settings)
    range_count = removal_ranges.agg(F.zeroifnull(F.sum(F.size("removed")))).first()[0]
    rows = docs.select(doc_key(), text_or_empty(), F.isnull("text").alias("missing"))
    rows = join_lookup_table(
        rows, removal_ranges, "doc_key", "left", range_count
    ).select(
        "doc_key.doc_id",
        "text",
        "missing",
        F.coalesce("removed", F.array()).alias("removed"),
    )

    def apply_removals(batches):
        for batch in slice_batches(batches):
            texts = map(
                _remove_ranges, batch["text"].to_pylist(), batch["removed"].to_pylist()
            )
            yield batch.set_column(1, "text", pa.array(list(texts), batch["text"].type))

    lengths = F.transform("removed", lambda bounds: bounds["stop"] - bounds["start"])
    return rows.mapInArrow(apply_removals, rows.schema).select(
        "doc_id",
        F.when(~F.col("missing"), F.col("text")).alias("text"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "removed_chars"
        ),
        "removed",
    )


@keeps_only_result
def _find_removal_ranges(docs: DataFrame, settings: SpanSettings) -> DataFrame:
    """Return (doc_key, removed) for affected documents, merging overlapping or adjacent ranges."""
    texts = docs.select(doc_key(), text_or_empty())
    key_type = texts.schema["doc_key"].dataType.simpleString()
    spans = texts.mapInArrow(
        lambda batches: _preaggregate_span_batches(batches, settings),
        f"doc_key {key_type}, hash long, start int, stop int, is_later boolean",
    )
    # Pre-aggregation leaves about one row per hash per task, however frequent the hash is.
    position = F.struct(F.isnull("doc_key.doc_id").alias("no_id"), "doc_key", "start")
    is_duplicate = F.col("is_later") | (
        position != F.min(position).over(Window.partitionBy("hash"))
    )
    duplicates = spans.withColumn("is_later", is_duplicate).where("is_later")

    doc_window = Window.partitionBy("doc_key").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.select("doc_key", "start", "stop")
        .withColumn("opens", F.col("start") > F.coalesce(previous_max_stop, F.lit(-1)))
        .withColumn("stretch", F.count_if("opens").over(doc_window))
        .groupBy("doc_key", "stretch")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "bounds"
            )
        )
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list("bounds")).alias("removed"))
    )


def _preaggregate_span_batches(
    batches: Iterable[pa.RecordBatch], settings: SpanSettings
) -> Iterator[pa.RecordBatch]:
    keys, spans = [], []
    for batch in slice_batches(batches):
        doc_indices, *rest = _extract_spans(batch["text"], settings)
        spans.append((doc_indices + sum(map(len, keys)), *rest))
        # Copy the keys, since a slice would keep the batch's texts in memory.
        keys.append(batch["doc_key"].take(np.arange(len(batch))))
        if sum(len(batch_spans[0]) for batch_spans in spans) >= SPAN_BUFFER_SIZE:
            yield from _deduplicate_spans(
                pa.concat_arrays(keys), *map(np.concatenate, zip(*spans))
            )
            keys, spans = [], []
    if keys:
        yield from _deduplicate_spans(
            pa.concat_arrays(keys), *map(np.concatenate, zip(*spans))
        )


def _deduplicate_spans(
    keys: pa.StructArray,
    doc_indices: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the first span for each hash, then the merged ranges covered by the duplicates.

    Duplicate ranges are flagged ``is_later``; their hashes only distribute them across partitions.
    """
    if not len(doc_indices):
        return
    key_columns = pa.RecordBatch.from_struct_array(keys)
    key_order = pc.sort_indices(
        key_columns, [(name, "ascending") for name in key_columns.schema.names]
    )
    sorted_keys = keys.take(key_order)
    ranks = np.empty(len(keys), np.int64)
    rank_by_key = {}
    for rank, (row, key) in enumerate(
        zip(key_order.to_pylist(), sorted_keys.to_pylist())
    ):
        ranks[row] = rank_by_key.setdefault(tuple(key.values()), rank)
    starts, stops = (ranks[doc_indices] << 32 | offsets for offsets in (starts, stops))

    order = np.argsort(hashes)
    group_starts = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
    first_starts, first_stops = (
        np.minimum.reduceat(positions[order], group_starts)
        for positions in (starts, stops)
    )
    duplicates = order[
        starts[order]
        != np.repeat(first_starts, np.diff(group_starts, append=len(order)))
    ]
    duplicate_starts = np.sort(starts[duplicates])
    duplicate_stops = np.sort(stops[duplicates])
    gaps = np.r_[duplicate_starts, stops.max() + 1] > np.r_[-1, duplicate_stops]
    duplicate_starts = duplicate_starts[gaps[:-1]]
    duplicate_stops = duplicate_stops[gaps[1:]]
    partition_hashes = splitmix64(duplicate_starts.view(np.uint64) ^ hashes[0])

    for key, start, stop, is_duplicate in (
        (hashes[order[group_starts]], first_starts, first_stops, False),
        (partition_hashes, duplicate_starts, duplicate_stops, True),
    ):
        yield pa.record_batch(
            {
                "doc_key": sorted_keys.take(start >> 32),
                "hash": key.view(np.int64),
                "start": start.astype(np.int32),
                "stop": stop.astype(np.int32),
                "is_later": np.full(len(key), is_duplicate),
            }
        )


def _extract_spans(texts: pa.Array, settings: SpanSettings) -> tuple[np.ndarray, ...]:
    """Find the shortest eligible span starting at each sentence and the shortest ending at it.

    Returns arrays of document index, hash, start and stop. Any longer eligible span is fully
    covered by the returned spans it contains.
    """
    hashes, (doc_indices, starts, stops, word_counts) = _extract_sentences(texts)
    sentence_count = len(hashes)
    boundaries = np.arange(sentence_count + 1)
    word_offsets = np.r_[0, np.cumsum(word_counts)]

    def search_forward(word_count: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets + word_count)

    def search_backward(word_count: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets - word_count, "right") - 1

    forward_bounds = np.maximum(
        boundaries + settings.sentences, search_forward(settings.min_words)
    )
    backward_bounds = np.minimum(
        boundaries - settings.sentences, search_backward(settings.min_words)
    )
    first = np.r_[
        boundaries, np.maximum(backward_bounds, search_backward(settings.enough_words))
    ]
    last = (
        np.r_[
            np.minimum(forward_bounds, search_forward(settings.enough_words)),
            boundaries,
        ]
        - 1
    )
    packed_spans = np.sort((first << 32 | last)[(first >= 0) & (last < sentence_count)])
    first, last = np.divmod(
        packed_spans[np.diff(packed_spans, prepend=-1) > 0], 1 << 32
    )
    first, last = (
        endpoints[doc_indices[first] == doc_indices[last]]
        for endpoints in (first, last)
    )

    span_hashes = np.zeros(len(first), np.uint64)
    for offset in range((last - first).max(initial=0) + 1):
        active = np.flatnonzero(first + offset <= last)
        span_hashes[active] = splitmix64(
            span_hashes[active] ^ hashes[first[active] + offset]
        )
    return doc_indices[first], span_hashes, starts[first], stops[last]


def _extract_sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return non-blank sentences' hashes, and rows of document index, start, stop and word count."""
    hashes, metadata = [], []
    for doc_index, text in enumerate(texts.to_pylist()):
        ends = [match.end() for match in SENTENCE_END_PATTERN.finditer(text)]
        for start, stop in pairwise([0, *ends, len(text)]):
            if words := text[start:stop].lower().split():
                hashes.append(xxhash.xxh3_64_intdigest(" ".join(words)))
                metadata += doc_index, start, stop, len(words)
    return np.array(hashes, np.uint64), np.array(metadata, np.int64).reshape(-1, 4).T


def _remove_ranges(text: str, removed: list[dict[str, int]]) -> str:
    boundaries = [
        0,
        *(bounds[field] for bounds in removed for field in ("start", "stop")),
        len(text),
    ]
    return "".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
