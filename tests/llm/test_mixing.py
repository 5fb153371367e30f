"""Tests of source mixing: word targets, block packing and even interleaving of sources."""

import math
from collections import Counter, defaultdict

import pytest

from ratingflow.llm.mixing import (
    MixSettings,
    find_golden_stride,
    mix_sources,
    repeating_weights,
)
from tests.llm.support import (
    documents,
    edge_case_rows,
    prose,
    document_row,
    table,
    tokenize,
)
from tests.support import assert_same_rows

SOURCES = {"Zebra": 2, "apple": 300, "books": 120, "éclair": 40, "😀": 200}
ROWS = [
    *(
        document_row(
            1000 * source_index + i,
            prose(f"{source}{i}", 1 + 7 * i % 400),
            source=source,
        )
        for source_index, (source, count) in enumerate(SOURCES.items())
        for i in range(count)
    ),
    *edge_case_rows(),
]
SETTINGS = MixSettings(block_words=256)


def expected_targets():
    """Allocate words by weight, repeatedly capping sources and redistributing the excess."""
    sizes = Counter()
    for _, text, _, source, _ in ROWS:
        sizes[source] += len(tokenize(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, ROWS), repeating_weights, SETTINGS)


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(
        mix.pieces.collect(), key=lambda piece: (piece.slot, piece.block_offset)
    )


def test_sources_meet_targets_within_three_epochs(mix):
    usage = mix.usage().collect()
    targets = expected_targets()
    sampled_words = Counter()
    sizes = [(doc_id, len(tokenize(text))) for doc_id, text, *_ in ROWS]
    assert_same_rows([(row.doc_key.doc_id, row.size) for row in usage], sizes)
    for row in usage:
        epochs = row.target / row.source_size
        assert row.target == pytest.approx(targets[row.source]) and epochs <= 3
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_slots_are_contiguous_single_source_blocks_in_epoch_order(pieces):
    slot_sizes = Counter()
    slot_sources = {}
    source_epochs = defaultdict(list)
    for piece in pieces:
        assert piece.block_offset == slot_sizes[piece.slot]
        assert slot_sources.setdefault(piece.slot, piece.source) == piece.source
        slot_sizes[piece.slot] += piece.words
        source_epochs[piece.source].append(piece.epoch)
    last_slots = {source: slot for slot, source in slot_sources.items()}.values()
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert all(
        num_words == 256 or slot in last_slots for slot, num_words in slot_sizes.items()
    )
    assert all(epochs == sorted(epochs) for epochs in source_epochs.values())


def test_documents_are_read_contiguously_from_start(pieces):
    word_offsets = Counter()
    for piece in pieces:
        assert piece.first_word == word_offsets[piece.row_key, piece.epoch]
        word_offsets[piece.row_key, piece.epoch] += piece.words


def test_every_schedule_prefix_approximates_final_proportions(pieces):
    schedule = list({piece.slot: piece.source for piece in pieces}.values())
    totals = Counter(schedule)
    running_counts = Counter()
    for num_slots, source in enumerate(schedule, start=1):
        running_counts[source] += 1
        assert (
            abs(running_counts[source] - totals[source] * num_slots / len(schedule)) < 4
        )


def test_plan_is_unchanged_by_row_order_and_large_table_path(spark, mix, as_if_large):
    reordered_mix = mix_sources(
        documents(spark, ROWS[::-1], 1), repeating_weights, SETTINGS
    )
    assert_same_rows(reordered_mix.pieces.drop("row_key"), mix.pieces.drop("row_key"))


def test_mixed_documents_follow_explicit_weights(spark):
    rows = [document_row(i, prose(i, 10), source="abc"[i % 3]) for i in range(30)]
    docs = documents(spark, rows)
    weights_df = table(
        spark, [("a", 5), ("b", 1), ("absent", 9)], "source string, weight int"
    )
    mixed_df = mix_sources(docs, weights_df).documents(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 25, "b": 5}


def test_golden_stride_is_coprime_with_slot_count():
    assert all(
        math.gcd(find_golden_stride(n), n) == 1 for n in (*range(1, 300), 10**12)
    )
    assert find_golden_stride(10**12) / 10**12 == pytest.approx(0.6180339887)


@pytest.mark.parametrize(
    "rows", [[], [document_row(1, None), document_row(2, " ", source=None)]]
)
def test_empty_or_blank_corpus_has_zero_usage(spark, rows):
    usage_df = mix_sources(documents(spark, rows), repeating_weights).usage()
    assert_same_rows(
        usage_df.select("size", "target", "taken"), [(0, 0.0, 0)] * len(rows)
    )
