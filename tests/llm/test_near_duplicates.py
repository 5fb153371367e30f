"""Tests for DartMinHash signatures and near-duplicate clustering against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ratingflow.llm.darts import WeightedSets, compute_dart_signatures
from ratingflow.llm.link_classes import find_link_components
from ratingflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.support import (
    documents,
    edge_case_rows,
    prose,
    document_row,
    table,
    tokenize,
)
from tests.support import assert_same_rows


def shingle_counts(text):
    words = tokenize((text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity(left, right):
    small, large = sorted((left, right), key=len)
    intersection = (small & large).total()
    return (
        intersection / (left.total() + right.total() - intersection)
        if intersection
        else 0
    )


def compute_signatures(texts, length):
    return compute_dart_signatures(
        WeightedSets.of_shingles(pa.array(texts), 5), length, seed=3
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["the", "of", f"new{rng.random()}"])
    return " ".join(words)


def make_corpus():
    """Build a corpus with near-threshold variants, a long edit chain, shared passages and copies."""
    rng = random.Random(2)
    texts = [
        apply_random_edits(prose("crowd", 150), rng.randint(1, 5), rng)
        for _ in range(150)
    ]
    texts.append(prose("chain", 120))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [f"{prose('passage', 70)} {prose(key, 2 * key)}" for key in range(40)]
    texts += [
        f"{prose('refrain', 10)} " * repeats + prose("verse", 40)
        for repeats in (2, 3, 9, 10)
    ]
    texts += [prose("copied")] * 100 + [prose("copied").upper().replace(" ", "\n ")]
    rng.shuffle(texts)
    return [
        *(document_row(doc_id, text) for doc_id, text in enumerate(texts)),
        *edge_case_rows(),
    ]


def brute_force_duplicate_clusters(rows):
    counts = {text: shingle_counts(text) for _, text, *_ in rows}
    clusters = {text: {text} for text in counts}
    for left, right in combinations(counts, 2):
        if (
            clusters[left] is not clusters[right]
            and similarity(counts[left], counts[right]) >= 0.8
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    for doc_id, text, *_ in rows:
        member_ids = [row[0] for row in rows if row[1] in clusters[text]]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, min_id, len(member_ids), doc_id != min_id


@pytest.mark.parametrize(
    "one, other",
    [
        (prose(1, 20), prose(1, 30)),
        (prose(2, 30_000), prose(2, 36_000)),
        ("a b c d e " * 2 + prose(3, 20), "a b c d e " * 12 + prose(3, 20)),
        (prose(4), prose(5)),
    ],
    ids=["short", "long", "weights differ", "unrelated"],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    left_signature, right_signature = compute_signatures([one, other], 4096)
    expected = similarity(shingle_counts(one), shingle_counts(other))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.025
    )


def test_signatures_are_independent_of_batching():
    texts = ["", *(prose(key, 3 * key) for key in range(1, 70))]
    unbatched = np.vstack([compute_signatures([text], 64) for text in texts])
    assert np.array_equal(compute_signatures(texts, 64), unbatched)


@pytest.mark.parametrize("large", [False, True])
def test_clusters_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = make_corpus()
    clusters_df = near_duplicate_classes(documents(spark, rows))
    assert_same_rows(clusters_df.drop("doc_key"), brute_force_duplicate_clusters(rows))


@pytest.mark.parametrize("links_per_task", [3, 1000])
def test_connected_components_merge_across_tasks(spark, links_per_task):
    edges = [(node, node + 2) for node in range(10)]
    random.Random(0).shuffle(edges)
    components_df = find_link_components(
        table(spark, edges, "node long, other long"), links_per_task
    )
    assert_same_rows(components_df, [(node, node % 2) for node in range(12)])


def test_deduplication_keeps_one_row_per_cluster(spark):
    expected = [
        document_row(1, prose(1, 100)),
        document_row(3, None),
        document_row(None, prose(2)),
    ]
    duplicates = [
        expected[0],
        document_row(2, prose(1, 101)),
        document_row(4, ""),
        expected[2],
        document_row(None, prose(1, 100)),
    ]
    docs_df = documents(spark, [*duplicates, *expected])
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows([row[:5] for row in result_df.collect()], expected)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
