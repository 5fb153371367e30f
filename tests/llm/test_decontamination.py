"""Tests of benchmark contamination detection against a brute-force, all-pairs reference."""

import random
import re

import pytest

from ratingflow.llm.decontamination import (
    ContainmentSettings,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import (
    ITEMS_SCHEMA,
    documents,
    edge_case_rows,
    prose,
    document_row,
    table,
)
from tests.support import assert_same_rows

BOILERPLATE = "Which of the following answers is the right one to this question?"
BENCHMARK = [
    *(
        (i, prose(f"item{i}", num_words))
        for i, num_words in enumerate((5, 7, 9, 14, 25, 60, 300))
    ),
    *((100 + i, f"{BOILERPLATE} {prose(f'quiz{i}', 1 + i)}") for i in range(20)),
    *[(200, prose("repeated item", 20))] * 2,
    (None, prose("item without id", 20)),
    (201, None),
    (202, "too few words"),
    (203, " ".join(prose("long", 230_000).split()[-30:])),
]


def apply_random_edits(text, rng):
    words = text.split()
    for _ in range(rng.choice([0, 0, 1, 2, len(words) // 25])):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
    return " ".join(words)


def make_corpus():
    rng, rows = random.Random(1), []
    texts = [text for _, text in BENCHMARK if text]
    for doc_id in range(300):
        passage = rng.choice([str, str.upper])(
            apply_random_edits(rng.choice(texts), rng)
        )
        padding = (
            prose(f"{side}{doc_id}", rng.choice([0, 3, 50, 400])) for side in "ab"
        )
        rows.append(document_row(doc_id, f" “{passage}” ".join(padding)))
    return [
        *rows,
        rows[0],
        document_row(None, BENCHMARK[4][1]),
        document_row(300, BOILERPLATE),
        *edge_case_rows(),
    ]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def brute_force_overlaps(rows, threshold):
    items = [(item_id, shingles(text)) for item_id, text in set(BENCHMARK)]
    return [
        (doc_id, item_id, overlap, len(item_ngrams), overlap / len(item_ngrams))
        for doc_id, doc_ngrams in ((key, shingles(text)) for key, text, *_ in set(rows))
        for item_id, item_ngrams in items
        if item_ngrams
        and (overlap := len(item_ngrams & doc_ngrams)) / len(item_ngrams) >= threshold
    ]


@pytest.mark.parametrize("threshold, large", [(0.8, False), (0.5, True)])
def test_find_leaks_matches_brute_force(spark, request, threshold, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = make_corpus()
    settings = ContainmentSettings(threshold=threshold)
    leaks_df = find_leaks(
        documents(spark, rows), table(spark, BENCHMARK, ITEMS_SCHEMA), settings
    )
    expected = brute_force_overlaps(rows, threshold)
    assert len(expected) > 150 and (9006, 203, 26, 26, 1.0) in expected
    assert_same_rows(leaks_df.drop("doc_key"), expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [
        document_row(1, prose("clean")),
        document_row(None, None),
        document_row(None, None),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            document_row(1, BENCHMARK[4][1]),
            document_row(None, BENCHMARK[3][1]),
        ],
    )
    decontaminated_df = drop_contaminated(docs, table(spark, BENCHMARK, ITEMS_SCHEMA))
    assert decontaminated_df.columns == docs.columns
    assert_same_rows([row[:5] for row in decontaminated_df.collect()], clean_rows)


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK), ([document_row(1, prose(1))], [])]
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, rows, items):
    assert find_leaks(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).isEmpty()
