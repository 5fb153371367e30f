"""Tests for sentence span deduplication against a brute-force search over all span lengths."""

import random
import re

import pytest

from ratingflow.llm.sentence_spans import SpanSettings, remove_repeated_spans
from tests.llm.support import documents, edge_case_rows, prose, document_row
from tests.support import assert_same_rows


def make_corpus():
    """Build documents from overlapping spans of a small sentence pool."""
    rng = random.Random(3)
    lengths = (rng.choice([1, 2, 4, 6, 9, 22]) for _ in range(60))
    pool = [
        prose(key, word_count).replace(".", ",") + "x"
        for key, word_count in enumerate(lengths)
    ]
    rows = []
    for doc_id in range(60):
        sentences = []
        for start in rng.choices(range(60), k=3):
            sentences += [
                *pool[start : start + rng.randint(1, 6)],
                f"Own {rng.random()}",
            ]
        text = "".join(
            sentence + rng.choice([". ", ".\n", ".  "]) for sentence in sentences
        )
        rows.append(document_row(doc_id, text.upper() if doc_id % 5 == 0 else text))
    return [
        *rows,
        document_row(60, "Again and again. " * 12),
        rows[7],
        document_row(None, rows[1][1]),
    ]


def brute_force_deduplicate_spans(rows, settings):
    seen, results = set(), {}
    for doc_id, text, *_ in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        sentences, removed = re.findall(r".+?\.\s+", text), set()
        words = [tuple(sentence.lower().split()) for sentence in sentences]
        for start in range(len(words)):
            for stop in range(start + 1, len(words) + 1):
                span = tuple(words[start:stop])
                has_min_sentences = len(span) >= settings.sentences
                min_words = (
                    settings.min_words if has_min_sentences else settings.enough_words
                )
                if span in seen and sum(map(len, span)) >= min_words:
                    removed.update(range(start, stop))
                seen.add(span)
        results[doc_id] = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
    return [
        (doc_id, results[doc_id], len(text) - len(results[doc_id]))
        for doc_id, text, *_ in rows
    ]


@pytest.mark.parametrize(
    "settings, large", [(SpanSettings(), False), (SpanSettings(3, 1, 999), True)]
)
def test_span_deduplication_matches_brute_force(spark, request, settings, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = make_corpus()
    result_df = remove_repeated_spans(documents(spark, rows[::-1]), settings)
    assert_same_rows(
        result_df.drop("removed"), brute_force_deduplicate_spans(rows, settings)
    )


def test_keeps_only_first_occurrence_and_preserves_edge_case_rows(spark):
    passage = prose("passage", 56)
    rows = [
        document_row(key, f"Né {key} 😀!\n{passage} End {key}.") for key in range(300)
    ]
    result = remove_repeated_spans(
        documents(spark, [*rows, *edge_case_rows()])
    ).collect()
    deduplicated = [(key, f"Né {key} 😀!\nEnd {key}.") for key in range(1, 300)]
    unchanged = [row[:2] for row in (rows[0], *edge_case_rows())]
    assert_same_rows([row[:2] for row in result], [*deduplicated, *unchanged])
    assert [row.removed for row in result if row.doc_id == 1] == [
        [(8, 9 + len(passage))]
    ]


def test_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
