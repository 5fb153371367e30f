"""Document-level text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import (
    TokenizedTexts,
    map_arrow_column,
    splitmix64,
    window_hashes,
)
from ratingflow.llm.corpus import WORD_PATTERN, doc_key, text_or_empty

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Patterns for words that are rare in prose, keyed by count column name.
ANOMALOUS_WORD_PATTERNS = {
    "n_symbol_words": SYMBOL_PATTERN,
    "n_capital_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_letterless_words": r"^\PL+$",
    "n_noisy_words": r"[^\pL\pN]{2}",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stutter_words",
    *ANOMALOUS_WORD_PATTERNS,
)
# Smooth rates with this many ordinary words, or the shortest texts would look the most anomalous.
PRIOR_WORDS = 20
PRIOR_WORD_CHARS = 5


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_key and ``COUNT_COLUMNS`` for each row. Counts are 0 for a null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier one.
    ``n_repeat_words`` counts words in any repeated 5-gram, including its first occurrence.
    ``n_stutter_words`` counts words equal to the preceding word.
    """
    counts_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return map_arrow_column(
        docs.select(doc_key(), text_or_empty()), _compute_rule_counts, counts_schema
    )


def rule_rates() -> Column:
    """Return the counts as an array of length-normalised rates in [0, 1]."""
    smoothed_words = F.col("n_words") + PRIOR_WORDS
    smoothed_chars = F.col("word_chars") + PRIOR_WORDS * PRIOR_WORD_CHARS
    return F.array(
        smoothed_words / smoothed_chars,
        F.col("n_symbols") / smoothed_chars,
        F.col("n_dup_lines") / (F.col("n_lines") + PRIOR_WORDS),
        *(
            F.col(name) / smoothed_words
            for name in ("n_repeat_words", "n_stutter_words", *ANOMALOUS_WORD_PATTERNS)
        ),
    )


def _compute_rule_counts(texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts.of(texts)
    line_counts, distinct_line_counts = _count_lines(texts)
    doc_word_keys = words.owners.astype(np.uint64) << np.uint64(
        32
    ) | words.codes.astype(np.uint64)
    repeats_previous = np.zeros(len(doc_word_keys), bool)
    repeats_previous[1:] = doc_word_keys[1:] == doc_word_keys[:-1]

    def sum_per_doc(vocab_values: pa.Array) -> np.ndarray:
        return words.total(words.spread(vocab_values))

    counts = [
        words.counts,
        sum_per_doc(pc.utf8_length(words.vocabulary)),
        sum_per_doc(pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)),
        line_counts - distinct_line_counts,
        words.total(_repeated_window_mask(doc_word_keys, words.owners)),
        line_counts,
        words.total(repeats_previous),
        *(
            sum_per_doc(pc.match_substring_regex(words.vocabulary, pattern))
            for pattern in ANOMALOUS_WORD_PATTERNS.values()
        ),
    ]
    return [count.astype(np.int64) for count in counts]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    doc_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_line_docs = np.unique(doc_indices << 32 | line_codes) >> 32
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        distinct_line_docs, minlength=len(texts)
    )


def _repeated_window_mask(
    doc_word_keys: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    starts, hashes = window_hashes(
        splitmix64(doc_word_keys), doc_indices, REPEAT_WINDOW
    )
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts[order[np.r_[duplicate_indices, duplicate_indices + 1]]]
    mask = np.zeros(len(doc_indices), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
