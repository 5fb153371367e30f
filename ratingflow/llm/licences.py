"""Detect licence notices in documents at the paragraph level.

A trained classifier labels each paragraph with a licence family or as unknown. A prediction is
confirmed only if the paragraph also contains most of one of that family's templates.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import to_list_array, map_arrow_column
from ratingflow.llm.corpus import text_or_empty
from ratingflow.llm.licence_model import (
    UNKNOWN,
    NgramVocabulary,
    LicenceModel,
    fit_licence_model,
)
from ratingflow.llm.licence_notices import HARD_NEGATIVES, NOTICES, NOTICE_PREFIXES
from ratingflow.llm.ordering import sample_by_hash

# A paragraph ends at a blank line or where a line ends a sentence, so wrapped lines stay together.
PARAGRAPH_BREAK_PATTERN = r"""[.!?]["')]*[ \t\r]*\n\s*|\n\s*\n"""
# Corpus paragraphs with these terms may be real notices, so they can't be used as negative examples.
_LEGAL_TERMS_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permi[st]|prohibit|public domain|commons|\bcc"
)
_FINDING_SCHEMA = (
    "paragraph long, family string, probability double, template_match double"
)
_MAX_PROSE_CHARS = 1000


@dataclass(frozen=True)
class LicenceTrainingSettings:
    """Training settings. Up to ``prose_paragraphs`` corpus paragraphs are collected as negatives."""

    prose_paragraphs: int = 2000
    variants_per_notice: int = 60
    false_alarm_rate: float = 0.002
    seed: int = 42


def train_licence_classifier(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    settings: LicenceTrainingSettings = LicenceTrainingSettings(),
) -> LicenceModel:
    """Train a classifier on ``notices``, using ordinary prose from ``docs`` as negative examples.

    Notices are augmented with alternative prefixes, word deletion and surrounding prose to resemble
    real corpus text. Hard negatives are augmented the same way and labelled unknown.
    """
    templates = [(text, family) for family, texts in notices.items() for text in texts]
    base_examples = [*templates, *((text, UNKNOWN) for text in HARD_NEGATIVES)]
    prose = _sample_prose(docs, settings)
    rng = random.Random(settings.seed)
    examples = [(text, UNKNOWN) for text in prose] + [
        (_augment_notice(text, prose, rng), family)
        for text, family in [*base_examples, ("", UNKNOWN)]
        for _ in range(settings.variants_per_notice)
    ]
    rng.shuffle(examples)
    vocabulary = NgramVocabulary.of(
        [*(text for text, _ in base_examples), *NOTICE_PREFIXES]
    )
    return fit_licence_model(examples, templates, vocabulary, settings.false_alarm_rate)


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.6
) -> DataFrame:
    """Return doc_id, licence, families, n_paragraphs and findings for each input row.

    ``findings`` lists each paragraph assigned a family, with its zero-based index, probability,
    template_match and a confirmed flag (template_match >= ``min_match``). ``families`` lists the
    confirmed families. ``licence`` is the best confirmed match, with ties broken by earliest
    paragraph, or "unknown" if there is none. Null or empty text has no findings, duplicate rows are
    scanned separately, and empty input returns no rows.
    """

    def detect_notices(texts):
        paragraphs = pc.split_pattern_regex(texts, PARAGRAPH_BREAK_PATTERN)
        offsets = paragraphs.offsets.to_numpy().astype(np.int64)
        paragraph_indices, families, *scores = model.identify(paragraphs.flatten())
        doc_indices = np.searchsorted(offsets, paragraph_indices, "right") - 1
        findings = pa.StructArray.from_arrays(
            [
                paragraph_indices - offsets[doc_indices],
                pa.array(model.families).take(families),
                *scores,
            ],
            names=["paragraph", "family", "probability", "template_match"],
        )
        return [
            np.diff(offsets),
            to_list_array(findings, np.bincount(doc_indices, minlength=len(texts))),
        ]

    result_schema = f"n_paragraphs long, findings array<struct<{_FINDING_SCHEMA}>>"
    scanned = map_arrow_column(
        docs.select("doc_id", text_or_empty()), detect_notices, result_schema
    )
    findings = F.transform(
        "findings",
        lambda finding: finding.withField(
            "confirmed", finding["template_match"] >= min_match
        ),
    )
    confirmed = F.filter(findings, lambda finding: finding["confirmed"])
    sort_keys = F.transform(
        confirmed,
        lambda finding: F.struct(
            -F.round(finding["template_match"], 6),
            finding["paragraph"],
            finding["family"].alias("family"),
        ),
    )
    return scanned.select(
        "doc_id",
        F.coalesce(F.array_min(sort_keys)["family"], F.lit(UNKNOWN)).alias("licence"),
        F.array_sort(F.array_distinct(confirmed["family"])).alias("families"),
        "n_paragraphs",
        findings.alias("findings"),
    )


def _sample_prose(docs: DataFrame, settings: LicenceTrainingSettings) -> list[str]:
    """Sample documents and one paragraph from each by hash, dropping paragraphs with legal terms."""
    sample_hash = F.xxhash64(F.lit(settings.seed), "doc_id", "text")
    hashed_docs = docs.select(sample_hash.alias("draw"), text_or_empty())
    paragraphs = F.split("text", PARAGRAPH_BREAK_PATTERN)
    paragraph = paragraphs[F.pmod("draw", F.size(paragraphs))].substr(
        1, _MAX_PROSE_CHARS
    )
    sample = sample_by_hash(
        hashed_docs, F.col("draw"), settings.prose_paragraphs, docs.count()
    )
    sample = sample.select(paragraph.alias("prose")).where(
        ~F.col("prose").rlike(_LEGAL_TERMS_PATTERN)
    )
    return sorted(row.prose for row in sample.collect())


def _augment_notice(text: str, prose: Sequence[str], rng: random.Random) -> str:
    words = text.replace(NOTICE_PREFIXES[0], rng.choice(NOTICE_PREFIXES)).split()
    if len(words) > 8 and rng.random() < 0.2:
        del words[rng.randrange(len(words))]
    if prose and rng.random() < 0.5:
        words.insert(rng.choice([0, len(words)]), rng.choice(prose))
    return " ".join(words)
