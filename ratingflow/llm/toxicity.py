"""Score toxicity from the total weight of matched lexicon terms per word of text.

Texts and terms share the same normalisation, so obfuscations such as "1d10t" or "idiot" with a
Cyrillic o still match. One Aho-Corasick automaton finds all terms and allowlisted phrases in a
single pass. Terms match whole words and stems match prefixes: "idiot*" matches any word starting
with "idiot". The lexicon is seeded with a list of insults and extended with words and stems learned
from labelled documents.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm import toxic_terms
from ratingflow.llm.batches import TokenizedTexts, map_arrow_column, slice_batches
from ratingflow.llm.corpus import binary_labels, join_lookup_table, text_or_empty
from ratingflow.workspace import materialize, scratch_scope

DENSITY_STEPS = 1000
STEM_WILDCARD = "*"
_HOMOGLYPH_TO_LETTER = {
    glyph: letter
    for letter, glyphs in toxic_terms.HOMOGLYPHS.items()
    for glyph in glyphs
}
_DEOBFUSCATION_TABLE = str.maketrans(
    _HOMOGLYPH_TO_LETTER
    | toxic_terms.SYMBOL_TO_LETTER
    | dict.fromkeys(toxic_terms.INVISIBLE_CHARS)
)
# Non-ASCII obfuscations and symbols inside words are rare enough to replace one match at a time.
_NON_ASCII_OBFUSCATION_CHARS = (
    "".join(glyph for glyph in _HOMOGLYPH_TO_LETTER if not glyph.isascii())
    + toxic_terms.INVISIBLE_CHARS
)
_OBFUSCATION_PATTERN = re.compile(
    rf"[@$!{_NON_ASCII_OBFUSCATION_CHARS}](?:(?<![@$!])|(?<=[^\W_].)[@$]*(?=[a-z0-9])|(?<=\$)(?=[^\W\d_]))"
)
# A byte translation table handles the rest: ASCII homoglyphs to letters, punctuation to spaces.
_ASCII_NORMALISATION_TABLE = bytes(
    ord(_HOMOGLYPH_TO_LETTER.get(char, char) if char.isalnum() else " ")
    for char in map(chr, range(128))
) + bytes(range(128, 256))


def _insult_weights() -> dict[str, float]:
    return {
        term: weight for weight, terms in toxic_terms.INSULTS.items() for term in terms
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon with a logistic regression on the square root of term density.

    Density is the total matched weight divided by (word count + ``padding_words``). Terms inside
    a phrase listed in ``exceptions`` are ignored. The defaults work without labelled data.
    """

    weights: Mapping[str, float] = field(default_factory=_insult_weights)
    exceptions: Sequence[str] = toxic_terms.ALLOWED_PHRASES
    padding_words: int = 30
    intercept: float = -4.0
    slope: float = 80.0


@dataclass(frozen=True)
class LexiconSettings:
    """Thresholds for adding a word or stem to the lexicon.

    A term must occur in at least ``min_documents`` toxic texts, at ``min_lift`` or more times its
    rate in clean texts, with a log-likelihood ratio of at least ``min_evidence``. Only the top
    ``max_terms`` by that ratio are kept, which bounds the data collected and sent to tasks.

    A stem is a prefix with a length in ``stem_lengths``. It aggregates the counts of all words with
    that prefix, and at least ``min_forms`` of those words must occur in toxic texts. Stems match
    inflections that don't appear in the labelled data.
    """

    min_documents: int = 2
    min_lift: float = 20.0
    min_evidence: float = 6.0
    max_terms: int = 20_000
    stem_lengths: Sequence[int] = (4, 5, 6, 7)
    min_forms: int = 5


def normalise_texts(texts: Sequence[str]) -> pa.Array:
    """Convert texts to deobfuscated, lowercase, single-spaced words, preserving accents."""

    def deobfuscate(text: str) -> str:
        nfkc_text = unicodedata.normalize("NFKC", text)
        return _OBFUSCATION_PATTERN.sub(
            lambda match: match[0].translate(_DEOBFUSCATION_TABLE), nfkc_text
        ).lower()

    deobfuscated = pa.array(map(deobfuscate, texts), pa.string(), size=len(texts))
    cleaned = pc.replace_substring_regex(deobfuscated, r"[^\x00-\x7F\pL\pN\pM]+", " ")
    tokens = (
        text.translate(_ASCII_NORMALISATION_TABLE).split()
        for text in cleaned.cast("binary").to_pylist()
    )
    return pa.array(map(b" ".join, tokens), pa.string(), size=len(texts))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return doc_id, score (0 to 1), density, n_matches and matched ``terms`` for each input row.

    The score depends only on the text. Null or empty text has no matches and gets the lowest
    score. Duplicate rows are each scored. Empty input returns an empty DataFrame.
    """
    matches_df = _with_matches(docs.select("doc_id", text_or_empty()), model)
    score = 1 / (1 + F.exp(-model.intercept - model.slope * F.sqrt("density")))
    return matches_df.select(
        "doc_id", score.alias("score"), "density", "n_matches", "terms"
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    initial_model: ToxicityModel = ToxicityModel(),
    settings: LexiconSettings = LexiconSettings(),
) -> ToxicityModel:
    """Extend the lexicon of ``initial_model`` and fit its coefficients on all labelled ``docs``.

    ``labels`` has columns doc_id and toxic. Texts are deduplicated, and null or conflicting labels
    are ignored. With no labels, the result gives the same scores as ``initial_model``.
    """
    with scratch_scope():
        labels = materialize(binary_labels(labels, "toxic"))
        labelled_df = join_lookup_table(
            docs.select("doc_id", text_or_empty()), labels, "doc_id"
        )
        labelled_df = materialize(labelled_df.select("text", "label").distinct())
        weights = _normalise_terms(initial_model.weights) | _learn_term_weights(
            labelled_df, settings
        )
        model = replace(initial_model, weights=weights)
        sqrt_density_bin = (
            F.round(F.sqrt(F.least("density", F.lit(1.0))) * DENSITY_STEPS)
            / DENSITY_STEPS
        )
        histogram = (
            _with_matches(labelled_df, model)
            .groupBy(sqrt_density_bin, "label")
            .count()
            .collect()
        )
    return _fit_logistic_curve(
        model, *np.array(sorted(histogram), float).reshape(-1, 3).T
    )


def _with_matches(texts_df: DataFrame, model: ToxicityModel) -> DataFrame:
    matcher_cache: list[Callable] = []

    def match_batch(texts):
        if not matcher_cache:
            matcher_cache.append(_build_matcher(model))
        return list(
            zip(*map(matcher_cache[0], normalise_texts(texts.to_pylist()).to_pylist()))
        )

    return map_arrow_column(
        texts_df, match_batch, "density double, n_matches long, terms array<string>"
    )


def _normalise_terms(weights: Mapping[str, float]) -> dict[str, float]:
    """Normalise terms like texts, keeping stem wildcards and dropping terms that become empty."""
    normalised_terms = normalise_texts(list(weights)).to_pylist()
    return {
        normalised + (STEM_WILDCARD if term.endswith(STEM_WILDCARD) else ""): weight
        for normalised, (term, weight) in zip(normalised_terms, weights.items())
        if normalised
    }


def _build_matcher(
    model: ToxicityModel,
) -> Callable[[str], tuple[float, int, list[str]]]:
    """Build a function that maps normalised text to (density, match count, matched terms)."""
    term_weights = _normalise_terms(
        dict(model.weights) | dict.fromkeys(model.exceptions, 0.0)
    )
    automaton = ahocorasick.Automaton()
    for term, weight in term_weights.items():
        pattern = f" {term} ".removesuffix(f"{STEM_WILDCARD} ")
        automaton.add_word(pattern, (len(pattern), weight))
    automaton.make_automaton()

    def match(text: str) -> tuple[float, int, list[str]]:
        padded = f" {text} "
        matches = automaton.iter(padded) if len(automaton) else ()
        spans = sorted(
            (last_index + 1 - length, -last_index, weight)
            for last_index, (length, weight) in matches
        )
        # Skip matches contained in a longer match. This is also how the allowlist is applied.
        match_counts, max_end = Counter(), -1
        for start, neg_last_index, weight in spans:
            if (end := padded.index(" ", -neg_last_index)) > max_end:
                max_end = end
                match_counts[padded[start + 1 : end], weight] += weight > 0
        total_weight = sum(
            weight * count for (_, weight), count in match_counts.items()
        )
        padded_word_count = text.count(" ") + 1 + model.padding_words
        return (
            total_weight / padded_word_count,
            match_counts.total(),
            sorted(term for term, _ in +match_counts),
        )

    return match


def _learn_term_weights(
    labelled_df: DataFrame, settings: LexiconSettings
) -> dict[str, float]:
    """Learn terms that predict toxicity, weighted by a conservative estimate of their precision."""

    def count_document_frequencies(batches):
        for batch in slice_batches(batches):
            tokens = TokenizedTexts.of(normalise_texts(batch["text"].to_pylist()))
            doc_term_keys = np.sort(tokens.owners << 32 | tokens.codes)
            doc_indices, term_ids = np.divmod(
                doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0], 1 << 32
            )
            toxic_term_ids = term_ids[batch["label"].to_numpy()[doc_indices] == 1]
            counts = [
                np.bincount(ids, minlength=len(tokens.vocabulary))
                for ids in (toxic_term_ids, term_ids)
            ]
            terms = tokens.vocabulary.cast(batch["text"].type)
            yield pa.record_batch([terms, *counts], names=["term", "toxic", "texts"])

    counts_df = materialize(
        labelled_df.mapInArrow(
            count_document_frequencies, "term string, toxic long, texts long"
        )
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum(F.col("texts") - F.col("toxic")).alias("clean"),
        )
    )
    total_toxic, total_clean = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return {}
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    doc_count = toxic_count + clean_count
    base_rate = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.zeroifnull(count * F.log(count / (doc_count * expected_rate)))
        for count, expected_rate in (
            (toxic_count, base_rate),
            (clean_count, 1 - base_rate),
        )
    )
    top_terms_df = (
        counts_df.unionByName(_count_stems(counts_df, settings))
        .where(toxic_count >= settings.min_documents)
        .where(
            toxic_count / base_rate >= settings.min_lift * clean_count / (1 - base_rate)
        )
        .where(log_likelihood_ratio >= settings.min_evidence)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(settings.max_terms)
    )
    shrinkage = F.lit(settings.min_evidence) / (
        settings.min_evidence + log_likelihood_ratio
    )
    weights = dict(
        top_terms_df.select(
            "term", toxic_count / doc_count * (1 - shrinkage) ** 2
        ).collect()
    )
    return _prune_redundant_terms(weights, settings.stem_lengths)


def _count_stems(word_counts_df: DataFrame, settings: LexiconSettings) -> DataFrame:
    """Return (term, toxic, clean) for stems with at least ``min_forms`` forms in toxic texts."""
    length = F.explode(F.lit(list(settings.stem_lengths)).cast("array<int>")).alias(
        "length"
    )
    return (
        word_counts_df.select("*", length)
        .where(F.length("term") >= F.col("length"))
        .groupBy(F.concat(F.left("term", "length"), F.lit(STEM_WILDCARD)).alias("term"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.count_if(F.col("toxic") > 0).alias("forms"),
        )
        .where(F.col("forms") >= settings.min_forms)
        .drop("forms")
    )


def _prune_redundant_terms(
    weights: Mapping[str, float], stem_lengths: Sequence[int]
) -> dict[str, float]:
    """Drop stems that don't outweigh a longer stem, then terms that don't outweigh their stems."""

    def get_stems(term: str) -> set[str]:
        stems = {term[:length] + STEM_WILDCARD for length in stem_lengths}
        return {stem for stem in stems if stem in weights and stem != term}

    overly_broad_stems = {
        stem
        for term, weight in weights.items()
        for stem in get_stems(term)
        if term.endswith(STEM_WILDCARD) and weights[stem] <= weight
    }
    return {
        term: weight
        for term, weight in weights.items()
        if term not in overly_broad_stems
        and all(weights[stem] < weight for stem in get_stems(term) - overly_broad_stems)
    }


def _fit_logistic_curve(
    model: ToxicityModel,
    sqrt_densities: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
) -> ToxicityModel:
    """Fit a logistic regression to a histogram by damped Newton steps, with ``model`` as prior."""
    prior_mean = np.array([model.intercept, model.slope])
    prior_precision = np.diag(4 / np.maximum(prior_mean**2, 1))
    design_matrix = np.c_[np.ones(len(sqrt_densities)), sqrt_densities]
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(design_matrix @ coefficients / 2)
        gradient = design_matrix.T @ (counts * (probs - labels)) + prior_precision @ (
            coefficients - prior_mean
        )
        hessian = (
            design_matrix.T * counts * probs * (1 - probs)
        ) @ design_matrix + prior_precision
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return replace(
        model, intercept=float(coefficients[0]), slope=float(coefficients[1])
    )
