"""Score documents with a hidden Markov language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end token. Hidden states emit
symbols: frequent tokens have dedicated symbols, while the rest are hashed by suffix into shared
symbols and weighted within each by corpus count. This gives every vocabulary token its own
probability while keeping the per-task lookup tables a fixed size. Long-tail token counts are
joined, never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import (
    TokenizedTexts,
    to_list_array,
    hash_strings,
    map_arrow_column,
    slice_batches,
)
from ratingflow.llm.corpus import text_or_empty
from ratingflow.llm.hidden_markov import HiddenMarkovModel, PackedSequences
from ratingflow.operators.joins import balanced_join
from ratingflow.workspace import keeps_only_result, materialize

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""
SMOOTHING_COUNT = 0.1
SYMBOL_TYPE = np.dtype("<u2")
TRAINING_SLICE_TOKENS = 1 << 18
# Large slices amortize the per-slice cost of building a lookup table or stepping the longest text.
SLICE_SCALE = 4
TOKEN_BUFFER_SIZE = 1_000_000
# States initialized with high self-transition tend to learn languages and topics, others word order.
SELF_TRANSITION_CANDIDATES = (0.5, 0.0)


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model size and training hyperparameters.

    Training runs ``passes`` Baum-Welch iterations over all training tokens, in chunks of
    ``stretch_tokens``. It is warm-started with ``warm_up_steps`` driver-side iterations on one chunk
    from each of ``warm_up_stretches`` documents. Counts for the ``broadcast_tokens`` most frequent
    tokens are sent to every task; this setting affects performance but not results.
    """

    states: int = 16
    token_symbols: int = 15_360
    ending_symbols: int = 1024
    broadcast_tokens: int = 200_000
    passes: int = 3
    stretch_tokens: int = 256
    warm_up_stretches: int = 512
    warm_up_steps: int = 25
    seed: int = 42

    def __post_init__(self):
        num_symbols = self.token_symbols + self.ending_symbols
        if (
            num_symbols > 1 << 16
            or self.token_symbols > self.broadcast_tokens
            or self.passes < 1
        ):
            raise ValueError(f"unusable settings: {self}")


@keeps_only_result
def score_with_language_model(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on rows where ``held_out`` is false, then score the full text of every row.

    Returns one row per input row: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score, score and perplexity. ``score`` is the exact log10 probability of the
    text under the model. ``base_score`` is the log10 probability under a unigram baseline with
    additive smoothing of 0.1 and one unknown token.

    Null text is treated as empty and contains only the end token. Duplicate rows are counted and
    scored separately. With no training rows, all tokens are unknown. Empty input returns no rows.
    """
    held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = docs.select("doc_id", held_out, text_or_empty())
    vocabulary = materialize(_count_tokens(texts.where("not held_out"), settings))
    vocab_size, total_tokens = vocabulary.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    encoder = _fit_encoder(vocabulary, settings)
    encoded = map_arrow_column(
        texts, encoder.encode, _SymbolEncoder.COLUMNS, scale=SLICE_SCALE
    )
    encoded = materialize(
        encoded.withColumn("row_key", F.monotonically_increasing_id())
    )
    model = _fit_baum_welch(
        encoded.where("not held_out").select("symbols"), encoder.frequencies, settings
    )

    def compute_log_likelihoods(packed: pa.Array):
        return [model.log10_likelihoods(PackedSequences.of(*_unpack_symbols(packed)))]

    scored = map_arrow_column(
        encoded.drop("rare_tokens"),
        compute_log_likelihoods,
        "symbol_score double",
        "symbols",
        SLICE_SCALE,
    )
    rare_tokens = encoded.select("row_key", F.explode("rare_tokens").alias("token"))
    # The encoder scored these tokens as unseen; ``gain`` corrects for their actual counts.
    rare_tokens = balanced_join(
        rare_tokens, vocabulary.select("token", "count"), "token", "inner"
    )
    rare_tokens = rare_tokens.groupBy("row_key").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") / SMOOTHING_COUNT + 1)).alias("gain"),
    )
    log_counts = F.col("log_counts") + F.zeroifnull("gain")
    log_total = F.log10(F.lit(total_tokens + SMOOTHING_COUNT * (vocab_size + 1)))
    score = F.col("symbol_score") + log_counts - F.col("log_frequencies")
    return scored.join(rare_tokens, "row_key", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _SymbolEncoder:
    """Encodes texts as symbols. ``tokens`` and ``counts`` are sorted by descending count.

    A symbol's frequency is the smoothed count of its tokens, with one unknown token per suffix bucket.
    """

    COLUMNS = (
        "n_tokens long, n_frequent long, log_counts double, log_frequencies double, "
        "symbols binary, rare_tokens array<string>"
    )

    tokens: pa.Array
    counts: np.ndarray
    frequencies: np.ndarray
    ending_symbols: int

    def encode(self, texts: pa.Array) -> list:
        words = _tokenize(texts)
        ranks = (
            pc.index_in(words.vocabulary, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        token_symbols = self.ending_symbols + ranks
        suffix_symbols = _hash_suffixes(words.vocabulary, self.ending_symbols)
        symbols = np.where(
            token_symbols < len(self.frequencies), token_symbols, suffix_symbols
        )[words.codes]
        log_counts = np.log10(np.r_[self.counts, 0][ranks] + SMOOTHING_COUNT)
        is_rare = (ranks == len(self.tokens))[words.codes]
        offsets = np.cumsum(words.counts) - words.counts
        rare_counts = np.add.reduceat(is_rare, offsets, dtype=np.int64)
        sequences = np.split(symbols.astype(SYMBOL_TYPE), offsets[1:])
        return [
            words.counts,
            words.counts - rare_counts,
            np.add.reduceat(log_counts[words.codes], offsets),
            np.add.reduceat(np.log10(self.frequencies)[symbols], offsets),
            [sequence.tobytes() for sequence in sequences],
            to_list_array(words.vocabulary.take(words.codes[is_rare]), rare_counts),
        ]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    end_offsets = np.cumsum(words.counts)
    return TokenizedTexts(
        pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        ),
        np.insert(words.codes, end_offsets, len(words.vocabulary)),
        np.insert(words.owners, end_offsets, np.arange(len(texts))),
        words.counts + 1,
    )


def _hash_suffixes(tokens: pa.Array, num_buckets: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(tokens, -2).dictionary_encode()
    buckets = hash_strings(suffixes.dictionary) % np.uint64(num_buckets)
    return buckets.astype(np.int32)[suffixes.indices.to_numpy()]


def _unpack_symbols(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = (
        pc.binary_length(packed).to_numpy().astype(np.int64) // SYMBOL_TYPE.itemsize
    )
    return np.frombuffer(b"".join(packed.to_pylist()), SYMBOL_TYPE), lengths


def _count_tokens(texts: DataFrame, settings: LanguageModelSettings) -> DataFrame:
    """Count tokens across all texts and return (token, ending, count) rows."""

    def merge_counts(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        counts = pa.concat_batches(buffer)
        tokens = counts["token"].dictionary_encode()
        totals = np.bincount(tokens.indices, counts["count"]).astype(np.int64)
        suffix_symbols = _hash_suffixes(tokens.dictionary, settings.ending_symbols)
        return pa.record_batch(
            {"token": tokens.dictionary, "ending": suffix_symbols, "count": totals}
        )

    def count_partition_tokens(batches):
        buffer = []
        for batch in slice_batches(batches):
            words = _tokenize(batch["text"])
            counts = np.bincount(words.codes)
            buffer.append(pa.record_batch({"token": words.vocabulary, "count": counts}))
            if sum(map(len, buffer)) >= TOKEN_BUFFER_SIZE:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition_tokens, "token string, ending int, count long"
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def _fit_encoder(
    vocabulary: DataFrame, settings: LanguageModelSettings
) -> _SymbolEncoder:
    min_count = _find_count_threshold(vocabulary, settings.broadcast_tokens)
    frequent = vocabulary.where(F.col("count") >= min_count)
    frequent = frequent.orderBy(F.desc("count"), "token").limit(
        settings.broadcast_tokens
    )
    frequent = frequent.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    top_tokens = frequent.slice(0, settings.token_symbols)
    top_suffixes = top_tokens["ending"].to_numpy()
    top_counts = top_tokens["count"].to_numpy()

    suffix_totals = np.zeros((settings.ending_symbols, 2), np.int64)
    for suffix, *totals in (
        vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        suffix_totals[suffix] = totals
    np.subtract.at(
        suffix_totals, top_suffixes, np.c_[top_counts, np.ones_like(top_counts)]
    )
    frequencies = (
        np.r_[suffix_totals @ [1, SMOOTHING_COUNT], top_counts] + SMOOTHING_COUNT
    )
    tokens = frequent["token"].combine_chunks()
    counts = frequent["count"].to_numpy()
    return _SymbolEncoder(tokens, counts, frequencies, settings.ending_symbols)


def _find_count_threshold(vocabulary: DataFrame, k: int) -> int:
    """Return the largest power-of-two count that ``k`` tokens reach (or 0), to prefilter the top-k sort."""
    histogram = vocabulary.groupBy(F.length(F.bin("count")) - 1).count().collect()
    for exponent, bucket_size in sorted(histogram, reverse=True):
        if (k := k - bucket_size) <= 0:
            return 1 << exponent
    return 0


def _fit_baum_welch(
    train_df: DataFrame, frequencies: np.ndarray, settings: LanguageModelSettings
) -> HiddenMarkovModel:
    first_chunk = F.substring(
        "symbols", 1, settings.stretch_tokens * SYMBOL_TYPE.itemsize
    )
    sample = train_df.select(
        F.xxhash64("symbols").alias("draw"), first_chunk.alias("stretch")
    )
    sample = sample.orderBy("draw").limit(settings.warm_up_stretches).toArrow()
    model = _warm_start_model(sample["stretch"].combine_chunks(), frequencies, settings)
    for _ in range(settings.passes):
        counts = _aggregate_expected_counts(train_df, model, settings.stretch_tokens)
        model = HiddenMarkovModel.from_counts(counts, frequencies)
    return model


def _warm_start_model(
    chunks: pa.Array, frequencies: np.ndarray, settings: LanguageModelSettings
) -> HiddenMarkovModel:
    """Train two randomly initialized models on the driver and return the one with higher likelihood."""
    models = [
        HiddenMarkovModel.at_random(
            frequencies, settings.states, settings.seed, self_transition
        )
        for self_transition in SELF_TRANSITION_CANDIDATES
    ]
    if not len(chunks):
        return models[0]
    sequences = PackedSequences.of(*_unpack_symbols(chunks))
    for _ in range(settings.warm_up_steps):
        counts_per_model = [model.expected_counts(sequences) for model in models]
        models = [
            HiddenMarkovModel.from_counts(counts, frequencies)
            for counts in counts_per_model
        ]
    return max(models, key=lambda model: model.log10_likelihoods(sequences).sum())


def _aggregate_expected_counts(
    train_df: DataFrame, model: HiddenMarkovModel, chunk_size: int
) -> np.ndarray:
    """Sum expected counts over all training tokens, first per partition and then by matrix row in Spark."""
    num_symbols, num_states = model.emission.shape
    shape = (1 + num_states + num_symbols, num_states)
    state_cols = [f"state_{state}" for state in range(num_states)]

    def compute_partial_counts(batches):
        counts = np.zeros(shape)
        for sequences in _iter_training_slices(batches, chunk_size):
            counts += model.expected_counts(sequences)
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [rows, *counts[rows].T.astype(np.float32)], names=["row", *state_cols]
        )

    partial = train_df.mapInArrow(
        compute_partial_counts,
        ", ".join(["row long", *(f"{c} float" for c in state_cols)]),
    )
    totals = partial.groupBy("row").sum(*state_cols).toArrow()
    rows, *columns = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(shape)
    counts[rows] = np.transpose(columns)
    return counts


def _iter_training_slices(batches, chunk_size: int) -> Iterator[PackedSequences]:
    """Yield all symbols in chunks, about ``TRAINING_SLICE_TOKENS`` per slice regardless of text length."""
    for batch in slice_batches(batches, "symbols", SLICE_SCALE):
        yield from PackedSequences.in_stretches(
            *_unpack_symbols(batch["symbols"]), chunk_size, TRAINING_SLICE_TOKENS
        )
