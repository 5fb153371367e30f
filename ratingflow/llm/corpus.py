"""Helpers for reading the corpus tables and joining results back to documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.joins import balanced_join

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 500_000


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
    toxic) and ``benchmark`` (item_id, text).
    """
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced and nulls converted to empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def doc_key() -> Column:
    """Build a document key that tolerates null or reused ids. Duplicate rows share a key."""
    text_hash = F.xxhash64(F.isnull("text"), "text").alias("text_hash")
    return F.struct(F.col("doc_id"), text_hash).alias("doc_key")


def assign_fold(num_folds: int) -> Column:
    """Assign a stable fold: CRC-32 of the ``doc_id`` string modulo ``num_folds``, or 0 if null."""
    id_string = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.crc32(id_string.cast("binary")) % num_folds


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return (doc_id, label) for ids labelled 0 or 1 in ``column``, dropping ids that have both."""
    label = F.col(column).cast("int")
    return (
        labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def join_lookup_table(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    lookup_count: int | None = None,
) -> DataFrame:
    """Join a narrow, materialized lookup table, broadcasting it if small to avoid a shuffle.

    The table is counted unless ``lookup_count`` is given. Above ``BROADCAST_ROWS``, both sides are
    shuffled in a way that lets Spark split skewed keys. The result is the same either way.
    """
    if (lookup.count() if lookup_count is None else lookup_count) > BROADCAST_ROWS:
        return balanced_join(rows, lookup, on, how)
    return rows.join(F.broadcast(lookup), on if isinstance(on, str) else list(on), how)


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return (doc_key, document), nesting all columns in ``document`` to avoid name collisions."""
    return docs.select(doc_key(), F.struct("*").alias("document"))


def drop_rejected_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized ``rejected`` on ``doc_key``, keeping the schema."""
    return join_lookup_table(
        with_doc_key(docs), rejected.select("doc_key"), "doc_key", "anti"
    ).select("document.*")
