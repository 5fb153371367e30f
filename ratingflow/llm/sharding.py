"""Shard documents in Hilbert curve order to enable data skipping on multiple columns.

Uses only DataFrame functions. The text is scanned once to compute its size and checksum, so the
sorts that determine the layout handle only a few numbers per document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.hilbert import hilbert_index
from ratingflow.llm.ordering import find_bin, with_exclusive_prefix_sums
from ratingflow.workspace import (
    run_concurrently,
    keeps_only_result,
    materialize,
    scratch_scope,
)

_SORT_COLUMNS = ("curve_index", "text_crc32", "doc_id")


@dataclass(frozen=True)
class ShardSettings:
    """``dimensions`` are sortable columns, each quantised into ``2 ** bits`` equi-depth bins.

    With ``balance="bytes"``, every shard is within one document of the mean size. With ``"rows"``,
    shard row counts differ by at most one.
    """

    shards: int = 16
    dimensions: Sequence[str] = ("lang", "source", "n_chars")
    bits: int = 8
    balance: str = "bytes"

    def __post_init__(self):
        if (
            self.shards < 1
            or not 1 <= self.bits <= 12
            or self.balance not in ("bytes", "rows")
        ):
            raise ValueError(f"unusable settings: {self}")


@keeps_only_result
def assign_shards(
    docs: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Return doc_id, size, text_crc32, curve_index, shard and slot for each input row.

    ``size`` is the UTF-8 byte length of the text plus one for a separator, and ``slot`` is the
    zero-based position within a shard. Null text is treated as empty, and null dimension values go
    in the first bin. Rows within a grid cell are sorted by checksum and id, which keeps identical
    texts adjacent and lets a shard boundary split a cell of any size. Duplicate rows each get
    their own slot. Empty input returns an empty DataFrame.
    """
    doc_stats_df = materialize(_measure_documents(docs, settings))
    return _assign_shards_by_range(
        _with_curve_index(
            doc_stats_df, _quantise_dimensions(doc_stats_df, settings), settings
        ),
        settings,
    )


def write_shards(
    docs: DataFrame, path: str, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Write the documents in Hilbert curve order to new ``<path>/shard=<n>`` partitions.

    Returns a manifest for shard pruning, with each shard's row count, ``min_<dimension>`` and
    ``max_<dimension>``. The text is shuffled once. Assignments match ``assign_shards``, except that
    duplicate rows stay in the same shard. An existing ``shard`` column is replaced.
    """
    docs = docs.drop("shard")
    with scratch_scope():
        doc_stats_df = materialize(_measure_documents(docs, settings))
        bin_exprs = _quantise_dimensions(doc_stats_df, settings)
        layout_df = _assign_shards_by_range(
            _with_curve_index(doc_stats_df, bin_exprs, settings), settings
        )
        shard = find_bin(layout_df.select(*_SORT_COLUMNS, "shard"), settings.shards)
    indexed_df = _with_curve_index(
        _measure_documents(docs, settings, F.struct("*").alias("document")),
        bin_exprs,
        settings,
    )
    sorted_df = (
        indexed_df.withColumn("shard", shard)
        .repartitionById(settings.shards, "shard")
        .sortWithinPartitions("shard", *_SORT_COLUMNS)
        .select("document.*", "shard")
    )
    sorted_df.write.partitionBy("shard").parquet(path)
    min_max_exprs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in settings.dimensions
        for agg_fn in (F.min, F.max)
    ]
    written_df = docs.sparkSession.read.schema(sorted_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(F.count("*").alias("rows"), *min_max_exprs)


def _measure_documents(
    docs: DataFrame, settings: ShardSettings, *extra_cols: Column
) -> DataFrame:
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        *(
            F.col(name).alias(f"axis_{axis}")
            for axis, name in enumerate(settings.dimensions)
        ),
        *extra_cols,
    )


def _quantise_dimensions(
    doc_stats_df: DataFrame, settings: ShardSettings
) -> dict[str, Column]:
    """Build a bin expression per axis that scales each value's exact midpoint rank to the grid."""
    bin_count = 1 << settings.bits
    row_count = doc_stats_df.count()

    def quantise(axis: str) -> Column:
        counts_df = materialize(doc_stats_df.groupBy(axis).count())
        ranked_df = with_exclusive_prefix_sums(counts_df, [axis], before=F.col("count"))
        bin_index = _midpoint_bucket(
            F.col("before"), F.col("count"), row_count, bin_count
        )
        return find_bin(ranked_df.select(axis, bin_index), bin_count)

    axes = [f"axis_{axis}" for axis in range(len(settings.dimensions))]
    return dict(zip(axes, run_concurrently(doc_stats_df.sparkSession, quantise, axes)))


def _with_curve_index(
    doc_stats_df: DataFrame, bin_exprs: dict[str, Column], settings: ShardSettings
) -> DataFrame:
    index = hilbert_index([F.col(axis) for axis in bin_exprs], settings.bits)
    # Use a generator so the optimizer doesn't repeat the bin lookups at every level of the curve.
    coordinates = F.inline(
        F.array(
            F.struct(*(bin_expr.alias(axis) for axis, bin_expr in bin_exprs.items()))
        )
    )
    other_cols = [name for name in doc_stats_df.columns if name not in bin_exprs]
    return doc_stats_df.select(*other_cols, coordinates).select(
        *other_cols, index.alias("curve_index")
    )


def _assign_shards_by_range(
    indexed_df: DataFrame, settings: ShardSettings
) -> DataFrame:
    indexed_df = materialize(
        indexed_df.withColumn("row_key", F.monotonically_increasing_id())
    )
    row_weight = F.col("size") if settings.balance == "bytes" else F.lit(1)
    total_weight = indexed_df.agg(F.sum(row_weight)).first()[0] or 0
    ranked_df = with_exclusive_prefix_sums(
        indexed_df,
        [*_SORT_COLUMNS, "size", "row_key"],
        rank=F.lit(1),
        before=row_weight,
    )
    shard = _midpoint_bucket(F.col("before"), row_weight, total_weight, settings.shards)
    ranked_df = materialize(ranked_df.withColumn("shard", shard))
    # Safe to broadcast: there is only one row per shard.
    first_ranks_df = F.broadcast(
        ranked_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    slot = (F.col("rank") - F.col("first_rank")).alias("slot")
    return ranked_df.join(first_ranks_df, "shard").select(
        "doc_id", "size", "text_crc32", "curve_index", "shard", slot
    )


def _midpoint_bucket(
    offset: Column, length: Column, total: int, bucket_count: int
) -> Column:
    """Return the equal-width bucket of [0, total) for a range's midpoint, computed exactly."""
    scaled_midpoint = (2 * offset + length).cast("decimal(20,0)") * bucket_count
    return F.call_function("div", scaled_midpoint, F.lit(2 * max(total, 1))).cast("int")
