"""Join and selection helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"
_INTEGER_TYPES = ("int", "bigint")


def balanced_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join that stays eligible for AQE skew join optimization.

    Spark broadcasts a side that is small at runtime and otherwise splits skewed shuffle
    partitions. However, it skips the split if a side is already partitioned by the join key (e.g.
    after aggregating on it), or if a downstream operator could reuse that partitioning. Adding a
    hash of the key to the join condition matches the same rows but forces dedicated shuffles.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(left_dtypes[key]) for key in join_keys))
    # A full hash would add eight incompressible bytes to every shuffled row. One bit is enough,
    # but composite keys containing strings sort faster with a longer hash as a prefix.
    if len(join_keys) == 1 or all(
        left_dtypes[key] in _INTEGER_TYPES for key in join_keys
    ):
        key_hash = key_hash.bitwiseAND(1)
        join_cols = [*join_keys, _KEY_HASH]
    else:
        key_hash = key_hash.bitwiseAND(0xFFFF)
        join_cols = [_KEY_HASH, *join_keys]
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        other.withColumn(_KEY_HASH, key_hash), join_cols, how
    )
    right_cols = [
        name for name in joined.columns if name != _KEY_HASH and name not in left_dtypes
    ]
    return joined.select(*rows.columns, *right_cols)


def top_n_per_group(
    rows: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1 in ``rank_col``.

    Spark applies the limit per partition before the shuffle, so a large group is never sent to
    one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_label_grid(spark: SparkSession, **labels: Sequence[str | int]) -> DataFrame:
    """Return the Cartesian product of the label values, one row per combination.

    Union this with the input of a grouped report so that empty groups appear in the output.
    """
    grid = spark.range(1, numPartitions=1)
    for name, values in labels.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.select(*labels)
