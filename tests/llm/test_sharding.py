"""Tests for Hilbert-curve sharding: curve indexing, shard balance and data skipping."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise, product

import pytest
from pyspark.sql import functions as F

from ratingflow.llm import ordering
from ratingflow.llm.hilbert import hilbert_index
from ratingflow.llm.sharding import ShardSettings, assign_shards, write_shards
from tests.llm.support import documents, edge_case_rows, prose, document_row, table
from tests.support import assert_same_rows

# A third of the rows have identical values in every clustering dimension.
ROWS = [
    *(
        document_row(key, prose(key, 5 + key % 90), "abc"[key % 3], f"s{key % 7}")
        for key in range(400)
    ),
    *(document_row(key, "same") for key in range(400, 600)),
    *edge_case_rows(),
]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    columns = [f"x{axis}" for axis in range(dimensions)]
    cells = product(range(2**bits), repeat=dimensions)
    grid_df = table(spark, cells, ", ".join(f"{name} int" for name in columns))
    path = sorted(
        grid_df.select(
            hilbert_index(list(map(F.col, columns)), bits), *columns
        ).collect()
    )
    assert [point[0] for point in path] == list(range(2 ** (bits * dimensions)))
    for prev, curr in pairwise(path):
        assert sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1


def test_prefix_sums_across_range_partitions_with_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_TABLE_ROWS", 0)
    values = (
        [None] * 100 + ['a "quoted" é'] * 900 + [f"b{key:04}" for key in range(1000)]
    )
    rows = [(value, key, key % 7) for key, value in enumerate(values)]
    df = table(spark, rows[::-1], "value string, key int, amount int")
    result_df = ordering.with_exclusive_prefix_sums(
        df, ["value", "key"], before=F.col("amount")
    )
    totals = accumulate((amount for _, _, amount in rows), initial=0)
    assert_same_rows(result_df, [(*row, total) for row, total in zip(rows, totals)])


def validate_layout(df):
    layout = sorted(df.collect(), key=lambda row: (row.shard, row.slot))
    contents = ((key, (text or "").encode()) for key, text, *_ in ROWS)
    expected = [
        (key, len(content) + 1, zlib.crc32(content)) for key, content in contents
    ]
    assert_same_rows([row[:3] for row in layout], expected)
    assert all(prev.curve_index <= curr.curve_index for prev, curr in pairwise(layout))
    counts = Counter(row.shard for row in layout)
    assert [row.slot for row in layout] == [
        slot for n in counts.values() for slot in range(n)
    ]
    assert set(counts) <= set(range(16))
    return layout


def test_shard_row_counts_are_balanced_regardless_of_partitioning(spark, request):
    settings = ShardSettings(balance="rows")
    layout = validate_layout(assign_shards(documents(spark, ROWS), settings))
    counts = Counter(row.shard for row in layout).values()
    assert len(counts) == 16 and max(counts) - min(counts) <= 1
    request.getfixturevalue("as_if_large")
    assert (
        validate_layout(assign_shards(documents(spark, ROWS[::-1], 1), settings))
        == layout
    )


def test_documents_are_assigned_to_shards_by_byte_midpoint(spark):
    layout = validate_layout(assign_shards(documents(spark, ROWS)))
    end_offsets = list(accumulate(row.size for row in layout))
    for row, end_offset in zip(layout, end_offsets):
        assert row.shard == (2 * end_offset - row.size) * 16 // (2 * end_offsets[-1])


def test_written_shards_preserve_rows_and_allow_pruning_on_each_dimension(
    spark, tmp_path
):
    cells = enumerate(product(range(16), repeat=2))
    docs_df = documents(
        spark, [(key, "text", "en", f"s{x:02}", y) for key, (x, y) in cells]
    )
    settings = ShardSettings(dimensions=("source", "n_chars"), bits=4)
    manifest = write_shards(docs_df, f"{tmp_path}/shards", settings).collect()
    assert [shard.rows for shard in manifest] == [16] * 16
    assert sum(shard.min_source <= "s05" <= shard.max_source for shard in manifest) == 4
    assert sum(shard.min_n_chars <= 11 <= shard.max_n_chars for shard in manifest) == 4
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard"), docs_df.drop("shard")
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, [])).isEmpty()
