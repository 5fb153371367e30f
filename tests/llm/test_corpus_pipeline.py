"""End-to-end tests of the corpus pipeline, where each stage reads the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from ratingflow.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.support import (
    ITEMS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    edge_case_rows,
    prose,
    document_row,
    table,
)

BENCHMARK_ITEM = prose("item", 30)
CLEAN_ROWS = [document_row(i, prose(i, 100), source="abc"[i % 3]) for i in range(120)]
# Synthetic low-quality, duplicate and contaminated documents.
LOW_QUALITY_ROWS = [
    document_row(200 + i, prose(-i, 80).replace(" ", " | ")) for i in range(8)
]
DUPLICATE_ROWS = [
    document_row(300, prose(0, 100)),
    document_row(301, prose(1, 103)),
    CLEAN_ROWS[2],
]
CONTAMINATED_ROW = document_row(400, f"{prose(400)} {BENCHMARK_ITEM} {prose(401)}")


def write_corpus_folder(spark, path, rows):
    labels = [
        (row[0], int(row in CLEAN_ROWS), 0)
        for row in (*CLEAN_ROWS, *LOW_QUALITY_ROWS[:5])
    ]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{path}/labels.parquet")
    table(spark, [(1, BENCHMARK_ITEM)], ITEMS_SCHEMA).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input rows, keyed by stage name."""
    captured = {}

    def spy_stage(name, stage):
        def wrapper(spark, docs, data_dir):
            captured[name] = docs.collect()
            return stage(spark, docs, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return captured


def test_pipeline_applies_every_stage(spark, tmp_path, stage_inputs):
    data_dir = write_corpus_folder(
        spark,
        tmp_path,
        [
            *CLEAN_ROWS,
            *LOW_QUALITY_ROWS,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            *edge_case_rows(),
        ],
    )
    sharded_rows = corpus_pipeline.run(spark, data_dir).collect()
    raw, filtered, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_inputs.values()
    )
    assert set(raw - filtered) == {*range(200, 208), 9001, 9002, 9003, 9004, 9005}
    assert filtered - deduplicated == {300: 1, 301: 1, 2: 1, 9007: 2}
    assert deduplicated - decontaminated == {400: 1}
    # The long document dominates the word count, so every small source hits the epoch cap.
    assert all(mixed[doc_id] == 3 for doc_id in range(120)) and set(mixed) <= set(
        decontaminated
    )
    assert Counter(row.doc_id for row in sharded_rows) == mixed
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
    for rows in list(stage_inputs.values())[1:]:
        assert tuple(rows[0].asDict()) == DOCUMENT_COLUMNS


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, [])
    ).isEmpty()
