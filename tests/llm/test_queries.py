"""Tests for corpus queries on the sample tables: exact columns against SQL, scores against labels."""

import zlib

import duckdb
import pytest

from ratingflow.llm import queries, queries_sql
from tests.support import assert_same_rows, load


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.quality_rules, queries_sql.RULE_COUNTS_SQL),
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS_SQL),
    ],
    ids=["rule counts", "leaks"],
)
def test_exact_columns_match_reference_sql(spark, sample_tables, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        expected = connection.sql(statement)
        assert_same_rows(
            query(spark, sample_tables).select(expected.columns), expected.fetchall()
        )


@pytest.mark.parametrize(
    "query, label, folds, remainder, least_score",
    [
        (queries.quality_scores, "quality", 5, 0, 0.3),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
    ],
)
def test_held_out_accuracy(
    spark, sample_tables, query, label, folds, remainder, least_score
):
    scored = query(spark, sample_tables).toPandas()
    assert sorted(scored.doc_id) == sorted(load(sample_tables, "documents").doc_id)
    fold = scored.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds)
    assert (scored.held_out == (fold == remainder)).all()
    assert (scored.predicted == (scored.score >= least_score)).all()
    held_out = scored[scored.held_out].merge(load(sample_tables, "labels"))
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.7
    assert (held_out.predicted == held_out[label]).mean() > 0.95
