"""Test that running totals stay exact and cheap to plan at the slice count of a large cluster."""

from dataclasses import replace

import pytest
from ratingflow.operators import timeline
from ratingflow.plans import (
    rating_statistics,
    rating_statistics_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql


@pytest.fixture
def most_slices(monkeypatch):
    monkeypatch.setattr(timeline, "SLICES_PER_TASK", timeline.MAX_SLICES)


def test_plan_size_is_independent_of_slice_count(spark, monkeypatch):
    df = spark.range(100).selectExpr("id", "id % 3 AS key", "id div 7 AS time")

    def count_plan_nodes(slices_per_task):
        monkeypatch.setattr(timeline, "SLICES_PER_TASK", slices_per_task)
        sliced_df = timeline.with_slices(df, ["key"], "time", "id")
        return len(sliced_df._jdf.queryExecution().analyzed().toString().splitlines())

    assert count_plan_nodes(1) == count_plan_nodes(1_024)


def test_backtest_matches_sql(spark, odd_tables, most_slices):
    result = rating_statistics.sequential_stats_backtest(spark, odd_tables)
    assert_matches_sql(
        result, rating_statistics_sql.SEQUENTIAL_STATS_BACKTEST, odd_tables
    )


def test_online_features_match_sql(spark, odd_tables, most_slices):
    result = streams.stream_online_rating_features(spark, odd_tables)
    assert_matches_sql(result, streams_sql.ONLINE_RATING_FEATURES, odd_tables)


def test_pair_stats_match_sql(spark, odd_tables, most_slices):
    result = rating_statistics.pair_stats_as_of(spark, odd_tables)
    assert_matches_sql(result, rating_statistics_sql.PAIR_STATS_AS_OF, odd_tables)


def test_prior_business_stats_match_sql(spark, odd_tables, most_slices):
    result = rating_statistics.prior_business_rating_stats(spark, odd_tables)
    assert_matches_sql(
        result, rating_statistics_sql.PRIOR_BUSINESS_RATING_STATS, odd_tables
    )


def test_prior_user_stats_match_sql(spark, odd_tables, most_slices):
    result = rating_statistics.prior_user_rating_stats(spark, odd_tables)
    assert_matches_sql(
        result, rating_statistics_sql.PRIOR_USER_RATING_STATS, odd_tables
    )
