"""Tests that approximate aggregations stay within their error bounds."""

import pytest

from ratingflow.operators.features import FEATURES
from ratingflow.plans import (
    features,
    features_sql,
    rating_statistics,
    serving_log,
    serving_log_sql,
)
from tests.support import load, run_sql_to_pandas

parametrize_tables = pytest.mark.parametrize(
    "tables", ["sample_tables", "odd_tables", "empty_tables"]
)


def assert_is_quantile(values, percentile, count, estimate):
    assert count == len(values)
    if values.empty:
        assert estimate is None
        return
    assert (values - estimate).abs().min() < 1e-9
    assert (values < estimate - 1e-9).mean() * 100 <= percentile + 0.5
    assert (values <= estimate + 1e-9).mean() * 100 >= percentile - 0.5


@parametrize_tables
def test_feature_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_pdf = run_sql_to_pandas(features_sql.TRAINING_FEATURES, data_dir)
    rows = features.approx_feature_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 7 * len(FEATURES)
    for feature, *quantile_stats in rows:
        assert_is_quantile(exact_pdf[feature].dropna(), *quantile_stats)


@parametrize_tables
def test_error_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_pdf = run_sql_to_pandas(serving_log_sql.SCORED_REQUESTS, data_dir)
    rows = serving_log.approx_error_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 3 * exact_pdf.arm.nunique()
    for arm, *quantile_stats in rows:
        assert_is_quantile(exact_pdf.miss[exact_pdf.arm == arm], *quantile_stats)


@parametrize_tables
def test_distinct_raters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_pdf = (
        load(data_dir, "ratings")
        .groupby("business_id")
        .user_id.agg(["size", "nunique"])
    )
    rows = rating_statistics.approx_distinct_raters(spark, data_dir).collect()
    assert len(rows) == len(exact_pdf)
    for business_id, rating_count, approx_raters in rows:
        expected_count, exact_raters = exact_pdf.loc[business_id]
        assert 1 <= approx_raters <= rating_count == expected_count
        assert abs(approx_raters - exact_raters) <= max(2, 0.05 * exact_raters)
