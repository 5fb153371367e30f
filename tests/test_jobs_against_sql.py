"""Test every job that has an exact result against its reference SQL query in DuckDB."""

import pytest

from ratingflow.plans import (
    archived_files,
    archived_files_sql,
    collaborative,
    collaborative_sql,
    features,
    features_sql,
    maintenance,
    maintenance_sql,
    rating_statistics,
    rating_statistics_sql,
    serving_log,
    serving_log_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    archived_files.ingest_ratings_csv: archived_files_sql.INGESTED_RATINGS,
    archived_files.ingest_pairs_csv: archived_files_sql.INGESTED_PAIRS,
    archived_files.ingest_businesses_json: archived_files_sql.INGESTED_BUSINESSES,
    archived_files.ingest_users_json: archived_files_sql.INGESTED_USERS,
    archived_files.ingest_activity_json: archived_files_sql.INGESTED_ACTIVITY,
    archived_files.validate_input_files: archived_files_sql.BAD_LINES,
    archived_files.audit_named_files: archived_files_sql.FILE_AUDIT,
    archived_files.feature_tables_from_files: archived_files_sql.FEATURE_TABLES_FROM_FILES,
    features.business_features: features_sql.BUSINESS_FEATURES,
    features.user_features: features_sql.USER_FEATURES,
    features.business_activity_totals: features_sql.BUSINESS_ACTIVITY_TOTALS,
    features.training_features: features_sql.TRAINING_FEATURES,
    features.scoring_features: features_sql.SCORING_FEATURES,
    features.model_input_rows: features_sql.MODEL_INPUT_ROWS,
    features.open_business_features: features_sql.OPEN_BUSINESS_FEATURES,
    features.cold_start_means: features_sql.COLD_START_MEANS,
    features.cold_start_coverage: features_sql.COLD_START_COVERAGE,
    features.user_tip_likes: features_sql.USER_TIP_LIKES,
    features.user_account_age: features_sql.USER_ACCOUNT_AGE,
    features.minmax_scaled_features: features_sql.MINMAX_SCALED_FEATURES,
    features.feature_screening_report: features_sql.FEATURE_SCREENING_REPORT,
    features.business_density_clusters: features_sql.BUSINESS_DENSITY_CLUSTERS,
    features.interaction_features: features_sql.INTERACTION_FEATURES,
    rating_statistics.user_rating_stats: rating_statistics_sql.USER_RATING_STATS,
    rating_statistics.business_rating_stats: rating_statistics_sql.BUSINESS_RATING_STATS,
    rating_statistics.out_of_fold_rating_stats: rating_statistics_sql.OUT_OF_FOLD_RATING_STATS,
    rating_statistics.prior_user_rating_stats: rating_statistics_sql.PRIOR_USER_RATING_STATS,
    rating_statistics.prior_business_rating_stats: (
        rating_statistics_sql.PRIOR_BUSINESS_RATING_STATS
    ),
    rating_statistics.pair_stats_as_of: rating_statistics_sql.PAIR_STATS_AS_OF,
    rating_statistics.monthly_business_stats: rating_statistics_sql.MONTHLY_BUSINESS_STATS,
    rating_statistics.sequential_stats_backtest: rating_statistics_sql.SEQUENTIAL_STATS_BACKTEST,
    collaborative.rating_bias_model: collaborative_sql.BIAS_MODEL_PREDICTIONS,
    collaborative.business_similarity: collaborative_sql.BUSINESS_SIMILARITY,
    collaborative.neighbourhood_cf_predictions: collaborative_sql.NEIGHBOURHOOD_PREDICTIONS,
    serving_log.prediction_rmse: serving_log_sql.PREDICTION_RMSE,
    serving_log.prediction_residuals: serving_log_sql.PREDICTION_RESIDUALS,
    serving_log.error_distribution: serving_log_sql.ERROR_DISTRIBUTION,
    serving_log.error_by_cold_start_segment: serving_log_sql.ERROR_BY_COLD_START_SEGMENT,
    serving_log.ab_test_readout: serving_log_sql.AB_TEST_READOUT,
    serving_log.hybrid_blend_scores: serving_log_sql.HYBRID_BLEND_SCORES,
    serving_log.hybrid_weight_sweep: serving_log_sql.HYBRID_WEIGHT_SWEEP,
    serving_log.top_businesses_per_user: serving_log_sql.TOP_BUSINESSES_PER_USER,
    serving_log.export_predictions_csv: serving_log_sql.EXPORTED_PREDICTIONS,
    maintenance.merge_activity_totals: maintenance_sql.MERGED_ACTIVITY_TOTALS,
    maintenance.merge_rating_stats: maintenance_sql.MERGED_RATING_STATS,
    maintenance.upsert_business_profiles: maintenance_sql.UPSERTED_BUSINESS_PROFILES,
    maintenance.refresh_feature_tables: maintenance_sql.REFRESHED_FEATURES,
    streams.stream_user_rating_stats: streams_sql.LIFETIME_USER_STATS,
    streams.stream_business_rating_stats: streams_sql.LIFETIME_BUSINESS_STATS,
    streams.stream_online_rating_features: streams_sql.ONLINE_RATING_FEATURES,
    streams.stream_tip_counts: streams_sql.TIP_COUNTS,
    streams.stream_daily_error: streams_sql.DAILY_ERROR,
    streams.stream_ingest_rating_files: streams_sql.LOADED_RATING_FILES,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_tables, job):
    assert_matches_sql(job(spark, sample_tables), SQL_BY_JOB[job], sample_tables)


@parametrize_jobs
def test_matches_sql_on_edge_case_tables(spark, odd_tables, job):
    assert_matches_sql(job(spark, odd_tables), SQL_BY_JOB[job], odd_tables)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_tables, job):
    assert_matches_sql(job(spark, empty_tables), SQL_BY_JOB[job], empty_tables)
