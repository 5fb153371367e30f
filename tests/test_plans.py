"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from ratingflow.entities import BUSINESS
from ratingflow.operators.history import prior_stats
from ratingflow.plans import features, rating_statistics, serving_log
from ratingflow.plans.inputs import load_training_rows
from ratingflow.sources.tables import read_table
from tests.support import executed_plan, session_settings

JOBS = [
    load_training_rows,
    features.open_business_features,
    features.cold_start_coverage,
    features.id_dictionaries,
    features.feature_screening_report,
    rating_statistics.business_rating_stats,
    rating_statistics.out_of_fold_rating_stats,
    rating_statistics.pair_stats_as_of,
    rating_statistics.sequential_stats_backtest,
    serving_log.error_distribution,
    serving_log.hybrid_weight_sweep,
    serving_log.top_businesses_per_user,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, small_tables, job
):
    plan = executed_plan(job(spark, small_tables))
    assert not re.search("EvalPython|InPandas|Cartesian|NestedLoop", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC))", plan
    )


def test_profile_joins_do_not_force_broadcast(spark, small_tables):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in executed_plan(load_training_rows(spark, small_tables))


def test_features_prune_free_text_columns(spark, small_tables):
    plan = executed_plan(load_training_rows(spark, small_tables))
    assert not re.search("tip_text|caption|business_name", plan)


def test_filters_are_pushed_down_to_scan(spark, small_tables):
    plan = executed_plan(serving_log.error_distribution(spark, small_tables))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(stars\)", plan)
    assert "ReadSchema: struct<tree_score:double,stars:double>" in plan


def test_prior_stats_read_and_sort_each_rating_once(spark, small_tables):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda key: read_count.add(1) or key, "string"
    ).asNondeterministic()
    ratings_df = read_table(spark, small_tables, "ratings")
    stats = prior_stats(
        ratings_df.withColumn("business_id", counting_udf("business_id")), BUSINESS
    )
    plan = executed_plan(stats).partition("== Initial Plan ==")[0]
    assert read_count.value == ratings_df.count()
    assert "Union" not in plan and plan.count("FileScan") <= 4
