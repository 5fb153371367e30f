"""Tests that operators defer row fan-out until after the shuffle without changing their results."""

import numpy as np
import pytest

from ratingflow import workspace
from ratingflow.operators import similarity
from ratingflow.operators.joins import balanced_join
from ratingflow.plans import collaborative, collaborative_sql, features, features_sql
from tests.support import assert_matches_sql, session_settings, write_tables


def iter_exchanges(node):
    name, children = node.nodeName(), node.children()
    if name == "Exchange":
        yield node
    elif name == "AdaptiveSparkPlan":
        yield from iter_exchanges(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from iter_exchanges(node.plan())
    for index in range(children.size()):
        yield from iter_exchanges(children.apply(index))


@pytest.fixture
def largest_shuffle(spark, monkeypatch):
    """Provide a helper that checks a job against its SQL and returns a metric's maximum across shuffles."""
    exchanges, original_store = [], workspace._store

    def record_exchanges(df):
        df.collect()
        exchanges.extend(iter_exchanges(df._jdf.queryExecution().executedPlan()))
        return df

    def run(job, sql, data_dir, metric="shuffleRecordsWritten"):
        assert_matches_sql(record_exchanges(job(spark, data_dir)), sql, data_dir)
        return max(node.metrics().apply(metric).value() for node in exchanges)

    monkeypatch.setattr(
        workspace,
        "_store",
        lambda df, scope: original_store(record_exchanges(df), scope),
    )
    return run


def generate_ratings(users, businesses, each, padding=""):
    rng = np.random.default_rng(8)
    pairs = [
        (u, b)
        for u in range(users)
        for b in rng.choice(businesses, each, replace=False)
    ]
    return [
        (rating_id, f"u{u}{padding}", f"b{b}{padding}", float(rng.integers(1, 6)), None)
        for rating_id, (u, b) in enumerate(pairs)
    ]


def test_pairs_are_not_shuffled_once_per_category(largest_shuffle, tmp_path):
    ratings = generate_ratings(users=20, businesses=40, each=30)
    category_lists = [
        ", ".join(f"kind {i}" for i in range(start, start + 20)) for start in range(40)
    ]
    businesses = [
        (f"b{i}", *[None] * 8, categories)
        for i, categories in enumerate(category_lists)
    ]
    data_dir = write_tables(tmp_path, ratings=ratings, businesses=businesses)
    max_records = largest_shuffle(
        features.interaction_features, features_sql.INTERACTION_FEATURES, data_dir
    )
    assert max_records <= 2 * len(ratings)


def test_businesses_with_few_common_users_are_not_shuffled_as_pairs(
    largest_shuffle, tmp_path
):
    ratings = generate_ratings(users=60, businesses=400, each=50)
    job = collaborative.business_similarity
    sql = collaborative_sql.BUSINESS_SIMILARITY
    assert largest_shuffle(job, sql, write_tables(tmp_path, ratings=ratings)) <= len(
        ratings
    )


def test_sharding_raters_does_not_change_similarity(spark, small_tables, monkeypatch):
    monkeypatch.setattr(similarity, "RATERS_PER_SHARD", 15)
    result_df = collaborative.business_similarity(spark, small_tables)
    assert_matches_sql(result_df, collaborative_sql.BUSINESS_SIMILARITY, small_tables)


def test_ids_are_not_shuffled_once_per_neighbour(largest_shuffle, tmp_path):
    ratings = generate_ratings(users=30, businesses=30, each=20, padding="x" * 200)
    data_dir = write_tables(tmp_path, ratings=ratings, score_pairs=ratings)
    job = collaborative.neighbourhood_cf_predictions
    max_bytes = largest_shuffle(
        job, collaborative_sql.NEIGHBOURHOOD_PREDICTIONS, data_dir, "dataSize"
    )
    assert max_bytes < 1_000 * len(ratings)


@pytest.mark.parametrize("key", ["id", "md5(string(id))"])
def test_balanced_join_has_low_shuffle_overhead(spark, key):
    df = spark.range(20_000, numPartitions=2).selectExpr(f"{key} AS key")

    def measure_max_shuffle_bytes(join_fn):
        joined_df = join_fn(df, df.hint("merge"), "key", "left_anti")
        assert not joined_df.collect()
        exchanges = iter_exchanges(joined_df._jdf.queryExecution().executedPlan())
        return max(
            node.metrics().apply("shuffleBytesWritten").value() for node in exchanges
        )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            measure_max_shuffle_bytes(balanced_join)
            < measure_max_shuffle_bytes(type(df).join) + 5 * 20_000
        )
