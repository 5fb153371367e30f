"""Test that long IDs are shuffled as integer fingerprints without collisions."""

import pytest

from ratingflow import workspace
from ratingflow.plans import collaborative, collaborative_sql
from tests.support import assert_matches_sql, session_settings, write_tables
from tests.test_shuffle_sizes import iter_exchanges, generate_ratings

RATINGS_SCHEMA = "rating_id bigint, user_id string, business_id string, stars double, rated_at string"
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PADDING = "x" * 2_000


@pytest.fixture
def shuffled_bytes(spark, monkeypatch):
    """Yield a list that records the size in bytes of each shuffle run to materialize a table."""
    sizes, original_store = [], workspace._store

    def store_with_metrics(df, scope):
        df.collect()
        shuffles = iter_exchanges(df._jdf.queryExecution().executedPlan())
        sizes.extend(node.metrics().apply("dataSize").value() for node in shuffles)
        return original_store(df, scope)

    monkeypatch.setattr(workspace, "_store", store_with_metrics)
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        yield sizes


def test_neighbourhood_predictions_do_not_shuffle_ids_per_rating(
    spark, shuffled_bytes, tmp_path
):
    ratings = generate_ratings(users=30, businesses=30, each=20, padding=PADDING)
    pairs = [*ratings[::40], (900, "newcomer", *ratings[0][2:])]
    tables_dir = write_tables(tmp_path, ratings=ratings, score_pairs=pairs)
    result = collaborative.neighbourhood_cf_predictions(spark, tables_dir)
    assert_matches_sql(result, collaborative_sql.NEIGHBOURHOOD_PREDICTIONS, tables_dir)
    assert max(shuffled_bytes) < len(PADDING) * len(ratings) / 2


def test_similarity_does_not_shuffle_user_ids_per_rating(
    spark, shuffled_bytes, tmp_path
):
    ratings = generate_ratings(users=30, businesses=30, each=20)
    ratings = [
        (rating_id, user_id + PADDING, *rest) for rating_id, user_id, *rest in ratings
    ]
    tables_dir = write_tables(tmp_path, ratings=ratings)
    result = collaborative.business_similarity(spark, tables_dir)
    assert_matches_sql(result, collaborative_sql.BUSINESS_SIMILARITY, tables_dir)
    assert max(shuffled_bytes) < len(PADDING) * len(ratings) / 2
