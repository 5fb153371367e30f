"""Test similarity, factorization and recommendations against dense linear algebra."""

import numpy as np
import pandas as pd
import pytest
from ratingflow.operators.similarity import positive_similarities
from ratingflow.plans import collaborative
from ratingflow.sources.tables import read_table
from tests.support import assert_same_rows, load

RATINGS_SCHEMA = "user_id string, business_id string, stars double"


@pytest.mark.parametrize(
    "min_common, block_size, asked",
    [(5, 128, []), (5, 6, []), (3, 1, []), (1, 6, []), (5, 6, ["b3", "b4", "b17"])],
)
def test_similarity_is_exact_with_skewed_user_activity(
    spark, min_common, block_size, asked
):
    rng = np.random.default_rng(4)
    rating_probabilities = [1, 1, 0.9, 0.9, 0.7, 0.5, 0.5] + [0.15] * 60
    rows = [
        (f"u{user}", f"b{business}", float(rng.integers(1, 6)) if business else 3.0)
        for user, probability in enumerate(rating_probabilities)
        for business in range(30)
        if rng.random() < probability
    ]
    matrix = pd.DataFrame(rows).pivot(index=0, columns=1, values=2)
    co_rating_counts = matrix.notna().astype(int).T @ matrix.notna().astype(int)
    expected = [
        (left, right, co_rating_counts.at[left, right], corr)
        for (left, right), corr in matrix.corr(min_periods=min_common)
        .round(9)
        .stack()
        .items()
        if left != right and corr > 0
    ]
    ratings_df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    requested_df = (
        ratings_df.where(ratings_df.business_id.isin(asked)) if asked else None
    )
    actual_df = positive_similarities(ratings_df, min_common, block_size, requested_df)
    assert len(expected) > 200
    assert_same_rows(
        actual_df, [pair for pair in expected if not asked or pair[0] in asked]
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_recommends_ranked_unrated_businesses_for_each_user(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    ratings = load(tables_dir, "ratings")
    recommendations = collaborative.recommend_unrated_businesses(
        spark, tables_dir
    ).toPandas()
    assert recommendations.merge(ratings, on=["user_id", "business_id"]).empty
    assert not recommendations.duplicated(["user_id", "business_id"]).any()

    num_unrated = (
        ratings.business_id.nunique() - ratings.groupby("user_id").business_id.nunique()
    )
    expected_counts = num_unrated[num_unrated > 0].clip(upper=10)
    assert (
        recommendations.groupby("user_id").size().to_dict() == expected_counts.to_dict()
    )
    by_score = recommendations.sort_values(
        ["score", "business_id"], ascending=[False, True]
    )
    assert (by_score.groupby("user_id").cumcount() + 1 == by_score.list_position).all()
    if tables == "sample_tables":
        business_means = ratings.groupby("business_id").stars.mean()
        assert business_means[recommendations.business_id].mean() > ratings.stars.mean()
