"""Tests for streaming jobs with late, duplicate and out-of-order records, and for the online model."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ratingflow.operators.batching import hash_batch_id
from ratingflow.plans import streams, streams_sql
from ratingflow.sources import batch_tables
from ratingflow.sources.tables import SCHEMAS, read_table
from ratingflow.streaming import aggregates
from ratingflow.streaming.replay import replay_table
from tests.odd_rows import edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    load,
    root_mean_square,
    write_tables,
)


def test_median_and_mode_are_independent_of_arrival_order(spark, odd_tables, tmp_path):
    job = aggregates.BusinessRatingStats(spark, str(tmp_path))
    ratings_df = read_table(spark, odd_tables, "ratings")
    result_df = replay_table(job, ratings_df, hash_batch_id(["rating_id"], 4))
    assert job.table.batch_count() == 4
    assert_matches_sql(result_df, streams_sql.LIFETIME_BUSINESS_STATS, odd_tables)


def test_state_is_preserved_across_table_snapshots(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_INTERVAL", 2)
    job = aggregates.UserRatingStats(spark, str(tmp_path))
    ratings_df = read_table(spark, odd_tables, "ratings")
    result_df = replay_table(job, ratings_df, hash_batch_id(["rating_id"], 4))
    assert_matches_sql(result_df, streams_sql.LIFETIME_USER_STATS, odd_tables)


def test_requests_are_deduplicated_across_batches(spark, odd_tables, tmp_path):
    log_df = read_table(spark, odd_tables, "served_scores")
    duplicated_df = log_df.withColumn("copy", F.explode(F.lit([0, 1])))
    batch_id = hash_batch_id(["request_id"], 2) + F.col("copy")
    result_df = replay_table(
        aggregates.DailyError(spark, str(tmp_path)), duplicated_df, batch_id
    )
    assert_matches_sql(result_df, streams_sql.DAILY_ERROR, odd_tables)


def test_streaming_query_updates_table_as_records_arrive(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = aggregates.BusinessRatingStats(spark, f"{tmp_path}/job", scale=[0.5, 1, 1.5])
    stream_df = spark.readStream.schema(SCHEMAS["ratings"]).parquet(str(landing_dir))
    query = job.start(stream_df, every="50 milliseconds")

    def ingest_rating(rating_id, stars):
        rating_df = spark.createDataFrame(
            [(rating_id, "u", "b", stars, None)], SCHEMAS["ratings"]
        )
        rating_df.coalesce(1).write.mode("append").parquet(str(landing_dir))
        query.processAllAvailable()

    try:
        ingest_rating(2, 0.5)
        assert_same_rows(job.read(), [("b", 1, 0.5, 0.0, 0.5, 0.5)])
        ingest_rating(1, 1.5)
        assert_same_rows(job.read(), [("b", 2, 1.0, 0.5, 1.0, 1.5)])
        with pytest.raises(
            StreamingQueryException, match="7.0 stars are not on the rating scale"
        ):
            ingest_rating(3, 7.0)
    finally:
        query.stop()


def test_online_model_beats_mean_baseline(spark, sample_tables):
    scored_pdf = (
        streams.online_model_updates(spark, sample_tables)
        .orderBy("rating_id")
        .toPandas()
    )
    ratings_pdf = load(sample_tables, "ratings").sort_values(
        "rating_id", ignore_index=True
    )
    assert scored_pdf[["rating_id", "stars"]].equals(
        ratings_pdf[["rating_id", "stars"]]
    )
    assert scored_pdf.batch_no.is_monotonic_increasing and set(
        scored_pdf.batch_no
    ) == set(range(5))
    assert scored_pdf.batch_no.value_counts(normalize=True).between(0.17, 0.23).all()
    assert (np.isfinite(scored_pdf.prediction) == (scored_pdf.batch_no > 0)).all()
    request_keys = [scored_pdf.batch_no, ratings_pdf.user_id, ratings_pdf.business_id]
    assert scored_pdf.groupby(request_keys).prediction.nunique().max() == 1
    tail_pdf = scored_pdf[len(scored_pdf) // 2 :]
    assert (
        0.6
        < root_mean_square(tail_pdf.prediction - tail_pdf.stars)
        / tail_pdf.stars.std(ddof=0)
        < 0.9
    )


def test_online_model_scores_batch_before_training_on_it(spark, odd_tables, tmp_path):
    scored = streams.online_model_updates(spark, odd_tables, batches=3)
    scored = scored.orderBy("rating_id").toPandas()
    second_batch_ids = set(scored.rating_id[scored.batch_no == 1])
    ratings = [
        (*r[:3], 5.0 if r[0] in second_batch_ids else r[3], r[4])
        for r in edge_case_rows()["ratings"]
    ]
    relabelled_dir = write_tables(tmp_path, ratings=ratings)
    rescored_df = streams.online_model_updates(spark, relabelled_dir, batches=3)
    new_predictions = rescored_df.orderBy("rating_id").toPandas().prediction
    is_unchanged = np.isclose(scored.prediction, new_predictions, equal_nan=True)
    assert (is_unchanged == (scored.batch_no < 2)).all()
