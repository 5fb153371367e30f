"""Test correctness and partition balance when one hot key holds a third or more of the rows."""

import pytest
from pyspark.sql import functions as F

from ratingflow.operators.joins import balanced_join, top_n_per_group
from ratingflow.operators.timeline import totals_as_of, with_slices
from ratingflow.streaming.job import StreamJob
from ratingflow.streaming.replay import replay_table
from tests.support import executed_plan, session_settings

ROW_COUNT = 60_000

# Scale down the thresholds so Spark treats the test data as large, and disable auto-broadcast.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    return spark.range(ROW_COUNT, numPartitions=8).select(
        "id", key.cast("string").alias("key")
    )


def test_balanced_join_splits_hot_key_between_aggregations_on_join_key(spark, skewed):
    def get_join_plan(join_fn):
        padded_df = skewed.withColumn("noise", F.sha2(F.col("id").cast("string"), 256))
        joined_df = join_fn(padded_df, skewed.groupBy("key").count(), "key", "left")
        return executed_plan(
            joined_df.groupBy("key").agg(F.max("noise"), F.sum("count"))
        )

    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in get_join_plan(balanced_join)
        assert "skew=true" not in get_join_plan(type(skewed).join)


def test_balanced_join_splits_hot_key_in_micro_batch(spark, skewed, tmp_path):
    plans = []

    class Lookup(StreamJob):
        def store(self, batch, df):
            plans.append(
                executed_plan(balanced_join(df, df.groupBy("key").count(), "key"))
            )

        def read(self):
            return plans

    padded_df = skewed.withColumn("noise", F.sha2(F.col("id").cast("string"), 256))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        (plan,) = replay_table(Lookup(spark, str(tmp_path)), padded_df, F.lit(0))
    assert "skew=true" in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_balanced_join_matches_standard_join(spark, how):
    left = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, x string"
    )
    right = spark.createDataFrame(
        [(1, 7), (1, 8), (3, 9), (None, 0)], "key bigint, y int"
    )
    actual_df = balanced_join(left, right, "key", how)
    expected_df = left.join(right, "key", how)
    assert sorted(map(str, actual_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = executed_plan(top_n_per_group(skewed, "key", ["id"], 3, "rank"))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize(
    "time", ["id", "0", "if(id < 59000, 5, id)", "cast(null as int)"]
)
def test_slice_sizes_are_bounded_with_skewed_timestamps(spark, skewed, time):
    events_df = skewed.select("key", F.expr(time).alias("time"), "id")
    sizes = (
        with_slices(events_df, ["key"], "time", "id")
        .groupBy("key", "_slice", "_part")
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < ROW_COUNT / 16


def test_totals_accumulate_across_slices_and_exclude_current_timestamp(spark):
    # A single key with 100 rows per timestamp.
    df = spark.range(ROW_COUNT).select(
        "id", F.lit("k").alias("key"), F.expr("id div 100 AS time")
    )
    totals = totals_as_of(
        df, df.withColumn("n", F.lit(1)), ["key"], "time", "id", ["n"]
    )
    assert totals.count() == ROW_COUNT
    assert totals.where(
        ~F.col("n").eqNullSafe(F.nullif(F.col("time") * 100, F.lit(0)))
    ).isEmpty()
