"""Tests that training is reproducible across Spark applications with different core and file counts."""

from concurrent.futures import ProcessPoolExecutor
from dataclasses import replace
from multiprocessing import get_context

from ratingflow.models.boosted_trees import ModelInputs, fit_rating_model
from ratingflow.models.settings import QUICK_SETTINGS
from ratingflow.session import build_session
from tests.support import assert_same_rows

# Sample both rows and features to expose any dependence on partitioning.
FEATURE_SAMPLING_CONFIG = replace(
    QUICK_SETTINGS, tree_count=3, max_depth=3, min_leaf_rows=5, feature_fraction=0.5
)


def predictions_of_new_application(cores, files, path):
    spark_conf = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.log.level": "ERROR",
    }
    with build_session("ratingflow-layout", f"local[{cores}]", spark_conf) as spark:
        stars_expr = "id % 50 / 25 + id % 7 / 7 + hash(id) / 2e9 AS stars"
        ids_df = spark.range(3_000, numPartitions=files)
        ids_df.selectExpr(
            "id", "id % 7 AS visits", "id % 50 AS count", stars_expr
        ).write.parquet(path)
        df = spark.read.parquet(path)
        model = fit_rating_model(
            df, FEATURE_SAMPLING_CONFIG, ModelInputs(("visits", "count"))
        )
        return list(map(tuple, model.predict(df).select("id", "prediction").collect()))


def test_predictions_match_across_core_and_file_counts(tmp_path):
    paths = [str(tmp_path / name) for name in ("one", "many")]
    with ProcessPoolExecutor(2, get_context("spawn")) as pool:
        two_core_rows, four_core_rows = pool.map(
            predictions_of_new_application, (2, 4), (1, 9), paths
        )
    assert len({prediction for _, prediction in two_core_rows}) > 8
    assert_same_rows(two_core_rows, four_core_rows)
