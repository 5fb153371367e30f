"""Profile feature columns before model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.joins import build_label_grid, union_all

# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot a feature table to long format: (*id_cols, feature, value).

    ``feature`` is an integer index, because grouping this many rows by name would be much slower.
    """
    values = F.array(*(F.col(name).cast("double") for name in features))
    return df.select(*id_cols, F.posexplode(values).alias("feature", "value"))


def _with_feature_names(report: DataFrame, features: Sequence[str]) -> DataFrame:
    return report.withColumn("feature", F.lit(list(features))[F.col("feature")])


def screen_features(
    training: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's null count, range, mean, stddev and correlation with stars.

    These cover ``training``; the null count and mean of ``scoring`` are included for comparison.
    """
    is_missing = F.isnull("value")
    unpivoted = union_all(
        [
            _unpivot_features(training, features, "stars").withColumn(
                "is_missing", is_missing
            ),
            _unpivot_features(scoring, features).select(
                "feature",
                F.col("value").alias("pair_value"),
                is_missing.alias("pair_is_missing"),
            ),
            build_label_grid(training.sparkSession, feature=range(len(features))),
        ]
    )
    value = F.col("value")
    label = F.when(value.isNotNull(), F.col("stars"))
    has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = F.try_divide(
        F.covar_pop(value, label), F.stddev_pop(value) * F.stddev_pop(label)
    )
    report = unpivoted.groupBy("feature").agg(
        F.count_if("is_missing").alias("missing_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.stddev_pop(value).alias("stddev_value"),
        F.when(has_variance, correlation).alias("label_correlation"),
        F.count_if("pair_is_missing").alias("pair_missing_count"),
        F.avg("pair_value").alias("pair_mean_value"),
    )
    return _with_feature_names(report, features)


def approximate_quantiles(
    df: DataFrame, key: str, value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return (key, percent_point, value_count, quantile_value) from a mergeable sketch per key."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.groupBy(key)
        .agg(
            F.count(value).alias("value_count"),
            F.percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent_point")
        )
        .select(
            key,
            "percent_point",
            "value_count",
            F.get("quantiles", "index").alias("quantile_value"),
        )
    )


def feature_quantiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles per feature; null if a feature has no non-null values."""
    label_grid = build_label_grid(df.sparkSession, feature=range(len(features)))
    unpivoted = union_all([_unpivot_features(df, features), label_grid])
    report = approximate_quantiles(unpivoted, "feature", F.col("value"), percentiles)
    return _with_feature_names(report, features)
