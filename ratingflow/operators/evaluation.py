"""Evaluate predictions against actual star ratings.

Only rows with non-null stars and a finite prediction are scored. Values are not clipped or rounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.scores import (
    ERROR_BUCKETS,
    absolute_error,
    blend_scores,
    bucket_counts,
    error_bucket,
    is_finite,
    rmse,
    squared_error,
)
from ratingflow.operators.cold_start import SEGMENTS, with_segment
from ratingflow.operators.joins import build_label_grid, union_all

CONTROL = "control"
CANDIDATE = "candidate"


def is_scorable(prediction_col: str) -> Column:
    return F.col("stars").isNotNull() & is_finite(F.col(prediction_col))


def with_residuals(df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Filter to scorable rows and add the absolute error, squared error and error bucket."""
    score = F.col(prediction_col)
    stars = F.col("stars")
    return df.where(is_scorable(prediction_col)).withColumns(
        {
            "absolute_error": absolute_error(score, stars),
            "squared_error": squared_error(score, stars),
            "error_bucket": F.lit(list(ERROR_BUCKETS))[error_bucket(score, stars)],
        }
    )


def compute_error_metrics(
    df: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Return one row with the scored and skipped row counts, RMSE and MAE."""
    return df.agg(*_error_metric_aggregates(prediction_col))


def _error_metric_aggregates(prediction_col: str) -> list[Column]:
    score = F.when(is_scorable(prediction_col), F.col(prediction_col))
    stars = F.col("stars")
    return [
        F.count(score).alias("scored_count"),
        F.count_if(score.isNull()).alias("skipped_count"),
        rmse(score, stars).alias("rmse"),
        F.avg(absolute_error(score, stars)).alias("mae"),
    ]


def error_histogram(
    df: DataFrame, prediction_col: str = "prediction", **global_aggs: Column
) -> DataFrame:
    """Return (error_bucket, n) for all five buckets, with any ``global_aggs`` on every row."""
    totals = df.where(is_scorable(prediction_col)).agg(
        *bucket_counts(F.col(prediction_col), F.col("stars")),
        *(aggregate.alias(name) for name, aggregate in global_aggs.items()),
    )
    buckets = [
        F.struct(F.lit(label).alias("error_bucket"), F.col(f"n_{index}").alias("n"))
        for index, label in enumerate(ERROR_BUCKETS)
    ]
    return totals.select(F.inline(F.array(*buckets)), *global_aggs)


def validation_report(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return the error histogram with the RMSE of the model and of a training-mean baseline."""
    stars = F.col("stars")
    return error_histogram(
        scored.withColumn("baseline", training.agg(F.avg("stars")).scalar()),
        pair_count=F.count("*"),
        rmse=rmse(F.col("prediction"), stars),
        baseline_rmse=rmse(F.col("baseline"), stars),
    )


def compare_predictors(
    df: DataFrame, predictors: Mapping[str, Column], *group_cols: str
) -> DataFrame:
    """Return the ``compute_error_metrics`` metrics per predictor and group in a single pass."""
    score_cols = (score.alias(name) for name, score in predictors.items())
    scores = df.select(*group_cols, "stars", *score_cols)
    unpivoted = scores.unpivot(
        [*group_cols, "stars"], list(predictors), "model", "prediction"
    )
    return unpivoted.groupBy("model", *group_cols).agg(
        *_error_metric_aggregates("prediction")
    )


def error_by_segment(
    df: DataFrame,
    businesses: DataFrame,
    users: DataFrame,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute error metrics per cold-start segment, including empty segments."""
    segmented = with_segment(df.where(is_scorable(prediction_col)), businesses, users)
    return (
        union_all([segmented, build_label_grid(df.sparkSession, segment=SEGMENTS)])
        .groupBy("segment")
        .agg(
            F.count("stars").alias("n"),
            rmse(F.col(prediction_col), F.col("stars")).alias("rmse"),
            F.avg(prediction_col).alias("mean_score"),
            F.avg("stars").alias("mean_stars"),
        )
    )


def blend_weight_sweep(
    df: DataFrame, tree_col: str, cf_col: str, tree_percents: Sequence[int]
) -> DataFrame:
    """Compute the blend's RMSE for each tree model weight in a single pass.

    ``is_best`` marks the lowest RMSE, rounded to nine decimals. Ties go to the blend with the
    lowest collaborative filtering weight.
    """

    def evaluate_weight(percent: int) -> Column:
        error = rmse(
            blend_scores(F.col(tree_col), F.col(cf_col), percent / 100), F.col("stars")
        )
        return F.struct(F.lit(percent).alias("tree_percent"), error.alias("rmse"))

    def ranking_key(trial: Column) -> Column:
        return F.struct(
            -F.round(trial["rmse"], 9), trial["tree_percent"].alias("tree_percent")
        )

    best_percent = F.array_max(F.transform("trials", ranking_key))["tree_percent"]
    return (
        df.where(is_scorable(tree_col))
        .agg(
            F.count("*").alias("n"),
            F.array(*map(evaluate_weight, tree_percents)).alias("trials"),
        )
        .select("n", best_percent.alias("best"), F.inline("trials"))
        .withColumn("is_best", F.col("tree_percent") == F.col("best"))
        .select("tree_percent", "n", "rmse", "is_best")
    )


def compare_arms(requests: DataFrame, prediction_col: str) -> DataFrame:
    """Run Welch's t-test of candidate against control; a negative statistic favours the candidate.

    The unit of randomization is the user, not the request, so each user contributes their mean
    squared error. Requests are deduplicated, and users exposed to both arms are excluded.
    """
    user_losses = (
        requests.where(
            is_scorable(prediction_col) & F.col("arm").isin(CONTROL, CANDIDATE)
        )
        .select(
            "request_id",
            "user_id",
            (F.col("arm") == CANDIDATE).alias("is_candidate"),
            squared_error(F.col(prediction_col), F.col("stars")).alias("loss"),
        )
        .distinct()
        .groupBy("user_id")
        .agg(
            F.when(~F.bool_or("is_candidate"), F.avg("loss")).alias(CONTROL),
            F.when(F.bool_and("is_candidate"), F.avg("loss")).alias(CANDIDATE),
        )
    )
    arms = (CONTROL, CANDIDATE)
    variance = sum(F.try_divide(F.var_samp(arm), F.count(arm)) for arm in arms)
    difference = F.col("candidate_loss") - F.col("control_loss")
    return user_losses.agg(
        *(F.count(arm).alias(f"{arm}_users") for arm in arms),
        *(F.avg(arm).alias(f"{arm}_loss") for arm in arms),
        F.sqrt(variance).alias("standard_error"),
    ).withColumn("t_statistic", F.try_divide(difference, "standard_error"))
