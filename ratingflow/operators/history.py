"""Point-in-time rating statistics. A row's own and later ratings are excluded to avoid leakage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.entities import (
    ENTITIES,
    ENTITY_KEY,
    Entity,
    unpivot_by_entity,
    pivot_by_entity,
)
from ratingflow.functions.moments import (
    MOMENT_COLUMNS,
    moment_statistics,
    moment_columns,
    sum_moments,
)
from ratingflow.functions.scores import rmse
from ratingflow.operators.timeline import running_totals, totals_as_of

HISTORY_FEATURES = tuple(
    f"{entity.prefix}_prior_{name}"
    for entity in ENTITIES
    for name in ("count", "mean", "stddev")
)


def prior_stats(ratings: DataFrame, entity: Entity) -> DataFrame:
    """For each rating, compute count, mean and stddev of the entity's strictly earlier ratings."""
    events = ratings.select(
        "rating_id", entity.key, "rated_at", *moment_columns(F.col("stars"))
    )
    totals = running_totals(
        events, [entity.key], "rated_at", "rating_id", MOMENT_COLUMNS
    )
    stats = [expr.alias(f"prior_{name}") for name, expr in moment_statistics().items()]
    return totals.select("rating_id", entity.key, *stats)


def _rating_events(ratings: DataFrame) -> DataFrame:
    """Unpivot each rating into user and business events with ``row_id``, ``at`` and moments."""
    return unpivot_by_entity(
        ratings,
        F.col("rating_id").alias("row_id"),
        F.col("rated_at").alias("at"),
        *moment_columns(F.col("stars")),
    )


def stats_as_of(
    requests: DataFrame, ratings: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Return ``key_cols`` and ``HISTORY_FEATURES`` per request, using only earlier ratings."""
    # Wrap the key columns in a struct to avoid column name collisions.
    lookups = unpivot_by_entity(
        requests,
        F.struct(*key_cols).alias("request"),
        F.xxhash64(*key_cols).alias("row_id"),
        F.col(time_col).alias("at"),
    )
    events = _rating_events(ratings)
    totals = totals_as_of(lookups, events, ENTITY_KEY, "at", "row_id", MOMENT_COLUMNS)
    stats = {f"prior_{name}": expr for name, expr in moment_statistics().items()}
    return pivot_by_entity(
        totals.select("request.*", "entity_kind", *MOMENT_COLUMNS), key_cols, stats
    )


def _month_start(time_col: str) -> Column:
    return F.trunc(F.col(time_col).cast("date"), "month").alias("month_start")


def monthly_stats(ratings: DataFrame, entity: Entity) -> DataFrame:
    """Compute monthly and cumulative statistics per entity for each month with ratings."""
    stats = moment_statistics()
    # Each window partition has one row per month, regardless of the number of ratings.
    cumulative_window = Window.partitionBy(entity.key).orderBy("month_start")
    return (
        ratings.where(F.col("rated_at").isNotNull())
        .select(entity.key, _month_start("rated_at"), *moment_columns(F.col("stars")))
        .groupBy(entity.key, "month_start")
        .agg(*sum_moments())
        .select(
            entity.key,
            "month_start",
            stats["count"].alias("month_count"),
            stats["mean"].alias("month_mean"),
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in MOMENT_COLUMNS
            ),
        )
        .withColumns({f"total_{name}": expr for name, expr in stats.items()})
        .drop(*MOMENT_COLUMNS)
    )


def backtest_frozen_vs_updated(ratings: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare the monthly RMSE of frozen and running means from ``cutoff`` (naive UTC) onward.

    Each rating is predicted as the average of its user's and business's mean stars, both as of the
    cutoff (frozen) and as of just before the rating (updated). An entity without history falls
    back to the global mean at the cutoff. If that mean is null, the result is empty.
    """
    cutoff_ts = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    global_mean = (
        ratings.where(F.col("rated_at") < cutoff_ts).agg(F.avg("stars")).scalar()
    )
    events = _rating_events(ratings).withColumns(
        {
            "stars": F.col("stars_sum"),
            "frozen_count": F.when(F.col("at") < cutoff_ts, F.col("rating_count")),
            "frozen_sum": F.when(F.col("at") < cutoff_ts, F.col("stars_sum")),
        }
    )
    measures = ["rating_count", "stars_sum", "frozen_count", "frozen_sum"]
    totals = running_totals(events, ENTITY_KEY, "at", "row_id", measures)
    totals = totals.where(F.col("at") >= cutoff_ts)
    means = {
        "frozen": F.try_divide("frozen_sum", "frozen_count"),
        "updated": F.try_divide("stars_sum", "rating_count"),
    }

    def compute_rmse(name: str) -> Column:
        prediction = (
            F.coalesce(f"u_{name}", "overall") + F.coalesce(f"b_{name}", "overall")
        ) / 2
        return rmse(prediction, F.col("stars")).alias(f"{name}_rmse")

    return (
        pivot_by_entity(totals, ["row_id", "at", "stars"], means)
        .withColumn("overall", global_mean)
        .where(F.col("overall").isNotNull())
        .groupBy(_month_start("at"))
        .agg(F.count("*").alias("n"), *map(compute_rmse, means))
    )
