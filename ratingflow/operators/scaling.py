"""Min-max scaling with ranges fitted on one dataset and reusable on others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureRanges:
    """The minimum and maximum of each feature; both are None if it has no non-null values.

    Unlike MLlib's scaler, this preserves nulls and maps a constant feature to 0 instead of 0.5.
    """

    bounds: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def learn(cls, df: DataFrame, features: Sequence[str]) -> FeatureRanges:
        min_max = [
            F.array(F.min(name), F.max(name)).cast("array<double>") for name in features
        ]
        return cls(dict(zip(features, map(tuple, df.agg(*min_max).first()))))

    def scaled(self, feature: str) -> Column:
        """Scale the feature so its fitted range maps to [0, 1], without clipping."""
        min_value, max_value = self.bounds[feature]
        if min_value is None:
            return F.lit(None).cast("double")
        return (F.col(feature) - min_value) / ((max_value - min_value) or 1.0)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {feature: self.scaled(feature) for feature in self.bounds}
        )
