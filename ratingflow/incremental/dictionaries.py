"""Persisted id dictionaries. They are append-only, so a fitted model's codes stay valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.entities import ENTITY_KEY, unpivot_by_entity
from ratingflow.operators.id_codes import with_dense_codes
from ratingflow.sources.batch_tables import AppendTable


class IdDictionaries:
    """Mappings from user and business ids to dense integer codes."""

    SCHEMA = "entity_kind string, entity_id string, id_code bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, self.SCHEMA)

    def extend(self, df: DataFrame) -> None:
        """Assign the next available codes to new ids in ``df``. This is idempotent."""
        existing_codes = self.read()
        new_ids = (
            unpivot_by_entity(df)
            .distinct()
            .join(existing_codes, list(ENTITY_KEY), "left_anti")
        )
        batch_name = f"extension-{self._table.batch_count()}"
        self._table.append(batch_name, with_dense_codes(new_ids, taken=existing_codes))

    def read(self) -> DataFrame:
        return self._table.read()
