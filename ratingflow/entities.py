"""Entity types (user and business) and row sets (training ratings and scoring pairs)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Entity:
    """An entity type, defined by its name, id column and feature column prefix."""

    kind: str
    key: str
    prefix: str

    @property
    def code(self) -> str:
        """Name of the integer-encoded id column."""
        return f"{self.kind}_code"

    @property
    def offset(self) -> str:
        """Name of the bias column: the entity's typical offset from the mean rating."""
        return f"{self.prefix}_offset"

    @property
    def cold_flag(self) -> str:
        """Name of the cold-start flag column, which is true when the id has no profile."""
        return f"cold_{self.kind}"


USER = Entity("user", "user_id", "u")
BUSINESS = Entity("business", "business_id", "b")
ENTITIES = (USER, BUSINESS)
ENTITY_KEY = ("entity_kind", "entity_id")

TRAIN = "train"
PAIRS = "pairs"
ROW_KEY = ("row_set", "row_id")


def unpivot_by_entity(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot each row to one (entity_kind, entity_id, *columns) row per non-null entity id.

    This lets users and businesses be processed together in a single scan and shuffle.
    """
    key_structs = [
        F.struct(
            F.lit(entity.kind).alias("entity_kind"),
            F.col(entity.key).alias("entity_id"),
        )
        for entity in ENTITIES
    ]
    return df.select(F.inline(F.array(*key_structs)), *columns).where(
        F.col("entity_id").isNotNull()
    )


def pivot_by_entity(
    unpivoted_df: DataFrame, row_key: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Invert ``unpivot_by_entity``: one row per ``row_key``, with u_NAME and b_NAME per value."""
    aggregations = [
        F.max(F.when(F.col("entity_kind") == entity.kind, value)).alias(
            f"{entity.prefix}_{name}"
        )
        for entity in ENTITIES
        for name, value in values.items()
    ]
    return unpivoted_df.groupBy(*row_key).agg(*aggregations)


def union_ratings_and_pairs(
    ratings: DataFrame, pairs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union ratings and pairs into one DataFrame of (row_set, row_id, *columns)."""

    def with_row_key(df: DataFrame, row_set: str, id_col: str) -> DataFrame:
        return df.select(
            F.lit(row_set).alias("row_set"), F.col(id_col).alias("row_id"), *columns
        )

    return with_row_key(ratings, TRAIN, "rating_id").unionByName(
        with_row_key(pairs, PAIRS, "pair_id")
    )
