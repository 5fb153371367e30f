"""Identify deliveries by content fingerprint so that none is double-counted or skipped."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ratingflow.filesystem import HadoopPath
from ratingflow.operators.joins import union_all

log = logging.getLogger(__name__)


class ChangedDeliveryError(ValueError):
    """Raised when a registered delivery name is reused with different content."""


@dataclass(frozen=True)
class Delivery:
    """The content fingerprint of a set of tables and the number of batches to split them into."""

    fingerprint: str
    batches: int

    def batch_name(self, batch_index: int) -> str:
        return f"{self.fingerprint} part {batch_index}"


def fingerprint(tables: Sequence[DataFrame]) -> str:
    """Compute a digest of the tables' rows that is independent of row order and file layout."""

    def hash_rows(table_index: int, df: DataFrame) -> DataFrame:
        columns = [
            (
                F.map_entries(field.name)
                if isinstance(field.dataType, MapType)
                else F.col(field.name)
            )
            for field in df.schema
        ]
        row_hash = F.xxhash64(F.lit(table_index), *columns, *map(F.isnull, columns))
        return df.select(row_hash.cast("decimal(19,0)").alias("hash"))

    hashes = union_all(
        [hash_rows(*indexed_table) for indexed_table in enumerate(tables)]
    )
    return _digest(
        str(tuple(hashes.agg(F.count("*"), F.sum("hash").cast("string")).first()))
    )


def resolve_delivery_name(spark: SparkSession, folder: str, name: str | None) -> str:
    """Return ``name`` if provided, otherwise the fully qualified path of ``folder``."""
    return name or str(HadoopPath(spark, folder))


def register_delivery(
    output: str, name: str, tables: Sequence[DataFrame], num_batches: int
) -> Delivery:
    """Register a delivery of log rows under ``output`` before its first batch is applied.

    Previously registered content keeps its original batch count, ignoring ``num_batches``. Reusing
    ``name`` for different content is rejected, since it may contain rows already counted.
    """
    spark = tables[0].sparkSession
    content_hash = fingerprint(tables)
    registry_dir = HadoopPath(spark, f"{output}/deliveries")
    if (
        _get_or_create_record(registry_dir / f"name-{_digest(name)}", content_hash)
        != content_hash
    ):
        raise ChangedDeliveryError(
            f"{name} has changed since it was applied to {output}; "
            "if it holds only new rows, give the delivery a name of its own"
        )
    batch_count_path = registry_dir / f"cut-{content_hash}"
    if batch_count_path.exists():
        log.warning(
            "%s was delivered before; only batches that are missing are applied", name
        )
    return Delivery(
        content_hash, int(_get_or_create_record(batch_count_path, str(num_batches)))
    )


def _get_or_create_record(path: HadoopPath, text: str) -> str:
    """Return the contents of ``path``, first creating it with ``text`` if it doesn't exist."""
    if not path.exists():
        path.create_text(text)
    return path.read_text()


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]
