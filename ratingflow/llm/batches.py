"""Vectorised work on texts inside tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", scale: int = 1
) -> Iterator[pa.RecordBatch]:
    """Cut batches to ``scale`` times ``SLICE_BYTES`` of ``column``, and as many ``SLICE_ROWS``.

    A longer value gets a slice of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        ends, start = np.cumsum(sizes), 0
        while start < len(batch):
            limit = ends[start] - sizes[start] + scale * SLICE_BYTES
            stop = np.clip(
                ends.searchsorted(limit, "right"), start + 1, start + scale * SLICE_ROWS
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_arrow_column(
    rows: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    added: str,
    column: str = "text",
    scale: int = 1,
) -> DataFrame:
    """Replace the non-null ``column`` by the columns ``added``, which ``compute`` makes from it.

    ``compute`` gets a slice of values and returns one array per added column, each as long.
    """
    fields = StructType.fromDDL(added)
    kinds = to_arrow_schema(fields).types
    carried = rows.drop(column).schema
    carried_names = carried.names
    names = [*carried.names, *fields.names]

    def run(batches):
        for part in slice_batches(batches, column, scale):
            results = zip(compute(part[column]), kinds, strict=True)
            arrays = [pa.array(values, kind) for values, kind in results]
            yield pa.record_batch(
                [*part.select(carried_names).columns, *arrays], names=names
            )

    return rows.mapInArrow(run, StructType([*carried, *fields]))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, split at ASCII white space, as one sequence.

    ``codes`` point into ``vocabulary`` and ``owners`` to the texts; ``counts`` is per text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        pieces = pc.ascii_split_whitespace(texts)
        flat = pieces.flatten()
        is_word = pc.greater(pc.binary_length(flat), 0)
        encoded = flat.filter(is_word).dictionary_encode()
        owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
        counts = np.bincount(owners, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), owners, counts)

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each of its words."""
        return np.bincount(self.owners, per_word, len(self.counts))

    def spread(self, per_entry: pa.Array) -> np.ndarray:
        """Per word, a value given for each entry of the vocabulary."""
        return per_entry.to_numpy(zero_copy_only=False)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 step: a one-to-one map of 64-bit integers that looks random."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(
    values: np.ndarray, owners: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``width`` consecutive 64-bit values with one owner."""
    count = max(len(values) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes ^ values[offset : offset + count])
    starts = np.flatnonzero(owners[:count] == owners[width - 1 :])
    return starts, hashes[starts]


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """0 to ``count - 1`` for each of the counts, as one sequence."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )
