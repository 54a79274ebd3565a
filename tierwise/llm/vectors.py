"""Embedding quantization, size-bounded vector blocks, and exact inner products."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    sqrt,
    transform,
    when,
)

from tierwise.llm.arrays import flatten_lists
from tierwise.operators.ranking import number_rows
from tierwise.sources.scratch import materialize

BLOCK_ROWS = 4096
BLOCK_COMPONENTS = 1 << 22
LONG = np.iinfo(np.int64)


def quantize(
    embeddings: DataFrame, scale: float = 64, keep: Sequence[str] = ()
) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` as ``floor(embedding * scale)``.

    Returns ``vec_id``, ``vector`` and the ``keep`` columns. Rows with a null id, a null vector, or
    a null or non-finite component are dropped. A finite component that overflows a long after
    scaling fails the job instead of being clamped.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        overflow_error = raise_error("A scaled component does not fit in a long")
        return when(in_range, floor(scaled)).otherwise(overflow_error)

    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    return embeddings.where(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        transform(vector, quantize_component).alias("vector"),
        *keep
    )


def compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum Euclidean norm."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    count, max_width, max_norm = vectors.agg(
        F.count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()
    return count, max_width or 0, max_norm or 0.0


def max_rows_per_block(width: int) -> int:
    """Return how many vectors of dimension ``width`` fit in ``BLOCK_COMPONENTS`` (minimum 1)."""
    return max(1, BLOCK_COMPONENTS // max(width, 1))


def iter_blocks(vectors: DataFrame, block_rows: int) -> Iterator[pa.RecordBatch]:
    """Yield all rows in Arrow batches of up to ``block_rows``, capped by ``max_rows_per_block``."""
    materialized = materialize(vectors.withColumn("tie", monotonically_increasing_id()))
    numbered = number_rows(materialized, ["vec_id", "tie"], "place")
    count, width, _ = compute_vector_stats(numbered)
    block_size = min(block_rows, max_rows_per_block(width))
    for start in range(1, count + 1, block_size):
        block = numbered.where(col("place").between(start, start + block_size - 1))
        yield pa.concat_batches(block.select(*vectors.columns).toArrow().to_batches())


@dataclass(frozen=True)
class Vectors:
    """A batch of integer vectors, with one row of ``components`` per id."""

    ids: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int | None = None) -> "Vectors":
        """Build from an Arrow batch, truncating or zero-padding each ``vector`` to ``width``.

        ``width`` defaults to the largest dimension in the batch.
        """
        values, offsets = flatten_lists(batch["vector"])
        positions = np.arange(
            np.diff(offsets).max(initial=0) if width is None else width
        )
        has_value = positions < np.diff(offsets)[:, None]
        components = np.zeros(has_value.shape, np.int64)
        components[has_value] = values.to_numpy()[
            (offsets[:-1, None] + positions)[has_value]
        ]
        return cls(batch["vec_id"].to_numpy(), components)

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, index: slice | np.ndarray) -> "Vectors":
        return Vectors(self.ids[index], self.components[index])

    @property
    def width(self) -> int:
        return self.components.shape[1]

    @cached_property
    def floats(self) -> np.ndarray:
        return self.components.astype(float)

    @cached_property
    def greatest_norm(self) -> float:
        return math.sqrt(np.einsum("ij,ij->i", self.floats, self.floats).max(initial=0))

    def scores(self, other: "Vectors") -> tuple[np.ndarray, np.ndarray]:
        """Return the matrix of exact inner products and a mask of the pairs whose ids differ.

        Raises OverflowError if the inner product of any such pair does not fit in a long.
        """
        ids_differ = self.ids[:, None] != other.ids
        upper_bound = self.greatest_norm * other.greatest_norm
        if upper_bound < 2**52:
            return (self.floats @ other.floats.T).astype(np.int64), ids_differ
        if upper_bound < 2**62:
            return self.components @ other.components.T, ids_differ
        products = (
            self.components.astype(object)
            @ other.components.astype(object).T
            * ids_differ
        )
        if not LONG.min <= products.min() <= products.max() <= LONG.max:
            raise OverflowError(
                "An inner product does not fit in a long; use a smaller scale"
            )
        return products.astype(np.int64), ids_differ
