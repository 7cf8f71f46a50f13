"""Double-precision cosine similarity and memory-bounded blockwise comparison of two vector sets."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize

# Upper bound on the rounding error of a matrix product, which varies with a row's position.
ROUNDING_TOLERANCE = 1e-9

_CELLS_PER_BATCH = 2**20


def is_valid_embedding(embedding: Column) -> Column:
    """Check that an embedding is non-null and non-zero, and that all its components are finite."""
    all_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    return coalesce(
        all_finite & exists(embedding, lambda value: value != 0), lit(False)
    )


class Vectors(NamedTuple):
    """Valid vectors of the same dimension, stored as rows of `values` with their L2 `norms`."""

    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Array | pa.ChunkedArray) -> "Vectors":
        """Load a non-empty Arrow array. Scaling by powers of two is exact and prevents overflow."""
        values = (
            pc.list_flatten(embeddings)
            .to_numpy()
            .astype(np.float64)
            .reshape(len(embeddings), -1)
        )
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(values, np.sqrt((values * values).sum(axis=1)))

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        """Return the vectors selected by `rows`."""
        return Vectors(self.values[rows], self.norms[rows])

    def units(self) -> np.ndarray:
        """Return the vectors normalized to unit length."""
        return self.values / self.norms[:, None]

    def cosines(self, other: "Vectors") -> np.ndarray:
        """Return the cosine similarity matrix with `other`, accurate to `ROUNDING_TOLERANCE`."""
        return self.values @ other.values.T / np.outer(self.norms, other.norms)

    def paired_cosines(self, other: "Vectors") -> np.ndarray:
        """Return row-wise cosine similarities. The result for a given pair is deterministic."""
        return (self.values * other.values).sum(axis=1) / (self.norms * other.norms)

    def cosines_around(self, other: "Vectors", threshold: float) -> np.ndarray:
        """Like `cosines`, but recompute values near `threshold` so thresholding is deterministic."""
        similarities = self.cosines(other)
        rows, columns = np.nonzero(
            np.abs(similarities - threshold) < ROUNDING_TOLERANCE
        )
        if len(rows):
            similarities[rows, columns] = self.take(rows).paired_cosines(
                other.take(columns)
            )
        return similarities


def iter_length_masks(embeddings: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield a boolean row mask for each distinct vector dimension."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    return (lengths == length for length in np.unique(lengths))


def iter_row_chunks(n_rows: int, n_columns: int) -> Iterator[np.ndarray]:
    """Yield row indices that split a similarity matrix into chunks of a few megabytes each."""
    step = max(_CELLS_PER_BATCH // max(n_columns, 1), 1)
    return (
        np.arange(start, min(start + step, n_rows)) for start in range(0, n_rows, step)
    )


def compare_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    join_key: str,
    id_column: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Call `compare` on block pairs that cover all query-candidate pairs sharing a `join_key`.

    Both inputs are read twice, first to count rows per key. Each key's rows are hashed on
    `id_column` into blocks of about `block_rows`, so task memory stays bounded even for hot keys.
    """

    def count_blocks(df: DataFrame, block_column: str) -> DataFrame:
        return df.groupBy(join_key).agg(
            ceil(count("*") / block_rows).alias(block_column)
        )

    block_counts = materialize(
        count_blocks(queries, "query_block").join(
            count_blocks(candidates, "row_block"), join_key
        )
    )

    def group_by_block_pair(
        df: DataFrame, block_column: str, other_column: str
    ) -> GroupedData:
        with_counts = lookup_join(df, block_counts, [join_key], [id_column])
        salted = with_counts.withColumn(
            block_column, pmod(xxhash64(id_column), col(block_column))
        )
        replicated = salted.withColumn(
            other_column, explode(sequence(lit(0), col(other_column) - 1))
        )
        return replicated.toDF(*replicated.columns).groupBy(
            join_key, "query_block", "row_block"
        )

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_if_nonempty(
        query_block: pa.Table, candidate_block: pa.Table
    ) -> pa.Table:
        return (
            compare(query_block, candidate_block)
            if query_block and candidate_block
            else empty_result
        )

    query_blocks = group_by_block_pair(queries, "query_block", "row_block")
    candidate_blocks = group_by_block_pair(candidates, "row_block", "query_block")
    return query_blocks.cogroup(candidate_blocks).applyInArrow(
        compare_if_nonempty, schema
    )
