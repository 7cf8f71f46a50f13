"""DataFrame utilities shared across operators."""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, xxhash64

from fleetsentry.llm.arrays import iter_bounded_slices

_MAX_ID = 2**63 - 1
_HASH_RANGE = 2**52
_OVERSAMPLING_FACTOR = 4


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int,
    max_rows: int | None = None,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to size-limited batches of string or binary values.

    Nulls are passed as empty values. The UDF is marked non-deterministic only to stop Spark from
    evaluating it twice when its result is used in a filter.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
            for row_slice in iter_bounded_slices(sizes, max_bytes, max_rows):
                yield func(values[row_slice].fill_null(""))

    return arrow_udf(apply, return_type).asNondeterministic()


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields of `struct` as columns, replacing any columns with the same names."""
    nested = df.select(F.struct("*").alias("row"), struct.alias("added"))
    return unnest(nested, {name: col("added")[name] for name in field_names})


def unnest(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Flatten the `row` struct, with `new_columns` appended or replacing fields of the same name.

    Operators nest the caller's columns in `row` to avoid name collisions with their own columns.
    """
    fields = df.schema["row"].dataType.names
    existing = {name.lower(): col("row")[name].alias(name) for name in fields}
    updates = {name.lower(): column.alias(name) for name, column in new_columns.items()}
    return df.select(*(existing | updates).values())


def id_nulls_last(column_name: str) -> Column:
    """Cast an id column to long, replacing nulls with the maximum value so they sort last."""
    return coalesce(col(column_name).cast("long"), lit(_MAX_ID))


def document_key() -> list[Column]:
    """Return a composite key (`doc`, `version`) that tolerates a null or duplicate `doc_id`."""
    return [id_nulls_last("doc_id").alias("doc"), xxhash64("text").alias("version")]


def estimate_partition_count(
    spark: SparkSession, total_size: int | None, partition_size: int
) -> int:
    """Return the number of partitions needed for `total_size`, at least the default parallelism."""
    return max(
        math.ceil((total_size or 0) / partition_size),
        spark.sparkContext.defaultParallelism,
    )


def bounded_sample(df: DataFrame, key: Column | str, limit: int) -> DataFrame:
    """Sample up to `limit` rows with the smallest hashes of `key`, regardless of partitioning."""
    hash_fraction = pmod(xxhash64(key), lit(_HASH_RANGE)) / _HASH_RANGE
    candidates = df.filter(
        hash_fraction < _OVERSAMPLING_FACTOR * limit / max(df.count(), 1)
    )
    return candidates.orderBy(hash_fraction).limit(limit)
