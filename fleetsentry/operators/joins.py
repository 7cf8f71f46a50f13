"""Equi-joins between a large fact table with skewed keys and a lookup with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

NUM_SALT_BUCKETS = 16
BROADCAST_BYTES = 32 * 2**20


def compute_salt(*columns: Column | str) -> Column:
    """Hash `columns` to a salt in [0, `NUM_SALT_BUCKETS`) that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(NUM_SALT_BUCKETS)).cast("int")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on `keys`, salting by `salt_cols` to distribute each key's fact rows across tasks.

    Both join inputs come directly from a shuffle, so adaptive query execution can further split any
    partition that is still too large. `how` must not preserve unmatched lookup rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted {how} join would repeat unmatched lookup rows.")
    # The planner's broadcast size estimate includes rows replicated by unpivot, but not by explode.
    salts = {f"_salt_{salt}": lit(salt) for salt in range(NUM_SALT_BUCKETS)}
    replicated = lookup.withColumns(salts).unpivot(
        lookup.columns, list(salts), "_copy", "_salt"
    )
    salted = facts.withColumn("_salt", compute_salt(*salt_cols))
    return salted.join(replicated.drop("_copy"), [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df`, serialized as uncompressed JSON, fits within `BROADCAST_BYTES`."""
    row_bytes = octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast a small `lookup` to avoid shuffling `facts`, or fall back to a salted join.

    The size check scans `lookup` an extra time, so it should be materialized. `facts` may be a
    streaming DataFrame.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, salt_cols, how)
