"""Row numbering and top-N selection per group, for groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, spark_partition_id

from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize, materialize_with_metrics
from fleetsentry.operators.ordered import with_preceding_aggregates

# Maximum number of rows per group to sort in a single task.
GROUP_ROWS = 250_000


def _split_oversized_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame | None:
    """Add the range bucket ID `piece`, or return None if no group exceeds `GROUP_ROWS` rows."""
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
    oversized, metrics = materialize_with_metrics(
        group_sizes.filter(col("_rows") > GROUP_ROWS), rows=F.sum("_rows")
    )
    if not metrics["rows"]:
        return None
    flagged = lookup_join(df, oversized, keys, df.columns, "left")
    small_groups = flagged.filter(col("_rows").isNull()).withColumn("piece", lit(0))
    repartitioned = flagged.filter(col("_rows").isNotNull()).repartitionByRange(
        math.ceil(metrics["rows"] / GROUP_ROWS), *keys, *order_by
    )
    # Spark picks range boundaries by random sampling, so materialize to keep bucket IDs stable.
    bucketed = materialize(repartitioned.withColumn("piece", spark_partition_id()))
    return small_groups.unionByName(bucketed).drop("_rows")


def with_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `piece`, a range bucket ID that splits oversized groups.

    `order_by` must be unique within a key. Bucket IDs are non-decreasing in that order.
    """
    bucketed = _split_oversized_groups(df, keys, order_by)
    return df.withColumn("piece", lit(0)) if bucketed is None else bucketed


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add `name`, the 1-based row number per non-null key. `order_by` must be unique per key."""
    bucketed = _split_oversized_groups(df, keys, order_by)
    if bucketed is None:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn(name, row_number().over(window))
    counted = with_preceding_aggregates(
        bucketed, keys, order_by, col("piece"), {name: ("sum", lit(1))}
    )
    return counted.withColumn(name, (col(name) + 1).cast("int")).select(
        *df.columns, name
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in column `name`.

    Spark pushes a small limit below the shuffle, so each task sends only `limit` rows for a hot
    key. Limits too large for that optimization fall back to bucketed row numbering.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit < int(threshold):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn(name, row_number().over(window))
    else:
        ranked = with_row_number(df, keys, order_by, name)
    return ranked.filter(col(name) <= limit)
