"""Exact percentiles per key, without collecting all of a key's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, floor, inline, lit, struct, when

from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bin_width: int,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the named `percentiles` of an integer column per key, using the nearest-rank method.

    Each result is the value at the 1-based rank ceil(n * percent / 100). The first pass builds a
    histogram with bins of `bin_width` and finds the bin containing each target rank. The second
    pass sorts only the distinct values in those bins.
    """
    binned = df.select(*keys, value_col, floor(col(value_col) / bin_width).alias("bin"))
    key_window = Window.partitionBy(*keys)
    target_ranks = [
        struct(
            lit(name).alias("name"), ceil(col("total") * percent / 100).alias("place")
        )
        for name, percent in percentiles.items()
    ]
    target_bins = materialize(
        binned.groupBy(*keys, "bin")
        .count()
        .withColumn(
            "before", F.sum("count").over(key_window.orderBy("bin")) - col("count")
        )
        .withColumn("total", F.sum("count").over(key_window))
        .select("*", inline(array(*target_ranks)))
        .withColumn("place", col("place") - col("before"))
        .filter(col("place").between(1, col("count")))
        .select(*keys, "bin", "name", "place")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "name").orderBy(value_col)
    )
    return (
        lookup_join(binned, target_bins, [*keys, "bin"], [value_col])
        .groupBy(*keys, "name", "place", value_col)
        .count()
        .withColumn("reached", cumulative_count)
        .filter(col("reached") >= col("place"))
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(col("name") == name, col(value_col))).alias(name)
                for name in percentiles
            )
        )
    )
