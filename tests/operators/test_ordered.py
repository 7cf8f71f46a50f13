"""Bucketed window operators match a single window partitioned by key."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, floor, row_number

from fleetsentry.operators import ranking
from fleetsentry.operators.ordered import (
    with_lookback_columns,
    with_preceding_aggregates,
)
from fleetsentry.operators.quantiles import exact_percentiles
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(2)
    rows = [
        (key, position, rng.choice([None, *range(-20, 20)]))
        for key, size in {"hot": 600, "sparse": 40, "lone": 1}.items()
        for position in rng.sample(range(-500, 500), size)
    ]
    return make_df(spark, "key string, place bigint, value bigint", rows)


@pytest.mark.parametrize(("rows", "width"), [(1, 10), (7, 10), (7, 100), (7, 5000)])
def test_lookback_spans_buckets_of_any_size(series, rows, width):
    def build_columns(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-rows, -1))}

    actual_df = with_lookback_columns(
        series, ["key"], "place", floor(series.place / width), rows, build_columns
    )

    expected_df = series.withColumns(
        build_columns(Window.partitionBy("key").orderBy("place"))
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize("ties", [False, True])
def test_preceding_aggregates_accumulate_across_buckets(series, ties):
    order_col = floor(col("place") / 5) if ties else col("place")
    aggregates = {
        agg_name: (agg_name, col("value")) for agg_name in ("sum", "min", "max")
    }

    actual_df = with_preceding_aggregates(
        series, ["key"], [order_col], floor(series.place / 50), aggregates, ties
    )

    preceding_window = (
        Window.partitionBy("key")
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = {
        agg_name: expr(f"{agg_name}(value)").over(preceding_window)
        for agg_name in aggregates
    }
    assert_same_rows(
        collect_rows(actual_df),
        collect_rows(series.withColumns(expected_columns).fillna(0, ["sum"])),
    )


@pytest.mark.parametrize("limit", [3, 5000])
def test_top_n_matches_row_number_for_oversized_groups(series, limit, monkeypatch):
    monkeypatch.setattr(ranking, "GROUP_ROWS", 50)
    order_by = [desc_nulls_last("value"), "place"]

    actual_df = ranking.top_n_per_key(series, ["key"], order_by, limit, "n")

    key_window = Window.partitionBy("key").orderBy(*order_by)
    ranked_df = series.withColumn("n", row_number().over(key_window))
    assert_same_rows(
        collect_rows(actual_df), collect_rows(ranked_df.filter(col("n") <= limit))
    )


def test_range_buckets_stay_under_twice_target_size(series, monkeypatch):
    monkeypatch.setattr(ranking, "GROUP_ROWS", 50)
    bucket_sizes = (
        ranking.with_range_buckets(series, ["key"], ["place"])
        .groupBy("key", "piece")
        .count()
    )
    assert max(collect_sorted_values(bucket_sizes, "count")) < 100


@pytest.mark.parametrize("bin_width", [1, 7, 1000])
def test_percentiles_are_exact(series, bin_width):
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    non_null_df = series.dropna()

    actual = collect_rows(
        exact_percentiles(non_null_df, ["key"], "value", bin_width, percentiles)
    )

    pairs = collect_sorted_values(non_null_df, "key", "value")
    assert {row["key"] for row in actual} == {key for key, _ in pairs}
    for row in actual:
        sorted_values = [value for key, value in pairs if key == row["key"]]
        for name, percentile in percentiles.items():
            assert (
                row[name]
                == sorted_values[math.ceil(len(sorted_values) * percentile / 100) - 1]
            )
