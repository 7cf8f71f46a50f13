"""Compare sessions, runs, temporal joins and throttling with Python references on random rows.

Timestamps are multiples of 30 seconds, so many rows fall exactly on a tolerance or bucket boundary.
"""

import random
from collections import namedtuple
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fleetsentry.operators.sessions import TwoPhaseAggregate, runs, sessions
from fleetsentry.operators.temporal import (
    TimeTolerance,
    TimedFrame,
    asof_join,
    count_before,
    interval_join,
    prefilter_by_time,
    nearest_join,
)
from fleetsentry.operators.throttle import throttle
from tests.builders import at, make_df
from tests.comparison import collect_rows, collect_sorted_values

Point = namedtuple("Point", "key second id state")

REACHES = [
    TimeTolerance(120),
    TimeTolerance(120, False, False),
    TimeTolerance(3000, include_same=False),
]


def make_random_points(seed: int) -> list[Point]:
    rng = random.Random(seed)
    keys = ["hot"] * 500 + ["warm"] * 80 + ["cold"] * 6
    states = ["a"] * 8 + ["b", None]
    points = [
        Point(key, 30 * rng.randrange(-150, 300), i, rng.choice(states))
        for i, key in enumerate(keys)
    ]
    burst_points = [Point("hot", 900, len(points) + i, "a") for i in range(40)]
    return sorted(points + burst_points)


LEFT = make_random_points(3)
RIGHT = make_random_points(4)
NULL_KEY_OR_TIME_POINTS = [Point(None, 900, -1, None), Point("hot", None, -2, None)]


def make_points_df(spark, points):
    rows = [point._replace(second=at(point.second)) for point in points]
    random.Random(0).shuffle(rows)
    return make_df(
        spark, "key string, event_time timestamp, id bigint, state string", rows
    )


@pytest.fixture
def right(spark):
    return TimedFrame(
        make_points_df(spark, RIGHT + NULL_KEY_OR_TIME_POINTS), row_id="id"
    )


def reference_spans(points, is_boundary):
    spans = []
    for previous, point in zip([None, *points], points):
        if (
            previous is None
            or previous.key != point.key
            or is_boundary(previous, point)
        ):
            spans.append([])
        spans[-1].append(point)
    return spans


def find_points_in_reach(point, tolerance, direction):
    if point in NULL_KEY_OR_TIME_POINTS:
        return []
    distances = [
        (direction * (r.second - point.second), r.id)
        for r in RIGHT
        if r.key == point.key
    ]
    return sorted(
        pair
        for pair in distances
        if tolerance.nearest <= pair[0] * 10**6 <= tolerance.farthest
    )


@pytest.mark.parametrize("gap", [30, 100, 900])
def test_sessions(spark, gap):
    aggregates = {"n": TwoPhaseAggregate(count("*"), F.sum)}
    actual_df = sessions(
        make_points_df(spark, LEFT), ["key"], "event_time", gap, aggregates
    )
    assert collect_sorted_values(actual_df, "key", "first_time", "last_time", "n") == [
        (rows[0].key, at(rows[0].second), at(rows[-1].second), len(rows))
        for rows in reference_spans(LEFT, lambda a, b: b.second - a.second > gap)
    ]


@pytest.mark.parametrize("gap", [None, 60])
def test_runs(spark, gap):
    aggregates = {
        "id": TwoPhaseAggregate(F.min("id"), F.min),
        "n": TwoPhaseAggregate(count("*"), F.sum),
    }
    steady_points = [Point("steady", 60 * i, 1000 + i, "a") for i in range(100)]
    points = sorted(LEFT + steady_points)

    actual_df = runs(
        make_points_df(spark, points),
        ["key"],
        "event_time",
        ["state"],
        gap,
        ["id"],
        aggregates,
    )

    next_times = {a: at(b.second) for a, b in zip(points, points[1:]) if a.key == b.key}
    max_gap = gap or float("inf")
    expected = reference_spans(
        points, lambda a, b: a.state != b.state or b.second - a.second > max_gap
    )
    assert collect_sorted_values(
        actual_df, "id", "n", "state", "last_time", "next_time"
    ) == sorted(
        (
            min(p.id for p in run),
            len(run),
            run[0].state,
            at(run[-1].second),
            next_times.get(run[-1]),
        )
        for run in expected
    )


@pytest.mark.parametrize("reach", REACHES)
@pytest.mark.parametrize(
    ("forward", "row_id"), [(False, "id"), (True, "id"), (False, None)]
)
def test_asof_join(spark, right, reach, forward, row_id):
    left = TimedFrame(
        make_points_df(spark, LEFT + NULL_KEY_OR_TIME_POINTS), row_id=row_id
    )
    actual_df = asof_join(left, right, ["key"], reach, F.min("id"), "match", forward)
    assert collect_sorted_values(actual_df, "id", "match") == sorted(
        (
            point.id,
            min(
                find_points_in_reach(point, reach, 1 if forward else -1),
                default=(0, None),
            )[1],
        )
        for point in LEFT + NULL_KEY_OR_TIME_POINTS
    )


@pytest.mark.parametrize("reach", REACHES)
def test_count_before(spark, right, reach):
    actual_df = count_before(
        TimedFrame(make_points_df(spark, LEFT), row_id="id"), right, ["key"], reach, "n"
    )
    assert collect_sorted_values(actual_df, "id", "n") == sorted(
        (p.id, len(find_points_in_reach(p, reach, -1))) for p in LEFT
    )


def test_nearest_join(spark, right):
    left = TimedFrame(
        make_points_df(spark, LEFT + NULL_KEY_OR_TIME_POINTS), row_id="id"
    )

    actual_df = nearest_join(left, right, ["key"], 120, 4, "near")

    def find_nearest_ids(point):
        candidates = {
            pair
            for direction in (1, -1)
            for pair in find_points_in_reach(point, TimeTolerance(120), direction)
        }
        return [right_id for _, right_id in sorted(candidates)[:4]]

    actual_ids = {
        row["id"]: [neighbor["id"] for neighbor in row["near"] or []]
        for row in collect_rows(actual_df)
    }
    assert actual_ids == {
        point.id: find_nearest_ids(point) for point in LEFT + NULL_KEY_OR_TIME_POINTS
    }


def test_interval_join(spark, right):
    later_df = right.rows.selectExpr(
        "key", "event_time AS later_time", "id AS later_id"
    )
    left = TimedFrame(make_points_df(spark, LEFT + NULL_KEY_OR_TIME_POINTS))
    actual_df = interval_join(left, TimedFrame(later_df, "later_time"), ["key"], 120)
    assert collect_sorted_values(actual_df, "id", "later_id") == sorted(
        (p.id, right_id)
        for p in LEFT
        for _, right_id in find_points_in_reach(p, TimeTolerance(120, False, False), 1)
    )


@pytest.mark.parametrize("quiet", [30, 70, 90, 1800])
@pytest.mark.parametrize("fan_in", [2, 64])
def test_throttle(spark, monkeypatch, quiet, fan_in):
    monkeypatch.setattr("fleetsentry.operators.throttle._FAN_IN", fan_in)
    # A dense key has many possible entry points per time bucket, whose paths diverge and merge.
    seconds = random.Random(quiet).sample(range(200 * quiet), 4000)
    all_points = sorted(
        LEFT + [Point("dense", second, 1000 + second, "a") for second in seconds]
    )
    expected = []
    for _, points in groupby(all_points, lambda point: point.key):
        suppressed_until = float("-inf")
        for point in points:
            if point.second >= suppressed_until:
                expected.append([point.id, at(point.second), 0])
                suppressed_until = point.second + quiet
            else:
                expected[-1][2] += 1

    actual_df = throttle(
        make_points_df(spark, all_points), ["key"], "event_time", "id", quiet
    )

    assert collect_sorted_values(
        actual_df, "id", "event_time", "n_suppressed"
    ) == sorted(map(tuple, expected))


def test_throttle_does_not_drift_over_multi_year_range(spark):
    events = spark.range(60_000).selectExpr(
        "'a' AS key", "id", "timestamp_seconds(id * 1700) AS time"
    )
    emitted = collect_sorted_values(
        throttle(events, ["key"], "time", "id", 1800), "id", "n_suppressed"
    )
    assert emitted == [(event_id, 1) for event_id in range(0, 60_000, 2)]


def test_prefilter_keeps_rows_within_tolerance_and_drops_distant_rows(spark, right):
    sampled_points = LEFT[::80] + NULL_KEY_OR_TIME_POINTS

    filtered = prefilter_by_time(
        right, TimedFrame(make_points_df(spark, sampled_points)), ["key"], 120
    )

    def find_ids_within(seconds):
        return {
            right_id
            for p in sampled_points
            for direction in (1, -1)
            for _, right_id in find_points_in_reach(
                p, TimeTolerance(seconds), direction
            )
        }

    assert (
        find_ids_within(120)
        <= set(collect_sorted_values(filtered.rows, "id"))
        <= find_ids_within(240)
    )
