"""Rate limiting: emit a row, then suppress rows with the same key for a cooldown period.

Whether a row is emitted depends on the previously emitted row, so a naive implementation needs one
sequential scan per key. Instead, each time slice independently computes its transitions: the final
cooldown end for every possible entry point. These few transitions are chained hierarchically, and
then every slice is scanned once, in parallel. A slice holds one element per distinct timestamp, so
its size is bounded by the clock resolution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from fleetsentry.functions.clock import (
    MICROS_PER_SECOND,
    time_bucket_index,
    add_seconds,
)
from fleetsentry.functions.rows import prevent_inlining

# Slice length in cooldown periods, which is also the maximum number of rows a slice can emit.
_PERIODS_PER_SLICE = 12
# Number of slices merged into each parent slice, and the number of merge levels.
_FAN_IN = 64
_MERGE_LEVELS = 2
_MIN_TIME_MICROS = -(2**63)


def throttle(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    cooldown_seconds: int,
) -> DataFrame:
    """Return rows that occur at least `cooldown_seconds` after the last emitted row for their key.

    Rows are processed in time and ID order. The output contains the keys, time, ID and
    `n_suppressed`, the number of rows suppressed after each emitted row. Suppressed rows do not
    extend the cooldown.
    """
    slices = _build_slices(df, keys, time_col, id_col, cooldown_seconds)
    entries = _chain_transitions(
        _build_transitions(slices, keys, cooldown_seconds), keys, _MERGE_LEVELS
    )
    start_pos = _count_before(col("free_from"))
    emitted = transform(_emitted_positions(start_pos), lambda pos: col("instants")[pos])
    return (
        slices.join(entries, [*keys, "slice"])
        .filter(col("free_from") <= element_at("instants", -1)["at"])
        .select(*keys, inline(emitted))
        .select(
            *keys,
            timestamp_micros("at").alias(time_col),
            col("id").alias(id_col),
            (col("covered") - 1).alias("n_suppressed"),
        )
    )


def _build_slices(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    cooldown_seconds: int,
) -> DataFrame:
    """Collect the distinct timestamps of each key and slice into a sorted `instants` array.

    Each element stores the number of rows its cooldown would cover and the position of the first
    timestamp after that cooldown. To compute these, each slice overlaps the first cooldown period
    of the next slice.
    """
    slice_seconds = cooldown_seconds * _PERIODS_PER_SLICE
    own_slice = time_bucket_index(time_col, slice_seconds)
    overlapping_slices = sequence(
        time_bucket_index(add_seconds(time_col, -cooldown_seconds), slice_seconds),
        own_slice,
    )
    running_window = Window.partitionBy(*keys, "slice").orderBy("at")
    cooldown_window = running_window.rangeBetween(
        Window.unboundedPreceding, cooldown_seconds * MICROS_PER_SECOND - 1
    )
    covered = (
        F.sum("n").over(cooldown_window) - F.sum("n").over(running_window) + col("n")
    )
    instant = struct("at", "id", "covered", "next_place")
    return (
        df.groupBy(*keys, time_col)
        .agg(F.min(id_col).alias("id"), count("*").alias("n"))
        .select(
            "*",
            unix_micros(time_col).alias("at"),
            explode(overlapping_slices).alias("slice"),
        )
        .withColumns(
            {
                "covered": covered,
                "next_place": count("*").over(cooldown_window).cast("int"),
            }
        )
        .filter(col("slice") == own_slice)
        .groupBy(*keys, "slice")
        .agg(sort_array(collect_list(instant)).alias("instants"))
    )


def _count_before(time_micros: Column) -> Column:
    return size(F.filter("instants", lambda instant: instant["at"] < time_micros))


def _emitted_positions(start_pos: Column) -> Column:
    """Return the positions in `instants` that a slice emits, given that `start_pos` is the first."""

    def append_next(positions: Column, _: Column) -> Column:
        next_pos = col("instants")[element_at(positions, -1)]["next_place"]
        in_bounds = next_pos < size("instants")
        return when(in_bounds, array_append(positions, next_pos)).otherwise(positions)

    return aggregate(
        sequence(lit(2), lit(_PERIODS_PER_SLICE)), array(start_pos), append_next
    )


def _build_transitions(
    slices: DataFrame, keys: Sequence[str], cooldown_seconds: int
) -> DataFrame:
    """Compute each slice's transitions (`routes`) from entry point to final cooldown end.

    `free_again` is the cooldown end if the slice is entered at or shortly before `entry`. A
    cooldown carried over from an earlier slice ends within this slice's first period, so the entry
    point is a timestamp in that period or the first one after it. For consecutive entry points with
    the same result, only the last is kept.
    """
    cooldown_micros = cooldown_seconds * MICROS_PER_SECOND
    first_period_end = (col("slice") * _PERIODS_PER_SLICE + 1) * cooldown_micros
    last_entry_pos = least(_count_before(first_period_end), size("instants") - 1)

    def build_transition(pos: Column) -> Column:
        last_emitted = col("instants")[element_at(_emitted_positions(pos), -1)]
        entry = col("instants")[pos]["at"]
        return struct(
            entry.alias("entry"),
            (last_emitted["at"] + cooldown_micros).alias("free_again"),
        )

    def differs_from_next(transition: Column, pos: Column) -> Column:
        return ~get("routes", pos + 1)["free_again"].eqNullSafe(
            transition["free_again"]
        )

    all_transitions = transform(sequence(lit(0), last_entry_pos), build_transition)
    return slices.withColumn("routes", prevent_inlining(all_transitions)).select(
        *keys, "slice", F.filter("routes", differs_from_next).alias("routes")
    )


def _chain_transitions(
    slices: DataFrame, keys: Sequence[str], levels: int
) -> DataFrame:
    """Compute `free_from`, the end of the cooldown carried into each slice.

    Consecutive slices are merged into parent slices with their own transitions, which are chained
    recursively so that no single row holds the transitions for a key's entire history.
    """
    parent_index = floor(col("slice") / _FAN_IN) if levels else lit(0)
    parts = sort_array(collect_list(struct("slice", "routes"))).alias("parts")
    parents = (
        slices.groupBy(*keys, parent_index.alias("run"))
        .agg(parts)
        .withColumnRenamed("run", "slice")
    )
    if levels:
        parent_transitions = parents.select(
            *keys, "slice", _compose_transitions().alias("routes")
        )
        with_cooldown = parents.join(
            _chain_transitions(parent_transitions, keys, levels - 1), [*keys, "slice"]
        )
    else:
        with_cooldown = parents.withColumn("free_from", lit(_MIN_TIME_MICROS))

    def append_cooldown_end(acc: Column, part: Column) -> Column:
        return array_append(acc, _cooldown_end_after(element_at(acc, -1), part))

    cooldown_ends = F.slice(
        aggregate("parts", array("free_from"), append_cooldown_end), 1, size("parts")
    )
    entries = inline(arrays_zip("parts.slice", cooldown_ends)).alias(
        "slice", "free_from"
    )
    return with_cooldown.select(*keys, entries)


def _cooldown_end_after(free_from: Column, part: Column) -> Column:
    """Find the cooldown end after a slice by binary search, given the incoming end `free_from`."""
    transitions = part["routes"]

    def search_step(pos: Column, exponent: Column) -> Column:
        next_pos = pos + call_function("shiftleft", lit(1), exponent)
        return when(
            get(transitions, next_pos - 1)["entry"] < free_from, next_pos
        ).otherwise(pos)

    exponents = sequence(ceil(log2(size(transitions))).cast("int"), lit(0))
    return coalesce(
        get(transitions, aggregate(exponents, lit(0), search_step))["free_again"],
        free_from,
    )


def _compose_transitions() -> Column:
    """Compose transitions across all `parts`, entering at the first or skipping to the second."""
    second_part_entry = get(get("parts", 1)["routes"], 0)["entry"]
    entries = array_compact(
        array_append(col("parts")[0]["routes"]["entry"], second_part_entry)
    )

    def build_transition(entry: Column) -> Column:
        cooldown_end = aggregate("parts", entry, _cooldown_end_after)
        return struct(entry.alias("entry"), cooldown_end.alias("free_again"))

    return transform(entries, build_transition)
