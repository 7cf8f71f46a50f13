"""Exact substring deduplication across documents using suffix arrays.

A byte is removed if it lies in a window of `min_bytes` that also occurs in an input document with a
smaller `doc_id`. The corpus is partitioned so that identical windows land in the same shard (see
`anchors`), where they are adjacent in the suffix array. Text around a hot anchor is split across
multiple shards. Each of these forwards only its earliest occurrences of a window, which are resolved
in a second suffix array pass, or by an aggregation if they still exceed the shard size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from fleetsentry.llm.anchors import ShardSizes, find_candidate_segments
from fleetsentry.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    ranges,
    runs,
    iter_bounded_slices,
)
from fleetsentry.llm.frames import document_key, unnest
from fleetsentry.llm.suffix_array import compute_lcp_array, suffix_array
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize

MIN_REPEAT_BYTES = 50

_KEY_COLUMNS = ["doc", "version"]
_MATCHES_SCHEMA = (
    "doc long, version long, start long, end long, home long, unsettled binary"
)
_SPAN_COLUMNS = [*_KEY_COLUMNS, "start", "end"]
_SUFFIX_ARRAY_BATCH_BYTES = 2**18
_REMOVAL_BATCH_BYTES = 2**21
_NO_DOC = np.iinfo(np.int64).max


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    sizes: ShardSizes = ShardSizes(),
) -> DataFrame:
    """Add or replace `spans`, the maximal [`start`, `end`) ranges of repeated UTF-8 bytes in `text`.

    Texts may be of any length; null, empty and short texts have no spans. Rows with the same
    `doc_id` are not matched against each other, so duplicate rows get the same spans. Rows with a
    null `doc_id` are ordered last. Other columns are preserved, and empty input gives empty output.
    """
    texts = documents.select(*document_key(), col("text").cast("binary").alias("text"))
    matches = materialize(
        _search_shards(find_candidate_segments(texts, min_bytes, sizes), min_bytes)
    )
    resolved = matches.filter(col("unsettled").isNull()).select(_SPAN_COLUMNS)
    unresolved = matches.filter(col("unsettled").isNotNull())
    spans = _merge_spans(
        resolved.unionByName(
            _resolve_cross_shard_repeats(unresolved, min_bytes, sizes.shard)
        )
    )

    nested = documents.select(struct("*").alias("row"), *document_key())
    return unnest(
        nested.join(spans, _KEY_COLUMNS, "left"), {"spans": coalesce("spans", array())}
    )


def with_deduplicated_bytes(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Run `find_repeated_spans` and add or replace `kept`, the bytes outside the spans (never null)."""
    return find_repeated_spans(documents, min_bytes).withColumn(
        "kept", _text_outside_spans(bytes)
    )


def drop_repeats(documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated spans from `text` and drop fully duplicated documents.

    Invalid UTF-8 is also removed, including partial characters left at span boundaries. Null and
    empty texts, and all other columns, are unchanged.
    """
    row_without_text = struct("*").withField("text", lit(""))
    with_spans = find_repeated_spans(
        documents.select(row_without_text.alias("row"), "doc_id", "text"), min_bytes
    )
    first_span_bytes = get("spans", 0)["end"] - get("spans", 0)["start"]
    retained = with_spans.filter(
        first_span_bytes.isNull() | (first_span_bytes < octet_length("text"))
    )
    deduplicated_text = _text_outside_spans(
        lambda part: part.decode(errors="ignore").encode()
    ).cast("string")
    return unnest(retained, {"text": when(col("text").isNotNull(), deduplicated_text)})


def _text_outside_spans(clean: Callable[[bytes], bytes]) -> Column:
    """Apply `clean` to each part of `text` outside its `spans` and concatenate the results."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        return b"".join(
            clean(text[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
        )

    def remove_spans_batched(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for rows in iter_bounded_slices(
                pc.binary_length(texts).fill_null(0).to_numpy(), _REMOVAL_BATCH_BYTES
            ):
                columns = (
                    texts[rows].fill_null(b"").to_pylist(),
                    spans[rows].to_pylist(),
                )
                yield pa.array(map(remove_spans, *columns), pa.binary())

    return arrow_udf(remove_spans_batched, "binary")(
        col("text").cast("binary"), "spans"
    )


def _search_shards(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Find matches in each shard, building one suffix array per batch of complete `home` groups."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("home").combine_chunks()
        starts, counts = runs(shard["home"].to_numpy())
        group_bytes = np.add.reduceat(np.diff(to_byte_buffer(shard["text"])[1]), starts)
        return pa.concat_tables(
            _search_segments(
                shard.slice(starts[groups.start], counts[groups].sum()), window_bytes
            )
            for groups in iter_bounded_slices(group_bytes, _SUFFIX_ARRAY_BATCH_BYTES)
        )

    return segments.groupBy("shard").applyInArrow(search_shard, _MATCHES_SCHEMA)


def _search_segments(segments: pa.Table, window_bytes: int) -> pa.Table:
    """Return runs of windows that also occur in an earlier document.

    For groups split across shards (`ways` > 1), also return the unmatched runs, with their bytes in
    `unsettled`, for cross-shard resolution.
    """
    doc_ids = segments["doc"].to_numpy()
    encoded = segments["text"].combine_chunks().dictionary_encode()
    text, offsets = to_byte_buffer(encoded.dictionary)
    text_indices = encoded.indices.to_numpy()
    min_doc_per_text = np.full(len(encoded.dictionary), _NO_DOC)
    np.minimum.at(min_doc_per_text, text_indices, doc_ids)

    n_windows = np.diff(offsets) - window_bytes + 1
    owner_ids = np.full(len(text), _NO_DOC)
    owner_ids[ranges(offsets[:-1], n_windows)] = np.repeat(min_doc_per_text, n_windows)
    min_owner_ids = _min_owner_per_window(text, owner_ids, window_bytes)

    positions = ranges(offsets[text_indices], n_windows[text_indices])
    rows = np.repeat(np.arange(len(doc_ids)), n_windows[text_indices])
    is_repeated = min_owner_ids[positions] < doc_ids[rows]
    run_starts, run_lengths = runs(rows, is_repeated)
    emit_mask = is_repeated[run_starts] | (
        segments["ways"].to_numpy()[rows[run_starts]] > 1
    )
    run_starts = run_starts[emit_mask]
    span_lengths = run_lengths[emit_mask] + window_bytes - 1
    rows = rows[run_starts]
    positions = positions[run_starts]
    is_repeated = is_repeated[run_starts]

    span_starts = (
        segments["start"].to_numpy()[rows] + positions - offsets[text_indices[rows]]
    )
    unresolved_lengths = np.where(is_repeated, 0, span_lengths)
    unresolved = to_binary_array(
        text[ranges(positions, unresolved_lengths)],
        lengths_to_offsets(unresolved_lengths),
    )
    matches = {
        "doc": doc_ids[rows],
        "version": segments["version"].take(rows),
        "start": span_starts,
        "end": span_starts + span_lengths,
        "home": segments["home"].take(rows),
        "unsettled": pc.if_else(pa.array(is_repeated, pa.bool_()), None, unresolved),
    }
    return pa.table(matches)


def _min_owner_per_window(
    text: np.ndarray, owner_ids: np.ndarray, window_bytes: int
) -> np.ndarray:
    """For the window at each position, return the minimum owner id across all its occurrences."""
    sorted_suffixes = suffix_array(text, window_bytes)
    group_starts = np.flatnonzero(
        compute_lcp_array(text, sorted_suffixes, window_bytes) < window_bytes
    )
    min_owner_ids = np.empty_like(owner_ids)
    group_mins = np.minimum.reduceat(owner_ids[sorted_suffixes], group_starts)
    min_owner_ids[sorted_suffixes] = np.repeat(
        group_mins, np.diff(group_starts, append=len(text))
    )
    return min_owner_ids


def _resolve_cross_shard_repeats(
    unresolved: DataFrame, window_bytes: int, shard_bytes: int
) -> DataFrame:
    """Find windows that are earliest in their own shard but occur in an earlier document in another."""
    segments = unresolved.select(
        "home", *_KEY_COLUMNS, "start", col("unsettled").alias("text")
    )
    group_sizes = segments.groupBy("home").agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    oversized = materialize(
        group_sizes.filter(col("bytes") > shard_bytes).select("home")
    )
    small_groups, large_groups = (
        lookup_join(segments, oversized, ["home"], _KEY_COLUMNS, how)
        for how in ("left_anti", "left_semi")
    )
    resharded = small_groups.withColumns({"shard": col("home"), "ways": lit(1)})
    return (
        _search_shards(resharded, window_bytes)
        .select(_SPAN_COLUMNS)
        .union(_resolve_repeats_by_window(large_groups, window_bytes))
    )


def _resolve_repeats_by_window(segments: DataFrame, window_bytes: int) -> DataFrame:
    offsets = explode(sequence(lit(0), octet_length("text") - window_bytes))
    windows = segments.withColumn("shift", offsets).select(
        *_KEY_COLUMNS,
        (col("start") + col("shift")).alias("start"),
        substring("text", col("shift") + 1, window_bytes).alias("bytes"),
    )
    doc_id_bounds = windows.groupBy("bytes").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    duplicates = windows.join(doc_id_bounds.filter("first < last"), "bytes").filter(
        "first < doc"
    )
    return duplicates.select(
        *_KEY_COLUMNS, "start", (col("start") + window_bytes).alias("end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per document."""
    window_spec = Window.partitionBy(*_KEY_COLUMNS).orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    deduplicated = spans.groupBy(*_KEY_COLUMNS, "start").agg(F.max("end").alias("end"))
    with_run_ids = deduplicated.withColumn(
        "opens", col("start") > previous_max_end
    ).withColumn("run", count_if("opens").over(window_spec))
    merged = with_run_ids.groupBy(*_KEY_COLUMNS, "run").agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy(*_KEY_COLUMNS).agg(
        sort_array(collect_list("span")).alias("spans")
    )
