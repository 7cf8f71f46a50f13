"""Shard a corpus to co-locate identical byte windows without shuffling every window.

Each window has an anchor: the substring of half its length whose first 8 bytes have the lowest
hash (a minimizer). Identical windows have identical anchors, and adjacent windows usually share
one. A window whose anchor occurs in only one document cannot repeat in another and is skipped.
The rest are routed by `home`, the first location of their anchor in the corpus, so a duplicated
passage is shuffled as one segment. Hash collisions only increase the shuffle volume.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    substring,
    xxhash64,
)

from fleetsentry.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    ranges,
    runs,
    iter_bounded_slices,
)
from fleetsentry.llm.frames import estimate_partition_count

_REPORTS_SCHEMA = (
    "bucket long, block long, hashes binary, tiles binary, loads binary, shared binary"
)
_ROUTES_SCHEMA = "block long, bucket long, hashes binary, routes binary"
_SEGMENTS_SCHEMA = (
    "home long, ways long, doc long, version long, start long, text binary"
)

# Fibonacci hashing: an odd constant near 2^64 / golden ratio that mixes low bits into high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)
_CACHE_CHUNK_BYTES = 2**16
_TILE_BYTES = 1024
_LOAD_UNIT_BYTES = 128
_BLOCKS_PER_BUCKET = 2
# A route packs `home` into its high bits and log2 of the fan-out (`ways`) into this many low bits.
_FANOUT_BITS = 6


@dataclass(frozen=True)
class ShardSizes:
    """Partitioning sizes in bytes. They affect the execution plan, never the result."""

    block: int = 4 * 2**20
    """Text per block. A block's anchors are aggregated before they are shuffled."""
    shard: int = 2**20
    """Corpus text per shard. Longer documents are split into overlapping chunks of this size."""
    anchor: int = 2**17
    """Skew threshold above which the text around one anchor is split across several shards."""


class Anchors(NamedTuple):
    """Runs of `count` windows that start at offset `first`, lie in `row` and share an anchor."""

    row: np.ndarray
    first: np.ndarray
    count: np.ndarray
    key: np.ndarray


def find_candidate_segments(
    texts: DataFrame, window_bytes: int, sizes: ShardSizes
) -> DataFrame:
    """Find segments of `texts` (`doc`, `version`, binary `text`) that may contain duplicate windows.

    Each occurrence of a window shared by several documents lies in exactly one segment, whose
    `start` is its offset in the document. Those segments have the same `home` and `ways`, and span
    at most `ways` distinct values of `shard`.
    """
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    n_blocks = estimate_partition_count(spark, n_bytes, sizes.block)
    n_buckets = estimate_partition_count(spark, n_blocks, _BLOCKS_PER_BUCKET)
    blocks = _split_texts(texts, window_bytes, sizes.shard, n_blocks).groupBy("block")

    reports = blocks.applyInArrow(
        lambda block: _summarize_block_anchors(block, window_bytes, n_buckets),
        _REPORTS_SCHEMA,
    )
    routes = reports.groupBy("bucket").applyInArrow(
        lambda bucket: _assign_routes(bucket, sizes.anchor), _ROUTES_SCHEMA
    )
    segments = blocks.cogroup(routes.groupBy("block")).applyInArrow(
        lambda block, route_table: _split_into_segments(
            block, route_table, window_bytes, n_buckets
        ),
        _SEGMENTS_SCHEMA,
    )
    n_shards = estimate_partition_count(spark, n_bytes, sizes.shard)
    salt = pmod(xxhash64("doc", "version", "start"), col("ways"))
    first_shard = pmod(xxhash64("home", "ways"), lit(n_shards))
    return segments.withColumn("shard", (first_shard + salt) % n_shards)


def _split_texts(
    texts: DataFrame, window_bytes: int, chunk_bytes: int, n_blocks: int
) -> DataFrame:
    """Split texts into chunks spread evenly over blocks, with each window in exactly one chunk."""
    last_start = octet_length("text") - window_bytes
    starts = explode(sequence(lit(0), last_start, lit(chunk_bytes)))
    chunk_hash = xxhash64("doc", "version", "start", spark_partition_id())
    return (
        texts.filter(last_start >= 0)
        .withColumn("start", starts)
        .withColumn(
            "text", substring("text", col("start") + 1, chunk_bytes + window_bytes - 1)
        )
        .withColumn("block", pmod(chunk_hash, lit(n_blocks)))
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def find_anchors(
    text: np.ndarray, offsets: np.ndarray, window_bytes: int, n_buckets: int
) -> Anchors:
    """Find the anchors of the windows in each row. A key is a bucket followed by 32 hash bits."""
    minimizers = []
    for rows in iter_bounded_slices(np.diff(offsets), _CACHE_CHUNK_BYTES):
        base = offsets[rows.start]
        ends = offsets[rows.start + 1 : rows.stop + 1]
        first, count, hashes = _find_minimizers(
            text[base : ends[-1]], ends - base, window_bytes
        )
        minimizers.append((first + base, count, hashes))
    first, count, hashes = map(np.concatenate, zip(*minimizers, strict=True))
    buckets = (_mix_hash(hashes) >> np.uint64(32)) % np.uint64(n_buckets)
    keys = (buckets << np.uint64(32) | hashes & _LOW_32_MASK).astype(np.int64)
    return Anchors(np.searchsorted(offsets, first, "right") - 1, first, count, keys)


def _find_minimizers(
    text: np.ndarray, ends: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and anchor hash of each run of windows sharing an anchor."""
    anchor_length = (window_bytes + 1) // 2
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    word_mask = np.uint64(256 ** min(anchor_length, 8) - 1)
    words = np.ndarray(len(text), "<u8", padded, strides=(1,)) & word_mask

    minima = words * _HASH_MULTIPLIER & ~_LOW_32_MASK | np.arange(
        len(text), dtype=np.uint64
    )
    n_covered = 1
    n_candidates = window_bytes - anchor_length + 1
    while step := min(n_covered, n_candidates - n_covered):
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step

    in_bounds = np.ones(len(text), dtype=bool)
    in_bounds[ranges(ends - window_bytes + 1, np.full(len(ends), window_bytes - 1))] = (
        False
    )
    first, count = runs(minima, in_bounds[: len(minima)])
    first, count = first[in_bounds[first]], count[in_bounds[first]]
    positions = (minima[first] & _LOW_32_MASK).astype(np.int64)
    hashes = np.zeros(len(positions), np.uint64)
    for shift in (*range(0, anchor_length - 8, 8), max(anchor_length - 8, 0)):
        hashes = _mix_hash(hashes ^ words[positions + shift])
    return first, count, hashes


def _summarize_block_anchors(
    block: pa.Table, window_bytes: int, n_buckets: int
) -> pa.Table:
    """Report each distinct anchor's first tile, load and whether the block's documents share it.

    The rows are sorted so that a retried task reports the same tiles.
    """
    block = block.sort_by([(name, "ascending") for name in ("doc", "version", "start")])
    anchors = find_anchors(*to_byte_buffer(block["text"]), window_bytes, n_buckets)
    order = np.argsort(anchors.key)
    starts, _ = runs(anchors.key[order])
    keys = anchors.key[order[starts]]
    docs = block["doc"].to_numpy()[anchors.row[order]]
    loads = -(
        -np.add.reduceat(anchors.count[order] + window_bytes, starts)
        // _LOAD_UNIT_BYTES
    )
    columns = {
        "hashes": keys.astype(np.uint32),
        "tiles": (
            np.minimum.reduceat(anchors.first[order], starts) // _TILE_BYTES
        ).astype("u2"),
        "loads": loads.clip(max=np.iinfo(np.uint16).max).astype(np.uint16),
        "shared": np.minimum.reduceat(docs, starts)
        != np.maximum.reduceat(docs, starts),
    }
    return _pack_messages("bucket", keys >> 32, "block", block["block"][0], columns)


def _assign_routes(reports: pa.Table, skew_threshold_bytes: int) -> pa.Table:
    """Assign routes to the anchors shared by several documents and return them per block."""
    hashes = _unpack_column(reports, "hashes", np.uint32)
    blocks = _unpack_senders(reports, "block")
    order = np.argsort(hashes)
    starts, counts = runs(hashes[order])
    is_shared = (counts > 1) | _unpack_column(reports, "shared", bool)[order[starts]]
    order = order[np.repeat(is_shared, counts)]
    counts = counts[is_shared]
    starts = lengths_to_offsets(counts)[:-1]
    blocks = blocks[order]

    locations = blocks << 16 | _unpack_column(reports, "tiles", np.uint16)[order]
    loads = np.add.reduceat(
        _unpack_column(reports, "loads", np.uint16)[order], starts, dtype=np.int64
    )
    # Round up to a power of two so that the anchors of one passage usually get the same fan-out.
    log2_fanout = (
        np.ceil(np.log2(loads * _LOAD_UNIT_BYTES / skew_threshold_bytes))
        .clip(0)
        .astype(np.int64)
    )
    routes = np.repeat(
        np.minimum.reduceat(locations, starts) << _FANOUT_BITS | log2_fanout, counts
    )

    block_order = np.argsort(blocks, kind="stable")
    columns = {"hashes": hashes[order[block_order]], "routes": routes[block_order]}
    return _pack_messages(
        "block", blocks[block_order], "bucket", reports["bucket"][0], columns
    )


def _split_into_segments(
    block: pa.Table, route_table: pa.Table, window_bytes: int, n_buckets: int
) -> pa.Table:
    """Return one segment for each run of consecutive windows in a block that share a route."""
    text, offsets = to_byte_buffer(block["text"])
    anchors = find_anchors(text, offsets, window_bytes, n_buckets)
    routed_keys = _unpack_senders(route_table, "bucket") << 32 | _unpack_column(
        route_table, "hashes", np.uint32
    )
    route_indices = (
        pc.index_in(anchors.key, pa.array(routed_keys)).fill_null(-1).to_numpy()
    )
    row, first, count, _ = (column[route_indices >= 0] for column in anchors)
    routes = _unpack_column(route_table, "routes", np.int64)[
        route_indices[route_indices >= 0]
    ]

    starts, _ = runs(row, routes, first - lengths_to_offsets(count)[:-1])
    row = row[starts]
    first = first[starts]
    routes = routes[starts]
    lengths = np.add.reduceat(count, starts) + window_bytes - 1
    segments = {
        "home": routes >> _FANOUT_BITS,
        "ways": 2 ** (routes % 2**_FANOUT_BITS),
        "doc": block["doc"].take(row),
        "version": block["version"].take(row),
        "start": block["start"].to_numpy()[row] + first - offsets[row],
        "text": to_binary_array(
            text[ranges(first, lengths)], lengths_to_offsets(lengths)
        ),
    }
    return pa.table(segments)


def _pack_messages(
    receiver_col: str,
    receivers: np.ndarray,
    sender_col: str,
    sender: pa.Scalar,
    columns: dict[str, np.ndarray],
) -> pa.Table:
    """Pack values as raw bytes, one row per run of equal receivers, to reduce shuffle volume."""
    starts, counts = runs(receivers)
    packed = {
        name: to_binary_array(values, lengths_to_offsets(counts))
        for name, values in columns.items()
    }
    return pa.table(
        {
            receiver_col: receivers[starts],
            sender_col: pa.repeat(sender, len(starts)),
            **packed,
        }
    )


def _unpack_column(messages: pa.Table, name: str, dtype: type) -> np.ndarray:
    return to_byte_buffer(messages[name])[0].view(dtype)


def _unpack_senders(messages: pa.Table, sender_col: str) -> np.ndarray:
    """Return the sender of each value in the packed messages."""
    counts = (
        np.diff(to_byte_buffer(messages["hashes"])[1]) // np.dtype(np.uint32).itemsize
    )
    return np.repeat(messages[sender_col].to_numpy(), counts)
