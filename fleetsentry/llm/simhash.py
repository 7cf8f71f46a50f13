"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks of Pagh, "Locality-sensitive Hashing without False Negatives" (2016), guarantee that two
fingerprints within the Hamming radius collide under at least one mask, so the groups are exact.
Fingerprints are deduplicated first. Buckets that are still oversized are split with another family
of masks, which preserves the guarantee. Buckets emit spanning edges rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct
from xxhash import xxh64_intdigest

from fleetsentry.llm.arrays import runs, rebatch_by_key
from fleetsentry.llm.components import EDGES_SCHEMA, thin_edges, with_components
from fleetsentry.llm.frames import make_batched_udf, document_key
from fleetsentry.operators.lineage import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
# Maximum number of fingerprints compared pairwise in one bucket.
BUCKET_LIMIT = 2048

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_MAX_BATCH_BYTES = 2**20
_BUCKET_COLUMNS = ["mask", "key"]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Text is lowercased (A to Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, so a tie gives 0. Text with fewer than `shingle_words`
    words forms a single shingle. Text that is null or has no words hashes to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return make_batched_udf(fingerprint_batch, "long", _MAX_BATCH_BYTES)(
        text.cast("binary")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def build_covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Build 2^(radius + 1) - 1 masks such that any `radius` bits are all cleared by at least one.

    Each bit position is assigned a non-zero binary vector of length `radius` + 1. The mask for a
    vector v keeps the bits whose vectors have an odd dot product with v. Coverage holds because any
    `radius` vectors have a common non-zero orthogonal vector over GF(2).
    """
    vectors = np.arange(1, 2 ** (radius + 1))
    rng = np.random.default_rng(seed)
    bit_vectors = rng.permutation(
        np.resize(rng.permutation(vectors), _FINGERPRINT_BITS)
    )
    mask_bits = np.bitwise_count(vectors[:, None] & bit_vectors) & 1
    return np.packbits(mask_bits, axis=1).view(np.int64).ravel().tolist()


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    minimum `doc_id` in the connected component. Texts without words have fingerprint zero and are
    linked as usual. Duplicate rows are preserved. Rows with a null `doc_id` are linked but do not
    supply a component id. Other columns are ignored, and empty input gives empty output.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return grouped.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `group_near_duplicates`.

    The row with the minimum `doc_id` is kept. Ties on both id and text are broken arbitrarily.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance).groupBy(
        "component"
    )
    canonical_keys = groups.agg(F.min(struct("doc", "version")).alias("key")).select(
        "key.*"
    )
    nested = documents.select(struct("*").alias("row"), *document_key())
    canonical_rows = nested.join(canonical_keys, canonical_keys.columns, "left_semi")
    return canonical_rows.dropDuplicates(canonical_keys.columns).select("row.*")


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    node = fingerprint(col("text"), shingle_words).alias("node")
    fingerprints = materialize(documents.select("doc_id", *document_key(), node))
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_hamming_edges(nodes.select("node"), max_distance)
    return fingerprints.join(materialize(with_components(nodes, edges)), "node")


def build_hamming_edges(
    nodes: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Build spanning edges over distinct 64-bit `node` values.

    The connected components are the same as if all pairs within Hamming distance `radius` were
    linked.
    """
    find_edges = partial(_link_buckets, radius=radius)
    pending_nodes = nodes.withColumn("mask", lit(0).cast("long"))
    edges = nodes.sparkSession.createDataFrame([], EDGES_SCHEMA).limit(0)
    for level in count():
        masks = array(
            *(lit(mask).cast("long") for mask in build_covering_masks(radius, level))
        )
        mask = col("mask").bitwiseOR(col("more"))
        entries = pending_nodes.withColumn("more", explode(masks)).select(
            "node", mask.alias("mask"), mask.bitwiseAND(col("node")).alias("key")
        )
        if level:
            entries = materialize(entries.distinct())
        bucket_sizes = entries.groupBy(*_BUCKET_COLUMNS).count()
        oversized, metrics = materialize_with_metrics(
            bucket_sizes.filter(col("count") > bucket_limit), buckets=F.count("*")
        )
        small_buckets = (
            entries.join(oversized, _BUCKET_COLUMNS, "left_anti")
            if metrics["buckets"]
            else entries
        )
        partitioned = small_buckets.repartition("key").sortWithinPartitions(
            "key", "mask", "node"
        )
        edges = edges.unionByName(
            partitioned.mapInArrow(
                lambda batches: thin_edges(find_edges(batches)), EDGES_SCHEMA
            )
        )
        if not metrics["buckets"]:
            return edges
        pending_nodes = entries.join(oversized, _BUCKET_COLUMNS, "left_semi")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for same-bucket pairs within `radius`, comparing rows at increasing offsets."""
    for batch in rebatch_by_key(batches, _BUCKET_COLUMNS):
        nodes = batch["node"].to_numpy()
        starts, sizes = runs(*(batch[name].to_numpy() for name in _BUCKET_COLUMNS))
        ends = np.repeat(starts + sizes, sizes)
        rows = np.arange(len(nodes))
        for offset in range(1, sizes.max()):
            rows = rows[rows + offset < ends[rows]]
            matches = rows[
                np.bitwise_count((nodes[rows] ^ nodes[rows + offset]).view("u8"))
                <= radius
            ]
            if len(matches):
                yield pa.record_batch(
                    {"source": nodes[matches], "target": nodes[matches + offset]}
                )
