"""Approximate cosine nearest-neighbour search using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. A brute-force search on
a sample of the queries provides the ground truth, and the number of leaves to probe is increased
until the target recall is met. Each query is then routed to the shards that contain its leaves and
compared only with the rows in those leaves.

Null, zero and non-finite vectors are dropped, as are rows with a null `vec_id`. Rows are
deduplicated by id, keeping the valid vector that sorts first. Other columns are ignored.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    get,
    lit,
    size,
)

from fleetsentry.llm.arrays import lengths_to_offsets, ranges, runs, iter_bounded_slices
from fleetsentry.llm.frames import bounded_sample
from fleetsentry.llm.kmeans_tree import KMeansTree
from fleetsentry.llm.vectors import (
    ROUNDING_TOLERANCE,
    Vectors,
    is_valid_embedding,
    compare_in_blocks,
    iter_row_chunks,
)
from fleetsentry.operators.lineage import materialize
from fleetsentry.operators.ranking import top_n_per_key

_log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_PROBE_GROWTH_FACTOR = 1.15
_QUERIES_PER_BATCH = 128


@dataclass(frozen=True)
class SearchSettings:
    """Recall target and sizing parameters for a search."""

    recall: float = 0.95
    """Target for the mean recall of the calibration queries minus two standard errors."""
    calibration_queries: int = 512
    sample_rows: int = 32_768
    """Maximum number of vectors used to fit the tree."""
    branching: int = 32
    leaf_size: int = 32
    """Maximum number of sampled vectors per leaf, unless they are identical."""
    shard_rows: int = 2048
    """Small adjacent leaves are combined into shards of up to this many rows for the shuffle."""
    block_rows: int = 16_384
    """Approximate limit on the rows, and separately the queries, that a task holds in memory."""


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate `k` nearest rows as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. A query never matches its own id or vectors of a
    different dimension, and gets all candidates if there are fewer than `k`. The score is the
    double-precision cosine similarity, with ties broken by the smaller id. The result is empty if
    either input is empty.
    """
    queries = materialize(_deduplicate_valid_vectors(queries))
    rows = _deduplicate_valid_vectors(rows)
    # Among identical vectors, only the k smallest ids other than the query's own can be returned.
    rows = materialize(
        top_n_per_key(rows, ["embedding"], ["vec_id"], k + 1, "copy").drop("copy")
    )
    dimension = size("embedding")
    shared_dimensions = (
        queries.select(dimension).intersect(rows.select(dimension).distinct()).collect()
    )
    hits = rows.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0)
    for (n,) in shared_dimensions:
        hits = hits.union(
            _search(
                queries.filter(dimension == n), rows.filter(dimension == n), k, settings
            )
        )
    return _rank_hits(hits, k)


def _deduplicate_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_valid_embedding(col("embedding"))
    )
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(
    queries: DataFrame, rows: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    """Return each query's top `k` hits per block, for vectors of a single dimension."""
    sample = bounded_sample(rows, "vec_id", settings.sample_rows).toArrow()
    points = Vectors.of(sample["embedding"]).units()
    tree = KMeansTree(points, settings.branching, settings.leaf_size)

    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(Vectors.of(embeddings).units()))

    index = materialize(
        rows.withColumn("leaf", arrow_udf(assign_leaves, "int")("embedding"))
    )
    leaf_rows, shards = np.zeros((2, tree.n_nodes), np.int64)
    for leaf, count in index.groupBy("leaf").count().collect():
        leaf_rows[leaf] = count
    for shard, leaves in enumerate(iter_bounded_slices(leaf_rows, settings.shard_rows)):
        shards[leaves] = shard

    n_probes = _calibrate_probe_count(tree, queries, index, k, settings)
    router = _QueryRouter(tree, leaf_rows, shards, n_probes, k)
    embedding_type = queries.schema["embedding"].dataType.simpleString()
    probes = queries.mapInArrow(
        router.probes,
        f"vec_id long, embedding {embedding_type}, shard long, leaves array<int>",
    )
    sharded = index.withColumn("shard", get(lit(shards), col("leaf")))
    scan = partial(_scan_leaves, k=k)
    return compare_in_blocks(
        probes, sharded, "shard", "vec_id", scan, _HITS_SCHEMA, settings.block_rows
    )


def _calibrate_probe_count(
    tree: KMeansTree,
    queries: DataFrame,
    index: DataFrame,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return the number of leaves to probe to reach the target recall against brute force."""
    sample = bounded_sample(queries, "vec_id", settings.calibration_queries).toArrow()
    ids = sample["vec_id"].to_numpy()
    vectors = Vectors.of(sample["embedding"])

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["vec_id"].to_numpy()
            rows = Vectors.of(batch["embedding"])
            yield from _merge_top_k_hits(
                list(_iter_top_k_hits(ids, vectors, row_ids, rows, k)), k
            ).to_batches()

    ground_truth = broadcast(
        _rank_hits(index.mapInArrow(search_brute_force, _HITS_SCHEMA), k)
    )
    true_leaves = (
        index.join(ground_truth, "vec_id")
        .groupBy("query_id")
        .agg(collect_list("leaf"))
        .collect()
    )
    points = dict(zip(ids.tolist(), vectors.units(), strict=True))
    required_probes = []
    for query_id, leaves in true_leaves:
        leaf_ranks = {
            leaf: rank for rank, leaf in enumerate(tree.best_bins(points[query_id]), 1)
        }
        required_probes.append(np.array([leaf_ranks[leaf] for leaf in leaves]))

    n_probes = 1
    while required_probes:
        recalls = np.array(
            [np.mean(leaf_ranks <= n_probes) for leaf_ranks in required_probes]
        )
        if recalls.mean() - 2 * recalls.std() / len(recalls) ** 0.5 >= min(
            settings.recall, 1
        ):
            message = (
                "Visiting %d of %d leaves gives %d sampled queries a recall of %.3f."
            )
            _log.info(message, n_probes, len(leaf_ranks), len(recalls), recalls.mean())
            break
        n_probes = math.ceil(n_probes * _PROBE_GROWTH_FACTOR)
    return n_probes


@dataclass(frozen=True)
class _QueryRouter:
    """Routes each query to the shards that contain its top-ranked leaves."""

    tree: KMeansTree
    leaf_rows: np.ndarray
    shards: np.ndarray
    visits: int
    k: int

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per query and shard, listing the leaves to probe in that shard."""
        for batch in batches:
            for start in range(0, batch.num_rows, _QUERIES_PER_BATCH):
                queries = batch.slice(start, _QUERIES_PER_BATCH)
                query_leaves = [
                    self._leaves(point)
                    for point in Vectors.of(queries["embedding"]).units()
                ]
                leaves = np.concatenate(query_leaves).astype(np.int32)
                query_indices = np.repeat(
                    np.arange(len(query_leaves)),
                    [len(leaf_ids) for leaf_ids in query_leaves],
                )
                starts, counts = runs(query_indices, self.shards[leaves])
                leaf_lists = pa.ListArray.from_arrays(
                    lengths_to_offsets(counts).astype(np.int32), leaves
                )
                probes = queries.take(query_indices[starts])
                probes = probes.append_column(
                    "shard", pa.array(self.shards[leaves[starts]])
                )
                yield probes.append_column("leaves", leaf_lists)

    def _leaves(self, point: np.ndarray) -> list[int]:
        """Select the calibrated number of leaves, adding more until they contain over `k` rows."""
        leaves, n_rows = [], 0
        for leaf in self.tree.best_bins(point):
            leaves.append(leaf)
            n_rows += self.leaf_rows[leaf]
            if len(leaves) >= self.visits and n_rows > self.k:
                break
        return sorted(leaves)


def _scan_leaves(probes: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each probe's top `k` hits among the rows in its `leaves`."""
    query_ids = probes["vec_id"].to_numpy()
    queries = Vectors.of(probes["embedding"])
    row_ids = rows["vec_id"].to_numpy()
    vectors = Vectors.of(rows["embedding"])
    leaf_lists = probes["leaves"].combine_chunks()
    probed_leaves = leaf_lists.flatten().to_numpy()
    probe_indices = pc.list_parent_indices(leaf_lists).to_numpy()
    row_leaves = rows["leaf"].to_numpy()
    hits = []
    for leaf in np.intersect1d(probed_leaves, row_leaves):
        query_indices = probe_indices[probed_leaves == leaf]
        in_leaf = row_leaves == leaf
        hits += _iter_top_k_hits(
            query_ids[query_indices],
            queries.take(query_indices),
            row_ids[in_leaf],
            vectors.take(in_leaf),
            k,
        )
    return _merge_top_k_hits(hits, k)


def _iter_top_k_hits(
    query_ids: np.ndarray, queries: Vectors, row_ids: np.ndarray, rows: Vectors, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query ids, row ids and scores for each query's top `k` rows, including ties."""
    for chunk in iter_row_chunks(len(query_ids), len(row_ids)):
        cosines = queries.take(chunk).cosines(rows)
        is_not_self = query_ids[chunk, None] != row_ids
        cosines[~is_not_self] = -np.inf
        kth = max(len(row_ids) - k, 0)
        cutoff = np.partition(cosines, kth, axis=1)[:, kth, None] - ROUNDING_TOLERANCE
        query_indices, row_indices = np.nonzero((cosines >= cutoff) & is_not_self)
        scores = queries.take(chunk[query_indices]).paired_cosines(
            rows.take(row_indices)
        )
        yield query_ids[chunk[query_indices]], row_ids[row_indices], scores


def _merge_top_k_hits(hits: list[tuple[np.ndarray, ...]], k: int) -> pa.Table:
    empty_hits = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    query_ids, row_ids, scores = map(
        np.concatenate, zip(empty_hits, *hits, strict=True)
    )
    order = np.lexsort((row_ids, -scores, query_ids))
    starts, counts = runs(query_ids[order])
    top_k = order[ranges(starts, counts.clip(max=k))]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": row_ids[top_k], "score": scores[top_k]}
    )
