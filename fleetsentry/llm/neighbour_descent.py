"""Build a neighbour graph with NN-descent to find links: pairs that meet a cosine threshold.

Follows Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011). Neighbour lists are initialised from the leaves of random projection
trees. Each iteration runs a local join over every node's neighbours and reverse neighbours. A list
that is full of links doubles in size. Recall is estimated by comparing a sample of the nodes with
all other nodes, and more trees are added while it is below the target.

Each node needs a unique `node`, a valid `embedding` and a `space`. Only nodes in the same space can
be linked.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from fleetsentry.llm.arrays import runs, to_star_edges, rebatch_by_key
from fleetsentry.llm.components import EDGES_SCHEMA
from fleetsentry.llm.frames import bounded_sample
from fleetsentry.llm.vectors import Vectors, iter_length_masks, iter_row_chunks
from fleetsentry.operators.lineage import IterationCheckpoint, materialize
from fleetsentry.operators.ranking import top_n_per_key

_log = logging.getLogger(__name__)

_CANDIDATES_SCHEMA = "node long, neighbour long, cosine double"
_CODE_BITS = 62
# Number of below-threshold candidates that a local join emits per node.
_NEAR_MISS_CANDIDATES = 3
_GROUP_ROWS_PER_BATCH = 4096
_MIN_GROWTH = 1.001


@dataclass(frozen=True)
class DescentSettings:
    """Tuning parameters for NN-descent."""

    neighbours: int = 8
    """Initial size of each neighbour list."""
    max_neighbours: int = 32
    """Maximum size of a neighbour list. A node with this many links may have more that are not listed."""
    trees: int = 16
    max_trees: int = 256
    leaf_size: int = 256
    audit_nodes: int = 1024
    recall: float = 0.995
    """Target for the mean fraction of a sampled node's true links found in its neighbour list."""


class NeighbourGraph(NamedTuple):
    """The result of NN-descent."""

    links: DataFrame
    """`node` and `neighbour` for each neighbour list entry that meets the threshold."""
    bridges: DataFrame
    """`source` and `target` edges that connect every linked pair seen, even if in no neighbour list."""
    recall: float


def build_neighbour_graph(
    nodes: DataFrame, threshold: float, settings: DescentSettings
) -> NeighbourGraph:
    """Build the graph of materialized `nodes`. Warns if recall is below target after `max_trees`."""
    builder = _GraphBuilder(nodes, threshold, settings)
    true_counts = materialize(
        _exact_link_counts(nodes, threshold, settings.audit_nodes)
    )
    for first_tree in range(0, settings.max_trees, settings.trees):
        builder.plant(range(first_tree, first_tree + settings.trees))
        while builder.refine():
            pass
        recall = _estimate_recall(builder.links(), true_counts, settings.max_neighbours)
        _log.info(
            "With %d trees the audited recall is %.4f.",
            first_tree + settings.trees,
            recall,
        )
        if recall >= settings.recall:
            break
    else:
        _log.warning(
            "The audited recall stays at %.4f, below %.4f.", recall, settings.recall
        )
    return NeighbourGraph(builder.links(), builder.bridges, recall)


class _GraphBuilder:
    """Maintains neighbour lists and bridge edges, checkpointed to shared storage after each step."""

    def __init__(self, nodes: DataFrame, threshold: float, settings: DescentSettings):
        spark = nodes.sparkSession
        self._nodes = nodes.select("node", "space", "embedding")
        self._threshold = threshold
        self._settings = settings
        self._introduce = partial(
            _introduce, threshold=threshold, most=settings.max_neighbours
        )
        self._offer_state = IterationCheckpoint(spark)
        self._list_state = IterationCheckpoint(spark)
        self._bridge_state = IterationCheckpoint(spark)
        self._lists = spark.createDataFrame(
            [], f"{_CANDIDATES_SCHEMA}, n_links long"
        ).limit(0)
        self._n_links = 0
        self.bridges = spark.createDataFrame([], EDGES_SCHEMA).limit(0)

    def links(self) -> DataFrame:
        """Return the neighbour list entries that meet the threshold."""
        return self._lists.filter(col("cosine") >= self._threshold).select(
            "node", "neighbour"
        )

    def plant(self, trees: range) -> None:
        """Add each node's nearest candidates from its leaf in each random projection tree.

        A tree is represented by sorting the nodes by which side of each random hyperplane they fall
        on. Leaves are fixed-size windows over that order, so their size is independent of density.
        """
        leaf_size = self._settings.leaf_size
        generate_candidates = self._introduce
        codes = arrow_udf(
            lambda embeddings: _compute_tree_codes(embeddings, trees), "array<long>"
        )("embedding")
        sort_keys = [
            "space",
            "tree",
            "code",
            xxhash64("node", "tree", lit(trees.start)),
        ]
        with_codes = self._nodes.select(
            "*", posexplode(codes.alias("codes")).alias("tree", "code")
        )
        sorted_nodes = with_codes.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        self._accept(
            sorted_nodes.mapInArrow(
                lambda batches: generate_candidates(_leaves(batches, leaf_size)),
                _CANDIDATES_SCHEMA,
            )
        )

    def refine(self) -> bool:
        """Run one NN-descent iteration and return whether the link count grew enough to continue.

        Only the nearest reverse neighbours are included, which bounds the group size for hub nodes.
        """
        settings = self._settings
        generate_candidates = self._introduce
        unsaturated = self._lists.filter(col("n_links") < settings.max_neighbours)
        nearest_first = [desc("cosine"), "node"]
        reverse_neighbours = top_n_per_key(
            unsaturated, ["neighbour"], nearest_first, settings.neighbours, "at"
        )
        endpoints = explode(array("node", "neighbour"))
        members = unsaturated.select("node", endpoints).union(
            reverse_neighbours.select("neighbour", endpoints)
        )
        members = members.toDF("centre", "node").distinct()
        groups = members.join(self._nodes, "node").repartition("centre")
        groups = groups.sortWithinPartitions("centre", "node")
        previous_n_links = self._n_links
        self._accept(
            groups.mapInArrow(
                lambda batches: generate_candidates(_iter_neighbourhoods(batches)),
                _CANDIDATES_SCHEMA,
            )
        )
        return self._n_links > previous_n_links * _MIN_GROWTH

    def _accept(self, candidates: DataFrame) -> None:
        """Merge candidates into the neighbour lists, doubling a list while all entries are links."""
        candidates = self._offer_state.advance(candidates)
        new_bridges = candidates.filter(col("cosine").isNull()).select(
            "node", "neighbour"
        )
        self.bridges = self._bridge_state.advance(
            self.bridges.union(new_bridges).distinct()
        )

        min_size = self._settings.neighbours
        max_size = self._settings.max_neighbours
        entries = self._lists.drop("n_links").union(
            candidates.filter(col("cosine").isNotNull())
        )
        deduplicated = entries.groupBy("node", "neighbour").agg(
            F.max("cosine").alias("cosine")
        )
        ranked = top_n_per_key(
            deduplicated, ["node"], [desc("cosine"), "neighbour"], max_size, "at"
        )
        n_links = count_if(col("cosine") >= self._threshold)
        with_counts = ranked.withColumn(
            "n_links", n_links.over(Window.partitionBy("node"))
        )
        doublings = greatest(ceil(log2((col("n_links") + 1) / min_size)), lit(0))
        neighbour_lists = with_counts.filter(
            col("at") <= min_size * F.pow(2, doublings)
        ).drop("at")
        self._lists, metrics = self._list_state.advance_measured(
            neighbour_lists, links=n_links
        )
        self._n_links = metrics["links"]


_Group = tuple[np.ndarray, Vectors]


def _compute_tree_codes(embeddings: pa.Array, trees: range) -> pa.Array:
    """Compute one code per vector and tree, with a sign bit for each of the tree's hyperplanes."""
    codes = np.empty((len(embeddings), len(trees)), np.int64)
    for mask in iter_length_masks(embeddings):
        values = Vectors.of(embeddings.filter(mask)).values
        for column, tree in enumerate(trees):
            planes = np.random.default_rng(tree).normal(
                size=(values.shape[1], _CODE_BITS)
            )
            codes[mask, column] = (values @ planes > 0) @ (1 << np.arange(_CODE_BITS))
    return pa.ListArray.from_arrays(
        np.arange(0, codes.size + 1, len(trees), "i4"), codes.ravel()
    )


def _leaves(batches: Iterator[pa.RecordBatch], leaf_size: int) -> Iterator[_Group]:
    """Yield sliding windows of `leaf_size` consecutive nodes per tree, with 50% overlap."""
    for batch in batches:
        starts, sizes = runs(batch["space"].to_numpy(), batch["tree"].to_numpy())
        for start, size in zip(starts, sizes, strict=True):
            tree = batch.slice(start, size)
            nodes = tree["node"].to_numpy()
            vectors = Vectors.of(tree["embedding"])
            for leaf_start in range(0, max(size - leaf_size // 2, 1), leaf_size // 2):
                leaf = slice(leaf_start, leaf_start + leaf_size)
                yield nodes[leaf], vectors.take(leaf)


def _iter_neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[_Group]:
    for table in rebatch_by_key(batches, ["centre"]):
        for same_dimension in map(table.filter, iter_length_masks(table["embedding"])):
            nodes = same_dimension["node"].to_numpy()
            vectors = Vectors.of(same_dimension["embedding"])
            for start, size in zip(
                *runs(same_dimension["centre"].to_numpy()), strict=True
            ):
                yield nodes[start : start + size], vectors.take(
                    slice(start, start + size)
                )


def _introduce(
    groups: Iterable[_Group], threshold: float, most: int
) -> Iterator[pa.RecordBatch]:
    """Run a local join on each group and yield the candidates in batches of bounded size."""
    buffer, n_rows = [], 0
    for nodes, vectors in groups:
        buffer += _local_join(nodes, vectors, threshold, most)
        n_rows += len(nodes)
        if n_rows >= _GROUP_ROWS_PER_BATCH:
            yield _to_record_batch(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _local_join(
    nodes: np.ndarray, vectors: Vectors, threshold: float, most: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each node's nearest links and a few near misses, plus bridge edges with a NaN cosine."""
    cosines = vectors.cosines_around(vectors, threshold)
    np.fill_diagonal(cosines, -np.inf)
    is_link = cosines >= threshold
    if len(linked := np.flatnonzero(is_link.any(axis=1))):
        sources, targets = to_star_edges(*np.nonzero(np.triu(is_link)))
        yield nodes[sources], nodes[targets], np.full(len(sources), np.nan)
        yield _select_top_candidates(
            nodes[linked], nodes, np.where(is_link, cosines, -np.inf)[linked], most
        )
        cosines[is_link] = -np.inf
    yield _select_top_candidates(nodes, nodes, cosines, _NEAR_MISS_CANDIDATES)


def _select_top_candidates(
    nodes: np.ndarray, candidates: np.ndarray, cosines: np.ndarray, most: int
) -> tuple[np.ndarray, ...]:
    most = min(most, len(candidates))
    columns = np.argpartition(cosines, -most, axis=1)[:, -most:].ravel()
    rows = np.repeat(np.arange(len(nodes)), most)
    is_valid = cosines[rows, columns] > -np.inf
    rows, columns = rows[is_valid], columns[is_valid]
    return nodes[rows], candidates[columns], cosines[rows, columns]


def _to_record_batch(candidates: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    nodes, neighbours, cosines = map(np.concatenate, zip(*candidates, strict=True))
    cosines = pa.array(cosines, mask=np.isnan(cosines))
    return pa.record_batch({"node": nodes, "neighbour": neighbours, "cosine": cosines})


def _exact_link_counts(
    nodes: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Count `true_links` by brute force for a bounded sample, omitting nodes that have no links."""
    nodes = nodes.select("node", "space", "embedding")
    sample = bounded_sample(nodes, struct("space", "embedding"), sample_size).toArrow()

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampled_spaces = sample["space"].to_numpy()
        for batch in batches:
            spaces = batch["space"].to_numpy()
            for space in np.intersect1d(spaces, sampled_spaces):
                space_sample = sample.filter(sampled_spaces == space)
                yield from _count_links(
                    space_sample, batch.filter(spaces == space), threshold
                )

    counts = nodes.mapInArrow(count_partition_links, "node long, n long")
    return counts.groupBy("node").agg(F.sum("n").alias("true_links"))


def _count_links(
    sample: pa.Table, batch: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    sample_vectors = Vectors.of(sample["embedding"])
    batch_vectors = Vectors.of(batch["embedding"])
    for chunk in iter_row_chunks(len(sample), len(batch)):
        nodes = sample["node"].to_numpy()[chunk]
        is_link = (
            sample_vectors.take(chunk).cosines_around(batch_vectors, threshold)
            >= threshold
        )
        counts = (is_link & (nodes[:, None] != batch["node"].to_numpy())).sum(axis=1)
        yield pa.record_batch({"node": nodes[counts > 0], "n": counts[counts > 0]})


def _estimate_recall(links: DataFrame, true_counts: DataFrame, most: int) -> float:
    """Return the mean recall of the sampled nodes, capping each true link count at `most`."""
    found_counts = (
        links.join(broadcast(true_counts), "node", "left_semi").groupBy("node").count()
    )
    recall = zeroifnull("count") / least("true_links", lit(most))
    return (
        true_counts.join(found_counts, "node", "left")
        .agg(coalesce(avg(recall), lit(1.0)))
        .first()[0]
    )
