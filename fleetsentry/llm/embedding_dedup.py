"""Deduplicate embeddings by cosine similarity.

Identical vectors are collapsed into one node, and `neighbour_descent` links the nodes. A node whose
neighbour list is full (`crowded`) is then compared with every member of its component. These block
comparisons return counts instead of pairs, so dense clusters are counted exactly and in parallel.
Nodes within half the threshold angle of their centroid (the core) are guaranteed to link with each
other, so those comparisons are skipped.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fleetsentry.llm.components import with_components
from fleetsentry.llm.neighbour_descent import DescentSettings, build_neighbour_graph
from fleetsentry.llm.vectors import (
    ROUNDING_TOLERANCE,
    Vectors,
    iter_length_masks,
    is_valid_embedding,
    compare_in_blocks,
    iter_row_chunks,
)
from fleetsentry.operators.lineage import materialize

SIMILARITY_THRESHOLD = 0.93

_COUNTS_SCHEMA = "node long, n long"
_BLOCK_ROWS = 4096


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    settings: DescentSettings = DescentSettings(),
) -> DataFrame:
    """Cluster near duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows link if they have the same `label` and `embedding` dimension and the search finds a
    cosine similarity of at least `threshold`; pairs below it never link. `component_id` is the
    minimum id in the connected component, and that id is kept. Rows with a null label or a null,
    empty, zero or non-finite vector have no links. Duplicate rows are preserved and link with each
    other. Rows with a null id can link but are never kept. Other columns are ignored, and empty
    input returns no rows.
    """
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    is_valid = col("label").isNotNull() & is_valid_embedding(col("embedding"))
    deduplicated = (
        rows.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    blocking_key = xxhash64("label", size("embedding"))
    indexed = deduplicated.withColumn("node", monotonically_increasing_id())
    nodes = materialize(indexed.withColumn("space", blocking_key))

    graph = build_neighbour_graph(nodes, threshold, settings)
    degrees = graph.links.groupBy("node").count()
    is_crowded = (zeroifnull("count") >= settings.max_neighbours).alias("crowded")
    nodes = with_components(nodes, graph.bridges)
    nodes = materialize(
        nodes.join(degrees, "node", "left").select(*nodes.columns, is_crowded)
    )
    counts = _count_sparse_links(nodes, graph.links).unionByName(
        _count_dense_links(nodes, threshold)
    )
    node_counts = nodes.join(
        counts.groupBy("node").agg(F.sum("n").alias("n")), "node", "left"
    )

    n_links = (zeroifnull("n") + col("copies") - 1).alias("n_links")
    valid_rows = rows.filter(is_valid).join(node_counts, ["label", "embedding"])
    invalid_rows = rows.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    groups = valid_rows.select("vec_id", n_links, "component_id").union(invalid_rows)
    return groups.withColumn(
        "kept", (col("vec_id") == col("component_id")).eqNullSafe(True)
    )


def _count_sparse_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the neighbour's `copies` for both endpoints of each link between uncrowded nodes."""
    sparse_nodes = nodes.filter(~col("crowded"))
    neighbours = sparse_nodes.select(
        col("node").alias("neighbour"), col("copies").alias("n")
    )
    symmetric_links = links.union(links.select("neighbour", "node")).distinct()
    counts = symmetric_links.join(neighbours, "neighbour").select("node", "n")
    return counts.join(sparse_nodes, "node", "left_semi")


def _count_dense_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Sum the neighbours' `copies` for both endpoints of all links that involve a crowded node."""
    members = materialize(_find_dense_components(nodes, threshold))
    core = members.filter("in_core")
    periphery = members.filter("crowded AND NOT in_core")
    totals = materialize(core.groupBy("component").agg(F.sum("copies").alias("total")))
    core_counts = core.join(totals, "component").selectExpr(
        "node", "total - copies AS n"
    )

    def count_links(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        count_fn = partial(_count_block_links, threshold=threshold)
        return compare_in_blocks(
            queries,
            candidates,
            "component",
            "node",
            count_fn,
            _COUNTS_SCHEMA,
            _BLOCK_ROWS,
        )

    core_to_sparse_counts = count_links(core, members.filter("NOT crowded"))
    return core_counts.union(core_to_sparse_counts).union(
        count_links(periphery, members)
    )


def _find_dense_components(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the members of components that contain crowded nodes, with an `in_core` flag."""

    def compute_cosines(left: pa.Array, right: pa.Array) -> pa.Array:
        cosines = np.empty(len(left))
        for mask in iter_length_masks(left):
            left_vecs = Vectors.of(left.filter(mask))
            right_vecs = Vectors.of(right.filter(mask))
            cosines[mask] = left_vecs.paired_cosines(right_vecs)
        return pa.array(cosines)

    exploded = nodes.filter("crowded").select("component", posexplode("embedding"))
    means = (
        exploded.groupBy("component", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("component")
    )
    centroid = sort_array(collect_list(struct("pos", "mean")))["mean"]
    members = nodes.join(materialize(means.agg(centroid.alias("centre"))), "component")

    has_centroid = is_valid_embedding(col("centre"))
    reference = when(has_centroid, col("centre")).otherwise(col("embedding"))
    cos_half_angle = math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE
    is_near = has_centroid & (
        arrow_udf(compute_cosines, "double")("embedding", reference) >= cos_half_angle
    )
    in_core = (col("crowded") & is_near).alias("in_core")
    return members.select(
        "component", "node", "embedding", "copies", "crowded", in_core
    )


def _count_block_links(
    crowded: pa.Table, members: pa.Table, threshold: float
) -> pa.Table:
    query_vecs = Vectors.of(crowded["embedding"])
    member_vecs = Vectors.of(members["embedding"])
    query_nodes = crowded["node"].to_numpy()
    member_nodes = members["node"].to_numpy()
    query_copies = crowded["copies"].to_numpy()
    member_copies = members["copies"].to_numpy()
    query_counts = np.zeros_like(query_nodes)
    member_counts = np.zeros_like(member_nodes)
    for chunk in iter_row_chunks(len(query_nodes), len(member_nodes)):
        is_link = (
            query_vecs.take(chunk).cosines_around(member_vecs, threshold) >= threshold
        )
        is_link &= query_nodes[chunk, None] != member_nodes
        query_counts[chunk] = is_link @ member_copies
        member_counts += query_copies[chunk] @ is_link
    # Avoid double counting: crowded nodes outside the core count all their links as queries.
    emit_mask = members["in_core"].to_numpy() | ~members["crowded"].to_numpy()
    nodes = (query_nodes, member_nodes[emit_mask])
    counts = (query_counts, member_counts[emit_mask])
    return pa.table({"node": np.concatenate(nodes), "n": np.concatenate(counts)})
