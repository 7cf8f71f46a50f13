"""Connected components of the near-duplicate graph over a table's distinct contents."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from fleetsentry.llm.arrays import to_star_edges
from fleetsentry.operators.graphs import connected_components
from fleetsentry.operators.lineage import materialize

EDGES_SCHEMA = "source long, target long"

_EDGES_PER_BATCH = 500_000


def thin_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges, in bounded batches, to star graphs with the same connectivity.

    The output depends on edge order, so the input order must be deterministic across task retries.
    """

    def to_star_batch(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(buffer)
        endpoints = to_star_edges(
            edges["source"].to_numpy(), edges["target"].to_numpy()
        )
        return pa.record_batch(list(endpoints), names=["source", "target"])

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= _EDGES_PER_BATCH:
            yield to_star_batch(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield to_star_batch(buffer)


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its `component` (min `node`) and `component_id` (min `first_id`).

    Both sides of the only join on `component` come directly from a shuffle, so adaptive query
    execution can split the skewed partition of a very large component.
    """
    sorted_edges = edges.distinct().sortWithinPartitions("target", "source")
    components = connected_components(sorted_edges.mapInArrow(thin_edges, EDGES_SCHEMA))
    members = components.join(nodes, "node").groupBy("component")
    labelled = components.join(
        materialize(members.agg(F.min("first_id").alias("least"))), "component"
    )
    columns = {
        "component": coalesce("component", "node"),
        "component_id": coalesce("least", "first_id"),
    }
    return nodes.join(labelled, "node", "left").withColumns(columns).drop("least")
