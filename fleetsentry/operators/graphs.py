"""Graph algorithms on edge tables with the columns `source` and `target`.

Every loop runs until nothing changes and writes its state to the shared folder after each pass, so
that a lost executor costs one pass at most. Superseded passes are removed.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from fleetsentry.operators.joins import salted_join
from fleetsentry.operators.lineage import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

# PageRank steps between two writes, and the most links of one node that are joined in one task.
_STEPS_PER_PASS = 8
LINKS_PER_TASK = 250_000


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Replace the `parent` (or null) of each `node` of a forest by its `root` and the `hops` to it.

    Each pass doubles the distance that a pointer spans, so a chain of n nodes takes log n passes.
    Both sides of the join come straight from a shuffle, which lets adaptive execution split the
    descendants of a popular node without copying every other node.
    """
    is_open = col("parent").isNotNull()
    pointers = nodes.withColumns(
        {
            "root": coalesce("parent", "node"),
            "hops": is_open.cast("int"),
            "open": is_open,
        }
    ).drop("parent")
    jump = {
        "root": col("ahead.root"),
        "hops": col("hops") + col("ahead.hops"),
        "open": col("ahead.open"),
    }
    state = IterationCheckpoint(nodes.sparkSession)
    while True:
        pointers, left = state.advance_measured(pointers, open=count_if("open"))
        if not left["open"]:
            return pointers.drop("open")
        ahead = pointers.select(col("node").alias("root"), struct(*jump).alias("ahead"))
        jumped = (
            pointers.filter("open").join(ahead, "root").withColumns(jump).drop("ahead")
        )
        pointers = pointers.filter(~col("open")).unionByName(jumped)


def connected_components(edges: DataFrame) -> DataFrame:
    """Each `node` linked to another, with the least node of its `component`. Edges are undirected.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Edges point to the smaller node and never grow in number.
    """
    links = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    state = IterationCheckpoint(edges.sparkSession)
    links = state.advance(links.distinct())
    while not _is_star_forest(links):
        links = state.advance(_small_star(state.advance(_large_star(links))))
    centres = links.select(col("low").alias("high"), "low").distinct()
    return links.unionByName(centres).toDF("node", "component")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link the greater neighbours of each node to its least neighbour, if that is less than it."""
    least = _min_neighbours(links).withColumnRenamed("high", "low")
    joined = salted_join(links, least, ["low"], ["high"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its lesser neighbours to the least of those."""
    joined = salted_join(links, _min_neighbours(links), ["high"], ["low"])
    moved = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(moved.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node with a link to a smaller node has no other link."""
    ends = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()


def earliest_arrivals(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """The nodes that can be reached from the seeds over edges of strictly rising time.

    Seeds have `node`, `time` and `id`; edges have a `time` and an `id` too. Gives per `node` the
    earliest `time`, the lowest `id` that arrives then, and the fewest `hops` of any path. A node is
    expanded again only when it is reached earlier than before.
    """
    seeds = materialize(seeds)
    reachable = (
        edges.select("target").union(seeds.select("node")).distinct().toDF("source")
    )
    usable = salted_join(edges, reachable, ["source"], ["id"], "left_semi")
    edges = materialize(
        usable.groupBy("source", "target", "time").agg(F.min("id").alias("id"))
    )
    arrivals = seeds.select("node", "time", "id", lit(0).alias("hops"))
    state = IterationCheckpoint(seeds.sparkSession)
    for hops in count():
        known_time = F.min(when(col("hops") < hops, col("time")))
        best = arrivals.groupBy("node").agg(
            F.min(struct("time", "id")).alias("first"),
            F.min("hops").alias("hops"),
            (~F.min("time").eqNullSafe(known_time)).alias("improved"),
        )
        reached, progress = state.advance_measured(
            best.select("node", "first.*", "hops", "improved"),
            improved=count_if("improved"),
        )
        if not progress["improved"]:
            break
        frontier = reached.filter("improved").select(
            col("node").alias("source"), col("time").alias("since")
        )
        onward = salted_join(edges, frontier, ["source"], ["id"]).filter("time > since")
        arrivals = reached.drop("improved").unionByName(
            onward.select(
                col("target").alias("node"), "time", "id", lit(hops + 1).alias("hops")
            )
        )
    return reached.drop("improved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """The PageRank `score` of each `node`, over distinct edges between different nodes.

    Nodes without outgoing edges spread their score over all nodes. That share is measured once
    per pass and held for the pass's steps, which leads to the same fixed point without an action
    per step. The loop ends when one step moves less than `tolerance` of the total score.
    """
    degrees = edges.groupBy("source").agg(F.count("*").alias("n_out"))
    sources, size = materialize_with_metrics(
        nodes.select(col("node").alias("source")).join(degrees, "source", "left"),
        nodes=F.count("*"),
        widest=F.max("n_out"),
    )
    if not size["widest"]:
        return nodes.select("node", lit(1 / max(size["nodes"], 1)).alias("score"))

    shares = salted_join(edges, sources, ["source"], ["target"]).select(
        "source", "target", (damping / col("n_out")).alias("share")
    )
    # A row from each node to itself keeps unlinked nodes and carries the previous score along.
    loops = sources.select(
        "source", col("source").alias("target"), col("n_out").isNull().alias("dangling")
    )
    links = materialize(shares.unionByName(loops, allowMissingColumns=True))

    scores = sources.select("source", lit(1 / size["nodes"]).alias("score"))
    dangling_share = 0.0
    state = IterationCheckpoint(nodes.sparkSession)
    while True:
        inflow = (1 - damping + damping * dangling_share) / size["nodes"]
        for _ in range(_STEPS_PER_PASS):
            scores = _page_rank_step(
                links, scores, inflow, size["widest"] > LINKS_PER_TASK
            )
        scores, sums = state.advance_measured(
            scores,
            total=F.sum("score"),
            dangling=F.sum(col("score") * col("dangling").cast("int")),
            moved=F.sum(F.abs(col("score") - col("previous"))),
        )
        scores = scores.select("source", (col("score") / sums["total"]).alias("score"))
        if sums["moved"] <= tolerance * sums["total"]:
            return scores.withColumnRenamed("source", "node")
        dangling_share = sums["dangling"] / sums["total"]


def _page_rank_step(
    links: DataFrame, scores: DataFrame, inflow: float, salted: bool
) -> DataFrame:
    """One PageRank step. Salting costs a second shuffle, so only graphs with a hub pay for it."""
    scores = scores.select("source", "score")
    if salted:
        flows = salted_join(links, scores, ["source"], ["target"])
    else:
        flows = links.join(scores, "source")
    return flows.groupBy(col("target").alias("source")).agg(
        (inflow + coalesce(F.sum(col("score") * col("share")), lit(0.0))).alias(
            "score"
        ),
        F.max(when(col("share").isNull(), col("score"))).alias("previous"),
        F.max("dangling").alias("dangling"),
    )
