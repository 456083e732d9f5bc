"""Graph algorithms over airport networks, as iterated DataFrame joins.

Vertices and edges are DataFrames; each iteration is one join and one
aggregation over the edge list, and the driver only sees per-iteration
scalars (how much changed). Lineage is cut after each iteration with a
reliable checkpoint in the session's checkpoint folder, so a lost executor
never forces a replay of earlier iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.joins import BROADCAST_ROW_LIMIT
from contrail.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def airport_vertices(flights: DataFrame, a: str = "departure_airport", b: str = "arrival_airport") -> DataFrame:
    """Distinct non-null airport codes found in either column, as ``id``."""
    ids = flights.select(F.col(a).alias("id")).union(flights.select(F.col(b).alias("id")))
    return ids.where(F.col("id").isNotNull()).distinct()


def directed_edges(flights: DataFrame, src: str = "departure_airport", dst: str = "arrival_airport",
                   weight: str | None = None) -> DataFrame:
    """Distinct (src, dst) pairs with both ends present and different.

    With ``weight`` set, each pair carries the number of rows behind it.
    """
    rows = flights.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    if weight:
        return rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias(weight))
    return rows.distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, block: int = 4) -> DataFrame:
    """Label every vertex with the smallest id of its undirected component.

    Min-label propagation: each round every vertex takes the smallest label
    among itself and its neighbours. ``block`` rounds run as one plan, then
    the labels are checkpointed; the loop ends when a block changes no label.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # A link from each vertex to itself keeps its own label among those offered.
    both = _cut(both.union(vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"))).distinct())

    def step(labels: DataFrame) -> DataFrame:
        offered = both.join(labels, both["src"] == labels["id"]).select(F.col("dst").alias("id"), "label")
        return offered.groupBy("id").agg(F.min("label").alias("label"))

    labels = _cut(vertices.select("id", F.col("id").alias("label")))
    while True:
        new = labels
        for _ in range(block):
            new = step(new)
        new = _cut(new)
        old = labels.select("id", F.col("label").alias("__old"))
        changed = new.join(old, "id").where(F.col("label") < F.col("__old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def bfs_hops(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest directed edges from the source to each reachable vertex.

    ``source`` holds the starting vertex in column ``id`` (one row); the
    result always contains it with 0 hops.
    """
    e = _cut(edges.select("src", "dst").distinct())
    visited = _cut(source.where(F.col("id").isNotNull()).select("id", F.lit(0).alias("hops")))
    frontier = visited
    for step in count(1):
        reached = frontier.join(e, frontier["id"] == e["src"]).select(F.col("dst").alias("id")).distinct()
        new = reached.join(visited, "id", "left_anti").select("id", F.lit(step).alias("hops"))
        new = _cut(new)
        if new.limit(1).count() == 0:
            return visited
        visited = _cut(visited.union(new))
        frontier = new


def pagerank(vertices: DataFrame, edges: DataFrame, weight: str = "w", damping: float = 0.85,
             tolerance: float = 1e-5, block: int = 10) -> DataFrame:
    """Stationary PageRank of a weighted directed graph, summing to 1.

    Solves r(v) = (1 - d)/N + d * (sum over u of r(u) w(u,v) / W(u) + D / N),
    where D is the rank held by vertices without outgoing weight.

    D adds the same amount to every vertex, so it only scales the solution.
    The iteration leaves it out and the ranks are scaled to sum to 1 at the
    end; no step needs a global sum. ``block`` iterations run as one plan and
    shrink the error to d ** block of what it was. The ranks are checkpointed
    after each block, and the loop stops once no rank moved by more than
    ``tolerance`` relative to itself.
    """
    v = _cut(vertices.select("id").distinct())
    n = v.count()
    if n == 0:
        return v.select("id", F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum(weight).alias("__W"))
    # A link of no weight from every vertex to itself keeps vertices without
    # incoming links in each iteration's aggregate.
    links = _cut(edges.join(out_w, "src").select("src", "dst", (F.col(weight) / F.col("__W")).alias("p"))
                 .union(v.select("id", "id", F.lit(0.0))))
    # The rank table has one row per vertex; ship it whole when that is small.
    small = n <= BROADCAST_ROW_LIMIT

    def step(x: DataFrame) -> DataFrame:
        x = F.broadcast(x) if small else x
        return (links.join(x, links["src"] == x["id"]).groupBy(F.col("dst").alias("id"))
                .agg((F.lit((1.0 - damping) / n) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank")))

    x = _cut(v.select("id", F.lit(1.0 / n).alias("rank")))
    while True:
        y = x
        for _ in range(block):
            y = step(y)
        y = _cut(y)
        moved = y.join(x.withColumnRenamed("rank", "__old"), "id").agg(
            F.max(F.abs(F.col("rank") - F.col("__old")) / F.col("rank"))).first()[0]
        x = y
        if moved < tolerance:
            break
    total = x.agg(F.sum("rank")).first()[0]
    return x.select("id", (F.col("rank") / F.lit(total)).alias("rank"))
