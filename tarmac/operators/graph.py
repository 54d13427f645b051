"""Iterative graph algorithms as DataFrame joins: weighted PageRank and connected components.

Iterations are chained lazily, several per Spark job; at the end of each
chain the node values are checkpointed to the session's shared checkpoint
folder (cutting lineage, so a lost executor recomputes at most one chain) and
a few convergence numbers are read back. The node and edge sets are
aggregated from flights, so they are bounded by the airports, not the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpoint_dir

ITERATIONS_PER_JOB = 10


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_error: float = 1e-7,
    per_job: int = ITERATIONS_PER_JOB,
    broadcast_max_rows: int = 200_000,
) -> DataFrame:
    """Weighted PageRank over edges (src, dst, weight); returns (node, rank) with ranks summing to 1.

    The fixed point is r(v) = (1 - d) / N + d * (sum over u->v of r(u) * w(u,v) / W(u) + D / N),
    with W(u) the outgoing weight of u and D the rank held by nodes without
    outgoing edges. It equals x / sum(x) for the fixed point of
    x = (1 - d) / N + d * (sum over u->v of x(u) * w(u,v) / W(u)), whose iteration
    needs no global sum: each step is one join of the edges with x and one
    grouped sum. That map is a d-contraction in L1, so after a chain of k steps
    the distance to the fixed point is at most d^k / (1 - d^k) * ||x_new - x_old||_1;
    iteration stops once that bound is below `rel_error` times the smallest
    value, and x is normalised once at the end.
    """
    spark = edges.sparkSession
    nodes = _materialize(_nodes(edges))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    trans = _materialize(
        edges.join(out_w, "src").select(
            "src", F.col("dst").alias("node"), (F.lit(damping) * F.col("weight") / F.col("_w")).alias("_p")
        )
    )
    base = nodes.select("node", F.lit((1 - damping) / n).alias("_v"))
    small = n <= broadcast_max_rows

    def step(x: DataFrame) -> DataFrame:
        side = x.select(F.col("node").alias("src"), "x")
        side = F.broadcast(side) if small else side
        flow = trans.join(side, "src").select("node", (F.col("_p") * F.col("x")).alias("_v"))
        return flow.unionByName(base).groupBy("node").agg(F.sum("_v").alias("x"))

    x = _materialize(nodes.select("node", F.lit(1.0 / n).alias("x")))
    while True:
        new = x
        for _ in range(per_job):
            new = step(new)
        new = _materialize(new)
        s = (
            new.join(x.select("node", F.col("x").alias("_old")), "node")
            .agg(F.sum(F.abs(F.col("x") - F.col("_old"))).alias("l1"), F.min("x").alias("low"))
            .first()
        )
        x = new
        contraction = damping**per_job
        if contraction / (1 - contraction) * s["l1"] <= rel_error * s["low"]:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for an undirected graph given as (src, dst); component = smallest node id.

    Alternates two steps until nothing changes. In the first, every node links
    its larger neighbours to the smallest node it knows; in the second, it links
    itself and its smaller neighbours to the smallest of them. Each pass keeps
    the components and shortens paths by about half, so a chain of n nodes takes
    about log(n) passes. The smallest neighbour is found by aggregation and
    joined back, so a hub is never gathered into one task.
    """

    def relink(pairs: DataFrame) -> DataFrame:
        """Points the neighbours `v` of every `u` at the smallest of them and `u`."""
        low = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(low, "u")

    def state(links: DataFrame):
        h = F.xxhash64("u", "v").cast("decimal(38,0)")
        return tuple(links.agg(F.count("*"), F.sum(h)).first())

    up = F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    nodes = _materialize(_nodes(edges).dropna())
    links = _materialize(edges.where("src != dst").select(*up).distinct())
    before = state(links)
    while before[0]:
        both = links.union(links.select("v", "u"))
        large = relink(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = relink(large.where("u != v").distinct())
        own = small.select("u", F.col("m").alias("v"))
        others = small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = _materialize(own.union(others).distinct())
        after = state(links)
        if after == before:
            break
        before = after
    return nodes.join(links.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
