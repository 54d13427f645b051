"""The route network: airport importance and connected groups of airports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import measures as M
from tarmac.operators.graph import connected_components, pagerank
from tarmac.plans import inputs
from tarmac.session import checkpoint_dir


def flown_links(silver: DataFrame) -> DataFrame:
    """Directed links (src, dst, weight) of flown flights between two different non-NULL codes."""
    rows = silver.filter(
        M.flown() & F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull() & (F.col("origin_code") != F.col("dest_code"))
    )
    return rows.groupBy(F.col("origin_code").alias("src"), F.col("dest_code").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def airport_hub_rank(silver: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every airport in the flown network, links weighted by flights, with its departures.

    The link table is aggregated once and checkpointed, so the iterations read
    a few thousand rows instead of recomputing silver.
    """
    checkpoint_dir(silver.sparkSession)
    links = flown_links(silver).checkpoint(eager=True)
    ranks = pagerank(links, damping=damping)
    departures = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").cast("long").alias("departures"))
    return ranks.join(departures, "node", "left").select(
        F.col("node").alias("airport_code"),
        F.col("rank").alias("hub_rank"),
        F.coalesce("departures", F.lit(0)).cast("long").alias("departures"),
    )


def route_network_components(silver: DataFrame) -> DataFrame:
    """Connected groups over all rows with two non-NULL codes (cancelled rows included)."""
    rows = silver.filter(F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull())
    links = rows.select(F.col("origin_code").alias("src"), F.col("dest_code").alias("dst")).distinct()
    labels = connected_components(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("airport_code"), F.col("component").alias("component_id"), "component_size"
    )


def airport_hub_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_hub_rank(inputs.silver(spark, root))


def route_network_components_job(spark: SparkSession, root: str) -> DataFrame:
    return route_network_components(inputs.silver(spark, root))
