"""Near-duplicate embeddings: exact cosine links within each label.

Vectors are compared only within their label. Every label is dealt into shards
of bounded size, and each pair of shards of a label is compared in one task by
a matrix product in double precision. A task reports, per vector, how many
links it found and one vector of its group, never the pairs themselves, so
what leaves it grows with the vectors however dense their groups are.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import read_table, stored
from tarmac.operators.graph import connected_components

COSINE = 0.93
#: Vectors to a shard, about.
SHARD = 4_096
#: Rows of one matrix product.
BATCH = 512


def links_between(a: np.ndarray, b: np.ndarray, cosine: float = COSINE) -> np.ndarray:
    """Pairs (i, j) of unit vectors with a[i] . b[j] >= cosine."""
    found = [np.stack(np.nonzero(a[i : i + BATCH] @ b.T >= cosine)) + [[i], [0]] for i in range(0, len(a), BATCH)]
    return np.concatenate(found, axis=1)


def _groups(n: int, pairs: np.ndarray) -> np.ndarray:
    """The smallest number reachable from each of 0..n-1 over the given pairs."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, pairs[0], low[pairs[1]])
        np.minimum.at(new, pairs[1], low[pairs[0]])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def similar_vectors(vectors: DataFrame, vec_id="vec_id", embedding="embedding", label="label", cosine=COSINE) -> DataFrame:
    """Per row: vec_id, n_links (other vectors at `cosine` or more with the same label), component_id and kept.

    component_id is the smallest id reachable over links. Vectors that are
    null, zero or hold nulls or non-finite numbers, and those without a label,
    link with nothing. Vectors of different length never link. Equal vectors
    are compared once and counted as often as they occur.
    """
    e, norm = F.col("e"), F.sqrt(F.aggregate("e", F.lit(0.0), lambda a, x: a + x * x))
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("e")
    )
    bad = e.isNull() | F.exists("e", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~F.coalesce(bad, F.lit(True)) & (norm > 0)
    key = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", F.transform("e", lambda x: x + 0.0)))
    rows = rows.withColumn("key", key)
    group = ["label", F.size("e").alias("d"), "key"]
    distinct = rows.where("key is not null").groupBy(*group).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("times"), F.first("e").alias("e")
    )
    distinct = stored(distinct, "vectors")
    sizes = distinct.groupBy("label", "d").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = distinct.join(sizes, ["label", "d"]).withColumn("shard", F.pmod(F.xxhash64("id", F.lit(7)), "shards"))

    def gather(f: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(f["e"].to_numpy())
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        row = {
            "label": f["label"].iloc[0],
            "d": x.shape[1],
            "shard": f["shard"].iloc[0],
            "ids": f["id"].to_numpy(np.int64).tobytes(),
            "times": f["times"].to_numpy(np.int64).tobytes(),
            "x": x.tobytes(),
        }
        return pd.DataFrame([row])

    kind = rows.schema["label"].dataType.simpleString()
    shards = dealt.groupBy("label", "d", "shard").applyInPandas(
        gather, f"label {kind}, d int, shard long, ids binary, times binary, x binary"
    )
    shards = stored(shards, "shards")

    def compare(f: pd.DataFrame) -> pd.DataFrame:
        r = f.iloc[0]
        a, b = (np.frombuffer(r[c]).reshape(-1, r["d"]) for c in ("qx", "x"))
        i, j = links_between(a, b, cosine)
        ids, times = (np.frombuffer(r[c], np.int64) for c in ("qids", "qtimes"))
        if r["q"] == r["shard"]:
            i, j = i[i < j], j[i < j]
        else:
            j = j + len(a)
            ids, times = (np.append(x, np.frombuffer(r[c], np.int64)) for x, c in ((ids, "ids"), (times, "times")))
        n = np.bincount(i, times[j], len(ids)) + np.bincount(j, times[i], len(ids))
        low = _groups(len(ids), np.stack([i, j]))
        out = pd.DataFrame({"id": ids, "n": n.astype(np.int64), "other": ids[low]})
        return out[out["n"] > 0]

    asked = shards.select("label", "d", F.col("shard").alias("q"), *[F.col(c).alias("q" + c) for c in ("ids", "times", "x")])
    pairs = asked.join(shards, ["label", "d"]).where("q <= shard")
    found = stored(pairs.groupBy("label", "d", "q", "shard").applyInPandas(compare, "id long, n long, other long"), "links")
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("other").alias("dst")))
    totals = found.groupBy("id").agg(F.sum("n").alias("n")).join(groups.withColumnRenamed("node", "id"), "id")
    classes = distinct.select("key", "id", "times").join(totals, "id", "left")
    out = rows.select("vec_id", "key").join(classes, "key", "left")
    return out.select(
        "vec_id",
        (F.coalesce("n", F.lit(0)) + F.coalesce("times", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("component", "id", "vec_id").cast("long").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: how many near duplicates it has, their group, and whether it stays."""
    return similar_vectors(read_table(spark, root, "embeddings"))
