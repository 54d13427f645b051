"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives do.

Anchors form a minimum spanning tree. The score of a row for an anchor differs
from its score for the anchor's parent by at most the length of the edge
between them times the row's norm. So each task goes down the tree with bounds
for all its rows and computes scores only where the bounds overlap the window
that is asked for: scores among the best so far, for positives, and the band
below each positive's score, for negatives. A computed score narrows the
bounds for the anchors below.
"""

from collections import namedtuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored

POSITIVES, NEGATIVES = 5, 10
#: Least and greatest score of a negative, in percent of the positive's.
LOW, HIGH = 30, 90
#: Components are scaled by this and rounded down before they are multiplied.
SCALE = 256
#: Anchors whose tree is built and searched at a time.
BLOCK = 4_096
#: Rows that one task handles, at least, where there are enough.
TASK_ROWS = 8_192

Anchors = namedtuple("Anchors", "ids labels vectors parent edge order")


def quantised(vectors, scale: int = SCALE) -> np.ndarray:
    """Rows of whole numbers, held as doubles: sums of their products are exact below 2**53."""
    return np.floor(np.stack([np.asarray(v, float) for v in vectors]) * scale)


def spanning_tree(ids, labels, vectors: np.ndarray) -> Anchors:
    """The minimum spanning tree over the distances of the vectors, and an order that has parents first."""
    n = len(vectors)
    parent, edge, order = np.full(n, -1), np.full(n, np.inf), []
    outside, at = np.ones(n, bool), 0
    for _ in range(n):
        order.append(at)
        outside[at] = False
        far = np.linalg.norm(vectors - vectors[at], axis=1)
        closer = outside & (far < edge)
        parent[closer], edge[closer] = at, far[closer]
        at = int(np.argmin(np.where(outside, edge, np.inf))) if outside.any() else at
        if outside.any() and not outside[at]:  # distances beyond what a double holds
            at = int(np.argmax(outside))
    return Anchors(np.asarray(ids), np.asarray(labels), vectors, parent, edge, order)


def scores_in_window(anchors: Anchors, x: np.ndarray, window):
    """Yields (anchor, rows, scores) for all rows of `x` that `window` asks for, and a few others.

    `window(anchor)` returns which rows are eligible, and the least and the greatest score of interest.
    """
    norm = np.linalg.norm(x, axis=1)
    low, high = np.empty((2, len(anchors.ids), len(x)))
    for a in anchors.order:
        eligible, least, most = window(a)
        p = anchors.parent[a]
        if p < 0:
            low[a] = high[a] = x @ anchors.vectors[a]
            rows = np.nonzero(eligible)[0]
        else:
            reach = anchors.edge[a] * norm * (1 + 1e-9) + 1e-3  # room for rounding
            low[a], high[a] = low[p] - reach, high[p] + reach
            rows = np.nonzero(eligible & (high[a] >= least) & (low[a] <= most))[0]
            low[a, rows] = high[a, rows] = x[rows] @ anchors.vectors[a]
        if len(rows):
            yield a, rows, low[a, rows]


class Best:
    """The `size` highest scores of each of `n` lists; equal scores by ascending id, equal rows once."""

    def __init__(self, n: int, size: int):
        self.size, self.lists = size, [(np.empty(0), np.empty(0, np.int64))] * n

    def least(self, k: int) -> float:
        scores = self.lists[k][0]
        return scores[-1] if len(scores) == self.size else -np.inf

    def add(self, k: int, scores: np.ndarray, ids: np.ndarray) -> None:
        some = scores >= self.least(k)
        if some.any():
            scores, ids = np.append(self.lists[k][0], scores[some]), np.append(self.lists[k][1], ids[some])
            order = np.lexsort((ids, -scores))
            scores, ids = scores[order], ids[order]
            new = np.append(True, (np.diff(scores) != 0) | (np.diff(ids) != 0))
            self.lists[k] = scores[new][: self.size], ids[new][: self.size]

    def rows(self, keys: dict) -> pd.DataFrame:
        sizes = [len(s) for s, _ in self.lists]
        found = {c: np.repeat(np.asarray(v, np.int64), sizes) for c, v in keys.items()}
        scores, ids = (np.concatenate([x[i] for x in self.lists] or [np.empty(0)]) for i in (0, 1))
        return pd.DataFrame({**found, "id": ids.astype(np.int64), "score": scores.astype(np.int64)})


def _parts(frames, anchors: Anchors, scale: int):
    """(ids, labels, vectors) of as many rows at a time as bounds for all anchors leave room for."""
    size = max((1 << 22) // len(anchors.ids), 64)
    for f in frames:
        for i in range(0, len(f), size):
            part = f.iloc[i : i + size]
            yield part["id"].to_numpy(np.int64), part["label"].to_numpy(), quantised(part["e"], scale)


def best_positives(anchors: Anchors, size: int, scale: int):
    """For mapInPandas: the best rows of each anchor's label within one task."""

    def run(frames):
        best = Best(len(anchors.ids), size)
        for ids, labels, x in _parts(frames, anchors, scale):

            def same(a, ids=ids, labels=labels):
                return (labels == anchors.labels[a]) & (ids != anchors.ids[a]), best.least(a), np.inf

            for a, rows, scores in scores_in_window(anchors, x, same):
                best.add(a, scores, ids[rows])
        yield best.rows({"anchor": range(len(anchors.ids))})

    return run


def best_negatives(anchors: Anchors, positives: pd.DataFrame, size: int, low: int, high: int, scale: int):
    """For mapInPandas: the best rows of other labels below each positive's score within one task."""
    of_anchor = [np.nonzero(positives["anchor"].to_numpy() == a)[0] for a in range(len(anchors.ids))]
    least, most = (np.asarray(positives["score"], float) * p for p in (low, high))

    def run(frames):
        best = Best(len(positives), size)
        for ids, labels, x in _parts(frames, anchors, scale):

            def other(a, labels=labels):
                bands = [(max(least[k] / 100, best.least(k)), most[k] / 100) for k in of_anchor[a] if least[k] <= most[k]]
                return labels != anchors.labels[a], min((b[0] for b in bands), default=np.inf), max((b[1] for b in bands), default=-np.inf)

            for a, rows, scores in scores_in_window(anchors, x, other):
                for k in of_anchor[a]:
                    inside = (100 * scores >= least[k]) & (100 * scores <= most[k])
                    best.add(k, scores[inside], ids[rows[inside]])
        of_positive = {"positive_id": positives["id"], "positive_score": positives["score"]}
        yield best.rows({"anchor": positives["anchor"], "anchor_id": anchors.ids[positives["anchor"]], **of_positive})

    return run


def _first(found: DataFrame, keys: list, size: int) -> DataFrame:
    """The `size` best rows per key over all tasks, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.dropDuplicates([*keys, "id", "score"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id="vec_id",
    embedding="embedding",
    label="label",
    positives=POSITIVES,
    negatives=NEGATIVES,
    low=LOW,
    high=HIGH,
    scale=SCALE,
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels with low to high percent of its score.

    Scores are inner products of the scaled, rounded-down vectors. A positive
    is one of the best rows of the anchor's label under another id. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.

    Rows take no part if their id, label or vector is null, or if the vector
    holds null or non-finite numbers. Only vectors of equal length are
    compared. Repeated rows count once. Scores must stay below 2**53.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(embedding).cast("array<double>").alias("e"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    finite = F.forall("e", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("e") > 0))
    sizes = rows.groupBy(F.size("e").alias("d")).agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors")).collect()
    results = []
    for d, n, count in sizes:
        alike = rows.where(F.size("e") == d)
        asked = alike.where("is_anchor").select("id", "label", "e").distinct()
        alike = alike.select("id", "label", "e").coalesce(-(-n // TASK_ROWS))
        blocks = -(-count // BLOCK)
        for b in range(blocks):
            block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toPandas()
            if block.empty:
                continue
            anchors = spanning_tree(block["id"], block["label"], quantised(block["e"], scale))
            found = alike.mapInPandas(best_positives(anchors, positives, scale), "anchor long, id long, score long")
            best = _first(found, ["anchor"], positives).toPandas()
            below = best_negatives(anchors, best, negatives, low, high, scale)
            schema = "anchor long, anchor_id long, positive_id long, positive_score long, id long, score long"
            firsts = _first(alike.mapInPandas(below, schema), ["anchor", "positive_id"], negatives)
            results.append(stored(firsts, "negatives"))
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = spark.createDataFrame([], columns)
    for found in results:
        found = found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        out = out.unionByName(found.select(*out.columns))
    return out
