"""A quality classifier built on compression: text resembles the examples that help compress it.

zstandard dictionaries are built from good and from bad labelled texts, for
two views of a text: as it is, and its skeleton (white space, punctuation,
capitals and digits). A text is compressed with each, block by block so that
the dictionary matters as much at its end as at its start. The differences of
the compressed sizes, each divided by the sum of the two, and how far the text
shrinks at all, give a score through a curve fitted on labelled texts that are
in no dictionary.
"""

import math

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import read_table

#: At most this many labelled texts of each kind are read, chosen by the hash of their id.
EXAMPLES = 3_000
#: Labelled texts with more characters than this are no examples; they are scored like all others.
EXAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 112_640
BLOCK = 2_048
LEVEL = 3
ACCEPT = 0.7
#: Texts that compress to more than this share of their size are as dense as any.
DENSE = 0.4
SMALL_LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)])


def build_dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """Equal shares of evenly spread texts, from all over them, up to `size` bytes: what a block resembles is found as is."""
    if not texts:
        return b" " * 8
    share = max(size // len(texts), 256)
    step = max(len(texts) * share // size, 1)
    chosen = texts[::step]
    starts = [max(len(t) - share, 0) * (k * 7 % 11) // 10 for k, t in enumerate(chosen)]
    return b"\n".join(t[i : i + share] for i, t in zip(starts, chosen))[:size]


def skeleton(data: bytes) -> bytes:
    """What is left of a text without its small letters and letters outside ASCII."""
    return data.translate(None, SMALL_LETTERS)


def size_differences(data: bytes, pairs) -> list[float]:
    """Evidence that a text is good: a size difference for each view, and how densely it compresses.

    A difference is (size with the bad dictionary - size with the good one) /
    their sum, over all blocks. An empty text has zero of everything.
    """
    out, packed = [], 0
    for view, (good, bad) in zip((data, skeleton(data)), pairs):
        blocks = [view[i : i + BLOCK] for i in range(0, len(view), BLOCK)]
        a, b = (sum(len(c.compress(x)) for x in blocks) for c in (good, bad))
        out.append((b - a) / (a + b) if blocks else 0.0)
        packed = packed or a
    return [*out, min(packed / len(data), DENSE) - DENSE if data else 0.0]


def compressors(dictionaries: tuple[bytes, bytes]) -> list:
    def one(content):
        d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False)

    return [one(x) for x in dictionaries]


def chance(x: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ curve[:-1] + curve[-1], -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, passes: int = 100) -> np.ndarray:
    """Slopes and offset of a logistic curve for labels `y` over `x`; both kinds of label weigh the same.

    Newton steps on the log likelihood with a small penalty on the slopes, so
    that separable labels still give a finite curve.
    """
    scale = np.maximum(x.std(axis=0), 1e-6)
    w = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))
    m = np.column_stack([x / scale, np.ones(len(x))])
    beta, penalty = np.zeros(m.shape[1]), np.diag([1e-3] * x.shape[1] + [1e-6])
    for _ in range(passes):
        p = chance(x / scale, beta)
        step = np.linalg.solve((m * (w * p * (1 - p))[:, None]).T @ m + penalty, m.T @ (w * (y - p)) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return np.append(beta[:-1] / scale, beta[-1])


def fit(docs: DataFrame, labels: DataFrame, doc_id="doc_id", text="text") -> dict:
    """Dictionaries and curve from labelled rows; `labels` has columns id and good (1 or 0).

    Half of the examples fill the dictionaries, the other half the curve. If
    one kind of label is missing, every text scores the share of good labels
    (0.5 without any label).
    """
    known = labels.where("id is not null and good in (0, 1)").groupBy("id").agg(F.min("good").alias("good"))
    kinds = [known.where(F.col("good") == g).orderBy(F.xxhash64("id"), "id").limit(EXAMPLES) for g in (0, 1)]
    body = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body")).where(F.char_length("body") <= EXAMPLE_CHARS)
    rows = body.join(F.broadcast(kinds[0].union(kinds[1])), "id").orderBy(F.xxhash64("id"), "id").toPandas()
    texts = {g: [t.encode("utf-8", "replace") for t in rows["body"][rows["good"] == g]] for g in (0, 1)}
    if not all(len(t) > 1 for t in texts.values()):
        share = float(rows["good"].mean()) if len(rows) else 0.5
        odds = math.log((share + 1e-3) / (1 - share + 1e-3))
        return {"dictionaries": [(b" " * 8, b" " * 8)] * 2, "curve": np.array([0.0, 0.0, 0.0, odds])}
    filling = [[texts[g][::2] for g in (1, 0)], [[skeleton(t) for t in texts[g][::2]] for g in (1, 0)]]
    dictionaries = [tuple(map(build_dictionary, view)) for view in filling]
    pairs = [compressors(d) for d in dictionaries]
    held = [(*size_differences(t, pairs), g) for g in (0, 1) for t in texts[g][1::2]]
    x = np.array(held)
    return {"dictionaries": dictionaries, "curve": fit_curve(x[:, :-1], x[:, -1])}


def score(docs: DataFrame, model: dict, doc_id="doc_id", text="text") -> DataFrame:
    """(doc_id, score) for every row: the calibrated chance that people would call the text good.

    Whole texts are scored. Null and empty texts have a size difference of
    zero. Repeated rows score alike; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames):
        pairs = [compressors(d) for d in shared.value["dictionaries"]]
        for f in frames:
            x = [size_differences((t or "").encode("utf-8", "replace"), pairs) for t in f["body"]]
            x = np.array(x, float).reshape(-1, 3)
            yield pd.DataFrame({"doc_id": f["doc_id"], "score": chance(x, shared.value["curve"])})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body"))
    return rows.mapInPandas(run, rows.select("doc_id", F.lit(0.0).alias("score")).schema)


def held_out(doc_id: Column) -> Column:
    """Every fourth document, by the checksum of its id, is kept out of training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def compression_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality score, the prediction, and whether it was kept out of training."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    out = score(docs, fit(docs, labels.where(~held_out(F.col("id")))))
    return out.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
