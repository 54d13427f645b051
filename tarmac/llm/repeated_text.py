"""Removing long byte strings that occur more than once anywhere in a corpus.

Every 400-byte string contains an anchor: its 32-byte substring with the
smallest hash. Consecutive strings mostly share their anchor, so a text falls
into runs of about 185 starts that one row can stand for:

1. Runs whose whole stretch of text occurs twice are repeated throughout.
2. Runs whose anchor occurs nowhere else hold no repeated string.
3. The others (the edges of repeated passages) send their stretch of text to
   where the stretches with the same anchor are, and every single string in
   them is compared. Anchors with very many different stretches send hashes of
   the single strings instead, which are counted wherever they fall.

All comparisons are of 64-bit hashes over whole texts; nothing is sampled.
"""

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import read_table, stored

#: A byte string of this length that starts at two places is removed from both.
LENGTH = 400
GRAM = 32
#: Texts are read in blocks of this many starts.
BLOCK = 1 << 19
#: Anchors with more different stretches than this have their strings counted one by one across the cluster.
CROWD = 5_000
#: Stretches of text compared in one task, about.
STRETCHES = 20_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(BASE, BLOCK + LENGTH + 1), _powers(INVERSE, BLOCK + LENGTH + 1)
#: One random number for each byte value.
_VALUES = np.random.default_rng(2048).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def scatter(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Rolling:
    """Hashes of all substrings of a byte array, from sums of its prefixes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _UP[: len(data)], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * _DOWN[:n]

    def at(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * _DOWN[start]


def runs(data: np.ndarray, length: int = LENGTH):
    """Splits the starts of all `length`-byte strings of a block into runs that share an anchor.

    The anchor of a string is its GRAM-byte substring with the smallest hash
    (the first, if several are), so equal strings have equal anchors at equal
    distances. Returns arrays: first and last start, anchor position, anchor
    hash, and the hash of everything the run's strings cover.
    """
    h = Rolling(data)
    grams = scatter(h.all(GRAM))
    width = length - GRAM + 1
    low = (grams & ~np.uint64((1 << 20) - 1)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[: reach - width], low[width - reach :])
    anchor = (low & np.uint64((1 << 20) - 1)).astype(np.int64)
    first = np.nonzero(np.diff(anchor, prepend=-1))[0]
    last = np.append(first[1:], len(anchor)) - 1
    at = anchor[first]
    whole = scatter(h.at(first, last + length) + ((at - first) * 1000 + last - first).astype(np.uint64))
    return first, last, at, grams[at], whole


def text_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, start, n, anchor, whole) of every run of every text; texts shorter than `length` have none."""

    def run(frames):
        for f in frames:
            parts = []
            for key, text in zip(f["key"], f["body"]):
                data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                for at in range(0, len(data) - length + 1, BLOCK):
                    first, last, _, anchor, whole = runs(data[at : at + BLOCK + length - 1], length)
                    parts.append((np.full(len(first), key), at + first, last - first + 1, anchor, whole))
            columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] or [np.empty(0, np.int64)] * 5
            yield pd.DataFrame(dict(zip(("key", "start", "n", "anchor", "whole"), columns)))

    long_enough = docs.where(F.octet_length("body") >= length)
    return long_enough.mapInPandas(run, "key long, start long, n long, anchor long, whole long")


def packed(docs: DataFrame) -> DataFrame:
    """`docs` (key, body, ...) with the text as compressed bytes, which makes the shuffles that carry it smaller."""
    others = [c for c in docs.columns if c != "body"]

    def run(frames):
        z = zstandard.ZstdCompressor(level=1)
        for f in frames:
            yield f[others].assign(body=[z.compress((t or "").encode("utf-8", "replace")) for t in f["body"]])

    return docs.mapInPandas(run, docs.select(*others, F.lit(b"").alias("body")).schema)


def stretches(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(anchor, whole, data): the text covered by each wanted run (key, start, n, anchor, whole)."""
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "n", "anchor", "whole")).alias("runs"))

    def run(frames):
        z = zstandard.ZstdDecompressor()
        for f in frames:
            rows = []
            for key, body, items in zip(f["key"], f["body"], f["runs"]):
                data = z.decompress(body)
                rows += [(r["anchor"], r["whole"], data[r["start"] : r["start"] + r["n"] + length - 1]) for r in items]
            yield pd.DataFrame(rows, columns=["anchor", "whole", "data"])

    return packed(docs.select("key", "body")).join(lists, "key").select("key", "body", "runs").mapInPandas(
        run, "anchor long, whole long, data binary"
    )


def string_hashes(data: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, stretch number and offset of every `length`-byte string of the given stretches."""
    out = []
    for k, x in enumerate(data):
        h = scatter(Rolling(np.frombuffer(x, np.uint8)).all(length))
        out.append((h, np.full(len(h), k), np.arange(len(h))))
    return tuple(np.concatenate(x) for x in zip(*out))


def repeated_starts(texts: DataFrame, crowds: DataFrame, length: int, groups: int) -> DataFrame:
    """(whole, at): offsets in each stretch at which a string starts that another stretch has too."""

    def compare(f: pd.DataFrame) -> pd.DataFrame:
        h, k, at = string_hashes(list(f["data"]), length)
        _, inverse, counts = np.unique(h, return_inverse=True, return_counts=True)
        twice = counts[inverse] > 1
        found = pd.DataFrame({"whole": f["whole"].to_numpy()[k[twice]], "at": at[twice]})
        return found.groupby("whole", as_index=False).agg({"at": list})

    def single(frames):
        for f in frames:
            h, k, at = string_hashes(list(f["data"]), length)
            yield pd.DataFrame({"h": h.astype(np.int64), "whole": f["whole"].to_numpy()[k], "at": at})

    usual = texts.join(crowds, "anchor", "left_anti")
    near = usual.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("g")).applyInPandas(
        compare, "whole long, at array<long>"
    )
    strings = texts.join(crowds, "anchor", "left_semi").mapInPandas(single, "h long, whole long, at long")
    strings = stored(strings, "strings")
    twice = strings.groupBy("h").count().where("count > 1").select("h")
    return near.union(strings.join(twice, "h").groupBy("whole").agg(F.collect_list("at").alias("at")))


def remove_repeats(docs: DataFrame, doc_id="doc_id", text="text", length: int = LENGTH) -> DataFrame:
    """Every text without the bytes covered by a `length`-byte string that also starts elsewhere in the corpus.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept
    (the remaining bytes, joined). Strings are judged on the input; matches
    never cross documents, may overlap, and count inside one document. A null
    text is empty. Repeated rows are each other's copies.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "body"))
    found = stored(text_runs(rows.select("key", "body"), length), "runs")
    first = F.min(F.struct("key", "start", "n")).alias("r")
    wholes = stored(found.groupBy("whole", "anchor").agg(F.count("*").alias("times"), first), "stretches")
    shared = wholes.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = wholes.join(shared, "anchor").select("r.*", "anchor", "whole")
    texts = stored(stretches(rows, wanted, length), "edges")
    groups = max(1, texts.count() // STRETCHES)
    edges = repeated_starts(texts, shared.where(F.col("kinds") > CROWD).select("anchor"), length, groups)
    full = wholes.where("times > 1").select("whole", F.lit(None).cast("array<long>").alias("at"))
    partly = edges.join(full.select("whole"), "whole", "left_anti")
    spans = found.join(full.union(partly), "whole").groupBy("key").agg(F.collect_list(F.struct("start", "n", "at")).alias("cuts"))

    def cut(frames):
        z = zstandard.ZstdDecompressor()
        for f in frames:
            out = []
            for i, body, cuts in zip(f["doc_id"], f["body"], f["cuts"]):
                data = np.frombuffer(z.decompress(body), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                for c in [] if cuts is None else cuts:
                    at = c["start"] + (np.arange(c["n"]) if c["at"] is None else np.array(c["at"], np.int64))
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((i, len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    return packed(rows).join(spans, "key", "left").select("doc_id", "body", "cuts").mapInPandas(cut, schema)


def repeated_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size, what was removed as repeated, and the checksum of what is left."""
    out = remove_repeats(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
