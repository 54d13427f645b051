"""Packing tokenised documents into sequences of fixed capacity, by patterns of lengths.

Only the histogram of piece lengths (at most `capacity` numbers) decides the
plan: patterns of two or three lengths that fill a sequence exactly are
enumerated, non-negative least squares fits how often each should repeat to
use up the histogram, the counts are rounded, and what they leave is packed
largest first into the fullest sequence with room. Pieces then find their
sequence from their length and their rank among pieces of that length, so no
task ever holds more than a batch of documents.
"""

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.llm.common import read_table, stored

CAPACITY = 2048
#: Shares of the fitted patterns that are tried. What they leave out is packed by best fit, which needs short pieces for that.
SHARES = (0.9, 0.6, 0.3, 0.1, 0.02)
END = 0
VOCABULARY = "byte_bpe_50k.json"
#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: Texts with a longer run of white space are encoded by the tokenizers library; about a million characters overflow tiktoken.
LONG_SPACE = 100_000


@lru_cache(1)
def encoder(vocabulary: str):
    """A function from a text to its ids by a byte-level BPE vocabulary file of the tokenizers library.

    Gives the ids that library gives with add_special_tokens=False. Most texts
    take tiktoken, which is several times faster; texts that name an added
    token or hold very long white space take the library itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as f:
        content = json.load(f)
    added = {t["content"] for t in content["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    ranks = {bytes(to_byte[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in added}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(vocabulary)

    def encode(text: str) -> list[int]:
        spaces = re.finditer(r"\s+", text) if len(text) > LONG_SPACE else ()
        if any(t in text for t in added) or any(m.end() - m.start() > LONG_SPACE for m in spaces):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def pieces(docs: DataFrame, vocabulary: str, doc_id="doc_id", text="text", capacity: int = CAPACITY) -> DataFrame:
    """Tokenised documents, each ended by id 0 and cut into pieces of at most `capacity` ids.

    Only the first piece of a document may be shorter. `part` and `rank` number
    the pieces of equal length written by one task.
    """

    def run(frames):
        encode, part = encoder(vocabulary), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for f in frames:
            rows = []
            for i, t in zip(f["doc_id"], f["t"]):
                ids = np.array([*encode(t or ""), END], "<u4")
                start, end = 0, len(ids) % capacity or capacity
                for n in range(-(-len(ids) // capacity)):
                    size = end - start
                    rows.append((i, n, start, size, zlib.crc32(ids[start:end].tobytes()), part, seen[size]))
                    seen[size] += 1
                    start, end = end, end + capacity
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("t"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, rank long"
    )


def fit_patterns(counts: np.ndarray, capacity: int, passes: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of up to three lengths that fill a sequence exactly, and how often each should be used."""
    present = np.nonzero(counts[1:capacity])[0] + 1
    a, b = (x.ravel() for x in np.meshgrid(present, present, indexing="ij"))
    c = capacity - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[fits], b[fits], c[fits]
    fits = (c == 0) | (counts[c] > 0)
    rows = np.stack([a[fits], b[fits], c[fits]])
    want = counts.astype(float)
    want[0] = 0
    x = np.full(rows.shape[1], want.sum() / 3 / max(rows.shape[1], 1))
    gain = want[rows].sum(axis=0)
    for _ in range(passes):  # multiplicative updates keep x >= 0 and never raise the squared error
        used = np.bincount(rows.ravel(), np.tile(x, 3), capacity + 1)
        used[0] = 0
        x *= gain / np.maximum(used[rows].sum(axis=0), 1e-12)
    return rows, x


def use_patterns(rows: np.ndarray, x: np.ndarray, counts: np.ndarray, share: float) -> list[tuple[int, tuple]]:
    """(repeats, lengths) of the given share of the fitted patterns, rounded so that no length is used too often."""
    total = np.floor(np.cumsum(share * x) + 0.5).astype(np.int64)
    repeats, left, plan = np.diff(total, prepend=0), counts.copy(), []
    for k in np.nonzero(repeats)[0]:
        lengths = tuple(int(n) for n in rows[:, k] if n)
        n = min(int(repeats[k]), *(int(left[m]) // lengths.count(m) for m in lengths))
        if n:
            plan.append((n, lengths))
            for m in lengths:
                left[m] -= n
    return plan


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple]]:
    """Packs the largest lengths first, each into the fullest sequences it fits; equal sequences move together."""
    room, open_ = [], {}
    for size in range(capacity, 0, -1):
        todo = int(counts[size])
        while todo:
            k = bisect_left(room, size)
            if k == len(room):
                per = capacity // size
                whole, rest = divmod(todo, per)
                new, todo = [(whole, (size,) * per), (1, (size,) * rest)], 0
            else:
                free = room[k]
                n, lengths = open_[free].pop()
                if not open_[free]:
                    del open_[free], room[k]
                m = min(n, todo)
                new, todo = [(m, (*lengths, size)), (n - m, lengths)], todo - m
            for n, lengths in new:
                if n and lengths:
                    free = capacity - sum(lengths)
                    if free not in open_:
                        open_[free] = []
                        insort(room, free)
                    open_[free].append((n, lengths))
    return [x for group in open_.values() for x in group]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, tuple]]:
    """(repeats, lengths) of sequences that use every counted piece exactly once."""
    patterns, plans = fit_patterns(counts, capacity), []
    for share in SHARES:
        plan = use_patterns(*patterns, counts, share)
        left = counts.copy()
        for n, lengths in plan:
            for m in lengths:
                left[m] -= n
        plans.append(plan + best_fit(left, capacity))
    return min(plans, key=lambda plan: sum(n for n, _ in plan))


def pack(docs: DataFrame, vocabulary: str, doc_id="doc_id", text="text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Null and empty texts are one token long (the end). Repeated rows are packed
    as often as they occur. Other columns are not read. An empty table gives no
    rows.
    """
    cut = stored(pieces(docs, vocabulary, doc_id, text, capacity), "pieces")
    per_part = cut.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r["length"]] = r["n"]

    # Slot k takes the pieces of one length from a given rank on, one for each repeat of its pattern.
    slots, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for n, lengths in plan_sequences(counts, capacity):
        offset = 0
        for size in lengths:
            slots.append((size, used[size], sequence, offset))
            used[size] += n
            offset += size
        sequence += n
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = per_part.select("part", "length", F.coalesce(before, F.lit(0)).alias("before"))
    ranked = cut.join(starts, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))

    def place(frames):
        t = shared.value
        first = (t[:, 0] << 48) + t[:, 1]
        for f in frames:
            k = np.searchsorted(first, (f["length"].to_numpy() << 48) + f["rank"].to_numpy(), side="right") - 1
            yield f.drop(columns="rank").assign(sequence_id=t[k, 2] + f["rank"].to_numpy() - t[k, 1], offset=t[k, 3])

    kept = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
    schema = kept.drop("rank").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return kept.mapInPandas(place, schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document goes, in as few sequences of 2,048 tokens as the plan finds."""
    return pack(read_table(spark, root, "documents"), vocabulary_path())
