"""Ranked search over all documents with bit-sliced signatures.

Every document has a Bloom signature of its terms, entered once for each of
the levels 1, 2, 4, ... that a term's count reaches. Signatures of documents
of like size are stored side by side, sliced by bit, so that one AND over a
few slices tells for hundreds of documents at once whether a term may be in
them, and up to what count. Signatures never miss a term: the weights of the
terms found, summed, are an upper bound of the document's score.

The documents with the highest bounds are scored first. Then every document
whose bound reaches a query's last place so far is scored exactly, from its
text; all others are proven to rank lower.
"""

import math
from collections import Counter, namedtuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import in_blocks, read_table, stored, terms

TOP = 20
#: Counts at which a term is entered in a signature once more.
LEVELS = (1, 2, 4, 8, 16)
#: Slices that an entry sets, and bits to an entry, at least.
SET_BITS, ENTRY_BITS = 6, 12
#: Signatures have 2 ** k bits for k in steps of two, from this one on.
SMALLEST = 10
#: Characters of queries that are searched for at a time.
BLOCK_CHARS = 2_000_000
#: Numbers that a task holds at a time, as bits of signatures or as bounds.
CELLS = 1 << 25

Corpus = namedtuple("Corpus", "documents terms")
Query = namedtuple("Query", "id terms weights")


def weight(corpus: Corpus, documents: int) -> int:
    """What a term counts for that `documents` documents hold."""
    return math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * documents + 1)))


def damping(corpus: Corpus, size):
    """How strongly a document's number of terms damps its counts; 100 at average length."""
    return 75 + (25 * size * corpus.documents) // corpus.terms


def strength(count, damped):
    """The share of its weight that a term contributes, in millionths: more for higher counts, less in long documents."""
    return (1_000_000_000 * count) // (1000 * count + 12 * damped)


def entry_bits(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The slices that terms set in signatures of 2 ** bits bits, one row per term."""
    h = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    step = (h >> np.uint64(29)) | np.uint64(1)
    return ((h[:, None] + step[:, None] * np.arange(SET_BITS, dtype=np.uint64)) % np.uint64(1 << bits)).astype(np.int64)


def _hashes(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def signatures(docs: DataFrame) -> DataFrame:
    """Bit-sliced signatures of all documents with terms.

    Each row holds some documents of like size: their keys, numbers of terms, and for every bit a bitmap over them.
    """

    def slices(bits: int, documents: list):
        room = max(CELLS >> bits, 8)
        for i in range(0, len(documents), room):
            part = documents[i : i + room]
            signature = np.zeros((1 << bits, len(part)), bool)
            for k, (_, _, hashes, counts) in enumerate(part):
                for level, least in enumerate(LEVELS):
                    signature[entry_bits(hashes[counts >= least], level, bits), k] = True
            keys, sizes = (np.array([d[j] for d in part], np.int64) for j in (0, 1))
            yield bits, keys.tobytes(), sizes.tobytes(), np.packbits(signature, axis=1).tobytes()

    def build(frames):
        for f in frames:
            by_size = {}
            for key, text in zip(f["key"], f["text"]):
                counted = Counter(terms(text))
                if counted:
                    counts = np.fromiter(counted.values(), np.int64, len(counted))
                    entries = sum(int((counts >= least).sum()) for least in LEVELS)
                    bits = SMALLEST + max(0, math.ceil(math.log2(entries * ENTRY_BITS) - SMALLEST) + 1) // 2 * 2
                    by_size.setdefault(bits, []).append((key, int(counts.sum()), _hashes(counted), counts))
            for bits, documents in by_size.items():
                yield pd.DataFrame(slices(bits, documents), columns=["bits", "keys", "sizes", "slices"])

    return docs.select("key", "text").mapInPandas(build, "bits int, keys binary, sizes binary, slices binary")


def count_documents(docs: DataFrame, vocabulary: list) -> tuple[Corpus, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each term of the vocabulary."""
    numbers, wanted = {t: i for i, t in enumerate(vocabulary)}, frozenset(vocabulary)

    def count(frames):
        documents, total, held = 0, 0, Counter()
        for f in frames:
            for text in f["text"]:
                words = terms(text)
                documents, total = documents + bool(words), total + len(words)
                held.update(wanted & set(words))
        n = [documents, total, *held.values()]
        yield pd.DataFrame({"number": [-2, -1, *map(numbers.get, held)], "n": n})

    totals = docs.select("text").mapInPandas(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    found = {r["number"]: r["n"] for r in totals.collect()}
    return Corpus(found.get(-2, 0), found.get(-1, 0)), np.array([found.get(i, 0) for i in range(len(vocabulary))], np.int64)


class Bounds:
    """Upper bounds of all documents' scores for a block of queries."""

    def __init__(self, corpus: Corpus, queries: list, vocabulary: list, weights: np.ndarray):
        numbers = {t: i for i, t in enumerate(vocabulary)}
        self.corpus, self.weights, self.hashes = corpus, weights, _hashes(vocabulary)
        self.queries = [(np.array([numbers[t] for t in q], int), np.array(list(q.values()), float)) for q in queries]

    def of_row(self, row):
        """Yields (keys, bounds by query and document) for the documents of one row of signatures."""
        keys, sizes = np.frombuffer(row.keys, np.int64), np.frombuffer(row.sizes, np.int64)
        slices = np.frombuffer(row.slices, np.uint8).reshape(1 << row.bits, -1)
        damped = damping(self.corpus, sizes)
        most = [np.zeros(len(keys))] + [strength(2 * least - 1, damped) for least in LEVELS[:-1]] + [np.full(len(keys), 1e6)]
        most = np.stack(most)
        step = max(CELLS // (8 * len(self.hashes)) // 8, 1)
        places = [entry_bits(self.hashes, level, row.bits) for level in range(len(LEVELS))]
        for i in range(0, slices.shape[1], step):
            part, level, held = slices[:, i : i + step], 0, None
            span = slice(8 * i, min(8 * (i + step), len(keys)))
            for place in places:
                here = part[place[:, 0]]
                for k in range(1, SET_BITS):
                    here = here & part[place[:, k]]
                held = here if held is None else held & here
                level = level + np.unpackbits(held, axis=1, count=span.stop - span.start)
            worth = most[level, np.arange(span.start, span.stop)] * self.weights[:, None]
            yield keys[span], np.stack([times @ worth[at] for at, times in self.queries])


def highest_bounds(bounds: Bounds, top: int):
    """For mapInPandas: the documents with the highest bounds for each query within one task."""

    def run(frames):
        best, keys = np.zeros((len(bounds.queries), 0)), np.zeros((len(bounds.queries), 0), np.int64)
        for f in frames:
            for row in f.itertuples():
                for k, b in bounds.of_row(row):
                    best, keys = np.hstack([best, b]), np.hstack([keys, np.broadcast_to(k, b.shape)])
                    if best.shape[1] > top:
                        first = np.argpartition(-best, top - 1, axis=1)[:, :top]
                        best, keys = (np.take_along_axis(x, first, 1) for x in (best, keys))
        query, place = np.nonzero(best > 0)
        yield pd.DataFrame({"query": query, "key": keys[query, place], "bound": best[query, place]})

    return run


def not_excluded(bounds: Bounds, least: np.ndarray):
    """For mapInPandas: every document whose bound reaches `least` for some query, with these queries."""

    def run(frames):
        for f in frames:
            for row in f.itertuples():
                for keys, b in bounds.of_row(row):
                    reached = (b >= least[:, None]).T
                    some = np.nonzero(reached.any(axis=1))[0]
                    if len(some):
                        yield pd.DataFrame({"key": keys[some], "queries": [np.nonzero(reached[k])[0].tolist() for k in some]})

    return run


def exact_scores(docs: DataFrame, candidates: DataFrame, corpus: Corpus, queries: list, weights: dict) -> DataFrame:
    """Scores above 0 of the candidate documents for their queries, from the whole texts: query, doc_id, score."""

    def run(frames):
        for f in frames:
            found = []
            for doc_id, text, asked in zip(f["doc_id"], f["text"], f["queries"]):
                counts = Counter(terms(text))
                damped = damping(corpus, counts.total())
                for q in asked:
                    score = sum(n * weights[t] * strength(counts[t], damped) for t, n in queries[q].items() if t in counts)
                    if score > 0:
                        found.append((q, doc_id, score))
            yield pd.DataFrame(found, columns=["query", "doc_id", "score"]).astype({"doc_id": "Int64"})

    rows = docs.join(candidates, "key").select("doc_id", "text", "queries")
    return rows.mapInPandas(run, "query long, doc_id long, score long")


def first_places(scores: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, doc_id="doc_id", text="text", item_id="item_id", item_text="text", top=TOP) -> DataFrame:
    """The `top` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    Equal scores are in order of doc_id, null last. Null and empty texts have
    no terms: such documents are not found, such items find nothing. Every row
    of documents and of items counts for itself, repeated ones too. Ids of
    documents must be whole numbers.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    kind = items.select(F.col(item_id)).schema[0].dataType
    index, results = stored(signatures(rows), "signatures"), []
    for block in in_blocks(items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")), "text", BLOCK_CHARS):
        block = [(r["id"], Counter(terms(r["text"]))) for r in block]
        block = [(i, q) for i, q in block if q]
        if not block:
            continue
        queries = [q for _, q in block]
        vocabulary = sorted(set().union(*queries))
        corpus, held = count_documents(rows, vocabulary)
        if not corpus.documents:
            continue
        weights = np.array([weight(corpus, int(n)) for n in held])
        bounds, by_term = Bounds(corpus, queries, vocabulary, weights), dict(zip(vocabulary, map(int, weights)))

        likely = index.mapInPandas(highest_bounds(bounds, top), "query int, key long, bound double")
        order = Window.partitionBy("query").orderBy(F.desc("bound"), "key")
        likely = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
        likely = stored(likely.groupBy("key").agg(F.collect_set("query").alias("queries")), "likely")
        scored = first_places(exact_scores(rows, likely, corpus, queries, by_term), top)
        least = np.ones(len(queries))
        for r in scored.where(F.col("rank") == top).collect():
            least[r["query"]] = r["score"]

        left = index.mapInPandas(not_excluded(bounds, least), "key long, queries array<int>").dropDuplicates(["key"])
        scored = first_places(exact_scores(rows, stored(left, "candidates"), corpus, queries, by_term), top)
        ids = docs.sparkSession.createDataFrame([(k, i) for k, (i, _) in enumerate(block)], f"query long, item_id {kind.simpleString()}")
        results.append(stored(scored.join(ids, "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    out = docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    for found in results:
        out = out.unionByName(found)
    return out


def ranked_search_job(spark: SparkSession, root: str) -> DataFrame:
    """For each benchmark item, the 20 documents that match it best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
