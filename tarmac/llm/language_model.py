"""Scoring texts with a hierarchical Pitman-Yor language model trained on the corpus.

Every context is a restaurant whose customers are the words seen in it and
whose tables send one customer each to the parent restaurant. A context is the
word before, or the start of the text. Words are dealt to contexts by hash,
their number growing with the square root of the corpus, so a frequent word
mostly has a context of its own and rare ones share one. Contexts of words
with equal endings share a parent, and the parents share the root. How many
tables serve a word is sampled by Gibbs, given the tables of everyone else, and
predictive probabilities are averaged over several samples.

Tokens are dealt to buckets by their word, so a bucket holds all there is to
know about its words; between rounds only the totals of the restaurants are
gathered. Tokens stream through a bucket: it holds one number for each word in
each context, however often it occurs.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import bucketed, read_table

#: Classes of endings (last three bytes), each a parent of contexts; one more for starts of texts.
PARENTS = 255
END = np.uint64(0x1F3D5B79)
#: Rounds of seating, the last of which are samples whose probabilities are averaged.
ROUNDS, SAMPLES = 2, 2
STRENGTH = 1.0
#: Bytes of stored input to a bucket, about.
BUCKET_BYTES = 8 << 20
#: Characters of text that are split into tokens at a time.
CHUNK = 1 << 22
#: Tokens that a bucket gathers before it adds up equal ones.
PENDING = 1 << 20

_RNG = np.random.default_rng(7)
_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = _RNG.integers(1, 1 << 63, 4_096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _packed(x: np.ndarray) -> bytes:
    """Whole numbers from 0 up, in as few bytes each as the highest needs."""
    return x.astype(np.min_scalar_type(int(x.max(initial=0)))).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}") if n else np.empty(0, np.uint8)


def tokens(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, context, text number) of every token of the given texts.

    A-Z are lower-cased, words lie between ASCII white space, and every text
    ends with one end token. A null text is empty. Every class of endings has
    `width` contexts.
    """
    parts = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    edge = np.diff(_SPACE[data].astype(np.int8))
    start, end = np.nonzero(edge == -1)[0] + 1, np.nonzero(edge == 1)[0] + 1
    size = end - start
    body = data[~_SPACE[data]]
    first = np.cumsum(size) - size
    place = np.arange(len(body)) - np.repeat(first, size)
    marks = _VALUES[body] * _PLACES[place % len(_PLACES)] + (place // len(_PLACES)).astype(np.uint64)
    word = _scatter(np.add.reduceat(marks, first) + size.astype(np.uint64)) if len(size) else np.empty(0, np.uint64)
    tail = np.zeros(len(size), np.uint64)
    for k in (1, 2, 3):
        tail = tail * np.uint64(257) + np.where(size >= k, data[end - k], 0).astype(np.uint64)
    after = _scatter(tail) % np.uint64(PARENTS) * np.uint64(width) + word % np.uint64(width)
    limits = np.cumsum([len(p) + 1 for p in parts])
    stops = np.searchsorted(start, limits)
    counts = np.diff(stops, prepend=0)
    opening = np.uint64(PARENTS * width)
    word, after = np.insert(word, stops, END), np.insert(after, stops, opening)
    return word, np.append(opening, after[:-1]), np.repeat(np.arange(len(texts)), counts + 1)


def deal(docs: DataFrame, buckets: int, width: int) -> DataFrame:
    """Tokens of `docs` (doc_id, body, held_out), packed by bucket and batch of documents.

    Row k >= 0 holds the tokens of bucket k: each distinct word once, with its
    occurrences' contexts and documents. Row -1 of a batch lists its documents.
    """

    def chunks(frames):
        for f in frames:
            size = f["body"].str.len().fillna(0).cumsum()
            for _, part in f.groupby(size // CHUNK):
                yield part.reset_index(drop=True)

    def run(frames):
        for number, f in enumerate(chunks(frames)):
            batch = TaskContext.get().partitionId() << 32 | number
            word, context, doc = tokens(list(f["body"]), width)
            order = np.argsort(word, kind="stable")
            word, context, place = word[order], context[order], doc[order] * 2 + f["held_out"].to_numpy(int)[doc[order]]
            mine = (word >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.searchsorted(mine, np.arange(buckets + 1).astype(np.uint64))
            ids, held, n = f["doc_id"].to_numpy(np.int64), f["held_out"].to_numpy(np.int8), np.bincount(doc, minlength=len(f))
            rows = [(-1, batch, ids.tobytes(), held.tobytes(), n.astype(np.int64).tobytes(), b"")]
            for k in range(buckets):
                w, c, p = (x[cuts[k] : cuts[k + 1]] for x in (word, context, place))
                if len(w):
                    new = np.nonzero(np.diff(w, prepend=~w[0]))[0]
                    times = np.diff(np.append(new, len(w)))
                    rows.append((k, batch, w[new].tobytes(), *map(_packed, (times, c, p))))
            yield pd.DataFrame(rows, columns=["bucket", "batch", "a", "b", "c", "d"])

    return docs.mapInPandas(run, "bucket int, batch long, a binary, b binary, c binary, d binary")


def _tokens_of(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, context, document, whether it is learned from) of every token of a packed row."""
    words = np.frombuffer(row.a, np.uint64)
    times = _unpacked(row.b, len(words))
    n = int(times.sum())
    place = _unpacked(row.d, n)
    return np.repeat(words, times), _unpacked(row.c, n), place >> 1, (place & 1) == 0


def _code(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    """One number for a word in a context."""
    return _scatter(word + context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _added_up(parts: list) -> tuple:
    """(code, word, context, customers), sorted by code, each code once."""
    code, word, context, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(code)
    code = code[order]
    new = np.nonzero(np.diff(code, prepend=~code[0]))[0]
    some = order[new]
    return code[new], word[some], context[some], np.add.reduceat(n[order], new)


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng) -> np.ndarray:
    """Samples how many tables serve a word whose customers arrive one after the other.

    A customer opens a table with weight `pull` and joins one with weight
    (seated - discount * tables). Large crowds arrive in groups of 1/32 of
    those seated.
    """
    tables, seated = np.minimum(customers, 1), np.minimum(customers, 1)
    left = np.nonzero(seated < customers)[0]
    while len(left):
        s, t = seated[left], tables[left]
        group = np.minimum(customers[left] - s, np.maximum(s // 32, 1))
        opened = rng.binomial(group, pull[left] / (pull[left] + s - discount * t))
        tables[left], seated[left] = t + opened, s + group
        left = left[seated[left] < customers[left]]
    return tables


def _sum_by(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(index, values, n).astype(np.int64)


class Bucket:
    """The words of one bucket: how often each occurs in each context, and their seating."""

    def __init__(self, number: int, rows, width: int):
        parts, pending = [], 0
        for row in rows:
            word, context, _, learned = _tokens_of(row)
            parts.append((_code(word, context), word, context.astype(np.uint32), learned.astype(np.int64)))
            pending += len(word)
            if pending > max(PENDING, len(parts[0][0])):
                parts, pending = [_added_up(parts)], 0
        self.number = number
        self.code, word, self.context, self.customers = _added_up(parts)
        self.words, self.word = np.unique(word, return_inverse=True)
        shared, self.parent = np.unique(self.word * (PARENTS + 1) + self.context // width, return_inverse=True)
        self.shared_word, self.ending = shared // (PARENTS + 1), shared % (PARENTS + 1)
        self.count = _sum_by(self.word, self.customers, len(self.words))

    def sent(self, tables: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Customers of each word in each parent restaurant, and in the root: the tables of the level below."""
        return _sum_by(self.parent, tables[0], len(self.ending)), _sum_by(self.shared_word, tables[1], len(self.words))

    def chances(self, tables: tuple, g: dict) -> tuple:
        """Per level from the root down, the pull of new tables and the probability of each word."""
        low, high = self.sent(tables)
        fresh = np.full(len(high), (STRENGTH + g["d"][2] * g["root"][0]) / (g["kinds"] + 1))
        root = (high - g["d"][2] * tables[2] + fresh) / (STRENGTH + g["root"][1])
        open_, seated = g["parents"]
        middle = (STRENGTH + g["d"][1] * open_[self.ending]) * root[self.shared_word]
        parent = (low - g["d"][1] * tables[1] + middle) / (STRENGTH + seated[self.ending])
        open_, seated = g["contexts"]
        back = (STRENGTH + g["d"][0] * open_[self.context]) * parent[self.parent]
        own = (self.customers - g["d"][0] * tables[0] + back) / (STRENGTH + seated[self.context])
        return fresh, middle, back, own

    def seating(self, g: dict | None, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables of each word in its contexts, their parents and the root, given the totals `g` of the round before."""
        tables = np.minimum(self.customers, 1)
        middle = np.minimum(_sum_by(self.parent, tables, len(self.ending)), 1)
        all_ = tables, middle, np.minimum(_sum_by(self.shared_word, middle, len(self.words)), 1)
        if g is not None:
            rng = np.random.default_rng([turn, self.number])
            for _ in range(2):
                fresh, middle, back, _ = self.chances(all_, g)
                tables = seat(self.customers, back, g["d"][0], rng)
                shared = seat(self.sent((tables, all_[1]))[0], middle, g["d"][1], rng)
                all_ = tables, shared, seat(self.sent((tables, shared))[1], fresh, g["d"][2], rng)
        return all_

    def totals(self, g: dict | None, turn: int, width: int) -> pd.DataFrame:
        """What this bucket adds to the totals of all restaurants, by place in `Totals`."""
        tables = self.seating(g, turn)
        low, high = self.sent(tables)
        few = [(x == k).sum() for x in (self.customers, low, high) for k in (1, 2)]
        n = (PARENTS + 1) * width
        v = np.concatenate(
            [
                [tables[2].sum(), high.sum(), (self.count > 0).sum(), *few],
                *[np.bincount(self.ending, x, PARENTS + 1) for x in (tables[1], low)],
                *[np.bincount(self.context, x, n) for x in (tables[0], self.customers)],
            ]
        )
        k = np.nonzero(v)[0]
        return pd.DataFrame({"k": k, "v": v[k]})


def _state(v: np.ndarray, width: int) -> dict:
    """Totals of all restaurants, with discounts estimated from how many words have one and two customers."""
    few, parents, contexts = v[3:9].reshape(3, 2), v[9 : 9 + 2 * (PARENTS + 1)], v[9 + 2 * (PARENTS + 1) :]
    return {
        "root": v[:2],
        "kinds": v[2],
        "d": [min(max(a / max(a + 2 * b, 1), 0.05), 0.95) for a, b in few],
        "parents": parents.reshape(2, -1),
        "contexts": contexts.reshape(2, -1),
    }


def text_bytes(docs: DataFrame, text: str) -> int:
    """About how many bytes of text there are: the size of the files behind `docs`, or a count where none are."""
    files = int(str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return files if files < 1 << 60 else docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def _rows(frames):
    for f in frames:
        yield from f.itertuples()


def score_texts(docs: DataFrame, doc_id="doc_id", text="text", held_out=None, buckets: int | None = None) -> DataFrame:
    """Scores every whole text; documents for which the column `held_out` is true are not learned from.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-half unigram model) and score (this model),
    both log10 probabilities. Null and empty texts have one token, the end.
    Repeated rows are learned from and scored as often as they occur. Ids must
    be whole numbers; a null id is returned as -1. An empty table gives no rows.
    """
    held = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("doc_id"), F.col(text).alias("body"), held.alias("held_out"))
    size = text_bytes(docs, text)
    buckets = buckets or -(-size // BUCKET_BYTES) or 1
    width = math.isqrt(size) // PARENTS + 1
    dealt = bucketed(deal(rows, buckets, width), "bucket", buckets, "tokens")
    content, listed = dealt.where("bucket >= 0"), dealt.where("bucket < 0")

    def gather(g: dict | None, turn: int) -> np.ndarray:
        """Adds up the totals of all buckets, after seating given the totals `g` of the round before."""

        def one(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for k, part in groupby(_rows(frames), lambda r: r.bucket):
                yield Bucket(k, part, width).totals(g, turn, width)

        sums = content.groupBy("bucket").applyInPandas(one, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).toPandas()
        out = np.zeros(9 + 2 * (PARENTS + 1) * (width + 1))
        out[sums["k"].to_numpy(np.int64)] = sums["v"]
        return out

    v = gather(None, 0)
    states = [_state(v, width)]
    known, n_train = int(v[2]), int(states[0]["contexts"][1].sum())
    for turn in range(1, ROUNDS + 1):
        states.append(_state(gather(states[-1], turn), width))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Reads the tokens of a bucket twice: to seat them as in the sampled rounds, and to add up their probabilities."""
        bucket = None
        for (number, again), part in groupby(_rows(frames), lambda r: (r.bucket, r.again)):
            if not again:
                bucket = Bucket(number, part, width)
                turns = range(ROUNDS - SAMPLES + 1, ROUNDS + 1)
                own = sum(bucket.chances(bucket.seating(states[t - 1], t), states[t])[3] for t in turns)
                chance, base = np.log10(own / SAMPLES), np.log10(bucket.count + 0.5)
                continue
            for row in part:
                word, context, doc, _ = _tokens_of(row)
                at = np.searchsorted(bucket.code, _code(word, context))
                word = bucket.word[at]
                some = np.nonzero(np.bincount(doc))[0]
                sums = [np.bincount(doc, x)[some] for x in (chance[at], base[word], bucket.count[word] > 0)]
                packed = _packed(some), sums[0].astype(np.float32).tobytes(), sums[1].tobytes(), _packed(sums[2].astype(np.int64))
                yield pd.DataFrame([(row.batch, len(some), *packed)], columns=["batch", "n", "a", "b", "c", "d"])

    twice = content.withColumn("again", F.explode(F.array(F.lit(0), F.lit(1)))).sortWithinPartitions("bucket", "again")
    parts = twice.groupBy("bucket").applyInPandas(score, "batch long, n int, a binary, b binary, c binary, d binary")
    floor = math.log10(n_train + 0.5 * (known + 1))

    def documents(lists: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        r = next(lists.itertuples())
        ids, held, n = (np.frombuffer(x, k) for x, k in ((r.a, np.int64), (r.b, np.int8), (r.c, np.int64)))
        seen, base, own = np.zeros(len(ids), np.int64), np.zeros(len(ids)), np.zeros(len(ids))
        for s in sums.itertuples():
            some = _unpacked(s.a, s.n)
            own[some] += np.frombuffer(s.b, np.float32)
            base[some] += np.frombuffer(s.c)
            seen[some] += _unpacked(s.d, s.n)
        found = {"doc_id": ids, "held_out": held > 0, "n_tokens": n, "n_known": seen, "train_tokens": n_train}
        return pd.DataFrame({**found, "base_score": base - n * floor, "score": own})

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return listed.groupBy("batch").cogroup(parts.groupBy("batch")).applyInPandas(documents, schema)


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log10 probability; every fifth document, by the checksum of its id, is held out."""
    docs = read_table(spark, root, "documents")
    return score_texts(docs, held_out=F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
