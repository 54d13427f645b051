"""Mixing documents towards target token shares per domain, with soft membership.

A document may belong to several domains. A classifier fitted on a labelled
table predicts each document's domain posteriors; least squares then fits a
rate for every document (how often it is repeated) so that the expected token
totals of the domains meet their targets. Only sums per domain and pair of
domains are gathered between steps; documents stay distributed and everything
runs as SQL functions.
"""

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import bind, free_name, read_table, stored, words

BUCKETS = 8_192
#: The classifier is fitted on at most this many labelled documents, chosen by the hash of their id.
LABELLED_DOCUMENTS = 20_000
#: Posteriors are as sure as this many words of evidence make them, so that mixed documents stay mixed.
EVIDENCE = 20
#: Descent ends when the gaps sum up to this share of all tokens, or shrink less than by this factor in a step.
CLOSE, SLOWEST = 1e-3, 0.995
#: Target token shares of the languages.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def word_buckets(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], doc_id="doc_id", text="text") -> dict:
    """log P(bucket | domain) tables of a naive Bayes classifier; `labelled` has columns id and domain.

    Rows whose domain is null or not in `domains` teach nothing. A domain
    without labelled words gets even chances.
    """
    rows = labelled.where(F.col("domain").isin(domains) & F.col("id").isNotNull()).groupBy("id").agg(F.min("domain").alias("domain"))
    rows = rows.orderBy(F.xxhash64("id"), "id").limit(LABELLED_DOCUMENTS)
    body = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body")).join(F.broadcast(rows), "id")
    counts = {d: [0.5] * BUCKETS for d in domains}
    seen = body.select("domain", F.explode(word_buckets(F.col("body"))).alias("b")).groupBy("domain", "b").count()
    for r in seen.collect():
        counts[r["domain"]][r["b"]] += r["count"]
    return {d: [round(math.log(x / sum(c)), 5) for x in c] for d, c in counts.items()}


def posteriors(text: Column, tables: dict) -> Column:
    """Struct of n (words) and p (domain posteriors, in the order of `tables`); a text without words gets even chances."""

    def evidence(buckets: Column, table: list) -> Column:
        values = F.split(F.lit(",".join(map(str, table))), ",").cast("array<double>")
        total = F.aggregate(buckets, F.lit(0.0), lambda a, x: a + F.get(values, x))
        return total * EVIDENCE / F.greatest(F.size(buckets), F.lit(1))

    def chances(buckets):
        logs = F.array(*[evidence(buckets, t) for t in tables.values()])
        grown = bind(logs, lambda v: F.transform(v, lambda x: F.exp(x - F.array_max(v))))
        return F.struct(F.size(buckets).cast("long").alias("n"), bind(grown, normal).alias("p"))

    def normal(v):
        return bind(F.aggregate(v, F.lit(0.0), lambda a, x: a + x), lambda total: F.transform(v, lambda x: x / total))

    return bind(word_buckets(text), chances)


def rate(member: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the given steps down the gradient, each one number per domain; never below zero.

    `member` is a struct of n (tokens) and p (posteriors). Documents without
    tokens change no total and keep a rate of one.
    """
    if not steps:
        return F.lit(1.0)
    taken = F.array(*[F.array(*map(F.lit, step)) for step in steps])

    def move(now, step):
        return F.greatest(now - sum(F.get(step, F.lit(k)) * F.get(member["p"], F.lit(k)) for k in range(len(steps[0]))), F.lit(0.0))

    return F.when(member["n"] > 0, F.aggregate(taken, F.lit(1.0), move)).otherwise(1.0)


def fit_rates(members: DataFrame, shares: dict[str, float]) -> tuple[list[list[float]], dict[str, float]]:
    """Steps of projected gradient descent whose rates bring expected domain totals to the target shares.

    `members` has columns n (tokens) and p (posteriors). Starting from a rate
    of one for every document, the squared gaps between expected and target
    totals, each divided by the domain's size, are minimised over rates of zero
    and more. With that scale a whole step never overshoots, however unequal
    the domains are. The corpus keeps its size: common domains are thinned,
    rare ones repeated as often as their target needs. A domain that no document
    mostly belongs to cannot grow and is left as it is. Also returns the shares
    that are reached; those more than 0.01 from their target are logged.
    """
    k = range(len(shares))
    n, p = F.col("n"), [F.get("p", F.lit(d)) for d in k]

    def sums(*values: Column) -> np.ndarray:
        return np.array([x or 0.0 for x in members.agg(*[F.sum(x).alias(f"s{i}") for i, x in enumerate(values)]).first()], float)

    size, own = np.split(sums(*[n * x for x in p], *[F.when(x >= 0.5, n) for x in p]), 2)
    share = np.array(list(shares.values()), float)
    fitted = (own > 0) & (size > 0)
    if not share[fitted].sum():
        return [], {d: float(x / max(size.sum(), 1)) for d, x in zip(shares, size)}
    target = np.where(fitted, share * size[fitted].sum() / share[fitted].sum(), size)
    steps, now, last = [], size, math.inf
    while CLOSE * target.sum() < (gap := np.abs(now - target).sum()) < SLOWEST * last:
        steps.append(np.where(fitted, (now - target) / np.maximum(size, 1e-9), 0.0).tolist())
        last, chosen = gap, rate(F.struct("n", "p"), steps)
        now = sums(*[n * chosen * x for x in p])
    reached = {d: float(x) for d, x in zip(shares, now / now.sum())}
    if np.abs(now / now.sum() - share / share.sum()).max() > 0.01:
        logging.getLogger(__name__).warning("target shares %s, reached %s", shares, reached)
    return steps, reached


def copies(chosen: Column, key: Column) -> Column:
    """How often to write a document: its rate, rounded up or down by the hash of its id so that totals hold."""
    part = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1e6
    return (F.floor(chosen) + (part < chosen - F.floor(chosen)).cast("int")).cast("int")


def memberships(docs: DataFrame, tables: dict, doc_id="doc_id", text="text") -> DataFrame:
    """(doc_id, n, p) of every row."""
    return docs.select(F.col(doc_id).alias("doc_id"), posteriors(F.col(text), tables).alias("m")).select("doc_id", "m.*")


def document_rates(docs: DataFrame, labelled: DataFrame, shares: dict, doc_id="doc_id", text="text") -> DataFrame:
    """(doc_id, n_tokens, posteriors, rate, reached, copies) for every row of `docs`.

    `reached` is the same in every row: each domain's share of all tokens at these rates.
    Null and empty texts have no tokens and even posteriors. Repeated rows each
    get a rate. An empty table gives an empty result.
    """
    tables = fit_domains(docs, labelled, list(shares), doc_id, text)
    members = stored(memberships(docs, tables, doc_id, text), "memberships")
    steps, reached = fit_rates(members, shares)
    names = F.array(*map(F.lit, shares))
    named = F.map_from_arrays(names, F.col("p")).alias("posteriors")
    ends = F.map_from_arrays(names, F.array(*[F.lit(reached.get(d, 0.0)) for d in shares])).alias("reached")
    rates = members.select("doc_id", F.col("n").alias("n_tokens"), named, rate(F.struct("n", "p"), steps).alias("rate"), ends)
    return rates.withColumn("copies", copies(F.col("rate"), F.col("doc_id")))


def mix(docs: DataFrame, labelled: DataFrame, shares: dict, doc_id="doc_id", text="text") -> DataFrame:
    """`docs` with every row written as often as its rate says, or left out; columns are unchanged."""
    tables = fit_domains(docs, labelled, list(shares), doc_id, text)
    steps, _ = fit_rates(stored(memberships(docs, tables, doc_id, text), "memberships"), shares)
    member, each = free_name(docs, "member"), free_name(docs, "copy")
    times = copies(rate(F.col(member), steps), F.col(doc_id))
    out = docs.withColumn(member, posteriors(F.col(text), tables))
    return out.withColumn(each, F.explode(F.array_repeat(F.lit(1), times))).drop(member, each)


def reviewed_languages(spark: SparkSession, root: str) -> DataFrame:
    """(id, domain): the language of every document people have labelled."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    return docs.select("doc_id", "lang").join(labels.select("doc_id"), "doc_id").select(F.col("doc_id").alias("id"), F.col("lang").alias("domain"))


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: tokens, language posteriors, and the rate that brings the corpus to the target shares."""
    return document_rates(read_table(spark, root, "documents"), reviewed_languages(spark, root), LANGUAGE_SHARES)
