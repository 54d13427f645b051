"""Quality rules: simple text limits, then a hashed n-gram log-likelihood ratio against trusted text.

Two multinomials over hashed n-grams (words, pairs of words and endings) are counted: one from all documents
(the raw corpus) and one from documents people trusted. A document's score is
the mean, over its n-grams, of log(trusted share / raw share): text made of
what only rejected pages contain scores far below zero whatever its length.
Everything runs as SQL functions inside the JVM; the only thing read back is
the table of weights, whose size is the fixed number of buckets.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import bind, read_table, words

#: Hash buckets of the two multinomials.
BUCKETS = 10_000
#: The trusted multinomial is counted from at most this many documents, chosen by the hash of their id.
TRUSTED_DOCUMENTS = 50_000
#: Documents whose mean log ratio is lower are rejected.
THRESHOLD = -0.4
#: Fewer words than this, or a larger share of words in repeated 5-word windows, is rejected outright.
#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW = 10, 20, 5


def gram_buckets(tokens: Column, use, buckets: int = BUCKETS) -> Column:
    """`use(bucket numbers)` for the three n-grams that start at each word: the word, it and the next one, and its ending.

    Endings (the last three characters) carry what words that occur once
    cannot: scripts, affixes and stray punctuation. The kinds are hashed apart.
    """

    def each(hashes):
        def at(word, i):
            own = F.get(hashes, i)
            grams = own, F.xxhash64(own, F.get(hashes, i + 1)), F.xxhash64(F.substring(word, -3, 3), F.lit(1))
            return use([F.pmod(h, F.lit(buckets)).cast("int") for h in grams])

        return F.transform(tokens, at)

    return bind(F.transform(tokens, lambda w: F.xxhash64(w)), each)


def _covered(windows: Column) -> Column:
    """Words covered by repeated windows: sort them, keep those equal to a neighbour, add up their reach."""

    def repeated(ranked):
        def twin(x, i):
            return F.get(ranked, i - 1)["h"].eqNullSafe(x["h"]) | F.get(ranked, i + 1)["h"].eqNullSafe(x["h"])

        return F.sort_array(F.transform(F.filter(ranked, twin), lambda x: x["i"]))

    def reach(places):
        new = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1), p + WINDOW) - p))
        return F.aggregate(new, F.lit(0), lambda a, x: a + x)

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return bind(bind(ranked, repeated), reach)


def _repeat_words(hashes: Column) -> Column:
    """Words that lie in a window of WINDOW words found twice or more, given the hashes of all words."""
    window = F.transform(hashes, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
    whole = F.slice(window, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    return bind(whole, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))


def text_counts(text: Column, tokens: Column) -> Column:
    """The counts the simple limits use, as a struct, for a text and its words.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words. A null
    or blank text has zero of each.
    """
    body = bare = F.coalesce(text, F.lit(""))
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.char_length(F.array_join(tokens, "")),
        "n_symbols": F.char_length(body) - F.char_length(bare),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": bind(F.transform(tokens, lambda x: F.xxhash64(x)), _repeat_words),
    }
    return F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])


def log_ratio_weights(docs: DataFrame, trusted: DataFrame, doc_id="doc_id", text="text", buckets=BUCKETS) -> list:
    """log(trusted share / raw share) of each bucket, as its trusted count against the one expected from its raw count.

    One is added to both, so a bucket counts for little until its text is common
    enough to be expected among trusted documents. `trusted` holds ids of trusted
    documents; TRUSTED_DOCUMENTS of them at most are used. With none, or an empty
    corpus, every weight is zero.
    """
    chosen = trusted.select(F.col(doc_id).alias("id")).dropna().distinct()
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(TRUSTED_DOCUMENTS).withColumn("good", F.lit(1))
    body = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body"))
    rows = (
        body.join(F.broadcast(chosen), "id", "left")
        .select("good", F.explode(bind(words(F.col("body")), lambda w: gram_buckets(w, lambda b: F.array(*b), buckets))).alias("grams"))
        .select("good", F.explode("grams").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("good").alias("good"))
        .collect()
    )
    weights = [0.0] * buckets
    if any(r["good"] for r in rows):
        share = sum(r["good"] for r in rows) / sum(r["raw"] for r in rows)
        for r in rows:
            weights[r["bucket"]] = round(math.log((r["good"] + 1) / (r["raw"] * share + 1)), 6)
    return weights


def quality_verdicts(
    docs: DataFrame,
    trusted: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    threshold: float = THRESHOLD,
    buckets: int = BUCKETS,
    into: str = "quality",
) -> DataFrame:
    """Adds a struct column, named by `into`, to `docs`: counts, base_failed, log_ratio and kept.

    Every document gets a verdict. Null, empty and blank texts fail the simple
    limits and have a log ratio of zero; repeated rows and ids are judged one
    by one. An existing column of that name is replaced.
    """
    weights = log_ratio_weights(docs, trusted, doc_id, text, buckets)
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")

    def judge(w):
        each = gram_buckets(w, lambda grams: sum(F.get(table, b) for b in grams), buckets)
        ratio = F.aggregate(each, F.lit(0.0), lambda a, x: a + x) / F.greatest(3 * F.size(w), F.lit(1))
        return bind(F.struct(text_counts(F.col(text), w).alias("counts"), ratio.alias("log_ratio")), verdict)

    def verdict(q):
        n, repeats = q["counts"]["n_words"], q["counts"]["n_repeat_words"]
        failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)
        kept = ~failed & (q["log_ratio"] >= threshold)
        return F.struct(
            q["counts"].alias("counts"), failed.alias("base_failed"), q["log_ratio"].alias("log_ratio"), kept.alias("kept")
        )

    return docs.withColumn(into, bind(words(F.col(text)), judge))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents people marked as good."""
    return labels.where("quality = 1").select("doc_id")


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the counts, whether the simple limits reject it, and the final verdict."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    q = quality_verdicts(docs, trusted_documents(read_table(spark, root, "labels")))
    return q.select(
        "doc_id",
        *[
            F.col(f"quality.counts.{c}").alias(c)
            for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        ],
        F.col("quality.base_failed").alias("base_failed"),
        F.col("quality.kept").alias("kept"),
        F.col("quality.log_ratio").alias("log_ratio"),
    )
