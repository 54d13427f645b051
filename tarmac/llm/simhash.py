"""Near-duplicate documents by 64-bit SimHash fingerprints, compared through a table of reference distances.

If two fingerprints differ in at most two bits, their Hamming distances to any
reference fingerprint differ by at most two. The references here are zero and
32 fingerprints with two set bits each; the difference between a fingerprint's
distance to zero and to such a reference tells how many of those two bits it
has set. The 32 references form five groups. Two differing bits touch at most
two groups, so linked fingerprints have equal distances to all references of
at least three groups: fingerprints are joined on those, for each choice of
three groups, pairs whose other distances are too far apart are discarded, and
the bits of the survivors are compared.
"""

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import free_name, read_table, stored
from tarmac.operators.graph import connected_components

MAX_BITS = 2
SHINGLE = 3
GROUPS = 5
#: Fingerprints that share a join key with more others than this are compared through cleared bits instead.
CROWD = 2_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text as a signed 64-bit number; zero for a text without words.

    A-Z are lower-cased, words lie between ASCII white space, and shingles are
    hashed with XXH64 (seed 42). A bit is set if more than half of the shingle
    hashes have it set.
    """
    w = (text or "").encode("utf-8", "replace").lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(shingle)))) if len(w) >= shingle else [b" ".join(w)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    ones = sum(
        np.unpackbits(hashes[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536)
    )
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp) for every row of `docs`."""

    def run(frames):
        for f in frames:
            yield pd.DataFrame({"doc_id": f["i"], "fp": [fingerprint(t, shingle) for t in f["t"]]})

    rows = docs.select(F.col(doc_id).alias("i"), F.col(text).alias("t"))
    return rows.mapInPandas(run, rows.select(F.col("i").alias("doc_id"), F.lit(0).cast("long").alias("fp")).schema)


def reference_distances(fp: Column) -> list[Column]:
    """Hamming distances to the 32 references, less the distance to zero: -2, 0 or 2 each."""
    return [F.bit_count(fp.bitwiseXOR(F.lit(_signed(3 << (2 * k))))) - F.bit_count(fp) for k in range(32)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _group_keys(fp: Column) -> list[Column]:
    """One number for each group of references, equal only if the distances to all of them are."""
    d = reference_distances(fp)
    groups = [d[g::GROUPS] for g in range(GROUPS)]
    return [sum((x / 2 + 1).cast("long") * 3**k for k, x in enumerate(g)) for g in groups]


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints `fp` that connect all that differ in MAX_BITS bits or fewer.

    Every such pair is returned, save inside crowded join groups, where enough
    pairs are returned to keep all of them connected.
    """
    keyed = prints.select("fp", *[k.alias(f"g{i}") for i, k in enumerate(_group_keys(F.col("fp")))])
    tables = [
        F.struct(F.lit(n).alias("n"), *[F.col(f"g{g}").alias(x) for x, g in zip("xyz", chosen)])
        for n, chosen in enumerate(combinations(range(GROUPS), GROUPS - MAX_BITS))
    ]
    rows = stored(keyed.select("fp", F.explode(F.array(*tables)).alias("k")).select("fp", F.xxhash64("k").alias("k")), "simhash-keys")
    crowds = rows.groupBy("k").count().where(F.col("count") > CROWD).select("k")
    left = rows.join(crowds, "k", "left_anti")
    a, b = left.withColumnRenamed("fp", "a"), left.withColumnRenamed("fp", "b")
    far = F.abs(F.bit_count("a") - F.bit_count("b")) > MAX_BITS
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    near = a.join(b, "k").where((F.col("a") < F.col("b")) & ~far & (differing <= MAX_BITS)).select("a", "b")
    masks = [_signed(((1 << 64) - 1) ^ (1 << i) ^ (1 << j)) for i, j in combinations(range(64), 2)]
    crowded = rows.join(crowds, "k", "left_semi").select("fp").distinct()
    cleared = crowded.select("fp", F.explode(F.lit(masks)).alias("mask")).withColumn("rest", F.col("fp").bitwiseAND(F.col("mask")))
    stars = cleared.groupBy("mask", "rest").agg(F.min("fp").alias("a"), F.collect_set("fp").alias("all"))
    return near.union(stars.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a != b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp, component_id) per row of `docs`: the smallest id reachable through linked fingerprints.

    Null, empty and blank texts share fingerprint zero and are linked like any
    other. Repeated rows keep their number. A row without an id belongs to a
    component but never names it; if no row of a component has an id, its
    component is null. Other columns are not read.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    named = distinct.where("first is not null")
    pairs = (
        links(distinct.select("fp"))
        .join(named.select(F.col("fp").alias("a"), F.col("first").alias("src")), "a")
        .join(named.select(F.col("fp").alias("b"), F.col("first").alias("dst")), "b")
    )
    groups = connected_components(pairs.select("src", "dst")).withColumnRenamed("node", "first")
    classes = distinct.join(groups, "first", "left").select("fp", F.coalesce("component", "first").alias("component_id"))
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without near duplicates: of every component, one row with the smallest id stays.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "simhash-rows")
    found = near_duplicates(rows, row, text).select(F.col("doc_id").alias(row), F.col("component_id").alias("component"))
    ids = rows.select(row, F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col(row).alias("row")).alias("rank"))
    first = found.join(ids, row).groupBy("component").agg(F.min("rank").alias("rank")).select(F.col("rank.row").alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def simhash_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest document id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
