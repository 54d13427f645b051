"""Finding passages of benchmark items inside training documents.

Every item is cut into windows of ten consecutive words; a shorter item is one
window. A document that holds a window holds all of its shingles (runs of
three words), the rarest among them too. So documents are searched only for
the rarest shingle of each window. Where one occurs, the window's length and
the shingle's place in it say where the window would lie; if that is inside
the document, its words are compared.
"""

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import in_blocks, read_table, stored, terms

WINDOW = 10
SHINGLE = 3
#: Characters of items that are searched for at a time: an index of some 100 MB in every task.
BLOCK_CHARS = 2_000_000


def windows(words: list[bytes], size: int = WINDOW) -> list[tuple]:
    """All runs of `size` words, or the one shorter run; no words, no window."""
    return [tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)] if words else []


def shingles(words, size: int = SHINGLE) -> list[tuple]:
    """All runs of `size` words, by position; shorter texts have none."""
    return list(zip(*(words[i:] for i in range(size))))


def window_shingles(window: tuple) -> list[tuple]:
    return shingles(window, min(SHINGLE, len(window)))


def count_shingles(docs: DataFrame, wanted: set) -> Counter:
    """How often the `wanted` shingles occur in all documents."""
    numbers = {s: i for i, s in enumerate(sorted(wanted))}
    sizes = {len(s) for s in wanted}

    def count(frames):
        seen = Counter()
        for f in frames:
            for text in f["text"]:
                words = terms(text)
                for size in sizes:
                    seen.update(filter(numbers.__contains__, shingles(words, size)))
        yield pd.DataFrame({"number": [numbers[s] for s in seen], "n": list(seen.values())}, dtype="int64")

    found = docs.select("text").mapInPandas(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    totals = {r["number"]: r["n"] for r in found.collect()}
    return Counter({s: totals.get(i, 0) for s, i in numbers.items()})


class WindowIndex:
    """The windows of some items, found by their rarest shingle."""

    def __init__(self, items: dict, frequency: Counter):
        self.items = items
        self.places = defaultdict(set)
        for window in items:
            parts = window_shingles(window)
            at = min(range(len(parts)), key=lambda i: (frequency[parts[i]], i))
            self.places[parts[at]].add((at, len(window)))
        self.places = dict(self.places)
        self.sizes = {len(s) for s in self.places}

    def search(self, words: list[bytes]) -> tuple[list, list]:
        """Positions of the words inside windows, and the items these belong to."""
        hit, items = set(), set()
        for size in self.sizes:
            for i, shingle in enumerate(shingles(words, size)):
                for at, length in self.places.get(shingle, ()):
                    start = i - at
                    if start >= 0 and start + length <= len(words):
                        found = self.items.get(tuple(words[start : start + length]))
                        if found:
                            hit.update(range(start, start + length))
                            items.update(found)
        return sorted(hit), sorted(items)


def find_leaks(docs: DataFrame, items: DataFrame, doc_id="doc_id", text="text", item_id="item_id", item_text="text", window=WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, hit (positions of words inside a window of an item) and items (their ids as text).

    Words are runs of letters, digits and characters beyond ASCII; A-Z equal
    a-z. Null and empty texts have no words, and items without words match
    nothing. Rows of items with one id are one item; a null id is an empty
    string. Repeated documents are reported as often as they occur.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("k1"), F.hash(text).alias("k2"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    queries = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    marked = []
    for block in in_blocks(queries, "text", BLOCK_CHARS):
        owners = defaultdict(set)
        for r in block:
            for w in windows(terms(r["text"]), window):
                owners[w].add(r["id"])
        wanted = {s for w in owners for s in window_shingles(w)}
        index = WindowIndex(dict(owners), count_shingles(rows, wanted) if wanted else Counter())

        def mark(frames, index=index):
            for f in frames:
                words = [terms(t) for t in f.pop("text")]
                found = [index.search(w) for w in words]
                yield f.assign(n_words=[len(w) for w in words], hit=[h for h, _ in found], items=[i for _, i in found])

        schema = f"doc_id {kind}, k1 long, k2 int, n_words long, hit array<int>, items array<string>"
        marked.append(rows.mapInPandas(mark, schema))
    if len(marked) == 1:
        return marked[0].drop("k1", "k2")
    # Items in several blocks: what each block found in a text is put together, once per different text.
    first, key = stored(marked[0], "leaks"), ["k1", "k2"]
    found = [m.where(F.size("hit") > 0).dropDuplicates(key).select(*key, "hit", "items") for m in (first, *marked[1:])]
    both = found[0]
    for more in found[1:]:
        both = stored(both.unionByName(more), "leaks")
    both = both.groupBy(*key).agg(*[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hit", "items")])
    none = [F.coalesce(c, F.array().cast(t)).alias(c) for c, t in (("hit", "array<int>"), ("items", "array<string>"))]
    return first.select("doc_id", *key, "n_words").join(both, key, "left").select("doc_id", "n_words", *none)


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words lie in passages of benchmark items, and of how many items."""
    found = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )
