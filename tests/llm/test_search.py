"""Ranked search, hard negatives and decontamination on small made-up rows, against plain Python versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import decontamination, hard_negatives, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def made_up_texts(rng, n):
    """Made-up texts over few words, some of them very frequent; odd rows first."""
    words = [f"w{i}" for i in range(300)] + ["É", "ñandú", "ÀB"]
    odd = [None, "", " .,; ", "w1", "W1-w2_w3", "É é", "w5 " * 400, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"]
    return odd + [" ".join(words[int(i)] for i in rng.zipf(1.3, rng.integers(1, 120)) % len(words)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents with repeated rows, a null id and a column named like one of the operators' own; and items."""
    rng = np.random.default_rng(11)
    texts = made_up_texts(rng, 250)
    docs = [(i, t, 0) for i, t in enumerate(texts)] + [(20, texts[20], 0), (21, texts[30], 0), (None, texts[25], 0)]
    cut = [" ".join((texts[i] or "").split()[3:17]) for i in range(30, 50)]
    items = list(enumerate([None, "", "w1", "nowhere to be found", "É w1 w1", texts[7], *cut]))
    frames = spark.createDataFrame(docs, "doc_id long, text string, `key` int").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    return docs, items, *frames


def plain_search(docs, items, top):
    counts = [(i, Counter(plain_terms(t))) for i, t, _ in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // total
            weigh = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
            s = sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in plain_terms(text))
            scores += [(-s, i is None, i)] if s > 0 else []
        yield from ((item, k, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:top], 1))


@pytest.mark.parametrize("chars", [2_000_000, 300])
def test_search_ranks_like_scoring_everything(corpus, monkeypatch, chars):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", chars)
    docs, items, d, i = corpus
    got = [tuple(r) for r in ranked_search.search(d, i, top=5).collect()]
    assert sorted(got, key=str) == sorted(plain_search(docs, items, 5), key=str)


def test_search_in_empty_tables(corpus):
    _, _, d, i = corpus
    assert ranked_search.search(d.limit(0), i).count() == ranked_search.search(d, i.limit(0)).count() == 0


@pytest.mark.parametrize("chars", [2_000_000, 300])
def test_leaks_match_a_search_for_every_window(corpus, monkeypatch, chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
    docs, items, d, i = corpus
    owners = {}
    for item, text in items:
        w = plain_terms(text)
        for k in range(max(len(w) - 9, 1) if w else 0):
            owners.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    want = []
    for doc_id, text, _ in docs:
        w, hit, found = plain_terms(text), set(), set()
        for k in range(len(w)):
            for size in range(1, 11):
                ids = owners.get(tuple(w[k : k + size])) if k + size <= len(w) else None
                if ids:
                    hit.update(range(k, k + size))
                    found |= ids
        want.append((doc_id, len(w), sorted(hit), sorted(found)))
    got = [tuple(r) for r in decontamination.find_leaks(d, i).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(bool(r[2]) for r in want) > 20


def test_leaks_in_empty_tables(corpus):
    _, _, d, i = corpus
    assert decontamination.find_leaks(d.limit(0), i).count() == 0
    assert decontamination.find_leaks(d, i.limit(0)).where(F.size("hit") > 0).count() == 0


@pytest.mark.parametrize("block", [4_096, 7])
def test_hard_negatives_match_all_scores(spark, monkeypatch, block):
    """Made-up vectors in loose groups, with repeated rows, ties and unusable ones."""
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    x = (centres[rng.integers(0, 6, 600)] + rng.normal(size=(600, 8)) * 0.4).round(1)
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), "a") for i, v in enumerate(x)]
    usable = rows + [(700, rows[3][1], 1, "a")]
    odd = [(800, None, 1, "a"), (900, [1.0, None], 1, "a"), (1000, [math.nan] * 8, 1, "a"), (1100, rows[0][1], None, "a"), rows[5]]
    df = spark.createDataFrame(usable + odd, "vec_id long, embedding array<double>, label int, score string").repartition(3)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 20 == 0)

    q = [(i, np.floor(np.array(v) * 256).astype(int), label) for i, v, label, _ in usable]
    want = []
    for a, va, la in (r for r in q if r[0] % 20 == 0):
        scores = sorted((-int(v @ va), i, label) for i, v, label in q if i != a)
        for s, p, _ in [r for r in scores if r[2] == la][:5]:
            negatives = [(i, -n) for n, i, label in scores if label != la and 30 * -s <= 100 * -n <= 90 * -s][:10]
            want += [(a, p, k, i, -s, n) for k, (i, n) in enumerate(negatives, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 500


def test_hard_negatives_of_nothing(spark):
    df = spark.createDataFrame([(1, [1.0], 0)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(df, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_bounds_spare_most_scores():
    """In tight groups, most rows are ruled out for an anchor by the score of its parent in the tree."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(10, 32)) * 100
    x = np.floor(np.repeat(centres, 50, axis=0) + rng.normal(size=(500, 32)))
    anchors = hard_negatives.spanning_tree(range(0, 500, 5), [0] * 100, x[::5])
    every = np.ones(500, bool)
    window = lambda a: (every, float(x[anchors.ids[a]] @ x[anchors.ids[a]]) * 0.9, np.inf)
    scored = [len(rows) for _, rows, _ in hard_negatives.scores_in_window(anchors, x, window)]
    assert sum(scored) < 0.3 * 100 * 500
