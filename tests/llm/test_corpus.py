"""Corpus operators on small made-up texts, against plain Python versions of the same definitions."""

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tarmac.llm import (
    compression_quality,
    language_model,
    main_text,
    mixing,
    packing,
    quality_rules,
    repeated_text,
    secrets,
    similar_vectors,
    simhash,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the river"
SHARED = " ".join(f"shared{i}" for i in range(60))
TEXTS = [
    None, "", "   \n\t", "one", "two words", PLAIN, PLAIN, PLAIN.upper(), PLAIN + "\n" + PLAIN, "a b c d e a b c d e f",
    "x " * 3_000, SHARED + " tail one", "head two " + SHARED, "é ü ñ " * 40, "\x00 zero \x85 odd space",
    "line\nline\n\nother\nline", "*** ### %%% " * 30, " ".join(f"w{i % 97}-{i}" for i in range(5_000)),
]  # made-up texts with odd rows


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with nulls, repeats, and columns named like the operators' own."""
    rows = [(i, t, "x", "src", i * 1.5, "k", "q") for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, words string, source string, fp double, `key` string, quality string"
    return spark.createDataFrame(rows, schema)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts_match_plain_python(spark, docs):
    trusted = spark.createDataFrame([(5,), (6,)], "doc_id long")
    got = by_id(quality_rules.quality_verdicts(docs, trusted))
    for i, t in enumerate(TEXTS):
        w, places = WORD.findall(t or ""), defaultdict(list)
        for k in range(len(w) - 4):
            places[tuple(w[k : k + 5])].append(k)
        covered = {k + j for v in places.values() if len(v) > 1 for k in v for j in range(5)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i]["quality"]["counts"]) == want
        assert got[i]["quality"]["base_failed"] == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
    assert got[5]["quality"]["kept"] and not got[0]["quality"]["kept"]
    kept = quality_rules.quality_verdicts(docs, trusted).where("quality.kept")
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["quality"]["kept"]}


def plain_fingerprint(text):
    w = (text or "").translate({c: c + 32 for c in range(65, 91)})
    w = WORD.findall(w)
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, linked):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_simhash_groups_match_brute_force(docs):
    got = by_id(simhash.near_duplicates(docs))
    prints = [plain_fingerprint(t) for t in TEXTS]
    assert [got[i]["fp"] % (1 << 64) for i in range(len(TEXTS))] == prints
    assert [got[i]["component_id"] for i in range(len(TEXTS))] == components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["component_id"] == i}


def test_different_texts_under_one_id_are_kept(spark):
    """Made-up rows with repeated and missing ids; only copies of a text are near duplicates."""
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcde")
    rows = [(1, a), (1, b), (2, a), (2, c), (None, d), (None, e), (None, a), (3, e), (3, e)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (1, b), (2, c), (None, d), (3, e)])


@pytest.mark.parametrize("crowd", [2_000, 2])
def test_simhash_links_keep_all_close_fingerprints_connected(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(3)
    values = {0}
    for centre in rng.integers(-(1 << 62), 1 << 62, 8):
        for _ in range(20):
            values.add(int(centre) ^ (1 << int(rng.integers(62))) ^ (1 << int(rng.integers(62))))
    values = sorted(values)
    pairs = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    near = {frozenset((r["a"], r["b"])) for r in pairs}
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in map(tuple, near))
    root = components(values, lambda a, b: frozenset((a, b)) in near)
    assert root == components(values, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)


@pytest.mark.parametrize("crowd", [5_000, 1])
def test_repeated_passages_match_brute_force(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    length = 60
    got = by_id(repeated_text.remove_repeats(docs, length=length))
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(d), int(gone.sum()), spans)
        assert hashlib.sha256(got[i]["kept"]).digest() == hashlib.sha256(kept).digest()


def test_packing_round_trip(spark):
    """Made-up texts, also with the name of an added token and with very long white space."""
    from tokenizers import Tokenizer

    texts = [*TEXTS, "a <|endoftext|> b", "a" + " " * 1_100_000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = packing.vocabulary_path()
    tokenizer = Tokenizer.from_file(path)
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    rows = packing.pack(docs, path, capacity=256).collect()
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        pieces[r["doc_id"]][r["piece"]] = part
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert all(sum((pieces[i][k] for k in sorted(pieces[i])), []) == x for i, x in enumerate(ids))
    for spots in places.values():
        end = 0
        for offset, size in sorted(spots):
            assert offset == end
            end += size
        assert end <= 256
    assert len(places) <= math.ceil(sum(map(len, ids)) / 256) + 1


def test_pattern_plan_uses_every_piece_once():
    counts = np.random.default_rng(1).poisson(60 * np.exp(-np.arange(513) / 90))
    counts[0] = 0
    plan, used = packing.plan_sequences(counts, 512), np.zeros(513, int)
    for n, lengths in plan:
        assert sum(lengths) <= 512
        for m in lengths:
            used[m] += n
    assert (used == counts).all()
    assert sum(n for n, _ in plan) <= 1.002 * (counts * np.arange(513)).sum() / 512 + 1


def test_mixing_meets_target_shares(spark):
    """Made-up documents of two domains with words of their own; the smaller one is repeated, the larger one thinned."""
    rows = [(i, " ".join(f"{'ab'[i % 4 == 0]}{(i * 7 + k) % 50}" for k in range(60))) for i in range(400)] + [(400, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "ab"[i % 4 == 0]) for i in range(100)], "id long, domain string")
    shares = {"a": 0.6, "b": 0.4}
    out = [r for r in mixing.document_rates(docs, labelled, shares).collect() if r["n_tokens"]]
    total = {d: sum(r["rate"] * r["n_tokens"] * r["posteriors"][d] for r in out) for d in shares}
    assert total["a"] / sum(total.values()) == pytest.approx(0.6, abs=0.01)
    assert all(r["posteriors"]["ab"[r["doc_id"] % 4 == 0]] > 0.9 for r in out)
    mixed = Counter(r["doc_id"] for r in mixing.mix(docs, labelled, shares).collect())
    assert mixed[400] == 1 and sum(mixed.values()) == pytest.approx(401, abs=25)
    assert sum(mixed[i] for i in range(0, 400, 4)) == pytest.approx(160, abs=20)


def test_mixing_repeats_a_rare_domain_as_often_as_needed(spark):
    """Made-up documents; one in 40 belongs to a domain that should have two fifths of the words."""
    rows = [(i, " ".join(f"{'ab'[i % 40 == 0]}{(i * 7 + k) % 50}" for k in range(60))) for i in range(800)] + [(800, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "ab"[i % 40 == 0]) for i in range(400)], "id long, domain string")
    out = mixing.document_rates(docs, labelled, {"a": 0.6, "b": 0.4}).collect()
    assert out[0]["reached"]["b"] == pytest.approx(0.4, abs=0.01)
    total = sum(r["rate"] * r["n_tokens"] for r in out)
    assert sum(r["rate"] * r["n_tokens"] for r in out if r["doc_id"] % 40 == 0) / total == pytest.approx(0.4, abs=0.02)
    assert {r["doc_id"]: r["copies"] for r in out}[800] == 1


def test_secrets_are_masked_and_other_text_is_not(spark):
    """Keys and numbers here are made up for the test."""
    rng = np.random.default_rng(0)
    keys = ["".join(rng.choice(list("0123456789abcdef"), 24)) + "7" for _ in range(40)]
    cards = ["".join(rng.choice(list("0123456789"), 16)) for _ in range(40)]
    texts = [f"some words password={k} and more" for k in keys] + [f"my number is {c} and more" for c in cards] + [None, ""]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = by_id(secrets.mask_secrets(docs))
    assert all(got[i]["text"] == f"some words password={secrets.MASK} and more" for i in range(40))
    assert all(got[i]["text"] == texts[i] for i in range(40, 82))


def test_every_secret_inside_a_word_is_masked(spark):
    """Keys here are made up for the test."""
    rng = np.random.default_rng(1)
    forms = [
        '{{"token":"{}","id":1}}', "https://host/cb?token={}&x=1", 'token="{}",user=bob', "password={};secret={}",
        "AWS_SECRET_ACCESS_KEY={},", 'token = "{}"',
    ]
    docs, want = [], []
    for i in range(120):
        form = forms[i % len(forms)]
        keys = ["ghp_" + "".join(rng.choice(list("0123456789abcdefXYZ"), 30)) + "7" for _ in range(2)]
        docs += [(2 * i, f"see {form.format(*keys)} there", "s"), (2 * i + 1, f"order {rng.integers(10**14, 10**15)} came", "s")]
        want += [f"see {form.format(secrets.MASK, secrets.MASK)} there", docs[-1][1]]
    got = by_id(secrets.mask_secrets(spark.createDataFrame(docs, "doc_id long, text string, source string")))
    assert [got[i]["text"] for i in range(len(want))] == want


def test_short_passwords_and_keys_without_digits_are_masked(spark):
    """Passwords, keys and names here are made up for the test."""
    rng = np.random.default_rng(3)
    letters = ["".join(rng.choice(list("abcdefghkmnpqrstuvwxyzABCDEFGHKLMN"), 24)) for _ in range(60)]
    texts = [f"use token={k} here" for k in letters] + [f"see {i}000000000000 there" for i in range(60)]
    masked = {
        "log in with password=hunter2! today": "log in with password=[SECRET] today",
        'set db_password = "hunter2!" today': 'set db_password = "[SECRET]" today',
        '{"passwd":"hunter2!","user":"bob"}': '{"passwd":"[SECRET]","user":"bob"}',
    }
    plain = ["the secret: nobody knew it", "an internationalization effort", "a token: nothing more", "name=value and x:y"]
    docs = [(i, t, "s") for i, t in enumerate([*texts, *masked, *plain])]
    got = by_id(secrets.mask_secrets(spark.createDataFrame(docs, "doc_id long, text string, source string")))
    want = ["use token=[SECRET] here"] * 60 + texts[60:] + [*masked.values(), *plain]
    assert [got[i]["text"] for i in range(len(want))] == want


def test_rare_secrets_are_found_among_many_numbers(spark, monkeypatch):
    """Keys and numbers here are made up for the test."""
    monkeypatch.setattr(secrets, "LABELLED_FINDINGS", 200)
    rng = np.random.default_rng(2)
    texts = [f"order {rng.integers(10**14, 10**15)} came" for _ in range(4_000)]
    for i in range(0, 4_000, 1_000):
        texts[i] = "use ghp_" + "".join(rng.choice(list("0123456789abcdefXYZ"), 30)) + "7 here"
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r["doc_id"] for r in secrets.find_secrets(docs).where("is_secret").collect()} == set(range(0, 4_000, 1_000))


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "SHARD", 50)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 8))
    x = np.concatenate([base, base[:30] * 2, base[:40] + rng.normal(0, 0.12, (40, 8))]).tolist()
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0] * 3, []]
    rows = [(i, v, i % 2 if i % 11 else None) for i, v in enumerate(x + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in similar_vectors.similar_vectors(df).collect()}

    def linked(a, b):
        (i, u, k), (j, v, m) = a, b
        if i == j or k is None or k != m or max(i, j) >= len(x):
            return False
        return np.dot(u, v) / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93

    assert [got[r[0]]["n_links"] for r in rows] == [sum(linked(r, o) for o in rows) for r in rows]
    assert [got[r[0]]["component_id"] for r in rows] == components(rows, linked)


def test_language_model_base_and_held_out_score(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).select("doc_id", "text")
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = by_id(language_model.score_texts(docs, held_out=F.col("doc_id") % 5 == 1, buckets=3))
    lower = {c: c + 32 for c in range(65, 91)}
    tokens = {i: [*WORD.findall((t or "").translate(lower)), None] for i, t in rows.items()}
    count = Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    floor = math.log10(sum(count.values()) + 0.5 * (len(count) + 1))
    for i, t in tokens.items():
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(t), sum(count[w] > 0 for w in t))
        assert got[i]["base_score"] == pytest.approx(sum(math.log10(count[w] + 0.5) - floor for w in t), abs=1e-6)
    held = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.95 * sum(r["base_score"] for r in held)


def test_language_model_learns_what_follows_a_word(spark):
    """Made-up texts in which every word has one of two successors; half of the texts are held out."""
    rng = np.random.default_rng(2)
    follow = rng.integers(0, 200, (200, 2))

    def text(n):
        w = [int(rng.integers(200))]
        for _ in range(n):
            w.append(int(follow[w[-1], rng.integers(2)]))
        return " ".join(f"{chr(97 + k % 26)}{k}" for k in w)

    docs = spark.createDataFrame([(i % 150, text(60)) for i in range(300)], "doc_id long, text string")
    got = language_model.score_texts(docs, held_out=F.col("doc_id") % 2 == 1, buckets=2).toPandas()
    held = got[got["held_out"]]
    assert len(got) == 300 and held["score"].sum() > 0.6 * held["base_score"].sum()


def test_compression_classifier_on_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    out = [r for r in compression_quality.compression_quality_job(spark, root).collect() if r["held_out"] and r["doc_id"] in labels]
    right = {q: np.mean([r["predicted"] == q for r in out if labels[r["doc_id"]] == q]) for q in (0, 1)}
    assert right[0] > 0.95 and right[1] > 0.93


def test_article_text_is_found_in_an_unseen_layout(spark, data_dir):
    """A made-up page whose layout and wording occur in no training page."""
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><div class='menu'><a>Home</a></div>"
        "<div class='post-content'><h1>Head &amp; line</h1><p>First  <b>bold\n</b>part<br>goes on.<p>Second.</div>"
        "<div id='comments'><p>Reader says hi</p></div><footer>Imprint</footer></body></html>"
    )
    pages = spark.read.parquet(os.path.join(data_dir, "odd", "pages.parquet")).select("page_id", "url", "html")
    odd = spark.createDataFrame([(-1, "u", page), (-2, None, None), (-3, "u", ""), (-4, "u", "<<p")], pages.schema)
    got = {r["page_id"]: r["text"] for r in main_text.extract(odd, main_text.fit(pages)).collect()}
    assert got[-1] == "Head & line\n\nFirst bold part goes on.\n\nSecond."
    assert got[-2] == got[-3] == ""


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "id long, domain string, good int")
    assert quality_rules.quality_verdicts(docs, docs.select("doc_id")).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert repeated_text.remove_repeats(docs).count() == 0
    assert packing.pack(docs, packing.vocabulary_path()).count() == 0
    assert mixing.document_rates(docs, labels, {"a": 1.0}).count() == 0
    assert secrets.find_secrets(docs).count() == 0
    assert language_model.score_texts(docs).count() == 0
    assert compression_quality.score(docs, compression_quality.fit(docs, labels)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert similar_vectors.similar_vectors(vectors).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract(pages, main_text.fit(pages)).count() == 0


def test_broken_pages_are_read_once():
    """Made-up pages of half a megabyte whose tags, quotes or comments never close."""
    broken = ["<a<a", "<div>x", '<a "', '<a ="', "</<", "<!<", "<script>", "<div>" * 9 + "</p>"]
    start = time.process_time()
    sizes = [len(main_text.blocks(b * (500_000 // len(b)))) for b in broken]
    assert sizes[1] == 500_000 // 6 and time.process_time() - start < 30
    assert [t for _, t in main_text.blocks("<p data-x=it's>Hello <a href='>'>you</a> 1 < 2<p>b")] == ["Hello you 1 < 2", "b"]


def test_pages_are_batched_by_their_blocks():
    batches = main_text.together([(k, [None] * n) for k, n in enumerate([1, 40_000, 3, 9_000, 9_000, *[5] * 100])])
    assert sum(map(len, batches)) == 105
    assert all(len(b) == 1 or max(len(p) for _, p in b) * len(b) <= main_text.BATCH_BLOCKS for b in batches)
