"""Main text of web pages, by a recurrent network that labels every block of a page.

A page is read as its sequence of text blocks. Each block becomes a vector of
hashed words from its tag path (element names, classes, ids, roles) and of its
hashed text words. A bidirectional LSTM in numpy reads the whole sequence, so
that a block is judged in the context of the page, and gives the chance that
the block belongs to the article. It is trained on layouts composed from the
pages' own texts, whose labels are known by construction.
"""

import html
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import read_table

#: Layouts are composed from at most this many pages, chosen by the hash of their id, none with more characters than this.
TRAINING_PAGES, TRAINING_CHARS = 150, 200_000
LAYOUTS = 600
WIDTH, HIDDEN, PASSES = 96, 20, 12
#: Blocks that the network reads at a time, padding included; a longer page is read alone.
BATCH_BLOCKS = 16_384

# Tags, comments and quoted values that are never closed run to the end of the page, so every character is read once.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w-]*+)((?:[^=>]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)|([^<]+|<)",
    re.S | re.I,
)
ATTRIBUTES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data dfn del em font i ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr img".split()
)
EMPTY = set("br hr img input meta link base col area source track wbr embed param".split())
ALONE = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}

CONTENT = [
    ["article"], ["main"], ["main", "article"], ["div", "content"], ["div", "post"], ["div", "entry", "content"],
    ["section", "article", "body"], ["div", "story"], ["div", "article"], ["div", "main"], ["div", "text"], ["div", "post", "body"],
]
OTHERS = [
    ["nav"], ["nav", "ul", "li"], ["header"], ["footer"], ["aside"], ["form"], ["head", "title"], ["div", "menu"],
    ["div", "nav"], ["ul", "menu", "li"], ["div", "header"], ["div", "footer"], ["div", "sidebar"], ["aside", "sidebar"],
    ["div", "ad"], ["div", "ads"], ["div", "advert"], ["div", "advertisement"], ["div", "banner"], ["div", "promo"],
    ["div", "sponsored"], ["div", "cookie"], ["div", "cookie", "notice"], ["div", "notice"], ["div", "consent"],
    ["div", "popup"], ["div", "newsletter"], ["div", "subscribe"], ["div", "comments"], ["section", "comments"],
    ["div", "comment"], ["ol", "comments", "li"], ["div", "related"], ["div", "share"], ["div", "social"], ["div", "login"],
    ["div", "breadcrumbs"], ["div", "copyright"], ["div", "widget"], ["div", "search"], ["button"], ["select", "option"],
    ["div", "pagination"], ["div", "tags"], ["div", "disclaimer"], ["div", "warning"], ["div", "alert"], ["div", "legal"],
]  # containers of everything that is not the article


@lru_cache(1 << 18)
def slot(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % WIDTH


def marks(words) -> frozenset:
    """Places that the words of a tag path take in a block's vector, two for each; there are few, however deep the path."""
    return frozenset(k for w in words for k in (slot(w), WIDTH + slot("~" + w)))


def blocks(page: str | None) -> list[tuple[frozenset, str]]:
    """(marks of the tag path, text) of every block, in page order.

    Character references are decoded and white space becomes single spaces.
    Scripts, styles and comments have no blocks. Unclosed and stray tags are
    tolerated.
    """
    out, stack, text, opened = [], [("", frozenset())], [], Counter()

    def flush():
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            out.append((stack[-1][1], words))

    for m in TOKENS.finditer(page or ""):
        if m[5]:
            text.append(m[5])
            continue
        name = (m[3] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        flush()
        if m[2]:
            while opened[name]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == name:
                    break
        elif name not in EMPTY and not m[4].endswith("/"):
            if name in ALONE and stack[-1][0] == name:
                opened[stack.pop()[0]] -= 1
            values = " ".join(a or b or c for a, b, c in ATTRIBUTES.findall(m[4])) if m[4] else ""
            own, around = marks([name, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", values).lower())]), stack[-1][1]
            stack.append((name, around if own <= around else around | own))
            opened[name] += 1
    flush()
    return out


def vectors(page: list[tuple[frozenset, str]]) -> np.ndarray:
    """One row per block: hashed path words, hashed text words, and the length of the text."""
    out = np.zeros((len(page), 3 * WIDTH + 2), np.float32)
    for k, (path, text) in enumerate(page):
        out[k, list(path)] = 1
        words = text.split(" ")
        np.add.at(out[k], [2 * WIDTH + slot(w) for w in words], 1 / len(words))
        out[k, -2:] = np.log1p(len(words)) / 5, 1
    return out


def layouts(pages: list[list[tuple[frozenset, str]]], n: int = LAYOUTS, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Composed training pages as (vectors, labels): an article between and around other parts."""
    rng, texts = np.random.default_rng(seed), [t for page in pages for _, t in page]
    out = []

    def pick(options):
        return options[rng.integers(len(options))]

    def piece(short: bool) -> str:
        words = pick(texts).split(" ")
        start = rng.integers(len(words))
        return " ".join(words[start : start + rng.integers(1, 7)]) if short else " ".join(words)

    for _ in range(n if texts else 0):
        home, page = pick(CONTENT), []
        outside = ["html", "body", *pick([[], [], ["div"], ["div", "wrapper"], ["div", "page"], ["div", "container"]])]
        for _ in range(rng.integers(1, 6)):
            for part, inner in [(None, pick(OTHERS))] * int(rng.integers(0, 3)):
                around = [*outside, *(home if page and rng.random() < 0.4 else [])]
                tail = pick([[], ["p"], ["div"], ["ul", "li"], ["h2"], ["span"]])
                page += [((*around, *inner, *tail), piece(rng.random() < 0.6), 0) for _ in range(rng.integers(1, 5))]
            for _ in range(rng.integers(1, 7)):
                tail = pick([["h1"], ["p"], ["p"], ["p"], ["p"], ["h2"], ["ul", "li"], ["blockquote"], ["div"], ["pre"], []])
                page.append(((*outside, *home, *tail), piece(rng.random() < 0.3), 1))
        out.append((vectors([(marks(p), t) for p, t, _ in page]), np.array([y for _, _, y in page], np.float32)))
    return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _lstm(drive, u, learning: bool = False):
    """Hidden states of one direction for weighted inputs (steps, pages, gates), and what its gradient needs."""
    h = c = np.zeros((drive.shape[1], HIDDEN), np.float32)
    trace, out = [], np.empty((*drive.shape[:2], HIDDEN), np.float32)
    for t in range(len(drive)):
        z = drive[t] + h @ u
        gates, g = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        old, c = (h, c), f * c + i * g
        h = o * np.tanh(c)
        out[t] = h
        if learning:
            trace.append((i, f, o, g, old, c))
    return out, trace


def _lstm_gradient(x, u, trace, dh):
    """Gradients of the two weight matrices, given those of the hidden states."""
    dz, carry_h, carry_c = np.zeros((*dh.shape[:2], 4 * HIDDEN), np.float32), 0, 0
    du = np.zeros_like(u)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, (h0, c0), c = trace[t]
        d, s = dh[t] + carry_h, np.tanh(c)
        dc = d * o * (1 - s * s) + carry_c
        dz[t] = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), d * s * o * (1 - o), dc * i * (1 - g * g)], 1)
        du += h0.T @ dz[t]
        carry_h, carry_c = dz[t] @ u.T, dc * f
    return np.einsum("tpi,tpj->ij", x, dz, optimize=True), du


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as (steps, pages, width) forwards, and with every page reversed in place."""
    x = np.zeros((2, max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    for k, p in enumerate(pages):
        x[0, : len(p), k], x[1, : len(p), k] = p, p[::-1]
    return x[0], x[1]


def driven(page: list[tuple[frozenset, str]], model: dict) -> np.ndarray:
    """The weighted inputs of both directions for every block, a part of the page at a time."""
    both = np.concatenate([model["w0"], model["w1"]], axis=1)
    return np.concatenate([vectors(page[i : i + 4_096]) @ both for i in range(0, len(page), 4_096)])


def chances(pages: list[list[tuple[frozenset, str]]], model: dict) -> list[np.ndarray]:
    """For every block of every page, the chance that it belongs to the article."""
    ahead, back = _padded([driven(p, model) for p in pages])
    ahead, back = _lstm(ahead[..., : 4 * HIDDEN], model["u0"])[0], _lstm(back[..., 4 * HIDDEN :], model["u1"])[0]
    a, b = ahead @ model["v"][:HIDDEN], back @ model["v"][HIDDEN:-1]
    return [_sigmoid(a[: len(p), k] + b[: len(p), k][::-1] + model["v"][-1]) for k, p in enumerate(pages)]


def together(parsed: list) -> list[list]:
    """Deals (number, blocks) of pages, sorted by length, into batches of at most BATCH_BLOCKS blocks after padding."""
    out = []
    for x in sorted(parsed, key=lambda x: len(x[1])):
        if not out or len(x[1]) * (len(out[-1]) + 1) > BATCH_BLOCKS or len(out[-1]) == 64:
            out.append([])
        out[-1].append(x)
    return out


def train(examples: list[tuple[np.ndarray, np.ndarray]], seed: int = 0) -> dict:
    """Fits the network with Adam on batches of pages of similar length."""
    rng, width = np.random.default_rng(seed), 3 * WIDTH + 2
    shapes = {"w0": (width, 4 * HIDDEN), "u0": (HIDDEN, 4 * HIDDEN), "w1": (width, 4 * HIDDEN), "u1": (HIDDEN, 4 * HIDDEN)}
    model = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in shapes.items()}
    model["v"] = rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step = 0
    examples = sorted(examples, key=lambda e: len(e[0]))
    batches = [examples[i : i + 20] for i in range(0, len(examples), 20)]
    for _ in range(PASSES):
        for n in rng.permutation(len(batches)):
            pages, labels = zip(*batches[n])
            total, grad = sum(map(len, pages)), {}
            x = _padded(pages)
            runs = [_lstm(x[k] @ model[f"w{k}"], model[f"u{k}"], True) for k in (0, 1)]
            dh = [np.zeros_like(r[0]) for r in runs]
            grad["v"] = np.zeros_like(model["v"])
            for k, y in enumerate(labels):
                m = len(y)
                h = np.concatenate([runs[0][0][:m, k], runs[1][0][:m, k][::-1], np.ones((m, 1), np.float32)], 1)
                error = (_sigmoid(h @ model["v"]) - y) / total
                grad["v"] += h.T @ error
                dh[0][:m, k] = error[:, None] * model["v"][:HIDDEN]
                dh[1][:m, k] = (error[:, None] * model["v"][HIDDEN:-1])[::-1]
            for k in (0, 1):
                grad[f"w{k}"], grad[f"u{k}"] = _lstm_gradient(x[k], model[f"u{k}"], runs[k][1], dh[k])
            step += 1
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                model[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(pages: DataFrame, page_id="page_id", page="html") -> dict:
    """The network, trained on layouts composed from a bounded number of pages."""
    id_, html_ = F.col(page_id).alias("id"), F.col(page).alias("html")
    chosen = pages.select(id_).distinct().orderBy(F.xxhash64("id"), "id").limit(TRAINING_PAGES)
    rows = pages.select(id_, html_).join(F.broadcast(chosen), "id").where(F.char_length("html") <= TRAINING_CHARS)
    found = sorted(r["html"] for r in rows.select("html").limit(TRAINING_PAGES).collect())
    return train(layouts([blocks(p) for p in found]))


def extract(pages: DataFrame, model: dict, page_id="page_id", url="url", page="html") -> DataFrame:
    """(page_id, url, text) for every page; the text is empty for null, empty or article-less pages.

    The blocks of the article are joined in page order by two line ends; none
    is dropped or cut. Repeated rows repeat their result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(frames):
        for f in frames:
            texts = [""] * len(f)
            parsed = ((k, blocks(p)) for k, p in enumerate(f["page"]))
            for some in together([x for x in parsed if x[1]]):
                for (k, b), p in zip(some, chances([b for _, b in some], shared.value)):
                    texts[k] = "\n\n".join(t for (_, t), y in zip(b, p) if y >= 0.5)
            yield f[["page_id", "url"]].assign(text=texts)

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("page"))
    return rows.mapInPandas(run, rows.select("page_id", "url", F.lit("").alias("text")).schema)


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its address, main text and the text's length."""
    pages = read_table(spark, root, "pages")
    return extract(pages, fit(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
