"""Main text of web pages, by a recurrent labeller of text blocks.

A bidirectional LSTM reads a page's blocks in order, each as hashed words of its
tag path, hashed words of its text and a few measures, and decides for each block
with the whole page in view whether it belongs to the article.  It is trained in
a few seconds on generated pages whose labels are known.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.llm.common import table
from firescope.llm.html_blocks import Block, blocks

PATH_SIZE = 192
WORD_SIZE = 16
HIDDEN = 16
INPUTS = PATH_SIZE + WORD_SIZE + 5
#: Blocks in one pass of the network; bounds memory for very long pages.
PADDED = 40_000


@lru_cache(200_000)
def _path_slots(path: tuple[str, ...]) -> np.ndarray:
    """Slots of the words on the path, and of its last tag on its own."""
    last = next((x for x in reversed(path) if x[0] == "<"), "")
    return np.unique([zlib.crc32(x.encode()) % PATH_SIZE for x in (*path, f"last {last}")])


@lru_cache(200_000)
def _word_slot(word: str) -> int:
    return zlib.crc32(word.encode()) % WORD_SIZE


def inputs(page: list[Block]) -> np.ndarray:
    """One row of network inputs per block."""
    out = np.zeros((len(page), INPUTS), np.float32)
    for row, (text, path, linked) in zip(out, page):
        row[_path_slots(path)] = 1
        words = list(map(_word_slot, text.lower().split()))
        # All words count; in long blocks they share the weight of eight.
        row[PATH_SIZE:PATH_SIZE + WORD_SIZE] = np.bincount(words, minlength=WORD_SIZE) * (0.1 * min(1, 8 / len(words)))
        size = len(text)
        row[-5:] = linked, min(np.log1p(size) / 8, 2), text[-1] in ".!?", text.count(" ") / size, "|" in text
    return out


class Lstm:
    """One direction: gates input, forget, output and candidate."""

    def __init__(self, rng: np.random.Generator):
        self.wx = rng.normal(0, INPUTS**-0.5, (INPUTS, 4 * HIDDEN)).astype(np.float32)
        self.wh = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.b = np.zeros(4 * HIDDEN, np.float32)
        self.b[HIDDEN:2 * HIDDEN] = 1

    def forward(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """x: time x pages x inputs; ``keep`` gets what the way back needs."""
        z = x @ self.wx + self.b
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            gates = z[t] + h @ self.wh
            ifo = 1 / (1 + np.exp(-gates[:, :3 * HIDDEN]))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            i, f, o = ifo[:, :HIDDEN], ifo[:, HIDDEN:2 * HIDDEN], ifo[:, 2 * HIDDEN:]
            before, c = c, f * c + i * g
            if keep is not None:
                keep.append((h, before, c, i, f, o, g))
            h = o * np.tanh(c)
            out[t] = h
        return out

    def backward(self, x: np.ndarray, keep: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of wx, wh and b for the slope of the loss at each output."""
        dz = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        dwh = np.zeros_like(self.wh)
        for t in range(len(x) - 1, -1, -1):
            h, before, c, i, f, o, g = keep[t]
            dh = dh + slope[t]
            squashed = np.tanh(c)
            dc = dc + dh * o * (1 - squashed**2)
            dz[t] = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                               dc * i * (1 - g**2)])
            dwh += h.T @ dz[t]
            dh, dc = dz[t] @ self.wh.T, dc * f
        return [np.tensordot(x, dz, ([0, 1], [0, 1])), dwh, dz.sum((0, 1))]


class Labeller:
    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.there, self.back = Lstm(rng), Lstm(rng)
        self.out = rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.there.wx, self.there.wh, self.there.b, self.back.wx, self.back.wh, self.back.b, self.out]

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Time x pages x inputs, and for each place its place from the other end."""
        sizes = np.array([len(x) for x in pages])
        x = np.zeros((sizes.max(), len(pages), INPUTS), np.float32)
        for n, page in enumerate(pages):
            x[:len(page), n] = page
        time = np.arange(len(x))[:, None]
        return x, np.where(time < sizes, sizes - 1 - time, time)

    def _run(self, x: np.ndarray, turn: np.ndarray, keep: tuple[list | None, list | None] = (None, None)):
        page = np.arange(x.shape[1])
        h = np.concatenate([self.there.forward(x, keep[0]), self.back.forward(x[turn, page], keep[1])[turn, page]], 2)
        return h, 1 / (1 + np.exp(-(h @ self.out[:-1] + self.out[-1])))

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of each block to be main text."""
        found: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((n for n, x in enumerate(pages) if len(x)), key=lambda n: len(pages[n]))
        while order:
            several = max(1, min(len(order), 256, PADDED // len(pages[order[-1]])))
            some, order = order[-several:], order[:-several]
            p = self._run(*self._padded([pages[n] for n in some]))[1]
            for column, n in enumerate(some):
                found[n] = p[:len(pages[n]), column]
        return found

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 8, rate: float = 0.01) -> None:
        """Adam over batches of 32 pages."""
        first, second, step = ([np.zeros_like(w) for w in self.weights()] for _ in range(3))
        rng, count = np.random.default_rng(3), 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), 32):
                some = order[at:at + 32]
                x, turn = self._padded([pages[n] for n in some])
                y, mask = np.zeros(x.shape[:2], np.float32), np.zeros(x.shape[:2], np.float32)
                for column, n in enumerate(some):
                    y[:len(labels[n]), column], mask[:len(labels[n]), column] = labels[n], 1
                keep: tuple[list, list] = ([], [])
                h, p = self._run(x, turn, keep)
                slope = (p - y) * mask / mask.sum()
                dh, page = slope[:, :, None] * self.out[:-1], np.arange(x.shape[1])
                step = [*self.there.backward(x, keep[0], dh[:, :, :HIDDEN]),
                        *self.back.backward(x[turn, page], keep[1], dh[turn, page][:, :, HIDDEN:]),
                        np.append(np.tensordot(slope, h, ([0, 1], [0, 1])), slope.sum())]
                count += 1
                for w, m, v, g in zip(self.weights(), first, second, step):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**count)) / (np.sqrt(v / (1 - 0.999**count)) + 1e-8)


#: What surrounds an article: tag, and words found in class or id.
AROUND = {
    "nav": ("nav", "menu navbar navigation breadcrumb breadcrumbs topnav links"),
    "header": ("header", "header masthead site branding top logo"),
    "footer": ("footer", "footer copyright bottom colophon legal"),
    "side": ("aside", "sidebar side widget related recommended more popular trending tags"),
    "notice": ("div", "cookie consent notice gdpr banner alert popup modal newsletter subscribe privacy overlay"),
    "ad": ("div", "ad ads advert advertisement sponsored promo promoted sponsor adsense"),
    "form": ("form", "form login signup search contact subscription register"),
    "comments": ("section", "comments comment reply replies discussion respond disqus responses thread"),
    "share": ("div", "share social sharing follow buttons toolbar"),
}
ARTICLE = ("content article post entry story text body main", "article main div section")


def generated_page(rng: random.Random) -> tuple[str, list[int]]:
    """An invented page and the label of each of its blocks, for training."""
    labels: list[int] = []
    syllables = [a + b for a in ("", "k", "st", "m", "r", "l") for b in ("a", "en", "or", "ti", "é", "u")]

    def text(label: int, least: int, most: int) -> str:
        labels.append(label)
        found = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
        mark = rng.choice(("", "", "", " |", "!!", "***"))
        return " ".join(x + mark for x in found).capitalize() + rng.choice((".", ".", ".", "", "!"))

    def named(tag: str, words: str) -> str:
        some = "-".join(rng.sample(words.split(), rng.choice((1, 1, 2))))
        return f'<{tag} {rng.choice(("class", "class", "id"))}="{some}">'

    def around(kind: str) -> str:
        tag, words = AROUND[kind]
        plain = tag != "div" and tag != "section" and rng.random() < 0.5
        tag = tag if plain or rng.random() < 0.5 else rng.choice(("div", "section", "ul" if kind == "nav" else "div"))
        out = f"<{tag}>" if plain else named(tag, words)
        for _ in range(rng.choice((1, 1, 2, 3, 6))):
            style = rng.random()
            if kind in ("nav", "share") or style < 0.2:
                out += f"<li><a href='/'>{text(0, 1, 3)}</a></li>"
            elif kind == "comments" or style < 0.6:
                out += f"<p>{text(0, 2, 60)}</p>"
            elif style < 0.75:
                out += f"<h3>{text(0, 1, 6)}</h3>"
            else:
                out += f"<div>{text(0, 1, 40)}</div>"
        return out + f"</{tag}>"

    def article() -> str:
        words, tags = ARTICLE
        tag = rng.choice(tags.split())
        out = f"<{tag}>" if tag in ("article", "main") and rng.random() < 0.6 else named(tag, words)
        if rng.random() < 0.8:
            title = f"<h1>{text(1, 1, 14)}</h1>"
            out += f"<header>{title}</header>" if rng.random() < 0.15 else title
        for _ in range(rng.choice((1, 2, 4, 8, 14))):
            style = rng.random()
            if style < 0.08:
                out += f"<h2>{text(1, 1, 8)}</h2>"
            elif style < 0.16:
                out += "<ul>" + "".join(f"<li>{text(1, 1, 20)}</li>" for _ in range(rng.randint(1, 4))) + "</ul>"
            elif style < 0.2:
                out += f"<blockquote>{text(1, 3, 40)}</blockquote>"
            elif style < 0.23:
                out += f"<table><tr><td>{text(1, 1, 5)}</td><td>{text(1, 1, 5)}</td></tr></table>"
            elif style < 0.3:
                out += around(rng.choice(("ad", "share", "side", "notice", "form")))
            else:
                out += f"<p>{text(1, 1, rng.choice((3, 40, 120)))}</p>"
        return out + f"</{tag}>"

    before = [around(k) for k in ("notice", "header", "nav", "ad", "form", "side") if rng.random() < 0.45]
    middle = article()
    after = [around(k) for k in ("side", "share", "ad", "comments", "form", "notice", "footer") if rng.random() < 0.45]
    page = "".join((*before, middle, *after))
    return (f'<div class="{rng.choice(("page", "wrapper", "container", "layout"))}">{page}</div>'
            if rng.random() < 0.4 else page), labels


@lru_cache(1)
def trained(pages: int = 1500) -> Labeller:
    rng = random.Random(5)
    made = [generated_page(rng) for _ in range(pages)]
    labeller = Labeller()
    labeller.train([inputs(blocks(html)) for html, _ in made], [np.array(labels) for _, labels in made])
    return labeller


def page_texts(pages: DataFrame, labeller: Labeller, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, text, n_blocks, n_main) for every row: the main text of the page,
    blocks joined by a space; empty for a null, empty or textless page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [blocks(x) for x in part.column(1).to_pylist()]
                chosen = [p >= 0.5 for p in labeller.label([inputs(x) for x in found])]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([" ".join(b.text for b, yes in zip(x, y) if yes)
                                              for x, y in zip(found, chosen)], pa.string()),
                    pa.array([len(x) for x in found], pa.int32()), pa.array([int(y.sum()) for y in chosen], pa.int32()),
                ], names=["key", "text", "n_blocks", "n_main"])

    kept = pages.select(F.col(key).alias("key"), F.col(html).alias("html"))
    kind = kept.schema["key"].dataType.simpleString()
    return kept.mapInArrow(run, f"key {kind}, text string, n_blocks int, n_main int")


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages")
    packed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return page_texts(packed, trained(), key="page").select(
        "key.page_id", "key.url", "text", F.length("text").cast("long").alias("n_chars"), "n_blocks", "n_main")
