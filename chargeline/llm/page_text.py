"""Extracting the main text of web pages with a recurrent block labeller.

A bidirectional LSTM reads the text blocks of a page in order.  Each block is a vector
of its hashed tag path and hashed words.  The network labels every block as main text
or not, so the whole page is context for each decision.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from chargeline.llm.page_blocks import Block, page_blocks
from chargeline.llm.shingles import word_hashes
from chargeline.llm.tables import column, read

PATH_SLOTS, WORD_SLOTS, HIDDEN = 512, 32, 16
INPUTS = PATH_SLOTS + WORD_SLOTS + 3

#: Pages that the network learns from, each whole and in ``LAYOUTS`` further layouts.
SAMPLE_PAGES = 300
LAYOUTS = 4
ROUNDS = 8

#: Long pages are learned in pieces of this many blocks.
PIECE = 200

#: Blocks labelled at once.
BLOCKS_AT_ONCE = 10_000

#: Elements, classes, ids and roles by which authors mark the main text and the rest.
MAIN = frozenset("article main .main .article .post .entry .content .article-body .post-content .entry-content".split())
OTHER = frozenset(
    "nav header footer aside form button dialog menu .nav .navbar .navigation .menu .header .footer .sidebar .side .aside "
    ".ad .ads .advert .advertisement .promo .sponsored .banner .cookie .cookies .cookie-notice .consent .notice .popup "
    ".newsletter .subscribe .share .social .related .recommended .breadcrumb .breadcrumbs .pagination .search .login .form "
    ".comment .comments .reply .replies .discussion .disqus .contentinfo .complementary .alert .widget".split())


#: Elements around the main text and around each of its blocks on other sites.
AROUND = [("article",), ("main",), ("main", "article"), ("div", ".content"), ("section",), ("div",), ("div", "div"), ()]
SHAPES = [("p",), ("p",), ("div",), ("h2",), ("h3",), ("ul", "li"), ("ol", "li"), ("ul", "li", "ul", "li"), ("dl", "dt"), ("dl", "dd"),
          ("table", "tbody", "tr", "td"), ("table", "tr", "td"), ("table", "tr", "th"), ("blockquote", "p"), ("blockquote",), ("pre",),
          ("figure", "figcaption"), ("section", "p"), ("div", "p"), ()]


@lru_cache(maxsize=10_000)
def telling(path: tuple[str, ...]) -> frozenset[str]:
    """The names of a path that mean the same on every site: elements, and the classes, ids
    and roles above, also as a part of a longer name (``comment-list``)."""
    names = set()
    for name in path:
        parts = [name] if name[0] != "." or name in MAIN | OTHER else ["." + part for part in re.split("[^a-z]+", name[1:])]
        names.update(part for part in parts if part[0] != "." or part in MAIN | OTHER)
    return frozenset(names)


def main_blocks(blocks: list[Block]) -> np.ndarray:
    """What a page's own marks say about its blocks, for learning.  On a page that marks
    no main text, it is all that is neither marked as something else nor mostly links."""
    other = np.array([not OTHER.isdisjoint(telling(block.path)) for block in blocks], bool)
    main = np.array([not MAIN.isdisjoint(telling(block.path)) for block in blocks], bool)
    if not main.any():
        main = np.array([2 * block.linked < len(block.text) for block in blocks], bool)
    return (main & ~other).astype(np.float32)


@lru_cache(maxsize=10_000)
def path_slots(path: tuple[str, ...]) -> np.ndarray:
    """Each telling name of the path as three signed slots, so that names which share one
    of them still differ."""
    slots = np.zeros(PATH_SLOTS, np.float32)
    for name in telling(path):
        for seed in range(3):
            place = crc32(f"{seed} {name}".encode("utf-8", "replace"))
            slots[place // 2 % PATH_SLOTS] += 1 - place % 2 * 2
    return slots


def page_vectors(pages: list[list[Block]]) -> list[np.ndarray]:
    """One row per block of each page: hashed tag path, hashed words, length, share of
    linked text and whether it ends like a sentence."""
    blocks = [block for page in pages for block in page]
    texts = [block.text.encode("utf-8", "replace") for block in blocks]
    offsets = np.cumsum([0, *map(len, texts)])
    hashes, first = word_hashes(np.frombuffer(b"".join(texts), np.uint8), offsets)
    counts = np.diff(first)
    place = np.repeat(np.arange(len(blocks)), counts) * WORD_SLOTS + (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
    words = np.bincount(place, minlength=len(blocks) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
    rows = np.concatenate([
        np.stack([path_slots(block.path) for block in blocks]), words / np.maximum(counts, 1)[:, None],
        np.log1p(counts)[:, None] / 5,
        np.array([(block.linked / len(block.text), block.text[-1] in ".!?:;\"'") for block in blocks], float)], 1)
    return np.split(rows.astype(np.float32), np.cumsum([len(page) for page in pages])[:-1])


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Page vectors as (step, page, input), and per step and page the step to read when
    going backwards."""
    sizes = np.array([len(p) for p in pages])
    inputs = np.zeros((sizes.max(), len(pages), INPUTS), np.float32)
    for i, page in enumerate(pages):
        inputs[:len(page), i] = page
    steps = np.arange(sizes.max())[:, None]
    return inputs, np.where(steps < sizes, sizes - 1 - steps, steps)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def read_steps(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, list]:
    """Run one LSTM direction; returns its states and what learning needs of each step."""
    pages = inputs.shape[1]
    drive = inputs @ weights[:INPUTS] + weights[-1]
    state = cell = np.zeros((pages, HIDDEN), np.float32)
    states, kept = np.empty((len(inputs), pages, HIDDEN), np.float32), []
    for t in range(len(inputs)):
        total = drive[t] + state @ weights[INPUTS:-1]
        gates, new = sigmoid(total[:, :3 * HIDDEN]), np.tanh(total[:, 3 * HIDDEN:])
        enter, keep, leave = np.split(gates, 3, 1)
        kept.append((state, cell, enter, keep, leave, new))
        cell = keep * cell + enter * new
        state = leave * np.tanh(cell)
        states[t] = state
    return states, kept


def learn_steps(weights: np.ndarray, inputs: np.ndarray, kept: list, error: np.ndarray) -> np.ndarray:
    """The gradient of the weights, given the error of each state."""
    gradient = np.zeros_like(weights)
    state_error = cell_error = np.zeros_like(error[0])
    totals = np.empty((*error.shape[:2], 4 * HIDDEN), np.float32)
    for t in range(len(inputs) - 1, -1, -1):
        before, cell, enter, keep, leave, new = kept[t]
        shown = np.tanh(keep * cell + enter * new)
        state_error = state_error + error[t]
        cell_error = cell_error + state_error * leave * (1 - shown ** 2)
        totals[t] = np.concatenate([cell_error * new * enter * (1 - enter), cell_error * cell * keep * (1 - keep),
                                    state_error * shown * leave * (1 - leave), cell_error * enter * (1 - new ** 2)], 1)
        gradient[INPUTS:-1] += before.T @ totals[t]
        state_error, cell_error = totals[t] @ weights[INPUTS:-1].T, cell_error * keep
    flat = totals.reshape(-1, 4 * HIDDEN)
    gradient[:INPUTS] = inputs.reshape(-1, INPUTS).T @ flat
    gradient[-1] = flat.sum(0)
    return gradient


class BlockLabeller:
    """The two LSTM directions and the output weights."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, 0.1, (INPUTS + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        self.weights.append(draw.normal(0, 0.1, (2 * HIDDEN + 1, 1)).astype(np.float32))
        for one_way in self.weights[:2]:
            one_way[-1, HIDDEN:2 * HIDDEN] = 1

    def states(self, inputs: np.ndarray, back: np.ndarray):
        reverse = np.take_along_axis(inputs, back[:, :, None], 0)
        onward, kept = read_steps(self.weights[0], inputs)
        backward, kept_back = read_steps(self.weights[1], reverse)
        both = np.concatenate([onward, np.take_along_axis(backward, back[:, :, None], 0)], 2)
        return both, reverse, kept, kept_back

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The chance of being main text for every block of every page."""
        inputs, back = padded(pages)
        chance = sigmoid(self.states(inputs, back)[0] @ self.weights[2][:-1] + self.weights[2][-1])[:, :, 0]
        return [chance[:len(page), i] for i, page in enumerate(pages)]

    def learn(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = ROUNDS, seed: int = 1) -> None:
        """Adam on the cross-entropy of the block labels, 16 pages at a time, in steps that
        shrink towards the end."""
        order, step = random.Random(seed), 0
        means, squares = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for _ in range(rounds):
            turn = order.sample(range(len(pages)), len(pages))
            for batch in (turn[i:i + 16] for i in range(0, len(turn), 16)):
                inputs, back = padded([pages[i] for i in batch])
                both, reverse, kept, kept_back = self.states(inputs, back)
                chance = sigmoid(both @ self.weights[2][:-1] + self.weights[2][-1])[:, :, 0]
                error = np.zeros_like(chance)
                for i, page in enumerate(batch):
                    n = len(labels[page])
                    error[:n, i] = (chance[:n, i] - labels[page]) / len(batch)
                to_states = error[:, :, None] * self.weights[2][:-1, 0]
                back_error = np.take_along_axis(to_states[:, :, HIDDEN:], back[:, :, None], 0)
                output = np.concatenate([np.einsum("tph,tp->h", both, error), [error.sum()]])[:, None]
                gradients = [learn_steps(self.weights[0], inputs, kept, to_states[:, :, :HIDDEN]),
                             learn_steps(self.weights[1], reverse, kept_back, back_error), output]
                step += 1
                pace = 0.012 * (1 - (step - 1) / (rounds * -(-len(pages) // 16)))
                for w, g, m, s in zip(self.weights, gradients, means, squares):
                    m += 0.1 * (np.clip(g, -1, 1) - m)
                    s += 0.01 * (np.clip(g, -1, 1) ** 2 - s)
                    w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)


def side_blocks(texts: list[str], within: tuple[str, ...], draw: random.Random) -> list[Block]:
    """Blocks in an element that marks them as not main, or a list of links without marks."""
    mark = draw.choice(sorted(OTHER))
    links = draw.random() < 0.4
    if links and draw.random() < 0.3 and MAIN.isdisjoint(within):
        path = (*within, "div", "ul", "li")
    else:
        path = (*within, *(("div", mark) if mark[0] == "." else (mark,)), *draw.choice(SHAPES))
    chosen = [" ".join(text.split()[:draw.randint(1, 4)]) if links else text for text in draw.choices(texts, k=draw.randint(1, 6))]
    return [Block(path, text, len(text) if links else 0) for text in chosen]


def redrawn(blocks: list[Block], main: np.ndarray, draw: random.Random) -> tuple[list[Block], np.ndarray]:
    """The page as another site might lay it out, and which of its blocks are main text:
    more or less of the main text in other elements, with lists and tables, and with side
    content before, inside and after it."""
    texts = [block.text for block in blocks]
    body = draw.choice([("html", "body"), ("html", "body", "div"), ("body",), ()])
    around = body + draw.choice(AROUND)
    page, labels = [], []

    def add(more: list[Block], label: int) -> None:
        page.extend(more)
        labels.extend([label] * len(more))

    for _ in range(draw.randrange(4)):
        add(side_blocks(texts, body, draw), 0)
    shape, left = draw.choice(SHAPES), draw.randint(1, 6)
    own = [block.text for block, label in zip(blocks, main) if label]
    for text in draw.choices(own, k=draw.randint(1, max(12, len(own)))):
        if not left:
            shape, left = draw.choice(SHAPES), draw.randint(1, 6)
            if draw.random() < 0.15:
                add(side_blocks(texts, around, draw), 0)
        text = " ".join(text.split()[:draw.randint(1, 8)]) if draw.random() < 0.3 else text
        add([Block(around + shape, text, int(len(text) * max(0.0, draw.uniform(-1, 0.6))))], 1)
        left -= 1
    for _ in range(draw.randrange(4)):
        add(side_blocks(texts, body, draw), 0)
    return page, np.array(labels, np.float32)


def silent_labeller() -> BlockLabeller:
    """For a corpus without a page to learn from: finds no main text."""
    labeller = BlockLabeller()
    labeller.weights[2][-1] = -30
    return labeller


def fit(pages: list[str]) -> BlockLabeller:
    """Learn from pages as they are and in other layouts."""
    draw = random.Random(1)
    known = [(blocks, main_blocks(blocks)) for blocks in map(page_blocks, pages) if blocks]
    known = [page for page in known if page[1].any()]
    known += [redrawn(*page, draw) for page in known for _ in range(LAYOUTS)]
    if not known:
        return silent_labeller()
    pieces = [(blocks[i:i + PIECE], main[i:i + PIECE]) for blocks, main in known for i in range(0, len(blocks), PIECE)]
    labeller = BlockLabeller()
    labeller.learn(page_vectors([blocks for blocks, _ in pieces]), [main for _, main in pieces])
    return labeller


def fit_on_sample(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> BlockLabeller:
    """Learn from about ``SAMPLE_PAGES`` whole pages drawn by a hash of their id."""
    rows = pages.select(column(html_column).alias("html"), F.xxhash64(column(id_column)).alias("draw")).filter("html is not null")
    share = min(1.0, 1.5 * SAMPLE_PAGES / max(1, rows.count()))
    drawn = (rows.filter(F.pmod("draw", F.lit(1_000_000)) < F.lit(share * 1_000_000)).orderBy("draw", "html")
             .limit(SAMPLE_PAGES).collect())
    return fit([row["html"] for row in drawn])


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The main text of each page, its blocks on lines of their own."""
    found, waiting = [""] * len(pages), []
    parsed = [page_blocks(html) for html in pages]
    order = sorted((i for i, blocks in enumerate(parsed) if blocks), key=lambda i: len(parsed[i]))
    for place, i in enumerate(order):
        waiting.append(i)
        following = len(parsed[order[place + 1]]) if place + 1 < len(order) else 0
        if not following or following * (len(waiting) + 1) > BLOCKS_AT_ONCE:
            chances = labeller.label(page_vectors([parsed[j] for j in waiting]))
            for j, chance in zip(waiting, chances):
                found[j] = "\n".join(b.text for b, c in zip(parsed[j], chance.tolist()) if c >= 0.5)
            waiting = []
    return found


def extract(pages: DataFrame, labeller: BlockLabeller, html_column: str = "html") -> DataFrame:
    """The input rows with ``text`` (main text; empty if there is none) and ``n_chars``,
    in place of any columns of these names and of the html.

    Null and empty pages have no text.  Repeated rows repeat in the result, and an empty
    table stays empty.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    rows = pages.select(F.struct(*[column(c) for c in kept]).alias("row"), column(html_column).alias("html"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = main_texts(part.column("html").to_pylist(), labeller)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    kind = rows.schema["row"].dataType.simpleString()
    return (rows.mapInArrow(label, f"row {kind}, text string")
            .select("row.*", "text", F.length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page of a corpus."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages, fit_on_sample(pages))
