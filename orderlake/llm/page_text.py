"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks. A bidirectional LSTM reads for each block
the names on its tag path, its hashed words, how far it stands from the part that
holds most of the page's text, and a few measures of its shape, and decides from
the whole page whether the block belongs to the article. It is trained on
invented pages whose main text is known. The parts of half of them have no
telling names, so it learns to read their structure too.
"""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.page_blocks import PATH_BITS, Block, page_blocks, training_page

# Buckets for words, measures of shape, and levels away from the leading part that are told apart.
WORD_BUCKETS, SHAPES, LEVELS = 64, 5, 4
INPUTS = PATH_BITS + 2 * WORD_BUCKETS + LEVELS + SHAPES
HIDDEN = 16
# Words at each end of a block that are hashed once more by themselves: menus and notices show there what they are.
EDGE_WORDS = 12

TRAINING_PAGES, BATCH, PASSES, STEP = 1500, 48, 16, 0.01
# Blocks, padding included, that are labelled together, and most blocks of a page that are read at once.
CELLS, PART = 1 << 14, 1 << 12


@lru_cache(maxsize=1 << 16)
def bucket(name: str, buckets: int) -> int:
    return crc32(name.encode()) % buckets


def features(blocks: list[Block], out: np.ndarray, first: int = 0, total: int | None = None) -> None:
    """Fill one row for each block; the blocks start at number ``first`` of a page's ``total``."""
    total = total or len(blocks)
    for i, b in enumerate(blocks):
        row = out[i]
        row[:PATH_BITS] = np.unpackbits(np.frombuffer(b.path.to_bytes(PATH_BITS // 8, "little"), np.uint8), bitorder="little")
        edges = b.text[:200].split()[:EDGE_WORDS] + (b.text[-200:].split()[-EDGE_WORDS:] if len(b.text) > 200 else [])
        for start, words in (PATH_BITS, edges), (PATH_BITS + WORD_BUCKETS, b.text.split()):
            found = np.bincount(np.array([bucket(word.lower(), WORD_BUCKETS) for word in words], np.int64), minlength=WORD_BUCKETS)
            row[start : start + WORD_BUCKETS] = found / max(1, len(words))
        row[PATH_BITS + 2 * WORD_BUCKETS + min(b.away, LEVELS - 1)] = 1
        row[-SHAPES:] = np.log1p(len(b.text)) / 8, b.linked, (first + i) / total, 1 / total, b.text[-1] in ".!?…。"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One LSTM over a batch of sequences, time first; ``mask`` is 0 where a sequence has no block."""

    def __init__(self, rng: np.random.Generator):
        self.weights = [
            (rng.standard_normal((INPUTS, 4 * HIDDEN)) * 0.1).astype(np.float32),
            (rng.standard_normal((HIDDEN, 4 * HIDDEN)) * 0.1).astype(np.float32),
            np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN),
        ]

    def forward(self, x: np.ndarray, mask: np.ndarray, start: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """The states over time, from zero or from where an earlier part ended (``self.end``)."""
        wx, wh, bias = self.weights
        z = x @ wx + bias
        h, c = start or [np.zeros((x.shape[1], HIDDEN), np.float32)] * 2
        self.steps, states = [], np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            a = z[t] + h @ wh
            gates, g = sigmoid(a[:, : 3 * HIDDEN]), np.tanh(a[:, 3 * HIDDEN :])
            i, f, o = np.split(gates, 3, 1)
            before, c = (h, c), (f * c + i * g) * mask[t]
            reach = np.tanh(c)
            h = o * reach * mask[t]
            self.steps.append((*before, i, f, o, g, reach))
            states[t] = h
        self.end = h, c
        return states

    def backward(self, x: np.ndarray, mask: np.ndarray, error: np.ndarray) -> list[np.ndarray]:
        _, wh, _ = self.weights
        da = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        dwh = np.zeros_like(wh)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, reach = self.steps[t]
            dh = (dh + error[t]) * mask[t]
            dc = (dc + dh * o * (1 - reach**2)) * mask[t]
            da[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * reach * o * (1 - o), dc * i * (1 - g**2)], 1)
            dwh += h.T @ da[t]
            dh, dc = da[t] @ wh.T, dc * f
        return [x.reshape(-1, INPUTS).T @ da.reshape(-1, 4 * HIDDEN), dwh, da.sum((0, 1))]


class BlockLabeller:
    """Chance of each block of a page to be main text."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.out = [(rng.standard_normal(2 * HIDDEN) * 0.1).astype(np.float32), np.zeros(1, np.float32)]

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        self.states = np.concatenate([self.ahead.forward(x, mask), self.back.forward(x[::-1], mask[::-1])[::-1]], 2)
        return sigmoid(self.states @ self.out[0] + self.out[1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        error = (self.chances(x, mask) - target) * mask[..., 0] / mask.sum()
        at_states = error[..., None] * self.out[0]
        return [
            *self.ahead.backward(x, mask, at_states[..., :HIDDEN]),
            *self.back.backward(x[::-1], mask[::-1], at_states[::-1, :, HIDDEN:]),
            (self.states * error[..., None]).sum((0, 1)),
            error.sum(keepdims=True).reshape(1),
        ]

    def weights(self) -> list[np.ndarray]:
        return [*self.ahead.weights, *self.back.weights, *self.out]

    def long_page(self, blocks: list[Block]) -> np.ndarray:
        """Chances of the blocks of one page of any length, read part by part in both directions."""
        states = np.empty((len(blocks), 1, 2 * HIDDEN), np.float32)
        parts = range(0, len(blocks), PART)
        for direction, order, step, columns in (self.ahead, parts, 1, slice(HIDDEN)), (self.back, reversed(parts), -1, slice(HIDDEN, None)):
            end = None
            for first in order:
                part = blocks[first : first + PART]
                x = np.zeros((len(part), 1, INPUTS), np.float32)
                features(part, x[:, 0], first, len(blocks))
                states[first : first + PART, :, columns] = direction.forward(x[::step], np.ones((len(part), 1, 1), np.float32), end)[::step]
                end = direction.end
        return sigmoid(states @ self.out[0] + self.out[1])[:, 0]

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Which blocks of each page are main text; pages of like length are read together."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order and len(pages[order[-1]]) > PART:
            longest = order.pop()
            found[longest] = self.long_page(pages[longest]) >= 0.5
        while order:
            take = [order.pop()]
            while order and (len(take) + 1) * len(pages[take[0]]) <= CELLS:
                take.append(order.pop())
            x, mask = padded([pages[i] for i in take])
            chances = self.chances(x, mask)
            for j, i in enumerate(take):
                found[i] = chances[: len(pages[i]), j] >= 0.5
        self.states = self.ahead.steps = self.back.steps = None
        return found


def padded(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages), 1), np.float32)
    for j, blocks in enumerate(pages):
        features(blocks, x[:, j])
        mask[: len(blocks), j] = 1
    return x, mask


@lru_cache(maxsize=1)
def trained_labeller(pages: int = TRAINING_PAGES, seed: int = 3) -> BlockLabeller:
    """A labeller fitted with Adam on invented pages; the same for the same arguments."""
    rng = np.random.default_rng(seed)
    lessons = sorted((training_page(rng) for _ in range(pages)), key=lambda p: len(p[0]))
    batches = []
    for i in range(0, pages, BATCH):
        part = lessons[i : i + BATCH]
        x, mask = padded([blocks for blocks, _ in part])
        target = np.zeros(mask.shape[:2], np.float32)
        for j, (_, main) in enumerate(part):
            target[: len(main), j] = main
        batches.append((x, mask, target))
    model = BlockLabeller(seed)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    step = 0
    for epoch in range(PASSES):
        for k in rng.permutation(len(batches)):
            step += 1
            for w, g, (m, v) in zip(model.weights(), model.gradients(*batches[k]), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= STEP * (1 - epoch / PASSES) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    model.states = model.ahead.steps = model.back.steps = None
    return model


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article's text, to every page with a column ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments,
    scripts and styles are left out. Character references are decoded, white
    space within a block becomes one space, and blocks are joined by one space
    in page order. A null or empty page, or one without an article, has an empty
    text. All other columns are kept; an earlier ``text`` column is replaced.
    An empty table gives an empty one.
    """
    model = trained_labeller()

    @F.arrow_udf("string")
    def main_text(column: pa.Array) -> pa.Array:
        blocks = [page_blocks(p or "") for p in column.to_pylist()]
        return pa.array([" ".join(b.text for b, m in zip(page, main) if m) for page, main in zip(blocks, model.label(blocks))], pa.string())

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() != "text"]
    return pages.select(*kept, main_text("html").alias("text"))
