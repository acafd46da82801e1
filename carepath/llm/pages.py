"""The main text of web pages, found by a recurrent network that labels each block of a page."""

from __future__ import annotations

import pickle
import re
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .page_layouts import made_up_page
from .stages import small_batches
from .text import words

#: Comments, elements whose content is never shown as text, other markup and tags.
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)|<(script|style|title|textarea|template|iframe|svg|select)\b[^>]*+>(?:.*?</\1\s*+>|.*)|<[!?][^>]*+>"
    r"|<(/?[a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a new one of the same kind ends.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"), "option": ("option",)}

#: Names on the way to a block that count, nearest first, and places of the hashed vectors.
PATH_NAMES, PATH_SIZE, WORD_SIZE = 32, 256, 256
#: Units of the network in each direction, made-up pages it learns from, passes over them and pages at once.
UNITS, TRAINING_PAGES, PASSES, BATCH = 12, 1000, 5, 32
#: Blocks whose vectors are held at once.
HELD_BLOCKS = 1 << 14


@lru_cache(maxsize=1 << 14)
def _names(tag: str, attributes: str) -> tuple[int, ...]:
    """Places of a tag's name and of the words in its class, id and role."""
    found = [tag] + [w.lower() for x in _NAMES.findall(attributes) for w in re.findall(r"[^\W_]+", x)]
    return tuple(dict.fromkeys(crc32(w.encode()) % PATH_SIZE for w in found))


def page_blocks(html: str) -> list[tuple[str, tuple[int, ...], int]]:
    """The texts between a page's block-level tags, each with the names on its path and its characters in links.

    White space becomes one space, character references are decoded, and blocks without
    text are left out.
    """
    blocks, parts, path, stack, linked, links = [], [], (), [], 0, 0

    def end():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, path, linked))
        parts.clear()
        linked = 0

    def close(depth: int):
        nonlocal path, links
        end()
        links -= sum(x[0] == "a" for x in stack[depth:])
        path = stack[depth][1]
        del stack[depth:]

    at = 0
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            text = unescape(html[at : found.start()])
            parts.append(text)
            linked += len(text) if links else 0
        at = found.end()
        tag = found[2]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag not in _EMPTY:
                stack.append((tag, path))
                links += tag == "a"
            continue
        if tag[0] == "/":
            tag = tag[1:]
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    if tag in _INLINE:
                        links -= tag == "a"
                        del stack[depth]
                    else:
                        close(depth)
                    break
                if tag in _INLINE and stack[depth][0] not in _INLINE:
                    break
            continue
        end()
        inner = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in _INLINE), None)
        if inner is not None and stack[inner][0] in ("p", *_SIBLINGS.get(tag, ())):
            close(inner)
        if tag not in _EMPTY:
            stack.append((tag, path))
            path = tuple(dict.fromkeys(_names(tag, found[3]) + path))[:PATH_NAMES]
    parts.append(unescape(html[at:]))
    end()
    return blocks


def block_vectors(blocks: list[tuple[str, tuple[int, ...], int]]) -> np.ndarray:
    """Each block's path and words, hashed to places, and its length, share of links and last character."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 4), np.float32)
    sizes = [len(path) for _, path, _ in blocks]
    out[np.repeat(np.arange(len(blocks)), sizes), [x for _, path, _ in blocks for x in path]] = 1
    for found in words(pa.array([text for text, _, _ in blocks], pa.string())):
        n = len(found.counts)
        place = found.text_of * WORD_SIZE + (found.hashes % np.uint64(WORD_SIZE)).astype(np.int64)
        counts = np.bincount(place, minlength=n * WORD_SIZE).reshape(n, WORD_SIZE)
        out[found.first : found.first + n, PATH_SIZE:-4] = counts / np.maximum(found.counts, 1)[:, None]
    length = np.array([len(text) for text, _, _ in blocks])
    out[:, -4] = np.log1p(length) / 4
    out[:, -3] = np.array([n for _, _, n in blocks]) / length
    out[:, -2] = [text[-1] in ".!?…。\"'”" for text, _, _ in blocks]
    out[:, -1] = 1
    return out


class _Order:
    """The blocks of several pages, page lengths given, in the order in which the network reads them.

    Long pages come first, so at every step the pages not yet read to their end are the first ones.
    """

    def __init__(self, lengths: np.ndarray):
        pages = np.argsort(-lengths, kind="stable")
        sorted_, starts = lengths[pages], (np.cumsum(lengths) - lengths)[pages]
        steps = int(sorted_[0]) if len(sorted_) else 0
        self.active = np.searchsorted(-sorted_, -np.arange(steps), "left")
        self.ends = np.cumsum(self.active)
        page = np.arange(self.active.sum()) - np.repeat(self.ends - self.active, self.active)
        step = np.repeat(np.arange(steps), self.active)
        self.ahead, self.back = starts[page] + step, starts[page] + sorted_[page] - 1 - step


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(pushed: np.ndarray, inner: np.ndarray, order: _Order, kept: list | None = None) -> np.ndarray:
    """The network's outputs for each block in reading order; ``kept`` gets what learning needs."""
    out = np.empty((len(pushed), UNITS), np.float32)
    h = c = np.zeros((order.active[0] if len(order.active) else 0, UNITS), np.float32)
    for n, end in zip(order.active.tolist(), order.ends.tolist(), strict=True):
        h, c = h[:n], c[:n]
        gates = pushed[end - n : end] + h @ inner
        gates[:, : 3 * UNITS] = _sigmoid(gates[:, : 3 * UNITS])
        gates[:, 3 * UNITS :] = np.tanh(gates[:, 3 * UNITS :])
        take, keep, show, new = (gates[:, i : i + UNITS] for i in range(0, 4 * UNITS, UNITS))
        cell = keep * c + take * new
        if kept is not None:
            kept.append((gates, h, c, np.tanh(cell)))
        c = cell
        h = out[end - n : end] = show * np.tanh(cell)
    return out


def _learn_back(d_out: np.ndarray, inner: np.ndarray, order: _Order, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the loss by ``pushed`` and ``inner`` of ``_read``, given those by its outputs."""
    d_pushed, d_inner = np.empty((len(d_out), 4 * UNITS), np.float32), np.zeros_like(inner)
    d_h = d_c = np.zeros((0, UNITS), np.float32)
    for (gates, h, c, shown), n, end in zip(kept[::-1], order.active[::-1].tolist(), order.ends[::-1].tolist(), strict=True):
        grow = np.zeros((n - len(d_h), UNITS), np.float32)
        d_h, d_c = np.concatenate((d_h, grow)) + d_out[end - n : end], np.concatenate((d_c, grow))
        take, keep, show, new = (gates[:, i : i + UNITS] for i in range(0, 4 * UNITS, UNITS))
        d_cell = d_c + d_h * show * (1 - shown**2)
        d = np.concatenate((d_cell * new * take * (1 - take), d_cell * c * keep * (1 - keep), d_h * shown * show * (1 - show), d_cell * take * (1 - new**2)), 1)
        d_pushed[end - n : end] = d
        d_inner += h.T @ d
        d_h, d_c = d @ inner.T, d_cell * keep
    return d_pushed, d_inner


class BlockLabeller:
    """A bidirectional LSTM that tells main text from the rest, block by block, with the whole page in view."""

    def __init__(self, seed: int = 7):
        draw, size = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + 4
        shape = lambda *s: (draw.standard_normal(s) * s[0] ** -0.5).astype(np.float32)
        self.weights = [shape(size, 8 * UNITS), shape(UNITS, 4 * UNITS), shape(UNITS, 4 * UNITS), shape(2 * UNITS + 1, 1)]

    def scores(self, vectors: np.ndarray, lengths: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Above 0 for blocks of main text; ``vectors`` are those of pages of the given lengths in a row."""
        push, ahead, back, last = self.weights
        order, pushed = _Order(lengths), vectors @ push
        both = np.ones((len(vectors), 2 * UNITS + 1), np.float32)
        runs = [[], []] if kept is not None else [None, None]
        both[order.ahead, :UNITS] = _read(pushed[order.ahead, : 4 * UNITS], ahead, order, runs[0])
        both[order.back, UNITS:-1] = _read(pushed[order.back, 4 * UNITS :], back, order, runs[1])
        if kept is not None:
            kept += [order, both, *runs]
        return (both @ last)[:, 0]

    def slopes(self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss by each of the weights."""
        kept = []
        _, ahead, back, last = self.weights
        d = ((_sigmoid(self.scores(vectors, lengths, kept)) - labels) / len(labels)).astype(np.float32)[:, None]
        order, both, run_ahead, run_back = kept
        d_both = d @ last.T
        d_pushed = np.empty((len(vectors), 8 * UNITS), np.float32)
        d_pushed[order.ahead, : 4 * UNITS], d_ahead = _learn_back(d_both[order.ahead, :UNITS], ahead, order, run_ahead)
        d_pushed[order.back, 4 * UNITS :], d_back = _learn_back(d_both[order.back, UNITS:-1], back, order, run_back)
        return [vectors.T @ d_pushed, d_ahead, d_back, both.T @ d]

    def learn(self, pages: list[tuple[np.ndarray, np.ndarray]], passes: int = PASSES, seed: int = 11) -> "BlockLabeller":
        """Fit the weights to pages of (vectors, labels) by Adam."""
        draw, step = np.random.default_rng(seed), 0
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for lap in range(passes):
            for some in np.array_split(draw.permutation(len(pages)), max(1, len(pages) // BATCH)):
                vectors, labels = (np.concatenate(x) for x in zip(*(pages[i] for i in some), strict=True))
                step += 1
                for w, m, s, d in zip(self.weights, mean, square, self.slopes(vectors, np.array([len(pages[i][1]) for i in some]), labels), strict=True):
                    m += 0.1 * (d - m)
                    s += 0.01 * (d * d - s)
                    w -= 0.02 * 0.6**lap * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
        return self


def trained_labeller(pages: int = TRAINING_PAGES) -> BlockLabeller:
    """A labeller that has learned from ``pages`` made-up pages, the same ones each time."""
    rows = []
    for seed in range(pages):
        html, labels = made_up_page(seed)
        if labels:
            rows.append((block_vectors(page_blocks(html)), np.array(labels, np.float32)))
    return BlockLabeller().learn(rows)


def main_texts(labeller: BlockLabeller, pages: list[str | None]) -> list[str]:
    """The main text of each page: its main blocks in order, parted by an empty line."""
    out, held, size = [], [], 0

    def label():
        blocks = [b for page in held for b in page]
        lengths = np.array([len(page) for page in held], np.int64)
        main = labeller.scores(block_vectors(blocks), lengths) > 0 if blocks else np.zeros(0, bool)
        for page, end in zip(held, np.cumsum(lengths), strict=True):
            out.append("\n\n".join(text for (text, _, _), good in zip(page, main[end - len(page) : end], strict=True) if good))
        held.clear()

    for html in pages:
        held.append(page_blocks(html or ""))
        size += len(held[-1])
        if size > HELD_BLOCKS:
            label()
            size = 0
    label()
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` with ``text``, the main text of their column ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    readers' comments are left out. A null or empty page, or one without main text, has
    an empty text. Repeated rows stay. All other columns are kept; an earlier ``text`` is replaced.

    The labeller learns from made-up pages in a task of its own, which takes some seconds at
    any table size, and is then sent to all workers (about 200 KB).
    """
    spark = pages.sparkSession

    def learn(batches):
        for batch in batches:
            for _ in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(trained_labeller())])], names=["labeller"])

    labeller = spark.sparkContext.broadcast(pickle.loads(spark.range(1).mapInArrow(learn, "labeller binary").first()["labeller"]))
    others = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches):
        for batch in batches:
            texts = main_texts(labeller.value, batch.column("html").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], names=[*others, "text"])

    kept = pages.select(*others, "html")
    schema = kept.drop("html").withColumn("text", F.lit("")).schema
    return kept.transform(small_batches).mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the table ``pages``, and its number of characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
