"""The main text of web pages, by a graphical model on the tree of their elements."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm.labelled_pages import labelled_pages
from ridelake.llm.page_tree import KINDS, Page

_KIND = {f"kind {kind}": i for i, kind in enumerate(KINDS)}


class Forest:
    """The elements of several pages in one row, with their features and levels."""

    def __init__(self, pages: Sequence[Page], features: dict[str, int], grow: bool = False):
        number = (lambda f: features.setdefault(f, len(features))) if grow else features.get
        starts = np.cumsum([0, *(len(p.parents) for p in pages)])
        self.bounds = starts
        self.parents = np.concatenate([np.array(p.parents) + s * (np.array(p.parents) >= 0) for p, s in zip(pages, starts, strict=False)])
        self.marked = np.array([x for p in pages for x in p.marked])
        traits = [t for p in pages for t in p.traits]
        self.kinds = np.array([_KIND[t[0]] for t in traits])
        chars, linked = np.array([x for p in pages for x in p.chars]), np.array([x for p in pages for x in p.linked])
        known: dict[tuple[str, ...], list[int]] = {}
        lists = [known[t] if t in known else known.setdefault(t, [i for f in t if (i := number(f)) is not None]) for t in traits]
        sizes = np.searchsorted([1, 30, 100, 300], chars, "right")
        shares = np.where(chars > 0, np.searchsorted([0.01, 0.3, 0.7], linked / np.maximum(chars, 1), "right"), 4)
        size_of, share_of = [[number(f"{name} {i}") for i in range(5)] for name in ("size", "links")]
        rows = np.repeat(np.arange(len(traits)), [len(x) for x in lists])
        self.rows = np.concatenate([rows, np.arange(len(traits)), np.arange(len(traits))])
        self.columns = np.concatenate([np.fromiter(chain.from_iterable(lists), np.int64), np.array(size_of)[sizes], np.array(share_of)[shares]])
        level = np.zeros(len(traits), np.int64)
        self.levels, at = [], np.flatnonzero(self.parents < 0)
        children = np.argsort(self.parents, kind="stable")
        first = np.searchsorted(self.parents[children], np.arange(len(traits) + 1))
        while len(at):
            level[at] = len(self.levels)
            self.levels.append(at)
            counts = first[at + 1] - first[at]
            at = children[np.repeat(first[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis))


def marginals(forest: Forest, weights: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each element to be main text, and of each pair of labels of it and its parent.

    Messages pass from the leaves to the roots and back. `ties` is kind x parent's label x own label.
    """
    n = len(forest.parents)
    own = np.zeros((n, 2))
    own[:, 1] = np.bincount(forest.rows, weights[forest.columns], n)
    up = np.zeros((n, 2))
    for at in forest.levels[:0:-1]:
        up[at] = _log_sum(ties[forest.kinds[at]] + own[at][:, None, :], 2)
        np.add.at(own, forest.parents[at], up[at])
    outside, pairs = np.zeros((n, 2)), np.zeros((n, 2, 2))
    for at in forest.levels[1:]:
        parent = forest.parents[at]
        pair = ties[forest.kinds[at]] + (own[parent] + outside[parent] - up[at])[:, :, None]
        outside[at] = _log_sum(pair, 1)
        pair = pair + own[at][:, None, :]
        pairs[at] = np.exp(pair - _log_sum(pair.reshape(-1, 4), 1)[:, None, None])
    total = own + outside
    return np.exp(total[:, 1] - _log_sum(total, 1)), pairs


class MainText:
    """The model, fitted to pages whose main elements have the attribute data-main. What such an
    element stands in counts as main too, as a nav or an advert doesn't."""

    def __init__(self, pages: Sequence[str], passes: int = 200):
        self.features: dict[str, int] = {}
        forest = Forest([Page(html) for html in pages], self.features, grow=True)
        weights, ties = np.zeros(len(self.features)), np.zeros((len(KINDS), 2, 2))
        truth, below = forest.marked.astype(float), forest.parents >= 0
        for at in forest.levels[:0:-1]:
            np.maximum.at(truth, forest.parents[at], truth[at])
        seen = np.bincount(forest.columns, truth[forest.rows], len(weights))
        parent = np.where(below, truth[forest.parents], 0).astype(int)
        seen_ties = np.zeros_like(ties)
        np.add.at(seen_ties, (forest.kinds[below], parent[below], truth[below].astype(int)), 1)
        speeds, sizes = ([np.zeros_like(weights), np.zeros_like(ties)] for _ in range(2))
        for step in range(1, passes + 1):
            chance, pairs = marginals(forest, weights, ties)
            held_ties = np.zeros_like(ties)
            np.add.at(held_ties, forest.kinds[below], pairs[below])
            slopes = seen - np.bincount(forest.columns, chance[forest.rows], len(weights)), seen_ties - held_ties
            for value, slope, speed, size in zip((weights, ties), slopes, speeds, sizes, strict=True):
                slope = slope / len(pages) - 1e-4 * value
                speed += 0.1 * (slope - speed)
                size += 0.01 * (slope * slope - size)
                value += 0.1 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        self.weights, self.ties = weights, ties

    def texts(self, pages: Sequence[str | None]) -> list[str]:
        trees = [Page(html) for html in pages]
        if not trees:
            return []
        forest = Forest(trees, self.features)
        main = marginals(forest, self.weights, self.ties)[0] > 0.5
        return ["\n".join([text for element, text in tree.blocks if main[start + element]]) for tree, start in zip(trees, forest.bounds.tolist(), strict=False)]


def extract_main_text(pages: DataFrame, html: str = "html", labelled: Sequence[str] | None = None) -> DataFrame:
    """Add `text`, the main text of each page, and `n_chars`, its length, in place of the HTML.

    Each block of text is a line, with references decoded and white space as single spaces. A null
    or empty page, or one without main text, gives an empty text. Repeated rows stay. Input columns
    named `text` or `n_chars` are replaced. `labelled` are pages to learn from, whose main elements
    have the attribute data-main; by default, made-up pages in common layouts.
    """
    model = MainText(labelled if labelled is not None else labelled_pages())
    others = [c for c in pages.columns if c.lower() not in (html.lower(), "text", "n_chars")]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = pa.array(model.texts(part["page html"].to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in others), texts], [*others, "text"])

    rows = pages.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{html}`").alias("page html"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in others), "text string"])
    return rows.mapInArrow(extracted, schema).withColumn("n_chars", F.length("text").cast("bigint"))
