"""How a row of quality filters interacts: what each removes at every place in every order.

Each filter keeps a sorted list of the documents that fail it. The documents that a set of filters
removes together are the union of its lists. The sizes of these unions answer every question:
what a filter removes after others is how much it adds to their union. So no order is ever replayed
on documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm.links import saved
from ridelake.llm.words import Words, mixed, slices

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SIGNS = "#$%&*|"

#: Documents of one part that are merged at a time, as a power of two.
RANGE_BITS = 16


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's verdicts by the filters that look at one text alone."""
    is_sign = np.zeros(256, bool)
    is_sign[list(SIGNS.encode())] = True
    for batch in batches:
        for row, texts in slices(batch["text"]):
            words = Words(texts)
            per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[words.offsets])
            text = np.repeat(np.arange(len(texts)), words.counts)
            _, first = np.unique(mixed(words.hashes() + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
            distinct = np.bincount(text[first], minlength=len(texts))
            points = per_text((words.data & 0xC0) != 0x80)
            capitals = per_text((words.data >= ord("A")) & (words.data <= ord("Z")))
            same = batch.slice(row, len(texts)).select(["id", "part", "digest"])
            failed = {
                "short": words.counts < MIN_WORDS,
                "repetitive": 100 * distinct < MIN_DISTINCT_PERCENT * words.counts,
                "capitals": 100 * capitals > MAX_CAPITALS_PERCENT * points,
                "signs": per_text(is_sign[words.data]) > 0,
            }
            yield pa.RecordBatch.from_arrays([*same.columns, *map(pa.array, failed.values())], [*same.schema.names, *failed])


def failed_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Which of five filters each document fails, whatever the others do.

    Returns a row for each row of `docs`: `id`, `part` (null: empty text), the verdicts `short` (under
    200 words), `repetitive` (under half of the words distinct), `capitals` (over 2 % of the characters
    are A-Z), `signs` (holds one of #$%&*|) and `copy` (a smaller doc_id has the same text), and from
    `labels` whether it is known as `good` or `toxic`. A null text is an empty one. A row without
    an id counts as larger than those with one. Of repeated labels any positive one counts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"),
    )
    verdicts = "short boolean, repetitive boolean, capitals boolean, signs boolean"
    measured = saved(rows.mapInArrow(_measured, f"id bigint, part string, digest binary, {verdicts}"))
    # Stored, so that the join below reads two plain shuffles, of which Spark can split a text with very many copies.
    repeated = saved(measured.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    copy = F.col("first").isNotNull() & F.coalesce(F.col("id") > F.col("first"), F.lit(True))
    found = measured.join(repeated, "digest", "left").withColumn("copy", copy).drop("digest", "first").join(known, "id", "left")
    return found.fillna(False, ["good", "toxic"])


def _places(ids: np.ndarray, within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the sorted `ids` belongs in another sorted list, and whether it is there. As the ids
    ascend, each binary search goes on from where the last one ended and so gallops over runs."""
    at = np.searchsorted(within, ids)
    there = np.zeros(len(ids), bool)
    inside = at < len(within)
    there[inside] = within[at[inside]] == ids[inside]
    return at, there


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The union of two sorted lists, found by placing the shorter one in the longer one."""
    short, long = sorted((a, b), key=len)
    at, there = _places(short, long)
    return np.insert(long, at[~there], short[~there])


def _union_sizes(filters: Sequence[str], groups: Sequence[str]) -> Callable[[pa.Table], pa.Table]:
    """For one part's documents in a range: the size of every set of filters' union, and how many of each group it holds."""

    def sizes(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        rows = table["row"].to_numpy()
        listed = {name: rows[table[name].to_numpy().astype(bool)] for name in [*filters, *groups]}
        unions = [rows[:0]]
        for i, name in enumerate(filters):
            unions += [_merged(union, listed[name]) for union in unions[: 1 << i]]
        counts = {"removed": [len(u) for u in unions], **{g: [int(_places(u, listed[g])[1].sum()) for u in unions] for g in groups}}
        same = {"part": pa.array([table["part"][0].as_py()] * len(unions)), "filters": pa.array(range(len(unions)), pa.int32()), "docs": pa.array([len(rows)] * len(unions))}
        return pa.table({**same, **{name: pa.array(n, pa.int64()) for name, n in counts.items()}})

    return sizes


def _steps(filters: Sequence[str], groups: Sequence[str]) -> Callable[[pa.Table], pa.Table]:
    """One part's rows for every order and step, from the sizes of its unions."""
    n, orders = len(filters), list(permutations(range(len(filters))))
    sets = np.array([[sum(1 << f for f in order[:k]) for k in range(n + 1)] for order in orders])
    before, after, which = sets[:, :-1].ravel(), sets[:, 1:].ravel(), np.array(orders).ravel()
    # In so many orders exactly these filters come before a given other one.
    weight = [factorial(s.bit_count()) * factorial(max(0, n - 1 - s.bit_count())) for s in range(1 << n)]

    def steps(table: pa.Table) -> pa.Table:
        table = table.sort_by("filters")
        size = {name: table[name].to_numpy() for name in ["removed", *groups]}
        alone = np.array([size["removed"][1 << f] for f in range(n)])
        others = np.array([size["removed"][-1] - size["removed"][-1 - (1 << f)] for f in range(n)])
        total = [sum(weight[s] * int(size["removed"][s | 1 << f] - size["removed"][s]) for s in range(1 << n) if not s >> f & 1) for f in range(n)]
        removed = size["removed"][after] - size["removed"][before]
        return pa.table({
            "part": pa.array([table["part"][0].as_py()] * len(which)),
            "filters": pa.array([[filters[f] for f in order] for order in orders for _ in order], pa.list_(pa.string())),
            "step": pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))),
            "kept": table["docs"].to_numpy()[0] - size["removed"][after],
            "removed": removed,
            "redundant": alone[which] - removed,
            "unique_fails": others[which],
            **{f"{g}_lost": size[g][after] - size[g][before] for g in groups},
            "shapley": pa.array([total[f] for f in which], pa.int64()),
        })

    return steps


def audit_filters(failures: DataFrame, filters: Sequence[str], groups: Sequence[str] = ("good", "toxic"), part: str = "part") -> DataFrame:
    """What each filter does at each step of every order, for each part of a corpus.

    `failures` has a row for each document, with a Boolean column for each filter (true: fails it) and
    each group of documents to watch; null counts as false, and a null part as the empty text.
    Returns `part`, `filters` (the order, an array), `step` (from 1; its filter is the one at that place)
    and counts of the part's documents: `kept` after the step, `removed` by it, `redundant` (fail its
    filter but were removed before), `unique_fails` (fail its filter alone), `{group}_lost` (removed
    ones of the group) and `shapley`, its filter's `removed` summed over all orders. An empty table
    has no parts and gives no rows.

    Documents are numbered as stored, and lists are merged for one part and range of numbers at a time, so
    a part that holds most documents is spread over many tasks.
    """
    flags = [F.coalesce(F.col(f"`{c}`"), F.lit(False)).alias(c) for c in [*filters, *groups]]
    rows = saved(failures.select(F.coalesce(F.col(f"`{part}`"), F.lit("")).alias("part"), *flags)).withColumn("row", F.monotonically_increasing_id())
    counts = ["docs", "removed", *groups]
    schema = "part string, filters int, " + ", ".join(f"`{c}` bigint" for c in counts)
    sizes = rows.groupBy("part", F.shiftright("row", RANGE_BITS).alias("range")).applyInArrow(_union_sizes(filters, groups), schema)
    summed = sizes.groupBy("part", "filters").agg(*[F.sum(f"`{c}`").alias(c) for c in counts])
    figures = ["kept", "removed", "redundant", "unique_fails", *[f"{g}_lost" for g in groups], "shapley"]
    schema = "part string, filters array<string>, step int, " + ", ".join(f"`{c}` bigint" for c in figures)
    return summed.groupBy("part").applyInArrow(_steps(filters, groups), schema)
