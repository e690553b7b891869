"""Near-duplicate documents: sketches propose links, full shingle sets decide them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm.links import components, saved
from ridelake.llm.words import Words, mixed, slices

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

#: A pair at similarity 0.8 agrees in no band with probability (1 - 0.8 ** 5) ** 32, 3 in a million.
BANDS, BAND_ROWS = 32, 5

#: Tasks that share the copies of one text.
SHARES = 64

#: Texts sketched together. A shingle is the upper 52 bits of its hash, beside 12 bits for its text.
TEXTS = 4096

_EMPTY = np.uint32(2**32 - 1)
_ROUND_SEEDS = np.random.default_rng(77).integers(1, 2**64, 2 * BANDS * BAND_ROWS, np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """For runs of texts: first row, number of texts, and the sorted (text << 52 | shingle) keys.

    Letters A-Z count as a-z. A text with fewer words than `size` has all of them as one shingle.
    """
    for row, run in slices(texts, TEXTS):
        words = Words(run)
        hashes = words.hashes(lower=True)
        at, shingles = words.windows(hashes, size)
        short = np.flatnonzero((words.counts > 0) & (words.counts < size))
        whole = words.spans(hashes, words.first[short], words.first[short + 1])
        text = np.concatenate([np.searchsorted(words.first, at, "right") - 1, short]).astype(np.uint64)
        keys = np.sort(text << np.uint64(52) | np.concatenate([shingles, whole]) >> np.uint64(12))
        yield row, len(run), keys[np.diff(keys, prepend=keys[:1] ^ np.uint64(1)) != 0]


def sketch(keys: np.ndarray, texts: int, cells: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Fast similarity sketches: two sets agree in a cell with the probability of their similarity.

    In each of the first `cells` rounds every shingle draws a cell and a value, in later rounds all
    go to one cell each, so that every cell is filled; a cell keeps its earliest round's smallest
    value. A text takes part until its cells are full, one or two rounds for a long one.
    """
    out = np.full(texts * cells, _EMPTY)
    text, shingles = (keys >> np.uint64(52)).astype(np.int64), keys << np.uint64(12)
    for i in range(2 * cells):
        if not len(text):
            break
        drawn = mixed(shingles ^ _ROUND_SEEDS[i])
        cell = ((drawn >> np.uint64(40)) * np.uint64(cells) >> np.uint64(24)).astype(np.int64) if i < cells else i - cells
        np.minimum.at(out, text * cells + cell, (drawn & np.uint64(0x3FFFFF)).astype(np.uint32) | np.uint32(i << 22))
        open_texts = (out.reshape(texts, cells) == _EMPTY).any(1)
        if not open_texts[text].all():
            text, shingles = text[open_texts[text]], shingles[open_texts[text]]
    return out.reshape(texts, cells)


def _sketched(size: int):
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, keys in shingle_sets(batch["text"], size):
                first = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(52))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(keys << np.uint64(12) ^ np.uint64(seed)), dtype=np.uint64)]) for seed in (1, 3)]
                cells = sketch(keys, n).reshape(n, BANDS, BAND_ROWS).astype(np.uint64)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
                for i in range(BAND_ROWS):
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, i] + np.uint64(1))
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].slice(row, n),
                    "n_shingles": pa.array(np.diff(first)),
                    **{f"set_{k}": pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for k, s in zip("ab", sums, strict=True)},
                    "bands": pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(np.ascontiguousarray(bands).reshape(-1).view(np.int64))),
                })

    return sketches


def _similar(size: int, percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs whose full shingle sets are similar enough."""
        for batch in batches:
            keep = []
            for start in range(0, len(batch), TEXTS // 2):
                part = batch.slice(start, TEXTS // 2)
                n, keys = len(part), []
                texts = pa.concat_arrays([part["text_a"], part["text_b"]])
                for row, _, found in shingle_sets(texts, size):
                    keys.append(found + (np.uint64(row) << np.uint64(52)))
                keys = np.concatenate(keys)
                sizes = np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=2 * n)
                second = keys >= np.uint64(n) << np.uint64(52)
                both = np.sort(np.concatenate([keys[~second], keys[second] - (np.uint64(n) << np.uint64(52))]))
                shared = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(52)).astype(np.int64), minlength=n)
                keep.append((shared > 0) & (100 * shared >= percent * (sizes[:n] + sizes[n:] - shared)))
            yield pa.RecordBatch.from_pydict({c: batch[c].filter(pa.array(np.concatenate([np.zeros(0, bool), *keep]))) for c in ("a", "b")})

    return similar


def _linked(size: int, percent: int):
    def linked(table: pa.Table) -> pa.Table:
        """Links of the loose documents to others: for each and each other group, the first one."""
        texts = table["text"].combine_chunks()
        found = [(start, keys) for start, _, keys in shingle_sets(texts, size)]
        row = np.concatenate([(keys >> np.uint64(52)).astype(np.int64) + start for start, keys in found])
        _, shingle = np.unique(np.concatenate([keys << np.uint64(12) for _, keys in found]), return_inverse=True)
        sizes = np.bincount(row, minlength=len(table))
        first = np.concatenate([[0], np.cumsum(sizes)])
        ids, part, loose = (table[c].to_numpy() for c in ("id", "part", "loose"))
        held, a, b = np.zeros(int(shingle.max()) + 1, bool), [], []
        for i in np.flatnonzero(loose):
            own = shingle[first[i] : first[i + 1]]
            held[own] = True
            shared = np.bincount(row, held[shingle], len(table))
            held[own] = False
            near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (part != part[i]) & ~loose)
            for j in near[np.unique(part[near], return_index=True)[1]]:
                a.append(min(ids[i], ids[j]))
                b.append(max(ids[i], ids[j]))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return linked


def _compared(members: DataFrame, groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents of one bucket that the first comparisons have left in two groups."""
    placed = members.join(groups, "id", "left").select("band", "id", "first", F.coalesce("component_id", "id").alias("part"))
    parts = placed.groupBy("band", "part").agg(F.count("*").alias("n"))
    main = parts.groupBy("band").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most")).where("n > most and n > 2")
    apart = placed.join(main, "band").withColumn("pieces", F.expr("n div 1000 + 1")).withColumn("loose_pieces", F.expr("(n - most) div 1000 + 1"))
    all_rows = apart.select("band", "id", "part", F.lit(False).alias("loose"), F.explode(F.expr("sequence(0, loose_pieces - 1)")).alias("i"), F.expr("pmod(hash(id), pieces)").alias("j"))
    loose = apart.where("part <> main and id <> first").select("band", "id", "part", F.lit(True).alias("loose"), F.expr("pmod(hash(id), loose_pieces)").alias("i"), F.explode(F.expr("sequence(0, pieces - 1)")).alias("j"))
    return all_rows.unionByName(loose).join(texts, "id").groupBy("band", "i", "j").applyInArrow(_linked(size, percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose sets of word shingles have at least `percent` of their union in common.

    Returns a row for each row of `docs`: the id, `n_shingles`, `component_id` (the smallest id
    that can be reached over links, itself included) and `kept` (the id is its component's). A text
    without words is linked with nothing. Rows that repeat an id are one document with several
    texts. A row with a null id has no component and is kept. Other columns play no part.

    Sketches propose pairs by equal bands; each link is confirmed on the full sets. Documents with
    equal sets are one from the start. In a bucket of a band all members are first compared with
    the smallest; then all that are still apart from the bucket's largest group are compared with
    every member outside their own group, so no pair of a bucket that could join two groups is
    left out. Those comparisons are made within tasks, on pieces of a bucket.
    """
    rows = docs.select(F.col(f"`{id}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    sketches = saved(rows.mapInArrow(_sketched(shingle_words), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"))
    full = sketches.where("n_shingles > 0 and id is not null")
    # Copies of a text are tied to the smallest id of their share, and that to the smallest of all.
    full = full.withColumn("share", F.pmod(F.hash("id"), F.lit(SHARES)))
    shares = full.groupBy("set_a", "set_b", "share").agg(F.min("id").alias("leader"))
    same = shares.groupBy("set_a", "set_b").agg(F.min("leader").alias("first"))
    copies = full.join(shares, ["set_a", "set_b", "share"]).select(F.col("leader").alias("a"), F.col("id").alias("b"))
    leaders = shares.join(same, ["set_a", "set_b"]).select(F.col("first").alias("a"), F.col("leader").alias("b"))
    equal = copies.unionByName(leaders).where("a <> b")
    members = full.join(same.select(F.col("first").alias("id"), "set_a", "set_b"), ["id", "set_a", "set_b"], "left_semi").select("id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = saved(members.join(buckets, "band").select("band", "first", "id").distinct())
    texts = saved(rows.join(members.select("id").distinct(), "id", "left_semi"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return saved(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(shingle_words, percent), "a bigint, b bigint"))

    near = confirmed(members.where("first <> id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    groups = components(near)
    more = saved(_compared(members, groups, texts, shingle_words, percent))
    found = components(near.unionByName(more).unionByName(equal))
    out = sketches.select("id", "n_shingles").join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
