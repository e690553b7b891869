"""Exact search for the largest inner products, on a bit-sliced index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ridelake.llm.vectors import RESULTS, best, matrix, usable

SCALE = 1024

#: Rows in one index, and queries that meet it in one task.
INDEX_ROWS, QUERIES = 16_384, 16_384

#: Slices kept of each attribute, from its highest bit down.
SLICES = 7


class BitSlices:
    """The leading bits of each attribute's distance from its least value, one bitmap for each bit."""

    def __init__(self, values: np.ndarray):
        self.rows, low, high = len(values), values.min(0), values.max(0)
        self.shift = max(0, int((high - low).max()).bit_length() - SLICES)
        up, down = (values - low) >> self.shift, (high - values) >> self.shift
        self.up, self.down = self._slices(up), self._slices(down)

    def _slices(self, values: np.ndarray) -> np.ndarray:
        """slice, attribute, 64 rows a word"""
        padded = np.zeros((-(-self.rows // 64) * 64, values.shape[1]), np.int64)
        padded[: self.rows] = values
        bits = (padded.T[None] >> np.arange(SLICES)[:, None, None] & 1).astype(np.uint8)
        return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)

    def total(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of the weighted sum of all attributes; a negative weight counts from the highest value.

        Bitmaps of equal worth are added three at a time: one keeps the worth, one carries over.
        """
        worth: dict[int, list[np.ndarray]] = {}
        size = np.abs(weights)
        for bit in range(int(size.max(initial=0)).bit_length()):
            used = size >> bit & 1 == 1
            for i in range(SLICES):
                worth.setdefault(bit + i, []).extend([self.up[i, used & (weights > 0)], self.down[i, used & (weights < 0)]])
        out, level = [], 0
        while level <= max(worth, default=-1):
            maps = np.concatenate(worth.get(level, [np.zeros((0, self.up.shape[2]), np.uint64)]))
            while len(maps) > 1:
                if len(maps) == 2:
                    worth.setdefault(level + 1, []).append(maps[:1] & maps[1:])
                    maps = maps[:1] ^ maps[1:]
                    break
                n = len(maps) // 3
                a, b, c = maps[:n], maps[n : 2 * n], maps[2 * n : 3 * n]
                odd = a ^ b
                worth.setdefault(level + 1, []).append(a & b | odd & c)
                maps = np.concatenate([odd ^ c, maps[3 * n :]])
            out.append(maps[0] if len(maps) else np.zeros(self.up.shape[2], np.uint64))
            level += 1
        return out

    def candidates(self, weights: np.ndarray, k: int) -> np.ndarray:
        """All rows that can be among the `k` highest: from the top slice down, the value of the
        k-th is found; then all rows pass that reach it with what the dropped bits may add."""
        total = self.total(weights)
        everyone = np.full(self.up.shape[2], 2**64 - 1, np.uint64)
        if self.rows % 64:
            everyone[-1] = np.uint64(2 ** (self.rows % 64) - 1)
        tied, above, value = everyone, 0, 0
        for i in range(len(total) - 1, -1, -1):
            with_bit = tied & total[i]
            n = int(np.bitwise_count(with_bit).sum())
            if above + n >= min(k, self.rows):
                tied, value = with_bit, value | 1 << i
            else:
                tied, above = tied & ~total[i], above + n
        least = max(0, value - (int(np.abs(weights).sum()) * (2**self.shift - 1) >> self.shift) - 1)
        passed, tied = np.zeros_like(everyone), everyone
        for i in range(len(total) - 1, -1, -1):
            if least >> i & 1:
                tied = tied & total[i]
            else:
                passed, tied = passed | tied & total[i], tied & ~total[i]
        return np.flatnonzero(np.unpackbits((passed | tied).view(np.uint8), bitorder="little")[: self.rows])


def top_products(vectors: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = SCALE) -> DataFrame:
    """The `k` rows with the highest inner product for each row where `is_query` (a condition on
    `vec_id`), with each component x as the integer floor(scale * x).

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id. Rows with the
    query's id are no candidates for it. Vectors that are null or hold a null or non-finite number
    take no part, and vectors only meet others of their size. A repeated row is found as often as it
    occurs. Components must be small enough for scores to fit in 64 bits.

    Each index of a piece of the rows meets all queries; what it proposes is computed exactly.
    """
    rows = usable(vectors, id, vector).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("bigint")))
    n = rows.select(F.count("*"), F.count(F.when(is_query, 1))).first()
    pieces, parts = -(-n[0] // INDEX_ROWS) or 1, -(-n[1] // QUERIES) or 1
    piece, part = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(pieces)), F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    indexed = rows.select("vec_id", "vector", "size", piece.alias("piece"), every(parts).alias("part"))
    queries = rows.where(is_query).select("vec_id", "vector", "size", every(pieces).alias("piece"), part.alias("part"))

    def search(table: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(table) and len(asked):
            ids, values = table["vec_id"].to_numpy(), matrix(table)
            slices = BitSlices(values)
            for query, weights in zip(asked["vec_id"].to_numpy(), matrix(asked), strict=True):
                at = slices.candidates(weights, k + int((ids == query).sum()))
                at = at[ids[at] != query]
                scores = values[at] @ weights
                first = np.lexsort((ids[at], -scores))[:k]
                found.append((np.full(len(first), query), ids[at[first]], scores[first]))
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["size", "piece", "part"]
    found = indexed.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, RESULTS.format("bigint"))
    return best(found, k, F.desc("score"))
