"""Approximate nearest neighbours: lists around centres, scanned a few dimensions at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ridelake.llm.vectors import RESULTS, best, matrix, usable

#: Vectors that the centres are fitted on, at most; every vector is indexed.
FITTED_ROWS = 20_000

#: Vectors of a list in one task, and queries that meet them there.
PIECE_ROWS = 50_000

#: Share of the true neighbours that the probed lists must hold in trials on the fitted rows.
WANTED_RECALL = 0.98

#: Dimensions looked at between two tests, and how surely a test must exclude a candidate.
BLOCK, CERTAINTY = 16, 2.5


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def fit_centres(rows: np.ndarray, passes: int = 8) -> np.ndarray:
    """k-means with a centre for every 200 or so rows, 256 at most."""
    random = np.random.default_rng(4)
    centres = rows[random.choice(len(rows), min(256, len(rows) // 200 + 1), replace=False)]
    for _ in range(passes):
        near = squares(rows, centres).argmin(1)
        n = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, column, len(centres)) for column in rows.T], 1)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def needed_probes(rows: np.ndarray, centres: np.ndarray, k: int, trials: int = 300) -> int:
    """The fewest nearest lists that hold WANTED_RECALL of the `k` neighbours of some of the rows."""
    asked = rows[:trials]
    near = np.argpartition(squares(asked, rows), min(k, len(rows) - 1), 1)[:, : k + 1]
    place = squares(asked, centres).argsort(1).argsort(1)
    probes = np.take_along_axis(place, squares(rows, centres).argmin(1)[near], 1)
    return int(np.quantile(probes, WANTED_RECALL, method="higher")) + 1


def scan(query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the `k` nearest, by adaptive sampling of randomly rotated dimensions.

    After each block of dimensions the distance so far, scaled up, is tested against the k-th best
    full distance known; a row that is too far with near certainty is read no further.
    """
    at, so_far = np.arange(len(rows)), np.zeros(len(rows))
    size = len(query)
    for start in range(0, size, BLOCK):
        part = rows[at, start : start + BLOCK] - query[start : start + BLOCK]
        so_far = so_far + np.einsum("ij,ij->i", part, part)
        seen = min(start + BLOCK, size)
        if len(at) <= k or seen == size:
            continue
        if not start:
            likely = at[np.argpartition(so_far, k - 1)[:k]]
            limit = ((rows[likely] - query) ** 2).sum(1).max()
        stays = so_far * size / seen <= limit * (1 + CERTAINTY / np.sqrt(seen)) ** 2
        at, so_far = at[stays], so_far[stays]
    return at[so_far <= np.partition(so_far, k - 1)[k - 1] * (1 + 1e-9)] if len(at) > k else at


def nearest_vectors(vectors: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """The `k` rows nearest to each row where `is_query` (a condition on `vec_id`), as found.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance of the given vectors;
    ties go to the smaller id. Rows with the query's id are no candidates for it. Vectors that are
    null, zero, or hold a null or non-finite number take no part; those whose size differs from most
    neither. A repeated row is found as often as it occurs.

    Each vector belongs to the list of its nearest centre. A query reads as many near lists as
    trials on the fitted rows needed, and more if these hold few vectors.
    """
    rows = usable(vectors, id, vector).where(F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.col("size") == (sizes[0] if sizes else 0)).select("vec_id", "vector")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_ROWS).toArrow()
    fitted = matrix(sample) if len(sample) else np.zeros((1, 1))
    centres = fit_centres(fitted)
    probes = needed_probes(fitted, centres, k)
    turn = np.linalg.qr(np.random.default_rng(9).normal(size=(fitted.shape[1],) * 2))[0]

    def listed(batches):
        for batch in batches:
            near = squares(matrix(pa.table(batch)), centres).argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32())], [*batch.schema.names, "list"])

    placed = rows.mapInArrow(listed, "vec_id bigint, vector array<double>, list int")
    held = np.zeros(len(centres), np.int64)
    for row in placed.groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    pieces = held // PIECE_ROWS + 1

    def probed(batches):
        for batch in batches:
            order = squares(matrix(pa.table(batch)), centres).argsort(1, kind="stable")
            enough = (np.cumsum(held[order], 1) < 20 * k).sum(1) + 1
            lists = [o[: max(probes, e)] for o, e in zip(order, enough, strict=True)]
            at = np.repeat(np.arange(len(batch)), [pieces[x].sum() for x in lists])
            each = [(i, p) for x in lists for i in x for p in range(pieces[i])]
            taken = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array([i for i, _ in each], pa.int32()), pa.array([p for _, p in each], pa.int32())], [*taken.schema.names, "list", "piece"])

    def search(table: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(table) and len(asked):
            ids, given = table["vec_id"].to_numpy(), matrix(table)
            turned, queries = given @ turn, matrix(asked)
            for query, own, vector in zip(asked["vec_id"].to_numpy(), queries, queries @ turn, strict=True):
                at = scan(vector, turned, k + int((ids == query).sum()))
                at = at[ids[at] != query]
                far = np.sqrt(((given[at] - own) ** 2).sum(1))
                first = np.lexsort((ids[at], far))[:k]
                found.append((np.full(len(first), query), ids[at[first]], far[first]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    counts = F.array(*[F.lit(int(p)) for p in pieces])
    candidates = placed.withColumn("piece", F.pmod(F.xxhash64("vec_id"), counts[F.col("list")]).cast("int"))
    queries = rows.where(is_query).mapInArrow(probed, "vec_id bigint, vector array<double>, list int, piece int")
    found = candidates.groupBy("list", "piece").cogroup(queries.groupBy("list", "piece")).applyInArrow(search, RESULTS.format("double"))
    return best(found, k, F.asc("score"))
