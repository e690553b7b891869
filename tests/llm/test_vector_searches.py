"""Both vector searches against brute force, on the given embeddings and on made-up odd rows."""

import numpy as np
from pyspark.sql import functions as F

from ridelake.llm import top_products as tp
from ridelake.llm.nearest_vectors import nearest_vectors
from ridelake.llm.top_products import top_products

ODD = [(1001, None), (1002, [1.0, None]), (1003, [float("nan"), 1.0]), (None, [1.0, 2.0]), (1004, [0.0, 0.0])]


def ranked(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_exact_products(spark, tables_medium, monkeypatch):
    monkeypatch.setattr(tp, "INDEX_ROWS", 150)
    table = spark.read.parquet(f"{tables_medium}/embeddings.parquet")
    rows = [(r.vec_id, np.floor(1024 * np.array(r.embedding, float)).astype(int)) for r in table.collect()]
    found = ranked(top_products(table, F.col("vec_id") % 20 == 0).collect())
    assert len(found) == sum(i % 20 == 0 for i, _ in rows)
    for i, q in rows:
        if i % 20 == 0:
            assert found[i] == sorted(((j, int(v @ q)) for j, v in rows if j != i), key=lambda x: (-x[1], x[0]))[:10]


def test_near_neighbours(spark, tables_medium):
    table = spark.read.parquet(f"{tables_medium}/embeddings.parquet")
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in table.collect()]
    found = ranked(nearest_vectors(table, F.col("vec_id") % 20 == 0).collect())
    hits = total = 0
    for i, q in rows:
        if i % 20 == 0:
            far = {j: float(np.sqrt(((v - q) ** 2).sum())) for j, v in rows if j != i}
            assert len(found[i]) == 10 and all(abs(far[j] - s) < 1e-12 for j, s in found[i])
            hits += len({j for j, _ in found[i]} & set(sorted(far, key=lambda j: (far[j], j))[:10]))
            total += 10
    assert hits >= 0.9 * total


def test_ties_repeated_rows_and_odd_vectors(spark):
    same = [(i, [0.5, -0.25]) for i in range(30)] + [(3, [0.5, -0.25])]
    table = spark.createDataFrame([*same, *ODD], "vec_id long, embedding array<double>")
    products = ranked(top_products(table, F.col("vec_id") == 0).collect())
    assert products == {0: [(i, 512 * 512 + 256 * 256) for i in (1, 2, 3, 3, 4, 5, 6, 7, 8, 9)]}
    assert ranked(nearest_vectors(table, F.col("vec_id") == 0).collect()) == {0: [(i, 0.0) for i in (1, 2, 3, 3, 4, 5, 6, 7, 8, 9)]}
    few = table.where("vec_id in (0, 1, 2, 1004)")
    assert [len(x) for x in ranked(nearest_vectors(few, F.lit(True)).collect()).values()] == [2, 2, 2]
    assert top_products(table.limit(0), F.lit(True)).count() == nearest_vectors(table.limit(0), F.lit(True)).count() == 0
