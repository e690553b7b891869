"""Fitted rates on made-up documents of two domains."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm.domain_mixing import mix_domains


def test_expected_tokens_meet_the_targets(spark):
    pick = random.Random(3)
    text = lambda noisy: " ".join(f"w{pick.randrange(5000)}" + "!!" * noisy for _ in range(pick.randrange(20, 80)))
    rows = [(i, text(i % 4 == 0), "noise" if i % 4 == 0 else "prose", i) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, Rate long")
    labels = docs.where("doc_id % 3 = 0").select("doc_id", F.col("kind").alias("domain"))
    for most, prose, noise in ((4.0, 0.9, 0.1), (1.0, 0.75, 0.1)):
        out = mix_domains(docs, labels, {"prose": 0.9, "noise": 0.1}, most=most)
        total = out.agg(F.sum("n_tokens")).first()[0]
        got = {r.kind: (r.n / total, r.least, r.highest) for r in out.groupBy("kind").agg(F.sum(F.col("copies") * F.col("n_tokens")).alias("n"), F.min("rate").alias("least"), F.max("rate").alias("highest")).collect()}
        assert got["prose"][0] == pytest.approx(prose, abs=0.03) and got["noise"][0] == pytest.approx(noise, abs=0.03)
        assert most > 1 or got["prose"][1] == got["prose"][2] == 1.0


def test_domains_that_differ_in_words_only_whatever_their_length(spark):
    pick = random.Random(4)
    text = lambda topic, n: " ".join(f"{topic}{pick.randrange(100, 400)}" if pick.random() < 0.3 else f"w{pick.randrange(100, 400)}" for _ in range(n))
    rows = [(i, text("ab"[i % 2], 20_000 if i in (1000, 1001) else pick.randrange(30, 60)), "ab"[i % 2]) for i in range(1002)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    out = mix_domains(docs.drop("domain"), docs.where("doc_id < 300").select("doc_id", "domain"), {"a": 0.8, "b": 0.2}).join(docs.select("doc_id", "domain"), "doc_id")
    assert out.where(F.col("domain_chances")[F.when(F.col("domain") == "a", 0).otherwise(1)] < 0.9).count() < 10
    held = {r.domain: r.share for r in out.groupBy("domain").agg((F.sum(F.col("rate") * F.col("n_tokens")) / out.agg(F.sum("n_tokens")).first()[0]).alias("share")).collect()}
    assert held["a"] == pytest.approx(0.8, abs=0.03) and held["b"] == pytest.approx(0.2, abs=0.03)
    assert {r.domain_chances[r.doc_id % 2] for r in out.where("doc_id >= 1000").collect()} == {1.0}


def test_nulls_no_labels_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, None), (1, "a b"), (None, " ")], "doc_id long, text string")
    none = spark.createDataFrame([(None, "x"), (1, None)], "doc_id long, domain string")
    rows = mix_domains(docs, none, {"x": 0.5, "y": 0.5}).collect()
    assert sorted(r.n_tokens for r in rows) == [0, 0, 2]
    assert all(r.domain_chances == [0.5, 0.5] for r in rows)
    assert mix_domains(docs.limit(0), none, {"x": 1.0}).count() == 0


def test_most_labels_are_of_other_documents(spark):
    """The choice of labelled documents is made among those that are there, and filters on the result are quick."""
    rows = [(i, "good words here" if i % 2 else "bad signs there", "ab"[i % 2]) for i in range(5000, 5040)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labels = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a").alias("domain")).unionByName(docs.select("doc_id", "domain"))
    out = mix_domains(docs, labels, {"a": 0.5, "b": 0.5}, max_labelled=20)
    assert out.where("copies > 0 and domain_chances[0] > 0.9").count() == out.where("domain = 'a'").count() == 20


def test_rates_are_least_squares(spark):
    """The fitted rates against coordinate descent, which moves one document at a time to its best rate."""
    pick = random.Random(7)
    text = lambda i: " ".join(pick.choice("abc"[i % 3] if pick.random() < 0.5 else "abc") + str(pick.randrange(40)) for _ in range(pick.randrange(1, 12)))
    docs = spark.createDataFrame([(i, text(i), "abc"[i % 3]) for i in range(300)], "doc_id long, text string, domain string")
    wanted, pull = {"a": 0.6, "b": 0.35, "c": 0.05}, 0.01
    rows = mix_domains(docs, docs.where("doc_id < 200").select("doc_id", "domain"), wanted, most=2.0, pull=pull).collect()
    share = np.array([r.n_tokens for r in rows], float) / sum(r.n_tokens for r in rows)
    held, targets = share[:, None] * np.array([r.domain_chances for r in rows]), np.array(list(wanted.values()))
    loss = lambda rate: ((rate @ held - targets) ** 2).sum() + pull * (share * (rate - 1) ** 2).sum()
    best = np.ones(len(rows))
    for _ in range(300):
        for i, own in enumerate(held):
            others = best @ held - best[i] * own - targets
            best[i] = np.clip((pull * share[i] - own @ others) / (own @ own + pull * share[i]), 0, 2)
    found = np.array([r.rate for r in rows])
    assert found.min() >= 0 and found.max() <= 2
    assert loss(best) - 1e-9 <= loss(found) <= loss(best) + 0.02 * (loss(np.ones(len(rows))) - loss(best))


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b", 7, 8, 9)], ["doc_id", "text", "mixing words", "mixing features", "column 0"])
    (row,) = mix_domains(docs, docs.selectExpr("doc_id", "'x' domain"), {"x": 1.0}, id="DOC_ID").drop("rate", "copies", "domain_chances").collect()
    assert row.asDict() == {"doc_id": 1, "text": "a b", "mixing words": 7, "mixing features": 8, "column 0": 9, "n_tokens": 2}
