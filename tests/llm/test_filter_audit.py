"""The audit of filters against removing documents one by one, in every order."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from ridelake.llm import filter_audit
from ridelake.llm.filter_audit import audit_filters, failed_filters
from ridelake.llm.queries import FILTER_LETTERS, filter_order_audit


def made_up_docs():
    """Texts made up for the test: around every limit, repeated, empty, in no source or in a hot one."""
    rng = random.Random(11)
    words = lambda n, kinds: " ".join(f"w{i % kinds}é" for i in range(n))
    texts = [None, "", " ", words(199, 199), words(200, 100), words(200, 99), words(201, 100), "A" + "x" * 49, "A" + "x" * 48, "|", "ok & so"]
    texts += [words(250, 250) + rng.choice(["", " $", " ABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFGHIJKLMNOPQRSTUVWXYZ"]) for _ in range(40)]
    return [(i * 7 % 1000, t, rng.choice(["hot", "hot", "b", None])) for i, t in enumerate(texts + texts[3:20], 1)]


def verdicts(docs):
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, part or "", {
            "short": len(words) < 200, "repetitive": 100 * len(set(words)) < 50 * len(words),
            "capitals": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "signs": bool(re.search(r"[#$%&*|]", text)), "copy": i > first[text],
        }


def by_hand(rows, good, toxic):
    """Every order replayed on every document."""
    out, filters = {}, list(FILTER_LETTERS)
    for part in {p for _, p, _ in rows}:
        docs, removed_by = [(i, v) for i, p, v in rows if p == part], dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = docs
            for step, name in enumerate(order, 1):
                gone, left = [i for i, v in left if v[name]], [(i, v) for i, v in left if not v[name]]
                removed_by[name] += len(gone)
                fails = [v for _, v in docs if v[name]]
                alone = sum(sum(v.values()) == 1 for v in fails)
                key = part, "".join(FILTER_LETTERS[f] for f in order), step
                out[key] = [len(left), len(gone), len(fails) - len(gone), alone, len(good & set(gone)), len(toxic & set(gone)), name]
    for (part, order, step), row in out.items():
        name = row.pop()
        row.append(sum(r[1] for (p, o, s), r in out.items() if p == part and o[s - 1] == FILTER_LETTERS[name]))
    return out


def test_every_order_against_removal_by_hand(spark, scratch, monkeypatch):
    docs = made_up_docs()
    labels = [(i, i % 2, i % 3 == 0) for i, *_ in docs[::2]] + [(None, 1, True), (docs[0][0], None, None)]
    spark.createDataFrame(docs, "doc_id bigint, text string, source string").withColumn("part", F.lit("clash")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic boolean").withColumn("toxic", F.col("toxic").cast("int")).write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 2)  # many ranges for few rows
    got = filter_order_audit(spark, scratch).collect()
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t}
    want = by_hand(list(verdicts(docs)), good, toxic)
    assert len(got) == 3 * 600 == len(want)
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == want


def test_rows_without_ids_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same", "s"), (None, "same", "s"), (3, "same", "s"), (3, "same", "s"), (4, "same", None)], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    found = failed_filters(docs, labels).select("id", "copy").collect()
    assert sorted((r.id or 0, r.copy) for r in found) == [(0, True), (0, True), (3, False), (3, False), (4, True)]
    assert audit_filters(failed_filters(docs.limit(0), labels), ["short"]).count() == 0
    rows = spark.createDataFrame([(None, None, True, None), ("", True, False, True)], "part string, f boolean, good boolean, toxic boolean")
    assert [tuple(r) for r in audit_filters(rows, ["f"]).collect()] == [("", ["f"], 1, 1, 1, 0, 1, 0, 1, 1)]
