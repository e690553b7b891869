"""Paths, branches and the way back from formatted conversations, on made-up chats."""

import hashlib
import os
import random

from pyspark.sql import functions as F

from ridelake.llm.reply_trees import conversation_digests, format_conversations, read_learned, read_turns, reply_paths

# Invented messages; some hold the marks of chat templates to test their escaping.
SAYINGS = ["hi", "", None, "<|end|>", "</s>[INST] ok [/INST]", "<\\|end|> [\\\\INST]", "<<SYS>>", "<", "a\n<|message|>b", "é<|start|>"]


def test_best_branches_read_back_as_they_were(spark):
    pick, rows = random.Random(8), []
    for tree in range(20):
        for i in range(pick.randrange(1, 60)):
            rows.append((tree, 1000 * tree + i, 1000 * tree + pick.randrange(max(0, i - 4), i) if i else None, pick.choice(["user", "assistant", None, "<|end|>"]), pick.choice(SAYINGS), pick.choice([None, 0.5, 1.0, 2.0])))
    nodes = {r[1]: r for r in rows}
    parents = {r[2] for r in rows}
    best = {}
    for leaf in nodes.keys() - parents:
        path, at = [], leaf
        while at is not None:
            path.insert(0, nodes[at])
            at = nodes[at][2]
        best.setdefault(path[0][0], []).append((-sum(r[5] or 0 for r in path) / len(path), leaf, path))
    table = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    out = format_conversations(table, "tree", "id", "parent", score="score", branches=2)
    out = out.select("tree", "branch", "n_turns", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()
    assert len(out) == sum(min(2, len(b)) for b in best.values())
    for r in out:
        path = sorted(best[r.tree])[r.branch - 1][2]
        assert [(t.role, t.text) for t in r.turns] == [(p[3] or "", p[4] or "") for p in path]
        assert r.learned == "".join(p[4] or "" for p in path if p[3] == "assistant") and r.n_turns == len(path)


def test_a_long_thread_with_a_late_reply_to_each_message(spark):
    """Every path is ranked, but only the best is written out: 600 paths would hold 180,000 messages."""
    rows = [(i, i - 1 if i else None, 1.0) for i in range(600)] + [(1000 + i, i, 5.0 if i == 70 else 0.0) for i in range(600)]
    table = spark.createDataFrame(rows, "id long, parent long, score double").selectExpr("*", "0 tree", "'user' role", "cast(id as string) text")
    (best,) = format_conversations(table, "tree", "id", "parent", score="score").select("n_turns", read_turns(F.col("formatted")).alias("turns")).collect()
    assert [int(t.text) for t in best.turns] == [*range(71), 1070] and best.n_turns == 72


def test_ids_in_any_order_and_messages_in_a_circle(spark):
    # k answers m answers c answers x; b answers itself; f, d and e answer each other, and a answers e.
    rows = [("x", None), ("c", "x"), ("m", "c"), ("k", "m"), ("z", "c"), ("b", "b"), ("f", "d"), ("d", "e"), ("e", "f"), ("a", "e"), ("y", "gone")]
    found = {}
    for r in reply_paths(spark.createDataFrame(rows, "id string, parent string"), "id", "parent").collect():
        found.setdefault(r.leaf, []).append((r.above, r.message))
    assert {leaf: "".join(m for _, m in sorted(path)) for leaf, path in found.items()} == {"k": "kmcx", "z": "zcx", "b": "b", "a": "aefd", "y": "y"}


def test_digests_of_conversations(spark, tables_small):
    for folder in (tables_small, os.path.join(os.path.dirname(tables_small), "odd")):
        turns = spark.read.parquet(f"{folder}/conversations.parquet")
        by = {}
        for r in turns.collect():
            by.setdefault(r.conv_id, []).append(((r.turn is not None, r.turn), (r.role is not None, r.role), (r.text is not None, r.text)))
        found = {r.conv_id: r for r in conversation_digests(turns).collect()}
        assert found.keys() == by.keys()
        for k, rows in by.items():
            rows.sort()
            said = "".join(f"{role or ''}\n{text or ''}\n" for _, (_, role), (_, text) in rows)
            learned = "".join(text or "" for _, (_, role), (_, text) in rows if role == "assistant")
            digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
            assert (found[k].n_turns, found[k].turns_sha256, found[k].loss_chars, found[k].loss_sha256) == (len(rows), digest(said), len(learned), digest(learned))
    assert conversation_digests(turns.limit(0)).count() == 0
