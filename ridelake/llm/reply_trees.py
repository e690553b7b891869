"""Conversations from trees of replies: every path from a first message to a last reply, the best
branches of each tree, and each chosen path as one formatted text with its loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ridelake.llm.links import saved

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

#: What follows "<" or "[" in the control strings of this and of other common chat templates. A
#: backslash is put before it in a text, one more if there are some already.
_CONTROL = r"(?=\\*(?:\||/?s>|/?INST\]|</?SYS>>))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1")


def _without_cycles(links: DataFrame) -> DataFrame:
    """The links (message, up), except that the smallest message of each cycle answers none."""
    if links.where("up >= message").isEmpty():
        return links
    far, step, n = links.withColumn("least", F.col("message")), 1, links.count()
    while step <= n and not far.isEmpty():
        far = saved(far.alias("a").join(far.alias("b"), F.col("a.up") == F.col("b.message")).select("a.message", "b.up", F.least("a.least", "b.least").alias("least")))
        step *= 2
    # So many steps up, only messages of cycles are left, and each of them has met all of its cycle.
    first = far.where("message = least").join(far.select(F.col("up").alias("message")).distinct(), "message", "left_semi")
    return saved(links.join(first, "message", "left_anti"))


def _climbs(nodes: DataFrame, messages: DataFrame, id: str, parent: str) -> list[DataFrame]:
    """How far up each of `nodes` (message, tree, total) gets in 1, 2, 4... steps: one table for each.

    `up` is the message reached, null above the first one; `n` the messages on the way, `total` the sum
    of theirs and `tree` the least. Each table has one row for each message, however many threads
    share it, and the last has no `up`: it tells all about the way to the first message.
    """
    own = messages.select(F.col(f"`{id}`").alias("message"), F.col(f"`{parent}`").alias("up"))
    links = _without_cycles(saved(own.join(own.select(F.col("message").alias("up")).distinct(), "up", "left_semi").select("message", "up")))
    levels = [saved(nodes.join(links, "message", "left").select("message", "up", "tree", "total", F.lit(1).cast("bigint").alias("n")))]
    while not (live := levels[-1].where("up is not null")).isEmpty():
        a, b = live.alias("a"), levels[-1].alias("b")
        further = a.join(b, F.col("a.up") == F.col("b.message")).select(
            "a.message", "b.up", F.least("a.tree", "b.tree").alias("tree"), (F.col("a.total") + F.col("b.total")).alias("total"), (F.col("a.n") + F.col("b.n")).alias("n")
        )
        levels.append(saved(levels[-1].where("up is null").unionByName(further)))
    return levels


def _last_replies(levels: list[DataFrame]) -> DataFrame:
    """What is known of the whole way up from each message that has no reply."""
    answered = levels[0].where("up is not null").select(F.col("up").alias("message")).distinct()
    return levels[-1].join(answered, "message", "left_anti")


def _paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(leaf, message, above) for all messages on the way up from each of `leaves`."""
    paths = saved(leaves.select(F.col("message").alias("leaf"), "message", F.lit(0).cast("bigint").alias("above")))
    for i, level in enumerate(levels[:-1]):
        further = paths.join(level.where("up is not null").select("message", "up"), "message").select("leaf", F.col("up").alias("message"), F.col("above") + 2**i)
        paths = saved(paths.unionByName(further.toDF("leaf", "message", "above")))
    return paths


def reply_paths(messages: DataFrame, id: str, parent: str) -> DataFrame:
    """(leaf, message, above): all messages on the way from each last reply up to its first message.

    Self-joins double the distance covered until nothing lies above, so a thread of n replies takes
    log2 n of them. Ids may be in any order. A message whose parent is missing or null begins a tree;
    so does the smallest of messages that answer each other in a circle.
    """
    nodes = messages.select(F.col(f"`{id}`").alias("message"), F.lit(0).alias("tree"), F.lit(0.0).alias("total"))
    levels = _climbs(nodes, messages, id, parent)
    return _paths(_last_replies(levels), levels)


def format_conversations(messages: DataFrame, tree: str, id: str, parent: str, role: str = "role", text: str = "text", score: str | None = None, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The `branches` best paths of each tree, each formatted as one conversation.

    Returns the tree, `branch` (its rank from 1), `n_turns`, `formatted` and `loss_mask`: the spans
    (start from 0, length) of the formatted text that hold what `learned_role` says. Branches are
    ranked by the mean `score` of their messages, a null counting as 0, ties by the smaller last
    message. `id` is unique. A null role or text is an empty one. An empty table gives none. Only the
    chosen paths are written out; the others are ranked by what is summed up on the way.
    """
    said = lambda c: escape(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")))
    rows = messages.select(
        F.col(f"`{id}`").alias("message"), F.struct(F.col(f"`{tree}`").alias("tree")).alias("tree"), said(role).alias("role"), said(text).alias("text"),
        F.coalesce(F.col(f"`{score}`").cast("double") if score else F.lit(0.0), F.lit(0.0)).alias("score"),
        F.coalesce(F.col(f"`{role}`") == learned_role, F.lit(False)).alias("learned"),
    )
    levels = _climbs(rows.select("message", "tree", F.col("score").alias("total")), messages, id, parent)
    scores = _last_replies(levels).select("message", "tree", (F.col("total") / F.col("n")).alias("score"))
    ranked = scores.withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "message"))).where(F.col("branch") <= branches)
    ranked = saved(ranked.select(F.col("message").alias("leaf"), "message", F.col("tree").alias("of"), "branch"))
    turns = _paths(ranked, levels).join(ranked.select("leaf", "of", "branch"), "leaf").join(rows.drop("tree"), "message").withColumnRenamed("of", "tree")
    head = F.concat(F.lit(START), "role", F.lit(MESSAGE))
    turns = turns.withColumn("turn", F.concat(head, "text", F.lit(END)))
    in_order = Window.partitionBy("tree", "branch").orderBy(F.desc("above"))
    turns = turns.withColumn("start", F.sum(F.length("turn")).over(in_order) - F.length("turn") + F.length(head))
    turns = turns.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn", "start", F.length("text").alias("length"), "learned"))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t.learned), lambda t: F.struct(t.start.alias("start"), t.length.cast("bigint").alias("length")))
    return turns.select(F.col("tree.tree").alias(tree), "branch", F.size("turns").cast("bigint").alias("n_turns"), F.array_join("turns.turn", "").alias("formatted"), spans.alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    turns = F.split(formatted, r"<\|end\|>")
    parts = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(t, r"<\|message\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(F.substring(p[0], len(START) + 1, 2**31 - 1)).alias("role"), unescape(p[1]).alias("text")))


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substring(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation of (conv_id, turn, role, text) rows and read it back as digests.

    A conversation is a tree with one branch: each row answers the one before it by turn, rows of
    one turn in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", "role", "text").withColumn("at", F.row_number().over(order))
    key = lambda at: F.struct(F.col("conv_id").alias("conv_id"), at.alias("at"))
    rows = saved(rows.select("conv_id", "role", "text", key(F.col("at")).alias("message"), F.when(F.col("at") > 1, key(F.col("at") - 1)).alias("parent")))
    formatted = format_conversations(rows, "conv_id", "message", "parent")
    read = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = formatted.withColumn("learned", read_learned(F.col("formatted"), F.col("loss_mask")))
    return learned.select("conv_id", "n_turns", F.sha2(read, 256).alias("turns_sha256"), F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))
