"""Removal of repeated passages, against a plain reading of the rule on small made-up texts."""

import random
import re
from collections import Counter

from ridelake.llm.repeated_passages import remove_repeated_passages

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [SPLIT.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def made_up_texts() -> list[str | None]:
    pick = random.Random(4)
    word = lambda: pick.choice(["a", "bb", "é", " x", " ", "\x1c", "long" * 9, "Ab"])
    text = lambda n: "".join(word() + pick.choice([" ", "\n", "\t ", "\x0b"]) for _ in range(n))
    shared = text(12)
    texts: list[str | None] = [None, "", " \n ", "one", text(5), "loop " * 40, shared, shared.strip()]
    for _ in range(40):
        texts.append(text(pick.randrange(30)) + (shared if pick.random() < 0.4 else "") + text(pick.randrange(30)))
    return [*texts, texts[-1], texts[-1]]


def test_removes_every_word_of_repeated_windows(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    for window in (1, 6):
        rows = remove_repeated_passages(docs, window=window).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_removed, r.text) for r in rows] == expected(texts, window)
        assert all(r.block == r.doc_id for r in rows)
        for r in rows:
            spans = [(s.start, s.end) for s in r.removed]
            assert sum(b - a for a, b in spans) == r.n_removed
            assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:], strict=False))
            words = SPLIT.findall(texts[r.doc_id] or "")
            assert " ".join(w for i, w in enumerate(words) if not any(a <= i < b for a, b in spans)) == r.text


def test_empty_table_and_replaced_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, N_Words string")
    out = remove_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "n_words", "n_removed", "removed"]
    assert out.count() == 0
