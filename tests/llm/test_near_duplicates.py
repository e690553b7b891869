"""Near-duplicate groups against a comparison of all pairs of small made-up texts."""

import random

from pyspark.sql import functions as F

from ridelake.llm.links import components
from ridelake.llm.near_duplicates import near_duplicates


def shingles(text: str | None, size: int) -> set[bytes]:
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return {b" ".join(words)} if words else set()
    return {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}


def expected(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]))[::-1]
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def made_up_texts() -> dict[int, str | None]:
    pick = random.Random(9)
    texts: list[str | None] = [None, "", " \t", "one two", "One  two", "two one", "É", "é"]
    base = [f"w{pick.randrange(900)}" for _ in range(120)]
    for edits in [0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 10, 12] * 6:
        words = list(base)
        for _ in range(edits):
            words[pick.randrange(len(words))] = f"v{pick.randrange(9000)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"x{pick.randrange(50)}" for _ in range(pick.randrange(40))) for _ in range(30)]
    return {3 * i + 1: t for i, t in enumerate(texts)}


def test_groups_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").withColumn("band", F.lit(1))
    for size in (4, 5):
        rows = near_duplicates(docs, shingle_words=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts, size)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_repeated_and_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, "A b c d e f")], "doc_id long, text string")
    rows = sorted((str(r.doc_id), r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert rows == [("5", 5, True), ("5", 5, True), ("7", 5, False), ("None", None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(200, i) for i in range(201, 230)] + [(3, 3), (None, 4)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 61), 10), **dict.fromkeys(range(200, 230), 200)}


def test_many_copies_of_one_text_are_one_group(spark):
    rows = [(i, "the same few words in every copy") for i in range(1000, 0, -1)] + [(i, f"other words of text {i} alone") for i in range(1001, 1011)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {**dict.fromkeys(range(1, 1001), 1), **{i: i for i in range(1001, 1011)}}
