"""What a new version of a file changes, against a plain count of its rows."""

import random
from collections import Counter

from ridelake.model import GREEN
from ridelake.operators.quality import changed_rows
from ridelake.plans import upkeep
from ridelake.sources.delivery import FileDelivery, TableDelivery
from ridelake.sources.lake import Lake


def test_multiset_difference(spark):
    rng = random.Random(7)
    # Made-up rows: nulls, texts that differ in case or blanks only, many copies.
    values = [(n, t) for n in (1, 2, None) for t in ("a", "A", "a ", "", None)]
    old, new = ([rng.choice(values) for _ in range(60)] for _ in range(2))
    frames = [spark.createDataFrame(rows, "n int, t string") for rows in (old, new)]
    got = {(r.n, r.t): (r.change, r.copies) for r in changed_rows(*frames).collect()}
    more, less = Counter(new) - Counter(old), Counter(old) - Counter(new)
    assert got == {row: ("added", n) for row, n in more.items()} | {row: ("removed", n) for row, n in less.items()}
    assert changed_rows(frames[0], frames[0].orderBy("t")).count() == 0


def test_columns_match_by_name_and_lacking_ones_are_null(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "n int, t string")
    new = spark.createDataFrame([("a", 1, None), ("b", 2, 0.5)], "T string, n int, fee double")
    rows = changed_rows(old, new).collect()
    assert sorted((r.change, r.copies, r.n, r.t, r.fee) for r in rows if r.fee is None) == [("removed", 1, 2, "b", None)]
    assert [(r.change, r.n, r.fee) for r in rows if r.fee is not None] == [("added", 2, 0.5)]


def test_review_of_a_redelivery_leaves_the_landed_file(spark, scratch, tables_small):
    lake, tables = Lake(spark, f"{scratch}/lake", database="review"), TableDelivery(spark, tables_small)
    lake.ingest(tables, ["2024-02"], [GREEN])
    before = tables.month_file(GREEN, "2024-02")
    after = before.where("PULocationID % 2 = 0").unionByName(before.limit(1))
    after.write.parquet(f"{scratch}/new/{GREEN.file_name('2024-02')}")
    delivery = FileDelivery(spark, f"{scratch}/new")
    changes = upkeep.redelivery_changes(lake, delivery, GREEN, "2024-02").collect()
    landed = Counter(map(tuple, spark.read.parquet(lake.path(lake.raw_target(GREEN, "2024-02"))).collect()))
    assert landed == Counter(map(tuple, before.collect()))
    count = lambda change: Counter({tuple(r)[2:]: r.copies for r in changes if r.change == change})
    assert count("added") and count("removed")
    assert landed - count("removed") + count("added") == Counter(map(tuple, delivery.month_file(GREEN, "2024-02").collect()))
