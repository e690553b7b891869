"""Phrases against a direct count over every piece of text."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.llm.phrases import association, mine_phrases


def by_hand(rows, longest, least, covered, top):
    counts = Counter()
    for text, part in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[part or "und", ()] += len(words)
            counts.update((part or "und", tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = {}
    for (part, words), a in candidates.items():
        cuts = [(counts[part, words[:k]], counts[part, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        longer = (n for (p, w), n in candidates.items() if p == part and len(w) > len(words) and any(w[i : i + len(words)] == words for i in range(len(w))))
        if not any(100 * n >= covered * a for n in longer):
            out.setdefault(part, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(part, i, p.decode(), -a, l, r, counts[part, ()], -s) for part, found in out.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


def made_up_rows(seed):
    """Texts made up for the test from few words, with odd white space, signs inside words and one hot passage."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "The", "of", "É", "é", "new", "york", "a'b", "x-y", "\x1c", " ", "city"])
    text = lambda n: "".join(word() + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!?"]) for _ in range(n))
    hot = text(40)
    rows = [(None, "en"), ("", "en"), (" ., ", None), ("word", "one")]
    return rows + [(text(rng.randrange(60)) + rng.choice(["", hot]), rng.choice(["en", "en", "fr", None])) for _ in range(60)]


@pytest.mark.parametrize("longest,covered,top", [(3, 50, 2000), (2, 50, 5), (4, 30, 50)])
def test_phrases_against_a_direct_count(spark, longest, covered, top):
    rows = made_up_rows(longest)
    docs = spark.createDataFrame(rows, "text string, lang string").withColumns({"part": F.lit(1), "n": F.lit("clash")})
    got = [tuple(r) for r in mine_phrases(docs, longest=longest, least=5, covered_percent=covered, top=top).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, longest, 5, covered, top)


def test_large_counts_are_exact(spark):
    rng = random.Random(1)
    rows = [(10**13 - 1,) * 3, (10, 10**13 - 1, 10**13 - 1)]
    rows += [(a, rng.randrange(a, 10**13), rng.randrange(a, 10**13)) for a in (rng.randrange(1, 10**13) for _ in range(200))]
    got = spark.createDataFrame(rows, "a bigint, l bigint, r bigint").select("*", association(F.col("a"), F.col("l"), F.col("r"))).collect()
    assert all(score == 10**6 * a * a // (l * r) for a, l, r, score in got)


def test_no_texts(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert mine_phrases(spark.createDataFrame([("a b", "en")], "text string, lang string")).count() == 0
