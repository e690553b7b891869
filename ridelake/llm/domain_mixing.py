"""How often to use each document so that a corpus holds its domains in wanted shares."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from math import log

from pyspark.sql import Column, DataFrame, functions as F

from ridelake.llm.links import saved
from ridelake.llm.samples import labelled_in

#: Words are told apart by a hash of so many values. One more stands for a word that repeats the one before.
FEATURES = 2**16

#: Labelled documents that the classifier is fitted on, at most.
MAX_LABELLED = 10_000


def _words(docs: DataFrame, text: str) -> DataFrame:
    """Add the feature of each word, and the number of words. Each part is a column of its own, so
    that no text is split twice."""
    trimmed = F.btrim(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    docs = docs.withColumn("mixing words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")))
    feature = lambda w, i: F.when(F.get("mixing words", i - 1) == w, FEATURES).otherwise(F.hash(w).bitwiseAND(FEATURES - 1))
    docs = docs.withColumn("mixing features", F.transform("mixing words", feature)).drop("mixing words")
    return docs.withColumn("n_tokens", F.size("mixing features").cast("bigint"))


def _evidence(known: DataFrame, domains: list[str]) -> tuple[list[float], list[list[float]]]:
    """For each domain, the log of its labelled documents, and how much each feature speaks for it:
    the log of its count there over the count expected from all domains. One is added to both, so
    that a word which no labelled text has speaks for none, however many of them a text holds."""
    # One more feature counts the documents, so there are at most FEATURES + 2 rows for each domain.
    # A plain explode would have Spark split all texts once more, to leave out empty lists.
    features = F.explode_outer(F.array_append("mixing features", F.lit(FEATURES + 1))).alias("feature")
    seen = _words(known, "text").select("domain", features).groupBy("domain", "feature").agg(F.count("*").alias("n")).toArrow().to_pydict()
    counts = {d: [0] * (FEATURES + 2) for d in domains}
    for domain, feature, n in zip(seen["domain"], seen["feature"], seen["n"], strict=True):
        counts[domain][feature] = n
    before = [log(counts[d].pop() + 1) for d in domains]
    sums = [sum(x) for x in zip(*counts.values(), strict=True)]
    share = {d: sum(counts[d]) / max(sum(sums), 1) for d in domains}
    return before, [[log((n + 1) / (x * share[d] + 1)) for n, x in zip(counts[d], sums, strict=True)] for d in domains]


def _judged(docs: DataFrame, text: str, before: list[float], evidence: list[list[float]]) -> DataFrame:
    """Add `n_tokens` and `domain_chances`, to three decimals, by naive Bayes over all words."""

    def fit_of(start: float, weights: list[float]) -> Column:
        # One text is a constant that Spark turns into an array once; an array of columns would be planned one by one.
        table = F.split(F.lit(" ".join(f"{w:.4g}" for w in weights)), " ").cast("array<double>")
        return F.aggregate("mixing features", F.lit(start), lambda total, feature: total + F.get(table, feature))

    more = [[w - first for w, first in zip(own, evidence[0], strict=True)] for own in evidence[1:]]
    fits = [F.lit(0.0), *(fit_of(own - before[0], weights) for own, weights in zip(before[1:], more, strict=True))]
    share = lambda own: 1 / F.aggregate("mixing fits", F.lit(0.0), lambda total, other: total + F.exp(F.least(other - own, F.lit(300.0))))
    docs = _words(docs, text).withColumn("mixing fits", F.array(*fits))
    return docs.withColumn("domain_chances", F.transform("mixing fits", lambda own: F.round(share(own), 3))).drop("mixing features", "mixing fits")


def mix_domains(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], id: str = "doc_id", text: str = "text", most: float = 4.0, passes: int = 40, pull: float = 0.01, whole: Collection[str] = (), max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Add how often each document should be used for the domains to have the `targets` as shares.

    `labels` has the id and `domain` of some documents; a classifier fitted on the words of at
    most `max_labelled` of them gives every document its posteriors. Rates from 0 to `most` are fitted by projected gradient steps:
    least squares between the expected tokens of each domain and its share of all tokens, with a
    slight `pull` towards 1. Adds `n_tokens` (words), `domain_chances` (in the order of `targets`),
    `rate`, and `copies`: the rate rounded up or down by a hash of the document, so that totals
    are met and a repeated run agrees. Input columns with these names are replaced.

    Documents that belong to domains of `whole` at least as likely as not have a rate of 1 or more,
    even if these domains then exceed their targets.

    Rows that repeat an id are rated one by one. A null or blank text has no tokens,
    no influence and the rate 1.
    Labels of other domains, or null ones, are not used; without any, all posteriors are equal.
    The result is stored, so that no filter on it makes Spark work out the rates once more.
    """
    added = ["n_tokens", "domain_chances", "rate", "copies"]
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])
    domains = list(targets)
    labels = labels.select(F.col(f"`{id}`").alias("id"), "domain").where(F.col("id").isNotNull() & F.col("domain").isin(domains))
    # Numbered while rates are worked out, so that no column of the input clashes with those added on the way.
    given = {c: f"column {i}" for i, c in enumerate(docs.columns)}
    docs = docs.toDF(*given.values())
    id, text = ({c.lower(): own for c, own in given.items()}[c.lower()] for c in (id, text))
    known = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text")).join(labelled_in(docs, labels, id, max_labelled), "id")
    judged = _judged(docs, text, *_evidence(known, domains))
    cells = saved(judged.groupBy("domain_chances").agg(F.sum("n_tokens").alias("tokens")))
    total, steps = cells.agg(F.sum("tokens")).first()[0] or 1, []

    def rate() -> Column:
        """The rate after all steps so far, each of which is how far the domains were off."""
        slope = lambda off: sum((F.col("domain_chances")[i] * off[i] for i in range(len(domains))), F.lit(0.0))
        kept = sum((F.col("domain_chances")[i] for i, d in enumerate(domains) if d in whole), F.lit(0.0))
        least = F.when(kept >= 0.5, 1.0).otherwise(0.0) if whole else F.lit(0.0)
        step = lambda now, off: F.greatest(F.least(now * (1 - pull) + pull - slope(off), F.lit(float(most))), least)
        return F.aggregate(F.array(*[F.array(*map(F.lit, off)) for off in steps]), F.lit(1.0), step) if steps else F.lit(1.0)

    for _ in range(passes):
        used = cells.select("tokens", "domain_chances", rate().alias("rate"))
        held = used.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("domain_chances")[i]) for i in range(len(domains))]).first()
        steps.append([(x or 0) / total - targets[d] for x, d in zip(held, domains, strict=True)])
    part = F.pmod(F.xxhash64(F.col(f"`{id}`"), F.col(f"`{text}`")), F.lit(2**20)) / 2**20
    rated = judged.withColumn("rate", F.when(F.col("n_tokens") == 0, 1.0).otherwise(rate()))
    return saved(rated.withColumn("copies", F.floor(F.col("rate") + part).cast("int")).select(*[F.col(own).alias(c) for c, own in given.items()], *added))
