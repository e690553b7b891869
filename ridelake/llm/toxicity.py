"""Toxic documents, found by a chain of linear models trained on labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm.links import saved
from ridelake.llm.samples import labelled_in

#: Labelled documents the models are fitted on, at most; chosen by a hash of their id.
MAX_LABELLED = 10_000

#: Word features of each category: the most telling ones, in standard deviations from chance.
MAX_FEATURES, LEAST_EVIDENCE = 1000, 3.0

_PLAIN = bytes(32 if i < 48 or 57 < i < 65 or 90 < i < 97 or 122 < i < 128 else i + 32 if 64 < i < 91 else i for i in range(256))


def features(text: str | None) -> set[bytes]:
    """The distinct words of a text in lower case without signs, and their beginnings."""
    words = set((text or "").encode().translate(_PLAIN).split())
    return words | {w[:4] + b"-" for w in words if len(w) > 4} | {w[:6] + b"-" for w in words if len(w) > 6}


def _counted(categories: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_, by = Counter(), [Counter() for _ in range(categories)]
            for text, labels in zip(batch["text"].to_pylist(), batch["labels"].to_pylist(), strict=True):
                found = features(text)
                all_.update(found)
                for counter, label in zip(by, labels, strict=True):
                    if label:
                        counter.update(found)
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(all_, pa.binary()),
                "n": pa.array(all_.values(), pa.int64()),
                "labelled": pa.array([[counter[f] for counter in by] for f in all_], pa.list_(pa.int64())),
            })

    return counted


def _fit(rows: np.ndarray, columns: np.ndarray, extra: np.ndarray, label: np.ndarray, width: int) -> np.ndarray:
    """Logistic regression on sparse 0/1 features and dense extra ones; weights, extra's, constant."""
    weights, speed, size = np.zeros(width + extra.shape[1] + 1), 0.0, 0.0
    for step in range(1, 101):
        error = 1 / (1 + np.exp(-_score(weights, rows, columns, extra, len(label)))) - label
        slope = np.concatenate([np.bincount(columns, error[rows], width), error @ extra, [error.sum()]]) / len(label)
        slope[:-1] += 1e-5 * weights[:-1]
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        weights -= 0.2 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return weights


def _score(weights: np.ndarray, rows: np.ndarray, columns: np.ndarray, extra: np.ndarray, n: int) -> np.ndarray:
    width = len(weights) - extra.shape[1] - 1
    return np.clip(np.bincount(rows, weights[columns], n) + extra @ weights[width:-1] + weights[-1], -30, 30)


def fit_chain(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, width: int, folds: int = 3) -> list[np.ndarray]:
    """One model per category; each sees the probabilities of those before it, as models that were
    fitted without the document's fold give them."""
    n, extra, models = len(labels), np.zeros((len(labels), 0)), []
    fold = np.random.default_rng(5).integers(0, folds, n)
    for label in labels.T:
        models.append(_fit(rows, columns, extra, label, width))
        held = np.zeros(n)
        for k in range(folds):
            inside = fold != k
            place = np.cumsum(inside) - 1
            used = inside[rows]
            model = _fit(place[rows[used]], columns[used], extra[inside], label[inside], width)
            held[~inside] = 1 / (1 + np.exp(-_score(model, rows, columns, extra, n)[~inside]))
        extra = np.column_stack([extra, held])
    return models


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id: str = "doc_id", text: str = "text", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Add the array `probabilities` to each row of `docs`: one for each column of `categories`.

    `labels` has the id and a 0/1 column for each category, in the order in which they are
    predicted; rows with a null label aren't used. The models are fitted on at most `max_labelled`
    labelled documents of `docs`, of rows that repeat an id on one, and then applied to every whole text. A null or empty text has no features,
    so it gets what the models say without any. Without labels all probabilities are 0. An input
    column named `probabilities` is replaced.
    """
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() != "probabilities"])
    marks = F.array(*[F.col(f"`{c}`").cast("int") for c in categories]).alias("labels")
    chosen = labels.select(F.col(f"`{id}`").alias("id"), marks).where("id is not null and not exists(labels, x -> x is null)")
    known_texts = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text")).join(labelled_in(docs, chosen, id, max_labelled), "id")
    sample = saved(known_texts.groupBy("id").agg(F.max(F.struct("text", "labels")).alias("row")).select("row.*"))
    k = len(categories)
    totals = sample.select(F.count("*"), *[F.sum(F.col("labels")[i]) for i in range(k)]).first()
    counts = sample.mapInArrow(_counted(k), "feature binary, n bigint, labelled array<bigint>").groupBy("feature").agg(F.sum("n").alias("n"), *[F.sum(F.col("labelled")[i]).alias(f"n{i}") for i in range(k)])
    vocabulary: dict[bytes, int] = {}
    for i in range(k):
        share = (totals[i + 1] or 0) / max(totals[0], 1)
        evidence = F.abs(F.col(f"n{i}") - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9) + 1)
        for row in counts.select("feature", evidence.alias("evidence")).where(F.col("evidence") > LEAST_EVIDENCE).orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES).collect():
            vocabulary.setdefault(bytes(row.feature), len(vocabulary))

    def known(value: str | None) -> list[int]:
        return sorted(vocabulary[f] for f in features(value) if f in vocabulary)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"found": pa.array([known(t) for t in batch["text"].to_pylist()], pa.list_(pa.int32())), "labels": batch["labels"]})

    marked = sample.mapInArrow(placed, "found array<int>, labels array<int>").collect()
    found = [np.array(r.found, np.int64) for r in marked]
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    truth = np.array([r.labels for r in marked], float).reshape(-1, k)
    models = fit_chain(rows, np.concatenate([np.zeros(0, np.int64), *found]), truth, len(vocabulary)) if marked else []

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known(t) for t in batch[text].to_pylist()]
            rows, columns = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.array([c for x in found for c in x], np.int64)
            chance = np.zeros((len(found), 0))
            for model in models:
                chance = np.column_stack([chance, 1 / (1 + np.exp(-_score(model, rows, columns, chance, len(found))))])
            values = pa.array(chance.reshape(-1) if models else np.zeros(len(found) * k))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * k), values)], [*batch.schema.names, "probabilities"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "probabilities array<double>"])
    return docs.mapInArrow(scored, schema)
