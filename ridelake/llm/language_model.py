"""How likely whole documents are under a recurrent language model trained on the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ridelake.llm import parcels as P
from ridelake.llm.gated_network import INNER, STATES, Network
from ridelake.llm.links import saved
from ridelake.llm.words import Words, slices

#: The most frequent words, which the network tells apart; all others share a class by their first letters.
FREQUENT = 1024
OTHER_CLASSES = 64

#: The network is fitted to all training texts, this often. In each pass every task fits it to about
#: so many words; then the weights of all tasks are averaged.
PASSES, TASK_WORDS = 3, 1_000_000

#: Longer texts are dealt to the tasks in pieces of so many words.
_PIECE = 10_000

#: Weights are added up as whole numbers of this part, so that their order does not matter.
_UNIT = 2.0**-24

_END = np.uint64(2**64 - OTHER_CLASSES)

#: Texts are scored side by side, so many words of so many texts at a time; few enough for a processor's cache.
_WINDOW, _SIDE_BY_SIDE = 64, 256


def word_keys(words: Words) -> np.ndarray:
    """A 64-bit key for each word in lower case; its last 6 bits tell the class of the first two letters."""
    keys = words.hashes(lower=True)
    first = words.data[words.start].astype(np.uint64)
    second = np.where(words.end - words.start > 1, words.data[np.minimum(words.start + 1, len(words.data) - 1)], 0).astype(np.uint64) if len(words) else first
    lower = lambda b: np.where((b > 64) & (b < 91), b + np.uint64(32), b)
    letters = (lower(first) << np.uint64(8) | lower(second)) * np.uint64(0x9E3779B97F4A7C15)
    return keys >> np.uint64(6) << np.uint64(6) | letters >> np.uint64(58)


def _tokens(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, with an end after each text, and the number of tokens of each text."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, run in slices(texts):
        words = Words(run)
        keys.append(np.insert(word_keys(words), words.first[1:], _END))
        counts.append(words.counts + 1)
    return np.concatenate(keys), np.concatenate(counts)


def _summed(frequent: int):
    def summed(table: pa.Table) -> pa.Table:
        """Each key's count in all blocks; block -1 has the sums that the model needs."""
        sent = list(P.contents(table))
        keys, index = np.unique(np.concatenate([keys for _, keys, _ in sent]), return_inverse=True)
        counts = np.bincount(index, np.concatenate([P.unpacked(notes) for *_, notes in sent])).astype(np.int64)
        found = np.split(counts[index], np.cumsum([len(keys) for _, keys, _ in sent])[:-1])
        kind = (keys & np.uint64(OTHER_CLASSES - 1)).astype(np.int64)
        sums = np.concatenate([np.bincount(kind, x, OTHER_CLASSES) for x in (counts, counts > 0, counts == 1)]).astype(np.int64)
        top = np.lexsort((keys, -counts))[:frequent]
        top = top[counts[top] > 0]
        most = [{"key": int(k), "n": int(n)} for k, n in zip(keys[top].view(np.int64), counts[top], strict=True)]
        nothing = [None] * len(sent)
        return pa.table({
            "range": pa.array([*table["range"].to_pylist(), table["range"][0].as_py()], pa.int32()),
            "block": pa.array([*(block for block, *_ in sent), -1], pa.int32()),
            "notes": pa.array([*(P.packed(x) for x in found), b""], pa.binary()),
            "sums": pa.array([*nothing, sums.tolist()], pa.list_(pa.int64())),
            "most": pa.array([*nothing, most], pa.list_(pa.struct([("key", pa.int64()), ("n", pa.int64())]))),
        })

    return summed


class Model:
    """The network, with the chance of each word in its class from the counts of the whole corpus."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray, sums: np.ndarray):
        order = np.argsort(frequent)
        self.frequent, self.place = frequent[order], order
        self.own = -(-len(frequent) // INNER)
        kind = (frequent & np.uint64(OTHER_CLASSES - 1)).astype(np.int64)
        self.total, seen, self.once = sums.reshape(3, OTHER_CLASSES) - np.array([np.bincount(kind, x, OTHER_CLASSES) for x in (counts, counts > 0, counts == 1)]).astype(np.int64)
        shares = np.full(self.own * INNER, 1e-3)
        shares[: len(counts)] += counts
        shares = shares.reshape(self.own, INNER)
        whole = np.concatenate([shares.sum(1), self.total + 1.0])
        self.network = Network.new(len(frequent) + OTHER_CLASSES, whole / whole.sum(), shares / shares.sum(1, keepdims=True))

    def read(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the network reads for each key, its class, and its place in that class."""
        at = np.minimum(np.searchsorted(self.frequent, keys), max(len(self.frequent) - 1, 0))
        known = self.frequent[at] == keys if len(self.frequent) else np.zeros(len(keys), bool)
        kind = (keys & np.uint64(OTHER_CLASSES - 1)).astype(np.int64)
        place = self.place[at] if len(self.frequent) else kind
        return np.where(known, place, len(self.frequent) + kind), np.where(known, place // INNER, self.own + kind), np.where(known, place % INNER, 0)

    def in_class(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural log of a rarer word's chance in its class. All words never seen in training count
        as one word, as likely as a word seen once was there (Good and Turing's estimate)."""
        kind = np.maximum(classes - self.own, 0)
        new = (self.once[kind] + 0.5) / (self.total[kind] + 1.0)
        chance = np.where(counts > 0, (1 - new) * counts / np.maximum(self.total[kind], 1), new)
        return np.where(classes < self.own, 0, np.log(np.maximum(chance, 1e-300)))

    def pieces(self, texts: pa.Array) -> list[bytes]:
        """What the network reads of each text, in pieces; each begins with the word before it."""
        keys, lengths = _tokens(texts)
        words = self.read(np.concatenate([[_END], keys]))[0].astype("<u2")
        ends = np.cumsum(lengths)
        return [words[at : min(at + _PIECE, end) + 1].tobytes() for start, end in zip(ends - lengths, ends, strict=True) for at in range(start, end, _PIECE)]

    def fit(self, pieces: list[bytes], done: float, until: float) -> None:
        rows = [np.frombuffer(piece, "<u2").astype(np.int64) for piece in pieces]
        after = np.concatenate([row[1:] for row in rows])
        known, begins = after < len(self.frequent), np.zeros(len(after), bool)
        begins[np.cumsum([0, *(len(row) - 1 for row in rows[:-1])])] = True
        classes = np.where(known, after // INNER, self.own + after - len(self.frequent))
        self.network.train(np.concatenate([row[:-1] for row in rows]), classes, np.where(known, after % INNER, 0), begins, done, until)

    def score(self, keys: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 of each text's chance; the state passes from window to window until the text ends."""
        words, classes, inner = self.read(keys)
        before = np.concatenate([words[:1], words[:-1]])
        starts = np.cumsum(lengths) - lengths
        before[starts] = self.read(np.array([_END]))[0]
        chance = self.in_class(classes, counts)
        order = np.argsort(-lengths, kind="stable")
        for own in np.split(order, range(_SIDE_BY_SIDE, len(order), _SIDE_BY_SIDE)):
            state = np.zeros((len(own), STATES), np.float32)
            for t in range(0, int(lengths[own].max(initial=0)), _WINDOW):
                live = own[: np.searchsorted(-lengths[own], -t)]
                steps = np.arange(t, min(t + _WINDOW, int(lengths[live[0]])))
                inside = steps[:, None] < lengths[live]
                at = np.where(inside, starts[live] + steps[:, None], starts[live])
                states = self.network.read(before[at], state[: len(live)])
                state = states[-1]
                at = at[inside]
                chance[at] += self.network.log_chance(states[inside], classes[at], inner[at])
        return np.add.reduceat(chance, starts) / np.log(10) if len(lengths) else np.zeros(0)


def _fit(model: Model, texts: DataFrame, tasks: int) -> None:
    """Fit the network to all of `texts`, a column of strings, in so many tasks at a time."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, run in slices(batch[0]):
                yield pa.RecordBatch.from_pydict({"words": pa.array(model.pieces(run), pa.binary())})

    pieces = saved(texts.mapInArrow(cut, "words binary").repartition(tasks).sortWithinPartitions(F.xxhash64("words"), "words"))
    for i in range(PASSES):

        def fitted(batches: Iterator[pa.RecordBatch], i: int = i) -> Iterator[pa.RecordBatch]:
            if own := [piece for batch in batches for piece in batch["words"].to_pylist()]:
                model.fit(own, i / PASSES, (i + 1) / PASSES)
                values = np.concatenate([v.reshape(-1) for v in model.network.values]).astype(float)
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(values), dtype=np.int32), "value": np.rint(values / _UNIT).astype(np.int64)})

        sums = pieces.mapInArrow(fitted, "at int, value bigint").groupBy("at").agg((F.sum("value") / F.count("*")).alias("value")).toArrow().sort_by("at")
        means, at = sums["value"].to_numpy() * _UNIT, 0
        for v in model.network.values if len(means) else []:
            v[...] = means[at : at + v.size].reshape(v.shape)
            at += v.size


def score_documents(docs: DataFrame, trains: Column, text: str = "text", task_words: int = TASK_WORDS) -> DataFrame:
    """Add to each row the log10 chance of its whole text under a model of the rows where `trains`.

    Tokens are words in lower case (A-Z) and one end per text; a null text is an empty one. Adds
    `n_tokens`, `n_known` (tokens that occur in training texts), `train_tokens`, `base_score` (each
    token alone, by its count plus 0.1) and `score` (the network's). Input columns with these names
    are replaced. Repeated rows count as often as they occur. Without training texts no token is
    known, and all words are equally likely.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    trained = P.free_name(docs, "trains")
    docs = docs.withColumn(trained, F.coalesce(trains, F.lit(False)))
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])
    ranges = P.shuffle_partitions(docs)
    block = P.free_name(docs, "block")
    rows = docs.withColumn(block, P.block_of(docs, 2 * ranges))

    def send(table: pa.Table) -> pa.Table:
        keys, lengths = _tokens(table[text])
        used = np.repeat(table[trained].to_numpy(), lengths)
        keys, index = np.unique(keys, return_inverse=True)
        return P.parcels(table[block][0].as_py(), keys, np.bincount(index, used).astype(np.int64), ranges)

    answer = f"{P.ANSWER}, sums array<bigint>, most array<struct<key:bigint,n:bigint>>"
    replies = saved(rows.groupBy(block).applyInArrow(send, P.PARCEL).groupBy("range").applyInArrow(_summed(FREQUENT), answer))
    sums = np.zeros(3 * OTHER_CLASSES, np.int64)
    for row in replies.where("block = -1").select(F.posexplode("sums").alias("i", "n")).groupBy("i").agg(F.sum("n").alias("n")).collect():
        sums[row.i] = row.n
    most = replies.where("block = -1").selectExpr("inline(most)").orderBy(F.desc("n"), "key").limit(FREQUENT).collect()
    model = Model(np.array([r.key for r in most], np.int64).view(np.uint64), np.array([r.n for r in most], np.int64), sums)
    total, known = int(sums[:OTHER_CLASSES].sum()), int(sums[OTHER_CLASSES : 2 * OTHER_CLASSES].sum())
    if total:
        _fit(model, docs.where(F.col(f"`{trained}`")).select(F.col(f"`{text}`").alias("text")), -(-total // task_words))

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys, lengths = _tokens(table[text])
        counts = P.answers(replies).astype(np.int64)[np.unique(keys, return_inverse=True)[1]]
        starts = np.cumsum(lengths) - lengths
        base = np.add.reduceat(np.log10(counts + 0.1), starts) - lengths * np.log10(total + 0.1 * (known + 1))
        columns = [lengths, np.add.reduceat((counts > 0).astype(np.int64), starts), np.full(len(lengths), total), base, model.score(keys, lengths, counts)]
        same = table.drop_columns([block, trained])
        return pa.table([*same.columns, *map(pa.array, columns)], [*same.column_names, *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != trained), "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"])
    return rows.groupBy(block).cogroup(replies.where("block >= 0").select("range", "block", "notes").groupBy("block")).applyInArrow(score, schema)
