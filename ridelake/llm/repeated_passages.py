"""Remove passages that occur more than once in a corpus, found by hashing every window of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridelake.llm import parcels as P
from ridelake.llm.words import Words, slices

WINDOW_WORDS = 35


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word that lies in a window of `window` words occurring anywhere else too.

    Returns the input's columns, with the kept words joined by one space as the text, and
    `n_words`, `n_removed` and `removed`: the maximal intervals [start, end) of removed words,
    counted from 0. Input columns with these three names are replaced. All copies of a passage go,
    the first one too, whether they lie in one text or in several; windows are judged on the input.
    A null or blank text becomes an empty one; one shorter than the window keeps all its words; a
    repeated row is a copy like any other. An empty table gives an empty one.

    Windows are told apart by 64-bit Rabin-Karp hashes: with n distinct windows in the corpus, one
    of them is taken for another with probability n / 2 ** 64.
    """
    added = ["n_words", "n_removed", "removed"]
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])
    ranges = P.shuffle_partitions(docs)
    block = P.free_name(docs, "block")
    rows = docs.withColumn(block, P.block_of(docs, 2 * ranges))

    def send(table: pa.Table) -> pa.Table:
        hashes = [w.windows(w.hashes(), window)[1] for _, run in slices(table[text]) for w in [Words(run)]]
        return P.parcels(table[block][0].as_py(), np.unique(np.concatenate(hashes)), None, ranges)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        runs = [(words, *words.windows(words.hashes(), window)) for _, run in slices(table[text]) for words in [Words(run)]]
        _, index, counts = np.unique(np.concatenate([hashes for *_, hashes in runs]), return_inverse=True, return_counts=True)
        repeated = ((counts > 1) | (P.answers(replies) > 0))[index]
        bounds = np.cumsum([0, *(len(at) for _, at, _ in runs)])
        parts = [_cut(words, at[repeated[i:j]], window) for (words, at, _), i, j in zip(runs, bounds[:-1], bounds[1:], strict=True)]
        cut = pa.concat_tables(parts)
        same = table.drop_columns([block])
        same = same.set_column(same.column_names.index(text), text, cut["text"])
        return pa.table([*same.columns, *cut.drop_columns(["text"]).columns], [*same.column_names, *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"])
    replies = P.answer(rows.groupBy(block).applyInArrow(send, P.PARCEL), _seen_elsewhere)
    return rows.groupBy(block).cogroup(replies.groupBy("block")).applyInArrow(cut, schema)


def _seen_elsewhere(table: pa.Table) -> pa.Table:
    """For each key that a block sent: 1 if another block has it too."""
    sent = list(P.contents(table))
    keys, index, counts = np.unique(np.concatenate([keys for _, keys, _ in sent]), return_inverse=True, return_counts=True)
    found = np.split((counts > 1).astype(np.uint8)[index], np.cumsum([len(keys) for _, keys, _ in sent])[:-1])
    return table.drop_columns(["keys", "notes"]).append_column("notes", pa.array([P.packed(x) for x in found], pa.binary()))


def _cut(words: Words, repeated: np.ndarray, window: int) -> pa.Table:
    """Texts without the words of the windows that begin at the given words."""
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, repeated, 1)
    np.subtract.at(steps, repeated + window, 1)
    gone = np.cumsum(steps)[:-1] > 0
    changes = np.concatenate([gone, [False]]) != np.concatenate([[False], gone])
    changes[words.first] |= np.concatenate([gone, [False]])[words.first]  # an interval ends with its text
    begin = np.flatnonzero(changes[:-1] & gone)
    ends = np.concatenate([changes[1:], [True]])[: len(gone)]
    end = np.flatnonzero(gone & ends) + 1
    text = np.searchsorted(words.first, begin, "right") - 1
    offsets = np.searchsorted(begin, words.first).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(begin - words.first[text]), pa.array(end - words.first[text])], ["start", "end"])
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
    return pa.table({"text": words.joined(~gone), "n_words": words.counts, "n_removed": removed, "removed": pa.ListArray.from_arrays(pa.array(offsets), spans)})
