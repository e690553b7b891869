"""Byte-pair encoding of whole texts by a rank file, and decoding of the ids."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from ridelake.llm.words import slices

#: How a text is cut before merging: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces that a worker remembers; beyond that, it keeps those of the texts at hand.
REMEMBERED = 100_000

#: Bytes of text whose merges are replayed together. A merge costs about the same for few places as for many.
RUN_BYTES = 4_000_000


class Merges:
    """The ids of a rank file and the pairs of them that merge into another."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.of_byte = np.array([self.ids[bytes([i])] for i in range(256)])
        halves = ((self.ids[t[:i]], self.ids[t[i:]], rank) for t, rank in self.ids.items() for i in range(1, len(t)) if t[:i] in self.ids and t[i:] in self.ids)
        left, right, merged = np.fromiter(chain(chain.from_iterable(halves), (2**31 - 1, 0, -1)), np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self.pairs, self.results = (left << 32 | right)[order], merged[order]
        #: Tokens that can merge on into one of an earlier rank.
        self.giving_way = set(np.maximum(left, right)[(merged >= 0) & (merged < np.maximum(left, right))].tolist())
        self.known: dict[str, tuple[str, int, str]] = {}

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair of ids becomes, or -1."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.results[at], -1)

    def replay(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece: every merge is applied to all pieces at once, in the order of ranks.

        An index holds the positions at which each merge applies; a merge looks only at them and
        then at the pairs with the new token's neighbours.
        """
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(piece) for piece in pieces], dtype=np.int64)
        after, before, ids = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1), self.of_byte[data]
        after[ends - 1] = -1
        before[ends[:-1]] = -1
        applies, index, queue = np.full(len(data), -1), {}, []

        def note(places: np.ndarray) -> None:
            """Put positions with a pair into the index of the merge that applies there."""
            applies[places] = found = self.merged(ids[places], ids[after[places]])
            places, found = places[found >= 0], found[found >= 0]
            order = np.argsort(found, kind="stable")
            ranks = found[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            places = places[order]
            for rank, start, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(places)], strict=False):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(places[start:end])

        note(np.flatnonzero(after > 0))
        while queue:
            rank = heapq.heappop(queue)
            places = np.unique(np.concatenate(index.pop(rank)))
            places = places[applies[places] == rank]
            if not len(places):
                continue
            if rank in self.giving_way:  # one merge in each piece, as an earlier one may come next
                first = np.diff(np.searchsorted(ends, places, "right"), prepend=-1) > 0
                if not first.all():
                    index[rank] = [places[~first]]
                    heapq.heappush(queue, rank)
                    places = places[first]
            else:  # of pairs that overlap, every second one, from the left
                tied = np.concatenate([[False], after[places[:-1]] == places[1:]])
                if tied.any():
                    number = np.arange(len(places))
                    places = places[(number - np.maximum.accumulate(np.where(tied, 0, number))) % 2 == 0]
            gone = after[places]
            last = after[gone]
            ids[places], ids[gone], after[places] = rank, -1, last
            applies[places] = applies[gone] = -1
            followed, led = last >= 0, before[places] >= 0
            before[last[followed]] = places[followed]
            note(np.concatenate([places[followed], before[places[led]]]))
        kept = np.flatnonzero(ids >= 0)
        cuts, ids = [0, *np.searchsorted(kept, ends).tolist()], ids[kept].tolist()
        return [ids[start:end] for start, end in zip(cuts, cuts[1:], strict=False)]

    def encoded(self, pieces: Collection[str]) -> dict[str, tuple[str, int, str]]:
        """For each piece: its ids as text, their number, and the text they decode to. A piece that is a
        token is encoded as this token, even if no merges lead there."""
        new = [piece for piece in pieces if piece not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {piece: self.known[piece] for piece in pieces if piece in self.known}
        whole = [self.ids.get(piece.encode()) for piece in new]
        merged = iter(self.replay([piece.encode() for piece, token in zip(new, whole, strict=True) if token is None]))
        for piece, token in zip(new, whole, strict=True):
            ids = next(merged) if token is None else [token]
            self.known[piece] = " ".join(map(str, ids)), len(ids), b"".join([self.tokens[i] for i in ids]).decode()
        return self.known


@lru_cache(2)
def _merges(ranks: bytes) -> Merges:
    return Merges(ranks)


def encode(docs: DataFrame, rank_file: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add to each row `n_tokens`, `tokens` (the ids in decimal, joined by one space) and `decoded`
    (the text that these ids stand for).

    `rank_file` is a local path, read once where the job is started: lines of a base64 token and
    its rank, which is its id. No string in a text counts as a special token. A null or empty text
    has no tokens and decodes to an empty text. Input columns with the three names are replaced.
    Texts are encoded where they are read, without a shuffle.
    """
    ranks = Path(rank_file).read_bytes()
    added = ["n_tokens", "tokens", "decoded"]
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, pieces_of = _merges(ranks), regex.compile(pattern).findall
        for batch in batches:
            for start, run in slices(batch[text], size=RUN_BYTES):
                numbers: dict[str, int] = {}  # of the run's distinct pieces; a text is kept as numbers, not as strings
                number = numbers.setdefault
                texts = [array("i", [number(piece, len(numbers)) for piece in pieces_of(t or "")]) for _, part in slices(run) for t in part.to_pylist()]
                known = merges.encoded(numbers)
                ids, counts, decoded = zip(*[known[piece] for piece in numbers], strict=True) if numbers else ((), (), ())
                counts = np.array(counts, np.int64)
                for first, part in slices(run):
                    same, pieces = batch.slice(start + first, len(part)), texts[first : first + len(part)]
                    columns = [
                        pa.array([int(counts[np.frombuffer(x, np.int32)].sum()) if x else 0 for x in pieces], pa.int64()),
                        pa.array([" ".join([ids[i] for i in x]) for x in pieces], pa.string()),
                        pa.array(["".join([decoded[i] for i in x]) for x in pieces], pa.string()),
                    ]
                    yield pa.RecordBatch.from_arrays([*same.columns, *columns], [*same.schema.names, *added])
                pa.default_memory_pool().release_unused()

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "n_tokens bigint, tokens string, decoded string"])
    return docs.mapInArrow(encoded, schema)
