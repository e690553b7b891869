"""Words of whole texts, found and hashed for a batch of texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**64, 256, np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F

#: Bytes of text that are hashed together; a longer text is hashed alone.
SLICE_BYTES = 2_000_000


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64, out=out)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit keys over all their bits (one to one)."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    return keys


def span_hashes(codes: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of codes[start:end] for many spans, from one running sum."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(base, len(codes)), dtype=np.uint64, out=total[1:])
    inverse = pow(base, -1, 2**64)
    return mixed((total[end] - total[start]) * powers(inverse, len(codes) + 1)[start])


class Words:
    """The words of a batch of texts: byte ranges [start, end) in `data`; text i has the words
    first[i] to first[i + 1]."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data, self.offsets = whole[offsets[0] : offsets[-1]], offsets - offsets[0]
        inside = ~_SPACE[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[edges] = inside[edges]
        edges = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        ends[edges] = inside[edges]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """64-bit hash of each word; `lower` reads A-Z as a-z."""
        codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
        return span_hashes(codes[self.data], _BYTE_BASE, self.start, self.end)

    def windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each window of `length` consecutive words of one text."""
        text = np.repeat(np.arange(len(self.first) - 1), self.counts)
        at = np.flatnonzero(text[length - 1 :] == text[: len(text) - length + 1]) if len(text) >= length else np.zeros(0, np.int64)
        return at, self.spans(hashes, at, at + length)

    def spans(self, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words start to end, for many spans."""
        return span_hashes(hashes, _WORD_BASE, start, end)

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's kept words, joined by one space."""
        index = np.flatnonzero(kept)
        text = np.searchsorted(self.first, index, "right") - 1
        goes_on = np.zeros(len(index), np.int64)
        goes_on[:-1] = text[1:] == text[:-1]
        length = self.end[index] - self.start[index] + goes_on
        size = np.bincount(text, length, len(self.first) - 1).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(size)])
        flips = np.zeros(len(self.data) + 2, np.int8)
        flips[self.start[index]] += 1
        flips[self.end[index] + goes_on] -= 1
        spaced = np.where(_SPACE[self.data], np.uint8(32), self.data)
        data = spaced[np.cumsum(flips[: len(self.data)], dtype=np.int8) > 0]
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
        return pa.LargeStringArray.from_buffers(len(size), buffers[1], buffers[2]).cast(pa.string())


def slices(texts: pa.Array | pa.ChunkedArray, most: int = 2**31, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into runs of about `size` bytes and at most `most` texts; yields each
    run's first row."""
    row = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        ends = np.cumsum(pc.fill_null(pc.binary_length(chunk), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(chunk):
            before = ends[at - 1] if at else 0
            to = max(at + 1, min(at + most, int(np.searchsorted(ends, before + size, "right"))))
            yield row + at, chunk.slice(at, to - at)
            at = to
        row += len(chunk)
