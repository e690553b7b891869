"""Ask questions about every key of a corpus while shuffling each key once per block of rows.

Rows are grouped into blocks. A block sends its distinct keys (64-bit hashes, sorted) in parcels,
one for each key range; the task of a range sees what all blocks know of its keys and answers each
parcel, in the order of its keys; the block's rows then meet the answers. A key that fills the
corpus is one entry per block, so no range is larger than the others by more than chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

PARCEL = "range int, block int, keys binary, notes binary"
ANSWER = "range int, block int, notes binary"


def free_name(df: DataFrame, wish: str) -> str:
    """`wish`, with underscores added until no column has that name."""
    taken = {c.lower() for c in df.columns}
    while wish in taken:
        wish += "_"
    return wish


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def block_of(df: DataFrame, blocks: int) -> Column:
    """A block for each row, from the row's own values, so that a repeated task agrees."""
    plain = [F.col(f"`{c}`") for c, kind in df.dtypes if not kind.startswith(("map", "variant"))]
    return F.pmod(F.xxhash64(*plain), F.lit(blocks)).cast("int")


def packed(values: np.ndarray) -> bytes:
    """Unsigned integers at the least width that holds them; the first byte is the width."""
    width = next(w for w in (1, 2, 4, 8) if not len(values) or int(values.max()) < 1 << 8 * w)
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


def parcels(block: int, keys: np.ndarray, notes: np.ndarray | None, ranges: int) -> pa.Table:
    """Sorted distinct keys, and a number for each, cut at the bounds of the key ranges."""
    span = -(-(2**64) // ranges)
    cuts = [0, *np.searchsorted(keys, np.array([span * i for i in range(1, ranges)], np.uint64)).tolist(), len(keys)]
    sent = [i for i in range(ranges) if cuts[i + 1] > cuts[i]]
    return pa.table({
        "range": pa.array(sent, pa.int32()),
        "block": pa.array([block] * len(sent), pa.int32()),
        "keys": pa.array([keys[cuts[i] : cuts[i + 1]].tobytes() for i in sent], pa.binary()),
        "notes": pa.array([b"" if notes is None else packed(notes[cuts[i] : cuts[i + 1]]) for i in sent], pa.binary()),
    })


def contents(table: pa.Table) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Block, keys and notes of each parcel."""
    for block, keys, notes in zip(*(table[c].to_pylist() for c in ("block", "keys", "notes")), strict=True):
        yield block, np.frombuffer(keys, np.uint64), notes


def answers(table: pa.Table) -> np.ndarray:
    """A block's answers, in the order of all its keys."""
    found = sorted(zip(table["range"].to_pylist(), table["notes"].to_pylist(), strict=True))
    return np.concatenate([np.zeros(0, np.uint8), *(unpacked(notes) for _, notes in found)])


def answer(sent: DataFrame, reply: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Apply `reply` to all parcels of each key range."""
    return sent.groupBy("range").applyInArrow(reply, ANSWER)
