"""Words of whole texts as 64-bit hashes, computed on the UTF-8 bytes of an Arrow column.

A word is a maximal run of bytes other than space and 0x09-0x0D. Every function works on one
bounded chunk of rows at a time; :func:`chunks` cuts Arrow batches into such chunks, so memory
does not depend on the batch size a session uses. A single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

CHUNK_BYTES = 1 << 20
SPACES = bytes([0x20, *range(0x09, 0x0E)])
_RNG = np.random.Generator(np.random.PCG64(20_240_607))
_BYTE = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = int(_RNG.integers(0, 2**61)) * 8 + 5  # odd, so it has an inverse modulo 2**64
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of a chunk in text order: row of each, byte span in ``data``, and hash."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` holding about ``limit`` bytes of ``column`` each, one row at least."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0), dtype=np.int64)
    group = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts with a line feed after each, and each text's first position.

    A null counts as empty. The returned positions have one more entry, the total length.
    """
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    joined = pa.compute.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
    _, offsets, values = joined.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(step: int, count: int) -> np.ndarray:
    """``step`` to the powers 0 .. count - 1, modulo 2**64."""
    out = np.full(count, step, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of all texts; ``lower`` maps A-Z to a-z before hashing."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[0::2], edge[1::2]
    row = np.searchsorted(at, start, side="right") - 1
    up = powers(_STEP, len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up, dtype=np.uint64)])
    down = powers(pow(_STEP, -1, 2**64), len(data) + 1)
    return Words(data, row, start, end, mix((total[end] - total[start]) * down[start]))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words within one text, and the index of its first word."""
    count = len(found.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(found.row[:count] == found.row[size - 1:])
    value = np.zeros(len(first), np.uint64)
    for k in range(size):
        value = value * np.uint64(_STEP) + found.hash[first + k]
    return mix(value), first
