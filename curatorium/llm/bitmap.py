"""A bitmap of fixed size that tells most values outside a key set, for filters before an exact join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 19
MOST = 1 << 24


def bits_for(n_keys: int) -> int:
    """Bits that let about one in sixty other values through, within ``BITS`` and ``MOST``."""
    return min(max(BITS, 1 << (16 * n_keys).bit_length()), MOST)


def _places(value: Column, bits: int) -> list[tuple[Column, Column]]:
    """The two bits of a value, each as a position in the table and a bit of the number there."""
    return [(F.shiftright(v, 6).bitwiseAND(F.lit(bits // 64 - 1)).cast("int"), v.bitwiseAND(F.lit(63)).cast("int")) for v in (value, F.shiftright(value, 26))]


def bitmap(keys: DataFrame, column: str, bits: int = BITS) -> list[int]:
    """The bitmap of ``keys[column]`` (a 64-bit hash), for :func:`holds`.

    Each key sets two bits. Whatever the number of keys, ``bits`` bits (a power of two) reach the
    driver and the tasks; a fuller bitmap only lets more rows through to the join that follows.
    """
    marks = F.array(*(F.struct(cell.alias("cell"), at.alias("at")) for cell, at in _places(F.col(column), bits)))
    cells = (keys.where(F.col(column).isNotNull()).select(F.explode(marks).alias("mark")).select("mark.cell", "mark.at")
             .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("mask")).toPandas())
    packed = np.zeros(bits // 64, dtype=np.int64)
    packed[cells["cell"].to_numpy(dtype=np.int64)] = cells["mask"].to_numpy(dtype=np.int64)
    return packed.tolist()


def as_literal(table: list[int]) -> Column:
    """A :func:`bitmap` as a constant column, written as one text instead of a literal for each number."""
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")


def holds(table: Column, value: Column, bits: int = BITS) -> Column:
    """Whether ``table``, a :func:`bitmap` of ``bits`` bits, may hold ``value``: true for every key and few others."""
    first, second = (F.getbit(F.get(table, cell), at) == 1 for cell, at in _places(value, bits))
    return first & second


def membership(keys: DataFrame, column: str, bits: int = BITS) -> Callable[[Column], Column]:
    """A condition that holds for every value of ``keys[column]`` and few others.

    The bitmap is a scalar subquery, which keeps it out of plan texts. Functions over array elements can't
    hold one; there, bind its :func:`as_literal` once, as each mention is written out in every plan text.
    """
    table = keys.sparkSession.createDataFrame([(bitmap(keys, column, bits),)], "packed array<bigint>").scalar()
    return lambda value: holds(table, value, bits)
