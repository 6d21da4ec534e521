"""Small building blocks for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside a loop over elements."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lookup(table: Column) -> Callable[[Column], Column]:
    """Read a binary ``table`` of whole numbers from 0 to 127 at a position from 0."""
    return lambda at: F.ascii(F.substring(table, at.cast("int") + 1, F.lit(1)).cast("string"))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``values`` with each element combined with all before it, in passes that double their reach.

    ``combine(value, before)`` must be associative and return ``value`` for a null ``before``.
    """
    steps = F.array(*(F.lit(1 << k) for k in range(30)))
    return let(values, lambda all_: F.aggregate(F.filter(steps, lambda step: step < F.size(all_)), all_, lambda x, step: F.transform(
        x, lambda v, i: combine(v, F.get(x, i - step)))))
