"""Uniform shuffle into shards of exact size through a hypergeometric communication matrix.

How many rows each input partition sends to each output block is a random matrix with fixed row and
column sums. It is drawn by halving the partitions: the upper half of a range takes a multivariate
hypergeometric share of the range's blocks. A task walks down to its own partition, so nobody holds
the whole matrix. Partitions deal their rows out at random by these counts, rows are exchanged by
block, and each block is put in random order. Every order of all rows is equally likely.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import written

SMALL = np.array([math.lgamma(k + 1) - k * math.log(k) + k if k else 0.0 for k in range(16)])


def _rest(x: np.ndarray) -> np.ndarray:
    """``log(x!) - x log(x) + x`` without loss for large ``x``."""
    y = np.maximum(x, 16).astype(float)
    series = 0.5 * np.log(2 * np.pi * y) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return np.where(x < 16, SMALL[np.minimum(x, 15)], series)


def _deviance(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """``x log(x / mean) + mean - x`` without loss where both are close."""
    t = (x - mean) / mean
    near = np.where(abs(t) < 0.01, t, 0)
    series = sum((-near) ** k / (k * (k - 1)) for k in range(2, 9))
    far = (1 + t) * np.log1p(np.maximum(t, -1 + 1e-300), where=t > -1, out=np.zeros_like(t)) - t
    return mean * np.where(abs(t) < 0.01, series, far)


def log_chance(x: np.ndarray, good: np.ndarray, bad: np.ndarray, take: np.ndarray) -> np.ndarray:
    """Log-probability that ``take`` draws without replacement hold ``x`` good ones.

    The four counts of the table are compared with their means, so sizes beyond 10**9 lose no precision.
    """
    total = good + bad
    cells = [(x, good, take), (good - x, good, total - take), (take - x, bad, take), (bad - take + x, bad, total - take)]
    margins = _rest(good) + _rest(bad) + _rest(take) + _rest(total - take) - _rest(total)
    return margins - sum(_deviance(n.astype(float), side * (part / total)) + _rest(n) for n, side, part in cells)


def hypergeometric(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, take: np.ndarray) -> np.ndarray:
    """Good ones among ``take`` draws without replacement, for arrays of any sizes, by exact rejection.

    Log-concave laws lie below a flat top of the mode's height with exponential tails.
    """
    low, high = np.maximum(0, take - bad), np.minimum(good, take)
    out, open_ = low.copy(), np.flatnonzero(low < high)
    mode = ((take + 1).astype(object) * (good + 1) // (good + bad + 2)).astype(np.int64)
    top = np.zeros(len(out))
    top[open_] = log_chance(*(v[open_] for v in (mode, good, bad, take)))
    while len(open_):
        peak, n = np.exp(top[open_]), len(open_)
        width = 1 + peak / 2
        flat = rng.random(n) <= width / (1 + width)
        far = np.where(flat, rng.random(n) * width, width + rng.exponential(size=n)) / peak
        x = mode[open_] + np.where(rng.random(n) < 0.5, -1, 1) * np.rint(far).astype(np.int64)
        inside = np.flatnonzero((x >= low[open_]) & (x <= high[open_]))
        at = open_[inside]
        bound = np.log(rng.random(len(at))) + np.minimum(0, (width - peak * far)[inside])
        taken = bound <= log_chance(x[inside], good[at], bad[at], take[at]) - top[at]
        out[at[taken]] = x[inside[taken]]
        open_ = np.setdiff1d(open_, at[taken], assume_unique=True)
    return out


def draw(rng: np.random.Generator, sizes: np.ndarray, take: int) -> np.ndarray:
    """How many of ``take`` rows, drawn without replacement, come from each block of ``sizes`` rows.

    The blocks are halved again and again, and each half gets its hypergeometric share.
    """
    levels = [np.concatenate([sizes, np.zeros((1 << max(len(sizes) - 1, 0).bit_length()) - len(sizes), np.int64)])]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    counts = np.array([take], np.int64)
    for level in levels[-2::-1]:
        left = hypergeometric(rng, level[::2], level[1::2], counts)
        counts = np.column_stack([left, counts - left]).ravel()
    return counts[:len(sizes)]


def sent(rows: np.ndarray, blocks: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """One row of the communication matrix: rows that ``partition`` sends to each block."""
    before, low, high = np.concatenate([[0], np.cumsum(rows)]), 0, len(rows)
    while high - low > 1:
        middle = (low + high) // 2
        upper = draw(np.random.default_rng([seed, low, high]), blocks, int(before[high] - before[middle]))
        low, high, blocks = (middle, high, upper) if partition >= middle else (low, middle, blocks - upper)
    return blocks


def even_sizes(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)


def shuffle_into_shards(docs: DataFrame, shards: int = 16, rows_per_block: int = 20_000, seed: int = 1) -> DataFrame:
    """``docs`` with ``shard`` (0 .. shards - 1) and ``slot``, the row's place in its shard from 0.

    Shard sizes differ by one row at most. Every row is placed, whatever it holds: nulls and
    repeated rows are rows like others. An empty table stays empty. The rows are first written to
    the shared work folder with their partition and place, so a repeated task deals them out alike.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    placed = written(docs.withColumn("_at", F.monotonically_increasing_id()), "rows-to-shard")
    partition = F.shiftright("_at", 33)
    counted = placed.groupBy(partition.alias("partition")).count().orderBy("partition").toPandas()
    rows, numbers = counted["count"].to_numpy(dtype=np.int64), counted["partition"].to_numpy(dtype=np.int64)
    sizes = even_sizes(int(rows.sum()), shards)
    cuts = [even_sizes(int(s), max(1, -(-int(s) // rows_per_block))) for s in sizes]
    blocks = np.concatenate(cuts)
    shard_of = np.repeat(np.arange(shards), [len(c) for c in cuts])
    first = np.concatenate([np.cumsum(c) - c for c in cuts])

    dealt: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # of the partition in hand

    @F.arrow_udf("struct<block: int, shard: int, first: long, turn: long>")
    def deal(at: pa.Array) -> pa.Array:
        at = at.to_numpy()
        block, turn = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for number in np.unique(at >> 33).tolist():
            if number not in dealt:
                k = int(np.searchsorted(numbers, number))
                rng = np.random.default_rng([seed, 0, 0, k])
                to = rng.permutation(np.repeat(np.arange(len(blocks), dtype=np.int32), sent(rows, blocks, k, seed)))
                dealt.clear()
                dealt[number] = to, rng.integers(0, 2**63, len(to))
            to, key = dealt[number]
            own = at >> 33 == number
            block[own], turn[own] = to[at[own] & (1 << 33) - 1], key[at[own] & (1 << 33) - 1]
        return pa.StructArray.from_arrays([pa.array(block, pa.int32()), pa.array(shard_of[block], pa.int32()), pa.array(first[block]), pa.array(turn)],
                                          names=["block", "shard", "first", "turn"])

    order = Window.partitionBy("_to.block").orderBy("_to.turn", "_at")
    return (placed.withColumn("_to", deal("_at"))
            .withColumn("_place", F.row_number().over(order))
            .withColumns({"shard": F.col("_to.shard"), "slot": F.col("_to.first") + F.col("_place") - 1}).drop("_at", "_to", "_place"))
