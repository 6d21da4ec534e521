"""Quality rules with cutoffs that limit false rejection, certified on labelled good texts.

For each stratum and measure, a cutoff may reject a share of good texts above ``risk`` only with a
chance below ``error``. The exact binomial tail of the rejections among labelled good texts tests
each cutoff, from the loosest on, and stops at the first failure; such a fixed order needs no
correction within a measure. The error is divided by the number of strata and measures, and the
risk by the number of measures, so both hold for all rules together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from .tables import written
from .words import chunks, windows, words

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
STEPS = 100  # cutoffs are multiples of 1 / STEPS

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_text(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of :func:`measure` for a chunk of texts."""
    n, found = len(texts), words(texts)
    texts = pc.fill_null(texts, "")
    letters = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])  # every byte that begins a character
    hashes, first = windows(found, WINDOW)
    # Rows are part of the key, so only windows of one text are equal.
    order = np.lexsort((hashes, found.row[first]))
    same = (hashes[order][1:] == hashes[order][:-1]) & (found.row[first][order][1:] == found.row[first][order][:-1])
    twice = np.zeros(len(first), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    repeated = np.zeros(len(found.hash), bool)
    for k in range(WINDOW):
        repeated[first[twice] + k] = True
    lines = pc.split_pattern(texts, "\n")
    row, line = pc.list_parent_indices(lines).to_numpy(), pc.list_flatten(lines)
    wordy = pc.match_substring_regex(line, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    code = line.dictionary_encode().indices.to_numpy()[wordy].astype(np.int64)
    keys = np.unique(row[wordy].astype(np.int64) << 32 | code)
    return {"n_words": np.bincount(found.row, minlength=n),
            "word_chars": np.bincount(found.row, letters[found.end] - letters[found.start], n).astype(np.int64),
            "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy().astype(np.int64),
            "n_dup_lines": np.bincount(row[wordy], minlength=n) - np.bincount(keys >> 32, minlength=n),
            "n_repeat_words": np.bincount(found.row[repeated], minlength=n)}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of each whole text and ``base_failed``; a null text counts as empty.

    ``n_dup_lines`` are lines with a word that equal an earlier line; ``n_repeat_words`` are words
    inside a window of five words that the text holds more than once. A text fails outright with
    under 10 words or over 20 % repeated words. Columns of these names are replaced.
    """
    @F.arrow_udf(f"struct<{', '.join(f'{c}: long' for c in COUNTS)}>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [count_text(p["text"]) for p in chunks(pa.RecordBatch.from_arrays([batch], names=["text"]), "text")]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([p[c] for p in parts]) if parts else [], pa.int64()) for c in COUNTS], names=COUNTS)

    return (docs.withColumn("_counts", counts(F.col(text).cast("string")))
            .withColumns({c: F.col(f"_counts.{c}") for c in COUNTS}).drop("_counts")
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))


def ratios() -> dict[str, Column]:
    """The measures that rules limit, each from 0 to 1 and worse when larger."""
    words_ = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbols": F.least(F.lit(1.0), F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
            "duplicate_lines": F.least(F.lit(1.0), 10 * F.col("n_dup_lines") / words_),
            "repeated_words": F.col("n_repeat_words") / words_,
            "long_words": F.least(F.lit(1.0), F.col("word_chars") / words_ / 50)}


@F.pandas_udf(DoubleType())
def binomial_tail(rejected: pd.Series, good: pd.Series, risk: pd.Series) -> pd.Series:
    """The chance of at most ``rejected`` among ``good`` texts if each is rejected with chance ``risk``."""
    def tail(k: int, n: int, p: float) -> float:
        if k >= n * p:  # no evidence for a smaller risk
            return 1.0
        logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
        return min(1.0, math.fsum(map(math.exp, logs)))

    return pd.Series([tail(int(k), int(n), float(p)) for k, n, p in zip(rejected, good, risk)], dtype=float)


def certified_cutoffs(good: DataFrame, stratum: str, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """``(stratum, measure, cutoff)``: the tightest certified cutoff for measured good texts.

    Only counts by stratum, measure and step are gathered. Strata with too few labels for any
    certificate have no row, so no rule rejects there.
    """
    measures = ratios()
    bins = (good.select(F.col(stratum).alias("stratum"), F.explode(F.create_map(*(
        x for name, ratio in measures.items() for x in (F.lit(name), F.ceil(ratio * STEPS).cast("int"))))).alias("measure", "bin"))
        .groupBy("stratum", "measure", "bin").count())
    tests = good.select(F.col(stratum).alias("stratum")).distinct().count() * len(measures)
    steps = bins.select("stratum", "measure").distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(STEPS))).alias("bin"))
    full = steps.join(bins, steps["stratum"].eqNullSafe(bins["stratum"]) & (steps["measure"] == bins["measure"]) & (steps["bin"] == bins["bin"]), "left") \
        .select(steps["stratum"], steps["measure"], steps["bin"], F.coalesce("count", F.lit(0)).alias("count"))
    group = Window.partitionBy("stratum", "measure")
    looser = group.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tested = full.select("stratum", "measure", "bin", (F.sum("count").over(looser) - F.col("count")).alias("rejected"), F.sum("count").over(group).alias("good"))
    tail = binomial_tail("rejected", "good", F.lit(risk / len(measures)))
    passed = tested.withColumn("passed", tail <= error / max(tests, 1)).withColumn("passed", F.min("passed").over(looser))
    return passed.where("passed").groupBy("stratum", "measure").agg((F.min("bin") / STEPS).alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``measured`` with ``kept``: false for a base failure or a measure over its stratum's cutoff."""
    limits = written(cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("_limits")), "cutoffs")
    over = [F.coalesce(F.ceil(ratio * STEPS) > F.round(F.col("_limits")[name] * STEPS), F.lit(False)) for name, ratio in ratios().items()]
    rejected = F.col("base_failed")
    for failed in over:
        rejected = rejected | failed
    return (measured.join(limits, measured[stratum].eqNullSafe(limits["_stratum"]), "left")
            .withColumn("kept", ~rejected).drop("_stratum", "_limits"))
