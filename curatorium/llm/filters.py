"""How quality filters interact: what each removes in every order, and its Shapley share of all removals.

Rows are counted by the set of filters they fail. From these counts come the removals of every
coalition of filters, and all else is arithmetic on them: a step removes what its coalition removes
beyond the one before. The Shapley values are the exact solution of a constrained least-squares
problem: additive shares fitted to all coalitions under the Shapley kernel, which must add up to
the removals of all filters together.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import written

NAMES = "ABCDE"
COUNTS = ("rows", "good", "toxic")
SPACES = r"[\x20\x09-\x0D]+"


def shapley_weights(n: int) -> list[list[Fraction]]:
    """For each of ``n`` players, the weight of every coalition's worth (by bit mask) in its Shapley value.

    Solves the normal equations of the kernel-weighted fit, with a multiplier for the condition
    that the shares add up, for all right-hand sides at once.
    """
    every = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + every + 1) for _ in range(n + 1)]  # unknowns and multiplier, then one column a coalition
    for mask in range(1, every):
        size = mask.bit_count()
        kernel = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if mask >> i & 1]
        for i in members:
            rows[i][n + 1 + mask] += kernel
            for j in members:
                rows[i][j] += kernel
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + every] = Fraction(1)
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [row[n + 1:] for row in rows[:n]]


def failures(text: Column) -> list[Column]:
    """Whether a text fails: under 200 words; under half of them distinct; over 3 % capitals A-Z; any of ``#$%&*|``."""
    words = F.array_remove(F.split(text, SPACES), "")
    n_words = F.size(words)
    return [n_words < 200, 100 * F.size(F.array_distinct(words)) < 50 * n_words,
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text), text.rlike(r"[#$%&*|]")]


def failed_rows(docs: DataFrame, labels: DataFrame, part: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Numbers of rows ``(part, failed, rows, good, toxic)`` by part and the bit mask of failed filters.

    The last filter removes copies: rows whose text a row with a smaller key has too. A row without a
    key is neither a copy nor an original. All rows are first counted as copies and the first row of
    each text is then counted back, so no group of copies ever meets in one task.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    mask = sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(failures(F.col("whole")))), F.lit(0))
    measured = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), whole.alias("whole"))
                .select("key", "part", mask.alias("failed"), F.unhex(F.sha2(F.col("whole").cast("binary"), 256)).alias("digest")))
    marks = labels.groupBy(F.col(key).alias("key")).agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    rows = written(measured.join(marks, "key", "left").fillna(0, ["good", "toxic"]), "failed-filters")
    rank = F.rank().over(Window.partitionBy("digest").orderBy("key"))
    first = rows.where("key IS NOT NULL").withColumn("rank", rank).where("rank = 1").drop("rank").union(rows.where("key IS NULL"))
    count = lambda found: found.groupBy("part", "failed").agg(F.count("*").alias("rows"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    copy = F.lit(1 << len(NAMES) - 1)
    counted = count(first)
    signed = count(rows).withColumn("failed", F.col("failed") + copy).union(counted).union(
        counted.select("part", F.col("failed") + copy, *(-F.col(c) for c in COUNTS)))
    return signed.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in COUNTS))


def audit(failed: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``failed (part, failed, rows, good, toxic)``.

    ``shapley`` is the filter's number of removals added up over all orders. An empty table has no
    parts and gives no rows.
    """
    n, every = len(NAMES), (1 << len(NAMES)) - 1
    lost = lambda c: F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(c)).otherwise(0)) for s in range(every + 1))).alias(c)
    coalitions = failed.groupBy("part").agg(F.sum("rows").alias("total"), *map(lost, COUNTS))
    share = [sum((F.get("rows", F.lit(s)) * int(w * factorial(n)) for s, w in enumerate(row)), F.lit(0)) for row in shapley_weights(n)]
    orders = F.array(*(F.lit("".join(p)) for p in permutations(NAMES)))
    steps = (coalitions.withColumn("shares", F.array(*share)).withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))))
    place = lambda letter: F.ascii(letter) - ord(NAMES[0])
    bits = F.transform(F.split("filter_order", ""), lambda letter: F.pow(F.lit(2), place(letter)).cast("int"))
    before = F.aggregate(F.slice(bits, 1, F.col("step") - 1), F.lit(0), lambda a, b: a + b)
    steps = steps.withColumns({"before": before, "own": F.get(bits, F.col("step") - 1), "at": place(F.substring("filter_order", F.col("step"), F.lit(1)))})
    after = F.col("before") + F.col("own")
    gone = lambda c: F.get(c, after) - F.get(c, F.col("before"))
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("rows", after)).alias("kept"), gone("rows").alias("removed"),
        (F.get("rows", F.col("own")) - gone("rows")).alias("redundant"), (F.get("rows", F.lit(every)) - F.get("rows", every - F.col("own"))).alias("unique_fails"),
        gone("good").alias("good_lost"), gone("toxic").alias("toxic_lost"), F.get("shares", F.col("at")).alias("shapley"))
