"""Secrets in texts: fixed patterns, and strings that look more random than ordinary identifiers.

Two Markov models of characters are trained on labelled samples, one on random strings and one on
ordinary identifiers. The first starts from letters that are all equally likely, so it also works
where no text holds a known secret. A long word whose log-likelihood ratio per character favours the first model
is reported as ``random``. Everything runs as column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import let, lookup, running

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LETTER = r"[A-Za-z0-9+/_=-]"
WORD = LETTER + r"{20,}"
KINDS = ("assign", "access", "hex", "random")
FIRST, LETTERS = 32, 96  # printable ASCII; other characters count as the last one
SCALE = 12
PRIOR = 20
BLOCK = 4096
START = 10  # times that the random model has seen each letter before any sample


def matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost matches as an array of ``start``, ``end`` (code points from 0, end exclusive) and ``value``.

    The text between matches and the matches themselves give all positions.
    """
    regex = F.lit(pattern)
    found = F.arrays_zip(F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, regex, F.lit(value_group)).alias("value"),
                         F.split(text, pattern, -1).alias("gap"))
    reach = lambda m: F.transform(m, lambda x: F.char_length(x["gap"]) + F.char_length(x["whole"]))
    spans = let(F.filter(found, lambda m: m["whole"].isNotNull()), lambda m: let(
        running(reach(m), lambda size, before: size + F.coalesce(before, F.lit(0))),
        lambda ends: F.transform(m, lambda x, i: F.struct((F.get(ends, i) - F.char_length(x["whole"])).alias("start"), F.get(ends, i).alias("end"), x["value"].alias("value")))))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def known_secrets(text: Column) -> dict[str, Column]:
    """Spans of assigned values of six or more characters, access keys and long hexadecimal strings."""
    return {"assign": F.filter(matches(text, ASSIGNED, 2), lambda m: F.length(m["value"]) >= 6),
            "access": matches(text, ACCESS_KEY), "hex": matches(text, HEX)}


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(value, secret)`` from all texts: values of known secrets, and all other words of eight or more characters.

    Long words that mix in capitals or digits are what the models judge, so they are no samples.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(whole.alias("text"), whole.rlike(f"{ASSIGNED}|{ACCESS_KEY}|{HEX}").alias("some"))
    values = F.when(F.col("some"), F.concat(*(F.transform(spans, lambda m: m["value"]) for spans in known_secrets(F.col("text")).values())))
    plain = F.when(F.col("some"), F.regexp_replace(F.regexp_replace(F.regexp_replace("text", ASSIGNED, " "), ACCESS_KEY, " "), HEX, " ")).otherwise(F.col("text"))
    ordinary = F.regexp_extract_all(plain, F.lit(rf"(?<!{LETTER})(?:{LETTER}{{8,19}}|[a-z+/_=-]{{20,}})(?!{LETTER})"), F.lit(0))
    return (texts.select(F.explode(F.array(F.struct(values.alias("values"), F.lit(True).alias("secret")),
                                           F.struct(ordinary.alias("values"), F.lit(False).alias("secret")))).alias("s"))
            .select(F.explode("s.values").alias("value"), "s.secret"))


def _letter(character: Column) -> Column:
    return F.least(F.greatest(F.ascii(character) - FIRST, F.lit(0)), F.lit(LETTERS - 1))


def _steps(value: Column) -> Column:
    """Each character together with the next one, as one number."""
    return let(F.transform(F.split(value, ""), _letter), lambda letters: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(letters) - 1, F.lit(1))),
        lambda i: F.get(letters, i - 1) * LETTERS + F.coalesce(F.get(letters, i), F.lit(0))))


def train_ratio(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of all character steps, from ``samples (value, secret)``.

    Only counts by step and label reach the driver, at most ``2 * LETTERS ** 2``. With no ordinary
    samples all ratios are zero, and no word is called random.
    """
    counts = np.zeros((2, LETTERS * LETTERS))
    for row in (samples.where("length(value) > 1 AND secret IS NOT NULL").select("secret", F.explode(_steps(F.col("value"))).alias("step"))
                .groupBy("secret", "step").count().collect()):
        counts[int(row.secret), row.step] = row["count"]
    if not counts[0].any():
        return np.zeros(LETTERS * LETTERS)
    steps = counts.reshape(2, LETTERS, LETTERS)
    single = steps.sum(axis=1, keepdims=True) + 0.5
    single[1, 0, [k for k in range(LETTERS) if re.match(LETTER, chr(FIRST + k))]] += START
    # A character seldom seen before another falls back on how common the other is.
    chance = np.log((steps + PRIOR * single / single.sum(axis=2, keepdims=True)) / (steps.sum(axis=2, keepdims=True) + PRIOR))
    return (chance[1] - chance[0]).ravel()


def random_words(text: Column, ratios: np.ndarray, cut: float = 0.5) -> Column:
    """Spans of long words whose mean log-likelihood ratio per step exceeds ``cut``."""
    read = lookup(F.lit(bytearray((np.clip(np.round(ratios * SCALE), -63, 63) + 64).astype(np.uint8).tobytes())))
    total = lambda value: F.aggregate(_steps(value), F.lit(0), lambda a, step: a + read(step) - 64)
    return F.filter(matches(text, WORD), lambda m: total(m["value"]) > cut * SCALE * (F.length(m["value"]) - 1))


def find_secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text", output: str = "secrets") -> DataFrame:
    """``docs`` with an array of ``(start, kind, end)`` for all secrets, by start and kind.

    ``kind`` is the position in ``KINDS``. Random words are sought outside the known secrets, so what
    is left of a word beside one is judged by itself.
    Null and empty texts have no secrets. A column named ``output`` is replaced.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))

    def numbered(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    known = F.array_sort(F.concat(*(numbered(spans, k) for k, spans in enumerate(known_secrets(whole).values()))))
    spans = let(known, lambda base: F.concat(base, numbered(random_words(_covered(whole, base), ratios), len(KINDS) - 1)))
    return docs.withColumn(output, F.array_sort(spans))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _replaced(text: Column, spans: Column, fill: Callable[[Column, Column, Column], Column]) -> Column:
    """``text`` with ``fill(start, end, covered)`` for each of the sorted spans, ``covered`` being where earlier spans end.

    The text is cut into blocks first, so that each part is found without reading the text from its start.
    """
    def rebuilt(blocks: Column, ends: Column) -> Column:
        def part(begin: Column, end: Column) -> Column:
            first, last = (F.floor(x / BLOCK).cast("int") for x in (begin, end))
            near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return F.when(end > begin, F.substring(near, begin - first * BLOCK + 1, end - begin)).otherwise("")

        covered = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        parts = F.transform(spans, lambda s, i: F.concat(part(covered(i), s["start"]), fill(s["start"], s["end"], covered(i))))
        return F.concat(F.array_join(parts, ""), part(covered(F.size(ends)), F.char_length(text)))

    furthest = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, let(cut, lambda blocks: let(furthest, lambda ends: rebuilt(blocks, ends)))).otherwise(text)


def _covered(text: Column, spans: Column) -> Column:
    """``text`` with a space for each character of a span."""
    return _replaced(text, spans, lambda start, end, covered: F.repeat(F.lit(" "), end - F.greatest(start, covered)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one."""
    return _replaced(text, spans, lambda start, end, covered: F.when((start >= covered), F.lit(mark)).otherwise(""))
