"""Tokens of two tokenizers aligned within each text, with how often their links recur in the corpus.

Both tokenizations cover the same bytes. Where tokens of both end at one byte, a group ends. Groups
are found on the arrays of token ends: at the current shift between the two indices, ever longer
stretches are compared until one differs, which jumps over all tokens that pair up one to one. The
irregular group that follows is walked token by token up to the next common end, and gives the new
shift. All pairs of tokens within a group are linked.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import compress
from operator import ne
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from .bpe import kept_for_tasks
from .prefix_bpe import piece_bytes
from .ranks import RankEncoder
from .tables import written
from .words import chunks

SCHEMA = "struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups: string, links: array<long>, times: array<long>>"
FREQUENT = 1 << 17


NEAR = 16
SMALL = 8


def stretch(a: list[int], b: list[int], i: int, j: int) -> int:
    """How many ends from ``a[i]`` and ``b[j]`` on are equal, by doubling the compared length and then halving it."""
    step, same, most = NEAR, 0, min(len(a) - i, len(b) - j)
    while same < most and a[i + same:i + same + step] == b[j + same:j + same + step]:
        same += step
        step *= 2
    same = min(same, most)
    while step > 1:
        step //= 2
        if same + step <= most and a[i + same:i + same + step] == b[j + same:j + same + step]:
            same += step
    return same


def irregular_groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Groups ``a[i:k], b[j:m]`` other than one to one, for ascending ends whose last ones are equal.

    Most stretches are short, so the first ``NEAR`` ends of each are compared one by one.
    """
    i = j = 0
    while i < len(a):
        same = next(compress(range(NEAR), map(ne, a[i:i + NEAR], b[j:j + NEAR])), None)
        if same is None:
            same = stretch(a, b, i, j)
        i, j = i + same, j + same
        if i == len(a):
            return
        k, m = i, j
        end_a, end_b = a[k], b[m]
        while end_a != end_b:
            if end_a < end_b:
                k += 1
                end_a = a[k]
            else:
                m += 1
                end_b = b[m]
        yield i, k + 1, j, m + 1
        i, j = k + 1, m + 1


class Aligned(NamedTuple):
    """Token ids and the first token of each group, for both tokenizations of one text."""

    a: np.ndarray
    b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray


NOTHING = Aligned(*(np.zeros(0, np.int64) for _ in range(4)))


def sizes(x: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each group has, for both tokenizations."""
    return tuple(np.concatenate([first[1:], [len(ids)]]) - first for ids, first in ((x.a, x.first_a), (x.b, x.first_b)))


def firsts(inner: list[int], n: int) -> np.ndarray:
    """The numbers below ``n`` that are not ``inner``."""
    first = np.ones(n, bool)
    first[inner] = False
    return np.flatnonzero(first)


class Aligner:
    """Encodes texts by token ranks (a) and a piece model (b) and aligns them; a also gets the space that b puts before a text."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.encode_a = RankEncoder(ranks).encode
        processor = SentencePieceProcessor(model_proto=model)
        self.encode_b = processor.encode_as_numpy
        self.tokens_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens_a[i] = token
        self.tokens_b = piece_bytes(processor)
        self.bytes_a, self.bytes_b = (np.array(t, object) for t in (self.tokens_a, self.tokens_b))
        self.size_a, self.size_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self.tokens_a, self.tokens_b))
        # Each id as written inside a group and at its end.
        self.names = np.array([f"{i}{sign}" for tokens, signs in ((self.tokens_a, ",|"), (self.tokens_b, ",;")) for sign in signs for i in range(len(tokens))], object)

    def align(self, text: str) -> Aligned:
        """The alignment of a text; an empty one for an empty text and where the tokens' bytes are not the text's."""
        a, b = (np.array(ids, np.int64) for ids in (self.encode_a(" " + text), self.encode_b(text)))
        whole = (" " + text).encode()
        if not text or any(b"".join(tokens[ids].tolist()) != whole for tokens, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            return NOTHING
        inner_a, inner_b = [], []
        for i, k, j, m in irregular_groups(np.cumsum(self.size_a[a]).tolist(), np.cumsum(self.size_b[b]).tolist()):
            inner_a += range(i + 1, k)
            inner_b += range(j + 1, m)
        return Aligned(a, b, firsts(inner_a, len(a)), firsts(inner_b, len(b)))

    def written_groups(self, x: Aligned) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group."""
        if not len(x.a):
            return ""
        n_a, n_b = sizes(x)
        last_a, last_b = x.first_a + n_a - 1, x.first_b + n_b - 1
        a, b = x.a.copy(), x.b + 2 * len(self.tokens_a)
        a[last_a] += len(self.tokens_a)
        b[last_b] += len(self.tokens_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(x.first_b, n_a)] = a
        order[np.arange(len(b)) + np.repeat(last_a + 1, n_b)] = b
        return "".join(self.names[order].tolist())[:-1]


def links(x: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked id pairs ``a << 32 | b`` and how often each is linked.

    Ids that recur within a group are counted first if a group is not ``SMALL``, so long runs of few tokens stay small.
    """
    if not len(x.a):
        return x.a, x.a
    n_a, n_b = sizes(x)
    single = (n_a == 1) & (n_b == 1)
    sides = []
    for ids, n in ((x.a, n_a), (x.b, n_b)):
        several = np.repeat(~single, n)
        key = np.repeat(np.arange(len(n)), n)[several] << 32 | ids[several]
        key, times = np.unique(key, return_counts=True) if n.max() > SMALL else (key, np.ones(len(key), np.int64))
        sides.append((key >> 32, key & 0xFFFFFFFF, times))
    (group_a, a, times_a), (group_b, b, times_b) = sides
    begin, end = np.searchsorted(group_b, group_a, "left"), np.searchsorted(group_b, group_a, "right")
    left = np.repeat(np.arange(len(a)), end - begin)
    right = np.arange(len(left)) - np.repeat(np.cumsum(end - begin) - end, end - begin)
    pairs = np.concatenate([x.a[x.first_a[single]] << 32 | x.b[x.first_b[single]], a[left] << 32 | b[right]])
    times = np.concatenate([np.ones(len(pairs) - len(left), np.int64), times_a[left] * times_b[right]])
    order = np.argsort(pairs)
    pairs = pairs[order]
    new = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    return pairs[new], np.add.reduceat(times[order], new)


def align(docs: DataFrame, ranks: dict[bytes, int], model: bytes, text: str = "text", output: str = "alignment") -> DataFrame:
    """``docs`` with the alignment of each whole text: numbers of tokens, groups and links, the groups' ids, and distinct links.

    ``ranks`` are a byte-level vocabulary, ``model`` is the content of a piece model. Null and empty
    texts have no tokens, nor do texts that either tokenizer changes. Special tokens written out in a
    text are plain text. A column named ``output`` is replaced.
    """
    key = uuid.uuid4().hex
    docs = docs.drop(output).withColumn(text, F.col(text).cast("string"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_for_tasks(key, lambda: Aligner(ranks, model))
        for batch in batches:
            for part in chunks(batch, text):
                counts, groups, found = [], [], []
                for value in part.column(text):
                    x = aligner.align(value.as_py() or "")
                    found.append(links(x))
                    counts.append((len(x.a), len(x.b), len(x.first_a), int(found[-1][1].sum())))
                    groups.append(aligner.written_groups(x))
                ends = pa.array(np.cumsum([0, *(len(pairs) for pairs, _ in found)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in zip(*found)]
                new = pa.StructArray.from_arrays([*map(pa.array, np.array(counts, np.int64).T), pa.array(groups, pa.string()), *lists],
                                                 names=["n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])
                yield pa.RecordBatch.from_arrays([*part.columns, new], names=[*part.schema.names, output])

    return docs.mapInArrow(aligned, StructType([*docs.schema.fields, StructField(output, DataType.fromDDL(SCHEMA))]))


def read_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """The content of the piece model ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def score_links(aligned: DataFrame, links: str = "links", times: str = "times") -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its links.

    A pair of ids counts the rows that hold it linked. ``n_best`` is the number of links whose count
    is the highest of all pairs with their first id, ties included; ``count_sum`` adds up the counts
    of all links. Rows without links have zeros.

    Pairs in at least one of ``FREQUENT`` of all entries are at most that many, so they are sent to
    every task; only entries of rarer pairs are shuffled to their counts.
    """
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    entry = rows.select("_row", F.explode(F.arrays_zip(F.col(links).alias("pair"), F.col(times).alias("times"))).alias("e")).select("_row", "e.pair", "e.times")
    counts = written(rows.select(F.explode(links).alias("pair")).groupBy("pair").count(), "link-counts")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("count").alias("highest"))
    judged = written(counts.join(highest, F.shiftright("pair", 32) == F.col("id")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "link-scores")
    often = F.col("count") * FREQUENT >= (judged.agg(F.sum("count")).first()[0] or 0)
    scored = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    near = entry.join(F.broadcast(judged.where(often)), "pair", "left")
    usual = near.where("count IS NOT NULL").groupBy("_row").agg(*scored)
    rare = near.where("count IS NULL").select("_row", "pair", "times").join(judged.where(~often), "pair").groupBy("_row").agg(*scored)
    sums = usual.union(rare).groupBy("_row").agg(F.sum("n_best").alias("_best"), F.sum("count_sum").alias("_sum"))
    found = rows.drop(links, times, "n_best", "count_sum").join(sums, "_row", "left")
    return found.withColumns({"n_best": F.coalesce("_best", F.lit(0)), "count_sum": F.coalesce("_sum", F.lit(0))}).drop("_row", "_best", "_sum")
