"""Byte-level BPE encoding and decoding with an index from pairs to their occurrences.

Every distinct word of a batch is encoded once, together with all others: an index maps each pair
of neighbouring symbols to all its positions, active ranks are applied in ascending order, and a
merge changes only the lists of the pairs beside it. In a trained vocabulary a merged symbol only
takes part in later merges, so this order gives what merging word by word gives.

Token ids are held as little-endian unsigned 32-bit integers in one binary value per text.
"""

from __future__ import annotations

import heapq
import json
import os
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BATCH_BYTES = 4 << 20
KNOWN = 150_000
LONGEST = 64


class Memory(dict):
    """Results of ``work`` by text, at most ``KNOWN`` of them and only for texts of up to ``LONGEST`` characters."""

    def __init__(self, work: Callable | None = None):
        super().__init__()
        self.work = work

    def __missing__(self, text: str):
        found = self.work(text)
        self.keep({text: found})
        return found

    def keep(self, found: dict) -> None:
        if len(self) + len(found) > KNOWN:
            self.clear()
        self.update((text, x) for text, x in found.items() if len(text) <= LONGEST)


_kept: dict[str, object] = {}


def kept_for_tasks(key: str, make: Callable):
    """``make()``, which stays in this Python worker for later tasks that ask for ``key``; another key replaces it."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


class Vocabulary(NamedTuple):
    """Merge pairs ``left << 32 | right`` in ascending order with their ranks, and each token's bytes."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    left: np.ndarray
    right: np.ndarray
    tokens: list[bytes]
    byte_ids: np.ndarray
    special: dict[str, int]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the ``tokenizer.json`` format."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids, to_byte = content["model"]["vocab"], byte_characters()
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        tokens[i] = bytes(to_byte[c] for c in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    left, right = (np.array([ids[m[k]] for m in merges], np.int64) for k in (0, 1))
    pairs = left << 32 | right
    order = np.argsort(pairs)
    byte_ids = np.zeros(256, np.int64)
    for character, b in to_byte.items():
        byte_ids[b] = ids[character]
    return Vocabulary(pairs[order], order, np.array([ids[a + b] for a, b in merges], np.int64), left, right, tokens, byte_ids, special)


def _ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rank of each pair; -1 for pairs without a merge, and for pairs across a word's end."""
    key = left << 32 | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
    return np.where((vocabulary.pairs[at] == key) & (left >= 0) & (right >= 0), vocabulary.ranks[at], -1)


def _listed(occurrences: dict[int, list[np.ndarray]], active: list[int], ranks: np.ndarray, positions: np.ndarray) -> None:
    """Add positions to the lists of their pairs' ranks; new ranks become active."""
    positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
    if not len(ranks):
        return
    order = np.argsort(ranks, kind="stable")
    ranks, positions = ranks[order], positions[order]
    cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
    for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
        if rank not in occurrences:
            occurrences[rank] = []
            heapq.heappush(active, rank)
        occurrences[rank].append(positions[a:b])


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each piece, encoded together through one index of pair occurrences."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(lengths + 1)
    # Pieces lie one after the other with an end mark of -1 before, between and after them.
    symbol = np.full(len(data) + len(pieces) + 1, -1, np.int64)
    inner = np.ones(len(symbol), bool)
    inner[0] = inner[ends] = False
    symbol[inner] = vocabulary.byte_ids[data]
    after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
    occurrences: dict[int, list[np.ndarray]] = {}
    active: list[int] = []
    _listed(occurrences, active, _ranks(vocabulary, symbol[:-1], symbol[1:]), np.arange(len(symbol) - 1))
    while active:
        rank = heapq.heappop(active)
        lists = occurrences.pop(rank)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = at[symbol[at] == left]
        at = at[symbol[after[at]] == right]
        if left == right and len(at) > 1:  # in a run of equal symbols every other pair is merged, from the left
            at = np.unique(at)
            start = np.concatenate([[True], after[at[:-1]] != at[1:]])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(start, place, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        symbol[at], symbol[gone] = vocabulary.merged[rank], -2
        after[at] = after[gone]
        before[after[at]] = at
        previous = before[at]
        beside = np.concatenate([previous, at])
        _listed(occurrences, active, _ranks(vocabulary, symbol[beside], symbol[after[beside]]), beside)
    kept = symbol >= 0
    bounds = np.concatenate([[0], np.cumsum(kept)[ends]]) * 4
    ids = symbol[kept].astype("<u4").tobytes()
    return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


class Encoder:
    """Encodes texts in batches and remembers the ids of words it has met, within fixed bounds.

    A single space between two other signs always begins a piece, so texts are cut there first and
    each distinct unit is split into pieces once.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.units = Memory()
        self.find = regex.compile(PIECE).findall
        self.crowded = regex.compile(r"\s\s|^\s|\s$").search
        self.cut = regex.compile(r"(?<=\S) (?=\S)").split
        names = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({names})").split if names else lambda text: [text]

    def split(self, text: str) -> list[str]:
        """Units of a text without special tokens; all but the first begin with their space."""
        lead = " " if text.startswith(" ") and not text[1:2].isspace() else ""
        text = text[len(lead):]
        head, *tail = self.cut(text) if self.crowded(text) else text.split(" ")
        return [lead + head, *(" " + unit for unit in tail)]

    def parts(self, text: str) -> list[str]:
        """Texts between special tokens, with the tokens at odd places."""
        return self.special(text) if any(s in text for s in self.vocabulary.special) else [text]

    def encode(self, texts: list[str]) -> list[bytes]:
        new = set()
        for text in texts:
            for part in self.parts(text)[::2]:
                new.update(u for u in self.split(part) if u not in self.units)
        units = {u: self.find(u) for u in new}
        pieces = list({p for found in units.values() for p in found})
        of_piece = dict(zip(pieces, encode_pieces([p.encode() for p in pieces], self.vocabulary))).__getitem__
        fresh = {u: b"".join(map(of_piece, found)) for u, found in units.items()}
        known = self.units.get
        out = []
        for text in texts:
            ids = []
            for k, part in enumerate(self.parts(text)):
                if k % 2:
                    ids.append(np.array([self.vocabulary.special[part]], "<u4").tobytes())
                else:
                    ids += [fresh[u] if u in fresh else known(u) for u in self.split(part)]
            out.append(b"".join(ids))
        self.units.keep(fresh)
        return out


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts of about ``BATCH_BYTES`` characters; nulls become empty, and no text is cut."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= BATCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def decode_ids(ids: bytes, vocabulary: Vocabulary) -> str:
    """The text that token ids stand for; bytes that are not UTF-8 become U+FFFD."""
    return b"".join(map(vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def coded_slices(batches: Iterator[pa.Array], encoder: Encoder, decoded: bool) -> Iterator[pa.Array]:
    """Ids and decoded texts, slice by slice, so that memory does not depend on the size of a batch."""
    for batch in batches:
        for texts in slices(batch):
            ids = encoder.encode(texts)
            back = [decode_ids(x, encoder.vocabulary) for x in ids] if decoded else [None] * len(ids)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(back, pa.string())], names=["ids", "decoded"])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", output: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text; null and empty texts have none.

    With ``decoded``, the text decoded from the ids is added under that name in the same step.
    Special tokens written out in a text are encoded as such. Columns of these names are replaced.
    """
    key = uuid.uuid4().hex

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_for_tasks(key, lambda: Encoder(vocabulary))
        yield from coded_slices(batches, encoder, decoded is not None)

    both = docs.select("*", coded(F.col(text).cast("string")).alias("_coded_text"))
    columns = {output: F.col("_coded_text.ids")} | ({decoded: F.col("_coded_text.decoded")} if decoded else {})
    return both.withColumns(columns).drop("_coded_text")


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the text that token ids stand for; bytes that are not UTF-8 become U+FFFD."""
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([decode_ids(x.as_py() or b"", vocabulary) for x in batch], pa.string())

    return docs.withColumn(output, texts(F.col(ids)))


def default_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> Vocabulary:
    """The vocabulary ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
