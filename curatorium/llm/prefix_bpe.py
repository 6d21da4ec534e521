"""BPE over scored pieces, encoded through a table of each prefix's last token.

The tokens of a text's prefix are those of a shorter prefix and one last token, and two tokens can
stand side by side exactly if their joined text splits into them again. So the last token of every
prefix is the one match of an automaton over all pieces that fits the token before it. The ids are
then read from the end of the text backwards. The work grows with the text's length, however long
its words are.

Spaces are written as U+2581 and one is put before each text. A character without a piece becomes
one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import codecs
import os
import uuid
from array import array
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import Memory, kept_for_tasks, slices

SPACE = "▁"
KNOWN_PAIRS = 500_000
NEVER = float("-inf")
# Ways to cut texts, the finest first: letters and other signs, each with the spaces before them; words; not at all.
UNITS = [regex.compile(pattern, regex.DOTALL).findall for pattern in (
    rf"{SPACE}*\p{{L}}+|{SPACE}*[^\p{{L}}{SPACE}]+|{SPACE}+", rf"{SPACE}*[^{SPACE}]+|{SPACE}+", ".+")]


class Pieces(NamedTuple):
    """Ids and merge scores of all pieces, ids of the 256 bytes, and the bytes each id stands for."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    tokens: list[bytes]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a model stands for in a text."""
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
    tokens[model.unk_id()] = " ⁇ ".encode()
    return tokens


def read_pieces(path: str) -> Pieces:
    """Read a BPE model with byte tokens that leaves texts as they are but for the space before them."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every, tokens = range(model.get_piece_size()), piece_bytes(model)
    byte_ids = sorted(filter(model.is_byte, every), key=tokens.__getitem__)
    sample = "  ﬁ Å\t ½  x "
    if len(byte_ids) != 256 or model.decode(model.encode(sample)) != sample:
        raise ValueError(f"{path} changes texts or lacks byte tokens")
    plain = {model.id_to_piece(i): i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    return Pieces(plain, {piece: model.get_score(i) for piece, i in plain.items()}, byte_ids, tokens)


class Before(dict):
    """Whether ``piece`` can follow each token; tried once for each."""

    def __init__(self, piece: str, scores: dict[str, float]):
        super().__init__()
        self.piece, self.scores = piece, scores

    def __missing__(self, token: str) -> bool:
        """Merge the characters of both by score, the leftmost first, and see whether just these two are left."""
        parts, score = [*token, *self.piece], self.scores.get
        found = [score(a + b, NEVER) for a, b in pairwise(parts)]
        while found and (best := max(found)) > NEVER:
            k = found.index(best)
            parts[k] += parts.pop(k + 1)
            del found[k]
            if k:
                found[k - 1] = score(parts[k - 1] + parts[k], NEVER)
            if k < len(found):
                found[k] = score(parts[k] + parts[k + 1], NEVER)
        self[token] = parts == ([token, self.piece] if token else [self.piece])
        return self[token]


class PrefixEncoder:
    """Encodes texts unit by unit and remembers units it has met; they are cut where no piece reaches across."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.units = Memory(self.encode_unit)
        self.cut = next(cut for cut in UNITS if all(len(cut(piece)) == 1 for piece in pieces.ids))
        self.before = [Before(piece, pieces.scores) for piece in pieces.ids if len(piece) > 1]
        self.automaton = ahocorasick.Automaton()
        for before in self.before:
            self.automaton.add_word(before.piece, (len(before.piece) - 1, before.piece, before))
        self.automaton.make_automaton()

    def encode_unit(self, unit: str) -> bytes:
        """Ids of a unit, as little-endian 32-bit integers."""
        last = ["", *unit]  # the last token of each prefix: a single character unless a longer piece fits
        for end, (back, piece, fits) in self.automaton.iter(unit):
            if fits[last[end - back]]:
                last[end + 1] = piece
        ids, at, known = [], len(unit), self.pieces.ids
        while at:
            token = last[at]
            if token in known:
                ids.append(known[token])
            else:
                ids += [self.pieces.byte_ids[b] for b in reversed(token.encode())]
            at -= len(token)
        return array("i", reversed(ids)).tobytes()

    def forget(self) -> None:
        """Drop tried neighbours once there are many."""
        if sum(map(len, self.before)) > KNOWN_PAIRS:
            for before in self.before:
                before.clear()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        return b"".join(map(self.units.__getitem__, self.cut(SPACE + text.replace(" ", SPACE)))) if text else b""


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each-byte", _each_byte)


def decode_ids(ids: list[int], pieces: Pieces) -> str:
    """The text that token ids stand for, without the space put before it; each byte that is not UTF-8 becomes U+FFFD."""
    text = b"".join(map(pieces.tokens.__getitem__, ids))
    return (text if ids[:1] == [pieces.byte_ids[32]] else text.removeprefix(b" ")).decode("utf-8", "each-byte")


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", output: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the token ids of each whole text, and the text decoded from them again.

    Null and empty texts have no tokens and decode to an empty text. Columns named ``output`` or
    ``decoded`` are replaced.
    """
    key = uuid.uuid4().hex

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_for_tasks(key, lambda: PrefixEncoder(pieces))
        for batch in batches:
            ids, back = [], []
            for texts in slices(batch):
                encoder.forget()
                ids += map(encoder.encode, texts)
                back += (decode_ids(np.frombuffer(x, "<i4").tolist(), pieces) for x in ids[len(back):])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.StructArray.from_arrays([lists, pa.array(back, pa.string())], names=["ids", "decoded"])

    both = docs.select("*", coded(F.col(text).cast("string")).alias("_coded_text"))
    return both.withColumns({output: F.col("_coded_text.ids"), decoded: F.col("_coded_text.decoded")}).drop("_coded_text")


def default_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> Pieces:
    """The model ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return read_pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
