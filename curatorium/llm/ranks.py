"""Byte-level BPE by a file of token ranks, through the tiktoken library, for texts of any kind."""

from __future__ import annotations

import base64
import os
import re

import tiktoken

# The split pattern that belongs to the rank files, and the white space it knows.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = "\t-\r \x85\xa0  -     　"
LONG_RUN = 100_000


def read_ranks(name: str = "byte_bpe_50k", folder: str | None = None) -> dict[bytes, int]:
    """Tokens with their ranks, from ``name`` in ``folder`` (by default the one that ``TOKENIZER_DIR`` names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class RankEncoder:
    """Token ids of whole texts. Special tokens written out in a text are plain text.

    The library's pattern search fails on very long white space. Such a run is one piece but for a
    last character before other text, so it is taken out and encoded as a piece of its own.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.usual, self.piece = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
                                  for pattern in (PATTERN, r"[\s\S]+"))
        self.runs = re.compile(f"[{WHITE}]{{{LONG_RUN},}}(?![^{WHITE}])|[{WHITE}]{{{LONG_RUN},}}(?=[{WHITE}])").finditer

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_RUN:
            return self.usual(text)
        ids, at = [], 0
        for run in self.runs(text):
            ids += self.usual(text[at:run.start()]) + self.piece(run[0])
            at = run.end()
        return ids + self.usual(text[at:])
