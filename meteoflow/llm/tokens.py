"""Byte-pair token ids of whole texts."""

from __future__ import annotations

import base64
from array import array

import tiktoken

#: How a text falls into parts before pairs are merged; belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class ByteBpe:
    """Encoder for a vocabulary file of `base64(token) rank` lines."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit integers, four bytes each.

        `<|endoftext|>` in a text is the special token after the last rank.
        """
        ids = self._bpe.encode(text, allowed_special="all") if END_OF_TEXT in text else self._bpe.encode_ordinary(text)
        return array("I", ids).tobytes()
