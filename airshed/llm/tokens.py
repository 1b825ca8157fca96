"""Byte-level BPE token ids of whole texts, with a cache of the pieces between spaces."""

from __future__ import annotations

import base64
import os
import re
from array import array

import tiktoken

#: In a text this stands for the id after those of the rank file.
END_OF_TEXT = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 400_000


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``, read on the driver so that workers need no file of their own."""
    with open(path, "rb") as file:
        return file.read()


def default_folder() -> str:
    """The folder that holds the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


class Encoder(dict):
    """Ids as little-endian unsigned 32-bit bytes.

    The split pattern always cuts before a space that precedes something else than white
    space, so a text's ids are those of its pieces, each with the space before it.  Words
    recur, and most pieces come from the cache, which is emptied when it is full.
    """

    def __init__(self, ranks: bytes):
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.end_of_text = array("I", [len(vocabulary)]).tobytes()
        self._plain = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        self[piece] = ids = array("I", self._plain(" " + piece)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return self.end_of_text.join(map(self._encode, text.split(END_OF_TEXT)))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if re.search(r" (?=\s|\Z)", text):
            head, *rest = re.split(r" (?=\S)", text)
        else:
            head, *rest = text.split(" ")
        return array("I", self._plain(head)).tobytes() + b"".join(map(self.__getitem__, rest))
