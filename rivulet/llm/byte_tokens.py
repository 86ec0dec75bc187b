"""Token ids of whole texts, put together from those of their words."""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: White space of this length is more than the fast encoder's pattern can take.
LONG_SPACE = re.compile(r"\s{100000}")


def vocabulary_folder() -> str:
    """The folder of tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


def packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit ids."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Joined(Exception):
    """The white space around a word spans several characters."""


class SpacedWords(dict):
    """The ids of every word that follows a space, remembered as long as there is room.

    A single space between two words always starts a new token, so a text's ids are
    those of its space-separated words, one after the other.  Most words repeat, and
    only new ones go through ``encode``, which gets a text and returns the ids of a space
    and that text.  Texts with longer runs of white space are encoded in one go.
    """

    def __init__(self, encode: Callable[[str], bytes], remembered: int = 400_000):
        super().__init__()
        self.spaced = encode
        self._remembered = remembered
        self._passing: list[str] = []

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Joined
        ids = self.spaced(word)
        if len(self) < self._remembered:
            self[word] = ids
        return ids

    def learn(self, texts: list[str], encode_all: Callable[[list[str]], list[bytes]]) -> None:
        """Encode all new words of some texts together.  Those without room are known until the next call only."""
        for word in self._passing:
            del self[word]
        words: set[str] = set()
        for text in texts:
            words.update(text.split(" "))
        new = [w for w in words.difference(self) if w and not (w[0].isspace() or w[-1].isspace())]
        self._passing = new[max(0, self._remembered - len(self)) :]
        self.update(zip(new, encode_all(new)))

    def after_space(self, text: str) -> bytes:
        """The ids of a space and the text."""
        try:
            return b"".join(map(self.__getitem__, text.split(" ")))
        except _Joined:
            return self.spaced(text)


class ByteTokens(SpacedWords):
    """Encodes texts with a byte-level BPE vocabulary.

    With ``special`` the end-of-text mark in a text becomes its own id; otherwise it is
    text like any other.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k", remembered: int = 400_000, special: bool = True):
        super().__init__(lambda text: self._encode(" " + text), remembered)
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        self._bpe = tiktoken.Encoding(
            name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self._special = special
        self._file = os.path.join(folder, f"{name}.json")

    def _encode(self, text: str) -> bytes:
        if LONG_SPACE.search(text):
            slow = Tokenizer.from_file(self._file)
            slow.encode_special_tokens = not self._special
            return packed(slow.encode(text, add_special_tokens=False).ids)
        if self._special and END_OF_TEXT in text:
            return packed(self._bpe.encode(text, allowed_special="all"))
        return packed(self._bpe.encode_ordinary(text))

    def plain_words(self, words: list[str]) -> list[bytes]:
        """The ids of every word behind a space, all of it plain text."""
        encode = self._bpe.encode_ordinary
        return [packed(encode(" " + w)) if len(w) < 100_000 else self._encode(" " + w) for w in words]

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if words and (not first or first[-1].isspace()):
            return self._encode(text)
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, words))
        except _Joined:
            return self._encode(text)
