"""Byte-level BPE over whole texts, with the work of repeated words done once per worker."""

from __future__ import annotations

import json
import re
import struct
from typing import Any

from tokenizers import Tokenizer

_SPACES = re.compile(r"\s(?:\s|$)")


def byte_symbols() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def splits_before_words(spec: dict) -> bool:
    """Whether text may be cut before every `` word`` without changing its ids.

    That holds for byte-level pre-tokenization by pattern, without a
    normalizer, and added tokens that contain no space and strip none.
    """
    pre = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space")
        and not any(
            " " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    )


class WordValues(dict):
    """What BPE gives for words in their place, as values that add up over pieces.

    A key is a word without its leading space, or with its leading line break.
    Letters form one piece and the stops after them another, so ``word``,
    ``word,`` and ``word.`` share their work.
    Once the words held have ``max_letters``, they make room for new ones; those
    seen again come back from ``before``, the words held until then. Longer words
    than ``LONGEST_KEPT`` are not held at all. That costs time, never a result.
    """

    LONGEST_KEPT = 64

    def __init__(self, max_letters: int):
        super().__init__()
        self.max_letters, self.letters = max_letters, 0
        self.before: dict[str, Any] = {}
        self.marks: dict[str, Any] = {}

    def of_piece(self, piece: str) -> Any:
        """The value of one piece of letters, with or without a space before it."""
        raise NotImplementedError

    def of_text(self, text: str) -> Any:
        """The value of any text."""
        raise NotImplementedError

    def words(self, text: str) -> list[str] | None:
        """The keys whose values add up to that of `` text``; None if white space runs on in it.

        A run of white space is cut by what follows it, so such a text is
        taken as a whole.
        """
        return None if _SPACES.search(text) else text.replace("\n", " \n").split(" ")

    def mark(self, mark: str) -> Any:
        """The value of stops or a line break."""
        value = self.marks.get(mark)
        if value is None:
            value = self.of_text(mark)
            if len(mark) <= self.LONGEST_KEPT and len(self.marks) < 10_000:
                self.marks[mark] = value
        return value

    def __missing__(self, word: str) -> Any:
        if word in self.before:
            value = self.before[word]
        elif word.isalpha():
            value = self.of_piece(" " + word)
        elif (start := word.rstrip(".,")) != word and start[-1:].isalnum():
            value = self[start] + self.mark(word[len(start) :])
        elif word[:1] == "\n":
            value = self.mark("\n") + (self.of_piece if word[1:].isalpha() else self.of_text)(word[1:])
        else:
            value = self.of_text(" " + word)
        if len(word) <= self.LONGEST_KEPT:
            if self.letters >= self.max_letters:
                self.before, self.letters = dict(self), 0
                self.clear()
            self[word] = value
            self.letters += len(word)
        return value


# Most words have few tokens.
_PACK_FEW = [struct.Struct(f"<{n}I").pack for n in range(16)]


def packed(ids: list[int]) -> bytes:
    """``ids`` as little-endian unsigned 32-bit integers."""
    return _PACK_FEW[len(ids)](*ids) if len(ids) < 16 else struct.pack(f"<{len(ids)}I", *ids)


class Encoder(WordValues):
    """Token ids of texts as little-endian 32-bit integers."""

    def __init__(self, path: str, max_letters: int = 2_400_000):
        super().__init__(max_letters)
        with open(path, encoding="utf-8") as f:
            text = f.read()
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenize = self.tokenizer.model.tokenize
        self.by_word = splits_before_words(json.loads(text))
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}

    def of_piece(self, piece: str) -> bytes:
        if piece.isascii():  # letters stand for themselves
            symbols = piece.replace(" ", self.symbols[32])
        else:
            symbols = piece.encode().decode("latin-1").translate(self.symbols)
        return packed([t.id for t in self.tokenize(symbols)])

    def of_text(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def ids(self, text: str) -> bytes:
        """The ids of a whole text, the same as the tokenizer gives for it."""
        words = self.words(text) if self.by_word else None
        if words is None:
            return self.of_text(text)
        return self.of_text(words[0]) + b"".join(map(self.__getitem__, words[1:]))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for the tokenizer file ``path``."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
