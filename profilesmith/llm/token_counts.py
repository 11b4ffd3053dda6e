"""Exact token counts of every prefix of a text under a byte-level BPE tokenizer."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilesmith.llm.common import small_batches
from profilesmith.llm.tokens import WordValues, byte_symbols, splits_before_words

# The pre-tokenization pattern of byte-level BPE vocabularies.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

SPACES = regex.compile(r"\p{White_Space}{2,}(?=\P{White_Space})")

# Bytes of the longest beginning of a word that is remembered.
COMMON = 24


class PrefixCounter(WordValues):
    """Token counts of text prefixes by dynamic programming over the last token.

    A token sequence is what BPE produces exactly if each of its neighbouring
    pairs is, so every prefix of a piece has one possible last token: the one
    that may follow the encoding of the bytes before it.

    Values are steps: one signed byte for each character, by how much it changes
    the count of the prefix that it completes. They are negative where letters
    become one token, and never below -127, as no token is longer than 128 bytes.
    """

    def __init__(self, path: str, max_letters: int = 2_400_000):
        super().__init__(max_letters)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if not splits_before_words(spec) or spec["model"]["type"] != "BPE":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer without normalization")
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.vocabulary = {as_bytes(t) for t in spec["model"]["vocab"] if t not in self.special}
        self.longest = max(map(len, [*self.vocabulary, *self.special]))
        if self.longest > 128:
            raise ValueError(f"{path} has tokens of more than 128 bytes")
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.made = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        # Count, last token and steps of beginnings that many words share.
        self.beginnings: dict[bytes, tuple[int, bytes, bytes]] = {b"": (0, b"", b"")}
        self.follows = lru_cache(200_000)(self.are_neighbours)
        self.of_known_piece = lru_cache(50_000)(self.piece_steps)

    def are_neighbours(self, before: bytes, token: bytes) -> bool:
        """Whether BPE leaves ``before`` and ``token`` side by side (``before`` may be empty).

        It does not if their ends merge with each other before they merge into
        the two tokens. The merges that made the tokens are undone, latest first,
        and the ends that then touch are looked up. Of equal merges the left one
        comes first.
        """
        limit = len(self.ranks)
        while self.ranks.get((before, token), limit) >= limit:
            left, right = self.made.get(before), self.made.get(token)
            if left is None and right is None:
                return True
            if right is None or left is not None and left[0] > right[0]:
                limit, before = left[0], left[2]
            else:
                limit, token = right[0] + 1, right[1]
        return False

    def piece_steps(self, piece: str) -> bytes:
        """The steps of one piece, walking forward over its bytes from the longest known beginning."""
        data, known = piece.encode(), self.beginnings
        if len(known) >= 250_000:
            known.clear()
            known[b""] = (0, b"", b"")
        at = min(len(data), COMMON)
        while data[:at] not in known:
            at -= 1
        steps, tail = known[data[:at]][2], []
        for end in range(at + 1, len(data) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):  # only one last token is possible
                token = data[start:end]
                if token in self.vocabulary:
                    count, last = tail[start - COMMON - 1] if start > COMMON else known[data[:start]][:2]
                    if self.follows(last, token):
                        break
            if end <= COMMON:
                steps += bytes([count + 1 - known[data[: end - 1]][0] & 255])
                known[data[:end]] = (count + 1, token, steps)
            else:
                tail.append((count + 1, token))
        if tail:
            counts = [known[data[:COMMON]][0], *(count for count, _ in tail)]
            steps += bytes(b - a & 255 for a, b in zip(counts, counts[1:]))
        if len(data) > len(piece):  # only counts after whole characters matter
            sums = accumulate(step - 256 if step > 127 else step for step in steps)
            counts = [0, *(count for count, after in zip(sums, [*data[1:], 0]) if after & 0xC0 != 0x80)]
            steps = bytes(b - a & 255 for a, b in zip(counts, counts[1:]))
        return steps

    def of_piece(self, piece: str) -> bytes:
        return self.of_known_piece(piece) if len(piece) <= self.LONGEST_KEPT else self.piece_steps(piece)

    def plain(self, text: str) -> tuple[np.ndarray, int]:
        """Counts of all prefixes of ``text``, special tokens' strings as ordinary text, and its own count."""
        counts = prefix_counts(b"".join(map(self.of_piece, PIECE.findall(text))))
        total = int(counts[-1])
        # A run of white space is one piece while no word follows it.
        for run in SPACES.finditer(text):
            counts[run.end()] = counts[run.start()] + prefix_counts(self.of_piece(run[0]))[-1]
        return counts, total

    def of_text(self, text: str) -> bytes:
        parts = self.split_special.split(text) if self.split_special else [text]
        counts, before = [np.zeros(1, np.int32)], 0
        for i in range(0, len(parts), 2):
            inner, total = self.plain(parts[i])
            if i + 1 < len(parts):  # an unfinished special token is ordinary text
                total = int(inner[-1]) + 1
                inner = np.append(self.plain(parts[i] + parts[i + 1])[0][:-1], total)
            counts.append(before + inner[1:])
            before += total
        return np.diff(np.concatenate(counts)).astype(np.int8).tobytes()

    def steps(self, text: str) -> bytes:
        """The steps of a whole text."""
        words = self.words(text)
        if words is None:
            return self.of_text(text)
        return self.of_text(words[0]) + b"".join(map(self.__getitem__, words[1:]))


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token counts of the first 0, 1, 2, ... characters."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int32)])


_counters: dict[str, PrefixCounter] = {}


def counter(path: str) -> PrefixCounter:
    """This worker's prefix counter for the tokenizer file ``path``."""
    if path not in _counters:
        _counters[path] = PrefixCounter(path)
    return _counters[path]


def prefix_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_bytes, steps``: the exact token count of each prefix of each whole text.

    ``steps`` has one signed byte for each character; :func:`prefix_counts` adds
    them up. Stored, the table answers questions on lengths, truncation and
    budgets without encoding again (:func:`within_budget`). NULL counts as
    empty; repeated rows each get a row. Words of any length are counted in
    memory that grows with the text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(tokenizer_path)
        for batch in small_batches(batches, 1):
            steps = pa.array([own.steps(t) for t in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), steps], ["doc_id", "n_bytes", "steps"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, steps binary")


def within_budget(prefixes: DataFrame, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, limit_chars`` from a table of prefix counts.

    ``limit_chars`` is the length of the longest prefix of at most ``limit`` tokens.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            counts = [prefix_counts(steps) for steps in batch.column(2).to_pylist()]
            tokens = pa.array([int(c[-1]) for c in counts], pa.int64())
            chars = pa.array([int(np.flatnonzero(c <= limit)[-1]) if c[-1] > limit else len(c) - 1 for c in counts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens, chars], ["doc_id", "n_bytes", "n_tokens", "limit_chars"])

    answers = prefixes.select("doc_id", "n_bytes", "steps").mapInArrow(answer, "doc_id long, n_bytes long, n_tokens long, limit_chars long")
    return answers.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "limit_chars")
