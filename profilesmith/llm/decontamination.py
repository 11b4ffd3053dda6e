"""Documents that contain test passages, also with their parts in another order."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilesmith.llm.common import free_name

WORD = re.compile(r"\w+")
BASE, PRIME = 1_000_003, (1 << 61) - 1
# Words of test passages that one pass over the documents carries.
BLOCK_WORDS = 1_000_000


def words(text: str | None) -> list[str]:
    """The words of a text in lower case, without punctuation."""
    return WORD.findall((text or "").lower())


def window_hashes(tokens: list[int], length: int) -> Iterator[int]:
    """The running Karp-Rabin hash of each window of ``length`` tokens."""
    high, value = pow(BASE, length - 1, PRIME), 0
    for i, token in enumerate(tokens):
        if i >= length:
            value = (value - tokens[i - length] * high) % PRIME
        value = (value * BASE + token) % PRIME
        if i >= length - 1:
            yield value


def covered(document: list[int], test: list[int], shortest: int) -> int:
    """How many tokens of ``test`` greedy string tiling finds in ``document``.

    Tiles are common runs of at least ``shortest`` tokens; the longest is marked
    first and marked tokens match no more. Runs are found where window hashes
    agree, for windows that halve in length down to ``shortest``, so long tiles
    are marked before short ones are looked for.
    """
    free_d, free_t = [True] * len(document), [True] * len(test)
    length = max(shortest, len(test))
    while True:
        starts = defaultdict(list)
        for i, h in enumerate(window_hashes(test, length)):
            starts[h].append(i)
        runs = []
        for d, h in enumerate(window_hashes(document, length)):
            for t in starts.get(h, ()):
                size = 0
                while (
                    d + size < len(document) and t + size < len(test)
                    and document[d + size] == test[t + size] and free_d[d + size] and free_t[t + size]
                ):
                    size += 1
                if size >= length:
                    runs.append((-size, t, d))
        for size, t, d in sorted(runs):
            if all(free_t[t : t - size]) and all(free_d[d : d - size]):
                free_t[t : t - size] = free_d[d : d - size] = [False] * -size
        if not runs:  # else parts of runs that met a longer tile may be left
            if length == shortest:
                return free_t.count(False)
            length = max(shortest, length // 2)


def seeds(tokens: list[str], shortest: int) -> Iterator[tuple[str, ...]]:
    """Every run of ``shortest`` words."""
    return zip(*(tokens[i:] for i in range(shortest)))


def test_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[int | None, list[str]]]]:
    """The test passages in blocks of at most ``block_words`` words (or one passage)."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        tokens = words(row[1])
        if not tokens:
            continue
        if block and size + len(tokens) > block_words:
            yield block
            block, size = [], 0
        block.append((row[0], tokens))
        size += len(tokens)
    if block:
        yield block


class Tests:
    """A block of test passages, found by their shared words and then tiled."""

    def __init__(self, block: list[tuple[int | None, list[str]]], shortest: int, coverage: float):
        self.coverage, self.shortest, self.items = coverage, shortest, block
        self.by_length: dict[int, dict[tuple[str, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
        for at, (_, tokens) in enumerate(block):
            n = min(shortest, len(tokens))
            for seed in seeds(tokens, n):
                self.by_length[n][seed].add(at)
        self.by_length = {n: dict(found) for n, found in self.by_length.items()}

    def hits(self, text: str | None) -> list[tuple[int | None, float, bool]]:
        """Each passage with at least ``coverage`` of its words in ``text``, that share, and whether it is short."""
        tokens, shared = words(text), set()
        for n, known in self.by_length.items():
            for seed in known.keys() & set(seeds(tokens, n)):
                shared |= known[seed]
        if not shared:
            return []
        numbers: dict[str, int] = {}
        document, out = [numbers.setdefault(w, len(numbers) + 1) for w in tokens], []
        for at in sorted(shared):
            item_id, test = self.items[at]
            ids = [numbers.setdefault(w, len(numbers) + 1) for w in test]
            share = covered(document, ids, min(self.shortest, len(test))) / len(test)
            if share >= self.coverage:
                out.append((item_id, share, len(test) < self.shortest))
        return out


def contaminated(
    docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.5, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``doc_id, item_id, coverage, short`` of each document that holds a test passage.

    A passage counts when tiles of at least ``shortest`` words cover the share
    ``coverage`` of its words, in any order; a passage shorter than that must
    occur whole and is marked ``short``, as such words also occur by chance.
    Passages without words match nothing; those without an id are
    found too, with a NULL ``item_id``. Tests go to the tasks in
    blocks of bounded size, each block meeting every document, so neither table
    is shuffled.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema, found = "doc_id long, item_id long, coverage double, short boolean", None
    for block in test_blocks(benchmark, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            tests = Tests(shared.value, shortest, coverage)
            for batch in batches:
                hits = [
                    (doc_id, *hit)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for hit in tests.hits(text)
                ]
                columns = list(zip(*hits)) or [(), (), (), ()]
                types = (pa.int64(), pa.int64(), pa.float64(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "coverage", "short"])

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that hold a test passage; a short passage alone drops no document."""
    found = contaminated(docs, benchmark).where(~F.col("short")).select(F.col("doc_id").alias(name := free_name(docs, "found"))).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")
